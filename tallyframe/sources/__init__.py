"""Inputs and outputs: line tables, raw text, lookup lists and text sinks."""
