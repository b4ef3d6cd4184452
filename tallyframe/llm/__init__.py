"""Operators for preparing language-model training text at corpus scale.

Each module holds one operation over a table of documents, its general
interface and the query that applies it to a whole ``documents`` table.
"""
