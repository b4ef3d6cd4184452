"""Incremental analyses over files arriving in a landing folder."""
