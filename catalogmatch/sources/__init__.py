"""Readers for the source records and the dictionary tables."""
