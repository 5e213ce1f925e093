"""Readers and parsers for the landed inputs and the given tables."""
