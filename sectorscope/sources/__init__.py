"""Readers for the landed tables, with declared schemas, and the report document format."""
