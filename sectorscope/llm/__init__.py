"""Operators that turn raw web text into training data: filters, deduplication, tokens, packing.

Each operator takes DataFrames with at least ``doc_id`` and ``text`` and has its own module; the
function ending in ``_query`` applies it to the tables of one data folder.
"""
