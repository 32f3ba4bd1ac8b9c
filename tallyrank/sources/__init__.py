"""Readers of raw inputs (Parquet tables and text files) and text sinks."""

from tallyrank.sources.adjacency import adjacency_quarantine, parse_adjacency, read_adjacency_text, valid_adjacency
from tallyrank.sources.integers import integer_quarantine, parse_integer_lines, read_integer_text, valid_integers
from tallyrank.sources.sinks import write_cells, write_key_values, write_lines
from tallyrank.sources.tables import read_table
from tallyrank.sources.vectors import latest_entries, read_vector_text, vector

__all__ = [
    "adjacency_quarantine",
    "parse_adjacency",
    "read_adjacency_text",
    "valid_adjacency",
    "integer_quarantine",
    "parse_integer_lines",
    "read_integer_text",
    "valid_integers",
    "write_cells",
    "write_key_values",
    "write_lines",
    "read_table",
    "latest_entries",
    "read_vector_text",
    "vector",
]
