"""Column expressions shared by the sources, operators and streaming jobs."""

from tallyrank.functions.parsing import (
    adjacency_tokens,
    adjacency_validity,
    parse_int64,
    trim_chars,
)
from tallyrank.functions.sketches import (
    fm_bit,
    fm_bucket,
    fm_estimate,
    fm_first_empty,
)

__all__ = [
    "adjacency_tokens",
    "adjacency_validity",
    "parse_int64",
    "trim_chars",
    "fm_bit",
    "fm_bucket",
    "fm_estimate",
    "fm_first_empty",
]
