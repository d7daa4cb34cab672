"""Column expressions: text cleaning, tokenising and hashing helpers."""

from lexicluster.functions.text import (
    clean_text,
    lowercase,
    seed_order_key,
    strip_special,
    tokenize,
    tokenize_keep_empty,
)

__all__ = [
    "clean_text",
    "lowercase",
    "seed_order_key",
    "strip_special",
    "tokenize",
    "tokenize_keep_empty",
]
