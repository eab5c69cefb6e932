"""Reusable Column expressions."""
from weft.functions.text import (
    alnum_words,
    tag,
    utf16_length,
    utf16_sort_key,
    whitespace_tokens,
)

__all__ = [
    "alnum_words",
    "tag",
    "utf16_length",
    "utf16_sort_key",
    "whitespace_tokens",
]
