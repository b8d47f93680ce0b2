"""Scalar column helpers."""

from eddy.functions.scalars import (
    REPLACEMENT_CHAR,
    codepoint_char,
    decimal_text,
    exact_product,
    is_even,
    words,
)

__all__ = ["REPLACEMENT_CHAR", "codepoint_char", "decimal_text", "exact_product", "is_even", "words"]
