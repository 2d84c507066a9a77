"""Column expressions shared by the operators. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from fundscope.functions.columns import (
    ascii_lower,
    contains_like,
    null_token_to_null,
    parse_number,
    unquote_csv_field,
)

__all__ = [
    "ascii_lower",
    "contains_like",
    "null_token_to_null",
    "parse_number",
    "unquote_csv_field",
]
