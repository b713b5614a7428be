"""Column expressions shared by the operators."""

from lexlink.functions.text import (
    COMMON_WORDS,
    PROSE_DELIMITERS,
    char_class,
    java_trim,
    lower_root,
    normalize,
    token_pattern,
    tokens_of,
)
from lexlink.functions.ids import ID_PATTERN, parse_id

__all__ = [
    "COMMON_WORDS",
    "PROSE_DELIMITERS",
    "ID_PATTERN",
    "char_class",
    "java_trim",
    "lower_root",
    "normalize",
    "parse_id",
    "token_pattern",
    "tokens_of",
]
