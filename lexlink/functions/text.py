"""String expressions: Java-style trimming, case folding and delimiter patterns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set a Java String.trim() strips from both ends.
LOW_CHARS = "".join(chr(code) for code in range(0x21))

# Delimiters of the prose word job: space, tab, LF, CR and , ; . ? ! - : @ [ ] ( ) { } _ * /
PROSE_DELIMITERS = " \t\n\r,;.?!-:@[](){}_*/"

# Common words the prose word job drops in any case.
COMMON_WORDS = ("the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not")

# Line breaks always split tokens, whatever the delimiter file holds.
LINE_BREAKS = "\n\r"


def java_trim(col: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends (Spark's plain trim strips spaces only)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(LOW_CHARS))


def lower_root(col: Column | str) -> Column:
    """Lower-case by Unicode's full, locale-independent mapping (root locale).

    Spark's plain ``lower`` follows the JVM's default locale for non-ASCII
    text (a Turkish locale maps ``I`` to dotless ``ı``). Lower-casing under
    the ICU ``UNICODE`` collation uses the root locale instead; the result is
    brought back to the default binary collation so that grouping, joins and
    ordering compare bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(F.lower(F.collate(c, "UNICODE")), "UTF8_BINARY")


def normalize(col: Column | str) -> Column:
    """Java-trim, then lower-case by the locale-independent Unicode mapping."""
    return lower_root(java_trim(col))


def char_class(chars: Iterable[str]) -> str:
    """Regex character-class body matching exactly the given characters.

    Each code point is written as ``\\x{hex}`` so that no character is read as
    regex syntax; supplementary-plane characters work too.
    """
    return "".join("\\x{%x}" % ord(ch) for ch in sorted(set(chars)))


def token_pattern(delimiters: Iterable[str]) -> str:
    """Pattern for maximal runs of non-delimiter characters; CR and LF always delimit."""
    return "[^" + char_class(set(delimiters) | set(LINE_BREAKS)) + "]+"


def tokens_of(col: Column | str, pattern: str) -> Column:
    """Array of all maximal non-delimiter runs of ``col``; never yields empty tokens."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(pattern), 0)
