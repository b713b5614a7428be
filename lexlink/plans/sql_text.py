"""SQL fragments shared by the DuckDB reference queries of the jobs."""

from __future__ import annotations


def jtrim_sql(expr: str) -> str:
    """Strip characters up to U+0020 from both ends of ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def lower_sql(expr: str) -> str:
    """Lower-case ``expr`` as the JVM's full Unicode mapping does.

    U+0130 becomes i + U+0307 and a word-final capital sigma becomes U+03C2;
    DuckDB's own ``lower`` does neither.
    """
    return (
        "lower(regexp_replace(replace(" + expr + ", 'İ', 'i' || chr(775)),"
        r" '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g'))"
    )
