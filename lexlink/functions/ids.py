"""Integer page ids written as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is an optional sign and ASCII digits; the value must fit a signed 64-bit integer.
# \z is the absolute end: Java's $ would also match before a final U+0085, U+2028 or U+2029.
ID_PATTERN = r"^[+-]?[0-9]+\z"


def parse_id(text: Column) -> Column:
    """BIGINT value of an already trimmed id, or NULL when it is not a valid id.

    The regex rejects what Spark's cast would forgive (inner or outer
    whitespace, decimals); ``try_cast`` turns an out-of-range value into NULL.
    """
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
