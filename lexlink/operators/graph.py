"""Link-graph operators over adjacency lines ``src: dst dst ...``.

Parsing is one projection per line (string functions, one regex check
and one array cast; no Python), so a crawl is read once and the
per-line work stays in the JVM. Degree counts are one ``groupBy`` over
link contributions, whose partial aggregation absorbs hub pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lexlink.functions.ids import parse_id
from lexlink.functions.text import java_trim, lower_root, normalize
from lexlink.runtime import broadcast_if_small

# Outcomes of a link line.
NULL, BLANK, NO_COLON, BAD_ID, ACCEPTED = "null", "blank", "no_colon", "bad_id", "accepted"


# One target piece: an id with optional control characters (U+0000..U+001F) around it.
_ID_PIECE = r"[\x00-\x1f]*+[+-]?[0-9]++[\x00-\x1f]*+"
# A whole trimmed line whose source and targets are all ids: source, ':', the
# target segment, then the end or a second ':' with anything after it.
# Possessive quantifiers keep the match linear on lines with thousands of targets;
# \z is the absolute end (Java's $ would also match before a final line separator).
VALID_LINE = (
    rf"(?s)^[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+:"
    rf" *+(?:{_ID_PIECE}(?: ++|\z|(?=:)))*+(?::.*)?\z"
)
_ID_DIGITS = r"[+-]?[0-9]+"
# A digit run with 19 or more significant digits: the only ids that can leave the 64-bit range.
_LONG_DIGITS = r"[1-9][0-9]{18}"


def _split_line(line: Column) -> tuple[Column, Column, Column]:
    """Trimmed line, trimmed source text and the text between the first and second ':'."""
    trimmed = java_trim(line)
    source = java_trim(F.substring_index(trimmed, ":", 1))
    middle = F.substring_index(F.substring_index(trimmed, ":", 2), ":", -1)
    return trimmed, source, middle


def classify_links(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Every row with its outcome: ``line_id, line, status, src, targets`` (integer ids).

    A row is blank when empty after trimming, ``no_colon`` without a ':',
    ``bad_id`` when the source or any target piece is not a signed 64-bit
    decimal, else accepted. Text after a second ':' is ignored.

    Syntax is checked with one regex over the trimmed line. Target ids are
    cut out and cast as a whole array; the range check runs only for lines
    holding a digit run long enough to overflow.
    """
    line = F.col(line_col)
    trimmed, source, middle = _split_line(line)
    src = parse_id(source)
    targets = F.regexp_extract_all(middle, F.lit(_ID_DIGITS), 0).try_cast("array<bigint>")
    overflow = trimmed.rlike(_LONG_DIGITS) & (
        src.isNull() | (F.size(F.array_compact(targets)) != F.size(targets)))
    status = (
        F.when(line.isNull(), F.lit(NULL))
        .when(trimmed == "", F.lit(BLANK))
        .when(F.instr(trimmed, ":") == 0, F.lit(NO_COLON))
        .when(~trimmed.rlike(VALID_LINE) | overflow, F.lit(BAD_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    return lines.select(
        F.col(id_col).alias("line_id"), line.alias("line"), status.alias("status"),
        src.alias("src"), targets.alias("targets"),
    )


def classify_links_str(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """As :func:`classify_links`, with ids kept as trimmed, lower-cased text.

    Any text is an id here, so only blank and colon-less rows fail.
    """
    line = F.col(line_col)
    trimmed, source, middle = _split_line(line)
    pieces = F.regexp_extract_all(middle, F.lit("[^ ]+"), 0)
    status = (
        F.when(line.isNull(), F.lit(NULL))
        .when(trimmed == "", F.lit(BLANK))
        .when(F.instr(trimmed, ":") == 0, F.lit(NO_COLON))
        .otherwise(F.lit(ACCEPTED))
    )
    return lines.select(
        F.col(id_col).alias("line_id"), line.alias("line"), status.alias("status"),
        lower_root(source).alias("src"),
        F.transform(pieces, normalize).alias("targets"),
    )


def _keep(classified: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows of ``classified`` meeting ``cond``, as a zero-or-one-row expansion of each row.

    A plain filter on the outcome would be pushed below the projection
    that parses the line, re-evaluating the whole parse inside the filter
    (and below a spreading shuffle). Expanding each row into zero or one
    rows keeps the parse a single projection, computed once per row.
    """
    fields = StructType([classified.schema[c] for c in cols])
    row = F.array(F.struct(*cols))
    return classified.select(F.inline(F.when(cond, row).otherwise(
        F.array().cast(ArrayType(fields)))))


def accepted(classified: DataFrame) -> DataFrame:
    """``(line_id, src, targets)`` of accepted rows, in line order, duplicates kept."""
    return _keep(classified, F.col("status") == ACCEPTED, ["line_id", "src", "targets"])


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``(line_id, line, reason)`` for each row that cannot be parsed."""
    reasons = classified.withColumnRenamed("status", "reason")
    return _keep(reasons, F.col("reason").isin(NO_COLON, BAD_ID), ["line_id", "line", "reason"])


def parse_adjacency_int(lines: DataFrame, **kw) -> DataFrame:
    """Accepted rows as ``(line_id, src BIGINT, targets ARRAY<BIGINT>)``."""
    return accepted(classify_links(lines, **kw))


def parse_adjacency_str(lines: DataFrame, **kw) -> DataFrame:
    """Accepted rows as ``(line_id, src STRING, targets ARRAY<STRING>)``."""
    return accepted(classify_links_str(lines, **kw))


def reject_link_lines(lines: DataFrame, **kw) -> DataFrame:
    """Rows of the crawl that cannot be parsed with integer ids, with the reason."""
    return rejected(classify_links(lines, **kw))


def explode_links(adj: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per target occurrence, duplicates and self-links kept."""
    return adj.select("src", F.explode("targets").alias("dst"))


def link_contributions(adj: DataFrame) -> DataFrame:
    """``(page, w INT)``: a 0 for each row's source and a 1 per target occurrence.

    One ``posexplode`` over ``[src] + targets`` per row: position 0 is the
    source mark, so the adjacency is scanned once and no lambda runs.
    """
    marks = adj.select(F.posexplode(F.concat(F.array("src"), F.col("targets"))).alias("i", "page"))
    return marks.select("page", F.when(F.col("i") == 0, 0).otherwise(1).cast("int").alias("w"))


def in_degree(adj: DataFrame) -> DataFrame:
    """``(page, cnt)`` for every source and target page; never-targeted sources get 0."""
    return (
        link_contributions(adj)
        .groupBy("page")
        .agg(F.sum("w").cast("bigint").alias("cnt"))
    )


def out_degree(adj: DataFrame) -> DataFrame:
    """``(page, cnt)`` for every source: its target occurrences over all its rows (0 for ``5:``)."""
    return adj.groupBy(F.col("src").alias("page")).agg(
        F.sum(F.size("targets")).cast("bigint").alias("cnt"))


def target_counts(adj: DataFrame) -> DataFrame:
    """``(page, cnt)`` for pages that are targeted at least once."""
    return (
        adj.select(F.explode("targets").alias("page"))
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def keep_unlinked(degrees: DataFrame) -> DataFrame:
    """Pages whose in-degree is 0."""
    return degrees.where(F.col("cnt") == 0).select("page")


def keep_linked(degrees: DataFrame) -> DataFrame:
    """Pages with at least one in-link, with their counts."""
    return degrees.where(F.col("cnt") != 0)


def keep_league_sources(adj: DataFrame, league: DataFrame) -> DataFrame:
    """Adjacency rows whose **source** is a league member (column ``page`` of ``league``).

    The league is broadcast after a size check; repeated members do not
    multiply rows because the join is a semi join.
    """
    members = league.select("page")
    return adj.join(broadcast_if_small(members), adj["src"] == members["page"], "left_semi")


def league_popularity(adj: DataFrame, league: DataFrame) -> DataFrame:
    """In-degree counted over member rows only; member-row sources never targeted get 0."""
    return in_degree(keep_league_sources(adj, league))


def league_targets(adj: DataFrame, league: DataFrame) -> DataFrame:
    """Pages that members link to, with the number of member links each receives."""
    return target_counts(keep_league_sources(adj, league))


def league_members_int(league_tokens: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct integer ids among the space-separated pieces of the league lines."""
    pieces = F.filter(F.split(F.col(line_col), " "), lambda p: p != "")
    return (
        league_tokens.select(F.explode(pieces).alias("piece"))
        .select(parse_id(java_trim("piece")).alias("page"))
        .where(F.col("page").isNotNull())
        .distinct()
    )


def league_members_str(league_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct trimmed, lower-cased league lines; a blank line gives ''."""
    return (
        league_lines.where(F.col(line_col).isNotNull())
        .select(normalize(line_col).alias("page"))
        .distinct()
    )


# What a mark of the crawl profile stands for; one byte in the shuffle.
_NONE_MARK, _OUTCOME_MARK, _PAGE_MARK, _PAIR_MARK = range(4)


def link_graph_summary(classified: DataFrame) -> DataFrame:
    """One-row profile of a classified crawl, from a single scan and a single shuffle.

    ``posexplode`` over ``[src] + targets`` gives one row per element (one
    row for a line that is not accepted), and each row emits two tagged
    marks: at position 0 the line's outcome and its source's page mark, at
    later positions the target's page mark and the link's pair mark. One
    ``groupBy`` on (kind, a, b) folds them, with partial aggregation
    collapsing the few outcome keys and hot pages map-side; self-links are
    the pair marks whose two ends agree. A last global aggregation reads
    off the figures. No lambda runs per target.
    """
    status = F.col("status")
    accepted_row = status == ACCEPTED
    outcome = (
        F.when(status == NULL, 0).when(status == BLANK, 1)
        .when(status.isin(NO_COLON, BAD_ID), 2).otherwise(3).cast("bigint")
    )
    none = F.lit(None).cast("bigint")

    def mark(kind: int, a: Column, b: Column, w: Column) -> Column:
        return F.struct(F.lit(kind).cast("tinyint").alias("kind"), a.cast("bigint").alias("a"),
                        b.cast("bigint").alias("b"), w.cast("bigint").alias("w"))

    elements = classified.select(
        outcome.alias("outcome"), accepted_row.alias("ok"), F.col("src"),
        F.posexplode_outer(F.when(accepted_row, F.concat(F.array("src"), F.col("targets"))))
        .alias("i", "page"),
    )
    first = F.col("i").isNull() | (F.col("i") == 0)
    marks = elements.select(F.inline(F.array(
        F.when(first, mark(_OUTCOME_MARK, F.col("outcome"), none, F.lit(1)))
        .otherwise(mark(_PAGE_MARK, F.col("page"), none, F.lit(1))),
        F.when(first & F.col("ok"), mark(_PAGE_MARK, F.col("src"), none, F.lit(0)))
        .when(first, mark(_NONE_MARK, none, none, F.lit(0)))
        .otherwise(mark(_PAIR_MARK, F.col("src"), F.col("page"), F.lit(1))),
    )))
    folded = (
        marks.where(F.col("kind") != _NONE_MARK)
        .groupBy("kind", "a", "b")
        .agg(F.sum("w").alias("s"), F.min("w").alias("mn"))
    )
    kind, a = F.col("kind"), F.col("a")

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")

    is_page = kind == _PAGE_MARK
    one = F.lit(1)
    return folded.agg(
        total((kind == _OUTCOME_MARK) & (a == 0), F.col("s")).alias("null_rows"),
        total((kind == _OUTCOME_MARK) & (a == 1), F.col("s")).alias("blank_rows"),
        total((kind == _OUTCOME_MARK) & (a == 2), F.col("s")).alias("rejected_rows"),
        total((kind == _OUTCOME_MARK) & (a == 3), F.col("s")).alias("accepted_rows"),
        total(is_page & (F.col("mn") == 0), one).alias("sources"),
        total(is_page, one).alias("pages"),
        total(is_page, F.col("s")).alias("links"),
        total((kind == _PAIR_MARK) & (a == F.col("b")), F.col("s")).alias("self_links"),
        total(kind == _PAIR_MARK, one).alias("distinct_links"),
        total(is_page & (F.col("s") == 0), one).alias("orphans"),
    ).select(
        "null_rows", "blank_rows", "rejected_rows", "accepted_rows", "sources", "pages",
        "links", "self_links", (F.col("links") - F.col("distinct_links")).alias("repeated_links"),
        "orphans",
    )
