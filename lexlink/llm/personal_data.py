"""Finds personal data by patterns, and more of it by the contexts that surround it.

*Base.* E-mail addresses, IP addresses, card numbers and phone numbers are
found by their form and checked (parts of an address, Luhn digit, digit counts).

*Secrets.* Long tokens that look random, as keys and access tokens do, are found too.

*Contexts.* Each find is a seed. The word before it is a lexical pattern, and
patterns and the values they introduce form a graph with other tokens that look
like identifiers. A pattern is trusted for a kind if enough different values of
that kind follow it and little else does. Values behind a trusted pattern count
as that kind in the next round, which can raise further patterns. Identifiers
that trusted patterns introduce are added to the base finds.

All steps are DataFrame expressions. Texts are read once; what goes on is one
short row for each find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.runtime import broadcast_if_small, cut_lineage

# Possessive repeats and the looks behind keep the time linear in the text's length;
# \G lets a match start right where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Tokens of six or more characters with a digit or an at sign; "key=value" is two.
IDENTIFIER = r"(?<![^\s=])(?=[^\s=0-9@]*+[0-9@])[^\s=]{6,}+={0,2}"
SHORTEST_IDENTIFIER = 6
# At least 20 letters and digits in turns, without a part that could be a word.
SECRET = r"^(?=(?:[^0-9]*+[0-9]++){3})(?=(?:[^A-Za-z]*[A-Za-z]){3})(?!.*[A-Za-z]{9})[A-Za-z0-9+/_]{20,}+={0,2}$"
# Around an identifier these belong to its sentence.
PUNCTUATION = "\"'“”„‘’«»‹›()[]{}<>*,.;:!?…"
# A text without the hint has no match.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]", "other": "[0-9@]"}
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

TRUST = 0.8
MIN_VALUES = 5
ROUNDS = 4


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match of one kind, with its number, the length of the text before it and that text's end."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(48)).alias("tail")))
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap"))
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), m["value"].alias("value"), m["gap"]["n"].alias("gap"),
        # "key=", "key =" and "Key = '" are one pattern.
        F.lower(F.replace(F.regexp_extract(m["gap"]["tail"], r"(?:^|\s)([\p{L}_-]{2,}(?:\x20?[:=#])?)[\s\"'(]*$", 1), F.lit(" "), F.lit("")))
        .alias("context")))
    return F.when(text.rlike(HINTS[kind]), F.filter(rows, lambda m: m["value"].isNotNull()))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(OCTETS))
        .when(kind == "card", F.length(digits).between(14, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "other", F.length(value) >= SHORTEST_IDENTIFIER)
        .otherwise(F.lit(True))
    )


def _finds(docs: DataFrame, text: str) -> DataFrame:
    """Rows ``id, row, kind, start, end, value, context``; a document without a find has one, without a kind.

    Tokens of kind "other" and "secret" stand without the punctuation around
    them, and have no kind if they overlap a base find.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    none = F.array().cast("array<struct<kind:string,at:int,value:string,gap:int,context:string>>")
    kinds = [F.coalesce(_matches(whole, k, p), none) for k, p in (PATTERNS | {"other": IDENTIFIER}).items()]
    rows = (docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.monotonically_increasing_id().alias("id"),
                        F.concat(*kinds).alias("found"))
            .select("id", "row", F.explode_outer("found").alias("m")).select("id", "row", "m.*"))
    read = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("id", "kind").orderBy("at"))
    other, value, outer = F.col("kind") == "other", F.col("value"), F.lit(PUNCTUATION)
    placed = rows.repartition("id").withColumn("end", read.cast("long")).select(
        "id", "row", "kind", "context", F.when(other, F.btrim(value, outer)).otherwise(value).alias("value"),
        (F.col("end") - F.length(F.when(other, F.ltrim(value, outer)).otherwise(value))).alias("start"),
        (F.col("end") - F.when(other, F.length(value) - F.length(F.rtrim(value, outer))).otherwise(0)).alias("end"))
    valid = placed.withColumn("kind", F.when(_is_valid(F.col("kind"), value), F.col("kind")))
    in_text, is_base = Window.partitionBy("id").orderBy("start"), F.col("kind") != "other"
    base_end = F.max(F.when(is_base, F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    base_start = F.min(F.when(is_base, F.col("start"))).over(in_text.rangeBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(base_end, F.lit(0)) <= F.col("start")) & (F.coalesce(base_start, F.col("end")) >= F.col("end"))
    kind = F.when(is_base, F.col("kind")).when(apart, F.when(value.rlike(SECRET), "secret").otherwise(F.col("kind")))
    return valid.select("id", "row", kind.alias("kind"), "start", "end", "value",
                        F.when(F.col("context") != "", F.col("context")).alias("context"))


def trusted_contexts(finds: DataFrame) -> DataFrame:
    """Patterns ``context`` that introduce values of one ``kind``, from ``finds(context, value, kind)``.

    ``kind`` is "other" for values of no known kind. Each round counts a
    pattern's different values, with those that earlier rounds recognized.
    """
    graph = cut_lineage(finds.where("context is not null and kind is not null")
                        .select("context", "value", "kind").distinct())
    known = graph.where("kind <> 'other'").select("value", F.col("kind").alias("as"))
    edges = graph.select("context", "value").distinct()
    totals = edges.groupBy("context").agg(F.count(F.lit(1)).alias("total"))
    trusted, before = None, -1
    for _ in range(ROUNDS):
        known = known.distinct()
        trusted = cut_lineage(
            edges.join(known, "value").groupBy("context", "as").agg(F.count(F.lit(1)).alias("values"))
            .where(F.col("values") >= MIN_VALUES).join(totals, "context")
            .where(F.col("values") >= TRUST * F.col("total")).select("context", "as"))
        count = trusted.count()
        if count == before or not count:
            break
        before = count
        known = known.unionByName(edges.join(trusted, "context").select("value", "as"))
    return trusted


def _listed(condition: Column) -> Column:
    """``kind:start:end`` of the spans that meet ``condition``, by start, then by kind as listed above."""
    order = F.array_position(F.array(*[F.lit(k) for k in (*PATTERNS, "secret")]), F.col("kind"))
    span = F.concat_ws(":", "kind", "start", "end")
    found = F.array_sort(F.collect_list(F.when(condition, F.struct("start", order.alias("order"), "end", span.alias("span")))))
    return F.array_join(F.transform(found, lambda s: s["span"]), ",")


def personal_data_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` except its text, with the personal data of each row.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count the base finds;
    ``base_spans`` lists them, and ``spans`` all finds with secrets and those by context, as
    ``kind:start:end`` in characters, end exclusive. Matches of one kind do not
    overlap, and a find by context overlaps no base find. A NULL or empty text
    has none. Repeated rows are treated each for itself. Columns with the added
    names are replaced.
    """
    finds = cut_lineage(_finds(docs, text))
    contexts = broadcast_if_small(trusted_contexts(finds).withColumnRenamed("context", "t_context"))
    is_base, known = F.col("kind").isin(*PATTERNS), F.col("kind") != "other"
    marked = finds.join(contexts, (F.col("context") == F.col("t_context")) & (F.col("kind") == "other"), "left").select(
        "id", "row", "start", "end", is_base.alias("base"), F.when(known, F.col("kind")).otherwise(F.col("as")).alias("kind"))
    base = F.coalesce(F.col("base"), F.lit(False))
    counts = [F.count(F.when(base & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in PATTERNS]
    added = [*[f"n_{k}" for k in PATTERNS], "base_spans", "spans"]
    listed = marked.groupBy("id").agg(
        F.first("row").alias("row"), *counts, _listed(base).alias("base_spans"),
        _listed(F.col("kind").isNotNull()).alias("spans"))
    return listed.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in (text, *added)], *added)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document."""
    found = personal_data_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"n_{k}" for k in PATTERNS],
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
