"""Corpus operators on small made-up rows, against brute-force versions and known answers."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from lexlink.llm import (decontamination, jaccard, licenses, main_text, mixing, neighbours, personal_data, sharding,
                         token_files, toxicity)
from lexlink.llm.components import connected_components

# Invented texts: missing, empty, blank, repeated and very long ones.
ODD = [None, "", "  \n", "one", "one", "x" * 50_000, "a b c d e f " * 4_000]


def documents(spark, texts, ids=None):
    """Rows with an extra column whose name operators might use themselves."""
    rows = [(i if ids is None else ids[i], t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long")


def sentences(count, seed=1):
    pick = random.Random(seed)
    return [" ".join(pick.choice("lorem ipsum dolor sit amet elit sed do eiusmod tempor magna".split())
                     + str(pick.randrange(50)) for _ in range(pick.randrange(5, 60))) for _ in range(count)]


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(1000)] + [(5, None)] * 7
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    found = sharding.interleaved_shards(docs, shards=7).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").slot.agg(["count", "max", "min", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    for _, part in found.groupby(found.source.fillna("none")):
        assert part.shard.value_counts().reindex(range(7), fill_value=0).agg(lambda n: n.max() - n.min()) <= 2


def test_shards_do_not_depend_on_partitions(spark):
    docs = documents(spark, ODD + sentences(100))
    one, other = ({(r.doc_id, r.shard, r.slot) for r in sharding.interleaved_shards(d).collect()}
                  for d in (docs, docs.repartition(13)))
    assert one == other
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0


def test_mixture_repeats_rows_at_their_rate(spark):
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), F.expr(
        "case when id < 4000 then 'a' when id < 5990 then 'b' end").alias("source"))
    rates = mixing.repetition_rates(docs, weights={"a": 1.0, "b": 1.0, None: 0.2})
    counts = {r.source: r["count"] for r in mixing.poisson_mixture(docs, rates).groupBy("source").count().collect()}
    # A mean of 55 copies is drawn in parts; bounds are five standard deviations.
    for source, share in (("a", 1 / 2.2), ("b", 1 / 2.2), (None, 0.2 / 2.2)):
        assert abs(counts[source] - 6_000 * share) < 5 * (6_000 * share) ** 0.5
    copies = mixing.poisson_mixture(docs, rates).where("source = 'a'").groupBy("doc_id").count()
    twice = copies.where("count = 2").count() / 4_000
    rate = 6_000 / 2.2 / 4_000
    assert abs(twice - np.exp(-rate) * rate ** 2 / 2) < 0.03
    with pytest.raises(ValueError, match="negative"):
        mixing.repetition_rates(docs, weights={"a": -1.0})


def test_components_match_a_plain_search(spark):
    pick = random.Random(3)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = list(range(300))
    for _ in range(300):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert found == {n: root[n] for a, b in links if a != b for n in (a, b)}


def test_near_copies_match_all_pairs(spark):
    pick, texts = random.Random(5), ODD + sentences(40)
    for text in sentences(12, seed=2):
        words = text.split()
        for _ in range(8):
            copy = list(words)
            copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper())
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in range(20):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in jaccard.one_of_each_group(docs).collect()}
    assert kept == set(root)


def test_chained_documents_are_compared_with_near_ones_only(spark, monkeypatch):
    # Each document is similar to the one before and the one after it, and to no other.
    text = [f"w{i}" for i in range(20 * 1_200 + 200)]
    docs = documents(spark, [" ".join(text[20 * i:20 * i + 200]) for i in range(1_200)])
    products, block_pairs = [], jaccard._block_pairs
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 32)
    monkeypatch.setattr(jaccard, "_block_pairs", lambda *a: products.append(block_pairs(*a)) or products[-1])
    assert {r.component_id for r in jaccard.near_duplicate_groups(docs).collect()} == {0}
    sides = products[0].groupBy("i", "j").agg(F.expr("count_if(block = i) a"), F.expr("count_if(block = j) b"))
    compared = sides.agg(F.sum(F.expr("a * b"))).first()[0]
    assert 1_200 < compared < 1_200 ** 2 / 10


def test_benchmark_search_matches_plain_search(spark):
    texts = sentences(60)
    items = [(1, texts[3]), (2, "Short item!"), (3, None), (4, texts[9][:70]), (None, "solo"), (5, "--")]
    texts += ["A SHORT, item; here solo", *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = word.findall((text or "").lower()), set(), set()
        for name, item in items:
            sought = word.findall((item or "").lower())
            n = min(10, len(sought))
            for start in range(len(sought) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == sought[start:start + n]:
                        hit |= set(range(at, at + n))
                        names |= {str(name)} if name else set()
        expected[i] = (len(words), len(hit), sorted(names))
    for pass_bytes in (1 << 20, 300):  # one pass, and several
        found = decontamination.benchmark_hits(documents(spark, texts), benchmark, pass_bytes=pass_bytes)
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == expected


def test_license_names_and_notices(spark):
    texts = ["The MIT-License. mit license", "General Public; License v3", "mit and license",
             "Redistribution and use in source and binary forms, with or without any modification, are "
             "permitted provided that the following conditions are met:", *ODD]
    found = {r.doc_id: r for r in licenses.license_mentions(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 1, 3, "mit")
    assert (found[1].base_labels, found[1].first_word) == ("gpl", 0)
    assert (found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert (found[3].base_labels, found[3].labels) == ("", "bsd")


def test_notices_must_stand_together(spark):
    notice = next(n for n, label in licenses.NOTICES.items() if label == "mit").split()
    changed = [*notice[:9], "anybody", *notice[10:]]
    longer = [*notice[:12], "very", "kindly", *notice[12:]]
    scattered = [w for i in range(0, len(notice), 2) for w in (*notice[i:i + 2], "filler", f"w{i}")]
    overlapping = [w for i in range(len(notice) - 1) for w in (*notice[i:i + 2], "x", "y")]
    texts = [" ".join(t) for t in (notice, changed, longer, scattered, overlapping, notice[::-1], notice * 3)]
    found = {r.doc_id: r.labels for r in licenses.license_mentions(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == ["mit", "mit", "mit", "", "", "", "mit"]


def test_license_names_match_a_plain_search(spark):
    pick = random.Random(8)
    words = ["MIT", "license", "Apache", "general", "public", "License", "é", "a1"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", "-", ", ", "\n"]) for _ in range(pick.randrange(30))) for _ in range(400)]
    found = licenses.license_mentions(documents(spark, texts)).collect()
    for row in found:
        own = re.findall("[^\\x00-\\x2f:-`{-\\x7f]+", texts[row.doc_id].lower())
        at = {i: label for name, label in licenses.NAMES.items() for i in range(len(own)) if own[i:i + len(name.split())] == name.split()}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(own), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted(set(at.values())))


def test_creative_commons_licenses(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-SA 3.0": "cc-by-sa",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa", "Creative Commons Attribution 4.0": "cc-by", "Text: CC-BY 4.0": "cc-by",
        "This work is under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 license": "cc-by-nc-nd",
        "Creative Commons Attribution-Share Alike": "cc-by-sa", "licensed under CC BY": "cc-by",
        "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd", "CC BY 4.0 and CC BY-SA 4.0": "cc-by,cc-by-sa",
        "send it in cc by email": "", "a Creative Commons license": "", "MIT License, CC BY-NC": "cc-by-nc,mit"}
    found = licenses.license_mentions(documents(spark, list(expected))).collect()
    assert {list(expected)[r.doc_id]: r.labels for r in found} == expected


def test_personal_data_base_and_contexts(spark):
    # All addresses and numbers are made up.
    texts = [f"write to phone: +1 (234) 555-{1000 + i} soon" for i in range(9)] + [
        "phone: 555-12345x", "a@b.c%d@e.f", "1.2.3.4.5.6.7.8 and 1.2.3.999", "4111 1111 1111 1111 4", "1." * 9_000, *ODD]
    found = {r.doc_id: r for r in personal_data.personal_data_spans(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert found[0].base_spans == found[0].spans == "phone:16:33"
    assert (found[9].base_spans, found[9].spans) == ("", "phone:7:17")
    assert found[10].base_spans == "email:0:5,email:5:11"
    assert found[11].base_spans == "ip:0:7,ip:8:15"
    assert found[12].n_card == 0


def test_personal_data_contexts_in_sentences(spark):
    # All addresses are made up.
    texts = [f"Reach us by email: user{i}@example.com, or call." for i in range(9)] + [
        'Reach us by email: "someone-at-7", or call.', "email: (12345)."]
    found = {r.doc_id: r for r in personal_data.personal_data_spans(documents(spark, texts)).collect()}
    assert found[0].base_spans == found[0].spans == "email:19:36"
    assert (found[9].base_spans, found[9].spans) == ("", "email:20:32")
    assert found[10].spans == ""


def test_secrets_and_what_stands_in_their_place(spark):
    # All keys are made up.
    texts = [f'Set token = "{i:02d}dbebab91ab85687d33eeaaf9ac699e1188f962" there.' for i in range(9)] + [
        "Set token='abc-123' there.", "state_of_the_art_in_2023_or_so", "1234567890123456789012345", "write a1b2c3d4e5f6a7b8c9d0 x@y.zz"]
    found = {r.doc_id: r for r in personal_data.personal_data_spans(documents(spark, texts)).collect()}
    assert (found[0].base_spans, found[0].spans) == ("", "secret:13:53")
    assert found[9].spans == "secret:11:18"
    assert (found[10].spans, found[11].spans) == ("", "")
    assert (found[12].base_spans, found[12].spans) == ("email:27:33", "secret:6:26,email:27:33")


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var t='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text"
            "<p>Second&#33;<br>line</p><div class=comments><p>Nice!</p></div></article><footer>End</footer></body>")
    assert main_text.main_text(page) == "Head & line\nFirst bold text\nSecond! line"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 5_000 + "deep"), (5, "<a <b")],
                                 "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[2] == found[3] == "" and found[4] == "deep" and len(found) == 5


# Made-up article text and surroundings for page layouts without an article element.
LONG = "The river rose slowly through the night, and by morning the lower fields were under water."
OTHER = "Farmers moved their cattle to the hills while neighbours carried furniture upstairs and waited for news."
STORY = f"<h1>Flood</h1><p>{LONG}</p><p>{OTHER}</p><p>More rain.</p>"
MENU = "<div id=menu><ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul></div>"
AROUND = (f"<div class=sidebar><p>{OTHER}</p></div><div class=user-comments><p>{OTHER}</p></div>"
          f"<div id=footer><p>Copyright. {LONG}</p></div>")


@pytest.mark.parametrize("body", [
    f"{MENU}<div id=content>{STORY}</div>{AROUND}",
    f"{MENU}{STORY}{AROUND}",
    f"{MENU}<div><h1>Flood</h1><div>{STORY[14:]}</div></div>{AROUND}",
    f"<table><tr><td>{MENU}</td><td>{STORY}</td><td class=ads>Buy now</td></tr></table>",
    f"<main><article>{STORY}</article><article class=comment><p>{OTHER} {OTHER}</p></article></main>",
    f"<div class='page no-sidebar'><div class=with-footer>{STORY}</div></div>",
    f"<main style='overflow:hidden'><article class=overflow-hidden aria-hidden=false>{STORY}</article></main>",
    f"<div hidden><p>{OTHER} {LONG}</p></div><div style='color:red; display: none'><p>{OTHER}</p></div>{STORY}",
    f"<form id=form1 method=post><input type=hidden name=state>{MENU}<label>Find</label><div>{STORY}</div>"
    f"<select><option>One</select></form>",
    f"<div>{STORY}</div><form action=/send><p>Write to us.</p><label>Name</label><input name=n></form>",
], ids=["content", "plain", "headline apart", "table", "comment article", "layout names", "not hidden", "hidden",
        "page in a form", "small form"])
def test_main_text_of_layouts(body):
    found = main_text.main_text(f"<html><head><title>Flood</title></head><body class=nav-open>{body}</body></html>")
    assert found.split("\n") == ["Flood", LONG, OTHER, "More rain."]


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    points = np.random.default_rng(1).normal(size=(1_500, 24)).astype(np.float32)
    points[700:900] = points[5]  # many equal vectors: smaller ids come first
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [
        (5_000, None), (5_100, [0.0] * 24), (5_200, [float("nan")] * 24), (5_300, [1.0]), (0, [float(x) for x in points[0]])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("id % 100 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 1_500, 100))
    hits = 0
    for query, part in found.groupby("query_id"):
        distances = np.sqrt(((points.astype(float) - points[query]) ** 2).sum(1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(1_500), distances))[:10]
        hits += len(set(best) & set(part.vec_id))
        assert np.allclose(part.sort_values("rank").score, distances[part.sort_values("rank").vec_id], atol=1e-12)
    assert hits >= 0.9 * 150
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("count", [2, 5, 14])
def test_neighbours_in_small_tables(spark, count):
    points = np.random.default_rng(2).normal(size=(count, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(count), min(10, count - 1))


@pytest.mark.parametrize("size", [384, 768])
@pytest.mark.parametrize("scale", [1, 1e4])
def test_scan_keeps_all_copies_of_a_query(size, scale):
    pick = np.random.default_rng(7)
    rotation = np.linalg.qr(pick.normal(size=(size, size)))[0]
    rows = pick.normal(size=(2_000, size)) * scale
    for _ in range(40):
        rows[:700] = pick.normal(size=size) * scale
        query, row, _ = neighbours.scan_list(rows[:1] @ rotation, rows @ rotation, np.zeros(1))
        assert set(range(700)) <= set(row) and not query.any()


def test_scan_abandons_far_rows_early():
    rows = np.random.default_rng(3).normal(size=(50_000, 64))
    found, full = neighbours.Nearest(np.arange(5), np.full(5, np.inf), 10), 5 * rows.size
    read = 0
    for members in np.array_split(np.arange(len(rows)), 450):
        query, row, numbers = neighbours.scan_list(rows[:5], rows[members], found.worst)
        read += numbers
        for q in range(5):
            near = members[row[query == q]]
            near = near[near != q]
            found.add(q, near, ((rows[near] - rows[q]) ** 2).sum(1))
    assert read < 0.75 * full
    for q in range(5):
        squares = ((rows - rows[q]) ** 2).sum(1)
        assert len(set(squares.argsort()[1:11]) & set(found.ids[q])) >= 9


def test_clustered_vectors_probe_few_lists():
    pick = np.random.default_rng(5)
    spread = pick.normal(size=(6_000, 32))
    clustered = (pick.normal(size=(100, 32)) * 10)[pick.integers(0, 100, 6_000)] + pick.normal(size=(6_000, 32))
    probes = [neighbours.lists_to_probe(rows, neighbours._fit_centroids(rows, 150), 10) for rows in (spread, clustered)]
    assert probes[1] < 15 < probes[0]


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block_bytes):
    files = {"a": [5, 9, 1, 2, 9, 9, 3, 3, 3, 9], "b": [], "c": [1, 2, 3], "d": [9]}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    found = token_files.document_token_counts(spark, str(tmp_path), 9, block_bytes=block_bytes).collect()
    assert sorted((r.path[-1], r.document, r.first_token, r.n_tokens) for r in found) == [
        ("a", 0, 0, 1), ("a", 1, 2, 2), ("a", 2, 5, 0), ("a", 3, 6, 3), ("c", 0, 0, 3), ("d", 0, 0, 0)]


def test_token_files_open_by_uri_or_by_the_callers_function(spark, tmp_path, monkeypatch):
    (tmp_path / "a").write_bytes(np.array([1, 9, 2, 3, 9], "<u2").tobytes())
    asked = []
    monkeypatch.setattr(token_files.pyarrow.fs, "FileSystem", type("Asked", (), {
        "from_uri": staticmethod(lambda uri: asked.append(uri) or (pyarrow.fs.LocalFileSystem(), str(tmp_path / "a")))}))
    for uri in ("s3a://bucket/a", "file:/a", "abfss://box@host/a"):
        token_files.open_by_uri(uri).close()
    assert asked == ["s3://bucket/a", "file:/a", "abfss://box@host/a"]
    found = token_files.document_token_counts(
        spark, str(tmp_path), 9, block_bytes=4, open_file=lambda path: open(path.removeprefix("file:"), "rb"))
    assert sorted((r.document, r.n_tokens) for r in found.collect()) == [(0, 1), (1, 2)]


def test_lexicon_allows_one_edit_and_reads_context():
    matcher = toxicity.LexiconMatcher([("badword", True, 4.0), ("vile", False, 3.0)])
    for word in ("badword", "badwrd", "baddword", "bedword", "vile", "vilest"):
        assert matcher[word], word
    for word in ("badwo", "bdwrd", "vle", "bad", ""):
        assert matcher[word] is None, word
    abuse, quote = (toxicity.context_features(t, matcher) for t in ("you badword", 'he said "you badword"'))
    assert abuse[0] > 0 and abuse[3] == 0 and quote[0] == 0 and quote[3] > 0


def test_lexicon_finds_misspelled_inflected_terms(spark):
    # Made-up documents with an insult in several forms.
    rows = [(f"you {word} number {i}", 1) for i in range(6) for word in ("idiot", "idiots", "idiotic")] + [
        (f"a kind word number {i}", 0) for i in range(18)]
    matcher = toxicity.LexiconMatcher(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")))
    for word in ("idiot", "id1ot", "idiiots", "id1otic", "idot", "idio"):
        assert matcher[word], word
    for word in ("idiosyncratic", "idiomatic", "patriot", "kind"):
        assert matcher[word] is None, word


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    assert docs.count() >= len(found) > 500
    both = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert both >= 0.85 * (found.toxic == 1).sum() and both >= 0.85 * (found.predicted == 1).sum()


def test_toxicity_without_labels_is_undecided(spark):
    model = toxicity.fit_toxicity(documents(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r[0] for r in documents(spark, ODD).select(model.score(F.col("text"))).collect()} == {0.5}
