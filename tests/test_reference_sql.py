"""Each table-folder job against its DuckDB reference SQL, on the small tables."""

from __future__ import annotations

import duckdb
import pytest

from lexlink.plans import links as L
from lexlink.plans import titles as T

TABLES = ["title_lines", "delimiter_lines", "stop_words", "prose_lines", "link_lines",
          "league_lines", "league_tokens"]

CASES = {
    "title_count": (T.title_count_from_tables, T.TITLE_TERM_COUNTS_SQL),
    "top_titles": (T.top_titles_from_tables, T.TOP_TEN_TITLE_TOKENS_SQL),
    "top_title_statistics": (T.top_title_statistics_from_tables, T.TOP_TEN_TITLE_SUMMARY_SQL),
    "top_title_lines": (T.top_title_lines_from_tables, T.TOP_TEN_TITLE_LINES_SQL),
    "title_corpus_summary": (T.title_corpus_summary_from_tables, T.TITLE_CORPUS_PROFILE_SQL),
    "top_words": (T.top_words_from_tables, T.TOP_TEN_PROSE_WORDS_SQL),
    "top_words_statistics": (T.top_words_statistics_from_tables, T.TOP_TEN_PROSE_SUMMARY_SQL),
    "prose_word_count": (T.prose_word_count_from_tables, T.PROSE_WORD_COUNTS_SQL),
    "tokenize_titles": (T.tokenize_titles_from_tables, T.TITLE_TOKEN_POSITIONS_SQL),
    "normalize_tokens": (T.normalize_tokens_from_tables, T.NORMALIZED_TITLE_TOKEN_POSITIONS_SQL),
    "drop_stopwords": (T.drop_stopwords_from_tables, T.NON_STOP_TITLE_TOKEN_POSITIONS_SQL),
    "tokenize_prose": (T.tokenize_prose_from_tables, T.PROSE_TOKEN_POSITIONS_SQL),
    "drop_common_words": (T.drop_common_words_from_tables, T.PROSE_UNCOMMON_TOKEN_POSITIONS_SQL),
    "count_tokens": (T.count_tokens_from_tables, T.TITLE_TOKEN_COUNTS_NO_STOP_SQL),
    "stopword_hit_counts": (T.stopword_hit_counts_from_tables, T.STOPWORD_HITS_SQL),
    "top_n_tokens": (T.top_n_tokens_from_tables, T.TOP_HUNDRED_TITLE_TOKENS_SQL),
    "sort_by_count": (T.sort_by_count_from_tables, T.TITLE_COUNTS_BY_COUNT_SQL),
    "sort_by_key": (T.sort_by_key_from_tables, T.TITLE_COUNTS_BY_TOKEN_SQL),
    "summarize_counts": (T.summarize_counts_from_tables, T.TITLE_COUNT_SUMMARY_SQL),
    "counts_sum": (T.counts_sum_from_tables, T.TITLE_COUNT_TOTAL_SQL),
    "counts_min_max": (T.counts_min_max_from_tables, T.TITLE_COUNT_MIN_MAX_SQL),
    "counts_mean": (T.counts_mean_from_tables, T.TITLE_COUNT_MEAN_SQL),
    "counts_range": (T.counts_range_from_tables, T.TITLE_COUNT_RANGE_SQL),
    "counts_variance": (T.counts_variance_from_tables, T.TOP_TEN_TITLE_VARIANCE_SQL),
    "parse_adjacency_int": (L.parse_adjacency_int_from_tables, L.ACCEPTED_ADJACENCY_SQL),
    "parse_adjacency_str": (L.parse_adjacency_str_from_tables, L.ACCEPTED_ADJACENCY_STR_SQL),
    "reject_link_lines": (L.reject_link_lines_from_tables, L.REJECTED_LINK_ROWS_SQL),
    "explode_links": (L.explode_links_from_tables, L.LINK_PAIRS_SQL),
    "link_contributions": (L.link_contributions_from_tables, L.LINK_MARKS_SQL),
    "in_degree": (L.in_degree_from_tables, L.PAGE_IN_DEGREES_SQL),
    "in_degree_str": (L.in_degree_str_from_tables, L.PAGE_IN_DEGREES_STR_SQL),
    "out_degree": (L.out_degree_from_tables, L.SOURCE_OUT_DEGREES_SQL),
    "keep_unlinked": (L.keep_unlinked_from_tables, L.UNLINKED_TEXT_PAGES_SQL),
    "keep_linked": (L.keep_linked_from_tables, L.LINKED_PAGES_SQL),
    "orphan_pages": (L.orphan_pages_from_tables, L.ORPHAN_PAGES_SQL),
    "top_popular_links": (L.top_popular_links_from_tables, L.TOP_TEN_LINKED_PAGES_SQL),
    "top_n_pages": (L.top_n_pages_from_tables, L.TOP_HUNDRED_LINKED_PAGES_SQL),
    "ordinal_rank_int": (L.ordinal_rank_int_from_tables, L.PAGE_DEGREE_RANKS_SQL),
    "ordinal_rank_str": (L.ordinal_rank_str_from_tables, L.PAGE_DEGREE_RANKS_STR_SQL),
    "in_degree_histogram": (L.in_degree_histogram_from_tables, L.IN_DEGREE_HISTOGRAM_SQL),
    "link_graph_summary": (L.link_graph_summary_from_tables, L.LINK_GRAPH_PROFILE_SQL),
    "keep_league_sources": (L.keep_league_sources_from_tables, L.MEMBER_ROWS_SQL),
    "league_popularity": (L.league_popularity_from_tables, L.MEMBER_IN_DEGREES_SQL),
    "league_popularity_str": (L.league_popularity_str_from_tables, L.MEMBER_IN_DEGREES_STR_SQL),
    "league_rank_int": (L.league_rank_int_from_tables, L.MEMBER_TARGET_RANKS_SQL),
    "league_rank_str": (L.league_rank_str_from_tables, L.MEMBER_TARGET_RANKS_STR_SQL),
    "top_league_targets": (L.top_league_targets_from_tables, L.TOP_TEN_MEMBER_TARGETS_SQL),
    "league_member_rank": (L.league_member_rank_from_tables, L.MEMBER_DEGREE_RANKS_SQL),
    "league_member_rank_str": (L.league_member_rank_str_from_tables,
                               L.MEMBER_DEGREE_RANKS_STR_SQL),
    "read_league_lines": (L.read_league_lines_from_tables, L.LEAGUE_TEXT_IDS_SQL),
    "read_league_tokens": (L.read_league_tokens_from_tables, L.LEAGUE_IDS_SQL),
}


def canonical(values):
    out = []
    for row in values:
        out.append(tuple(tuple(v) if isinstance(v, list) else
                         (round(v, 6) if isinstance(v, float) else v) for v in row))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = canonical(tuple(r) for r in job(spark, folder).collect())
    assert got == canonical(duck.sql(sql).fetchall())
