"""lexlink: term-frequency and in-link analysis as composable Spark DataFrame jobs.

Two families of work:

* text: tokenize lines at a delimiter set, normalize, drop stop words, count
  terms, pick and summarize the most frequent ones;
* links: parse ``src: dst dst ...`` adjacency lines, count in-links, find
  orphan pages, and rank pages by the links they receive from a league.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scan and fuses
the per-row work into whole-stage code.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
