"""Main text extraction from web pages, using content paths selected by per-host voting."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm.html_page import Page, ContentLocator
from feedmetrics.llm.tables import read_corpus_table, sanitize_text
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.sources.workspace import checkpoint, distribute_package

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

_LOCATOR_TYPE = pa.struct({"path": pa.string(), "marks": pa.list_(pa.string())})


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract each page's article, returning page_id, url, text and n_chars for every input row.

    Uses the first matching path that `rank_content_paths` returns for the page's host. If none
    matches, or the url has no host, falls back to the page's highest-scoring container. Either way,
    menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null html, or a page without an article, yields an empty string. An
    unterminated tag or comment consumes the rest of the page, as in a browser.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, paths: pa.Array, marks: pa.Array) -> pa.Array:
        rows = zip(htmls, paths.to_pylist(), marks.to_pylist())
        texts = (
            Page(h.as_py()).main_text([*map(ContentLocator, p or (), m or ())])
            for h, p, m in rows
        )
        return pa.array(texts, pa.string())

    host_paths = rank_content_paths(pages, min_votes, min_share)
    return (
        join_lookup(_with_hosts(pages), host_paths, ["host"], "left")
        .select("page_id", "url", extract_text("html", "paths", "marks").alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def rank_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each `host` with its content `paths`, ordered by descending vote count, then by path.

    Every page with text votes for the path of its best container, built from tags and classes with
    page-specific parts removed. A path needs at least `min_votes` and `min_share` of its host's
    votes, so a host may have several layouts but never more than 1 / `min_share`.

    For each path, `marks` lists the classes shared by over half of the pages that voted for it.
    They distinguish the article from siblings that differ only by a number, as in col-8 and col-4.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    distribute_package(pages.sparkSession)

    @F.arrow_udf("struct<path: string, marks: array<string>>")
    def locate_content(htmls: pa.Array) -> pa.Array:
        containers = (Page(html.as_py()).best_container() for html in htmls)
        return pa.array(
            [c.place if c else (None, []) for c in containers], _LOCATOR_TYPE
        )

    locators = (
        _with_hosts(pages)
        .filter("host != ''")
        .select("host", locate_content("html").alias("at"))
    )
    vote_counts = checkpoint(_count_votes(locators))

    path_votes = vote_counts.filter(F.col("path").isNotNull()).selectExpr(
        "host", "key", "count AS votes"
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    top_paths = join_lookup(path_votes, host_totals, ["host"]).filter(
        F.col("votes") / F.col("turnout") >= min_share
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path", "marks")))
    return (
        join_lookup(
            vote_counts.filter(F.col("count") >= min_votes), top_paths, ["host", "key"]
        )
        .filter(2 * F.col("count") > F.col("votes"))
        .groupBy("host", "key", "votes")
        .agg(
            F.max("path").alias("path"),
            F.sort_array(F.collect_list("mark")).alias("marks"),
        )
        .groupBy("host")
        .agg(ranked["path"].alias("paths"), ranked["marks"].alias("marks"))
    )


def _count_votes(locators: DataFrame) -> DataFrame:
    """Count pages per host for each `path` and for each `mark` on that path.

    Mark rows reference their path by its hash, `key`. A deeply nested page has a long path with a
    mark for every segment, so repeating the path in each row would be quadratic in page size.
    """
    null_string = F.lit(None).cast("string")
    mark_entries = F.transform(
        "at.marks", lambda m: F.struct(null_string.alias("path"), m.alias("mark"))
    )
    path_entry = F.struct(F.col("at.path").alias("path"), null_string.alias("mark"))
    return (
        locators.withColumn("key", F.xxhash64("at.path"))
        .select("host", "key", F.inline(F.array_append(mark_entries, path_entry)))
        .groupBy("host", "key", "path", "mark")
        .count()
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
