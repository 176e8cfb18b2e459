"""Main-text extraction from web pages using per-host majority voting.

Scoring a page in isolation is unreliable: a long column of teasers can outscore a short article.
Since a site uses few templates, each page votes for the path of its best container, with numbers
and incidental class names stripped. A second pass then extracts each page at its host's winning
paths. Votes are aggregated before the shuffle, so a dominant host does not cause skew. A host may
have any number of winning paths, since each page is joined only to those that match its own
containers. Within a winning path, a container whose text is constant across articles is treated
as host boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firstlook.functions.columns import quoted_col
from firstlook.llm.batches import Kernel, map_column, rebatch, sanitize_text
from firstlook.llm.page_outline import make_page_parser
from firstlook.lookups import LookupTable
from firstlook.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGES_PER_BATCH = 256
# Boilerplate has at least this many articles per distinct text and a mean share below this limit.
_ARTICLES_PER_TEXT, _BOILERPLATE_SHARE = 3, 0.5
_PAGE_VOTE_SCHEMA = """path string, article long,
    contenders array<struct<checksum: long, digest: long, share: double>>, empty array<long>"""
_MIN_VOTES = 2


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _compute_page_votes(pages: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute ``PageOutline.ballot`` for each page with a non-null host."""

    def make_kernel() -> Kernel:
        parse = make_page_parser()
        return lambda texts: list(
            zip(*(parse(text).ballot() for text in texts.to_pylist()))
        )

    return map_column(
        pages.dropna(subset="host"),
        F.col("html"),
        keep_cols,
        _PAGE_VOTE_SCHEMA,
        make_kernel,
    )


def _with_checksum(paths: DataFrame) -> DataFrame:
    return paths.withColumn("checksum", F.crc32(F.col("path").cast("binary")))


def _aggregate_path_stats(page_votes: DataFrame) -> DataFrame:
    """Return ``(host, checksum, contests, boilerplate)`` for each path of each host.

    ``contests`` counts the pages with text at the path, and ``boilerplate`` flags repeated text.
    """
    article = F.when(F.isnotnull("digest"), F.col("article"))
    n_texts, n_articles = (
        F.approx_count_distinct(col, 0.1) for col in ("digest", article)
    )
    has_low_share = F.avg("share") < _BOILERPLATE_SHARE
    is_boilerplate = has_low_share & (n_articles >= _ARTICLES_PER_TEXT * n_texts)
    return (
        page_votes.select("host", "article", F.inline("contenders"))
        .groupBy("host", "checksum")
        .agg(F.count("*").alias("contests"), is_boilerplate.alias("boilerplate"))
    )


def _select_winning_paths(
    page_votes: DataFrame, path_stats: DataFrame, min_votes: int = _MIN_VOTES
) -> DataFrame:
    votes = F.col("votes")
    pages_with_text = F.col("contests")
    vote_counts = page_votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return (
        _with_checksum(vote_counts.filter(votes >= min_votes))
        .join(path_stats, ["host", "checksum"])
        .filter(2 * votes > pages_with_text)
        .select("host", "path", "votes", (votes / (pages_with_text + 2)).alias("share"))
    )


def learn_host_paths(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    *,
    min_votes: int = _MIN_VOTES,
) -> DataFrame:
    """Return ``(host, path, votes, share)`` for each host's winning content paths.

    A path needs at least ``min_votes`` and a majority among the pages where it has text, so each
    of a host's templates gets its own winner. ``share`` is the vote fraction, smoothed to
    down-weight small counts. Pages without text or without a host do not vote.
    """
    host_pages = pages.select(
        extract_host(quoted_col(url)).alias("host"), sanitize_text(html).alias("html")
    )
    page_votes = materialize(_compute_page_votes(host_pages, ["host"]))
    return _select_winning_paths(
        page_votes, _aggregate_path_stats(page_votes), min_votes
    )


def _build_extraction_hints(
    page_votes: DataFrame, winning_paths: DataFrame | None
) -> DataFrame:
    """Return per-page extraction hints as ``(host, page, paths, skipped, copies)``.

    ``paths`` lists the winning paths by descending share, and ``skipped`` the boilerplate
    checksums. A page is omitted if its own best path ranks first and it has nothing to skip. Hash
    collisions can only add a winning path that the page lacks, which matches nothing.
    """
    join_keys = ["host", "checksum"]
    path_stats = materialize(_aggregate_path_stats(page_votes))
    winning_paths = _with_checksum(
        _select_winning_paths(page_votes, path_stats)
        if winning_paths is None
        else winning_paths
    )
    path_rules = winning_paths.join(path_stats.filter("boilerplate"), join_keys, "full")
    pages_with_path = F.greatest("contests", F.col("votes") / F.col("share"))
    checksum = F.explode(F.concat("contenders.checksum", "empty")).alias("checksum")
    page_paths = page_votes.select(
        "host", "page", F.col("path").alias("best"), checksum
    )
    ranked_path = F.when(F.isnotnull("path"), F.struct(-F.col("share"), "path"))
    return (
        LookupTable(path_rules, join_keys, pages_with_path)
        .attach(page_paths, F.col("page"))
        .dropna("all", subset=["path", "boilerplate"])
        .groupBy("host", "page")
        .agg(
            F.sort_array(F.collect_set(ranked_path))["path"].alias("paths"),
            F.collect_set(F.when(F.col("boilerplate"), F.col("checksum"))).alias(
                "skipped"
            ),
            (F.count("*") / F.size(F.collect_set("checksum"))).alias("copies"),
            F.collect_set(F.coalesce("best", F.lit(""))).alias("best"),
        )
        .filter((F.slice("paths", 1, 1) != F.col("best")) | (F.size("skipped") > 0))
        .drop("best")
    )


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Extract the main text of each page and return ``(page_id, url, text, path)``.

    ``paths`` is the output of ``learn_host_paths``; if omitted, it is learned from ``pages``.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads,
    forms, scripts and reader comments are excluded. A page with no host, or no text at its host's
    paths, falls back to its own best container, unless its article container exists but is empty.
    Null or empty HTML yields empty text and a null path. Even a very large page is parsed in full
    by a single task. Duplicate rows all vote and are all returned, other columns are ignored, and
    empty input returns an empty result.
    """
    input_df = pages.select(
        quoted_col(key).alias("page_id"),
        quoted_col(url).alias("url"),
        sanitize_text(html).alias("html"),
    )
    # Keys may be null or duplicated, so identify each page by a hash of the whole row.
    key_exprs = {
        "host": extract_host(F.col("url")),
        "page": F.xxhash64(*input_df.columns),
    }
    keyed_pages = input_df.withColumns(key_exprs)
    join_keys = list(key_exprs)
    page_votes = materialize(_compute_page_votes(keyed_pages, join_keys))
    with_hints = LookupTable(
        _build_extraction_hints(page_votes, paths), join_keys, F.col("copies")
    ).attach(keyed_pages, F.col("page_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = make_page_parser()
        for batch in rebatch(batches, _PAGES_PER_BATCH):
            outlines = (parse(page.as_py()) for page in batch["html"])
            inputs = zip(
                outlines, batch["paths"].to_pylist(), batch["skipped"].to_pylist()
            )
            texts, used_paths = zip(
                *(
                    outline.main_text(winning_paths or (), skipped or ())
                    for outline, winning_paths, skipped in inputs
                )
            )
            result = batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )
            yield result.append_column("path", pa.array(used_paths, pa.string()))

    added_fields = [StructField(name, StringType()) for name in ("text", "path")]
    schema = StructType([*input_df.schema.fields[:2], *added_fields]).toNullable()
    return with_hints.select(*input_df.columns, "paths", "skipped").mapInArrow(
        extract, schema
    )
