"""Group each host's pages into small cohorts and extract their text with a wrapper induced per cohort."""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from spintally.llm.extraction.dom import parse_page
from spintally.llm.extraction.wrapper import Wrapper
from spintally.llm.tables import join_by_size, materialize_with_size, coalesce_empty
from spintally.llm.urls import url_host

# Each host is hash-partitioned into enough cohorts to keep the average cohort within both limits.
COHORT_PAGES = 48
COHORT_BYTES = 16 * 1024 * 1024


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row of ``pages``.

    The text has one line per block, in document order. Every page is parsed in full and used to induce its cohort's
    wrapper, so hosts of any size are distributed across the cluster. If a page is the only one on its host, or its
    URL is null or has no host, extraction uses only its own markup and text lengths. Null or empty HTML yields empty
    text. Duplicate rows and null ids each get a result, extra columns are ignored, and empty input yields no rows.
    """
    html = coalesce_empty("html").cast("binary").alias("html")
    with_host = pages.select(
        col("page_id").cast("long"), "url", url_host("url").alias("host"), html
    )
    cohort_count = ceil(
        greatest(count("*") / cohort_pages, F.sum(length("html")) / COHORT_BYTES)
    )
    large_hosts = (
        with_host.groupBy("host")
        .agg(cohort_count.alias("cohorts"))
        .filter(col("cohorts") > 1)
    )

    page_hash = xxhash64("page_id", "url", "html")
    cohort = when(col("host") == "", page_hash).otherwise(
        pmod(page_hash, coalesce("cohorts", lit(1)))
    )
    assigned = join_by_size(
        with_host, materialize_with_size(large_hosts, "large-hosts"), "host", "left"
    )
    assigned = assigned.select("page_id", "url", "host", cohort.alias("cohort"), "html")
    cohorts = assigned.mapInArrow(_compress_html, assigned.schema).groupBy(
        "host", "cohort"
    )
    extracted = cohorts.applyInArrow(
        _extract_cohort, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _compress_html(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the HTML before its single shuffle and sort. This uses less disk than the shuffle codec alone."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = pa.array(
            [compress(html.as_buffer()) for html in batch["html"]], batch["html"].type
        )
        yield batch.set_column(batch.schema.get_field_index("html"), "html", compressed)


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by(
        [(column, "ascending") for column in ("page_id", "url", "html")]
    )
    decompress = zstandard.ZstdDecompressor().decompress
    trees = [
        parse_page(decompress(compressed).decode(errors="replace"))
        for compressed in cohort["html"].to_pylist()
    ]
    texts = pa.array(map(Wrapper(trees).extract, trees), cohort["url"].type)
    return cohort.select(["page_id", "url"]).append_column("text", texts)
