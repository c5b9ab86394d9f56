"""Extract the main text of web pages by removing each site's template (Gibson et al., 2005).

Every element's subtree is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed. Boilerplate that varies between pages, such as comments and rotating
ads, does not recur; the ``article`` module detects it by its markup or position in the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    size,
    trim,
    when,
    xxhash64,
)

from playledger.llm.article import main_blocks
from playledger.llm.frames import Columns, map_chunks, sanitize_text
from playledger.llm.outline import Outline, outline_page
from playledger.operators.joins import lookup_join, skew_join
from playledger.session import checkpoint

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.01,
    min_article_pages: int = 10,
    min_article_share: float = 0.9,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` from each row's full ``html``.

    The text is the remaining blocks in page order, one per line, with character references decoded
    and whitespace collapsed. It is empty for a null or empty page. Pages without a host have no
    template. Exact duplicate pages are counted once, but every input row gets an output row.

    Args:
        min_pages, min_share: The minimum number and fraction of a host's pages on which a subtree
            must appear to count as template.
        min_article_pages, min_article_share: The same thresholds inside the article, where a
            paragraph shared by only some pages is a quotation or a copy, and is kept.
    """
    host = regexp_extract(lower(trim(sanitize_text("url"))), HOST_PATTERN, 1).alias(
        "host"
    )
    df = pages.select(col("page_id").cast("long"), "url", host, sanitize_text("html"))
    df = df.withColumn("page", xxhash64("host", "html"))
    hashed = map_chunks(
        df.filter(col("host") != "").select("page", "host", "html"),
        _hash_subtrees,
        "page long, host string, subtrees array<long>",
        column="html",
    )
    hashed = checkpoint(hashed.withColumn("host", xxhash64("host")).distinct())
    occurrences = hashed.select("page", "host", explode("subtrees").alias("subtree"))

    def is_frequent(min_count: int, min_fraction: float) -> Column:
        return col("count") >= greatest(
            lit(min_count), min_fraction * col("host_pages")
        )

    counts = (
        occurrences.groupBy("host", "subtree").count().filter(col("count") >= min_pages)
    )
    host_page_counts = hashed.groupBy("host").agg(count("*").alias("host_pages"))
    templates = (
        skew_join(counts, host_page_counts, "host")
        .filter(is_frequent(min_pages, min_share))
        .select(
            "subtree",
            is_frequent(min_article_pages, min_article_share).alias("everywhere"),
        )
    )
    page_templates = (
        lookup_join(occurrences.drop("host"), templates, "subtree")
        .groupBy("page")
        .agg(
            collect_list("subtree").alias("recurring"),
            collect_list(when(col("everywhere"), col("subtree"))).alias("everywhere"),
        )
    )
    array_bytes = 8 * (size("recurring") + size("everywhere") + 4)
    return map_chunks(
        lookup_join(df, page_templates, "page", "left", variable_bytes=array_bytes),
        _extract_chunk_text,
        "page_id long, url string, text string, n_template_blocks long",
        column="html",
    )


def _parse_outlines(chunk: pa.RecordBatch) -> Iterator[Outline]:
    return map(outline_page, chunk["html"].to_pylist(), chunk["host"].to_pylist())


def _hash_subtrees(chunk: pa.RecordBatch) -> Columns:
    subtrees = [
        sorted(
            {
                element.subtree_hash
                for element in page.elements
                if element.end > element.first
            }
        )
        for page in _parse_outlines(chunk)
    ]
    return {"page": chunk["page"], "host": chunk["host"], "subtrees": subtrees}


def _extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
    recurring_hashes, sitewide_hashes = (
        (set(hashes or ()) for hashes in chunk[name].to_pylist())
        for name in ("recurring", "everywhere")
    )
    results = list(
        map(main_blocks, _parse_outlines(chunk), recurring_hashes, sitewide_hashes)
    )
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": ["\n".join(blocks) for blocks, _ in results],
        "n_template_blocks": [n_deleted for _, n_deleted in results],
    }
