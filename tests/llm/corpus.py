"""Small test corpora. All texts, pages and vectors in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.llm.frames import ddl_to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row score label count key word node shard slot copies rate tokens fingerprint component_id kept
    length offset host page id weight upper cut in_target n_links lang_pred
""".split()


def create_df_from_rows(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl).coalesce(2)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    rows = (
        (doc_id, text, lang, f"source {doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ne ri to lu sa mi ko ve da"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, odd whitespace and a duplicate."""
    duplicate_row = (7, generate_text(7, 40), "en", "web", 250)
    return [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\r\n\x0b\x0c", "en", None, 6),
        (4, "12 + 34 = 46", None, "web", 12),
        (5, generate_text(5, 60_000), "en", "books", None),
        (6, "Ünï CÖDE 😀 İx\x1fy é\x00 <|endoftext|> " + "q" * 3_000, "de", "web", 9),
        duplicate_row,
        duplicate_row,
        (-8, generate_text(8, 30), "de", "web", 180),
        (None, generate_text(9, 30), "en", "web", 180),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_df_from_rows(spark, DOCUMENTS_SCHEMA, edge_case_rows())
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    return {row[key]: row for row in collect_records(df)}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
