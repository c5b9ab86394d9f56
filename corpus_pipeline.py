"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last return the retained documents with their columns unchanged. Every stage returns
an empty output for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.llm import language, mixing, queries, repetition, simhash
from playledger.session import checkpoint

# Sampling is without replacement, so the mixture must be smaller than its input to reach the
# target weights.
MIXTURE_SHARE = 0.6


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return repetition.drop_repetitive(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain's token share matches its target weight."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return mixing.replicate_documents(
        docs, queries.sample_mixture(docs, labels, MIXTURE_SHARE, max_rate=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_originals),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
