"""Queries that run each operator with production settings on the full tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, when

from playledger.llm import language, mixing, sharding, toxicity
from playledger.llm.collisions import find_near_duplicate_vectors
from playledger.llm.cross_entropy import compute_cross_entropy_difference
from playledger.llm.packing import pack_sequences
from playledger.llm.pieces import tokenize_and_split, get_tokenizer_path
from playledger.llm.repetition import COUNT_COLUMNS, evaluate_repetition
from playledger.llm.simhash import find_near_duplicates
from playledger.llm.templates import extract_main_text
from playledger.operators.joins import lookup_join
from playledger.session import new_scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8

# Duplicate texts come from many sources, so excluding the source keeps them in the same shard.
SHARD_DIMENSIONS = ("lang", "n_chars")

# Mixture targets: low-quality text in any language gets a fixed weight. The rest is split among
# languages in proportion to their size raised to the exponent, which upsamples the smaller ones.
LOW_QUALITY_DOMAIN = "low_quality"
LOW_QUALITY_WEIGHT = 0.02
LANGUAGE_SAMPLING_EXPONENT = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality; lower scores are more similar."""
    high_quality = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return compute_cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "weight",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of similar byte size and return a manifest of the contents."""
    docs = read_table(spark, data_dir, "documents")
    tree = sharding.fit_kd_tree(docs, SHARD_DIMENSIONS, shards=NUM_SHARDS)
    return sharding.write_shards(
        docs, tree, new_scratch_folder(spark, "shards")
    ).select(
        "doc_id",
        sharding.document_size_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = evaluate_repetition(read_table(spark, data_dir, "documents"))
    leading_cols = ["doc_id", *COUNT_COLUMNS, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, sampling rate and copy count in a corpus-sized mixture."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_mixture(docs, labels, budget_share=1.0, max_rate=4.0)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(docs, get_tokenizer_path(TOKENIZER_FILENAME))
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sample_mixture(
    docs: DataFrame, labels: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Sample ``docs`` to the standard mixture, learning the domains from the labelled documents."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    quality_labels = (
        labels.groupBy(doc_id).agg(F.min("quality").alias("quality")).dropna()
    )
    labelled_docs = lookup_join(
        docs.select(doc_id, "text", "lang"), quality_labels, "doc_id", sparse=True
    )
    domain = when(col("quality") == 0, LOW_QUALITY_DOMAIN).otherwise(col("lang"))
    classifier = mixing.fit_domain_classifier(
        labelled_docs.withColumn("domain", domain)
    )

    shares = dict(zip(classifier.domains, classifier.token_shares))
    smoothed = {
        name: share**LANGUAGE_SAMPLING_EXPONENT
        for name, share in shares.items()
        if name != LOW_QUALITY_DOMAIN
    }
    targets = {
        name: (1 - LOW_QUALITY_WEIGHT) * x / sum(smoothed.values())
        for name, x in smoothed.items()
    }
    posteriors = mixing.predict_domain_posteriors(docs, classifier)
    rates = mixing.fit_sampling_rates(
        posteriors,
        targets | {LOW_QUALITY_DOMAIN: LOW_QUALITY_WEIGHT},
        budget_share,
        max_rate,
    )
    return mixing.sample_copy_counts(rates)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
