"""Cross-entropy difference between a target and a background n-gram model (Moore and Lewis, 2010).

The two models share the target's vocabulary, the n-gram order and the smoothing, and the background
counts are scaled to the size of the target. The n-gram counts cover the whole corpus and stay
distributed: each block of documents sends its local counts to the shard that owns each n-gram (a
request) and receives the corpus totals (a response).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from playledger.llm.frames import Columns, select_id_and_text, map_chunks
from playledger.llm.words import ROLLING_BASE, TokenizedTexts, count_words, split_words
from playledger.operators.joins import lookup_join
from playledger.session import LARGE_ROW_WRITE_OPTIONS, checkpoint_and_measure

# Reserved token ids for document boundaries and out-of-vocabulary words. Vocabulary ids follow.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

# An n-gram's token ids are bit-packed into a 64-bit key, which fits at most three.
ID_BITS = 21
MAX_ORDER = 3

BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 2_000_000
BAND_BLOCKS = 100_000

BLOCKS_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, tokens binary"
)
COUNTS_SCHEMA = "block long, shard int, keys binary, counts binary"
TOTALS_SCHEMA = "block long, shard int, counts binary"
LOSSES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


class DirichletSmoothing(NamedTuple):
    """Parameters for Dirichlet smoothing, with add-one smoothed unigrams as the base case.

    ``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``
    """

    order: int
    prior: float
    vocabulary_size: int
    target_tokens: int
    background_tokens: int


def compute_cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior: float = 500.0,
    min_share: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    band_blocks: int = BAND_BLOCKS,
) -> DataFrame:
    """Score how much more each document resembles the target documents than the whole corpus.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, each model's mean loss in bits per token
    (``target_loss``, ``background_loss``), and their difference ``score``. Lower scores are closer
    to the target. Scoring is leave-one-out: a row's own counts are excluded from both models, so
    target documents have no advantage.

    Texts are lowercased, split on whitespace and terminated with a boundary token, which is the
    only token of a null or empty text. Duplicate rows are counted separately. If there are no
    target documents, every score is 0.

    Args:
        target_ids: The ``doc_id`` values of the in-domain rows of ``docs``.
        min_share: Minimum relative frequency in the target for a word to enter the vocabulary,
            which caps its size at ``1 / min_share``. A word must also occur at least twice. All
            other words map to a single unknown token.
        block_bytes, shard_tokens, band_blocks: Limit memory per task; they do not affect scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    if min_share * ((1 << ID_BITS) - FIRST_WORD) < 1:
        raise ValueError(f"min_share allows more words than {ID_BITS} bits can number")
    if band_blocks < 2:
        raise ValueError("a band needs at least two blocks")
    targets = target_ids.select(
        col("doc_id").cast("long"), lit(True).alias("in_target")
    )
    rows = lookup_join(
        select_id_and_text(docs), targets.distinct(), "doc_id", "left", sparse=True
    )
    rows = rows.fillna({"in_target": False})
    vocabulary = _build_vocabulary(rows.filter("in_target"), min_share)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = map_chunks(
        rows,
        lambda chunk: _encode_chunk(chunk, broadcast_vocabulary.value),
        f"{BLOCKS_SCHEMA}, target_tokens long, background_tokens long",
        chunk_bytes=block_bytes,
    )
    blocks, metrics = checkpoint_and_measure(
        encoded.withColumn("block", monotonically_increasing_id()),
        LARGE_ROW_WRITE_OPTIONS,
        blocks=count("*"),
        target_tokens=coalesce(F.sum("target_tokens"), lit(0)),
        background_tokens=coalesce(F.sum("background_tokens"), lit(0)),
    )
    n_blocks = metrics.pop("blocks")
    smoothing = DirichletSmoothing(order, prior, len(vocabulary) + 2, **metrics)
    n_shards = max(
        math.ceil(smoothing.background_tokens * max(order - 1, 1) / shard_tokens), 1
    )

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, smoothing, n_shards)

    counts = blocks.mapInArrow(
        lambda batches: _count_block_ngrams(batches, order, n_shards), COUNTS_SCHEMA
    )
    totals = _compute_corpus_totals(counts, n_blocks, band_blocks)
    losses = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score, LOSSES_SCHEMA)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _split_lowercase_words(texts: pa.StringArray) -> TokenizedTexts:
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return words._replace(
        distinct=lowercased.dictionary, ids=lowercased.indices.to_numpy()[words.ids]
    )


def _build_vocabulary(target_docs: DataFrame, min_share: float) -> pa.Int64Array:
    """Return the hashes of the vocabulary words in descending order of frequency."""
    counts, metrics = checkpoint_and_measure(
        count_words(
            target_docs.withColumnRenamed("in_target", "label"), _split_lowercase_words
        ).select(xxhash64("word").alias("key"), "count"),
        words=coalesce(F.sum("count"), lit(0)),
    )
    frequent = counts.filter(
        col("count") >= max(2, min_share * metrics["words"])
    ).toArrow()
    ranked = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    return ranked["key"].combine_chunks()


def _encode_chunk(chunk: pa.RecordBatch, vocabulary: pa.Int64Array) -> Columns:
    """Tokenize a chunk of documents and encode it as a single block row."""
    words = _split_lowercase_words(chunk["text"])
    ranks = pc.index_in(pa.array(words.keys()), vocabulary).fill_null(
        UNKNOWN - FIRST_WORD
    )
    token_ids = (ranks.to_numpy() + FIRST_WORD)[words.ids]
    lengths = words.per_text() + 1
    in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": [chunk["doc_id"].to_pylist()],
        "in_target": [in_target],
        "lengths": [lengths],
        "tokens": _encode_varints(
            np.insert(token_ids, np.cumsum(lengths - 1), BOUNDARY),
            np.zeros(1, np.int64),
        ),
        "target_tokens": [lengths[in_target].sum()],
        "background_tokens": [lengths.sum()],
    }


class NgramBlock(NamedTuple):
    """The n-grams of a block of documents, with ``keys`` sorted by shard.

    ``grams[k, i]`` is the index in ``keys`` of the ``(k + 1)``-gram ending at token ``i``. The
    start of each document is padded with boundary tokens.
    """

    keys: np.ndarray
    shards: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray
    in_target: np.ndarray


def _decode_block(
    row: pa.RecordBatch | pa.Table, order: int, n_shards: int
) -> NgramBlock:
    tokens, _ = _decode_varints(row["tokens"])
    lengths, in_target = (
        row[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("lengths", "in_target")
    )
    doc_starts = np.cumsum(lengths) - lengths
    keys_by_order, padding = [tokens], BOUNDARY
    for _ in range(1, order):
        history = np.roll(keys_by_order[-1], 1)
        history[doc_starts] = padding
        keys_by_order.append(history << ID_BITS | tokens)
        padding = padding << ID_BITS | BOUNDARY
    keys, ngram_ids = np.unique(np.concatenate(keys_by_order), return_inverse=True)
    shards = ((keys.view(np.uint64) * ROLLING_BASE >> 32) % n_shards).astype(np.int32)
    shard_order = np.argsort(shards, kind="stable")
    inverse_order = np.empty_like(shard_order)
    inverse_order[shard_order] = np.arange(len(keys))
    ngram_ids = inverse_order[ngram_ids].reshape(order, -1)
    return NgramBlock(
        keys[shard_order], shards[shard_order], ngram_ids, lengths, in_target
    )


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram keys with their target and background counts, one row per block and shard."""
    for batch in batches:
        for row in range(len(batch)):
            block = _decode_block(batch.slice(row, 1), order, n_shards)
            target_ngrams = block.grams[:, np.repeat(block.in_target, block.lengths)]
            counts = np.column_stack(
                [
                    np.bincount(x.ravel(), minlength=len(block.keys))
                    for x in (target_ngrams, block.grams)
                ]
            )
            shards, shard_starts = np.unique(block.shards, return_index=True)
            key_deltas = np.diff(block.keys, prepend=0)
            key_deltas[shard_starts] = block.keys[shard_starts]
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][row], len(shards)),
                    "shard": shards,
                    "keys": _encode_varints(key_deltas, shard_starts),
                    "counts": _encode_varints(counts.ravel(), 2 * shard_starts),
                }
            )


def _compute_corpus_totals(
    requests: DataFrame, n_blocks: int, band_blocks: int
) -> DataFrame:
    """Return the corpus-wide totals for each block's n-grams, in the order requested.

    Every block requests the most frequent n-grams. When that would overload their shards, requests
    are pre-aggregated in bands of blocks, so no group has many more than ``band_blocks`` rows.
    """
    if n_blocks <= band_blocks:
        return requests.groupBy("shard").applyInArrow(_sum_shard_counts, TOTALS_SCHEMA)
    n_bands = math.ceil(n_blocks / band_blocks)
    band = pmod(xxhash64("block"), lit(n_bands))
    bands = requests.withColumn("band", band).groupBy("shard", "band")
    totals = _compute_corpus_totals(
        bands.applyInArrow(_merge_band_requests, COUNTS_SCHEMA), n_bands, band_blocks
    )
    return bands.cogroup(totals.groupBy("shard", "block")).applyInArrow(
        _answer_band, TOTALS_SCHEMA
    )


def _sum_shard_counts(requests: pa.Table) -> pa.Table:
    keys, row_starts = _decode_keys(requests)
    counts = _decode_counts(requests)
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    for model_counts in counts.T:
        model_counts[:] = np.bincount(ngram_ids, model_counts)[ngram_ids]
    return _build_responses(requests, counts, row_starts)


def _merge_band_requests(requests: pa.Table) -> pa.Table:
    """Merge a band's requests to one shard into a single request."""
    keys, ngram_ids = np.unique(_decode_keys(requests)[0], return_inverse=True)
    counts = np.zeros((len(keys), 2), np.int64)
    row_starts = np.zeros(1, np.int64)
    np.add.at(counts, ngram_ids, _decode_counts(requests))
    return pa.table(
        {
            "block": requests["band"][:1],
            "shard": requests["shard"][:1],
            "keys": _encode_varints(np.diff(keys, prepend=0), row_starts),
            "counts": _encode_varints(counts.ravel(), row_starts),
        }
    )


def _answer_band(requests: pa.Table, totals: pa.Table) -> pa.Table:
    """Expand the totals for a band's merged request into one response per block."""
    keys, row_starts = _decode_keys(requests)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    return _build_responses(requests, _decode_counts(totals)[ngram_ids], row_starts)


def _build_responses(
    requests: pa.Table, counts: np.ndarray, row_starts: np.ndarray
) -> pa.Table:
    encoded = _encode_varints(counts.ravel(), 2 * row_starts)
    return requests.select(["block", "shard"]).append_column("counts", encoded)


def _score_block(
    row: pa.Table, responses: pa.Table, smoothing: DirichletSmoothing, n_shards: int
) -> pa.Table:
    block = _decode_block(row, smoothing.order, n_shards)
    target_totals, background_totals = _decode_counts(responses.sort_by("shard")).T
    doc_idx = np.repeat(np.arange(len(block.lengths)), block.lengths)
    in_doc_counts = []
    for ngram_ids in block.grams:
        pair_ids = (
            pa.array(doc_idx * len(block.keys) + ngram_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        in_doc_counts.append(np.bincount(pair_ids)[pair_ids])
    doc_starts = np.cumsum(block.lengths) - block.lengths
    target_size = (smoothing.target_tokens - block.lengths * block.in_target)[doc_idx]

    def compute_mean_loss(
        totals: np.ndarray, n_tokens: int, in_model: np.ndarray
    ) -> np.ndarray:
        scale = (
            target_size / np.maximum(n_tokens - block.lengths * in_model, 1)[doc_idx]
        )
        counts = [
            (totals[ngram_ids] - in_doc_count * in_model[doc_idx]) * scale
            for ngram_ids, in_doc_count in zip(block.grams, in_doc_counts)
        ]
        # Every document ends with a boundary token, so its count equals that of document starts.
        n_documents = counts[0][doc_starts + block.lengths - 1]
        probs = (counts[0] + 1) / (target_size + smoothing.vocabulary_size)
        for lower_order, higher_order in zip(counts, counts[1:]):
            history_counts = np.roll(lower_order, 1)
            history_counts[doc_starts] = n_documents
            probs = (higher_order + smoothing.prior * probs) / (
                history_counts + smoothing.prior
            )
        return np.bincount(doc_idx, -np.log2(probs)) / block.lengths

    in_background = np.ones_like(block.in_target)
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
            "target_loss": compute_mean_loss(
                target_totals, smoothing.target_tokens, block.in_target
            ),
            "background_loss": compute_mean_loss(
                background_totals, smoothing.background_tokens, in_background
            ),
        }
    )


def _encode_varints(values: np.ndarray, row_starts: np.ndarray) -> pa.BinaryArray:
    """Encode ``values`` as varints, starting a new binary row at each index in ``row_starts``.

    Each byte holds seven data bits and a continuation bit. Most deltas and counts fit in one byte.
    """
    sizes = np.ones(len(values), np.int32)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    positions = np.cumsum(sizes) - sizes
    data = np.empty(sizes.sum(), np.uint8)
    offsets = np.append(positions[row_starts], len(data)).astype(np.int32)
    while len(values):
        has_more = values >= 128
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(row_starts), buffers)


def _decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`_encode_varints`, returning the values and each row's start index."""
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    positions = np.flatnonzero(np.append(True, data[:-1] < 128))
    values = (data[positions] & 127).astype(np.int64)
    pending = np.flatnonzero(data[positions] >= 128)
    byte_idx = 1
    while len(pending):
        next_bytes = data[positions[pending] + byte_idx]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_idx
        pending = pending[next_bytes >= 128]
        byte_idx = byte_idx + 1
    sizes = pc.binary_length(encoded).to_numpy()
    return values, np.searchsorted(positions, np.cumsum(sizes) - sizes)


def _decode_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded keys, returning them concatenated along with each row's start index."""
    deltas, row_starts = _decode_varints(rows["keys"])
    deltas[row_starts[1:]] -= np.add.reduceat(deltas, row_starts)[:-1]
    return np.cumsum(deltas), row_starts


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return _decode_varints(rows["counts"])[0].reshape(-1, 2)
