"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playledger.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    iter_chunks,
    select_id_and_text,
)
from playledger.llm.words import concat_ranges, split_words

SEQUENCE_LENGTH = 2048
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# An encoder clears its word cache once it exceeds this many entries.
CACHED_WORDS = 2_000_000

# Bounds memory use: the tokenizer holds about 100 bytes per token until a call returns.
ENCODE_BATCH_SIZE = 256

# Contains every ASCII whitespace character, to detect whether a tokenizer is whitespace-sensitive.
WHITESPACE_PROBE_TEXT = " One two,  three\tfour\nfive\x0bsix\x0cseven\r\n8 9 "

# Delimits words that are encoded as a single string. It rarely occurs in real text.
SEPARATOR = "\x02"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split after every ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit), with no shuffle. A null or empty text yields one piece containing only
    ``eos_id``. Duplicate rows yield duplicate pieces.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse a broadcast value across tasks, so the encoder cached in it is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)
    limit_arrow_batch_size(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so a thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = broadcast_state.value
        encoder = cache.pop("encoder", None) or TextEncoder(
            Tokenizer.from_str(cache["definition"])
        )
        for chunk in iter_chunks(batches):
            ids, lengths = encoder.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(lengths), eos_id)
            pieces = _pieces(chunk["doc_id"], ids, lengths + 1, max_length)
            yield pa.RecordBatch.from_pydict(pieces, schema)
        cache["encoder"] = encoder

    return select_id_and_text(docs).mapInArrow(tokenize_batches, PIECES_SCHEMA)


class TextEncoder:
    """Encodes texts to token ids, caching them per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        text_ids = self._id_lists([WHITESPACE_PROBE_TEXT])
        word_ids = self._id_lists(WHITESPACE_PROBE_TEXT.split())
        self._separator = self._id_lists([SEPARATOR]).flatten().to_numpy()
        self.by_word = (
            text_ids.flatten().equals(word_ids.flatten()) and len(self._separator) == 1
        )
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            batches = batched(texts.to_pylist(), ENCODE_BATCH_SIZE)
            id_lists = pa.concat_arrays(list(map(self._id_lists, batches)))
            return (
                id_lists.flatten().to_numpy(),
                id_lists.value_lengths().to_numpy().astype(np.int64),
            )
        words = split_words(texts)
        id_lists = self._cached_id_lists(words.distinct).take(words.ids)
        lengths = words.per_text(id_lists.value_lengths().to_numpy())
        return id_lists.flatten().to_numpy(), lengths.astype(np.int64)

    def _forget(self) -> None:
        self._words, self._cached = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _cached_id_lists(self, words: pa.StringArray) -> pa.ListArray:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = batched(uncached.to_numpy(zero_copy_only=False), ENCODE_BATCH_SIZE)
        self._words = pa.concat_arrays([self._words, uncached])
        self._cached = pa.concat_arrays(
            [self._cached, *map(self._id_lists_of_words, batches)]
        )
        return self._cached.take(cache_indices)

    def _id_lists_of_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words as one delimited string, which is twice as fast as encoding them singly."""
        ids = self._id_lists([f" {SEPARATOR} ".join([*words, ""])]).flatten().to_numpy()
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) != len(words):
            return self._id_lists(words)
        offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _id_lists(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> Columns:
    n_pieces = -(-lengths // max_length)
    doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_length, max_length
    )
    parts = np.split(ids.astype("<u4", copy=False), np.cumsum(piece_lengths)[:-1])
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_length,
        "length": piece_lengths,
        "ids": [part.tobytes() for part in parts],
    }
