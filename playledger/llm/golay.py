"""Fuzzy hashing with the perfect (23, 12) Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its 23 one-bit neighbours gives either one codeword or six. Two words within Hamming distance 2
have a neighbour in common, so they share a codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
MAX_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word positions and the 12-bit indices of their nearby codewords."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    positions, pattern_idx = np.nonzero(corrections >= 0)
    return (
        positions,
        (words[positions] ^ corrections[positions, pattern_idx]) >> CHECK_BITS,
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    error_bits = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << CHECK_BITS, MAX_CODEWORDS), -1, np.int32)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_CORRECTION_TABLE = _build_correction_table()
