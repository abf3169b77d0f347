"""Hashed token and n-gram features for the quality classifier."""

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import combine_hashes
from tickloom.llm.tables import WHITE_SPACE
from tickloom.llm.texts import (
    as_bytes,
    concat_texts,
    find_tokens,
    hash_ranges,
    lag_within_text,
)

_START, _ECHO = 1, 2
_TOKEN_BYTE_CLASSES = bytes(
    0 if chr(byte) in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


def tokenize_and_hash(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and punctuation runs, and the token offsets of the texts.

    A token is replaced with a repetition marker (``_ECHO``) if it ends the same bigram as the token two positions
    earlier. This lets the models distinguish repetitive text from prose regardless of which word is repeated.
    """
    buffer, text_offsets = concat_texts(as_bytes(texts))
    starts, ends, offsets = find_tokens(buffer, text_offsets, _TOKEN_BYTE_CLASSES)
    tokens = hash_ranges(buffer.lower(), starts, ends)
    is_repeat = tokens == lag_within_text(
        lag_within_text(tokens, offsets, _START), offsets, _START
    )
    tokens[is_repeat & lag_within_text(is_repeat, offsets, False)] = _ECHO
    return tokens, offsets


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, buckets)``."""
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def ngram_buckets(tokens: np.ndarray, offsets: np.ndarray, buckets: int) -> np.ndarray:
    """Return each token's unigram and bigram bucket indices as a two-row array."""
    return hash_to_bucket(
        np.stack(
            [tokens, combine_hashes(lag_within_text(tokens, offsets, _START), tokens)]
        ),
        buckets,
    )
