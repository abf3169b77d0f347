"""Text encoding with a given tokenizer, with a fast path for tokenizers that encode each word independently."""

import struct
from collections.abc import Sequence
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.arrays import sizes_to_bounds, stable_argsort
from tickloom.llm.tables import WHITE_SPACE
from tickloom.llm.texts import as_bytes

MEMORY_BYTES = 48 << 20

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PROBE_TEXT = "It's 12  3\n\nnew York,\tof the  (end).  a \u0301!! " + " ".join(
    f"a{mark}b" for mark in punctuation
)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to token ids, without adding special tokens.

    If a tokenizer drops whitespace and never merges a letter with the punctuation after it, each piece between those
    boundaries has the same ids in any context. Each distinct piece is then encoded once and cached, up to
    ``MEMORY_BYTES``. A piece with only Latin letters goes directly to the tokenizer's model, using the normalizer's and
    pre-tokenizer's precomputed output for each letter. A probe text checks these assumptions; if they do not hold, the
    encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._known = pa.schema(
            {"piece": pa.string(), "ids": pa.large_binary()}
        ).empty_table()

        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = dict.fromkeys(WHITE_SPACE, _SPACE) | dict.fromkeys(
            ascii_letters, _LETTER
        )
        char_classes |= {
            mark: _MARK for mark in punctuation if mark not in added_token_chars
        }
        self._kinds = bytes(char_classes.get(chr(byte), _OTHER) for byte in range(256))
        normalized_letters = {
            letter: parts[0]
            for letter in _LATIN_LETTERS
            if len(parts := self._spell(letter)) == 1
        }
        self._letters = frozenset(normalized_letters)
        self._spellings = str.maketrans(normalized_letters)

        probe = [f"{_PROBE_TEXT} {''.join(normalized_letters)}".encode()]
        self._piecewise = np.array_equal(
            self._by_piece(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's bounds within them."""
        return (self._by_piece if self._piecewise else self._whole)(as_bytes(texts))

    def _spell(self, letter: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _ids(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text.decode()) for text in texts]
        return np.frombuffer(b"".join(encoded), "<u4"), sizes_to_bounds(
            np.array([len(ids) // 4 for ids in encoded])
        )

    def _ids_of_piece(self, piece: str) -> bytes:
        if self._letters.issuperset(piece):
            return _pack_token_ids(
                [token.id for token in self._tokenize(piece.translate(self._spellings))]
            )
        return self._ids(piece)

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids, encoding cache misses. If the cache is full, evict all other pieces."""
        match_indices = pc.index_in(self._known["piece"], distinct_pieces)
        hits = self._known.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        uncached_pieces = distinct_pieces.take(miss_indices)
        ids = [
            self._ids_of_piece(piece)
            for piece in uncached_pieces.to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table([uncached_pieces, ids], schema=self._known.schema)
        entries = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._known = (
            entries
            if self._known.nbytes > MEMORY_BYTES
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            entries["ids"]
            .combine_chunks()
            .take(stable_argsort(np.concatenate([hit_indices, miss_indices])))
        )

    def _pieces(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts, returning the dictionary-encoded pieces and each text's bounds within them."""
        byte_classes = np.frombuffer(
            b"\n".join([b"", *texts]).translate(self._kinds), np.uint8
        )
        previous = byte_classes[:-1]
        current = byte_classes[1:]
        starts = np.flatnonzero(
            ((previous == _SPACE) | (previous == _LETTER) & (current == _MARK))[
                current != _SPACE
            ]
        )
        stripped = [text.translate(None, WHITE_SPACE.encode()) for text in texts]
        text_bounds = sizes_to_bounds(np.array([len(text) for text in stripped]))
        offsets = np.concatenate([starts, text_bounds[-1:]], dtype=np.int32)
        pieces = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(b"".join(stripped))
        )
        return pieces.dictionary_encode(), np.searchsorted(starts, text_bounds)

    def _by_piece(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_bounds = self._pieces(texts)
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(ids) + 1)[piece_bounds] // 4
        return np.frombuffer(data or b"", "<u4", bounds[-1]), bounds
