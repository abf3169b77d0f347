"""Canonicalize texts into templates: numbers, names and units become typed slots, and other words are preserved."""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds
from tickloom.llm.texts import (
    as_bytes,
    concat_texts,
    find_tokens,
    hash_ranges,
    lag_within_text,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money. Plurals ending in -s also match.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen percent degree
""".split()
UNIT_SYMBOLS = "mm cm km ft mph kph mg kg oz lb lbs ml sec min hr hrs usd eur".split()

# English words that often start a sentence or question, so capitalisation does not indicate a name.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate determine each every find for from given he her his how i if in is
    it its let my no now of on she so solve suppose that the their then there these they this to we what when where
    which while who why with you
""".split()

_ALPHANUMERIC_BYTE_CLASSES = bytes(
    1 if byte > 127 or chr(byte).isalpha() else 2 if chr(byte).isdigit() else 0
    for byte in range(256)
)
# The UTF-8 encodings of U+0080-00BF, U+2000-2BFF and U+3000-303F: spaces, punctuation and symbols.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80-\xaf].|\xe3\x80.", re.DOTALL)


class CanonicalTexts(NamedTuple):
    """Texts encoded as sequences of symbols, each representing one or more tokens.

    Attributes:
        symbols: The word hash or slot type of each symbol.
        values: The hash of each slot's value, or 0 for a word.
        tokens: The token offsets that delimit each symbol.
        bounds: The symbol offsets that delimit each text.
    """

    symbols: np.ndarray
    values: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def windows(self, widths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with its sliding-window hashes, including windows that cross text boundaries."""
        hashes = np.zeros(len(self.symbols) + 1, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = (hashes[:-1] + self.symbols[width - 1 :]) * GOLDEN_RATIO_64
            if width in widths:
                yield width, hashes


def _classify_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token type and case-insensitive hash of each word."""
    lowercased = pc.utf8_lower(words)

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(vocabulary: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(lowercased, pa.array(vocabulary, lowercased.type)))

    is_number = to_mask(pc.utf8_is_decimal(words)) | is_in(NUMBER_WORDS)
    is_unit = is_in([*UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES), *UNIT_SYMBOLS])
    is_name = to_mask(pc.utf8_is_title(words)) & ~is_in(SENTENCE_STARTERS)
    bounds = sizes_to_bounds(pc.binary_length(lowercased).to_numpy())
    hashes = hash_ranges(b"".join(as_bytes(lowercased)), bounds[:-1], bounds[1:])
    return (
        np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD).astype(
            np.uint8
        ),
        hashes,
    )


def canonicalize_texts(texts: pa.ChunkedArray) -> tuple[CanonicalTexts, CanonicalTexts]:
    """Return the literal and template encodings. Tokens are runs of letters or of digits; punctuation is dropped.

    A name is a capitalised word that is not a common sentence starter. Consecutive numbers or names at most one
    character apart, as in ``1,250.5`` or ``Mary Ann``, are merged into a single slot.
    """
    joined, text_bounds = concat_texts(
        _MULTIBYTE_PUNCTUATION.sub(b" ", text) for text in as_bytes(texts)
    )
    starts, ends, bounds = find_tokens(joined, text_bounds, _ALPHANUMERIC_BYTE_CLASSES)
    token_bytes = joined.translate(
        None, bytes(byte for byte in range(256) if not _ALPHANUMERIC_BYTE_CLASSES[byte])
    )
    words = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(sizes_to_bounds(ends - starts)),
        pa.py_buffer(token_bytes),
    )
    encoded = words.dictionary_encode()
    kinds, hashes = (
        values[encoded.indices.to_numpy()]
        for values in _classify_words(encoded.dictionary)
    )
    literal = CanonicalTexts(
        hashes, np.zeros_like(hashes), np.arange(len(hashes) + 1), bounds
    )

    continues_run = (kinds == lag_within_text(kinds, bounds, WORD)) & (
        starts - lag_within_text(ends, bounds, 0) <= 1
    )
    symbol_starts = np.flatnonzero(
        ~(continues_run & ((kinds == NUMBER) | (kinds == NAME)))
    )
    token_bounds = np.append(symbol_starts, len(kinds))
    is_slot = kinds[symbol_starts] != WORD
    value_hashes = np.diff(
        np.cumulative_sum(hashes, include_initial=True)[token_bounds]
    )
    symbols = np.where(is_slot, kinds[symbol_starts], value_hashes)
    return literal, CanonicalTexts(
        symbols,
        value_hashes * is_slot,
        token_bounds,
        np.searchsorted(symbol_starts, bounds),
    )
