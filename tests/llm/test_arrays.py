"""Test the executor-side array routines and indexes against plain Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.arrays import factorize_keys, stable_argsort, rebatch_by_key
from tickloom.llm.bits import BitVector
from tickloom.llm.run_length_index import RunLengthIndex
from tickloom.llm.texts import concat_texts, hash_ranges, iter_chunks
from tickloom.llm.wavelet import WaveletMatrix

fast_settings = settings(max_examples=60, deadline=None, database=None)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab" * 20]), min_size=1
).map(b"".join)


@fast_settings
@given(st.lists(st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)))
def test_sorts_and_factorizes_keys_differing_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    uniques, codes = factorize_keys(keys)
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


@fast_settings
@given(st.lists(st.binary(min_size=1, max_size=20) | repetitive_bytes, min_size=1))
def test_range_hashes_match_iff_contents_are_equal(words):
    buffer, offsets = concat_texts(words * 2)
    hashes = hash_ranges(buffer, offsets[:-1], offsets[1:] - 1).tolist()
    assert len(set(hashes)) == len(set(zip(words * 2, hashes))) == len(set(words))


@fast_settings
@given(st.lists(st.integers(0, 12), min_size=1), st.integers(1, 9), st.integers(1, 200))
def test_rebatching_preserves_rows_and_key_groups(keys, batch_rows, chunk_size):
    table = pa.table({"key": sorted(keys), "text": ["x" * key for key in keys]})
    chunks = list(rebatch_by_key(table.to_batches(batch_rows), "key", chunk_size))
    assert (
        pa.concat_tables(chunks)
        == table
        == pa.concat_tables(iter_chunks(table.to_batches(batch_rows), chunk_size))
    )
    assert sum(len(chunk["key"].unique()) for chunk in chunks) == len(set(keys))


def test_bit_vector_rank_and_select_across_directory_blocks():
    bits = np.random.default_rng(0).random(64 * 3000) < 0.7
    vector = BitVector.of(bits)
    assert (vector.unpack() == bits).all()
    assert (vector.rank(1, np.arange(1, len(bits) + 1)) == np.cumsum(bits)).all()
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert (vector.select(bit, np.arange(len(positions))) == positions).all()


@fast_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 70_000), min_size=1, max_size=400))
def test_wavelet_matrix_queries_match_source_sequence(values):
    matrix = WaveletMatrix.of(np.array(values))
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(len(values))).tolist()
        == values
    )
    for token in {*values[:3], 6}:
        assert matrix.count(token) == values.count(token)
        assert matrix.occurrences(token).tolist() == [
            pos for pos, value in enumerate(values) if value == token
        ]


@fast_settings
@given(repetitive_bytes, st.integers(1, 30))
def test_matching_statistics_point_to_preceding_sorted_suffix(text, limit):
    index = RunLengthIndex(np.frombuffer(text, np.uint8))
    suffix_array = sorted(range(len(text) + 1), key=lambda pos: text[pos:])
    sources, lengths = index.matching_statistics(limit)
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        matches = [
            left == right
            for left, right in zip(text[prev_pos : prev_pos + limit], text[pos:])
        ]
        assert (sources[pos], lengths[pos]) == (
            prev_pos,
            [*matches, False].index(False),
        )
    eligible = np.arange(len(text)) <= len(text) - limit
    expected = [
        bool(eligible[pos]) and text.find(text[pos : pos + limit]) < pos
        for pos in range(len(text))
    ]
    assert index.repeats(limit, eligible).tolist() == expected


def test_repeated_text_adds_few_runs():
    text = np.random.default_rng(0).integers(97, 123, 500).astype(np.uint8)
    assert RunLengthIndex(np.tile(text, 50)).runs <= RunLengthIndex(text).runs + 5
