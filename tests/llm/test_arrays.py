import bisect
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tillworks.llm import elias_fano, integer_tables
from tillworks.llm.array_files import mmap_arrays, write_arrays
from tillworks.llm.arrays import pack_bits, read_bits, unpack_bits
from tillworks.llm.tasks import rebatch_by_group
from tillworks.llm.words import WordSpans

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("width", [1, 2, 7, 16, 31, 32, 33, 56])
def test_bit_fields_round_trip(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 150)
    packed = pack_bits(values, width)
    assert unpack_bits(packed, width)[:150].tolist() == values.tolist()
    assert (
        read_bits(
            np.append(packed, np.zeros(8, np.uint8)), np.arange(150), width
        ).tolist()
        == values.tolist()
    )


@hypothesis_settings
@given(
    st.lists(
        st.none()
        | st.text(st.sampled_from("aAZ[é \t\n\r\x0b\x0c\x00\x1c\xa0"))
        | st.text(min_size=60)
    )
)
def test_word_spans_match_reference_and_hash_consistently(texts):
    words = WordSpans.of(pa.array(texts, pa.string()), lower=True)
    expected = [split_words(text, lower=True) for text in texts]
    actual = words.strings(np.arange(len(words.starts))).to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    words = ["a" * length + "b" + "a" * (99 - length) for length in range(100)] + [
        "\0" * length for length in range(1, 99)
    ]
    assert len(set(WordSpans.of(pa.array([" ".join(words)])).hashes())) == len(words)


@hypothesis_settings
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**50)),
    st.lists(st.integers(0, 60) | st.integers(0, 2**52)),
)
def test_elias_fano_access_and_successor(values, targets):
    values, targets = sorted(values), np.array(targets + values, np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded[np.arange(len(encoded))].tolist() == values
    for start, end in ((0, len(values)), (len(values) // 3, len(values) // 2)):
        actual = encoded.successor(
            targets, np.full(len(targets), start), np.full(len(targets), end)
        )
        assert actual.tolist() == [
            bisect.bisect_left(values, target, start, end) for target in targets
        ]


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 8, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 10.2


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2) | st.integers(0, 2**38)] * 3, st.integers(1, 9))
    )
)
def test_integer_tables_round_trip_and_sum_by_key(entries):
    table = np.array(entries, np.int64).reshape(-1, 4).T
    assert (
        integer_tables.decompress(integer_tables.compress(table)).tolist()
        == table.tolist()
    )
    expected = Counter()
    for *key, count in entries:
        expected[tuple(key)] += count
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(integer_tables, "MIN_MERGE_ENTRIES", 2)
        sums = integer_tables.sum_by_key(np.array_split(table, 4, axis=1), fields=4)
    assert [tuple(entry) for entry in sums.T] == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_groups_are_not_split_between_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [4])]
    groups = [
        np.split(batch["key"].to_numpy(), bounds[1:-1])
        for batch, bounds in rebatch_by_group(batches, "key")
    ]
    assert [group.tolist() for batch_groups in groups for group in batch_groups] == [
        [1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]


def test_array_writes_are_idempotent_and_mmap_is_read_only(tmp_path):
    uri = (tmp_path / "a b.bin").as_uri()
    arrays = {"odd": np.arange(3, dtype=np.uint8), "none": np.zeros(0), "x": np.ones(2)}
    write_arrays(uri, arrays)
    write_arrays(uri, arrays)
    mapped = mmap_arrays(uri)
    assert {name: array.tolist() for name, array in mapped.items()} == {
        "odd": [0, 1, 2],
        "none": [],
        "x": [1, 1],
    }
    assert not mapped["x"].flags.writeable and [
        file.name for file in tmp_path.iterdir()
    ] == ["a b.bin"]
