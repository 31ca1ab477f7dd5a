import itertools
import struct
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillworks.llm.patched_blocks import BLOCK_VALUES, PatchedBlocks
from tillworks.llm.queries import token_file_index
from tillworks.llm.token_files import read_token_files, write_token_files

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": np.zeros(0, np.int64),
    "single": np.array([7]),
    "constant": np.full(700, 49_407),
    "full range": np.append(RNG.integers(0, 2**32, 1000), [0, 2**32 - 1]),
    "heavy tail": np.minimum(RNG.zipf(1.3, 100_000), 2**32 - 1),
}


@pytest.mark.parametrize("percentile", [1, 90, 100])
@pytest.mark.parametrize("name", SEQUENCES)
def test_any_range_round_trips(name, percentile):
    values = SEQUENCES[name]
    blocks = PatchedBlocks.pack(values, percentile)
    for start, end in [
        (0, len(values)),
        (len(values) // 3, len(values) // 2),
        (len(values), len(values)),
    ]:
        assert blocks.unpack(start, end).tolist() == values[start:end].tolist()


def test_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_VALUES) % 8
    values[[5, 200]] = 1000 + (77 << 3), 1001 + (9 << 3)
    blocks = PatchedBlocks.pack(values)
    assert (blocks.minima.tolist(), blocks.block_starts.tolist()) == ([1000], [0, 3])
    assert (blocks.exception_positions.tolist(), blocks.exception_highs.tolist()) == (
        [5, 200],
        [77, 9],
    )


def test_edge_case_documents_round_trip_across_multiple_files(
    spark, library, tmp_path, as_if_large
):
    extra_rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(160, 100, -1)]
    output_dir = write_token_files(
        create_edge_case_documents_df(spark, extra_rows),
        2,
        str(tmp_path / "token files"),
        file_tokens=100,
    )
    (tmp_path / "token files" / "tokens-of-a-lost-task.bin").write_bytes(
        b"made up, and not listed"
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in EDGE_CASE_TEXTS + extra_rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in expected),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.start for row in rows] == list(
        itertools.accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), 2, output_dir)


def test_empty_table(spark):
    assert read_token_files(
        spark, write_token_files(create_documents_df(spark, []), 2)
    ).isEmpty()


def test_sample_index(spark, sample_warehouse, sample_texts, library):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts):
        token_ids = library.encode(text, add_special_tokens=False).ids + [2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_same_rows(token_file_index(spark, sample_warehouse).collect(), expected)
