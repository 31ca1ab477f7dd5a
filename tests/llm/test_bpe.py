import hashlib
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_same_rows
from tillworks.llm import tokenizer
from tillworks.llm.bpe import decode_documents, encode_in_chunks, encode_documents
from tillworks.llm.corpus import stored
from tillworks.llm.queries import bpe_round_trip
from tillworks.llm.tokenizer import ColumnTokenizer

FRAGMENTS = [
    *"abe' \n\t!1.É漢😀ΣİA\x01\xa0",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "e\u0301",
    "\u0316",
    "the",
    "\u1100\u1161",
]


def generate_adversarial_texts():
    """Generate synthetic texts whose tokenization depends on context far beyond any chunk boundary."""
    rng = random.Random(0)
    patterns = (
        "a",
        "ab",
        "the",
        "'s",
        "!'s",
        " ",
        "=",
        "<|endoftext|>",
        "漢字",
        "hahah",
    )
    return [
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(900))) for _ in range(40)),
        *(pattern * (1501 // len(pattern)) for pattern in patterns),
        "a" + "\u0316" * 900 + "\u0301 b",
        "x" + " " * 900 + "y",
        generate_text(1, 300).replace(" ", "").replace(".", ""),
        "",
    ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("leaf_chars", [37, 400, 10_000])
def test_chunked_encoding_matches_reference_tokenizer(vocabulary, leaf_chars):
    path = get_tokenizer_path(vocabulary)
    texts = generate_adversarial_texts()
    reference = Tokenizer.from_file(path)
    column_tokenizer = ColumnTokenizer.load(path)
    ids, bounds = encode_in_chunks(column_tokenizer, pa.array(texts), leaf_chars)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected
    assert column_tokenizer.decode(ids, bounds).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_small_word_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizer, "MEMO_IDS", 300)
    column_tokenizer = ColumnTokenizer.load()
    for seed in range(12):
        text = generate_text(seed, 80, vocabulary=150)
        assert (
            column_tokenizer.encode(pa.array([text]))[0].tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_encodes_edge_cases_with_long_texts_split_across_tasks(spark, library):
    extra_texts = [
        (20, generate_text(20, 900)),
        (20, generate_text(20, 900)),
        (20, generate_text(21, 900)),
        (None, generate_text(20, 900)),
    ]
    encoded_df = encode_documents(
        create_edge_case_documents_df(spark, extra_texts),
        decode=True,
        leaf_chars=2000,
        task_chars=5000,
    )
    encodings = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_TEXTS + extra_texts
    ]
    expected = [
        (doc_id, len(ids), ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encodings
    ]
    assert_same_rows(encoded_df.collect(), expected)


def test_keep_order_preserves_row_order_with_long_texts(spark, library):
    docs = stored(
        create_documents_df(
            spark,
            [(i % 5, generate_text(i % 5, 20 + 300 * (i % 5))) for i in range(15)],
        )
    )
    encoded_df = encode_documents(
        docs, keep_order=True, leaf_chars=2000, task_chars=5000
    )
    expected = [
        (row.doc_id, library.encode(row.text, add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    assert [(row.doc_id, row.ids) for row in encoded_df.collect()] == expected


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, [3306, None, 10**6, -1, 49407]), (2, None), (None, [])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert_same_rows(
        decoded_df.collect(), [(1, "hello</w> <|endoftext|>"), (2, ""), (None, "")]
    )


def test_empty_table(spark):
    assert encode_documents(create_documents_df(spark, [])).isEmpty()


def test_sample_digests_match_reference_tokenizer(
    spark, sample_warehouse, sample_texts, library
):
    def compute_digests(ids):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(library.encode(text, add_special_tokens=False).ids))
        for doc_id, text in sample_texts
    ]
    assert_same_rows(bpe_round_trip(spark, sample_warehouse).collect(), expected)
