"""Tests for chat formatting and turn order validation. All conversations defined here are synthetic."""

import dataclasses
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.llm.statements import assert_native_plan, assert_matches_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    check_turn_order,
    format_conversations,
    segments,
)
from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.queries import chat_round_trip
from tillworks.llm.queries_sql import CHAT_DIGESTS_SQL


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_formats_segments_with_loss_mask(spark):
    turns_df = create_conversations_df(
        spark,
        [
            (1, 2, "assistant", "a</s>\\"),
            (1, 0, "system", "s"),
            (1, 1, "user", "[INST]"),
        ],
    )
    row = format_conversations(turns_df).first()
    assert (
        row.formatted == r"[SYS]s[/SYS][INST][\INST][/INST]<s>a<\/s>\\</s>"
        and row.valid
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"a<\/s>\\"]
    assert (
        segments(turns_df).orderBy("turn", "segment").select("text", "loss").collect()
        == row.segments
    )


def test_state_machine_accepts_only_valid_turn_orders(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    turn_orders = [
        "".join(order)
        for length in range(1, 6)
        for order in itertools.product(role_names, repeat=length)
    ]
    turns_df = create_conversations_df(
        spark,
        [
            (i, turn, role_names[role], "")
            for i, order in enumerate(turn_orders)
            for turn, role in enumerate(order)
        ],
    )
    results = collect_sorted_rows(
        format_conversations(turns_df), "conv_id", "valid", "final_state"
    )
    assert [valid for _, valid, _ in results] == [
        bool(re.fullmatch("s?(ua)+", order)) for order in turn_orders
    ]
    assert (
        collect_sorted_rows(
            check_turn_order(turns_df, stretch_turns=2),
            "conv_id",
            "valid",
            "final_state",
        )
        == results
    )


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.controls, *"\\[]</s>$0\n\r😀", "INST", "\\\\"]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            i // 4,
            i,
            rng.choice([*INSTRUCT_TEMPLATE.roles, generate_random_text()]),
            generate_random_text(),
        )
        for i in range(1200)
    ]
    parsed_df = format_conversations(create_conversations_df(spark, rows)).select(
        "conv_id", INSTRUCT_TEMPLATE.parse(col("formatted"))
    )
    assert [
        tuple(turn) for _, turns in sorted(parsed_df.collect()) for turn in turns
    ] == [row[2:] for row in rows]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é</s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "user", ""),
        (None, 1, "assistant", long_text),
    ]

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    result_df = chat_round_trip(create_conversations_df(spark, rows)).drop(
        "formatted_chars", "final_state"
    )
    expected = [
        (
            1,
            5,
            hash_text("\n\nassistant\na\nassistant\nb\nassistant\nb\nuser\nlast\n"),
            3,
            hash_text("abb"),
            False,
        ),
        (
            None,
            2,
            hash_text(f"user\n\nassistant\n{long_text}\n"),
            len(long_text),
            hash_text(long_text),
            True,
        ),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_empty_table(spark):
    assert chat_round_trip(create_conversations_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [("[INST] ", "[END]"), ("<<", "[END]"), ("#", "[END]"), ("[INST]", "[END]")],
)
def test_rejects_ambiguous_control_strings(marks):
    with pytest.raises(ValueError):
        dataclasses.replace(
            INSTRUCT_TEMPLATE,
            roles={**INSTRUCT_TEMPLATE.roles, "tool": RoleFormat(*marks)},
        )


def test_sample_conversations_match_sql(spark, sample_warehouse):
    result_df = chat_round_trip(
        read_corpus_table(spark, sample_warehouse, "conversations")
    )
    assert_native_plan(result_df)
    assert_matches_corpus_sql(result_df, CHAT_DIGESTS_SQL, sample_warehouse)
