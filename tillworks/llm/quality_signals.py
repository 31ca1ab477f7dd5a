"""Text quality signals computed with built-in Spark expressions. All are per-row counts, so no shuffle is needed.

Spark interprets lambdas and restarts a regular expression for every match. Per-word work therefore uses compiled
array functions, and characters are counted in the short string left after stripping a-z and spaces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworks.llm.corpus import get_unused_column_name, sanitise_text
from tillworks.llm.words import WORD_PATTERN

NON_SPACE_WHITESPACE = "\t\n\v\f\r"
# Regex character class contents. PLAIN_CHARS is disjoint from the other classes.
PLAIN_CHARS = r"a-z\x20"
SYMBOL_CHARS = r"#*$%&|<>"
UPPERCASE_CHARS = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
NGRAM_SIZE = 5
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)


def with_signals(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a new struct column, `output_col`, holding the SIGNALS of each row's full `text` as longs.

    A null text is treated as empty. `word_chars` counts the code points in words. `n_dup_lines` counts non-blank
    lines that duplicate an earlier line. `n_repeat_words` counts the words covered by 5-grams that occur more than once.
    """
    temp_cols = [
        get_unused_column_name(docs, f"{output_col}_{name}")
        for name in ("text", "words", "rest", "windows")
    ]
    text_col, words_col, stripped_col, ngrams_col = temp_cols
    df = docs.withColumn(text_col, sanitise_text())
    df = df.withColumns(
        {
            words_col: _words(col(text_col)),
            stripped_col: regexp_replace(text_col, f"[{PLAIN_CHARS}]+", ""),
        }
    )
    df = df.withColumn(ngrams_col, _build_ngrams(col(words_col)))
    counts = (
        size(words_col),
        length(concat_ws("", words_col)),
        _count_chars(col(stripped_col), SYMBOL_CHARS),
        _bind_once(
            F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _count_duplicates,
        ),
        _count_repeated_words(col(ngrams_col)),
        _count_chars(col(stripped_col), UPPERCASE_CHARS),
        _count_chars(col(stripped_col), NON_LETTER_PATTERN),
    )
    signals = struct(
        *(count.cast("long").alias(name) for name, count in zip(SIGNALS, counts))
    )
    # Using a generator (explode) stops Spark from inlining the signals into every downstream filter and projection.
    return df.withColumn(output_col, explode(array(signals))).drop(*temp_cols)


def _words(text: Column) -> Column:
    normalised = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), NON_SPACE_WHITESPACE, text
    )
    return array_remove(split(normalised, " "), "")


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _build_ngrams(words: Column) -> Column:
    """Build word n-grams as structs cast to strings. Spaces separate the fields, so distinct n-grams never collide."""
    count = greatest(size(words) - NGRAM_SIZE + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, 1 + offset, count) for offset in range(NGRAM_SIZE))
    ).cast("array<string>")


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams, by sorting to find duplicates and merging their overlapping spans."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry["window"] == get(sorted_ngrams, index - 1)["window"]) | (
                entry["window"] == get(sorted_ngrams, index + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, index: least(pos - get(positions, index - 1), lit(NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        ngrams, lambda ngram, pos: struct(ngram.alias("window"), pos.alias("place"))
    )
    return when(
        _count_duplicates(ngrams) > 0,
        _bind_once(
            _bind_once(sort_array(indexed), find_duplicate_positions),
            count_covered_words,
        ),
    ).otherwise(0)
