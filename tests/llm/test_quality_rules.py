import math
import unicodedata
from collections import Counter

from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.llm.statements import (
    assert_native_plan,
    assert_matches_corpus_sql,
    get_physical_plan,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm.quality_rules import (
    Rule,
    apply_rules,
    calibrate_cutoffs,
    drop_rejected,
)
from tillworks.llm.quality_signals import with_signals
from tillworks.llm.queries import quality_verdicts
from tillworks.llm.queries_sql import TEXT_SIGNALS_SQL

SYMBOL_RULES = [Rule("symbols", "n_symbols", "n_words", (0.1, 0.3, 0.5, 0.7))]


def cutoffs(spark, *rows):
    return spark.createDataFrame(
        list(rows), "stratum string, rule string, cutoff double"
    )


def generate_text_with_symbols(seed, symbol_count):
    """Return ten synthetic words followed by `symbol_count` symbols to lower the text quality."""
    return generate_text(seed, 10) + "#" * symbol_count


def compute_expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
        not base_failed,
    )


def test_computes_signals_for_edge_case_documents(spark):
    ngram = "a b c d e"
    boundary_texts = [
        "a a a a a",
        "a a a a a a",
        "x\n\n \nx\nx \r\nx\n \n<#>",
        *(f"{ngram} {generate_text(1, n)}\n{ngram}" for n in (39, 40)),
    ]
    extra_rows = list(
        enumerate(
            boundary_texts
            + [generate_text(seed, 80, vocabulary=3) for seed in range(20)],
            100,
        )
    )
    verdicts_df = apply_rules(
        create_edge_case_documents_df(spark, extra_rows), cutoffs(spark)
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [
        (doc_id, "clash", *compute_expected_signals(text))
        for doc_id, text in EDGE_CASE_TEXTS + extra_rows
    ]
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "doc_id", "verdict", *columns), expected
    )


def test_repeated_ngrams_respect_punctuation_and_word_boundaries(spark):
    texts = [
        "a, b c d e x a b c d e",
        "a , b c d x a, , b c d",
        "ab c d e f x a bc d e f",
        "{a b c d e} a b c d e",
    ]
    texts += ["null , {} , null\tnull\v,\f{}\r,\nnull"]
    signals_df = with_signals(
        create_documents_df(spark, list(enumerate(texts))), "found"
    ).select("doc_id", "found.*")
    assert_same_rows(
        collect_sorted_rows(signals_df, "doc_id", "n_repeat_words"),
        [(0, 0), (1, 0), (2, 0), (3, 0), (4, 10)],
    )


def test_signals_use_unicode_categories_and_preserve_input_columns(spark):
    def count_capitals_and_non_letters(text):
        categories = [unicodedata.category(char) for char in "".join(split_words(text))]
        return categories.count("Lu"), sum(
            category[0] not in "LM" for category in categories
        )

    docs_df = create_edge_case_documents_df(spark).withColumns(
        {f"found_{name}": lit("clash") for name in ("text", "words")}
    )
    signals_df = with_signals(docs_df, "found")
    assert signals_df.columns == [*docs_df.columns, "found"]
    assert_native_plan(signals_df)
    actual = signals_df.select(
        "doc_id", "found_words", "found.n_capitals", "found.n_non_letters"
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, "clash", *count_capitals_and_non_letters(text))
            for doc_id, text in EDGE_CASE_TEXTS
        ],
    )


def test_calibration_selects_only_statistically_significant_cutoffs_per_stratum(spark):
    # Symbol counts of the good documents. Each stratum also has 30 bad documents with 2, 4 or 6 symbols.
    good_symbol_counts = {
        "clean": [0] * 100,
        None: [0] * 97 + [2] * 3,
        "mixed": [0] * 96 + [2] * 4,
        "few": [0] * 20,
    }
    rows = [
        (lang, symbol_count, 1)
        for lang in good_symbol_counts
        for symbol_count in good_symbol_counts[lang]
    ]
    rows += [
        (lang, symbol_count, 0)
        for lang in good_symbol_counts
        for symbol_count in [2, 4, 6] * 10
    ]
    texts = [
        (doc_id, generate_text_with_symbols(doc_id, row[1]))
        for doc_id, row in enumerate(rows)
    ]
    docs_df = create_documents_df(spark, texts * 2, lang=lambda doc_id: rows[doc_id][0])
    labels_df = spark.createDataFrame(
        [(doc_id, row[2]) for doc_id, row in enumerate(rows)] * 2,
        "doc_id long, quality int",
    )
    cutoffs_df = calibrate_cutoffs(
        docs_df, labels_df, rules=SYMBOL_RULES, max_false_rejection=0.1, confidence=0.95
    )

    def binomial_cdf(count):
        return sum(
            math.comb(100, k) * 0.1**k * 0.9 ** (100 - k) for k in range(count + 1)
        )

    assert binomial_cdf(3) <= 0.05 / 4 < binomial_cdf(4) <= 0.05
    expected = [
        ("clean", 0.1, 0, 30, binomial_cdf(0)),
        (None, 0.1, 3, 30, binomial_cdf(3)),
        ("mixed", 0.3, 0, 20, binomial_cdf(0)),
    ]
    assert_same_rows(
        collect_sorted_rows(
            cutoffs_df, "stratum", "cutoff", "good_rejected", "bad_rejected", "p_value"
        ),
        expected,
    )


def test_cutoffs_apply_per_stratum_and_values_at_cutoff_pass(spark):
    texts = [
        (doc_id, generate_text_with_symbols(doc_id, 3 + doc_id % 2))
        for doc_id in range(6)
    ]
    docs_df = create_documents_df(
        spark, texts, lang=lambda doc_id: ["en", None, "fr"][doc_id // 2]
    )
    verdicts_df = apply_rules(
        docs_df, cutoffs(spark, ("en", "symbols", 0.3), (None, "symbols", 0.1))
    )
    assert collect_sorted_rows(
        verdicts_df.filter(~col("kept")), "doc_id", "failed_rules"
    ) == [(i, ["symbols"]) for i in (1, 2, 3)]


def test_drop_rejected_preserves_columns_and_computes_signals_once(spark):
    docs_df = create_edge_case_documents_df(spark)
    filtered_df = drop_rejected(
        docs_df,
        calibrate_cutoffs(
            docs_df,
            spark.createDataFrame(
                [(7, 1), (None, 0), (8, None)], "doc_id long, quality int"
            ),
        ),
    )
    assert (
        filtered_df.columns == docs_df.columns
        and get_physical_plan(filtered_df).count("Generate") == 1
    )
    assert_same_rows(
        collect_sorted_rows(filtered_df, "doc_id", "text"),
        [row for row in EDGE_CASE_TEXTS if compute_expected_signals(row[1])[-1]],
    )


def test_apply_rules_accepts_precomputed_signals_without_text(spark):
    docs_df = create_edge_case_documents_df(
        spark, [(100, generate_text_with_symbols(1, 4))]
    )
    cutoffs_df = cutoffs(spark, ("en", "symbols", 0.3))
    verdicts_df = apply_rules(
        with_signals(docs_df, "found").drop("text"), cutoffs_df, measured="found"
    )
    columns = ("doc_id", "n_words", "base_failed", "kept")
    assert_same_rows(
        collect_sorted_rows(verdicts_df, *columns),
        collect_sorted_rows(apply_rules(docs_df, cutoffs_df), *columns),
    )


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [])
    assert apply_rules(
        docs_df,
        calibrate_cutoffs(
            docs_df, spark.createDataFrame([], "doc_id long, quality int")
        ),
    ).isEmpty()


def test_sample_verdicts(spark, sample_warehouse):
    verdicts_df = quality_verdicts(spark, sample_warehouse)
    assert_native_plan(verdicts_df)
    assert_matches_corpus_sql(verdicts_df, TEXT_SIGNALS_SQL, sample_warehouse)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_warehouse}/labels.parquet"), "doc_id"
    )
    rejected_counts = Counter(
        row.quality
        for row in labelled_df.filter("NOT kept AND NOT base_failed").collect()
    )
    assert rejected_counts[0] >= 10 and rejected_counts[1] <= 2
