"""Quality filters with a statistical bound on the false rejection rate, using only built-in Spark functions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). The candidate cutoffs are fixed before
any label is seen, so all labelled documents serve as a holdout set. A cutoff is certified for a stratum if
an exact binomial test shows that its false rejection rate is within the rule's risk budget. The cutoffs of
one rule are nested, so they form a fixed-sequence test; a Bonferroni correction covers rules and strata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from tillworks.llm.corpus import get_unused_column_name, get_majority_labels, stored
from tillworks.llm.quality_signals import SIGNALS, with_signals
from tillworks.operators.sizing import broadcast_if_small

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose `count` / `per` ratio exceeds a cutoff. `risk_weight` sets its share of the risk budget."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]
    risk_weight: float = 1.0

    def value(self, signals: Column) -> Column:
        return signals[self.count] / greatest(signals[self.per], lit(1))


DEFAULT_RULES = (
    Rule(
        "symbols",
        "n_symbols",
        "n_words",
        (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 1.0, 2.0),
        risk_weight=6,
    ),
    Rule("repeated_lines", "n_dup_lines", "n_words", (0.01, 0.02, 0.05, 0.1, 0.2, 0.4)),
    Rule(
        "long_words",
        "word_chars",
        "n_words",
        (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 40.0),
    ),
    Rule("capitals", "n_capitals", "word_chars", (0.2, 0.3, 0.4, 0.5, 0.7, 0.9)),
    Rule(
        "non_letters",
        "n_non_letters",
        "word_chars",
        (0.2, 0.25, 0.3, 0.4, 0.5, 0.7, 0.9),
    ),
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    measured: str | None = None,
) -> DataFrame:
    """Calibrate a cutoff for each stratum and rule from `labels` (doc_id, quality).

    Returns (stratum, rule, cutoff, n_good, good_rejected, bad_rejected, p_value).

    With probability `confidence`, the selected cutoffs together reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. This assumes that the labelled documents
    are a random sample. Each rule gets the certified cutoff with the fewest misclassifications, with ties going
    to the highest cutoff. A rule gets no cutoff if there are too few labels, or if it would reject at least as
    many good documents as bad ones.

    All labelled documents are used, after deduplication. Conflicting labels are resolved by majority vote, and
    null is its own stratum. If `measured` names a column precomputed by `with_signals`, `text` is not required.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
        )
    counts = stored(
        _count_rejections(
            _get_labelled_signals(docs, labels, stratum, measured),
            rules,
            max_false_rejection,
        )
    )
    tests = counts.select("stratum", "rule", "risk", "n_good").distinct()
    alpha = (1 - confidence) / max(1, tests.count())
    significant = _binomial_tails(tests).filter(col("p_value") <= alpha)
    certified = counts.join(significant, ["stratum", "rule", "good_rejected"])
    gain = col("bad_rejected") - col("good_rejected")
    rank_window = Window.partitionBy("stratum", "rule").orderBy(
        gain.desc(), desc("cutoff")
    )
    selected = (
        certified.filter(gain > 0)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
    )
    metric_cols = ["n_good", "good_rejected", "bad_rejected", "p_value"]
    return stored(
        selected.select(
            col("stratum.name").alias("stratum"), "rule", "cutoff", *metric_cols
        )
    )


def apply_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    measured: str | None = None,
) -> DataFrame:
    """Add the SIGNALS, `base_failed`, `failed_rules` and `kept` columns to `docs`, overwriting any that exist.

    The base rules reject texts with fewer than 10 words, including null or empty ones, and texts with over 20% of
    their words in repeated n-grams. A value equal to a cutoff passes. A stratum without cutoffs uses only the base
    rules. Each row is evaluated independently on its full text, so duplicates and null ids need no special handling.
    See `calibrate_cutoffs` for `measured`.
    """
    evaluated, result_col = _evaluate_rules(docs, cutoffs, stratum, rules, measured)
    output_cols = (*SIGNALS, "base_failed", "failed_rules", "kept")
    return evaluated.withColumns(
        {name: col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def drop_rejected(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Filter `docs` to the rows that `apply_rules` marks as `kept`, leaving the columns unchanged."""
    evaluated, result_col = _evaluate_rules(docs, cutoffs, stratum, rules)
    return evaluated.filter(col(result_col)["kept"]).drop(result_col)


def _with_signals_column(
    docs: DataFrame, output_col: str, measured: str | None
) -> DataFrame:
    return (
        docs.withColumn(output_col, col(measured))
        if measured
        else with_signals(docs, output_col)
    )


def _fails_base_rules(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _evaluate_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum: str,
    rules: Sequence[Rule],
    measured: str | None = None,
) -> tuple[DataFrame, str]:
    """Add a struct column of signals and rule results to `docs`, and return the DataFrame and the column's name."""
    cutoffs_col = get_unused_column_name(docs, "limits")
    result_col = get_unused_column_name(docs, "verdict")
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    by_stratum = broadcast_if_small(
        cutoffs.groupBy("stratum").agg(by_rule).select(struct("*").alias(cutoffs_col))
    )
    df = _with_signals_column(docs, result_col, measured)
    df = df.join(
        by_stratum,
        col(stratum).cast("string").eqNullSafe(col(cutoffs_col)["stratum"]),
        "left",
    )
    signals = col(result_col)
    cutoff_map = col(cutoffs_col)["cutoffs"]
    violations = (
        when(rule.value(signals) > cutoff_map[rule.name], rule.name) for rule in rules
    )
    failed_rules = array_compact(array(*violations))
    result = signals.withField("base_failed", _fails_base_rules(signals)).withField(
        "failed_rules", failed_rules
    )
    result = result.withField(
        "kept", ~_fails_base_rules(signals) & (size(failed_rules) == 0)
    )
    return df.withColumn(result_col, result).drop(cutoffs_col), result_col


def _get_labelled_signals(
    docs: DataFrame, labels: DataFrame, stratum: str, measured: str | None
) -> DataFrame:
    """Return distinct (doc_id, stratum, label, signals) rows, computing signals only for labelled documents."""
    # Wrap the stratum in a struct to make it a null-safe join key.
    stratum_key = struct(col(stratum).cast("string").alias("name")).alias("stratum")
    labelled = docs.select(
        col("doc_id").cast("long").alias("doc_id"), stratum_key, measured or "text"
    )
    labelled = labelled.join(
        broadcast_if_small(get_majority_labels(labels, "quality")), "doc_id"
    )
    return (
        _with_signals_column(labelled, "signals", measured)
        .select("doc_id", "stratum", "label", "signals")
        .distinct()
    )


def _count_rejections(
    labelled: DataFrame, rules: Sequence[Rule], risk_budget: float
) -> DataFrame:
    """Count the good and bad documents that each candidate cutoff would reject, per stratum and rule."""
    signals = col("signals")
    total_weight = sum(rule.risk_weight for rule in rules)
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            lit(risk_budget * rule.risk_weight / total_weight).alias("risk"),
            rule.value(signals).alias("value"),
            lit([float(cutoff) for cutoff in rule.cutoffs]).alias("cutoffs"),
        )
        for rule in rules
    )
    rule_values = labelled.filter(~_fails_base_rules(signals)).select(
        "stratum", "label", inline(array(*rule_structs))
    )
    is_good = col("label") == 1
    is_rejected = col("value") > col("cutoff")
    return (
        rule_values.withColumn("cutoff", explode("cutoffs"))
        .groupBy("stratum", "rule", "risk", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )


def _binomial_tails(tests: DataFrame) -> DataFrame:
    """Compute P(Binomial(n_good, risk) <= good_rejected) for counts up to the mean; higher ones are never significant."""
    trials = col("n_good")
    risk = col("risk")
    count = col("good_rejected")
    cumulative_window = Window.partitionBy("stratum", "rule").orderBy(count)
    pmf_ratio = (trials - count + 1) / count * risk / (1 - risk)
    log_pmf_step = when(count == 0, trials * log1p(-risk)).otherwise(log(pmf_ratio))
    counts = tests.withColumn(
        "good_rejected", explode(sequence(lit(0), floor(trials * risk)))
    )
    pmf = counts.withColumn("chance", exp(F.sum(log_pmf_step).over(cumulative_window)))
    return pmf.select(
        "stratum",
        "rule",
        "good_rejected",
        F.sum("chance").over(cumulative_window).alias("p_value"),
    )
