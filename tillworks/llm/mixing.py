"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn
from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document. The mix
is therefore deterministic across runs, partitionings and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.llm.corpus import get_unused_column_name, stored
from tillworks.operators.sizing import broadcast_if_small

# Truncate the distribution this many standard deviations from the mean, plus a margin for small means.
# The remaining tail probability is negligible at 53-bit precision.
TAIL_DEVIATIONS = 9
TAIL_MARGIN = 20
COPIES_PER_ARRAY = 4096


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return (source, size, target_weight, rate) for each source; see `mix_sources`."""
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    source = col("source").cast("string").alias("source")
    sizes = stored(
        docs.groupBy(source).agg(
            F.sum(coalesce(length("text"), lit(0)) + 1).alias("size")
        )
    )
    weighted = sizes.withColumn(
        "weight",
        (
            F.pow("size", lit(exponent))
            if weights is None
            else _lookup_source_weight(weights)
        ),
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / col("size")
    # Round so that the result does not depend on floating-point summation order.
    rounded = [
        format_string("%.9e", value).cast("double") for value in (target_weight, rate)
    ]
    return weighted.select(
        "source", "size", rounded[0].alias("target_weight"), rounded[1].alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample `docs` (doc_id, text, source) to the target weights and return the rows in a global random order.

    `weights` gives each source's proportion of the mix, normalised to sum to 1 over the sources present; unlisted
    sources get weight 0. By default, a source's weight is its size to the power `exponent`, which upsamples small
    sources. Size is the character count plus one per document. The expected output size is `epochs` times the input.

    A null source is treated as a separate source with the key None. A null or empty text has size 1; texts are never
    truncated. Rows with the same id, source and text each get the same copy count. The result is empty if the input
    is empty or no source has a positive weight. All columns pass through. `annotate` adds target_weight, rate, copy
    (zero-based) and shuffle_key (the sort key), overwriting any existing columns with those names.
    """
    temp_columns = [
        get_unused_column_name(docs, name)
        for name in ("plan", "draw", "copies", "first_copy", "copy_number")
    ]
    plan_col, hash_col, count_col, start_col, copy_col = temp_columns
    distributions = stored(
        _build_poisson_cdfs(compute_source_rates(docs, weights, exponent, epochs))
    )
    sampling_plans = broadcast_if_small(
        distributions.select(struct("*").alias(plan_col))
    )
    df = docs.join(
        sampling_plans, col("source").cast("string").eqNullSafe(col(plan_col)["source"])
    )
    df = df.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "source", "text"))
    uniform = shiftrightunsigned(hash_col, 11) / float(1 << 53)
    df = df.withColumn(
        count_col,
        col(plan_col)["fewest"]
        + size(F.filter(col(plan_col)["cdf"], lambda p: p <= uniform)),
    )
    # Explode in two steps to keep array sizes bounded regardless of the rate.
    last_copy = col(count_col) - 1
    df = df.withColumn(
        start_col,
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_ARRAY)))
        ),
    )
    df = df.withColumn(
        copy_col,
        explode(
            sequence(start_col, least(col(start_col) + COPIES_PER_ARRAY - 1, last_copy))
        ),
    )
    shuffle_key = xxhash64(hash_col, copy_col)
    df = df.orderBy(shuffle_key)
    if annotate:
        source_columns = {
            name: col(plan_col)[name] for name in ("target_weight", "rate")
        }
        df = df.withColumns(
            {**source_columns, "copy": col(copy_col), "shuffle_key": shuffle_key}
        )
    return df.drop(*temp_columns)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit([*named_weights]).cast("array<string>"),
        lit([*named_weights.values()]).cast("array<double>"),
    )
    weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
        try_element_at(weight_map, "source")
    )
    return coalesce(weight, lit(0.0))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF per source, where `cdf[i]` is the probability of at most `fewest` + i copies.

    Terms are computed in log space to avoid underflow at high rates.
    """
    rate = col("rate")
    half_width = TAIL_DEVIATIONS * sqrt(rate) + TAIL_MARGIN
    support = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    counts = rates.filter(rate > 0).withColumn("copies", explode(support))
    unnormalised_pmf = exp(
        F.sum(when(col("copies") > 0, log(rate / col("copies"))).otherwise(0.0)).over(
            cumulative_window
        )
    )
    counts = counts.withColumn("odds", unnormalised_pmf).withColumn(
        "below", F.sum("odds").over(cumulative_window)
    )
    counts = counts.withColumn(
        "chance", col("below") / F.max("below").over(source_window)
    )
    return counts.groupBy("source", "target_weight", "rate").agg(
        F.min("copies").alias("fewest"), sort_array(collect_list("chance")).alias("cdf")
    )
