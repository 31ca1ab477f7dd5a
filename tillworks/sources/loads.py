"""Helpers for processing a table incrementally by load time."""

from __future__ import annotations

import bisect
import json
from collections.abc import Callable, Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tillworks.functions.times import time_literal
from tillworks.sources.incremental import (
    NULL_EPOCH_DAY,
    IncrementalTable,
    epoch_day,
    build_day_filter,
)

EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def compute_load_boundaries(df: DataFrame, num_loads: int) -> list[datetime]:
    """Return the `load_time` boundaries that split `df` into `num_loads` batches of roughly equal size."""
    if num_loads < 2:
        return []
    quantiles = [i / num_loads for i in range(1, num_loads)]
    return (
        df.agg(percentile_approx("load_time", quantiles, 20 * num_loads)).first()[0]
        or []
    )


def assign_load_index(boundaries: Iterable[datetime]) -> Column:
    """Return the zero-based index of the batch that each row's `load_time` falls into."""
    return sum(
        (
            (col("load_time") >= time_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )


def sync_changed_days(
    table: IncrementalTable,
    df: DataFrame,
    boundaries: Iterable[date],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform and append the rows of new or changed load days. The initial load is split at `boundaries`.

    Each batch stores the row count per load day in its note. A late-arriving row, whatever its load time,
    changes that count and causes its entire day to be reprocessed, so `transform` must not double-count rows.
    """
    load_day, synced_counts = epoch_day("load_time"), dict(
        json.loads(table.last_note() or "[]")
    )
    changed_counts = {
        day: n
        for day, n in df.groupBy(load_day).count().collect()
        if synced_counts.get(day) != n
    }
    num_committed = len(table.batches())
    boundary_days = sorted(
        boundary.toordinal() - EPOCH_ORDINAL for boundary in boundaries
    )[num_committed:]
    for offset in range(len(boundary_days) + 1 if changed_counts else 0):
        days = {
            day: n
            for day, n in changed_counts.items()
            if bisect.bisect_right(boundary_days, day) == offset
        }
        batch_df = (
            df.withColumn("load_day", load_day)
            .filter(build_day_filter("load_day", days))
            .drop("load_day")
        )
        if days and NULL_EPOCH_DAY not in days:
            # Unlike the filter on the derived load day, this predicate can be pushed down to the scan.
            min_load_time = datetime.combine(
                date.fromordinal(EPOCH_ORDINAL + min(days)), time.min
            )
            batch_df = batch_df.filter(col("load_time") >= time_literal(min_load_time))
        synced_counts |= days
        table.append(
            f"load-{num_committed + offset}",
            transform(batch_df),
            json.dumps(sorted(synced_counts.items())),
        )
