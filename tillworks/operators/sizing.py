"""Size estimates for deciding whether to broadcast or shuffle data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_BYTES_KEY = "spark.tillworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the sources `rows` reads. Spark treats an unknown size as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's source files are small; otherwise leave it for a shuffle join.

    Intended for lookups that only filter, project or aggregate their input.
    """
    return (
        broadcast(lookup)
        if input_bytes(lookup) <= broadcast_limit(lookup.sparkSession)
        else lookup
    )
