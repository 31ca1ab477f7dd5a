"""Test that hot keys are detected and salted without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lead,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
)

from tests.support import collect_sorted_rows
from tillworks.operators.bloom import apply_bloom_filter
from tillworks.operators.ranking import with_row_number
from tillworks.operators.sizing import BROADCAST_BYTES_KEY
from tillworks.operators.skew import PARTITION_ROWS_KEY, ROWS_PER_SALT_KEY, HotKeys
from tillworks.session import session_conf

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are 0 and a sixth are null. Half the times are null; the rest have ties."""
    conf = {
        ROWS_PER_SALT_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        yield spark.range(0, ROWS, 1, 24).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 997 END key",
            "nullif(id % 2, 0) * id % 5 time",
        )


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_keys_in_skewed_columns(skewed):
    hot_keys = HotKeys.find(skewed, "id", "key")
    assert list(hot_keys.pieces) == ["key"]
    assert collect_sorted_rows(hot_keys.pieces["key"], "key") == [(0,), (None,)]


@pytest.mark.parametrize("size", [ROWS // 2, ROWS])
def test_bounded_clusters_limit_partition_size_and_preserve_rows(spark, skewed, size):
    df = skewed.filter(col("id") < size)
    with session_conf(
        spark,
        {
            PARTITION_ROWS_KEY: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        non_hot_df, hot_df = HotKeys.find(df, "key").bounded_clusters(df, "key")
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    non_hot_df.groupBy(spark_partition_id()).count()
                )
            )
            <= 500
        )
        assert collect_sorted_rows(hot_df.select("key").distinct()) == [(0,), (None,)]
        assert collect_sorted_rows(non_hot_df.union(hot_df)) == collect_sorted_rows(df)


def test_hot_key_in_few_files_is_detected_and_uses_all_salt_buckets(
    spark, skewed, tmp_path
):
    skewed.selectExpr("id", f"if(id < {ROWS // 8}, -1, id) key").write.mode(
        "append"
    ).parquet(str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path)).coalesce(1)
    hot_keys = HotKeys.find(parquet_df, "key")
    ((key, num_buckets),) = collect_sorted_rows(hot_keys.pieces["key"])
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(
            hot_keys.salted(parquet_df, "key")
            .filter("key = -1")
            .groupBy("_salt")
            .count()
        )
    ]
    assert (
        key == -1
        and len(bucket_sizes) == num_buckets >= 4
        and max(bucket_sizes) < 1.3 * min(bucket_sizes)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with session_conf(spark, {BROADCAST_BYTES_KEY: "4000"}):
        matched_ids = {
            row.id
            for row in apply_bloom_filter(
                spark.range(20_000), spark.range(1000), "id"
            ).collect()
        }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1400


def test_hot_key_detection_skips_small_inputs(spark):
    fail_on_eval_df = spark.range(10).select(
        raise_error(lit("examined")).cast("int").alias("key")
    )
    assert HotKeys.find(fail_on_eval_df, "key").pieces == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-2, 1000).selectExpr(
        "CASE WHEN id >= 0 THEN id % 500 END key", "id label"
    )
    joined_df = HotKeys.find(skewed, "key").join(skewed, lookup_df, on="key", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    duplicates_df = skewed.select("key")
    hot_counts_df = (
        duplicates_df.groupBy("key")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1000")
    )
    assert get_max_partition_share(duplicates_df.join(hot_counts_df, "key")) == 1
    assert (
        get_max_partition_share(
            HotKeys.find(duplicates_df, "key").join(
                duplicates_df, hot_counts_df, on="key", how="inner"
            )
        )
        < 0.45
    )


def test_row_number_matches_window_function_and_splits_hot_key(skewed):
    df = skewed.dropna(subset="key")
    numbered_df = with_row_number(
        df, "key", ["time", "id"], "place", HotKeys.find(df, "key"), look_ahead=["id"]
    )
    window = Window.partitionBy("key").orderBy(asc_nulls_last("time"), "id")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.select("*", row_number().over(window), lead("id").over(window))
    )
    partition_sizes_df = (
        numbered_df.select("key", spark_partition_id().alias("task"))
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROWS / 3 / 4
