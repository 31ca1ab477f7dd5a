"""Test schema enforcement, catalog locations, output sinks and scratch directories."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tests.warehouses import make_order_line
from tillworks.plans import marketplace, product_sales, refresh
from tillworks.sources import scratch
from tillworks.sources.folders import StoragePath, OwnedDirectory
from tillworks.sources.schemas import SCHEMAS, MissingColumnsError
from tillworks.sources.scratch import ScratchDirectory, get_checkpoint_dir, materialize
from tillworks.sources.sinks import resolve_output_location, overwrite_table
from tillworks.sources.warehouse import conform_to_schema, read_table


def test_conform_to_schema_casts_types_and_drops_extra_columns(spark):
    raw_df = spark.sql(
        "SELECT 'x' note, 'focus' LIST_NAME, 7 sku_id, '2024-01-05' start_date, null end_date"
    )
    conformed_df = conform_to_schema(raw_df, "sku_list")
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS["sku_list"]
    ]
    assert collect_sorted_rows(conformed_df) == [("7", "focus", date(2024, 1, 5), None)]


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        conform_to_schema(spark.sql("SELECT 7 sku_id, 'adult' list_name"), "sku_list")
    assert exc_info.value.missing == ["start_date", "end_date"]


def test_jobs_read_from_and_write_to_catalog_database(spark, warehouse, tmp_path):
    source = warehouse(order_line=[make_order_line()])
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}'")
    try:
        for table in product_sales.SOURCES:
            overwrite_table(read_table(spark, source, table), f"catalog:shop.{table}")
        for _ in range(2):
            product_sales.sku_report_pack(spark, "catalog:shop", target="catalog:shop")
        assert collect_sorted_rows(spark.table("shop.fy_sales_total")) == [
            ("2023_fy", 100)
        ]
    finally:
        spark.sql("DROP DATABASE shop CASCADE")


def test_overwrite_rejects_non_output_paths(spark, warehouse):
    source = warehouse(order_line=[make_order_line()])
    for target in (source, f"{source}/order_line.parquet"):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), target)
    assert read_table(spark, source, "order_line").count() == 1


def test_rejects_target_inside_source(spark, warehouse):
    source = warehouse()
    with pytest.raises(ValueError, match="within the source"):
        marketplace.marketplace_member_table_build(
            spark, source, target=f"file:{source}/x/../order_line.parquet"
        )
    with pytest.raises(ValueError, match="within the source"):
        resolve_output_location(
            spark, "catalog:shop", "catalog:SHOP.order_line", "test"
        )
    assert (
        resolve_output_location(spark, source, f"{source}-reports", "test")
        == f"{source}-reports"
    )


def test_refresh_resumes_with_catalog_target(spark, warehouse, tmp_path):
    source = warehouse(order_line=[make_order_line()])

    def run_refresh():
        return collect_sorted_rows(
            refresh.full_refresh_run(spark, source, target="catalog:reports").filter(
                "status = 'built'"
            ),
            "output",
        )

    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path}'")
    try:
        assert len(run_refresh()) == 14
        overwrite_table(spark.range(1), "catalog:reports.fy_sales_total")
        assert run_refresh() == [("fy_sales_total",)]
        assert collect_sorted_rows(spark.table("reports.fy_sales_total")) == [
            ("2023_fy", 100)
        ]
        assert collect_sorted_rows(
            spark.sql("SHOW PARTITIONS reports.marketplace_members")
        ) == [("trans_year=2023",)]
    finally:
        spark.sql("DROP DATABASE reports CASCADE")


def test_rejects_checkpoint_dir_not_shared_by_executors(spark, tmp_path, monkeypatch):
    scratch._require_shared_storage(spark, str(tmp_path / "mount"))
    # Simulate executor-local storage, where rows written by tasks are missing when read back.
    monkeypatch.setattr(OwnedDirectory, "hold", lambda _, df: df.limit(0))
    with pytest.raises(RuntimeError, match="do not share"):
        scratch._require_shared_storage(spark, str(tmp_path / "own disk"))


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_discarding_scratch_dir_preserves_sibling_dirs(spark):
    sibling_dir = ScratchDirectory(spark, "test")
    discarded_dir = ScratchDirectory(spark, "test")
    discarded_dir.discard()
    assert (
        sibling_dir.exists()
        and StoragePath(spark, get_checkpoint_dir(spark)).exists()
        and not discarded_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    def make_stub_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_stub_session(**{"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session())
