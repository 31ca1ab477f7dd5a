"""Temporary views over the enriched order lines, for ad hoc queries."""

from pyspark.sql import SparkSession

from tillworks.plans import city_sales, marketplace, product_sales, video
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.warehouse import read_tables

VIEWS = {
    "marketplace_members": marketplace.member_table,
    "video_members": video.member_table,
    "sku_line_fact": product_sales.line_fact,
    "city_line_fact": city_sales.line_fact,
}


def create_views(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> list[str]:
    """Register the four order line tables as temporary views for `spark.sql` and return the view names."""
    tables = read_tables(spark, source, *SCHEMAS)
    for view_name, build_view in VIEWS.items():
        build_view(tables, settings).createOrReplaceTempView(view_name)
    return list(VIEWS)
