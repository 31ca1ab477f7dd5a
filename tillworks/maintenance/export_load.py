"""Load order lines from CSV exports into a typed table, quarantining invalid rows."""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    some,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillworks.functions.filters import SOURCE_GIFT_FLAG, PRICE_BASED_GIFT_FLAG, all_of
from tillworks.sources.schemas import MONEY, SCHEMAS, TEXT, TIME, require_columns
from tillworks.sources.scratch import ScratchDirectory
from tillworks.sources.sinks import overwrite_table

# Standard CSV with a header. An empty field is null, and "" is an empty string.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark can split a CSV file across tasks only in single-line mode, where column pruning would hide extra fields.
SINGLE_LINE_OPTIONS = {"multiLine": "false", "columnPruning": "false"}
FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
# Matches a line that is empty or exactly one record, regardless of the surrounding lines.
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN}(?:,{FIELD_PATTERN})++)?\r?\z"
# Spark also reads "" as null unless `nullValue` is set to something else; this sentinel is not valid text.
NULL_VALUE_SENTINEL = "\uffff\ufffe"
# A plain cast would lose a third decimal place or a time zone, and parse a bare year as a timestamp.
STRICT_TYPE_PATTERNS = {
    MONEY: r"^[+-]?\d+(\.\d{1,2}0*)?$",
    TIME: r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$",
}
FLAGS = ("is_delivered", SOURCE_GIFT_FLAG, PRICE_BASED_GIFT_FLAG)
ACCEPTED = "accepted"
ORDER_LINE_SCHEMA = SCHEMAS["order_line"]


def _find_files_to_split(spark: SparkSession, export_path: str) -> list[str]:
    """Return the files that are too large for one task and have one record per line and consistent line endings."""
    lines = spark.read.text(export_path, lineSep="\n")
    large_file_lines = lines.filter(
        col("_metadata.file_size") > spark._jconf.filesMaxPartitionBytes()
    )
    ends_with_cr = col("value").endswith("\r")
    is_splittable = every(col("value").rlike(RECORD_PATTERN)) & (
        every(ends_with_cr) == some(ends_with_cr)
    )
    files = large_file_lines.groupBy("_metadata.file_path").agg(
        is_splittable.alias("is_plain")
    )
    return [file.file_path for file in files.filter("is_plain").collect()]


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the declared columns as strings, with the raw record in `_misshapen` if it has too few or too many fields.

    Columns may be in any order, but a missing column or a file with a mismatched header fails the load.
    A large file is split across tasks, unless it is compressed or its record boundaries require sequential parsing,
    as when values contain line breaks. Such exports should be delivered as multiple files.
    """
    header = spark.read.options(**CSV_FORMAT).csv(export_path).columns
    require_columns(export_path, header, ORDER_LINE_SCHEMA)
    string_schema = StructType(
        [StructField(name, TEXT) for name in (*header, "_misshapen")]
    )

    def read_csv(options: dict[str, str]) -> DataFrame:
        reader = spark.read.options(
            **options,
            nullValue=NULL_VALUE_SENTINEL,
            columnNameOfCorruptRecord="_misshapen",
        )
        return reader.csv(export_path, string_schema, enforceSchema=False)

    files_to_split = _find_files_to_split(spark, export_path)
    if not files_to_split:
        return read_csv(CSV_FORMAT)
    should_split = col("_metadata.file_path").isin(files_to_split)
    return (
        read_csv(CSV_FORMAT)
        .filter(~should_split)
        .union(read_csv(CSV_FORMAT | SINGLE_LINE_OPTIONS).filter(should_split))
    )


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    value = text.try_cast(field.dataType)
    return (
        when(text.rlike(STRICT_TYPE_PATTERNS[field.dataType]), value)
        if field.dataType in STRICT_TYPE_PATTERNS
        else value
    )


def validate(raw_df: DataFrame) -> DataFrame:
    """Cast rows to the schema and add a validation `status`.

    A malformed row keeps the values that did parse, with its original text in `raw_record`.
    """
    typed_columns = {field.name: _cast_field(field) for field in ORDER_LINE_SCHEMA}
    non_string_columns = [
        field.name for field in ORDER_LINE_SCHEMA if field.dataType != TEXT
    ]
    cast_failures = (
        col(name).isNotNull() & typed_columns[name].isNull()
        for name in non_string_columns
    )
    is_malformed = reduce(or_, cast_failures, col("_misshapen").isNotNull())
    raw_record = when(
        is_malformed, coalesce("_misshapen", to_json(struct(*non_string_columns)))
    )
    status = (
        when(col("raw_record").isNotNull(), "unreadable")
        .when(col("payment_confirm_time").isNull(), "no_payment_time")
        .when(col("sku_id").isNull(), "no_sku")
        .when(all_of(col(flag).isin("Y", "N") for flag in FLAGS), ACCEPTED)
        .otherwise("bad_flag")
    )
    typed_df = raw_df.select(
        *(value.alias(name) for name, value in typed_columns.items()),
        raw_record.alias("raw_record"),
    )
    return typed_df.withColumn("status", status)


def load_order_lines(
    spark: SparkSession, source: str, target: str, delivery: str | None = None
) -> DataFrame:
    """Load the CSV files at `source` into `<target>/order_line.parquet` and `<target>/quarantine.parquet`.

    Each delivery, by default named after its path, has its own partition of both tables. Loading
    it again, corrected or not, replaces that partition. Returns the delivery's totals per status.
    """
    partition = f"delivery={quote(delivery or source.rstrip('/'), safe='')}"
    staging_dir = ScratchDirectory(spark, "export")
    try:
        staged_df = staging_dir.hold(validate(read_export(spark, source)))
        is_valid = col("status") == ACCEPTED
        valid_df = overwrite_table(
            staged_df.filter(is_valid).select(ORDER_LINE_SCHEMA.names),
            f"{target}/order_line.parquet/{partition}",
        )
        quarantined_df = overwrite_table(
            staged_df.filter(~is_valid), f"{target}/quarantine.parquet/{partition}"
        )
    finally:
        staging_dir.discard()
    written_df = valid_df.withColumn("status", lit(ACCEPTED)).unionByName(
        quarantined_df.drop("raw_record")
    )
    return written_df.groupBy("status").agg(
        count("*").alias("row_count"),
        count_if(col("kyid").isNull()).alias("null_kyid_rows"),
        F.sum("order_rrp_amount").alias("total_amount"),
        F.max("payment_confirm_time").alias("last_payment_time"),
    )
