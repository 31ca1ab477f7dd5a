"""Directory layout, startup and historical backfill for streaming jobs.

    <workspace>/landing/<table>/   input Parquet files; move them in fully written, subdirectories allowed
    <workspace>/checkpoint/        the query's offsets and state
    <workspace>/table/             the output table

Every job builds an unstarted `DataStreamWriter`, so the caller chooses the trigger:

    workspace = StreamWorkspace(spark, "/data/streams/member-totals")
    workspace.start(member_totals.writer(workspace).trigger(availableNow=True)).awaitTermination()
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.operators.sizing import input_bytes
from tillworks.session import SHUFFLE_PARTITIONS_KEY, run_in_parallel, session_conf
from tillworks.sources.folders import SUCCESS_MARKER_OPTIONS, StoragePath
from tillworks.sources.loads import compute_load_boundaries, assign_load_index
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.scratch import get_target_or_scratch
from tillworks.sources.warehouse import compute_fingerprint

# State grows with the order history, so store it on disk in RocksDB unless the session overrides these settings.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BYTES_PER_STATE_PARTITION = 32 << 20


class StreamWorkspace:
    """Manages the landing, checkpoint and output directories of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        max_batch_bytes: int | None = None,
    ):
        """If `path` is omitted, use a temporary directory that lasts for the lifetime of the application."""
        self.spark = spark
        self.folder = StoragePath(spark, get_target_or_scratch(spark, path, "stream"))
        self.table = f"{self.folder.path}/table"
        self._is_temporary = not path
        self._batch_limit = (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )

    def landing(self, feed: str) -> StoragePath:
        return (self.folder / f"landing/{feed}").create()

    def feed(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a feed's landing directory as a stream, defaulting to the warehouse table's declared schema."""
        # With the default maxFileAge, Spark would skip a file that lands a week after it was written.
        reader = self.spark.readStream.schema(schema or SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        return reader.options(recursiveFileLookup=True, **self._batch_limit).parquet(
            self.landing(name).path
        )

    def read_table(self, schema: StructType | str) -> DataFrame:
        """Read the current output of an append-only job."""
        return self.spark.read.schema(schema).parquet(
            StoragePath(self.spark, self.table).create().path
        )

    def watermark_millis(self, batch_id: int) -> int:
        """Return the previous batch's watermark, which stateful operators use to drop late rows in `batch_id`."""
        if not batch_id:
            return 0
        _version, metadata, *_offsets = (
            (self.folder / f"checkpoint/offsets/{batch_id - 1}")
            .read_bytes()
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def start(
        self, writer: DataStreamWriter, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. The first start fixes the number of state partitions."""
        conf = {
            key: value
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        if state_partitions:
            conf[SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        with session_conf(self.spark, conf):
            return writer.option(
                "checkpointLocation", f"{self.folder.path}/checkpoint"
            ).start()

    def backfill(
        self,
        writer: DataStreamWriter,
        num_batches: int,
        on_input_end: Callable[[], None] | None = None,
        **source_tables: DataFrame,
    ) -> None:
        """Replay the source tables through the job in `num_batches` batches split by load time, then stop it.

        An interrupted backfill resumes where it stopped; afterwards the live job can take over. Later backfills
        find new rows by diffing the tables against all landed files, so those files must be retained.
        """
        staging_dirs = dict(
            zip(source_tables, self._backlogs(source_tables, num_batches))
        )
        query = self.start(
            writer, self._partitions_for(source_tables) if self._is_temporary else None
        )
        try:
            for partition in sorted(
                {
                    name
                    for staging_dir in staging_dirs.values()
                    for name in staging_dir.names("load=*")
                }
            ):
                for feed, staging_dir in staging_dirs.items():
                    if (staging_dir / partition).exists():
                        landing_name = partition.replace(
                            "load=", f"history-{staging_dir.name}-"
                        )
                        (staging_dir / partition).move_to(
                            self.landing(feed) / landing_name
                        )
                _process_all_available(query)
            if on_input_end:
                on_input_end()
            _process_all_available(query)
        finally:
            query.stop()

    def _partitions_for(self, source_tables: dict[str, DataFrame]) -> int:
        """Choose a minimal partition count for state that will not grow, as each state store adds open and commit overhead."""
        required_partitions = (
            sum(map(input_bytes, source_tables.values())) // BYTES_PER_STATE_PARTITION
        )
        cores = self.spark.sparkContext.defaultParallelism
        return min(
            int(self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            max(cores, required_partitions),
        )

    def _backlogs(
        self, source_tables: dict[str, DataFrame], num_batches: int
    ) -> list[StoragePath]:
        """Stage each table's rows that have not landed, partitioned by shared load-time ranges (by hash if no `load_time`)."""
        load_time_index = assign_load_index(
            compute_load_boundaries(next(iter(source_tables.values())), num_batches)
        )

        def stage_feed(feed: str) -> StoragePath:
            df = source_tables[feed]
            staging_dir = (
                self.folder
                / f"backlog/{feed}/{compute_fingerprint(source_tables[feed])}"
            )
            if not staging_dir.is_complete():
                if self.landing(feed).names():
                    reader = self.spark.read.schema(df.schema).option(
                        "recursiveFileLookup", True
                    )
                    df = df.exceptAll(reader.parquet(self.landing(feed).path))
                load_index = (
                    load_time_index
                    if "load_time" in df.columns
                    else pmod(F.hash(*df.columns), lit(num_batches))
                )
                writer = df.withColumn(
                    "load", lpad(load_index.cast("string"), 6, "0")
                ).write.partitionBy("load")
                writer.mode("overwrite").options(
                    partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
                ).parquet(staging_dir.path)
            return staging_dir

        return run_in_parallel(self.spark, stage_feed, source_tables)


def _process_all_available(query: StreamingQuery) -> None:
    """Process all available input, and raise if a watermark dropped any rows."""
    query.processAllAvailable()
    dropped_count = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped_count:
        raise RuntimeError(
            f"{dropped_count} rows arrived out of load-time order, too late to be processed"
        )
