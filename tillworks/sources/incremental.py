"""Incremental merge-on-read Parquet tables. Each batch appends only its own rows; readers merge them.

    <table>/data/<part>/                  rows from one batch, or from several compacted batches
    <table>/notes/<part>                  optional job metadata stored with the batch
    <table>/log/<first>-<last>-<part>/    commit log entry with the range of batches the part covers

A part is committed in a single step by creating its log entry, so a writer can safely fail at any
point and readers can run at any time. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, floor, lit, to_date, unix_date

from tillworks.sources.folders import StoragePath, OwnedDirectory

# Compact the newest parts once there are this many, none more than twice the total size of the parts after it.
PARTS_PER_COMPACTION = 8
# Daily partitions would split a small batch with late-arriving lines into thousands of small files.
DAYS_PER_PARTITION = 32
NULL_EPOCH_DAY = -(2**31)


class _Part(NamedTuple):
    first: int
    last: int
    name: str


def epoch_day(time_col: Column | str) -> Column:
    """Convert a date or timestamp to days since the Unix epoch, for partitioning. Nulls map to `NULL_EPOCH_DAY`."""
    return coalesce(unix_date(to_date(time_col)), lit(NULL_EPOCH_DAY))


def build_day_filter(day_col: str, days: Collection[int]) -> Column:
    """Build an IN predicate for `days`. Uses a SQL string because `isin` makes a JVM call per value."""
    return expr(f"{day_col} IN ({', '.join(map(str, days))})") if days else lit(False)


def collect_distinct_days(df: DataFrame, day_col: Column | str) -> list[int]:
    """Collect the distinct days to the driver. The result size is bounded by the number of calendar days."""
    return [row[0] for row in df.select(day_col).distinct().collect()]


class IncrementalTable:
    """A table that commits each batch ID exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_day: bool = False,
    ):
        """Open or create the table. `combine` merges rows by key and must also accept its own output.

        With `by_day`, the `day` column must hold an `epoch_day`, which is used to partition and sort the data.
        """
        self._spark = spark
        self._folder = StoragePath(spark, path).create()
        self._empty = spark.createDataFrame([], schema).limit(0)
        self._combine, self._by_day = combine, by_day
        if unexpected_entries := sorted(
            set(self._folder.names("[!._]*")) - {"data", "notes", "log"}
        ):
            raise FileExistsError(
                f"{path} is not an incremental table: it holds {unexpected_entries[0]}"
            )

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        return self._combine(self.changes(days)).to(self._empty.schema)

    def changes(self, days: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged rows. Filtering by `days` prunes partitions and row groups."""
        return self._rows_of(self._live_parts(), days)

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, in commit order."""
        return [
            unquote(part.name.rpartition(".")[0]).removeprefix("batch-")
            for part in self._batch_parts()
        ]

    def last_note(self) -> str | None:
        note_paths = [
            self._folder / f"notes/{part.name}" for part in self._batch_parts()[-1:]
        ]
        return (
            note_paths[0].read_bytes().decode()
            if note_paths and note_paths[0].exists()
            else None
        )

    def append(
        self, batch_id: str | int, changes_df: DataFrame, note: str | None = None
    ) -> bool:
        """Append `changes_df` unless `batch_id` is already committed. Return whether it was appended."""
        committed_batches = self.batches()
        if str(batch_id) in committed_batches:
            return False
        self._publish(
            changes_df,
            quote(f"batch-{batch_id}", safe=""),
            len(committed_batches),
            len(committed_batches),
            note,
        )
        parts_to_compact, total_size = [], 0
        for part in reversed(
            self._live_parts()
            if len(committed_batches) + 1 >= PARTS_PER_COMPACTION
            else []
        ):
            part_size = self._data(part).size()
            if total_size and part_size > 2 * total_size:
                break
            parts_to_compact = [part, *parts_to_compact]
            total_size = total_size + part_size
        if len(parts_to_compact) >= PARTS_PER_COMPACTION:
            self._merge(parts_to_compact)
        return True

    def compact(self) -> None:
        """Compact the entire table into a single part."""
        if len(parts := self._live_parts()) > 1:
            self._merge(parts)

    def obsolete_folders(self) -> list[str]:
        """List directories orphaned by compaction or failed writes. Safe to delete when no reader or writer runs."""
        orphaned_names = set((self._folder / "data").names()) - {
            part.name for part in self._live_parts()
        }
        return [f"{self._folder.path}/data/{name}" for name in sorted(orphaned_names)]

    def _merge(self, parts: list[_Part]) -> None:
        self._publish(
            self._combine(self._rows_of(parts)),
            "compacted",
            parts[0].first,
            parts[-1].last,
        )

    def _publish(
        self,
        df: DataFrame,
        prefix: str,
        first_batch: int,
        last_batch: int,
        note: str | None = None,
    ) -> None:
        part_dir = OwnedDirectory(self._folder / "data", prefix)
        df = df.to(self._empty.schema)
        writer = df.write
        if self._by_day:
            df = df.hint("rebalance", "day").withColumn(
                "days", floor(col("day") / DAYS_PER_PARTITION)
            )
            writer = df.sortWithinPartitions("days", "day").write.partitionBy("days")
        writer.mode("append").parquet(part_dir.path)
        if note is not None:
            (self._folder / f"notes/{part_dir.name}").write_bytes(note.encode())
        self._log(_Part(first_batch, last_batch, part_dir.name))

    def _log(self, part: _Part) -> None:
        (self._folder / f"log/{part.first:08d}-{part.last:08d}-{part.name}").create()

    def _logged_parts(self) -> list[_Part]:
        entries = (entry.split("-", 2) for entry in (self._folder / "log").names())
        return [
            _Part(int(first_batch), int(last_batch), name)
            for first_batch, last_batch, name in entries
        ]

    def _batch_parts(self) -> list[_Part]:
        return [part for part in self._logged_parts() if part.first == part.last]

    def _live_parts(self) -> list[_Part]:
        live_parts = []
        for part in sorted(
            self._logged_parts(), key=lambda part: (part.first, -part.last)
        ):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _data(self, part: _Part) -> StoragePath:
        return self._folder / f"data/{part.name}"

    def _rows_of(
        self, parts: list[_Part], days: Collection[int] | None = None
    ) -> DataFrame:
        dirs = [self._data(part) for part in parts]
        paths = [part_dir.path for part_dir in dirs]
        if days is not None:
            partitions = {f"days={day // DAYS_PER_PARTITION}" for day in days}
            paths = [
                f"{part_dir.path}/{name}"
                for part_dir in dirs
                for name in part_dir.names()
                if name in partitions
            ]
        reader = self._spark.read.schema(self._empty.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*paths) if paths else self._empty
        return df if days is None else df.filter(build_day_filter("day", days))
