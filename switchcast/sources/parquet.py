"""Plain Parquet tables partitioned by ``trx_day``.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Each write
therefore goes to a hidden staging directory, records the partitions it replaces in a commit
manifest, and then renames the staged partitions into place::

    <table>/trx_day=2024-01-30/part-....parquet    committed data, for any Parquet reader
    <table>/_staging/<write_id>/trx_day=...        an uncommitted write
    <table>/_swap.json                             the manifest of a commit in progress
    <table>/_replaced/<write_id>/trx_day=...       the partitions that a write replaced

A crash before the manifest is written leaves the table unchanged. After that point, the next job to
open the table completes the commit. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchcast.functions.timegrid import (
    decode_distinct_days,
    distinct_days,
    is_on_days,
)
from switchcast.operators.cleaning import conform_to_schema
from switchcast.operators.merge import can_broadcast, upsert
from switchcast.sources.files import Folder
from switchcast.sources.scratch import materialize_with_metrics, create_small_df
from switchcast.sources.table import Days, RejectHandler

DAY_COLUMN = "trx_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING = "_swap.json"
_LAST = "_last_swap.json"
_LEDGER = "_ledger"

# Metadata committed atomically with a write, such as a feed's high-water mark.
CommitMetadata = Mapping[str, object]


def _partition_dir(day: date | None) -> str:
    return f"{DAY_COLUMN}={day or _NULL_PARTITION}"


def _list_partition_days(folder: Folder, subdir: str = "") -> list[date | None]:
    partitions = [
        name for name in folder.subfolders(subdir) if name.startswith(f"{DAY_COLUMN}=")
    ]
    values = [name.removeprefix(f"{DAY_COLUMN}=") for name in partitions]
    return [
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in values
    ]


def _read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: Days | None,
    file_glob: str = "*",
) -> DataFrame:
    """Read the partitions for ``days`` without listing the files in other partitions."""
    selected_days = [
        day
        for day in _list_partition_days(Folder(spark, path))
        if days is None or day in days
    ]
    if not selected_days:
        return create_small_df(spark, schema)
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    return reader.parquet(*(f"{path}/{_partition_dir(day)}" for day in selected_days))


class ParquetSource:
    """A read-only, externally managed Parquet dataset. Prunes ``trx_day`` partitions if present."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = "trx_date",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column

    def columns(self) -> StructType:
        return self.spark.read.parquet(self.path).drop(DAY_COLUMN).schema

    def read(self, days: Days | None = None) -> DataFrame:
        if days is not None and _list_partition_days(Folder(self.spark, self.path)):
            df = _read_partitions(self.spark, self.path, self.schema, days)
        else:
            df = (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(*self.schema.names)
            )
        return df if days is None else df.filter(is_on_days(self.time_column, days))

    def day_stamps(self) -> dict[date, str] | None:
        folder = Folder(self.spark, self.path)
        days = _list_partition_days(folder)
        return (
            {day: folder.stamp(_partition_dir(day)) for day in days if day}
            if days
            else None
        )


@dataclass
class _StagedWrite:
    """A commit manifest: a write's staging ID, the partitions it replaces and its file glob."""

    number: int = 0
    write: str = ""
    replaced: list[str] = field(default_factory=list)
    files: str = ""
    schema: dict | None = None
    marks: dict = field(default_factory=dict)


class ParquetTable:
    """A writable Parquet table stored at ``path``.

    It starts empty, or as a working copy of the Parquet dataset at ``origin``. The origin is never
    modified; the first write copies the origin rows that it does not replace.

    A DataFrame from :meth:`read` is valid until its partitions are overwritten. A writer deletes
    replaced partitions only if it wrote them. Those from earlier runs stay under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = "trx_date",
        origin: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.time_column = time_column
        self.origin = origin
        self._folder = Folder(spark, path)
        self._columns: StructType | None = None
        # This instance's latest write ID, and the directory entries that its writes created.
        self._own_write, self._own_entries = "", set()

    def columns(self) -> StructType:
        if self._columns is None:
            if stored_schema := self._last_swap().schema:
                self._columns = StructType.fromJson(stored_schema)
            elif self.origin or _list_partition_days(self._folder):
                self._columns = self._source(self.schema).columns()
            else:
                self._columns = self.schema
        return self._columns

    def read(self, days: Days | None = None) -> DataFrame:
        return self._scan(self.schema, days)

    def day_stamps(self) -> dict[date, str] | None:
        return self._source(self.schema).day_stamps()

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._last_swap().number

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit. After an append, these are the new rows."""
        file_glob = self._last_swap().files
        return _read_partitions(
            self.spark, self.path, self.schema, None if file_glob else (), file_glob
        )

    def read_ledger(self, schema: StructType, days: Days | None = None) -> DataFrame:
        """Read the rows committed to the table's ledger."""
        self._last_swap()
        return _read_partitions(self.spark, self._folder.locate(_LEDGER), schema, days)

    def written_days(self, since: date = date.min) -> list[date]:
        """Return the partition dates on or after ``since``, ignoring the origin's partitions."""
        self._last_swap()
        return [
            day for day in _list_partition_days(self._folder) if day and day >= since
        ]

    def marks(self) -> dict:
        """Return the latest value of each commit metadata key."""
        return self._last_swap().marks

    def append(
        self,
        rows: DataFrame,
        on_refused: RejectHandler | None = None,
        marks: CommitMetadata | None = None,
    ) -> int:
        self.copy_origin()
        return self.replace_days(rows, (), marks)

    def replace(self, rows: DataFrame, on_refused: RejectHandler | None = None) -> int:
        write_id = uuid4().hex
        row_count = self._stage(
            f"_staging/{write_id}", conform_to_schema(rows, self.columns())
        )
        if row_count:
            self._commit(write_id, None, {})
        else:
            self._folder.remove(f"_staging/{write_id}")
            self.copy_origin()
        return row_count

    def replace_days(
        self,
        rows: DataFrame,
        days: Days | None = None,
        marks: CommitMetadata | None = None,
        ledger_df: DataFrame | None = None,
        in_order: bool = False,
    ) -> int:
        """Overwrite the partitions for ``days`` with ``rows``; by default, the days in ``rows``.

        ``ledger_df`` is appended in the same commit to a hidden ledger, also partitioned by day.
        Set ``in_order`` to skip the shuffle when ``rows`` is already range-partitioned by time.
        """
        if days is None:
            self.copy_origin()
        write_id, origin_df = uuid4().hex, None
        if self._shows_origin():
            origin_df = self._scan(self.columns(), None)
            origin_df = (
                origin_df.filter(~is_on_days(self.time_column, days))
                if days
                else origin_df
            )
        staging_dir = f"_staging/{write_id}"
        row_count = self._stage(
            staging_dir, conform_to_schema(rows, self.columns()), origin_df, in_order
        )
        if ledger_df is not None:
            self._stage(f"{staging_dir}/{_LEDGER}", ledger_df)
        if row_count or days or marks or origin_df is not None or ledger_df is not None:
            self._commit(
                write_id,
                (
                    _list_partition_days(self._folder, staging_dir)
                    if days is None
                    else days
                ),
                marks,
            )
        else:
            self._folder.remove(staging_dir)
        return row_count

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        on_refused: RejectHandler | None = None,
    ) -> int:
        """Upsert ``rows`` by ``keys``, reading and rewriting only the affected partitions."""
        if self.time_column not in keys:
            raise ValueError(f"the keys of an upsert must include {self.time_column}")
        rows, metrics = materialize_with_metrics(
            conform_to_schema(rows, self.columns()),
            count=F.count("*"),
            days=distinct_days(self.time_column),
        )
        if not metrics["count"]:
            self.copy_origin()
            return 0
        days = decode_distinct_days(metrics["days"])
        existing_df = self._scan(self.columns(), days)
        total_count = (
            None
            if can_broadcast(metrics["count"])
            else metrics["count"] + existing_df.count()
        )
        merge_keys = sorted(keys, key=lambda key: key != self.time_column)
        merged_df = upsert(
            existing_df,
            rows if total_count else F.broadcast(rows),
            merge_keys,
            total_count,
        )
        self.replace_days(merged_df, days, in_order=bool(total_count))
        return metrics["count"]

    def copy_origin(self) -> None:
        """Create the working copy of the origin, unless an earlier write already has."""
        if self._shows_origin():
            self.replace_days(create_small_df(self.spark, self.columns()), ())

    def _shows_origin(self) -> bool:
        return (
            not self._last_swap().number
            and bool(self.origin)
            and not _list_partition_days(self._folder)
        )

    def _source(self, schema: StructType) -> ParquetSource:
        path = self.origin if self._shows_origin() else self.path
        return ParquetSource(self.spark, path, schema, self.time_column)

    def _scan(self, schema: StructType, days: Days | None) -> DataFrame:
        if self._shows_origin():
            return ParquetSource(
                self.spark, self.origin, schema, self.time_column
            ).read(days)
        return _read_partitions(self.spark, self.path, schema, days)

    def _stage(
        self,
        staging_dir: str,
        rows: DataFrame,
        origin_df: DataFrame | None = None,
        in_order: bool = False,
    ) -> int:
        """Stage ``rows`` and ``origin_df``, partitioned by day, and return the count of ``rows``.

        Rebalancing splits skewed partitions and coalesces small ones. It is unnecessary for rows
        that are already range-partitioned by time (``in_order``).
        """
        observation = Observation()
        is_new_column = "row is new"
        timestamp = F.col(self.time_column) if self.time_column else F.lit(None)
        rows = rows.withColumn(is_new_column, F.lit(True))
        rows = (
            rows
            if origin_df is None
            else rows.union(origin_df.withColumn(is_new_column, F.lit(False)))
        )
        rows = rows.withColumn(DAY_COLUMN, timestamp.cast("date"))
        rows = (
            rows
            if in_order and origin_df is None
            else rows.hint("rebalance", DAY_COLUMN)
        )
        (
            rows.observe(observation, F.count_if(is_new_column).alias("count"))
            .drop(is_new_column)
            .sortWithinPartitions(DAY_COLUMN, timestamp)
            .write.partitionBy(DAY_COLUMN)
            .parquet(self._folder.locate(staging_dir))
        )
        return (
            observation.get["count"]
            if _list_partition_days(self._folder, staging_dir)
            else 0
        )

    def _commit(
        self, write_id: str, days: Days | None, marks: CommitMetadata | None
    ) -> None:
        """Commit a staged write, replacing the partitions for ``days``, or all of them if None."""
        last_commit = self._last_swap()
        folder = self._folder
        existing_days = _list_partition_days(folder)
        replaced_dirs = [
            _partition_dir(day) for day in existing_days if days is None or day in days
        ]
        staged_dirs = [
            _partition_dir(day)
            for day in _list_partition_days(folder, f"_staging/{write_id}")
        ]
        # All files from one Spark write share a UUID: part-<task>-<uuid>.c<number>...
        sample_file = (
            min(folder.files(f"_staging/{write_id}/{staged_dirs[0]}"))
            if staged_dirs
            else ""
        )
        file_glob = (
            sample_file and f"*{sample_file.split('-', 2)[2].partition('.')[0]}*"
        )
        schema = self.columns().jsonValue()
        marks = {**last_commit.marks, **(marks or {})}
        self._publish(
            _StagedWrite(
                last_commit.number + 1,
                write_id,
                replaced_dirs,
                file_glob,
                schema,
                marks,
            )
        )

        owned = self._own_entries if last_commit.write == self._own_write else set()
        superseded = (
            {*replaced_dirs, _LAST} if last_commit.number else set(replaced_dirs)
        )
        for name in [""] if superseded <= owned else superseded & owned:
            folder.remove(f"_replaced/{write_id}/{name}")
        folder.remove(f"_staging/{write_id}")
        retained_dirs = set(map(_partition_dir, existing_days)) - superseded
        self._own_write = write_id
        self._own_entries = (
            (owned - superseded) | (set(staged_dirs) - retained_dirs) | {_LAST}
        )

    def _publish(self, manifest: _StagedWrite) -> None:
        self._folder.create_text(_PENDING, json.dumps(asdict(manifest)))
        self._complete(manifest)

    def _complete(self, manifest: _StagedWrite) -> None:
        """Apply a pending commit. Each step is a rename that is skipped if already done."""
        folder = self._folder
        staging_dir = f"_staging/{manifest.write}"
        folder.make(f"_replaced/{manifest.write}")
        for name in (*manifest.replaced, _LAST):
            if folder.exists(name) and not folder.exists(
                f"_replaced/{manifest.write}/{name}"
            ):
                folder.rename(name, f"_replaced/{manifest.write}/{name}")
        for prefix in ("", f"{_LEDGER}/"):
            for day in _list_partition_days(folder, f"{staging_dir}/{prefix}"):
                name = prefix + _partition_dir(day)
                if folder.exists(name):
                    for file in folder.files(f"{staging_dir}/{name}"):
                        folder.rename(f"{staging_dir}/{name}/{file}", f"{name}/{file}")
                else:
                    folder.make(prefix)
                    folder.rename(f"{staging_dir}/{name}", name)
        folder.rename(_PENDING, _LAST)

    def _last_swap(self) -> _StagedWrite:
        """Return the latest commit manifest, first completing any interrupted commit."""
        if self._folder.exists(_PENDING):
            self._complete(_StagedWrite(**json.loads(self._folder.read_text(_PENDING))))
        if not self._folder.exists(_LAST):
            return _StagedWrite()
        return _StagedWrite(**json.loads(self._folder.read_text(_LAST)))
