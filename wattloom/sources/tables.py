"""Parquet tables written in numbered batches, so that jobs can be retried safely.

Tables use the partition layout ``<path>/first_batch=S/edition=E/batch=N``. Each batch is written to a hidden
staging folder and committed atomically by renaming it. New batches go to edition 0. Nothing is overwritten
or deleted: rows are replaced or compacted by writing a folder in a higher edition. Within each ``first_batch``
the highest edition is current, and the next ``first_batch`` is the ID following that edition's last batch.
Readers therefore list only a few small folders, regardless of how many have been superseded.

Writes with an already committed batch ID are skipped. Only one writer, such as a stream or a job consuming
an upstream table, may therefore supply batch IDs; any other must use the next free ID and be idempotent.
A table supports one writer at a time and requires a file system with atomic folder renames.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, max_by, struct, when

from wattloom.operators.keyed import get_latest_by_key, semi_join_null_safe
from wattloom.operators.skew import range_partition_for_sort, estimate_row_bytes
from wattloom.session import cached
from wattloom.sources import files


class _BatchFolder(NamedTuple):
    first_batch: int
    edition: int
    batch: int


class Table:
    """An append-only table.

    ``partitions`` maps partition column names to integer expressions. ``sort_by`` sorts the rows in each
    file to enable data skipping on those columns. Sorted writes first estimate the batch size and
    range-partition large batches, so that no single task sorts an entire skewed partition. Writers that
    already scan the rows can avoid that extra pass by supplying ``size``, as computed by ``size_of``.
    """

    # Number of folders in one edition that triggers compaction into a single folder of the next edition.
    COMPACT_AT = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitions: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitions = dict(partitions or {})
        self.sort_by = sort_by

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return [folder.batch for folder in _list_current_folders(self.spark, self.path)]

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        return _next_batch_id(_list_current_folders(self.spark, self.path))

    def behind(self, source: "Table") -> list[int]:
        """Return the ``source`` batch IDs this table has yet to process. Both tables must share batch IDs."""
        last_batch_id = self.next_batch() - 1
        source_batch_ids = source.batches()
        if last_batch_id > max(source_batch_ids, default=-1):
            raise ValueError(
                f"{self.path} is ahead of {source.path}, so it was built from something else"
            )
        return [batch_id for batch_id in source_batch_ids if batch_id > last_batch_id]

    def scan(self) -> DataFrame:
        """Return stored rows with their ``batch`` and partition columns, which support partition pruning."""
        return self._scan(_list_current_folders(self.spark, self.path))

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by the ``partitions`` predicate. An unwritten table is empty."""
        return self._resolve(
            self.scan() if partitions is None else self.scan().filter(partitions)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        folders = [
            folder
            for folder in _list_current_folders(self.spark, self.path)
            if folder.batch == batch_id
        ]
        return self._scan(folders).drop("batch", *self.partitions)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        return self._resolve(self._scan_near(rows))

    def size_of(self, condition: Column) -> Column:
        """Return an aggregate estimating the bytes needed to sort the rows matching ``condition`` for this table."""
        return F.sum(
            when(
                condition, estimate_row_bytes(self._scan([]).drop("batch").schema)
            ).otherwise(0)
        )

    def append(
        self, rows: DataFrame, batch_id: int | None = None, size: int | None = None
    ) -> int:
        """Append ``rows`` as a batch, unless the table is already at or past ``batch_id``."""
        folders = _list_current_folders(self.spark, self.path)
        batch_id = _next_batch_id(folders) if batch_id is None else batch_id
        if batch_id >= _next_batch_id(folders):
            self._write(rows, _assign_batch_folder(folders, 0, batch_id), size)
        return batch_id

    def append_unseen(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
        log: "Table | None" = None,
    ) -> int:
        """Append the rows whose non-null ``key`` is not yet in ``log``, which defaults to this table."""
        log = log or self
        if not log.batches():
            return self.append(rows, batch_id)
        with cached(rows) if log.partitions else nullcontext():
            return self.append(
                rows.join(log.near(rows), list(key), "left_anti"), batch_id
            )

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, size: int | None = None
    ) -> None:
        """Replace the table's contents with ``rows`` as one batch, reusing the latest batch ID by default."""
        folders = _list_current_folders(self.spark, self.path)
        edition, last_batch_id = (
            (folders[0].edition + 1, folders[-1].batch) if folders else (0, 0)
        )
        if batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} has reached batch {last_batch_id} and cannot go back to {batch_id}"
            )
        self._write(
            rows,
            _assign_batch_folder(
                folders, edition, last_batch_id if batch_id is None else batch_id
            ),
            size,
        )

    def compact(self) -> None:
        """Compact all batches into one. Downstream tables must have caught up."""
        if len(self.batches()) > 1:
            self._merge(_list_current_folders(self.spark, self.path))

    def compact_recent(self) -> None:
        """Compact the latest batches once their count reaches ``COMPACT_AT``, leaving older ones untouched.

        This keeps the number of folders to read logarithmic in the number of batches. Downstream tables
        must have caught up.
        """
        while folders := _list_current_folders(self.spark, self.path):
            recent_folders = [
                folder for folder in folders if folder.edition == folders[-1].edition
            ]
            if len(recent_folders) < self.COMPACT_AT:
                break
            self._merge(recent_folders)

    def _merge(self, folders: Sequence[_BatchFolder]) -> None:
        rows = self._resolve(self._scan(folders))
        output_df = rows if self.partitions else rows.hint("rebalance")
        current_folders = _list_current_folders(self.spark, self.path)
        self._write(
            output_df,
            _assign_batch_folder(
                current_folders, folders[0].edition + 1, folders[-1].batch
            ),
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("batch", *self.partitions)

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        schema = ", ".join(
            [
                self.schema,
                *(
                    f"{name} BIGINT"
                    for name in [*_BatchFolder._fields, *self.partitions]
                ),
            ]
        )
        if not folders:
            return _empty_df(self.spark, schema).drop("first_batch", "edition")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(_folder_path(self.path, folder) for folder in folders)
        ).drop("first_batch", "edition")

    def _scan_near(self, rows: DataFrame) -> DataFrame:
        stored_df = self.scan()
        for name, expr in self.partitions.items():
            stored_df = stored_df.filter(
                array_contains(rows.agg(collect_set(expr)).scalar(), col(name))
            )
        return stored_df

    def _write(
        self, rows: DataFrame, folder: _BatchFolder, size: int | None = None
    ) -> None:
        fields = _empty_df(self.spark, self.schema).dtypes
        rows = rows.selectExpr(
            *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in fields)
        )
        rows = rows.withColumns(self.partitions) if self.partitions else rows
        # Rebalancing uses compressed sizes and never splits a shuffle block (one task's output for one partition).
        if (
            self.sort_by
            and (
                ranged_df := range_partition_for_sort(
                    rows, [*self.partitions, *self.sort_by], size
                )
            )
            is not None
        ):
            rows = ranged_df
        elif self.partitions:
            rows = rows.hint("rebalance", *self.partitions)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partitions, *self.sort_by)
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partitions).parquet(
            staging_path, compression="zstd"
        )
        files.rename_no_overwrite(
            self.spark, staging_path, _folder_path(self.path, folder)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only changed rows, and reads select the latest.

    Without ``combine``, incoming rows must be unique by key, upserts do not read existing rows, and the
    last row by ``order`` wins (by default, the most recently written). With ``combine``, stored and incoming
    rows with the same key are merged into one. Partition values must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Mapping[str, Column] | None = None,
        order: Sequence[Column | str] = ("batch",),
    ):
        super().__init__(spark, path, schema, partitions)
        self.key = list(key)
        self.combine = combine
        self.order = order

    def compared_with(self, batch_id: int) -> DataFrame:
        """Return the current rows with a ``before`` struct holding their values prior to ``batch_id``, if any.

        History is only available back to the last compaction.
        """
        stored_df = self.scan()
        values = struct(*stored_df.drop(*self.key, "batch", *self.partitions).columns)
        order = struct(*self.order)
        return (
            stored_df.groupBy(*self.key)
            .agg(
                max_by(values, order).alias("now"),
                max_by(values, when(col("batch") < batch_id, order)).alias("before"),
            )
            .select(*self.key, "now.*", "before")
        )

    def lookup(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the full key, or on the given key ``columns``."""
        return self._resolve(
            semi_join_null_safe(self._scan_near(rows), rows, columns or self.key)
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Upsert ``rows`` as a batch, unless the table is already at or past ``batch_id``."""
        stored_batch_ids = self.batches()
        if (
            stored_batch_ids
            and batch_id is not None
            and batch_id <= stored_batch_ids[-1]
        ):
            return batch_id
        self.compact_recent()
        if not self.combine:
            return self.append(rows, batch_id)
        if not stored_batch_ids:
            return self.append(self.combine(rows), batch_id)
        with cached(rows):
            return self.append(
                self.combine(self.lookup(rows).unionByName(rows)), batch_id
            )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        if len(self.batches()) > 1:
            stored_df = get_latest_by_key(stored_df, self.key, self.order)
        return super()._resolve(stored_df)


def publish(
    rows: DataFrame,
    path: str,
    partitions: Mapping[str, Column] | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as the new edition of the table at ``path`` and return them as stored."""
    table = Table(
        rows.sparkSession, path, rows.schema.toNullable().toDDL(), partitions, sort_by
    )
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest edition of a table published by an earlier run."""
    folders = _list_current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.option("recursiveFileLookup", True).parquet(
        *(_folder_path(path, folder) for folder in folders)
    )


def read_sink(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a streaming file sink's committed output, or return an empty DataFrame if there is none."""
    has_commits = files.find(
        spark, f"{path}/_spark_metadata/[0-9]*", r"/(\d+)(?:\.compact)?"
    )
    if (
        has_commits
        and (rows := spark.read.load(path, file_format, schema)).inputFiles()
    ):
        return rows
    return _empty_df(spark, schema)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the table's folders that new reads no longer use and that a retention policy may remove."""
    superseded_folders = set(_list_folders(spark, path, "*")) - set(
        _list_current_folders(spark, path)
    )
    return [_folder_path(path, folder) for folder in sorted(superseded_folders)]


def _list_folders(
    spark: SparkSession, path: str, first_batch: int | str
) -> list[_BatchFolder]:
    folder_regex = _folder_path("", _BatchFolder(*[r"(\d+)"] * 3))
    matches = files.find(
        spark, _folder_path(path, _BatchFolder(first_batch, "*", "*")), folder_regex
    )
    return sorted(_BatchFolder(*map(int, groups)) for groups in matches)


def _list_current_folders(spark: SparkSession, path: str) -> list[_BatchFolder]:
    folders: list[_BatchFolder] = []
    while (not folders or folders[-1].edition) and (
        candidates := _list_folders(spark, path, _next_batch_id(folders))
    ):
        folders += [
            folder for folder in candidates if folder.edition == candidates[-1].edition
        ]
    return folders


def _next_batch_id(folders: Sequence[_BatchFolder]) -> int:
    return folders[-1].batch + 1 if folders else 0


def _assign_batch_folder(
    folders: Sequence[_BatchFolder], edition: int, batch_id: int
) -> _BatchFolder:
    return _BatchFolder(
        _next_batch_id([folder for folder in folders if folder.edition > edition]),
        edition,
        batch_id,
    )


def _folder_path(path: str, folder: _BatchFolder) -> str:
    return "/".join(
        [path, *(f"{name}={value}" for name, value in folder._asdict().items())]
    )


def _empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS empty) WHERE false"
    )
