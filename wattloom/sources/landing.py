"""Landing folders of raw JSON Lines files.

Folders are listed and files are read in Spark tasks, using PyArrow file systems. Spark's built-in file sources
would index a folder's entire history in one process, and skip or reject names such as ``_a`` and ``a:b``.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    least,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    timestamp_millis,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from wattloom.operators.raw_lines import LINE_END_PATTERN, RAW_SUFFIX
from wattloom.session import materialize, get_shuffle_partitions

SPLIT_BYTES = 8 * 2**20
_TASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class LandingFolder:
    """A folder where collectors write raw files."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        """List each file's ``file_name``, ``modified_at``, ``size``, ``uri`` and ``unit`` (its validation group)."""
        return self._list_at(self.spark.range(1, numPartitions=1))

    def listing_stream(self) -> DataFrame:
        """Stream the full listing in every micro-batch. The consumer must track which files it has processed."""
        rate_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return self._list_at(rate_reader.load().select("value"))

    def files(self, file_names_df: DataFrame | None = None) -> DataFrame:
        """Read ``file_name``, ``modified_at`` and binary ``content`` for all files, or those in ``file_names_df``."""
        listing_df = (
            self.listing()
            if file_names_df is None
            else self.listing().join(file_names_df, "file_name", "left_semi")
        )
        splits_df = listing_df.withColumns({"start": lit(0), "end": col("size")})
        return _read_splits(
            splits_df.repartition(get_shuffle_partitions(self.spark), "uri")
        ).drop("unit")

    def _list_at(self, trigger_df: DataFrame) -> DataFrame:
        fs, root = _resolve_filesystem(self.path)
        base_uri = _as_uri(self.path).rstrip("/")

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in filter(len, batches):
                root_info = fs.get_file_info(root)
                file_infos = (
                    [root_info]
                    if root_info.is_file
                    else fs.get_file_info(FileSelector(root))
                )
                for chunk in batched(
                    (file for file in file_infos if file.is_file), 10_000
                ):
                    uris = [
                        (
                            base_uri
                            if root_info.is_file
                            else f"{base_uri}/{quote(file.base_name)}"
                        )
                        for file in chunk
                    ]
                    names, micros, sizes = zip(
                        *(
                            (file.base_name, file.mtime_ns // 1000, file.size)
                            for file in chunk
                        )
                    )
                    yield pa.record_batch(
                        {
                            "file_name": names,
                            "micros": micros,
                            "size": sizes,
                            "uri": uris,
                        }
                    )

        return trigger_df.mapInArrow(
            list_files, "file_name STRING, micros BIGINT, size BIGINT, uri STRING"
        ).selectExpr(
            "file_name",
            "timestamp_micros(micros) AS modified_at",
            "size",
            "uri",
            "file_name AS unit",
        )


class MinuteFolder(LandingFolder):
    """The ingest stream's output folder, restricted to committed files.

    Each part file is listed separately so that late parts are still loaded. All parts of an arrival minute
    form one validation unit and share the latest modification time among them.
    """

    def listing(self) -> DataFrame:
        # The sink's metadata log has one file per micro-batch; periodic compact files include all earlier entries.
        log_files_df = materialize(
            LandingFolder(self.spark, f"{self.path}/_spark_metadata").listing()
        )
        batch_id = regexp_extract("file_name", r"\A(\d+)(\.compact)?\z", 1).try_cast(
            "long"
        )
        (last_compact_id,) = (
            log_files_df.filter(col("file_name").endswith(".compact"))
            .agg(zeroifnull(F.max(batch_id)))
            .first()
        )
        entry = from_json(
            "line", "path STRING, size BIGINT, modificationTime BIGINT"
        ).alias("entry")
        entries_df = (
            read_lines(log_files_df.filter(batch_id >= last_compact_id))
            .select(entry)
            .select("entry.*")
        )
        stem = concat(
            lit("msgs_"), regexp_extract("path", "/minute_key=([^/]*)/[^/]*$", 1)
        )
        parts_df = entries_df.dropna().select(
            concat(
                stem, lit("_"), substring_index("path", "/", -1), lit(RAW_SUFFIX)
            ).alias("file_name"),
            timestamp_millis("modificationTime").alias("modified_at"),
            "size",
            col("path").alias("uri"),
            concat(stem, lit(RAW_SUFFIX)).alias("unit"),
        )
        return parts_df.withColumn(
            "modified_at", F.max("modified_at").over(Window.partitionBy("unit"))
        )


def read_lines(listing_df: DataFrame, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``unit`` and ``modified_at``, splitting large files across tasks.

    Empty lines are dropped, but a split with no other lines yields one so that empty files still appear.
    """
    (total_bytes,) = listing_df.agg(zeroifnull(F.sum("size"))).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_bytes / _TASK_BYTES), min(total_bytes // 2**20 + 1, parallelism)
    )
    splits_df = (
        listing_df.withColumn(
            "start", explode(sequence(lit(0), "size", lit(piece_bytes)))
        )
        .withColumn("end", least(col("start") + piece_bytes, "size"))
        .repartition(num_tasks, "uri", "start")
    )
    lines = array_remove(F.split(col("content").cast("string"), LINE_END_PATTERN), "")
    return (
        _read_splits(splits_df)
        .withColumn("line", explode_outer(lines))
        .fillna("", "line")
        .drop("content")
    )


def _read_splits(splits_df: DataFrame) -> DataFrame:
    """Read the lines that start in each byte range into ``content``, ignoring bytes beyond the listed size."""
    metadata_schema = splits_df.select("file_name", "unit", "modified_at").schema
    fs_cache: dict[str, tuple[FileSystem, str]] = {}

    def find_line_start(source: pa.NativeFile, position: int, size: int) -> int:
        while 0 < position < size:
            buffer = source.read_at(4_096, position - 1)
            if line_break := re.search(rb"[\r\n]", buffer):
                return min(position + line_break.start(), size)
            position += 4_096
        return min(position, size)

    def read_split(uri: str, start: int, end: int, size: int) -> bytes:
        folder, name = uri.rsplit("/", 1)
        fs, path = fs_cache.get(folder) or fs_cache.setdefault(
            folder, FileSystem.from_uri(folder)
        )
        with fs.open_input_file(f"{path}/{unquote(name)}") as source:
            start, end = find_line_start(source, start, size), find_line_start(
                source, end, size
            )
            return source.read_at(end - start, start)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, split in enumerate(
                batch.select(["uri", "start", "end", "size"]).to_pylist(), 1
            ):
                contents.append(read_split(**split))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= SPLIT_BYTES or num_read == len(batch):
                    metadata_batch = batch[num_read - len(contents) : num_read].select(
                        metadata_schema.names
                    )
                    yield metadata_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return splits_df.mapInArrow(
        read_partition, f"{metadata_schema.toNullable().toDDL()}, content BINARY"
    )


def _as_uri(path: str) -> str:
    return quote(path, safe=":/@%") if ":/" in path else Path(path).absolute().as_uri()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(_as_uri(path))


def read_sensor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read one sensor list per file, using the file's modification time as its publication time."""
    files_df = LandingFolder(spark, folder).files()
    return files_df.select(
        xxhash64("file_name", "modified_at").alias("list_id"),
        col("modified_at").alias("published_at"),
        col("content").cast("string").alias("doc"),
    )


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<file_name>`` unless it exists; return the input row count.

    Each file is written under a hidden name and then moved, so a load never sees a partial file. On a mounted
    file system, its modification time is set to ``modified_at``. Names that allow path traversal are rejected.
    """

    def write_file(name: str, micros: int, content: bytes) -> None:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a plain file name: {name!r}")
        if fs.get_file_info(f"{root}/{name}").type != FileType.NotFound:
            return
        staging_path = f"{root}/.pending-{uuid.uuid4().hex}"
        with fs.open_output_stream(staging_path) as target:
            target.write(content)
        if fs.type_name == "local":
            os.utime(staging_path, ns=(micros * 1000, micros * 1000))
        fs.move(staging_path, f"{root}/{name}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                write_file(*row)
            yield pa.record_batch({"files": pa.array([len(batch)], pa.int64())})

    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    output_df = files_df.select(
        "file_name", unix_micros("modified_at"), col("content").cast("binary")
    )
    return (
        output_df.mapInArrow(write_partition, "files BIGINT")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
