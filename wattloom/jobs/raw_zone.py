"""Raw zone maintenance: list raw files, quarantine malformed ones and archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, when

from wattloom.functions.time import HOUR, Instant, floor_time, hour_key, instant
from wattloom.operators import raw_lines
from wattloom.operators.ordered import with_global_row_number
from wattloom.operators.raw_lines import BUFFER_MINUTES
from wattloom.session import materialize
from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.tables import Table, publish

# A modified file is treated as a new version of the same file name.
FILE_VERSION_KEY = ["file_name", "modified_at"]


class FileListing:
    """Log of the load cycle in which each raw file became ready, used to plan and audit loads."""

    def __init__(self, spark: SparkSession, store: str):
        schema = "file_name STRING, modified_at TIMESTAMP, cycle_at TIMESTAMP, position BIGINT"
        self.log = Table(spark, f"{store}/listed_files", schema)

    def add_settled(
        self,
        files: DataFrame,
        cycle_at: Instant,
        buffer_minutes: float = BUFFER_MINUTES,
    ) -> None:
        """Log the files that are ready to load at ``cycle_at``, numbered in file name order."""
        ready_files = raw_lines.filter_ready_files(
            files.select(*FILE_VERSION_KEY), self.log.read(), cycle_at, buffer_minutes
        )
        self.log.append(
            with_global_row_number(ready_files, ["file_name"]).withColumn(
                "cycle_at", instant(cycle_at)
            )
        )


def parse_and_quarantine_lines(files: DataFrame, store: str) -> DataFrame:
    """Parse each line independently, quarantining malformed lines and keeping a file's valid ones."""
    parsed_lines = raw_lines.parse_lines(
        raw_lines.split_lines(files.drop("modified_at"))
    )
    classified_lines = parsed_lines.filter(
        raw_lines.is_valid_line() | raw_lines.is_malformed_line()
    )
    published_lines = publish(
        classified_lines.withColumn(
            "line", when(raw_lines.is_malformed_line(), col("line"))
        ),
        f"{store}/parsed_lines",
    )
    malformed_lines = published_lines.filter(raw_lines.is_malformed_line()).select(
        "file_name", "line_number", "line", "error"
    )
    publish(malformed_lines, f"{store}/quarantined_lines")
    return published_lines.drop("line_number", "line")


def file_quarantine_table(spark: SparkSession, store: str) -> Table:
    """Return the quarantine table, which holds unmodified copies of unloadable files with their diagnostics."""
    diagnostics_schema = "reason STRING, good_lines BIGINT, bad_lines BIGINT, first_bad_line BIGINT, first_error STRING"
    return Table(
        spark,
        f"{store}/quarantined_files",
        f"{SCHEMAS['raw_files']}, {diagnostics_schema}",
    )


def quarantine_files(files: DataFrame, store: str) -> DataFrame:
    """Copy unloadable reading files to the quarantine table, once per version, and return the table's contents."""
    quarantine = file_quarantine_table(files.sparkSession, store)
    new_files = raw_lines.filter_reading_files(files).join(
        quarantine.read(), FILE_VERSION_KEY, "left_anti"
    )
    quarantine.append(
        files.join(materialize(raw_lines.diagnose_files(new_files)), "file_name")
    )
    return quarantine.read()


class RawArchive:
    """Raw files compacted into large compressed Parquet files, partitioned by modification hour."""

    def __init__(self, spark: SparkSession, store: str):
        schema = "file_name STRING, modified_at TIMESTAMP, content BINARY"
        self.table = Table(
            spark, f"{store}/raw_archive", schema, {"hour": hour_key("modified_at")}
        )

    def add(self, files: DataFrame) -> None:
        """Archive new file versions, then verify every input file against its archived copy by checksum."""
        self.table.append(
            files.join(self.table.near(files), FILE_VERSION_KEY, "left_anti")
        )
        mismatches = compute_checksums(files).join(
            compute_checksums(self.table.near(files)),
            [*FILE_VERSION_KEY, "checksum"],
            "left_anti",
        )
        if mismatch := mismatches.first():
            raise OSError(
                f"the archived copy of {mismatch.file_name} differs from its source"
            )

    def restore(self, hour: Instant | None = None) -> DataFrame:
        """Return byte-identical copies of the files in the partition containing ``hour`` (all files by default)."""
        if hour is None:
            return self.table.read()
        return (
            self.table.scan()
            .filter(col("hour") == hour_key(instant(hour)))
            .drop("batch", "hour")
        )

    def latest(self, hour: Instant | None = None) -> DataFrame:
        """Like ``restore``, but return only the latest version of each file."""
        files = self.restore(hour)
        return files.join(
            files.groupBy("file_name").agg(F.max("modified_at").alias("modified_at")),
            FILE_VERSION_KEY,
        )


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's archive hour, size in bytes and SHA-256 checksum."""
    return files.select(
        "file_name",
        floor_time("modified_at", HOUR).alias("archive_hour"),
        "modified_at",
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("checksum"),
    )
