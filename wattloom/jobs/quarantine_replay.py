"""Recover valid lines from quarantined raw files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.time import now
from wattloom.jobs.raw_zone import file_quarantine_table
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.operators import raw_lines
from wattloom.operators.keyed import get_latest_by_key
from wattloom.operators.readings import MINUTE_KEY
from wattloom.sources.tables import Table


def replay_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Load valid lines from quarantined files not in the bronze log, and return the minute windows that changed.

    The store must use the ``correct`` late-data policy. Each file is replayed once, using its latest version,
    and its malformed lines are written to ``skipped_lines``. Each returned row includes the number of readings
    ``recovered`` and the previous mean.
    """
    etl = SensorEtl(spark, store, late="correct", on_error="row")
    replayed_at = now()
    pre_replay_time = replayed_at - timedelta(microseconds=1)
    etl.catch_up(pre_replay_time)
    file_versions = raw_lines.exclude_logged_files(
        file_quarantine_table(spark, store).read(), etl.bronze.log.read()
    )
    pending_files = get_latest_by_key(
        file_versions.select("file_name", "modified_at", "content"),
        ["file_name"],
        ["modified_at"],
    )

    skipped_lines_table = Table(
        spark,
        f"{store}/skipped_lines",
        "file_name STRING, line_number BIGINT, line STRING, error STRING",
    )
    malformed_lines = raw_lines.parse_lines(
        raw_lines.split_lines(pending_files)
    ).filter(raw_lines.is_malformed_line())
    skipped_lines_table.append_unseen(
        malformed_lines, ["file_name", "line_number", "line"]
    )
    etl.load_contents(pending_files, replayed_at)
    return (
        etl.gold.changes_after(pre_replay_time)
        .filter("added > 0")
        .selectExpr(
            *MINUTE_KEY,
            "avg_temperature",
            "records_per_minute",
            "added AS recovered",
            "previous_avg",
        )
    )
