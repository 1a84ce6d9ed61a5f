"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import json
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START,
    assert_matches_sql,
    assert_rows,
    at,
    corrupt_parquet_files,
    data_dir,
    readings,
    collect_sorted_rows,
    table,
    write_tables,
)
from wattloom.cli import main
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.operators.flows import FLOW_TOPIC
from wattloom.plans import (
    flows,
    flows_sql,
    ingest,
    ingest_sql,
    layers,
    layers_sql,
    sensors,
    sensors_sql,
    storage,
    storage_sql,
)
from wattloom.sources.datasets import stream_table
from wattloom.sources.landing import LandingFolder, read_lines
from wattloom.sources.tables import Table
from wattloom.streaming.ingest import RangeAlerts
from wattloom.streaming.readings import MinuteMeans, Sessions
from wattloom.streaming.requests import RequestMetrics

SCALE = "sf0.001"
TABLE_SINK_STREAMS = [
    (ingest.stream_topic_health, ingest_sql.STREAM_TOPIC_HEALTH, "broker_messages"),
    (ingest.stream_range_alerts, ingest_sql.STREAM_RANGE_ALERTS, "broker_messages"),
    (flows.flows_stream_hourly, flows_sql.FLOWS_STREAM_HOURLY, "broker_messages"),
    (flows.flows_live_balance, flows_sql.FLOWS_LIVE_BALANCE, "broker_messages"),
    (flows.flows_live_report, flows_sql.FLOWS_LIVE_REPORT, "flow_records"),
    (layers.stream_latest_reading, layers_sql.STREAM_LATEST_READING, "sensor_readings"),
    (layers.stream_reading_dedup, layers_sql.STREAM_READING_DEDUP, "sensor_readings"),
    (
        sensors.stream_sensor_sessions,
        sensors_sql.STREAM_SENSOR_SESSIONS,
        "sensor_readings",
    ),
    (storage.bucket_state_stream, storage_sql.BUCKET_STATE_STREAM, "storage_requests"),
    (
        storage.request_metrics_stream,
        storage_sql.REQUEST_METRICS_STREAM,
        "storage_requests",
    ),
]


class IncrementalSource:
    """A mirror of the sample data directory in which one table is delivered in two batches."""

    def __init__(self, folder: Path, source: str, shuffled: bool = True):
        self.path = str(folder)
        self.source = folder / f"{source}.parquet"
        self.source.mkdir(parents=True)
        for original in Path(data_dir(SCALE)).glob("*.parquet"):
            if original.stem != source:
                (folder / original.name).symlink_to(original)
        rows = pq.read_table(f"{data_dir(SCALE)}/{source}.parquet")
        rows = (
            rows.take(np.random.default_rng(1).permutation(len(rows)))
            if shuffled
            else rows.sort_by("seq")
        )
        self.portions = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]

    def deliver(self) -> str:
        pq.write_table(
            self.portions.pop(0), self.source / f"portion-{len(self.portions)}.parquet"
        )
        return self.path


@pytest.mark.parametrize(
    "plan, sql, source",
    TABLE_SINK_STREAMS,
    ids=[case[0].__name__ for case in TABLE_SINK_STREAMS],
)
def test_stream_counts_rows_exactly_once_despite_crash_after_each_table_write(
    spark, store, tmp_path, monkeypatch, plan, sql, source
):
    feed = IncrementalSource(
        tmp_path / "feed", source, shuffled=plan is not storage.request_metrics_stream
    )
    plan(spark, feed.deliver(), store=store)
    feed.deliver()

    original_append = Table.append
    failed_paths = []
    result_df = None

    def append_and_fail_once(target, *args):
        batch_id = original_append(target, *args)
        if spark.streams.active and target.path not in failed_paths:
            failed_paths.append(target.path)
            raise ConnectionError("stopped by the test")
        return batch_id

    monkeypatch.setattr(Table, "append", append_and_fail_once)
    while result_df is None:
        try:
            result_df = plan(spark, feed.path, store=store)
        except StreamingQueryException as exc:
            assert "stopped by the test" in str(exc)
    assert failed_paths
    assert_matches_sql(result_df, data_dir(SCALE), sql)


def test_alerts_are_raised_once_across_restarts(spark, store, tmp_path):
    feed = IncrementalSource(tmp_path / "feed", "broker_messages")
    for _ in range(2):
        ingest.stream_range_alerts(spark, feed.deliver(), store=store)
    alerts_df = ingest.stream_range_alerts(spark, feed.path, store=store)
    assert_matches_sql(alerts_df, data_dir(SCALE), ingest_sql.STREAM_RANGE_ALERTS)


def test_alerts_reflect_sensor_list_updates(spark, store, tmp_path):
    list_path = tmp_path / "sensors.json"
    for second, range_max in enumerate([10, 40]):
        list_path.write_text(json.dumps({"s": {"range": [0, range_max]}}, indent=2))
        main(["load-sensors", "--lists", str(list_path), "--store", store])
        payload = json.dumps(
            {"id": "s", "dt": f"2024-01-01T00:00:0{second}", "value": 50}
        ).encode()
        messages_df = table(spark, "broker_messages", [("sensors", payload, START)])
        messages_df.write.mode("append").parquet(
            str(tmp_path / "broker_messages.parquet")
        )
        main(
            [
                "stream",
                "--job=range-alerts",
                "--data-dir",
                str(tmp_path),
                "--store",
                store,
                "--every-seconds=0",
            ]
        )
    assert collect_sorted_rows(RangeAlerts(spark, store).result(), "ts", "excess") == [
        (START, 40.0),
        (at(1), 10.0),
    ]


def test_minute_ingested_across_restart_is_loaded_as_one_file(
    spark, store, tmp_path, caplog
):
    feed = IncrementalSource(tmp_path / "feed", "broker_messages")
    for _ in range(2):
        main(
            [
                "ingest",
                "--data-dir",
                feed.deliver(),
                "--store",
                store,
                "--every-seconds=0",
            ]
        )
    assert "not UTF-8" in caplog.text
    no_delay_options = ["--refresh-seconds=0", "--buffer-minutes=0"]
    main(
        [
            "load",
            "--landing",
            f"{store}/raw",
            "--by-minute",
            "--store",
            store,
            *no_delay_options,
        ]
    )
    assert_matches_sql(
        SensorEtl(spark, store).gold.means(),
        data_dir(SCALE),
        ingest_sql.MESSAGES_TO_GOLD,
    )
    rerun_df = ingest.messages_to_gold(spark, feed.path, store=store)
    assert_matches_sql(rerun_df, data_dir(SCALE), ingest_sql.MESSAGES_TO_GOLD)


def test_restored_raw_file_names_preserve_minute_key(spark, store, tmp_path):
    raw_df = ingest.ingest_messages_to_raw(spark, data_dir(SCALE), store=store)
    main(["archive", "--landing", f"{store}/raw", "--by-minute", "--store", store])
    main(["restore", "--store", store, "--folder", str(tmp_path / "restored")])
    restored_df = read_lines(LandingFolder(spark, str(tmp_path / "restored")).listing())
    assert_rows(
        restored_df.selectExpr("substr(file_name, 6, 13)", "line"),
        collect_sorted_rows(raw_df, "minute_key", "line"),
    )


def test_minute_window_closes_after_two_minute_watermark_and_drops_late_readings(
    spark, store, tmp_path
):
    def run_batch(*rows):
        readings(spark, list(rows)).write.mode("append").parquet(
            str(tmp_path / "sensor_readings.parquet")
        )
        query = MinuteMeans(spark, store).start(
            stream_table(spark, str(tmp_path), "sensor_readings")
        )
        query.awaitTermination()
        return (
            collect_sorted_rows(MinuteMeans(spark, store).result()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert run_batch(
        ("s", at(1), 1.0), ("s", at(179.999), 5.0), ("s", at(999), -1.0)
    ) == ([], 2)
    assert run_batch(("s", at(2), 3.0), ("s", at(180), 5.0)) == (
        [("s", START, 2.0, 2)],
        2,
    )
    assert run_batch(("s", at(3), 100.0)) == ([("s", START, 2.0, 2)], 2)


def test_pre_epoch_timestamp_is_not_late_in_first_batch(spark, store, tmp_path):
    pre_epoch_ts = at(days=-20_000)
    readings(spark, [("s", pre_epoch_ts, 1.0), ("s", START, 2.0)]).write.parquet(
        str(tmp_path / "sensor_readings.parquet")
    )
    assert_rows(
        layers.stream_minute_mean(spark, str(tmp_path), store=store),
        [("s", pre_epoch_ts, 1.0, 1)],
    )


def test_empty_topic_ingests_no_rows(spark):
    assert ingest.ingest_messages_to_raw(
        spark, data_dir(SCALE), topic="silent"
    ).isEmpty()


def test_late_reading_merges_two_sessions_at_exact_gap_boundary(spark, store):
    job = Sessions(spark, store)
    job.add(
        readings(
            spark, [("s", START, 1.0), ("s", at(600), 2.0), ("s", at(900.000001), 7.0)]
        ),
        0,
    )
    assert job.result().count() == 3
    job.add(readings(spark, [("s", at(300), 6.0)]), 1)
    assert_rows(
        job.result(),
        [("s", START, at(600), 3, 3.0), ("s", at(900.000001), at(900.000001), 1, 7.0)],
    )


def test_session_micro_batch_prunes_unaffected_day_partitions(spark, store):
    job = Sessions(spark, store)
    job.add(readings(spark, [("s", at(-60), 1.0), ("s", at(60), 2.0)]), 0)
    assert_rows(job.result(), [("s", at(-60), at(60), 2, 1.5)])
    corrupt_parquet_files(store, f"day={int(at(-60).timestamp()) // 86_400}")
    job.add(readings(spark, [("s", at(120), 3.0), ("s", at(days=-9_000), 4.0)]), 1)
    assert collect_sorted_rows(
        job.table.read_batch(1), "session_start", "readings"
    ) == [(at(days=-9_000), 1), (at(60), 2)]


def test_micro_batch_updates_state_only_for_its_ids_and_delete_clears_state(
    spark, store, tmp_path
):
    job, seq = RequestMetrics(spark, store), count()

    def run_batch(*requests):
        """Append requests, restart the stream and return the total and updated state row counts."""
        rows = [
            (next(seq), START, method, "/", bucket_id, b"", 1.0)
            for method, bucket_id in requests
        ]
        query = job.start(
            stream_table(
                spark, write_tables(tmp_path, storage_requests=rows), "storage_requests"
            )
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        return state.numRowsTotal, state.numRowsUpdated

    assert run_batch(
        *(("PUT", bucket_id) for bucket_id in ["", "é\0a", *map(str, range(98))])
    ) == (100, 100)
    assert run_batch(
        ("PUT", "mine"), ("GET", ""), ("GET", "é\0a"), ("GET", "é\0b"), ("DELETE", "1")
    ) == (100, 1)
    assert run_batch(
        ("GET", "mine"), ("GET", "1"), ("DELETE", "2"), ("DELETE", "2"), ("GET", "")
    ) == (99, 0)
    expected = [
        ("DELETE", 400, 1),
        ("DELETE", 500, 2),
        ("GET", 200, 4),
        ("GET", 404, 2),
        ("PUT", 200, 101),
    ]
    assert collect_sorted_rows(job.result(), "method", "status", "requests") == expected


def test_request_metrics_partition_by_id_group_and_preserve_session_config(
    spark, store, tmp_path
):
    session = spark.newSession()
    rows = [(seq, START, "PUT", "/", str(seq % 50), b"", 1.0) for seq in range(200)]
    requests_df = stream_table(
        session, write_tables(tmp_path, storage_requests=rows), "storage_requests"
    )
    query = RequestMetrics(session, store).start(requests_df)
    query.awaitTermination()
    assert "hashpartitioning(id_group" in query._jsq.explainInternal(False)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 50
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_streaming_request_metrics_match_batch_for_null_duplicate_and_malformed_requests(
    spark, store, tmp_path
):
    # The IDs containing invalid UTF-8 are synthetic test data.
    ids = [b"", b"a", b"A", b"\xff", b"\xfe", None]
    seq = count(2**60)
    batches = [
        [
            ("DELETE", b"a"),
            ("PUT", b"a"),
            ("PUT", b""),
            ("PUT", b"\xff"),
            ("PUT", b"A"),
            ("DELETE", b"A"),
        ],
        [],
        [(method, bucket_id) for method in ("GET", None, "POST") for bucket_id in ids],
        [
            ("DELETE", b"\xfe"),
            ("PUT", b"a"),
            ("DELETE", b"a"),
            ("DELETE", b""),
            ("PUT", b""),
            ("PUT", None),
        ],
        [("GET", bucket_id) for bucket_id in ids],
    ]
    schema = "seq BIGINT, ts TIMESTAMP, method STRING, path STRING, bucket_id BINARY, duration_s DOUBLE"
    for batch in batches:
        rows = [
            (next(seq), START, method, repr(bucket_id), bucket_id, None)
            for method, bucket_id in batch
        ]
        duplicated_df = spark.createDataFrame(rows * 2, schema).coalesce(2)
        duplicated_df = duplicated_df.withColumn(
            "bucket_id", duplicated_df["bucket_id"].cast("string")
        )
        duplicated_df.write.mode("append").parquet(
            f"{tmp_path}/storage_requests.parquet"
        )
        streamed_df = storage.request_metrics_stream(spark, str(tmp_path), store=store)
    assert_rows(
        streamed_df,
        collect_sorted_rows(
            storage.request_duration(spark, str(tmp_path), step_seconds=10)
        ),
    )


def test_late_parts_of_loaded_minute_are_loaded_or_logged_as_rejected(
    spark, store, tmp_path
):
    def make_payload(second):
        return json.dumps(
            {"id": "s", "dt": f"2024-01-01T00:00:0{second}", "value": 1}
        ).encode()

    for payloads in (
        [make_payload(1)],
        [make_payload(2)],
        [make_payload(3), b"made-up damage"],
    ):
        input_dir = write_tables(
            tmp_path,
            broker_messages=[("sensors", payload, START) for payload in payloads],
        )
        ingest.messages_to_gold(spark, input_dir, store=store)
    bronze = SensorEtl(spark, store).bronze
    assert collect_sorted_rows(bronze.rows.read(), "ts") == [(at(1),), (at(2),)]
    assert_rows(
        bronze.rejected.read().drop("modified_at"),
        [("msgs_20240101_0000.json", "bad_lines", 1, 1)],
    )


def test_later_delivery_replaces_streamed_hour_in_live_report(spark, store, tmp_path):
    def run_report(**tables):
        report_df = flows.flows_live_report(
            spark, write_tables(tmp_path, **tables), store=store
        )
        return collect_sorted_rows(
            report_df.filter("section IN ('day', 'forecast')"),
            "period_start",
            "net_mwh",
            "stream_hours",
        )

    def make_forecast_rows(first_day, net_mwh):
        return [
            (at(days=day).date(), net_mwh, None)
            for day in range(first_day, first_day + 7)
        ]

    message = (
        FLOW_TOPIC,
        b'{"Datetime": "2024-01-01T10:00:05", "AT_CH_kWh": 2000}',
        START,
    )
    assert run_report(broker_messages=[message], flow_records=[]) == [
        (START.date(), 2.0, 1),
        *make_forecast_rows(1, 2.0),
    ]
    flow_records = [
        (day, 1, f"2024-01-0{day}T11:00:00+01:00", 5.0, *[None] * 8, START)
        for day in (1, 2)
    ]
    expected_days = [(at(days=day).date(), 5.0, 0) for day in (0, 1)]
    assert run_report(flow_records=flow_records) == [
        *expected_days,
        *make_forecast_rows(2, 5.0),
    ]
