"""All raw files in this module, including the malformed ones, are synthetic test data."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    START,
    assert_rows,
    at,
    corrupt_parquet_files,
    readings,
    collect_sorted_rows,
    table,
)
from wattloom import commands
from wattloom.cli import main
from wattloom.jobs.layers import CorrectedGold, FrozenGold, Silver
from wattloom.jobs.raw_zone import (
    RawArchive,
    quarantine_files,
    parse_and_quarantine_lines,
)
from wattloom.jobs.retention import Retention
from wattloom.jobs.sensor_etl import REPORT_VIEW, SensorEtl
from wattloom.operators.readings import reconcile_cycles
from wattloom.plans.layers import gold_minute_backfill
from wattloom.sources.landing import LandingFolder, read_lines, write_files
from wattloom.sources.tables import Table
from wattloom.streaming.readings import EtlStream

INITIAL_FILES = {
    "m 0+%41.json": """{"id":"s1","dt":"2024-01-01T00:00:10.250000","value":10}
{"id":"s1","dt":"2024-01-01T00:00:20.500000","value":25}
{"id":"s1","dt":"2024-01-01T00:00:20.500000","value":25}

{"id":"s2","dt":"2024-01-01T00:00:30.000001","value":0}
{"id":"s2","dt":"2024-01-01T00:00:31.000001","value":-1}
{"dt":"2024-01-01T00:00:32.000001","value":5}
{"id":"s2","value":5}
{"id":"s2","dt":"2024-01-01T00:00:33.000001"}
"""
}
SECOND = {
    "m1.json": """{"id":"s1","dt":{"micros":1704067259999999},"value":40}
{"id":"s1","dt":{"micros":"1704067260000000"},"value":99,"extra":true}
{"id":"s3","dt":{"micros":1704067205000000},"value":7}""",
    "damaged.json": '{"id":"s4","dt":"2024-01-01T00:02:01","value":12}\n"not json"\n',
    "negative.json": '{"id":"s5","dt":"2024-01-01T00:03:01","value":-3}\n',
    "blank.json": "\n \n",
    "empty.json": "",
    "open.json.tmp": '{"id":"s6","dt":"2024-01-01T00:03:01","value":1}\n',
}
EXPECTED_FROZEN = [
    ("s1", START, 20.0, 3),
    ("s2", START, 0.0, 1),
    ("s3", START, 7.0, 1),
    ("s1", at(60), 99.0, 1),
]
EXPECTED_CORRECTED = [("s1", START, 25.0, 4), *EXPECTED_FROZEN[1:]]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))


def write_landing_files(
    landing: LandingFolder, files: dict[str, str], minute: int
) -> None:
    for name, content in files.items():
        path = Path(landing.path, name)
        path.write_text(content)
        os.utime(path, (at(minutes=minute).timestamp(),) * 2)


def sizes(etl: SensorEtl) -> list[int]:
    return [
        table.read().count()
        for layer in (etl.bronze, etl.silver)
        for table in (layer.rows, layer.log)
    ]


def test_cycles_load_each_stable_file_once_and_freeze_published_minutes(
    spark, store, landing
):
    etl = SensorEtl(spark, store)
    etl.run_cycle(landing, START)
    write_landing_files(landing, INITIAL_FILES, minute=1)
    write_landing_files(landing, SECOND, minute=3)
    etl.run_cycle(landing, at(minutes=3))
    assert sizes(etl) == [8, 1, 4, 1]
    for _ in range(2):
        SensorEtl(spark, store).run_cycle(landing, at(minutes=5))
    assert sizes(etl) == [12, 3, 7, 3]
    assert_rows(
        etl.bronze.log.read().drop("processed_at"),
        [(*INITIAL_FILES, 8), ("m1.json", 3), ("negative.json", 1)],
    )
    assert collect_sorted_rows(etl.bronze.rejected.read(), "file_name") == [
        ("blank.json",),
        ("damaged.json",),
        ("empty.json",),
    ]
    assert_rows(etl.gold.log.read(), [row[:2] for row in EXPECTED_FROZEN])
    cycles = collect_sorted_rows(
        reconcile_cycles(etl.bronze.history()),
        "loaded_at",
        "bronze_rows",
        "gold_rows",
        "frozen_out",
    )
    assert cycles == [(at(minutes=3), 8, 2, 0), (at(minutes=5), 4, 2, 1)]

    expected_report = [
        (sensor, f"{minute:%Y-%m-%d %H:%M:%S.%f}", *rest)
        for sensor, minute, *rest in EXPECTED_FROZEN
    ]
    assert [tuple(row) for row in spark.table(REPORT_VIEW).collect()] == expected_report

    etl.compact()
    write_landing_files(
        landing, {"damaged.json": SECOND["damaged.json"].splitlines()[0]}, minute=6
    )
    etl.run_cycle(landing, at(minutes=8))
    assert sizes(etl) == [13, 4, 8, 4]
    assert_rows(etl.gold.means(), [*EXPECTED_FROZEN, ("s4", at(120), 12.0, 1)])


@pytest.mark.parametrize(
    "late, means", [("freeze", EXPECTED_FROZEN), ("correct", EXPECTED_CORRECTED)]
)
def test_cycles_continue_after_compaction(
    spark, store, landing, monkeypatch, late, means
):
    monkeypatch.setattr(Table, "COMPACT_AT", 2)
    etl = SensorEtl(spark, store, late)
    for minute, files in enumerate([INITIAL_FILES, {"nothing.json": "{}"}, SECOND]):
        write_landing_files(landing, files, minute)
        etl.run_cycle(landing)
    assert (
        etl.bronze.rows.batches()
        == etl.silver.rows.batches()
        == etl.bronze.log.batches()
        == [1, 2]
    )
    assert len(etl.gold.rows.batches()) == 2
    assert sizes(etl) == [13, 4, 7, 4]
    assert_rows(etl.gold.means(), means)


def test_cycle_recovers_from_crash_before_each_write_when_new_files_arrive(
    spark, store, landing
):
    write_landing_files(landing, INITIAL_FILES, minute=1)
    targets = [
        "bronze.rows",
        "bronze.log",
        "silver.rows",
        "silver.log",
        "gold.rows",
        "gold.log",
    ]
    for layer, name in (target.split(".") for target in targets):
        failing_etl = SensorEtl(spark, store)
        with patch.object(
            getattr(getattr(failing_etl, layer), name),
            "append",
            side_effect=SimulatedCrash,
        ), pytest.raises(SimulatedCrash):
            failing_etl.run_cycle(landing)
        if name == "log":
            write_landing_files(landing, SECOND, minute=3)
    etl = SensorEtl(spark, store)
    etl.run_cycle(landing)
    assert sizes(etl) == [12, 3, 7, 3]
    assert_rows(etl.gold.means(), EXPECTED_FROZEN)


def test_load_command_can_keep_valid_lines_and_apply_late_corrections(
    spark, store, landing
):
    write_landing_files(landing, INITIAL_FILES | SECOND, minute=1)
    options = ["--refresh-seconds=0", "--late=correct", "--on-error=row"]
    main(["load", "--landing", landing.path, "--store", store, *options])
    assert_rows(
        SensorEtl(spark, store).gold.means(),
        [*EXPECTED_CORRECTED, ("s4", at(120), 12.0, 1)],
    )
    with pytest.raises(ValueError, match="late=correct"):
        SensorEtl(spark, store, late="freeze")


def test_file_stream_applies_late_corrections_and_skips_replayed_batch(
    spark, store, landing
):
    for minute, files in enumerate([INITIAL_FILES, SECOND]):
        write_landing_files(landing, files, minute)
        job = EtlStream(spark, store)
        job.catch_up(landing.listing_stream())
    job.etl.load_listed(landing.listing())
    assert_rows(job.result(), EXPECTED_CORRECTED)
    assert sizes(job.etl) == [12, 3, 7, 3]
    assert job.etl.bronze.rejected.read().count() == 3


def test_silver_recovers_from_crash_when_bronze_has_new_rows(spark, store):
    rows = [
        ("s", START, 1.0, "a", START),
        ("s", START, -1.0, "b", START),
        ("s", START, 2.0, "c", START),
    ]
    silver = Silver(spark, store)
    with patch.object(silver.log, "append", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        silver.load(table(spark, "sensor_readings", rows[:2]))
    silver.load(table(spark, "sensor_readings", rows))
    assert collect_sorted_rows(silver.rows.read(), "value") == [(1.0,), (2.0,)]
    assert collect_sorted_rows(silver.log.read(), "file_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize(
    "gold_type, first_minute", [(FrozenGold, (1.0, 1)), (CorrectedGold, (2.0, 2))]
)
def test_gold_load_is_idempotent(spark, store, gold_type, first_minute):
    early_df = readings(spark, [("s", at(1), 1.0)], loaded_at=at(120))
    late_df = readings(
        spark, [("s", at(2), 3.0), ("s", at(days=-9000), 5.0)], loaded_at=at(240)
    )
    for batch_df in (early_df, late_df, early_df.union(late_df)):
        gold_type(spark, store).load(batch_df)
    assert_rows(
        gold_type(spark, store).means(),
        [("s", START, *first_minute), ("s", at(days=-9000), 5.0, 1)],
    )


def test_incremental_loads_continue_after_rebuild(spark, store):
    early_df, late_df = (
        readings(spark, [("s", START, value)], at(value)) for value in (1.0, 3.0)
    )
    gold = CorrectedGold(spark, store)
    gold.rebuild(early_df)
    gold.rebuild(early_df)
    gold.load(early_df.union(late_df))
    assert_rows(gold.means(), [("s", START, 2.0, 2)])


def test_cycles_merged_out_of_order_or_after_crash_match_rebuild(spark, store):
    early_df, late_df = (
        readings(spark, [("s", START, value)], at(minutes=value))
        for value in (2.0, 4.0)
    )
    gold = CorrectedGold(spark, store)
    gold.load(late_df)
    with patch.object(gold.log, "append", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        gold.load(early_df)
    gold.load(early_df.union(late_df))
    assert_rows(gold.means(), [("s", START, 3.0, 2)])
    gold.rebuild(early_df)
    gold.load(late_df)
    assert_rows(
        gold.changes_after(at(minutes=2)), [("s", START, 3.0, 2, "updated", 2.0, 1)]
    )


@pytest.mark.parametrize(
    "late, means", [("freeze", EXPECTED_FROZEN), ("correct", EXPECTED_CORRECTED)]
)
def test_cycles_continue_after_backfill(spark, store, landing, tmp_path, late, means):
    write_landing_files(landing, INITIAL_FILES, minute=1)
    SensorEtl(spark, store, late).run_cycle(landing)
    commands.history(spark, store).write.parquet(
        str(tmp_path / "sensor_readings.parquet")
    )
    gold_minute_backfill(spark, str(tmp_path), store=store)
    write_landing_files(landing, SECOND, minute=3)
    SensorEtl(spark, store, late).run_cycle(landing)
    assert_rows(SensorEtl(spark, store).gold.means(), means)


@pytest.mark.parametrize("layer", [Silver, FrozenGold])
def test_downstream_layers_reject_second_source_in_either_order(
    spark, tmp_path, landing, layer
):
    external_df = readings(spark, [("s", START, 1.0)])
    first_store = str(tmp_path / "first")
    second_store = str(tmp_path / "second")
    layer(spark, first_store).load(external_df)
    with pytest.raises(ValueError, match="kept elsewhere"):
        SensorEtl(spark, first_store).run_cycle(landing)
    SensorEtl(spark, second_store).run_cycle(landing)
    with pytest.raises(ValueError, match="from elsewhere"):
        layer(spark, second_store).load(external_df)


@pytest.mark.parametrize("streamed", [False, True])
def test_files_load_regardless_of_name_prefix_or_age(spark, store, landing, streamed):
    names = ["a.json", "_b.json", ".c.json", "m_04:02.json", "[ü]*#?.json"]
    for batch, minute in ((names[:1], 0), (names[1:], -(10**7))):
        write_landing_files(landing, dict.fromkeys(batch, "{}"), minute)
        if streamed:
            EtlStream(spark, store).run(landing.listing_stream())
        else:
            SensorEtl(spark, store).run_cycle(landing)
    assert_rows(
        SensorEtl(spark, store).bronze.rows.read().select("file_name"),
        [(name,) for name in names],
    )


def test_reading_file_in_splits_returns_each_line_once(landing):
    lines = [f"{number}é" * (number % 7 + 1) for number in range(300)] + [
        "long" * 3_000,
        "last",
    ]
    content = "".join(
        line + ("\n", "\r\n", "\r")[index % 3] for index, line in enumerate(lines)
    ).rstrip()
    Path(landing.path, "big.json").write_bytes(content.encode())
    lines_df = read_lines(landing.listing(), piece_bytes=37)
    assert_rows(
        lines_df.filter("line != ''").select("line"), [(line,) for line in lines]
    )


def test_history_and_report_prune_hour_partitions(spark, store, landing):
    times = ["00:59:59", "01:00:00", "01:59:59", "02:00:00"]
    lines = [
        f'{{"id":"{sensor}","dt":"2024-01-01T{time}","value":1}}'
        for time in times
        for sensor in "ab"
    ]
    write_landing_files(landing, {"day.json": "\n".join(lines)}, minute=1)
    SensorEtl(spark, store).run_cycle(landing)
    corrupt_parquet_files(store, "event_hour=202401010[02]")
    time_range = {"start": "2024-01-01T01:00", "end": "2024-01-01T02:00"}
    expected = [("a", at(second), 1.0, None, None) for second in (3_600, 7_199)]
    assert_rows(commands.readings(spark, store, ["a"], **time_range), expected)
    assert commands.report(spark, store, **time_range).count() == 4


def test_replay_recovers_valid_lines_from_quarantined_files_once(spark, store, landing):
    valid_line = '{"id":"s1","dt":"2024-01-01T00:00:50","value":40}'
    write_landing_files(
        landing,
        INITIAL_FILES
        | {"cut.json": f"{valid_line}\n{valid_line[:20]}", "junk.json": "junk"},
        minute=1,
    )
    etl = SensorEtl(spark, store, late="correct")
    for expected_changes in ([("s1", START, 25.0, 4, 1, 20.0)], []):
        etl.run_cycle(landing)
        commands.quarantine(spark, landing.path, store)
        assert_rows(commands.replay(spark, store), expected_changes)
    assert_rows(etl.gold.means(), EXPECTED_CORRECTED[:2])
    skipped_df = spark.read.parquet(f"{store}/skipped_lines")
    assert collect_sorted_rows(skipped_df, "file_name", "line_number") == [
        ("cut.json", 2),
        ("junk.json", 1),
    ]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_retention_crash_and_reloads_do_not_lose_or_duplicate_readings(
    spark, store, write
):
    initial_rows = [("s", at(second), 1.0, "a", START) for second in (0, 0, 3_600)]
    late_rows = [("s", START, 1.0, "b", START)]
    retention = Retention(spark, store)
    retention.silver.load(table(spark, "sensor_readings", initial_rows))
    failing_table = retention.silver.rows if write == "replace" else retention.log
    with patch.object(failing_table, write, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        retention.upkeep(60, at(hours=2))
    retention.silver.load(table(spark, "sensor_readings", initial_rows + late_rows))
    for _ in range(2):
        retention.upkeep(120, at(hours=3))
    archived = [
        ("archive", at(hours=hour), "s", START, count, 1.0)
        for hour, count in ((2, 2), (3, 1))
    ]
    assert_rows(
        retention.inventory(), [*archived, ("silver", None, "s", at(3_600), 1, 1.0)]
    )


def test_quarantine_stores_malformed_content_once(spark, store):
    files_df = table(
        spark, "raw_files", [(name, START, content) for name, content in SECOND.items()]
    )
    quarantine_files(files_df, store)
    quarantined_df = quarantine_files(files_df, store).select("file_name", "content")
    assert_rows(
        quarantined_df,
        [(name, SECOND[name]) for name in ("damaged.json", "blank.json", "empty.json")],
    )
    assert parse_and_quarantine_lines(files_df, store).count() == 7
    bad_lines_df = spark.read.parquet(f"{store}/quarantined_lines")
    assert collect_sorted_rows(bad_lines_df, "file_name", "line_number", "line") == [
        ("damaged.json", 2, '"not json"')
    ]


def test_archived_files_are_restored_byte_for_byte(spark, store, landing, tmp_path):
    write_landing_files(landing, INITIAL_FILES, minute=1)
    Path(landing.path, "binary.gz").write_bytes(b"\xff\r\n\r\x00")
    for _ in range(2):
        main(["archive", "--landing", landing.path, "--store", store])
    main(["restore", "--store", store, "--folder", str(tmp_path / "restored")])
    for original in Path(landing.path).iterdir():
        restored = tmp_path / "restored" / original.name
        assert restored.read_bytes() == original.read_bytes()
        assert restored.stat().st_mtime == pytest.approx(
            original.stat().st_mtime, abs=0.002
        )
    assert RawArchive(spark, store).restore().count() == 2
    assert collect_sorted_rows(
        RawArchive(spark, store).restore(hour=START), "file_name"
    ) == [tuple(INITIAL_FILES)]


def test_archive_detects_content_mismatch(spark, store):
    archive = RawArchive(spark, store)
    archive.add(table(spark, "raw_files", [("a", START, "one")]))
    with pytest.raises(OSError, match="differs"):
        archive.add(table(spark, "raw_files", [("a", START, "two")]))


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(
            table(spark, "raw_files", [("../outside", START, "x")]),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside").exists()
