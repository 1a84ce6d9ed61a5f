"""All payloads and lines in this module, including the malformed ones, are synthetic test data."""

import json
import random

from pyspark.sql.functions import col

from tests.support import START, assert_rows, at, data_dir, collect_sorted_rows, table
from wattloom.operators import messages, raw_lines
from wattloom.plans.ingest import ingest_messages_to_raw, normalize_payloads
from wattloom.sources.datasets import read_table

NULL_READING = (None, None, None)
LINES = {
    '{"id":"a","dt":"2024-01-01T00:00:10.250000","value":10}': (
        "a",
        at(10.25),
        10.0,
        None,
    ),
    '{"id": "a b", "dt": "2024-01-01T00:00:10.5", "value": -1.5}': (
        "a b",
        at(10.5),
        -1.5,
        None,
    ),
    '{"id":"a","dt":{"micros":1704067259999999},"value":0}': (
        "a",
        at(59.999999),
        0.0,
        None,
    ),
    '{"id":"a","dt":{"micros":"1704067260000000"},"value":"4.5"}': (
        "a",
        at(60),
        4.5,
        None,
    ),
    ' {"value":1e2,"dt":"2024-01-01T00:00:00","id":"f\\u00fc"}\t': (
        "fü",
        START,
        100.0,
        None,
    ),
    '{"id":"","dt":"2024-01-01T00:00:00","value":1}': ("", START, 1.0, None),
    '{"id":17,"Value":3,"meta":{"id":"b","value":[1]}}': ("17", None, None, None),
    '{"id":"a","value":NaN}': ("a", None, None, None),
    '{"id":"a","value":"x","value":2}': ("a", None, 2.0, None),
    '{"id":null,"dt":null,"value":null}': (*NULL_READING, None),
    "{}": (*NULL_READING, None),
    " \t": (*NULL_READING, "blank"),
    '{"id":"a","dt":"2024-01-01T00:00:00","value":1} crc=7f': (
        *NULL_READING,
        "not_object",
    ),
    '{"id":"a","dt":"2024-01-01T00:00:00","value":01}': (*NULL_READING, "not_object"),
    '{"id":"a\tb","dt":"2024-01-01T00:00:00","value":1}': (*NULL_READING, "not_object"),
    '{"id":"a","dt":{"micros":017},"value":1}': (*NULL_READING, "not_object"),
    '{"id":"a"},{"_seal":"0"}]': (*NULL_READING, "not_object"),
    '{"id":"a"}{"id":"b"}': (*NULL_READING, "not_object"),
    '{"id":"a","dt":"202': (*NULL_READING, "not_object"),
    "{'id':'a'}": (*NULL_READING, "not_object"),
    '[{"id":"a"}]': (*NULL_READING, "not_object"),
    "null": (*NULL_READING, "not_object"),
    '""': (*NULL_READING, "not_object"),
    "9": (*NULL_READING, "not_object"),
    '{"id":"a","dt":1704067200,"value":"fault"}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"2024-11-31T03:00:00","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"2023-02-29T03:00:00","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"2024-01-01T24:00:00","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"2024-01-01T00:00:00.1234567","value":1}': (
        *NULL_READING,
        "bad_time",
    ),
    '{"id":"a","dt":"2024-01-01T00:00:00Z","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"04:03:00","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"1704067200000000","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":"","value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":{"micros":1.5},"value":1}': (*NULL_READING, "bad_time"),
    '{"id":"a","dt":{"micros":9223372036854775807},"value":1}': (
        *NULL_READING,
        "bad_time",
    ),
    '{"dt":{}}': (*NULL_READING, "bad_time"),
    r'{"dt":"{\"micros\":5}"}': (*NULL_READING, "bad_time"),
    r'{"value":"\"NaN\""}': (*NULL_READING, "bad_value"),
    '{"value":"NaN"}': (*NULL_READING, "bad_value"),
    '{"value":"5d"}': (*NULL_READING, "bad_value"),
    '{"value":""}': (*NULL_READING, "bad_value"),
    '{"value":true}': (*NULL_READING, "bad_value"),
}
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def landed_value(payload: bytes):
    try:
        return json.loads(payload.decode())
    except json.JSONDecodeError:
        return payload.decode()


def is_utf8(payload: bytes) -> bool:
    return payload.decode(errors="ignore").encode() == payload


def canonical(value) -> tuple[str, str]:
    return JSON_TYPES.get(type(value), "number"), json.dumps(value, sort_keys=True)


def mutated_payloads(count: int) -> list[bytes]:
    """Fuzz valid and invalid lines by deleting, replacing or inserting at most one character."""
    rng, payloads = random.Random(3), []
    for _ in range(count):
        line = rng.choice([*LINES, *list(LINES)[:4] * 8])
        position = rng.randrange(len(line) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ \n\x00.-e0ü'])
        payloads.append(
            line[:position] + inserted + line[position + rng.randrange(2) :]
        )
    return sorted({payload.encode() for payload in payloads})


def make_broker_messages(spark, payloads):
    return table(
        spark, "broker_messages", [("sensors", payload, START) for payload in payloads]
    )


def test_parse_lines_returns_reading_or_first_error(spark):
    lines_df = spark.createDataFrame([(line,) for line in LINES], "line STRING")
    assert_rows(
        raw_lines.parse_lines(lines_df),
        [(line, *expected) for line, expected in LINES.items()],
    )


def test_json_object_detection_matches_strict_parser(spark):
    lines_df = spark.createDataFrame(
        [(payload.decode(),) for payload in mutated_payloads(6000)], "line STRING"
    )
    for line, sensor_id, value, error in collect_sorted_rows(
        raw_lines.parse_lines(lines_df), "line", "sensor_id", "value", "error"
    ):
        parsed = landed_value(line.encode())
        assert (error not in ("not_object", "blank")) == isinstance(parsed, dict), line
        if error is None and isinstance(parsed.get("id"), str) and value is not None:
            assert (sensor_id, value) == (parsed["id"], float(parsed["value"])), line


def test_normalization_preserves_value_of_every_decodable_payload(spark):
    payloads = [
        b"",
        b"12 monkeys",
        b"[a]",
        b'{\n  "a b": [1, 2.50]\n}\n',
        b" true ",
        b'"' + b"x\\n" * 50_000 + b'"',
    ]
    lines_df = messages.normalize_payloads(
        make_broker_messages(spark, [*payloads, b"\xff", *mutated_payloads(3000)])
    )
    line_by_payload = dict(collect_sorted_rows(lines_df, "payload", "line"))
    assert line_by_payload.pop(b"\xff") is None
    assert line_by_payload[payloads[3]] == '{"a b":[1,2.50]}'
    for payload, line in line_by_payload.items():
        assert "\n" not in line and "\r" not in line
        assert canonical(json.loads(line)) == canonical(landed_value(payload)), payload


def test_raw_ingestion_partitions_all_decodable_sensor_messages_by_minute(
    spark, caplog
):
    source_rows = collect_sorted_rows(
        read_table(spark, data_dir("sf0.01"), "broker_messages")
    )
    expected = [
        (f"{received_at:%Y%m%d_%H%M}", *canonical(landed_value(payload)))
        for topic, payload, received_at in source_rows
        if topic == "sensors" and is_utf8(payload)
    ]
    ingested_rows = collect_sorted_rows(
        ingest_messages_to_raw(spark, data_dir("sf0.01"))
    )
    assert sorted(
        (key, json_type, canonical(json.loads(line))[1])
        for key, json_type, line in ingested_rows
    ) == sorted(expected)
    assert "not UTF-8" in caplog.text


def test_every_message_is_normalized_or_marked_undecodable(spark):
    source_rows = collect_sorted_rows(
        read_table(spark, data_dir("sf0.01"), "broker_messages")
    )
    expected = [
        (topic, ts, canonical(landed_value(raw))[0] if is_utf8(raw) else None)
        for topic, raw, ts in source_rows
    ]
    assert_rows(normalize_payloads(spark, data_dir("sf0.01")).drop("line"), expected)


def test_field_profile_distinguishes_types_and_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"a":"4","b":{"c":1,"c":2},"\\"":"{"}',
        b'{"a":null,"a":4,"b":[true]}',
        b"{}",
        b'{"":false}',
        b"[1]",
    ]
    profile_df = messages.profile_fields(make_broker_messages(spark, payloads)).select(
        "field", "json_type", "share"
    )
    field_types = [
        ("a", "string"),
        ("a", "number"),
        ("b", "object"),
        ("b", "array"),
        ('"', "string"),
        ("", "boolean"),
    ]
    assert_rows(profile_df, [(*field_type, 0.25) for field_type in field_types])


def test_field_profile_and_topic_health_counts_match_strict_parser(spark):
    payloads = mutated_payloads(3000)
    objects = [
        value for value in map(landed_value, payloads) if isinstance(value, dict)
    ]
    fields = [
        (key, canonical(value)[0])
        for parsed in objects
        for key, value in parsed.items()
    ]
    profile_df = messages.profile_fields(make_broker_messages(spark, payloads)).select(
        "field", "json_type", "messages"
    )
    assert_rows(profile_df, [(*field, fields.count(field)) for field in set(fields)])
    health_df = messages.topic_health(make_broker_messages(spark, [*payloads, b"\xfe"]))
    assert_rows(
        health_df.select("undecodable", "not_object"),
        [(1, len(payloads) - len(objects))],
    )


def test_file_diagnostics_report_line_numbers_with_mixed_line_endings(spark):
    contents = {
        "good": "{}\r\n\r\n{}",
        "blank": " \n\t\n",
        "empty": "",
        "bad": '{}\r\r\n{"value":"x"}\n9\n',
    }
    files_df = table(
        spark,
        "raw_files",
        [(name, START, content) for name, content in contents.items()],
    )
    empty_diagnosis = ("empty", 0, 0, None, None)
    assert_rows(
        raw_lines.diagnose_files(files_df),
        [
            ("blank", *empty_diagnosis),
            ("empty", *empty_diagnosis),
            ("bad", "bad_lines", 1, 2, 3, "bad_value"),
        ],
    )


def test_only_unlogged_json_files_meeting_minimum_age_are_ready(spark):
    ages = {
        "due.json": 120,
        "young.json": 119,
        "old.txt": 999,
        "old.JSON": 999,
        "logged.json": 999,
    }
    files_df = table(
        spark, "raw_files", [(name, at(-age), "") for name, age in ages.items()]
    )
    ready_df = raw_lines.filter_ready_files(
        files_df, files_df.filter(col("file_name") == "logged.json"), START
    )
    assert collect_sorted_rows(ready_df, "file_name") == [("due.json",)]
