import random

from tests.support import (
    START,
    assert_rows,
    at,
    collect_sorted_rows,
    table,
    write_tables,
)
from wattloom import commands
from wattloom.jobs.bucket_snapshot import BucketSnapshot
from wattloom.operators import buckets, request_metrics
from wattloom.plans.portioned import bucket_bulk_upsert
from wattloom.plans.storage import bucket_state_stream


def requests(spark, rows):
    log_rows = [
        (seq, START, method, "/", key, body, 0.1) for seq, method, key, body in rows
    ]
    return table(spark, "storage_requests", log_rows)


def test_replay_returns_expected_response_for_each_request_type(spark):
    calls = [
        ("GET", None),
        ("DELETE", None),
        ("PUT", b"hello"),
        ("POST", b"x"),
        ("GET", None),
        ("DELETE", None),
    ]
    responses_df = buckets.replay_requests(
        requests(
            spark,
            [(seq, method, "1", body) for seq, (method, body) in enumerate(calls)],
        )
    )
    assert collect_sorted_rows(responses_df, "seq", "status", "outcome", "body") == [
        (0, 404, "not found", None),
        (1, 400, "bad request", None),
        (2, 200, "stored", None),
        (4, 200, "found", b"hello"),
        (5, 500, "deleted", None),
    ]


def test_error_causes_are_derived_from_bucket_state(spark):
    methods = ["GET", "PUT", "DELETE", "DELETE", "GET", "GET", "POST"]
    causes_df = buckets.summarize_error_causes(
        requests(
            spark, [(seq, method, "1", None) for seq, method in enumerate(methods)]
        )
    )
    assert collect_sorted_rows(causes_df, "status", "cause", "requests", "ids") == [
        (400, "id already deleted", 1, 1),
        (404, "id already deleted", 2, 1),
        (404, "id never changed before", 1, 1),
        (500, "delete succeeded", 1, 1),
    ]


def test_replay_with_hot_keys_matches_dict_reference(spark):
    rng = random.Random(1)
    state = {}
    log_rows = []
    expected = []
    for seq in sorted(rng.sample(range(2**62, 2**62 + 10**6), 4000)):
        method = rng.choices(buckets.METHODS, [200, 2, 1])[0]
        key = rng.choice(["hot", "HOT", str(rng.randrange(20))])
        body = rng.choice([None, b"", b"\xff%d" % seq])
        log_rows.append((seq, method, key, body))
        if method == "PUT":
            state[key] = body or b""
            expected.append((seq, 200, None))
        elif method == "GET":
            expected.append((seq, 200 if key in state else 404, state.get(key)))
        else:
            expected.append((seq, 400 if state.pop(key, None) is None else 500, None))
    assert_rows(
        buckets.replay_requests(requests(spark, log_rows)).select(
            "seq", "status", "body"
        ),
        expected,
    )


def test_bulk_changes_are_idempotent_and_stale_writes_do_not_restore_deleted_keys(
    spark, store
):
    snapshot = BucketSnapshot(spark, store)
    snapshot.apply(requests(spark, [(1, "PUT", "a", b"1"), (9, "PUT", "b", None)]))
    updates_df = requests(
        spark, [(2, "PUT", "a", b"2"), (3, "PUT", "b", b"3"), (4, "PUT", "c", b"4")]
    )
    assert_rows(
        snapshot.upsert(updates_df),
        [("a", 2, b"2", "replaced"), ("b", 9, b"", "kept"), ("c", 4, b"4", "inserted")],
    )
    unchanged_rows = [("b", "kept", None, b""), ("c", "kept", None, b"4")]
    assert_rows(
        snapshot.delete(
            requests(spark, [(0, "DELETE", key, None) for key in ("a", "a", "z", None)])
        ),
        [("a", "deleted", 500, None), ("z", "bad request", 400, None), *unchanged_rows],
    )
    snapshot.apply(updates_df)
    assert_rows(
        buckets.look_up(snapshot.read(), updates_df),
        [("a", 404, None, "not found"), ("b", 200, b"", None), ("c", 200, b"4", None)],
    )


def test_bulk_and_streaming_jobs_can_alternate_on_same_store(spark, store, tmp_path):
    steps = [
        (bucket_bulk_upsert, "PUT", "a"),
        (bucket_bulk_upsert, "PUT", "b"),
        (bucket_state_stream, "PUT", "c"),
        (commands.delete_buckets, "DELETE", "a"),
        (bucket_state_stream, "PUT", "d"),
        (commands.put_buckets, "PUT", "e"),
    ]
    for seq, (job, method, key) in enumerate(steps):
        input_dir = write_tables(
            tmp_path / job.__name__,
            storage_requests=[(seq, START, method, "/", key, b"", 0.1)],
        )
        job(spark, input_dir, store=store)
    assert collect_sorted_rows(BucketSnapshot(spark, store).read(), "bucket_id") == [
        (key,) for key in "bcde"
    ]


def test_duration_histogram_is_cumulative_over_bounds_and_minutes(spark):
    duration_rows = [
        (START, 0.005),
        (START, float("inf")),
        (at(60), float("nan")),
        (at(120), 10.5),
        (at(120), 0.03),
    ]
    log_df = spark.createDataFrame(
        duration_rows, "ts TIMESTAMP, duration_s DOUBLE"
    ).selectExpr("*", "'/' AS path", "'GET' AS method", "int(NULL) AS status")
    expected_counts = {START: [1] * 7, at(120): [1, 1, 2, 2, 2, 2, 3]}
    assert_rows(
        request_metrics.build_duration_histogram(log_df).select(
            "minute_start", "upper_bound", "requests"
        ),
        [
            (minute, *row)
            for minute, counts in expected_counts.items()
            for row in zip(request_metrics.DURATION_BOUNDS, counts)
        ],
    )
