from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor

from tests.support import assert_rows, corrupt_parquet_files
from wattloom.operators.keyed import sum_by_key
from wattloom.session import materialize, materialize_result, new_scratch_path
from wattloom.sources import files
from wattloom.sources.tables import (
    KeyedTable,
    Table,
    publish,
    read_published,
    list_superseded_folders,
)

SCHEMA = "key INT, n BIGINT"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty(spark, store):
    table = Table(spark, store, SCHEMA)
    assert table.read().dtypes == [("key", "int"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_append_skips_duplicate_batch_ids(spark, store, frame):
    table = Table(spark, store, SCHEMA)
    for batch_id in (0, 1, 1, 0):
        table.append(frame((batch_id, 1)), batch_id)
    assert_rows(table.read(), [(0, 1), (1, 1)])


def test_behind_raises_when_target_is_ahead_of_source(spark, store, frame):
    source, target = (
        Table(spark, f"{store}/{name}", SCHEMA) for name in ("source", "follower")
    )
    source.append(frame((1, 1)))
    assert target.behind(source) == [0]
    target.append(frame((1, 1)), 9)
    with pytest.raises(ValueError, match="is ahead of"):
        target.behind(source)


def test_failed_write_is_invisible_to_plain_parquet_reader(spark, store, frame):
    table = Table(spark, store, SCHEMA)
    table.append(frame((1, 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), id) AS n"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_df)
    table.append(frame((2, 2)))
    assert_rows(
        spark.read.parquet(store).select("key", "n", "batch"), [(1, 1, 0), (2, 2, 1)]
    )


def test_upsert_merges_matching_keys_including_null_and_writes_only_affected_keys(
    spark, store, frame
):
    table = KeyedTable(spark, store, SCHEMA, ["key"], sum_by_key("key"))
    table.upsert(frame((1, 1), (None, 2), (3, 3)))
    batch_id = table.upsert(frame((None, 5), (1, 1), (4, 4)))
    assert_rows(table.read(), [(1, 2), (None, 7), (3, 3), (4, 4)])
    assert_rows(table.read_batch(batch_id), [(1, 2), (None, 7), (4, 4)])


def test_upsert_prunes_unaffected_partitions(spark, store, frame):
    table = KeyedTable(
        spark,
        store,
        SCHEMA,
        ["key"],
        sum_by_key("key"),
        {"tens": floor(col("key") / 10)},
    )
    table.upsert(frame((1, 1), (21, 1)))
    corrupt_parquet_files(store, "tens=2")
    assert_rows(table.read_batch(table.upsert(frame((1, 1)))), [(1, 2)])


def test_compaction_keeps_rows_and_still_skips_old_batches(
    spark, store, frame, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AT", 2)
    table = KeyedTable(spark, store, SCHEMA, ["key"], sum_by_key("key"))
    for batch_id in (0, 1, 2, 0, 1):
        table.upsert(frame((7, 1), (batch_id, 1)), batch_id)
    assert table.batches() == [1, 2]
    assert_rows(table.read(), [(7, 3), (0, 1), (1, 1), (2, 1)])


def test_compacting_recent_batches_does_not_rewrite_older_files(
    spark, store, frame, monkeypatch
):
    monkeypatch.setattr(Table, "COMPACT_AT", 2)
    table = KeyedTable(
        spark, store, SCHEMA, ["key"], partitions={"parity": col("key") % 2}
    )
    files_after_batch = []
    for batch_id in range(7):
        table.upsert(frame((batch_id % 3, batch_id)))
        files_after_batch.append(set(table.read_batch(3).inputFiles()))
    assert table.batches() == [3, 5, 6]
    assert files_after_batch[4] == files_after_batch[6] != files_after_batch[3]
    assert_rows(table.read(), [(0, 6), (1, 4), (2, 5)])
    assert not any(
        f"{folder}/" in file
        for folder in list_superseded_folders(spark, store)
        for file in table.scan().inputFiles()
    )


def test_listing_current_batches_does_not_scan_full_history(spark, store, monkeypatch):
    monkeypatch.setattr(Table, "COMPACT_AT", 2)
    table = Table(spark, store, SCHEMA)
    listed_paths = []
    original_find = files.find
    for batch_id in range(17):
        table.append(
            spark.range(1, numPartitions=1).selectExpr(f"{batch_id} AS key", "id AS n")
        )
        table.compact_recent()
    assert len(list_superseded_folders(spark, store)) == 30
    assert_rows(table.read(), [(batch_id, 0) for batch_id in range(17)])
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listed_paths.extend(paths := original_find(*args)) or paths,
    )
    assert table.batches() == [15, 16] and len(listed_paths) == 10


def test_replace_supersedes_earlier_batches_but_not_later_appends(spark, store, frame):
    table = Table(spark, store, SCHEMA)
    table.append(frame((1, 1)), 5)
    table.replace(frame((2, 2)))
    table.append(frame((3, 3)))
    assert_rows(table.read(), [(2, 2), (3, 3)])
    with pytest.raises(ValueError, match="cannot go back"):
        table.replace(frame((4, 4)), 5)


def test_republishing_replaces_rows_without_deleting_files(store, frame, spark):
    first_df = publish(frame((1, 1)), store)
    assert_rows(publish(frame((2, 2)), store), [(2, 2)])
    assert_rows(first_df, [(1, 1)])
    assert_rows(read_published(spark, store), [(2, 2)])
    assert list_superseded_folders(spark, store) == [
        f"{store}/first_batch=0/edition=0/batch=0"
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark, frame):
    scratch_path = new_scratch_path(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(frame((1, 1))).inputFiles()
    )


def test_materialize_result_deletes_only_its_own_intermediate_files(frame):
    existing_df = materialize(frame((1, 1)))
    intermediate_files = []

    def build():
        intermediate_df = materialize(frame((2, 2)))
        intermediate_files.extend(intermediate_df.inputFiles())
        return existing_df.union(intermediate_df)

    assert_rows(materialize_result(build), [(1, 1), (2, 2)])
    assert_rows(existing_df, [(1, 1)])
    assert intermediate_files and not any(
        Path(urlsplit(file).path).exists() for file in intermediate_files
    )
