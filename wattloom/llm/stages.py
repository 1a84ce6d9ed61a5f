"""Run a pipeline of corpus stages, where each stage reads the Parquet output of the previous one."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from wattloom.session import materialize_result
from wattloom.sources.tables import publish, read_published

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(stages: Sequence[Stage], docs: DataFrame, data_dir: str) -> DataFrame:
    """Run the stages in order and return the final output, materialized in shared scratch space.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted. Scratch
    space therefore holds data for one stage at a time, regardless of the number of stages.
    """
    if not stages:
        return docs
    *upstream, (_, last_stage) = stages
    return materialize_result(
        lambda: last_stage(
            docs.sparkSession, run_stages(upstream, docs, data_dir), data_dir
        )
    )


def resume_stages(
    stages: Sequence[Stage], docs: DataFrame, data_dir: str, checkpoint_dir: str
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield each stage's name, output path and DataFrame, running only the stages missing from ``checkpoint_dir``.

    ``docs`` must be read directly from files. Checkpoints are keyed by a fingerprint of those files, so changed input
    is reprocessed. Each output is published atomically. After changing a stage's logic, use a new ``checkpoint_dir``.
    """
    spark = docs.sparkSession
    run_dir = f"{checkpoint_dir}/input-{_hash_input_files(docs)}"
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{run_dir}/{stage_number}-{name}"
        try:
            output = read_published(spark, path)
        except FileNotFoundError:
            output = None
        if output is None:
            output = materialize_result(
                partial(stage, spark, docs, data_dir), partial(publish, path=path)
            )
        yield name, path, (docs := output)


def _hash_input_files(docs: DataFrame) -> str:
    """Return a hash of the input files' paths, sizes and modification times."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        docs.select(file_hash.alias("file"))
        .distinct()
        .agg(F.hex(zeroifnull(bit_xor("file"))))
        .first()[0]
    )
