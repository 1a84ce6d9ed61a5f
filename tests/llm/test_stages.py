from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support import assert_rows
from wattloom.llm.stages import resume_stages, run_stages
from wattloom.session import materialize


class RecordingStages:
    """Three stub stages that each drop the smallest id and record their calls and the files they read."""

    def __init__(self, failing=None):
        self.calls = []
        self.files = []
        self.failing = failing
        self.listed = [(name, self._stage(name)) for name in "abc"]

    def _stage(self, name):
        def run_stage(spark, docs, data_dir):
            if name == self.failing:
                raise InterruptedError
            materialized_df = materialize(docs)
            self.calls.append(name)
            self.files += [*docs.inputFiles(), *materialized_df.inputFiles()]
            return materialized_df.filter(
                materialized_df.id > materialized_df.groupBy().min().first()[0]
            )

        return run_stage

    def remaining_files(self):
        return {file for file in self.files if Path(urlsplit(file).path).exists()}


@pytest.fixture
def add_input(spark, tmp_path):
    def append_range(start, end):
        spark.range(start, end, numPartitions=1).write.parquet(
            str(tmp_path / "input"), mode="append"
        )
        return spark.read.parquet(str(tmp_path / "input"))

    return append_range


def collect_final_output(stages, docs, store):
    *_, (_, _, final_df) = resume_stages(stages.listed, docs, "unused", store)
    return final_df


def test_run_cleans_up_intermediate_files(add_input):
    docs, stages = add_input(0, 5), RecordingStages()
    assert_rows(run_stages(stages.listed, docs, "unused"), [(3,), (4,)])
    assert stages.remaining_files() == set(docs.inputFiles())


def test_resumes_from_failed_stage_and_restarts_on_new_input(add_input, store):
    docs, stages = add_input(0, 5), RecordingStages()
    with pytest.raises(InterruptedError):
        collect_final_output(RecordingStages(failing="c"), docs, store)
    for _ in range(2):
        assert_rows(collect_final_output(stages, docs, store), [(3,), (4,)])
        assert stages.calls == ["c"]
    assert_rows(
        collect_final_output(stages, add_input(5, 6), store), [(3,), (4,), (5,)]
    )
    assert stages.calls == ["c", "a", "b", "c"]


def test_empty_output_is_checkpointed(add_input, store):
    docs, stages = add_input(0, 0), RecordingStages()
    for _ in range(2):
        assert_rows(collect_final_output(stages, docs, store), [])
    assert stages.calls == ["a", "b", "c"]
