from types import SimpleNamespace

import pytest

from wattloom.session import SCRATCH_DIR_ENV_VAR, new_scratch_path


@pytest.mark.parametrize(
    "master, settings, folder",
    [
        ("local[8]", {}, "/one-machine"),
        ("local", {"spark.checkpoint.dir": "/shared"}, "/shared"),
        ("yarn", {"spark.checkpoint.dir": "/shared/"}, "/shared"),
        ("yarn", {}, "/warehouse/scratch"),
        ("local-cluster[2,1,1024]", {}, "/warehouse/scratch"),
    ],
)
def test_cluster_never_uses_node_local_scratch_dir(
    monkeypatch, master, settings, folder
):
    monkeypatch.setenv(SCRATCH_DIR_ENV_VAR, "/one-machine")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/warehouse", **settings}
    )
    assert new_scratch_path(session).rpartition("/")[0] == folder
