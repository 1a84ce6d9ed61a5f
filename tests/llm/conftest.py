import pytest

from wattloom.operators import skew


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Reduce shuffle partitions: the test corpora are tiny, so extra tasks only add Python call overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Join lookup tables as if they were too large to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
