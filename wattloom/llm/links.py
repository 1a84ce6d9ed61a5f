"""Group linked rows into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wattloom.operators.components import connected_components
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize


def with_component(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest node reachable from a row's ``node`` via ``edges (a, b)``, and ``kept``.

    ``kept`` is true if the row's id equals its ``component_id``, or if the row has no id.
    """
    components = materialize(connected_components(edges))
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labels = materialize(
        join_lookup(components, min_nodes, ["component"]).drop("component")
    )
    return (
        join_lookup(df, labels, ["node"], "left")
        .withColumn("component_id", coalesce("component_id", "node"))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )
