"""Keeping fitted models, so that later deliveries are judged by the same language, toxicity or likelihood model.

A model is a folder of Parquet on any file system that Spark writes to. Its tables are copied by the executors, and its
bounded arrays and settings are one small table of NumPy and JSON values. Loading runs no stored code.
"""

import json
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.language import LanguageModel
from wattloom.llm.suffix_tree import SuffixTree
from wattloom.llm.toxicity import ToxicityModel

Model = LanguageModel | ToxicityModel | SuffixTree


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a folder that holds none of its kind. The values come last, so half a model cannot be loaded."""
    kind, values = type(model).__name__, {}
    for name, part in _flatten_fields(kind, model):
        if isinstance(part, DataFrame):
            part.write.parquet(f"{path}/{name}")
        elif isinstance(part, np.ndarray):
            np.save(buffer := BytesIO(), part, allow_pickle=False)
            values[name] = buffer.getvalue()
        else:
            values[name] = json.dumps(part).encode()
    table = pa.table({"name": list(values), "value": list(values.values())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{kind}")


def load_model[Kind: Model](spark: SparkSession, kind: type[Kind], path: str) -> Kind:
    """Read the model of this ``kind`` that was saved in a folder. Its tables stay there, and are read when used."""
    values = dict(spark.read.parquet(f"{path}/{kind.__name__}").collect())

    def build(name: str, declared: type) -> object:
        if is_dataclass(declared):
            return declared(
                *(
                    build(f"{name}.{field.name}", field.type)
                    for field in fields(declared)
                )
            )
        if declared is DataFrame:
            return spark.read.parquet(f"{path}/{name}")
        if declared is np.ndarray:
            return np.load(BytesIO(values[name]), allow_pickle=False)
        value = json.loads(values[name])
        return tuple(value) if isinstance(value, list) else value

    return build(kind.__name__, kind)


def _flatten_fields(name: str, value: object) -> Iterator[tuple[str, object]]:
    """The fields of nested dataclasses under their dotted names."""
    if not is_dataclass(value):
        yield name, value
        return
    for field in fields(value):
        yield from _flatten_fields(f"{name}.{field.name}", getattr(value, field.name))
