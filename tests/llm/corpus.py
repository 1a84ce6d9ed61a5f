"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from wattloom.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !!",
    "  two  spaces\n\n and\ta tail  ",
    "non breaking  　 spaces\u0085 here\x1c\x00.",
    "It's ÉTÉ, we'll see: 漢字かな 🙂🙂 \U0001fae0 ▁mark <s> a<|endoftext|> b  <|endoftext|>",
    "ab" * 3_000,
    "again " * 3_000,
]
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "key content node component band tile first rows row marks rest kept size start score votes terms toxic own "
    "count context head cuts id chunk block segments taken copies point position n_tokens fingerprint piece_ids"
).split()


def random_words(
    seed: object, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate a reproducible list of random words from ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split a text into words (pure-Python reference implementation)."""
    text = text or ""
    return re.findall(WORD_PATTERN, text.encode().lower().decode() if lower else text)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``CONFLICTING_COLUMNS`` by default."""
    rows = [(*row, None, None)[:4] for row in rows]
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    docs = (
        spark.createDataFrame(pa.table(columns))
        .coalesce(2)
        .withColumn("n_chars", length("text").cast("long"))
    )
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each internal column name to expose name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return a row per edge-case text, followed by two identical rows and a row with a null id."""
    duplicate_row = (first_id - 1, " ".join(random_words("repeated", 70)))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
