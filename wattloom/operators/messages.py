"""Parsing and profiling of broker messages with ``topic``, binary ``payload`` and ``received_at`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    replace,
    size,
    struct,
    when,
)

from wattloom.functions.json_text import (
    is_json_object,
    is_json_value,
    json_fields,
    minify_json,
    quote_json,
)
from wattloom.functions.once import evaluate_once
from wattloom.functions.text import decode_utf8
from wattloom.functions.time import MINUTE, floor_time
from wattloom.operators.raw_lines import is_plain_reading, parse_lines
from wattloom.session import materialize

SENSOR_TOPIC = "sensors"


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Return the messages whose topic exactly matches ``topic``."""
    return messages.filter(col("topic") == topic)


def normalize_payloads(messages: DataFrame) -> DataFrame:
    """Add a ``line`` column with the payload as single-line JSON, or null if it is not valid UTF-8.

    Valid JSON is minified. Other text is encoded as a JSON string, so no decodable content is lost.
    """
    text = col("line")
    compact_text = replace(replace(text, lit(": "), lit(":")), lit(", "), lit(","))
    line = (
        when(is_plain_reading(text), compact_text)
        .when(is_json_value(text), minify_json(text))
        .when(text.isNotNull(), quote_json(text))
    )
    return evaluate_once(
        messages.withColumn("line", decode_utf8("payload")), "line", line
    )


def extract_readings(messages: DataFrame) -> DataFrame:
    """Parse messages into readings with their ``received_at``, dropping incomplete rows."""
    lines = messages.select("received_at", decode_utf8("payload").alias("line"))
    return parse_lines(lines).select("sensor_id", "ts", "received_at", "value").dropna()


def topic_health(messages: DataFrame) -> DataFrame:
    """Compute message volume and invalid payload counts per topic and arrival minute."""
    text = col("text")
    return (
        messages.withColumn("text", decode_utf8("payload"))
        .groupBy("topic", floor_time("received_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
            count_if(isnull("text")).alias("undecodable"),
            count_if(~is_plain_reading(text) & ~is_json_object(text)).alias(
                "not_object"
            ),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level key and JSON type across each topic's JSON objects."""
    text = col("text")
    time_type = when(text.contains('{"micros"'), "object").otherwise("string")
    plain_fields = [
        struct(lit(field).alias("field"), lit(json_type).alias("json_type"))
        for field, json_type in (
            ("id", "string"),
            ("dt", time_type),
            ("value", "number"),
        )
    ]
    fields = when(is_plain_reading(text), array(*plain_fields)).otherwise(
        json_fields(text)
    )
    # Producers use few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = materialize(
        evaluate_once(
            messages.withColumn("text", decode_utf8("payload")), "fields", fields
        )
        .filter(col("fields").isNotNull())
        .groupBy("topic", "fields")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    keys = col("fields.field")
    deduplicated_fields = F.filter(
        "fields",
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["field"]
        ),
    )
    object_counts = schema_counts.groupBy("topic").agg(F.sum("n").alias("objects"))
    return (
        schema_counts.select("topic", "n", "first", "last", inline(deduplicated_fields))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.sum("n").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .join(object_counts, "topic")
        .withColumn("share", col("messages") / col("objects"))
        .select(
            "topic",
            "field",
            "json_type",
            "messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )
