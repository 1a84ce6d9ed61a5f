"""Hourly cross-border electricity flows: parsing, calendar aggregations and data quality audits.

A column ``xx_ch_mwh`` is an import from neighbour XX, and ``ch_xx_mwh`` an export to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    zeroifnull,
)

from wattloom.functions.json_text import json_struct
from wattloom.functions.numbers import (
    sum_columns,
    finite_or_null,
    is_missing,
    zero_if_missing,
)
from wattloom.functions.once import evaluate_once
from wattloom.functions.text import decode_utf8
from wattloom.functions.time import (
    HOUR,
    floor_time,
    hours_in_day,
    local_date,
    parse_offset_time,
    parse_utc_time,
    seconds_between,
    time_bucket_index,
)

FLOW_TOPIC = "energy_flow_in_and_out_switzerland_electricity_per_second"
LOCAL_TIMEZONE = "Europe/Zurich"
NEIGHBOURS = ["AT", "DE", "FR", "IT"]
IMPORT_COLUMNS = [f"{country.lower()}_ch_mwh" for country in NEIGHBOURS]
EXPORT_COLUMNS = [f"ch_{country.lower()}_mwh" for country in NEIGHBOURS]
FLOW_COLUMNS = IMPORT_COLUMNS + EXPORT_COLUMNS
METRIC_COLUMNS = [*FLOW_COLUMNS, "nettoimport"]
# JSON keys of a per-second message, in the same order as METRIC_COLUMNS.
MESSAGE_KEYS = [
    *(f"{c}_CH_kWh" for c in NEIGHBOURS),
    *(f"CH_{c}_kWh" for c in NEIGHBOURS),
    "Nettoimport",
]
KWH_COLUMNS = [key.lower() for key in MESSAGE_KEYS]
# Maximum absolute difference between the reported and computed net import, in the unit of the flows.
NET_TOLERANCE = 0.001


def with_hour_start(records: DataFrame) -> DataFrame:
    """Parse ``datetime`` into ``hour_start``, which is null unless the input is a valid timestamp with an offset."""
    return evaluate_once(records, "hour_start", parse_offset_time(col("datetime")))


def filter_dated_flows(records: DataFrame) -> DataFrame:
    """Return the records with a valid timestamp, adding ``hour_start``."""
    return with_hour_start(records).filter(isnotnull("hour_start"))


def filter_undated_flows(records: DataFrame) -> DataFrame:
    """Return the records with a missing or invalid timestamp."""
    return records.filter(parse_offset_time(col("datetime")).isNull())


def balance_aggregates() -> list[Column]:
    """Build the ``imports_mwh``, ``exports_mwh`` and ``net_mwh`` aggregates, treating missing values as zero."""
    imports, exports = (
        F.sum(sum_columns(zero_if_missing(name) for name in names))
        for names in (IMPORT_COLUMNS, EXPORT_COLUMNS)
    )
    return [
        imports.alias("imports_mwh"),
        exports.alias("exports_mwh"),
        (imports - exports).alias("net_mwh"),
    ]


def compute_daily_balance(
    flows: DataFrame, *group_cols: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute imports, exports and net import per local day, and compare with the net reported by the source."""
    return (
        flows.groupBy(*group_cols, local_date("hour_start", zone).alias("day"))
        .agg(
            *balance_aggregates(),
            F.sum(zero_if_missing("nettoimport")).alias("reported_net_mwh"),
            F.count("*").alias("records"),
        )
        .withColumn("difference_mwh", col("reported_net_mwh") - col("net_mwh"))
        .select(
            *group_cols,
            "day",
            "imports_mwh",
            "exports_mwh",
            "net_mwh",
            "reported_net_mwh",
            "difference_mwh",
            "records",
        )
    )


def compute_hourly_balance(flows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute imports, exports and net import per UTC hour."""
    return flows.groupBy(
        *group_cols, floor_time("hour_start", HOUR).alias("hour_start")
    ).agg(*balance_aggregates())


def compute_daily_totals(
    flows: DataFrame, *group_cols: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Sum each metric per local day."""
    return flows.groupBy(*group_cols, local_date("hour_start", zone).alias("day")).agg(
        *(F.sum(zero_if_missing(name)).alias(name) for name in METRIC_COLUMNS),
        F.count("*").alias("records"),
    )


def calendar_periods() -> Column:
    """Build ``(grain, period_start)`` structs for the day, week (starting Monday) and month containing ``day``."""
    starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return array(*periods)


def compute_period_totals(flows: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Compute each area's totals by day, week (starting Monday) and month."""
    return (
        compute_daily_totals(flows, "area_id", zone=zone)
        .select("*", inline(calendar_periods()))
        .groupBy("area_id", "grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in [*METRIC_COLUMNS, "records"]))
    )


def latest_versions(flows: DataFrame) -> DataFrame:
    """Deduplicate to the latest delivered record per area and hour, summing ``versions`` across duplicates."""
    record = struct("record_id", *METRIC_COLUMNS, "delivered_at")
    return (
        flows.groupBy("area_id", "hour_start")
        .agg(
            max_by(record, struct("delivered_at", "record_id")).alias("last"),
            F.sum("versions").alias("versions"),
        )
        .select("area_id", "hour_start", "last.*", "versions")
    )


def audit_records(flows: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Count missing hours, duplicate rows and invalid rows for every day in each area's date range."""
    is_incomplete = greatest(*(is_missing(name) for name in METRIC_COLUMNS))
    computed_net = sum_columns(map(col, IMPORT_COLUMNS)) - sum_columns(
        map(col, EXPORT_COLUMNS)
    )
    # Count distinct hours with a bitmask: a day spans fewer than 32 hours, so each hour maps to its own bit.
    hour_bit = expr(
        f"shiftleft(1L, int(pmod(floor(unix_seconds(hour_start) / {HOUR}), 32)))"
    )
    counts = {
        "hours": bit_count(bit_or(hour_bit)),
        "repeated_rows": F.count("*") - bit_count(bit_or(hour_bit)),
        "incomplete_rows": count_if(is_incomplete),
        "negative_rows": count_if(least(*FLOW_COLUMNS) < 0),
        "mismatch_rows": count_if(
            ~is_incomplete & (F.abs(col("nettoimport") - computed_net) > NET_TOLERANCE)
        ),
    }
    daily_counts = flows.groupBy(
        "area_id", local_date("hour_start", zone).alias("observed")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    next_observed_day = lead("observed").over(
        Window.partitionBy("area_id").orderBy("observed")
    )
    return (
        daily_counts.withColumn(
            "until", coalesce(date_sub(next_observed_day, 1), "observed")
        )
        .withColumn("day", explode(sequence("observed", "until")))
        .withColumns(
            {
                name: when(col("day") == col("observed"), col(name)).otherwise(0)
                for name in counts
            }
        )
        .withColumn("expected_hours", hours_in_day("day", zone))
        .withColumn("missing_hours", col("expected_hours") - col("hours"))
        .select("area_id", "day", "expected_hours", "missing_hours", *counts)
        .drop("hours")
    )


def parse_flow_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into an event time ``ts`` (null if missing or invalid) and metrics in kWh.

    Metrics that are missing or are not finite numbers default to zero.
    """
    schema = ", ".join(["Datetime STRING", *(f"{key} DOUBLE" for key in MESSAGE_KEYS)])
    decoded = messages.withColumn("_text", decode_utf8("payload"))
    return evaluate_once(decoded, "_flow", json_struct(col("_text"), schema)).select(
        *messages.columns,
        parse_utc_time(col("_flow.Datetime")).alias("ts"),
        *(
            zeroifnull(finite_or_null(f"_flow.{key}")).alias(name)
            for key, name in zip(MESSAGE_KEYS, KWH_COLUMNS)
        ),
    )


def aggregate_hourly_kwh(parsed_messages: DataFrame) -> DataFrame:
    """Sum the metrics and count the messages per hour. Missing seconds are not imputed."""
    return (
        parsed_messages.filter(isnotnull("ts"))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            *(F.sum(name).alias(name) for name in KWH_COLUMNS),
            F.count("*").alias("messages"),
        )
    )


def audit_messages(parsed_messages: DataFrame) -> DataFrame:
    """Report missing seconds, duplicates, net mismatches and maximum delay for every hour in the observed range."""
    *flow_cols, reported_net = map(col, KWH_COLUMNS)
    computed_net = sum_columns(flow_cols[: len(IMPORT_COLUMNS)]) - sum_columns(
        flow_cols[len(IMPORT_COLUMNS) :]
    )
    audit_metrics = struct(
        F.count("*").alias("messages"),
        bitmap_count(bitmap_construct_agg(pmod(unix_seconds("ts"), HOUR))).alias(
            "seconds"
        ),
        count_if(F.abs(reported_net - computed_net) > NET_TOLERANCE).alias(
            "mismatches"
        ),
        F.max(seconds_between("ts", "received_at")).alias("max_delay_s"),
    )
    fill_end_hour = coalesce(
        lead("observed").over(Window.orderBy("observed")) - 1, "observed"
    )
    message_count = zeroifnull("found.messages")
    distinct_seconds = zeroifnull("found.seconds")
    return (
        parsed_messages.filter(isnotnull("ts"))
        .groupBy(time_bucket_index("ts", HOUR).alias("observed"))
        .agg(audit_metrics.alias("found"))
        .withColumn("until", fill_end_hour)
        .withColumn("hour", explode(sequence("observed", "until")))
        .withColumn("found", when(col("hour") == col("observed"), col("found")))
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            message_count.alias("messages"),
            (HOUR - distinct_seconds).alias("missing_seconds"),
            (message_count - distinct_seconds).alias("repeated_messages"),
            zeroifnull("found.mismatches").alias("mismatch_messages"),
            "found.max_delay_s",
        )
    )


def convert_to_mwh(hourly_totals: DataFrame) -> DataFrame:
    """Convert hourly message totals from kWh to MWh, using the column names of the batch records."""
    mwh_cols = [
        (col(kwh) / 1000).alias(mwh) for kwh, mwh in zip(KWH_COLUMNS, METRIC_COLUMNS)
    ]
    return hourly_totals.select("hour_start", *mwh_cols, "messages")


def merge_balances(
    batch_balance: DataFrame, stream_balance: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Merge hourly batch and stream balances into daily totals, preferring batch data for hours present in both."""
    stream_only = stream_balance.join(batch_balance, "hour_start", "left_anti")
    return (
        batch_balance.withColumn("delivered", lit(True))
        .unionByName(stream_only.withColumn("delivered", lit(False)))
        .groupBy(local_date("hour_start", zone).alias("day"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("imports_mwh", "exports_mwh", "net_mwh")
            ),
            count_if("delivered").cast("int").alias("batch_hours"),
            count_if(~col("delivered")).cast("int").alias("stream_hours"),
        )
    )
