"""User overlap between energy communities. A user is identified by a normalized email address.

Users are first counted per combination of communities. Community pairs are then generated from
that small aggregate, never from user-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from wattloom.functions.numbers import percent
from wattloom.functions.once import evaluate_once
from wattloom.functions.text import normalize_text, strip_or_null
from wattloom.session import materialize

# 2^16 hashes: at most 1 MiB per sketch, exact up to that many users and within 0.4% beyond.
_SKETCH_BITS = 16
# Number of salt buckets for the first stage of merging a community's partial sketches.
_SKETCH_MERGE_TASKS = 512


def user_accounts(members: DataFrame) -> DataFrame:
    """Strip and lowercase each email, and drop accounts that have none."""
    return evaluate_once(members, "email", normalize_text("email")).filter(
        isnotnull("email")
    )


def filter_missing_email(members: DataFrame) -> DataFrame:
    """Return the accounts whose email is null or blank."""
    return members.filter(strip_or_null("email").isNull())


def _count_by_community_set(accounts: DataFrame) -> DataFrame:
    return (
        accounts.groupBy("email")
        .agg(
            sort_array(collect_set("community")).alias("communities"),
            count("*").alias("accounts"),
        )
        .groupBy("communities")
        .agg(count("*").alias("users"), F.sum("accounts").alias("accounts"))
    )


def _explode_community_pairs(df: DataFrame) -> DataFrame:
    remaining_communities = F.slice(
        "communities", col("index") + 2, size("communities")
    )
    exploded = df.select("*", posexplode("communities").alias("index", "community_a"))
    return exploded.withColumn("community_b", explode(remaining_communities)).drop(
        "communities", "index"
    )


def _pair_communities(per_community: DataFrame, metric_col: str) -> DataFrame:
    """Return one row per community pair, with the ``metric_col`` value of each side."""
    pairs = _explode_community_pairs(
        per_community.agg(sort_array(collect_list("community")).alias("communities"))
    )
    for side in "ab":
        metrics = per_community.selectExpr(
            f"community AS community_{side}", f"{metric_col} AS {metric_col}_{side}"
        )
        pairs = pairs.join(metrics, f"community_{side}")
    return pairs


def compute_venn_regions(accounts: DataFrame) -> DataFrame:
    """Count users and accounts per exact combination of communities."""
    combinations = materialize(_count_by_community_set(accounts))
    share = percent("users", combinations.agg(F.sum("users")).scalar())
    return combinations.select(
        array_join("communities", "+").alias("communities"),
        "users",
        "accounts",
        share.alias("percent"),
    )


def get_top_zips(accounts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zip codes by user count, with a 1-based rank in ``position``."""
    sort_order = [desc("users"), asc("zip")]
    user_zips = (
        accounts.select("email", strip_or_null("zip").alias("zip")).dropna().distinct()
    )
    top_zips = (
        user_zips.groupBy("zip")
        .agg(count("*").alias("users"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_zips.withColumn(
        "position", row_number().over(Window.orderBy(*sort_order))
    )


def overlap_report(accounts: DataFrame, top_n: int = 10) -> DataFrame:
    """Report the users shared by ``all`` communities and by each ``pair``, and the most common ``zip`` codes.

    Percentages are Jaccard similarities (intersection over union).
    """
    combinations = materialize(_count_by_community_set(accounts))
    sizes = (
        combinations.select(explode("communities").alias("community"), "users")
        .groupBy("community")
        .agg(F.sum("users").alias("size"))
    )
    overall_counts = combinations.withColumn(
        "everywhere", size("communities") == sizes.agg(count("*")).scalar()
    ).agg(
        F.sum(when(col("everywhere"), col("users"))).alias("users"),
        F.sum("users").alias("union"),
    )
    intersections = (
        _explode_community_pairs(combinations)
        .groupBy("community_a", "community_b")
        .agg(F.sum("users").alias("users"))
    )
    pair_counts = _pair_communities(sizes, "size").join(
        intersections, ["community_a", "community_b"], "left"
    )

    def build_section(
        name: str, counts: DataFrame, label: Column, union_size: Column
    ) -> DataFrame:
        return counts.fillna(0, "users").select(
            lit(name).alias("section"),
            label.alias("label"),
            "users",
            percent("users", union_size).alias("percent"),
        )

    pair_label = concat_ws("+", "community_a", "community_b")
    pair_union_size = expr("size_a + size_b - users")
    top_zips = get_top_zips(accounts, top_n).selectExpr(
        "'zip' AS section", "zip AS label", "users", "position"
    )
    return (
        build_section("all", overall_counts, lit("all"), col("union"))
        .unionByName(build_section("pair", pair_counts, pair_label, pair_union_size))
        .unionByName(top_zips, allowMissingColumns=True)
    )


def compute_overlap_by_zip(accounts: DataFrame) -> DataFrame:
    """Count the users per zip code, and how many of them belong to multiple or all communities."""
    memberships = accounts.groupBy("email").agg(
        size(collect_set("community")).alias("memberships")
    )
    community_count = accounts.agg(count_distinct("community")).scalar()
    return (
        accounts.select("email", strip_or_null("zip").alias("zip"))
        .dropna()
        .distinct()
        .join(memberships, "email")
        .withColumn("everywhere", col("memberships") == community_count)
        .groupBy("zip")
        .agg(
            count("*").alias("users"),
            count_if(col("memberships") > 1).alias("in_several"),
            count_if("everywhere").alias("in_all"),
        )
        .withColumn("percent_several", percent("in_several", "users"))
    )


def user_sketches(accounts: DataFrame) -> DataFrame:
    """Build one bounded-size theta sketch per community. Sketches store hashes, not email addresses."""
    return (
        accounts.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("community", "merger")
        .agg(theta_sketch_agg("email", _SKETCH_BITS).alias("sketch"))
        .groupBy("community")
        .agg(theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"))
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the intersection and union size of each community pair from its sketches."""
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")), union_size
    )
    return (
        _pair_communities(sketches, "sketch")
        .select(
            "community_a",
            "community_b",
            intersection_size.alias("in_both"),
            union_size.alias("in_either"),
        )
        .withColumn("percent", percent("in_both", "in_either"))
    )
