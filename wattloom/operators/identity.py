"""Identity resolution: match accounts that belong to the same user or person."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from wattloom.functions.text import normalize_text, normalize_phone, strip_or_null
from wattloom.operators.components import connected_components
from wattloom.operators.skew import join_in_tiles, join_lookup
from wattloom.session import materialize

CONTACT_COLUMNS = ["full_name", "phone", "street", "zip"]


def to_user_records(accounts: DataFrame) -> DataFrame:
    """Convert each account to a user record, versioning each contact field by ``updated_at`` and ``member_id``."""

    def to_versioned_field(col_name: str) -> Column:
        value = strip_or_null(col_name)
        return when(
            value.isNotNull(), struct("updated_at", "member_id", value.alias("value"))
        ).alias(col_name)

    return accounts.select(
        "email",
        *map(to_versioned_field, CONTACT_COLUMNS),
        lit(1).alias("accounts"),
        array("community").alias("communities"),
    )


def merge_users(records: DataFrame) -> DataFrame:
    """Merge user records by email, keeping the latest non-null value of each contact field."""
    communities = sort_array(array_distinct(flatten(collect_set("communities"))))
    return records.groupBy("email").agg(
        *(F.max(name).alias(name) for name in CONTACT_COLUMNS),
        F.sum("accounts").alias("accounts"),
        communities.alias("communities"),
    )


def to_user_view(users: DataFrame) -> DataFrame:
    """Flatten merged user records, dropping the version metadata."""
    contact_cols = [col(name)["value"].alias(name) for name in CONTACT_COLUMNS]
    return users.select(
        "email",
        *contact_cols,
        "accounts",
        array_join("communities", "+").alias("communities"),
    )


def resolve_identities(members: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    Each account is linked only to the lowest ``member_id`` with the same identifier, so the edge
    count is linear rather than quadratic in the number of accounts that share it.
    """
    identifiers = posexplode(
        array(normalize_text("email"), normalize_phone("phone"))
    ).alias("kind", "text")
    member_identifiers = materialize(
        members.select("member_id", identifiers).filter(isnotnull("text"))
    )
    identifier_stats = member_identifiers.groupBy("kind", "text").agg(
        F.min("member_id").alias("a"), count("*").alias("holders")
    )
    shared_identifiers = materialize(identifier_stats.filter(col("holders") > 1))
    edges = join_lookup(
        member_identifiers, shared_identifiers, ["kind", "text"]
    ).selectExpr("a", "member_id AS b")

    components = connected_components(edges).withColumnRenamed("node", "member_id")
    member_components = materialize(
        members.select("member_id", "community").join(components, "member_id", "left")
    )
    component_stats = (
        member_components.filter(isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("member_id").alias("person_id"),
            count("*").alias("accounts"),
            count_distinct("community").alias("communities"),
        )
    )
    return (
        join_lookup(
            member_components, materialize(component_stats), ["component"], "left"
        )
        .fillna(1, ["accounts", "communities"])
        .select(
            "member_id",
            coalesce("person_id", "member_id").alias("person_id"),
            "accounts",
            "communities",
        )
    )


def find_fuzzy_matches(members: DataFrame) -> DataFrame:
    """Find cross-community account pairs with the same zip, names within edit distance 1 and no shared email.

    Distinct names are matched first, then filtered by community and email, and only then expanded to
    accounts. This avoids pairing large groups of same-name accounts that cannot match. Groups that
    can match are paired with a tiled join to limit skew.
    """
    normalized = members.select(
        "member_id",
        "community",
        strip_or_null("zip").alias("zip"),
        normalize_text("full_name").alias("name"),
        coalesce(normalize_text("email"), lit("")).alias("email"),
    )
    accounts = materialize(normalized).dropna(subset=["zip", "name"])

    def expand_pairs(
        pairs: DataFrame,
        value_col: str,
        key_cols: list[str],
        join_fn: Callable = join_in_tiles,
    ) -> DataFrame:
        """Join both sides of each pair to their ``value_col`` values on zip and ``key_cols``."""
        values = accounts.select("zip", *key_cols, value_col)
        values = values if value_col == "member_id" else values.distinct()
        left_keys, right_keys = (
            ["zip", *(name + suffix for name in key_cols)] for suffix in "12"
        )
        pairs = pairs.join(values.toDF(*left_keys, value_col + "1"), left_keys)
        return join_fn(pairs, values.toDF(*right_keys, value_col + "2"), right_keys)

    name_pairs = find_similar_names(
        materialize(accounts.select("zip", "name").distinct())
    )
    community_pairs = expand_pairs(
        name_pairs, "community", ["name"], DataFrame.join
    ).filter(
        when(col("distance") == 0, expr("community1 < community2")).otherwise(
            expr("community1 != community2")
        )
    )
    email_pairs = expand_pairs(community_pairs, "email", ["name", "community"]).filter(
        "email1 != email2 OR email1 = ''"
    )
    return expand_pairs(
        email_pairs, "member_id", ["name", "community", "email"]
    ).select(
        least("member_id1", "member_id2").alias("member_a"),
        greatest("member_id1", "member_id2").alias("member_b"),
        "zip",
        "distance",
    )


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return the unique name pairs at edit distance 1 within each zip, plus each name paired with itself.

    Each name is expanded to patterns with a wildcard substituted or inserted at each position. Names
    one edit apart always share a pattern, so an equi-join finds every pair.
    """
    name = col("name")
    position = col("position")
    width = col("width")
    prefix = substr(name, lit(1), position)
    suffix = substr(name, position + width + 1)
    patterns = (
        _prefilter_by_name_halves(names)
        .withColumn("position", explode(sequence(lit(0), F.length(name))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(position + width <= F.length(name))
        .select(
            "zip",
            xxhash64("zip", prefix, position, suffix).alias("pattern"),
            "name",
            "width",
        )
    )
    substitution_patterns = patterns.filter(width == 1).selectExpr(
        "zip", "pattern", "name AS name1"
    )
    one_edit_pairs = (
        substitution_patterns.join(
            patterns.withColumnRenamed("name", "name2").hint("merge"),
            ["pattern", "zip"],
        )
        .filter(
            ((width == 0) | (col("name1") < col("name2")))
            & (levenshtein("name1", "name2", 1) == 1)
        )
        .selectExpr("zip", "name1", "name2", "1 AS distance")
        .distinct()
    )
    return one_edit_pairs.unionByName(
        names.selectExpr("zip", "name AS name1", "name AS name2", "0 AS distance")
    )


def _prefilter_by_name_halves(names: DataFrame) -> DataFrame:
    """Filter candidates using name halves as blocking keys, since one edit leaves half of the shorter name intact."""
    name = col("name")
    blocking_keys = [
        xxhash64("zip", length, lit(side), substring_fn(name, floor(length / 2)))
        for length in (F.length(name), F.length(name) - 1)
        for side, substring_fn in enumerate((left, right))
    ]
    keyed_names = names.withColumn("half", explode(array(*blocking_keys)))
    shared_keys = materialize(
        keyed_names.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    return (
        join_lookup(keyed_names, shared_keys, ["half"]).select("zip", "name").distinct()
    )
