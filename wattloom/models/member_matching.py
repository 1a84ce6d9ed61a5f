"""Entity resolution for member accounts, using shared emails as training labels.

Pairs that share an email are the positive examples. Different emails do not imply a non-match, because
people change theirs, so negative examples are sampled pseudo-randomly. Each negative pair is augmented
with copies that match on name, phone or address, to simulate people who share a name or a household.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattloom.functions.text import (
    normalize_text,
    normalize_phone,
    levenshtein_similarity,
    strip_or_null,
)
from wattloom.operators.skew import join_in_tiles, join_lookup
from wattloom.session import materialize

# Two accounts are compared if they match on at least one of these fields.
BLOCKING_KEYS = ["phone", "name", "street"]
FEATURES = ["name_similarity", "street_similarity", "zip_agreement", "phone_agreement"]
# Feature groups on which two different people can plausibly match.
COINCIDENTAL_MATCH_FEATURES = [
    [],
    ["name_similarity"],
    ["phone_agreement"],
    ["street_similarity", "zip_agreement"],
]
MATCH_THRESHOLD = 0.5
_NUM_FOLDS = 5
_ACCOUNTS_PER_NEGATIVE_PAIR = 8


def normalize_accounts(members: DataFrame) -> DataFrame:
    """Normalize account fields for comparison."""
    return members.select(
        "member_id",
        normalize_text("email").alias("email"),
        normalize_text("full_name").alias("name"),
        normalize_text("street").alias("street"),
        strip_or_null("zip").alias("zip"),
        normalize_phone("phone").alias("phone"),
    )


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    """Compute similarity features for accounts ``a`` and ``b``, from -1 (mismatch) to 1 (match); 0 if a value is missing."""
    similarities = [
        levenshtein_similarity("a.name", "b.name"),
        levenshtein_similarity("a.street", "b.street"),
        expr("double(a.zip = b.zip)"),
        expr("double(a.phone = b.phone)"),
    ]
    return pairs.select(
        col("a.member_id").alias("member_a"),
        col("b.member_id").alias("member_b"),
        *(
            coalesce(2 * similarity - 1, lit(0.0)).alias(name)
            for name, similarity in zip(FEATURES, similarities)
        ),
        when(col("a.email") == col("b.email"), 1.0).alias("label"),
        pmod(xxhash64("a.email"), _NUM_FOLDS).alias("fold"),
    )


def generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Generate candidate pairs with their features and ``fold``. The ``label`` is 1 for a shared email, else null.

    Every pair in a block that does not share an email is included, regardless of block size. Accounts with
    identical fields are deduplicated into one profile and compared once. To provide positive examples, each
    account is also paired with the lowest-id account that has the same email.
    """
    profile_key = to_json(struct(*accounts.drop("member_id").columns)).alias("fields")
    profiles = materialize(
        accounts.groupBy(profile_key).agg(
            F.min(struct(*accounts.columns)).alias("first")
        )
    )
    profile_ids = profiles.selectExpr("fields", "first.member_id AS profile")
    member_profiles = materialize(
        join_lookup(
            accounts.select("member_id", profile_key), profile_ids, ["fields"]
        ).drop("fields")
    )

    pair_features = _compute_pair_features(
        _generate_profile_pairs(profiles.select("first"))
    )
    left_expanded = pair_features.join(
        member_profiles.toDF("x", "member_a"), "member_a"
    )
    pairs = join_in_tiles(
        left_expanded, member_profiles.toDF("y", "member_b"), ["member_b"]
    )
    return (
        pairs.filter("member_a != member_b OR x < y")
        .withColumns({"member_a": least("x", "y"), "member_b": greatest("x", "y")})
        .select(*pair_features.columns)
        .union(_compute_pair_features(_generate_same_email_pairs(accounts)))
    )


def _generate_profile_pairs(profiles: DataFrame) -> DataFrame:
    """Pair profiles ``a`` and ``b`` that share no email, including self-pairs, only in their first shared block."""
    keys = posexplode(array(*(f"first.{name}" for name in BLOCKING_KEYS))).alias(
        "block", "key"
    )
    blocked = profiles.select(keys, "first").filter(isnotnull("key"))
    a, b = (blocked.withColumnRenamed("first", side) for side in "ab")
    first_shared_block = coalesce(
        *(
            when(expr(f"a.{name} = b.{name}"), block)
            for block, name in enumerate(BLOCKING_KEYS)
        )
    )
    return (
        join_in_tiles(a, b, ["block", "key"])
        .filter(col("block") == first_shared_block)
        .filter("a.member_id <= b.member_id AND (a.email = b.email) IS NOT TRUE")
    )


def _generate_same_email_pairs(accounts: DataFrame) -> DataFrame:
    accounts_with_email = accounts.filter(isnotnull("email")).select(
        "email", struct(*accounts.columns).alias("b")
    )
    first_by_email = (
        accounts_with_email.groupBy("email")
        .agg(F.min("b").alias("a"), count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(
        accounts_with_email, materialize(first_by_email), ["email"]
    ).filter("a.member_id < b.member_id")


def sample_negative_pairs(accounts: DataFrame) -> DataFrame:
    """Sample negative pairs from hash buckets, emitting each once per ``COINCIDENTAL_MATCH_FEATURES`` entry."""
    num_buckets = max(accounts.count() // _ACCOUNTS_PER_NEGATIVE_PAIR, 1)
    account = struct(*accounts.columns)
    sampled_pairs = accounts.groupBy(pmod(xxhash64("member_id"), num_buckets)).agg(
        F.min(account).alias("a"), F.max(account).alias("b")
    )

    def simulate_match(matching_features: Sequence[str]) -> Column:
        return struct(
            *(
                (lit(1.0) if name in matching_features else col(name)).alias(name)
                for name in FEATURES
            )
        )

    return _compute_pair_features(sampled_pairs.filter("a.email != b.email")).select(
        "member_a",
        "member_b",
        inline(array(*map(simulate_match, COINCIDENTAL_MATCH_FEATURES))),
        lit(0.0).alias("label"),
        "fold",
    )


def train(pairs: DataFrame) -> PipelineModel:
    """Fit on the labelled pairs outside fold 0, plus one synthetic match and non-match so both classes exist."""
    synthetic_pairs = pairs.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"2d * id - 1 AS {name}" for name in FEATURES), "double(id) AS label"
    )
    training_data = (
        pairs.filter("label IS NOT NULL AND fold != 0")
        .select(*FEATURES, "label")
        .unionByName(synthetic_pairs)
    )
    # There are few distinct feature rows, so train on those, weighted by count, instead of on every pair.
    weighted = training_data.groupBy(*FEATURES, "label").agg(
        count("*").cast("double").alias("weight")
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    ).fit(weighted)


def with_match_probability(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add each pair's match ``probability`` and the thresholded prediction ``same_person``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(pairs).select(
        *pairs.columns,
        probability.alias("probability"),
        (probability >= MATCH_THRESHOLD).alias("same_person"),
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute precision and recall on the labelled pairs in the holdout fold."""
    return scored.filter("label IS NOT NULL AND fold = 0").selectExpr(
        "count(*) AS pairs",
        "try_divide(count_if(same_person AND label = 1), count_if(same_person)) AS precision",
        "try_divide(count_if(same_person AND label = 1), count_if(label = 1)) AS recall",
    )


def filter_unlabeled_pairs(scored: DataFrame) -> DataFrame:
    """Return the scored candidate pairs that are not already matched by email."""
    return scored.filter(isnull("label")).drop("label", "fold")
