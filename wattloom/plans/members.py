"""Plans for energy community member accounts.

A user is identified by their trimmed, lowercased email address. Accounts without an email map to no user.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from wattloom.functions.text import strip_or_null
from wattloom.jobs.user_migration import UserMigration
from wattloom.models import member_matching
from wattloom.models.storage import save_and_reload
from wattloom.operators import identity, overlap
from wattloom.session import materialize, new_scratch_path, spread
from wattloom.sources.datasets import read_table
from wattloom.sources.tables import publish

log = logging.getLogger(__name__)


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_members")


def member_overlap_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None, top: int = 10
) -> DataFrame:
    """Publish the overall and pairwise user overlap between communities, and the most common zip codes.

    Each row's ``section`` is ``all``, ``pair`` or ``zip``. Percentages are the intersection over the union
    of the compared communities' users.
    """
    observation = Observation()
    members = _read_members(spark, data_dir).observe(
        observation, count_if(strip_or_null("email").isNull()).alias("unusable")
    )
    accounts = materialize(
        overlap.user_accounts(members).select("email", "community", "zip")
    )
    if missing_email_count := observation.get["unusable"]:
        log.warning(
            "%d accounts have no usable email and are left out of the overlap report",
            missing_email_count,
        )
    report = overlap.overlap_report(accounts, top)
    return publish(report, f"{store or new_scratch_path(spark)}/overlap_report")


def overlap_venn_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each exact combination of communities.

    These are the regions of a Venn diagram: every user is in exactly one.
    """
    return overlap.compute_venn_regions(
        overlap.user_accounts(_read_members(spark, data_dir))
    )


def overlap_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each zip code who belong to multiple communities.

    A user is counted under each of their zip codes, with all of their community memberships.
    """
    return overlap.compute_overlap_by_zip(
        overlap.user_accounts(_read_members(spark, data_dir))
    )


def overlap_pairs_approx(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store a sketch of each community's users, and estimate the overlaps from the sketches alone.

    Communities do not need to share their user lists. Results are exact up to about 65,000 users.
    """
    sketches = overlap.user_sketches(
        overlap.user_accounts(_read_members(spark, data_dir))
    )
    return overlap.estimate_overlap(
        publish(sketches, f"{store or new_scratch_path(spark)}/user_sketches")
    )


def member_identity_groups(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Resolve identities by shared email or phone number, and publish the account-to-person mapping.

    Matching is transitive and ignores placeholder phone numbers. A person's id is the lowest ``member_id``
    among their accounts.
    """
    return publish(
        identity.resolve_identities(_read_members(spark, data_dir)),
        f"{store or new_scratch_path(spark)}/account_persons",
    )


def unified_user_merge(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Migrate the communities sequentially into a single user table.

    Each attribute takes the latest non-null value across the user's accounts. The result is independent of
    community order, and an interrupted migration is safe to rerun.
    """
    members = _read_members(spark, data_dir)
    migration = UserMigration(spark, store or new_scratch_path(spark))
    for (community,) in members.select("community").distinct().toLocalIterator():
        migration.merge(members.filter(col("community") == community))
    return migration.users()


def member_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names across communities for accounts with the same zip code but no shared email.

    Returns one row per pair. ``distance`` is the edit distance between the two names, 0 or 1.
    """
    return identity.find_fuzzy_matches(spread(_read_members(spark, data_dir)))


def member_match_model(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Train and save the matching model, and score similar accounts that share no email.

    Returns one row per candidate pair with its features and the ``probability`` that both are the same person.
    Precision and recall on held-out pairs are stored and logged.
    """
    store = store or new_scratch_path(spark)
    accounts = materialize(
        member_matching.normalize_accounts(spread(_read_members(spark, data_dir)))
    )
    pairs = materialize(
        member_matching.generate_candidate_pairs(accounts).unionByName(
            member_matching.sample_negative_pairs(accounts)
        )
    )
    scored_pairs = member_matching.with_match_probability(
        save_and_reload(member_matching.train(pairs), f"{store}/match_model"), pairs
    )
    holdout_metrics = publish(
        member_matching.evaluate_holdout(scored_pairs), f"{store}/match_accuracy"
    )
    log.info(
        "held-out accuracy of the matching model: %s", holdout_metrics.first().asDict()
    )
    return member_matching.filter_unlabeled_pairs(scored_pairs)
