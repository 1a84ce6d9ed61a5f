"""All names, addresses and phone numbers in this module are synthetic test data."""

import random
from itertools import combinations
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.support import START, assert_rows, at, data_dir, collect_sorted_rows, table
from wattloom.jobs.user_migration import UserMigration
from wattloom.models import member_matching
from wattloom.operators import identity, overlap
from wattloom.operators.components import connected_components
from wattloom.plans.members import member_match_model
from wattloom.sources.datasets import read_table

FIELDS = ["community", "email", "phone", "full_name", "street", "zip", "updated_at"]


def members(spark, accounts: list[dict]):
    return table(
        spark,
        "community_members",
        [(n, *map(account.get, FIELDS)) for n, account in enumerate(accounts)],
    )


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_overlap_is_intersection_over_union_and_lists_disjoint_pairs(spark):
    users = {
        "A": ["ä", "b", "c"],
        "B": ["\tÄ ", "b", "b", "d"],
        "C": ["c", "e"],
        "D": [" ", None],
    }
    accounts_df = members(
        spark,
        [
            {"community": name, "email": email}
            for name in users
            for email in users[name]
        ],
    )
    assert_rows(
        overlap.overlap_report(overlap.user_accounts(accounts_df)).select(
            "label", "users", "percent"
        ),
        [("all", 0, 0.0), ("A+B", 2, 50.0), ("A+C", 1, 25.0), ("B+C", 0, 0.0)],
    )


def test_merge_takes_latest_non_blank_value_per_field_and_is_idempotent(spark, store):
    accounts_df = members(
        spark,
        [
            {
                "community": "B",
                "email": "U@x.example",
                "full_name": " New ",
                "phone": " ",
                "updated_at": at(1),
            },
            {
                "community": "A",
                "email": "u@x.example",
                "full_name": "Old",
                "phone": "1",
                "updated_at": START,
            },
            {"community": "A", "email": "u@x.example", "phone": "2", "zip": "0100"},
            {"community": "A", "email": ""},
        ],
    )
    for community in "BAAB":
        migration = UserMigration(spark, store)
        migration.merge(accounts_df.filter(accounts_df.community == community))
    assert_rows(
        migration.users(), [("u@x.example", "New", "1", None, "0100", 3, "A+B")]
    )
    assert collect_sorted_rows(migration.accounts.read(), "member_id", "email") == [
        (n, "u@x.example") for n in range(3)
    ]
    assert collect_sorted_rows(migration.quarantine.read(), "member_id") == [(3,)]


def test_identity_resolution_links_by_email_and_phone_and_ignores_placeholders(spark):
    keys = [
        ("a", "+1 2"),
        ("b", "(12)"),
        (" B", None),
        ("12", "000 00"),
        ("", "0"),
        ("", "none"),
    ]
    accounts_df = members(
        spark,
        [
            {"community": "AB"[n % 2], "email": e, "phone": p}
            for n, (e, p) in enumerate(keys)
        ],
    )
    assert_rows(
        identity.resolve_identities(accounts_df),
        [(n, 0, 3, 2) for n in range(3)] + [(n, n, 1, 1) for n in range(3, 6)],
    )


def test_fuzzy_matches_equal_brute_force_comparison(spark):
    rng = random.Random(9)
    accounts = [
        {
            "community": rng.choice("ABC"),
            "email": rng.choice([None, "x", "y"]),
            "zip": rng.choice(["1", "01", None]),
            "full_name": "".join(rng.choices("aä😀", k=rng.randint(1, 4))),
        }
        for _ in range(150)
    ]
    expected = [
        (n, m, a["zip"], edit_distance(a["full_name"], b["full_name"]))
        for (n, a), (m, b) in combinations(enumerate(accounts), 2)
        if a["zip"] and a["zip"] == b["zip"] and a["community"] != b["community"]
        if (not a["email"] or a["email"] != b["email"])
        and edit_distance(a["full_name"], b["full_name"]) <= 1
    ]
    assert_rows(identity.find_fuzzy_matches(members(spark, accounts)), expected)


def test_large_same_name_block_with_shared_email_yields_no_pairs(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id AS member_id",
        "string(id % 3) AS community",
        "'x' AS email",
        "'n' AS full_name",
        "'1' AS zip",
    )
    assert identity.find_fuzzy_matches(skewed_df).count() == 0


def test_large_same_name_block_distributes_pairs_across_tasks(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "id AS member_id",
        "string(id % 2) AS community",
        "string(NULL) AS email",
        "'n' AS full_name",
        "'1' AS zip",
    )
    pairs_per_task = [
        count
        for _, count in identity.find_fuzzy_matches(skewed_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(pairs_per_task) == 3_000**2 and max(pairs_per_task) < 0.4 * sum(
        pairs_per_task
    )


def test_candidates_include_all_pairs_in_block_without_shared_email(spark):
    rng = random.Random(1)
    choices = {
        "email": "xyz",
        "phone": "12345",
        "full_name": "abcd",
        "street": "stu",
        "zip": "78",
    }
    unique_email_account = {
        "email": "first",
        "phone": "1",
        "full_name": "a",
        "street": "s",
        "zip": "9",
    }
    accounts = [
        {name: rng.choice([*values, None]) for name, values in choices.items()}
        for _ in range(60)
    ]
    accounts = [unique_email_account, *accounts, *accounts[:20]]
    expected = [
        (
            n,
            m,
            0.0 if None in (a["zip"], b["zip"]) else 2.0 * (a["zip"] == b["zip"]) - 1,
        )
        for (n, a), (m, b) in combinations(enumerate(accounts), 2)
        if any(
            a[name] and a[name] == b[name] for name in ("phone", "full_name", "street")
        )
        if not a["email"] or a["email"] != b["email"]
    ]
    pairs_df = member_matching.generate_candidate_pairs(
        member_matching.normalize_accounts(members(spark, accounts))
    )
    assert_rows(
        member_matching.filter_unlabeled_pairs(pairs_df).select(
            "member_a", "member_b", "zip_agreement"
        ),
        expected,
    )


def test_model_matches_held_out_pairs_and_rejects_name_only_matches(spark, store):
    assert (
        member_match_model(spark, data_dir("sf0.01"), store=store)
        .filter("same_person")
        .count()
        > 0
    )
    metrics = spark.read.parquet(f"{store}/match_accuracy").first()
    assert metrics.pairs > 100 and metrics.recall > 0.9 and metrics.precision > 0.8

    person = {"full_name": "Ana Belo", "street": "Aweg 1", "zip": "1000", "phone": "11"}
    mistyped = person | {"full_name": "Ana Bela", "phone": None}
    same_name_only = person | {"street": "Zoluplatz 77", "zip": "2000", "phone": "22"}
    pairs_df = member_matching.generate_candidate_pairs(
        member_matching.normalize_accounts(
            members(spark, [person, mistyped, same_name_only])
        )
    )
    model = PipelineModel.load(str(next(Path(store, "match_model").iterdir())))
    assert collect_sorted_rows(
        member_matching.with_match_probability(model, pairs_df),
        "member_b",
        "same_person",
    ) == [(1, True), (2, False)]


def test_model_links_accounts_of_held_out_users_when_emails_are_masked(spark):
    accounts_df = member_matching.normalize_accounts(
        read_table(spark, data_dir("sf0.01"), "community_members")
    )
    is_held_out = xxhash64("email") < 0
    train_df = accounts_df.filter(~is_held_out)
    train_pairs_df = member_matching.generate_candidate_pairs(train_df).unionByName(
        member_matching.sample_negative_pairs(train_df)
    )
    masked_pairs_df = member_matching.generate_candidate_pairs(
        accounts_df.withColumn("email", lit(None).cast("string"))
    )
    matches_df = member_matching.with_match_probability(
        member_matching.train(train_pairs_df), masked_pairs_df
    ).filter("same_person")

    component_by_member = dict(
        collect_sorted_rows(
            connected_components(
                matches_df.selectExpr("member_a AS a", "member_b AS b")
            )
        )
    )
    held_out = collect_sorted_rows(
        accounts_df.filter(is_held_out), "member_id", "email"
    )
    true_pairs = [
        (a, b)
        for (a, email_a), (b, email_b) in combinations(held_out, 2)
        if email_a == email_b
    ]
    assert len(true_pairs) > 300
    assert sum(
        component_by_member.get(a, a) == component_by_member.get(b, b)
        for a, b in true_pairs
    ) > 0.95 * len(true_pairs)
