"""Migrate community accounts into a single user table."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import identity, overlap
from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.tables import KeyedTable, Table

USERS_SCHEMA = ", ".join(
    [
        "email STRING",
        *(
            f"{name} STRUCT<updated_at TIMESTAMP, member_id BIGINT, value STRING>"
            for name in identity.CONTACT_COLUMNS
        ),
        "accounts BIGINT, communities ARRAY<STRING>",
    ]
)


class UserMigration:
    """Tables for the migrated accounts, which map each ``member_id`` to its user's email, and the merged users."""

    def __init__(self, spark: SparkSession, store: str):
        self.quarantine = Table(
            spark, f"{store}/quarantined_accounts", SCHEMAS["community_members"]
        )
        self.accounts = Table(
            spark, f"{store}/user_accounts", SCHEMAS["community_members"]
        )
        self.records = KeyedTable(
            spark, f"{store}/users", USERS_SCHEMA, ["email"], identity.merge_users
        )

    def merge(self, dump_df: DataFrame) -> None:
        """Merge an account dump. Accounts are deduplicated by ID, so merging is idempotent and order-independent."""
        self.quarantine.append_unseen(
            overlap.filter_missing_email(dump_df), ["member_id"]
        )
        self.accounts.append_unseen(overlap.user_accounts(dump_df), ["member_id"])
        for batch_id in self.records.behind(self.accounts):
            self.records.upsert(
                identity.to_user_records(self.accounts.read_batch(batch_id)), batch_id
            )

    def users(self) -> DataFrame:
        """Return one row per user with the latest known contact details."""
        return identity.to_user_view(self.records.read())
