"""Applying the customer change feed (upserts and deletes) to the profile table.

Replayed messages are identical copies and count once. The last change per
customer wins (latest changed_at, then larger change_id) and is found with a
partially aggregated max_by, so an account with a very long change history
is combined in every task before the shuffle. The merge is one full outer
join of two tables that each have one row per customer.

Beside the profiles, a table remembers the last change of every customer,
deletions too. A message that arrives late or is replayed after newer ones
therefore neither brings back old values nor a deleted account.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.sources.outputs import Resumed, latest_version, read_version, write_version
from clientlens.sources.schemas import PROFILE_CHANGES, PROFILES
from clientlens.sources.tables import read_typed, table_path

# Profile fields that a change message carries (full image after the change).
MUTABLE = ["email", "city", "loyalty_tier", "is_subscribed", "preferred_contact"]


def last_changes(changes: DataFrame) -> DataFrame:
    distinct = changes.dropDuplicates(["change_id"])
    order = F.struct("changed_at", "change_id")
    payload = F.struct("change_id", "op", "changed_at", *MUTABLE)
    return distinct.groupBy("customer_id").agg(F.max_by(payload, order).alias("_last")).select(
        "customer_id", "_last.*"
    )


def apply_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The profile table after the feed; columns and order as in ``profiles``."""
    last = last_changes(changes).select(
        "customer_id", F.col("op").alias("_op"), F.col("changed_at").alias("_at"), *[F.col(c).alias(f"_new_{c}") for c in MUTABLE]
    )
    joined = profiles.join(last, "customer_id", "full")
    upsert = F.col("_op") == "upsert"
    cols = []
    for f in PROFILES.fields:
        c = f.name
        if c == "customer_id":
            cols.append(F.col(c))
        elif c in MUTABLE:
            cols.append(F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(upsert, F.col("_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.where(F.col("_op").isNull() | upsert).select(*cols)


def merge_changes_in_place(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Merge the feed into the versioned profile table at ``table``; return its new current version.

    The table is a folder of complete versions (v=0, v=1, ...); a merge writes the
    next one from the first and the last change of every customer so far, so
    readers always see a whole table, earlier versions stay readable, and no
    existing file is removed.
    """
    current = latest_version(spark, table)
    if current is None:
        raise ValueError(f"no profile table at {table}")
    columns = [f.name for f in PROFILE_CHANGES.fields]
    remembered, changes = os.path.join(table, "last_changes"), changes.select(*columns)
    # one more than the table's version would be left by a merge that failed halfway
    before = latest_version(spark, remembered, before=current + 1)
    if before is not None:
        changes = read_version(spark, remembered, before, PROFILE_CHANGES).select(*columns).unionByName(changes)
    write_version(last_changes(changes).select(*columns), remembered, current + 1)
    last = read_version(spark, remembered, current + 1, PROFILE_CHANGES)
    write_version(apply_changes(read_version(spark, table, 0, PROFILES), last), table, current + 1)
    return read_version(spark, table, current + 1, PROFILES)


def profile_upsert(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Load the profiles as the table's first version when it has none, then apply the change feed."""
    target = table or Resumed(spark, "profiles", table_path(source_dir, "profiles")).folder("table")
    if latest_version(spark, target) is None:
        write_version(read_typed(spark, table_path(source_dir, "profiles"), PROFILES, "profiles"), target, 0)
    changes = read_typed(spark, table_path(source_dir, "profile_changes"), PROFILE_CHANGES, "profile_changes")
    return merge_changes_in_place(spark, target, changes)
