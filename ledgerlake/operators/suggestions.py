"""Suggested lookup entries for what a household has not mapped, by a vote of all households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM = ["kind", "key"]


def suggest_values(items: DataFrame, choices: DataFrame) -> DataFrame:
    """The value that most owners chose for each item.

    items: (owner_id, kind, item); choices: (owner_id, kind, item, value), the
    lookup entries of all owners. Items match ignoring case. An owner has one
    vote for each value; on a tie the smallest value wins. Votes are counted
    per distinct item before items are joined, so a common item stays small.
    Columns: owner_id, kind, item, suggestion, votes, voters.
    """
    ballots = choices.select("owner_id", "kind", F.lower("item").alias("key"), "value").distinct()
    votes = ballots.groupBy(*ITEM, "value").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy(*ITEM).agg(F.min(F.struct((-F.col("votes")).alias("order"), "value")).alias("best"))
    voters = ballots.select("owner_id", *ITEM).distinct().groupBy(*ITEM).agg(F.count(F.lit(1)).alias("voters"))
    result = best.join(voters, ITEM)
    return (items.withColumn("key", F.lower("item")).join(result, ITEM, "left")
            .select("owner_id", "kind", "item", F.col("best.value").alias("suggestion"),
                    F.coalesce(-F.col("best.order"), F.lit(0)).cast("long").alias("votes"),
                    F.coalesce("voters", F.lit(0)).cast("long").alias("voters")))
