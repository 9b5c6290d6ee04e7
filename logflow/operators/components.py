"""Connected components of a link table.

Links are rewritten in rounds until every node points straight at the least
node of its component.  A round lets each link's lower end move to that end's
own least neighbour, then ties all lower neighbours of a node to the least of
them; chains shorten by half or better each time.  Least neighbours come from
grouped aggregations, combined inside tasks, and links are saved every round
in the shared checkpoint folder, so a lost executor repeats one round only.
No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.plans.common import work_root


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, group) for every node of ``links`` that is linked to another:
    ``group`` is the least node it can reach.  Null ends link nothing."""
    work_root(links.sparkSession)

    def tidy(df: DataFrame) -> DataFrame:
        return df.where("high <> low").distinct().checkpoint()

    def least(df: DataFrame) -> DataFrame:
        """Each node's least lower neighbour.  Saved, so that the join with it
        can split a node that most links lead to."""
        return df.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).checkpoint()

    def mark(df: DataFrame) -> tuple:
        digest = F.sum(F.shiftrightunsigned(F.xxhash64("high", "low"), 24).cast("decimal(20,0)"))
        return tuple(df.agg(F.count(F.lit(1)), digest).first())

    pairs = tidy(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).dropna())
    seen = mark(pairs)
    while seen[0]:
        lower = least(pairs)
        pairs = tidy(
            pairs.join(lower, pairs["low"] == lower["node"], "left").select(
                "high", F.coalesce("least", "low").alias("low")
            )
        )
        lower = least(pairs)
        pairs = tidy(
            pairs.join(lower, pairs["high"] == lower["node"])
            .select(F.explode(F.array(
                F.struct(F.col("high"), F.col("least").alias("low")),
                F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            )).alias("link"))
            .select("link.*")
        )
        before, seen = seen, mark(pairs)
        if seen == before:
            break
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("group")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()
    )


def component_groups(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """(node, group_id, group_size): nodes that share a link value, directly
    or through others, form a group named by its least node.

    Nodes without any non-null, non-empty link form their own group.
    """
    distinct = pairs.select(node, link).distinct().checkpoint()
    known = distinct.where(F.col(link).isNotNull() & (F.col(link) != ""))
    # Each link value ties its nodes to the least of them.
    hubs = known.groupBy(link).agg(F.min(node).alias("_hub")).checkpoint()
    groups = linked_groups(known.join(hubs, link), node, "_hub")
    labels = (
        distinct.select(node)
        .distinct()
        .join(groups.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("group", node).alias("group_id"))
        .checkpoint()
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labels.join(sizes, "group_id").select(node, "group_id", "group_size")
