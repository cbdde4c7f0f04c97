"""Connected components of a link table, and of sets that are similar enough."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small
from wordlake.sinks.tables import write_step


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is its component's least node.

    Alternates two steps until nothing changes: every node's greater
    neighbours, then its smaller ones, are linked to the least node it sees.
    The number of rounds grows with the logarithm of the longest chain. Each
    round is written below the new folder ``work``, so a lost executor costs
    one round at most.
    """
    least = F.least("u", F.min("v").over(Window.partitionBy("u")))
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    before, step = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        larger = both.select("u", "v", least.alias("m")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        seen = larger.where("u <> v").distinct().select("u", "v", least.alias("m"))
        smaller = seen.select(F.col("v").alias("u"), F.col("m").alias("v")).union(seen.select("u", "m"))
        edges = write_step(smaller.where("u <> v").distinct(), f"{work}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and the places of the first shared entry allow a link."""
    room = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return (100 + percent) * room >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def similar_components(
    rows: DataFrame, percent: int, compare: Callable[[DataFrame, str], DataFrame], work: str
) -> DataFrame:
    """``node, root`` of the sets that links lead to, as from ``connected_components``.

    ``rows`` holds ``node, size, place, entry``: for a set ``node`` of ``size``
    members the first ones in an order common to all sets, such that linked
    sets share one of them. ``compare`` takes node pairs
    ``a, b`` and a name for its own tables and returns the linked pairs.

    Per entry, every set is first compared with one of them. Only those that are
    then still in different components are compared with each other. Tables
    between the steps are kept below the folder ``work``.
    """
    kept = lambda df, name: write_step(df, f"{work}/{name}")

    same = Window.partitionBy("entry")
    ordered = lambda a, b: (F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b"))
    shared = (
        rows.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
        .withColumn("pivot", F.min(F.struct("place", (-F.col("size")).alias("shorter"), "node", "size")).over(same))
        .where("low <> high")
        .select("entry", F.struct("node", "size", "place").alias("row"), F.struct("pivot.node", "pivot.size", "pivot.place").alias("pivot"))
        .where("row.node <> pivot.node")
    )
    shared = kept(shared, "shared")
    stars = kept(shared.where(_possible("row", "pivot", percent)).select(*ordered("row", "pivot")).distinct(), "stars")
    links = kept(compare(stars, "stars"), "links")
    groups = connected_components(links, f"{work}/groups")

    # What remains: sets that share an entry but are in different components.
    apart = (
        shared.join(broadcast_if_small(groups), F.col("row.node") == F.col("node"), "left")
        .select("entry", "row", F.coalesce("root", "row.node").alias("root"))
        .withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)})
        .where("low <> high")
        .select("entry", "row", "root")
    )
    apart = kept(apart, "apart")
    others = apart.select("entry", F.col("row").alias("other"), F.col("root").alias("other_root"))
    rest = (
        apart.join(others, "entry")
        .where("row.node < other.node and root <> other_root")
        .where(_possible("row", "other", percent))
        .select(*ordered("row", "other"))
        .distinct()
    )
    more = kept(compare(kept(rest, "rest"), "rest"), "more_links")
    return groups if more.isEmpty() else connected_components(links.union(more), f"{work}/all_groups")


def with_least_member(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Put ``component_id``, the least ``doc_id`` of a component, in the place of ``node``.

    A row without a node stays alone.
    """
    others = [c for c in members.columns if c != "node"]
    placed = members.join(groups, "node", "left").select(*others, F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(*others, F.coalesce("least", "doc_id").alias("component_id"))
