"""Groups of linked items, found without listing every pair of a group.

Candidates share a bucket. Each item is first held against one central item of
its buckets; most of a group of copies joins there. Then only items that lie in
different groups are compared, so no link between groups is lost and the pairs
within large groups are never made.

Many sets may be almost similar to one central set. What two of them share is
then known but for the elements that the central set lacks, so only pairs that
share enough of those are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from content_triage.llm.storage import discard, stored


def connected(links: DataFrame) -> DataFrame:
    """(item, component) for each item in ``links`` (a, b): the smallest item that can
    be reached. Self-links and repeated links are allowed, nulls are not.

    Each round hangs every item's neighbours on the smallest of them, until all
    links lead straight to the smallest item.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = larger.union(least.where("a != least")).distinct()
        to = hung.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hung.join(to, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        last, edges = edges, stored(smaller.union(to).distinct(), "links")
        discard(last)
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def is_link(percent: int) -> str:
    """Whether the Jaccard similarity of two compared sets is ``percent`` or more."""
    return f"100 * both >= {percent} * (a_size + b_size - both)"


def needed(percent: int) -> str:
    """How many elements that their hub lacks x and y must share to be similar. Of the
    hub's own elements they share at most those left to the one that lacks more."""
    union = "x_hub_size - least(x_lacks, y_lacks) + x_adds + y_adds"
    return f"ceil(({percent} * ({union}) - 100 * (x_hub_size - greatest(x_lacks, y_lacks))) / {100 + percent}.0)"


def _nearest(shared: DataFrame) -> DataFrame:
    """(item, hub) for items that meet a central item which meets more items than they do.

    Each item points to the most popular central item of those that it meets in at
    least half as many buckets as any other. Following that a few times leads a
    large group to the same hub.
    """
    met = shared.where("item != central").groupBy("item", "central").agg(F.count("*").alias("n"))
    met = stored(met, "met")
    popular = met.groupBy("central").agg(F.sum("n").alias("meets"))
    most = met.groupBy("item").agg(F.max("n").alias("most"))
    close = met.join(most, "item").where("2 * n >= most").join(popular, "central").select("item", "central", "meets")
    itself = popular.select(F.col("central").alias("item"), "central", "meets")
    first = stored(close.union(itself).groupBy("item").agg(F.max_by("central", F.struct("meets", "central")).alias("hub")).where("item != hub"), "hubs")
    discard(met)
    onward = first.toDF("hub", "next")
    hubs = first
    for _ in range(4):
        hubs = hubs.join(onward, "hub", "left").select("item", F.coalesce("next", "hub").alias("hub"))
    return hubs


def _between_groups(rows: DataFrame, by: list[str], condition: str) -> DataFrame:
    """Each two ``rows`` of different groups that are equal in ``by``, as a < b, with all
    columns of both. Of two groups, at most one is the central item's."""
    x, y = (rows.select(*by, *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in by]) for side in "xy")
    met = x.where("x_own != x_core").join(y, by).where(f"x_own != y_own and (y_own = y_core or x_item < y_item) and {condition}")
    return met.withColumns({"a": F.least("x_item", "y_item"), "b": F.greatest("x_item", "y_item")})


def meeting(members: DataFrame) -> DataFrame:
    """``members`` (bucket, item, rank) of the buckets that hold several items, with the
    ``central`` item, which is one of the smallest rank."""
    met = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = stored(members.join(met, "bucket").distinct(), "shared")
    central = shared.groupBy("bucket").agg(F.min_by("item", "rank").alias("central"), F.min("item").alias("least"), F.max("item").alias("most"))
    placed = stored(shared.join(central.where("least != most").select("bucket", "central"), "bucket"), "shared")
    discard(shared)
    return placed


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the groups of their item (``own``) and of their central item (``core``)."""
    own = groups.select("item", F.col("component").alias("own"))
    core = groups.select(F.col("item").alias("central"), F.col("component").alias("core"))
    placed = rows.join(own, "item", "left").join(core, "central", "left")
    return placed.withColumns({"own": F.coalesce("own", "item"), "core": F.coalesce("core", "central")}).drop("central")


def link_buckets(members: DataFrame, linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(item, component) of the items that are linked with another one.

    ``members`` (bucket, item, rank) lists the buckets of each item, all three as
    long; an item of the smallest rank is central to its bucket. ``linked``
    returns those of the pairs (a, b) that are links. Any shared bucket makes a pair.
    """
    shared = meeting(members)
    nearest = shared.where("item != central").groupBy("item", "central").agg(F.count("*").alias("n")).groupBy("item").agg(F.max_by("central", "n").alias("central"))
    first = stored(linked(nearest.toDF("a", "b")), "found")
    placed = stored(_grouped(shared, stored(connected(first), "groups")), "placed")
    return connected(first.union(linked(_between_groups(placed, ["bucket"], "true").select("a", "b").distinct())))


def link_sets(
    shared: DataFrame,
    compared: Callable[[DataFrame], DataFrame],
    percent: int,
    enough: Callable[[DataFrame], DataFrame],
    possible: str = "true",
    traits: DataFrame | None = None,
) -> DataFrame:
    """(item, component) of the sets that are linked with another one.

    ``shared`` is what ``meeting`` returns. ``compared`` takes pairs (a, b) and
    returns (a, b, both, a_size, b_size, rest): the sizes of the sets and of what
    they share, and the elements of a that b lacks, as an array of long.
    ``possible`` is a condition on the ranks ``x_rank`` and ``y_rank`` of two items that
    meet, and on their ``traits`` (item, ...), named in the same way. ``enough`` turns
    the meetings of pairs (a, b, x_rank, y_rank), one for each bucket that a pair
    shares, into the pairs worth a look.
    """
    looked = stored(compared(_nearest(shared).toDF("a", "b")), "compared")
    first = looked.where(is_link(percent)).select("a", "b")
    groups = stored(connected(first), "groups")

    # What each item lacks of its hub and adds to it. A hub is its own.
    near = looked.where("2 * both >= greatest(a_size, b_size)").dropDuplicates(["a"])
    near = near.selectExpr("a as item", "b as hub", "b_size as hub_size", "b_size - both as lacks", "a_size - both as adds", "rest")
    hubs = near.selectExpr("hub as item", "hub", "hub_size", "0L as lacks", "0L as adds", "cast(array() as array<bigint>) as rest").dropDuplicates(["item"])
    near = stored(near.join(hubs, "item", "left_anti").union(hubs), "near")

    placed = _grouped(shared, groups).join(near.drop("rest"), "item", "left")
    placed = stored(placed if traits is None else placed.join(traits, "item"), "placed")
    apart = f"{possible} and not coalesce(x_hub = y_hub and {needed(percent)} > 0, false)"
    pairs = enough(_between_groups(placed, ["bucket"], apart).select("a", "b", "x_rank", "y_rank"))

    added = stored(_grouped(near.withColumn("central", F.col("hub")), groups).withColumn("rest", F.explode("rest")), "added")
    fits = f"{needed(percent)} between 1 and least(x_adds, y_adds)"
    alike = _between_groups(added, ["hub", "rest"], fits)
    alike = alike.groupBy("a", "b").agg(F.count("*").alias("n"), F.first(F.expr(needed(percent))).alias("needed")).where("n >= needed").select("a", "b")
    last = compared(pairs.union(alike).distinct()).where(is_link(percent)).select("a", "b")
    return connected(first.union(last))
