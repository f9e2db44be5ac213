"""Groups of linked rows: verify candidate pairs and find connected components without
comparing everything within a group."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from payscope.llm.common import saved


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is connected with, for every id in edges ``a``, ``b``.

    Each round points every id at the neighbour (or itself) that comes first in a random order
    of that round and contracts the graph, which shrinks any shape, chains too, by a constant
    factor. Neighbours are reduced to one by a map-side minimum, so a hub needs no large group.
    """
    edges = saved(edges.select("a", "b").where("a != b"), "edges")
    labels, turn = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), 0
    labels = saved(labels, "labels")
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), F.col("b").alias("to"))).alias("best")
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("order"), F.col("a").alias("to"))
        step = saved(ends.groupBy("a").agg(first).select("a", F.least(own, "best")["to"].alias("to")), "steps")
        moved = (edges.join(step.withColumnRenamed("to", "to_a"), "a")
                 .join(step.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b"))
        edges = saved(moved.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), "edges")
        labels = saved(labels.join(step.select(F.col("a").alias("root"), "to"), "root", "left")
                       .select("id", F.coalesce("to", "root").alias("root")), "labels")
        turn += 1
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")


SCOUTING_ROUNDS = 3


def link(keyed: DataFrame, content: Callable[[DataFrame], DataFrame], similar: Callable,
         marks: DataFrame, near: Callable[[Column, Column], Column], in_lists: bool = False, scouting: int = SCOUTING_ROUNDS) -> DataFrame:
    """Components, as ``connected`` returns them, of the ids that share a key and are similar.

    ``keyed`` has ``key`` and ``id``, ``content(ids)`` gives ``id`` and ``body`` for those ids, and ``marks`` has a small
    ``mark`` of every ``id``. Bodies are only compared if the marks of a pair are ``near``. ``similar`` takes two bodies and
    returns a bool or, with ``in_lists``, two lists of bodies and returns a list.

    Linked ids are one component from then on, and only ids of different components are compared. In the first
    ``scouting`` rounds each id is compared with a single other one, found by minima over its keys, which connects most
    of any group of near copies. For the keys whose ids are still apart after that, the first id is compared with all
    others of other components, then the next 16, 256, ... ids. So every pair is compared or connected, but
    pairs within a linked group are never listed.
    """
    keyed = keyed.select("key", "id").repartition("key")  # counting and joining use this one shuffle
    counts = keyed.groupBy("key").agg(F.count("id").alias("n")).where("n > 1")
    members = saved(keyed.join(counts, "key").select("key", "id", F.col("id").alias("component")), "members")
    labels = saved(members.select("id", "component").distinct(), "labels")
    bodies = saved(content(labels.select("id")), "bodies")

    def apart(members: DataFrame) -> DataFrame:
        """The members of keys whose ids are in different components."""
        ends = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return saved(members.join(ends.where("low != high").select("key"), "key", "left_semi"), "members")

    def connect(pairs: DataFrame, members: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compares pairs, structs ``a`` and ``b``, and brings the components up to date."""
        found = (pairs.join(bodies.select(F.col("id").alias("_a"), F.col("body").alias("body_a")), F.col("a.id") == F.col("_a"))
                 .join(bodies.select(F.col("id").alias("_b"), F.col("body").alias("body_b")), F.col("b.id") == F.col("_b"))
                 .select(F.col("a.component").alias("a"), F.col("b.component").alias("b"), "body_a", "body_b").mapInArrow(_verified(similar, in_lists), "a long, b long"))
        moved = saved(connected(found.distinct()).select(F.col("id").alias("component"), F.col("component").alias("to")), "moved")
        members, labels = (rows.join(moved, "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to") for rows in (members, labels))
        return apart(members), saved(labels, "labels")

    one = F.struct("component", "id")
    for turn in range(scouting):
        order = F.struct(F.xxhash64("component", F.lit(turn)).alias("order"), one.alias("one"))
        ends = members.groupBy("key").agg(F.min(order)["one"].alias("low"), F.max(order)["one"].alias("high"))
        met = members.join(ends, "key").select(one.alias("a"), F.when(F.col("component") == F.col("low.component"), F.col("high")).otherwise(F.col("low")).alias("b"))
        met = (met.where("a.component != b.component").groupBy("a")
               .agg(F.min(F.struct(F.xxhash64("b.id", F.lit(turn)).alias("order"), "b"))["b"].alias("b")))
        members, labels = connect(met, members, labels)

    place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    members, more = saved(members.join(marks, "id").withColumn("place", place), "members"), 1
    while not members.isEmpty():
        leaders, others = (members.select("key", F.struct("component", "id", "mark", "place").alias(side)) for side in "ab")
        pairs = leaders.where(F.col("a.place") <= more).join(others, "key").where(
            F.expr("b.place > a.place and a.component != b.component") & near(F.col("a.mark"), F.col("b.mark")))
        members, labels = connect(pairs.select("a", "b").dropDuplicates(["a", "b"]), members, labels)
        members, more = apart(members.where(F.col("place") > more).withColumn("place", F.col("place") - more)), 16 * more
    return labels


def _verified(similar, in_lists):
    def verify(batches):
        for batch in batches:
            a, b = batch.column("body_a").to_pylist(), batch.column("body_b").to_pylist()
            mask = pa.array(similar(a, b) if in_lists else map(similar, a, b), pa.bool_())
            yield batch.select(["a", "b"]).filter(mask)

    return verify
