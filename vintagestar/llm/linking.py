"""Classes of similar items from shared buckets, with few full comparisons.

Similar items share at least one bucket. Comparing every member with one leader of its bucket
joins most of a class at once; members that are still in different classes are compared with each
other. An outline of each item, a few dozen bytes, tells most unlike ones apart where they meet, and never
similar ones. So in a bucket of texts that have only a common passage in common, hardly any pair is written
down or compared in full, while no two similar bucket mates are missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.llm.tables import passing, saved, sized

#: Classes of sizes between a set and the smallest that can be similar to it.
SIZE_CLASSES = 4


@dataclass
class Outlines:
    """What tells sets apart before their elements are compared.

    ``rows`` has node, size (the number of elements) and parity (``words`` numbers, see ``parities``), one row
    for each node; sets are similar from a Jaccard similarity of ``similarity``.
    """

    rows: DataFrame
    words: int
    similarity: float

    def may_match(self, x: str, y: str) -> Column:
        """Whether the rows with aliases x and y can be similar.

        Every bit that differs stands for an element that only one of the two sets has, and similar sets have
        few of these.
        """
        bits = [F.bit_count(F.get(f"{x}.parity", F.lit(k)).bitwiseXOR(F.get(f"{y}.parity", F.lit(k)))) for k in range(self.words)]
        most = (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - self.similarity) / (1 + self.similarity)) + 1e-6
        return sum(bits[1:], bits[0]) <= most


def parities(elements: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
    """For each set a row of ``words`` 64-bit numbers: elements fall on bits, which say whether their number is odd.

    Set i has the elements ``elements[first[i]:first[i + 1]]``, whose low bits should be random.
    """
    found = np.zeros((len(first) - 1) * words, dtype=np.uint64)
    place = elements.astype(np.uint64) % np.uint64(64 * words)
    at = np.repeat(np.arange(len(first) - 1) * words, np.diff(first)) + (place >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(found, at, np.uint64(1) << (place & np.uint64(63)))
    return found.reshape(-1, words).view(np.int64)


def components(edges: DataFrame) -> DataFrame:
    """Distributed union-find: one number for every connected component.

    ``edges`` has columns a and b (bigint). Returns node, root for every node of an edge between two
    different nodes. In each round every node takes the one that comes first, in a random order, among
    itself and its neighbours, and the edges between nodes that took different ones become the next
    round's edges, whose count shrinks by a steady factor. Only minima are aggregated, so a node with
    very many neighbours is not gathered anywhere.
    """
    edges = saved(edges.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while edges.head(1):
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = both.union(edges.select("b", "a"))
        rank = F.xxhash64("other")
        least = both.groupBy("node").agg(F.min(rank).alias("rank"), F.min_by("other", rank).alias("other"))
        root = F.when(F.col("rank") < F.xxhash64("node"), F.col("other")).otherwise(F.col("node"))
        least = sized(saved(least.select("node", root.alias("root")), "links"))
        if roots is None:
            roots = least
        else:
            next_root = least.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(next_root, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        left = least.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = least.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = edges.join(left, "a").join(right, "b").where("ra <> rb")
        edges = saved(moved.select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else saved(roots, "roots")


def rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """Buckets (bucket, node) in which every two sets of at least this Jaccard similarity meet.

    ``sets`` has columns node and units, an array of distinct numbers. With all elements in one order,
    rarest first, the first element that two similar sets share has few before it in either: the
    rest must hold all that they share. How many depends on both sizes, so there is a bucket for each
    element and each two classes of sizes. Sets that have only common elements in common do not meet.
    """
    step = -math.log(similarity) / SIZE_CLASSES
    each = saved(sets.select("node", F.size("units").alias("size"), F.explode("units").alias("element")), "elements")
    shared = each.join(each.groupBy("element").agg(F.count("*").alias("n")).where("n > 1"), "element")
    # Elements of one set only come before all others.
    own = F.col("size") - F.count("*").over(Window.partitionBy("node"))
    place = own + F.row_number().over(Window.partitionBy("node").orderBy("n", "element"))
    size_class = F.floor(F.log("size") / step + 1e-9)
    others = F.explode(F.sequence(size_class - SIZE_CLASSES - 1, size_class + SIZE_CLASSES + 1)).alias("other_class")
    # A place after these can be the first shared one for no similar set.
    rare = shared.withColumn("place", place).where(F.col("place") <= F.col("size") * (1 - similarity) + 1 + 1e-6)
    met = rare.select("node", "element", "size", "place", size_class.alias("size_class"), others)
    least_size = F.greatest(F.exp(F.col("other_class") * step) - 1e-6, F.col("size") * similarity)
    to_share = F.ceil((F.col("size") + least_size) * (similarity / (1 + similarity)) - 1e-5)
    met = met.where(F.col("place") <= F.col("size") - to_share + 1)
    classes_of_both = F.least("size_class", "other_class"), F.greatest("size_class", "other_class")
    return met.select(F.xxhash64("element", *classes_of_both).alias("bucket"), "node")


def _ranked(buckets: DataFrame) -> DataFrame:
    """Members of buckets that hold several: bucket, node, rank, the higher the more bucket mates a
    node has over all buckets. Ties are broken by 20 random bits, alike in every bucket."""
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("last"))
    shared = sized(saved(ends.where("least < last").select("bucket"), "buckets"))
    members = saved(buckets.join(shared, "bucket").distinct(), "buckets")
    sizes = sized(saved(members.groupBy("bucket").agg(F.count("*").alias("size")), "buckets"))
    mates = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("mates"))
    rank = F.shiftleft("mates", 20) + F.xxhash64("node").bitwiseAND(F.lit((1 << 20) - 1))
    return saved(members.join(mates, "node").select("bucket", "node", rank.alias("rank")), "buckets")


def _labelled(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members with their class so far (label)."""
    if roots is None:
        return members.withColumn("label", F.col("node"))
    return members.join(roots, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")


def _unsettled(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of buckets with several classes, and for each bucket: its size, n_pairs of members of
    different classes, the largest class (main), and the member of the highest rank (head)."""
    members = _labelled(members, roots)
    buckets = (
        members.groupBy("bucket", "label")
        .agg(F.count("*").cast("double").alias("n"), F.max_by("node", "rank").alias("node"), F.max("rank").alias("rank"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("size"),
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("n_pairs"),
            F.max_by("label", "n").alias("main"),
            F.max_by("node", "rank").alias("head"),
        )
        .where("n_pairs > 0")
    )
    return saved(members.join(sized(saved(buckets, "buckets")), "bucket"), "unsettled")


def _pairs_with_head(members: DataFrame, outlines: Outlines | None) -> DataFrame:
    """Every member with the head of its bucket, where they may be similar."""
    pairs = members.where("node <> head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    if outlines is None:
        return pairs
    x, y = outlines.rows.alias("x"), outlines.rows.alias("y")
    met = pairs.join(x, F.col("a") == F.col("x.node")).join(y, (F.col("b") == F.col("y.node")) & outlines.may_match("x", "y"))
    return met.select("a", "b")


def _pairs_between_classes(members: DataFrame, outlines: Outlines | None) -> DataFrame:
    """Members of each bucket that are in different classes, with each other, where they may be similar."""
    if outlines:
        members = members.join(outlines.rows.withColumnRenamed("size", "n_elements"), "node")
        members = members.drop("size").withColumnRenamed("n_elements", "size")
    # One side leaves out the largest class, so that no more than twice the pairs wanted are looked at.
    x, y = members.where("label <> main").alias("x"), members.alias("y")
    wanted = F.expr("x.bucket = y.bucket and x.label <> y.label and (x.node < y.node or y.label = y.main)")
    pairs = x.join(y, wanted & outlines.may_match("x", "y") if outlines else wanted)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def classes(buckets: DataFrame, similar: Callable[[DataFrame], DataFrame], outlines: Outlines | None = None) -> DataFrame:
    """The classes that similar bucket mates form, as node, root for nodes that have a partner.

    ``buckets`` has columns bucket and node (bigint; repeated rows count once); ``similar`` takes
    distinct pairs a, b and returns those that are similar. Empty buckets give no rows.

    The head of a bucket is the member with the most mates in all its buckets: where many texts
    were made from one, that is the one they resemble most. Members that links already join,
    directly or through others, need no comparison with each other.

    With ``outlines`` of all nodes, ``similar`` gets only pairs that these do not tell apart.
    """
    links = roots = None

    def link(pairs: DataFrame) -> None:
        nonlocal links, roots
        with passing(pairs.sparkSession, "comparison"):
            found = saved(similar(pairs), "similar", outlives=True)
        if found.head(1):
            links = found if links is None else links.union(found)
            roots = sized(components(links))

    members = _ranked(buckets)
    link(_pairs_with_head(_unsettled(members, None), outlines))
    link(_pairs_between_classes(_unsettled(members, roots), outlines))
    return buckets.selectExpr("node", "node root").limit(0) if roots is None else roots
