"""Near-duplicate documents by DartMinHash over weighted word shingles.

A document is the multiset of its runs of five consecutive words. Hashed darts fall on every
element: each unit of an element's weight is a region on which darts arrive at ranks that depend
only on the element and the unit, as a Poisson process of rate one. A dart also has a coordinate
of the signature, and each coordinate keeps its earliest dart. Only darts up to a rank that
fills all coordinates are thrown, so a signature costs about as many darts as it has coordinates
(times a logarithm) besides one look at each unit, not a hash for each unit and coordinate. Two
documents agree in a coordinate with a chance equal to their weighted Jaccard similarity.

Bands of coordinates bring candidates together; their exact weighted Jaccard similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.linking import Outlines, classes, parities
from vintagestar.llm.tables import passing, saved, sized, text_key
from vintagestar.llm.words import (
    LETTERS_AND_DIGITS,
    folded_texts,
    folding_table,
    hash_words,
    mix,
    occurrence_numbers,
    shingles,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 5 coordinates, documents of similarity 0.8 meet with probability 0.9996.
BANDS, BAND_SIZE = 20, 5
#: 64-bit numbers of a document's outline, which tells unlike ones of up to some 2,000 words apart.
OUTLINE_WORDS = 16
#: Bytes of text whose darts are thrown at once.
GROUP_BYTES = 4_000_000


def weighted_elements(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each unit of weight of each shingle, and where each text's numbers begin."""
    runs, first = shingles(*hash_words(texts), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return mix(runs + occurrence_numbers(runs, owner) * np.uint64(0xD6E8FEB86659FD93)), first


def dart_signatures(units: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """A row of ``coordinates`` winning darts for each text; texts without units have zeros."""
    n, counts = len(first) - 1, np.diff(first)
    best = np.zeros((n, coordinates), dtype=np.uint64)
    todo = np.flatnonzero(counts)
    darts_each = coordinates * (np.log(coordinates) + 2.0)
    while len(todo):
        limit = np.zeros(n)
        limit[todo] = darts_each / counts[todo]
        text = np.repeat(np.arange(n), counts)
        open_units = limit[text] > 0
        text, dart = text[open_units], units[open_units]
        rank, limit_of = np.zeros(len(text)), limit[text]
        texts, ranks, darts = [], [], []
        while len(text):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            near = rank < limit_of
            text, rank, dart, limit_of = text[near], rank[near], dart[near], limit_of[near]
            texts.append(text)
            ranks.append(rank)
            darts.append(dart)
        text, rank, dart = np.concatenate(texts), np.concatenate(ranks), np.concatenate(darts)
        latest_first = np.argsort(-rank, kind="stable")
        text, dart = text[latest_first], mix(dart[latest_first])
        best[text, (dart % np.uint64(coordinates)).astype(np.int64)] = dart | np.uint64(1)
        # Where a coordinate got no dart, darts up to a later rank are thrown.
        todo = todo[(best[todo] == 0).any(axis=1)]
        darts_each *= 2
    return best


def groups_of(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``size`` bytes."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _short(units: np.ndarray) -> np.ndarray:
    """The elements as they are compared: 32 bits of each."""
    return (units >> np.uint64(32)).astype(np.uint32)


def _sketch(bands: int, band_size: int):
    """A column function: text -> bands (one key for each; none for a text without words), size and parity, its outline."""
    table = folding_table(LETTERS_AND_DIGITS)
    kind = "struct<bands: array<bigint>, size: int, parity: array<bigint>>"

    @F.arrow_udf(kind)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, sizes, outlines = [], [], [np.empty(0, np.int64)]
            for group in groups_of(folded_texts(texts, table), GROUP_BYTES):
                units, first = weighted_elements(group)
                signature = dart_signatures(units, first, bands * band_size).reshape(len(group), bands, band_size)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(group), bands))
                for k in range(band_size):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
                rows += [k if n else k[:0] for k, n in zip(key.view(np.int64), np.diff(first), strict=True)]
                sizes += np.diff(first).tolist()
                outlines.append(parities(_short(units), first, OUTLINE_WORDS).ravel())
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(OUTLINE_WORDS))
            parity = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(outlines)))
            columns = [pa.array(rows, pa.list_(pa.int64())), pa.array(sizes, pa.int32()), parity]
            yield pa.StructArray.from_arrays(columns, ["bands", "size", "parity"])

    return sketch.asNondeterministic()


def _elements():
    """A column function: text -> its weighted shingles as 32-bit numbers, one for each unit."""
    table = folding_table(LETTERS_AND_DIGITS)

    @F.arrow_udf("array<int>")
    def elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for group in groups_of(folded_texts(texts, table), GROUP_BYTES):
                units, first = weighted_elements(group)
                rows += np.split(_short(units).view(np.int32), first[1:-1])
            yield pa.array(rows, pa.list_(pa.int32()))

    return elements.asNondeterministic()


def _rooted(docs: DataFrame, similarity: float, bands: int, band_size: int) -> DataFrame:
    """One row for each document row: doc_id, node (its text's key), has_words, and root, which near duplicates share."""
    key = text_key(F.col("text")).alias("node")
    sketches = saved(docs.select("doc_id", key, _sketch(bands, band_size)("text").alias("sketch")), "signatures")

    def sets_of(wanted: DataFrame) -> DataFrame:
        one_each = sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(wanted, "node")
        one_each = sized(saved(one_each.select(F.col("node").alias("rep"), F.col("doc_id").alias("rep_id")), "wanted"))
        is_one = (F.col("node") == F.col("rep")) & F.col("doc_id").eqNullSafe(F.col("rep_id"))
        texts = docs.select("doc_id", key, "text").join(one_each, is_one, "left_semi")
        return saved(texts.select("node", _elements()("text").alias("units")), "shingles").dropDuplicates(["node"])

    def similar(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        sets = sized(sets, F.size("units"))
        shared = F.size(F.array_intersect("x.units", "y.units"))
        return (
            pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
            .join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .where(shared >= similarity * (F.size("x.units") + F.size("y.units") - shared))
            .select("a", "b")
        )

    buckets = sketches.select(F.explode("sketch.bands").alias("bucket"), "node")
    outlines = sketches.select("node", "sketch.size", "sketch.parity").dropDuplicates(["node"])
    roots = classes(buckets, similar, Outlines(outlines, OUTLINE_WORDS, similarity))
    has_words = F.col("sketch.size") > 0
    grouped = sketches.select("doc_id", "node", has_words.alias("has_words")).join(roots, "node", "left")
    return grouped.select("doc_id", "node", "has_words", F.coalesce("root", "node").alias("root"))


def _grouped(docs: DataFrame, similarity: float, bands: int, band_size: int) -> DataFrame:
    """The rows of near_duplicate_classes with text_key, which tells apart texts of one doc_id."""
    with passing(docs.sparkSession, "near-duplicates"):
        grouped = saved(_rooted(docs.select("doc_id", "text"), similarity, bands, band_size), "groups", outlives=True)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    firsts = grouped.where("has_words").groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("size"))
    own = F.col("has_words")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node"))
    return grouped.join(firsts, "root", "left").select(
        "doc_id",
        F.col("node").alias("text_key"),
        F.when(own, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("group_id"),
        F.when(own, F.col("size")).otherwise(F.lit(1)).cast("bigint").alias("group_size"),
        F.when(own, is_first).otherwise(F.lit(True)).alias("keeps"),
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, band_size: int = BAND_SIZE
) -> DataFrame:
    """One row for each document row: doc_id, group_id, group_size, keeps.

    group_id is the least doc_id among the documents that are linked, directly or through others,
    by a weighted Jaccard similarity of five-word shingles of at least ``similarity``; group_size
    counts the rows of the group. keeps is true for one text of the group, which has the least doc_id,
    and for its exact repeats under that doc_id.
    Case and punctuation do not count. A document of fewer than five words is one shingle. Texts
    without words (null and empty ones too) are duplicates of nothing: each row is a group of its
    own. Rows without a doc_id join groups too, and keep only where no row of the group has one.
    """
    return _grouped(docs, similarity, bands, band_size).drop("text_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those of which a near duplicate stays: one row of every group.

    It is one with the group's least doc_id; rows without a doc_id come last. Where a doc_id has several
    texts, each is judged by itself. Texts without words all stay. Columns are as they were.
    """
    groups = _grouped(docs, similarity, BANDS, BAND_SIZE)
    here = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key"))
    ids = (F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    leaving = sized(saved(groups.where("not keeps").select(*ids).distinct(), "duplicates"), F.lit(2))
    kept = docs.join(leaving, here, "left_anti")
    repeats = groups.where("keeps and group_size > 1").groupBy(*ids).agg(F.count("*").alias("n")).where("n > 1")
    repeats = sized(saved(repeats.select("_id", "_key"), "duplicates"), F.lit(2))
    once = kept.join(repeats, here, "left_anti")
    again = kept.join(repeats, here, "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))
