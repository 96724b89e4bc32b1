"""Removing lines that repeat, exactly or nearly, across a corpus.

The signature of a line covers every run of five characters in it: for each of some random points it
keeps the shingle hash nearest to it (by exclusive or), which two lines share with a chance equal to
their Jaccard similarity. Bands of such minima bring lines together; the exact Jaccard similarity
decides; distributed union-find forms classes, and each class keeps its first line.
Bands are shuffled once, and only those that several lines share are stored.
Lines are cut into shingles with NumPy, a batch of lines at a time; all else is built-in SQL functions.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.llm.linking import Outlines, classes, parities
from vintagestar.llm.tables import drop_pieces, passing, saved, sized, text_key
from vintagestar.llm.words import mix

SIMILARITY = 0.8
#: Shorter lines, without blanks at their ends, repeat only lines that equal them: a letter or digit
#: makes another heading or list item of them.
MIN_CHARS = 20
SHINGLE_CHARS = 5
#: Minima lie in rows and columns. A band takes one of each row; as the columns are a prime number, no fewer
#: than the rows, two bands share one at most. The longer a band, the fewer unlike lines meet by accident,
#: whose pairs grow with the square of the corpus.
BAND_SIZE = 6
COLUMNS = 11
#: Bands for each column. With 2, lines of similarity 0.8 meet with a chance of 0.995, and of 0.2 with 0.0015.
SLOPES = 2
#: Bits of a band's key. Shorter keys take less room in a shuffle.
KEY_BITS = 40
#: 64-bit numbers of a line's outline, which tells unlike ones of up to some 1,000 characters apart.
OUTLINE_WORDS = 8
#: Lines with more copies are cut down to one before they get bands.
FEW_COPIES = 20
#: Characters whose shingles are held at once, besides those of one line.
GROUP_CHARS = 250_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles of the lines, in order, and where each line's begin.

    A line shorter than a shingle is one.
    """
    gap = "\0" * SHINGLE_CHARS
    characters = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(line) for line in lines], dtype=np.int64)
    begins = np.cumsum(lengths + SHINGLE_CHARS) - lengths - SHINGLE_CHARS
    counts = np.maximum(lengths - SHINGLE_CHARS + 1, 1)
    hashes = np.zeros(len(characters) - SHINGLE_CHARS + 1, dtype=np.uint64)
    for k in range(SHINGLE_CHARS):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += characters[k : k + len(hashes)]
    # Runs of characters that reach into the gap behind a line are none of its shingles.
    edges = np.zeros(len(hashes) + 1, dtype=np.int8)
    edges[begins], edges[begins + counts] = 1, -1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    return (mix(hashes[inside]) >> np.uint64(32)).astype(np.uint32), np.concatenate([[0], np.cumsum(counts)])


def _groups(*columns: pa.Array) -> Iterator[tuple[list[str], ...]]:
    """Rows of string columns in order, in groups of about GROUP_CHARS characters."""
    group, held = [], 0
    for row in zip(*[c.to_pylist() for c in columns], strict=True):
        group.append(row)
        held += sum(map(len, row))
        if held >= GROUP_CHARS:
            yield tuple(map(list, zip(*group, strict=True)))
            group, held = [], 0
    if group:
        yield tuple(map(list, zip(*group, strict=True)))


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The distinct shingles of each line, as numbers whose upper half is the line's place."""
    line = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    return np.unique(line << np.uint64(32) | hashes)


def similarities(x: list[str], y: list[str]) -> np.ndarray:
    """The Jaccard similarity of the shingles of each line of x and the line of y at its place."""
    of_x, of_y = _distinct(*shingles(x)), _distinct(*shingles(y))
    both = np.intersect1d(of_x, of_y, assume_unique=True)
    n_x, n_y, n_both = (np.bincount((s >> np.uint64(32)).astype(np.int64), minlength=len(x)) for s in (of_x, of_y, both))
    return n_both / (n_x + n_y - n_both)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band of the signatures, which are rows of BAND_SIZE * COLUMNS minima."""
    slope, column = np.divmod(np.arange(SLOPES * COLUMNS), COLUMNS)
    keys = np.broadcast_to(np.arange(SLOPES * COLUMNS, dtype=np.uint64), (len(minima), SLOPES * COLUMNS))
    for row in range(BAND_SIZE):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row * COLUMNS + (column + slope * row) % COLUMNS])
    return keys >> np.uint64(64 - KEY_BITS)


def signatures(lines: list[str]) -> np.ndarray:
    """The minima of each line."""
    source = random.Random(0)
    points = [np.uint32(source.getrandbits(32)) for _ in range(BAND_SIZE * COLUMNS)]
    hashes, first = shingles(lines)
    return np.stack([np.minimum.reduceat(hashes ^ p, first[:-1]) for p in points], axis=1)


def _rows(numbers: np.ndarray) -> pa.Array:
    """A list column with the rows of a table of numbers."""
    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * np.int32(numbers.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.ravel()))


def _bands():
    """A column function: line -> the keys of its bands."""

    @F.arrow_udf("array<bigint>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in batches:
            for (group,) in _groups(lines):
                yield _rows(band_keys(signatures(group).astype(np.uint64)).view(np.int64))

    return bands.asNondeterministic()


def _outline():
    """A column function: line -> size, the number of its distinct shingles, and their parity."""

    @F.arrow_udf("struct<size: int, parity: array<bigint>>")
    def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in batches:
            for (group,) in _groups(lines):
                found = _distinct(*shingles(group))
                sizes = np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=len(group))
                parity = parities(found.astype(np.uint32), np.concatenate([[0], np.cumsum(sizes)]), OUTLINE_WORDS)
                yield pa.StructArray.from_arrays([pa.array(sizes.astype(np.int32)), _rows(parity)], ["size", "parity"])

    return outline.asNondeterministic()


def _similarity():
    """A column function: two lines -> the Jaccard similarity of their shingles."""

    @F.arrow_udf("double")
    def similarity(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *[similarities(*group) for group in _groups(x, y)]]))

    return similarity.asNondeterministic()


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: doc_id, text_key, at (its position), line, line_key."""
    exploded = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    lines = exploded.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\f"))).where(F.col("line").rlike(r"[^\s\p{Z}]"))
    return lines.withColumn("line_key", F.xxhash64("line"))


def _classed_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Every line that is not blank: doc_id, text_key, at, and root, which lines of one class share."""
    lines = saved(_occurrences(docs.select("doc_id", "text")), "lines")

    # Equal lines meet by their key; only lines that may resemble others need bands. Few copies of a line may
    # stay among these, as removing them would send every line through a shuffle.
    long_lines = lines.where(F.length("line") >= MIN_CHARS).select("line_key", "line")
    common = long_lines.groupBy("line_key").agg(F.count("*").alias("n")).where(F.col("n") > FEW_COPIES)
    common = sized(saved(common.select("line_key"), "common"))
    once = long_lines.join(common, "line_key", "left_semi").dropDuplicates(["line_key"])
    once = long_lines.join(common, "line_key", "left_anti").union(once)
    buckets = once.select(F.explode(_bands()("line")).alias("bucket"), F.col("line_key").alias("node"))
    mates = Window.partitionBy("bucket")
    ends = buckets.withColumn("least", F.min("node").over(mates)).withColumn("last", F.max("node").over(mates))
    shared = saved(ends.where("least < last").select("bucket", "node"), "buckets")

    wanted = sized(saved(shared.select(F.col("node").alias("line_key")).distinct(), "wanted"))
    texts = saved(long_lines.join(wanted, "line_key", "left_semi").dropDuplicates(["line_key"]), "candidates")
    outlines = saved(texts.select(F.col("line_key").alias("node"), _outline()("line").alias("outline")), "outlines")
    outlines = Outlines(outlines.select("node", "outline.size", "outline.parity"), OUTLINE_WORDS, similarity)

    def similar(pairs: DataFrame) -> DataFrame:
        # Pairs are small and their comparison is long, so they are dealt out evenly.
        pairs = saved(pairs, "pairs").repartition(4 * pairs.sparkSession.sparkContext.defaultParallelism)
        # The lines travel, not their shingles, which are many times longer.
        both = pairs.join(texts.alias("x"), F.col("a") == F.col("x.line_key")).join(texts.alias("y"), F.col("b") == F.col("y.line_key"))
        return both.select("a", "b", _similarity()("x.line", "y.line").alias("alike")).where(F.col("alike") >= similarity).select("a", "b")

    roots = sized(classes(shared, similar, outlines))
    places = lines.select("doc_id", "text_key", "at", "line_key").join(roots, F.col("line_key") == F.col("node"), "left")
    return places.select("doc_id", "text_key", "at", F.coalesce("root", "line_key").alias("root"))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: doc_id, text_key, at.

    Lines are alike if they are equal but for blanks at their ends, and those of at least 20 characters
    also from a Jaccard similarity of their five-character shingles of ``similarity``.
    Each class of lines that are linked keeps the one that comes first by doc_id (a missing one
    before all others) and position.
    """
    with passing(docs.sparkSession, "repeated-lines"):
        places = saved(_classed_lines(docs, similarity), "places", outlives=True)
    order = F.struct("doc_id", "text_key", "at")
    first = places.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    return places.join(first, "root").where(order != F.col("first")).select("doc_id", "text_key", "at")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that repeat an earlier one, and n_lines_removed.

    Blank lines stay. A null text stays null. Rows that share doc_id and text are one
    document, whose lines do not repeat each other's. A column n_lines_removed is replaced.
    """
    return drop_pieces(docs, _lines(F.col("text")), "\n", repeated_lines(docs, similarity), "n_lines_removed")
