"""Finding benchmark passages in a corpus by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a search string; the alphabet is the
word, so occurrences begin and end at words. A table gives, for each block of two words, how far
the search may move on because no search string has that block nearer to its end. Where the block
ends a search string, the strings with that ending are selected, first by their first two words,
and compared word by word.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower
case. An item of fewer than ten words is one search string of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.tables import saved, text_key
from vintagestar.llm.words import LETTERS_AND_DIGITS, folded_texts, folding_table

WINDOW_WORDS = 10
#: Characters of benchmark text in one search table; more text is searched for in further passes.
BLOCK_CHARS = 1_000_000

FOUND = "n_words bigint, words array<int>, items array<bigint>"


class Searcher:
    """Search strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, strings: dict[tuple[bytes, ...], set[int]]):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for words, items in strings.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest))
            same_end = self.buckets.setdefault(words[-self.block :], {})
            same_end.setdefault(words[: self.block], []).append((words, items))

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """First word and items of every occurrence, from left to right."""
        length, block, longest, shifts = self.length, self.block, self.longest, self.shifts
        end = length
        while end <= len(text):
            tail = tuple(text[end - block : end])
            shift = shifts.get(tail, longest)
            if shift:
                end += shift
                continue
            start = end - length
            for words, items in self.buckets[tail].get(tuple(text[start : start + block]), ()):
                if tuple(text[start:end]) == words:
                    yield start, items
            end += 1


def searchers(items: list[tuple[int | None, list[bytes]]], window: int) -> list[Searcher]:
    """One searcher for each length of search string: ``window`` words, and each shorter item's."""
    by_length: dict[int, dict[tuple[bytes, ...], set[int]]] = {}
    for item, words in items:
        length = min(window, len(words))
        for k in range(len(words) - length + 1) if length else ():
            by_length.setdefault(length, {}).setdefault(tuple(words[k : k + length]), set()).add(item)
    return [Searcher(length, strings) for length, strings in sorted(by_length.items())]


def _search(items: list[tuple[int | None, str | None]], window: int):
    """A column function: text -> its number of words, positions of words hit, items that occur."""
    table = folding_table(LETTERS_AND_DIGITS)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found_by = searchers([(i, (t or "").encode().translate(table).split()) for i, t in items], window)
        for texts in batches:
            counts, positions, found = [], [], []
            for text in folded_texts(texts, table):
                words, hit, here = text.split(), set(), set()
                for searcher in found_by:
                    for start, ids in searcher.occurrences(words):
                        hit.update(range(start, start + searcher.length))
                        here |= ids
                counts.append(len(words))
                positions.append(sorted(hit))
                found.append(sorted(i for i in here if i is not None))
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts, pa.int64()),
                    pa.array(positions, pa.list_(pa.int32())),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["n_words", "words", "items"],
            )

    return search.asNondeterministic()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The documents with column ``found``: n_words, words (positions hit), items (ids that occur).

    ``docs`` needs a column text, ``benchmark`` item_id and text; a column found is replaced. A
    null or empty text has no words and no hits; an item without words is never found; items that
    repeat an id count once; an item without an id marks words but is not listed. A benchmark of
    more than ``block_chars`` characters is split by item and searched for in several passes, each
    with a table of bounded size; their hits are then united for each different text.
    """
    docs = docs.drop("found")
    benchmark = benchmark.select("item_id", "text")
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if chars <= block_chars:
        return docs.withColumn("found", _search([tuple(r) for r in benchmark.collect()], window)("text"))
    blocks = -(-chars // block_chars)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    texts = docs.select(text_key(F.col("text")).alias("found_key"), "text")
    hits = None
    for k in range(blocks):
        search = _search([tuple(r) for r in benchmark.where(block == k).collect()], window)
        rows = texts.select("found_key", search("text").alias("f")).where(F.size("f.words") > 0)
        rows = saved(rows.dropDuplicates(["found_key"]), "passages")
        hits = rows if hits is None else hits.union(rows)
    united = hits.groupBy("found_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.words")))).alias("found_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.items")))).alias("found_items"),
    )
    return (
        docs.withColumn("found", _search([], window)("text"))
        .withColumn("found_key", text_key(F.col("text")))
        .join(united, "found_key", "left")
        .withColumn(
            "found",
            F.struct(
                "found.n_words",
                F.coalesce("found_words", "found.words").alias("words"),
                F.coalesce("found_items", "found.items").alias("items"),
            ),
        )
        .select(*docs.columns, "found")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their columns as they were."""
    marked = find_passages(docs, benchmark, window)
    return marked.where(F.size("found.words") == 0).select(*[c for c in docs.columns if c != "found"])
