"""Removing passages that repeat across a corpus, by sliding spans of sentences.

A passage is a run of two or more consecutive sentences with twenty words together, or a single
sentence of thirty. The shortest passage from every sentence on and the shortest one up to every sentence are
hashed: whatever longer passage repeats is covered by these, to its last sentence. All spans are joined across
the corpus; of equal spans the first stays, and the sentences of all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.tables import drop_pieces, saved, text_key

MIN_SENTENCES, MIN_WORDS, LONG_SENTENCE = 2, 20, 30


def sentences(text: Column) -> Column:
    """A text cut after line ends and after white space that follows a full stop, ! or ?."""
    return F.split(text, r"(?<=\n)|(?<=[.!?][ \t\r])", -1)


def spans(parts: list[str]) -> Iterator[tuple[int, int, int]]:
    """First sentence, number of sentences, and hash of every span; case and blanks do not count."""
    words = [part.lower().split() for part in parts]
    full = [k for k, w in enumerate(words) if w]
    plain = [" ".join(words[k]) for k in full]
    size = [0]
    for k in full:
        size.append(size[-1] + len(words[k]))
    found = {(k, k + 1) for k in range(len(full)) if size[k + 1] - size[k] >= LONG_SENTENCE}
    end = 0
    for start in range(len(full)):
        end = max(end, start + MIN_SENTENCES)
        while end < len(full) and size[end] - size[start] < MIN_WORDS:
            end += 1
        if end > len(full) or size[end] - size[start] < MIN_WORDS:
            break
        found.add((start, end))
    start = len(full)
    for end in range(len(full), 0, -1):
        start = min(start, end - MIN_SENTENCES)
        while start > 0 and size[end] - size[start] < MIN_WORDS:
            start -= 1
        if start < 0 or size[end] - size[start] < MIN_WORDS:
            break
        found.add((start, end))
    for start, end in sorted(found):
        value = xxhash.xxh3_64_intdigest("\n".join(plain[start:end]))
        yield full[start], full[end - 1] - full[start] + 1, value - (1 << 63)


def _spans():
    """A column function: sentences -> the spans they form."""

    @F.arrow_udf("array<struct<at: int, size: int, span: bigint>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32()), ("span", pa.int64())]))
        for texts in batches:
            rows = [[{"at": a, "size": n, "span": h} for a, n, h in spans(parts.as_py() or [])] for parts in texts]
            yield pa.array(rows, kind)

    return find.asNondeterministic()


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """The sentences to remove: doc_id, text_key, at. Of equal spans, the first by doc_id (a missing
    one before all others) and position stays."""
    parts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _spans()(sentences(F.col("text"))).alias("spans"))
    found = saved(parts.select("doc_id", "text_key", F.inline("spans")), "spans")
    order = F.struct("doc_id", "text_key", "at")
    first = found.groupBy("span").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first: joined by a shuffle of its own, a span with many copies can be split over several tasks.
    later = found.join(saved(first, "first-spans"), "span").where(order != F.col("first"))
    return later.select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without sentences of passages that occur earlier, and n_sentences_removed.

    A null text stays null, and a text of one short sentence is never a passage. Rows that share
    doc_id and text are one document. A column n_sentences_removed is replaced.
    """
    return drop_pieces(docs, sentences(F.col("text")), "", repeated_sentences(docs), "n_sentences_removed")
