"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's share among what follows
the first word, the word's share of all words, and one over the vocabulary. How much each counts
depends on how often the first word was seen; the weights for every such bucket are learned by
expectation-maximisation on a part of the training texts, with the counts of that part deleted.

Every pair of every text needs its count over the whole corpus. Texts are dealt into blocks; a block
sends each different word and pair once, as sorted runs of hashes, to the range of hashes they
belong to; there the counts of all blocks are added and sent back. So a very frequent word
costs one entry for each block, and the traffic is that of different pairs, not of all words.

Words are runs of characters other than ASCII white space, with A-Z in lower case; every text ends
with an end token, which is also what its first word comes after.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vintagestar.llm.tables import saved
from vintagestar.llm.words import WHITE_SPACE, folded_texts, folding_table, hash_words, mix

#: Bytes of text in a block; a task holds one block, and the counts of its words, at a time.
BLOCK_BYTES = 5_000_000
END = np.uint64(0x5E0F7E87)
#: Logarithms of estimates are rounded to a quarter of a power of two for learning the weights.
STEPS, LEAST = 4, 40
ROUNDS = 60
EQUAL_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)


class Block:
    """The tokens of a block's texts, and its different words and pairs with places in them."""

    def __init__(self, texts: pa.ChunkedArray):
        words, begin = hash_words(folded_texts(texts, folding_table(WHITE_SPACE)))
        counts = np.diff(begin)
        self.ends = np.cumsum(counts + 1)
        tokens = np.full(self.ends[-1], END, dtype=np.uint64)
        is_word = np.ones(len(tokens), dtype=bool)
        is_word[self.ends - 1] = False
        tokens[is_word] = words
        before = np.roll(tokens, 1)
        self.starts = self.ends - counts - 1
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before) + tokens, return_inverse=True)
        self.context = np.roll(self.word, 1)

    def per_token(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self.ends - self.starts)

    def per_text(self, per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_token, self.starts)


def packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as steps from one to the next, their highest bytes first and together: these are
    mostly zeros, which the shuffle's compression removes."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _local_counts(ranges: int):
    """Each different word and pair of a block with its count in training texts, by hash range."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)

    def count(rows: pa.Table) -> pa.Table:
        block = Block(rows.column("text"))
        training = block.per_token(~rows.column("held_out").to_numpy(zero_copy_only=False)).astype(np.float64)
        out = []
        for size, keys, at in ((1, block.words, block.word), (2, block.pairs, block.pair)):
            n = np.bincount(at, weights=training, minlength=len(keys)).astype(np.uint32)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            out += [
                (size, k, packed(keys[a:b]), n[a:b].tobytes())
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                if a < b
            ]
        size, part, keys, n = zip(*out, strict=True)
        same = rows.slice(0, 1)
        return pa.table(
            {
                "block": pa.array([same.column("block")[0].as_py()] * len(out), pa.int64()),
                "tuning": pa.array([same.column("tuning")[0].as_py()] * len(out), pa.bool_()),
                "size": pa.array(size, pa.int32()),
                "part": pa.array(part, pa.int64()),
                "keys": pa.array(keys, pa.binary()),
                "n": pa.array(n, pa.binary()),
            }
        )

    return count


LOCAL = "block bigint, tuning boolean, size int, part bigint, keys binary, n binary"
TOTALS = "block bigint, tuning boolean, size int, part bigint, n binary, deleted binary, types bigint, tokens bigint, tokens_deleted bigint"


def _add_up(rows: pa.Table) -> pa.Table:
    """Adds the counts of all blocks in one range of hashes and deals the sums out to the blocks.

    ``deleted`` holds the part of the sums that comes from tuning texts, for blocks of such texts.
    """
    keys = [unpacked(k) for k in rows.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(n, dtype=np.uint32) for n in rows.column("n").to_pylist()])
    tuning = rows.column("tuning").to_pylist()
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(known)).astype(np.int64)
    of_tuning = np.repeat(tuning, [len(k) for k in keys])
    deleted = np.bincount(at[of_tuning], weights=counts[of_tuning], minlength=len(known)).astype(np.int64)
    places = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
    first = [True] + [False] * (len(keys) - 1)
    figures = (int((total > 0).sum()), int(total.sum()), int(deleted.sum()))
    return pa.table(
        {name: rows.column(name) for name in ("block", "tuning", "size", "part")}
        | {
            "n": pa.array([total[p].tobytes() for p in places], pa.binary()),
            "deleted": pa.array([deleted[p].tobytes() if t else None for p, t in zip(places, tuning, strict=True)], pa.binary()),
        }
        | {
            name: pa.array([figure if f else 0 for f in first], pa.int64())
            for name, figure in zip(("types", "tokens", "tokens_deleted"), figures, strict=True)
        }
    )


def _counts(totals: pa.Table, column: str) -> dict[int, np.ndarray]:
    """The block's counts of words (1) and pairs (2), in the order of their hashes."""
    rows = sorted(zip(*(totals.column(c).to_pylist() for c in ("size", "part", column)), strict=True), key=lambda r: r[:2])
    return {size: np.frombuffer(b"".join(n for s, _, n in rows if s == size), dtype=np.int64) for size in (1, 2)}


def _estimates(block: Block, word: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: the bucket of the word before it, and the pair's and the word's share."""
    # The first token of a text comes after the end of another; the ends' count is that of the texts.
    context = word[block.context]
    after = pair[block.pair] / np.maximum(context, 1)
    return np.ceil(np.log2(context + 1.0)).astype(np.int64), after, word[block.word] / max(tokens, 1)


def _cells(tokens: int):
    """How often each bucket and pair of rounded estimates occurs in a block of tuning texts."""

    def rounded(share: np.ndarray) -> np.ndarray:
        steps = np.round(-np.log2(np.maximum(share, 2.0**-LEAST)) * STEPS)
        return np.where(share > 0, steps, LEAST * STEPS + 1).astype(np.int64)

    def count(rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block(rows.column("text"))
        n, deleted = _counts(totals, "n"), _counts(totals, "deleted")
        bucket, after, alone = _estimates(block, n[1] - deleted[1], n[2] - deleted[2], tokens)
        width = LEAST * STEPS + 2
        cells, times = np.unique((bucket * width + rounded(after)) * width + rounded(alone), return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "times": pa.array(times, pa.int64())})

    return count


def learn_weights(cells: np.ndarray, times: np.ndarray, types: int) -> dict[int, tuple[float, float, float]]:
    """For every bucket, the weights of pair, word and vocabulary, by expectation-maximisation."""
    width = LEAST * STEPS + 2

    def share(steps: np.ndarray) -> np.ndarray:
        return np.where(steps <= LEAST * STEPS, 2.0 ** (-steps / STEPS), 0.0)

    weights = {}
    buckets = cells // width**2
    for bucket in np.unique(buckets):
        here = buckets == bucket
        part = np.stack([share(cells[here] // width % width), share(cells[here] % width), np.full(here.sum(), 1 / (types + 1))])
        mixture = np.array(EQUAL_WEIGHTS)
        for _ in range(ROUNDS):
            each = mixture[:, None] * part
            mixture = (each / each.sum(axis=0) * times[here]).sum(axis=1) + 1e-3
            mixture /= mixture.sum()
        weights[int(bucket)] = tuple(mixture)
    return weights


def _score(tokens: int, types: int, weights: dict[int, tuple[float, float, float]], schema: pa.Schema):
    """Scores every text of a block."""
    table = np.array([weights.get(b, weights.get(min(weights, key=lambda k, b=b: abs(k - b)))) if weights else EQUAL_WEIGHTS for b in range(66)])

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block(rows.column("text"))
        n = _counts(totals, "n")
        bucket, after, alone = _estimates(block, n[1], n[2], tokens)
        mixture = table[bucket]
        chance = mixture[:, 0] * after + mixture[:, 1] * alone + mixture[:, 2] / (types + 1)
        count = n[1][block.word]
        base = np.log10((count + 0.1) / (tokens + 0.1 * (types + 1)))
        out = {
            "doc_id": rows.column("doc_id"),
            "held_out": rows.column("held_out"),
            "n_tokens": block.ends - block.starts,
            "n_known": block.per_text((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(rows), tokens),
            "base_score": block.per_text(base),
            "score": block.per_text(np.log10(chance)),
        }
        return pa.table({name: out[name] for name in schema.names}).cast(schema)

    return score


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs``, with the model's log10 probability of its text.

    ``docs`` needs doc_id, text, held_out (the model does not learn from the text) and tuning (it
    learns the weights from it). Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (single words with 0.1 added to each count), score. A null or
    empty text has the end token only. Without tuning texts all three estimates weigh the same.
    """
    yes = F.coalesce(F.col("held_out"), F.lit(False))
    tune = F.coalesce(F.col("tuning"), F.lit(False)) & ~yes
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), yes.alias("held_out"), tune.alias("tuning"))
    held = docs.groupBy("tuning").agg(F.sum(F.octet_length("text").cast("bigint") + 8).alias("size")).collect()
    blocks = {r["tuning"]: r["size"] // block_bytes + 1 for r in held}
    own, others = blocks.get(True, 0), blocks.get(False, 0)
    spread = F.xxhash64("doc_id", "text")
    block = F.when(F.col("tuning"), F.pmod(spread, F.lit(max(own, 1)))).otherwise(own + F.pmod(spread, F.lit(max(others, 1))))
    docs = docs.withColumn("block", block.cast("bigint"))

    local = docs.groupBy("block").applyInArrow(_local_counts(max(1, own + others)), LOCAL)
    totals = saved(local.groupBy("size", "part").applyInArrow(_add_up, TOTALS), "word-counts")
    figures = totals.where("size = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens", "tokens_deleted")])
    types, tokens, deleted = figures.first()

    tuning = docs.where("tuning").groupBy("block").cogroup(totals.where("tuning").groupBy("block"))
    cells = tuning.applyInArrow(_cells(tokens - deleted), "cell bigint, times bigint").groupBy("cell").agg(F.sum("times").alias("times"))
    found = cells.toPandas()
    weights = learn_weights(found["cell"].to_numpy(np.int64), found["times"].to_numpy(np.int64), types)

    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("held_out", T.BooleanType())]
        + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
        + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]
    )
    score = _score(tokens, types, weights, to_arrow_schema(schema))
    counts = totals.select("block", "size", "part", "n").groupBy("block")
    return docs.groupBy("block").cogroup(counts).applyInArrow(score, schema)
