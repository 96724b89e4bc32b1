"""Mixing sources towards target weights by weighted fair queueing.

The mix has as many words as a share of all sources together. Every source is a queue: its
documents, shuffled, and then all of them again as often as repeats are allowed. A queue is served in
proportion to its weight, so a piece of text is done at the virtual time *words of its source so
far / weight of the source*. Sorted by these times, the pieces of all sources are in the order in
which a fair server would send them, and the mix is that order up to its last affordable word. A
source that runs out leaves its share to the others without any special care.

Long documents are served in pieces, so a source misses its target by a few pieces at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.llm.tables import saved, sized
from vintagestar.operators.numbering import number_rows

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
PIECE_WORDS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> tuple[DataFrame, float]:
    """The words that each source should give, and the words of the whole mix.

    ``sizes`` has a row for each source: source, source_size. Sources take the weights in turn, in the
    order of their code points, null last. No source gives more than its size times ``most_copies``; what it
    lacks is shared among the others by weight, until no target is above its limit.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    ordered = number_rows(sizes, [F.col("source").asc_nulls_last()], name="number")
    sources = saved(ordered.select("source", "source_size", weight.alias("weight")), "mix-sources")
    limit = F.col("source_size") * most_copies
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, exhausted = 0.0, -1
    while True:
        is_full = F.col("weight") * level > limit
        full = sources.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if full[0] == exhausted or not full[2]:
            break
        exhausted, level = full[0], (budget - full[1]) / full[2]
    return sources.withColumn("target", F.least(F.col("weight") * level, limit.cast("double"))), budget


def _queued(sized_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """The documents with the words that stand before them in their source's queue.

    A source's documents are dealt by hash into as many buckets as each bucket has documents, so neither the
    sums within buckets nor those over buckets ever bring more than the square root of a source together.
    """
    share = F.col("shuffled") / F.lit(2.0**64) + 0.5
    dealt = sized_docs.join(sized(sources), F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "bucket", F.floor(share * F.ceil(F.sqrt("source_docs")))
    )
    sums = saved(dealt.groupBy("of_source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-buckets")
    earlier = Window.partitionBy("of_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("of_source").alias("to_source"), F.col("bucket").alias("to_bucket"), F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset")
    )
    before = Window.partitionBy("of_source", "bucket").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    same = F.col("of_source").eqNullSafe(F.col("to_source")) & (F.col("bucket") == F.col("to_bucket"))
    return placed.join(sized(saved(offsets, "mix-offsets")), same).withColumn("before", F.col("before") + F.col("offset"))


def _pieces(most_copies: int, piece_words: int) -> Column:
    """Each piece of each copy of a document: the virtual time at which it is done, and its words."""
    ends = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.col("size") - 1, F.lit(piece_words))).otherwise(F.array().cast("array<bigint>"))

    def copy_of(earlier: int) -> Column:
        def piece(start: Column) -> Column:
            words = F.least(F.lit(piece_words), F.col("size") - start).cast("bigint")
            served = F.col("source_size") * earlier + F.col("before") + start + words
            return F.struct((served / F.col("weight")).alias("done"), words.alias("words"))

        return F.transform(ends, piece)

    return F.concat(*[copy_of(earlier) for earlier in range(most_copies)])


def _last_time(pieces: DataFrame, budget: float) -> float:
    """The virtual time at which the words served reach the budget.

    The pieces are sorted over all tasks; only the partition in which the budget ends is summed up row by row.
    """
    partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = saved(pieces.repartitionByRange(partitions, "done").select("*", F.spark_partition_id().alias("part")), "mix-order")
    parts = ordered.groupBy("part").agg(F.sum("words").alias("words"))
    running = F.sum("words").over(Window.orderBy("part"))
    reached = parts.select("part", running.alias("after"), (running - F.col("words")).alias("before"))
    last = reached.where(F.col("after") >= budget).orderBy("part").first()
    if last is None:
        return float("inf")
    within = ordered.where(F.col("part") == last["part"]).groupBy("done").agg(F.sum("words").alias("words"))
    total = within.select("done", (F.sum("words").over(Window.orderBy("done")) + last["before"]).alias("total"))
    return total.where(F.col("total") >= budget).agg(F.min("done")).first()[0]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.0,
    most_copies: int = MOST_COPIES,
    piece_words: int = PIECE_WORDS,
) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has doc_id, source and text; other columns are not read. Returns doc_id, source, size (words),
    source_size, target (of its source), taken (words, repeats counted: two and a half times the size means two
    copies and the first half of a third) and done (virtual time of its last piece taken, null if none is).

    The shuffle depends on ids and texts alone, so reruns agree. Texts without words give nothing and have no
    share; a null source is a source. Pieces done at the very time at which the budget ends all count. Repeated
    rows are documents of their own. An empty table gives an empty result.
    """
    counted = saved(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("shuffled")), "mix-sizes"
    )
    totals = saved(counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs")), "mix-totals")
    targets, budget = source_targets(totals.select("source", "source_size"), weights, share, most_copies)
    named = totals.select(F.col("source").alias("of_source"), "source_docs").join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    queued = saved(_queued(counted, saved(named, "mix-targets")), "mix-queues")
    pieces = _pieces(most_copies, piece_words)
    end = _last_time(queued.select(F.explode(pieces).alias("p")).select("p.done", "p.words"), budget)
    taken = queued.withColumn("served", F.filter(pieces, lambda p: p["done"] <= end))
    return taken.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate("served", F.lit(0).cast("bigint"), lambda total, p: total + p["words"]).alias("taken"),
        F.array_max(F.transform("served", lambda p: p["done"])).alias("done"),
    )
