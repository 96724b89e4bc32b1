"""Written intermediates and row identity shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar.workspace import fresh_folder

#: Folders of the open ``passing`` blocks, the innermost last.
_open_folders: ContextVar[tuple[str, ...]] = ContextVar("open_folders", default=())


@contextmanager
def passing(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Tables that are ``saved`` in this block are removed at its end, but for those that outlive it.

    Without it the steps of a long job would all stay on the shared disk until the last one is done.
    """
    folder = fresh_folder(spark, purpose)
    before = _open_folders.set((*_open_folders.get(), folder))
    try:
        yield
    finally:
        _open_folders.reset(before)
        made_here = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made_here.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made_here, True)


def saved(df: DataFrame, purpose: str, outlives: bool = False) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    This cuts the lineage, survives lost executors, and gives the planner exact sizes to choose
    joins by. With ``outlives`` the table stays when the innermost ``passing`` block ends.
    """
    folders = _open_folders.get()
    folders = folders[:-1] if outlives else folders
    path = f"{folders[-1]}/{purpose}-{uuid.uuid4().hex[:12]}" if folders else fresh_folder(df.sparkSession, purpose)
    # Texts take about half the room that they take with Spark's default.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """64-bit hash that stands for a text: equal texts share it, so copies collapse before any
    text is shuffled. Among n different texts about n^2 / 3.7e19 pairs collide."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


#: Rows of keys or numbers that are sent to every executor; a few dozen megabytes at most.
SMALL_ROWS = 1_000_000


def sized(df: DataFrame, values: Column | None = None) -> DataFrame:
    """A written table, marked for broadcast if it holds at most a million keys or numbers.

    ``values`` says how many a row holds (one if left out). Larger tables stay as they are and are
    joined by a shuffle.
    """
    held = df.agg(F.coalesce(F.sum(F.lit(1) if values is None else values), F.lit(0))).first()[0]
    return F.broadcast(df) if held <= SMALL_ROWS else df


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row.

    A column that a function of array elements refers to is computed anew for every element where
    the optimizer moves a filter below its definition; a bound value never is.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def without(pieces: Column, removed: Column) -> Column:
    """The strings of an array but for those at the given positions (from 0)."""

    def kept(strings: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(strings) - 1), removed)
        return F.transform(places, lambda at: F.get(strings, at))

    return bound(pieces, kept)


def drop_pieces(docs: DataFrame, pieces: Column, glue: str, removed: DataFrame, counted: str) -> DataFrame:
    """The documents without some pieces of their texts.

    ``pieces`` cuts column text into an array that ``glue`` joins again; ``removed`` has doc_id,
    text_key and at, the position of a piece to remove (from 0). Column ``counted`` says how many
    went; a text that loses none stays as it is, be it null.
    """
    columns = [c for c in docs.columns if c != counted]
    gone = removed.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set("at").alias("at"))
    gone = sized(saved(gone, "removed"), F.size("at"))
    # The caller's columns travel in one struct, so none can clash with those made here.
    rows = docs.select(F.struct(*columns).alias("row"))
    here = F.col("row.doc_id").eqNullSafe(F.col("id")) & (text_key(F.col("row.text")) == F.col("key"))
    cut = rows.join(gone, here, "left").select("row", F.col("row.text").alias("text"), "at")
    cut = cut.select("row", "text", "at", F.when(F.col("at").isNotNull(), pieces).alias("pieces"))
    text = F.when(F.col("at").isNull(), F.col("text")).otherwise(F.array_join(without(F.col("pieces"), F.col("at")), glue))
    return cut.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.when(F.col("at").isNull(), 0).otherwise(F.size("at")).cast("bigint").alias(counted),
    )
