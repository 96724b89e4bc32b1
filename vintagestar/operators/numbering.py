"""Numbering rows 1..n without funnelling them through one task.

A global ``row_number()`` needs a window without a partition, which moves every row into a
single task. Here rows are split into partitions first (by hash of unique keys, or by key range
when the numbers must follow a sort order), each partition is sorted, and a row's number is its
position inside its partition plus the number of rows in all earlier partitions. The per-
partition counts are one row per partition, so broadcasting them is bounded by the partition
count, not by the data.

The partitioned rows are tagged with their partition index and position and then checkpointed
(written to the shared checkpoint folder), and both the counting and the numbering read that
checkpoint. The input is therefore computed once, and the counts describe exactly the rows being
numbered, whatever the input's determinism. With unique sort keys the numbering is also the same
on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.workspace import shared_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id() puts the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_no",
    ordered: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` holding 1..n.

    ``ordered=True``: numbers follow ``order_by`` (range partitioning; ties may swap).
    ``ordered=False``: numbers are unique but in no particular order (hash partitioning on the
    ``order_by`` columns, which should be unique keys); this avoids the sampling pass.
    """
    n = _partitions(df, partitions)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    parted = df.repartitionByRange(n, *cols) if ordered else df.repartition(n, *cols)
    shared_root(df.sparkSession)
    tagged = (
        parted.sortWithinPartitions(*cols)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + position + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )
