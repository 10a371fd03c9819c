"""Gap-free row numbering without funnelling all rows through one task.

``row_number()`` over an unpartitioned window sends every row to a single task.  Instead,
rows are grouped into buckets that are order-consistent prefixes of the sort key (for
example ``resource_id >> 20``), each bucket is counted, a running sum over the small table
of bucket counts gives each bucket's offset, and ``row_number()`` runs inside each bucket.
When the bucketing key is unique, a bucket holds at most ``2**20`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20


def id_bucket(c: Column | str) -> Column:
    """Order-consistent bucket of a non-negative integer key."""
    return F.shiftright(F.col(c) if isinstance(c, str) else c, BUCKET_BITS)


def running_total(df: DataFrame, value: Column, order_cols: list[Column], bucket_cols: list[Column], out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over all rows before a row in ``order_cols``.

    Works like :func:`number_rows`: sums per bucket are added up first, then rows within each bucket.
    """
    names = [f"_b{i}" for i in range(len(bucket_cols))]
    b = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, names)], value.cast("bigint").alias("_v"))
    sums = b.groupBy(*names).agg(F.sum("_v").alias("_sum"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*names, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    earlier = F.sum("_v").over(Window.partitionBy(*names).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1))
    return b.join(offsets, names).withColumn(out, F.col("_off") + F.coalesce(earlier, F.lit(0))).drop(*names, "_off", "_v")


def number_rows(df: DataFrame, order_cols: list[Column], bucket_cols: list[Column], out: str = "idx") -> DataFrame:
    """Add ``out`` = 1..n following ``order_cols``.

    ``bucket_cols`` must be non-decreasing along ``order_cols``; every row of one bucket
    then precedes every row of the next.  The bucket-count table is joined back without a
    broadcast hint, so adaptive execution broadcasts it only if it proves small at runtime.
    """
    names = [f"_b{i}" for i in range(len(bucket_cols))]
    b = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, names)])
    counts = b.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*names).orderBy(*order_cols)
    numbered = (b.join(offsets, names)
                .withColumn(out, (F.col("_off") + F.row_number().over(within)).cast("bigint")))
    return numbered.drop(*names, "_off")
