"""Helpers for tables too large to shuffle whole or to compute twice."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import checkpoint_dir

#: Blocks of a Bloom filter, a power of two. Filters are broadcast, and this bounds their size
#: (2**18 blocks are 2 MB of bits). With more keys a filter lets more rows pass that match none
#: of them; it never holds back a row that matches.
FILTER_BLOCKS = 2**18
BITS_PER_KEY = 4

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500


def send_small_batches(spark: SparkSession) -> None:
    """Let this session send at most :data:`BATCH_ROWS` rows at a time to Python workers.

    Spark's default of 10,000 is meant for short rows; that many whole texts fill a worker's memory.
    """
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def written(rows: DataFrame) -> DataFrame:
    """Write rows as a table below the checkpoint folder and return that table.

    Cuts the lineage, like a checkpoint, and lets the planner know the table's size.  The table
    stays until the checkpoint folder is cleared, as results may still depend on it.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_block(key: Column) -> Column:
    """The 64-bit block of a Bloom filter that holds a key's bits."""
    return F.shiftrightunsigned(F.xxhash64(key), 40).bitwiseAND(F.lit(FILTER_BLOCKS - 1))


def filter_bits(key: Column) -> Column:
    """A key's bits within its block."""
    shifts = (F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_KEY))
    return reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts))


def mark_possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``__possible``: whether a row's key may be among ``keys``.

    ``keys`` has the same column.  False marks are certain, true ones need an exact join.  The
    rows are not shuffled.
    """
    bloom = (keys.where(F.col(key).isNotNull()).groupBy(filter_block(F.col(key)).alias("__block"))
             .agg(F.bit_or(filter_bits(F.col(key))).alias("__filter")))
    return (rows.withColumns({"__block": filter_block(F.col(key)), "__bits": filter_bits(F.col(key))})
            .join(F.broadcast(bloom), "__block", "left")
            .withColumn("__possible", F.col(key).isNotNull() & F.coalesce(
                F.col("__filter").bitwiseAND(F.col("__bits")) == F.col("__bits"), F.lit(False)))
            .drop("__block", "__bits", "__filter"))


def rows_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``; only rows that may match are shuffled."""
    possible = mark_possible(rows, key, keys).where("__possible").drop("__possible")
    return possible.join(keys.select(key), key, "left_semi")


def rows_without(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is missing or not among ``keys``; only rows that may match are shuffled."""
    marked = mark_possible(rows, key, keys)
    others = marked.where("__possible").join(keys.select(key), key, "left_anti")
    return marked.where("NOT __possible").unionByName(others).select(*rows.columns)
