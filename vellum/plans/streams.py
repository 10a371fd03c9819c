"""Streaming jobs over a catalog folder: the change feed and the incremental export.

Each job reads the catalog's history log as a stream, runs until every available file has
been processed (``trigger(availableNow=True)``), and returns the upserted result table.  The
checkpoint and output live under the shared checkpoint folder, keyed by job and source, so a
job run again over the same catalog resumes from its checkpoint and processes only new files.
Scheduled continuously, the same functions in :mod:`vellum.streaming.feeds` run with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.reshape import DEFAULT_SEPARATOR
from vellum.plans.exports import ExportSpec, build_layout
from vellum.sources.catalog import Catalog
from vellum.streaming import feeds


def change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current operation of every record in the history log, deletions flagged."""
    history = f"{root.rstrip('/')}/history.parquet"
    folder = feeds.job_folder(spark, "change_feed", history)
    q = feeds.run_change_feed(spark, history, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    feeds.compact_when_due(spark, f"{folder}/table", feeds.FEED_KEYS, feeds.FEED_SCHEMA)
    return feeds.read_change_feed(spark, f"{folder}/table")


def title_renderer(catalog: Catalog, separator: str = DEFAULT_SEPARATOR):
    """``ids -> (resource_id, title)``: dcterms:title values joined in value order, for existing items."""

    def render(ids: DataFrame) -> DataFrame:
        items = (catalog.resources.filter(F.col("resource_type") == "items").select("resource_id")
                 .join(ids, "resource_id", "left_semi"))
        layout = build_layout(catalog, items, ExportSpec(fields=["dcterms:title"], separator=separator, guard=False, narrow=True))
        return layout.records.select("resource_id", F.get("cells", 0).alias("title"))

    return render


def incremental_stream_export(spark: SparkSession, root: str) -> DataFrame:
    """Items re-rendered as their history changes; deleted ones become tombstones."""
    catalog = Catalog(spark, root)
    history = f"{root.rstrip('/')}/history.parquet"
    folder = feeds.job_folder(spark, "incremental_export", history)
    q = feeds.run_incremental_export(spark, history, f"{folder}/table", f"{folder}/checkpoint",
                                     title_renderer(catalog))
    q.awaitTermination()
    feeds.compact_when_due(spark, f"{folder}/table", feeds.EXPORT_KEYS, feeds.EXPORT_SCHEMA)
    return feeds.read_incremental_export(spark, f"{folder}/table")
