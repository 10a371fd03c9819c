"""Change data from the history log: latest operation, deletions, tombstones, run statistics.

The log has late rows (an event id larger than that of later events), so "latest" always
means greatest ``created``, ties broken by the greatest ``event_id``.  Per-record reductions
use ``max_by``, which Spark combines map-side, so a record with a very long history never
lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.reshape import Layout
from vellum.sources.catalog import Catalog

# How logged operations read in exports: imports are creations, exports are updates.
OPERATION_ALIASES = {"import": "create", "export": "update"}


def read_operation(op: Column) -> Column:
    mapped = F.element_at(F.create_map(*[x for k, v in OPERATION_ALIASES.items() for x in (F.lit(k), F.lit(v))]), op)
    return F.coalesce(mapped, op)


def latest_events(history: DataFrame) -> DataFrame:
    """Latest event per record: ``(resource_type, resource_id, raw_operation, created, event_id)``."""
    latest = history.groupBy("resource_type", "resource_id").agg(
        F.max_by(F.struct("operation", "created", "event_id"), F.struct("created", "event_id")).alias("e"))
    return latest.select("resource_type", "resource_id", F.col("e.operation").alias("raw_operation"),
                         F.col("e.created").alias("created"), F.col("e.event_id").alias("event_id"))


def last_operation(catalog: Catalog, resource_type: str | None = None) -> DataFrame:
    """Latest logged operation per record: ``(resource_type, resource_id, operation)``."""
    h = catalog.history
    if resource_type is not None:
        h = h.filter(F.col("resource_type") == resource_type)
    latest = latest_events(h)
    return latest.select("resource_type", "resource_id", read_operation(F.col("raw_operation")).alias("operation"))


def deleted_records(catalog: Catalog, resource_type: str = "items", ids: DataFrame | None = None,
                    modified_after=None, modified_before=None) -> DataFrame:
    """Records deleted inside the bounds whose latest event is still a deletion.

    Returns ``(resource_type, resource_id, deleted_at)``.  Bounds are strict and apply to the
    time of the delete event; ``ids`` (a ``resource_id`` DataFrame) restricts the records.
    """
    h = catalog.history.filter(F.col("resource_type") == resource_type)
    cand = h.filter(F.col("operation") == "delete")
    if modified_after is not None:
        cand = cand.filter(F.col("created") > F.lit(modified_after).cast("timestamp"))
    if modified_before is not None:
        cand = cand.filter(F.col("created") < F.lit(modified_before).cast("timestamp"))
    if ids is not None:
        cand = cand.join(ids.select("resource_id"), "resource_id", "left_semi")
    cand = cand.select("resource_type", "resource_id").distinct()
    latest = latest_events(h.join(cand, ["resource_type", "resource_id"], "left_semi"))
    return (latest.filter(F.col("raw_operation") == "delete")
            .select("resource_type", "resource_id", F.col("created").alias("deleted_at")))


def tombstone_records(layout: Layout, deleted: DataFrame, id_header: str = "o:id",
                      operation_header: str = "operation") -> DataFrame:
    """Rows of a layout followed by one tombstone per deleted record not among them.

    Returns ``(resource_id, cells, is_tombstone)``; tombstone cells hold the id under
    ``id_header``, ``delete`` under ``operation_header`` and ``''`` elsewhere.  Without
    ``id_header`` in the layout no tombstones are added.  Sorting by ``is_tombstone`` puts
    them after the live rows.
    """
    live = layout.accepted().select("resource_id", "cells", F.lit(False).alias("is_tombstone"))
    if id_header not in layout.headers:
        return live
    all_ids = layout.records.select("resource_id")
    gone = deleted.select("resource_id").distinct().join(all_ids, "resource_id", "left_anti")
    cells = []
    for h in layout.headers:
        if h == id_header:
            cells.append(F.col("resource_id").cast("string"))
        elif h == operation_header:
            cells.append(F.lit("delete"))
        else:
            cells.append(F.lit(""))
    stones = gone.select("resource_id", F.array(*cells).alias("cells"), F.lit(True).alias("is_tombstone"))
    return live.unionByName(stones)


def export_stats(selected: DataFrame, rejected: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Per resource type: ``total, processed, succeeded, skipped``.

    ``selected`` and ``rejected`` carry ``(resource_type, resource_id)``; ``tombstones`` the
    deleted records appended to the export.  Tombstones count in the total; rejected records
    are skipped.  Counts are per type.
    """
    sel = selected.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n_sel"))
    rej = rejected.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n_rej"))
    tmb = tombstones.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n_tmb"))
    j = sel.join(rej, "resource_type", "full").join(tmb, "resource_type", "full").fillna(0)
    total = (F.col("n_sel") + F.col("n_tmb")).cast("bigint")
    return j.select("resource_type", total.alias("total"), total.alias("processed"),
                    (total - F.col("n_rej")).cast("bigint").alias("succeeded"),
                    F.col("n_rej").cast("bigint").alias("skipped"))


def last_completed_runs(runs: DataFrame) -> DataFrame:
    """Each exporter and owner with the completed run of the highest id: ``last_run`` and ``last_started``, or nulls."""
    completed = F.when(F.col("status") == "completed", F.struct("run_id", "started"))
    last = (runs.filter("exporter_id IS NOT NULL AND owner_id IS NOT NULL").groupBy("exporter_id", "owner_id")
            .agg(F.max(completed).alias("last")))
    return last.select("exporter_id", "owner_id", F.col("last.run_id").alias("last_run"), F.col("last.started").alias("last_started"))


def stale_exports(catalog: Catalog, resource_type: str = "items") -> DataFrame:
    """What changed since each exporter's and owner's last completed run.

    Returns ``(exporter_id, owner_id, last_run, last_started, changed, deleted, stale)``.  Without a
    completed run all records count as changed, and all that are deleted now as deleted.

    Records are not joined with runs.  The starts of the last runs, a few timestamps of a fixed
    table, cut time into spans; each record is counted once, in the span of its last change, and
    a run adds up the spans after its start.
    """
    last = last_completed_runs(catalog.runs)
    starts = [row["last_started"] for row in last.select("last_started").distinct().orderBy("last_started").collect()
              if row["last_started"] is not None]
    starts_array = F.array(*map(F.lit, starts)).cast("array<timestamp>")

    def span(time: Column) -> Column:
        return F.size(F.filter(starts_array, lambda start: start < time)).alias("span")

    records = catalog.resources.filter(F.col("resource_type") == resource_type)
    changed = records.select(span(F.coalesce("modified", "created")), F.lit(1).alias("changed"), F.lit(0).alias("deleted"))
    gone = latest_events(catalog.history.filter(F.col("resource_type") == resource_type)).filter(F.col("raw_operation") == "delete")
    deleted = gone.select(span(F.col("created")), F.lit(0).alias("changed"), F.lit(1).alias("deleted"))
    spans = changed.unionByName(deleted).groupBy("span").agg(F.sum("changed").alias("changed"), F.sum("deleted").alias("deleted"))
    since = last.withColumn("first_span", F.coalesce(F.array_position(starts_array, F.col("last_started")), F.lit(0)))
    counted = (since.join(spans, F.col("span") >= F.col("first_span"), "left")
               .groupBy("exporter_id", "owner_id", "last_run", "last_started")
               .agg(F.coalesce(F.sum("changed"), F.lit(0)).alias("changed"), F.coalesce(F.sum("deleted"), F.lit(0)).alias("deleted")))
    return counted.withColumn("stale", F.col("changed") + F.col("deleted") > 0)
