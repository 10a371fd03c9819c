"""Complete export runs: select, lay out, write, quarantine, count and record the run.

A run writes its output folder first and records itself as ``completed`` in the run log only
after every write succeeded, so an incremental run never skips changes of a run that failed.
The laid-out records are checkpointed once (to the shared checkpoint folder), so writing the
accepted rows, the quarantine and the statistics reuse one computation and a lost executor
does not send the job back to the value scan.  Every writer overwrites its folder, so a run
restarted after a stop rewrites the same output.

The run log is a Parquet folder with the schema of the catalog's ``runs`` table; the bound of
an incremental run considers both the catalog's past runs and the log.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vellum.operators import changes, select
from vellum.operators.reshape import DEFAULT_SEPARATOR, Layout
from vellum.plans.exports import ExportSpec, build_layout, used_property_fields
from vellum.session import checkpoint_dir
from vellum.sinks import files
from vellum.sources.catalog import SCHEMAS, Catalog

RUN_SCHEMA = SCHEMAS["runs"]


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def past_runs(catalog: Catalog, run_log: str | None) -> DataFrame:
    """The catalog's runs plus the runs recorded in ``run_log``."""
    runs = catalog.runs
    if run_log and _exists(catalog.spark, run_log):
        runs = runs.unionByName(catalog.spark.read.schema(RUN_SCHEMA).parquet(run_log))
    return runs


def last_completed_start(catalog: Catalog, run_log: str | None, exporter_id: int, owner_id: int) -> DataFrame:
    """Start of the completed run with the highest id for the exporter and owner (0 or 1 row)."""
    r = past_runs(catalog, run_log).filter((F.col("exporter_id") == exporter_id) & (F.col("owner_id") == owner_id)
                                          & (F.col("status") == "completed"))
    return r.agg(F.max_by("started", "run_id").alias("bound")).filter(F.col("bound").isNotNull())


def next_run_id(catalog: Catalog, run_log: str | None) -> int:
    top = past_runs(catalog, run_log).agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def record_run(spark: SparkSession, run_log: str, run_id: int, exporter_id: int, owner_id: int, status: str,
               started: dt.datetime, ended: dt.datetime | None, fmt: str, params: dict) -> None:
    """Append one run row to the run log."""
    row = [(run_id, exporter_id, owner_id, status, started, ended, fmt, json.dumps(params, sort_keys=True))]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(run_log)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def compute_layout(layout: Layout) -> tuple[int, int]:
    """Compute a layout's records once, into the checkpoint folder; returns how many there are and how many are rejected.

    Both are counted while the records are written, not by passes of their own.
    """
    checkpoint_dir(layout.records.sparkSession)
    seen = Observation()
    counted = layout.records.observe(seen, F.count(F.lit(1)).alias("total"), F.count("reject_k").alias("rejected"))
    layout.records = counted.checkpoint(eager=True)
    counts = seen.get
    return counts.get("total") or 0, counts.get("rejected") or 0


def export_csv_run(spark: SparkSession, root: str, out_dir: str, exporter_id: int, owner_id: int, run_log: str,
                   resource_types: tuple[str, ...] = ("items",), delimiter: str = ",",
                   separator: str = DEFAULT_SEPARATOR, incremental: bool = False, layout: str = "joined",
                   facets: tuple[str, ...] = (), bound: str | None = "properties_max_5000",
                   column_cap: int | None = None, byte_order_mark: bool = False,
                   spec: ExportSpec | None = None, where: Column | None = None) -> DataFrame:
    """Run a spreadsheet export of each resource type to ``out_dir/<type>`` (CSV, or TSV with a tab).

    Fields are ``o:id`` and the terms the selection uses (within ``bound``; all of them with
    ``bound=None``).  ``layout`` is ``joined`` (values joined by ``separator``), ``first`` or
    ``spread`` (one column per value; widths are measured over the whole selection before
    writing and a layout wider than ``column_cap`` fails naming the widest field); ``facets``
    splits property columns by ``lang``, ``datatype`` and ``private``.  A ``spec`` replaces these
    settings and can also merge, label and clean columns; one without fields gets the fields
    above.  ``where`` is a condition on the ``resources`` table that narrows the selection.  Records rejected by
    the separator rule go to ``out_dir/<type>.rejected`` with their first offending field.
    With ``incremental`` only records changed since the last completed run of the exporter and
    owner are written, followed by a tombstone row per record deleted since.  Returns the
    statistics ``(resource_type, total, processed, succeeded, skipped)``; nothing is written
    for an empty selection.
    """
    catalog = Catalog(spark, root)
    checkpoint_dir(spark)
    started = _now()
    run_id = next_run_id(catalog, run_log)
    since = last_completed_start(catalog, run_log, exporter_id, owner_id).first() if incremental else None
    since = since["bound"] if since is not None else None
    stats = []
    for rtype in resource_types:
        sel = catalog.resources.filter(F.col("resource_type") == rtype)
        if since is not None:
            sel = sel.filter(select.changed_after(F.lit(since)))
        if where is not None:
            sel = sel.filter(where)
        sel = sel.select("resource_id", "resource_type")
        settings = spec or ExportSpec(fields=[], separator=separator, layout=layout, facets=tuple(facets),
                                      column_cap=column_cap)
        fields = list(settings.fields) or ["o:id", *used_property_fields(catalog, sel, bound)]
        if incremental and "operation" not in fields:
            fields.append("operation")
        narrow = settings.narrow or since is not None or where is not None
        laid = build_layout(catalog, sel, replace(settings, fields=fields, narrow=narrow))
        n_sel, n_rej = compute_layout(laid)
        rows = laid.accepted().select("resource_id", "cells", F.lit(False).alias("is_tombstone"))
        n_stones = 0
        if incremental:
            h = catalog.history.filter((F.col("resource_type") == rtype) & (F.col("operation") == "delete"))
            if since is not None:
                h = h.filter(F.col("created") > F.lit(since))
            deleted = changes.deleted_records(catalog, rtype, ids=h.select("resource_id").distinct())
            with_stones = changes.tombstone_records(laid, deleted).checkpoint(eager=True)
            rows = with_stones
            n_stones = with_stones.filter(F.col("is_tombstone")).count()
        if n_sel + n_stones > 0:
            ordered = rows.orderBy("is_tombstone", "resource_id")
            wide = ordered.select(*[F.get("cells", i).alias(f"c{i + 1}") for i in range(len(laid.headers))])
            files.write_delimited(wide.toDF(*laid.headers), f"{out_dir}/{rtype}", sep=delimiter,
                                  byte_order_mark=byte_order_mark)
            laid.rejected().orderBy("resource_id").write.mode("overwrite").json(f"{out_dir}/{rtype}.rejected")
        total = n_sel + n_stones
        stats.append((rtype, total, total, total - n_rej, n_rej))
    record_run(spark, run_log, run_id, exporter_id, owner_id, "completed", started, _now(),
               "tsv" if delimiter == "\t" else "csv",
               {"incremental": incremental, "resource_types": list(resource_types)})
    return spark.createDataFrame(stats, "resource_type string, total bigint, processed bigint, succeeded bigint, "
                                        "skipped bigint")


# ---------------------------------------------------------------- other formats
#
# Each writer takes the catalog folder and an output folder, overwrites that folder (so a
# rerun rewrites the same output) and returns a small DataFrame describing what it wrote.


def write_saved_recipe(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The portal's saved recipe as CSV in ``out_dir/csv`` and as TSV in ``out_dir/tsv``, from one computation.

    Rejected items go to ``out_dir/rejected`` with their first offending column.  Returns the
    statistics ``(total, succeeded, skipped)``.
    """
    from vellum.plans import jobs

    catalog = Catalog(spark, root)
    layout = build_layout(catalog, select.records_of_type(catalog, "items"), jobs.PORTAL_RECIPE)
    total, rejected = compute_layout(layout)
    files.write_layout_csv(layout, f"{out_dir}/csv", quarantine=f"{out_dir}/rejected")
    files.write_layout_csv(layout, f"{out_dir}/tsv", sep="\t")
    return spark.createDataFrame([(total, total - rejected, rejected)], "total bigint, succeeded bigint, skipped bigint")


def write_by_type(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One CSV table for each record type in ``out_dir/<type>``, with the default columns of that type.

    Rejected records go to ``out_dir/<type>.rejected`` with their first offending field.  Returns
    the statistics ``(resource_type, total, succeeded, skipped)``.
    """
    from vellum.plans import jobs

    checkpoint_dir(spark)
    tables = jobs.type_tables(Catalog(spark, root))
    tables.records = tables.records.checkpoint(eager=True)
    counted = tables.records.groupBy("resource_type").agg(F.count(F.lit(1)).alias("total"), F.count("reject_k").alias("rejected"))
    counts = {row.resource_type: (row.total, row.total - row.rejected, row.rejected) for row in counted.collect()}
    for resource_type in tables.fields:
        files.write_layout_csv(tables.layout(resource_type), f"{out_dir}/{resource_type}", quarantine=f"{out_dir}/{resource_type}.rejected")
    return spark.createDataFrame([(name, *counts.get(name, (0, 0, 0))) for name in tables.fields],
                                 "resource_type string, total bigint, succeeded bigint, skipped bigint")


def write_json_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Items as JSON Lines: ``o:id`` a number, every other field an array of non-empty strings."""
    from vellum.plans import jobs

    values = jobs.export_json_table(spark, root)
    files.write_lines(files.json_table_lines(values), out_dir)
    return values.groupBy().agg(F.countDistinct("resource_id").alias("records"))


def write_json_documents(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Items as whole JSON documents (all values as stored), one per line; nothing for no values."""
    from vellum.plans import jobs

    values = jobs.export_json_documents(spark, root)
    files.write_lines(files.json_document_lines(values), out_dir)
    return values.groupBy().agg(F.countDistinct("resource_id").alias("records"))


def write_text(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Items as text blocks in id order."""
    from vellum.plans import jobs

    blocks = jobs.export_text(spark, root)
    files.write_text_blocks(blocks, out_dir)
    return blocks.groupBy().agg(F.count(F.lit(1)).alias("records"))


def write_numbered_list(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The numbered list of items, in index order."""
    from vellum.plans import jobs

    lines = jobs.export_numbered_list(spark, root)
    files.write_text_blocks(lines, out_dir, column="line", order_by="idx")
    return lines.groupBy().agg(F.count(F.lit(1)).alias("records"))


def write_geojson(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Cited places of items as FeatureCollections (an empty collection when there are none)."""
    from vellum.plans import jobs

    places = jobs.place_features(spark, root)
    files.write_geojson(places, out_dir)
    return places.groupBy().agg(F.count(F.lit(1)).alias("features"))


def write_workbooks(spark: SparkSession, root: str, out_dir: str, rows_per_book: int = 10_000) -> DataFrame:
    """The CSV export of items as numbered spreadsheet workbooks; returns their manifest."""
    from vellum.operators.numbering import id_bucket, number_rows
    from vellum.plans.exports import csv_layout
    from vellum.sinks import shards

    catalog = Catalog(spark, root)
    checkpoint_dir(spark)
    layout = csv_layout(catalog, select.records_of_type(catalog, "items"))
    layout.records = layout.records.checkpoint(eager=True)
    wide = number_rows(layout.wide(), [F.col("resource_id")], [id_bucket("resource_id")], "rank")
    return shards.write_workbooks(wide, layout.headers, out_dir, rows_per_book)


def write_reports(spark: SparkSession, root: str, out_dir: str, records_per_doc: int = 1_000) -> DataFrame:
    """Items as text report documents; values of 1000 characters or more (escaped) are left out.

    Returns the documents' manifest; the per-field counts of left-out values are written
    to ``out_dir/skipped`` as JSON.
    """
    from vellum.operators.numbering import id_bucket, number_rows
    from vellum.plans import jobs
    from vellum.sinks import shards

    catalog = Catalog(spark, root)
    items = select.records_of_type(catalog, "items")
    paragraphs = jobs.report_paragraphs(catalog, items)
    ranks = number_rows(paragraphs.select("resource_id").distinct(), [F.col("resource_id")],
                        [id_bucket("resource_id")], "rank")
    manifest = shards.write_reports(paragraphs.join(ranks, "resource_id"), f"{out_dir}/documents", records_per_doc)
    jobs.report_skipped(catalog, items).orderBy("field").write.mode("overwrite").json(f"{out_dir}/skipped")
    return manifest


def write_bundles(spark: SparkSession, root: str, files_root: str, out_dir: str, fmt: str = "original",
                  files_per_archive: int = 500, resume: bool = False) -> DataFrame:
    """Pack the files of items' media for ``fmt`` into numbered ZIP archives under ``out_dir``.

    The plan is saved beside the archives before the first one is packed.  With ``resume`` the
    archives a stopped run finished are kept and the others are packed by the saved plan, so
    files that came or went since then neither move nor get lost.
    """
    from vellum.operators import manifests
    from vellum.sinks import shards

    saved = Path(out_dir, "plan").absolute().as_uri()
    if not (resume and _exists(spark, f"{saved}/_SUCCESS")):
        catalog = Catalog(spark, root)
        m = manifests.media_manifest(catalog, select.records_of_type(catalog, "items"), fmt)
        plan = m.select((F.floor((F.col("rank") - 1) / files_per_archive) + 1).cast("bigint").alias("archive"),
                        "rank", "path")
        plan.write.mode("overwrite" if resume else "errorifexists").parquet(saved)
    plan = spark.read.schema("archive long, rank long, path string").parquet(saved)
    return shards.write_archives(plan, files_root, out_dir, skip_existing=resume)
