"""Change feeds kept current from the history log read as a stream.

The log is read with Structured Streaming.  A stateful aggregate keeps, per record, its
latest event (greatest ``created``, then ``event_id``), so late rows and exact duplicates are
absorbed by the state store and never need a re-read of the log.  Every micro-batch emits the
records whose latest event changed (output mode ``update``); ``foreachBatch`` writes them to
``<out>/updates/batch=<id>`` with ``overwrite``.  A batch replayed after a failure carries the
same id and the same rows, so it rewrites its own folder: effects are applied exactly once.

The result table is upserted by key on read: :func:`read_upserts` keeps, per key, the row of
the highest batch.  :func:`compact` folds the updates into a snapshot so readers stop
scanning old batches; it writes a new ``snapshot=<id>`` folder and never removes anything.

State is one small row per record.  For catalogs with billions of records use the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which the jobs select when
the session leaves it unset.
"""

from __future__ import annotations

import glob
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.operators.changes import read_operation
from vellum.session import checkpoint_dir
from vellum.sources.catalog import SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs_status(spark: SparkSession, path: str):
    """Hadoop file status of ``path`` (None when absent); works on any storage Spark reads."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def _children(spark: SparkSession, path: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob of itself."""
    path = path.rstrip("/")
    status = _fs_status(spark, path)
    if status is not None and status.isFile():
        head, tail = path.rsplit("/", 1)
        return f"{head}/{glob.escape(tail[:-1])}[{tail[-1]}]"
    return path


def read_history_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The history log as a stream, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["history"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_source_path(spark, path))


def latest_event(history: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``e`` = the latest event as ``struct(created, event_id, operation)``."""
    return history.groupBy(*keys).agg(F.max(F.struct("created", "event_id", "operation")).alias("e"))


def prefer_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_batches(out_dir: str, render=None):
    """``foreachBatch`` function writing each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = render(batch) if render is not None else batch
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch={batch_id}"))

    return write


def start_upserts(updates: DataFrame, out_dir: str, checkpoint: str, render=None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream of keyed updates into ``out_dir`` (see module doc)."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(write_batches(out_dir, render))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _batches(spark: SparkSession, out_dir: str, kind: str) -> list[int]:
    names = _children(spark, f"{out_dir}/{kind}")
    return sorted(int(n.split("=", 1)[1]) for n in names if "=" in n and n.split("=", 1)[1].isdigit())


def read_upserts(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The result table: per key, the row of the latest batch (snapshot, then newer updates).

    ``batch`` is the partition column of the update folders, so only batches newer than the
    snapshot are scanned.
    """
    snaps = _batches(spark, out_dir, "snapshot")
    base = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.schema(schema).parquet(os.path.join(out_dir, "snapshot", f"snapshot={base}"))
                     .withColumn("batch", F.lit(base).cast("bigint")))
    if any(b > base for b in _batches(spark, out_dir, "updates")):
        updates = spark.read.schema(f"{schema}, batch bigint").parquet(os.path.join(out_dir, "updates"))
        parts.append(updates.filter(F.col("batch") > base))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in value_cols])


def compact(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> int | None:
    """Fold every update into ``snapshot=<last batch>``; returns that id (None when nothing to fold)."""
    updates = _batches(spark, out_dir, "updates")
    if not updates:
        return None
    last = updates[-1]
    snaps = _batches(spark, out_dir, "snapshot")
    if snaps and snaps[-1] >= last:
        return snaps[-1]
    table = read_upserts(spark, out_dir, keys, schema)
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "snapshot", f"snapshot={last}"))
    return last


# Batches of updates read on top of the latest snapshot before the table is folded again.
COMPACT_EVERY = 50


def compact_when_due(spark: SparkSession, out_dir: str, keys: list[str], schema: str,
                     every: int = COMPACT_EVERY) -> int | None:
    """Fold the updates into a new snapshot once ``every`` batches have piled up since the last one."""
    snaps = _batches(spark, out_dir, "snapshot")
    base = snaps[-1] if snaps else -1
    pending = [b for b in _batches(spark, out_dir, "updates") if b > base]
    if len(pending) < every:
        return None
    return compact(spark, out_dir, keys, schema)


# Version of the state and table layout the streaming jobs keep; a new layout starts new folders
# instead of resuming from a checkpoint it cannot read.
STATE_VERSION = 1


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job over one source under the shared checkpoint folder.

    The same job over the same folder always resumes from the same checkpoint, so files added to
    it are read on top of what is known.  A source that is a single file can only be replaced;
    its length and time of change are part of the name, and a new version starts afresh.
    """
    key = source if "://" in source else os.path.abspath(source)
    status = _fs_status(spark, source)
    if status is not None and status.isFile():
        key = f"{key} {status.getLen()} {status.getModificationTime()}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "streams", f"{job}-v{STATE_VERSION}-{digest}")


# ---------------------------------------------------------------- change feed

FEED_KEYS = ["resource_type", "resource_id"]
FEED_SCHEMA = "resource_type string, resource_id bigint, operation string, deleted boolean, last_event timestamp"


def feed_rows(updates: DataFrame) -> DataFrame:
    """Rendered change-feed rows from ``latest_event`` updates."""
    op = read_operation(F.col("e.operation"))
    return updates.select("resource_type", "resource_id", op.alias("operation"),
                          (op == "delete").alias("deleted"), F.col("e.created").alias("last_event"))


def run_change_feed(spark: SparkSession, history_path: str, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Start the change feed over ``history_path`` (returns the running query)."""
    prefer_rocksdb(spark)
    updates = latest_event(read_history_stream(spark, history_path, files_per_batch), FEED_KEYS)
    return start_upserts(updates, out_dir, checkpoint, render=feed_rows)


def read_change_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, out_dir, FEED_KEYS, FEED_SCHEMA)


# ---------------------------------------------------------------- incremental export

EXPORT_KEYS = ["resource_id"]
EXPORT_SCHEMA = "resource_id bigint, title string, operation string, tombstone boolean"


def export_rows(render_titles):
    """Batch renderer of the incremental export.

    ``render_titles(ids)`` returns ``(resource_id, title)`` for the given ids that exist in
    the catalog.  Changed records are re-rendered; records whose latest event is a delete and
    that are gone from the catalog become tombstones; the rest are emitted with ``title``
    null and dropped on read.
    """

    def render(updates: DataFrame) -> DataFrame:
        changed = updates.select("resource_id", read_operation(F.col("e.operation")).alias("operation"))
        titles = render_titles(changed.select("resource_id"))
        j = changed.join(titles, "resource_id", "left")
        exists = F.col("title").isNotNull()
        is_stone = ~exists & (F.col("operation") == "delete")
        return j.select("resource_id",
                        F.when(exists, F.col("title")).when(is_stone, F.lit("")).alias("title"),
                        F.when(exists | is_stone, F.col("operation")).alias("operation"),
                        F.when(exists, F.lit(False)).when(is_stone, F.lit(True)).alias("tombstone"))

    return render


def run_incremental_export(spark: SparkSession, history_path: str, out_dir: str, checkpoint: str,
                           render_titles, resource_type: str = "items",
                           files_per_batch: int | None = None) -> StreamingQuery:
    prefer_rocksdb(spark)
    h = read_history_stream(spark, history_path, files_per_batch).filter(F.col("resource_type") == resource_type)
    updates = latest_event(h, EXPORT_KEYS)
    return start_upserts(updates, out_dir, checkpoint, render=export_rows(render_titles))


def read_incremental_export(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_upserts(spark, out_dir, EXPORT_KEYS, EXPORT_SCHEMA)
    return rows.filter(F.col("tombstone").isNotNull())
