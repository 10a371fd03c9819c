"""Streaming change feed: late rows, duplicates, restarts from the checkpoint, idempotent reruns."""

from __future__ import annotations

import os

from tests.catalog import TITLE, event, resource, value, write_catalog
from vellum.sources.catalog import SCHEMAS, Catalog
from vellum.streaming import feeds


def write_history_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["history"]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def feed(spark, out_dir):
    return {(r.resource_type, r.resource_id): (r.operation, r.deleted) for r in
            feeds.read_change_feed(spark, out_dir).collect()}


def test_change_feed_resumes_and_matches_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    out, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    write_history_file(spark, log, "part=1", [event(1, 1, "create", 1), event(2, 2, "import", 1)])
    write_history_file(spark, log, "part=2", [event(3, 1, "delete", 3), event(3, 1, "delete", 3)])
    q = feeds.run_change_feed(spark, log, out, ckpt, files_per_batch=1)
    q.awaitTermination()
    assert feed(spark, out) == {("items", 1): ("delete", True), ("items", 2): ("create", False)}

    # A late row (larger event id, earlier time) and a re-import arrive after a stop.
    write_history_file(spark, log, "part=3", [event(9, 1, "update", 2), event(10, 2, "export", 5)])
    q = feeds.run_change_feed(spark, log, out, ckpt, files_per_batch=1)
    q.awaitTermination()
    got = feed(spark, out)
    assert got == {("items", 1): ("delete", True), ("items", 2): ("update", False)}

    # A rerun with nothing new changes nothing.
    q = feeds.run_change_feed(spark, log, out, ckpt)
    q.awaitTermination()
    assert feed(spark, out) == got

    # The same as the batch job over the whole log.
    history = spark.read.schema(SCHEMAS["history"]).parquet(log)
    expected = {}
    for r in history.collect():
        key = (r.resource_type, r.resource_id)
        if key not in expected or (r.created, r.event_id) > expected[key][:2]:
            expected[key] = (r.created, r.event_id, r.operation)
    alias = {"import": "create", "export": "update"}
    assert {k: alias.get(v[2], v[2]) for k, v in expected.items()} == {k: v[0] for k, v in got.items()}


def test_compaction_keeps_the_table(spark, tmp_path):
    log = str(tmp_path / "log")
    out, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    write_history_file(spark, log, "part=1", [event(1, 1, "create", 1)])
    feeds.run_change_feed(spark, log, out, ckpt).awaitTermination()
    before = feed(spark, out)
    assert feeds.compact(spark, out, feeds.FEED_KEYS, feeds.FEED_SCHEMA) == 0
    assert feed(spark, out) == before
    write_history_file(spark, log, "part=2", [event(2, 1, "update", 2)])
    feeds.run_change_feed(spark, log, out, ckpt).awaitTermination()
    assert feed(spark, out) == {("items", 1): ("update", False)}


def test_incremental_stream_export_tombstones_only_gone_records(spark, tmp_path):
    cat = write_catalog(spark, str(tmp_path / "cat"), resources=[resource(1), resource(3)],
                        property_values=[value(1, TITLE, 1, "t1"), value(1, TITLE, 2, "t2")])
    log = str(tmp_path / "log")
    write_history_file(spark, log, "part=1", [event(1, 1, "import", 1), event(2, 2, "delete", 2),
                                              event(3, 3, "delete", 2), event(4, 4, "create", 1)])
    from vellum.plans.streams import title_renderer
    out, ckpt = str(tmp_path / "export"), str(tmp_path / "ckpt")
    feeds.run_incremental_export(spark, log, out, ckpt, title_renderer(Catalog(spark, cat))).awaitTermination()
    got = {r.resource_id: (r.title, r.operation, r.tombstone) for r in feeds.read_incremental_export(spark, out).collect()}
    # 1 exists; 2 is deleted and gone; 3 is deleted but still in the catalog; 4 is neither.
    assert got == {1: ("t1 | t2", "create", False), 2: ("", "delete", True), 3: ("", "delete", False)}


def test_compaction_when_due_folds_piled_up_batches(spark, tmp_path):
    log = str(tmp_path / "log")
    out, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    for i in range(3):
        write_history_file(spark, log, f"part={i}", [event(i + 1, 1, "update", i + 1)])
    feeds.run_change_feed(spark, log, out, ckpt, files_per_batch=1).awaitTermination()
    assert feeds.compact_when_due(spark, out, feeds.FEED_KEYS, feeds.FEED_SCHEMA, every=5) is None
    assert feeds.compact_when_due(spark, out, feeds.FEED_KEYS, feeds.FEED_SCHEMA, every=3) == 2
    assert feed(spark, out) == {("items", 1): ("update", False)}
