"""Change data on a small made-up history: latest operations, deletions, tombstones, increments."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.catalog import TITLE, event, resource, ts, value, write_catalog
from vellum.operators import changes, select
from vellum.plans.exports import ExportSpec, build_layout
from vellum.sources.catalog import Catalog


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("changes-catalog"))
    history = [
        event(1, 1, "create", 1), event(2, 1, "update", 5),
        event(9, 1, "export", 3),                                 # a late row: larger id, earlier time
        event(3, 2, "import", 2), event(3, 2, "import", 2),       # an exact duplicate row
        event(4, 3, "create", 1), event(5, 3, "delete", 4),       # deleted and gone
        event(6, 4, "create", 1), event(7, 4, "delete", 2), event(8, 4, "import", 6),  # deleted, imported again
        event(10, 5, "update", 7), event(11, 5, "export", 7),     # same time: the larger event id wins
        event(12, 6, "delete", 8, rtype="media"),
    ]
    resources = [resource(1, created=1, modified=5), resource(2, created=2), resource(4, created=1, modified=6),
                 resource(5, created=1, modified=7)]
    runs = [
        (1, 7, 1, "completed", ts(3), ts(3, 60), "csv", "{}"),
        (2, 7, 1, "completed", ts(1), ts(1, 60), "csv", "{}"),    # highest id wins, not the latest start
        (3, 7, 1, "error", ts(9), ts(9, 60), "csv", "{}"),
        (4, 7, 2, "completed", ts(9), ts(9, 60), "csv", "{}"),    # other owner
        (5, 7, 1, "Completed", ts(9), None, "csv", "{}"),         # status must match exactly
    ]
    values = [value(1, TITLE, 1, "one"), value(2, TITLE, 1, "two"), value(4, TITLE, 1, "four")]
    write_catalog(spark, folder, resources=resources, history=history, runs=runs, property_values=values)
    return Catalog(spark, folder)


def test_last_operation_by_time_then_event_id(catalog):
    got = {r.resource_id: r.operation for r in changes.last_operation(catalog).collect()}
    assert got == {1: "update", 2: "create", 3: "delete", 4: "create", 5: "update", 6: "delete"}


def test_deleted_records_excludes_reimported(catalog):
    got = {(r.resource_type, r.resource_id): r.deleted_at for r in changes.deleted_records(catalog, "items").collect()}
    assert got == {("items", 3): dt.datetime(2020, 1, 5)}


def test_deleted_records_bounds_apply_to_the_delete_event(catalog):
    assert changes.deleted_records(catalog, "items", modified_after=dt.datetime(2020, 1, 6)).count() == 0
    assert changes.deleted_records(catalog, "items", modified_before=dt.datetime(2020, 1, 6)).count() == 1


def test_incremental_select_uses_highest_completed_run_of_exporter_and_owner(catalog):
    got = {r.resource_id for r in select.incremental_select(catalog, 7, 1, "items").collect()}
    assert got == {1, 2, 4, 5}                                     # bound = run 2 start (day 1)
    everything = {r.resource_id for r in select.incremental_select(catalog, 8, 1, "items").collect()}
    assert everything == {1, 2, 4, 5}


def test_tombstones_follow_live_rows_with_the_same_layout(catalog):
    sel = select.records_of_type(catalog, "items")
    layout = build_layout(catalog, sel, ExportSpec(fields=["o:id", "dcterms:title", "operation"], guard=False))
    rows = changes.tombstone_records(layout, changes.deleted_records(catalog, "items")).collect()
    stones = [r for r in rows if r.is_tombstone]
    assert [(r.resource_id, list(r.cells)) for r in stones] == [(3, ["3", "", "delete"])]
    live = {r.resource_id: list(r.cells) for r in rows if not r.is_tombstone}
    assert live[1] == ["1", "one", "update"]


def test_no_tombstones_without_id_field(catalog):
    sel = select.records_of_type(catalog, "items")
    layout = build_layout(catalog, sel, ExportSpec(fields=["dcterms:title"], guard=False))
    rows = changes.tombstone_records(layout, changes.deleted_records(catalog, "items")).collect()
    assert not any(r.is_tombstone for r in rows)


def test_export_stats_count_rejects_and_tombstones_per_type(spark):
    selected = spark.createDataFrame([("items", 1), ("items", 2), ("media", 3)], "resource_type string, resource_id long")
    rejected = spark.createDataFrame([("items", 2)], "resource_type string, resource_id long")
    stones = spark.createDataFrame([("items", 7), ("media", 8), ("media", 9)], "resource_type string, resource_id long")
    got = {r.resource_type: tuple(r)[1:] for r in changes.export_stats(selected, rejected, stones).collect()}
    assert got == {"items": (3, 3, 2, 1), "media": (3, 3, 3, 0)}


def test_stopped_run_selection_follows_its_parameters(spark, tmp_path):
    from vellum.plans import jobs
    folder = str(tmp_path / "cat")
    resources = [resource(1, created=1), resource(2, created=1, modified=6), resource(3, created=7),
                 resource(4, "media", created=8)]
    runs = [
        (1, 5, 1, "completed", ts(2), ts(2, 60), "zip", '{"incremental": false, "resource_types": ["items"]}'),
        (2, 5, 1, "completed", ts(5), ts(5, 60), "zip", '{"incremental": false, "resource_types": ["items"]}'),
        (3, 5, 1, "stopped", ts(9), ts(9, 60), "zip", '{"incremental": true, "resource_types": ["items", "media"]}'),
        (4, 5, 1, "completed", ts(10), ts(10, 60), "zip", '{"incremental": false, "resource_types": ["items"]}'),
    ]
    write_catalog(spark, folder, resources=resources, runs=runs)
    got = sorted(tuple(r) for r in jobs.stopped_run_selection(Catalog(spark, folder)).collect())
    # Changed after the start of run 2 (the completed run before the stopped run 3), items and media.
    assert got == [(2, "items"), (3, "items"), (4, "media")]
