"""Sinks write folders of independently valid parts; written output parses back to the same cells."""

from __future__ import annotations

import glob
import json
import os
import zipfile
from xml.etree import ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tests.catalog import CREATOR, TITLE, resource, value, write_catalog
from vellum.operators import select
from vellum.plans import jobs, runs
from vellum.plans.exports import csv_layout
from vellum.sinks import files, shards
from vellum.sources.catalog import Catalog

# Made-up cells that defeat naive CSV writers: delimiters, quotes, newlines, blanks, empties.
TRICKY = ["plain", "a,b", 'say "hi"', "two\nlines", "  padded  ", "", "tab\there", "ß € 😀"]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip(spark, tmp_path, sep):
    df = spark.createDataFrame([(str(i), t, t[::-1]) for i, t in enumerate(TRICKY)], "id string, a string, b string")
    path = str(tmp_path / "out")
    files.write_delimited(df.toDF("o:id", "dcterms:title", "dcterms:title"), path, sep=sep)
    back = files.read_delimited(spark, path, sep=sep)
    assert back.columns[0] == "o:id"
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == sorted((str(i), t, t[::-1]) for i, t in enumerate(TRICKY))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sink-catalog"))
    resources = [resource(i) for i in range(1, 6)]
    values = [value(1, TITLE, 1, "one, with comma"), value(1, TITLE, 2, "uno"), value(2, TITLE, 1, 'quote "q"'),
              value(3, TITLE, 1, "bad | value"), value(4, CREATOR, 1, "line\nbreak"), value(5, TITLE, 1, "")]
    return write_catalog(spark, folder, resources=resources, property_values=values)


def test_csv_run_writes_accepted_rows_quarantine_and_run_log(spark, small, tmp_path):
    out, log = str(tmp_path / "export"), str(tmp_path / "runs")
    stats = {r.resource_type: tuple(r)[1:] for r in
             runs.export_csv_run(spark, small, out, exporter_id=3, owner_id=4, run_log=log).collect()}
    assert stats == {"items": (5, 5, 4, 1)}
    back = files.read_delimited(spark, f"{out}/items")
    expected = jobs.export_csv(spark, small).filter(F.col("column_index") > 0)
    want = {}
    for r in expected.collect():
        want.setdefault(r.resource_id, {})[r.column_index] = r.cell
    got = {int(r[0]): {i + 1: ("" if v is None else v) for i, v in enumerate(r)} for r in back.collect()}
    assert got == want
    rejected = [json.loads(line) for p in glob.glob(f"{out}/items.rejected/*.json") for line in open(p)]
    assert rejected == [{"resource_id": 3, "first_field": "dcterms:title"}]
    log_rows = spark.read.parquet(log).collect()
    assert [(r.exporter_id, r.owner_id, r.status) for r in log_rows] == [(3, 4, "completed")]


def test_incremental_run_writes_nothing_when_nothing_changed(spark, small, tmp_path):
    out, log = str(tmp_path / "export"), str(tmp_path / "runs")
    runs.export_csv_run(spark, small, out, exporter_id=3, owner_id=4, run_log=log, incremental=True)
    again = str(tmp_path / "again")
    stats = runs.export_csv_run(spark, small, again, exporter_id=3, owner_id=4, run_log=log, incremental=True).collect()
    assert [tuple(r)[1:] for r in stats] == [(0, 0, 0, 0)]
    assert not os.path.exists(f"{again}/items")
    assert spark.read.parquet(log).count() == 2


def test_json_table_lines_are_valid_and_typed(spark, small, tmp_path):
    catalog = Catalog(spark, small)
    values = jobs.json_table_values(catalog, select.records_of_type(catalog, "items"), ["o:id", "dcterms:title"])
    path = str(tmp_path / "json")
    files.write_lines(files.json_table_lines(values), path)
    docs = [json.loads(line) for p in sorted(glob.glob(f"{path}/part-*")) for line in open(p)]
    assert docs[0] == {"o:id": 1, "dcterms:title": ["one, with comma", "uno"]}
    assert {"o:id": 5} in docs                       # empty values and fields are dropped


def test_json_documents_omit_nulls(spark, small, tmp_path):
    df = jobs.export_json_documents(spark, small)
    path = str(tmp_path / "docs")
    files.write_lines(files.json_document_lines(df), path)
    docs = [json.loads(line) for p in sorted(glob.glob(f"{path}/part-*")) for line in open(p)]
    assert docs[0]["o:id"] == 1
    assert docs[0]["dcterms:title"][0] == {"type": "literal", "@value": "one, with comma"}
    empty = str(tmp_path / "none")
    files.write_lines(files.json_document_lines(df.limit(0)), empty)
    assert not os.path.exists(empty)


def test_geojson_parts_are_feature_collections(spark, tmp_path):
    places = spark.createDataFrame([(7, 1.5, 2.5, "P", "R", [1, 2], None)],
                                   "place_key long, lon double, lat double, name string, region string, "
                                   "record_ids array<long>, total long")
    path = str(tmp_path / "geo")
    files.write_geojson(places, path)
    docs = [json.loads(open(p).read()) for p in glob.glob(f"{path}/part-*") if os.path.getsize(p)]
    assert docs[0]["type"] == "FeatureCollection"
    f = docs[0]["features"][0]
    assert f["geometry"] == {"type": "Point", "coordinates": [1.5, 2.5]}
    assert f["properties"]["o:id"] == [1, 2]
    empty = str(tmp_path / "empty")
    files.write_geojson(places.limit(0), empty)
    docs = [json.loads(open(p).read()) for p in glob.glob(f"{empty}/part-*") if os.path.getsize(p)]
    assert docs == [{"type": "FeatureCollection", "features": []}]


def test_workbooks_hold_every_cell(spark, small, tmp_path):
    catalog = Catalog(spark, small)
    layout = csv_layout(catalog, select.records_of_type(catalog, "items"))
    wide = layout.wide().withColumn("rank", F.col("resource_id"))
    manifest = shards.write_workbooks(wide, layout.headers, str(tmp_path / "books"), rows_per_book=2).collect()
    assert sum(r.rows for r in manifest) == 4
    for r in manifest:
        with zipfile.ZipFile(r.path) as z:
            assert z.namelist()[0] == "mimetype"
            root = ET.fromstring(z.read("content.xml"))
            ns = {"table": "urn:oasis:names:tc:opendocument:xmlns:table:1.0"}
            for row in root.iter("{%s}table-row" % ns["table"]):
                assert len(row.findall("table:table-cell", ns)) == len(layout.headers)


def test_archives_skip_missing_files_and_resume(spark, tmp_path):
    root = tmp_path / "files"
    (root / "original").mkdir(parents=True)
    for name in ("a.jpg", "b.jpg"):
        (root / "original" / name).write_bytes(name.encode() * 1000)
    plan = spark.createDataFrame([(1, 1, "original/a.jpg"), (1, 2, "original/missing.jpg"), (2, 3, "original/b.jpg")],
                                 "archive long, rank long, path string")
    out = str(tmp_path / "zips")
    manifest = {r.shard: (r.rows, r.missing) for r in shards.write_archives(plan, str(root), out).collect()}
    assert manifest == {1: (1, 1), 2: (1, 0)}
    with zipfile.ZipFile(os.path.join(out, "part-00001.zip")) as z:
        assert z.namelist() == ["original/a.jpg"]
    # A resumed run keeps finished archives and leaves no partial files.
    os.remove(os.path.join(out, "part-00002.zip"))
    open(os.path.join(out, "part-00002.zip.partial"), "wb").write(b"cut short")
    again = {r.shard: r.missing for r in shards.write_archives(plan, str(root), out, skip_existing=True).collect()}
    assert again == {1: -1, 2: 0}
    assert sorted(os.listdir(out)) == ["part-00001.zip", "part-00002.zip"]


def test_text_and_numbered_list_files_hold_the_blocks(spark, small, tmp_path):
    out = str(tmp_path / "txt")
    runs.write_text(spark, small, out).collect()
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*")))
    blocks = "".join(r.block for r in jobs.export_text(spark, small).orderBy("resource_id").collect())
    assert text == blocks
    assert text.startswith("o:id\n\t1\ndcterms:title\n\tone, with comma\n\tuno\n--\n\n")
    out = str(tmp_path / "list")
    runs.write_numbered_list(spark, small, out).collect()
    lines = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert lines.startswith("1. https://collections.example.org/item/1: [#1]\n--\n\n2. ")


def test_json_and_report_writers(spark, small, tmp_path):
    runs.write_json_table(spark, small, str(tmp_path / "jt")).collect()
    runs.write_json_documents(spark, small, str(tmp_path / "jd")).collect()
    for folder in ("jt", "jd"):
        for p in glob.glob(str(tmp_path / folder / "part-*")):
            for line in open(p):
                json.loads(line)
    manifest = runs.write_reports(spark, small, str(tmp_path / "reports"), records_per_doc=2).collect()
    assert sum(r.rows for r in manifest) == 5
    for r in manifest:
        with zipfile.ZipFile(r.path) as z:
            ET.fromstring(z.read("content.xml"))


def test_spread_run_with_byte_order_mark_and_column_cap(spark, small, tmp_path):
    out, log = str(tmp_path / "spread"), str(tmp_path / "runs")
    runs.export_csv_run(spark, small, out, exporter_id=5, owner_id=5, run_log=log, layout="spread", bound=None,
                        byte_order_mark=True).collect()
    part = sorted(p for p in glob.glob(f"{out}/items/part-*") if os.path.getsize(p))[0]
    raw = open(part, "rb").read()
    assert raw.startswith("﻿o:id,dcterms:title,dcterms:title,dcterms:creator".encode())
    from vellum.operators.reshape import ColumnCapExceeded
    with pytest.raises(ColumnCapExceeded, match="dcterms:title"):
        runs.export_csv_run(spark, small, str(tmp_path / "capped"), exporter_id=5, owner_id=5, run_log=log,
                            layout="spread", bound=None, column_cap=1)


def test_numbered_list_template_can_be_replaced(spark, small):
    catalog = Catalog(spark, small)
    lines = jobs.numbered_list(catalog, select.records_of_type(catalog, "items"),
                               template=lambda idx, url, title: F.concat(idx.cast("string"), F.lit(" "), title))
    assert [r.line for r in lines.orderBy("idx").limit(2).collect()] == ["1 [#1]", "2 [#2]"]


def test_json_table_writes_single_valued_fields_as_scalars(spark):
    values = spark.createDataFrame(
        [(1, "o:id", 1, "1"), (1, "url", 1, "http://x/1"), (1, "dcterms:title", 2, "b"), (1, "dcterms:title", 1, 'a"q'),
         (2, "o:id", 1, "2")], "resource_id long, field string, value_index int, value string")
    lines = {r.resource_id: json.loads(r.value) for r in files.json_table_lines(values).collect()}
    assert lines[1] == {"o:id": 1, "url": "http://x/1", "dcterms:title": ['a"q', "b"]}
    assert lines[2] == {"o:id": 2}


def test_incremental_run_appends_tombstones_after_live_rows(spark, tmp_path):
    from tests.catalog import event, ts
    folder = str(tmp_path / "cat")
    resources = [resource(1, created=1, modified=9), resource(2, created=1)]
    history = [event(1, 1, "create", 1), event(2, 1, "update", 9), event(3, 2, "create", 1),
               event(4, 7, "create", 1), event(5, 7, "delete", 8),          # deleted after the last run
               event(6, 8, "create", 1), event(7, 8, "delete", 2)]          # deleted before it
    runs_table = [(1, 3, 4, "completed", ts(5), ts(5, 60), "csv", "{}")]
    write_catalog(spark, folder, resources=resources, history=history, runs=runs_table,
                  property_values=[value(1, TITLE, 1, "one"), value(2, TITLE, 1, "two")])
    out, log = str(tmp_path / "out"), str(tmp_path / "log")
    stats = runs.export_csv_run(spark, folder, out, exporter_id=3, owner_id=4, run_log=log, incremental=True).collect()
    assert [tuple(r)[1:] for r in stats] == [(2, 2, 2, 0)]                  # one changed item, one tombstone
    parts = sorted(p for p in glob.glob(f"{out}/items/part-*.csv") if os.path.getsize(p))
    rows = [line.rstrip("\n").split(",") for p in parts for line in open(p) if not line.startswith("o:id")]
    assert rows == [["1", "one", "update"], ["7", "", "delete"]]
    log_rows = spark.read.parquet(log).collect()
    assert [(r.run_id, r.status) for r in log_rows] == [(2, "completed")]


def test_bundle_run_resumes_without_rewriting_finished_archives(spark, tmp_path):
    folder = str(tmp_path / "cat")
    media = [(10 + i, 1, i, "file", f"f{i}.jpg", "image/jpeg", 3, f"s{i}", "jpg", True, True) for i in range(3)]
    write_catalog(spark, folder, resources=[resource(1)], media=media)
    files_root = tmp_path / "files"
    (files_root / "original").mkdir(parents=True)
    for i in range(3):
        (files_root / "original" / f"s{i}.jpg").write_bytes(b"x" * (i + 1))
    out = str(tmp_path / "zips")
    first = runs.write_bundles(spark, folder, str(files_root), out, files_per_archive=1).collect()
    assert sorted((r.shard, r.rows, r.missing) for r in first) == [(1, 1, 0), (2, 1, 0), (3, 1, 0)]
    kept = os.path.getmtime(os.path.join(out, "part-00001.zip"))
    os.remove(os.path.join(out, "part-00002.zip"))                 # as if the run stopped while packing it
    again = runs.write_bundles(spark, folder, str(files_root), out, files_per_archive=1, resume=True).collect()
    assert sorted((r.shard, r.missing) for r in again) == [(1, -1), (2, 0), (3, -1)]
    assert os.path.getmtime(os.path.join(out, "part-00001.zip")) == kept
    with zipfile.ZipFile(os.path.join(out, "part-00002.zip")) as z:
        assert z.namelist() == ["original/s1.jpg"]
