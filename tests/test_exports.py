"""Export runs with chosen fields, file runs that stop or shrink, and replaced history files."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.catalog import CREATOR, DATE, SUBJECT, TITLE, event, resource, value, write_catalog
from vellum.functions.clean import Recipe
from vellum.plans import runs, streams
from vellum.plans.exports import ExportSpec, build_layout
from vellum.sources.catalog import SCHEMAS, Catalog


def test_fields_of_related_records(spark, tmp_path):
    folder = write_catalog(
        spark, str(tmp_path / "catalog"),
        resources=[resource(1, thumbnail=5), resource(2), resource(11, "media"), resource(30, "annotations"),
                   resource(31, "annotation_bodies"), resource(32, "annotation_targets")],
        assets=[(5, "cover", "a5", "png", "image/png", None)],
        media=[(11, 2, 1, "file", "scan.tif", "image/tiff", 7, "m11", "tif", True, True)],
        memberships=[(1, "tag", 8, 2, "Maps"), (1, "tag", 9, 1, "atlas"), (1, "tag", 9, 1, "atlas"),
                     (31, "annotation_part", 30, 1, "body"), (32, "annotation_part", 30, 1, "target"),
                     (1, "annotation_source", 32, 1, None)],
        property_values=[value(1, TITLE, 1, "A title"), value(31, SUBJECT, 1, "a remark")])
    catalog = Catalog(spark, folder)
    fields = ["o:asset/o:id", "o:asset/o:filename", "o:cover/o:id", "o:media/o:source", "o:media/o:media_type", "o:media/o:size",
              "o:media/filename", "o:tag", "o:resource/o:id", "o:resource/dcterms:title", "oa:hasBody/dcterms:subject"]
    layout = build_layout(catalog, catalog.resources.select("resource_id"), ExportSpec(fields=fields, guard=False))
    cells = {row.resource_id: dict(zip(fields, row.cells)) for row in layout.records.collect()}
    filled = {rid: {name: cell for name, cell in row.items() if cell} for rid, row in cells.items()}
    assert filled == {
        1: {"o:asset/o:id": "5", "o:asset/o:filename": "a5.png", "o:cover/o:id": "5", "o:tag": "atlas | Maps"},
        2: {"o:cover/o:id": "11", "o:media/o:source": "scan.tif", "o:media/filename": "m11.tif"},
        11: {"o:media/o:source": "scan.tif", "o:media/o:media_type": "image/tiff", "o:media/o:size": "7"},
        30: {"o:resource/o:id": "1", "o:resource/dcterms:title": "A title", "oa:hasBody/dcterms:subject": "a remark"},
        31: {}, 32: {}}
    with pytest.raises(ValueError, match="o:colour"):
        build_layout(catalog, catalog.resources.select("resource_id"), ExportSpec(fields=["o:colour"]))


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_run_with_merged_labelled_and_cleaned_columns(spark, tmp_path, delimiter):
    folder = write_catalog(
        spark, str(tmp_path / "catalog"), resources=[resource(1), resource(2), resource(3, public=False)],
        property_values=[value(1, TITLE, 1, "one"), value(1, CREATOR, 1, "Ann"), value(1, DATE, 1, "circa 1900"),
                         value(2, TITLE, 1, None), value(3, TITLE, 1, "hidden")])
    spec = ExportSpec(fields=["o:id", "dcterms:title", "dcterms:creator", "dcterms:date"], merge={"Person": ["dcterms:creator"]},
                      headers={"dcterms:title": "Name"}, recipes={"dcterms:title": Recipe(upper=True)})
    stats = runs.export_csv_run(spark, folder, str(tmp_path / "out"), 1, 1, str(tmp_path / "log"), delimiter=delimiter,
                                spec=spec, where=F.col("is_public")).collect()
    assert [tuple(row) for row in stats] == [("items", 2, 2, 2, 0)]
    read = spark.read.csv(str(tmp_path / "out" / "items"), header=True, sep=delimiter)
    assert read.columns == ["Person", "o:id", "Name", "dcterms:date"]
    assert sorted(tuple(cell or "" for cell in row) for row in read.collect()) == [("", "2", "", ""), ("Ann", "1", "ONE", "circa 1900")]


def packed(folder) -> dict[str, list[str]]:
    return {path.name: zipfile.ZipFile(path).namelist() for path in sorted(folder.glob("*.zip"))}


def test_resumed_archives_follow_the_plan_of_the_stopped_run(spark, tmp_path):
    files = tmp_path / "files" / "original"
    files.mkdir(parents=True)
    for name in "abcd":
        (files / f"{name}.jpg").write_text(name)
    medium = lambda i, name: (10 + i, 1, i, "file", f"{name}.jpg", "image/jpeg", 1, name, "jpg", True, True)
    root, out = str(tmp_path / "catalog"), tmp_path / "zips"
    write_catalog(spark, root, resources=[resource(1)], media=[medium(2, "b"), medium(3, "c"), medium(4, "d")])
    runs.write_bundles(spark, root, str(tmp_path / "files"), str(out), files_per_archive=1)  # the result is not used
    whole = packed(out)
    assert sorted(sum(whole.values(), [])) == ["original/b.jpg", "original/c.jpg", "original/d.jpg"]

    os.remove(out / "part-00003.zip")  # as if the run had stopped here
    write_catalog(spark, root, resources=[resource(1)], media=[medium(i, name) for i, name in enumerate("abcd", 1)])
    runs.write_bundles(spark, root, str(tmp_path / "files"), str(out), files_per_archive=1, resume=True)
    assert packed(out) == whole


def test_files_of_an_earlier_run_are_never_mixed_with_new_ones(spark, tmp_path):
    root, out = str(tmp_path / "catalog"), str(tmp_path / "books")
    write_catalog(spark, root, resources=[resource(1), resource(2)], property_values=[value(1, TITLE, 1, "one")])
    assert runs.write_workbooks(spark, root, out, rows_per_book=1).count() == 2
    with pytest.raises(FileExistsError):
        runs.write_workbooks(spark, root, out, rows_per_book=2)


def test_replaced_history_file_is_read_afresh(spark, tmp_path):
    root = write_catalog(spark, str(tmp_path / "catalog"))

    def replace_history(rows):
        path = tmp_path / "catalog" / "history.parquet"
        if path.is_dir():
            path.rename(tmp_path / "empty")
        spark.createDataFrame(rows, SCHEMAS["history"]).toPandas().to_parquet(path, coerce_timestamps="us")

    replace_history([event(1, 1, "create", 1), event(2, 2, "create", 1)])
    assert {(row.resource_id, row.operation) for row in streams.change_feed_stream(spark, root).collect()} == {(1, "create"), (2, "create")}
    replace_history([event(1, 1, "create", 1), event(3, 1, "delete", 2)])
    assert {(row.resource_id, row.operation) for row in streams.change_feed_stream(spark, root).collect()} == {(1, "delete")}
