"""Saved recipes, exports by record type and reading sheets back, on catalogs made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.catalog import CREATOR, DATE, IDENTIFIER, SUBJECT, TITLE, resource, value, write_catalog
from vellum.functions.clean import Recipe
from vellum.functions.render import RenderOptions
from vellum.operators import select
from vellum.plans import jobs, runs
from vellum.plans.exports import ExportSpec, build_layout
from vellum.sinks.files import read_delimited
from vellum.sources.catalog import Catalog


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records = [resource(1), resource(2), resource(3), resource(8, title="Ann\tLee"), resource(9, title=""),
               resource(20, "item_sets"), resource(30, "annotations"), resource(31, "annotation_bodies"), resource(32, "annotation_targets")]
    link = lambda rid, prop, position, target: value(rid, prop, position, datatype="resource:item", linked=target)
    values = [value(1, IDENTIFIER, 1, "A-1"), link(1, CREATOR, 1, 8), link(1, CREATOR, 2, 9), link(1, CREATOR, 3, 77),
              link(1, SUBJECT, 1, 8), value(1, DATE, 1, "1890-1900"), value(1, DATE, 2, "circa"), value(1, DATE, 3, "1901"),
              value(2, SUBJECT, 1, "a | b"), value(8, TITLE, 1, "Ann"), value(9, TITLE, 1, "Ann"),
              value(31, SUBJECT, 1, "body"), value(32, TITLE, 1, "part")]
    memberships = [(31, "annotation_part", 30, 1, "body"), (32, "annotation_part", 30, 2, "target"),
                   (8, "annotation_source", 32, 2, None), (9, "annotation_source", 32, 1, None), (1, "tag", 5, 1, None), (1, "tag", 6, 2, "old")]
    return write_catalog(spark, str(tmp_path_factory.mktemp("saved")), resources=records, property_values=values, memberships=memberships)


def test_formats_belong_to_fields(spark, folder):
    c = Catalog(spark, folder)
    spec = ExportSpec(fields=["dcterms:creator", "dcterms:subject"],
                      formats={"dcterms:creator": RenderOptions(link_format="page", link_url="https://x.example/")})
    cells = {(row.resource_id, row.header): row.cell for row in build_layout(c, select.records_of_type(c), spec).long().collect()}
    assert cells[1, "dcterms:creator"] == "https://x.example/8 Ann\tLee | https://x.example/9 | "
    assert cells[1, "dcterms:subject"] == "8"


def test_saved_recipe_is_written_twice_from_one_layout(spark, folder, tmp_path):
    stats = runs.write_saved_recipe(spark, folder, str(tmp_path)).first()
    assert tuple(stats) == (5, 4, 1)
    tables = [read_delimited(spark, f"{tmp_path}/{kind}", sep).collect() for kind, sep in (("csv", ","), ("tsv", "\t"))]
    rows = [{row.Identifier: row.asDict() for row in table} for table in tables]
    assert rows[0] == rows[1] and len(rows[0]) == 4
    first = rows[0]["A-1 | 1"]
    assert (first["Creator"], first["Date"], first["Tags"]) == ("Ann\tLee |  | ", "1890 |  | 1901", " | old")
    rejected = [json.loads(line) for part in Path(tmp_path, "rejected").glob("part-*") for line in part.read_text().splitlines()]
    assert rejected == [{"resource_id": 2, "first_field": "dcterms:subject"}]


def test_each_type_has_its_own_columns(spark, folder, tmp_path):
    stats = {row.resource_type: tuple(row)[1:] for row in runs.write_by_type(spark, folder, str(tmp_path)).collect()}
    assert stats == {"item_sets": (1, 1, 0), "items": (5, 4, 1), "media": (0, 0, 0), "annotations": (1, 1, 0)}
    cells = {row.header: row.cell for row in jobs.export_by_type(spark, folder).filter("resource_type = 'annotations'").collect()}
    assert cells["o:resource/o:id"] == "9 | 8" and cells["o:resource/dcterms:title"] == "Ann"
    assert list(cells)[-2:] == ["oa:hasBody/dcterms:subject", "oa:hasTarget/dcterms:title"]
    assert (cells["oa:hasBody/dcterms:subject"], cells["oa:hasTarget/dcterms:title"]) == ("body", "part")


def test_recode_folds_case(spark, tmp_path):
    codes = [(1, "roads", "STRASSE", "Road", 1), (1, "roads", "Café", "Coffee house", 2)]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), code_tables=codes))
    from vellum.operators.clean import recode_value
    words = spark.createDataFrame([("straße",), ("CAFE",), ("strase",)], "word string")
    found = recode_value(c, words, "word", Recipe(table=1, table_mode="label", table_strict=False), "label").collect()
    assert {row.word: row.label for row in found} == {"straße": "Road", "CAFE": "Coffee house", "strase": ""}


@pytest.mark.parametrize("page", [1, 2, 3, 9])
def test_pages_across_ranges_of_ids(spark, tmp_path, page):
    ids = sorted([*range(5), *range(16380, 16390), 900_000, 900_001, 5_000_000])
    c = Catalog(spark, write_catalog(spark, str(tmp_path), resources=[resource(i) for i in ids]))
    found = sorted(map(tuple, select.paginate(c, page=page, per_page=7).collect()))
    assert found == [(rank + 1, ids[rank]) for rank in range((page - 1) * 7, min(page * 7, len(ids)))]
    assert sorted(map(tuple, select.paginate(c, limit=6).collect())) == list(enumerate(ids[:6], 1))
