"""Selection and schema discovery on a small made-up catalog."""

from __future__ import annotations

import pytest

from tests.catalog import CREATOR, DATE, NAME, SUBJECT, TITLE, resource, value, write_catalog
from vellum.operators import discover, select
from vellum.sources.catalog import Catalog


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("select-catalog"))
    resources = [resource(i, created=i, modified=None if i % 2 else i + 10) for i in range(1, 8)]
    resources += [resource(20, "item_sets"), resource(30, "media")]
    media = [(30, 1, 1, "file", "a.jpg", "image/jpeg", 10, "s1", "jpg", True, True),
             (31, 1, 2, "youtube", None, None, None, None, None, False, False),
             (32, 2, 1, "youtube", None, None, None, None, None, False, False)]
    memberships = [(1, "item_set", 20, 1, None), (1, "item_set", 20, 1, None), (2, "site", 5, 1, None),
                   (9, "item_set", 20, 2, None)]
    values = [value(1, TITLE, 1, "x" * 600), value(2, TITLE, 1, "short"), value(1, CREATOR, 1, None,
              datatype="resource:item", linked=2), value(3, SUBJECT, 1, "y" * 1200), value(3, DATE, 1, "1900"),
              value(30, NAME, 1, "media only")]
    template_properties = [(2, "Book", TITLE, "Book title", 1, True), (1, "Photo", TITLE, "  Caption", 1, False),
                           (1, "Photo", CREATOR, None, 2, False)]
    write_catalog(spark, folder, resources=resources, media=media, memberships=memberships, property_values=values,
                  template_properties=template_properties)
    return Catalog(spark, folder)


def test_select_ids_casts_deduplicates_and_reports_unknown(spark, catalog):
    raw = [" 3", "3", "abc", "0", "2x", "99", "1", "20"]
    requested = spark.createDataFrame(list(enumerate(raw, 1)), "req_pos long, raw string")
    got = [tuple(r) for r in select.select_ids(catalog, requested, "items").orderBy("ord").collect()]
    assert got == [(1, 3, True), (2, 2, True), (3, 99, False), (4, 1, True), (5, 20, False)]
    limited = select.select_ids(catalog, requested, "items", limit=2).orderBy("ord").collect()
    assert [r.resource_id for r in limited] == [3, 2]


def test_select_where_media_and_time_bounds(catalog):
    def ids(**kw):
        return sorted(r.resource_id for r in select.select_where(catalog, "items", **kw).collect())

    assert ids(has_media=True) == [1, 2]
    assert ids(has_media=False) == [3, 4, 5, 6, 7]
    assert ids(renderer="file") == [1]
    assert ids(created_after="2020-01-04 00:00:00") == [4, 5, 6, 7]       # strict: item 3 is created at the bound
    assert ids(created_before="2020-01-03 00:00:00") == [1]
    assert ids(modified_after="2020-01-14 00:00:00") == [4, 6]            # null modified reads as created


def test_members_and_pages_and_unions(catalog):
    assert [r.resource_id for r in select.select_members(catalog, "items", item_set=20).collect()] == [1]
    assert [r.resource_id for r in select.select_members(catalog, "items", site=5).collect()] == [2]
    page = [tuple(r) for r in select.paginate(catalog, "items", page=2, per_page=3).collect()]
    assert page == [(4, 4), (5, 5), (6, 6)]
    assert select.paginate(catalog, "items", page=9, per_page=3).count() == 0
    assert [r.rank for r in select.paginate(catalog, "items", limit=2).collect()] == [1, 2]
    union = [(r.ord, r.resource_type, r.resource_id) for r in
             select.union_types(catalog, ["media", "items"]).orderBy("ord").collect()]
    assert union[0] == (1, "media", 30) and union[1] == (2, "items", 1) and len(union) == 8


def test_size_bounds_loosest_wins():
    assert discover.SizeBound.parse(["properties_max_500", "properties_max_1000"]).max_len == 1000
    assert discover.SizeBound.parse(["properties_min_500", "large"]).min_len == 500
    assert discover.SizeBound.parse(["small"]).max_len == 5000
    with pytest.raises(ValueError):
        discover.SizeBound.parse(["properties_max_7"])


def test_properties_by_size_and_resolution(catalog):
    items = select.records_of_type(catalog, "items")
    def terms(df):
        return [r.term for r in df.orderBy("ord").collect()]

    assert terms(discover.used_properties(catalog, items)) == ["dcterms:title", "dcterms:creator", "dcterms:subject",
                                                                "dcterms:date"]
    assert terms(discover.properties_by_size(catalog, items, ["properties_max_500"])) == ["dcterms:title",
                                                                                          "dcterms:date"]
    assert terms(discover.properties_by_size(catalog, items, ["properties_min_1000"])) == ["dcterms:subject"]
    fields = discover.resolve_fields(catalog, items, ["o:id", "properties_max_500", "dcterms:title", "url"],
                                     exclude=["dcterms:date"])
    assert fields == ["o:id", "dcterms:title", "url"]
    dropped = [r.term for r in discover.dropped_properties(catalog, items, ["o:id", "properties_max_500"]).collect()]
    assert dropped == ["dcterms:creator", "dcterms:subject"]
    assert discover.dropped_properties(catalog, items, ["o:id", "dcterms:title"]).count() == 0


def test_field_label_modes(catalog):
    terms = ["dcterms:title", "dcterms:creator", "foaf:name"]

    def headers(mode, custom=None):
        return [r.header for r in discover.field_labels(catalog, terms, mode, custom).collect()]

    assert headers("name") == terms
    assert headers("label") == ["Title", "Creator", "Name"]
    # The lowest template id with a label wins; looked-up labels get an upper-case first character only.
    assert headers("template") == ["  Caption", "Creator", "Name"]
    assert headers("template", {"foaf:name": "who"}) == ["  Caption", "Creator", "who"]


def test_first_records_applies_conditions_before_the_cap(catalog):
    got = [r.resource_id for r in select.first_records(catalog, "items", 2, has_media=False).collect()]
    assert sorted(got) == [3, 4]


def test_terms_in_use_are_found_beyond_the_records_tried_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(discover, "RECORDS_TRIED", 1)
    records = [resource(1, "media"), resource(2), resource(2), resource(3)]
    values = [value(1, TITLE, 1, "media"), value(3, TITLE, 1, None), value(1, NAME, 1, "media only"), value(2, DATE, 1, "1900"),
              value(3, SUBJECT, 1, "hidden", public=False), value(9, CREATOR, 1, "no record")]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), resources=records, property_values=values))

    def used(**options):
        found = discover.used_properties(c, select.records_of_type(c, "items"), **options)
        assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()  # settled terms' values are not joined
        return [(r.ord, r.term) for r in found.orderBy("ord").collect()]

    assert used() == [(1, "dcterms:title"), (2, "dcterms:subject"), (3, "dcterms:date")]
    assert used(public_only=True) == [(1, "dcterms:title"), (2, "dcterms:date")]
    empty = select.records_of_type(c, "annotations")
    assert discover.used_properties(c, empty).collect() == []
