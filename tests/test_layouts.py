"""Layouts on a small made-up catalog: joined, first, spread, facets, merges and the separator rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.catalog import CONTRIBUTOR, CREATOR, DATE, SUBJECT, TITLE, resource, value, write_catalog
from vellum.functions.clean import Recipe
from vellum.functions.render import RenderOptions
from vellum.operators import select
from vellum.operators.cells import field_cells
from vellum.operators.reshape import ColumnCapExceeded, Group, assign_groups, sendable
from vellum.plans import jobs
from vellum.plans.exports import ExportSpec, build_layout
from vellum.sources.catalog import Catalog


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layout-catalog"))
    resources = [resource(1), resource(2), resource(3), resource(4), resource(9, "media")]
    values = [
        value(1, TITLE, 1, "a"), value(1, TITLE, 2, ""),                       # an empty string keeps its slot
        value(1, CREATOR, 1, "c1"), value(1, CONTRIBUTOR, 1, "k1"),
        value(2, TITLE, 1, "a", lang="fr"), value(2, TITLE, 2, "b", lang="en"), value(2, TITLE, 3, "c", lang="fr"),
        value(2, SUBJECT, 1, "s", public=False),
        value(3, TITLE, 1, "x | y"),                                          # holds the separator
        value(3, DATE, 1, "1900"),
        value(1, SUBJECT, 1, None, datatype="uri", uri="http://s/1"),
        value(1, SUBJECT, 1, "Label ", datatype="uri", uri="http://s/0"),
        value(1, DATE, 1, None, datatype="resource:item", linked=2),
        value(9, TITLE, 1, "media title"),
    ]
    write_catalog(spark, folder, resources=resources, property_values=values)
    return Catalog(spark, folder)


def items(c):
    return select.records_of_type(c, "items")


def cells(layout):
    rows = layout.long(include_rejected=True).collect()
    return {(r.resource_id, r.column_index): (r.header, r.cell) for r in rows}


def test_joined_keeps_empty_strings_and_records_without_values(catalog):
    spec = ExportSpec(fields=["o:id", "dcterms:title", "dcterms:subject", "dcterms:date"], guard=False)
    got = cells(build_layout(catalog, items(catalog), spec))
    assert got[(1, 2)] == ("dcterms:title", "a | ")
    assert got[(4, 2)] == ("dcterms:title", "")
    assert got[(4, 1)] == ("o:id", "4")
    # URIs render as 'uri label' trimmed, ordered by position then text (nulls first); links as ids.
    assert got[(1, 3)] == ("dcterms:subject", "http://s/1 | http://s/0 Label")
    assert got[(1, 4)] == ("dcterms:date", "2")


def test_first_value_only(catalog):
    lay = build_layout(catalog, items(catalog), ExportSpec(fields=["dcterms:title"], layout="first", guard=False))
    got = cells(lay)
    assert got[(2, 1)] == ("dcterms:title", "a")
    assert got[(4, 1)] == ("dcterms:title", "")


def test_spread_pads_and_repeats_headers(catalog):
    spec = ExportSpec(fields=["o:id", "dcterms:title"], layout="spread", guard=False)
    lay = build_layout(catalog, items(catalog), spec)
    assert lay.headers == ["o:id", "dcterms:title", "dcterms:title", "dcterms:title"]
    got = cells(lay)
    assert [got[(2, i)][1] for i in (2, 3, 4)] == ["a", "b", "c"]
    assert [got[(1, i)][1] for i in (2, 3, 4)] == ["a", "", ""]


def test_spread_then_join_equals_joined(catalog):
    spread = build_layout(catalog, items(catalog), ExportSpec(fields=["dcterms:title"], layout="spread", guard=False))
    joined = build_layout(catalog, items(catalog), ExportSpec(fields=["dcterms:title"], guard=False))
    pairs = zip(spread.records.orderBy("resource_id").collect(), joined.records.orderBy("resource_id").collect())
    for row_s, row_j in pairs:
        if "" in row_j.cells[0].split(" | "):
            continue  # the property holds for records whose values are all non-empty
        vals = list(row_s.cells)
        while vals and vals[-1] == "":
            vals.pop()
        assert " | ".join(vals) == row_j.cells[0]


def test_facet_spread_example(catalog):
    spec = ExportSpec(fields=["dcterms:title"], facets=("lang",), layout="spread", guard=False)
    lay = build_layout(catalog, items(catalog), spec)
    # Item 1's two untagged titles come first, then item 2's a@fr, b@en, c@fr.
    assert lay.headers == ["dcterms:title [1]", "dcterms:title [2]", "dcterms:title @fr [1]", "dcterms:title @fr [2]",
                           "dcterms:title @en"]
    row = {r.resource_id: list(r.cells) for r in lay.records.collect()}
    assert row[2] == ["", "", "a", "c", "b"]
    assert row[1] == ["a", "", "", "", ""]


def test_facet_headers_with_all_three_facets_and_unused_field(catalog):
    spec = ExportSpec(fields=["dcterms:subject", "dcterms:coverage"], facets=("lang", "datatype", "private"),
                      guard=False)
    lay = build_layout(catalog, items(catalog), spec)
    assert "dcterms:subject ^^literal [private]" in lay.headers
    assert lay.headers[-1] == "dcterms:coverage"  # a field without values keeps one empty column
    assert all(len(r.cells) == len(lay.headers) for r in lay.records.collect())


def test_merge_puts_labels_first_and_reads_all_sources(catalog):
    spec = ExportSpec(fields=["o:id", "dcterms:creator", "dcterms:contributor", "dcterms:title"],
                      merge={"Person": ["dcterms:creator", "dcterms:contributor"]}, guard=False)
    lay = build_layout(catalog, items(catalog), spec)
    assert lay.headers == ["Person", "o:id", "dcterms:title"]
    assert cells(lay)[(1, 1)] == ("Person", "c1 | k1")


def test_separator_guard_rejects_whole_record_with_first_field(catalog):
    lay = build_layout(catalog, items(catalog), ExportSpec(fields=["o:id", "dcterms:date", "dcterms:title"]))
    guard = {r.resource_id: (r.accepted, r.first_field) for r in lay.guard().collect()}
    assert guard[3] == (False, "dcterms:title")
    assert guard[1] == (True, None)
    assert {r.resource_id for r in lay.long().collect()} == {1, 2, 4}


def test_variants_follow_their_field(catalog):
    spec = ExportSpec(fields=["dcterms:title", "dcterms:date"],
                      variants={"dcterms:title": [("Upper", Recipe(upper=True))]}, guard=False)
    lay = build_layout(catalog, items(catalog), spec)
    assert lay.headers == ["dcterms:title", "dcterms:title [Upper]", "dcterms:date"]
    assert cells(lay)[(2, 2)] == ("dcterms:title [Upper]", "A | B | C")


def test_column_cap_fails_with_field_name(catalog):
    spec = ExportSpec(fields=["dcterms:title"], layout="spread", column_cap=2)
    with pytest.raises(ColumnCapExceeded, match="dcterms:title"):
        build_layout(catalog, items(catalog), spec)


def test_result_does_not_depend_on_partitioning(spark, catalog):
    def run():
        spec = ExportSpec(fields=["o:id", "dcterms:title", "dcterms:subject"], guard=False)
        return sorted(build_layout(catalog, items(catalog), spec).long().collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_selection_of_media_uses_media_values(catalog):
    media = select.records_of_type(catalog, "media")
    lay = build_layout(catalog, media, ExportSpec(fields=["o:id", "dcterms:title"]))
    assert cells(lay)[(9, 2)] == ("dcterms:title", "media title")
    assert lay.records.filter(F.col("resource_id") != 9).count() == 0


def test_layout_of_many_columns_needs_no_option(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path), resources=[resource(1)], property_values=[
        value(1, SUBJECT, i + 1, f"v{i}") for i in range(3000)])
    wide = Catalog(spark, folder)
    lay = build_layout(wide, select.records_of_type(wide, "items"), ExportSpec(fields=["dcterms:subject"], layout="spread"))
    assert len(lay.headers) == 3000
    assert lay.records.first().cells[2999] == "v2999"


@pytest.fixture(scope="module")
def facets_catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("facet-catalog"))
    values = [
        value(1, SUBJECT, 1, "a", lang="fr"), value(1, SUBJECT, 2, "b", lang="fr"),
        value(1, SUBJECT, 3, "c", lang="en"), value(1, SUBJECT, 4, "d", lang="en"),
        value(2, TITLE, 1, "a"), value(2, TITLE, 2, "b"), value(2, TITLE, 3, "c", public=False),
        value(3, CREATOR, 1, "Label one", datatype="uri", uri="http://u/1"),
        value(3, CREATOR, 2, "Label two", datatype="uri", uri="http://u/2"),
        value(4, DATE, 1, "x", datatype="uri", uri="http://u/3", lang="en", public=False),
    ]
    write_catalog(spark, folder, resources=[resource(i) for i in (1, 2, 3, 4)], property_values=values)
    return Catalog(spark, folder)


def test_language_columns_join_values(facets_catalog):
    c = facets_catalog
    lay = build_layout(c, items(c), ExportSpec(fields=["dcterms:subject"], facets=("lang",), guard=False))
    assert lay.headers == ["dcterms:subject @fr", "dcterms:subject @en"]
    row = {r.resource_id: list(r.cells) for r in lay.records.collect()}
    assert row[1] == ["a | b", "c | d"]


def test_visibility_columns(facets_catalog):
    c = facets_catalog
    lay = build_layout(c, items(c), ExportSpec(fields=["dcterms:title"], facets=("private",), guard=False))
    assert lay.headers == ["dcterms:title", "dcterms:title [private]"]
    row = {r.resource_id: list(r.cells) for r in lay.records.collect()}
    assert row[2] == ["a | b", "c"]


def test_uris_rendered_bare_in_spread_columns(facets_catalog):
    from vellum.functions.render import RenderOptions
    c = facets_catalog
    spec = ExportSpec(fields=["dcterms:creator"], layout="spread", render=RenderOptions(uri_format="uri"), guard=False)
    lay = build_layout(c, items(c), spec)
    row = {r.resource_id: list(r.cells) for r in lay.records.collect()}
    assert lay.headers == ["dcterms:creator", "dcterms:creator"]
    assert row[3] == ["http://u/1", "http://u/2"]


def test_all_three_facet_suffixes(facets_catalog):
    c = facets_catalog
    spec = ExportSpec(fields=["dcterms:date"], facets=("lang", "datatype", "private"), guard=False)
    assert build_layout(c, items(c), spec).headers == ["dcterms:date @en ^^uri [private]"]


def test_sparse_records_with_and_without_empty_fields(catalog):
    def vals(empty_fields):
        rows = jobs.sparse_values(catalog, items(catalog), ["dcterms:title", "dcterms:contributor"], empty_fields).collect()
        return {(r.resource_id, r.field.split(":")[1]): r.vals for r in rows}

    filled = {(1, "title"): ["a"], (1, "contributor"): ["k1"], (2, "title"): ["a", "b", "c"], (3, "title"): ["x | y"]}
    assert vals(False) == filled
    assert vals(True) == filled | {(1, "title"): ["a", ""], (2, "contributor"): [], (3, "contributor"): [],
                                   (4, "title"): [], (4, "contributor"): []}


def test_only_links_take_language_and_visibility_to_their_record(catalog):
    names = ["dcterms:title", "dcterms:date"]
    assigned, _ = assign_groups(field_cells(catalog, items(catalog), names), [Group(name, [name]) for name in names])
    sent = {(r.resource_id, r.k, r.position): (r.lang, r.is_public, r.r) for r in sendable(assigned).collect()}
    assert sent[(2, 0, 1)] == (None, None, None)       # its language is fr, and its text is shown as stored
    assert sent[(1, 1, 1)] == (None, True, "2")        # a link


def test_equal_values_keep_their_order(spark, tmp_path):
    values = [
        value(1, TITLE, 1, "a ", datatype="uri", lang="de"), value(1, TITLE, 1, "a ", lang="fr"), value(1, TITLE, 1, None, lang="en"),
        value(1, TITLE, 1, "a ", lang="en", public=False), value(1, TITLE, 1, "a ", lang="fr"),
        value(1, CREATOR, 1, datatype="resource:item", linked=7, lang="fr"), value(1, CREATOR, 1, datatype="resource:item", linked=7, lang="en"),
    ]
    records = [resource(1), resource(2), resource(7, "media", "A"), resource(7, "media", "B")]  # record 7 is listed twice
    c = Catalog(spark, write_catalog(spark, str(tmp_path), resources=records, property_values=values))
    spec = ExportSpec(fields=["dcterms:title", "dcterms:creator"], render=RenderOptions(link_format="title"), separator="|")
    got = cells(build_layout(c, items(c), spec))
    assert got[(1, 1)] == ("dcterms:title", "|a |a |a |a")
    assert got[(1, 2)] == ("dcterms:creator", "A|B|A|B")
    assert got[(2, 1)] == ("dcterms:title", "")
