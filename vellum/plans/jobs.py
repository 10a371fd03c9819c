"""Ready-to-run jobs over a catalog folder.

Each job takes ``(spark, root)`` — a session and the folder holding the catalog tables — and
returns a DataFrame; nothing is collected.  The parameters a job runs with (base URL,
exporter, site, recipes, field lists) are the module constants below, so a data team can
read at a glance what every scheduled export does.  Writing is left to :mod:`vellum.sinks`
(see :mod:`vellum.plans.runs` for complete write jobs).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions import text as tx
from vellum.functions.clean import Recipe
from vellum.functions import render as rd
from vellum.functions.render import LINK_FORMS, URI_FORMS, RenderOptions, render_html_value, uri_form
from vellum.operators import bundles, changes, discover, fields, manifests, places, select
from vellum.operators.cells import field_cells
from vellum.operators.clean import clean_cells
from vellum.operators.links import join_targets, render_links as link_rows
from vellum.operators.numbering import id_bucket, number_rows
from vellum.operators.reshape import Layout, assign_groups, gather, group_values
from vellum.plans.exports import (ExportSpec, TypeTables, build_layout, csv_layout, plan_groups, separator_rejects,
                                  tables_by_type, used_property_fields)
from vellum.sources.catalog import Catalog

# Where the catalog is published; URLs in exports are built from these.
BASE_URL = "https://collections.example.org"
FILES_URL = BASE_URL + "/files"
SEPARATOR = " | "

# Scheduled incremental export: its exporter and owner in the run log.
EXPORTER_ID = 1
OWNER_ID = 1

# Public site whose catalogue is exported, and the item set used for member exports.
PUBLIC_SITE = 1
FEATURED_ITEM_SET = 21

# Small flattened views used by layout jobs.
FLAT_FIELDS = ["dcterms:title", "dcterms:creator", "dcterms:subject", "dcterms:date", "dcterms:publisher",
               "dcterms:rights"]
MERGE_FIELDS = ["o:id", "dcterms:title", "dcterms:creator", "dcterms:date", "dcterms:contributor", "dcterms:subject"]
MERGE_LABELS = {"Person": ["dcterms:creator", "dcterms:contributor"], "Topic": ["dcterms:subject", "dcterms:coverage"]}
FACET_FIELDS = ["o:id", "dcterms:title", "dcterms:subject", "dcterms:description", "dcterms:extent"]

# Saved cleaning recipes.
YEAR = Recipe(year=True)
LANGUAGE_LABELS = Recipe(table=1, table_mode="label", table_strict=False)
UPPER = Recipe(upper=True)
LOWER = Recipe(lower=True)
PLAIN = Recipe(strip_tags=True, remove_diacritics=True)
FIELD_RECIPES = {
    "dcterms:title": Recipe(strip_tags=True, ucfirst=True),
    "dcterms:date": YEAR,
    "dcterms:language": LANGUAGE_LABELS,
    "dcterms:subject": Recipe(lower=True, remove_diacritics=True, max_length=20, append="…"),
    "dcterms:description": Recipe(escape=True, max_length=100),
}


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _items(c: Catalog) -> DataFrame:
    return select.records_of_type(c, "items")


# ---------------------------------------------------------------- scan


def scan_records(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every record with its record type and term name, as the exports read them."""
    c = _catalog(spark, root)
    v = c.values.join(c.property_terms().select("property_id", "term"), "property_id")
    r = c.resources.select("resource_id", "resource_type")
    return v.join(r, "resource_id").select("resource_id", "resource_type", "term", "position", "datatype", "text",
                                           "uri", "linked_id", "lang", "is_public")


# ---------------------------------------------------------------- selection


def incremental_select(spark: SparkSession, root: str) -> DataFrame:
    """Items changed since the last completed run of the scheduled exporter."""
    return select.incremental_select(_catalog(spark, root), EXPORTER_ID, OWNER_ID, "items")


def saved_selection_requests(c: Catalog) -> DataFrame:
    """Every user's saved selection as one id request list ``(req_pos, raw)``, in saved order."""
    m = c.memberships.filter(F.col("kind") == "selection").select("group_id", "position", "resource_id")
    numbered = number_rows(m, [F.col("group_id"), F.col("position"), F.col("resource_id")],
                           [F.col("group_id"), id_bucket("position")], "req_pos")
    return numbered.select("req_pos", F.col("resource_id").cast("string").alias("raw"))


def select_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ordered selection from the saved selections' id lists, unknown ids reported."""
    c = _catalog(spark, root)
    return select.select_ids(c, saved_selection_requests(c), "items")


def select_where(spark: SparkSession, root: str) -> DataFrame:
    """Items with a file media, created after 2016 and last changed before mid-2024."""
    return select.select_where(_catalog(spark, root), "items", has_media=True, renderer="file",
                               created_after="2016-01-01 00:00:00", modified_before="2024-06-30 00:00:00")


def select_members(spark: SparkSession, root: str) -> DataFrame:
    """Items of the featured item set."""
    return select.select_members(_catalog(spark, root), "items", item_set=FEATURED_ITEM_SET)


def paginate(spark: SparkSession, root: str) -> DataFrame:
    """Third page of 25 items."""
    return select.paginate(_catalog(spark, root), "items", page=3, per_page=25)


def union_types(spark: SparkSession, root: str) -> DataFrame:
    """Item sets, then items, then media."""
    return select.union_types(_catalog(spark, root), ["item_sets", "items", "media"])


# ---------------------------------------------------------------- discovery


def used_properties(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.used_properties(c, _items(c))


def properties_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Terms with a value of at most 1000 characters (the looser of two max bounds wins)."""
    c = _catalog(spark, root)
    return discover.properties_by_size(c, _items(c), ["properties_max_500", "properties_max_1000"])


def resolve_fields(spark: SparkSession, root: str) -> DataFrame:
    """Default field list of an item export."""
    c = _catalog(spark, root)
    return discover.fields_frame(c, discover.resolve_fields(c, _items(c), []))


def dropped_properties(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.dropped_properties(c, _items(c), [])


def long_value_report(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.long_value_report(c, _items(c), 1000)


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.catalog_profile(c, _items(c))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of items per term and how many of them point at no record."""
    c = _catalog(spark, root)
    return discover.dangling_links(c, _items(c))


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate value rows of items per term."""
    c = _catalog(spark, root)
    return discover.duplicate_values(c, _items(c))


def language_variants(spark: SparkSession, root: str) -> DataFrame:
    """Language tags of items' values per term, grouped by primary language."""
    c = _catalog(spark, root)
    return discover.language_variants(c, _items(c))


def column_widths(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.column_widths(c, _items(c))


def facet_widths(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return discover.facet_widths(c, _items(c))


# Display names chosen for some columns.
CUSTOM_LABELS = {"dcterms:creator": "Author"}


def field_labels(spark: SparkSession, root: str) -> DataFrame:
    """Headers of every property term in template mode, with a custom label for creators."""
    c = _catalog(spark, root)
    terms = list(c.property_ids)
    return discover.field_labels(c, terms, "template", CUSTOM_LABELS)


# ---------------------------------------------------------------- fields


def core_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.core_fields(_catalog(spark, root), BASE_URL)


def dimension_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.dimension_fields(_catalog(spark, root))


def property_fields(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return fields.property_fields(c, _items(c), ["dcterms:title", "dcterms:creator", "dcterms:subject"])


def item_set_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.item_set_fields(_catalog(spark, root))


def item_media_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.item_media_fields(_catalog(spark, root), FILES_URL)


def media_file_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.media_file_fields(_catalog(spark, root), FILES_URL)


def parent_item_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.parent_item_fields(_catalog(spark, root))


def related_first_value(spark: SparkSession, root: str) -> DataFrame:
    """First title of each item's media."""
    return fields.related_first_value(_catalog(spark, root), "media", "dcterms:title")


def asset_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.asset_fields(_catalog(spark, root), FILES_URL)


def cover_image_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.cover_image_fields(_catalog(spark, root), FILES_URL)


def annotation_targets(spark: SparkSession, root: str) -> DataFrame:
    return fields.annotation_targets(_catalog(spark, root))


def annotation_parts(spark: SparkSession, root: str) -> DataFrame:
    return fields.annotation_parts(_catalog(spark, root))


def tag_fields(spark: SparkSession, root: str) -> DataFrame:
    return fields.tag_fields(_catalog(spark, root))


# ---------------------------------------------------------------- rendering


def render_typed(spark: SparkSession, root: str) -> DataFrame:
    v = _catalog(spark, root).values
    return v.select("resource_id", "property_id", "position", "datatype",
                    render_typed_expr(v).alias("rendered"))


def render_typed_expr(v: DataFrame):
    return rd.render_typed(F.col("datatype"), F.col("text"), F.col("uri"), F.col("linked_id"))


def render_uris(spark: SparkSession, root: str) -> DataFrame:
    v = _catalog(spark, root).values.filter(F.col("datatype") == "uri")
    forms = F.array(*[F.struct(F.lit(f).alias("form"), uri_form(f, F.col("uri"), F.col("text")).alias("rendered"))
                      for f in URI_FORMS])
    return (v.select("resource_id", "position", F.explode(forms).alias("x"))
            .select("resource_id", "position", "x.form", "x.rendered"))


def render_links(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return link_rows(c, c.values, LINK_FORMS, BASE_URL)


def render_html(spark: SparkSession, root: str) -> DataFrame:
    """Every value as HTML; links become anchors to their record (empty when dangling)."""
    c = _catalog(spark, root)
    v = c.values.select("resource_id", "position", "datatype", "text", "uri", "linked_id")
    links = v.filter(F.col("datatype").startswith("resource"))
    others = v.filter(~F.col("datatype").startswith("resource"))
    other_html = others.select("resource_id", "position",
                               render_html_value(F.col("datatype"), F.col("text"), F.col("uri"),
                                                 F.col("linked_id")).alias("html"))
    joined = join_targets(c, links, with_identifier=False)
    lid = F.col("linked_id").cast("string")
    title = F.coalesce(F.col("title"), F.concat(F.lit("[#"), lid, F.lit("]")))
    anchor = F.concat(F.lit('<a href="'), F.lit(BASE_URL), F.lit("/admin/item/"), lid, F.lit('">'),
                      tx.escape_html(title), F.lit("</a>"))
    link_html = joined.select("resource_id", "position", F.when(F.col("_found"), anchor).otherwise(F.lit("")).alias("html"))
    return other_html.unionByName(link_html)


# ---------------------------------------------------------------- cleaning


def _text_values(c: Catalog) -> DataFrame:
    """Value rows that carry text."""
    return c.values.filter(F.col("text").isNotNull())


def clean_fields(spark: SparkSession, root: str) -> DataFrame:
    """Saved recipes applied to the items' rendered values of five fields."""
    c = _catalog(spark, root)
    cells = field_cells(c, _items(c), list(FIELD_RECIPES))
    cells = cells.join(_items(c).select("resource_id"), "resource_id", "left_semi")
    names = list(FIELD_RECIPES)
    recipes = [FIELD_RECIPES[n] for n in names]
    idx = F.element_at(F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))]), F.col("field"))
    cleaned = clean_cells(c, cells.withColumn("ri", idx), recipes, value="r", out="cleaned")
    return cleaned.select("resource_id", "field", "position", F.col("r").alias("value"), "cleaned")


def _options(c: Catalog, options: dict[str, Recipe], base: DataFrame | None = None) -> DataFrame:
    """One row per value and option, cleaned with that option's recipe."""
    v = (base if base is not None else _text_values(c)).select("resource_id", "position", "text")
    names = list(options)
    ex = v.select("*", F.explode(F.array(*[F.lit(i) for i in range(len(names))])).alias("ri"))
    cleaned = clean_cells(c, ex, [options[n] for n in names], value="text", out="cleaned")
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("ri") + 1)
    return cleaned.select("resource_id", "position", label.alias("option"), "cleaned")


def clean_markup(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    base = c.values.filter(F.col("datatype").isin("literal", "html"))
    return _options(c, {"escape": Recipe(escape=True), "strip_tags": Recipe(strip_tags=True),
                        "escape,strip_tags": Recipe(escape=True, strip_tags=True)}, base)


def clean_case(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return _options(c, {"lower": LOWER, "upper": UPPER, "ucfirst": Recipe(ucfirst=True),
                        "lower,ucfirst": Recipe(lower=True, ucfirst=True)})


def clean_diacritics(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    v = _text_values(c)
    return v.select("resource_id", "position",
                    F.when(F.col("text") == "", F.col("text")).otherwise(tx.remove_diacritics("text")).alias("cleaned"))


def clean_charset(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return _options(c, {"alphanumeric": Recipe(alphanumeric=True), "alphabetic": Recipe(alphabetic=True)})


def clean_length_affix(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    r = Recipe(max_length=12, prepend="«", append="»")
    return _options(c, {"cut": r}).drop("option")


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return _options(c, {"integer": Recipe(integer=True), "year": YEAR})


def recode(spark: SparkSession, root: str) -> DataFrame:
    """Values recoded from language codes to labels (table 1, ignoring case and accents)."""
    c = _catalog(spark, root)
    v = _text_values(c).select("resource_id", "position", F.col("text").alias("value"))
    from vellum.operators.clean import recode_value
    return recode_value(c, v, "value", LANGUAGE_LABELS, "recoded").select("resource_id", "position", "value", "recoded")


def clean_variants(spark: SparkSession, root: str) -> DataFrame:
    """Title kept raw plus upper- and lower-case variant columns."""
    c = _catalog(spark, root)
    spec = ExportSpec(fields=["o:id", "dcterms:title", "dcterms:creator"],
                      variants={"dcterms:title": [("Upper", UPPER), ("Lower", LOWER)]}, guard=False)
    return build_layout(c, _items(c), spec).long()


# ---------------------------------------------------------------- change data


def last_operation(spark: SparkSession, root: str) -> DataFrame:
    return changes.last_operation(_catalog(spark, root))


def deleted_records(spark: SparkSession, root: str) -> DataFrame:
    """Items deleted since 2018 and still deleted."""
    return changes.deleted_records(_catalog(spark, root), "items", modified_after="2018-01-01 00:00:00")


def _title_operation_layout(c: Catalog, selection: DataFrame, narrow: bool = False) -> Layout:
    spec = ExportSpec(fields=["o:id", "dcterms:title", "operation"], guard=False, narrow=narrow)
    return build_layout(c, selection, spec)


def _tombstone_rows(layout: Layout, deleted: DataFrame) -> DataFrame:
    rows = changes.tombstone_records(layout, deleted)
    title = layout.headers.index("dcterms:title")
    op = layout.headers.index("operation")
    return rows.select("resource_id", F.get("cells", title).alias("title"), F.get("cells", op).alias("operation"),
                       "is_tombstone")


def append_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Item titles and operations, then one tombstone per deleted item."""
    c = _catalog(spark, root)
    return _tombstone_rows(_title_operation_layout(c, _items(c)), changes.deleted_records(c, "items"))


def export_stats(spark: SparkSession, root: str) -> DataFrame:
    """Totals of a CSV export of items and media, with their tombstones."""
    c = _catalog(spark, root)
    stats = None
    for t in ("items", "media"):
        sel = select.records_of_type(c, t)
        fields = ["o:id", *used_property_fields(c, sel)]
        rejected = separator_rejects(c, sel, fields, SEPARATOR).select(F.lit(t).alias("resource_type"), "resource_id")
        deleted = changes.deleted_records(c, t)
        stones = deleted.join(sel, "resource_id", "left_anti").select(F.lit(t).alias("resource_type"), "resource_id")
        s = changes.export_stats(sel, rejected, stones)
        stats = s if stats is None else stats.unionByName(s)
    return stats


def stale_exports(spark: SparkSession, root: str) -> DataFrame:
    """How many items changed or were deleted since each exporter's last completed run."""
    return changes.stale_exports(_catalog(spark, root))


# ---------------------------------------------------------------- places


def place_references(spark: SparkSession, root: str) -> DataFrame:
    return places.place_references(_catalog(spark, root))


def build_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer with English names preferred."""
    return places.build_gazetteer(_catalog(spark, root), "en")


def place_features(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return places.place_features(c, _items(c), with_ids=True)


def export_geojson(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return places.place_features(c, _items(c), with_ids=True).drop("total")


# ---------------------------------------------------------------- manifests


def media_manifest(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return manifests.media_manifest(c, _items(c), "original")


def asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return manifests.asset_manifest(c, _items(c))


def cover_manifest(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return manifests.cover_manifest(c, _items(c), "large")


def export_file_bundles(spark: SparkSession, root: str) -> DataFrame:
    """The original files of all items' media, packed into numbered archives; unreadable files are named."""
    c = _catalog(spark, root)
    plan = bundles.plan_bundles(c, manifests.media_manifest(c, _items(c), "original"))
    return bundles.pack_bundles(c, plan, ["number"])


def stopped_run_selection(c: Catalog) -> DataFrame:
    """Records selected by the most recent stopped run: ``(resource_id, resource_type)``.

    The run's parameters give its resource types and whether it was incremental; an
    incremental run selected the records changed after the start of the last completed run of
    the same exporter and owner before it.  No stopped run selects nothing.
    """
    stopped = c.runs.filter(F.col("status") == "stopped").orderBy(F.desc("run_id")).first()
    r = c.resources.filter(F.lit(False))
    if stopped is not None:
        params = json.loads(stopped["params"] or "{}")
        types = params.get("resource_types") or ["items"]
        r = c.resources.filter(F.col("resource_type").isin(*types))
        if params.get("incremental"):
            prev = (c.runs.filter((F.col("exporter_id") == stopped["exporter_id"])
                                  & (F.col("owner_id") == stopped["owner_id"]) & (F.col("status") == "completed")
                                  & (F.col("run_id") < stopped["run_id"]))
                    .agg(F.max_by("started", "run_id").alias("bound")).first())
            if prev is not None and prev["bound"] is not None:
                r = r.filter(select.changed_after(F.lit(prev["bound"])))
    return r.select("resource_id", "resource_type")


def resume_file_bundles(spark: SparkSession, root: str) -> DataFrame:
    """The archives of stopped packing runs: finished ones kept, all others packed as they were planned."""
    return bundles.resume_bundles(_catalog(spark, root))


def file_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files that media or assets name but the store lacks or cannot read, and stored files that nothing names."""
    return manifests.audit_store(_catalog(spark, root))


# ---------------------------------------------------------------- exports


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return csv_layout(c, _items(c), SEPARATOR).long()


def export_tsv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return csv_layout(c, _items(c), SEPARATOR).long()


def json_table_values(c: Catalog, selection: DataFrame, field_list: list[str]) -> DataFrame:
    """Non-empty rendered values per record and field with their ``value_index``."""
    cells = field_cells(c, selection, field_list).join(selection.select("resource_id"), "resource_id", "left_semi")
    cells = cells.filter(F.col("r") != "")
    w = Window.partitionBy("resource_id", "field").orderBy(
        *[F.col(x).asc_nulls_first() for x in fields.VALUE_ORDER])
    return cells.select("resource_id", "field", F.row_number().over(w).cast("int").alias("value_index"),
                        F.col("r").alias("value"))


def export_json_table(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    return json_table_values(c, sel, ["o:id", *used_property_fields(c, sel)])


def export_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every item, as stored."""
    c = _catalog(spark, root)
    return fields.property_fields(c, _items(c), list(c.property_ids))


def text_blocks(c: Catalog, selection: DataFrame, field_list: list[str]) -> DataFrame:
    """Per record: each non-empty field's name, its tab-indented values, then ``--`` and a blank line."""
    groups = plan_groups(c, selection, ExportSpec(fields=field_list, guard=False))
    assigned, _ = assign_groups(field_cells(c, selection, field_list), groups)
    recs = gather(selection, assigned.withColumn("r", F.coalesce("r", F.lit(""))), tasks=c.value_tasks)
    names = F.array(*[F.lit(g.header) for g in groups])

    def part(k):
        rs = F.filter(group_values(k), lambda r: r != "")
        body = F.array_join(F.transform(rs, lambda r: F.concat(F.lit("\t"), r, F.lit("\n"))), "")
        return F.when(F.size(rs) > 0, F.concat(F.get(names, k), F.lit("\n"), body)).otherwise(F.lit(""))

    parts = F.transform(F.sequence(F.lit(0), F.lit(len(groups) - 1)), part)
    block = F.concat(F.array_join(parts, ""), F.lit("--\n\n"))
    nonempty = F.exists(F.flatten(F.coalesce(F.map_values("m"), F.array().cast("array<array<string>>"))),
                        lambda r: r != "")
    return recs.filter(nonempty).select("resource_id", block.alias("block"))


def export_text(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    return text_blocks(c, sel, ["o:id", *used_property_fields(c, sel)])


def list_line(idx, url, title):
    """The default numbered-list line: ``idx. url: title``, then ``--`` and a blank line."""
    return F.concat(idx.cast("string"), F.lit(". "), url, F.lit(": "), title, F.lit("\n--\n\n"))


def numbered_list(c: Catalog, selection: DataFrame, base_url: str = BASE_URL, template=list_line) -> DataFrame:
    """One line per selected record, numbered 1..n by id: ``(idx, resource_id, line)``.

    ``template(idx, url, title)`` builds the line from three columns (a null title reads
    ``[#id]``); replace it to change the layout of the list.
    """
    r = c.resources.select("resource_id", "title").join(selection.select("resource_id"), "resource_id", "left_semi")
    n = number_rows(r, [F.col("resource_id")], [id_bucket("resource_id")], "idx")
    rid = F.col("resource_id").cast("string")
    title = F.coalesce(F.col("title"), F.concat(F.lit("[#"), rid, F.lit("]")))
    url = F.concat(F.lit(base_url), F.lit("/item/"), rid)
    return n.select("idx", "resource_id", template(F.col("idx"), url, title).alias("line"))


def export_numbered_list(spark: SparkSession, root: str) -> DataFrame:
    """Every item as a numbered line with its URL and title."""
    c = _catalog(spark, root)
    return numbered_list(c, _items(c))


def export_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The CSV export's rows numbered into workbooks of 10,000 rows."""
    c = _catalog(spark, root)
    layout = csv_layout(c, _items(c), SEPARATOR)
    ranked = number_rows(layout.accepted().select("resource_id"), [F.col("resource_id")],
                         [id_bucket("resource_id")], "rank")
    books = ranked.select("resource_id", (F.floor((F.col("rank") - 1) / 10_000) + 1).cast("bigint").alias("workbook"),
                          "rank")
    return layout.long().join(books, "resource_id")


REPORT_MAX_CHARS = 1000


def report_paragraphs(c: Catalog, selection: DataFrame) -> DataFrame:
    """Report paragraphs per record: field headings and escaped values under 1000 characters.

    Returns ``(resource_id, seq, kind, text)`` where kind is ``heading``, ``value`` or
    ``separator``; values of 1000 characters or more after escaping are left out.
    """
    field_list = ["o:id", *used_property_fields(c, selection)]
    cells = field_cells(c, selection, field_list).join(selection.select("resource_id"), "resource_id", "left_semi")
    order = {f: i for i, f in enumerate(field_list)}
    fo = F.element_at(F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))]), F.col("field"))
    esc = tx.escape_html(F.col("r"))
    kept = cells.select("resource_id", "field", fo.alias("fo"), esc.alias("shown"), *fields.VALUE_ORDER) \
        .filter((F.col("shown") != "") & (F.length("shown") < REPORT_MAX_CHARS))
    w = Window.partitionBy("resource_id").orderBy("fo", *[F.col(x).asc_nulls_first() for x in fields.VALUE_ORDER])
    vals = kept.withColumn("vi", F.row_number().over(w))
    values = vals.select("resource_id", (F.col("fo").cast("bigint") * 1_000_000 + F.col("vi") * 2 + 1).alias("seq"),
                         F.lit("value").alias("kind"), F.col("shown").alias("text"))
    heads = vals.groupBy("resource_id", "fo", "field").agg(F.min("vi").alias("vi")).select(
        "resource_id", (F.col("fo").cast("bigint") * 1_000_000 + F.col("vi") * 2).alias("seq"), F.lit("heading").alias("kind"),
        F.col("field").alias("text"))
    seps = vals.select("resource_id").distinct().select("resource_id", F.lit(2 ** 40).cast("bigint").alias("seq"),
                                                        F.lit("separator").alias("kind"), F.lit("--").alias("text"))
    return values.unionByName(heads).unionByName(seps).select("resource_id", F.col("seq").cast("bigint"), "kind", "text")


def report_skipped(c: Catalog, selection: DataFrame) -> DataFrame:
    """Values left out of reports for length, per field: ``(field, skipped)``."""
    field_list = ["o:id", *used_property_fields(c, selection)]
    cells = field_cells(c, selection, field_list).join(selection.select("resource_id"), "resource_id", "left_semi")
    return (cells.filter(F.length(tx.escape_html(F.col("r"))) >= REPORT_MAX_CHARS)
            .groupBy("field").agg(F.count(F.lit(1)).alias("skipped")))


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return report_paragraphs(c, _items(c))


def incremental_rows(c: Catalog) -> DataFrame:
    """Changed items (titles, operation) then tombstones for items deleted after the bound."""
    sel = select.incremental_select(c, EXPORTER_ID, OWNER_ID, "items")
    sel = sel.join(c.resources.select("resource_id", "resource_type"), "resource_id")
    layout = _title_operation_layout(c, sel, narrow=True)
    bound = select.last_completed_start(c, EXPORTER_ID, OWNER_ID).first()
    deletes = c.history.filter((F.col("resource_type") == "items") & (F.col("operation") == "delete"))
    if bound is not None:
        deletes = deletes.filter(F.col("created") > F.lit(bound["bound"]))
    deleted = changes.deleted_records(c, "items", ids=deletes.select("resource_id").distinct())
    return _tombstone_rows(layout, deleted)


def export_incremental(spark: SparkSession, root: str) -> DataFrame:
    return incremental_rows(_catalog(spark, root))


DIRECT_DOWNLOAD_CAP = 1000


def direct_download(spark: SparkSession, root: str) -> DataFrame:
    """The first 1000 items by id, exported like the CSV export."""
    c = _catalog(spark, root)
    capped = F.broadcast(select.first_records(c, "items", DIRECT_DOWNLOAD_CAP))  # at most the cap's ids
    return csv_layout(c, capped, SEPARATOR, narrow=True).long()


def export_spread_csv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    spec = ExportSpec(fields=["o:id", *used_property_fields(c, sel, None)], layout="spread")
    return build_layout(c, sel, spec).long()


def export_facets_csv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    spec = ExportSpec(fields=["o:id", *used_property_fields(c, sel, None)], facets=("lang", "datatype", "private"))
    return build_layout(c, sel, spec).long()


def export_labelled_csv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    props = [f for f in MERGE_FIELDS if f != "o:id"]
    labels = {r.term: r.header for r in discover.field_labels(c, props, "label").collect()}
    spec = ExportSpec(fields=MERGE_FIELDS, merge={"Person": MERGE_LABELS["Person"]}, headers=labels)
    return build_layout(c, sel, spec).long()


def export_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = _items(c)
    field_list = ["o:id", *used_property_fields(c, sel)]
    for f in ("dcterms:date", "dcterms:language", "dcterms:title"):
        if f not in field_list:
            field_list.append(f)
    spec = ExportSpec(fields=field_list, recipes={"dcterms:date": YEAR, "dcterms:language": LANGUAGE_LABELS},
                      variants={"dcterms:title": [("Upper", UPPER), ("Plain", PLAIN)]})
    return build_layout(c, sel, spec).long()


def export_all_types(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = select.union_types(c, ["item_sets", "items", "media"])
    layout = csv_layout(c, sel, SEPARATOR, bound=None, lead=("resource_type", "o:id"))
    return layout.long().join(sel.select("resource_id", "ord"), "resource_id").select(
        "ord", "resource_id", "column_index", "header", "cell")


def public_export(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    sel = (select.select_members(c, "items", site=PUBLIC_SITE)
           .join(c.resources.filter(F.col("is_public")).select("resource_id"), "resource_id", "left_semi"))
    render = RenderOptions(public_only=True)
    return csv_layout(c, sel, SEPARATOR, render=render, bound=None, narrow=True).long()


# The recipe that a library portal saved for its monthly spreadsheet.
PORTAL_URL = "https://catalog.example.org"
PORTAL_RECIPE = ExportSpec(
    fields=["dcterms:identifier", "o:id", "dcterms:creator", "dcterms:publisher", "dcterms:date", "dcterms:type",
            "o:cover/square", "o:media/o:source", "o:tag", "dcterms:subject"],
    merge={"Identifier": ["dcterms:identifier", "o:id"]},
    headers={"dcterms:creator": "Creator", "dcterms:publisher": "Publisher", "dcterms:date": "Date", "dcterms:type": "Kind",
             "o:cover/square": "Cover", "o:media/o:source": "Sources", "o:tag": "Tags"},
    recipes={"dcterms:date": YEAR},
    render=RenderOptions(base_url=PORTAL_URL),
    formats={"dcterms:creator": RenderOptions(link_format="title"),
             "dcterms:publisher": RenderOptions(link_format="page", link_url=f"{PORTAL_URL}/s/my-site/item/"),
             "dcterms:type": RenderOptions(uri_format="label_uri")},
)


def export_saved_recipe(spark: SparkSession, root: str) -> DataFrame:
    """Items by the portal's saved recipe: merged and labelled columns with formats of their own."""
    c = _catalog(spark, root)
    return build_layout(c, _items(c), PORTAL_RECIPE).long()


def type_tables(c: Catalog) -> TypeTables:
    """A table for each record type, with the default columns of that type."""
    return tables_by_type(c, discover.default_fields(c, list(discover.TYPE_FIELDS)), RenderOptions(base_url=PORTAL_URL))


def export_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Item sets, items, media and annotations, each with the default columns of its type."""
    return type_tables(_catalog(spark, root)).long()


# ---------------------------------------------------------------- layouts


def _flat(c: Catalog, layout_kind: str) -> DataFrame:
    spec = ExportSpec(fields=FLAT_FIELDS, layout=layout_kind, guard=False)
    long = build_layout(c, _items(c), spec).long()
    return long.select("resource_id", F.col("header").alias("field"), "cell")


def flatten_joined(spark: SparkSession, root: str) -> DataFrame:
    return _flat(_catalog(spark, root), "joined")


def flatten_first(spark: SparkSession, root: str) -> DataFrame:
    return _flat(_catalog(spark, root), "first")


def separator_guard(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return build_layout(c, _items(c), ExportSpec(fields=FLAT_FIELDS)).guard()


def merge_fields(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    spec = ExportSpec(fields=MERGE_FIELDS, merge=MERGE_LABELS, guard=False)
    return build_layout(c, _items(c), spec).long()


def spread_values(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    spec = ExportSpec(fields=["o:id", *FLAT_FIELDS], layout="spread", guard=False)
    return build_layout(c, _items(c), spec).long()


def pivot_facets(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    spec = ExportSpec(fields=FACET_FIELDS, facets=("lang", "private"), guard=False)
    return build_layout(c, _items(c), spec).long()


def pivot_facets_spread(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    spec = ExportSpec(fields=FACET_FIELDS, facets=("lang",), layout="spread", guard=False)
    return build_layout(c, _items(c), spec).long()


def sparse_values(c: Catalog, selection: DataFrame, field_list: list[str], empty_fields: bool = False) -> DataFrame:
    """Each selected record's values per field, in order: ``(resource_id, field, vals)``.

    Empty values, and fields and records left without any, are dropped.  With ``empty_fields``
    every record has every field, and empty values stay.
    """
    cells = field_cells(c, selection, field_list).join(selection.select("resource_id"), "resource_id", "left_semi")
    cells = cells.withColumn("r", F.coalesce("r", F.lit("")))
    ordered = F.sort_array(F.collect_list(F.struct(*fields.VALUE_ORDER, "r")))
    vals = F.transform(ordered, lambda value: value["r"]).alias("vals")
    if not empty_fields:
        return cells.filter(F.col("r") != "").groupBy("resource_id", "field").agg(vals)
    wanted = selection.select("resource_id", F.explode(F.array(*map(F.lit, field_list))).alias("field"))
    found = wanted.join(cells.groupBy("resource_id", "field").agg(vals), ["resource_id", "field"], "left")
    return found.select("resource_id", "field", F.coalesce("vals", F.array().cast("array<string>")).alias("vals"))


def sparse_records(spark: SparkSession, root: str) -> DataFrame:
    """Items as field -> non-empty values (empty fields and records dropped)."""
    c = _catalog(spark, root)
    return sparse_values(c, _items(c), FLAT_FIELDS)
