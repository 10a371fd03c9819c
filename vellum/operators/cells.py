"""Cells: the long form every field-based export starts from.

A cell row is one value of one field of one record:
``(resource_id, field, position, text, uri, linked_id, datatype, lang, is_public, r)`` where
``r`` is the rendered text.  Property fields come from ``property_values`` (filtered by
property id at the Parquet scan); system fields (``o:id``, ``url``, ``resource_type``,
template, class, owner, flags, item sets, media, parent item, ``operation``) come from the
other catalog tables.  Cells are only restricted to the selection here if it is narrow: otherwise
the layout's single join with the selection does that, so the value table shuffles once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.render import RenderOptions, is_link, render_plain
from vellum.operators import fields as fx
from vellum.operators.links import join_targets, link_form
from vellum.sources.catalog import Catalog

CELL_COLUMNS = ["resource_id", "field", "position", "text", "uri", "linked_id", "datatype", "lang", "is_public", "r"]


def _system(rows: DataFrame, name: str | Column, value: Column | str, position: Column | int = 1) -> DataFrame:
    """Cells of a system field: one value per row of ``rows`` (nulls dropped)."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.lit(position) if isinstance(position, int) else position
    field = F.lit(name) if isinstance(name, str) else name
    out = rows.select("resource_id", field.alias("field"), pos.cast("int").alias("position"),
                      v.cast("string").alias("text"))
    out = out.filter(F.col("text").isNotNull())
    return out.select("resource_id", "field", "position", "text", F.lit(None).cast("string").alias("uri"),
                      F.lit(None).cast("bigint").alias("linked_id"), F.lit("literal").alias("datatype"),
                      F.lit(None).cast("string").alias("lang"), F.lit(True).alias("is_public"),
                      F.col("text").alias("r"))


def _listed(rows: DataFrame, name: str, array_col: str) -> DataFrame:
    ex = rows.select("resource_id", F.posexplode(array_col).alias("p", "v"))
    return _system(ex, name, F.col("v"), F.col("p") + 1)


def _resources(catalog: Catalog, selection: DataFrame) -> DataFrame:
    return catalog.resources


SystemBuilder = Callable[[Catalog, DataFrame, RenderOptions], DataFrame]


def _sys_id(c, sel, o):
    return _system(sel, "o:id", F.col("resource_id"))


def _sys_type(c, sel, o):
    return _system(c.resources, "resource_type", "resource_type")


def _sys_url(c, sel, o):
    r = c.resources
    return _system(r, "url", fx.resource_url(o.base_url, F.col("resource_type"), F.col("resource_id")))


def _sys_core(name, col):
    def build(c, sel, o):
        return _system(fx.core_fields(c, o.base_url), name, col)
    return build


def _sys_dim(name, col, nonempty=True):
    def build(c, sel, o):
        d = fx.dimension_fields(c)
        return _system(d, name, F.when(F.col(col) != "", F.col(col)) if nonempty else F.col(col))
    return build


def _sys_sets(c, sel, o):
    return _listed(fx.item_set_fields(c), "o:item_set/o:id", "set_ids")


def _sys_media_ids(c, sel, o):
    return _listed(fx.item_media_fields(c, o.base_url + "/files"), "o:media/o:id", "media_ids")


def _sys_media_files(c, sel, o):
    return _listed(fx.item_media_fields(c, o.base_url + "/files"), "o:media/file", "files")


def _sys_parent(c, sel, o):
    return _system(fx.parent_item_fields(c).withColumnRenamed("media_id", "resource_id"), "o:item/o:id", "item_id")


def _sys_related(name, relation, term):
    def build(c, sel, o):
        rel = fx.related_first_value(c, relation, term)
        return _system(rel, name, "value", F.col("rel_index"))
    return build


def _sys_operation(c, sel, o):
    from vellum.operators.changes import last_operation
    ops = last_operation(c).select("resource_id", "operation")
    return _system(ops, "operation", "operation")


def _sys_column(source, name, column, key="resource_id", position=None):
    """A field that is one column of ``source(catalog, files_url)``; empty values are left out."""
    def build(c, sel, o):
        rows = source(c, o.base_url + "/files").withColumnRenamed(key, "resource_id")
        value = F.col(column).cast("string")
        return _system(rows, name, F.when(value != "", value), F.col(position) if position else 1)
    return build


def _sys_media_list(name, column):
    def build(c, sel, o):
        return _listed(fx.item_media_fields(c, o.base_url + "/files"), name, column)
    return build


def _sys_source(c, sel, o):
    """Sources of an item's media, or of a media record itself."""
    name = "o:media/o:source"
    own = c.media.select(F.col("media_id").alias("resource_id"), "source").filter(F.col("source") != "")
    return _sys_media_list(name, "sources")(c, sel, o).unionByName(_system(own, name, "source"))


def _sys_tags(c, sel, o):
    named = F.transform("tags", lambda tag: F.coalesce(tag, F.lit("")))  # a tag without a name keeps its place
    return _listed(fx.tag_fields(c).select("resource_id", named.alias("tags")), "o:tag", "tags")


def is_part_field(name: str) -> bool:
    """Whether a field reads the bodies or targets of annotations."""
    return name.startswith(tuple(f"{role}/" for role in fx.ROLE_FIELDS.values()))


def annotation_part_cells(catalog: Catalog, names: list[str]) -> DataFrame:
    """Cells of all fields that read annotation parts, in one pass: a part's value has the part's place among them."""
    parts = fx.annotation_parts(catalog).filter(F.col("field").isin(*names)).withColumnRenamed("annotation_id", "resource_id")
    order = Window.partitionBy("resource_id", "field").orderBy("part_id")
    placed = parts.select("resource_id", "field", "value", F.row_number().over(order).alias("place"))
    return _system(placed, F.col("field"), "value", F.col("place"))


def _sys_target_values(name, term):
    """First values of the records an annotation targets, equal ones once."""
    def build(c, sel, o):
        targets = fx.annotation_targets(c, term).filter(F.col("title").isNotNull())
        once = targets.groupBy(F.col("annotation_id").alias("resource_id"), "title").agg(F.min("ord").alias("ord"))
        return _system(once, name, "title", F.col("ord"))
    return build


def _targets(catalog: Catalog, files_url: str) -> DataFrame:
    return fx.annotation_targets(catalog)


# Exported name of each column of the media, asset and cover tables.
MEDIA_COLUMNS = {
    "o:media/o:media_type": "media_type",
    "o:media/o:size": "size",
    "o:media/o:original_url": "original_url",
    "o:media/o:filename": "filename",
    "o:media/o:thumbnails_url/large": "large_url",
    "o:media/o:thumbnails_url/medium": "medium_url",
    "o:media/o:thumbnails_url/square": "square_url",
}
ASSET_COLUMNS = {"o:asset/o:id": "asset_id", "o:asset/o:asset_url": "asset_url", "o:asset/o:filename": "filename"}
COVER_COLUMNS = {"o:cover/o:id": "cover_id", "o:cover/o:original_url": "original_url", "o:cover/large": "large_url",
                 "o:cover/medium": "medium_url", "o:cover/square": "square_url"}


SYSTEM_FIELDS: dict[str, SystemBuilder] = {
    "o:id": _sys_id,
    "resource_type": _sys_type,
    "url": _sys_url,
    "o:is_public": _sys_core("o:is_public", "is_public"),
    "o:is_open": _sys_core("o:is_open", "is_open"),
    "o:resource_template": _sys_dim("o:resource_template", "template"),
    "o:resource_class": _sys_dim("o:resource_class", "class"),
    "o:owner": _sys_dim("o:owner", "owner_email"),
    "o:owner/o:email": _sys_dim("o:owner/o:email", "owner_email"),
    "o:owner/o:id": _sys_dim("o:owner/o:id", "owner_id_text"),
    "o:item_set/o:id": _sys_sets,
    "o:item_set/dcterms:title": _sys_related("o:item_set/dcterms:title", "item_set", "dcterms:title"),
    "o:media/o:id": _sys_media_ids,
    "o:media/file": _sys_media_files,
    "o:media/dcterms:title": _sys_related("o:media/dcterms:title", "media", "dcterms:title"),
    "o:item/o:id": _sys_parent,
    "o:item/dcterms:title": _sys_related("o:item/dcterms:title", "item", "dcterms:title"),
    "o:item/dcterms:identifier": _sys_related("o:item/dcterms:identifier", "item", "dcterms:identifier"),
    "operation": _sys_operation,
    "o:media/filename": _sys_media_list("o:media/filename", "filenames"),
    "o:media/url": _sys_media_list("o:media/url", "files"),
    "o:media/o:source": _sys_source,
    "o:resource/o:id": _sys_column(_targets, "o:resource/o:id", "target_id", "annotation_id", "ord"),
    "o:resource/dcterms:title": _sys_target_values("o:resource/dcterms:title", "dcterms:title"),
    "o:resource/dcterms:identifier": _sys_target_values("o:resource/dcterms:identifier", "dcterms:identifier"),
    "o:tag": _sys_tags,
    **{name: _sys_column(fx.media_file_fields, name, column, "media_id") for name, column in MEDIA_COLUMNS.items()},
    **{name: _sys_column(fx.asset_fields, name, column) for name, column in ASSET_COLUMNS.items()},
    **{name: _sys_column(fx.cover_image_fields, name, column) for name, column in COVER_COLUMNS.items()},
}


def system_field(name: str) -> SystemBuilder | None:
    """How to read a field that is neither a property nor read from annotation parts; None for an unknown name."""
    return SYSTEM_FIELDS.get(name)


def property_cells(catalog: Catalog, terms: list[str], opts: RenderOptions = RenderOptions(),
                   selection: DataFrame | None = None, formats: dict[str, RenderOptions] | None = None) -> DataFrame:
    """Cells of property fields, rendered by ``opts``, or by their own options in ``formats``.

    Links are only joined to their targets when a link format needs the target, when private
    targets must render empty, or with ``formats``; the rest of the values never take part in
    that join, and one join serves the formats of all fields.  Joined links to missing records render empty.
    """
    v = fx.term_values(catalog, terms, selection)
    if opts.public_only:
        v = v.filter(F.col("is_public"))
    v = v.withColumn("field", F.col("term"))
    base = ["resource_id", "field", "position", "text", "uri", "linked_id", "datatype", "lang", "is_public"]
    own: dict[RenderOptions, list[str]] = {}
    for term, options in (formats or {}).items():
        own.setdefault(options, []).append(term)

    def by_field(render: Callable[[RenderOptions], Column]) -> Column:
        """Each field's values rendered with its options."""
        cases = [(F.col("field").isin(*names), render(options)) for options, names in own.items()]
        return reduce(lambda rest, case: F.when(*case).otherwise(rest), cases, render(opts))

    plain = by_field(lambda o: render_plain(F.col("datatype"), F.col("text"), F.col("uri"), F.col("linked_id"),
                                            o.uri_types, o.uri_format))
    if opts.link_format == "id" and not opts.public_only and not own:
        return v.select(*base, plain.alias("r"))
    links = v.filter(is_link(F.col("datatype"))).select(*base)
    others = v.filter(~is_link(F.col("datatype"))).select(*base, plain.alias("r"))
    need_ident = any(o.link_format in ("identifier", "identifier_id") for o in (opts, *own))
    joined = join_targets(catalog, links, opts.identifier_term, opts.public_only, need_ident)
    rendered = by_field(lambda o: link_form(o.link_format, F.col("linked_id"), o.base_url, o.link_url))
    return others.unionByName(joined.select(*base, rendered.alias("r")))


def field_cells(catalog: Catalog, selection: DataFrame, fields: list[str],
                opts: RenderOptions = RenderOptions(), narrow: bool = False,
                formats: dict[str, RenderOptions] | None = None) -> DataFrame:
    """Cells of every requested field (property or system).

    A term the catalog does not define gives no cells; any other unknown name is an error.  With
    ``narrow`` the values are reduced to the selection at once, which pays off when it holds few
    of the catalog's records.
    """
    for name in fields:
        prefix, colon, _ = name.partition(":")
        known = name in catalog.property_ids or is_part_field(name) or system_field(name)
        if not known and (not colon or prefix in ("o", "oa")):
            raise ValueError(f"unknown field {name!r}")
    terms = [f for f in fields if f in catalog.property_ids]
    parts = []
    if terms:
        parts.append(property_cells(catalog, terms, opts, selection if narrow else None, formats))
    in_parts = [f for f in fields if is_part_field(f)]
    if in_parts:
        parts.append(annotation_part_cells(catalog, in_parts))
    for f in fields:
        if f not in catalog.property_ids and not is_part_field(f) and (build := system_field(f)):
            parts.append(build(catalog, selection, opts))
    if not parts:
        return catalog.values.limit(0).select(
            "resource_id", F.lit(None).cast("string").alias("field"), "position", "text", "uri", "linked_id",
            "datatype", "lang", "is_public", F.lit(None).cast("string").alias("r"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CELL_COLUMNS)
