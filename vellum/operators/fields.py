"""Field extraction: record attributes, dimensions, relations, files, annotations and tags.

Every function returns a DataFrame keyed by record id.  Relations are equi-joins; lists are
ordered with explicit keys (``collect_list`` has no order of its own, so lists are built from
sorted structs).  Joins to fixed dictionaries (templates, vocabulary, users) are broadcast
after their size is checked; joins between growing tables are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.render import render_plain
from vellum.operators.links import first_value
from vellum.sources.catalog import Catalog

TYPE_SEGMENTS = {"items": "item", "item_sets": "item-set", "media": "media", "annotations": "annotation"}
TYPE_LABELS = {"items": "Item", "item_sets": "Item set", "media": "Media", "annotations": "Annotation"}
VALUE_ORDER = ["position", "text", "uri", "linked_id", "datatype", "lang", "is_public"]
THUMBNAIL_SIZES = ("large", "medium", "square")


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), key)


def bool_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def resource_url(base_url: str, resource_type: Column, resource_id: Column) -> Column:
    """Admin URL of a record, null for types without a page."""
    seg = _lookup(TYPE_SEGMENTS, resource_type)
    return F.when(seg.isNotNull(), F.concat(F.lit(base_url), F.lit("/admin/"), seg, F.lit("/"),
                                             resource_id.cast("string")))


def core_fields(catalog: Catalog, base_url: str = "") -> DataFrame:
    """Id, admin URL, type label and flags as text: ``(resource_id, url, type_label, is_public, is_open)``."""
    r = catalog.resources
    return r.select(
        "resource_id",
        resource_url(base_url, F.col("resource_type"), F.col("resource_id")).alias("url"),
        _lookup(TYPE_LABELS, F.col("resource_type")).alias("type_label"),
        bool_text(F.col("is_public")).alias("is_public"),
        F.when(F.col("resource_type") == "item_sets",
               F.when(F.col("is_open"), F.lit("true")).otherwise(F.lit("false"))).alias("is_open"))


def template_labels(catalog: Catalog) -> DataFrame:
    """``(template_id, template_label)``, one row per template."""
    t = catalog.template_properties.groupBy("template_id").agg(F.min("template_label").alias("template_label"))
    return catalog.bounded("template_properties", t)


def class_terms(catalog: Catalog) -> DataFrame:
    """``(class_id, class_term)`` from the vocabulary."""
    t = catalog.terms.select(F.col("term_id").alias("class_id"),
                             F.concat_ws(":", "prefix", "local_name").alias("class_term"))
    return catalog.bounded("terms", t)


def dimension_fields(catalog: Catalog) -> DataFrame:
    """Template label, class term, owner email and owner id as text, ``''`` when absent."""
    users = catalog.bounded("users", catalog.users.select(F.col("user_id").alias("owner_id"), "email"))
    r = (catalog.resources.select("resource_id", "template_id", "class_id", "owner_id")
         .join(template_labels(catalog), "template_id", "left")
         .join(class_terms(catalog), "class_id", "left")
         .join(users, "owner_id", "left"))
    return r.select("resource_id",
                    F.coalesce("template_label", F.lit("")).alias("template"),
                    F.coalesce("class_term", F.lit("")).alias("class"),
                    F.coalesce("email", F.lit("")).alias("owner_email"),
                    F.coalesce(F.col("owner_id").cast("string"), F.lit("")).alias("owner_id_text"))


def term_values(catalog: Catalog, terms: list[str], selection: DataFrame | None = None) -> DataFrame:
    """Value rows of the given terms (filtered at the scan) with their term name as ``term``."""
    ids = {t: catalog.property_ids[t] for t in terms if t in catalog.property_ids}
    v = catalog.values
    if not ids:
        return v.filter(F.lit(False)).withColumn("term", F.lit(None).cast("string"))
    v = v.filter(F.col("property_id").isin(*ids.values()))
    if selection is not None:
        v = v.join(selection.select("resource_id"), "resource_id", "left_semi")
    names = F.create_map(*[x for t, i in ids.items() for x in (F.lit(i), F.lit(t))])
    return v.withColumn("term", F.element_at(names, F.col("property_id")))


def with_value_index(values: DataFrame, key: str = "term") -> DataFrame:
    """Add ``value_index``: 1-based order within record and ``key`` by position, text, uri, linked_id."""
    w = Window.partitionBy("resource_id", key).orderBy(*[F.col(c).asc_nulls_first() for c in VALUE_ORDER])
    return values.withColumn("value_index", F.row_number().over(w))


def property_fields(catalog: Catalog, selection: DataFrame, terms: list[str], only_first: bool = False) -> DataFrame:
    """All values of the requested terms on the selected records, or only the first one."""
    v = with_value_index(term_values(catalog, terms, selection))
    if only_first:
        v = v.filter(F.col("value_index") == 1)
    return v.select("resource_id", "term", F.col("value_index").cast("int"), "datatype", "text", "uri",
                    "linked_id", "lang")


def _items(catalog: Catalog) -> DataFrame:
    return catalog.resources.filter(F.col("resource_type") == "items").select("resource_id")


def item_set_memberships(catalog: Catalog) -> DataFrame:
    """Distinct ``(resource_id, group_id)`` of items in existing item sets."""
    sets = catalog.resources.filter(F.col("resource_type") == "item_sets").select(F.col("resource_id").alias("group_id"))
    m = catalog.memberships.filter(F.col("kind") == "item_set").select("resource_id", "group_id").distinct()
    m = m.join(sets, "group_id", "left_semi")
    return m.join(_items(catalog), "resource_id", "left_semi")


def item_set_fields(catalog: Catalog) -> DataFrame:
    """Ids of the item sets each item belongs to, ascending: ``(resource_id, set_ids)``."""
    return (item_set_memberships(catalog).groupBy("resource_id")
            .agg(F.sort_array(F.collect_list("group_id")).alias("set_ids")))


def file_url(files_base: str, folder: str, storage_id: Column, extension: Column | None) -> Column:
    name = F.concat(storage_id, F.lit("."), extension) if extension is not None else F.concat(storage_id, F.lit(".jpg"))
    return F.concat(F.lit(files_base), F.lit(f"/{folder}/"), name)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def item_media_fields(catalog: Catalog, files_base: str = "") -> DataFrame:
    """Per item with media: ids, original file URLs, their base names and sources, in media order."""
    m = catalog.media
    has_file = F.col("has_original") & _nonempty(F.col("storage_id")) & _nonempty(F.col("extension"))
    url = F.when(has_file, file_url(files_base, "original", F.col("storage_id"), F.col("extension")))
    src = F.when(_nonempty(F.col("source")), F.col("source"))
    rows = m.select(F.col("item_id").alias("resource_id"),
                    F.struct("position", "media_id", url.alias("file"), src.alias("source")).alias("m"))
    rows = rows.join(_items(catalog), "resource_id", "left_semi")
    g = rows.groupBy("resource_id").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    files = F.filter(F.transform("ms", lambda x: x["file"]), lambda x: x.isNotNull())
    return g.select("resource_id",
                    F.transform("ms", lambda x: x["media_id"]).alias("media_ids"),
                    files.alias("files"),
                    F.transform(files, lambda x: F.substring_index(x, "/", -1)).alias("filenames"),
                    F.filter(F.transform("ms", lambda x: x["source"]), lambda x: x.isNotNull()).alias("sources"))


def media_file_fields(catalog: Catalog, files_base: str = "") -> DataFrame:
    """Per media: type, size, original URL and name, thumbnail URLs and name (``''`` when absent)."""
    m = catalog.media
    sid = F.col("storage_id")
    orig = F.col("has_original") & _nonempty(sid)
    thumb = F.col("has_thumbnails") & _nonempty(sid)
    empty = F.lit("")
    cols = [
        "media_id",
        F.coalesce("media_type", empty).alias("media_type"),
        F.coalesce(F.col("size").cast("string"), empty).alias("size"),
        F.when(orig, file_url(files_base, "original", sid, F.col("extension"))).otherwise(empty).alias("original_url"),
        F.when(orig, F.concat(sid, F.lit("."), F.col("extension"))).otherwise(empty).alias("filename"),
    ]
    for size in THUMBNAIL_SIZES:
        cols.append(F.when(thumb, file_url(files_base, size, sid, None)).otherwise(empty).alias(f"{size}_url"))
    cols.append(F.when(thumb, F.concat(sid, F.lit(".jpg"))).otherwise(empty).alias("thumb_name"))
    return m.select(*cols)


def parent_item_fields(catalog: Catalog) -> DataFrame:
    """Per media: its item id and whether that item exists."""
    items = _items(catalog).select(F.col("resource_id").alias("item_id"), F.lit(True).alias("item_exists"))
    return (catalog.media.select("media_id", "item_id").join(items, "item_id", "left")
            .select("media_id", "item_id", F.coalesce("item_exists", F.lit(False)).alias("item_exists")))


def related_records(catalog: Catalog, relation: str) -> DataFrame:
    """``(resource_id, related_id, rel_key)`` for a relation: ``item_set``, ``media`` or ``item``."""
    if relation == "item_set":
        m = catalog.memberships.filter(F.col("kind") == "item_set").select("resource_id", F.col("group_id").alias("related_id"))
        m = m.join(_items(catalog), "resource_id", "left_semi").distinct()
        return m.withColumn("rel_key", F.struct(F.col("related_id").alias("a"), F.lit(0).alias("b")))
    if relation == "media":
        m = catalog.media.select(F.col("item_id").alias("resource_id"), F.col("media_id").alias("related_id"), "position")
        m = m.join(_items(catalog), "resource_id", "left_semi")
        return m.select("resource_id", "related_id",
                        F.struct(F.col("position").cast("bigint").alias("a"), F.col("related_id").alias("b")).alias("rel_key"))
    if relation == "item":
        m = catalog.media.select(F.col("media_id").alias("resource_id"), F.col("item_id").alias("related_id"))
        return m.withColumn("rel_key", F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")))
    raise ValueError(f"unknown relation {relation!r}")


def related_first_value(catalog: Catalog, relation: str, term: str = "dcterms:title") -> DataFrame:
    """First value of ``term`` on each related record: ``(resource_id, rel_index, related_id, value)``.

    Related records without such a value are skipped; ``rel_index`` numbers the remaining
    rows of a record by set id, media order, or 1 for a media's item.
    """
    rel = related_records(catalog, relation)
    firsts = first_value(catalog, rel.select(F.col("related_id")), term, id_col="related_id")
    joined = rel.join(firsts, "related_id").filter(F.col("value").isNotNull())
    w = Window.partitionBy("resource_id").orderBy("rel_key", "related_id")
    return joined.select("resource_id", F.row_number().over(w).cast("int").alias("rel_index"), "related_id", "value")


def asset_fields(catalog: Catalog, files_base: str = "") -> DataFrame:
    """Attached thumbnail asset: ``(resource_id, asset_id, asset_url, filename)``."""
    a = catalog.assets.select(F.col("asset_id").alias("thumbnail_id"), "storage_id", "extension")
    r = catalog.resources.filter(F.col("thumbnail_id").isNotNull()).select("resource_id", "thumbnail_id")
    j = r.join(a, "thumbnail_id")
    return j.select("resource_id", F.col("thumbnail_id").alias("asset_id"),
                    file_url(files_base, "asset", F.col("storage_id"), F.col("extension")).alias("asset_url"),
                    F.concat("storage_id", F.lit("."), "extension").alias("filename"))


def primary_media(catalog: Catalog) -> DataFrame:
    """``(resource_id, media_id)``: the record's primary media, else its first media by position."""
    first = (catalog.media.groupBy(F.col("item_id").alias("resource_id"))
             .agg(F.min(F.struct("position", "media_id")).alias("f")))
    r = catalog.resources.select("resource_id", "primary_media_id")
    j = r.join(first, "resource_id", "left")
    return (j.select("resource_id", F.coalesce("primary_media_id", F.col("f.media_id")).alias("media_id"))
            .filter(F.col("media_id").isNotNull()))


def cover_image_fields(catalog: Catalog, files_base: str = "") -> DataFrame:
    """Cover image per record: its asset, else its primary media with a file or thumbnails."""
    assets = asset_fields(catalog, files_base)
    asset_rows = assets.select("resource_id", F.lit("asset").alias("source"), F.col("asset_id").alias("cover_id"),
                               *[F.col("asset_url").alias(c) for c in ("original_url", "large_url", "medium_url", "square_url")])
    m = catalog.media
    sid = F.col("storage_id")
    usable = (F.col("has_thumbnails") | F.col("has_original")) & _nonempty(sid)
    media = m.filter(usable).select("media_id", "storage_id", "extension", "has_original", "has_thumbnails")
    pm = primary_media(catalog).join(assets.select("resource_id"), "resource_id", "left_anti")
    j = pm.join(media, "media_id")
    empty = F.lit("")
    media_rows = j.select(
        "resource_id", F.lit("media").alias("source"), F.col("media_id").alias("cover_id"),
        F.when(F.col("has_original"), file_url(files_base, "original", sid, F.col("extension"))).otherwise(empty).alias("original_url"),
        *[F.when(F.col("has_thumbnails"), file_url(files_base, s, sid, None)).otherwise(empty).alias(f"{s}_url")
          for s in THUMBNAIL_SIZES])
    return asset_rows.unionByName(media_rows)


def annotation_targets(catalog: Catalog, term: str = "dcterms:title") -> DataFrame:
    """Distinct records each annotation targets, with their first title: ``(annotation_id, ord, target_id, title)``.

    With another ``term``, its first value stands in the column ``title``.
    """
    mem = catalog.memberships
    parts = (mem.filter((F.col("kind") == "annotation_part") & (F.col("label") == "target"))
             .select(F.col("group_id").alias("annotation_id"), F.col("resource_id").alias("part_id")).distinct())
    sources = (mem.filter(F.col("kind") == "annotation_source")
               .select(F.col("group_id").alias("part_id"), F.col("resource_id").alias("target_id"), "position").distinct())
    j = parts.join(sources, "part_id")
    per = j.groupBy("annotation_id", "target_id").agg(F.min(F.struct("part_id", "position", "target_id")).alias("seen"))
    titles = first_value(catalog, per.select("target_id"), term, id_col="target_id")
    w = Window.partitionBy("annotation_id").orderBy("seen")
    return (per.join(titles, "target_id", "left")
            .select("annotation_id", F.row_number().over(w).cast("int").alias("ord"), "target_id",
                    F.col("value").alias("title")))


ROLE_FIELDS = {"body": "oa:hasBody", "target": "oa:hasTarget"}


def annotation_parts(catalog: Catalog) -> DataFrame:
    """First value of every term used by an annotation's bodies or targets.

    Returns ``(annotation_id, field, part_id, value)`` with field ``oa:hasBody/TERM`` or
    ``oa:hasTarget/TERM``; the set of terms is discovered from the parts themselves.
    """
    parts = (catalog.memberships.filter(F.col("kind") == "annotation_part")
             .select(F.col("group_id").alias("annotation_id"), F.col("resource_id").alias("part_id"),
                     F.col("label").alias("role"))
             .filter(F.col("role").isin(*ROLE_FIELDS)).distinct())
    v = catalog.values.select("resource_id", "property_id", *VALUE_ORDER)
    v = v.join(parts.select(F.col("part_id").alias("resource_id")).distinct(), "resource_id", "left_semi")
    first = v.groupBy("resource_id", "property_id").agg(F.min(F.struct(*VALUE_ORDER)).alias("f"))
    rendered = render_plain(F.col("f.datatype"), F.col("f.text"), F.col("f.uri"), F.col("f.linked_id"))
    first = first.select(F.col("resource_id").alias("part_id"), "property_id", rendered.alias("value"))
    named = first.join(catalog.property_terms().select("property_id", "term"), "property_id")
    j = parts.join(named, "part_id")
    prefix = _lookup(ROLE_FIELDS, F.col("role"))
    return j.select("annotation_id", F.concat(prefix, F.lit("/"), F.col("term")).alias("field"), "part_id", "value")


def tag_fields(catalog: Catalog) -> DataFrame:
    """Tag names of each record, by position then tag id, each tag once: ``(resource_id, tags)``."""
    t = (catalog.memberships.filter(F.col("kind") == "tag")
         .groupBy("resource_id", "group_id").agg(F.min(F.struct("position", "label")).alias("t")))
    g = t.groupBy("resource_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("t.position").alias("p"), F.col("group_id").alias("g"),
                                             F.col("t.label").alias("l")))).alias("ts"))
    return g.select("resource_id", F.transform("ts", lambda x: x["l"]).alias("tags"))
