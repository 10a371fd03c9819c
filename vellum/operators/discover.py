"""Schema discovery: which columns an export has and how wide they are.

The output layout of an export is inferred from the data: the properties the selected
records use decide which columns exist, and the largest value count decides how often a
column repeats.  Each function here is one distributed aggregate over the value table; only
its small result (bounded by the vocabulary) is ever brought to the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.fields import ROLE_FIELDS
from vellum.sources.catalog import Catalog

SIZE_STEPS = (500, 1000, 5000)
_BOUND = re.compile(r"^properties_(max|min)_(\d+)$")


def selected_values(catalog: Catalog, selection: DataFrame, columns: list,
                    public_only: bool = False, where=None, by_record: bool = False,
                    but: DataFrame | None = None) -> DataFrame:
    """Value rows of the selected records, reduced to ``columns`` (names or expressions) before the join.

    Expressions such as a text's length are evaluated before the join, so the shuffle carries
    a number instead of the text; ``where`` filters rows before the join too.  ``by_record`` is for
    values that are grouped by record next: they are dealt to tasks whose memory stays bounded.
    Values of the terms in ``but``, a table of property ids, are left out before the join as well.
    """
    v = catalog.values
    if public_only:
        v = v.filter(F.col("is_public"))
    if where is not None:
        v = v.filter(where)
    if but is not None:
        v = v.join(F.broadcast(but), "property_id", "left_anti")  # at most one row per vocabulary term
    cols = [F.col("resource_id")] + [F.col(c) if isinstance(c, str) else c for c in columns
                                     if not (isinstance(c, str) and c == "resource_id")]
    v, selected = v.select(*cols), selection.select("resource_id")
    if by_record:
        return catalog.by_record(v).join(catalog.by_record(selected).distinct(), "resource_id")
    return v.join(selected, "resource_id", "left_semi")


def _with_terms(catalog: Catalog, df: DataFrame) -> DataFrame:
    return df.join(catalog.property_terms(), "property_id")


def _numbered(df: DataFrame) -> DataFrame:
    # At most one row per vocabulary term, so an unpartitioned window is bounded.
    w = Window.orderBy("vocabulary_id", "property_id")
    return df.select(F.row_number().over(w).alias("ord"), F.col("property_id").alias("term_id"), "term")


#: Records of each term that are looked up before all of its values are.
RECORDS_TRIED = 64


def used_properties(catalog: Catalog, selection: DataFrame, public_only: bool = False) -> DataFrame:
    """Distinct terms used by the selection, by vocabulary then term id: ``(ord, term_id, term)``.

    One selected record is enough to show that a term is used.  A few records of each term are looked
    up first, and only the values of terms that none of them settles are joined with the selection.
    """
    v = catalog.values.filter(F.col("is_public")) if public_only else catalog.values
    few = v.groupBy("property_id", F.col("resource_id") % RECORDS_TRIED).agg(F.min("resource_id").alias("resource_id"))
    settled = selection.select("resource_id").join(F.broadcast(few), "resource_id").select("property_id").distinct()
    rest = selected_values(catalog, selection, ["property_id"], public_only, but=settled).select("property_id").distinct()
    return _numbered(_with_terms(catalog, settled.unionByName(rest)))


@dataclass(frozen=True)
class SizeBound:
    """Loosest bounds of a request: ``max_len`` (keep terms with a text <= N) and ``min_len`` (>= N + 1)."""

    max_len: int | None = None
    min_len: int | None = None

    @staticmethod
    def parse(entries: list[str]) -> "SizeBound":
        maxes, mins = [], []
        for e in entries:
            if e == "small":
                e = "properties_max_5000"
            elif e == "large":
                e = "properties_min_5000"
            m = _BOUND.match(e)
            if not m:
                continue
            n = int(m.group(2))
            if n not in SIZE_STEPS:
                raise ValueError(f"size bound must be one of {SIZE_STEPS}: {e}")
            (maxes if m.group(1) == "max" else mins).append(n)
        return SizeBound(max(maxes) if maxes else None, min(mins) if mins else None)

    @staticmethod
    def is_bound(entry: str) -> bool:
        return entry in ("small", "large") or bool(_BOUND.match(entry))


def text_length_stats(catalog: Catalog, selection: DataFrame, public_only: bool = False) -> DataFrame:
    """Per property: shortest and longest non-null text (in characters)."""
    v = selected_values(catalog, selection, ["property_id", F.length("text").alias("len")], public_only,
                        where=F.col("text").isNotNull())
    return v.groupBy("property_id").agg(F.min("len").alias("min_len"), F.max("len").alias("max_len"))


def properties_by_size(catalog: Catalog, selection: DataFrame, bounds: list[str] | SizeBound,
                       public_only: bool = False) -> DataFrame:
    """Terms with at least one value inside the size bound: ``(ord, term_id, term)``.

    ``max_N`` keeps a term having a non-null text of at most N characters, ``min_N`` one
    having a text of at least N + 1; null texts match no bound.
    """
    b = bounds if isinstance(bounds, SizeBound) else SizeBound.parse(bounds)
    stats = text_length_stats(catalog, selection, public_only)
    keep = F.lit(True)
    if b.max_len is not None:
        keep = keep & (F.col("min_len") <= b.max_len)
    if b.min_len is not None:
        keep = keep & (F.col("max_len") >= b.min_len + 1)
    return _numbered(_with_terms(catalog, stats.filter(keep)))


# Fields exported when no field list is given, before the size-bounded properties: those of all
# record types, then those of one type.
COMMON_FIELDS = ["o:id", "url", "o:resource_template", "o:resource_class", "o:owner", "o:is_public"]
TYPE_FIELDS = {
    "item_sets": ["o:is_open"],
    "items": ["o:item_set/o:id", "o:item_set/dcterms:title", "o:media/o:id", "o:media/file"],
    "media": ["o:item/o:id", "o:item/dcterms:identifier", "o:item/dcterms:title"],
    "annotations": ["o:resource/o:id", "o:resource/dcterms:identifier", "o:resource/dcterms:title"],
}
# Fields left out for public sites.
PRIVATE_FIELDS = ("o:owner", "o:is_public")


def part_fields(catalog: Catalog) -> list[str]:
    """``oa:hasBody/TERM``, then ``oa:hasTarget/TERM`` for the terms that annotations' bodies and targets use.

    Parts are found through the annotations they belong to, and terms through the parts' values.
    """
    parts = catalog.memberships.filter(F.col("kind") == "annotation_part").select("resource_id", F.col("label").alias("role"))
    used = (catalog.values.select("resource_id", "property_id").join(parts.distinct(), "resource_id")
            .select("role", "property_id").distinct())
    rows = _with_terms(catalog, used).orderBy("vocabulary_id", "property_id").collect()
    return [f"{field}/{row.term}" for role, field in ROLE_FIELDS.items() for row in rows if row.role == role]


def resolve_fields(catalog: Catalog, selection: DataFrame, request: list[str] | None = None,
                   exclude: list[str] | None = None, resource_type: str = "items",
                   public_site: bool = False, public_only: bool = False) -> list[str]:
    """Ordered output field names.

    Entries expand in place: a name to itself, ``properties`` to :func:`used_properties`,
    a size bound to :func:`properties_by_size`.  A field keeps its first place; excluded names
    are removed.  An empty request gives the defaults for the type, then ``properties_max_5000``, and
    for annotations the fields of their parts.
    """
    request = list(request or [])
    if not request:
        base = COMMON_FIELDS + TYPE_FIELDS.get(resource_type, [])
        if public_site:
            base = [f for f in base if f not in PRIVATE_FIELDS]
        request = [*base, "properties_max_5000"]
        if resource_type == "annotations":
            request += part_fields(catalog)
    fields: list[str] = []
    for entry in request:
        if entry == "properties":
            names = [r.term for r in used_properties(catalog, selection, public_only).orderBy("ord").collect()]
        elif SizeBound.is_bound(entry):
            names = [r.term for r in properties_by_size(catalog, selection, [entry], public_only).orderBy("ord").collect()]
        else:
            names = [entry]
        fields.extend(names)
    excluded = set(exclude or [])
    return [f for f in dict.fromkeys(fields) if f not in excluded]


def default_fields(catalog: Catalog, resource_types: list[str]) -> dict[str, list[str]]:
    """What :func:`resolve_fields` gives by default for all records of each type, from one pass over the values."""
    short = catalog.values.filter(F.length("text") <= SIZE_STEPS[-1]).select("resource_id", "property_id")
    typed = catalog.resources.filter(F.col("resource_type").isin(*resource_types)).select("resource_id", "resource_type")
    used = short.join(typed, "resource_id").select("resource_type", "property_id").distinct()
    rows = _with_terms(catalog, used).orderBy("vocabulary_id", "property_id").collect()
    fields = {}
    for resource_type in resource_types:
        terms = [row.term for row in rows if row.resource_type == resource_type]
        parts = part_fields(catalog) if resource_type == "annotations" else []
        fields[resource_type] = list(dict.fromkeys([*COMMON_FIELDS, *TYPE_FIELDS.get(resource_type, []), *terms, *parts]))
    return fields


def fields_frame(catalog: Catalog, fields: list[str]) -> DataFrame:
    """``(ord, field)`` for a resolved field list."""
    rows = [(i + 1, f) for i, f in enumerate(fields)]
    return catalog.spark.createDataFrame(rows, "ord int, field string")


def dropped_properties(catalog: Catalog, selection: DataFrame, request: list[str] | None = None,
                       exclude: list[str] | None = None) -> DataFrame:
    """Terms in use that a size bound left out and the user did not exclude: ``(ord, term)``.

    Empty when the request has no size bound (the default request has one).
    """
    req = list(request or [])
    has_bound = not req or any(SizeBound.is_bound(e) for e in req)
    used = used_properties(catalog, selection)
    if not has_bound:
        return used.filter(F.lit(False)).select("ord", "term")
    kept = set(resolve_fields(catalog, selection, req, exclude)) | set(exclude or [])
    left = used.filter(~F.col("term").isin(*kept)) if kept else used
    w = Window.orderBy("ord")
    return left.select(F.row_number().over(w).alias("ord"), "term")


def record_term_counts(catalog: Catalog, selection: DataFrame, public_only: bool = False) -> DataFrame:
    """Value rows per record and property; reads only the two key columns."""
    v = selected_values(catalog, selection, ["property_id"], public_only, by_record=True)
    return v.groupBy("resource_id", "property_id").agg(F.count(F.lit(1)).alias("n"))


def column_widths(catalog: Catalog, selection: DataFrame, public_only: bool = False) -> DataFrame:
    """Largest number of values any selected record has, per term: ``(term, width)``."""
    counts = record_term_counts(catalog, selection, public_only=public_only)
    widths = counts.groupBy("property_id").agg(F.max("n").alias("width"))
    return _with_terms(catalog, widths).select("term", F.col("width").cast("bigint"))


FACETS = ("lang", "datatype", "private")


def facet_widths(catalog: Catalog, selection: DataFrame, facets: tuple[str, ...] = FACETS,
                 public_only: bool = False) -> DataFrame:
    """Largest count per record for each term and facet combination, with first-seen rank.

    Returns ``(term, lang, datatype, private, width, first_seen)``; facets not chosen are
    constant (``''``, ``''``, ``false``) so a combination then spans them all.  ``first_seen``
    ranks a term's combinations by the smallest ``(resource_id, position)`` at which they occur.
    """
    v = selected_values(catalog, selection, ["property_id", "position", "lang", "datatype", "is_public"], public_only,
                        by_record=True)
    keyed = v.select("resource_id", "property_id", "position",
                     (F.coalesce("lang", F.lit("")) if "lang" in facets else F.lit("")).alias("lang"),
                     (F.col("datatype") if "datatype" in facets else F.lit("")).alias("datatype"),
                     ((~F.col("is_public")) if "private" in facets else F.lit(False)).alias("private"))
    per_record = keyed.groupBy("resource_id", "property_id", *FACETS).agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("pos"))
    combos = per_record.groupBy("property_id", *FACETS).agg(
        F.max("n").alias("width"), F.min(F.struct("resource_id", "pos")).alias("seen"))
    w = Window.partitionBy("property_id").orderBy("seen", *FACETS)
    ranked = combos.withColumn("first_seen", F.row_number().over(w))
    return _with_terms(catalog, ranked).select("term", *FACETS, F.col("width").cast("bigint"), "first_seen")


def field_labels(catalog: Catalog, terms: list[str], mode: str = "name",
                 custom: dict[str, str] | None = None) -> DataFrame:
    """Header per property field: ``(term, header)``.

    Precedence: custom label; in ``template`` mode the alternate label of the lowest template
    having one; in ``label`` and ``template`` modes the property label; else the term.
    Looked-up labels get their first character upper-cased.
    """
    if mode not in ("name", "label", "template"):
        raise ValueError(f"unknown header mode {mode!r}")
    spark = catalog.spark
    custom = custom or {}
    wanted = spark.createDataFrame([(i, t, custom.get(t)) for i, t in enumerate(terms)],
                                   "i int, term string, custom string")
    pt = catalog.property_terms().select("property_id", "term", "label")
    df = wanted.join(pt, "term", "left")
    looked = F.lit(None).cast("string")
    if mode == "template":
        alt = (catalog.template_properties.filter(F.col("alternate_label").isNotNull())
               .groupBy("property_id").agg(F.min_by("alternate_label", "template_id").alias("alt")))
        df = df.join(catalog.bounded("template_properties", alt), "property_id", "left")
        looked = F.col("alt")
    if mode in ("label", "template"):
        looked = F.coalesce(looked, F.col("label"))
    cap = F.concat(F.upper(F.substring(looked, 1, 1)), F.substring(looked, 2, 2_147_483_647))
    header = F.coalesce(F.col("custom"), cap, F.col("term"))
    return df.orderBy("i").select("term", header.alias("header"))


def long_value_report(catalog: Catalog, selection: DataFrame, min_chars: int = 1000) -> DataFrame:
    """Values of at least ``min_chars`` characters per term, most first: ``(rank, term, long_values)``."""
    v = selected_values(catalog, selection, ["property_id"], where=F.length("text") >= min_chars)
    counts = v.groupBy("property_id").agg(F.count(F.lit(1)).alias("long_values"))
    named = _with_terms(catalog, counts)
    # Bounded by the vocabulary size.
    w = Window.orderBy(F.desc("long_values"), "term")
    return named.select(F.row_number().over(w).alias("rank"), "term", "long_values")


def catalog_profile(catalog: Catalog, selection: DataFrame, long_chars: int = 1000,
                    default_max: int = 5000) -> DataFrame:
    """Per used term: value and record counts, widest record, text lengths, long values, default membership.

    One pass: values are counted per record and term, then per term.
    """
    v = selected_values(catalog, selection, ["property_id", F.length("text").alias("len")], by_record=True)
    length = F.col("len")
    per_record = v.groupBy("resource_id", "property_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(length).alias("mn"), F.max(length).alias("mx"),
        F.count_if(length >= long_chars).alias("nl"))
    per_term = per_record.groupBy("property_id").agg(
        F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_records"), F.max("n").alias("width"),
        F.min("mn").alias("min_len"), F.max("mx").alias("max_len"), F.sum("nl").alias("n_long"))
    return _with_terms(catalog, per_term).select(
        "term", F.col("n_values").cast("bigint"), F.col("n_records").cast("bigint"), F.col("width").cast("bigint"),
        F.col("min_len").cast("int"), F.col("max_len").cast("int"), F.col("n_long").cast("bigint"),
        F.coalesce(F.col("min_len") <= default_max, F.lit(False)).alias("in_default"))


def dangling_links(catalog: Catalog, selection: DataFrame) -> DataFrame:
    """Link values per term and how many point at no record: ``(term, n_links, n_dangling)``.

    A dangling link renders as an empty cell in every export; this report shows where they
    are before an export runs.  A link with a null target counts as dangling.
    """
    links = (selected_values(catalog, selection, ["property_id", "datatype", "linked_id"])
             .filter(F.col("datatype").startswith("resource")).select("property_id", "linked_id"))
    ids = catalog.resources.select(F.col("resource_id").alias("linked_id"))
    dangling = links.join(ids, "linked_id", "left_anti")
    totals = links.groupBy("property_id").agg(F.count(F.lit(1)).alias("n_links"))
    missing = dangling.groupBy("property_id").agg(F.count(F.lit(1)).alias("n_dangling"))
    counts = totals.join(missing, "property_id", "left")
    return _with_terms(catalog, counts).select("term", F.col("n_links").cast("bigint"),
                                               F.coalesce("n_dangling", F.lit(0)).cast("bigint").alias("n_dangling"))


def language_variants(catalog: Catalog, selection: DataFrame) -> DataFrame:
    """Language tags per term grouped by their primary language: ``(term, language, tags, n_values)``.

    ``fr``, ``FR`` and ``fr-FR`` share the language ``fr``; a facet export by language makes
    one column per distinct tag, so several tags for one language show columns that a
    cleaning step could merge.  Null, blank and tags without a leading letter run are left out.
    """
    v = selected_values(catalog, selection, ["property_id", "lang"])
    language = F.lower(F.regexp_extract(F.btrim(F.col("lang")), r"^([A-Za-z]+)", 1))
    keyed = v.select("property_id", "lang", language.alias("language")).filter(F.col("language") != "")
    per_tag = keyed.groupBy("property_id", "language", "lang").agg(F.count(F.lit(1)).alias("n"))
    per_lang = per_tag.groupBy("property_id", "language").agg(
        F.sort_array(F.collect_list("lang")).alias("tags"), F.sum("n").alias("n_values"))
    return _with_terms(catalog, per_lang).select("term", "language", "tags", F.col("n_values").cast("bigint"))


VALUE_COLUMNS = ["resource_id", "property_id", "position", "datatype", "text", "uri", "linked_id", "lang", "is_public"]


def duplicate_values(catalog: Catalog, selection: DataFrame) -> DataFrame:
    """Exact copies among the selection's value rows, per term: ``(term, n_values, n_copies)``.

    ``n_copies`` counts the rows beyond the first of each group of identical rows.  Exports
    keep such copies as separate values, so they show up as repeated cells; the count is
    exact (rows are grouped on all their columns, among those of their record).
    """
    v = selected_values(catalog, selection, VALUE_COLUMNS, by_record=True)
    groups = v.groupBy(*VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_term = groups.groupBy("property_id").agg(F.sum("n").alias("n_values"), F.sum(F.col("n") - 1).alias("n_copies"))
    return _with_terms(catalog, per_term).select("term", F.col("n_values").cast("bigint"),
                                                 F.col("n_copies").cast("bigint"))
