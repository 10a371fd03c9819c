"""Links between records: rendering a value that points at another record.

A link is rendered from a narrow table of its targets ``(linked_id, title, identifier)``.
Only the targets actually cited are kept (semi join on the distinct linked ids, which is
combined map-side), and only link rows take part in the join, so the bulk of the value
table never shuffles on ``linked_id``.  Adaptive execution splits the partition of a popular
target (one publisher record can receive a tenth of all links) among several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.render import LINK_FORMS
from vellum.sources.catalog import Catalog


def first_value(catalog: Catalog, ids: DataFrame, term: str, id_col: str = "resource_id",
                rendered: bool = True) -> DataFrame:
    """First value of ``term`` on each record of ``ids``: ``(id_col, value)``.

    Order is position, then text, uri, linked_id (nulls first).  With ``rendered`` the value
    is its URI if not null, else the linked id as text, else the text; otherwise the text.
    """
    pid = catalog.property_ids.get(term)
    v = catalog.values
    if pid is None:
        return ids.select(F.col(id_col)).limit(0).withColumn("value", F.lit(None).cast("string"))
    v = (v.filter(F.col("property_id") == pid).select("resource_id", "position", "text", "uri", "linked_id")
         .join(ids.select(F.col(id_col).alias("resource_id")).distinct(), "resource_id", "left_semi"))
    first = v.groupBy("resource_id").agg(F.min(F.struct("position", "text", "uri", "linked_id")).alias("f"))
    if rendered:
        value = F.coalesce(F.col("f.uri"), F.col("f.linked_id").cast("string"), F.col("f.text"))
    else:
        value = F.col("f.text")
    return first.select(F.col("resource_id").alias(id_col), value.alias("value"))


def link_targets(catalog: Catalog, linked_ids: DataFrame, identifier_term: str = "dcterms:identifier",
                 public_only: bool = False, with_identifier: bool = True) -> DataFrame:
    """Narrow table of cited records: ``(linked_id, title, identifier)``."""
    cited = linked_ids.select("linked_id").filter(F.col("linked_id").isNotNull()).distinct()
    r = catalog.resources
    if public_only:
        r = r.filter(F.col("is_public"))
    targets = (r.select(F.col("resource_id").alias("linked_id"), "title")
               .join(cited, "linked_id", "left_semi"))
    if with_identifier:
        ident = first_value(catalog, targets, identifier_term, id_col="linked_id", rendered=False)
        targets = targets.join(ident.withColumnRenamed("value", "identifier"), "linked_id", "left")
    else:
        targets = targets.withColumn("identifier", F.lit(None).cast("string"))
    return targets.withColumn("_found", F.lit(True))


def link_form(form: str, linked_id: Column, base_url: str, link_url: str | None = None) -> Column:
    """Render a joined link row in one of :data:`LINK_FORMS` (expects ``title``, ``identifier``, ``_found``).

    The form ``page`` is like ``url_title``, but leaves out an empty title with its space.
    """
    lid = linked_id.cast("string")
    ident = F.coalesce(F.col("identifier"), F.lit(""))
    url = F.concat(F.lit(link_url or f"{base_url}/admin/item/"), lid)
    if form == "id":
        out = lid
    elif form == "identifier":
        out = ident
    elif form == "identifier_id":
        out = F.when(F.length(ident) > 0, ident).otherwise(lid)
    elif form == "title":
        out = F.coalesce(F.col("title"), F.concat(F.lit("[#"), lid, F.lit("]")))
    elif form == "url":
        out = url
    elif form == "url_title":
        out = F.concat(url, F.when(F.col("title").isNotNull(), F.concat(F.lit(" "), F.col("title"))).otherwise(F.lit("")))
    elif form == "page":
        out = F.concat(url, F.when(F.col("title") != "", F.concat(F.lit(" "), F.col("title"))).otherwise(F.lit("")))
    else:
        raise ValueError(f"unknown link form {form!r}")
    return F.when(F.col("_found"), out).otherwise(F.lit(""))


def join_targets(catalog: Catalog, links: DataFrame, identifier_term: str = "dcterms:identifier",
                 public_only: bool = False, with_identifier: bool = True) -> DataFrame:
    """Left-join link rows (with ``linked_id``) to their targets; dangling links get ``_found`` false."""
    targets = link_targets(catalog, links, identifier_term, public_only, with_identifier)
    joined = links.join(targets, "linked_id", "left")
    return joined.withColumn("_found", F.coalesce("_found", F.lit(False)))


def render_links(catalog: Catalog, values: DataFrame, forms: list[str] | tuple[str, ...] = LINK_FORMS,
                 base_url: str = "", identifier_term: str = "dcterms:identifier") -> DataFrame:
    """Link value rows rendered in each requested form.

    Returns ``(resource_id, position, linked_id, form, rendered)``, one row per link row and
    form; dangling links render ``''`` in every form.
    """
    links = values.filter(F.col("datatype").startswith("resource")).select("resource_id", "position", "linked_id")
    need_ident = any(f in ("identifier", "identifier_id") for f in forms)
    joined = join_targets(catalog, links, identifier_term, with_identifier=need_ident)
    arr = F.array(*[F.struct(F.lit(f).alias("form"), link_form(f, F.col("linked_id"), base_url).alias("rendered"))
                    for f in forms])
    return (joined.select("resource_id", "position", "linked_id", F.explode(arr).alias("x"))
            .select("resource_id", "position", "linked_id", "x.form", "x.rendered"))
