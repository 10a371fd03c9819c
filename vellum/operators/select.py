"""Record selection: id lists, predicates, group membership, paging, type unions, increments.

A selection is a DataFrame with a ``resource_id`` column (plus ``resource_type`` and an
ordinal where order matters).  Selections stay distributed: they are joined to the value
table, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.text import leading_integer
from vellum.operators.numbering import id_bucket, number_rows
from vellum.sources.catalog import Catalog


# Pages are looked up in ranges of 2**14 ids.
PAGE_SPAN_BITS = 14


def records_of_type(catalog: Catalog, resource_type: str = "items") -> DataFrame:
    """All records of one type: ``(resource_id, resource_type)``."""
    return (catalog.resources.filter(F.col("resource_type") == resource_type)
            .select("resource_id", "resource_type"))


def select_ids(catalog: Catalog, requested: DataFrame, resource_type: str = "items",
               limit: int | None = None) -> DataFrame:
    """Turn a requested id list into an ordered selection.

    ``requested`` holds ``(req_pos, raw)``: the place of each entry in the request and its
    text.  Entries are read as integers (leading blanks allowed, anything else is 0), zeros
    and repeats are dropped (the first occurrence keeps its place), the first ``limit`` are
    kept, and ``found`` tells whether a record of the type has that id.
    Returns ``(ord, resource_id, found)``.
    """
    ids = requested.select("req_pos", leading_integer("raw").alias("resource_id")).filter("resource_id != 0")
    first = ids.groupBy("resource_id").agg(F.min("req_pos").alias("req_pos"))
    if limit is not None:
        first = first.orderBy("req_pos").limit(limit)
        ranked = first.withColumn("ord", F.row_number().over(Window.orderBy("req_pos")))
    else:
        ranked = number_rows(first, [F.col("req_pos")], [id_bucket("req_pos")], "ord")
    known = records_of_type(catalog, resource_type).select("resource_id", F.lit(True).alias("found"))
    return (ranked.join(known, "resource_id", "left")
            .select(F.col("ord").cast("int").alias("ord"), "resource_id",
                    F.coalesce("found", F.lit(False)).alias("found")))


def _ts(value) -> Column:
    if isinstance(value, (dt.datetime, dt.date)):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def _second_after(bound) -> Column:
    """The first whole second after ``bound``'s second: ``trunc(t) > bound`` iff ``t >= this``."""
    return F.date_trunc("second", _ts(bound)) + F.expr("INTERVAL 1 SECOND")


def _second_of(bound) -> Column:
    """``trunc(t) < bound`` iff ``t < this`` (the bound's second, rounded up)."""
    b = _ts(bound)
    return F.when(F.date_trunc("second", b) == b, b).otherwise(F.date_trunc("second", b) + F.expr("INTERVAL 1 SECOND"))


def changed_after(bound: Column) -> Column:
    """``coalesce(modified, created) > bound`` written so the Parquet reader can use it."""
    return (F.col("modified") > bound) | (F.col("modified").isNull() & (F.col("created") > bound))


def select_where(catalog: Catalog, resource_type: str = "items", has_media: bool | None = None,
                 renderer: str | None = None, created_after=None, created_before=None,
                 modified_after=None, modified_before=None, where: Column | None = None) -> DataFrame:
    """Records of one type meeting every given condition: ``(resource_id)``.

    Time bounds are strict and compare to the second; a null ``modified`` counts as
    ``created``.  Media conditions are semi/anti joins, so a record with many media still
    appears once.  ``where`` adds any other predicate on ``resources`` columns.
    """
    r = catalog.resources.filter(F.col("resource_type") == resource_type)
    # Bounds compare to the second; they are rewritten as plain comparisons on the stored
    # columns so that they reach the Parquet reader (no function wraps the column).
    if created_after is not None:
        r = r.filter(F.col("created") >= _second_after(created_after))
    if created_before is not None:
        r = r.filter(F.col("created") < _second_of(created_before))
    if modified_after is not None:
        b = _second_after(modified_after)
        r = r.filter((F.col("modified") >= b) | (F.col("modified").isNull() & (F.col("created") >= b)))
    if modified_before is not None:
        b = _second_of(modified_before)
        r = r.filter((F.col("modified") < b) | (F.col("modified").isNull() & (F.col("created") < b)))
    if where is not None:
        r = r.filter(where)
    r = r.select("resource_id")
    media = catalog.media.select(F.col("item_id").alias("resource_id"), "renderer")
    if has_media is True:
        r = r.join(media.select("resource_id"), "resource_id", "left_semi")
    elif has_media is False:
        r = r.join(media.select("resource_id"), "resource_id", "left_anti")
    if renderer is not None:
        r = r.join(media.filter(F.col("renderer") == renderer).select("resource_id"), "resource_id", "left_semi")
    return r


def select_members(catalog: Catalog, resource_type: str = "items", item_set: int | None = None,
                   site: int | None = None, user: int | None = None) -> DataFrame:
    """Records of one type in an item set, a site, or a user's saved selection: ``(resource_id)``."""
    given = [(k, v) for k, v in (("item_set", item_set), ("site", site), ("selection", user)) if v is not None]
    if len(given) != 1:
        raise ValueError("give exactly one of item_set, site or user")
    kind, group = given[0]
    members = catalog.memberships.filter((F.col("kind") == kind) & (F.col("group_id") == group))
    return (records_of_type(catalog, resource_type).select("resource_id")
            .join(members.select("resource_id"), "resource_id", "left_semi"))


def paginate(catalog: Catalog, resource_type: str = "items", page: int | None = None,
             per_page: int = 25, limit: int | None = None) -> DataFrame:
    """One page of records ordered by id: ``(rank, resource_id)``.

    The page holds ranks ``(page - 1) * per_page + 1`` to ``page * per_page``; a page replaces
    any limit, and a limit without a page returns ranks ``1..limit``.  Ids are counted in ranges
    first; only the ranges that hold the page are read again and ranked, so a late page costs
    no more than the first.
    """
    ids = records_of_type(catalog, resource_type).select("resource_id")
    if page is None and limit is None:
        return number_rows(ids, [F.col("resource_id")], [id_bucket("resource_id")], "rank").select("rank", "resource_id")
    if page is not None and page < 1:
        raise ValueError("page starts at 1")
    last = page * per_page if page is not None else limit
    first = last - per_page + 1 if page is not None else 1
    span = F.shiftright("resource_id", PAGE_SPAN_BITS).alias("span")
    counts = ids.groupBy(span).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    holding = counts.select("span", "n", before.alias("before")).filter((F.col("before") < last) & (F.col("before") + F.col("n") >= first))
    within = F.row_number().over(Window.partitionBy("span").orderBy("resource_id"))
    ranked = ids.select("resource_id", span).join(holding, "span").select((F.col("before") + within).alias("rank"), "resource_id")
    return ranked.filter(F.col("rank").between(first, last))


def union_types(catalog: Catalog, resource_types: list[str]) -> DataFrame:
    """Records of several types in the order given: ``(ord, resource_type, resource_id)``.

    One scan with ``isin``; the type's place in the list ranks first, then the id.
    """
    if len(set(resource_types)) != len(resource_types):
        raise ValueError("resource types must be distinct")
    rank = F.element_at(F.create_map(*[x for i, t in enumerate(resource_types) for x in (F.lit(t), F.lit(i))]),
                        F.col("resource_type"))
    r = (catalog.resources.filter(F.col("resource_type").isin(*resource_types))
         .select("resource_id", "resource_type", rank.alias("type_rank")))
    numbered = number_rows(r, [F.col("type_rank"), F.col("resource_id")],
                           [F.col("type_rank"), id_bucket("resource_id")], "ord")
    return numbered.select("ord", "resource_type", "resource_id")


def last_completed_start(catalog: Catalog, exporter_id: int, owner_id: int) -> DataFrame:
    """Start time of the completed run with the highest id for an exporter and owner (0 or 1 row)."""
    runs = catalog.runs.filter((F.col("exporter_id") == exporter_id) & (F.col("owner_id") == owner_id)
                               & (F.col("status") == "completed"))
    return runs.agg(F.max_by("started", "run_id").alias("bound")).filter(F.col("bound").isNotNull())


def incremental_select(catalog: Catalog, exporter_id: int, owner_id: int, resource_type: str = "items") -> DataFrame:
    """Records changed since the last completed run of the same exporter and owner: ``(resource_id)``.

    A record changed when ``modified`` (or ``created`` when never modified) is strictly
    later than that run's start; without such a run every record of the type is selected.
    The bound is one timestamp read from the run log (a fixed table) and applied as a
    literal, so the filter reaches the Parquet reader.
    """
    bound = last_completed_start(catalog, exporter_id, owner_id).first()
    r = catalog.resources.filter(F.col("resource_type") == resource_type)
    if bound is not None:
        r = r.filter(changed_after(F.lit(bound["bound"])))
    return r.select("resource_id")


def first_records(catalog: Catalog, resource_type: str = "items", cap: int = 1000, **conditions) -> DataFrame:
    """The ``cap`` records of a type with the smallest ids that meet ``conditions`` (as in
    :func:`select_where`): the selection of a direct download.  The cap is the feature: a
    direct download answers one request with a bounded number of records (a top-k per task,
    then one small merge).
    """
    return select_where(catalog, resource_type, **conditions).orderBy("resource_id").limit(cap)
