"""Reshaping value rows into one row per record.

The layout engine works in three steps:

1. **Assign**: every value row (a *cell*: ``resource_id, field, position, text, uri,
   linked_id, datatype, lang, is_public, r``, where ``r`` is the rendered text) is mapped
   to the output group(s) it feeds: ``k`` (group index, in output order), ``s`` (source
   order within a merged group) and ``ri`` (cleaning recipe).  A field with several recipes
   feeds several groups, a merged label reads several fields.
2. **Gather**: the selection is left-joined to the cells on ``resource_id`` (records without
   values survive); on the join's partitioning the cells are aggregated per record and
   group (values sorted by ``(s, position, text, uri, linked_id, ...)``, nulls first) and
   then per record into a map ``k -> values``, so the value table shuffles once.  The
   separator guard is computed in the same aggregation, so rejection costs no extra pass.
3. **Lay out**: one array expression reads every output column from that map: all values
   of a group joined by a separator, only the first, or the i-th (one value per column).
   The expression walks literal arrays describing the columns, so its size does not grow
   with the number of columns.

Column names never carry the headers (they may repeat or hold ``:``, ``/``, ``[`` and
``@``); headers travel separately and are applied by the sinks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.clean import Recipe
from vellum.functions.render import is_link

CELL_COLUMNS = ["resource_id", "field", "position", "text", "uri", "linked_id", "datatype", "lang", "is_public", "r"]

DEFAULT_SEPARATOR = " | "


class ColumnCapExceeded(ValueError):
    pass


@dataclass
class Group:
    """One output group: a header, the source fields it reads, and how it is laid out.

    ``mode`` is ``joined`` (all values joined by the separator), ``first`` (the first value
    only) or ``spread`` (``width`` columns, one value each).  ``facet`` holds the facet
    combination ``(lang, datatype, private)`` a facet group is restricted to.
    """

    header: str
    sources: list[str]
    recipe: Recipe | None = None
    mode: str = "joined"
    width: int = 1
    facet: tuple | None = None
    headers: list[str] = field(default_factory=list)
    facet_dims: tuple[str, ...] = ("lang", "datatype", "private")

    def column_headers(self) -> list[str]:
        if self.headers:
            return self.headers
        if self.mode == "spread":
            return [self.header] * max(1, self.width)
        return [self.header]


GROUP_TABLE_SCHEMA = "field string, fk string, k int, s int, ri int"


def assign_groups(cells: DataFrame, groups: list[Group]) -> tuple[DataFrame, list[Recipe | None]]:
    """Map each cell to the groups it feeds; returns the cells with ``k, s, ri`` and the recipe list.

    The groups become a small table ``(field, fk, k, s, ri)``: ``fk`` is the facet
    combination of a facet group and ``''`` otherwise.  Cells are joined to it by field and
    facet key; a field feeding several groups (variants, merged labels) matches several rows,
    and cells feeding no group are dropped before the shuffle.  The table has one row per
    group source, so it is as small as the header, and is broadcast.
    """
    recipes: list[Recipe | None] = []
    recipe_index: dict[Recipe, int] = {}

    def ri_of(recipe: Recipe | None) -> int | None:
        if recipe is None or recipe.is_empty:
            return None
        if recipe not in recipe_index:
            recipe_index[recipe] = len(recipes)
            recipes.append(recipe)
        return recipe_index[recipe]

    rows = []
    faceted: set[str] = set()
    dims = next((g.facet_dims for g in groups if g.facet is not None), ())
    for k, g in enumerate(groups):
        ri = ri_of(g.recipe)
        for s, src in enumerate(g.sources):
            if g.facet is None:
                rows.append((src, "", k, s, ri))
            else:
                lang, datatype, private = g.facet
                rows.append((src, "\u0001".join([lang, datatype, "true" if private else "false"]), k, s, ri))
                faceted.add(src)
    table = cells.sparkSession.createDataFrame(rows, GROUP_TABLE_SCHEMA)
    fk = F.lit("")
    if faceted:
        combo = F.concat_ws("\u0001",
                            F.coalesce("lang", F.lit("")) if "lang" in dims else F.lit(""),
                            F.col("datatype") if "datatype" in dims else F.lit(""),
                            (~F.col("is_public")).cast("string") if "private" in dims else F.lit("false"))
        fk = F.when(F.col("field").isin(*sorted(faceted)), combo).otherwise(F.lit(""))
    keyed = cells.withColumn("_fk", fk)
    joined = keyed.join(F.broadcast(table), (keyed["field"] == table["field"]) & (keyed["_fk"] == table["fk"]))
    return joined.select(*[keyed[c] for c in CELL_COLUMNS], "k", "s", "ri"), recipes


GROUP_SORT = ["s", "position", "text", "uri", "linked_id", "datatype", "lang", "is_public", "r"]


def sendable(cells: DataFrame) -> DataFrame:
    """What each value takes along to its record's task: ``(resource_id, k, *GROUP_SORT)``.

    Fields that change neither the order of a group's texts nor the texts are null:

    * ``r``, where it equals the stored text; it is read back from ``text`` after the shuffle.  As the
      last sort field it never changes the order of values.
    * ``lang`` and ``is_public``, except for links.  Other values that are equal in the fields sorted
      before these show the same text, whichever comes first.
    """
    link = is_link(F.col("datatype"))
    differs = F.col("r") != F.coalesce(F.col("text"), F.lit(""))
    sent = {"lang": F.when(link, F.col("lang")), "is_public": F.when(link, F.col("is_public")), "r": F.when(differs, F.col("r"))}
    return cells.withColumns(sent).select("resource_id", "k", *GROUP_SORT)


def gather(selection: DataFrame, cells: DataFrame, sep: str = DEFAULT_SEPARATOR, tasks: int | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per selected record: ``(resource_id, m, reject_k)``, with the columns ``keep`` of the selection after the id.

    ``m`` maps each output group ``k`` to the record's rendered values of that group, in
    value order (nulls first); ``reject_k`` is the earliest group holding a value that
    contains ``sep`` (null when none).  The selection is left-joined to the cells on
    ``resource_id`` first, so only selected records' values are aggregated and records
    without values survive (their map is empty).  The join's partitioning on ``resource_id``
    satisfies both aggregations (per record and group, then per record), so the value table
    is shuffled once.  ``tasks`` is the number of tasks that records are dealt to; it should grow
    with the catalog (see :attr:`~vellum.sources.catalog.Catalog.value_tasks`), as each task holds
    its records' values in memory.
    """
    v = sendable(cells)
    record = ["resource_id", *keep]
    selected = selection.select(*record)
    if tasks:
        selected, v = selected.repartition(tasks, "resource_id"), v.repartition(tasks, "resource_id")
    joined = selected.join(v.select("resource_id", "k", F.struct(*GROUP_SORT).alias("v")), "resource_id", "left")
    per_group = joined.groupBy(*record, "k").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    per_group = per_group.select(
        *record, "k",
        F.transform("vs", lambda x: F.coalesce(x["r"], x["text"], F.lit(""))).alias("rs"),
        F.exists("vs", lambda x: F.contains(F.coalesce(x["r"], x["text"], F.lit("")), F.lit(sep))).alias("bad"))
    entry = F.when(F.col("k").isNotNull(), F.struct("k", "rs"))
    return per_group.groupBy(*record).agg(
        F.map_from_entries(F.collect_list(entry)).alias("m"),
        F.min(F.when(F.col("bad"), F.col("k"))).alias("reject_k"))


def group_values(k: Column | int) -> Column:
    """The record's values of group ``k`` (an empty array when it has none)."""
    key = F.lit(k) if isinstance(k, int) else k
    return F.coalesce(F.try_element_at(F.col("m"), key), F.array().cast("array<string>"))


# How an output column reads its group: all values joined, the first value, or value i (0-based).
JOINED, FIRST = -1, -2


def layout_columns(groups: list[Group], sep: str) -> tuple[list[str], Column]:
    """Headers, and one array expression holding the cells of every output column.

    The expression has the same size whatever the number of columns: it walks two literal
    arrays (the group and the slot of each column), so wide layouts stay cheap to plan.
    """
    headers: list[str] = []
    col_group: list[int] = []
    col_slot: list[int] = []
    for k, g in enumerate(groups):
        if g.mode == "joined":
            col_group.append(k)
            col_slot.append(JOINED)
        elif g.mode == "first":
            col_group.append(k)
            col_slot.append(FIRST)
        elif g.mode == "spread":
            for i in range(max(1, g.width)):
                col_group.append(k)
                col_slot.append(i)
        else:
            raise ValueError(f"unknown group mode {g.mode!r}")
        headers.extend(g.column_headers())
    if not col_group:
        return headers, F.array().cast("array<string>")
    groups_arr = F.array(*[F.lit(k) for k in col_group])
    slots_arr = F.array(*[F.lit(i) for i in col_slot])

    def cell(j: Column) -> Column:
        rs = group_values(F.get(groups_arr, j))
        slot = F.get(slots_arr, j)
        return (F.when(slot == JOINED, F.array_join(rs, sep))
                .otherwise(F.coalesce(F.get(rs, F.greatest(slot, F.lit(0))), F.lit(""))))

    return headers, F.transform(F.sequence(F.lit(0), F.lit(len(col_group) - 1)), cell)


def check_column_cap(groups: list[Group], cap: int | None) -> None:
    """Fail with the field's name when one field needs more columns than a cap the caller set."""
    for group in groups:
        if cap is not None and group.mode == "spread" and group.width > cap:
            raise ColumnCapExceeded(f"field {group.header!r} needs {group.width} columns (cap {cap})")


@dataclass
class Layout:
    """Records laid out as columns.

    ``records`` has ``resource_id``, ``cells`` (array of cell strings, one per header) and
    ``reject_k`` (first offending group, null when accepted); ``headers`` are the column
    headers in order.
    """

    records: DataFrame
    headers: list[str]
    groups: list[Group]
    guarded: bool = True

    def accepted(self) -> DataFrame:
        r = self.records
        return r.filter(F.col("reject_k").isNull()) if self.guarded else r

    def rejected(self) -> DataFrame:
        """``(resource_id, first_field)`` of records rejected by the separator guard."""
        names = F.array(*[F.lit(g.header) for g in self.groups])
        return (self.records.filter(F.col("reject_k").isNotNull())
                .select("resource_id", F.get(names, F.col("reject_k")).alias("first_field")))

    def guard(self) -> DataFrame:
        """``(resource_id, accepted, first_field)`` for every record."""
        names = F.array(*[F.lit(g.header) for g in self.groups])
        return self.records.select("resource_id", F.col("reject_k").isNull().alias("accepted"),
                                   F.get(names, F.col("reject_k")).alias("first_field"))

    def long(self, include_rejected: bool = False) -> DataFrame:
        """One row per record and column: ``(resource_id, column_index, header, cell)``."""
        src = self.records if include_rejected else self.accepted()
        heads = F.array(*[F.lit(h) for h in self.headers])
        exploded = src.select("resource_id", F.posexplode_outer("cells").alias("pos", "cell"))
        return exploded.select("resource_id", (F.col("pos") + 1).cast("int").alias("column_index"),
                               F.get(heads, F.col("pos")).alias("header"), "cell")

    def wide(self, extra: list[str] | None = None) -> DataFrame:
        """One row per accepted record, columns ``c1..cn`` (headers are in :attr:`headers`)."""
        src = self.accepted()
        return src.select("resource_id", *(extra or []),
                          *[F.get(F.col("cells"), i).alias(f"c{i + 1}") for i in range(len(self.headers))])


def lay_out(selection: DataFrame, cells: DataFrame, groups: list[Group], sep: str = DEFAULT_SEPARATOR,
            guard: bool = True, clean=None, column_cap: int | None = None, tasks: int | None = None) -> Layout:
    """Assign, (optionally) clean, gather (in so many ``tasks``) and lay out.

    ``clean`` is a callable ``(cells_with_ri, recipes) -> cells`` that rewrites ``r``; it runs
    on long rows before the gather.
    """
    check_column_cap(groups, column_cap)
    assigned, recipes = assign_groups(cells, groups)
    if clean is not None and any(r is not None for r in recipes):
        assigned = clean(assigned, recipes)
    assigned = assigned.withColumn("r", F.coalesce("r", F.lit("")))
    records = gather(selection, assigned, sep, tasks)
    headers, cells_expr = layout_columns(groups, sep)
    reject = F.col("reject_k") if guard else F.lit(None).cast("int")
    out = records.select("resource_id", cells_expr.alias("cells"), reject.alias("reject_k"))
    return Layout(out, headers, groups, guard)
