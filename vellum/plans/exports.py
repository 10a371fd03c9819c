"""Complete exports composed from the operators.

An export is: a selection, a resolved field list (small collect of term names), cells,
optional cleaning, and one layout.  The result is a :class:`~vellum.operators.reshape.Layout`
whose ``long()`` form is ``(resource_id, column_index, header, cell)`` and whose ``wide()``
form feeds the sinks.  Only field names, widths and facet combinations reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.clean import Recipe
from vellum.functions.render import RenderOptions
from vellum.operators import discover
from vellum.operators.cells import field_cells
from vellum.operators.clean import clean_cells
from vellum.operators.reshape import DEFAULT_SEPARATOR, Group, Layout, assign_groups, gather, group_values, lay_out
from vellum.operators.select import records_of_type
from vellum.sources.catalog import Catalog


def is_property_field(name: str) -> bool:
    """Property fields hold a colon and are not system (``o:``) or annotation (``oa:``) fields."""
    return ":" in name and not name.startswith("o:") and not name.startswith("oa:")


@dataclass
class ExportSpec:
    """What an export lays out.

    * ``fields``: ordered field names (see :func:`vellum.operators.discover.resolve_fields`).
    * ``merge``: ordered ``{label: [source fields]}``; labels come first and replace sources.
    * ``recipes``: ``{field or label: Recipe}`` applied to that column.
    * ``variants``: ``{field: [(name, Recipe), ...]}``: extra ``field [name]`` columns.
    * ``layout``: ``joined``, ``first`` or ``spread``; ``facets`` splits property columns by
      any of ``lang``, ``datatype``, ``private``.
    * ``headers``: ``{field: header}`` for display (labels, custom names).
    * ``formats``: ``{field: RenderOptions}``: link and URI formats of single property fields; others
      use ``render``.
    * ``narrow``: the selection has few of the catalog's records; values are then reduced to it
      before links are looked up and values are laid out.
    """

    fields: list[str]
    merge: dict[str, list[str]] = field(default_factory=dict)
    recipes: dict[str, Recipe] = field(default_factory=dict)
    variants: dict[str, list[tuple[str, Recipe]]] = field(default_factory=dict)
    layout: str = "joined"
    facets: tuple[str, ...] = ()
    headers: dict[str, str] = field(default_factory=dict)
    separator: str = DEFAULT_SEPARATOR
    render: RenderOptions = field(default_factory=RenderOptions)
    guard: bool = True
    column_cap: int | None = None
    narrow: bool = False
    formats: dict[str, RenderOptions] = field(default_factory=dict)


def facet_suffix(lang: str, datatype: str, private: bool, facets: tuple[str, ...]) -> str:
    s = ""
    if "lang" in facets and lang:
        s += f" @{lang}"
    if "datatype" in facets:
        s += f" ^^{datatype}"
    if "private" in facets and private:
        s += " [private]"
    return s


def plan_groups(catalog: Catalog, selection: DataFrame, spec: ExportSpec) -> list[Group]:
    """Turn a spec into output groups; measures widths or facet combinations when needed."""
    fields = list(spec.fields)
    groups: list[Group] = []
    merged_sources: set[str] = set()
    for label, sources in spec.merge.items():
        if any(s in fields for s in sources):
            groups.append(Group(label, list(sources), spec.recipes.get(label)))
            merged_sources.update(sources)
    rest = [f for f in fields if f not in merged_sources and f not in spec.merge]

    widths: dict[str, int] = {}
    combos: dict[str, list] = {}
    props = [f for f in rest if is_property_field(f)]
    if props and spec.facets:
        fw = discover.facet_widths(catalog, selection, spec.facets, spec.render.public_only)
        for r in fw.filter(F.col("term").isin(*props)).collect():
            combos.setdefault(r.term, []).append(r)
        for term in combos:
            combos[term].sort(key=lambda r: r.first_seen)
    elif props and spec.layout == "spread":
        cw = discover.column_widths(catalog, selection, spec.render.public_only)
        widths = {r.term: int(r.width) for r in cw.filter(F.col("term").isin(*props)).collect()}

    for f in rest:
        header = spec.headers.get(f, f)
        recipe = spec.recipes.get(f)
        if is_property_field(f) and spec.facets:
            found = combos.get(f, [])
            if not found:
                groups.append(Group(header, [f], recipe))
            for r in found:
                base = header + facet_suffix(r.lang, r.datatype, r.private, spec.facets)
                w = int(r.width) if spec.layout == "spread" else 1
                heads = [f"{base} [{i + 1}]" for i in range(w)] if w > 1 else [base]
                mode = "spread" if spec.layout == "spread" else ("first" if spec.layout == "first" else "joined")
                groups.append(Group(base, [f], recipe, mode, w, facet=(r.lang, r.datatype, bool(r.private)),
                                    headers=heads, facet_dims=tuple(spec.facets)))
        elif is_property_field(f) and spec.layout == "spread":
            groups.append(Group(header, [f], recipe, "spread", max(1, widths.get(f, 1))))
        else:
            mode = "first" if spec.layout == "first" else "joined"
            groups.append(Group(header, [f], recipe, mode))
        for name, variant in spec.variants.get(f, []):
            groups.append(Group(f"{header} [{name}]", [f], variant, "first" if spec.layout == "first" else "joined"))
    return groups


def build_layout(catalog: Catalog, selection: DataFrame, spec: ExportSpec) -> Layout:
    """Run a spec over a selection."""
    groups = plan_groups(catalog, selection, spec)
    needed = list(dict.fromkeys(s for g in groups for s in g.sources))
    cells = field_cells(catalog, selection, needed, spec.render, spec.narrow, spec.formats)

    def clean(df, recipes):
        return clean_cells(catalog, df, recipes, value="r", recipe_col="ri")

    return lay_out(selection, cells, groups, spec.separator, spec.guard, clean, spec.column_cap,
                   catalog.value_tasks)


@dataclass
class TypeTables:
    """A table for each record type, all laid out in one pass over the values.

    ``records`` has ``resource_type`` besides the columns of a layout's records; ``fields`` are the
    columns of each type, in order.
    """

    records: DataFrame
    fields: dict[str, list[str]]

    def layout(self, resource_type: str) -> Layout:
        """The table of one type."""
        names = self.fields[resource_type]
        records = self.records.filter(F.col("resource_type") == resource_type).drop("resource_type")
        return Layout(records, names, [Group(name, [name]) for name in names])

    def long(self) -> DataFrame:
        """The accepted records' cells: ``(resource_type, resource_id, column_index, header, cell)``."""
        names = by_type({name: F.array(*map(F.lit, fields)) for name, fields in self.fields.items()})
        cells = self.records.filter("reject_k IS NULL").select("resource_type", "resource_id", F.posexplode("cells").alias("pos", "cell"))
        return cells.select("resource_type", "resource_id", (F.col("pos") + 1).alias("column_index"), F.get(names, F.col("pos")).alias("header"), "cell")


def by_type(choices: dict[str, Column]) -> Column:
    """The choice for a row's ``resource_type``."""
    return F.coalesce(*(F.when(F.col("resource_type") == name, choice) for name, choice in choices.items()))


def tables_by_type(catalog: Catalog, fields: dict[str, list[str]], render: RenderOptions = RenderOptions(),
                   separator: str = DEFAULT_SEPARATOR) -> TypeTables:
    """Lay out all records of several types, each with its own ``fields``, their values joined by ``separator``.

    The values are read and shuffled once for all types.  A record is rejected for values in the
    columns of its type only.
    """
    selection = catalog.resources.filter(F.col("resource_type").isin(*fields)).select("resource_id", "resource_type")
    names = list(dict.fromkeys(name for own in fields.values() for name in own))
    assigned, _ = assign_groups(field_cells(catalog, selection, names, render), [Group(name, [name]) for name in names])
    gathered = gather(selection, assigned.withColumn("r", F.coalesce("r", F.lit(""))), separator, catalog.value_tasks, ("resource_type",))
    place = {name: k for k, name in enumerate(names)}
    own = by_type({name: F.array(*(F.lit(place[column]) for column in columns)) for name, columns in fields.items()})
    columns = gathered.select("resource_type", "resource_id", F.transform(own, group_values).alias("columns"))
    offending = F.transform("columns", lambda values: F.exists(values, lambda value: F.contains(value, F.lit(separator))))
    first = F.nullif(F.array_position(offending, F.lit(True)), F.lit(0)) - 1
    return TypeTables(columns.select("resource_type", "resource_id", F.transform("columns", lambda values: F.array_join(values, separator)).alias("cells"),
                                     first.cast("int").alias("reject_k")), fields)


def used_property_fields(catalog: Catalog, selection: DataFrame, bound: str | None = "properties_max_5000",
                         public_only: bool = False) -> list[str]:
    """Property terms for a default export: size-bounded (or all used) terms in vocabulary order."""
    if bound:
        df = discover.properties_by_size(catalog, selection, [bound], public_only)
    else:
        df = discover.used_properties(catalog, selection, public_only)
    return [r.term for r in df.orderBy("ord").collect()]


def csv_layout(catalog: Catalog, selection: DataFrame, separator: str = DEFAULT_SEPARATOR,
               render: RenderOptions = RenderOptions(), bound: str | None = "properties_max_5000",
               lead: tuple[str, ...] = ("o:id",), **spec_args) -> Layout:
    """The standard spreadsheet export: lead fields, then the size-bounded property terms."""
    props = used_property_fields(catalog, selection, bound, render.public_only)
    spec = ExportSpec(fields=[*lead, *props], separator=separator, render=render, **spec_args)
    return build_layout(catalog, selection, spec)


def items(catalog: Catalog, resource_type: str = "items") -> DataFrame:
    return records_of_type(catalog, resource_type)


def separator_rejects(catalog: Catalog, selection: DataFrame, fields: list[str], separator: str = DEFAULT_SEPARATOR,
                      render: RenderOptions = RenderOptions()) -> DataFrame:
    """Selected records with a rendered value of ``fields`` that contains ``separator``: ``(resource_id)``.

    The same records a layout rejects, found without laying records out: only the values
    are rendered and filtered, so counting rejects costs one scan and one small shuffle.
    """
    cells = field_cells(catalog, selection, fields, render)
    bad = cells.filter(F.contains(F.coalesce("r", F.lit("")), F.lit(separator))).select("resource_id").distinct()
    return bad.join(selection.select("resource_id"), "resource_id", "left_semi")
