"""Cleaning job over long value rows, including the code-table recode.

Cleaning runs on long rows (one per value), before values are gathered per record, because
Unicode normalisation is a vectorised UDF that cannot run inside array lambdas.  Each row
carries the index of its recipe; rows of different recipes are cleaned in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import text as tx
from vellum.functions.clean import Recipe, skip_empty
from vellum.sources.catalog import Catalog


def known_tables(catalog: Catalog) -> set[int]:
    """Ids of the code tables (a fixed dictionary)."""
    return {r.table_id for r in catalog.code_tables.select("table_id").distinct().collect()}


def code_lookup(catalog: Catalog, table_id: int, mode: str = "label", strict: bool = False) -> DataFrame:
    """One row per lookup key of a code table: ``(_rk, _rv)``.

    ``label`` maps codes to labels, ``code`` labels to codes, ``both`` tries code to label
    first, then label to code.  Keys are folded (lower case, no diacritics) unless strict;
    among entries with the same key the lowest position wins.
    """
    t = catalog.code_tables.filter(F.col("table_id") == table_id)

    def key(c: str) -> Column:
        return F.col(c) if strict else tx.fold_key(F.col(c))

    parts = []
    if mode in ("label", "both"):
        parts.append(t.select(key("code").alias("_rk"), F.col("label").alias("_rv"), F.lit(0).alias("prio"), "position"))
    if mode in ("code", "both"):
        parts.append(t.select(key("label").alias("_rk"), F.col("code").alias("_rv"), F.lit(1).alias("prio"), "position"))
    if not parts:
        raise ValueError(f"unknown table mode {mode!r}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("_rk").agg(F.min_by("_rv", F.struct("prio", "position")).alias("_rv"))


def recode_value(catalog: Catalog, df: DataFrame, value: str, recipe: Recipe, out: str) -> DataFrame:
    """Add ``out`` = the recode of column ``value`` through ``recipe``'s table (see :func:`code_lookup`)."""
    return clean_cells(catalog, df.withColumn("_ri", F.lit(0)), [recipe], value=value, out=out,
                       recipe_col="_ri", skip=False).drop("_ri")


def clean_cells(catalog: Catalog, cells: DataFrame, recipes: list[Recipe | None], value: str = "r",
                out: str | None = None, recipe_col: str = "ri", skip: bool = True) -> DataFrame:
    """Clean column ``value`` of every row with ``recipes[row[recipe_col]]``.

    Rows whose recipe index is null or points at ``None`` keep their value.  Recodes join a
    broadcast lookup built from the (fixed) code tables; a table id that does not exist
    passes values through unchanged.
    """
    out = out or value
    ri = F.col(recipe_col)
    v = F.col(value)
    active = [(i, r) for i, r in enumerate(recipes) if r is not None and not r.is_empty]
    if not active:
        return cells.withColumn(out, v)
    tables = known_tables(catalog) if any(r.table is not None for _, r in active) else set()

    def per_recipe(build) -> Column:
        expr = None
        for i, r in active:
            e = build(i, r)
            expr = F.when(ri == i, e) if expr is None else expr.when(ri == i, e)
        return expr.otherwise(v)

    # Each recipe's chain only sees its own rows; others get null, so UDF steps skip them.
    pre = per_recipe(lambda i, r: r.before_table(F.when(ri == i, v)))
    df = cells.withColumn("_pre", pre)
    table_recipes = [(i, r) for i, r in active if r.table is not None and r.table in tables]
    if table_recipes:
        key = None
        for i, r in table_recipes:
            k = r.table_key(F.when(ri == i, F.col("_pre")))
            key = F.when(ri == i, k) if key is None else key.when(ri == i, k)
        df = df.withColumn("_rk", key)
        lookups = [code_lookup(catalog, r.table, r.table_mode, r.table_strict).withColumn("_li", F.lit(i))
                   for i, r in table_recipes]
        lookup = lookups[0]
        for extra in lookups[1:]:
            lookup = lookup.unionByName(extra)
        df = df.join(catalog.bounded("code_tables", lookup),
                     (df["_rk"] == lookup["_rk"]) & (ri == lookup["_li"]), "left").drop(lookup["_rk"])
        stripped = tx.php_trim(tx.strip_tags(F.coalesce(F.col("_pre"), F.lit(""))))
        recoded = None
        for i, r in table_recipes:
            hit = stripped if r.table_keep_original else F.when(F.length(stripped) > 0, F.coalesce("_rv", F.lit("")))
            hit = F.coalesce(hit, F.lit(""))
            recoded = F.when(ri == i, hit) if recoded is None else recoded.when(ri == i, hit)
        df = df.withColumn("_pre", recoded.otherwise(F.col("_pre"))).drop("_rk", "_rv", "_li")
    post = per_recipe(lambda i, r: r.after_table(F.col("_pre")))
    cleaned = skip_empty(v, post) if skip else post
    return df.withColumn(out, cleaned).drop("_pre")
