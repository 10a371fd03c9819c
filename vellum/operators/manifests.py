"""File manifests: the storage paths an export bundles for one file format.

Paths are relative to the file store: ``original/<storage_id>.<ext>`` for originals,
``<size>/<storage_id>.jpg`` for thumbnails (large, medium, square) and
``asset/<storage_id>.<ext>`` for attached thumbnail assets.  Manifests are ranked with the
distributed numbering (buckets on a prefix of the storage id), never a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.numbering import number_rows
from vellum.sources.catalog import Catalog

FORMATS = ("original", "large", "medium", "square")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def media_path(fmt: str) -> Column:
    """Where the file store keeps a media row's file for a format; null if it has none."""
    stored = _nonempty(F.col("storage_id")) & _nonempty(F.col("extension"))
    if fmt == "original":
        path = F.concat(F.lit("original/"), F.col("storage_id"), F.lit("."), F.col("extension"))
        return F.when(stored & F.col("has_original"), path)
    return F.when(stored & F.col("has_thumbnails"), F.concat(F.lit(f"{fmt}/"), F.col("storage_id"), F.lit(".jpg")))


def named_files(catalog: Catalog) -> DataFrame:
    """Every path that a media row or an asset names, in all formats: ``(path, named_by)``, with repeats."""
    media = catalog.media.select(F.col("media_id").alias("named_by"), F.explode(F.array(*map(media_path, FORMATS))).alias("path"))
    assets = catalog.assets.select(F.col("asset_id").alias("named_by"),
                                   F.concat(F.lit("asset/"), "storage_id", F.lit("."), "extension").alias("path"))
    return media.unionByName(assets).filter(F.col("path").isNotNull())


def audit_store(catalog: Catalog) -> DataFrame:
    """Paths at fault in the file store: ``(path, problem, named_by)``.

    A named file is ``missing`` or ``unreadable``, a stored file that nothing names an ``orphan``.
    Named and stored paths are brought together by one aggregation instead of a full outer join,
    so a path named by very many rows is combined before the shuffle.
    """
    named = named_files(catalog).select("path", "named_by", F.lit(None).cast("boolean").alias("readable"))
    stored = catalog.stored_files.select("path", F.lit(None).cast("bigint").alias("named_by"),
                                         F.col("content").isNotNull().alias("readable"))
    paths = named.unionByName(stored).groupBy("path").agg(F.min("named_by").alias("named_by"), F.max("readable").alias("readable"))
    problem = (F.when(F.col("named_by").isNull(), "orphan").when(F.col("readable").isNull(), "missing")
               .when(~F.col("readable"), "unreadable"))
    return paths.select("path", problem.alias("problem"), "named_by").filter(F.col("problem").isNotNull())


def media_paths(catalog: Catalog, fmt: str) -> DataFrame:
    """``(media_id, item_id, storage_id, path)`` of every media file available in ``fmt``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    m = catalog.media.filter(_nonempty(F.col("storage_id")) & _nonempty(F.col("extension")))
    if fmt == "original":
        m = m.filter(F.col("has_original"))
        path = F.concat(F.lit("original/"), F.col("storage_id"), F.lit("."), F.col("extension"))
    else:
        m = m.filter(F.col("has_thumbnails"))
        path = F.concat(F.lit(f"{fmt}/"), F.col("storage_id"), F.lit(".jpg"))
    return m.select("media_id", "item_id", "storage_id", path.alias("path"))


# Storage ids are hashes: their first characters split the manifest into order-consistent
# buckets of bounded size (16**5 buckets of hexadecimal ids).
BUCKET_PREFIX = 5


def rank_paths(df: DataFrame, extra: list[str]) -> DataFrame:
    """Number distinct paths 1..n by storage id, then path."""
    buckets = [F.substring(F.col("storage_id"), 1, BUCKET_PREFIX)]
    ranked = number_rows(df, [F.col("storage_id"), F.col("path")], buckets, "rank")
    return ranked.select("rank", "path", *extra)


def media_manifest(catalog: Catalog, selection: DataFrame, fmt: str = "original", by: str = "items") -> DataFrame:
    """Paths of the selected items' (or media's) files for one format: ``(rank, path, media_id)``."""
    m = media_paths(catalog, fmt)
    key = "item_id" if by == "items" else "media_id"
    m = m.join(selection.select(F.col("resource_id").alias(key)), key, "left_semi")
    per_path = m.groupBy("path").agg(F.min("storage_id").alias("storage_id"), F.min("media_id").alias("media_id"))
    return rank_paths(per_path, ["media_id"])


def asset_paths(catalog: Catalog, selection: DataFrame) -> DataFrame:
    """``(resource_id, storage_id, path)`` of assets attached to selected records."""
    a = catalog.assets.select(F.col("asset_id").alias("thumbnail_id"), "storage_id", "extension")
    r = (catalog.resources.filter(F.col("thumbnail_id").isNotNull()).select("resource_id", "thumbnail_id")
         .join(selection.select("resource_id"), "resource_id", "left_semi"))
    j = r.join(a, "thumbnail_id")
    return j.select("resource_id", "storage_id",
                    F.concat(F.lit("asset/"), F.col("storage_id"), F.lit("."), F.col("extension")).alias("path"))


def asset_manifest(catalog: Catalog, selection: DataFrame) -> DataFrame:
    """Paths of attached thumbnail assets: ``(rank, path, resource_id)`` (smallest citing record)."""
    per_path = asset_paths(catalog, selection).groupBy("path").agg(
        F.min("storage_id").alias("storage_id"), F.min("resource_id").alias("resource_id"))
    return rank_paths(per_path, ["resource_id"])


def cover_manifest(catalog: Catalog, selection: DataFrame, size: str = "original") -> DataFrame:
    """One cover file per record: its asset, else its media files for ``size``; the greatest path wins."""
    assets = asset_paths(catalog, selection).select("resource_id", "path")
    media = (media_paths(catalog, size).select(F.col("item_id").alias("resource_id"), "path")
             .join(selection.select("resource_id"), "resource_id", "left_semi")
             .join(assets.select("resource_id"), "resource_id", "left_anti"))
    return assets.unionByName(media).groupBy("resource_id").agg(F.max("path").alias("path"))
