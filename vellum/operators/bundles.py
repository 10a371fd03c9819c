"""File bundles: the files of a manifest packed into numbered ZIP archives.

Archives are planned by size: files are taken in manifest order, and a running total of their
sizes decides where the next archive starts, so no archive holds much more than the limit however
many files there are.  The plan's rows then meet the file store, and every task packs the archives
it received one after the other from a stream of files; it holds one archive at a time.

Files that are missing or cannot be read are skipped and named in ``skipped``.  An archive
without any readable file is null.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.numbering import id_bucket, number_rows, running_total
from vellum.sources.catalog import Catalog

ARCHIVE_BYTES = 64 * 2**20
#: What a file takes in an archive besides its content; also bounds the number of empty files.
ENTRY_BYTES = 200

BUNDLE_SCHEMA = "bundle string, files bigint, bytes bigint, skipped array<string>, archive binary"


def plan_bundles(catalog: Catalog, manifest: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Assign the files of a manifest (``rank``, ``path``) to archives numbered from 1: ``(number, rank, path)``."""
    sizes = catalog.stored_files.select("path", F.octet_length("content").alias("size"))
    sized = manifest.select("rank", "path").join(sizes, "path", "left")
    size = F.coalesce("size", F.lit(0)) + ENTRY_BYTES
    placed = running_total(sized, size, [F.col("rank")], [id_bucket("rank")], "before")
    placed = placed.select("rank", "path", F.floor(F.col("before") / archive_bytes).alias("part"))
    # A file larger than the limit leaves parts without files; numbers have no gaps.
    parts = number_rows(placed.select("part").distinct(), [F.col("part")], [id_bucket("part")], "number")
    return placed.join(parts, "part").select(F.col("number").cast("int"), "rank", "path")


def zip_files(files: Iterator[tuple[str, str | None]]) -> tuple[int, int, list[str], bytes | None]:
    """Pack (path, content) into an archive: files and bytes in it, the paths skipped, and the archive itself."""
    buffer, count, size, skipped = io.BytesIO(), 0, 0, []
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, content in files:
            if content is None:
                skipped.append(path)
                continue
            # A fixed date in each entry makes a repeated run write the same bytes.
            data = content.encode()
            archive.writestr(zipfile.ZipInfo(path), data, zipfile.ZIP_DEFLATED)
            count, size = count + 1, size + len(data)
    return count, size, skipped, buffer.getvalue() if count else None


def pack_bundles(catalog: Catalog, plan: DataFrame, keys: list[str]) -> DataFrame:
    """Pack planned files (``keys``, ``rank``, ``path``) into one archive for each value of ``keys``.

    Returns ``keys`` and ``files``, ``bytes``, ``skipped`` and ``archive``.
    """
    bundle = F.to_json(F.struct(*keys))
    stored = catalog.stored_files.select("path", "content")
    files = plan.select(bundle.alias("bundle"), "rank", "path").join(stored, "path", "left")
    ordered = files.repartition("bundle").sortWithinPartitions("bundle", "rank")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["bundle"], batch["path"], batch["content"]))
        for name, members in groupby(rows, key=lambda row: row[0]):
            packed = zip_files((path, content) for _, path, content in members)
            yield pd.DataFrame([(name, *packed)], columns=["bundle", "files", "bytes", "skipped", "archive"])

    packed = ordered.select("bundle", "path", "content").mapInPandas(pack, BUNDLE_SCHEMA)
    types = ", ".join(f"{name} {plan.schema[name].dataType.simpleString()}" for name in keys)
    return packed.select(F.from_json("bundle", types).alias("key"), "files", "bytes", "skipped", "archive").select(
        "key.*", "files", "bytes", "skipped", "archive")


def resume_bundles(catalog: Catalog) -> DataFrame:
    """The final archives of all stopped packing runs: ``(run_id, format, number, kept, files, bytes, skipped, archive)``.

    What a run planned when it began decides, not today's catalog, so no file moves to another
    archive.  Finished archives are kept as they are: their ``files`` are those planned, and the
    columns that only packing tells are null.  Partial and planned ones are packed from their saved paths.
    """
    stopped = catalog.runs.filter(F.col("status") == "stopped").select("run_id")
    saved = catalog.archives.join(stopped, "run_id", "left_semi")
    finished = F.col("state") == "finished"
    keys = ["run_id", "format", "number"]
    kept = saved.filter(finished).select(
        *keys, F.lit(True).alias("kept"), F.size("paths").cast("bigint").alias("files"), F.lit(None).cast("bigint").alias("bytes"),
        F.lit(None).cast("array<string>").alias("skipped"), F.lit(None).cast("binary").alias("archive"))
    plan = saved.filter(~finished).select(*keys, F.posexplode("paths").alias("rank", "path"))
    packed = pack_bundles(catalog, plan, keys).select(*keys, F.lit(False).alias("kept"), "files", "bytes", "skipped", "archive")
    return kept.unionByName(packed)
