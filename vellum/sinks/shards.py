"""Shard writers: one packaged document per bounded group of rows.

Workbooks (``.ods``), text reports (``.odt``) and file archives (``.zip``) are ZIP
containers that Spark's writers cannot produce.  Rows are assigned to numbered shards, each
shard is packed by one task with ``applyInPandas`` using :mod:`zipfile`, and the task
returns one manifest row ``(shard, path, rows, bytes, missing)``.

The files are written when a writer is called, once; the manifest it returns is kept in the
checkpoint folder.  A folder that already holds shards is refused unless the run resumes, so
files of an earlier, larger run never mix with new ones.

Retries and restarts are safe: a shard's file name depends only on its number, the task
writes ``<name>.partial`` and renames it to ``<name>`` (an atomic replace), so a retried or
resumed task overwrites its own partial file and a finished name is always a whole file.
The output folder must be storage that every executor shares.
"""

from __future__ import annotations

import glob
import io
import os
import shutil
import zipfile
from collections.abc import Callable
from xml.sax.saxutils import escape as xml_escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint_dir

MANIFEST_SCHEMA = "shard long, path string, rows long, bytes long, missing long"

ODS_MIME = "application/vnd.oasis.opendocument.spreadsheet"
ODT_MIME = "application/vnd.oasis.opendocument.text"


def shard_name(out_dir: str, shard: int, ext: str) -> str:
    return os.path.join(out_dir, f"part-{shard:05d}{ext}")


def atomic_write(path: str, write: Callable[[io.BufferedWriter], tuple[int, int]]) -> tuple[int, int]:
    """Run ``write(fh)`` into ``<path>.partial``, then rename it to ``path``; returns ``write``'s result."""
    partial = path + ".partial"
    with open(partial, "wb") as fh:
        result = write(fh)
        fh.flush()
        os.fsync(fh.fileno())
    os.replace(partial, path)
    return result


def _opendocument(mime: str, content_xml: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(zipfile.ZipInfo("mimetype"), mime, compress_type=zipfile.ZIP_STORED)
        manifest = ('<?xml version="1.0" encoding="UTF-8"?>'
                    '<manifest:manifest xmlns:manifest="urn:oasis:names:tc:opendocument:xmlns:manifest:1.0" '
                    'manifest:version="1.2">'
                    f'<manifest:file-entry manifest:full-path="/" manifest:media-type="{mime}"/>'
                    '<manifest:file-entry manifest:full-path="content.xml" manifest:media-type="text/xml"/>'
                    '</manifest:manifest>')
        z.writestr("META-INF/manifest.xml", manifest, compress_type=zipfile.ZIP_DEFLATED)
        z.writestr("content.xml", content_xml, compress_type=zipfile.ZIP_DEFLATED)
    return buf.getvalue()


_NS = ('xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
       'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
       'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0" office:version="1.2"')


def workbook_bytes(headers: list[str], rows: list[list[str]]) -> bytes:
    """A one-sheet spreadsheet whose cells are all strings."""
    def row(cells):
        parts = []
        for c in cells:
            lines = "".join(f"<text:p>{xml_escape(line)}</text:p>" for line in (c or "").split("\n"))
            parts.append(f'<table:table-cell office:value-type="string">{lines}</table:table-cell>')
        return "<table:table-row>" + "".join(parts) + "</table:table-row>"
    body = row(headers) + "".join(row(r) for r in rows)
    content = (f'<?xml version="1.0" encoding="UTF-8"?><office:document-content {_NS}><office:body>'
               f'<office:spreadsheet><table:table table:name="Export">{body}</table:table>'
               '</office:spreadsheet></office:body></office:document-content>')
    return _opendocument(ODS_MIME, content)


def report_bytes(paragraphs: list[tuple[str, str]]) -> bytes:
    """A text document of ``(kind, text)`` paragraphs: kind ``heading``, ``value`` or ``separator``."""
    parts = []
    for kind, text in paragraphs:
        if kind == "heading":
            parts.append(f'<text:h text:outline-level="2">{xml_escape(text)}</text:h>')
        else:
            parts.append(f"<text:p>{xml_escape(text)}</text:p>")
    content = (f'<?xml version="1.0" encoding="UTF-8"?><office:document-content {_NS}><office:body>'
               f'<office:text>{"".join(parts)}</office:text></office:body></office:document-content>')
    return _opendocument(ODT_MIME, content)


def write_shards(df: DataFrame, shard_col: str, out_dir: str, ext: str,
                 pack: Callable[[pd.DataFrame, io.BufferedWriter], tuple[int, int]],
                 skip_existing: bool = False) -> DataFrame:
    """Pack each shard of ``df`` with ``pack(pdf, fh) -> (rows, missing)`` into its file; returns the manifest.

    A shard holds a bounded number of rows (the caller numbers them), so one task handles
    one shard.  With ``skip_existing`` a shard whose final file already exists is not
    rewritten (resume after a stop); its manifest row reports ``missing`` as -1.
    """
    if not skip_existing and glob.glob(os.path.join(glob.escape(out_dir), f"part-*{ext}")):
        raise FileExistsError(f"{out_dir} already holds {ext} files of an earlier run")
    checkpoint_dir(df.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf[shard_col].iloc[0])
        path = shard_name(out_dir, shard, ext)
        if skip_existing and os.path.exists(path):
            return pd.DataFrame([{"shard": shard, "path": path, "rows": len(pdf), "bytes": os.path.getsize(path),
                                  "missing": -1}])
        os.makedirs(out_dir, exist_ok=True)
        rows, missing = atomic_write(path, lambda fh: pack(pdf, fh))
        return pd.DataFrame([{"shard": shard, "path": path, "rows": rows, "bytes": os.path.getsize(path),
                              "missing": missing}])

    return df.groupBy(shard_col).applyInPandas(run, MANIFEST_SCHEMA).checkpoint(eager=True)


def shard_by_rank(df: DataFrame, rank_col: str, per_shard: int) -> DataFrame:
    """Shard number from a 1-based gap-free rank: consecutive runs of ``per_shard`` rows."""
    return df.withColumn("shard", F.floor((F.col(rank_col) - 1) / per_shard).cast("long") + 1)


def write_workbooks(wide: DataFrame, headers: list[str], out_dir: str, rows_per_book: int = 10_000,
                    rank_col: str = "rank") -> DataFrame:
    """Write ``wide`` (``rank, c1..cn``) as numbered workbooks of up to ``rows_per_book`` rows."""
    cols = [f"c{i + 1}" for i in range(len(headers))]

    def pack(pdf, fh):
        pdf = pdf.sort_values(rank_col)
        rows = pdf[cols].fillna("").astype(str).values.tolist()
        fh.write(workbook_bytes(headers, rows))
        return len(rows), 0

    return write_shards(shard_by_rank(wide, rank_col, rows_per_book), "shard", out_dir, ".ods", pack)


def write_reports(paragraphs: DataFrame, out_dir: str, records_per_doc: int = 1_000) -> DataFrame:
    """Write report paragraphs (``rank, seq, kind, text``) as numbered documents."""
    def pack(pdf, fh):
        pdf = pdf.sort_values(["rank", "seq"])
        fh.write(report_bytes(list(zip(pdf["kind"], pdf["text"]))))
        return int(pdf["rank"].nunique()), 0

    return write_shards(shard_by_rank(paragraphs, "rank", records_per_doc), "shard", out_dir, ".odt", pack)


def write_archives(plan: DataFrame, files_root: str, out_dir: str, skip_existing: bool = False) -> DataFrame:
    """Pack files into numbered ZIP archives following a plan (``archive, rank, path``).

    Each file is read from ``files_root/path`` and streamed into the archive under ``path``
    (files are never held in memory whole); unreadable files are skipped and counted as
    missing.
    """
    def pack(pdf, fh):
        pdf = pdf.sort_values("rank")
        stored = missing = 0
        with zipfile.ZipFile(fh, "w", compression=zipfile.ZIP_DEFLATED, allowZip64=True) as z:
            for rel in pdf["path"]:
                src = os.path.join(files_root, rel)
                try:
                    source = open(src, "rb")
                except OSError:
                    missing += 1
                    continue
                with source, z.open(rel, "w", force_zip64=True) as target:
                    shutil.copyfileobj(source, target, 1 << 20)
                stored += 1
        return stored, missing

    return write_shards(plan.withColumnRenamed("archive", "shard"), "shard", out_dir, ".zip", pack, skip_existing)
