"""Build small catalogs for tests: every table written as Parquet with its declared schema."""

from __future__ import annotations

import datetime as dt

from vellum.sources.catalog import SCHEMAS

# A small vocabulary: (term_id, kind, vocabulary_id, prefix, namespace_uri, local_name, label).
TERMS = [
    (1, "property", 1, "dcterms", "http://purl.org/dc/terms/", "title", "Title"),
    (2, "property", 1, "dcterms", "http://purl.org/dc/terms/", "creator", "Creator"),
    (3, "property", 1, "dcterms", "http://purl.org/dc/terms/", "subject", "Subject"),
    (6, "property", 1, "dcterms", "http://purl.org/dc/terms/", "contributor", "contributor"),
    (7, "property", 1, "dcterms", "http://purl.org/dc/terms/", "date", "Date"),
    (10, "property", 1, "dcterms", "http://purl.org/dc/terms/", "identifier", "Identifier"),
    (14, "property", 1, "dcterms", "http://purl.org/dc/terms/", "coverage", "Coverage"),
    (28, "property", 4, "foaf", "http://xmlns.com/foaf/0.1/", "name", "name"),
    (1001, "class", 2, "dctype", "http://purl.org/dc/dcmitype/", "Text", "Text"),
]
TITLE, CREATOR, SUBJECT, CONTRIBUTOR, DATE, IDENTIFIER, COVERAGE, NAME = 1, 2, 3, 6, 7, 10, 14, 28

T0 = dt.datetime(2020, 1, 1)


def ts(day: int, second: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=day, seconds=second)


def resource(rid: int, rtype: str = "items", title: str | None = None, public: bool = True, created: int = 0,
             modified: int | None = None, thumbnail: int | None = None, primary_media: int | None = None,
             template: int | None = None, cls: int | None = None, owner: int | None = None):
    return (rid, rtype, title, template, cls, owner, public, rtype == "item_sets", thumbnail, primary_media,
            ts(created), None if modified is None else ts(modified))


def value(rid: int, prop: int, position: int, text: str | None = None, datatype: str = "literal",
          uri: str | None = None, linked: int | None = None, lang: str | None = None, public: bool = True):
    return (rid, prop, position, datatype, text, uri, linked, lang, public)


def event(eid: int, rid: int, op: str, day: int, rtype: str = "items", second: int = 0):
    return (eid, rtype, rid, op, None, ts(day, second))


def write_catalog(spark, folder: str, **tables) -> str:
    """Write every catalog table under ``folder``; tables not given are empty (terms default to :data:`TERMS`)."""
    tables.setdefault("terms", TERMS)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
