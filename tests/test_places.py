"""Places: the gazetteer and map features against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from tests import sqlcheck
from vellum.plans import jobs

NS = {"rdf": "https://vocab.example.org/rdf#", "gn": "https://places.example.net/ontology#",
      "wgs84_pos": "https://vocab.example.org/geo#"}
XML_LANG = "{http://www.w3.org/XML/1998/namespace}lang"
TRIM = " \t\n\r\x00\x0b"


def gazetteer(folder: str, language: str | None) -> dict[int, tuple]:
    """place_id -> (uri, lat, lon, name, country_uri), parsed strictly; unparsable documents are left out."""
    rows = duckdb.sql(f"select place_id, uri, rdf from read_parquet('{folder}/place_documents.parquet')").fetchall()
    out = {}
    for pid, uri, rdf in rows:
        try:
            feat = ET.fromstring(rdf.encode()).find("gn:Feature", NS)
        except ET.ParseError:
            continue
        if feat is None:
            continue

        def first(tag, lang=None):
            for e in feat.findall(tag, NS):
                if lang is None or e.get(XML_LANG) == lang:
                    v = (e.text or "").strip(TRIM)
                    return v or None
            return None

        def number(tag):
            e = feat.find(tag, NS)
            try:
                return float((e.text or "").strip(TRIM)) if e is not None else None
            except ValueError:
                return None

        names = ([first("gn:officialName", language), first("gn:alternateName", language)] if language else [])
        names += [first("gn:name"), first("gn:shortName"), first("gn:officialName"), first("gn:alternateName")]
        parent = feat.find("gn:parentCountry", NS)
        country = parent.get("{https://vocab.example.org/rdf#}resource") if parent is not None else None
        out[pid] = (uri, number("wgs84_pos:lat"), number("wgs84_pos:long"), next((n for n in names if n), None), country)
    return out


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_gazetteer_matches_strict_parse(spark, data_dir, catalog):
    folder = os.path.join(data_dir, catalog)
    parsed = gazetteer(folder, "en")
    name_of = {}
    for uri, _, _, name, _ in parsed.values():
        name_of.setdefault(uri, name)
    expected = [(pid, lat, lon, name, cu, name_of.get(cu) if cu else None)
                for pid, (uri, lat, lon, name, cu) in parsed.items() if lat is not None and lon is not None]
    got = sqlcheck.rows_of_spark(jobs.build_gazetteer(spark, folder))
    problems = sqlcheck.diff(got, [tuple(sqlcheck._norm(x) for x in r) for r in expected])
    assert not problems, problems


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_place_features_match_plain_python(spark, data_dir, catalog):
    check_place_features(spark, os.path.join(data_dir, catalog))


def check_place_features(spark, folder):
    items = {r[0] for r in duckdb.sql(
        f"select resource_id from read_parquet('{folder}/resources.parquet') where resource_type = 'items'").fetchall()}
    values = duckdb.sql(f"""select resource_id, position, text, uri from read_parquet('{folder}/property_values.parquet')
                            where datatype in ('place', 'valuesuggest:geonames:geonames')""").fetchall()
    cited: dict[int, set] = {}
    inline: dict[int, tuple] = {}
    for rid, pos, text, uri in values:
        if rid not in items or uri is None or not re.match(r"(?i)^https?://[^/?#]+/", uri):
            continue
        keys = re.findall(r"/([0-9]+)", uri)
        if not keys:
            continue
        key = int(keys[-1])
        cited.setdefault(key, set()).add(rid)
        try:
            d = json.loads(text) if text else None
        except ValueError:
            d = None
        ok = isinstance(d, dict) and all(isinstance(d.get(k), (int, float)) and not isinstance(d.get(k), bool)
                                         for k in ("latitude", "longitude"))
        if ok and (key not in inline or (rid, pos) < inline[key][0]):
            inline[key] = ((rid, pos), d)
    gaz = gazetteer(folder, None)
    by_uri = {}
    for uri, _, _, name, _ in gaz.values():
        by_uri.setdefault(uri, name)
    expected = []
    for key, rids in cited.items():
        if key in inline:
            d = inline[key][1]
            country = d["country"].strip(TRIM) if d.get("country") is not None else d.get("toponym")
            row = (key, float(d["longitude"]), float(d["latitude"]), d.get("toponym"), country)
        elif key in gaz and gaz[key][1] is not None and gaz[key][2] is not None:
            uri, lat, lon, name, cu = gaz[key]
            row = (key, lon, lat, name, (by_uri.get(cu) if cu else None) or name)
        else:
            continue
        expected.append(row + (tuple(sorted(rids)), None))
    got = sqlcheck.rows_of_spark(jobs.place_features(spark, folder))
    problems = sqlcheck.diff(got, [tuple(sqlcheck._norm(x) for x in r) for r in expected])
    assert not problems, problems
