"""Sinks that write a folder of independently valid parts with Spark's own writers.

Every sink takes the output folder as an argument and writes with ``mode('overwrite')`` so a
rerun after a failure rewrites the same output.  The caller orders rows (for example by
resource id, tombstones last); Spark keeps a global sort across part files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.reshape import Layout

# Options that keep cells exactly as they are: no trimming, '' stays '', quotes doubled.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def wide_with_headers(layout: Layout, order_by: list[str] | None = None) -> DataFrame:
    """Accepted records as columns named by the headers (headers may repeat)."""
    wide = layout.wide()
    if order_by:
        wide = wide.orderBy(*order_by)
    return wide.drop("resource_id").toDF(*layout.headers)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, quote_all: bool = False,
                    byte_order_mark: bool = False) -> None:
    """Write a CSV (or TSV with ``sep='\\t'``) folder with one header line per part.

    With ``byte_order_mark`` every part starts with the UTF-8 byte-order mark that some
    spreadsheet programs need to detect the encoding (it is written before the first header).
    """
    if byte_order_mark and header and df.columns:
        df = df.toDF("\ufeff" + df.columns[0], *df.columns[1:])
    opts = dict(CSV_OPTIONS, sep=sep, header=str(header).lower(), quoteAll=str(quote_all).lower())
    df.write.mode("overwrite").options(**opts).csv(path)


def read_delimited(spark, path: str, sep: str = ",") -> DataFrame:
    """Read back a folder written by :func:`write_delimited`, every cell as a string."""
    opts = dict(CSV_OPTIONS, sep=sep, header="true", multiLine="true", enforceSchema="true")
    return spark.read.options(**opts).csv(path)


def write_layout_csv(layout: Layout, path: str, sep: str = ",", quarantine: str | None = None) -> None:
    """Write a layout's accepted records in id order; rejected ones go to ``quarantine``."""
    write_delimited(wide_with_headers(layout, ["resource_id"]), path, sep)
    if quarantine is not None:
        layout.rejected().orderBy("resource_id").write.mode("overwrite").json(quarantine)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; every part file is valid on its own."""
    if df.columns == ["value"]:
        df.write.mode("overwrite").text(path)
    else:
        df.write.mode("overwrite").json(path)


def write_text_blocks(df: DataFrame, path: str, column: str = "block", order_by: str = "resource_id") -> None:
    """Write text blocks, each ending in a newline, in ``order_by`` order so the files hold them unchanged.

    The text writer adds a newline after every row, so each block is written without its
    own final newline.  Nothing is written for an empty input.
    """
    if df.isEmpty():
        return
    body = F.expr(f"substring(`{column}`, 1, length(`{column}`) - 1)")
    df.orderBy(order_by).select(body.alias("value")).write.mode("overwrite").text(path)


def geojson_collections(features: DataFrame, target_per_part: int = 50_000) -> DataFrame:
    """Pack feature JSON strings into ``FeatureCollection`` documents, one per bounded shard.

    ``features`` has ``(key, feature)`` with ``feature`` a JSON object string.  The number
    of shards follows the feature count so no shard holds more than ``target_per_part``
    features; an empty input gives one empty collection.
    """
    n = features.count()
    shards = max(1, math.ceil(n / target_per_part))
    if n == 0:
        return features.sparkSession.createDataFrame([('{"type":"FeatureCollection","features":[]}',)], "value string")
    keyed = features.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "key", "feature")
    grouped = keyed.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("key", "feature"))).alias("fs"))
    body = F.array_join(F.transform("fs", lambda x: x["feature"]), ",")
    return grouped.orderBy("shard").select(
        F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}")).alias("value"))


def feature_json(places: DataFrame) -> DataFrame:
    """GeoJSON point feature per place row of :func:`vellum.operators.places.place_features`."""
    props = F.struct(
        F.struct(F.col("place_key").cast("string").alias("id")).alias("provenance"),
        F.col("region").alias("Region"), F.col("name").alias("name"),
        F.col("record_ids").alias("o:id"), F.col("total").alias("total"))
    feat = F.struct(F.lit("Feature").alias("type"),
                    F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
                    props.alias("properties"))
    return places.select(F.col("place_key").alias("key"), F.to_json(feat).alias("feature"))


def write_geojson(places: DataFrame, path: str) -> None:
    """Write one ``FeatureCollection`` per part file."""
    geojson_collections(feature_json(places)).write.mode("overwrite").text(path)


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


# Fields that hold one value per record; the JSON table writes them as scalars.
SINGLE_VALUED_FIELDS = ("url", "resource_type", "o:resource_template", "o:resource_class", "o:owner",
                        "o:owner/o:email", "o:owner/o:id", "o:is_public", "o:is_open", "o:asset/o:id",
                        "o:asset/o:asset_url", "o:asset/o:filename", "operation")


def json_table_lines(values: DataFrame, id_field: str = "o:id",
                     single_valued: tuple[str, ...] = SINGLE_VALUED_FIELDS) -> DataFrame:
    """One JSON object per record from ``(resource_id, field, value_index, value)`` rows.

    ``o:id`` is written as a number, single-valued fields as a string, every other field as
    an array of strings in ``value_index`` order.  Returns ``(resource_id, value)``; sort by
    ``resource_id`` to write.
    """
    fields = values.filter(F.col("field") != id_field).groupBy("resource_id", "field").agg(
        F.sort_array(F.collect_list(F.struct("value_index", "value"))).alias("vs"))
    vals = F.transform("vs", lambda x: x["value"])
    as_json = F.when(F.col("field").isin(*single_valued), json_string(F.get(vals, 0)))
    member = F.concat(json_string(F.col("field")), F.lit(":"), F.coalesce(as_json, F.to_json(vals)))
    per_record = fields.select("resource_id", "field", member.alias("member")).groupBy("resource_id").agg(
        F.sort_array(F.collect_list(F.struct("field", "member"))).alias("ms"))
    ids = values.select("resource_id").distinct()
    j = ids.join(per_record, "resource_id", "left")
    members = F.coalesce(F.transform("ms", lambda x: x["member"]), F.array().cast("array<string>"))
    body = F.when(F.size(members) > 0, F.concat(F.lit(","), F.array_join(members, ","))).otherwise(F.lit(""))
    line = F.concat(F.lit('{"' + id_field + '":'), F.col("resource_id").cast("string"), body, F.lit("}"))
    return j.select("resource_id", line.alias("value"))


def json_document_lines(values: DataFrame) -> DataFrame:
    """One JSON document per record from stored values ``(resource_id, term, value_index, datatype, text,
    uri, linked_id, lang)``: ``o:id`` and, per term, its value objects with ``type``, ``@value``,
    ``@id``, ``value_resource_id`` and ``@language`` where not null.
    """
    obj = F.struct(F.col("datatype").alias("type"), F.col("text").alias("@value"), F.col("uri").alias("@id"),
                   F.col("linked_id").alias("value_resource_id"), F.col("lang").alias("@language"))
    per_term = values.groupBy("resource_id", "term").agg(
        F.sort_array(F.collect_list(F.struct("value_index", obj.alias("o")))).alias("vs"))
    per_record = per_term.groupBy("resource_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", F.transform("vs", lambda x: x["o"])))).alias("m"))
    line = F.concat(F.lit('{"o:id":'), F.col("resource_id").cast("string"), F.lit(","),
                    F.expr("substring(to_json(m), 2)"))
    return per_record.select("resource_id", line.alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(resource_id, value)`` lines ordered by record id; nothing for an empty input."""
    if lines.isEmpty():
        return
    lines.orderBy("resource_id").select("value").write.mode("overwrite").text(path)
