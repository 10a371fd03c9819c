"""Catalog tables, read with declared schemas.

A catalog is a folder holding one Parquet dataset per table.  Every table is read with the
schema below, so a type drift in the files fails loudly instead of silently changing a join.
Tables marked *fixed* are dictionaries whose size does not grow with the catalog (the
vocabulary, templates, users, code tables, gazetteer, run log).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "resources": (
        "resource_id bigint, resource_type string, title string, template_id bigint, class_id bigint,"
        " owner_id bigint, is_public boolean, is_open boolean, thumbnail_id bigint,"
        " primary_media_id bigint, created timestamp, modified timestamp"
    ),
    "property_values": (
        "resource_id bigint, property_id bigint, position int, datatype string, text string,"
        " uri string, linked_id bigint, lang string, is_public boolean"
    ),
    "terms": (
        "term_id bigint, kind string, vocabulary_id bigint, prefix string, namespace_uri string,"
        " local_name string, label string"
    ),
    "template_properties": (
        "template_id bigint, template_label string, property_id bigint, alternate_label string,"
        " position int, is_required boolean"
    ),
    "users": "user_id bigint, email string, name string, role string, is_active boolean",
    "memberships": "resource_id bigint, kind string, group_id bigint, position int, label string",
    "media": (
        "media_id bigint, item_id bigint, position int, renderer string, source string,"
        " media_type string, size bigint, storage_id string, extension string,"
        " has_original boolean, has_thumbnails boolean"
    ),
    "assets": (
        "asset_id bigint, name string, storage_id string, extension string, media_type string,"
        " owner_id bigint"
    ),
    "history": (
        "event_id bigint, resource_type string, resource_id bigint, operation string,"
        " user_id bigint, created timestamp"
    ),
    "code_tables": "table_id bigint, table_slug string, code string, label string, position int",
    "place_documents": "place_id bigint, uri string, rdf string",
    "runs": (
        "run_id bigint, exporter_id bigint, owner_id bigint, status string, started timestamp,"
        " ended timestamp, format string, params string"
    ),
    "stored_files": "path string, content string",
    "archives": "archive_id bigint, run_id bigint, format string, number int, state string, paths array<string>",
}

# Dictionary tables: same rows whatever the catalog size.
FIXED_TABLES = ("terms", "template_properties", "users", "code_tables", "place_documents", "runs")

#: Rows of the value table that one task gets where all values of a record have to meet.
VALUES_PER_TASK = 100_000

# Vocabulary rows per (catalog folder, modification time of its terms table).
_VOCABULARY: dict[tuple[str, int], list[dict]] = {}


class Catalog:
    """Lazy handle on the catalog tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")

    @property
    def resources(self) -> DataFrame:
        return self.table("resources")

    @property
    def values(self) -> DataFrame:
        return self.table("property_values")

    @property
    def terms(self) -> DataFrame:
        return self.table("terms")

    @property
    def template_properties(self) -> DataFrame:
        return self.table("template_properties")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def memberships(self) -> DataFrame:
        return self.table("memberships")

    @property
    def media(self) -> DataFrame:
        return self.table("media")

    @property
    def assets(self) -> DataFrame:
        return self.table("assets")

    @property
    def history(self) -> DataFrame:
        return self.table("history")

    @property
    def code_tables(self) -> DataFrame:
        return self.table("code_tables")

    @property
    def place_documents(self) -> DataFrame:
        return self.table("place_documents")

    @property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @property
    def stored_files(self) -> DataFrame:
        """The file store: each path with the file's content, null if it cannot be read."""
        return self.table("stored_files")

    @property
    def archives(self) -> DataFrame:
        """The archives that packing runs planned, with the paths each is to hold and how far it came."""
        return self.table("archives")

    def bounded(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A fixed table, or a projection of it; the planner broadcasts it if it is small enough."""
        if name not in FIXED_TABLES:
            raise ValueError(f"{name} grows with the catalog")
        return self.table(name) if df is None else df

    @cached_property
    def value_tasks(self) -> int:
        """Among how many tasks the value table is dealt, by its number of rows, which its files state."""
        return max(self.spark.sparkContext.defaultParallelism, -(-self.values.count() // VALUES_PER_TASK))

    def by_record(self, rows: DataFrame) -> DataFrame:
        """Rows of values dealt out by ``resource_id``, so that a task's share does not grow with the catalog.

        Joins and groups by record that follow need no other shuffle.
        """
        return rows.repartition(self.value_tasks, "resource_id")

    def _modified(self, name: str) -> int:
        """Modification time of a table's files (changes when the table is rewritten)."""
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}.parquet")
        return int(jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).getFileStatus(jpath).getModificationTime())

    @cached_property
    def term_rows(self) -> list[dict]:
        """The vocabulary as driver-side dictionaries (a fixed, small table).

        Field names are resolved to term ids on the driver so that value scans can be
        filtered by ``property_id`` right at the Parquet reader.  The rows are kept per
        catalog folder until the vocabulary's files change, so jobs over one catalog read it
        once.
        """
        key = (self.root, self._modified("terms"))
        if key not in _VOCABULARY:
            rows = (self.terms.select("term_id", "kind", "vocabulary_id", "prefix", "local_name", "label")
                    .orderBy("vocabulary_id", "term_id").collect())
            _VOCABULARY[key] = [dict(r.asDict(), term=f"{r.prefix}:{r.local_name}") for r in rows]
        return _VOCABULARY[key]

    @cached_property
    def property_ids(self) -> dict[str, int]:
        """Term name -> property id, for terms of kind property."""
        return {r["term"]: r["term_id"] for r in self.term_rows if r["kind"] == "property"}

    @cached_property
    def property_names(self) -> dict[int, str]:
        return {v: k for k, v in self.property_ids.items()}

    def property_terms(self) -> DataFrame:
        """``(property_id, vocabulary_id, term, label)`` for every property term."""
        t = self.terms.filter(F.col("kind") == "property")
        return self.bounded("terms", t.select(
            F.col("term_id").alias("property_id"), "vocabulary_id",
            F.concat_ws(":", "prefix", "local_name").alias("term"), "label"))
