"""vellum: reshape and export catalogs of linked, multi-valued metadata records with Spark.

The catalog is an entity-attribute-value store: ``resources`` (records), ``property_values``
(ordered values per record and property), dictionaries (``terms``, ``template_properties``,
``users``, ``code_tables``), relations (``memberships``, ``media``, ``assets``), a change log
(``history``) and past export ``runs``.  Every job here is a chain of DataFrame operations
over those tables: select records, discover the columns from the data, render and clean
values, reshape them into one row per record, and write the result.

Entry points:

* :class:`vellum.sources.catalog.Catalog` reads the tables with declared schemas.
* :mod:`vellum.functions` holds the column expressions: rendering and cleaning values.
* :mod:`vellum.operators` holds the building blocks (selection, discovery, fields, links,
  layouts, change data, places, file manifests, numbering).
* :mod:`vellum.plans.exports` composes them into layouts; :mod:`vellum.plans.jobs` holds the
  ready jobs, :mod:`vellum.plans.runs` complete export runs with a run log, and
  :mod:`vellum.plans.streams` the streaming jobs.
* :mod:`vellum.sinks` writes the results as CSV, TSV, JSON, text, GeoJSON, workbooks,
  reports and archives.
* :mod:`vellum.streaming` keeps a change feed and an export current from the history log.
"""

from vellum.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
