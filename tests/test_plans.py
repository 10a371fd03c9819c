"""Plan checks: Python runs on executors only where Unicode normalisation needs it."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from tests.catalog import CREATOR, TITLE, resource, value, write_catalog
from vellum.plans import jobs
from vellum.sources import catalog

# Jobs whose cleaning removes diacritics (directly or to fold recode keys): the one place
# an Arrow-batched pandas UDF is expected.
NORMALISING = {"clean_fields", "clean_diacritics", "recode", "export_cleaned_csv"}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters) == ["spark", "root"])


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_row_at_a_time_python_and_udfs_only_where_needed(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan
    if name not in NORMALISING:
        assert "ArrowEvalPython" not in plan, name


def test_value_scan_is_pruned_and_filtered(spark, data_dir):
    plan = plan_text(jobs.flatten_joined(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "property_values" in line and "FileScan" in line]
    assert scans and all("PushedFilters: [In(property_id" in s or "In(property_id" in s for s in scans)


@pytest.mark.parametrize("name", ["facet_widths", "pivot_facets", "export_facets_csv", "pivot_facets_spread", "duplicate_values",
                                  "catalog_profile", "column_widths"])
def test_tasks_get_a_bounded_number_of_values(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(catalog, "VALUES_PER_TASK", 1)
    values = [value(rid, prop, 1, f"text {rid}") for rid in range(1, 21) for prop in (TITLE, CREATOR)]
    folder = write_catalog(spark, str(tmp_path), resources=[resource(rid) for rid in range(1, 21)], property_values=values)
    plan = plan_text(getattr(jobs, name)(spark, folder))
    dealt = re.findall(r"hashpartitioning\(resource_id#\d+L?, (\d+)\)", plan)
    assert dealt and set(map(int, dealt)) == {max(len(values), spark.sparkContext.defaultParallelism)}


def test_share_of_a_task_does_not_grow_with_the_catalog(spark, monkeypatch):
    def share(rows: int) -> float:
        monkeypatch.setattr(catalog.Catalog, "values", property(lambda self: spark.range(rows)))
        return rows / catalog.Catalog(spark, "").value_tasks

    rows = 300_000 * spark.sparkContext.defaultParallelism
    assert share(10 * rows) <= 1.01 * share(rows)
