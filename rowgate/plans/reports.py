"""SQL reports over stored tables.

Each report is a ``.sql`` file beside this module that names stored tables;
``run_report`` registers those tables as temporary views from a warehouse and
hands the text to ``spark.sql``.  Stored tables keep no row order, so every
report sorts explicitly.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame

from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse

REPORT_TABLES = {
    "report_regions": [P.GOLD_REGION],
    "report_daily": [P.GOLD_DAILY],
    "report_quality_trend": [P.METRICS],
}


def report_sql(name: str) -> str:
    """The SQL text of a named report."""
    return resources.files("rowgate.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def run_report(wh: Warehouse, name: str) -> DataFrame:
    """Run a named report over the warehouse's stored tables."""
    for table in REPORT_TABLES[name]:
        wh.view(table)
    return wh.spark.sql(report_sql(name))
