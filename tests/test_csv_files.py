"""CSV files: columns by header name, and texts that survive as they are."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comparison import normalize
from rowgate.jobs.sources import invoice_to_orders
from rowgate.plans.one_shot import run_invoice_files
from rowgate.presets import invoices as INV
from rowgate.presets import orders as P
from rowgate.sources.csv_files import CSV_OPTIONS, read_csv_files
from rowgate.sources.tables import Warehouse, read_input


def written(folder: str, **files: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def test_columns_are_found_by_name_in_every_file(spark, scratch_dir):
    # Made-up exports: other orders of columns, one that lacks a column, a repeated header, one without rows.
    path = written(
        f"{scratch_dir}/in",
        a='No,Extra,Text\n1,x,"a, ""b""\r\nc"\n2,x,\nNo,Extra,Text\n3,x,""\n',
        b="Text,No\n  d  ,4\n",
        c="No\n5\n",
        d="Text,No\n",
    )
    rows = read_csv_files(spark, path, {"No": "id", "Text": "text"}).orderBy("id").collect()
    assert [(r.id, r.text) for r in rows] == [("1", 'a, "b"\r\nc'), ("2", None), ("3", ""), ("4", "  d  "), ("5", None)]
    assert rows[3]._source_file.endswith("b.csv")


def test_run_from_files_equals_the_lines(spark, odd_tables, scratch_dir):
    lines = read_input(spark, odd_tables, "invoice_lines")
    names = [F.col(column).alias(name) for name, column in INV.CSV_COLUMNS.items()]
    lines.select(*names).repartition(3).write.options(**CSV_OPTIONS).option("header", True).csv(f"{scratch_dir}/export")
    wh = Warehouse(spark, f"{scratch_dir}/run")
    run_invoice_files(wh, f"{scratch_dir}/export", P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    assert normalize(wh.read(P.SILVER).collect()) == normalize(invoice_to_orders(spark, odd_tables).collect())
    assert all(wh.exists(name) for name in P.STAGE_TABLES)
