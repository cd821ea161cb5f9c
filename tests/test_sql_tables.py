"""The SQL tables of landed listings and the SQL function that reads their hours."""

from __future__ import annotations

import os

import model
import pytest
from helpers import bag
from pyspark.sql import functions as F

from hoursync import jobs
from hoursync.sources import sql_tables


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_sql_gives_the_windows_of_landed_listings(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    found = bag(jobs.sql_landed_hours(spark, tables))
    loaded = jobs.load_json_feed(spark, tables).withColumn("response", F.to_json("response"))
    expected = [(*r[:4], *w) for r in loaded.collect() for w in model.regular_hours(r.response)]
    assert found == bag(spark.createDataFrame(expected, "file_name string, line_no long, b_name string, vb_name string, start_time string, end_time string, day string"))
    # A rerun leaves one copy, which SQL sees under the same name.
    assert bag(jobs.sql_landed_hours(spark, tables)) == found
    for feed, name in (("menu", "landed_menu"), ("rule", "landed_rule")):
        rows = spark.sql(f"SELECT file_name, line_no, b_name, vb_name, to_json(response) response FROM {name}")
        assert bag(rows) == bag(jobs.load_json_feed(spark, tables, feed).withColumn("response", F.to_json("response")))


def test_function_equals_the_column_on_any_payload(spark, data_root):
    spark.sql(sql_tables.regular_hours_sql())
    for sf in ("odd", "sf0.01"):
        jobs.scan_menu_feed(spark, os.path.join(data_root, sf)).createOrReplaceTempView("payloads")
        by_sql = spark.sql("SELECT b_name, vb_name, fetched_at, regular_hours(response) AS windows FROM payloads")
        count = by_sql.count()
        windows = F.to_json("windows").alias("windows")
        one, other = (df.select("b_name", "vb_name", "fetched_at", windows) for df in (by_sql, jobs.regular_hours(spark, os.path.join(data_root, sf))))
        assert count > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    assert spark.sql("SELECT regular_hours(NULL) a, regular_hours(parse_json('[1]')) b, regular_hours(parse_json('{\"data\":{\"menus\":null}}')) c").first() == ([], [], [])
