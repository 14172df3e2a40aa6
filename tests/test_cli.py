"""The reports command fills report folders and replaces rows of keyed tables."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest

from cartograph.cli import main
from cartograph.plans import jobs


def _derby(spark, ddl):
    url = f"jdbc:derby:memory:nightly_{uuid.uuid4().hex[:8]};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        for statement in ddl:
            conn.createStatement().execute(statement)
    finally:
        conn.close()
    return url


# Derby's primary keys ignore trailing spaces, which tell some of the shop's products apart.
TABLES = [
    "CREATE TABLE by_category (product_category VARCHAR(50) NOT NULL PRIMARY KEY, purchase_count BIGINT)",
    "CREATE TABLE by_product (product_category VARCHAR(50) NOT NULL, product_name VARCHAR(600) NOT NULL, "
    "purchase_count BIGINT)",
    "CREATE TABLE by_country (country_name VARCHAR(50) NOT NULL PRIMARY KEY, money_spending DECIMAL(22,2))",
]


def test_one_report_from_landed_text(spark, scratch):
    # Made-up purchase lines, in day folders with and without leading zeros.
    for day, lines in {"2019/03/29": ["pen,1.50,2019-03-29T09:15:00,office,10.0.0.1", "ink,2.00,2019-03-29T09:16:00,office,10.0.0.9"],
                       "2019/4/1": ["cup,7.25,2019-4-1T10:00:00,home,10.0.1.7"]}.items():
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/raw/{day}")
    spark.createDataFrame([("network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,"
                            "is_anonymous_proxy,is_satellite_provider\n10.0.0.0/24,1,1,,0,0\n10.0.1.0/24,2,2,,0,0",)],
                          "value string").coalesce(1).write.text(f"{scratch}/blocks")
    spark.createDataFrame([("geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name,"
                            "is_in_european_union\n1,en,EU,Europe,AA,Alphaland,1\n2,en,EU,Europe,BB,Betaland,0",)],
                          "value string").coalesce(1).write.text(f"{scratch}/locations")
    out = f"{scratch}/out"
    assert main(["--purchases", f"{scratch}/raw", "--blocks", f"{scratch}/blocks", "--locations", f"{scratch}/locations",
                 "--out", out, "--report", "countries"]) == 0
    assert sorted(r[0] for r in spark.read.text(f"{out}/countries").collect()) == ["Alphaland,3.50", "Betaland,7.25"]
    assert os.listdir(out) == ["countries"]


def test_export_refuses_rows_that_break_the_target_rules(spark):
    url = _derby(spark, ["CREATE TABLE top_countries (country_name VARCHAR(50) NOT NULL PRIMARY KEY, "
                         "money_spending DECIMAL(22,2))"])
    good = spark.createDataFrame([("Alphaland", Decimal("1.50"))], "country_name string, money_spending decimal(22,2)")
    jobs.export_report_jdbc(good, ["country_name"], url, "top_countries")
    # A made-up name one character over the target's limit.
    bad = spark.createDataFrame([("x" * 51, Decimal("2.00"))], "country_name string, money_spending decimal(22,2)")
    with pytest.raises(ValueError):
        jobs.export_report_jdbc(bad, ["country_name"], url, "top_countries")
    kept = [tuple(r) for r in jobs.read_target(spark, url, "top_countries", ["country_name", "money_spending"]).collect()]
    assert kept == [("Alphaland", Decimal("1.50"))]


def test_store_table_modes(spark, scratch):
    from cartograph.sinks.tables import drop_table, store_table

    df = spark.createDataFrame([(1,), (2,)], "x int")
    name = f"modes_{uuid.uuid4().hex[:8]}"
    store_table(df, name, f"{scratch}/t")
    store_table(df, name, f"{scratch}/t")
    assert spark.table(name).count() == 2
    store_table(df.limit(1), name, f"{scratch}/t", "ignore")
    assert spark.table(name).count() == 2
    store_table(df, name, f"{scratch}/t", "append")
    assert spark.table(name).count() == 4
    drop_table(spark, f"missing_{name}")
