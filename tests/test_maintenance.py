"""Erasing clients from stored days and moving purchases to a new lookup, on made-up rows."""

from __future__ import annotations

import datetime
import glob

from pyspark.sql import functions as F

from cartograph.plans.maintenance import (
    erase_clients,
    merge_day_counts,
    merged_days,
    move_to_release,
    running_totals,
    write_day_partitions,
)

DAY = datetime.date(2019, 3, 29)


def test_erasure_rewrites_only_days_that_hold_a_client(spark, scratch):
    days = [DAY + datetime.timedelta(days=i) for i in range(3)]
    rows = [("pen", "10.0.0.1", days[0]), ("ink", " 010.0.0.1 ", days[0]), ("cup", "10.0.0.2", days[0]), ("cup", "10.0.0.2", days[0]),
            ("pen", "10.0.0.1", days[1]), ("tea", "10.0.0.3", days[2]), ("jam", None, None), ("fig", "10.0.0.1", None)]
    landed = spark.createDataFrame(rows, "product_name string, client_ip string, purchase_date date")
    write_day_partitions(landed, f"{scratch}/t")
    untouched = glob.glob(f"{scratch}/t/purchase_date={days[2]}/*.parquet")
    for _ in range(2):
        left = erase_clients(spark, f"{scratch}/t", landed.schema, ["10.0.0.1", "10.9.9.9"])
        assert sorted(r["product_name"] for r in left.collect()) == ["cup", "cup", "jam", "tea"]
    assert glob.glob(f"{scratch}/t/purchase_date={days[2]}/*.parquet") == untouched
    emptied = spark.read.parquet(f"{scratch}/t/purchase_date={days[1]}")
    assert emptied.count() == 0


def test_purchases_move_to_the_countries_of_a_new_lookup(spark, scratch):
    stored = spark.createDataFrame(
        [("1.50", 5, DAY, "Alphaland"), ("2.00", 15, DAY, "Alphaland"), ("x", 15, None, None), ("4.00", 99, DAY, None)],
        "product_price string, client_ip_number long, purchase_date date, country_name string")
    write_day_partitions(stored, f"{scratch}/t")
    ranges = spark.createDataFrame([(0, 9, "Alphaland"), (10, 19, "Betaland")], "start_ip long, end_ip long, country_name string")
    moved = move_to_release(spark, f"{scratch}/t", stored.schema, ranges)
    assert {(r[0], r[1]): (r[2], r[3] and float(r[3])) for r in moved.collect()} == {
        ("Alphaland", "Betaland"): (1, 2.0), (None, "Betaland"): (1, None)}
    after = spark.read.schema(stored.schema).parquet(f"{scratch}/t")
    assert sorted((r["client_ip_number"], r["country_name"]) for r in after.collect()) == [
        (5, "Alphaland"), (15, "Betaland"), (15, "Betaland"), (99, None)]
    assert move_to_release(spark, f"{scratch}/t", stored.schema, ranges).count() == 0


def test_merged_again_a_day_replaces_its_share(spark, scratch):
    days = [DAY + datetime.timedelta(days=i) for i in range(4)]
    schema = "product_category string, product_name string, purchase_date date"
    rows = [("office", "pen", days[0])] * 2 + [("office", "pen", days[1]), ("food", "tea", days[1]), ("food", None, days[1]), ("food", "jam", None)]
    landed = spark.createDataFrame(rows, schema)
    for merged in ([days[0]], [days[1]], [days[1]], days[2:3]):
        merge_day_counts(landed, f"{scratch}/t", merged)

    def totals():
        return {(r[0], r[1]): (r[2], r[3]) for r in running_totals(spark, f"{scratch}/t").collect()}

    assert totals() == {("office", "pen"): (3, days[1]), ("food", "tea"): (1, days[1])}
    assert sorted(r[0] for r in merged_days(spark, f"{scratch}/t").collect()) == days[:3]
    # The second day has lost all its purchases.
    merge_day_counts(landed.where(F.col("purchase_date") != days[1]), f"{scratch}/t", [days[1]])
    assert totals() == {("office", "pen"): (2, days[0])}
    merge_day_counts(landed.union(spark.createDataFrame([("food", "tea", days[3])], schema)), f"{scratch}/t", days)
    assert totals() == {("office", "pen"): (3, days[1]), ("food", "tea"): (2, days[3])}
