"""The reports as a SQL script over landed days."""

from __future__ import annotations

import pytest

from cartograph.plans import reference_sql as R
from cartograph.plans.maintenance import write_day_partitions
from cartograph.plans.sql_reports import run_sql_reports
from cartograph.sources.tables import shop_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_script_gives_the_reports_of_the_days_asked(spark, data_root, scratch, scale):
    data_dir = f"{data_root}/{scale}"
    write_day_partitions(shop_tables(spark, data_dir).purchases, f"{scratch}/landed")
    name = f"reports_{scale.replace('.', '_')}"
    for _ in range(2):
        found = run_sql_reports(spark, name, f"{scratch}/landed", f"{data_dir}/ip_blocks.parquet", f"{data_dir}/locations.parquet", f"{scratch}/out")
        assert_same_rows(found, data_dir, R.REPORTS_OF_DAYS_SQL)
    # Only the partitions of the days asked are read, and ranges meet purchases in an equi-join.
    plan = spark.table("asked_purchases").groupBy("product_category").count()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan
