"""Rewriting landed days: exact files, readers in between, and rows that land meanwhile, on made-up purchases."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from cartograph.plans.maintenance import compact_days
from cartograph.sources.versions import DayTable

DAY = datetime.date(2019, 3, 29)
SCHEMA = "name string, n int, purchase_date date"


def purchases(n: int, start: int = 0) -> list[tuple]:
    """Most rows on one day, a few on another and some undated."""
    return [(f"p{i}", i, None if i % 11 == 0 else DAY if i % 7 else DAY + datetime.timedelta(days=1)) for i in range(start, start + n)]


def land(spark, path: str, rows: list[tuple], files: int = 6) -> None:
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").partitionBy("purchase_date").parquet(path)


@pytest.fixture()
def table(spark, scratch) -> DayTable:
    return DayTable(spark, f"{scratch}/landed rows", f"{scratch}/versions", spark.createDataFrame([], SCHEMA).schema)


def rows_of(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def test_days_end_with_full_files_and_one_smaller(spark, table):
    rows = purchases(1000) + purchases(3)
    land(spark, table.landed, rows)
    days = Counter(r[2] for r in rows)
    for _ in range(2):
        table.compact(100)
        found = table.read_with_file_numbers().collect()
        assert Counter(tuple(r[:3]) for r in found) == Counter(rows)
        for day, n in days.items():
            sizes = Counter(r.file_number for r in found if r.purchase_date == day)
            assert sorted(sizes) == list(range(1, -(-n // 100) + 1))
            assert sorted(sizes.values(), reverse=True) == [100] * (n // 100) + [n % 100] * (n % 100 > 0)
    assert table.version() == 2


def test_rows_landed_during_and_after_a_rewrite_stay_visible(spark, table, monkeypatch):
    land(spark, table.landed, purchases(200))
    publish = DayTable._publish

    def land_first(self, staged, version):
        land(spark, table.landed, purchases(50, 200))
        assert rows_of(table.read()) == Counter(purchases(250))  # the rewrite is not seen before it is complete
        publish(self, staged, version)

    monkeypatch.setattr(DayTable, "_publish", land_first)
    table.compact(64)
    assert rows_of(table.read()) == Counter(purchases(250))
    land(spark, table.landed, purchases(10, 250))
    assert rows_of(table.read()) == Counter(purchases(260))
    monkeypatch.setattr(DayTable, "_publish", publish)
    table.compact(1000)
    assert rows_of(table.read()) == Counter(purchases(260))
    assert table.read_with_file_numbers().where("file_number > 1").count() == 0


def test_two_rewrites_at_once_do_not_both_count(spark, table, monkeypatch):
    land(spark, table.landed, purchases(100))
    publish = DayTable._publish

    def other_first(self, staged, version):
        monkeypatch.setattr(DayTable, "_publish", publish)
        table.compact(10)
        publish(self, staged, version)

    monkeypatch.setattr(DayTable, "_publish", other_first)
    with pytest.raises(RuntimeError):
        table.compact(20)
    assert rows_of(table.read()) == Counter(purchases(100))


def test_nothing_landed_yet(spark, table):
    assert table.read().count() == 0
    compact_days(table)
    assert table.read().count() == 0 and table.read().columns == ["name", "n", "purchase_date"]


def test_files_of_a_target_size(spark, table):
    land(spark, table.landed, purchases(3000), files=20)
    compact_days(table)
    assert rows_of(table.read_with_file_numbers().drop("file_number")) == Counter(purchases(3000))
    assert table.read_with_file_numbers().where("file_number > 1").count() == 0


def test_a_task_rewrites_one_large_file(spark, table, monkeypatch):
    rows = [(f"p{i}", i, DAY + datetime.timedelta(days=i % 12)) for i in range(1200)]
    land(spark, table.landed, rows, 2)
    monkeypatch.setattr("cartograph.sources.versions.ROWS_PER_TASK", 100)
    table.compact(50)
    assert rows_of(table.read()) == Counter(rows)
    written = [f for folder, found in table.files().items() for f in found]
    # The name of a file begins with the number of the task that wrote it.
    tasks = Counter(f.rsplit("/part-", 1)[1].split("-")[0] for f in written)
    assert len(written) == 24 and set(tasks.values()) == {1}
