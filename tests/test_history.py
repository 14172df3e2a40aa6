"""Nightly reports from new lines alone, and old days kept as a summary, on made-up purchases."""

from __future__ import annotations

import datetime
import glob
from collections import Counter

import pytest

from cartograph.plans.archive import archive_days, archived, reports_with_archive
from cartograph.plans.history import report_history, run_nights
from cartograph.plans.summaries import reports_of, summarize
from cartograph.schemas import PURCHASE_FIELDS
from cartograph.sources.versions import DayTable

DAYS = [datetime.date(2019, 3, 29) + datetime.timedelta(days=i) for i in range(4)]


@pytest.fixture()
def ranges(spark):
    return spark.createDataFrame([(0x0A000000, 0x0A0000FF, "Alphaland"), (0x0A000080, 0x0A0001FF, "Betaland")],
                                 "start_ip long, end_ip long, country_name string")


def rows_of(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def line(product: str, price: str, category: str, client: str) -> str:
    return f"{product},{price},2019-03-01T10:00:00,{category},{client}"


def test_a_night_adds_its_lines_and_leaves_earlier_nights(spark, scratch, ranges):
    arrivals = {
        DAYS[0]: [line("pen", "2.50", "office", "10.0.0.1"), line("tea", "x", "food", "10.0.1.1"), "cut,off"],
        DAYS[1]: ["no date", ""],
        DAYS[2]: [line("ink", "1.00", "office", "10.0.0.200"), line("ink", "1.00", "office", "10.0.0.200"), line("", "9.99", "", "")],
    }

    def store(day, name="events.a.1.log"):
        rows = [(value, name, day) for value in arrivals[day]]
        spark.createDataFrame(rows, "value string, sink_file string, arrival_date date").write.mode("append").partitionBy(
            "arrival_date").parquet(f"{scratch}/feed")

    def run():
        run_nights(spark.read.parquet(f"{scratch}/feed"), ranges, f"{scratch}/store")
        return report_history(spark, f"{scratch}/store")

    assert report_history(spark, f"{scratch}/store").count() == 0
    store(DAYS[0])
    store(DAYS[0], "events.a.2.log.tmp")
    first = rows_of(run())
    files = glob.glob(f"{scratch}/store/version-*/**/*.parquet", recursive=True)
    store(DAYS[1])
    store(DAYS[2])
    nights = run()
    assert {r[0] for r in nights.select("run_date").distinct().collect()} == {DAYS[0], DAYS[2]}
    assert rows_of(nights.where(nights.run_date == DAYS[0])) == first
    assert set(files) <= set(glob.glob(f"{scratch}/store/version-*/**/*.parquet", recursive=True))
    found = {tuple(v for v in r[1:] if v is not None) for r in nights.where(nights.run_date == DAYS[2]).collect()}
    assert {tuple(map(str, r)) for r in found} == {
        ("categories", "office", "3"), ("categories", "food", "1"), ("products", "office", "ink", "2"), ("products", "office", "pen", "1"),
        ("products", "food", "tea", "1"), ("countries", "Alphaland", "4.50"), ("countries", "Betaland", "2.00")}
    assert rows_of(run()) == rows_of(nights)


def purchases(day, n: int) -> list[tuple]:
    odd = [(None, None, None, None, None, day), (f"p{n}", "bad", "", "c0", "words", day)]
    return odd + [(f"p{i % 5}", f"{i}.25", "2019-03-29T10:00:00", f"c{i % 3}", f"10.0.{i % 3}.{i * 37 % 256}", day) for i in range(n)]


def test_new_nights_meet_the_ranges_once(spark, scratch, ranges, monkeypatch):
    summarized = []
    monkeypatch.setattr("cartograph.plans.history.summarize", lambda *given: summarized.append(1) or summarize(*given))
    feed = spark.createDataFrame([(line("pen", "2.50", "office", "10.0.0.1"), "events.a.1.log", day) for day in DAYS],
                                 "value string, sink_file string, arrival_date date")
    run_nights(feed, ranges, f"{scratch}/store")
    found = report_history(spark, f"{scratch}/store").where("report = 'countries'").collect()
    assert {(r.run_date, float(r.money_spending)) for r in found} == {(day, 2.5 * (i + 1)) for i, day in enumerate(DAYS)}
    assert len(summarized) == 1


@pytest.mark.parametrize("compacted", [False, True])
def test_archived_days_still_fill_the_reports(spark, scratch, ranges, compacted):
    schema = ", ".join(f"{c} string" for c in PURCHASE_FIELDS) + ", purchase_date date"

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy("purchase_date").parquet(f"{scratch}/landed")

    table = DayTable(spark, f"{scratch}/landed", f"{scratch}/versions", spark.createDataFrame([], schema).schema)
    archive_days(table, ranges, DAYS[2])
    assert archived(table).count() == 0
    rows = [row for i, day in enumerate([*DAYS, None]) for row in purchases(day, 10 + 7 * i)]
    land(rows)
    if compacted:
        table.compact(8)
    kept = {f for found in table.files().values() for f in found} - {f for found in table.files(before=DAYS[2]).values() for f in found}

    left = Counter(r for r in rows if r[5] is None or r[5] >= DAYS[2])
    for _ in range(2):  # the second run finds nothing to do
        archive_days(table, ranges, DAYS[2])
        assert table.version() == 1 + compacted
    assert {f for found in table.files().values() for f in found} == kept
    late = purchases(DAYS[0], 9)
    land(late)
    assert rows_of(table.read()) == left + Counter(late)
    archive_days(table, ranges, DAYS[2])
    if compacted:
        table.compact(50)
    assert rows_of(table.read()) == left
    everything = spark.createDataFrame(rows + late, schema)
    assert rows_of(reports_with_archive(table, ranges)) == rows_of(reports_of(summarize(everything, ranges)))
    counted = archived(table).where("part = 'products'").groupBy("purchase_date").sum("purchase_count")
    assert rows_of(counted) == Counter([(DAYS[0], 12 + 11), (DAYS[1], 19)])


def test_a_run_that_stops_half_way_changes_nothing(spark, scratch, ranges, monkeypatch):
    schema = ", ".join(f"{c} string" for c in PURCHASE_FIELDS) + ", purchase_date date"
    rows = purchases(DAYS[0], 20) + purchases(DAYS[3], 20)
    spark.createDataFrame(rows, schema).write.partitionBy("purchase_date").parquet(f"{scratch}/landed")
    table = DayTable(spark, f"{scratch}/landed", f"{scratch}/versions", spark.createDataFrame([], schema).schema)

    def stop(self, staged, version):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(DayTable, "_publish", stop)
        with pytest.raises(OSError):
            archive_days(table, ranges, DAYS[3])
    assert rows_of(table.read()) == Counter(rows) and archived(table).count() == 0
    archive_days(table, ranges, DAYS[3])
    assert rows_of(table.read()) == Counter(rows[22:])
    assert archived(table).where("part = 'products'").groupBy().sum("purchase_count").first()[0] == 22
