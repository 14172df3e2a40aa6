"""Visits of client addresses, whether a client's purchases fit one task or not."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from cartograph.plans import profiles

PURCHASES = "product_name string, product_price string, purchase_timestamp string, client_ip string"


def _at(day: int, hour: int, minute: int) -> datetime.datetime:
    return datetime.datetime(2019, 4, day, hour, minute)


@pytest.mark.parametrize("client_rows", [0, 3, 10_000])
def test_visits_do_not_depend_on_how_busy_a_client_is(spark, monkeypatch, client_rows):
    monkeypatch.setattr(profiles, "CLIENT_ROWS", client_rows)
    # Made-up purchases: a visit over midnight with repeats and nulls, a gap of exactly 30 minutes and one of 31.
    rows = [
        ("pen", "1.50", "2019-04-01T23:50:00", "10.0.0.1"), ("pen", "1.50", "2019-04-01T23:50:00", "10.0.0.1"),
        (None, "2", "2019-04-01T23:50:00", "010.0.0.1"), ("ink", "abc", "2019-04-02T00:20:00", "10.0.0.1"),
        ("pen", None, "2019-04-02T00:51:00", "10.0.0.1"), (None, None, "2019-04-01 12:00:00", "10.0.0.2"),
        ("", "3", "2019-04-01T12:00:00", "10.0.0.2"), ("pen", "4", "2019-04-01T12:00:00", "10.0.0.3"),
        ("pen", "5", "2019-02-30T12:00:00", "10.0.0.3"), ("pen", "5", None, "10.0.0.3"), ("pen", "6", "2019-04-01T12:00:00", None),
    ]
    found = profiles.purchase_sessions(spark.createDataFrame(rows, PURCHASES)).collect()
    first = 10 << 24
    assert sorted(map(tuple, found)) == [
        (first + 1, _at(1, 23, 50), _at(2, 0, 20), 4, 2, Decimal("5.00")),
        (first + 1, _at(2, 0, 51), _at(2, 0, 51), 1, 1, None),
        (first + 2, _at(1, 12, 0), _at(1, 12, 0), 2, 1, Decimal("3.00")),
        (first + 3, _at(1, 12, 0), _at(1, 12, 0), 1, 1, Decimal("4.00")),
    ]
    assert profiles.purchase_sessions(spark.createDataFrame(rows[-2:], PURCHASES)).count() == 0


def test_purchases_of_ordinary_clients_are_shuffled_once(spark):
    timed = spark.createDataFrame([], "client_ip_number long, at timestamp_ntz, product_name string, price decimal(12,2)")
    plan = profiles._sessions_by_client(timed.repartition(2), 30)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
