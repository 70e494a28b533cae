"""Transaction quality reports against the DuckDB reference SQL and hand-built logs."""

from __future__ import annotations

import pytest

from riskloom.operators import txn_quality as tq
from riskloom.plans import transaction_quality as pq
from tests.conftest import assert_same_rows

ONE_ROW = [
    ("txn_time_quality", pq.TXN_TIME_QUALITY_SQL),
    ("txn_account_activity", pq.TXN_ACCOUNT_ACTIVITY_SQL),
    ("txn_amount_stats", pq.TXN_AMOUNT_STATS_SQL),
    ("txn_calendar_gaps", pq.TXN_CALENDAR_GAPS_SQL),
    ("txn_quality_score", pq.TXN_QUALITY_SCORE_SQL),
    ("txn_log_coverage", pq.TXN_LOG_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", ONE_ROW)
def test_one_row_reports_match_sql(spark, sf001, oracle, name, sql):
    got = getattr(pq, name)(spark, sf001).collect()
    want = oracle(sql)
    assert len(got) == len(want) == 1
    cols = list(want[0].keys())
    assert_same_rows(got, want, [cols[0]])


def test_direction_stats_match_sql(spark, sf001, oracle):
    got = pq.txn_direction_stats(spark, sf001).collect()
    assert_same_rows(got, oracle(pq.TXN_DIRECTION_STATS_SQL), ["rank"])


def test_late_arrivals_match_sql(spark, sf001, oracle):
    got = pq.late_arrival_audit(spark, sf001).collect()
    assert_same_rows(got, oracle(pq.LATE_ARRIVAL_AUDIT_SQL), ["txn_date"])


def test_approximate_reports_meet_their_bounds(spark, sf001, oracle):
    got = {r.txn_date: r for r in pq.daily_active_accounts_approx(spark, sf001).collect()}
    exact = oracle(
        "SELECT CAST(txn_ts AS DATE) AS d, count(*) AS n, count(DISTINCT account_id) AS a FROM ("
        + "SELECT account_id, " + pq._TS + " AS txn_ts FROM account_txns) WHERE txn_ts IS NOT NULL "
        "AND account_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for row in exact:
        r = got[row["d"]]
        assert r.rows == row["n"]
        if row["a"] < 100:
            assert r.active_accounts == row["a"]
        else:
            assert abs(r.active_accounts - row["a"]) <= 0.05 * row["a"]
    quart = pq.approx_amount_quantiles(spark, sf001).collect()
    counts = {r["channel"]: r["n"] for r in oracle(
        "SELECT channel, count(txn_amount) AS n FROM account_txns WHERE txn_amount IS NOT NULL GROUP BY 1")}
    assert {r.channel: r.n_values for r in quart} == counts


def test_order_check_spans_partition_edges(spark):
    # Made-up log: times rise except one drop placed where partitions meet.
    rows = [(f"T{i:05d}", f"2024-01-01 00:{i // 60:02d}:{i % 60:02d}", i) for i in range(600)]
    rows[300] = ("T00300", "2023-12-31 00:00:00", 300)
    df = spark.createDataFrame(rows, "txn_id string, txn_time string, ingest_ts bigint")
    assert tq.txn_time_quality(df).first().in_order is False
    rows[300] = ("T00300", "2024-01-01 00:05:00", 300)
    df = spark.createDataFrame(rows, "txn_id string, txn_time string, ingest_ts bigint")
    assert tq.txn_time_quality(df).first().in_order is True


def test_empty_log_gives_null_statistics(spark):
    df = spark.createDataFrame([], "txn_id string, account_id string, txn_time string, txn_amount double, "
                                   "ingest_ts timestamp_ntz")
    t = tq.txn_time_quality(df).first()
    assert t.unparseable_count == 0 and t.min_time is None and t.in_order is True
    a = tq.txn_amount_stats(df).first()
    assert a.n_values == 0 and a.median is None and a.zero_count == 0
    assert tq.txn_calendar_gaps(df).first().active_days is None
