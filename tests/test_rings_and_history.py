"""Rings of linked records, and the history of the daily features."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from riskloom.operators.feature_history import feature_versions, known_at, take_in
from riskloom.operators.rings import linked_groups, ring_report
from riskloom.operators.transactions import account_daily_features, account_window_features, normalize_transactions
from riskloom.sources.tables import read_table
from tests.conftest import _close


def _brute_groups(details):
    group = {i: i for i, _ in details}
    for _, detail in details:
        if detail is not None:
            held = {group[i] for i, d in details if d == detail}
            group = {i: min(held) if g in held else g for i, g in group.items()}
    return group


def test_linked_groups_match_brute_force(spark):
    draw = random.Random(4)
    details = [(i, f"n{draw.randrange(150)}") for i in range(100) for _ in range(draw.randrange(1, 3))]
    chain = list(range(1000, 1040))
    draw.shuffle(chain)                                       # a long chain in no order
    details += [(i, f"c{k + j}") for k, i in enumerate(chain) for j in (0, 1)]
    details += [(i, "busy") for i in range(2000, 2060)] + [(3000, None), (3001, None), (5, "n1"), (5, "n1")]
    df = spark.createDataFrame(details, "id long, detail string")
    found = {r.id: r.group for r in linked_groups(df).collect()}
    assert found == _brute_groups(details)
    assert {found[i] for i in chain} == {1000}
    assert linked_groups(df.limit(0)).count() == 0


def test_ring_report_counts_members_and_defaults(spark):
    records = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1), (4, 1), (None, 1)], "ref long, bad long")
    details = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y")], "id long, detail string")
    rows = {tuple(r) for r in ring_report(records, details, "ref", "bad").collect()}
    assert rows == {(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1), (4, 4, 1, 1)}


def _same(a, b):
    key = lambda r: (r.account_id, r.transaction_date)
    a, b = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert len(a) == len(b) > 0
    assert all(_close(x, y) for r, s in zip(a, b) for x, y in zip(r, s))


def test_past_features_can_be_read_as_known(spark, sf0001, tmp_path):
    log = normalize_transactions(read_table(spark, sf0001, "account_txns"), keep=("ingest_ts",)).cache()
    half, folder = datetime.date(2024, 1, 1), str(tmp_path / "history")
    before = log.where(F.col("ingest_ts") < F.lit(half))
    first = take_in(before, folder).count()
    history = take_in(log, folder)
    n = history.count()
    assert 0 < first < n == history.select("account_id", "transaction_date", "known_from").distinct().count()
    assert take_in(log, folder).count() == n                  # a repeated run adds nothing
    _same(history.where("known_until is null").drop("known_from", "known_until"), account_daily_features(log))
    _same(known_at(history, half), account_daily_features(before))
    log.unpersist()


def test_features_of_a_large_log_are_dealt_over_more_tasks(spark, sf0001):
    log = normalize_transactions(read_table(spark, sf0001, "account_txns"), keep=("ingest_ts",))
    obs = log.select("account_id", F.date_add("txn_date", 1).alias("observation_date")).distinct().limit(50).cache()
    daily, dealt = account_daily_features(log), account_daily_features(log, tasks=9)
    assert dealt.rdd.getNumPartitions() == 9
    _same(daily, dealt)
    windows = [{tuple(r)[:2]: tuple(r) for r in account_window_features(d, obs, (30,), tasks=n).collect()} for d, n in ((daily, 0), (dealt, 9))]
    assert windows[0].keys() == windows[1].keys()
    assert all(_close(x, y) for k, row in windows[0].items() for x, y in zip(row, windows[1][k]))
    _same(feature_versions(log).drop("known_from").groupBy("account_id", "transaction_date").count(),
          feature_versions(log, tasks=9).groupBy("account_id", "transaction_date").count())
