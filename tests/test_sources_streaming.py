"""Keyed merge laws, delimited ingest, landing validation and streaming restarts on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from riskloom.sources.delimited import read_delimited
from riskloom.sources.landing import header_check, land_transactions, latest_landing, validate_transactions

LOG_SCHEMA = ("txn_id string, account_id string, customer_id string, txn_time string, txn_amount double, "
              "dc_flag string, channel string, merchant_category string, balance_after_txn double, "
              "record_type string, memo string, ingest_ts timestamp_ntz")


def _log(spark):
    # Made-up deliveries: a re-sent copy, an amendment, a void, and a late older version.
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        ("T1", "A1", None, "2024-01-01 00:10:00", 10.0, "D", "POS", None, None, "new", None, t + h),
        ("T1", "A1", None, "2024-01-01 00:10:00", 10.0, "D", "POS", None, None, "new", None, t + h),
        ("T1", "A1", None, "2024-01-01 00:10:00", 12.0, "D", "POS", None, None, "amend", None, t + 3 * h),
        ("T2", "A2", None, "2024-01-01 01:00:00", 5.0, "C", "ATM", None, None, "new", None, t + 2 * h),
        ("T2", "A2", None, "2024-01-01 01:00:00", 5.0, "C", "ATM", None, None, "void", None, t + 4 * h),
        ("T3", "A1", None, "2024-01-02 09:00:00", 7.0, "d", "ONLINE", None, None, "new", None, t + 30 * h),
        ("T2", "A2", None, "2024-01-01 01:00:00", 5.0, "C", "ATM", None, None, "new", None, t + 2 * h),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _key_rows(df):
    return sorted((r.txn_id, r.record_type, r.txn_amount, str(r.ingest_ts)) for r in df.collect())


def test_landing_reasons_follow_check_order(spark):
    rows = [("T1", " ", None, "bad", None, None, None, None, None, "new", None, dt.datetime(2024, 1, 1)),
            ("T2", "A", None, None, None, None, None, None, None, "new", None, dt.datetime(2024, 1, 1)),
            ("T3", "A", None, "2024-01-01 00:00:00", None, None, None, None, None, "new", None, dt.datetime(2024, 1, 1)),
            ("T4", "A", None, "2024-01-01 00:00:00", 1.0, "X", None, None, None, "new", None, dt.datetime(2024, 1, 1))]
    got = {r.txn_id: (r.reject_reason, r.txn_date) for r in validate_transactions(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {"T1": ("missing_account", None), "T2": ("bad_time", None),
                   "T3": ("missing_amount", dt.date(2024, 1, 1)), "T4": (None, dt.date(2024, 1, 1))}


def test_delimited_null_tokens_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write('id,name,amount\n1,NULL,N/A\n2," Bob ",3.5\n3,,#N/A\n4,"line\nbreak",7\n')
    got = {r.id: (r.name, r.amount) for r in read_delimited(spark, folder, "id bigint, name string, amount double").collect()}
    assert got == {1: (None, None), 2: (" Bob ", 3.5), 3: (None, None), 4: ("line\nbreak", 7.0)}


def test_landing_and_merge_match_sql(spark, sf001, oracle):
    from riskloom.plans import ingest
    from tests.conftest import assert_same_multiset, assert_same_rows

    got = ingest.txn_correction_upsert(spark, sf001).collect()
    assert_same_rows(got, oracle(ingest.TXN_CORRECTION_UPSERT_SQL), ["txn_id"])
    landed = ingest.txn_landing_ingest(spark, sf001).collect()
    want = oracle(ingest.TXN_LANDING_INGEST_SQL)
    assert_same_multiset(landed, want, list(want[0].keys()))


def test_delimited_types_are_inferred_after_null_tokens(spark):
    from riskloom.sources.delimited import read_delimited_inferred

    folder = tempfile.mkdtemp(prefix="csv-infer-")
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("id,amount,day,name,empty\n1,2.5,2024-01-02,a,\n2,NA,2024/01/03,b,\n3,4,NULL,10+,\n")
    df = read_delimited_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types == {"id": "bigint", "amount": "double", "day": "timestamp_ntz", "name": "string",
                     "empty": "string"}
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.amount for r in rows] == [2.5, None, 4.0] and rows[2].day is None
    assert read_delimited_inferred(spark, folder, limit=2).count() == 2


def test_table_sink_never_overwrites(spark):
    import pytest as _pytest

    from riskloom.sources.tables import write_table

    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
    assert sorted(r.id for r in write_table(df, path).collect()) == [1, 2]
    with _pytest.raises(Exception):
        write_table(df, path)
    back = write_table(df, path + "_csv", fmt="csv")
    assert sorted(r.id for r in back.collect()) == ["1", "2"]


def test_headers_are_checked_per_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text(' Table_Name ,"COLUMN_NAME",remark\nt,c,r\n')
    (tmp_path / "short.csv").write_text("column_name\n")
    (tmp_path / "void.csv").write_text("")
    got = {r.file_name: tuple(r)[1:] for r in header_check(spark, str(tmp_path), ["table_name", "column_name"],
                                                          ["is_id", "remark"]).collect()}
    assert got == {"good.csv": (True, [], ["remark"]), "short.csv": (False, ["table_name"], []),
                   "void.csv": (False, ["table_name", "column_name"], [])}


def test_landing_without_good_or_bad_rows_and_half_written_runs(spark, tmp_path):
    schema = "txn_id string, account_id string, txn_time string, txn_amount double"
    good, bad = ("T1", "A1", "2024-01-02 03:04:05", 1.0), ("T2", None, "never", None)
    for rows in ([good], [bad], []):
        df = spark.createDataFrame(rows, schema)
        land_transactions(df, str(tmp_path))
        curated, quarantine = latest_landing(spark, str(tmp_path), df.schema)
        assert [r.txn_id for r in curated.collect()] == [r[0] for r in rows if r == good]
        assert [(r.txn_id, r.reject_reason) for r in quarantine.collect()] == [(r[0], "missing_account") for r in rows if r == bad]
    land_transactions(spark.createDataFrame([good], schema), str(tmp_path))
    # A newer run that stopped before its second table was written.
    validate_transactions(spark.createDataFrame([bad], schema)).write.parquet(str(tmp_path / "run=9999" / "curated"))
    assert latest_landing(spark, str(tmp_path), df.schema)[0].first().txn_id == "T1"
