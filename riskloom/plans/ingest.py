"""Landing jobs over the delivered transaction log: validation with quarantine and the keyed merge."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.corrections import current_view
from riskloom.session import new_run_dir, shared_dir
from riskloom.sources.landing import land_transactions
from riskloom.sources.tables import TRANSACTION_SCHEMA, TRANSACTION_TABLE, ddl, read_table
from riskloom.streaming.keyed_state import merge_delivery, read_state


def _stable_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder fixed by the job and its input; each run adds a newer run folder inside it."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/riskloom/{job}/{digest}"


def txn_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered record; good rows to a date-partitioned table, bad rows to quarantine.

    Returns every row with its ``txn_date`` and ``reject_reason`` as read back from both outputs.
    """
    schema = T.StructType.fromDDL(ddl(TRANSACTION_SCHEMA))
    out = _stable_dir(spark, "txn_landing", data_dir)
    curated, quarantine = land_transactions(read_table(spark, data_dir, TRANSACTION_TABLE), out, schema)
    names = [f.name for f in schema.fields]
    good = curated.select(*names, "txn_date", F.lit(None).cast("string").alias("reject_reason"))
    return good.unionByName(quarantine.select(*names, "txn_date", "reject_reason"))


def txn_correction_upsert(spark: SparkSession, data_dir: str, state_path: str | None = None, delivery: int = 0) -> DataFrame:
    """Current state per txn_id: the latest delivered version wins, voids delete, copies count once.

    The log in ``data_dir`` is merged as delivery number ``delivery`` into the state table at
    ``state_path`` (a new one if not given), which earlier deliveries have filled; a number merged
    before changes nothing.
    """
    log = read_table(spark, data_dir, TRANSACTION_TABLE)
    path = state_path or new_run_dir(spark, "txn_current_state")
    merge_delivery(log, path, delivery)
    return current_view(read_state(spark, path, log.schema))


# Reference SQL (DuckDB) for the two jobs above.
_TS = r"""CASE WHEN regexp_matches(txn_time, '^(\d{4}-\d{2}-\d{2}[ T]|\d{4}/\d{2}/\d{2} )\d{2}:\d{2}:\d{2}$')
          THEN try_strptime(txn_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S']) END"""

TXN_LANDING_INGEST_SQL = f"""
SELECT * EXCLUDE (ts), CAST(ts AS DATE) AS txn_date,
       CASE WHEN account_id IS NULL OR trim(account_id) = '' THEN 'missing_account'
            WHEN ts IS NULL THEN 'bad_time' WHEN txn_amount IS NULL THEN 'missing_amount' END AS reject_reason
FROM (SELECT *, {_TS} AS ts FROM account_txns)
"""

TXN_CORRECTION_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM account_txns)
WHERE rn = 1 AND record_type <> 'void'
"""

STREAM_QUALITY_MONITOR_SQL = f"""
WITH p AS (SELECT *, {_TS} AS ts FROM account_txns),
q AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(ts)) / 3.6e9 AS lag FROM p)
SELECT CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE account_id IS NULL) AS null_account, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE txn_amount IS NULL) AS null_amount, count(*) FILTER (WHERE txn_amount = 0) AS zero_amount,
       count(*) FILTER (WHERE txn_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE NOT coalesce(upper(dc_flag) IN ('D', 'DEBIT', '借', '1', 'C', 'CREDIT', '贷', '0', '2'), false))
         AS unknown_direction,
       count(*) FILTER (WHERE ts IS NOT NULL AND lag > 1) AS late_rows,
       max(CASE WHEN ts IS NOT NULL THEN lag END) AS max_lag_hours
FROM q GROUP BY 1
"""
