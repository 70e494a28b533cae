"""Landing folders: transaction validation with quarantine, and file inventories."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col
from riskloom.functions.parsing import parse_time_text
from riskloom.functions.shipping import ship_module

ship_module(__name__)

# Checks applied to each delivered transaction row, in order; the first failure is the reason.
REJECT_REASONS = ("missing_account", "bad_time", "missing_amount")


def validate_transactions(txns: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """All input columns (cast to ``schema`` when given), ``txn_date`` and ``reject_reason`` (null when good)."""
    if schema is not None:
        txns = txns.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    ts = parse_time_text(col("txn_time"))
    reason = (F.when(col("account_id").isNull() | (F.trim(col("account_id")) == ""), F.lit(REJECT_REASONS[0]))
              .when(ts.isNull(), F.lit(REJECT_REASONS[1]))
              .when(col("txn_amount").isNull(), F.lit(REJECT_REASONS[2])))
    return txns.select("*", F.to_date(ts).alias("txn_date"), reason.alias("reject_reason"))


def land_transactions(txns: DataFrame, out_dir: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Write good rows to a table partitioned by ``txn_date`` and bad rows, with reasons, to quarantine.

    Each run writes a new, time-ordered run folder under ``out_dir`` and
    nothing is deleted; :func:`latest_landing` reads the newest complete run,
    so re-running over the same input replaces the current output instead of
    adding to it. Returns both tables as read back.
    """
    checked = validate_transactions(txns, schema)
    spark = txns.sparkSession
    run = f"{out_dir.rstrip('/')}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    # Rebalance on the partition column: AQE sizes the write tasks, splitting a hot date and merging small ones.
    good.hint("rebalance", "txn_date").write.partitionBy("txn_date").parquet(f"{run}/curated")
    checked.where(F.col("reject_reason").isNotNull()).write.parquet(f"{run}/quarantine")
    return _read_run(spark, run, checked.schema)


def _read_run(spark: SparkSession, run: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A delivery may have no good or no bad row, and then no file to infer a schema from."""
    good = T.StructType([f for f in schema.fields if f.name != "reject_reason"])
    return spark.read.schema(good).parquet(f"{run}/curated"), spark.read.schema(schema).parquet(f"{run}/quarantine")


def latest_landing(spark: SparkSession, out_dir: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The curated and quarantine tables of the newest complete landing run under ``out_dir``.

    ``schema`` is that of the delivered rows. A run is complete once both tables carry the writer's success mark.
    """
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(_uri(out_dir.rstrip("/")))
    runs = sorted((i for i in filesystem.get_file_info(pafs.FileSelector(inner))
                   if i.type == pafs.FileType.Directory and i.base_name.startswith("run=")), key=lambda i: i.base_name)
    for run in reversed(runs):
        marks = filesystem.get_file_info([f"{run.path}/{part}/_SUCCESS" for part in ("curated", "quarantine")])
        if all(m.type == pafs.FileType.File for m in marks):
            checked = validate_transactions(spark.createDataFrame([], schema)).schema
            return _read_run(spark, f"{out_dir.rstrip('/')}/{run.base_name}", checked)
    raise FileNotFoundError(f"no complete landing run under {out_dir}")


# Formats recognised by file extension.
KNOWN_FORMATS = ("csv", "xlsx", "xls", "parquet")
INVENTORY_SCHEMA = "file_name string, format string, size_bytes bigint, readable boolean, error string"


def _probe(path: str, fmt: str) -> str | None:
    """None when the first five rows read in ``fmt``; otherwise a short error message."""
    from pyarrow import fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    try:
        filesystem, inner = pafs.FileSystem.from_uri(path)
        if fmt == "parquet":
            import pyarrow.parquet as pq
            with filesystem.open_input_file(inner) as f:
                pf = pq.ParquetFile(f)
                if pf.metadata.num_row_groups:
                    next(pf.iter_batches(batch_size=5), None)
        elif fmt == "csv":
            import pyarrow.csv as pcsv
            with filesystem.open_input_stream(inner) as f:
                reader = pcsv.open_csv(f)
                reader.read_next_batch()
        elif fmt == "xlsx":
            from riskloom.sources.workbooks import read_first_sheet
            with filesystem.open_input_file(inner) as f:
                read_first_sheet(f.read(), limit=5)
        elif fmt == "xls":
            return "legacy binary workbooks are not supported"
        else:
            return "unknown format"
        return None
    except StopIteration:
        return None
    except Exception as exc:
        return f"{type(exc).__name__}: {exc}"


def _probe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        errors = [_probe(p, f) for p, f in zip(pdf["path"], pdf["format"])]
        yield pd.DataFrame({
            "file_name": pdf["file_name"], "format": pdf["format"], "size_bytes": pdf["size_bytes"].astype("int64"),
            "readable": [e is None for e in errors], "error": errors})


def _uri(path: str) -> str:
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + path[len("file:"):]
    return "file://" + os.path.abspath(path)


def _files(folder: str) -> list[tuple[str, str, int]]:
    """Path, name and size of every file directly in ``folder``.

    The folder is listed like Spark's own file index does, from metadata only and without subfolders
    (Spark's file sources skip empty files, so they cannot list them).
    """
    from pyarrow import fs as pafs

    prefix = _uri(folder.rstrip("/"))
    filesystem, inner = pafs.FileSystem.from_uri(prefix)
    return [(f"{prefix}/{info.base_name}", info.base_name, int(info.size))
            for info in filesystem.get_file_info(pafs.FileSelector(inner, recursive=False))
            if info.type == pafs.FileType.File]


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``: format, size, readability and the reason when unreadable.

    Each file is probed on an executor by reading at most five rows.
    """
    rows = []
    for path, name, size in _files(folder):
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        rows.append((path, name, size, ext if ext in KNOWN_FORMATS else "unknown"))
    listed = spark.createDataFrame(rows, "path string, file_name string, size_bytes bigint, format string")
    return listed.repartition(max(1, min(len(rows), spark.sparkContext.defaultParallelism))).mapInPandas(
        _probe_batches, INVENTORY_SCHEMA)


def header_check(spark: SparkSession, folder: str, required: Sequence[str], optional: Sequence[str]) -> DataFrame:
    """Per delimited file of a folder: whether its header has every required column, and what is missing.

    Only headers count, trimmed and in lower case; an empty file lacks every column.
    """
    rows = []
    for path, name, size in _files(folder):
        header = spark.read.option("escape", '"').csv(path).first() if size else ()
        found = {c.strip().lower() for c in header or () if c}
        missing = [c for c in required if c not in found]
        rows.append((name, not missing, missing, [c for c in optional if c in found]))
    return spark.createDataFrame(rows, "file_name string, is_valid boolean, missing_required array<string>, "
                                       "available_optional array<string>")
