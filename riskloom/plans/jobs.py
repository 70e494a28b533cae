"""End-to-end jobs.

* ``labelled_table_job`` - a labelled application table: quality, cleaning,
  screening, time split, boosted trees, evaluation.
* ``transaction_log_job`` - a transaction log: column resolution, quality,
  cleaning, daily account features and their profile.
* ``table_plus_log_job`` - both: point-in-time window features from the log
  attached to the cleaned applications, then as the labelled job.

Every intermediate result named in a job's description is written under a
fresh run folder in the shared folder; the functions return the final table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import with_scalars
from riskloom.operators import evaluation as ev
from riskloom.operators import modeling as md
from riskloom.operators import profiling as pr
from riskloom.operators import transactions as tx
from riskloom.operators import txn_quality as tq
from riskloom.operators.catalog import inferred_roles, txn_column_resolution
from riskloom.operators.cleaning import apply_cleaning, apply_row_steps
from riskloom.operators.screening import flagged_columns
from riskloom.plans.application_quality import QualityReport, quality_report, recommended_plan, run_cleaning
from riskloom.plans.catalog_screening import screen_table
from riskloom.plans.model_evaluation import production_scored_set
from riskloom.plans.modeling import ID_COLUMN, LABEL, OBSERVATION_TIME, labelled_rows
from riskloom.session import new_run_dir, tasks_for
from riskloom.sources.tables import APPLICATION_TABLE, TRANSACTION_TABLE, read_table


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> DataFrame:
    return _write(spark.createDataFrame(rows, schema), path)


@dataclass(frozen=True)
class ModelColumns:
    """The columns of a modelling table that have a part of their own; ``barred`` ones never reach the model.

    ``account`` links the table to a transaction log, where there is one.
    """

    label: str = LABEL
    id: str = ID_COLUMN
    time: str = OBSERVATION_TIME
    barred: tuple[str, ...] = ()
    account: str = "account_id"

    def flagged(self, table: DataFrame) -> list[str]:
        return flagged_columns(screen_table(table, self.label, self.id, self.time))


def _model_and_evaluate(spark: SparkSession, table: DataFrame, raw_flags: list[str], out: str,
                        cols: ModelColumns = ModelColumns()) -> DataFrame:
    """Screen, split by time, fit boosted trees, score and evaluate; returns the test scores."""
    screen = _write(screen_table(table, cols.label, cols.id, cols.time), f"{out}/screening")
    flagged = {cols.id, cols.label, cols.time, *cols.barred, *flagged_columns(screen), *raw_flags}
    # What cleaning derives from a flagged column tells as much as the column.
    excluded = sorted(flagged | {f"{c}_missing" for c in flagged})
    rows = _write(md.time_split(labelled_rows(table, cols.label), cols.time, cols.id), f"{out}/split_rows")
    features = md.model_features(rows, excluded)
    trained = md.fit(md.gbt_pipeline(features), rows.where(F.col("split") == "train"), features, cols.label)
    trained.save(spark, f"{out}/model")
    scores = _write(trained.score(rows, [cols.id, "split", cols.label]), f"{out}/scores")
    test = scores.where(F.col("split") == "test")
    scored = test.select(F.col(cols.id).alias("application_id"), "score", F.col(cols.label).alias("label"))
    _write(with_scalars(ev.roc_auc(scored), ev.ks_statistic(scored)), f"{out}/metrics")
    _write(ev.score_deciles(scored), f"{out}/deciles")
    _write(ev.approval_thresholds(scored), f"{out}/thresholds")
    _write_rows(spark, md.impurity_importance(trained, features), "feature string, importance double, rank bigint",
                f"{out}/feature_importance")
    spark.createDataFrame([(json.dumps({"features": features, "excluded": excluded}),)], "run string").write.text(
        f"{out}/run_info")
    return test.select(cols.id, cols.label, "score")


def _clean_table(table: DataFrame, out: str, cols: ModelColumns = ModelColumns()) -> DataFrame:
    found = quality_report(table, cols.label, cols.id)
    report = QualityReport(**{f.name: _write(getattr(found, f.name), f"{out}/quality/{f.name}") for f in fields(found)})
    _write(report.score(), f"{out}/quality/score")
    protected = (cols.label, cols.id, cols.time, cols.account)
    plan = _write(recommended_plan(table, report, protected, cols.id), f"{out}/cleaning_plan")
    cleaning = apply_cleaning(table, plan, protected, id_col=cols.id)
    _write(cleaning.log, f"{out}/cleaning_log")
    steps = [(i, json.dumps(step)) for i, step in enumerate(cleaning.row_steps)]
    _write_rows(table.sparkSession, steps, "step_no int, step string", f"{out}/cleaning_steps")
    return _write(cleaning.table, f"{out}/cleaned")


def train_on_table(table: DataFrame, cols: ModelColumns, out: str) -> DataFrame:
    """Check, clean, screen, split, train and evaluate on any labelled table; ID, label and score of the test rows.

    Everything found on the way is written under ``out``, a new folder.
    """
    cleaned = _clean_table(table, out, cols)
    return _model_and_evaluate(table.sparkSession, cleaned, cols.flagged(table), out, cols)


def labelled_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry A: check, clean, screen, split, train and evaluate; test-set default probabilities."""
    apps = read_table(spark, data_dir, APPLICATION_TABLE)
    return train_on_table(apps, ModelColumns(), new_run_dir(spark, "labelled_table_job"))


def transaction_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry B: resolve columns, score quality, clean, and write daily account features with their profile."""
    out = new_run_dir(spark, "transaction_log_job")
    log = read_table(spark, data_dir, TRANSACTION_TABLE)
    # Names decide: a column of unique values in a log is a transaction's ID, not an account.
    names = pr.schema_rows({TRANSACTION_TABLE: log}).withColumn("unique_rate", F.lit(None).cast("double"))
    resolved = txn_column_resolution(inferred_roles(names)).first()
    if resolved is None or not resolved.usable:
        raise ValueError("the log lacks an account, time or amount column")
    _write(spark.createDataFrame([resolved]), f"{out}/columns")
    cols = tx.TxnColumns(resolved.account_column, resolved.time_column, resolved.amount_column,
                         resolved.direction_column, "channel" if "channel" in log.columns else None)
    time_q = _write(tq.txn_time_quality(log, cols.time), f"{out}/quality/time")
    activity = _write(tq.txn_account_activity(log, cols.account), f"{out}/quality/accounts")
    amounts = _write(tq.txn_amount_stats(log, cols.amount), f"{out}/quality/amounts")
    if cols.direction:
        _write(tq.txn_direction_stats(log, cols.direction), f"{out}/quality/directions")
    _write(tq.txn_calendar_gaps(log, cols.time), f"{out}/quality/calendar")
    _write(tq.txn_quality_score(time_q, activity, amounts), f"{out}/quality/score")
    protected = [c for c in (cols.account, cols.time, cols.amount, cols.direction, cols.channel) if c]
    cleaning = apply_cleaning(log, [{"priority": 8, "action": "drop_constant_columns", "column_name": None}],
                              protected=protected)
    _write(cleaning.log, f"{out}/cleaning_log")
    daily = _write(tx.account_daily_features(tx.normalize_transactions(cleaning.table, cols, keep=()), tasks=tasks_for(log)),
                   f"{out}/daily_features")
    _write(pr.feature_profile(daily), f"{out}/feature_profile")
    return daily


def train_with_history(table: DataFrame, log: DataFrame, cols: ModelColumns, out: str) -> DataFrame:
    """As :func:`train_on_table`, with look-back features of each row's account taken from a transaction log.

    :func:`score_with_history` scores new rows with what is written under ``out``.
    """
    cleaned = _clean_table(table, out, cols)
    tasks = tasks_for(log)
    daily = _write(tx.account_daily_features(tx.normalize_transactions(log, keep=()), tasks=tasks), f"{out}/daily_features")
    obs = tx.observations(table, cols.account, cols.time)
    window = _write(tx.account_window_features(daily, obs, tasks=tasks), f"{out}/window_features")
    _write(tx.cutoff_audit(daily, obs), f"{out}/cutoff_audit")
    merged = _write(tx.attach_features(cleaned, window, cols.account, cols.time), f"{out}/merged")
    return _model_and_evaluate(table.sparkSession, merged, cols.flagged(table), out, cols)


def score_with_history(rows: DataFrame, daily: DataFrame, trained: md.TrainedModel, steps: list[dict], cols: ModelColumns) -> DataFrame:
    """ID and score of new rows, cleaned with the values learned in training.

    ``daily`` holds the accounts' daily features. A score depends on nothing but its own row and the days of
    its account before the row's date.
    """
    obs = tx.observations(rows, cols.account, cols.time)
    history = daily.join(obs.select("account_id").distinct(), "account_id", "left_semi")
    features = tx.account_window_features(history, obs)
    return trained.score(tx.attach_features(apply_row_steps(rows, steps), features, cols.account, cols.time), [cols.id])


def load_cleaning_steps(spark: SparkSession, folder: str) -> list[dict]:
    """The cleaning steps that a training run saved under its folder."""
    return [json.loads(r.step) for r in spark.read.parquet(f"{folder}/cleaning_steps").orderBy("step_no").collect()]


def table_plus_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry C: window features from the log attached to the cleaned applications, then train and evaluate."""
    return train_with_history(read_table(spark, data_dir, APPLICATION_TABLE), read_table(spark, data_dir, TRANSACTION_TABLE),
                              ModelColumns(), new_run_dir(spark, "table_plus_log_job"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of a modelling run with warning flags."""
    apps = read_table(spark, data_dir, APPLICATION_TABLE)
    report = quality_report(apps)
    label = report.label.first()
    quality = report.score().first()
    log = run_cleaning(spark, apps).log.orderBy("step_no").collect()
    scored = production_scored_set(spark, data_dir)
    auc = ev.roc_auc(scored).first().auc
    ks = ev.ks_statistic(scored).first().ks
    rows = [
        ("data", "rows", float(apps.count()), None),
        ("data", "positive_rate", label.positive_rate, None),
        ("quality", "score", float(quality.score), None),
        ("cleaning", "steps_done", float(sum(1 for r in log if r.status == "done")), None),
        ("cleaning", "rows_removed", float(log[0].rows_before - log[-1].rows_after) if log else 0.0, None),
        ("model", "auc", auc, None if auc is None else "weak" if auc < 0.7 else "suspected_leak" if auc > 0.95
         else None),
        ("model", "ks", ks, None if ks is None else "weak" if ks < 0.2 else None),
    ]
    return spark.createDataFrame(rows, "section string, metric string, value double, flag string")
