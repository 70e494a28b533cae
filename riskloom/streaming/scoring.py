"""Applications scored as they arrive, with a model that a training run saved."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.operators.modeling import TrainedModel
from riskloom.plans.jobs import ModelColumns, load_cleaning_steps, score_with_history
from riskloom.streaming.batches import commit_batch, read_committed, run_until_caught_up


def scoring_stream(stream: DataFrame, daily: DataFrame, model_folder: str, out_path: str, checkpoint: str,
                   cols: ModelColumns = ModelColumns()) -> DataFrame:
    """One default probability per application of a stream; copies, in whatever batch, are scored once.

    ``daily`` is the table of the accounts' daily features. The numbers of scored applications are kept in the
    checkpointed state, and each batch is written once under its number, so neither a restart nor a repeated
    batch scores an application twice.
    """
    spark = stream.sparkSession
    trained, steps = TrainedModel.load(spark, f"{model_folder}/model"), load_cleaning_steps(spark, model_folder)
    score = lambda rows: score_with_history(rows, daily, trained, steps, cols)
    new = stream.dropDuplicates([cols.id])
    run_until_caught_up(new.writeStream.foreachBatch(lambda rows, n: commit_batch(score(rows), out_path, n)), checkpoint)
    empty = score(spark.createDataFrame([], stream.schema)).schema
    return read_committed(spark, out_path, empty).drop("batch_id")
