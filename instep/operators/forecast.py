"""Predict which rows the next batch will change, so that hot and cold rows can be stored separately."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, count, count_if, lit

from instep.functions.columns import col, cols
from instep.schema import Table
from instep.scratch import checkpoint
from instep.sources.feeds import Feed

_DEFAULT_PROBABILITY = 0.5

# The isotonic fit has flat segments. This weight breaks ties between equal predictions by change rate.
_TIE_BREAK = 1e-6


def predict_changed_keys(table: Table, feed: Feed) -> DataFrame:
    """Hold out a feed's last batch and predict the probability (``chance``) that it changes each stored key.

    The model is an isotonic regression from a key's historical changes per batch to the fraction of such keys that
    changed in the next batch. It is trained on the second-to-last batch to avoid leaking holdout data, with one
    weighted point per distinct count so the training set does not grow with the table. The output includes
    ``earlier_changes`` and the true label, ``changed``, for evaluation.
    """
    batches = feed.batches()
    training_batch, holdout_batch = [None, None, *batches][-2:]
    activity = checkpoint(
        _compute_key_activity(table, feed, training_batch, holdout_batch)
    )
    output_columns = [*cols(table.spec.require_key()), "earlier_changes", "changed"]
    if training_batch is None or activity.isEmpty():
        return activity.select(
            *output_columns, lit(_DEFAULT_PROBABILITY).alias("chance")
        )

    training_data = activity.groupBy(
        (col("__before_training") / max(len(batches) - 2, 1)).alias("__rate")
    ).agg(
        avg(col("__in_training").cast("double")).alias("__share"),
        count("*").alias("__keys"),
    )
    estimator = IsotonicRegression(
        featuresCol="__rate",
        labelCol="__share",
        weightCol="__keys",
        predictionCol="chance",
    )
    features = activity.withColumn(
        "__rate", col("earlier_changes") / (len(batches) - 1)
    )
    adjusted_probability = col("chance") * (1 - _TIE_BREAK) + _TIE_BREAK * col(
        "__rate"
    ) / (col("__rate") + 1)
    return (
        estimator.fit(training_data)
        .transform(features)
        .select(*output_columns, adjusted_probability.alias("chance"))
    )


def _compute_key_activity(
    table: Table, feed: Feed, training_batch: int | None, holdout_batch: int | None
) -> DataFrame:
    """Count each stored key's changes before the training and holdout batches, and flag whether it changed in each."""
    key = table.spec.require_key()
    batch = col(feed.batch_column)
    counts = (
        feed.rows.select(*cols(key), batch, col(feed.seq_column))
        .distinct()
        .groupBy(*cols(key))
        .agg(
            count_if(batch < training_batch).alias("__before_training"),
            bool_or(batch == training_batch).alias("__in_training"),
            count_if(batch < holdout_batch).alias("earlier_changes"),
            bool_or(batch == holdout_batch).alias("changed"),
        )
    )
    defaults = {
        "__before_training": 0,
        "__in_training": False,
        "earlier_changes": 0,
        "changed": False,
    }
    return table.rows.select(*cols(key)).join(counts, key, "left").fillna(defaults)
