"""Prediction error metrics. Rows that cannot be scored are counted, never silently dropped."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import double_array, double_sql, finite_or_null
from halfstar.models.bias import BiasModel, term_of


def error_metrics(
    prediction: Column, label: str = "rating", skip_nulls: bool = True
) -> list[Column]:
    """Return aggregate expressions named rmse, n_scored and n_total.

    A row is scored if it has a finite label and a prediction. If ``skip_nulls`` is false, any unscored row makes the
    rmse null.
    """
    error = finite_or_null(label) - prediction
    rmse_col = F.sqrt(F.avg(error * error))
    n_scored = F.count(error)
    n_total = F.count("*")
    rmse_col = rmse_col if skip_nulls else F.when(n_scored == n_total, rmse_col)
    return [
        rmse_col.alias("rmse"),
        n_scored.alias("n_scored"),
        n_total.alias("n_total"),
    ]


def rmse(
    df: DataFrame,
    label: str = "rating",
    prediction: str = "prediction",
    skip_nulls: bool = True,
) -> DataFrame:
    """Return a single row of (rmse, n_scored, n_total)."""
    return df.agg(*error_metrics(F.col(prediction), label, skip_nulls))


def compute_validation_metrics(model: BiasModel, validation: DataFrame) -> DataFrame:
    """Evaluate the model on a validation set, returning a single row of (penalty, mu, rmse, n_scored, n_total)."""
    param_exprs = (
        f"{double_sql(model.penalty)} AS penalty",
        f"{double_sql(model.mu)} AS mu",
    )
    return rmse(model.predict(validation)).selectExpr(*param_exprs, "*")


def compare_predictions(df: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """Score several predictions in one pass, as (model, method, rmse, n_scored, n_total); ``model`` is 1-based."""
    scores = (
        F.struct(
            F.lit(model_number).alias("model"),
            F.lit(method).alias("method"),
            *error_metrics(prediction),
        )
        for model_number, (method, prediction) in enumerate(
            predictions.items(), start=1
        )
    )
    return df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def compare_nested_models(model: BiasModel, test: DataFrame) -> DataFrame:
    """Score the mean-only baseline and each nested model formed by adding one more effect.

    An effect does not depend on later effects, so the smaller models do not need refitting.
    """
    keys = list(model.effects)
    key_prefixes = (keys[:size] for size in range(len(keys) + 1))
    predictions = {
        " + ".join(["mean", *map(term_of, prefix)]): model.prediction(prefix)
        for prefix in key_prefixes
    }
    return compare_predictions(model.attach_effects(test), predictions)


def compute_effect_gains(
    model: BiasModel, test: DataFrame, keys_of: DataFrame | None = None
) -> DataFrame:
    """Compute each effect's reduction in mean squared error, as (term, n_scored, mse_gain, std_error, z_value).

    All effects are evaluated on the same rows, those that the full model can score. A user's errors are not
    independent, so the standard error is clustered by user. For ``keys_of``, see :meth:`BiasModel.attach_effects`.
    """
    keys = list(model.effects)
    squared_errors = [
        F.pow(F.col("rating") - model.prediction(keys[:size]), 2)
        for size in range(len(keys) + 1)
    ]
    gains = (
        F.sum(before - after).alias(term_of(key))
        for key, before, after in zip(keys, squared_errors, squared_errors[1:])
    )
    scored = model.residuals(test, keys_of).filter("residual IS NOT NULL")
    user_gains = scored.groupBy("user_id").agg(F.count("*").alias("n"), *gains)
    return (
        user_gains.unpivot("n", list(map(term_of, keys)), "term", "gain")
        .groupBy("term")
        .agg(
            F.expr("sum(n) AS n_scored"),
            F.expr("sum(gain) / sum(n) AS mse_gain"),
            F.expr("sum(gain * gain) AS gg"),
            F.expr("sum(gain * n) AS gn"),
            F.expr("sum(double(n) * n) AS nn"),
        )
        .withColumn(
            "std_error",
            F.expr(
                "sqrt(greatest(gg - mse_gain * (2 * gn - mse_gain * nn), 0)) / n_scored"
            ),
        )
        .selectExpr(
            "term",
            "n_scored",
            "mse_gain",
            "std_error",
            "try_divide(mse_gain, std_error) AS z_value",
        )
    )


def compute_user_ranking_metrics(
    lists: DataFrame, relevant_items: DataFrame, top_k: int
) -> DataFrame:
    """Evaluate (user_id, place, item_id) recommendations against distinct (user_id, item_id) pairs users later liked.

    Returns (user_id, n_liked, n_hits, ndcg) for users with both recommendations and at least one relevant item.
    """
    hits = (
        relevant_items.join(
            lists.select("user_id", "item_id", "place"), ["user_id", "item_id"], "left"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_liked"),
            F.expr("count(place) AS n_hits"),
            F.expr("coalesce(sum(1 / log2(place + 1)), 0) AS gain"),
        )
        .join(lists.filter("place = 1"), "user_id", "left_semi")
    )
    ideal_dcg = double_array(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, top_k + 1))
    )
    return hits.withColumn(
        "ndcg", F.col("gain") / ideal_dcg[F.expr(f"int(least(n_liked, {top_k})) - 1")]
    ).drop("gain")


def compute_ranking_metrics(
    lists: DataFrame, relevant_items: DataFrame, top_k: int
) -> DataFrame:
    """Aggregate :func:`compute_user_ranking_metrics` into one row of n_users and mean hit_rate, recall and ndcg."""
    return compute_user_ranking_metrics(lists, relevant_items, top_k).selectExpr(
        "count(*) AS n_users",
        "avg(sign(n_hits)) AS hit_rate",
        "avg(n_hits / n_liked) AS recall",
        "avg(ndcg) AS ndcg",
    )


def list_variety(lists: DataFrame) -> DataFrame:
    """Return a single row of recommendation diversity metrics.

    ``n_items`` counts the distinct items; ``top_item_share`` is the fraction of lists with the most frequent item.
    """
    counts = lists.groupBy("item_id").agg(
        F.expr("count(*) AS n"), F.expr("count_if(place = 1) AS n_first")
    )
    return counts.selectExpr(
        "count(*) AS n_items", "max(n) / sum(n_first) AS top_item_share"
    )
