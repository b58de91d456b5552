"""Walk-forward ridge regression: each day is predicted by a model trained only on earlier days."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def predict_held_out(
    examples: DataFrame, prior_weights: Mapping[str, float], prior_strength: float
) -> DataFrame:
    """Return the ``held_out`` examples with a linear ``prediction`` of their ``label``.

    ``examples`` must also have a string ``segment``, a ``day`` and the non-null features named in
    ``prior_weights``. One model is fitted per segment and day, on that segment's earlier examples
    that are not held out. Weights are regularized towards the prior, and equal it when there is no
    training data yet.

    Spark sums the normal equations per segment and day, so a segment's task gets one row per day.
    """
    features = list(prior_weights)
    prior = np.array(list(prior_weights.values()))
    products = [
        f"{left} * {right}" for left in features for right in (*features, "label")
    ]
    # Decimal sums are independent of row order, which keeps the weights deterministic.
    sums = ", ".join(
        f"double(sum(cast({term} * counts AS decimal(28, 9))))" for term in products
    )

    def fit_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        daily = np.stack(pdf["sums"]).reshape(
            len(pdf), len(features), len(features) + 1
        )
        cumulative = np.concatenate(
            [np.zeros_like(daily[:1]), daily[:-1].cumsum(axis=0)]
        )
        gram = cumulative[:, :, :-1] + prior_strength * np.eye(len(features))
        moments = cumulative[:, :, -1:] + prior_strength * prior[:, None]
        weights = np.linalg.solve(gram, moments)[:, :, 0]
        return pdf[["segment", "day"]].assign(weights=list(weights))

    models = (
        examples.withColumn("counts", (~col("held_out")).cast("int"))
        .groupBy("segment", "day")
        .agg(expr(f"array({sums})").alias("sums"))
        .groupBy("segment")
        .applyInPandas(fit_segment, "segment string, day date, weights array<double>")
    )
    prediction = sum(col(name) * col("weights")[i] for i, name in enumerate(features))
    holdout = examples.where("held_out").join(models, ["segment", "day"])
    return holdout.withColumn("prediction", prediction).drop("weights")
