"""Principal component analysis (PCA) of daily forward curve moves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    collect_list,
    count,
    covar_pop,
    dayofmonth,
    lag,
    ln,
    posexplode,
    struct,
)

from wattledger.functions.calendar import calendar_months_between
from wattledger.functions.measures import safe_divide
from wattledger.operators.curves import (
    DESK_DATE,
    is_forward,
    get_leg_prices,
    with_previous_price,
)
from wattledger.operators.effort import estimate_partitions

OUTRIGHT_MODEL_CURVES = ("henry_hub", "ad_hub_on_peak", "ad_hub_off_peak")
HORIZON_MONTHS = 12

# Daily log returns above this magnitude are treated as data entry errors.
MAX_DAILY_MOVE = 0.5

_RESULT_SCHEMA = (
    "curve string, factor int, months_ahead int, vectors long, variance_share double, "
    "loading double"
)


def compute_risk_factors(
    curves: DataFrame, legs: Sequence[str] = OUTRIGHT_MODEL_CURVES, num_factors: int = 3
) -> DataFrame:
    """Compute the leading principal components of each leg's daily moves, pooled across desks.

    Spark aggregates each covariance matrix entry, so a leg's task receives only 144 entries. Signs
    are normalized so that each factor's largest loading by magnitude is positive.
    """

    def decompose_covariance(covariance_pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = covariance_pdf.pivot(
            index="row", columns="column", values="covariance"
        ).to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        num_vectors = covariance_pdf["vectors"].iloc[0]
        rows = []
        if num_vectors > HORIZON_MONTHS and covariance_pdf["varies"].any():
            for factor in range(1, num_factors + 1):
                component, variance_share = (
                    eigenvectors[:, -factor],
                    max(eigenvalues[-factor], 0) / matrix.trace(),
                )
                loadings = component * np.sign(component[np.abs(component).argmax()])
                rows += [
                    (
                        covariance_pdf["leg"].iloc[0],
                        factor,
                        month,
                        num_vectors,
                        variance_share,
                        loading,
                    )
                    for month, loading in enumerate(loadings, start=1)
                ]
        return pd.DataFrame(rows)

    return (
        compute_daily_move_vectors(curves, legs)
        .select("leg", "moves", posexplode("moves").alias("row", "x"))
        .select("leg", "row", "x", posexplode("moves").alias("column", "y"))
        .groupBy("leg", "row", "column")
        .agg(
            count("*").alias("vectors"),
            covar_pop("x", "y").alias("covariance"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .groupBy("leg")
        .applyInPandas(decompose_covariance, _RESULT_SCHEMA)
    )


def compute_daily_move_vectors(curves: DataFrame, legs: Sequence[str]) -> DataFrame:
    """Compute log returns (``moves``) for the next twelve delivery months per desk, leg and date.

    A vector is included only if every month was also priced on the desk's previous trade date.
    """
    session_keys = [*DESK_DATE, "market"]
    date_window = Window.partitionBy("desk_id", "market").orderBy("trade_date")
    previous_trade_date = lag("trade_date").over(date_window)
    trading_sessions = (
        curves.select(session_keys)
        .distinct()
        .withColumn("previous_date", previous_trade_date)
    )
    monthly_contracts = curves.where(is_forward() & (dayofmonth("strip") == 1))
    repartitioned = monthly_contracts.repartition(
        estimate_partitions(curves, len(legs)), "desk_id", "strip"
    )
    prices = get_leg_prices(repartitioned, legs).where("price > 0")
    return (
        with_previous_price(prices)
        .withColumn("move", ln(safe_divide("price", "previous_price")))
        .where(calendar_months_between("trade_date", "strip") <= HORIZON_MONTHS)
        .where(F.abs("move") <= MAX_DAILY_MOVE)
        .join(trading_sessions, [*session_keys, "previous_date"], "left_semi")
        .groupBy(*session_keys, "previous_date", "leg")
        .agg(array_sort(collect_list(struct("strip", "move")))["move"].alias("moves"))
        .where(array_size("moves") == HORIZON_MONTHS)
        .select(*DESK_DATE, "leg", "moves")
    )
