"""Validate approximate and ML results against reference results, invariants and holdout data."""

import collections
import datetime as dt
import math
import statistics
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support.compare import assert_tables_equal, fetch_arrow_table, values
from tests.support.rows import table
from wattledger.learning import anomalies, clusters, factors, forecasts, spikes
from wattledger.operators.curves import union_markets
from wattledger.plans import curves, plants, prices, settlements
from wattledger.plans.inputs import Inputs
from wattledger.plans.inputs_sql import GENERATION, LEG_QUOTES, PRICES, STORED_PRICES


@pytest.fixture
def sample(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.mark.parametrize(
    "query, groups, fractions",
    [
        (
            prices.approx_price_quantiles,
            f"""WITH {PRICES} SELECT location_code, list(rt_lmp)
                FROM prices WHERE rt_lmp IS NOT NULL GROUP BY ALL""",
            (0.05, 0.5, 0.95, 0.99),
        ),
        (
            plants.approx_output_quantiles,
            f"""WITH {GENERATION} SELECT plant_id, hour(interval_start), list(metered_output)
                FROM generation WHERE metered_output IS NOT NULL GROUP BY ALL""",
            (0.1, 0.5, 0.9),
        ),
    ],
    ids=["prices", "output"],
)
def test_approx_quantiles_are_within_rank_tolerance(
    spark, duck, data_dir, query, groups, fractions
):
    expected = sorted(duck.sql(groups).fetchall())
    for row, (*key, samples) in zip(
        values(query(spark, data_dir)), expected, strict=True
    ):
        estimates = row[len(key) + 1 :]
        assert row == (*key, len(samples), *sorted(estimates))
        for fraction, estimate in zip(fractions, estimates, strict=True):
            assert estimate in samples
            assert sum(value < estimate for value in samples) <= (
                fraction + 0.01
            ) * len(samples)
            assert sum(value <= estimate for value in samples) >= (
                fraction - 0.01
            ) * len(samples)


def test_distinct_counts_are_within_five_percent(spark, duck, data_dir):
    exact_sql = """
        SELECT hub, count(*), count(DISTINCT (desk_id, product, trade_date_text, strip_text)),
            count(DISTINCT source_file)
        FROM settlement_rows WHERE hub || product || trade_date_text || strip_text IS NOT NULL
        GROUP BY hub"""
    actual = values(settlements.approx_contract_counts(spark, data_dir))
    for row, expected in zip(
        actual, values(fetch_arrow_table(duck, exact_sql)), strict=True
    ):
        assert row[:2] == expected[:2] and min(row[2:]) >= 1
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def reference_sigma_clip(samples):
    inliers, passes = [Fraction(value) for value in samples], 0
    while True:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        remaining = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
        if len(remaining) == len(inliers):
            counts = (passes, len(inliers), len(samples) - len(inliers))
            return (*counts, mean, math.sqrt(variance), min(inliers), max(inliers))
        inliers, passes = remaining, passes + 1


def test_spike_filter_matches_reference_sigma_clipping(spark, duck, data_dir):
    sql = f"WITH {PRICES} SELECT location_code, list(rt_lmp) FROM prices WHERE rt_lmp NOTNULL"
    expected = sorted(duck.sql(f"{sql} GROUP BY ALL").fetchall())
    actual = values(prices.price_spike_filter(spark, data_dir))
    for row, (location, samples) in zip(actual, expected, strict=True):
        assert row[0] == location
        assert list(map(float, row[1:])) == pytest.approx(
            list(map(float, reference_sigma_clip(samples))), 1e-12
        )


def test_spike_filter_keeps_price_exactly_at_threshold(spark):
    groups = {
        "high": [1] * 9 + [11],
        "low": [1] * 9 + [-9],
        "over": [1] * 10 + [11],
        "single": [7],
    }
    rows = [
        (name, Decimal(value) / 10)
        for name, samples in groups.items()
        for value in samples
    ]
    prices_df = spark.createDataFrame(
        rows, "location_code string, rt_lmp decimal(18,6)"
    )
    removed_counts = dict(
        values(spikes.clip_spikes(prices_df), "location_code", "removed")
    )
    assert removed_counts == {"high": 0, "low": 0, "over": 1, "single": 0}


def test_risk_factors_are_the_leading_principal_components(spark, duck, data_dir):
    log_returns_sql = f"""WITH {STORED_PRICES},
        dates AS (
            SELECT *, lag(trade_date) OVER (PARTITION BY desk_id, leg ORDER BY trade_date) AS before
            FROM (SELECT DISTINCT desk_id, leg, trade_date FROM cells)),
        moves AS (
            SELECT t.leg, t.desk_id, t.trade_date, t.strip, ln(t.price / p.price) AS move
            FROM (FROM stored WHERE price > 0) t JOIN dates USING (desk_id, leg, trade_date)
            JOIN (FROM stored WHERE price > 0) p USING (desk_id, leg, strip)
            WHERE p.trade_date = before AND day(t.strip) = 1
                AND date_diff('month', t.trade_date, t.strip) BETWEEN 1 AND 12)
        SELECT leg, list(move ORDER BY strip) FROM moves
        WHERE leg IN ('henry_hub', 'ad_hub_on_peak', 'ad_hub_off_peak')
        GROUP BY leg, desk_id, trade_date HAVING count(*) = 12 AND max(abs(move)) <= 0.5"""
    vectors = collections.defaultdict(list)
    for leg, vector in duck.sql(log_returns_sql).fetchall():
        vectors[leg].append(vector)
    actual = values(curves.curve_risk_factors(spark, data_dir))
    assert {row[0] for row in actual} == {
        leg for leg in vectors if len(vectors[leg]) >= 13
    }
    for leg in {row[0] for row in actual}:
        factor_stats = np.array([row[3:] for row in actual if row[0] == leg])
        counts, variance_ratios, loadings = factor_stats.T.reshape(3, 3, 12)
        covariance = np.cov(np.array(vectors[leg]).T)
        expected_ratios = np.linalg.eigvalsh(covariance)[:-4:-1] / covariance.trace()
        assert (counts == len(vectors[leg])).all()
        assert variance_ratios[:, 0] == pytest.approx(expected_ratios)
        assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
        explained_variance = np.diag(loadings @ covariance @ loadings.T)
        assert explained_variance / covariance.trace() == pytest.approx(expected_ratios)


@pytest.mark.parametrize(
    "levels, factors_found",
    [
        ([100, 110] * 7, 3),
        ([100, 110] * 6 + [100], 0),
        ([100] * 20, 0),
        ([100, 900] * 9, 0),
    ],
    ids=["just enough", "too few", "no variance", "typing errors"],
)
def test_risk_factors_require_enough_valid_returns(spark, levels, factors_found):
    gas_rows = [
        {
            "desk_id": 1,
            "trade_date": dt.date(2022, 12, day),
            "strip": dt.date(2023, month, 1),
        }
        | {"henry_hub": level}
        for day, level in enumerate(levels, start=1)
        for month in range(1, 13)
    ]
    curves_df = union_markets(
        table(spark, "gas_store", gas_rows), table(spark, "power_store", [])
    )
    actual = values(
        factors.compute_risk_factors(curves_df), "factor", "variance_share", "loading"
    )
    assert len(actual) == 12 * factors_found
    assert actual[:12] == [pytest.approx((1, 1, 12**-0.5))] * len(actual[:12])


def test_plants_are_assigned_to_nearest_centroid(spark, duck, data_dir, setting):
    profiles_sql = f"""WITH {GENERATION},
        hours AS (
            SELECT plant_id, hour(interval_start) AS clock, avg(metered_output) AS mw, count(*) AS n
            FROM generation WHERE metered_output IS NOT NULL GROUP BY ALL)
        SELECT plant_id, sum(n), list(mw ORDER BY clock) FROM hours
        GROUP BY plant_id HAVING count(*) = 24 AND max(abs(mw)) > 0 ORDER BY plant_id"""
    expected = duck.sql(profiles_sql).fetchall()
    actual = values(plants.plant_profile_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    profiles = [np.array(means) / np.abs(means).max() for *_, means in expected]
    members = collections.defaultdict(list)
    for row, profile in zip(actual, profiles):
        members[row[2]].append(profile)
    assert sorted(members) == list(range(min(4, len(profiles))))
    for (*_, cluster_id, distance), profile in zip(actual, profiles):
        distances = {
            k: math.dist(profile, np.mean(members[k], axis=0)) for k in members
        }
        assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
        assert distance <= min(distances.values()) + 0.01
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert values(plants.plant_profile_clusters(spark, data_dir)) == actual


def test_profile_clustering_is_scale_invariant(spark, space):
    hourly_output_by_plant = {
        1: [hour % 7 for hour in range(24)],
        2: [Decimal("0.3") * (hour % 7) for hour in range(24)],
        3: [-1] * 24,
        4: [0] * 24,
        5: [1] * 23 + [None],
    }
    rows = [
        (
            plant_id,
            dt.datetime(2023, 1, 2, hour),
            None if output is None else Decimal(output),
        )
        for plant_id, outputs in hourly_output_by_plant.items()
        for hour, output in enumerate(outputs)
    ]
    schema = "plant_id long, interval_start timestamp_ntz, metered_output decimal(18,6)"
    clusters_df = clusters.cluster_plants(space, spark.createDataFrame(rows, schema))
    assignments = dict(values(clusters_df, "plant_id", "cluster_id"))
    assert assignments in ({1: 0, 2: 0, 3: 1}, {1: 1, 2: 1, 3: 0})


def test_price_forecasts_cover_last_day_per_location(spark, duck, data_dir):
    holdout_sql = f"""WITH {PRICES},
        priced AS (SELECT *, CAST(local_time AS DATE) AS day FROM prices WHERE rt_lmp IS NOT NULL),
        last_days AS (
            SELECT location_code, max(day) AS day FROM priced
            GROUP BY ALL HAVING count(DISTINCT day) >= 5)
        SELECT t.location_code, t.ts_utc, t.rt_lmp AS actual_lmp,
            last(p.rt_lmp ORDER BY hour(p.local_time) = hour(t.local_time), p.ts_utc)
                AS baseline_lmp
        FROM priced t JOIN last_days USING (location_code, day)
        JOIN priced p ON p.location_code = t.location_code AND p.day < t.day GROUP BY ALL"""
    result = prices.day_ahead_price_forecast(spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("forecast_lmp"), fetch_arrow_table(duck, holdout_sql)
    )
    assert len(result) > 0 and np.isfinite(result["forecast_lmp"].to_numpy()).all()


def test_generation_forecasts_cover_last_week_per_plant(spark, duck, data_dir):
    holdout_sql = """
        WITH days AS (
            SELECT *,
                row_number() OVER (PARTITION BY plant_id ORDER BY report_date DESC) <= 7 AS held
            FROM daily_store WHERE gen_mw IS NOT NULL)
        SELECT plant_id, report_date, gen_mw AS actual_mw,
            avg(gen_mw) FILTER (NOT held) OVER (PARTITION BY plant_id) AS baseline_mw
        FROM days QUALIFY held AND count(*) OVER (PARTITION BY plant_id) >= 28"""
    result = plants.daily_generation_forecast(spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("forecast_mw"), fetch_arrow_table(duck, holdout_sql)
    )
    assert len(result) > 0 and np.isfinite(result["forecast_mw"].to_numpy()).all()


def perturb_rows(df, keys_df, column):
    """Replace ``column`` with ``column * 10 + 1`` in rows that match a key in ``keys_df``."""
    flagged_df = df.join(
        keys_df.withColumn("chosen", lit(True)), keys_df.columns, "left"
    )
    perturbed_col = when(col("chosen"), col(column) * 10 + 1).otherwise(col(column))
    return flagged_df.withColumn(column, perturbed_col.cast("decimal(18,6)")).drop(
        "chosen"
    )


def test_price_forecasts_beat_baseline_without_holdout_leakage(space, sample):
    result_df = forecasts.forecast_prices(space, sample.prices)
    actual, baseline, forecast = np.array(
        [row[2:] for row in values(result_df)], dtype=float
    ).T
    assert len(actual) >= 500
    assert np.mean((forecast - actual) ** 2) < np.mean((baseline - actual) ** 2)
    perturbed_df = perturb_rows(
        sample.prices, result_df.select("location_code", "ts_utc"), "rt_lmp"
    )
    rerun_df = forecasts.forecast_prices(space, perturbed_df)
    assert values(rerun_df.drop("actual_lmp")) == values(result_df.drop("actual_lmp"))


def test_generation_forecasts_beat_baseline_without_same_day_leakage(space, sample):
    report_df = sample["daily_store"]
    plants_df = sample["plants"]
    result_df = forecasts.forecast_generation(space, report_df, plants_df)
    actual, baseline, forecast = np.array(
        [row[2:] for row in values(result_df)], dtype=float
    ).T
    assert len(actual) >= 100
    assert np.mean(np.abs(forecast - actual)) < np.mean(np.abs(baseline - actual))
    last_days_df = result_df.groupBy("plant_id").agg(
        F.max("report_date").alias("report_date")
    )
    rerun_df = forecasts.forecast_generation(
        space, perturb_rows(report_df, last_days_df, "gen_mw"), plants_df
    )
    assert values(rerun_df.drop("actual_mw")) == values(result_df.drop("actual_mw"))


def test_every_priced_quote_is_scored(spark, duck, data_dir):
    sql = f"WITH {LEG_QUOTES} SELECT source_file, row_index FROM leg_quotes WHERE price NOTNULL"
    result = settlements.settlement_anomaly_scores(spark, data_dir).toArrow()
    assert_tables_equal(
        result.select(["source_file", "row_index"]), fetch_arrow_table(duck, sql)
    )
    assert np.isfinite(result["anomaly_score"].drop_null().to_numpy()).all()


@pytest.mark.parametrize(
    "unit",
    [("source_file", "row_index"), ("source_file", "hub")],
    ids=["prices", "whole curves"],
)
def test_detects_injected_anomalies_with_few_false_positives(space, sample, unit):
    # Inject synthetic anomalies: about 1% of the quotes or curves get a tenfold price.
    is_injected = pmod(xxhash64(*unit), lit(100)) == 0
    settlements_df = sample["settlement_rows"]
    key_cols = ("source_file", "row_index")
    injected_keys_df = settlements_df.filter(is_injected).select(*key_cols)
    perturbed_df = perturb_rows(settlements_df, injected_keys_df, "price")
    scores_df = anomalies.score_settlements(
        space, perturbed_df, sample.legs, sample.curves
    )
    injected = set(values(injected_keys_df))
    outcomes = [
        (row[:2] in injected, row[2])
        for row in values(scores_df, *key_cols, "is_suspect")
    ]
    assert (
        statistics.fmean(flagged for is_anomaly, flagged in outcomes if is_anomaly)
        > 0.9
    )
    assert (
        statistics.fmean(flagged for is_anomaly, flagged in outcomes if not is_anomaly)
        < 0.003
    )
