"""Properties of the seasonal decomposition and the additive forecast."""

import datetime as dt

import numpy as np
import pytest

from restock.operators import forecast, seasonality


def test_pure_weekly_wave_scores_near_one():
    t = np.arange(120)
    assert seasonality.strength(10 + 3 * np.sin(2 * np.pi * t / 7)) == pytest.approx(1.0, abs=0.01)


def test_straight_line_scores_near_zero():
    assert seasonality.strength(1 + 0.5 * np.arange(90)) < 0.01


def test_short_or_constant_series_score_zero():
    assert seasonality.strength(np.arange(13.0)) == 0.0
    assert seasonality.strength(np.full(40, 3.0)) == 0.0


def test_robust_to_a_spike():
    t = np.arange(140)
    base = 10 + 3 * np.sin(2 * np.pi * t / 7) + np.random.default_rng(1).normal(0, 0.5, 140)
    spiked = base.copy()
    spiked[70] += 200
    season, _, _ = seasonality.stl(spiked)
    clean, _, _ = seasonality.stl(base)
    assert np.max(np.abs(season - clean)) < 1.0


def test_batched_equals_one_by_one():
    rng = np.random.default_rng(3)
    series = [rng.poisson(5, n).astype(float) for n in (30, 30, 45, 14, 60)]
    batch = seasonality.strength_batch(series)
    single = [seasonality.strength(s) for s in series]
    assert batch == pytest.approx(single, rel=1e-9)


def test_smoothing_windows_serve_all_passes_with_the_same_weights(monkeypatch):
    built, windows = [], seasonality._windows
    monkeypatch.setattr(seasonality, "_windows", lambda n, *rest: built.append(n) or windows(n, *rest))
    seasonality.stl(np.random.default_rng(5).poisson(6, 70), outer=15)
    # Cycles and trend for each of 16 weights, and the low pass, which has none.
    assert len(built) == 2 * 16 + 1


@pytest.mark.parametrize("size", [1, 17, 18, 33, 53])
def test_inverse_by_halves_is_the_inverse(size):
    rows = np.random.default_rng(7).normal(size=(4, 90, size)) * np.logspace(0, 3, size)
    squares = rows.transpose(0, 2, 1) @ rows
    assert forecast._inverse(squares) @ squares == pytest.approx(np.broadcast_to(np.eye(size), squares.shape), abs=1e-6)


def test_additive_recovers_trend_and_week():
    days = np.arange(np.datetime64("2023-01-01"), np.datetime64("2023-07-01"))
    t = np.arange(len(days))
    y = 20 + 0.1 * t + 4 * np.sin(2 * np.pi * t / 7)
    out_days, yhat, lo, hi, fut = forecast.fit_additive(days, y, 30)
    assert fut.sum() == 30 and out_days[-1] == days[-1] + np.timedelta64(30, "D")
    t_f = np.arange(len(days), len(days) + 30)
    truth = 20 + 0.1 * t_f + 4 * np.sin(2 * np.pi * t_f / 7)
    assert np.mean(np.abs(yhat[fut] - truth)) < 1.0
    assert np.all(lo <= yhat) and np.all(yhat <= hi)


def test_additive_fits_of_many_series_equal_single_ones():
    random = np.random.default_rng(3)
    series = []
    for n, gap in ((5, 1), (6, 30), (40, 2), (90, 1), (300, 3), (41, 2)):
        ds = np.datetime64("2022-01-01") + np.cumsum(random.integers(1, gap + 1, n)).astype("timedelta64[D]")
        series.append((ds, random.poisson(4, n), ds[-1] + np.arange(1, 8).astype("timedelta64[D]")))
    for one, fitted in zip(series, forecast.predict_additive(series)):
        for alone, together in zip(forecast.predict_additive([one])[0], fitted):
            assert len(together) == len(one[0]) + 7
            np.testing.assert_allclose(together, alone, rtol=1e-8, atol=1e-8)


def test_additive_forecast_table(spark):
    start = dt.date(2024, 1, 1)
    rows = [("p", start + dt.timedelta(days=i), int(10 + (i % 7))) for i in range(60)]
    rows += [("short", start, 1)]
    daily = spark.createDataFrame(rows, "product_id string, date date, sales long")
    out = forecast.forecast_additive(daily, horizon=30)
    fut = out.filter("is_future").collect()
    assert len(fut) == 30 and {r["product_id"] for r in fut} == {"p"}
    assert sorted(r["step"] for r in fut) == list(range(1, 31))
    assert fut[0]["ds"] > start + dt.timedelta(days=59)


def _daily(spark, sales):
    """Rows from (days after 1 January 2024, sales) pairs of product a."""
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=day), n) for day, n in sales]
    return spark.createDataFrame(rows, "product_id string, date date, sales long")


def test_accuracy_of_held_out_days(spark):
    earlier = [(day, 4) for day in range(6)]
    row, = forecast.forecast_accuracy(forecast.held_out_forecasts(
        _daily(spark, [*earlier, (40, 4), (50, 1), (60, 8)]))).collect()
    assert (row.n_train, row.n_held_out) == (6, 3)
    assert row.naive_mae == pytest.approx(7 / 3) and row.naive_rmse == pytest.approx((25 / 3) ** 0.5)
    assert row.additive_mae <= row.additive_rmse
    too_short = forecast.held_out_forecasts(_daily(spark, [*earlier[:4], (60, 8)]))
    assert too_short.isEmpty()


def test_products_fitted_together_keep_their_own_days(spark):
    start = dt.date(2024, 1, 1)
    last = {f"p{k}": start + dt.timedelta(days=3 * (9 + k % 5)) for k in range(300)}
    rows = [(p, day, k % 7 + 1) for k, (p, end) in enumerate(last.items())
            for day in (start + dt.timedelta(days=3 * i) for i in range(40)) if day <= end]
    daily = spark.createDataFrame(rows, "product_id string, date date, sales long")
    out = forecast.forecast_additive(daily, horizon=4).toPandas()
    assert len(out) == len(rows) + 4 * len(last)
    assert all(r.ds == last[r.product_id] + dt.timedelta(days=int(r.step)) for r in out[out.is_future].itertuples())
    assert out[~out.is_future].step.isna().all()
    held = forecast.held_out_forecasts(daily, days=7).toPandas()
    assert set(held.product_id) == set(last) and (held.naive == held.sales).all()
    assert (held.additive - held.sales).abs().max() < 0.5


def test_sales_reach_the_fits_as_arrow_tables(spark):
    """Turning every forecast row into pandas objects and back took longer than the fits."""
    daily = _daily(spark, [(day, 4) for day in range(8)])
    for forecasts in forecast.forecast_additive(daily), forecast.held_out_forecasts(daily):
        plan = forecasts._jdf.queryExecution().executedPlan().toString()
        assert "FlatMapGroupsInArrow" in plan and "InPandas" not in plan


def test_held_out_sales_change_no_forecast(spark):
    earlier = [(day, 3 + day % 4) for day in range(36)]
    forecasts = [forecast.held_out_forecasts(_daily(spark, [*earlier, (60, n), (65, 5 * n)]))
                 .orderBy("days_ahead").select("days_ahead", "naive", "additive", "lower", "upper").collect()
                 for n in (1, 90)]
    assert forecasts[0] == forecasts[1] and [r.days_ahead for r in forecasts[0]] == [25, 30]


def test_additive_forecast_on_held_out_days_of_all_products(spark, tables):
    """Nearly as good as a flat 28-day mean or better, and the 80% band holds about that share."""
    from restock import queries
    rows = queries.forecast_additive_accuracy(spark, tables["sf0.01"]).collect()
    n = np.array([r.n_rows for r in rows])
    assert {r.days_ahead for r in rows} <= set(range(1, 31)) and n.sum() > 1000

    def mean(column):
        return np.average([r[column] for r in rows], weights=n)

    assert mean("mae") <= 1.05 * mean("baseline_mae")
    assert 0.7 <= mean("band_coverage") <= 0.9
