"""Per-product demand forecasts as one long table.

Every forecaster returns rows ``(product_id, step, ds, yhat, yhat_lower,
yhat_upper, is_future)``; future rows carry step 1..h counted from the
product's own last sale day. The naive model is pure Spark SQL; the additive
trend-plus-seasonality model fits many products at once in each Python worker
with ``applyInArrow``, all products in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock import settings
from restock.session import python_stage_partitions
from restock.sources import schemas


def history_counts(daily: DataFrame) -> DataFrame:
    """Number of daily rows, last sale day and that day's sales per product."""
    return daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("date").alias("last_date"),
        F.max_by("sales", "date").alias("last_sales"))


def forecast_naive(daily: DataFrame, horizon: int = settings.HORIZON_DAYS,
                   min_rows: int = settings.MIN_HISTORY_ROWS) -> DataFrame:
    """Repeat each product's last observed daily sales for the ``horizon`` days after it.

    Products with fewer than ``min_rows`` daily rows get no forecast.
    """
    last = history_counts(daily).filter(F.col("n_rows") >= min_rows)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return (last.select("product_id", "last_date", "last_sales", steps)
            .select("product_id", F.col("step").cast("int").alias("step"),
                    F.date_add("last_date", F.col("step").cast("int")).alias("ds"),
                    F.col("last_sales").cast("double").alias("yhat"),
                    F.lit(None).cast("double").alias("yhat_lower"),
                    F.lit(None).cast("double").alias("yhat_upper"),
                    F.lit(True).alias("is_future")))


def forecast_inputs(daily: DataFrame, focus: DataFrame,
                    min_rows: int = settings.MIN_HISTORY_ROWS) -> DataFrame:
    """Daily history ``(product_id, ds, y)`` of focus products with at least ``min_rows`` rows."""
    ids = focus.select("product_id").distinct()
    chosen = daily.join(ids, "product_id", "left_semi")
    n = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return (chosen.withColumn("__n", n).filter(F.col("__n") >= min_rows)
            .select("product_id", F.col("date").alias("ds"), F.col("sales").alias("y")))


# ---------------------------------------------------------------------------
# Additive model: piecewise-linear trend with sparse changepoints, weekly and
# yearly Fourier seasonality (Taylor and Letham, 2018), fitted by penalised least
# squares. Sales have rare bulk orders far above the usual day, so days far from
# the fit weigh less (Huber, 1964), and the noise is measured on residuals that
# leave their own day out: a short series cannot pass for noiseless.
# ---------------------------------------------------------------------------

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8     # part of the history in which the trend may change
CHANGEPOINT_PRIOR = 0.05    # usual size of a trend change, of a slope and of a seasonal
SLOPE_PRIOR = 0.5           # term, relative to the product's high sales days
SEASONALITY_PRIOR = 0.1
HUBER_LIMIT = 2.0           # deviations beyond which a day loses weight


#: Series fitted as one stack, few enough for their terms to stay in a core's cache.
STACK = 16


def _quantile(values: np.ndarray, n: np.ndarray, q: float) -> np.ndarray:
    """A quantile of the first ``n`` values of each row, once sorted; the others are infinite."""
    at = q * (n - 1)
    low = np.floor(at).astype(int)
    rows = np.arange(len(values))
    first, second = values[rows, low], values[rows, np.minimum(low + 1, n - 1)]
    return first + (second - first) * (at - low)


def _changepoints(tt: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Times at which each trend may change, in the first part of its ``n`` days; infinite where there are fewer."""
    changes = np.full((len(tt), CHANGEPOINTS), np.inf)
    for row, own, size in zip(changes, tt, n):
        cut = int(CHANGEPOINT_RANGE * size)
        count = min(CHANGEPOINTS, max(0, cut - 1))
        times = np.unique(own[np.linspace(0, cut - 1, count + 1).round().astype(int)[1:]]) if count else own[:0]
        row[:len(times)] = times
    return changes[:, :max(1, np.isfinite(changes).sum(axis=1).max())]


def _terms(t: np.ndarray, last: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The model's terms (series, day, term) on days ``t``. Those that a series is too short for are 0."""
    tt = (t / np.maximum(last, 1.0)[:, None])[:, :, None]
    terms = [np.ones_like(tt), tt, np.maximum(tt - changes[:, None, :], 0.0)]
    for period, order, least in ((7.0, 3, 14), (365.25, 10, 730)):
        if (last >= least).any():
            angle = 2.0 * np.pi * (t / period)[:, :, None] * np.arange(1, order + 1)
            terms.append(np.concatenate([np.sin(angle), np.cos(angle)], axis=2) * (last >= least)[:, None, None])
    return np.concatenate(terms, axis=2)


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    """Rows of different lengths as one array, filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows))))
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def _inverse(matrices: np.ndarray) -> np.ndarray:
    """Inverses of symmetric positive definite matrices, by halves: products are faster than eliminating whole rows."""
    size = matrices.shape[1]
    if size <= 17:
        return np.linalg.inv(matrices)
    half = size // 2
    side = matrices[:, :half, half:]
    first = _inverse(matrices[:, :half, :half])
    across = first @ side
    last = _inverse(matrices[:, half:, half:] - across.transpose(0, 2, 1) @ side)
    corner = across @ last
    out = np.empty_like(matrices)
    out[:, :half, :half] = first + corner @ across.transpose(0, 2, 1)
    out[:, :half, half:], out[:, half:, :half], out[:, half:, half:] = -corner, -corner.transpose(0, 2, 1), last
    return out


def _fit_stack(t: np.ndarray, y: np.ndarray, n: np.ndarray, ahead: np.ndarray):
    """Fits series (rows of ``y``, of which ``n`` days count) and predicts their days ``t`` and ``ahead``.

    Returns the forecasts for both, and how far the band reaches below and above them.
    """
    own_day = np.arange(y.shape[1]) < n[:, None]
    beyond = np.where(own_day, 0.0, np.inf)
    last = t[np.arange(len(t)), n - 1]
    scale = np.maximum(_quantile(np.sort(np.abs(y) + beyond), n, 0.9), 1.0)
    changes = _changepoints(t / np.maximum(last, 1.0)[:, None], n)
    terms = _terms(t, last, changes)

    # Each pass renews the weights of the days, the noise and the penalties. The L1
    # penalty on trend changes is a ridge weighted by their present size. A series is
    # done once its terms stay as they are.
    change, season = slice(2, 2 + changes.shape[1]), slice(2 + changes.shape[1], None)
    betas, resids = np.zeros((len(y), terms.shape[2])), np.zeros_like(y)
    beta = betas.copy()
    beta[:, change] = np.where(np.isfinite(changes), CHANGEPOINT_PRIOR, 0.0)
    own, ys = terms * own_day[:, :, None], y / scale[:, None]
    resid = ys - _quantile(np.sort(ys + beyond), n, 0.5)[:, None]
    open_rows = np.arange(len(y))
    for _ in range(30):
        noise = np.maximum(1.4826 * _quantile(np.sort(np.abs(resid) + beyond[open_rows]), n[open_rows], 0.5), 0.02)[:, None]
        weight = np.minimum(1.0, HUBER_LIMIT * noise / np.maximum(np.abs(resid), 1e-9))
        penalty = np.full(beta.shape, 1e-8)
        penalty[:, 1:2] = (noise / SLOPE_PRIOR) ** 2
        penalty[:, change] = noise ** 2 / (CHANGEPOINT_PRIOR * np.maximum(np.abs(beta[:, change]), 1e-6))
        penalty[:, season] = (noise / SEASONALITY_PRIOR) ** 2
        squares = (own * weight[:, :, None]).transpose(0, 2, 1) @ own
        diagonal = np.arange(beta.shape[1])
        squares[:, diagonal, diagonal] += penalty
        inverse = _inverse(squares)
        before, beta = beta, (inverse @ ((weight * ys)[:, None, :] @ own).transpose(0, 2, 1))[:, :, 0]
        leverage = weight * np.einsum("sdt,sdt->sd", own @ inverse, own)
        resid = (ys - (own @ beta[:, :, None])[:, :, 0]) / np.maximum(1.0 - leverage, 0.1)
        betas[open_rows], resids[open_rows] = beta, resid
        moving = (np.abs(beta - before) > 1e-4 + 1e-5 * np.abs(before)).any(axis=1)
        if not moving.any():
            break
        if not moving.all():
            open_rows, own, ys, beta, resid = (a[moving] for a in (open_rows, own, ys, beta, resid))
    ordered = np.sort(resids + beyond)
    below, above = np.minimum(_quantile(ordered, n, 0.1), 0.0), np.maximum(_quantile(ordered, n, 0.9), 0.0)
    fits = [(x @ betas[:, :, None])[:, :, 0] * scale[:, None] for x in (terms, _terms(ahead, last, changes))]
    return *fits, below * scale, above * scale


def predict_additive(series: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fit each series (ds, y, days) and return (yhat, lower, upper) for its own days followed by ``days``.

    ``ds`` are datetime64[D] days in increasing order, ``y`` their values. The 80% band spans
    the 10th to 90th percentile of the left-out residuals. Series of similar length are fitted as one stack.
    """
    out: list = [None] * len(series)
    order = sorted(range(len(series)), key=lambda k: (series[k][0][-1] - series[k][0][0] >= np.timedelta64(730, "D"), len(series[k][0])))
    for start in range(0, len(order), STACK):
        part = order[start:start + STACK]
        t, y, ahead = (_padded(rows) for rows in zip(*(
            ((ds - ds[0]).astype(float), y, (days - ds[0]).astype(float)) for ds, y, days in (series[k] for k in part))))
        n = np.array([len(series[k][1]) for k in part])
        for k, size, past, future, below, above in zip(part, n, *_fit_stack(t, y, n, ahead)):
            yhat = np.concatenate([past[:size], future[:len(series[k][2])]])
            out[k] = yhat, yhat + below, yhat + above
    return out


def fit_additive(ds: np.ndarray, y: np.ndarray, horizon: int):
    """Fit one series and predict its observed days plus ``horizon`` days after the last.

    Returns (days, yhat, lower, upper, is_future).
    """
    future = ds[-1] + np.arange(1, horizon + 1).astype("timedelta64[D]")
    days = np.concatenate([ds, future])
    return days, *predict_additive([(ds, y, future)])[0], np.arange(len(days)) >= len(ds)


def _by_product(rows: pa.Table) -> tuple[pa.Array, list[tuple[int, np.ndarray, np.ndarray]]]:
    """The products, and for each its place among them and its days and sales, in order of days."""
    ids = rows["product_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    product, day = ids.indices.to_numpy(), rows["date"].cast(pa.int32()).to_numpy()
    order = np.lexsort((day, product))
    ds, y = day[order].astype("datetime64[D]"), rows["sales"].to_numpy()[order].astype(float)
    ends = np.cumsum(np.bincount(product, minlength=len(ids.dictionary)))
    return ids.dictionary, [(k, ds[start:end], y[start:end]) for k, (start, end) in enumerate(zip(np.append(0, ends), ends))]


def _in_groups(daily: DataFrame):
    """The daily rows in groups of whole products, for ``applyInArrow``: a group per product costs more than its fit."""
    # An explicit partition count keeps adaptive coalescing from funnelling the fits
    # into a few Python tasks. Four groups a task even out their sizes.
    parts = 4 * python_stage_partitions(daily.sparkSession)
    return (daily.select("product_id", "date", "sales", F.pmod(F.xxhash64("product_id"), F.lit(4 * parts)).alias("__group"))
            .repartition(parts, "__group").groupBy("__group"))


def _table(schema: pa.Schema, columns: list) -> pa.Table:
    return pa.table([pa.array(c, field.type) for c, field in zip(columns, schema)], schema)


_FORECAST = pa.schema({"product_id": pa.string(), "step": pa.int32(), "ds": pa.date32(), "yhat": pa.float64(),
                       "yhat_lower": pa.float64(), "yhat_upper": pa.float64(), "is_future": pa.bool_()})


def forecast_additive(daily: DataFrame, horizon: int = settings.HORIZON_DAYS,
                      min_rows: int = settings.MIN_HISTORY_ROWS) -> DataFrame:
    """Fitted history and ``horizon`` future days with an 80% band for every product.

    Only products with at least ``min_rows`` daily rows are fitted. A product's daily series is
    bounded by the number of days, however many raw sales the product has.
    """
    def forecast(rows: pa.Table) -> pa.Table:
        products, series = _by_product(rows)
        series = [s for s in series if len(s[1]) >= min_rows]
        if not series:
            return _FORECAST.empty_table()
        ahead = np.arange(1, horizon + 1)
        futures = [ds[-1] + ahead.astype("timedelta64[D]") for _, ds, _ in series]
        bands = predict_additive([(ds, y, days) for (_, ds, y), days in zip(series, futures)])
        step = np.concatenate([np.append(np.zeros(len(ds), int), ahead) for _, ds, _ in series])
        each = np.repeat([k for k, *_ in series], [len(ds) + horizon for _, ds, _ in series])
        days = np.concatenate([d for (_, ds, _), days in zip(series, futures) for d in (ds, days)])
        return _table(_FORECAST, [products.take(pa.array(each)), pa.array(step, pa.int32(), mask=step == 0), days,
                                  *map(np.concatenate, zip(*bands)), step > 0])

    return _in_groups(daily).applyInArrow(forecast, schemas.FORECAST)


def forecast_products(daily: DataFrame, focus: DataFrame, model: str = settings.MODEL_NAIVE,
                      horizon: int = settings.HORIZON_DAYS,
                      min_rows: int = settings.MIN_HISTORY_ROWS) -> DataFrame:
    """Forecast the focus products with the named model ('naive' or 'additive').

    An unknown model name fails here, before any data is read.
    """
    model = settings.resolve_model(model)
    ids = focus.select("product_id").distinct()
    chosen = daily.join(ids, "product_id", "left_semi")
    if model == settings.MODEL_NAIVE:
        return forecast_naive(chosen, horizon, min_rows)
    return forecast_additive(chosen, horizon, min_rows)


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Unclipped sum of future yhat per product, and the number of steps summed."""
    fut = forecasts.filter(F.col("is_future")) if "is_future" in forecasts.columns else forecasts
    return fut.groupBy("product_id").agg(F.sum("yhat").alias("total_demand"),
                                         F.count(F.lit(1)).alias("n_steps"))


_HELD_OUT = pa.schema({"product_id": pa.string(), "n_train": pa.int64(), "days_ahead": pa.int32(), **dict.fromkeys(
    ("sales", "naive", "additive", "lower", "upper", "recent_mean"), pa.float64())})


def held_out_forecasts(daily: DataFrame, days: int = settings.HORIZON_DAYS,
                       min_rows: int = settings.MIN_HISTORY_ROWS) -> DataFrame:
    """Both models' forecasts of each product's last ``days`` days, beside the sales they had.

    The models see only the earlier rows, of which a product needs ``min_rows``. recent_mean, the
    mean of the last 28 of them, is a constant forecast to compare with.
    """
    def forecast(rows: pa.Table) -> pa.Table:
        products, series = _by_product(rows)
        ends = [ds[-1] - np.timedelta64(days, "D") for _, ds, _ in series]
        series = [(k, n, ds, y, end) for (k, ds, y), end in zip(series, ends)
                  if (n := int(np.searchsorted(ds, end, side="right"))) >= min_rows]
        if not series:
            return _HELD_OUT.empty_table()
        bands = predict_additive([(ds[:n], y[:n], ds[n:]) for _, n, ds, y, _ in series])
        additive = [np.concatenate([band[n:] for band, (_, n, *_) in zip(side, series)]) for side in zip(*bands)]
        held_out = [len(ds) - n for _, n, ds, *_ in series]
        product, n_train, naive, recent = (np.repeat(c, held_out) for c in zip(*(
            (k, n, y[n - 1], y[:n][-28:].mean()) for k, n, _, y, _ in series)))
        return _table(_HELD_OUT, [
            products.take(pa.array(product)), n_train, np.concatenate([(ds[n:] - end).astype(int) for _, n, ds, _, end in series]),
            np.concatenate([y[n:] for _, n, _, y, _ in series]), naive, *additive, recent])

    return _in_groups(daily).applyInArrow(forecast, "product_id string, n_train long, days_ahead int, sales double, naive double, "
                                          "additive double, lower double, upper double, recent_mean double")


def _mae(model: str) -> Column:
    return F.avg(F.abs(F.col(model) - F.col("sales")))


def _rmse(model: str) -> Column:
    return F.sqrt(F.avg((F.col(model) - F.col("sales")) ** 2))


def forecast_accuracy(held_out: DataFrame) -> DataFrame:
    """Errors of both models per product, in units, and the model with the smaller mean error."""
    return (held_out.groupBy("product_id", "n_train")
            .agg(F.count(F.lit(1)).alias("n_held_out"),
                 _mae("naive").alias("naive_mae"), _rmse("naive").alias("naive_rmse"),
                 _mae("additive").alias("additive_mae"), _rmse("additive").alias("additive_rmse"))
            .withColumn("better_model", F.when(F.col("additive_mae") < F.col("naive_mae"), settings.MODEL_ADDITIVE)
                        .otherwise(settings.MODEL_NAIVE)))


def additive_accuracy_by_day(held_out: DataFrame) -> DataFrame:
    """Errors of the additive model over all products by days ahead, with its band's coverage."""
    inside = F.col("sales").between(F.col("lower"), F.col("upper"))
    return held_out.groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("n_rows"), _mae("additive").alias("mae"), _rmse("additive").alias("rmse"),
        _mae("recent_mean").alias("baseline_mae"), F.avg(inside.cast("double")).alias("band_coverage"))
