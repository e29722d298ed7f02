"""Weekly seasonality strength per product from a robust STL decomposition.

STL follows Cleveland, Cleveland, McRae and Terpenning (1990), "STL: A
Seasonal-Trend Decomposition Procedure Based on Loess", Journal of Official
Statistics 6(1). Each LOESS pass is vectorised over all evaluation points of
a series with NumPy; the series of all products are scored in parallel by
``applyInPandas``, one product's daily series per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import settings
from restock.session import python_stage_partitions


def _next_odd(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 == 1 else n + 1


# Window geometry per (length, span, extend); a plain dict so it travels with the
# kernel to Python workers.
_GEOMETRY: dict = {}


def _geometry(n: int, span: int, extend: bool):
    """Evaluation points, window positions and tricube weights for a series of length n.

    They depend only on (n, span), so they are computed once per length and
    reused for every series, pass and robustness iteration.
    """
    key = (n, span, extend)
    if key not in _GEOMETRY:
        if len(_GEOMETRY) > 512:
            _GEOMETRY.clear()
        _GEOMETRY[key] = _build_geometry(n, span, extend)
    return _GEOMETRY[key]


def _build_geometry(n: int, span: int, extend: bool):
    length = min(span, n)
    xs = np.arange(1, n + 1, dtype=float)
    if span >= n:
        left = np.ones(n, dtype=int)
    else:
        half = (span + 1) // 2
        left = np.clip(np.arange(1, n + 1) - half + 1, 1, n - span + 1)
    if extend:
        xs = np.concatenate([[0.0], xs, [float(n + 1)]])
        left = np.concatenate([[1], left, [max(1, n - span + 1)]])
    pos = left[:, None] + np.arange(length)[None, :]          # (m, length), 1-based
    dist = np.abs(pos - xs[:, None])
    h = np.maximum(xs - left, left + length - 1 - xs).astype(float)
    if span > n:
        h = h + (span - n) // 2
    hh = h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(hh > 0, dist / hh, 0.0)
    w0 = np.where(dist <= 0.999 * hh, np.where(dist <= 0.001 * hh, 1.0, (1 - r ** 3) ** 3), 0.0)
    posf = pos.astype(float)
    return xs, pos - 1, posf, posf ** 2, w0, h > 0


def _windows(n: int, span: int, rw: np.ndarray | None, extend: bool):
    """What a smoother of series of length n needs to know besides their values.

    Each fit is a weighted least-squares line through the ``span`` nearest
    points with tricube weights (times robustness weights ``rw``), evaluated
    at the point; with ``extend`` also one step beyond each end.
    """
    xs, idx, pos, pos2, w0, h_pos = _geometry(n, span, extend)
    if rw is None:
        w = w0[None, :, :]
        s0, s1, s2 = (x.sum(axis=1)[None, :] for x in (w0, w0 * pos, w0 * pos2))
    else:
        w = w0[None, :, :] * rw[:, idx]
        s0 = w.sum(axis=2)
        s1 = np.einsum("bml,ml->bm", w, pos)
        s2 = np.einsum("bml,ml->bm", w, pos2)
    ok = s0 > 0
    safe = np.where(ok, s0, 1.0)
    a = s1 / safe
    c = np.maximum(s2 / safe - a ** 2, 0.0)
    slope_ok = h_pos[None, :] & (np.sqrt(c) > 0.001 * float(n - 1))
    b = np.where(slope_ok, (xs[None, :] - a) / np.where(slope_ok, c, 1.0), 0.0)
    return idx, pos, w, safe, a, b, None if ok.all() else ok


def _loess_at(y: np.ndarray, span: int, rw: np.ndarray | None, extend: bool,
              kept: dict) -> tuple[np.ndarray, np.ndarray | None]:
    """Locally linear fits of the rows of ``y`` (batch, n) at every position.

    Returns fits and a mask of fits that were possible, None if all were. ``kept`` holds the
    windows from one pass to the next, for as long as the robustness weights stay as they are.
    """
    n = y.shape[1]
    key = (n, span, extend)
    if key not in kept:
        kept[key] = _windows(n, span, rw, extend)
    idx, pos, w, safe, a, b, ok = kept[key]
    if rw is None:
        yg = y[:, idx]                                        # (batch, m, length)
        sy = np.einsum("ml,bml->bm", w[0], yg)
        spy = np.einsum("ml,bml->bm", w[0] * pos, yg)
    else:
        wy = w * y[:, idx]
        sy = wy.sum(axis=2)
        spy = np.einsum("bml,ml->bm", wy, pos)
    return (sy + b * (spy - a * sy)) / safe, ok


def _loess_smooth(y: np.ndarray, span: int, rw: np.ndarray | None, kept: dict, extend: bool = False) -> np.ndarray:
    """Smooth each row of ``y`` (batch, n) at every position; optionally one step beyond each end."""
    n = y.shape[1]
    if n < 2:
        return np.concatenate([y[:, :1], y, y[:, -1:]], axis=1) if extend else y.copy()
    fit, ok = _loess_at(y, span, rw, extend, kept)
    if ok is None:
        return fit
    if extend:
        inner = np.where(ok[:, 1:-1], fit[:, 1:-1], y)
        lo = np.where(ok[:, 0], fit[:, 0], inner[:, 0])
        hi = np.where(ok[:, -1], fit[:, -1], inner[:, -1])
        return np.concatenate([lo[:, None], inner, hi[:, None]], axis=1)
    return np.where(ok, fit, y)


def _cycle_subseries(y: np.ndarray, period: int, span: int, rw: np.ndarray | None, kept: dict) -> np.ndarray:
    """Smooth each cycle subseries and extend it one period at both ends.

    ``y`` is (batch, n); the result is (batch, n + 2 period). Subseries of
    equal length are smoothed together in one batched call.
    """
    b, n = y.shape
    out = np.zeros((b, n + 2 * period))
    by_len: dict[int, list[int]] = {}
    for j in range(min(period, n)):
        by_len.setdefault(len(range(j, n, period)), []).append(j)
    for k, js in by_len.items():
        idx = np.array([np.arange(j, n, period) for j in js])        # (len(js), k)
        sub = y[:, idx].reshape(b * len(js), k)
        sub_rw = rw[:, idx].reshape(b * len(js), k) if rw is not None else None
        ext = _loess_smooth(sub, span, sub_rw, kept, extend=True).reshape(b, len(js), k + 2)
        for row, j in enumerate(js):
            out[:, j::period][:, :k + 2] = ext[:, row, :]
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([np.zeros((x.shape[0], 1)), x], axis=1), axis=1)
    return (c[:, length:] - c[:, :-length]) / length


def stl(y: np.ndarray, period: int = 7, seasonal: int = 7, trend: int | None = None,
        low_pass: int | None = None, inner: int = 2, outer: int = 15):
    """Robust STL with locally linear fits everywhere; returns (seasonal, trend, resid).

    ``y`` is one series or a (batch, n) stack of equal-length series.
    """
    y = np.asarray(y, dtype=float)
    single = y.ndim == 1
    if single:
        y = y[None, :]
    b, n = y.shape
    if trend is None:
        trend = _next_odd(1.5 * period / (1 - 1.5 / seasonal))
    if low_pass is None:
        low_pass = _next_odd(period + 1)
    tr = np.zeros((b, n))
    season = np.zeros((b, n))
    rw = None
    steady: dict = {}
    for it in range(outer + 1):
        cycles: dict = {}
        trends: dict = {}
        for _ in range(inner):
            c = _cycle_subseries(y - tr, period, seasonal, rw, cycles)
            low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            low = _loess_smooth(low, low_pass, None, steady)
            season = c[:, period:period + n] - low
            tr = _loess_smooth(y - season, trend, rw, trends)
        if it == outer:
            break
        resid = np.abs(y - season - tr)
        cmad = 6.0 * np.median(resid, axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            u = np.where(cmad > 0, resid / cmad, 0.0)
        rw = np.where(resid <= 0.001 * cmad, 1.0,
                      np.where(resid <= 0.999 * cmad, (1 - u ** 2) ** 2, 0.0))
    if single:
        return season[0], tr[0], (y - season - tr)[0]
    return season, tr, y - season - tr


def strength_batch(series: list[np.ndarray], period: int = settings.SEASON_PERIOD) -> np.ndarray:
    """Seasonality strength of many series; equal-length series are decomposed together."""
    out = np.zeros(len(series))
    by_len: dict[int, list[int]] = {}
    for i, s in enumerate(series):
        y = np.asarray(s, dtype=float)
        if len(y) >= 2 * period and float(np.var(y)) > 0:
            by_len.setdefault(len(y), []).append(i)
    for _, idx in by_len.items():
        # Keep each stacked batch to a bounded number of series.
        for start in range(0, len(idx), 256):
            part = idx[start:start + 256]
            ys = np.stack([np.asarray(series[i], dtype=float) for i in part])
            season, _, _ = stl(ys, period=period)
            out[part] = np.var(season, axis=1) / np.var(ys, axis=1)
    return out


def strength(values: np.ndarray, period: int = settings.SEASON_PERIOD) -> float:
    """Population variance of the STL seasonal part over that of the series; 0 when undefined."""
    return float(strength_batch([np.asarray(values, dtype=float)], period)[0])


_OUT = T.StructType([T.StructField("product_id", T.StringType()),
                     T.StructField("seasonality_strength", T.DoubleType())])


def seasonality_strength(daily: DataFrame, period: int = settings.SEASON_PERIOD) -> DataFrame:
    """Weekly seasonality strength for every product with daily sales.

    Each product's daily series becomes one ordered array (bounded by the
    number of days, however many raw sales the product has); Python workers
    score whole Arrow batches of products at once, stacking equal-length
    series into one vectorised decomposition.
    """
    series = (daily.groupBy("product_id")
              .agg(F.array_sort(F.collect_list(F.struct("date", "sales"))).alias("__s"))
              .select("product_id",
                      F.transform("__s", lambda e: e["sales"].cast("double")).alias("values")))

    def score(batches):
        for pdf in batches:
            vals = [np.asarray(v, dtype=float) for v in pdf["values"]]
            yield pd.DataFrame({"product_id": pdf["product_id"],
                                "seasonality_strength": strength_batch(vals, period)})

    # Work grows with series length, so use several tasks per core to even it out.
    parts = 4 * python_stage_partitions(daily.sparkSession)
    # Range-partition on (length, product): tasks stay balanced and series of equal
    # length meet in the same batch, where they are decomposed as one stack.
    ranged = (series.withColumn("__n", F.size("values"))
              .repartitionByRange(parts, "__n", "product_id")
              .sortWithinPartitions("__n")
              .drop("__n"))
    return ranged.mapInPandas(score, _OUT)
