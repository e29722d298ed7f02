"""Property tests: distributed operators against brute-force versions of their definitions."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from restock.operators import classify, grocery

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=st.lists(st.sampled_from([0.0, 0.0, 1.0, 2.5, 2.5, 10.0, 40.0, 100.0]),
                       min_size=1, max_size=60),
       ranges=st.integers(min_value=1, max_value=7))
def test_ranged_abc_equals_brute_force(spark, values, ranges):
    # Made-up revenues with many ties and zeros; ids repeat every 25 rows like re-exported SKUs.
    rows = [(f"P{i % 25:03d}", "c", 1, v, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "product_id string, category string, sales long, "
                                     "unit_cost double, annual_revenue double")
    got = sorted((r["product_id"], r["annual_revenue"], r["cum_pct"])
                 for r in classify.abc_classes(df, n_ranges=ranges).collect())
    ordered = sorted(rows, key=lambda r: (-r[4], r[0]))
    total = sum(r[4] for r in rows) or 1.0
    running, want = 0.0, []
    for r in ordered:
        running += r[4]
        want.append((r[0], r[4], running / total))
    want.sort()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and math.isclose(g[2], w[2], abs_tol=1e-12)


@SLOW
@given(items=st.lists(st.tuples(st.integers(min_value=-5, max_value=3000),
                                st.integers(min_value=0, max_value=120),
                                st.integers(min_value=-40, max_value=40)),
                      min_size=1, max_size=12))
def test_spreading_keeps_totals_and_floors(spark, items):
    base = dt.date(2024, 3, 1)
    rows = []
    for i, (total, start, length) in enumerate(items):
        a = base + dt.timedelta(days=start)
        b = a + dt.timedelta(days=length)
        rows.append((f"I{i}", "x", a.strftime("%m/%d/%Y").lstrip("0"),
                     b.strftime("%Y-%m-%d"), str(total)))
    feed = spark.createDataFrame(rows, "Product_ID string, Category string, Date_Received string, "
                                       "Last_Order_Date string, Sales_Volume string")
    out = grocery.spread_sales(feed, dt.date(2025, 1, 1))
    got: dict = {}
    for r in out.collect():
        got.setdefault(r["product_id"], {})[r["date"]] = r["sales"]
    for i, (total, start, length) in enumerate(items):
        days = got.get(f"I{i}", {})
        if total <= 0:
            assert not days
            continue
        a = base + dt.timedelta(days=start)
        b = a + dt.timedelta(days=length)
        lo, hi = min(a, b), max(a, b)
        span = [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)]
        weights = {d: 13 if d.weekday() >= 5 else 10 for d in span}
        wsum = sum(weights.values())
        assert sum(days.values()) == total
        assert all(lo <= d <= hi for d in days)
        for d in span:
            assert days.get(d, 0) >= (total * weights[d]) // wsum
    assert out.filter(F.col("sales") <= 0).count() == 0


_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _py_number(text):
    import re
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(_NUM, t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _py_count(text):
    v = _py_number(text)
    return int(v) if v is not None else 0


def _py_money(text):
    v = _py_number(None if text is None else text.strip(" \t\r\n").replace("$", "").replace(",", ""))
    return v if v is not None else 0.0


def _py_percent(text):
    import re
    if text is None:
        return 0.0
    v = _py_number(re.sub(r"[^0-9.\-]", "", text.strip(" \t\r\n")))
    return min(max(v / 100.0 if v is not None else 0.0, -3.0), 3.0)


_numberish = st.one_of(
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.integers(min_value=-10**9, max_value=10**9).map(str),
    st.sampled_from(["1,200", "$8.87", " $3.20 ", "$1,234.50", "089%", "-033%", "5.6%", "1-2",
                     ".", "-", "", "n/a", "NaN", "inf", "12d", "\t7 ", "+5", ".5", "5.", "1e3"]),
    st.text(alphabet="0123456789$,.-%e +abc", max_size=8))


@SLOW
@given(values=st.lists(st.one_of(st.none(), _numberish), min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, values):
    from restock.functions import parsing
    # Made-up feed text, junk included on purpose.
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(parsing.parse_count(F.col("x")), parsing.parse_money(F.col("x")),
                    parsing.parse_percent(F.col("x"))).collect()
    for v, (c, m, p) in zip(values, got):
        assert c == _py_count(v), v
        assert math.isclose(m, _py_money(v), rel_tol=1e-12, abs_tol=1e-12), v
        assert math.isclose(p, _py_percent(v), rel_tol=1e-12, abs_tol=1e-12), v


@SLOW
@given(series=st.lists(st.lists(st.tuples(st.integers(min_value=0, max_value=400),
                                          st.integers(min_value=0, max_value=9)),
                                min_size=1, max_size=45, unique_by=lambda t: t[0]),
                       min_size=1, max_size=4),
       window=st.integers(min_value=1, max_value=35))
def test_velocity_and_rolling_equal_brute_force(spark, series, window):
    from restock.operators import demand
    base = dt.date(2023, 1, 1)
    rows = [(f"P{p}", base + dt.timedelta(days=d), v)
            for p, s in enumerate(series) for d, v in s]
    daily = spark.createDataFrame(rows, "product_id string, date date, sales long")
    vel = {r[0]: (r[1], r[2]) for r in classify.velocity(daily, window=window).collect()}
    feats = {(r["product_id"], r["date"]): r for r in
             demand.rolling_features(daily, windows=(window,)).collect()}
    for p, s in enumerate(series):
        values = [v for _, v in sorted(s)]
        mean_all = sum(values) / len(values)
        ratio = (sum(values[-window:]) / len(values[-window:])) / mean_all if mean_all > 0 else 0.0
        got_ratio, label = vel[f"P{p}"]
        assert math.isclose(got_ratio, ratio, rel_tol=1e-9, abs_tol=1e-12)
        assert label == ("fast" if ratio >= 1.3 else "slow")
        for i, (d, _) in enumerate(sorted(s)):
            r = feats[(f"P{p}", base + dt.timedelta(days=d))]
            recent = values[max(0, i - window + 1):i + 1]
            assert math.isclose(r[f"rolling_{window}"], sum(recent) / len(recent), rel_tol=1e-9)
            assert r["cumulative"] == sum(values[:i + 1])
            assert r["lag_1"] == (values[i - 1] if i > 0 else None)


@SLOW
@given(products=st.lists(
    st.tuples(st.integers(min_value=0, max_value=40),           # lead time
              st.integers(min_value=0, max_value=60),           # reorder level
              st.integers(min_value=0, max_value=300),          # stock
              st.one_of(st.none(), st.integers(min_value=-10, max_value=50)),  # expiry offset
              st.lists(st.integers(min_value=-6, max_value=20), min_size=1, max_size=30)),
    min_size=1, max_size=8))
def test_reorder_plan_equals_brute_force(spark, products):
    from restock.operators import replenish
    as_of = dt.date(2025, 1, 1)
    inv_rows, fc_rows = [], []
    for i, (lead, level, stock, exp, yhats) in enumerate(products):
        expiry = None if exp is None else as_of + dt.timedelta(days=exp)
        inv_rows.append((f"P{i}", lead, level, stock, expiry))
        fc_rows += [(f"P{i}", k, as_of + dt.timedelta(days=k - 1), y / 2.0)
                    for k, y in enumerate(yhats, start=1)]
    inv = spark.createDataFrame(inv_rows, "product_id string, lead_time long, reorder_level long, "
                                          "current_stock long, expiration_date date")
    fc = spark.createDataFrame(fc_rows, "product_id string, step int, ds date, yhat double")
    got = {r["product_id"]: r for r in replenish.reorder_plan(inv, fc, as_of, horizon=30).collect()}
    for i, (lead, level, stock, exp, yhats) in enumerate(products):
        ys = [max(y / 2.0, 0.0) for y in yhats]
        cum = [sum(ys[:k]) for k in range(1, len(ys) + 1)]

        def c(k):
            k = min(k, len(cum))
            return cum[k - 1] if k >= 1 else 0.0
        L, S, R = max(lead, 1), float(stock), float(level)
        W = None if exp is None else max(0, exp)
        D = c(L) if W is None else c(min(L, W))
        hit = next((k for k in range(1, len(cum) + 1) if S - cum[k - 1] <= R), None)
        want_next = (None if hit is None else
                     max(as_of, as_of + dt.timedelta(days=hit - 1) - dt.timedelta(days=L)))
        r = got[f"P{i}"]
        assert r["lead_time"] == L
        assert math.isclose(r["projected_demand_lead_time"], D, abs_tol=1e-9)
        assert r["recommended_reorder_qty"] == max(0, int(round(D * 1.2 - S)))
        assert r["needs_reorder"] == (S - D < R)
        assert r["next_order_date"] == want_next
        want_waste = max(0.0, S - c(W)) if W else None
        assert (r["waste_estimate"] is None) == (want_waste is None)
        if want_waste is not None:
            assert math.isclose(r["waste_estimate"], want_waste, abs_tol=1e-9)
