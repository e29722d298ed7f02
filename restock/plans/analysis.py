"""The inventory analysis run, composed from the operators.

``prepare_datasets`` cleans the inputs and builds the daily demand table and the
inventory; ``run_inventory_analysis`` classifies, scores, forecasts the focus
products, writes the four reports and returns the reorder advice.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from restock import settings
from restock.operators import classify, cleaning, demand, forecast, replenish, seasonality
from restock.session import cut_lineage
from restock.sources import readers, writers


class Prepared:
    """Cleaned inputs and the derived demand tables.

    Each table is built on first use, so a job that needs only the log never
    plans the catalogue side. All tables are lazy DataFrames.
    """

    def __init__(self, products_raw: DataFrame, txns_raw: DataFrame):
        readers.require_columns(products_raw, readers.schemas.PRODUCTS_REQUIRED, "Products table")
        readers.require_columns(txns_raw, readers.schemas.SALE_TXNS_REQUIRED, "Sales log")
        self._products_raw = products_raw
        self._txns_raw = txns_raw

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self._products_raw)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self._txns_raw)

    @cached_property
    def daily(self) -> DataFrame:
        return demand.daily_sales(self.transactions)

    @cached_property
    def inventory(self) -> DataFrame:
        return demand.current_stock(self.products, self.daily)

    def features(self) -> DataFrame:
        return demand.rolling_features(self.daily)


def prepare(products_raw: DataFrame, txns_raw: DataFrame) -> Prepared:
    """Clean catalogue and log; build daily demand and inventory."""
    return Prepared(products_raw, txns_raw)


def prepare_datasets(spark: SparkSession, products_path: str, txns_path: str) -> Prepared:
    """Read and prepare the catalogue and the sales log from their paths."""
    return prepare(readers.read_products(spark, products_path),
                   readers.read_sale_txns(spark, txns_path))


@dataclass
class AnalysisOutputs:
    revenue: DataFrame
    abc: DataFrame
    velocity: DataFrame
    seasonality: DataFrame
    monthly: DataFrame
    focus: DataFrame
    forecasts: DataFrame
    reorder: DataFrame
    report_dir: str | None


def analyse(prep: Prepared, as_of: dt.date, model: str = settings.MODEL_NAIVE,
            horizon: int = settings.HORIZON_DAYS, top_n: int | None = settings.FOCUS_TOP_N,
            safety_factor: float = settings.SAFETY_FACTOR) -> AnalysisOutputs:
    """Build every analysis table. Medians and ABC ranges are computed at once, the rest by its sink."""
    model = settings.resolve_model(model)
    revenue = demand.product_revenue(prep.products, prep.daily)
    abc = classify.abc_classes(revenue)
    vel = classify.velocity(prep.daily)
    season = seasonality.seasonality_strength(prep.daily)
    monthly = demand.monthly_sales(prep.daily)
    if top_n is None:
        focus = revenue.select("product_id").distinct()
        forecasts = (forecast.forecast_naive(prep.daily, horizon) if model == settings.MODEL_NAIVE
                     else forecast.forecast_additive(prep.daily, horizon))
    else:
        focus = classify.focus_products(revenue, top_n)
        forecasts = forecast.forecast_products(prep.daily, focus, model, horizon)
    reorder = replenish.reorder_recommendations(prep.inventory, forecasts, as_of, horizon,
                                                safety_factor)
    return AnalysisOutputs(revenue, abc, vel, season, monthly, focus, forecasts, reorder, None)


REPORTS = ("abc_classification", "velocity_metrics", "seasonality_strength",
           "reorder_recommendations")


def write_reports(out: AnalysisOutputs, report_dir: str) -> AnalysisOutputs:
    """Write the four reports as headed CSV, one folder each, replacing earlier runs."""
    tables = {"abc_classification": out.abc, "velocity_metrics": out.velocity,
              "seasonality_strength": out.seasonality,
              "reorder_recommendations": out.reorder}
    for name in REPORTS:
        writers.write_csv(tables[name], _join(report_dir, name))
    out.report_dir = report_dir
    return out


def run_inventory_analysis(spark: SparkSession, products_path: str, txns_path: str,
                           report_dir: str, as_of: dt.date | None = None,
                           model: str = settings.MODEL_ADDITIVE,
                           horizon: int = settings.HORIZON_DAYS,
                           top_n: int | None = settings.FOCUS_TOP_N,
                           safety_factor: float = settings.SAFETY_FACTOR) -> DataFrame:
    """The whole run: validate, clean, analyse, write the four reports, return reorder advice.

    The returned DataFrame reads the written reorder report back, so callers see
    exactly what was saved and the run's lineage ends at the files.
    """
    model = settings.resolve_model(model)
    as_of = as_of or settings.today()
    prep = prepare_datasets(spark, products_path, txns_path)
    # Four reports read the daily table: scan and aggregate the log once.
    prep.daily = cut_lineage(prep.daily)
    out = analyse(prep, as_of, model, horizon, top_n, safety_factor)
    write_reports(out, report_dir)
    return writers.read_reorder_report(spark, _join(report_dir, "reorder_recommendations"))


def _join(base: str, leaf: str) -> str:
    return base.rstrip("/") + "/" + leaf if "://" in base else os.path.join(base, leaf)
