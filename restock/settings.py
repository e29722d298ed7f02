"""Default parameters of the analysis, kept in one place."""

from __future__ import annotations

import datetime as dt

# ABC cuts on the running revenue share.
ABC_CUT_A = 0.80
ABC_CUT_B = 0.95

# Fast/slow movers: mean of the last VELOCITY_WINDOW daily rows over the
# all-history mean, fast at or above VELOCITY_THRESHOLD.
VELOCITY_WINDOW = 30
VELOCITY_THRESHOLD = 1.3

# Rolling-mean window sizes of the daily demand table.
ROLLING_WINDOWS = (7, 14, 30)

# Forecasting.
HORIZON_DAYS = 30
MIN_HISTORY_ROWS = 5
FOCUS_TOP_N = 20
PLOT_EXAMPLES = 3

# Reordering.
SAFETY_FACTOR = 1.2
DEFAULT_LEAD_TIME = 7

# Seasonality period in rows (days).
SEASON_PERIOD = 7

# Grocery feed conversion: days of history assumed when the receipt date is missing.
DEFAULT_SPAN_DAYS = 90

MODEL_NAIVE = "naive"
MODEL_ADDITIVE = "additive"
# Older model names accepted as aliases.
MODEL_ALIASES = {"lstm_stub": MODEL_NAIVE, "prophet": MODEL_ADDITIVE}


def today() -> dt.date:
    return dt.date.today()


def resolve_model(name: str) -> str:
    """Return the canonical model name, failing fast on an unknown one."""
    canonical = MODEL_ALIASES.get(name, name)
    if canonical not in (MODEL_NAIVE, MODEL_ADDITIVE):
        raise ValueError(f"Unknown model {name!r}; expected 'naive' or 'additive'")
    return canonical
