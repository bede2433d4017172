"""Column expressions shared by the operators."""

from marketpanel.functions.columns import (
    as_date,
    billions,
    full_window_stddev,
    nan_to_null,
    pct_change,
    pct_diff,
    week_label,
)
from marketpanel.functions.bands import (
    MOVEMENT_BANDS,
    RISK_BANDS,
    RISK_BANDS_SHORT,
    RATING_BANDS,
    TREND_LABELS,
    band,
)

__all__ = [
    "as_date", "billions", "full_window_stddev", "nan_to_null", "pct_change", "pct_diff",
    "week_label", "band", "MOVEMENT_BANDS", "RISK_BANDS", "RISK_BANDS_SHORT", "RATING_BANDS",
    "TREND_LABELS",
]
