"""Classification bands of the reports.

A band list is ``[(threshold, label), ...]`` checked in order with a strict
``>``; the first match wins and anything else, NULL included, gets the
fallback label.  Labels are result values and are kept exactly as the
reports print them (French where the reports are French), in NFC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean 30-day volatility (percent): four bands.
RISK_BANDS = ([(5.0, "Très volatile"), (3.0, "Volatile"), (1.5, "Modérément volatile")], "Peu volatile")

# Mean 30-day volatility (percent): the summary report's three bands.
RISK_BANDS_SHORT = ([(5.0, "Très volatile"), (3.0, "Volatile")], "Modéré")

# Mean return per unit of mean volatility.
RATING_BANDS = ([(0.5, "Excellent"), (0.2, "Bon"), (0.0, "Moyen")], "Faible")

# 24 h price change (percent).  "➡️" is U+27A1 U+FE0F.
MOVEMENT_BANDS = (
    [(10.0, "🚀 Strong Up"), (5.0, "📈 Up"), (-5.0, "➡️ Stable"), (-10.0, "📉 Down")],
    "💥 Strong Down",
)

# Price against its trailing means: above both, below both, otherwise.
TREND_LABELS = ("Bullish", "Bearish", "Neutre")


def band(value: Column, bands: tuple[Sequence[tuple[float, str]], str]) -> Column:
    """Map ``value`` to the label of the first threshold it strictly exceeds."""
    thresholds, fallback = bands
    expr = None
    for threshold, label in thresholds:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))
