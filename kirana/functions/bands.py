"""Interval labelling for band analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# List-price bands: edges and labels, right-closed.
PRICE_BAND_EDGES = [0, 500, 1000, 2000, 5000, 10000, 50000, 1e9]
PRICE_BAND_LABELS = ["<500", "500-1K", "1K-2K", "2K-5K", "5K-10K", "10K-50K", "50K+"]

# Product-rating bands: edges and labels, right-closed.
RATING_BAND_EDGES = [0, 2, 3, 4, 4.5, 5.01]
RATING_BAND_LABELS = ["0-2", "2-3", "3-4", "4-4.5", "4.5-5"]

# Return-analysis price segments: edges and labels, right-closed.
PRICE_SEGMENT_EDGES = [0, 500, 2000, 8000, 1e9]
PRICE_SEGMENT_LABELS = ["Budget", "Mid", "Premium", "Luxury"]

# Spending tiers by order amount: upper bounds (exclusive) and labels.
SPENDING_TIER_BOUNDS = [500, 2000, 8000]
SPENDING_TIER_LABELS = ["Budget", "Mid-range", "Premium", "Luxury"]

# Discount bands: upper bounds (inclusive) and labels, after the zero band.
DISCOUNT_BAND_BOUNDS = [10, 20, 30, 50, 100]
DISCOUNT_BAND_LABELS = ["0%", "1-10%", "11-20%", "21-30%", "31-50%", "51%+"]


def right_closed_band(c: Column, edges: Sequence[float], labels: Sequence[str]):
    """Label and 1-based order of the interval ``(lo, hi]`` holding ``c``.

    Values at or below the first edge, above the last, or null get null for
    both. Returns ``(label, order)`` columns.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    label = None
    order = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        label = (F.when(cond, F.lit(labels[i])) if label is None
                 else label.when(cond, F.lit(labels[i])))
        order = (F.when(cond, F.lit(i + 1)) if order is None
                 else order.when(cond, F.lit(i + 1)))
    return label, order


def left_closed_tier(c: Column, bounds: Sequence[float], labels: Sequence[str]):
    """Label and order by ``c < bound`` tests in order; the last label is the rest."""
    label = None
    order = None
    for i, b in enumerate(bounds):
        cond = c < F.lit(b)
        label = F.when(cond, F.lit(labels[i])) if label is None else label.when(cond, F.lit(labels[i]))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    label = F.when(c.isNull(), F.lit(None)).otherwise(label.otherwise(F.lit(labels[-1])))
    order = F.when(c.isNull(), F.lit(None)).otherwise(order.otherwise(F.lit(len(labels))))
    return label, order.cast("int")
