"""Reusable column expressions (all JVM-side built-ins)."""

from exceedance.functions.columns import (
    clean_double,
    fbeta,
    safe_div,
    seeded_draw,
    sigmoid,
    station_key,
)

__all__ = ["clean_double", "fbeta", "safe_div", "seeded_draw", "sigmoid", "station_key"]
