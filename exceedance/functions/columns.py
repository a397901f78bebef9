"""Column expressions shared by the operators."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(c: Column | str) -> Column:
    """A measure with NaN turned into null, so NaN never compares as extreme."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def station_key(c: Column | str) -> Column:
    """Matching key for station names: trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_div(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the divisor is zero (the metric convention)."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def fbeta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """F-beta from counts; 0 when precision and recall are both 0."""
    b2 = float(beta) * float(beta)
    num = (1.0 + b2) * tp.cast("double")
    den = (1.0 + b2) * tp.cast("double") + b2 * fn.cast("double") + fp.cast("double")
    return zero_div(num, den)


def seeded_draw(*parts: Column | str | int) -> Column:
    """A reproducible 60-bit pseudo-random integer from seed, purpose and ids.

    The draw is the first 15 hex digits of ``md5`` of the parts joined with ':';
    it depends only on the values, never on partitioning, so a sample repeats
    exactly on any cluster layout.
    """
    cols = [F.lit(str(p)) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_draws(parts: str, n: int) -> np.ndarray:
    """In a task, the draws of :func:`seeded_draw` for ``parts``, joined already, followed by each of 0 to n - 1."""
    start = f"{parts}:".encode()
    digests = b"".join([hashlib.md5(start + b"%d" % i).digest()[:8] for i in range(n)])
    return (np.frombuffer(digests, ">u8") >> np.uint64(4)).astype(np.int64)


def seeded_uniform(*parts: Column | str | int) -> Column:
    """A reproducible uniform double in [0, 1) built from :func:`seeded_draw`."""
    return seeded_draw(*parts).cast("double") / F.lit(float(16**15))
