"""Hooks for user-supplied Python text functions and scorers.

The built-in cleaning and scoring are native Spark expressions. These hooks
let a team plug in its own Python function (a different cleaner, a model-based
polarity scorer) without giving up vectorized execution: both are Arrow-backed
pandas UDFs that receive whole column batches, and the scorer hook builds its
model once per task rather than once per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import NULL_TEXT


def text_udf(fn: Callable[[str], str], fallback: str = NULL_TEXT) -> Callable[[Column], Column]:
    """Wrap a Python ``str -> str`` function as a vectorized column function.

    NULL input, and input on which ``fn`` raises ``TypeError``, give ``fallback``.
    """
    def apply(value):
        if value is None:
            return fallback
        try:
            return fn(value)
        except TypeError:
            return fallback

    @F.pandas_udf(T.StringType())
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(apply, na_action=None)

    def column(c) -> Column:
        return run(F.col(c) if isinstance(c, str) else c)
    return column


def scorer_udf(make_scorer: Callable[[], Callable[[str], float]]) -> Callable[[Column], Column]:
    """Wrap a polarity scorer as a vectorized column function returning float.

    ``make_scorer`` is called once per task (for example to load a model) and
    returns ``str -> float``. NULL input, a ``TypeError`` from the scorer, and
    NaN or infinite scores give 0.0, so the label split at zero never sees NaN
    (which Spark orders above every number).
    """
    @F.pandas_udf(T.FloatType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()

        def score(value):
            if value is None:
                return 0.0
            try:
                s = float(scorer(value))
            except TypeError:
                return 0.0
            return s if math.isfinite(s) else 0.0
        for texts in batches:
            yield texts.map(score, na_action=None).astype("float32")

    def column(c) -> Column:
        return run(F.col(c) if isinstance(c, str) else c)
    return column
