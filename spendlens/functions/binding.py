"""Naming an intermediate value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    The optimizer copies an expression into every place that names it; the
    element of a one-element array is a variable instead.
    """
    return F.transform(F.array(value), use)[0]
