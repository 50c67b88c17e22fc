"""Helpers for larger column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it.

    Naming a column twice puts its whole expression there twice once a filter has
    been pushed below it; a bound name stays a name.
    """
    return F.get(F.transform(F.array(value), lambda x: use(x)), 0)
