"""Search helpers for array columns. Indexes are zero-based, and no match returns null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Predicate = Callable[[Column], Column]


def first_where(array: Column | str, predicate: Predicate) -> Column:
    """Return the first element that matches the predicate."""
    return F.get(F.filter(array, predicate), 0)


def last_where(array: Column | str, predicate: Predicate) -> Column:
    """Return the last element that matches the predicate."""
    return F.try_element_at(F.filter(array, predicate), F.lit(-1))


def position_where(array: Column | str, predicate: Predicate) -> Column:
    """Return the index of the first element that matches the predicate."""
    return F.array_min(
        F.transform(array, lambda element, i: F.when(predicate(element), i))
    )
