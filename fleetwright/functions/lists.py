"""Lookup and deduplication helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(items: Column) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching ``predicate``, or null if there is none."""
    return F.get(F.filter(items, predicate), 0)


def lookup_by_key(items: Column, keys: Column, key: Column) -> Column:
    """Return the element of ``items`` at the first index of ``key`` in ``keys``, or null if the key is missing."""
    return F.get(items, F.array_position(keys, key).cast("int") - 1)


def find_first_by_field(items: Column, field: str, value: Column) -> Column:
    """Return the first element whose ``field`` equals ``value``. Unlike a lambda filter, this supports codegen."""
    return lookup_by_key(items, items[field], value)


def last_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element matching ``predicate``, or null if there is none."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Keep the first element for each non-null value of ``field``, preserving array order."""

    def keep_first_per_key(elements: Column, keys: Column) -> Column:
        return F.transform(
            F.array_distinct(F.array_compact(keys)),
            lambda key: lookup_by_key(elements, keys, key),
        )

    return evaluate_once(
        items,
        lambda elements: evaluate_once(
            elements[field], lambda keys: keep_first_per_key(elements, keys)
        ),
    )
