"""Access to nested arrays and maps, NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_nested(col: Column) -> Column:
    """First element of an array of arrays once its inner lists are concatenated.

    Empty inner lists contribute nothing; the result is NULL for a NULL or
    empty outer list, for only-empty inner lists, and when any inner list
    is NULL (``flatten`` is NULL then).  ``get`` never raises out of bounds.
    """
    return F.get(F.flatten(col), 0)


def first_entry_key(col: Column) -> Column:
    """Key of the first map entry in stored order (NULL for NULL or ``{}``)."""
    return F.get(F.map_keys(col), 0)


def first_entry_value(col: Column) -> Column:
    """Value of the first map entry in stored order."""
    return F.get(F.map_values(col), 0)


def map_list(col: Column, key: str) -> Column:
    """``col[key]``, NULL when the map is NULL or lacks the key."""
    return F.try_element_at(col, F.lit(key))


def nested_size(col: Column, key: str) -> Column:
    """Length of the list under ``key``: NULL if absent, 0 if empty."""
    return F.array_size(map_list(col, key))


def first_path_label(col: Column, sep: str = " > ", unknown: str = "unknown") -> Column:
    """The first category path joined by ``sep``.

    ``unknown`` when the outer list is NULL or empty, or its first path is
    NULL, empty or the single blank element ``['']``.
    """
    first = F.get(col, 0)
    blank = (first.isNull() | (F.size(first) == 0)
             | ((F.size(first) == 1) & (F.get(first, 0) == F.lit(""))))
    return F.when(F.coalesce(blank, F.lit(True)), F.lit(unknown)).otherwise(
        F.array_join(first, sep))
