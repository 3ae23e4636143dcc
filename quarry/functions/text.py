"""Text predicates and normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Leading or trailing whitespace of any kind (spaces, tabs, newlines).
_OUTER_WS = r"^\s+|\s+$"


def is_missing(col: Column, blank: bool = True) -> Column:
    """NULL, or (when ``blank``) exactly ``''``.  Whitespace is not blank."""
    missing = col.isNull()
    return (missing | (col == F.lit(""))) if blank else missing


def fill_text(col: Column, value: str = "unknown") -> Column:
    """Replace NULL and ``''`` by ``value``; other text passes unchanged."""
    return F.when(is_missing(col), F.lit(value)).otherwise(col)


def tokenize(col: Column) -> Column:
    """Lower-case and split on single spaces.

    Empty tokens from repeated or outer spaces are kept, and tabs and
    punctuation stay inside tokens (unlike ``ml.feature.Tokenizer``)."""
    return F.split(F.lower(col), " ", -1)


def strip_outer(col: Column) -> Column:
    """Remove all outer whitespace (``trim`` alone keeps tabs)."""
    return F.regexp_replace(col, _OUTER_WS, "")


def _lowered(terms: Sequence[str]) -> Column:
    """The terms as an array literal, lower-cased by Spark like the text."""
    return F.array(*[F.lower(F.lit(term)) for term in terms]).cast("array<string>")


def matched_term_ids(col: Column, terms: Sequence[str]) -> Column:
    """Sorted positions in ``terms`` of every term the text contains.

    NULL text gives no positions; an empty term is in every text.
    """
    lowered = F.lower(col)
    hits = F.transform(_lowered(terms), lambda term, i: F.when(F.contains(lowered, term), i))
    return F.array_compact(hits)


def contains_any(col: Column, terms: Sequence[str]) -> Column:
    """Case-insensitive literal substring match against any of ``terms``.

    Terms are never regular expressions: ``?`` and phrases match literally.
    NULL text and an empty term list give ``False``.
    """
    lowered = F.lower(col)
    return F.coalesce(F.exists(_lowered(terms), lambda term: F.contains(lowered, term)), F.lit(False))



def matching_terms(col: Column, terms: Sequence[tuple[str, str]]) -> Column:
    """Array of ``struct(term, list)`` for every term the text contains.

    ``terms`` holds ``(term, list_name)`` pairs; matching is as in
    :func:`contains_any`.  NULL text gives an empty array.
    """
    if not terms:
        return F.array().cast("array<struct<term:string,list:string>>")
    table = F.array(*[F.struct(F.lit(term).alias("term"), F.lit(name).alias("list"))
                      for term, name in terms])
    return F.transform(matched_term_ids(col, [t for t, _ in terms]), lambda i: table[i])


def format_label(prefix: str, col: Column) -> Column:
    """Labels such as ``Species 7``."""
    return F.concat(F.lit(prefix), col.cast("string"))
