"""Bit-vector functions over 0/1 arrays packed into integers.

A gene array of ``width`` bits is packed most-significant-first into one
integer, so slices, sums and set overlaps become shifts, masks and
``bit_count`` on a single value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def valid_bits(col: Column, width: int = 20) -> Column:
    """True when the array is non-NULL, ``width`` long and holds only 0 and 1."""
    ok = (col.isNotNull() & (F.size(col) == width)
          & F.forall(col, lambda x: x.isin(0, 1)))
    return F.coalesce(ok, F.lit(False))


def pack_bits(col: Column) -> Column:
    """Pack a 0/1 array into a long, element 0 being the most significant bit."""
    return F.aggregate(col, F.lit(0).cast("long"),
                       lambda acc, x: acc * 2 + x.cast("long"))


def bit_slice(packed: Column, start: int, length: int, width: int = 20) -> Column:
    """Big-endian integer value of bits ``start .. start+length-1``."""
    shift = width - start - length
    mask = (1 << length) - 1
    return F.shiftright(packed, shift).bitwiseAND(F.lit(mask)).cast("int")


def bit_slice_sum(packed: Column, start: int, length: int, width: int = 20) -> Column:
    """Number of set bits among ``start .. start+length-1``."""
    shift = width - start - length
    mask = (1 << length) - 1
    return F.bit_count(F.shiftright(packed, shift).bitwiseAND(F.lit(mask))).cast("int")


def jaccard(a: Column, b: Column) -> Column:
    """Set bits in both / set bits in either; NULL when neither has any."""
    union = F.bit_count(a.bitwiseOR(b))
    return F.when(union == 0, F.lit(None).cast("double")).otherwise(
        F.bit_count(a.bitwiseAND(b)).cast("double") / union.cast("double"))


def rule_score(rules: Sequence[tuple[Column, int]]) -> Column:
    """Sum of the weights of every rule whose condition holds."""
    total = F.lit(0)
    for cond, weight in rules:
        total = total + F.when(cond, F.lit(weight)).otherwise(F.lit(0))
    return total
