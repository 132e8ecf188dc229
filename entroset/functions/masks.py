"""Presence masks: which members of an itemset a transaction holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Members that one mask, a 64-bit long, has room for.
MASK_MEMBERS = 63


def presence_mask(items: Column, members: Column, length: int | None = None) -> Column:
    """``Σ 2^i`` over the members ``i`` (0-based positions of the array column
    ``members``) that ``items`` holds.  Works for an empty member array.

    With ``length`` (an upper bound on the member count, known when the plan
    is built) the sum is written out as plain expressions, which stay inside
    whole-stage code generation; positions past a row's last member add 0."""
    if length is not None:
        mask = F.lit(0).cast("long")
        for i in range(length):
            mask = mask + F.when(F.array_contains(items, F.get(members, i)),
                                 F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
        return mask
    bits = F.transform(
        members,
        lambda m, i: F.when(
            F.array_contains(items, m),
            F.call_function("shiftleft", F.lit(1).cast("long"), i),
        ).otherwise(F.lit(0).cast("long")),
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda acc, b: acc + b)


def cell_key(items: Column, members: Column, length: int) -> Column:
    """What tells the cells over ``members`` (at most ``length``) apart: one
    presence mask, or an array of masks where one has no room for all."""
    if length <= MASK_MEMBERS:
        return presence_mask(items, members, length)
    return F.array(*[presence_mask(items, F.slice(members, at + 1, MASK_MEMBERS), min(MASK_MEMBERS, length - at))
                     for at in range(0, length, MASK_MEMBERS)])


def held_members(items: Column, members: Column) -> Column:
    """The members held by ``items``, in member order."""
    return F.filter(members, lambda m: F.array_contains(items, m))


def member_bit(key: Column, i: int, wide: bool) -> Column:
    """1 if a cell key holds member ``i``, else 0; ``wide`` keys are arrays of masks."""
    mask = F.get(key, F.lit(i // MASK_MEMBERS)) if wide else key
    return F.call_function("bit_get", mask, F.lit(i % MASK_MEMBERS)).cast("long")
