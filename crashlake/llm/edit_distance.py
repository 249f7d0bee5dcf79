"""A banded, bit-parallel Levenshtein distance check using only built-in column functions.

An alignment with at most k edits stays within k diagonals of the main diagonal. Each column of that band is encoded
as bit vectors of positive and negative vertical deltas, one long each, and a few bitwise operations give the next
column (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.functions.binding import let

# The band is 2k + 1 bits wide, and adding two such numbers must not overflow a long.
MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return whether two strings differ by at most ``max_distance`` code point insertions, deletions or substitutions."""
    if not 0 <= max_distance <= MAX_EDITS:
        raise ValueError(f"the number of edits must lie between 0 and {MAX_EDITS}")
    # A common prefix or suffix does not affect the distance, and binary search skips it faster than the banded scan.
    pair = _strip_common_affix(F.array(left, right), F.left, F.right)
    pair = _strip_common_affix(pair, F.right, F.left)
    char_arrays = F.transform(pair, lambda text: F.array_remove(F.split(text, ""), ""))
    return let(
        char_arrays,
        lambda chars: _within_banded_distance(chars[0], chars[1], max_distance),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in code points."""
    return F.length(left) - F.length(
        _strip_common_affix(F.array(left, right), F.left, F.right)[0]
    )


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    def strip(texts: Column, min_length: Column) -> Column:
        def extend_match(match_length: Column, exponent: Column) -> Column:
            candidate = F.least(
                match_length + F.call_function("shiftleft", F.lit(1), exponent),
                min_length,
            )
            return F.when(
                take_affix(texts[0], candidate) == take_affix(texts[1], candidate),
                candidate,
            ).otherwise(match_length)

        affix_length = F.aggregate(
            F.sequence(F.length(F.bin(min_length)) - 1, F.lit(0), F.lit(-1)),
            F.lit(0),
            extend_match,
        )
        return let(
            affix_length,
            lambda size: F.transform(
                texts, lambda text: take_remainder(text, F.length(text) - size)
            ),
        )

    return let(
        pair,
        lambda texts: let(
            F.least(F.length(texts[0]), F.length(texts[1])), lambda n: strip(texts, n)
        ),
    )


def _within_banded_distance(pattern: Column, text: Column, max_distance: int) -> Column:
    band_mask = (1 << 2 * max_distance + 1) - 1
    upper_band_mask = (1 << max_distance) - 1
    length_diff = F.size(pattern) - F.size(text)

    # Hyyrö's notation: vp/vn mark vertical deltas of +1/-1, hp horizontal deltas of +1, d0 diagonal deltas of 0.
    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "distance": distance}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def compute_next_column(state: Column, index: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def compute_d0(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(d0.bitwiseOR(vp).bitwiseXOR(band_mask))
            shifted_d0 = F.shiftright(d0, 1)
            unchanged_bit = F.call_function(
                "shiftright", d0, length_diff + max_distance
            ).bitwiseAND(1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(
                shifted_d0.bitwiseOR(hp).bitwiseXOR(band_mask)
            )
            return build_state(
                next_vp,
                shifted_d0.bitwiseAND(hp),
                state["distance"] + 1 - unchanged_bit,
            )

        match_mask = sum(
            F.when(
                F.get(pattern, index + (bit - max_distance)) == F.get(text, index),
                1 << bit,
            )
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_distance + 1)
        )
        return F.when(state["distance"] > max_distance, state).otherwise(
            let(let(match_mask, compute_d0), advance_state)
        )

    initial_state = build_state(
        F.lit(band_mask ^ upper_band_mask), F.lit(upper_band_mask), F.abs(length_diff)
    )
    return (
        F.aggregate(
            F.transform(text, lambda _, index: index),
            initial_state,
            compute_next_column,
        )["distance"]
        <= max_distance
    )
