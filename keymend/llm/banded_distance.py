"""Banded bit-parallel edit distance as a Spark SQL expression.

Only the 2k + 1 diagonals within ``k`` of the main diagonal can hold a distance of at most k. Each
column of that band is encoded as two bit vectors marking the +1 and -1 vertical deltas, and the
next column is computed from them in a few word operations (Myers, 1999; Hyyrö, 2003).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

MAX_EDITS = 30


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level edit distance, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"the band must fit in one word: max_edits must be from 0 to {MAX_EDITS}"
        )

    def split_chars(pair: Column) -> Column:
        return struct(
            *(split(pair[side], "").alias(side) for side in ("left", "right"))
        )

    def compute_distance(pair: Column) -> Column:
        lengths = length(pair["left"]), length(pair["right"])
        edits = _let(
            split_chars(pair),
            lambda chars: _compute_banded_distance(
                chars["left"], chars["right"], max_edits
            ),
        )
        return when(least(*lengths) == 0, greatest(*lengths)).otherwise(edits)

    # Stripping the common prefix and suffix or reversing both strings does not change the distance.
    inputs = struct(left.alias("left"), right.alias("right"))
    distance = _let(
        _let(
            _let(inputs, _strip_common_prefix_and_reverse),
            _strip_common_prefix_and_reverse,
        ),
        compute_distance,
    )
    in_band = F.abs(length(left) - length(right)) <= max_edits
    return when(in_band, least(distance, lit(max_edits + 1))).when(
        ~in_band, max_edits + 1
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the longest common prefix, found by binary search, then reverse both strings."""
    left, right = pair["left"], pair["right"]

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + call_function("shiftleft", lit(1), exponent)
        return when(
            F.left(left, next_len) == F.left(right, next_len), next_len
        ).otherwise(prefix_len)

    def reverse_suffixes(prefix_len: Column) -> Column:
        return struct(
            *(
                reverse(substr(pair[side], prefix_len + 1)).alias(side)
                for side in ("left", "right")
            )
        )

    exponents = sequence(log2(octet_length(left) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, lit(0), extend_prefix, reverse_suffixes)


def _compute_banded_distance(
    left_chars: Column, right_chars: Column, max_edits: int
) -> Column:
    """Compute the band column by column, tracking the diagonal that ends in the last matrix cell."""
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = size(left_chars) - size(right_chars)

    def process_column(state: Column, index: Column) -> Column:
        v_pos, v_neg = state["up"], state["down"]
        match_bits = (
            when(
                get(left_chars, index + bit - max_edits) == right_chars[index], 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos)
            return (
                carry_bits.bitwiseOR(match_mask).bitwiseOR(v_neg).bitwiseAND(band_mask)
            )

        def update_state(diag_zero: Column) -> Column:
            h_pos = v_neg.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(v_pos)))
            h_neg = v_pos.bitwiseAND(diag_zero)
            shifted = shiftright(diag_zero, 1)
            cost = 1 - getbit(diag_zero, length_diff + max_edits)
            return struct(
                h_neg.bitwiseOR(bitwise_not(shifted.bitwiseOR(h_pos)))
                .bitwiseAND(band_mask)
                .alias("up"),
                shifted.bitwiseAND(h_pos).alias("down"),
                (state["distance"] + cost).alias("distance"),
            )

        next_state = _let(
            _let(reduce(Column.bitwiseOR, match_bits), compute_diag_zero), update_state
        )
        # Distances never decrease along a diagonal, so stop updating once max_edits is exceeded.
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = struct(
        lit(band_mask - padding_mask).cast("long").alias("up"),
        lit(padding_mask).cast("long").alias("down"),
        F.abs(length_diff).alias("distance"),
    )
    return aggregate(
        sequence(lit(0), size(right_chars) - 1),
        initial_state,
        process_column,
        lambda state: state["distance"],
    )
