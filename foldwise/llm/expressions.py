"""Column expressions for text and histograms, using only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The diagonal band plus a carry bit must fit in a signed 64-bit word.
MAX_EDITS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), body)[0]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 (identical) to 1 (disjoint), of two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)) / 2)


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    An alignment within the limit stays within ``limit`` diagonals of the main one. This band is packed into the bits of
    one word, so each character advances a whole column of the distance matrix (Myers, 1999; Hyyrö, 2003).
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"the limit must lie between 0 and {MAX_EDITS}")
    length_diff = F.length(left) - F.length(right)

    def compute_suffix_distance(prefix_length: Column) -> Column:
        suffixes = [
            F.array_remove(F.split(F.substr(text, prefix_length + 1), ""), "")
            for text in (left, right)
        ]
        inputs = F.struct(
            suffixes[0].alias("pattern"),
            suffixes[1].alias("text"),
            length_diff.alias("surplus"),
        )
        return let(
            inputs,
            lambda args: _scan_band(
                args["pattern"], args["text"], args["surplus"], limit
            ),
        )

    return F.when(F.abs(length_diff) > limit, limit + 1).otherwise(
        let(common_prefix_length(left, right), compute_suffix_distance)
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            is_match = F.substr(left, prefix_length + 1, step) == F.substr(
                right, prefix_length + 1, step
            )
            return F.when(
                (step <= min_length - prefix_length) & is_match, prefix_length + step
            ).otherwise(prefix_length)

        return F.aggregate(
            F.lit([2**power for power in reversed(range(31))]), F.lit(0), extend_prefix
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _scan_band(
    pattern: Column, text: Column, length_diff: Column, limit: int
) -> Column:
    """Run the bit-parallel scan. In the column for text character j, bit t represents pattern character j - limit + t.

    ``rises`` and ``falls`` are the vertical delta vectors: they mark cells one greater or one less than the cell above.
    The distance is tracked along the diagonal that ends in the matrix's last cell, where it never decreases.
    """
    width = 2 * limit + 1
    band_mask = F.lit(2**width - 1).cast("bigint")

    def make_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        fields = {
            "column": column,
            "rises": vertical_pos,
            "falls": vertical_neg,
            "distance": distance.cast("int"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def advance(state: Column, character: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted = F.shiftright(diagonal_zero, 1)
            next_vertical_pos = (
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(F.bitwise_not(shifted.bitwiseOR(horizontal_pos)))
                .bitwiseAND(band_mask)
            )
            distance = (
                state["distance"] + 1 - F.bit_get(diagonal_zero, limit + length_diff)
            )
            return make_state(
                state["column"] + 1,
                next_vertical_pos,
                shifted.bitwiseAND(horizontal_pos),
                distance,
            )

        match_bits = [
            F.when(
                F.get(pattern, state["column"] + t - limit) == character, 2**t
            ).otherwise(0)
            for t in range(width)
        ]
        match_mask = sum(match_bits, F.lit(0).cast("bigint"))
        return F.when(state["distance"] > limit, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), next_state)
        )

    padding_mask = F.lit(2**limit - 1).cast("bigint")
    initial_state = make_state(
        F.lit(0), band_mask - padding_mask, padding_mask, F.abs(length_diff)
    )
    return F.aggregate(text, initial_state, advance)["distance"]
