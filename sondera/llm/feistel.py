"""A keyed permutation of mixed-radix numbers, as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of integers, each less than its radix.

    Uses a Feistel network whose halves are the even and odd positions. Each round derives offsets
    from the SHA-256 of the key and one half, and adds them element-wise to the other half, modulo
    each radix. With ``inverse``, the offsets are subtracted in reverse round order.
    """
    rounds, sign = (range(ROUNDS)[::-1], -1) if inverse else (range(ROUNDS), 1)

    def apply_round(state: Column, round_index: Column, radices: Column) -> Column:
        other_half = F.filter(
            state, lambda _, position: position % 2 != round_index % 2
        )
        message = concat_ws(
            "|", key, round_index, size(state), other_half.cast("array<string>")
        )

        def shift_symbol(symbol: Column, position: Column, digest: Column) -> Column:
            offset = pmod(xxhash64(digest, position), radices[position])
            shifted = pmod(symbol + sign * offset, radices[position]).cast("int")
            return when(position % 2 == round_index % 2, shifted).otherwise(symbol)

        return let(
            sha2(message, 256),
            lambda d: transform(state, lambda s, p: shift_symbol(s, p, d)),
        )

    def apply_all_rounds(radices: Column) -> Column:
        initial_state = symbols.cast("array<int>")
        return aggregate(
            lit(list(rounds)),
            initial_state,
            lambda acc, i: apply_round(acc, i, radices),
        )

    return let(radices, apply_all_rounds)
