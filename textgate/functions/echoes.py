"""Substring search by fingerprint, without storing the search text (Karp and Rabin, 1987)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    length,
    lit,
    pmod,
    split,
    struct,
    substring,
    transform,
    zip_with,
)

from textgate.functions.logic import alias_columns
from textgate.functions.text import digest

# Base and prime modulus of the polynomial rolling hash over code points.
BASE, MODULUS = 1_114_117, 2**31 - 1


def stand_in(text: Column | str) -> Column:
    """Build the struct used by `contains_fingerprint`: length, rolling hash, power and digest."""
    code_points = _code_points(text)
    zero = lit(0).cast("long")
    fields = alias_columns(
        length=length(text),
        hash=aggregate(code_points, zero, _update_rolling_hash),
        power=aggregate(
            code_points, zero + 1, lambda acc, _: _update_rolling_hash(acc, zero)
        ),
        digest=digest(text),
    )
    return struct(*fields)


def contains_fingerprint(message: Column, fingerprint: Column) -> Column:
    """Check whether any substring of the message matches a non-empty text's `stand_in`.

    The rolling hash is computed in a single pass. Digests are computed only on a hash match.
    """
    incoming = _code_points(message)
    padding = array_repeat(lit(0), fingerprint.length)
    outgoing = F.slice(concat(padding, incoming), 1, length(message))
    changes = zip_with(
        incoming, outgoing, lambda new, old: new - old * fingerprint.power
    )

    def slide_window(state: Column, change: Column) -> Column:
        window_hash = _update_rolling_hash(state.hash, change)
        end = state.end + 1
        window = substring(message, end - fingerprint.length + 1, fingerprint.length)
        found = state.found | (window_hash == fingerprint.hash) & (
            digest(window) == fingerprint.digest
        )
        return struct(*alias_columns(hash=window_hash, end=end, found=found))

    initial = struct(
        *alias_columns(hash=lit(0).cast("long"), end=lit(0), found=lit(False))
    )
    return aggregate(changes, initial, slide_window).found


def _code_points(text: Column | str) -> Column:
    return transform(split(text, ""), lambda char: F.ascii(char))


def _update_rolling_hash(value: Column, change: Column) -> Column:
    return pmod(value * BASE + change, lit(MODULUS))
