"""Keyed permutation of an arbitrary integer range, for format-preserving pseudonymization."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

ROUNDS = 10


class FeistelPermuter:
    """Map a value to its successor, or predecessor, in a keyed cyclic ordering of its domain.

    The ordering comes from an alternating Feistel network over two nearly equal factors, with cycle
    walking to stay within the domain (Black and Rogaway, 2002). The permutation is a single cycle,
    so it has no fixed points unless the domain contains only one value.
    """

    def __init__(self, key: bytes, backwards: bool = False) -> None:
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        accept: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` among the accepted integers below `size`, independently for each tweak."""
        rows = math.isqrt(size - 1) + 1
        columns = -(-size // rows)
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}/{size:x}/".encode())

        def apply_rounds(number: int, rounds: Sequence[int], sign: int) -> int:
            halves = list(divmod(number, columns))
            for round_index in rounds:
                side = round_index % 2
                modulus = (rows, columns)[round_index % 2]
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d/%x" % (round_index, halves[1 - side]))
                shift = int.from_bytes(
                    round_hash.digest(modulus.bit_length() // 8 + 16)
                )
                halves[side] = (halves[side] + sign * shift) % modulus
            return halves[0] * columns + halves[1]

        position = apply_rounds(value, range(ROUNDS), 1)
        while True:
            position = (position + self._step) % (rows * columns)
            candidate = apply_rounds(position, range(ROUNDS)[::-1], -1)
            if candidate == value or (candidate < size and accept(candidate)):
                return candidate

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        accept: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute `symbols` among the accepted sequences that have one symbol from each alphabet."""

        def decode(number: int) -> list:
            decoded = []
            for alphabet in reversed(alphabets):
                number, index = divmod(number, len(alphabet))
                decoded.append(alphabet[index])
            return decoded[::-1]

        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        size = math.prod(map(len, alphabets))
        return decode(
            self.number(value, size, tweak, lambda number: accept(decode(number)))
        )
