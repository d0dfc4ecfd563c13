"""Static range asymmetric numeral coding of symbol arrays.

All blocks share one frequency table. A block's symbols are dealt over
interleaved lanes with a state each, so that numpy codes a symbol of every lane
at once; the lanes' 32-bit words lie in the order in which decoding needs them.
"""

from __future__ import annotations

import numpy as np

#: Frequencies add up to two to this power.
PRECISION = 20
LANES = 512
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_P = np.uint64(PRECISION)


class FrequencyTable:
    """Frequencies of the symbols that occur, scaled so that each has at least one."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        seen = counts > 0
        room = (1 << PRECISION) - int(seen.sum())
        if room < 0:
            raise ValueError(f"more than {1 << PRECISION} symbols occur")
        self.frequency = np.zeros(len(counts), np.uint64)
        if seen.any():
            self.frequency[seen] = 1 + (counts[seen] * (room / counts.sum()) * (1 - 1e-12)).astype(np.uint64)
            self.frequency[counts.argmax()] += np.uint64((1 << PRECISION) - int(self.frequency.sum()))
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), self.frequency.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final lane states (64 bits each) and 32-bit words."""
        frequency, start = self.frequency[symbols], self.start[symbols]
        if len(symbols) and not frequency.min():
            raise ValueError("a symbol is not in the frequency table")
        states = np.full(LANES, _LOW)
        words = []
        for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
            f, c = frequency[at : at + LANES], start[at : at + LANES]
            x = states[: len(f)]
            full = (x >> np.uint64(63 - PRECISION)) >= f
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            quotient = x // f
            states[: len(f)] = (quotient << _P) + (x - quotient * f) + c
        return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, n: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ``n`` symbols of a block."""
        symbols = np.empty(n, np.uint32)
        states, read = states.copy(), 0
        for at in range(0, n, LANES):
            x = states[: min(LANES, n - at)]
            slot = x & np.uint64((1 << PRECISION) - 1)
            found = self.symbol[slot]
            symbols[at : at + LANES] = found
            x = self.frequency[found] * (x >> _P) + slot - self.start[found]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | words[read : read + len(short)]
            read += len(short)
            states[: len(x)] = x
        return symbols
