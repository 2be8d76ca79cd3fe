"""Static range asymmetric numeral system (rANS) for arrays of token ids.

A block is coded by many lanes side by side: id i belongs to lane ``i % lanes``, and one numpy step codes
one id of every lane. All blocks share one frequency table. Every ``STEPS`` steps the encoder notes
the lanes' states and its place in the stream; the stretches between these checkpoints are decoded
at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 18
LANES = 4096
STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class FrequencyTable:
    """Ids that occur, in ascending order, with shares of ``2**SCALE_BITS`` and where each share begins."""

    ids: np.ndarray
    share: np.ndarray
    begin: np.ndarray

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Shares in proportion to the counts, each at least 1; the most frequent ids even out the sum."""
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        total = 1 << SCALE_BITS
        if len(ids) > total:
            raise ValueError(f"more than {total} distinct ids")
        share = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * (total - len(ids)))).astype(np.int64)
        rest = total - int(share.sum())
        for i in np.argsort(-share):
            if rest == 0:
                break
            step = max(rest, 1 - int(share[i])) if rest < 0 else rest
            share[i] += step
            rest -= step
        return cls(ids, share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """The coded stream and its checkpoints (states and stream positions)."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    steps = -(-len(ids) // lanes)
    symbols = np.zeros(steps * lanes, np.int64)
    symbols[: len(ids)] = np.searchsorted(table.ids, ids)
    symbols = symbols.reshape(steps, lanes)
    scale, mask = np.uint64(SCALE_BITS), np.uint64(0xFFFFFFFF)
    state = np.full(lanes, _LOW, np.uint64)
    words, sent, marks = [], 0, []
    for t in range(steps - 1, -1, -1):
        share = table.share[symbols[t]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        if full.any():
            out = state[full]
            words.append((out & mask).astype("<u4"))
            sent += len(out)
            state[full] = out >> _WORD
        whole = state // share
        state = (whole << scale) + (state - whole * share) + table.begin[symbols[t]]
        if t % STEPS == 0:
            marks.append((sent, state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    marks.reverse()
    places = np.array([sent - left for left, _ in marks], "<u8")
    return stream.tobytes(), places.tobytes() + b"".join(s.astype("<u8").tobytes() for _, s in marks)


def decode(stream: bytes, checkpoints: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    """The ``n`` ids of one block; all stretches between checkpoints advance together."""
    if n == 0:
        return np.zeros(0, np.uint32)
    lanes = int(np.clip(n // 64, 1, LANES))
    steps = -(-n // lanes)
    parts = -(-steps // STEPS)
    words = np.append(np.frombuffer(stream, "<u4"), np.uint32(0)).astype(np.uint64)
    marks = np.frombuffer(checkpoints, "<u8").astype(np.uint64)
    place, state = marks[:parts].astype(np.int64), marks[parts:].reshape(parts, lanes).copy()
    symbol_at = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.share.astype(np.int64))
    scale, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    out = np.zeros((parts, STEPS, lanes), np.int32)
    for t in range(STEPS):
        if t == steps - (parts - 1) * STEPS:  # the last stretch may be shorter
            state, place = state[:-1], place[:-1]
            if not len(state):
                break
        slot = state & mask
        symbol = symbol_at[slot.astype(np.int64)]
        out[: len(state), t] = symbol
        state = table.share[symbol] * (state >> scale) + slot - table.begin[symbol]
        low = state < _LOW
        taken = np.cumsum(low, axis=1)
        at = (place[:, None] + taken - 1)[low]
        state[low] = (state[low] << _WORD) | words[at]
        place = place + taken[:, -1]
    return table.ids[out.reshape(-1)[:n]]
