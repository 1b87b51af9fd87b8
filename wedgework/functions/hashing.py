"""XXH64 and Murmur3 over whole arrays, so that a task gets the same hashes as a plan."""

from __future__ import annotations

import numpy as np

from wedgework.functions.tasks import runs_in_tasks

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42

# XXH64 reads anything longer in another way.
MAX_SPAN_BYTES = 31


@runs_in_tasks
def hash_ids(ids: np.ndarray, *constants: bytes) -> np.ndarray:
    """``xxhash64(id, *constants)`` of 64-bit ids, for constants of under 32 bytes each."""
    words = ids.astype(np.int64).view(np.uint64)
    state = _avalanche(_mix_word(np.full_like(words, _SEED + _P5 + 8), words))
    for rest in constants:
        state += _as_uint64(_P5 + len(rest))
        while rest:
            size = next(size for size in (8, 4, 1) if size <= len(rest))
            part, rest = _as_uint64(int.from_bytes(rest[:size], "little")), rest[size:]
            if size == 8:
                state = _mix_word(state, part)
            elif size == 4:
                state = _rotate_left(state ^ part * _as_uint64(_P1), 23) * _as_uint64(
                    _P2
                ) + _as_uint64(_P3)
            else:
                state = _rotate_left(state ^ part * _as_uint64(_P5), 11) * _as_uint64(
                    _P1
                )
        state = _avalanche(state)
    return state.view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``xxhash64`` of stretches of the data, of at most ``LONGEST_SPAN`` bytes each."""
    padded = data + bytes(8)
    eights, fours, ones = (
        np.ndarray(len(data), f"<u{n}", padded, strides=1) for n in (8, 4, 1)
    )
    state = lengths.astype(np.uint64) + _as_uint64(_SEED + _P5)
    for done in range(0, MAX_SPAN_BYTES - 7, 8):
        rows = np.flatnonzero(lengths >= done + 8)
        state[rows] = _mix_word(state[rows], eights[starts[rows] + done])
    last_bytes = starts + (lengths & ~3)
    rows = np.flatnonzero(lengths & 4 > 0)
    part = fours[last_bytes[rows] - 4] * _as_uint64(_P1)
    state[rows] = _rotate_left(state[rows] ^ part, 23) * _as_uint64(_P2) + _as_uint64(
        _P3
    )
    for done in range(3):
        rows = np.flatnonzero(lengths & 3 > done)
        part = ones[last_bytes[rows] + done] * _as_uint64(_P5)
        state[rows] = _rotate_left(state[rows] ^ part, 11) * _as_uint64(_P1)
    return _avalanche(state).view(np.int64)


def murmur3_hash_ids(ids: np.ndarray) -> np.ndarray:
    """``hash(id)`` of 64-bit ids."""
    halves = _rotate_left(
        ids.astype("<i8", copy=False).view("<u4") * np.uint32(0xCC9E2D51), 15
    )
    halves *= np.uint32(0x1B873593)
    state = np.uint32(_SEED)
    for half in (halves[..., ::2], halves[..., 1::2]):
        state = _rotate_left(state ^ half, 13)
        state *= np.uint32(5)
        state += np.uint32(0xE6546B64)
    state ^= np.uint32(8)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state ^= state >> bits
        state *= np.uint32(factor)
    state ^= state >> 16
    return state.view(np.int32)


def _as_uint64(number: int) -> np.ndarray:
    return np.array([number], dtype=np.uint64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    turned = words << bits
    turned |= words >> 8 * words.itemsize - bits
    return turned


def _mix_word(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    state = state ^ _rotate_left(word * _as_uint64(_P2), 31) * _as_uint64(_P1)
    return _rotate_left(state, 27) * _as_uint64(_P1) + _as_uint64(_P4)


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _as_uint64(_P2)
    state = (state ^ state >> 29) * _as_uint64(_P3)
    return state ^ state >> 32
