"""Word and window hashes of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space. A window's hash is built
by doubling: two neighbouring windows of one length make one of twice that
length. All hashes have 64 bits and depend on the text only.
"""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * _A
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more
    entry than texts). ``lower`` lower-cases A-Z only. Null texts have no words."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(parts) + bytes([32] * 9), np.uint8)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    visible = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(visible[1:] != visible[:-1]) + 1
    if visible[0]:
        edges = np.concatenate(([0], edges))
    starts, width = edges[::2], edges[1::2] - edges[::2]
    view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = mix(width.astype(np.uint64) + _B)
    rest = np.arange(len(starts))
    step = 0
    while len(rest):
        left = width[rest] - step
        out[rest] = mix(out[rest] ^ (view[starts[rest] + step] & _MASKS[np.minimum(left, 8)]))
        rest, step = rest[left > 8], step + 8
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    return out, np.searchsorted(starts, begins)


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows taken together."""
    return mix(left * _A + right)


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position; the last positions, where
    fewer are left, are missing."""
    level, size, out, used = words, 1, None, 0
    while True:
        if length & size:
            part = level[used:]
            out = part if out is None else join(out[:len(part)], part[:len(out)])
            used += size
        if used == length:
            return out[:max(0, len(words) - length + 1)]
        level, size = join(level[:-size], level[size:]) if len(level) > size else level[:0], 2 * size
