"""Encoding whole texts with a public tokenizer file, for use inside tasks."""

from __future__ import annotations

import os

import numpy as np

ID = np.dtype("<u4")
#: Distinct pieces whose ids a Python worker remembers (about 50 bytes each).
MAX_PIECES = 2_000_000
#: Bytes of text whose pieces are looked up together.
CHUNK_BYTES = 3 << 20
#: Longest piece that is looked up; it fits two 64-bit words. Longer ones are encoded as they come.
PIECE_BYTES = 16
_encoders: dict[str, "TextEncoder"] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TextEncoder":
    """The worker's encoder for a file, loaded once and kept between batches."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every (start, length), in one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer never joins a visible character with white space after it,
    so a text may be cut before a space that follows one, and its pieces
    encoded apart with the same result. Most pieces are words that recur: each
    distinct one is encoded once, and numpy puts the ids together.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self._width = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, k in vocab.items():
            self._width[k] = len(token)  # one character stands for one byte
        # What is known of pieces, sorted by key: key, both words, first id in _pool, number of ids.
        self._known = [np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.uint64),
                       np.empty(0, np.int64), np.empty(0, np.int64)]
        self._pool = np.empty(0, ID)

    def _learn(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pieces that begin with a space and end visibly, and how many each has.

        Fifty are joined to a call; they are cut again where they were joined,
        and the bytes each token stands for tell where a piece ends."""
        encoded = self._tokenizer.encode_batch_fast(
            [b"".join(pieces[k:k + 50]).decode() for k in range(0, len(pieces), 50)], add_special_tokens=False)
        ids = np.concatenate([np.empty(0, ID), *[np.array(e.ids, dtype=ID) for e in encoded]])
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        cuts = np.searchsorted(np.cumsum(self._width[ids]), ends, side="right")
        return ids, np.diff(cuts, prepend=0)

    def _look_up(self, key: np.ndarray, low: np.ndarray, high: np.ndarray, data: bytes,
                 at: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pool, first, count) of distinct pieces, sorted by key; new ones are encoded and remembered."""
        keys, lows, highs, firsts, counts = self._known
        place = np.searchsorted(keys, key)
        place[place == len(keys)] = 0
        taken = keys[place] == key if len(keys) else np.zeros(len(key), bool)
        hit = taken.copy()
        hit[taken] = (lows[place[taken]] == low[taken]) & (highs[place[taken]] == high[taken])
        first, count = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        first[hit], count[hit] = firsts[place[hit]], counts[place[hit]]
        new = np.flatnonzero(~hit)
        if not len(new):
            return self._pool, first, count
        ids, n = self._learn([data[a:a + w] for a, w in zip(at[new].tolist(), width[new].tolist())])
        first[new], count[new] = len(self._pool) + np.cumsum(n) - n, n
        pool = np.concatenate((self._pool, ids))
        if len(keys) + len(new) <= MAX_PIECES:
            add = new[~taken[new]]
            order = np.argsort(np.concatenate((keys, key[add])), kind="stable")
            self._known = [np.concatenate((old, more[add]))[order] for old, more in
                           zip(self._known, (key, low, high, first, count))]
            self._pool = pool
        return pool, first, count

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        size = int(lengths.sum())
        if not size:
            return [np.empty(0, ID) for _ in texts]
        data = b"".join(texts)
        raw = np.frombuffer(data + bytes(PIECE_BYTES), np.uint8)
        firsts = (np.cumsum(lengths) - lengths)[lengths > 0]
        # A space is a cut if the character before it is surely visible: ASCII, or
        # two bytes long from U+00C0 on. Fewer cuts than possible do no harm.
        one, two = raw[1:size - 1], raw[:max(size - 2, 0)]
        sure = ((one > 32) & (one < 127)) | ((one >= 128) & (two >= 0xC3) & (two <= 0xDF))
        cuts = np.flatnonzero(sure & (raw[2:size] == 32)) + 2
        starts = np.union1d(firsts, cuts)
        widths = np.diff(starts, append=size)
        ends = raw[starts + widths - 1]
        short = (widths <= PIECE_BYTES) & (raw[starts] == 32) & (widths > 1) & (ends > 32) & (ends != 127)
        # The bytes of a short piece as two numbers, with what follows it masked out.
        words = np.ndarray((size + PIECE_BYTES - 7,), "<u8", raw, strides=(1,))
        at, width = starts[short], widths[short]
        masks = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
        low = words[at] & masks[np.minimum(width, 8)]
        high = words[at + 8] & masks[np.maximum(width - 8, 0)]
        mixed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ (high * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
        key, example, group = np.unique(mixed, return_index=True, return_inverse=True)
        clash = (low != low[example[group]]) | (high != high[example[group]])
        pool, first, count = self._look_up(key, low[example], high[example], data, at[example], width[example])
        # Whatever is left is encoded by itself.
        slot = np.full(len(starts), -1, dtype=np.int64)
        slot[short] = np.where(clash, -1, group)
        own = np.flatnonzero(slot < 0)
        slot[own] = len(key) + np.arange(len(own))
        alone = [np.array(e.ids, dtype=ID) for e in self._tokenizer.encode_batch_fast(
            [data[a:b].decode() for a, b in zip(starts[own].tolist(), (starts + widths)[own].tolist())],
            add_special_tokens=False)]
        more = np.fromiter(map(len, alone), np.int64, len(alone))
        first = np.concatenate((first, len(pool) + np.cumsum(more) - more))
        n = np.concatenate((count, more))[slot]
        out = np.concatenate((pool, *alone))[spread(first[slot], n)]
        before = np.concatenate(([0], np.cumsum(n)))
        begin = before[np.searchsorted(starts, np.cumsum(lengths) - lengths)]
        end = before[np.searchsorted(starts, np.cumsum(lengths))]
        return [out[a:b] for a, b in zip(begin.tolist(), end.tolist())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        out: list[np.ndarray] = []
        chunk, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            if chunk and size + len(data) > CHUNK_BYTES:
                out += self._encode_chunk(chunk)
                chunk, size = [], 0
            chunk.append(data)
            size += len(data)
        return out + self._encode_chunk(chunk) if chunk else out
