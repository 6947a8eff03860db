"""Encoding whole texts with a tokenizer file whose tokens never span white space.

Such tokenizers drop white space, so a word has the same ids wherever it stands.
Each distinct word is encoded once per Python worker, and numpy puts the ids of
whole texts together.
"""

from __future__ import annotations

import os
import re

import numpy as np

from marketlens.llm.text_hash import mix
from marketlens.llm.tokens import ID, spread

#: Distinct words whose ids a Python worker remembers (about 40 bytes each).
MAX_WORDS = 1_000_000
#: Bytes of text whose words are looked up together.
CHUNK_BYTES = 4 << 20
#: A letter or digit ends its token before a full stop or comma, so a cut there changes nothing.
_STOP = re.compile(rb"(?<=[a-z0-9])(?=[.,])")
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_encoders: dict[str, "WordEncoder"] = {}


def word_encoder(path: str) -> "WordEncoder":
    """The worker's encoder for a file, loaded once and kept between batches."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes texts with a lower-casing BPE file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        specials = self._tokenizer.get_added_tokens_decoder()
        # A special token between words comes back as its own id and so tells where each word ends.
        self._mark_id, mark = max((k, t.content) for k, t in specials.items())
        self._mark = mark.encode()
        self._keys = np.empty(0, np.uint64)
        self._first, self._count = np.empty(0, np.int64), np.empty(0, np.int64)
        self._pool = np.empty(0, ID)

    def _ids_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many each has."""
        groups = (self._mark.join(words[k:k + 100]) + self._mark for k in range(0, len(words), 100))
        # One group at a time: the library's own records of a token take far more memory than its id.
        ids = np.concatenate([np.empty(0, ID), *[np.array(self._tokenizer.encode_batch_fast(
            [g.decode()], add_special_tokens=False)[0].ids, dtype=ID) for g in groups]])
        marks = np.flatnonzero(ids == self._mark_id)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, count = self._ids_of(words)
        if len(self._keys) + len(keys) > MAX_WORDS:
            self._keys, self._first, self._count, self._pool = keys[:0], count[:0], count[:0], ids[:0]
        first = len(self._pool) + np.cumsum(count) - count
        order = np.argsort(np.concatenate((self._keys, keys)), kind="stable")
        self._keys = np.concatenate((self._keys, keys))[order]
        self._first = np.concatenate((self._first, first))[order]
        self._count = np.concatenate((self._count, count))[order]
        self._pool = np.concatenate((self._pool, ids))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(keys), bool)
        return self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)] == keys

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        if any(b"<|" in t for t in texts):  # may hold special tokens, which are case-sensitive
            return [np.array(e.ids, dtype=ID) for e in self._tokenizer.encode_batch_fast(
                [t.decode() for t in texts], add_special_tokens=False)]
        texts = [_STOP.sub(b" ", t.lower()) for t in texts]
        data = b"\n".join(texts) + b"\n" * 9
        raw = np.frombuffer(data, np.uint8)
        visible = (raw != 32) & (raw != 10) & (raw != 9) & (raw != 13)
        edges = np.flatnonzero(np.diff(visible, prepend=False))
        starts, width = edges[::2], edges[1::2] - edges[::2]
        view = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
        keys = mix(width.astype(np.uint64))
        rest, step = np.arange(len(starts)), 0
        while len(rest):
            left = width[rest] - step
            keys[rest] = mix(keys[rest] ^ (view[starts[rest] + step] & _MASKS[np.minimum(left, 8)]))
            rest, step = rest[left > 8], step + 8
        distinct, example, group = np.unique(keys, return_index=True, return_inverse=True)
        new = ~self._known(distinct)
        if new.any():
            if len(self._keys) + new.sum() > MAX_WORDS:
                new[:] = True  # the memory is full and starts anew with the words of this chunk
            at, size = starts[example[new]].tolist(), width[example[new]].tolist()
            self._learn(distinct[new], [data[a:a + n] for a, n in zip(at, size)])
        place = np.searchsorted(self._keys, distinct)[group]
        count = self._count[place]
        ids = self._pool[spread(self._first[place], count)]
        before = np.concatenate(([0], np.cumsum(count)))
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = before[np.searchsorted(starts, begins)]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        out: list[np.ndarray] = []
        chunk, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            if b"<|" in data or size + len(data) > CHUNK_BYTES:
                out += self._encode_chunk(chunk) if chunk else []
                chunk, size = [], 0
            if b"<|" in data:
                out += self._encode_chunk([data])
            else:
                chunk.append(data)
                size += len(data)
        return out + self._encode_chunk(chunk) if chunk else out
