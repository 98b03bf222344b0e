"""Token ids of whole text columns with a public tokenizer.

A byte-level tokenizer never joins a word to the white space behind it, so a
text may be cut there and each distinct stretch encoded once per task. Most
words of a corpus repeat, which makes this several times faster than encoding
every text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from cohortkit.llm.words import SPACE_BYTES, Texts, span_hashes

#: Distinct stretches that a task remembers before it starts anew.
REMEMBERED = 1 << 20
#: Stretches encoded at once; the tokenizer's own results take some hundred bytes each.
CHUNK = 1 << 13


def stretches(found: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of white space with the word behind it, and each text's first such stretch.

    A cut stands before ASCII white space whose predecessor is surely no white
    space: another ASCII character, or one of two bytes from U+00C0 on.
    """
    data = found.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(found.offsets), np.int64)
    blank = SPACE_BYTES[data]
    cut = blank.copy()
    cut[0] = True
    cut[1:] &= ~blank[:-1]
    plain = data < 0x80
    two_bytes = np.zeros(len(data), bool)
    two_bytes[1:] = (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut[1:] &= (plain | two_bytes)[:-1]
    cut[found.offsets[found.offsets < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, found.offsets)


class Encoder:
    """Encodes slices of texts with a tokenizer file, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory."""
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the stretches seen
        self.place = np.zeros(0, np.int64)  # where their ids begin in ``ids``
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, stretch: list[str]) -> None:
        """Encode stretches that are not known yet; their hashes are sorted."""
        counts, ids = [], []
        for start in range(0, len(stretch), CHUNK):
            encoded = self.tokenizer.encode_batch_fast(stretch[start : start + CHUNK], add_special_tokens=False)
            lists = [e.ids for e in encoded]
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, int(counts[-1].sum())))
        count, ids = np.concatenate(counts), np.concatenate(ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, found: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts, one after another, and where those of each text begin."""
        starts, ends, first = stretches(found)
        hashes = span_hashes(found.data, starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = (
            np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct)
            if len(self.known)
            else np.arange(len(distinct))
        )
        if len(new):
            whole = found.data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            self.learn(distinct[new], [whole[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        count, place = self.count[at][which], self.place[at][which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(place - total[:-1], count) + np.arange(total[-1])]
        return ids, total[first]
