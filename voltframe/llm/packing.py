"""Packing tokenized documents into training sequences of one length.

Each input partition is packed by itself, without a shuffle. A document's full
windows are cut off first. Its rest goes to the fill level at which the sum of
squares of the numbers of partly filled windows by level grows least (or shrinks
most), which keeps any level from piling up windows that nothing fits. What is
still partly filled at the end is joined, cut at window borders, and the last
few tokens become sequences whose lengths are powers of two.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Columns of a piece: its document, place there, and place in a sequence.
PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, length long, ids binary"
_SPACE = re.compile(r"[ \n\t\r]+")
_NOT_SPACE = re.compile("[\x1c-\x1f]")  # white space to str.split, signs to tokenizers
#: Byte-level BPE writes each byte as a visible sign: itself, or the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BYTE_SIGNS[32] = 32  # parts words here
#: Words whose ids a worker remembers before it starts anew; some 200 MB.
_KNOWN_WORDS = 1_000_000


class Packer:
    """Places token arrays into windows of ``size`` tokens, each as it comes.

    A window is a list of pieces (document, start, ids). ``add`` and ``close``
    yield windows as they fill up.
    """

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)  # partly filled windows by fill level; empty and full ones count as none
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list]:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(doc, start, ids[start : start + self.size])]
        if rest := len(ids) - whole:
            level = self.best_level(rest)
            window = self.windows[level].pop() if level else []
            self.count[level] -= level > 0
            window.append((doc, whole, ids[whole:]))
            if level + rest == self.size:
                yield window
            else:
                self.windows[level + rest].append(window)
                self.count[level + rest] += 1

    def best_level(self, rest: int) -> int:
        """The fill level (0: a new window) from which adding ``rest`` tokens leaves the least sum of squares."""
        change = 2 * (self.count[rest:] - self.count[: self.size + 1 - rest] + 1)
        change[0] = 2 * self.count[rest] + 1  # a new window takes none away
        change[-1] = 1 - 2 * self.count[self.size - rest]  # a full window is not partly filled
        change[1:][self.count[1 : self.size + 1 - rest] == 0] = np.iinfo(np.int64).max
        # Of equal choices the fullest window is taken.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def close(self) -> Iterator[list]:
        """Join the partly filled windows, cutting pieces where one is full."""
        window, room = [], self.size
        for doc, start, ids in (piece for level in reversed(self.windows) for old in level for piece in old):
            while len(ids):
                window.append((doc, start, ids[:room]))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    yield window
                    window, room = [], self.size
        left = self.size - room
        while left:
            room = wanted = 1 << (left.bit_length() - 1)
            part = []
            while room:
                doc, start, ids = window.pop(0)
                part.append((doc, start, ids[:room]))
                if len(ids) > room:
                    window.insert(0, (doc, start + room, ids[room:]))
                room -= len(part[-1][2])
            yield part
            left -= wanted


class WordEncoder:
    """Token ids of texts, remembering those of words seen before.

    Fit for BPE with word ends, white space dropped, lower case, and letters parted
    from other signs: a text's ids are then those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)  # whether a token ends a word
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def __call__(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        split = [_words(t) for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        self._learn({w for words in split for w in words}.difference(self.known))
        end, get = np.array([end_id], dtype="<u4").tobytes(), self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)) + end, dtype="<u4") for words in split]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; those of letters alone, in NFC, need no more than the BPE itself."""
        known = self.known
        stopped = [w for w in words if w[-1:] in (",", ".") and _composed_letters(w[:-1])]
        words = words.difference(stopped).union(w[:-1] for w in stopped).difference(known) | {",", "."}
        plain = [w for w in words if _composed_letters(w) and w == w.lower()]
        signs = " ".join(plain).encode().decode("latin-1").translate(_BYTE_SIGNS)
        ids = np.array(self.letters.encode(signs, add_special_tokens=False).ids, dtype="<u4")
        ends, data = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist(), ids.tobytes()
        known.update(zip(plain, (data[a:b] for a, b in zip([0, *ends], ends))))
        others = list(words.difference(plain))
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = np.array(coded.ids, dtype="<u4").tobytes()
        for word in stopped:
            known[word] = known[word[:-1]] + known[word[-1]]


def _composed_letters(word: str) -> bool:
    """Letters alone, and none that NFC would rewrite, perhaps to marks that join a following sign."""
    return word.isalpha() and unicodedata.is_normalized("NFC", word)


def _words(text: str) -> list[str]:
    """The text's words, in lower case if that is what the tokenizer would make of them.

    It composes accents first and lowers each letter by itself, which differs for a
    final sigma and for letters that only compose in lower case.
    """
    lower = text.lower()
    if "\u03a3" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
        text = lower
    return text.split() if text.isprintable() or not _NOT_SPACE.search(text) else _SPACE.split(text)


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One for each tokenizer file and Python worker."""
    return WordEncoder(path)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens, one row for each piece.

    Each document's tokens are followed by ``end_id``; a null or empty text has
    that token alone. ``ids`` holds a piece's ids as little-endian 32-bit numbers,
    ``start`` its place in the document of ``doc_tokens`` ids, ``offset`` its place
    in its sequence. Rows that repeat an id are packed as documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, number = encoder(tokenizer_path), Packer(size), 0

        def rows(windows: Iterable[list]) -> pa.RecordBatch:
            nonlocal number
            found = []
            for window in windows:
                offset = 0
                for (doc_id, total), start, ids in window:
                    found.append((doc_id, start, total, number, offset, len(ids), ids.tobytes()))
                    offset += len(ids)
                number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(types), types)], names
            )

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                if not number:
                    number = part["first"][0].as_py()
                coded = encode([t or "" for t in part["text"].to_pylist()], end_id)
                yield rows(
                    window
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), coded)
                    for window in packer.add((doc_id, len(ids)), ids)
                )
        yield rows(packer.close())

    names = [f.split()[0] for f in PIECES.split(", ")]
    types = [pa.binary() if f.endswith("binary") else pa.int64() for f in PIECES.split(", ")]
    # The partition's number, in the upper bits, keeps the sequences of different tasks apart.
    first = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return docs.select("doc_id", "text", first.alias("first")).mapInArrow(run, PIECES)
