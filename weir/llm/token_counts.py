"""Token counts of whole texts by a tokenizer of the ``tokenizers`` library.

Long input is encoded in overlapping chunks. Inside an overlap the two encodings
must agree around a place where the tokenizer is known to start afresh (a single
blank between two words); there they are spliced. If no such place is found the
overlap is widened, in the end to the whole rest, so a count is always exact.

Shorter texts repeat their words, and the library takes most of the time, so a worker
encodes each of their words once: the words that are new to it are strung into one
long text, and their counts come from the offsets of its tokens.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from weir.llm.texts import map_texts

#: Characters of a chunk and of the first overlap tried.
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
#: Memory for the words whose counts a worker remembers before it starts anew.
CACHE_BYTES = 128 << 20


def _fresh(text: str, at: int) -> bool:
    """Whether a single blank stands at ``at``, between two other characters that are no white space."""
    return (0 < at < len(text) - 1 and text[at] == " "
            and not text[at - 1].isspace() and not text[at + 1].isspace())


def _encode(tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and start offsets (in ``text``) of the tokens of text[begin:end]."""
    got = tokenizer.encode(text[begin:end], add_special_tokens=False)
    starts = np.fromiter((s for s, _ in got.offsets), np.int64, len(got.ids))
    return np.asarray(got.ids, np.int64), starts + begin


def _common(text: str, left, right, begin: int, end: int) -> int | None:
    """A place in text[begin:end] where both encodings start afresh and agree on the next word."""
    at = text.find(" ", begin + 1, end)
    while at >= 0:
        after = text.find(" ", at + 1, end)
        if after < 0:
            return None
        if _fresh(text, at) and _fresh(text, after):
            a, b = (ids[np.searchsorted(starts, at) : np.searchsorted(starts, after)] for ids, starts in (left, right))
            if len(a) and np.array_equal(a, b):
                return at
        at = after
    return None


def spliced_tokens(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
    """Ids and start offsets of all tokens of a text, encoded in overlapping chunks."""
    begin, end = 0, min(chunk, len(text))
    left = _encode(tokenizer, text, begin, end)
    taken, ids, starts = 0, [], []
    while end < len(text):
        width, cut = overlap, None
        while cut is None and width < end - begin:
            again = end - width
            right_end = min(again + max(chunk, 2 * width), len(text))
            right = _encode(tokenizer, text, again, right_end)
            cut = _common(text, left, right, again, end)
            width *= 2
        if cut is None:  # nowhere in the chunk: read on from its start
            end = min(len(text), begin + 2 * (end - begin))
            left = _encode(tokenizer, text, begin, end)
            continue
        part = slice(*np.searchsorted(left[1], [taken, cut]))
        ids.append(left[0][part])
        starts.append(left[1][part])
        taken, begin, end, left = cut, again, right_end, right
    rest = slice(np.searchsorted(left[1], taken), None)
    return np.concatenate([*ids, left[0][rest]]), np.concatenate([*starts, left[1][rest]])


def entry_bytes(words: Collection[str]) -> int:
    """Memory that a cache needs for these words, about."""
    return sum(map(sys.getsizeof, words)) + 100 * len(words)


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of words between blanks."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode(" \n\t ", add_special_tokens=False).ids:
            raise ValueError(f"{path} keeps white space as tokens; words can't be counted one by one")
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {"": 0}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        begins = np.cumsum([0] + [len(w) + 1 for w in words])
        _, starts = spliced_tokens(self.tokenizer, text, self.chunk, self.overlap)
        counts = np.bincount(np.searchsorted(begins, starts, side="right") - 1, minlength=len(words))
        self.known.update(zip(words, counts.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text: spliced from chunks if it is longer than one, else summed over its words."""
        split = [t.split(" ") if len(t) <= self.chunk else [] for t in texts]
        words = set().union(*split)
        new = words - self.known.keys()
        if new:
            size = entry_bytes(new)
            if self.held + size > CACHE_BYTES:
                self.known, self.held, new = {}, 0, words
                size = entry_bytes(new)
            self.held += size
            self._learn(sorted(new))
            self.known[""] = 0
        known = self.known.__getitem__
        return [sum(map(known, words)) if words else len(spliced_tokens(self.tokenizer, t, self.chunk, self.overlap)[0])
                for t, words in zip(texts, split)]


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Counts are those of the library without added special tokens, truncation or
    padding. The tokenizer must drop white space. Null and empty texts have 0 of
    both; repeated rows repeat. ``tokenizer_path`` must be readable on all workers.
    """
    def work():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _COUNTERS:  # kept by the worker process from task to task
            _COUNTERS[tokenizer_path] = TokenCounter(tokenizer_path)
        counter = _COUNTERS[tokenizer_path]
        return lambda texts: [pa.compute.binary_length(texts), counter.count(texts.to_pylist())]

    return map_texts(docs, "n_bytes long, n_tokens long", work, id_col, text_col)
