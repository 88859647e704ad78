"""Byte-level BPE encoding and decoding over a trie of distinct words.

The encoding of a prefix is fixed by its last token: the one token that ends
there and stays apart from the last token of what precedes it. So every node of
a trie of words needs a single token. Words are inserted in sorted order, which
is the trie's depth-first order: the part a word shares with the one before has
its last tokens already, and only the rest is computed.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from weir.llm.texts import map_texts
from weir.llm.token_counts import entry_bytes

#: How the tokenizer cuts a text into words before merging: contractions, letters,
#: numbers, other signs (each with a blank before), white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank between two characters that are no white space always starts a word.
_FRESH = regex.compile(r"(?<=\S) (?=\S)")
#: Memory for the stretches of text whose encodings a worker remembers before it starts anew.
CACHE_BYTES = 256 << 20
#: Pairs of neighbouring tokens that it remembers.
CACHE_PAIRS = 2_000_000
#: The only settings of a tokenizer file under which texts are cut as WORDS does.
CUT_BY = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 byte values in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cut_by = {k: v for k, v in (spec.get("pre_tokenizer") or {}).items() if k != "trim_offsets"}
        if cut_by != CUT_BY or spec.get("normalizer") or spec["model"].get("ignore_merges"):
            raise ValueError(f"{path} changes texts or cuts them in another way than this encoder")
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")"
                                         if self.added else r"(?!)()")
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.added:
                self.token_bytes[i] = bytes(letters[c] for c in token)
        # Every end of a token, with the token that it is itself, if any.
        self.endings: dict[bytes, int | None] = {}
        for token in self.token_bytes:
            self.endings.update((token[k:], None) for k in range(len(token)))
        self.endings.update((b, i) for i, b in enumerate(self.token_bytes) if b)
        # When a token is made, of which two, and what each pair makes.
        self.made, self.parts, self.pairs = [-1] * size, [(-1, -1)] * size, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[a], vocab[b]
            self.pairs[pair] = rank
            self.made[vocab[a + b]], self.parts[vocab[a + b]] = rank, pair
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.lengths = [len(b) for b in self.token_bytes]
        self.apart: dict[int, bool] = {}
        self.inner: dict[str, bytes] = {}  # what stands between two blanks
        self.held = 0

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two neighbouring tokens.

        Goes back through the merges of both, latest first, and looks for a pair
        across the boundary that would have been merged before either grew.
        """
        left_until = right_until = _NEVER
        while True:
            rank = self.pairs.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            else:
                right_until, right = self.made[right], self.parts[right][0]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids (unsigned 32-bit, little-endian) of distinct words, by a walk of their trie."""
        endings, apart, width = self.endings, self.apart, len(self.token_bytes)
        lengths = self.lengths
        last: list[int] = [-1]  # last token of each prefix of the current word
        before, out = b"", {}
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, -1, -1):
                    token = endings[word[begin:end]]  # None: only the end of longer tokens
                    if token is None:
                        continue
                    if begin:
                        pair = last[begin] * width + token
                        ok = apart.get(pair)
                        if ok is None:
                            ok = apart[pair] = self._stay_apart(last[begin], token)
                        if not ok:
                            continue
                    last.append(token)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= lengths[last[end]]
            out[word] = array("I", tokens[::-1]).tobytes()
            before = word
        if len(apart) > CACHE_PAIRS:
            apart.clear()
        return out

    def _learn(self, parts: list[str], known: dict[str, bytes]) -> None:
        """Encode stretches of text that follow a blank and hold none."""
        words = WORDS.findall(" " + " ".join(parts)) if parts else []
        made = self.encode_words({w.encode() for w in words})
        codes = [made[w.encode()] for w in words]
        starts = [i for i, w in enumerate(words) if w[0] == " "]
        for part, begin, end in zip(parts, starts, [*starts[1:], len(words)]):
            known[part] = codes[begin] if end - begin == 1 else b"".join(codes[begin:end])

    def _encode_stretch(self, text: str) -> bytes:
        """Encode any text that starts where the tokenizer starts afresh."""
        out = []
        for k, piece in enumerate(self.split_added.split(text)):
            if k % 2:
                out.append(self.added[piece].to_bytes(4, "little"))
            else:
                words = [w.encode() for w in WORDS.findall(piece)]
                made = self.encode_words(set(words))
                out += [made[w] for w in words]
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, as unsigned 32-bit little-endian integers."""
        split = [t.split(" ") for t in texts]
        parts = set().union(*split)
        new = parts - self.inner.keys()
        size = 2 * entry_bytes(new)  # the parts and their ids
        if self.held + size > CACHE_BYTES:
            self.inner, self.held, new = {}, 0, parts
            size = 2 * entry_bytes(new)
        self.held += size
        # Blanks beside other white space are no safe cuts, and special tokens need care.
        odd = {p for p in new if not p or p[0].isspace() or p[-1].isspace() or self.split_added.search(p)}
        self._learn(sorted(new - odd), self.inner)
        inner = self.inner.__getitem__
        out = []
        for text, own in zip(texts, split):
            if odd and not odd.isdisjoint(own):
                own = _FRESH.split(text)
                rest = [self.inner.get(p) or self._encode_stretch(" " + p) for p in own[1:]]
            else:
                rest = map(inner, own[1:])
            out.append(self._encode_stretch(own[0]) + b"".join(rest))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


_ENCODERS: dict[str, TrieEncoder] = {}


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """The id, ``n_tokens``, ``ids`` and ``decoded`` text of every whole text.

    ``ids`` are unsigned 32-bit little-endian integers in one binary value;
    ``decoded`` is made from them. With ``digests`` the last two are replaced by
    their SHA-256 (``ids_sha256``, ``decoded_sha256``, lowercase hex). Null and
    empty texts have no tokens; repeated rows repeat. ``tokenizer_path`` must be
    readable on all workers.
    """
    def work():
        if tokenizer_path not in _ENCODERS:  # kept by the worker process from task to task
            _ENCODERS[tokenizer_path] = TrieEncoder(tokenizer_path)
        encoder = _ENCODERS[tokenizer_path]

        def run(texts: pa.Array) -> list:
            ids = encoder.encode(texts.to_pylist())
            decoded = map(encoder.decode, ids)
            counts = [len(i) // 4 for i in ids]
            if not digests:
                return [counts, ids, list(decoded)]
            return [counts, [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(d.encode()).hexdigest() for d in decoded]]

        return run

    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    return map_texts(docs, f"n_tokens long, {columns}", work, id_col, text_col)
