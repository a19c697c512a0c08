"""Byte-level BPE by rank-synchronous merging of ragged numpy arrays.

Texts are cut before spaces into words, which repeat a lot.  The words not met
before are cut into pre-tokens, and all their pre-tokens are merged together:
in every round each sequence applies its own lowest-ranked pair, at all places
where that pair stands.  A pair that a merge creates always ranks after the
merge, so this gives the same symbols as merging one pair at a time.
"""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level BPE vocabularies of this family cut a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of characters that are surely visible.  A space before a visible character always starts a pre-token.
VISIBLE = np.zeros(256, bool)
VISIBLE[33:128] = VISIBLE[0xC3:] = True
VISIBLE[0xE1:0xE4] = False  # some of these characters are spaces

NO_RANK = np.int32(2**31 - 1)
REMEMBERED = 400_000  # words
REMEMBERED_BYTES = 50_000_000  # of these words; a text without spaces is one word
MERGED_AT_ONCE = 200_000  # words in one ragged array


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Vocabulary ids of the single bytes, and for every pair that merges its rank and result."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        self.byte_ids = np.zeros(256, np.int32)
        letters = byte_letters()
        self.byte_ids[list(letters.values())] = [vocab[letter] for letter in letters]
        self.pieces = [b""] * self.base  # bytes of every id
        for token, i in vocab.items():
            self.pieces[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.byte_ranks = np.full((self.byte_ids.max() + 1,) * 2, NO_RANK, np.int32)
        left, right = np.divmod(self.keys, self.base)
        small = (left < len(self.byte_ranks)) & (right < len(self.byte_ranks))
        self.byte_ranks[left[small], right[small]] = self.ranks[small]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def merge_all(table: MergeTable, text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every pre-token of ``text``; ``ends`` holds their last byte's offset plus one.

    Returns the surviving symbols in order, and the byte offset of each.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    symbols = table.byte_ids[np.frombuffer(text, np.uint8)]
    word = np.zeros(size, np.int32)
    word[ends[:-1]] = 1
    word = np.cumsum(word, dtype=np.int32)
    at = np.arange(size, dtype=np.int32)
    done_symbols, done_at = [], []
    ranks = np.full(size, NO_RANK, np.int32)  # of the pair that starts here
    inside = np.flatnonzero(word[:-1] == word[1:])
    ranks[inside] = table.byte_ranks[symbols[inside], symbols[inside + 1]]
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        over = lowest == NO_RANK
        if over.any():
            done_symbols.append(symbols[over])
            done_at.append(at[over])
            going = ~over
            symbols, word, at = symbols[going], word[going], at[going]
            ranks, lowest = ranks[going], lowest[going]
            if not len(symbols):
                break
        hit = np.flatnonzero(ranks == lowest)
        same = symbols[hit] == symbols[hit + 1]
        if same.any():  # in a run such as "aaa" the pair is taken from the left, at every other place
            run = np.cumsum(np.r_[True, np.diff(hit) != 1]) - 1
            first = hit[np.r_[True, np.diff(run) != 0]]
            hit = hit[~same | ((hit - first[run]) % 2 == 0)]
        symbols[hit] = table.merged[lowest[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        new = hit - np.arange(len(hit))  # each merge before it removed one symbol
        symbols, word, ranks, at = symbols[keep], word[keep], ranks[keep], at[keep]
        touched = np.r_[new, new[new > 0] - 1]
        ranks[touched] = NO_RANK
        touched = touched[touched + 1 < len(word)]
        touched = touched[word[touched] == word[touched + 1]]
        ranks[touched] = table.rank_of(symbols[touched], symbols[touched + 1])
    symbols, at = np.concatenate(done_symbols), np.concatenate(done_at)
    order = np.argsort(at)
    return symbols[order], at[order]


class Encoder:
    """Encodes texts to vocabulary ids, remembering the words met so far.

    ``encode`` gives the ids of each text as little-endian 32-bit numbers in
    bytes.  A special token's string inside a text becomes that token.
    """

    def __init__(self, table: MergeTable):
        self.table = table
        self.pre_token = regex.compile(PRE_TOKEN)
        self.special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.symbols, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)  # ids of the words, one after the other

    def stretches(self, text: str) -> list[str | int]:
        """The text around its special tokens, and the ids of these."""
        found: list[str | int] = []
        at = 0
        for m in self.special.finditer(text) if self.special else ():
            found += [text[at:m.start()], self.table.special[m[0]]]
            at = m.end()
        return [*found, text[at:]] if at else [text]

    def _learn(self, words: pa.Array, spaced: int) -> None:
        """Remember new words.  The first ``spaced`` start with a space and a visible character."""
        _, edges, data = words.buffers()
        edges = np.frombuffer(edges, np.int32)
        symbols, ends = [self.symbols], [self.ends]
        for first, last in ((0, spaced), (spaced, len(words))):
            for i in range(first, last, MERGED_AT_ONCE):
                j = min(i + MERGED_AT_ONCE, last)
                raw = data[edges[i]:edges[j]].to_pybytes()
                if i < spaced:  # these can be cut as one text
                    pre_tokens = self.pre_token.findall(raw.decode())
                else:
                    pre_tokens = [t for w in words[i:j].to_pylist() for t in self.pre_token.findall(w)]
                starts = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)  # of characters
                cuts = np.cumsum(np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)))
                merged, at = merge_all(self.table, raw, np.append(starts, len(raw))[cuts])
                symbols.append(merged.astype("<u4"))
                ends.append(np.searchsorted(at, edges[i + 1:j + 1] - edges[i]) + ends[-1][-1])
        self.words = pa.concat_arrays([self.words, words])
        self.symbols, self.ends = np.concatenate(symbols), np.concatenate(ends)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Where different words are among those remembered; new ones are learnt."""
        if len(self.words) > REMEMBERED or self.words.nbytes > REMEMBERED_BYTES:
            self.forget()
        found = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(found < 0)
        if len(new):
            _, edges, data = words.buffers()
            edges, raw = np.frombuffer(edges, np.int32), np.frombuffer(data, np.uint8)
            at, size = edges[new], edges[new + 1] - edges[new]
            spaced = (size > 1) & (raw[at] == 32) & VISIBLE[raw[at + (size > 1)]]
            new = np.concatenate([new[spaced], new[~spaced]])
            found[new] = np.arange(len(new)) + len(self.words)
            self._learn(words.take(pa.array(new)), int(spaced.sum()))
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        _, edges, data = pa.array(texts, pa.string()).buffers()
        edges = np.frombuffer(edges, np.int32)[:len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[:edges[-1]]
        begins = np.ones(len(raw) + 1, bool)  # whether a word begins at a byte
        begins[:-2] = (raw[:-1] == 32) & VISIBLE[raw[1:]]
        begins[np.maximum(edges - 1, 0)] = False  # the character after the last space is another text's
        begins[edges] = True
        starts = np.flatnonzero(begins).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        met = self._numbers(words.dictionary)[words.indices.to_numpy()]
        sizes = np.diff(self.ends)[met]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.symbols[np.repeat(self.ends[met] - before[:-1], sizes) + np.arange(before[-1])].tobytes()
        cuts = (before[np.searchsorted(starts, edges)] * 4).tolist()
        return [ids[i:j] for i, j in pairwise(cuts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        found = list(map(self.stretches, texts))
        ids = iter(self._encode([part for parts in found for part in parts if isinstance(part, str)]))
        return [b"".join([next(ids) if isinstance(part, str) else part.to_bytes(4, "little") for part in parts])
                for parts in found]
