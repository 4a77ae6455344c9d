"""Token counts under a byte-level BPE vocabulary, by rank-synchronous merging.

The pre-tokens of a whole batch are laid end to end in one numpy array. Each
step finds the lowest-ranked pair of every pre-token and merges all its
occurrences in all pre-tokens at once; a pre-token is done when no pair of it
has a rank. The symbols that are left are its tokens.

Texts are first cut into words, marks and white space, at places where a
pre-token always begins. Each distinct piece is counted once per Python worker.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches

#: How the byte-level vocabulary splits a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as the vocabulary's splitter sees it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that never share a pre-token: letters with digits, contractions, marks, white space.
PIECES = (rf" ?[^\W_]+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^{WHITE}\w]|_)+"
          rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of texts for one vocabulary file (JSON text of the ``tokenizers`` library)."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        ids = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.size = len(ids) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NO_RANK)
        self.ranks = np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.first_symbol = np.array([ids[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.has_special = lambda text: any(t in text for t in special)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.pieces = re.compile(PIECES)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge(self, pre_tokens: list[str]) -> np.ndarray:
        """Tokens in each of the (non-empty) pre-tokens."""
        encoded = [p.encode("utf-8", "surrogatepass") for p in pre_tokens]
        left = np.array([len(e) for e in encoded], dtype=np.int64)
        symbols = self.first_symbol[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), left)
        # rank of each symbol with its right neighbour in the same pre-token
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.repeat(lowest, lengths)
            active = lowest != NO_RANK
            if not active.all():  # finished pre-tokens leave
                symbols, owner, rank, lowest = (a[active] for a in (symbols, owner, rank, lowest))
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == lowest)
            # in a run such as "aaa" every other pair merges, from the left
            run_start = np.r_[True, np.diff(chosen) != 1]
            order = np.arange(len(chosen))
            chosen = chosen[(order - np.maximum.accumulate(np.where(run_start, order, 0))) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            left -= np.bincount(owner[chosen], minlength=len(left))
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            moved = (np.cumsum(keep) - 1)[chosen]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            touched = np.zeros(len(symbols) + 1, dtype=bool)
            touched[moved] = touched[moved - 1] = True
            changed = np.flatnonzero(touched[:-1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(symbols) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return left

    def _learn(self, pieces: list[str]) -> None:
        """Count new pieces and remember them."""
        found = [self.pre_tokens.findall(p) for p in pieces]
        place = {p: i for i, p in enumerate(dict.fromkeys(p for parts in found for p in parts))}
        counts = self.merge(list(place)).tolist()
        self.known.update((piece, sum(counts[place[p]] for p in parts)) for piece, parts in zip(pieces, found))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        totals = []
        for begin in range(0, len(texts), 500):
            cut, extra = [], []
            for text in texts[begin:begin + 500]:
                parts = self.special.split(text) if self.has_special(text) else [text]
                cut.append([piece for part in parts for piece in self.pieces.findall(part)]
                           if len(parts) > 1 else self.pieces.findall(text))
                extra.append(len(parts) - 1)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(list(set().union(*cut) - self.known.keys()))
            totals += [more + sum(map(self.known.__getitem__, pieces)) for more, pieces in zip(extra, cut)]
        return totals


@functools.lru_cache(maxsize=2)
def counter(vocabulary_json: str) -> TokenCounter:
    """One counter per vocabulary and Python worker, so that its memory serves all tasks."""
    return TokenCounter(vocabulary_json)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every text under the vocabulary file ``vocabulary``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row. A
    null text counts as empty and has no tokens; ids may be null or repeat.
    Special tokens spelled out in a text count as one token each. The file is
    read here and sent to the tasks. Other columns are not read.
    """
    with open(vocabulary, encoding="utf-8") as file:
        vocabulary_json = file.read()

    def per_batch(ids, texts):
        texts = [t or "" for t in texts]
        counts = counter(vocabulary_json).count(texts)
        return {"doc_id": ids, "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts],
                "n_tokens": counts, "over_limit": [c > limit for c in counts]}

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), per_batch,
                       "doc_id long,n_bytes long,n_tokens long,over_limit boolean")
