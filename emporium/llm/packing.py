"""Packing tokenised documents into training sequences by vector best fit.

Each sequence has three capacities: tokens, documents and attention cost (the
square of each piece's length, as attention stays inside a piece). Pieces are
taken from longest to shortest, and each goes to the open sequence that it fits
under every capacity and leaves with the smallest weighted residual norm; if
none fits, it opens a new one.

Pieces are dealt evenly into groups of about :data:`GROUP_PIECES`, and each
group is packed by itself, so tasks stay small at any corpus size. A group
leaves about one sequence partly filled, out of thousands.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.common import numbered, ragged
from emporium.llm.token_counts import byte_characters

GROUP_PIECES = 20_000
#: Text that is encoded at once, unless one text is longer.
BATCH_BYTES = 8_000_000
END_ID = 1
#: Lower-case letters that stay as they are under normalising.
LETTERS = "a-zß-öø-ÿ"
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([.,;:!?#$%*&|)]*)")


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold, and how much each residual weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


class PlainWords:
    """The vocabulary's merges, run by the faster ``tiktoken`` on words that need no normalising and splitting.

    A zero byte stands for the end of a word. It joins the last byte before any
    other merge, as the vocabulary has a symbol of its own for each last byte.
    """

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)["model"]
        end = model["end_of_word_suffix"]
        byte_of = {character: byte for byte, character in byte_characters().items() if byte}
        merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        tokens = [*byte_of, *(character + end for character in byte_of), *(m for m in merges if byte_characters()[0] not in m)]
        spelt = [b"\0", *(bytes(map(byte_of.__getitem__, t.removesuffix(end))) + b"\0" * t.endswith(end) for t in tokens)]
        ranks = {token: rank for rank, token in reversed(list(enumerate(spelt)))}  # a token's first merge counts
        self.engine = tiktoken.Encoding("plain-words", pat_str=f"[{LETTERS}]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([0, *(model["vocab"][t] for t in tokens)], dtype=np.uint32)
        self.ends = np.array([t.endswith(b"\0") for t in spelt])

    def encode(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        found = np.array(self.engine.encode_ordinary("\0".join([*words, ""])), dtype=np.int64)
        ids, cuts = self.ids[found].tobytes(), ((np.flatnonzero(self.ends[found]) + 1) * 4).tolist()
        return [ids[begin:end] for begin, end in zip([0, *cuts], cuts)]


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space, word by word.

    No token reaches across white space there, so a word's ids don't depend on
    its neighbours. Each distinct word of a batch of texts is encoded once, and
    nothing is remembered from one batch to the next.
    """

    def __init__(self, vocabulary_json: str):
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.plain_words = PlainWords(vocabulary_json)

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", found.ids).tobytes() for found in encoded]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers.

        Plain letters take the fast way; marks behind them are tokens of their own.
        """
        split = [PLAIN_WORD.fullmatch(word) for word in words]
        cores = self.plain_words.encode([m[1] for m in split if m])
        others = [m[2] if m else word for m, word in zip(split, words) if not m or m[2]]
        known = dict(zip(distinct := list(set(others)), self._encode_whole(distinct))) | {"": b""}
        cores = iter(cores)
        return [next(cores) + known[m[2]] if m else known[word] for m, word in zip(split, words)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's end."""
        # case makes no difference to the ids, except in the spelling of a special token
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = self.encode_words(coded.dictionary.to_pylist())
        counts = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) // 4
        word_of = coded.indices.to_numpy()
        ids = np.frombuffer(b"".join(distinct), dtype=np.uint32)
        ends = np.cumsum(np.r_[0, counts[word_of]])[np.cumsum(pc.list_value_length(words).to_numpy())]
        return ids[ragged((np.cumsum(counts) - counts)[word_of], counts[word_of])], ends


@functools.lru_cache(maxsize=2)
def encoder(vocabulary_json: str) -> WordEncoder:
    return WordEncoder(vocabulary_json)


def text_batches(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about :data:`BATCH_BYTES`, each with its first row; a longer text makes one of its own."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy())
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BATCH_BYTES, side="right")))
        yield begin, texts[begin:end]
        begin = end


def cut_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = 4096, id_col: str = "doc_id",
               text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise every document and cut those longer than ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``
    (little-endian 32-bit integers). Every document ends with id 1, so an empty
    or null text has one piece of one token.
    """
    with open(vocabulary, encoding="utf-8") as file:
        vocabulary_json = file.read()
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
             "ids": pa.binary()}
    if not with_ids:
        del kinds["ids"]

    def cut(doc_ids: list[int | None], texts: pa.Array) -> pa.RecordBatch:
        ids, ends = encoder(vocabulary_json).encode(texts)
        ids, ends = ids.tobytes(), (ends * 4).tolist()
        end_id = END_ID.to_bytes(4, "little")
        rows = []
        for doc_id, begin, end in zip(doc_ids, [0, *ends], ends):
            own = ids[begin:end] + end_id
            for piece, at in enumerate(range(0, len(own), 4 * max_tokens)):
                part = own[at:at + 4 * max_tokens]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], names=list(kinds))

    def per_task(batches):
        for batch in batches:
            for begin, texts in text_batches(batch.column(1).fill_null("")):
                yield cut(batch.column(0)[begin:begin + len(texts)].to_pylist(), texts)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(per_task, schema)


def vector_best_fit(lengths: np.ndarray, room: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    full = np.array([room.tokens, room.documents, room.attention], dtype=np.float64)
    weights = np.array(room.weights) / full ** 2
    left = np.empty((3, 64))
    number = np.empty(64, dtype=np.int64)
    count = opened = 0
    shortest = lengths[-1] if len(lengths) else 0
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths):
        need = np.array([length, 1.0, float(length) ** 2])
        after = left[:, :count] - need[:, None]
        norm = np.where(after.min(axis=0) >= 0, weights @ (after * after), np.inf) if count else np.empty(0)
        best = int(norm.argmin()) if count else 0
        if not count or norm[best] == np.inf:
            if count == left.shape[1]:
                left, number = np.concatenate([left, left], axis=1), np.concatenate([number, number])
            best, left[:, count], number[count] = count, full, opened
            count, opened = count + 1, opened + 1
        sequence[i], offset[i] = number[best], room.tokens - left[0, best]
        left[:, best] -= need
        if left[0, best] < shortest or left[1, best] < 1:  # full: the last open sequence takes its place
            count -= 1
            left[:, best], number[best] = left[:, count], number[count]
    return sequence, offset


def pack(pieces: DataFrame, room: Capacities = Capacities(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``row_number, doc_id, piece, start, length, ids_crc32``.

    ``row_number`` is unique. Pieces are dealt into groups by it, so equal or
    null ids never gather in one group.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    columns = ["row_number", "doc_id", "piece", "start", "length", "ids_crc32"]

    def per_group(key, rows):
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = vector_best_fit(rows["length"].to_numpy(), room)
        return rows[columns].assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    dealt = pieces.select(*columns, F.pmod(F.xxhash64("row_number"), F.lit(groups)).alias("deal"))
    return dealt.groupBy("deal").applyInPandas(
        per_group, "row_number long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, room: Capacities = Capacities(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``room.tokens`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece. A document that is longer than a sequence is cut; no
    other is. Rows with null or repeated ids are packed one by one like any
    other, a null text as its end token alone. Other columns are not read.
    """
    pieces, _ = numbered(cut_pieces(docs, vocabulary, room.tokens, id_col, text_col, with_ids=False), "packing")
    return pack(pieces, room).drop("row_number")


def write_sequences(docs: DataFrame, vocabulary: str, path: str, room: Capacities = Capacities(), id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Pack ``docs`` and write each sequence's token ids to ``path`` as ``sequence_id, ids``, ready for training.

    The same cases are defined as in :func:`pack_documents`. A sequence has as
    many pieces as ``room.documents`` at most, which are joined in one row.
    """
    pieces, number = numbered(cut_pieces(docs, vocabulary, room.tokens, id_col, text_col), "packing")
    places = pack(pieces, room).select(number, "sequence_id", "offset")
    (places.join(pieces.select(number, "ids"), number)
     .groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
     .select("sequence_id", F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), "")).alias("ids"))
     .write.parquet(path))
