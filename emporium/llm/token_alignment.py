"""How the tokens of two vocabularies correspond, over a whole corpus.

Both vocabularies split the same bytes. Where a token of each ends at the same
byte, the tokens before it form a group, and tokens that share a byte are linked.

Every text is tokenised whole by both. Places where both have just ended a token
and both go on with one that begins with a space then cut it into windows, about
one for each word. The same windows come back all over a corpus, so a worker
aligns each distinct pair of token id sequences once and remembers the result.

A link's weight is the number of documents that hold it. Tasks count their own
chunk of documents first and send each distinct link once; the corpus-wide
counts then come back to the chunks that hold the link. Texts never move.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches, ragged, staged
from emporium.llm.token_counts import PRE_TOKENS, byte_characters

#: Windows that a worker remembers before it starts afresh, and the longest one, in bytes of ids, that it remembers.
REMEMBERED, MEMORABLE = 300_000, 256
#: Characters that are aligned at once, unless one text is longer.
BATCH_CHARS = 1_000_000
#: Different links of documents that make up a chunk.
CHUNK_LINKS = 2_000_000


class ByteVocabulary:
    """A byte-level BPE vocabulary (JSON text of the ``tokenizers`` library), run by the faster ``tiktoken``."""

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)["model"]
        merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        byte_of = {character: byte for byte, character in byte_characters().items()}
        order = list(dict.fromkeys([*sorted(byte_of, key=byte_of.get), *merges]))
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for rank, token in enumerate(order)}
        ids = np.array([model["vocab"][token] for token in order], dtype=np.uint32)
        self.engine = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.ids = ids
        self.bytes = [b""] * (int(ids.max()) + 1)
        for token, id_ in zip(ranks, ids.tolist()):
            self.bytes[id_] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, which gets a space before it."""
        return [self.ids[self.engine.encode_ordinary(" " + text)] for text in texts]


class PieceVocabulary:
    """A ``sentencepiece`` model with byte fallback, which puts a space before every text itself."""

    def __init__(self, model: bytes):
        self.engine = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.engine.id_to_piece(i) for i in range(self.engine.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.engine.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.uint32) for ids in self.engine.encode(texts, num_threads=1)]


class Aligned(NamedTuple):
    """One text: tokens of each vocabulary, groups as ``a1,a2|b1;a3|b2,b3``, and links.

    A link is one number, with the first vocabulary's id in its upper half and the second's in the lower.
    """

    n_a: int = 0
    n_b: int = 0
    groups: str = ""
    links: np.ndarray = np.empty(0, dtype=np.int64)


class Aligner:
    """Aligns texts under two vocabularies, ``a`` and ``b``."""

    def __init__(self, vocabulary_json: str, piece_model: bytes):
        self.vocabularies = (ByteVocabulary(vocabulary_json), PieceVocabulary(piece_model))
        self.lengths = [np.array([len(t) for t in v.bytes], dtype=np.int64) for v in self.vocabularies]
        self.spaced = [np.array([t[:1] == b" " for t in v.bytes]) for v in self.vocabularies]
        #: How each id is written inside a group, and as the last of its side.
        self.written = [np.array([f"{i}{mark}" for mark in marks for i in range(len(v.bytes))], dtype=object)
                        for v, marks in zip(self.vocabularies, (",|", ",;"))]
        #: Groups and links of a window by its ids, those of ``a`` before those of ``b``. No two windows have the same
        #: ids but another border between them, as both sides cover equally many bytes.
        self.groups: dict[bytes, str] = {}
        self.links: dict[bytes, bytes] = {}

    def align_windows(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[tuple[str, bytes]]:
        """Groups and links of windows laid end to end; ``counts`` has each window's number of tokens."""
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        every_end = np.union1d(*ends)
        link = [i[np.searchsorted(end, every_end)].astype(np.int64) for end, i in zip(ends, ids)]
        links = (link[0] << 32 | link[1]).tobytes()
        window_ends = ends[0][np.cumsum(counts[0]) - 1]
        link_ends = (np.searchsorted(every_end, window_ends, side="right") * 8).tolist()
        last = [np.isin(end, other, assume_unique=True) for end, other in zip(ends, reversed(ends))]
        group = [np.cumsum(closes) - closes for closes in last]
        place = [np.arange(len(group[0])) + np.searchsorted(group[1], group[0]),
                 np.arange(len(group[1])) + np.searchsorted(group[0], group[1], side="right")]
        parts = np.empty(len(group[0]) + len(group[1]), dtype=object)
        for at, table, i, closes in zip(place, self.written, ids, last):
            parts[at] = table[i + closes * (len(table) // 2)]
        parts = parts.tolist()
        part_ends = np.cumsum(counts[0] + counts[1]).tolist()
        for begin, end, first, after in zip([0, *part_ends], part_ends, [0, *link_ends], link_ends):
            yield "".join(parts[begin:end])[:-1], links[first:after]

    def _windows(self, ids: list[np.ndarray], begins: list[np.ndarray]) -> list[bytes]:
        """Key of each window; those not known yet are aligned."""
        counts = [np.diff(begin, append=len(i)) for begin, i in zip(begins, ids)]
        both = np.empty(len(ids[0]) + len(ids[1]), dtype=np.uint32)
        both[np.arange(len(ids[0])) + np.repeat(begins[1], counts[0])] = ids[0]
        both[np.arange(len(ids[1])) + np.repeat(begins[0] + counts[0], counts[1])] = ids[1]
        raw, ends = both.tobytes(), (np.cumsum(counts[0] + counts[1]) * 4).tolist()
        windows = [raw[begin:end] for begin, end in zip([0, *ends], ends)]
        at = dict(zip(windows, range(len(windows))))
        new = [w for w in at if w not in self.groups]
        if new:
            chosen = np.array([at[w] for w in new])
            some = [i[ragged(begin[chosen], count[chosen])] for i, begin, count in zip(ids, begins, counts)]
            for window, (groups, links) in zip(new, self.align_windows(some, [count[chosen] for count in counts])):
                self.groups[window], self.links[window] = groups, links
        return windows

    def _align_batch(self, texts: list[str]) -> list[Aligned]:
        encoded = [vocabulary.encode(texts) for vocabulary in self.vocabularies]
        out = [Aligned()] * len(texts)
        pieces = self.vocabularies[1].bytes  # this vocabulary may change a text, as with a character that stands for a space
        whole = [i for i, text in enumerate(texts)
                 if text and b"".join(map(pieces.__getitem__, encoded[1][i].tolist())) == (" " + text).encode()]
        if not whole:
            return out
        encoded = [[side[i] for i in whole] for side in encoded]
        ids = [np.concatenate(side) for side in encoded]
        starts = [np.cumsum(lengths[i]) - lengths[i] for lengths, i in zip(self.lengths, ids)]
        shared = np.intersect1d(*(s[spaced[i]] for s, spaced, i in zip(starts, self.spaced, ids)), assume_unique=True)
        if len(self.groups) > REMEMBERED:
            self.groups.clear()
            self.links.clear()
        windows = self._windows(ids, [np.searchsorted(start, shared) for start in starts])
        text_starts = starts[0][np.cumsum([0, *(len(side) for side in encoded[0][:-1])])]
        cuts = [*np.searchsorted(shared, text_starts).tolist(), len(shared)]
        for i, a, b, begin, end in zip(whole, *encoded, cuts, cuts[1:]):
            own = windows[begin:end]
            out[i] = Aligned(len(a), len(b), ";".join(map(self.groups.__getitem__, own)),
                             np.frombuffer(b"".join(map(self.links.__getitem__, own)), dtype=np.int64))
        for window in windows:
            if len(window) > MEMORABLE and window in self.groups:
                del self.groups[window], self.links[window]
        return out

    def align(self, texts: list[str | None]) -> Iterator[Aligned]:
        """Every text's alignment, in order."""
        batch, chars = [], 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars > BATCH_CHARS:
                yield from self._align_batch(batch)
                batch, chars = [], 0
        if batch:
            yield from self._align_batch(batch)


@functools.lru_cache(maxsize=1)
def aligner(vocabulary_json: str, piece_model: bytes) -> Aligner:
    """One aligner per pair of vocabularies and Python worker, so that its memory serves all tasks."""
    return Aligner(vocabulary_json, piece_model)


def _read_vocabularies(byte_vocabulary: str, piece_vocabulary: str) -> tuple[str, bytes]:
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, groups`` for every text: which tokens of one vocabulary stand for which of the other.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3``. The same cases are defined as
    in :func:`link_statistics`.
    """
    vocabularies = _read_vocabularies(byte_vocabulary, piece_vocabulary)

    def per_batch(ids, texts):
        found = list(aligner(*vocabularies).align(texts))
        return {"doc_id": ids, "n_a": [f.n_a for f in found], "n_b": [f.n_b for f in found], "groups": [f.groups for f in found]}

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), per_batch, "doc_id long,n_a long,n_b long,groups string")


PER_TEXT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CHUNKS = f"chunk long, {PER_TEXT}, steps binary, times binary, links array<long>, holders array<long>"


class Chunk:
    """Documents of one task whose different links are numbered together."""

    def __init__(self, number: int):
        self.number = number
        self.rows: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, found: Aligned) -> None:
        links, times = np.unique(found.links, return_counts=True)
        self.links.append(links)
        self.times.append(times.astype(np.uint32))
        self.size += len(links)
        digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.n_a else ""
        n_groups = found.groups.count(";") + 1 if found.n_a else 0
        self.rows.append((self.number, doc_id, found.n_a, found.n_b, n_groups, len(found.links), digest))

    def written(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row per document with its links' places in the chunk's list, then a row with that list.

        Places rise, so they are written as steps from one to the next, which compress well.
        """
        links, places, holders = np.unique(np.concatenate(self.links), return_inverse=True, return_counts=True)
        places = np.split(places.astype(np.uint32), np.cumsum([len(x) for x in self.links[:-1]]))
        steps = [np.diff(p, prepend=np.uint32(0)).tobytes() for p in places]
        rows = [(*row, s, t.tobytes(), None, None) for row, s, t in zip(self.rows, steps, self.times)]
        rows.append((self.number, *[None] * 8, links, holders))
        for begin in range(0, len(rows), 1000):
            columns = zip(*rows[begin:begin + 1000])
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types)], schema=schema)


def link_statistics(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """How well each document's tokens correspond under two vocabularies.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``, one row per input row (null and repeated ids included).
    The count of a link is the number of documents in which its two ids are
    linked; ``count_sum`` adds it up over the document's links, and ``n_best``
    of them have the highest count of their first id. ``groups_sha256`` is the
    digest of :func:`token_groups`.

    Defined cases: a null or empty text has no tokens, and neither has one that
    a vocabulary does not give back byte for byte; their counts are 0 and the
    digest is the empty string. Special tokens spelt out in a text are plain
    text. Long texts are tokenised whole, in time proportional to their length.
    Other columns are not read.
    """
    vocabularies = _read_vocabularies(byte_vocabulary, piece_vocabulary)
    long, text, binary = pa.int64(), pa.string(), pa.binary()
    schema = pa.schema(list(zip((part.split()[0] for part in CHUNKS.split(", ")),
                                [long] * 6 + [text, binary, binary, pa.list_(long), pa.list_(long)])))

    def per_task(batches):
        number = TaskContext.get().partitionId() << 32
        chunk = Chunk(number)
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            for doc_id, found in zip(ids, aligner(*vocabularies).align(texts)):
                chunk.add(doc_id, found)
                if chunk.size > CHUNK_LINKS:
                    yield from chunk.written(schema)
                    number += 1
                    chunk = Chunk(number)
        if chunk.rows:
            yield from chunk.written(schema)

    chunks = staged(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(per_task, CHUNKS), "token-alignment")
    listed = chunks.filter("links is not null")
    counts = (listed.select(F.explode(F.arrays_zip("links", "holders")).alias("x"))
              .groupBy(F.col("x.links").alias("link")).agg(F.sum("x.holders").alias("documents")))
    counts = staged(counts.withColumn("a", F.shiftright("link", 32)), "token-alignment")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = counts.join(best, "a").select("link", "documents", (F.col("documents") == F.col("most")).alias("best"))
    weights = (listed.select("chunk", F.posexplode("links").alias("place", "link")).join(rated, "link")
               .select(F.col("chunk").alias("of_chunk"), "place", "documents", "best"))

    def per_chunk(texts: pa.Table, weights: pa.Table) -> pa.Table:
        place = weights["place"].to_numpy()
        documents, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
        documents[place], best[place] = weights["documents"].to_numpy(), weights["best"].to_numpy()
        sums = {"n_best": [], "count_sum": []}
        for steps, times in zip(texts["steps"], texts["times"]):
            places = np.cumsum(np.frombuffer(steps.as_py(), dtype=np.uint32), dtype=np.int64)
            times = np.frombuffer(times.as_py(), dtype=np.uint32).astype(np.int64)
            sums["n_best"].append(int(best[places] @ times))
            sums["count_sum"].append(int(documents[places] @ times))
        return pa.table({c: texts[c] for c in per_text} | {c: pa.array(v, long) for c, v in sums.items()})

    per_text = [part.split()[0] for part in PER_TEXT.split(", ")]
    rows = (chunks.filter("links is null").select("chunk", *per_text, "steps", "times").groupBy("chunk")
            .cogroup(weights.groupBy("of_chunk")).applyInArrow(per_chunk, f"{PER_TEXT}, n_best long, count_sum long"))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
