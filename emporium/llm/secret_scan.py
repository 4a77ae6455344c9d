"""Secrets in texts: known forms by pattern, other random strings by character models.

Two Markov models of characters are trained from labelled samples. One learns
from values that the patterns find, which are random, and from an even spread
of characters. The other learns from the remaining strings and from the words of
the texts, joined as identifiers join them. A string that no pattern covers is
reported if the first model explains it much better than the second (mean
log-likelihood ratio per character).

The mean of a short string varies more, so each length has a threshold of its
own: the highest at which the models find nearly all random strings drawn for it.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE, MIN_ACCESS = 12, 18
#: Strings that the models judge have at least so many characters.
MIN_RANDOM = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: Documents that the models learn from, about; they are drawn from all rows by a hash.
TRAINING_ROWS = 3_000
#: Lengths with a threshold of their own (longer strings use the last one), and strings drawn for each.
LENGTHS, DRAWN = range(4, 49), 1_000
#: Share of random strings that may be missed.
MISSED = 0.02
JOINTS = ("", "_", "-")

Span = tuple[int, int, int]  # start, index of the kind, end


def known_spans(text: str) -> list[Span]:
    """Spans of the three known forms, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _classes(value: str) -> str:
    """The string with every digit as 0, so that the models learn where digits stand, not which."""
    return re.sub("[0-9]", "0", value)


def identifier(words: list[str], joint: str) -> str:
    """Words joined as programmers do: ``someOtherWord``, ``some_other_word``, ``some-other-word``."""
    return joint.join(words) if joint else words[0] + "".join(w[:1].upper() + w[1:] for w in words[1:])


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio of each character given the one before it, random over ordinary."""

    ratio: dict[str, float]
    #: Score from which a string counts as random, by length.
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, value: str) -> float:
        """Mean ratio over the pairs of neighbouring characters."""
        classes = _classes(value)
        return sum(map(self.ratio.__getitem__, map(str.__add__, classes, classes[1:]))) / (len(classes) - 1)

    def is_random(self, value: str) -> bool:
        return self.score(value) > self.thresholds[min(max(len(value), LENGTHS[0]), LENGTHS[-1])]

    @classmethod
    def from_counts(cls, random_pairs: Counter, ordinary_pairs: Counter) -> CharacterModels:
        """Random strings may use characters that the sample lacks, so their pairs start from an even spread."""
        alphabet = sorted({_classes(c) for c in string.ascii_letters + "0+/_=-"})
        width = {c: 10 if c == "0" else 1 for c in alphabet}
        total = sum(width.values())

        def chance(pairs: Counter, prior: float) -> dict[str, float]:
            before = Counter()
            for pair, n in pairs.items():
                before[pair[0]] += n
            return {a + b: (pairs[a + b] + prior * width[b]) / (before[a] + prior * total) for a in alphabet for b in alphabet}

        # the even spread weighs as much as all that was seen, as most secrets are of other kinds than those
        even = max(1.0, sum(random_pairs.values()) / len(alphabet) / total)
        random_, ordinary = chance(random_pairs, even), chance(ordinary_pairs, 0.5)
        models = cls({pair: math.log(random_[pair] / ordinary[pair]) for pair in random_})
        return replace(models, thresholds={n: models.threshold(n) for n in LENGTHS})

    def threshold(self, length: int) -> float:
        """The score that all but ``MISSED`` of the random strings of this length exceed."""
        draw = random.Random(length)
        scores = sorted(self.score("".join(draw.choices(string.ascii_letters + string.digits, k=length))) for _ in range(DRAWN))
        return scores[int(MISSED * DRAWN)]


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """Random strings in a text, which the patterns find, and ordinary ones.

    Ordinary are the other strings, and neighbouring words joined to
    identifiers, some in capitals as constants are.
    """
    known = known_spans(text)
    keys = [re.search(r"[A-Za-z0-9+/_=-]*$", text[start:end])[0] for start, _, end in known]
    taken = {i for start, _, end in known for i in (start, end - 1)}
    ordinary = [m[0] for m in re.finditer(r"[A-Za-z0-9+/_=-]{6,}", text) if m.start() not in taken and m.end() - 1 not in taken]
    words = re.findall(r"[A-Za-z]{2,}", text.lower())
    joined = [identifier(list(pair), JOINTS[i % 3]) for i, pair in enumerate(zip(words, words[1:]))]
    return keys, ordinary + joined + [name.upper() for name in joined[::4]]


def pair_counts(strings: list[str]) -> Counter:
    """How often each two characters stand side by side."""
    classes = _classes("\n".join(strings))
    return Counter(map(str.__add__, classes, classes[1:]))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> CharacterModels:
    """Train on about ``rows`` documents, drawn from the whole table by a hash of id and text.

    Characters are counted on the executors; only the counts of pairs reach the driver.
    """
    part = docs.count() // rows + 1
    drawn = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(part)) == 0).select(text_col)

    def per_batch(texts):
        samples = [labelled_strings(t or "") for t in texts]
        counts = [pair_counts([s for sample in samples for s in sample[kind]]) for kind in (0, 1)]
        return {"is_random": [kind == 0 for kind in (0, 1) for _ in counts[kind]],
                "pair": [pair for found in counts for pair in found], "n": [n for found in counts for n in found.values()]}

    counts = (map_batches(drawn, per_batch, "is_random boolean,pair string,n long").where(~F.col("pair").contains("\n"))
              .groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect())
    return CharacterModels.from_counts(*(Counter({r.pair: r.n for r in counts if r.is_random == kind}) for kind in (True, False)))


def random_spans(text: str, known: list[Span], models: CharacterModels, min_length: int = MIN_RANDOM) -> list[Span]:
    """Random-looking strings that no known span touches; ``known`` is sorted."""
    found = []
    passed = reach = 0  # known spans that begin before the string's end, and where they end
    for m in CANDIDATE.finditer(text):
        if m.end() - m.start() < min_length:
            continue
        while passed < len(known) and known[passed][0] < m.end():
            reach = max(reach, known[passed][2])
            passed += 1
        if reach <= m.start() and models.is_random(m[0]):
            found.append((m.start(), 3, m.end()))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 models: CharacterModels | None = None, min_length: int = MIN_RANDOM) -> DataFrame:
    """Find secrets in every text.

    Returns ``doc_id, n_assign, n_access, n_hex, n_random, known_sha256,
    spans``, one row per input row (null and repeated ids included). Spans are
    written ``kind:start:end`` in code points, the end exclusive;
    ``known_sha256`` is the SHA-256 of the spans of the known forms alone. A
    null text is empty and has no secrets. Long texts are read whole, in time
    proportional to their length. ``min_length`` is the length from which other
    random strings are judged. Other columns are not read.
    """
    models = models or train(docs, id_col, text_col)

    def per_batch(ids, texts):
        out = {k: [] for k in ("doc_id", "n_assign", "n_access", "n_hex", "n_random", "known_sha256", "spans")}
        for doc_id, text in zip(ids, texts):
            known = known_spans(text or "")
            extra = random_spans(text or "", known, models, min_length)
            kinds = Counter(kind for _, kind, _ in known)
            values = (doc_id, kinds[0], kinds[1], kinds[2], len(extra),
                      hashlib.sha256(written(known).encode()).hexdigest(), written(known + extra))
            for key, value in zip(out, values):
                out[key].append(value)
        return out

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), per_batch,
                       "doc_id long,n_assign long,n_access long,n_hex long,n_random long,known_sha256 string,spans string")
