"""Quality rules applied as a short-circuit cascade.

A text is rejected as soon as one rule rejects it, so cheap rules that reject
much should run first. :func:`order_rules` runs every rule alone on a small
sample, measures the time it takes and the share it rejects, and sorts the
rules by rejections per second. The order changes the work, never the verdict:
a text is kept if no rule rejects it.

All rules are built-in column functions on the text.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import SPACE_CLASS, WORD_PATTERN, words

#: Rows that the order of the rules is measured on.
SAMPLE_ROWS = 1000
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def text_of(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _kept_chars(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` are left once ``pattern`` is removed."""
    return F.length(F.regexp_replace(text, pattern, ""))


def n_symbols(text: Column) -> Column:
    return _kept_chars(text, r"[^#*$%&|<>]+").cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{SPACE_CLASS}]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _window_hashes(hashes: Column) -> Column:
    """One 64-bit hash for each run of five word hashes, from hashes of two and four."""
    n = F.size(hashes)

    def joined(left: Column, right: Column, skip: int) -> Column:
        return F.zip_with(left, F.slice(right, skip + 1, n), lambda a, b: F.xxhash64(a, b))

    # a transform over a one-element array names an intermediate result, so that it is computed once
    def let(value: Column, body) -> Column:
        return F.transform(F.array(value), body)[0]

    return let(joined(hashes, hashes, 1), lambda two: let(
        joined(two, two, 2), lambda four: F.slice(joined(four, hashes, 4), 1, n - (WINDOW - 1))))


def _covered(windows: Column) -> Column:
    """Words covered by windows that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(all_: Column) -> Column:
        return F.filter(all_, lambda x, j: F.coalesce(x["h"] == F.get(all_, j - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(all_, j + 1)["h"], F.lit(False)))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), F.get(starts, j + 1) - s))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    starts = F.transform(F.array(placed), lambda p: F.sort_array(F.transform(repeated(p), lambda x: x["i"])))
    return F.transform(starts, total)[0]


def n_repeat_words(word_list: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more, the first included."""
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    windows = F.transform(F.array(hashes), lambda h: F.when(F.size(h) > WINDOW, _window_hashes(h)))
    counted = F.transform(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)))
    return F.coalesce(counted[0], F.lit(0)).cast("long")


def style_rules(text_col: str = "text") -> list[Rule]:
    """Marks of machine-made or garbled text."""
    text = text_of(text_col)
    return [
        Rule("symbols: over 5% of all characters", n_symbols(text) * 20 > F.length(text)),
        Rule("capitals: over a third of all characters", _kept_chars(text, r"[^\p{Lu}]+") * 3 > F.length(text)),
        Rule("lines: over half repeat an earlier one",
             n_dup_lines(text) * 2 > F.size(F.split(text, "\n"))),
    ]


def base_rules(text_col: str = "text") -> list[Rule]:
    """Too short, or mostly repeating itself."""
    text = text_of(text_col)
    enough = rf"(?:{WORD_PATTERN}[{SPACE_CLASS}]+){{{MIN_WORDS - 1}}}{WORD_PATTERN}"
    repeats = F.transform(F.array(words(text)), lambda w: n_repeat_words(w) * 100 > F.size(w) * MAX_REPEAT_PERCENT)
    return [Rule("short: under ten words", ~text.rlike(enough)),
            Rule("repeats: over 20% of the words", repeats[0])]


def order_rules(docs: DataFrame, rules: list[Rule], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` sorted by rejections per second on the first ``sample_rows`` rows."""
    column = docs.select(text_col)
    # take() reads partitions only until it has enough; limit() would read them all and gather their rows in one task
    rows = column.take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, column.schema)

    def measured(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rejects, 1))).first()[0]
        return time.perf_counter() - began, rejected

    idle = measured(F.lit(False))[0]
    gain = {}
    for rule in rules:
        seconds, rejected = measured(rule.rejects)
        gain[rule.name] = (rejected + 1) / (len(rows) + 2) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects; later rules are not evaluated once one has."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``, one row per input row (repeated rows
    and null ids included). A null text is an empty one and fails. Other
    columns are not read.
    """
    verdict = passes(order_rules(docs, style_rules(text_col), text_col))
    text = text_of(text_col)
    counted = (docs.select(F.col(id_col).alias("doc_id"), words(text).alias("word_list"),
                           n_symbols(text).alias("n_symbols"), n_dup_lines(text).alias("n_dup_lines"),
                           verdict.alias("good_style"))
               .select("doc_id", F.size("word_list").cast("long").alias("n_words"),
                       F.length(F.concat_ws("", "word_list")).cast("long").alias("word_chars"),
                       "n_symbols", "n_dup_lines", n_repeat_words(F.col("word_list")).alias("n_repeat_words"),
                       "good_style"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("good_style")).drop("good_style"))


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a rule rejects, all columns as they were."""
    rules = base_rules(text_col) + style_rules(text_col)
    return docs.filter(passes(order_rules(docs, rules, text_col)))
