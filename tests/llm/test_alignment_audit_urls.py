"""Token alignment, filter audit and URL filter against plain versions on small made-up tables."""

import collections
import hashlib
import itertools
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from emporium.llm import filter_audit, token_alignment, url_filter
from emporium.llm.token_counts import byte_characters
from emporium.llm.url_filter import Rule

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "\n", "  two  spaces ", "a\tb\r\n\n c", "▁ stands for a space", "<|endoftext|> and <s> spelt out",
       "日本語のテキスト 😀 é́", "don't I'LL 12 3a_b", "x" * 20_000, "antidisestablishmentarianism " * 300, "\x00\x85　 |",
       "the cat sat on the mat", "the cat sat on the mat", "The Cat, sat-on the mat..."]


def plain_alignment(texts):
    """Groups and links of each text, straight from the definition."""
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_of = {c: b for b, c in byte_characters().items()}
    out = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            out.append(([], [], [], []))
            continue
        a_ends, b_ends = (list(itertools.accumulate(map(len, x))) for x in (a_bytes, b_bytes))
        groups, at = [], (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            to = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[at[0]:to[0]])) + "|" + ",".join(map(str, b[at[1]:to[1]])))
            at = to
        owner = [[k for k, t in enumerate(x) for _ in t] for x in (a_bytes, b_bytes)]  # the token of each byte
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*owner))]
        out.append((a, b, groups, links))
    return out


@pytest.mark.parametrize("chunk_links", [5, 2_000_000])
def test_alignment_equals_the_definition(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk_links)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("ab cé.日\n ") for _ in range(60)) for _ in range(40)]
    ids = [None, 1, 1, *range(3, len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, chunk string")
    found = plain_alignment(texts)
    holders = collections.Counter(link for *_, links in found for link in set(links))
    most = collections.Counter()
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    want = [(i, len(a), len(b), len(groups), len(links), sum(holders[x] == most[x[0]] for x in links),
             sum(holders[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for i, (a, b, groups, links) in zip(ids, found)]
    got = token_alignment.link_statistics(docs, BYTES, PIECES)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    groups = token_alignment.token_groups(docs, BYTES, PIECES).collect()
    assert sorted((str(r.doc_id), r.groups) for r in groups) == sorted((str(i), ";".join(g)) for i, (_, _, g, _) in zip(ids, found))


def test_sorted_lists_are_merged():
    draw = random.Random(4)
    for _ in range(200):
        lists = [sorted(draw.sample(range(60), draw.randrange(50))) for _ in range(4)]
        assert filter_audit.without(lists[0], lists[1:]) == sorted(set(lists[0]) - set().union(*lists[1:]))


def test_audit_equals_running_the_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 2)
    draw = random.Random(5)
    words = ["red", "Green", "BLUE", "a", "b", "c", "d", "e#"]
    texts = [None, "", "", *(" ".join(f"{draw.choice(words[:kinds])}{i * distinct or ''}"
                                    for i in range(draw.choice([5, 150, 199, 200, 450])))
                           for kinds, distinct in itertools.product(range(1, 9), [0, 1, 0, 1]))]
    texts += texts[3:12]
    ids = [None, 7, None, *range(100, 100 + len(texts) - 3)]
    parts = [draw.choice(["en", "de", None]) for _ in texts]
    labels = [(i, draw.randrange(2), draw.randrange(2)) for i in ids[1::2]] + [(7, 1, None), (7, 0, 1), (99_999, 1, 1)]
    docs = spark.createDataFrame(list(zip(ids, texts, parts, "x" * 99)), "doc_id long, text string, lang string, A string")
    failures = filter_audit.document_failures(docs)
    got = {r[:3]: r[3:] for r in map(tuple, filter_audit.audit_filters(
        failures, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect())}

    def fails(i):
        text = texts[i] or ""
        n = text.split()
        same = [ids[k] for k, t in enumerate(texts) if (t or "") == text and ids[k] is not None]
        return {"A": len(n) < 200, "B": 100 * len(set(n)) < 50 * len(n),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": bool(same) and (ids[i] is None or min(same) < ids[i])}

    failed = [fails(i) for i in range(len(texts))]
    assert all(any(f[x] for f in failed) and not all(f[x] for f in failed) for x in "ABCDE")
    good, toxic = ({i for i, *label in labels if i is not None and label[k] == 1} for k in (0, 1))
    want, total = {}, collections.Counter()
    for part in {p or "" for p in parts}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [i for i, p in enumerate(parts) if (p or "") == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                total[part, f] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(failed[i][f] for i in everyone) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in everyone),
                    sum(ids[i] in good for i in gone), sum(ids[i] in toxic for i in gone)]
    assert got == {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def test_rules(spark):
    rows = [("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
            ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
            ("http://other.net", "other.net", "", None, "allow"),
            ("http://internet/x", "internet", "/x", None, "allow"),
            ("ftp://example.com/de/?http://x.net/", "example.com", "/de/", "example.com/de/", "block"),
            ("http://example.com?/de/", "example.com", "", None, "allow"),
            ("http://İ.net/\n", "İ.net", "/\n", "net/", "block"),
            ("example.net/x", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(i, row[0], None) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = url_filter.judge_pages(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [row[1:] for row in rows]


def test_block_reaches_aliases(spark):
    link = '<html><head><!-- <link rel="canonical" href="http://bad.net/"> --><title>t</title><link href="{}" rel=canonical></head>'
    move = '<META content="0; URL=\'{}\'" http-equiv=Refresh>'
    rows = [(1, "http://a.org/1?x=1&y=2", link.format("/moved"), "block"),       # a.org/moved leads on to bad.net
            (2, "https://a.org/moved", move.format("//b.org/here#top"), "block"),
            (3, "http://b.org/here", link.format("http://c.org/?p=1&amp;q=2"), "block"),
            (4, "http://c.org/?p=1&q=2", None, "block"), (4, "http://c.org/?p=1&q=2", "<p>again", "block"),
            (5, "http://c.org/?p=1", link.format("http://c.org/?p=1"), "allow"),   # another address
            (6, "http://example.net/en/", link.format("http://b.org/here"), "allow"),  # its own rule counts
            (None, "http://d.org/", '<body><link rel="canonical" href="http://b.org/here">', "allow"),  # not in the head
            (7, "http://e.org/", link.format("http://[broken") + "<link", "allow"), (8, None, link.format("x"), "allow")]
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h, _ in rows], "page_id long, url string, html string, address string")
    log = spark.createDataFrame([("http://c.org/?p=1&q=2", "http://bad.net/x")], "url string, target string")
    got = url_filter.judge_pages(pages, RULES, redirects=log).collect()
    assert sorted((str(r.page_id), r.verdict) for r in got) == sorted((str(i), v) for i, _, _, v in rows)
    assert {r.verdict for r in url_filter.judge_pages(pages.filter("page_id < 4"), RULES).collect()} == {"allow"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert token_alignment.link_statistics(docs, BYTES, PIECES).count() == 0
    assert filter_audit.audit_filters(filter_audit.document_failures(docs), labels).count() == 0
    assert url_filter.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
