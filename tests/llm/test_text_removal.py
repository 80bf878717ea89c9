"""Passage and span removal against brute force on small corpora with repeats, nulls and repeated rows."""

import random
import re

import numpy as np
import pytest

from gradewise.llm import spans
from gradewise.llm.passages import remove_repeated_passages
from gradewise.llm.spans import remove_repeated_spans
from gradewise.llm.suffixes import suffix_order


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: shared passages at odd places, periodic text, copies, accents, null and empty ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    words = lambda n: " ".join(word() for _ in range(n))
    shared = [words(n) for n in (12, 13, 40, 90)]
    texts = [None, "", " \n ", "ab" * 400, "ab " * 300, "ab" * 150 + "c" + "ab" * 150, words(3000)]
    for _ in range(40):
        texts.append(" ".join([words(rng.randint(0, 30)), rng.choice(shared), words(rng.randint(0, 9)), rng.choice(shared), words(rng.randint(0, 20))]))
    texts += [texts[10], texts[11] + "\nend", texts[6]]
    return [(i, t, "extra") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, positions string").repartition(3)


def test_passages(spark, corpus):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in corpus}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: (r.text.decode(), r.n_words, r.n_removed) for r in remove_repeated_passages(frame(spark, corpus)).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert got[i] == (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))


def check_spans(spark, corpus):
    got = {r.doc_id: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_spans(frame(spark, corpus)).collect()}
    seen = set()
    for i, text, _ in corpus:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert got[i] == (kept, len(data), len(gone), sum(k - 1 not in gone for k in gone))


def test_spans(spark, corpus):
    check_spans(spark, corpus)


def test_a_passage_in_most_documents_is_not_sorted_in_one_piece(spark, monkeypatch):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(n))
    passage, ends = words(60), [words(20) for _ in range(150)]
    texts = [" ".join((words(20), passage, ends[i % 150])) for i in range(600)]  # invented; most ends occur again
    repeats = spans._repeats

    def small(text, sizes, length):
        assert len(sizes) <= 100
        return repeats(text, sizes, length)

    monkeypatch.setattr(spans, "SORT_BYTES", 1)
    monkeypatch.setattr(spans, "_repeats", small)
    check_spans(spark, [(i, t, "extra") for i, t in enumerate(texts)])


def test_repeated_rows_and_missing_ids_lose_nothing_to_themselves(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, "x"), (4, text, "x"), (None, text, "x")]
    for remove in (remove_repeated_passages, remove_repeated_spans):
        out = sorted((r.doc_id or 99, r.n_removed > 0, bytes(r.text)) for r in remove(frame(spark, rows)).collect())
        assert out == [(4, False, text.encode()), (4, False, text.encode()), (99, True, b"")]
        assert remove(frame(spark, rows).limit(0)).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(150):
        span = int(rng.integers(2, 6))
        text = np.append(rng.integers(1, span, rng.integers(1, 60)), 0).astype(np.int32)
        assert suffix_order(text, span).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
