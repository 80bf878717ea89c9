"""Phrases of small invented texts, against plain counting."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from gradewise.llm import collocations as c
from test_documents import ODD, invented


def expected(rows, least, top):
    """Every language's first phrases by the definition."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts(n):
    rng = random.Random(9)
    few = "the of river high day boats x# ñu 12".split()
    make = lambda: "".join(rng.choice(few) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "de", None]), make().title() if i % 9 == 0 else make()) for i in range(n)]
    return rows + [("en", t) for _, t in invented(3)] + [("fr", t) for _, t in ODD] + [("en", "la la la la " * 9)]


@pytest.mark.parametrize("bounds", [(4_000_000, 1_000_000, 4 << 20), (150, 90, 200)])
def test_phrases_match_plain_counting(spark, monkeypatch, bounds):
    """Also with several rounds of hashes, several tries, and texts longer than a block."""
    for name, value in zip(("HASHES", "TRIE_PHRASES", "BLOCK_BYTES"), bounds):
        monkeypatch.setattr(c, name, value)
    rows = texts(120)
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, a int, phrase string").repartition(3)
    got = sorted(map(tuple, c.collocations(docs, least=5, top=40).collect()))
    assert got == expected(rows, 5, 40) and len({r[0] for r in got}) == 3


def test_phrases_are_named_when_the_texts_move_to_other_tasks(spark, monkeypatch):
    """As if each task had another number in the second pass."""
    monkeypatch.setattr(c, "_own_number", lambda: hash(time.time()) % 256)
    docs = spark.createDataFrame(texts(60), "lang string, text string").repartition(3)
    assert sorted(map(tuple, c.collocations(docs, least=5, top=40).collect())) == expected(texts(60), 5, 40)


def test_every_phrase_of_a_trie_is_found_and_no_other():
    rng = random.Random(3)
    phrases = sorted({b" ".join(rng.choice([b"%d" % i for i in range(900)]) for _ in range(rng.randint(1, 3))) for _ in range(4000)})
    held = phrases[::2]
    trie = c.build_trie(["en"] * len(held), held)
    stream = lambda lang, ps: c.Stream([w for p in ps for w in (*p.split(b" "), b".")], [sum(len(p.split(b" ")) + 1 for p in ps)], [lang])
    plain = Counter(b" ".join(w[i:i + n]) for w in (p.split(b" ") for p in phrases) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    assert np.array_equal(c.count_phrases(stream("en", phrases), trie), [plain[p] for p in held])
    assert not c.count_phrases(stream("de", phrases), trie).any()


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert c.collocations(docs).count() == c.collocations(docs.limit(0)).count() == 0


def test_texts_are_read_as_often_however_many_phrases_are_frequent(spark, monkeypatch):
    for name, value in (("HASHES", 20), ("TRIE_PHRASES", 20)):
        monkeypatch.setattr(c, name, value)
    rows, read = texts(60), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = c.collocations(docs.mapInArrow(counted, docs.schema), least=5, top=40).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5, 40) and read.value <= 3 * len(rows)
