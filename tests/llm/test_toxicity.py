"""Toxic passages on invented texts; the insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from gradewise.llm import toxicity
from gradewise.llm.toxicity import Lexicon, passages
from test_documents import ODD, invented

INSULTS = ["zogbar", "zogbars", "quimpf", "xandruk", "wubbolt"]


def labelled(n, seed):
    """Invented texts, of which every fifth has insults and the label 1."""
    rng = random.Random(seed)
    rows = []
    for i, text in invented(n, seed):
        words = text.split()
        for _ in range(6 if i % 5 == 0 else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def brute_force(words, lexicon):
    """Maximal stretches by their definition: the best one of a range, then the same on either side of it."""
    met, scores = {}, []
    for w in words:
        s = max(lexicon.words.get(w, 0.0), lexicon.stems.get(w[:4], 0.0))
        met[w] = met.get(w, 0) + 1
        scores.append(s / met[w] ** 2 if s else -lexicon.loss)

    def inside(low, high):
        options = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not options or max(options)[0] <= 1e-12:
            return []
        total, _, a, b = max((round(t, 9), length, a, b) for t, length, a, b in options)
        return [*inside(low, a), (a, b, total), *inside(b, high)]

    return inside(0, len(words))


def test_the_scan_finds_every_maximal_stretch():
    rng = random.Random(4)
    for _ in range(200):
        lexicon = Lexicon({"a": rng.random() * 3, "b": rng.random()}, {"c": rng.random() * 2}, rng.random(), 0.1)
        words = [rng.choice("abcdddde") for _ in range(rng.randint(0, 22))]
        assert [(p.start, p.end, pytest.approx(p.score)) for p in passages(words, lexicon)] == brute_force(words, lexicon)


def test_held_out_toxic_texts_are_found_and_clean_ones_left(spark):
    docs = spark.createDataFrame(labelled(400, 5), "doc_id long, text string, toxic int").repartition(3)
    lexicon = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 250"))
    assert {"zogbar", "quimpf", "xandruk", "wubbolt"} <= lexicon.words.keys() and "zogb" in lexicon.stems
    found = {r.doc_id: r for r in toxicity.score_texts(docs.where("doc_id >= 250"), lexicon).collect()}
    assert len(found) == 150 and all((r.score >= 0.7) == (i % 5 == 0) for i, r in found.items())
    assert all(0 <= r.score <= 1 and (len(r.passages) > 0) >= (i % 5 == 0) for i, r in found.items())


def test_a_repeated_word_is_not_a_toxic_text():
    lexicon = Lexicon({"subject": 1.8, "zogbar": 8.0}, {}, 0.02, 0.1)
    assert toxicity.chance(passages(["subject"] * 200, lexicon), 200) > 0.05 > toxicity.chance(passages("you zogbar you zogbar".split() * 2, lexicon), 8)


def test_odd_texts_and_missing_labels(spark):
    rows = [(i, t, 1, "extra") for i, t in ODD + ODD] + [(None, "zogbar", None, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    for labels in (docs.limit(0), docs, docs.withColumn("toxic", F.lit(0))):
        got = toxicity.score_texts(docs, toxicity.learn(docs, labels)).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and not r.passages for r in got)
    assert toxicity.score_texts(docs.limit(0), Lexicon({}, {}, 0.02, 0.0)).count() == 0
