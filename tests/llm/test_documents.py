"""Fingerprints, quality rules, languages, tokens and packing on small invented documents."""

import random
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash

from gradewise.llm import bpe, language, packing, quality, simhash
from gradewise.llm.tokens import tokenizer_file

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "…"), (904, "a　b\x85  c \xa0 d's <|endoftext|>  "), (905, "x" * 3000), (906, "日本語 текст ñ 12 345\n\n\n")]


def table(spark, rows):
    rows = [(i, t, "en", None if n % 7 == 0 else "s", "extra") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string").repartition(3)


def invented(n, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 400)))) for i in range(n)]


def test_near_duplicates_match_brute_force(spark):
    docs = invented(60)
    docs += [(100 + i, t + " more") for i, t in docs[:30]] + [(200 + i, t.upper()) for i, t in docs[:10]] + ODD

    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([bits(t) for _, t in docs], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    group = np.array([i for i, _ in docs])
    for _ in range(len(docs)):
        group = np.array([group[row].min() for row in near])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, docs)).collect()}
    assert got == {i: (f"{int(p):016x}", g) for (i, _), p, g in zip(docs, prints, group)}
    assert len(set(group)) < len(docs) - 30


def test_large_shards_are_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 8)
    prints = [0] + [1 << i for i in range(40)] + [(1 << 50) | 7 << i for i in range(30)]
    nodes = spark.createDataFrame(list(enumerate(prints)), "id long, print long")
    pairs = simhash.links(nodes, 3).collect()
    found = list(range(len(prints)))
    for _ in prints:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    wanted = list(range(len(prints)))
    for _ in prints:
        wanted = [min(wanted[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert found == wanted


def test_quality_rules_follow_the_source(spark):
    docs = invented(300)
    junk = [(500 + i, t.replace(" ", " ### ")) for i, t in docs[:20]] + [(600, "again and again " * 50)]
    got = {r.doc_id: r for r in quality.judge(table(spark, docs + junk + ODD)).collect()}
    assert all(got[i].kept for i, _ in docs) and not any(got[i].kept for i, _ in junk + ODD)
    assert got[600].base_failed and got[600].n_repeat_words == 150 and got[900].n_words == 0
    assert quality.measure("a b\na b\n\n \nc é# a b\na b".encode()) == (10, 11, 1, 2, 8)
    assert quality.judge(table(spark, ODD).limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(80))
    rows = [(i, make("abcdeü" if i % 2 else "defghñ"), "one" if i % 2 else "two") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs.where("doc_id >= 40").union(table(spark, ODD).select("doc_id", "text", "lang")), language.learn(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == ("one" if r.doc_id % 2 else "two") and 0.5 < r.score <= 1 for r in found if r.doc_id < 900)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902, 903}
    assert language.predict(docs, language.learn(docs.limit(0))).first().lang_pred == "und"


def test_every_labelled_text_teaches_its_language(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghij ", k=20)) for _ in range(2500)]
    learned = language.learn(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    total = language.profiles(texts)[0].sum(axis=0, dtype=np.float64)
    assert np.allclose(learned["en"], total / np.linalg.norm(total), atol=1e-5)


def test_profiles_sum_every_trigram_whatever_the_script(monkeypatch):
    rng = random.Random(6)
    make = lambda low, high, n: "".join(chr(rng.randint(low, high)) if rng.random() < 0.9 else " " for _ in range(n))
    texts = [make(97, 122, 500), "", make(0x4E00, 0x9FFF, 900), "a", make(0xE00, 0xE30, 50)]

    def profile(text):
        kept = "".join(c if c.isalpha() else " " for c in text.lower())
        kept = " " + " ".join(kept.split()) + " " if kept.strip() else ""
        total = np.zeros(language.DIMENSIONS)
        for a, b, c in zip(kept, kept[1:], kept[2:]):
            total += np.roll(language.letter_vector(ord(a)), 2) * np.roll(language.letter_vector(ord(b)), 1) * language.letter_vector(ord(c)).astype(int)
        return total / max(np.linalg.norm(total), 1e-9)

    wanted = [profile(t) for t in texts]
    for cells, part in ((4_000_000, 16_384), (1 << 20, 64), (64, 7)):
        monkeypatch.setattr(language, "CELLS", cells)
        monkeypatch.setattr(language, "SLICE", part)
        for chosen in ([0, 1, 2, 3, 4], [0], [2], [0, 0, 0]):
            got = language.profiles([texts[i] for i in chosen])[0]
            assert all(np.dot(g, wanted[i]) > 0.9999 or not wanted[i].any() for g, i in zip(got, chosen))


@pytest.mark.parametrize("letters", [(0x4E00, 0x9FFF), (0x100, 0x2FFFF)])
def test_texts_with_many_letter_groups_need_little_memory(letters):
    rng = np.random.default_rng(1)
    codes = rng.integers(*letters, 1_300_000)
    text = "".join(chr(c) for c in codes[(codes < 0xD800) | (codes > 0xDFFF)].tolist())
    language.profiles([text[:1000]])
    tracemalloc.start()
    language.profiles([text[:600_000], *[text[i:i + 700] for i in range(600_000, 1_290_000, 700)]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20


def test_documents_in_a_learned_language_stay(spark):
    rng = random.Random(8)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))
    rows = [(i, make("eeaoitnsrh" if i % 2 else "uuüöäkcbgz", rng.choice([12, 40, 200])), "one" if i % 2 else "two", "kept") for i in range(400)]
    noise = [(1000 + i, make("абвгдежзик", 80), None, "x") for i in range(9)] + [(i, t, None, None) for i, t in ODD[:4]]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string, score string")
    assert sorted(language.in_known_language(docs).collect()) == sorted(docs.where("doc_id < 400").collect())


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe._ranks(f.read())
    reference = tiktoken.Encoding("own", pat_str=bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = invented(20) + ODD + [(1000, "".join(chr(c) for c in range(1, 3000)))]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table(spark, docs), path), path).collect()}
    for i, text in docs:
        assert got[i].ids == reference.encode_ordinary(text or "") and bytes(got[i].decoded) == (text or "").encode()


def test_packing_is_whole_and_tight(spark):
    docs = invented(300) + ODD + [(2000, " ".join(t for _, t in invented(20, 3)))]
    rows = packing.pack(table(spark, docs), tokenizer_file("byte_bpe_50k.json"), 512).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 512
    for parts in pieces.values():
        assert all(n == 512 for k, _, n in parts if k) and [s for _, s, _ in sorted(parts)] == [sum(n for _, _, n in sorted(parts)[:k]) for k in range(len(parts))]
    assert set(pieces) == {i for i, _ in docs} and len(sequences) <= 1.05 * sum(r.length for r in rows) / 512 + 1
    assert next(r.ids_crc32 for r in rows if r.doc_id == 900) == zlib.crc32(np.array([2], "<u4").tobytes())


def test_best_two_fit_replaces_the_smallest():
    assert sorted(sorted([60, 25, 20, 18][i] for i in s) for s in packing.best_two_fit(np.array([60, 25, 20, 18]), 100)) == [[18, 20, 60], [25]]
