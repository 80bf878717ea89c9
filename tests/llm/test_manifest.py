"""Trees over small invented corpora, against a tree built level by level in plain Python."""

import hashlib
import zlib

import pytest

from gradewise.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    while len(nodes) > 1:
        yield nodes
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    yield nodes


def expected(rows):
    """``{(id, leaf): (subroot, root, proof, folded)}`` with every leaf's claim folded by rebuilding the whole path."""
    trees = {}
    for source, i, leaf, claimed in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(source, []).append((i, leaf, claimed))
    built = {s: list(levels([x[1] for x in t])) for s, t in trees.items()}
    top = list(levels([built[s][-1][0] for s in trees]))
    out = []
    for k, (source, leaves) in enumerate(trees.items()):
        for at, (i, leaf, claimed) in enumerate(leaves):
            siblings, folded, place = "", claimed, at
            for stack, start in ((built[source], at), (top, k)):
                place = start
                for nodes in stack[:-1]:
                    first = place // 16 * 16
                    run = nodes[first:first + 16]
                    siblings += "".join(run[:place - first] + run[place - first + 1:])
                    folded = sha(*run[:place - first], folded, *run[place - first + 1:])
                    place //= 16
            out.append((i, leaf, built[source][-1][0], top[-1][0], sha(siblings), folded))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1, "": 2}, {"a": 300, "é": 5}, {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_proofs_match_a_tree_built_in_one_place(spark, sizes):
    rows = [(s, None if i == 7 else i * 3, sha(str(s), str(i // 2 if i < 6 else i)), sha("other") if i % 5 == 0 else None) for s, n in sizes.items() for i in range(n)]
    rows = [(s, i, leaf, claimed or leaf) for s, i, leaf, claimed in rows]
    got = manifest.proofs(spark.createDataFrame(rows, "source string, id long, leaf string, claimed string").repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_a_large_source_takes_several_steps(spark):
    rows = [("web" if i % 9 else None, i, sha(str(i)), sha(str(i))) for i in range(5000)]
    got = manifest.proofs(spark.createDataFrame(rows, "source string, id long, leaf string, claimed string").repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert all(r.folded_root == r.root for r in got)


def test_no_rows_have_no_root(spark):
    assert manifest.proofs(spark.createDataFrame([], "source string, id long, leaf string, claimed string")).count() == 0


def test_lower_cased_documents_no_longer_verify(spark, scratch):
    rows = [(i, t, "en", s, n, "extra") for i, (t, s, n) in enumerate([("Aé B", "x", 4), ("plain", "x", 5), (None, None, None), ("", "y", 0)] * 10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in manifest.tamper_report(spark, scratch).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for i, text, lang, source, n_chars, _ in rows:
        assert got[i].leaf == sha(*map(field, (i, source, lang, n_chars, text)))
        assert got[i].verified == (zlib.crc32(str(i).encode()) % 5 != 0 or text != "Aé B")
    assert len({r.root for r in got.values()}) == 1 and not all(r.verified for r in got.values())
