"""Page text, archives, exact search and the pipeline on small invented inputs."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradewise.llm import warc
from gradewise.llm.html import extract, main_text
from gradewise.llm.topk import top_k
from test_documents import ODD, invented, table

LONG = "The river was high that day and the people of the town had to wait for the boats to come in."


def test_main_text_leaves_out_what_surrounds_the_article():
    page = f"""<html><head><title>x</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=1>Home</a></nav>
    <div class="cookie notice">{LONG}</div><article><h2>High &amp; dry</h2><p>{LONG}<p>Yes.<br>No.</p><form>Name</form></article>
    <aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section><footer>{LONG}</footer></body></html>"""
    assert main_text(page) == f"High & dry\n\n{LONG}\n\nYes. No."
    assert main_text(f"<p>Menu</p><p>{LONG}</p><p>So.</p><p>{LONG}</p><p><a href=1>{LONG}</a></p>") == f"{LONG}\n\nSo.\n\n{LONG}"


@pytest.mark.parametrize("around", ["form", "div class='content has-sidebar'", "div class='right-sidebar'", "div class='comments-open'", "div id='search'"])
def test_an_element_around_the_whole_page_hides_no_article(around):
    rest = f"<nav>{LONG}</nav><div class='site-footer'>{LONG}</div><div id='comments'><article>{LONG * 9}</article></div>"
    end = around.split()[0]
    assert main_text(f"<{around}><article><p>{LONG}</p><p>{LONG}</p></article>{rest}</{end}>") == f"{LONG}\n\n{LONG}"
    assert main_text(f"<{around}><div><p>{LONG}</p><p>{LONG}</p></div>{rest}</{end}>") == f"{LONG}\n\n{LONG}"
    assert main_text(f"<{around}><main><p>Yes.</p></main></{end}>") == "Yes."


@pytest.mark.parametrize("before, inside", [
    ("<a name='top'>", "{}"), ("<svg class='i'/>", "{}"), ("<svg><path/></svg>", "{}"), ("", "<section class='social-science'>{}</section>"),
    ("", "<div id='job-search'>{}</div>"), ("", "<h2 id='related-work'>High water</h2>{}"), ("", "<p id='notice'>High water</p>{}")])
def test_names_and_anchors_inside_an_article_hide_no_text(before, inside):
    wanted = f"{LONG}\n\n{LONG}"
    page = f"<nav>Home</nav>{before}<article>{inside.format(f'<p>{LONG}</p><p>{LONG}</p>')}<div class='comments'>{LONG}</div></article><footer>{LONG}</footer>"
    assert main_text(page) == ("High water\n\n" if "High water" in inside else "") + wanted


def test_generated_pages_give_the_blocks_they_were_made_of():
    """Pages of random parts, where the generator knows which blocks are the article."""
    rng = random.Random(12)
    around = ["<nav>{}</nav>", "<footer>{}</footer>", "<aside>{}</aside>", "<div class='cookie'>{}</div>", "<div id='comments'><p>{}</p></div>", "<script>{}</script>", "<form>{}</form>"]
    for _ in range(200):
        text = [f"{i}. {LONG} {'And so on. ' * rng.randint(0, 5)}".strip() for i in range(rng.randint(2, 8))]
        parts = [rng.choice(["<p>{}</p>", "<div>{}</div>", "<section id='job-search'><p class='share'>{}</p></section>", "<blockquote>{}", "<p><b>{}</b>", "<li>{}</li>"]).format(t) for t in text]
        shell = lambda: "".join(rng.choice(around).format(LONG) for _ in range(rng.randint(0, 3)))
        holder = rng.choice(["article", "main"])
        assert main_text(f"<html><body>{shell()}<{holder}>{''.join(parts)}</{holder}>{shell()}</body></html>") == "\n\n".join(text)


def test_headlines_and_short_ends_belong_to_the_text_beside_them():
    body = f"<h1>High water</h1><p>{LONG}</p><p>{LONG}</p><p>Short end.</p>"
    wanted = f"High water\n\n{LONG}\n\n{LONG}\n\nShort end."
    assert main_text(f"<nav>Home</nav><div>{body}</div><footer>About</footer>") == wanted
    assert main_text(body) == wanted
    assert main_text(f"<div>{body}</div><h2>More</h2><p><a href=1>{LONG}</a></p>") == wanted


def test_long_text_without_known_stop_words_is_text():
    japanese = "川の水はその日とても高く、町の人々は船が来るのを長いあいだ待たなければならなかった。" * 3
    finnish = "Joen vesi oli sinä päivänä korkealla, ja kaupungin asukkaat joutuivat odottamaan veneitä pitkään."
    for text in (japanese, finnish):
        assert main_text(f"<nav>{text}</nav><div><h1>X</h1><p>{text}</p></div><p><a href=1>{text}</a></p><footer>{text}</footer>") == f"X\n\n{text}"
    assert main_text(f"<div><p>{japanese}</p></div><div><p>{LONG}</p></div>") == f"{japanese}\n\n{LONG}"


@pytest.mark.parametrize("page", ["", "<", "<p", "<!", "<![x", "<!-- a", "</p></p>", "&#xffffff;", "<script>", "<a" * 50, "\x00<b>\x00"])
def test_broken_pages_do_not_stop_a_job(page):
    assert isinstance(main_text(page), str)


def test_missing_pages_have_no_text(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (None, "u", "", "y")], "page_id long, url string, html string, text string")
    assert [(r.text, r.n_chars) for r in extract(pages).collect()] == [("", 0)] * 3


def test_archives_round_trip(spark, scratch):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/ b\n", big), (2, "http://b", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", "\r\n\r\n"), (7, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{scratch}/warc")
    got = {int(r.metadata.facts["page_id"]): r for r in warc.assemble(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert {i: r.response.type for i, r in got.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response", 7: "response"}
    assert got[1].metadata.facts["refers_to"] == "3" and all(r.request.record_id for r in got.values())
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].response.payload_digest == hashlib.sha1(data).hexdigest() and got[i].metadata.facts["payload_bytes"] == str(len(data))
        assert i < 3 or bytes(got[i].response.payload) == data


def test_equal_rows_are_captures_of_their_own(spark, scratch):
    pages = spark.createDataFrame([(7, "u", "x")] * 3 + [(None, None, "y")] * 2, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{scratch}/warc")
    got = warc.assemble(warc.read_records(spark, f"{scratch}/warc")).collect()
    assert sorted(bytes(r.response.payload) for r in got) == [b"x"] * 3 + [b"y"] * 2
    assert all(r.request.record_id and r.metadata.record_id for r in got)


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 6)) / 4, 1)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "x"), (800, None, "x"), (820, [1.0, None] * 3, "x"), (840, [float("nan")] * 6, "x"), (860, [1.0], "x")]
    got = {}
    for r in top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.floor(64 * vectors).astype(int)
    assert set(got) == set(range(0, 700, 20))
    for q in got:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        assert got[q] == {k + 1: (i, scores[i]) for k, i in enumerate(best)}


def test_very_large_components_have_scores_too(spark):
    rows = [(0, [1e9, 1.0]), (1, [1e5, 0.5]), (2, [1e300, 0.0]), (3, [-1e300, 0.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [2, 1, 3] and got[1].score == 64_000_000_000 * 6_400_000 + 64 * 32
    assert got[0].score == -got[2].score == 2 ** 63 - 1024


def test_stages_keep_clean_documents_and_the_columns(spark):
    docs = invented(250)
    copies = [(1000 + i, t) for i, t in docs[:5]]
    frame = table(spark, docs + copies + ODD).drop("ids").withColumn("n_chars", F.length("text"))
    kept = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, "").collect(), frame.schema)
        assert tuple(kept.columns) == corpus_pipeline.COLUMNS
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs}
    assert {r.doc_id for r in corpus_pipeline.packed(spark, kept, "").collect()} == {i for i, _ in docs}


def test_texts_in_no_known_language_are_left_out(spark):
    rng = random.Random(4)
    noise = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(100))
    # Made-up noise: letters in no order, and a script that no labelled document has.
    odd = [(1000 + i, noise("bcdfgjklmpqvwxyz" if i % 2 else "กขคงจฉชซญดตถทธนบปผพ")) for i in range(60)]
    frame = table(spark, invented(250)).union(table(spark, odd).withColumn("lang", F.lit(None).cast("string"))).withColumn("n_chars", F.length("text"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, frame, "").collect()} == set(range(250))
    assert corpus_pipeline.known_language(spark, frame.limit(0), "").count() == 0


def test_documents_are_judged_without_their_id(spark):
    docs = invented(250)
    bad = [(None, "too short"), (3, "too short")]  # id 3 is also that of a good document
    frame = table(spark, docs + bad + [(None, docs[5][1])]).drop("ids").withColumn("n_chars", F.length("text"))
    kept = corpus_pipeline.good_quality(spark, frame, "")
    assert kept.dtypes == frame.select(*corpus_pipeline.COLUMNS).dtypes
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == [(False, i, t) for i, t in docs] + [(True, 0, docs[5][1])]
