"""Operators on single texts: extraction, token counts, toxicity, archives, benchmark leaks."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import decontaminate, html_text, token_counts, toxicity, warc
from barlake.llm.text import shingle_set, words

DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    """Invented words, as made-up input."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


# ---- words and shingles
def test_words_split_at_ascii_white_space_only():
    text = "Ab c  d\té\x0bAB\x1cc"
    hashes, first, last = words(text)
    raw = text.encode()
    assert [raw[a:b].decode() for a, b in zip(first, last, strict=True)] == ["Ab c", "d", "é", "AB\x1cc"]
    assert len(shingle_set("a b c d e f")) == 2 and len(shingle_set("a b")) == 1 and len(shingle_set(" \n")) == 0
    assert (shingle_set("A  b\nc D e") == shingle_set("a b c d e")).all()
    assert len(shingle_set(None)) == 0


def test_long_texts_hash_like_short_ones():
    many = [str(i) for i in range(120_000)]
    tail = words(" ".join(many))[0][-5:]
    assert (tail == words(" ".join(many[-5:]))[0]).all()


# ---- main text of pages
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="ad">Buy this now, a very long advert text that runs on and on.</div>
<article><header><h1>The  title &amp; more</h1></header><p><b>First<br>line.<p>Second&nbsp;one<script>x("</p>")</script> here.</p>
<form>Sign up</form><section id="comments"><p>A reader says something long about this article.</p></section></article>
<aside>Elsewhere</aside><footer>&copy; us</footer>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE) == "The title & more\n\nFirst line.\n\nSecond one here."


def test_densest_part_of_a_page_without_article():
    links = "".join(f"<li><a href=/{i}>link {i}</a></li>" for i in range(30))
    body = "".join(f"<p>{prose(i, 40)}</p>" for i in range(5))
    page = f"<body><ul>{links}</ul><div><h1>Head</h1><div>{body}</div></div></body>"
    assert html_text.main_text(page) == "\n\n".join(["Head"] + [prose(i, 40) for i in range(5)])


TEXT = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
ASIDE = f"<div class='sidebar'><p>{prose(9, 30)}</p></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'><article>{TEXT}</article>{ASIDE}</div>",
        f"<div class='content has-sidebar'><div>{TEXT}</div>{ASIDE}</div>",
        f"<form id='page'><div class='nav-open'><main>{TEXT}</main></div>{ASIDE}</form>",
        f"<form><div>{TEXT}</div>{ASIDE}</form>",
        f"<head><title>T</title><body><div>{TEXT}</div>{ASIDE}",
        f"<div class='has-sidebar'><main>{TEXT}</main></div><div id='comments'>{ASIDE * 9}</div>",
        # Teasers and comments may be articles too, and comments longer than the text.
        f"<div>{TEXT}</div><div class='sidebar'><article><p>{prose(9, 30)}</p></article></div>",
        f"<article>{TEXT}<div id='comments'><article><p>{prose(9, 900)}</p></article></div></article>",
        f"<article>{TEXT}</article><div id='comments'><p>{prose(9, 100)}</p></div>",
    ],
)
def test_wrappers_of_the_text_are_not_cut(page):
    assert html_text.main_text(page) == "\n\n".join(prose(i, 40) for i in range(4))


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
@pytest.mark.parametrize("first", [f"<b>{prose(20, 300)}</b><br>", f"{prose(20, 300)} <a href=/x>{prose(21, 3)}</a> <i>so</i>"])
def test_densities_find_the_body_under_any_tag(tag, first):
    """One long paragraph full of inline markup doesn't outweigh the short ones beside it."""
    short = [prose(i, 5) for i in range(22, 25)]
    page = f"<nav><a href=/>Home</a></nav><{tag}><p>{first}</p>{''.join(f'<p>{s}</p>' for s in short)}</{tag}><footer>us</footer>"
    assert html_text.main_text(page).split("\n\n")[1:] == short


def test_an_article_keeps_the_lead_beside_its_body():
    page = f"<article><h1>Head</h1><p>Lead.</p><div>{TEXT}</div><p>End.</p></article>"
    assert html_text.main_text(page).split("\n\n") == ["Head", "Lead.", *(prose(i, 40) for i in range(4)), "End."]


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("plain &lt;text", "plain <text"), ("<p>", ""), ("<div>" * 3000 + "deep", "deep")])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, None, None)], "page_id long, html string, text string")
    rows = {(r.page_id, r.n_chars, r.text[:3]) for r in html_text.with_main_text(pages).collect()}
    assert rows == {(1, 47, "The"), (1, 0, "")}
    assert html_text.with_main_text(pages.limit(0)).count() == 0


# ---- token counts
def test_token_counts_are_the_librarys(spark, scratch):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{token_counts.TOKENIZER_FILE}"
    texts = [None, "", "  ", "It's   fine\n\tx1x22 é é \x1c.", "a <|endoftext|> b<|startoftext|>", prose(1, 3000), prose(1, 3000), "ÀÉ ###it's!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_tokens", F.lit("clash"))
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    for spaces_drop in (True, False, True):
        got = token_counts.count_tokens(docs, f"{scratch}/cache", path, spaces_drop)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == expected
    # Each distinct text was encoded once for either way of counting, and the third run encoded none.
    assert spark.read.parquet(f"{scratch}/cache").count() == 5 + 6 + 1
    assert token_counts.count_tokens(docs.limit(0), f"{scratch}/none", path, True).count() == 0


# ---- toxicity
def test_toxicity_on_held_out_rows(spark):
    # Made-up insults in invented prose.
    rows = [(i, prose(i, 60) + (" you zzgrumpf fool " if i % 4 == 0 else " ") + prose(-i - 1, 60), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = table.select("toxic", toxicity.held_out(F.col("doc_id")).alias("held"), toxicity.toxicity(spark, model, F.col("text")).alias("p"))
    held = [r for r in scored.collect() if r.held]
    assert len(held) > 100 and np.mean([(r.p >= 0.5) == r.toxic for r in held]) > 0.95
    kept = toxicity.drop_toxic(table, model)
    assert kept.columns == table.columns and kept.where("toxic = 0").count() == 600 and kept.where("toxic = 1").count() < 20


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, "")], DOCS)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert [round(model.score(t), 6) for t in (None, "", "any text")] == [0.25] * 3
    assert toxicity.fit(docs.limit(0), labels.limit(0)).score("x") < 0.5
    assert toxicity.drop_toxic(docs, model).count() == 3
    only_toxic = spark.createDataFrame([(2, 1)], "doc_id long, toxic int")
    assert toxicity.fit(docs, only_toxic).score("x") >= 0.5


# ---- web archives
def test_archives_read_back_in_any_split(spark, scratch):
    payloads = [b"", b"x" * 100, prose(1, 500).encode(), b"\x1f\x8b\x08 not a member", b"x" * 100, "é\r\n\r\n".encode(), None] * 5
    rows = [(f"urn:test:{i}", "http://a/ b" if i % 2 else None, p, "urn:test:1" if p == b"x" * 100 and i > 1 else None) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id string, target_uri string, payload binary, refers_to string")
    warc.write_archives(records.repartition(3), scratch)
    for split in (64, 700, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, scratch, split).collect()}
        assert len(got) == len(rows)
        for name, _, payload, refers_to in rows:
            r = got[name]
            assert (r.refers_to, r.payload_bytes, r.payload_digest) == (refers_to, len(payload or b""), warc.payload_digest(payload or b""))
            assert r.payload is None if refers_to else bytes(r.payload) == (payload or b"")


def test_members_are_owned_by_the_split_they_begin_in():
    members = [warc.format_record(f"urn:{i}", None, os.urandom(50 * i), None, "2020-01-01T00:00:00Z") for i in range(30)]
    data = b"".join(members)
    for step in (1 + len(data) // 7, 97, len(data)):
        found = [m for a in range(0, len(data), step) for m in warc.read_members(io.BytesIO(data), len(data), a, a + step)]
        assert [warc.parse_record(m)[0] for m in found] == [f"urn:{i}" for i in range(30)]


def test_revisits_refer_to_the_smallest_page(spark):
    pages = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b"), (5, ""), (4, "")], "page_id long, html string")
    marked = lambda least: {tuple(r) for r in warc.mark_revisits(pages, F.col("html").cast("binary"), least).collect()}
    assert marked(0) == {(3, 1), (5, 4)} and marked(1) == {(3, 1)}


# ---- benchmark leaks
def test_benchmark_items_in_documents(spark):
    items = [(i, prose(100 + i, 15 + 3 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "two words")]
    rows = [(i, f"{prose(200 + i, 5 * i)} {text.upper()}\n{prose(300 + i, 40)}") for i, text in items[:12]]
    changed = items[11][1].split()
    changed[20] = "changed"
    rows += [(50, f"{prose(7, 33)} {' '.join(changed)} {prose(8, 9)}"), (60, prose(400, 3000)), (61, None), (62, ""), (63, "Two  words"), (None, "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(12)} | {(50, 11), (63, 92)}
    assert found[4, 4].first_word == 20 and found[4, 4].last_word == 47 and found[4, 4].similarity == 1
    assert 0.75 <= found[50, 11].similarity < 1
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {60, 61, 62, None}
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
