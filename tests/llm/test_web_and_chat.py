"""Pages, conversations, archives and the classifier, on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from encore.llm.chat_format import conversation_digests, format_conversations
from encore.llm.html_blocks import LABELLED_PAGES, extract_main_text, main_text, text_blocks, tree_from_pages
from encore.llm.toxicity_cnn import hashed_words, labelled_sample, score_toxicity, train_toxicity
from encore.llm.warc_chunks import cut_payload, read_warc, record_summaries, write_warc


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back_whole(spark):
    # Made-up turns, some of which imitate the template's marks.
    chats = {
        1: [("user", "a<b\\l"), ("user", "<and>"), ("assistant", "</turn>\n<turn user>\\b"), ("assistant", ""), ("user", "é🙂")],
        2: [("assistant", "only")], 3: [("", "no role")], None: [("user", "lost")],
    }
    rows = [(c, k, r or None, t or None, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(got) == set(chats)
    for c, turns in chats.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
    assert format_conversations(table.limit(0)).count() == 0
    text = format_conversations(table.where("conv_id = 1")).first().formatted
    assert text.count("<turn ") == 3 and text.count("<and>") == 2


def test_archives_round_trip(spark, scratch):
    # Deliberately awkward payloads: marks of the format itself, bare line ends, many repeats.
    pages = ["WARC/1.1\r\nx: y\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nb", "\r\n", "", "", "x\r\n\r\nWARC/1.1", "é" * 5000 + "\r\n\r\n", None, "WARC/1.1" * 50]
    table = spark.createDataFrame([(i, h, "http://a b/\n", "z") for i, h in enumerate(pages)] + [(3, "", None, "z")], "page_id long, html string, url string, digest string")
    for least in (0, 3):
        path = f"{scratch}/archives-{least}"
        write_warc(table, path, chunk=7, min_revisit_bytes=least)
        got = {r.id: tuple(r)[1:] for r in record_summaries(read_warc(spark, path)).collect()}
        payloads = [(h or "").encode() for h in pages]
        for i, own in enumerate(payloads):
            last = max(k for k, p in enumerate(payloads) if p == own)
            revisit = last != i and len(own) >= least
            digest = base64.b32encode(hashlib.sha1(own).digest()).decode()
            assert got[i] == (len(own), digest, "revisit" if revisit else "response", last if revisit else None)


def test_no_chunk_holds_a_record_mark():
    for payload in (b"WARC/1.1" * 9, b"", b"abc" * 30):
        parts = cut_payload(payload, 20)
        assert b"".join(parts) == payload and all(len(p) <= 20 and b"WARC/1.1" not in bytes(p) for p in parts)


@pytest.fixture(scope="module")
def tree():
    return tree_from_pages(LABELLED_PAGES)


def test_main_text_leaves_out_what_surrounds_an_article(spark, tree):
    long = "word " * 40
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body class=home><header>Site {long}</header>
    <nav><a href="/">Home</a></nav><!-- <p>no</p> --><div class="ad">Buy {long}</div>
    <article><h1>A &amp; B</h1><p><b>First</b>\n  line<br>two&nbsp;x<p>Yes.</p><script>"</p>"</script><form>mail {long}</form></article>
    <div id="comments"><p>I think {long}</p></div><aside>{long}</aside><footer>&copy; {long}"""
    assert main_text(page, tree) == "A & B\n\nFirst line two x\n\nYes."
    rows = [(1, None, page, "x"), (2, "u", None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (4, "u", "<p", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(got) == 5 and all(r.text == "" for r in got if r.id != 1)


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "sidebar-layout", "page widget social"])
def test_an_article_is_found_in_a_wrapper_named_like_its_surroundings(tree, wrapper):
    long = "word " * 40
    article = f"<article><h1>Title</h1><p>{long}</p><p>Short.</p><div class=share>Share {long}</div></article>"
    comments = f"<section id=comments><article class=comment><p>I think {long}</p></article></section>"
    for inner in (article, f"<main>{article}</main>"):
        page = f'<nav><a href=x>Home</a></nav><div class="{wrapper}">{inner}{comments}<div class=sidebar>{long}</div></div>'
        assert main_text(page, tree) == f"Title\n\n{long.strip()}\n\nShort."


def test_pages_without_article_tags_keep_headings_and_lists(tree):
    page = """<div><a href=x>Front page</a> <a href=x>Contact</a></div><div id=content class=with-sidebar><h1>Mending nets</h1>
    <p>It takes patience.</p><p>The fishermen of the bay sit on the quay from noon until the light is gone, each with a wooden needle.</p>
    <h2>Tools</h2><ul><li>Needle</li><li>Strong twine</li></ul><p>That is all.</p></div>
    <ul><li><a href=x>Older</a></li><li><a href=x>Newer texts</a></li></ul><div class=footer><p>All rights reserved.</p></div>"""
    assert [part.split()[0] for part in main_text(page, tree).split("\n\n")] == ["Mending", "It", "The", "Tools", "Needle", "Strong", "That"]


def test_links_that_are_article_text_stay(tree):
    page = (
        "<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><article><h1>On boats</h1><p>They float.</p>"
        "<p><a href=z>How they are built</a></p><ul><li><a href=a>Source one</a></li><li><a href=b>Source two of the list</a></li></ul>"
        "</article><footer><a href=x>About us</a></footer>"
    )
    assert main_text(page, tree) == "On boats\n\nThey float.\n\nHow they are built\n\nSource one\n\nSource two of the list"


def test_blocks_count_links():
    blocks = text_blocks("<ul><li><a href=x>one two</a> three</li></ul>plain")
    assert [(b.text, b.words, b.linked) for b in blocks] == [("one two three", 3, 2), ("plain", 1, 0)]


def test_classifier_finds_held_out_insults(spark):
    # Made-up texts: toxic ones hold three invented insults among ordinary words.
    rng = random.Random(2)
    usual, insults = [f"w{i}" for i in range(400)], ["blorg", "snarf", "grumpf", "zwick"]

    def text(toxic: int) -> str:
        words = rng.choices(usual, k=rng.randint(30, 200)) + (rng.choices(insults, k=3) if toxic else [])
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), i % 3 == 0) for i in range(900)]
    table = spark.createDataFrame([(i, t, int(y)) for i, t, y in rows], "doc_id long, text string, toxic int")
    model = train_toxicity(*labelled_sample(table.drop("toxic"), table.where("doc_id < 600").drop("text"), 200), steps=80)
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "x " * 30000)], "doc_id long, text string")
    scores = {r.id: r.score for r in score_toxicity(table.drop("toxic").unionByName(odd), model).collect()}
    right = [(scores[i] >= 0.5) == y for i, _, y in rows if i >= 600]
    assert np.mean(right) > 0.95 and all(0 <= s < 0.5 for i, s in scores.items() if i >= 1000)


def test_classifier_without_both_labels_scores_alike():
    texts = [hashed_words(b"a b c")] * 3
    assert len(set(train_toxicity(texts, np.zeros(3)).scores(texts))) == 1
