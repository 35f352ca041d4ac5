"""Held-out accuracy of the trained models, on made-up texts and pages."""

import random
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import language_model, toxicity
from kestrel.llm.html_text import Tree, main_texts, parse, pass_messages, train_pages
from kestrel.llm.labelled_pages import labelled_pages
from kestrel.llm.url_filter import judge_urls

SENTENCE = "Words of the story go here, and they are long enough to be read. "


def test_toxicity_on_held_out_texts():
    """One insult among many words decides, also with an ending that training never had."""
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(400)]

    def text(toxic, endings):
        own = ["the", "of", *(rng.choice(plain) for _ in range(rng.randrange(20, 200)))]
        if toxic:
            own.insert(rng.randrange(len(own)), rng.choice(["blockhead", "nitwit"]) + rng.choice(endings))
        return " ".join(own)

    labels = np.array([i % 4 == 0 for i in range(800)])
    model = toxicity.fit(pa.array([text(t, ["", "s", "ish"]) for t in labels]), labels)
    scores = toxicity.Scorer(model).scores(pa.array([text(t, ["ery", "", "!"]) for t in labels]))
    assert ((scores >= toxicity.TOXIC_AT) == labels).mean() > 0.98


def test_main_text_of_a_page():
    model = train_pages(labelled_pages())
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- <p>no</p> -->"
        f"<div class='ad'>{SENTENCE}</div><article><h1>A &amp; B</h1><p>One <b>two\n three<br>{SENTENCE}<p>Four.</p>"
        f"<script>var t = '</p>';</script><aside>Buy now</aside></article><div class='comments'><p>{SENTENCE}</p></div><footer>&copy; x</footer>"
    )
    assert main_texts(model, [page, ""]) == [f"A & B\n\nOne two three {SENTENCE.strip()}\n\nFour.", ""]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>One <svg-icon name='x'></svg-icon>two.</p><p>Three.</p>", ["One two.", "Three."]),
        ("<video-player></video-player><button-group></button-group><p>One.</p>", ["One."]),
        ("<p>One <svg width='1'/>two.</p><p>Three.</p>", ["One two.", "Three."]),
        ("<p>One <svg><title/><style/><path d=''/></svg>two.</p>", ["One two."]),
        ("<p>One. <button>Share</p><p>Two.</p><p><button>Send</button>Three.</p>", ["One.", "Two.", "Three."]),
        ("<p>One.</p><div><select><option>A<option>B</div><p>Two.</p>", ["One.", "Two."]),
        ("<p>One.</p><object data=x><param name=y><p>Two.</p>", ["One.", "Two."]),
        ("<p>One.</p><object>no <object>no</object> no</object><p>Two.</p>", ["One.", "Two."]),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", ["So x=2 holds."]),
        ("<p>One.</p><script>'<p>no</p>'</script ><p>Two.</p><style>p {} <p>no</p>", ["One.", "Two."]),
    ],
)
def test_only_hidden_elements_are_left_out(markup, text):
    assert [block for _, block in parse(markup, Tree())] == text


NIGHT = "The river rose again last night, and the town waited for the morning."


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<p>One <img alt="5" wide"> two.</p><p>Three.</p><p class="x">Four.</p>', "One two.\n\nThree.\n\nFour."),
        ('<p>One <a href=foo">two</a> three.</p><p title=">">Four.</p>', "One two three.\n\nFour."),
        (f'<p>{NIGHT}</p><p class="share-price">Shares fell.</p><h2 id="ad-history">Adverts</h2><p>End.</p>', f"{NIGHT}\n\nShares fell.\n\nAdverts\n\nEnd."),
    ],
)
def test_stray_quotes_and_misleading_names_lose_no_text(markup, text):
    assert main_texts(train_pages(labelled_pages()), [f"<article>{markup}</article>"]) == [text]


def test_marginals_equal_the_sum_over_all_states():
    random = np.random.default_rng(8)
    for size in range(1, 8):
        parents = [-1, *(int(random.integers(0, i)) for i in range(1, size))]
        depths = [0]
        for parent in parents[1:]:
            depths.append(depths[parent] + 1)
        odds, pairs = random.normal(0, 2, size), random.normal(0, 1, (2, 2))
        total, content = 0.0, np.zeros(size)
        for states in product((0, 1), repeat=size):
            weight = np.exp(odds @ states + sum(pairs[states[parents[i]], states[i]] for i in range(1, size)))
            total, content = total + weight, content + weight * np.array(states)
        assert np.allclose(pass_messages(Tree(parents=parents, depths=depths), odds, pairs)[0], content / total)


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<!x ", "<p><a ='"])
def test_tags_without_an_end_are_read_in_linear_time(piece):
    start = time.perf_counter()
    parse(piece * 100_000, Tree())
    assert time.perf_counter() - start < 10


def test_broken_markup_is_read_in_linear_time():
    for part in ("<", "<a '", "<!-- ", "<script>", '<p "', "</x", "<button>", "<svg>", "<svg><script/>", "<p><object>"):
        parse(part * 20_000, Tree())


def test_trust_and_distrust_follow_links(spark):
    pages = [
        (1, "https://good.org/a", '<a href="https://friend.com/x">'),
        (2, "http://friend.com/", "<a href=//Other.com>"),
        (3, "http://spam.com/q", '<a class=x href="http://bad.net/1">'),
        (4, "http://sub.BAD.net/?q", None),
        (5, "http://bad.net/ok/1", ""),
        (6, "http://bad.net/1", ""),
        (7, "http://bad.net/2", ""),
    ]
    rules = {"bad.net/": "block", "bad.net/ok/": "allow", "good.org/": "allow"}
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).orderBy("page_id").collect()
    assert [row["verdict"] for row in rows] == ["allow", "allow", "block", "block", "allow", "block", "block"]
    assert [row["rule"] for row in rows] == ["good.org/", None, None, "bad.net/", "bad.net/ok/", "bad.net/", "bad.net/"]
    assert rows[1]["trust"] > 0 and rows[2]["distrust"] > 0


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">') for i in range(28)]
    rows = judge_urls(spark.createDataFrame(pages + [(28, "http://h28.com/", "")], "page_id long, url string, html string"), {"h28.com/": "block"})
    assert {row["verdict"] for row in rows.collect()} == {"block"}


@pytest.mark.parametrize("high", [1, 5, 1 << 20])
def test_saved_keys_are_found_again(tmp_path, high):
    """Keys that share high halves are stored by their low ones; scattered keys are stored whole."""
    rng = np.random.default_rng(high)
    keys = np.unique(rng.integers(3 << 32, (3 + high) << 32, 5000, dtype=np.uint64))
    folder = str(tmp_path)
    language_model._save_keys(folder, "keys", keys)
    assert (language_model._load_keys(folder, "keys") == keys).all()
    assert (language_model._search(folder, "keys", keys) == np.arange(len(keys))).all()
    others = np.setdiff1d(np.concatenate([keys + np.uint64(1), keys + (np.uint64(1) << np.uint64(32)), np.array([0, 2**64 - 1], np.uint64)]), keys)
    assert (language_model._search(folder, "keys", others) == language_model.UNKNOWN).all()


@pytest.mark.parametrize("half", [1, 4, 32])
def test_scattered_pairs_come_back(half):
    top = (1 << 2 * half) - 1
    pairs = np.unique(np.array([min(i * 0x9E3779B97F4A7C1 + i, top) for i in range(40)] + [0, 1, top], np.uint64))
    scattered = language_model._scatter(pairs, half)
    assert len(np.unique(scattered)) == len(pairs) and int(scattered.max()) <= top
    assert (language_model._gather(scattered, half) == pairs).all()
