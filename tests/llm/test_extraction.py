import time

import numpy as np
import pytest

from rxcost.llm.extraction import ExtractionModel, _expected, default_model, extract_main_text, leaf_blocks, main_text, text_features
from rxcost.llm.page_samples import labelled_pages

# Pages made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<div class="cookie-notice"><p>This site uses cookies. Accept them all, please.</p></div>
<article><h1>A &amp; B</h1><p>First   text<br>goes &lt;on&gt;.<p>Second &#233; text, rather long.
<div class="ad">Buy this now, it is very good.</div><p>Third text.</p>
<section id="comments"><div class="comment"><p>Great article, I liked it.</p></div></section></article>
<form><label>Mail</label><button>Send</button></form><script>var a = "<p>no</p>";</script>
<aside><p>Read this too.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE, default_model()) == "A & B\n\nFirst text goes <on>.\n\nSecond é text, rather long.\n\nThird text."


ARTICLE = """<h1>A long day</h1><p>It was a long day at the harbour, and nobody had slept.</p>
<p>The boats came in late, one after another.<p>Nobody spoke."""
# Regions of made-up pages whose class names say nothing; the layouts aren't those of the training pages.
MENU = '<div class="q1x"><a href=/>Home</a><a href=/n>News</a><a href=/s>Sports</a></div>'
AFTER = '<div class="z7">Subscribe to our mailing list today</div><div class="w3"><span>(c) 2024 Site</span></div>'
NOTICE = '<div id="r4"><div>We use cookies to improve this site. <button>Accept all</button></div></div>'


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU}{ARTICLE}{AFTER}",
        f'{MENU}<div class="k9">{ARTICLE}</div>{AFTER}',
        f'{NOTICE}<div id="m"><div class="j2">{MENU}</div><div class="h5"><div>{ARTICLE}</div></div></div>{AFTER}',
    ],
)
def test_regions_without_telling_names(page):
    assert main_text(page, default_model()) == (
        "A long day\n\nIt was a long day at the harbour, and nobody had slept.\n\n"
        "The boats came in late, one after another.\n\nNobody spoke."
    )


@pytest.mark.parametrize(
    "tags",
    [
        "<center>" * 100_000 + "</unknown>" * 100_000,
        "<i><p>" + "<b>" * 100_000 + "</i>" * 100_000,
        "<tr>" * 100_000 + "<center>" * 100_000,
        "".join(f"<x{i}>" for i in range(100_000)),
    ],
    ids=["closing unknown tags", "closing outer tags", "open rows", "many tags"],
)
def test_deep_pages_take_linear_time(tags):
    began = time.process_time()
    assert [b.text for b in leaf_blocks(f"{tags}deep")] == ["deep"]
    assert time.process_time() - began < 30


def test_training_follows_the_likelihood():
    """Expected labels and pairs of labels equal those summed over all labellings."""
    rng = np.random.default_rng(1)
    scores, follows, begins = rng.normal(size=(5, 1)), rng.normal(size=(2, 2)), rng.normal(size=2)
    inside, moves, start = _expected(scores, np.ones((5, 1), bool), follows, begins)
    every = np.array([[n >> i & 1 for i in range(5)] for n in range(32)])
    weights = np.exp(every @ scores[:, 0] + begins[every[:, 0]] + follows[every[:, :-1], every[:, 1:]].sum(axis=1))
    weights /= weights.sum()
    assert inside[:, 0] == pytest.approx(weights @ every)
    assert start[1] == pytest.approx(weights @ every[:, 0])
    assert moves[0, 1] == pytest.approx(weights @ ((every[:, :-1] == 0) & (every[:, 1:] == 1)).sum(axis=1))


def test_accuracy_without_names():
    right = total = 0
    for page in labelled_pages(200, seed=78, nameless=1.0):
        blocks = leaf_blocks(page)
        right += sum(b.main == label for b, label in zip(blocks, default_model().decode(blocks)))
        total += len(blocks)
    assert right / total > 0.93


def test_accuracy_on_unseen_layouts():
    right = total = 0
    for page in labelled_pages(200, seed=77):
        blocks = leaf_blocks(page)
        right += sum(b.main == label for b, label in zip(blocks, default_model().decode(blocks)))
        total += len(blocks)
    assert right / total > 0.99


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(0)
    blocks = leaf_blocks("".join(f"<p>{'w ' * 2**i}</p>" for i in range(7)))
    for _ in range(50):
        weights = {f: float(rng.normal()) for b in blocks for f in text_features(b)}
        model = ExtractionModel(weights, rng.normal(size=(2, 2)).tolist(), rng.normal(size=2).tolist())

        def total(labels):
            scores = sum(model.score(b) for b, label in zip(blocks, labels) if label)
            return scores + model.begins[labels[0]] + sum(model.follows[a][b] for a, b in zip(labels, labels[1:]))

        every = [[n >> i & 1 for i in range(7)] for n in range(128)]
        assert total([int(x) for x in model.decode(blocks)]) == pytest.approx(max(map(total, every)))


def test_odd_pages(spark):
    odd = [None, "", "<", "plain text", "</p></div>", "<p>" * 3000 + "deep", "<p>" + "long " * 100_000, "<!-- only -->"]
    rows = spark.createDataFrame([(i, h, "own") for i, h in enumerate(odd)], "page_id long, html string, main_text string")
    texts = {r["page_id"]: r["main_text"] for r in extract_main_text(rows).collect()}
    assert texts[0] == texts[1] == texts[7] == "" and texts[3] == "plain text"
    assert texts[6] == ("long " * 100_000).strip()
    assert extract_main_text(rows.limit(0)).count() == 0
