"""Labelled web pages to learn extraction from: made-up layouts whose main text is marked.

Every element that carries the attribute ``data-main`` belongs to the main text with all it holds. Pages
from elsewhere can be marked in the same way and used instead. Words are invented; only layout, lengths
and punctuation carry over to real pages.
"""

from __future__ import annotations

import random
import re

MARK = "data-main"

# Names that page authors give to the regions around an article, by region.
REGIONS = {
    "menu": "menu nav navbar navigation topnav breadcrumb breadcrumbs tabs toolbar pagination pager",
    "header": "header masthead topbar branding logo tagline",
    "footer": "footer bottom copyright legal colophon imprint disclaimer",
    "sidebar": "sidebar side widget related recommended popular trending recent rail archive tags teaser",
    "notice": "cookie cookies consent notice gdpr privacy alert popup modal overlay newsletter subscribe announcement "
    "warning message paywall",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner affiliate commercial offer",
    "form": "form search login signup register contact poll survey",
    "comments": "comment comments reply replies discussion responses disqus feedback thread reader respond",
    "share": "share sharing social follow like print",
}
CONTENT = "article content post entry story main text body page blog news"
# Names that say nothing about what an element holds.
NEUTRAL = "inner wrapper container row col block section box area list item group left right top first last clearfix"

# What such regions say in short texts, parted by bars.
CUES = (
    "subscribe to our newsletter|join our mailing list|this site uses cookies|accept all cookies|manage your consent|"
    "all rights reserved|copyright|privacy policy|terms of use|imprint|contact us|about us|sitemap|powered by|"
    "sign up|log in|login|register|forgot password|search|submit|advertisement|sponsored|buy now|limited offer|shop|"
    "related articles|most popular|trending|recommended|read more|latest news|leave a comment|reply|share this|follow us|print"
)

_TAGS = {
    "menu": ["nav", "nav", "div", "ul"],
    "header": ["header", "header", "div"],
    "footer": ["footer", "footer", "div"],
    "sidebar": ["aside", "aside", "div", "section"],
    "form": ["form", "form", "div"],
    "comments": ["section", "div", "div", "ol", "aside"],
}
_SYLLABLES = "an be ca der en fi ga ho in ka lo mi no or pa qu re si ta un ve wi".split()


def _words(rng: random.Random, count: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]
    text = " ".join(w + ("," if rng.random() < 0.06 else "") for w in words)
    return text[:1].upper() + text[1:]


def _prose(rng: random.Random, longest: int = 6) -> str:
    return " ".join(_words(rng, rng.randint(1, 18)) + rng.choice("....!?") for _ in range(rng.randint(1, longest)))


def _said(rng: random.Random, text: str) -> str:
    """The text, or in its place or before it what regions around an article often say."""
    kind = rng.random()
    cue = rng.choice(CUES.split("|")).capitalize()
    return text if kind < 0.5 else f"{cue} {_words(rng, 2).lower()}" if kind < 0.75 else f"{cue}. {text}"


def _name(rng: random.Random, words: str, neutral: float = 0.4) -> str:
    name = [rng.choice(words.split())]
    if rng.random() < neutral:
        name.insert(rng.randint(0, 1), rng.choice(f"{NEUTRAL} site page content".split()))
    return rng.choice(["-", "_", " ", "-"]).join(name)


def _region(rng: random.Random, kind: str) -> str:
    tag = rng.choice(_TAGS.get(kind, ["div", "div", "section", "p"]))
    attribute = rng.choice(["class", "class", "id"])
    own = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6
    named = "" if own else f' {attribute}="{_name(rng, REGIONS[kind])}"'
    links = "".join(f'<li><a href="/{i}">{_said(rng, _words(rng, rng.randint(1, 5)))}</a></li>' for i in range(rng.randint(2, 7)))
    if tag == "p":
        return f"<p{named}>{_said(rng, _prose(rng))}</p>"
    if tag == "ul":
        return f"<ul{named}>{links}</ul>"
    if kind == "menu":
        bare = re.sub("</?li>", rng.choice(["", " "]), links)
        return f"<{tag}{named}>{rng.choice([f'<ul>{links}</ul>', links, bare])}</{tag}>"
    if kind == "comments":
        inner = rng.choice(["p", "div", "article", "li"])
        said = "".join(
            f"<{inner}>{rng.choice(['', '<b>%s</b> ' % _words(rng, 2), '<h4>%s</h4>' % _words(rng, 2)])}"
            f"<p>{_prose(rng)}</p></{inner}>"
            for _ in range(rng.randint(1, 5))
        )
        return f"<{tag}{named}>{rng.choice(['', '<h3>%s</h3>' % _words(rng, 2)])}{said}</{tag}>"
    if kind == "form":
        return (
            f"<{tag}{named}><label>{_words(rng, 2)}</label><input name=q>"
            f"{rng.choice(['', '<p>%s</p>' % _prose(rng)])}<button>{_words(rng, 1)}</button></{tag}>"
        )
    parts = [f"<p>{_said(rng, _prose(rng))}</p>", _said(rng, _prose(rng)), f"<ul>{links}</ul>", f"<h3>{_words(rng, 3)}</h3><p>{_prose(rng)}</p>"]
    if kind == "footer":
        mark = rng.choice(["&copy;", "&copy;", "(c) 2020", "Copyright"])
        parts += [f"{mark} {_words(rng, 2)} &middot; {_prose(rng, 2)}", f"{mark} {_words(rng, 2)}"] * 2
    if kind == "header":
        parts += [f"<h1>{_words(rng, 3)}</h1><p>{_words(rng, 5)}</p>", f"<a href=/>{_words(rng, 2)}</a>"]
    return f"<{tag}{named}>{''.join(rng.sample(parts, rng.randint(1, 2)))}</{tag}>"


def _main_block(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.66:
        text = _prose(rng, 8)
        inline = rng.random()
        if inline < 0.15:
            text = f"<b>{text}<br>" if rng.random() < 0.5 else f"<b>{text}</b> {_prose(rng, 2)}"
        elif inline < 0.3:
            text += f' <a href="/x">{_words(rng, 3)}</a> {_words(rng, 4)}.'
        return f"<p {MARK}>{text}" + ("</p>" if rng.random() < 0.8 else "")
    if kind < 0.76:
        return f"<h{(n := rng.randint(2, 4))} {MARK}>{_words(rng, rng.randint(1, 7))}</h{n}>"
    if kind < 0.84:
        items = "".join(f"<li>{_words(rng, rng.randint(1, 12))}</li>" for _ in range(rng.randint(2, 5)))
        return f"<{(t := rng.choice(['ul', 'ol']))} {MARK}>{items}</{t}>"
    if kind < 0.89:
        return f"<blockquote {MARK}><p>{_prose(rng)}</p></blockquote>"
    if kind < 0.93:
        cells = "".join(f"<td>{_words(rng, rng.randint(1, 3))}</td>" for _ in range(3))
        return f"<table {MARK}><tr>{cells}</tr><tr>{cells}</tr></table>"
    if kind < 0.96:
        return f"<pre {MARK}>{_words(rng, 9)}</pre>"
    return f"<div {MARK}>{_prose(rng)}</div>"


def labelled_page(rng: random.Random) -> str:
    """One page: an article with regions before, after and sometimes inside it; now and then bare text alone."""
    if rng.random() < 0.06:
        bare = rng.choice([_prose(rng), _words(rng, rng.randint(1, 6)), f"<p>{_prose(rng)}"])
        return f"<body {MARK}>{bare}</body>"
    before = [_region(rng, k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [
        _region(rng, k)
        for k in ("share", "comments", "sidebar", "advert", "form", "notice", "menu", "footer")
        if rng.random() < (0.8 if k == "footer" else 0.35)
    ]
    rng.shuffle(before)
    blocks = [f"<h1 {MARK}>{_words(rng, rng.randint(1, 9))}</h1>"] if rng.random() < 0.85 else []
    blocks += [_main_block(rng) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 20]))]
    for kind in ("advert", "share", "comments", "sidebar", "form", "notice", "footer"):
        if rng.random() < 0.2:
            at = len(blocks) if kind in ("comments", "footer") else rng.randint(1, len(blocks))
            blocks.insert(at, _region(rng, kind))
    if rng.random() < 0.1 and len(blocks) > 4:
        half = len(blocks) // 2
        blocks = ["<section>", *blocks[:half], "</section><section>", *blocks[half:], "</section>"]
    inside = "".join(blocks)
    shape = rng.random()
    if shape < 0.4:
        inside = f"<article>{inside}</article>"
    elif shape < 0.55:
        inside = f"<{(t := rng.choice(['main', 'main', 'section']))}>{inside}</{t}>"
    elif shape < 0.75:
        inside = f'<div {rng.choice(["class", "id"])}="{_name(rng, CONTENT)}">{inside}</div>'
    if rng.random() < 0.3:
        inside = f'<div class="{_name(rng, NEUTRAL)}">{inside}{after.pop(0) if after else ""}</div>'
    return f"<html><head><title>{_words(rng, 4)}</title></head><body>{''.join(before)}{inside}{''.join(after)}</body></html>"


def without_names(page: str, rng: random.Random) -> str:
    """The page with meaningless class names and plain ``div`` elements, as style tools write it."""
    page = re.sub(r'<p( (?:class|id)="[^"]*")>([^<]*)</p>', r"<div\1>\2</div>", page)
    plain = re.sub(r"<(/?)(nav|header|footer|aside|article|main|section)\b", r"<\1div", page)
    return re.sub(r'(class|id)="[^"]*"', lambda _: f'class="x{rng.randrange(16**5):05x}"', plain)


def labelled_pages(count: int, seed: int, nameless: float = 0.0) -> list[str]:
    """Made-up pages, a share of them without telling names."""
    rng = random.Random(seed)
    pages = [labelled_page(rng) for _ in range(count)]
    return [without_names(page, rng) if rng.random() < nameless else page for page in pages]
