import random
import re
from collections import Counter

import numpy as np

from rxcost.llm import phrases
from rxcost.llm.phrases import Layout, collocations
from tests.llm.rows import documents


def brute_force(rows, min_count, top=2000):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    gone = {
        (p[0], *p[i : i + n])
        for p, f in frequent.items()
        for n in range(2, len(p) - 1)
        for i in range(1, len(p) - n + 1)
        if 100 * f >= 80 * frequent[(p[0], *p[i : i + n])]
    }
    out = {}
    for p, a in frequent.items():
        if p not in gone:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    monkeypatch.setattr(phrases, "MERGE_BITS", 3)  # several rounds of merging
    rng = random.Random(1)
    parts = ["New", "york", "city", "hall", "the", "é", " ", "of.", "a,b", "\x1c", "x\n", "\t", "Straße", "w!"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + ["new york city hall is"] * 40
    texts += [None, "", " \t\n", "la la " * 3000, "one"]
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    docs = documents(spark, texts, ids=[7] * len(texts), langs=langs).repartition(5)
    for min_count, top in ((5, 2000), (30, 20)):
        found = {tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect()}
        assert found == brute_force(zip(langs, texts), min_count, top) and found


def test_entries_give_their_phrases_back():
    rng = np.random.default_rng(2)
    for word_bits, quotient_bits in ((16, 3), (17, 9), (31, 27)):
        layout = Layout(word_bits, quotient_bits)
        words = rng.integers(1, 1 << min(word_bits, 31), (1000, 4)).astype(np.int32)
        left, right = layout.permute(words)
        quotient = left >> np.uint64(layout.half - quotient_bits)
        packed = layout.pack(left, right, np.arange(1000, dtype=np.uint64))
        for i in range(0, 1000, 37):
            one, other, count = layout.unpack(int(quotient[i]), packed[i : i + 1])
            assert (layout.restore(one, other) == words[i]).all() and count[0] == i


def test_nothing_frequent_and_empty_table(spark):
    assert collocations(documents(spark, ["one two three", None])).count() == 0
    assert collocations(documents(spark, [])).count() == 0
