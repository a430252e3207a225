import hashlib
import json
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rxcost.llm.alignment import align_tokenizers
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_alphabet():
    """The characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def brute_force(texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    one, alphabet = Tokenizer.from_file(path), byte_alphabet()
    one.encode_special_tokens = True
    with open(path) as file:
        names = {i: name for name, i in json.load(file)["model"]["vocab"].items()}
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    found, counts = [], Counter()
    for text in texts:
        sides, links, groups = [], [], []
        if text:
            a = [(i, bytes(alphabet[c] for c in names[i])) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [
                (i, bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode())
                for i, p in ((i, other.id_to_piece(i)) for i in other.encode(text))
            ]
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b)):
                for side in (a, b):
                    at, spans = 0, []
                    for i, token in side:
                        spans.append((i, at, at + len(token)))
                        at += len(token)
                    sides.append(spans)
                links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e]
                start = 0
                for end in sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]}):
                    groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in sides))
                    start = end
        counts.update(links)
        found.append((*map(len, sides or [[], []]), len(groups), links, groups))
    top = {}
    for (_, j), n in counts.items():
        top[j] = max(n, top.get(j, 0))
    return [
        (
            a, b, groups, len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(names).encode()).hexdigest() if links else "",
        )
        for a, b, groups, links, names in found
    ]


def test_equals_brute_force(spark):
    rng = random.Random(5)
    parts = ["the ", "token", "izer ", "é", "  ", "\n", "\t", "12", "漢", "\U0001f600", "aa", "<s>", "<|endoftext|>", "Über", ".", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "same text", "same text", "x" * 2000]
    expected = brute_force(texts)
    docs = documents(spark, texts).repartition(4)
    for shared in (1 << 21, 40, 0):
        rows = sorted(align_tokenizers(docs, shared_pairs=shared).collect())
        assert [tuple(r)[1:] for r in rows] == expected
    assert expected[-4][:4] == (0, 0, 0, 0)  # the text holds the sign that stands for a space


def test_repeated_ids_and_empty_table(spark):
    rows = align_tokenizers(documents(spark, ["one", "two", None], ids=[1, 1, None])).collect()
    assert len(rows) == 3 and all(r["n_best"] == r["n_links"] for r in rows)
    assert align_tokenizers(documents(spark, [])).count() == 0
