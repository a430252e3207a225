import random

import pytest
import xxhash

from rxcost.llm import simhash as simhash_module
from rxcost.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates, simhash
from tests.llm.rows import documents


def plain_simhash(text):
    """The definition, bit by bit."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    count = max(1, len(words) - 3)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(count)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > count)


@pytest.mark.parametrize(
    "text", [None, "", " \n", "one", "ÀB c D e", "a b c d", "a b c d e f g a b c d", "x\u00a0y z\x0bq r s", "w " * 70_000]
)
def test_fingerprint_follows_its_definition(text):
    assert simhash(text) == plain_simhash(text)


def components(prints, distance):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {frozenset(p for p in prints if label[p] == root) for root in set(label.values())}


@pytest.mark.parametrize("distance, block", [(1, 4096), (4, 4096), (4, 4), (7, 4)])
def test_links_match_brute_force(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash_module, "BLOCK", block)
    rng = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            prints.add(value)
            for bit in rng.sample(range(64), rng.randint(1, distance + 2)):
                value ^= 1 << bit
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    rows = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["component"], set()).add(signed[r["fingerprint"]])
    assert {frozenset(g) for g in groups.values()} == components(prints, distance)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randint(0, 999)}" for _ in range(600))
    texts = [long, long + " end", "other text of five words", None, "", long]
    docs = documents(spark, texts, ids=[7, 3, 4, 9, 8, 7])
    rows = {(r["id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert rows == {(7, 3), (3, 3), (4, 4), (9, 8), (8, 8)}
    kept = drop_near_duplicates(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 8]


def test_odd_ids_and_empty_table(spark):
    docs = documents(spark, ["a b", "c d", "c d"], ids=[None, None, 2])
    assert sorted((r["id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 2), (2, 2)]
    assert drop_near_duplicates(docs).count() == 2
    assert near_duplicates(documents(spark, [])).count() == 0
