import random

import pytest

from rxcost.llm.mixing import apportion, count_words, mix_sources, mixed_documents, source_targets
from tests.llm.rows import documents


def level_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, stop at the caps, share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 6)) for s in [None, "", "Z", "a", "é", "\U0001f600", "\uffee", "b", "c"]} | {"0": 0}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = level_targets(sizes)
    assert {r["source"]: pytest.approx(r["target"], rel=1e-9) for r in rows} == want


def highest_quotients(claims, most, blocks):
    won = dict.fromkeys(claims, 0)
    for _ in range(blocks):
        open_lines = [k for k in claims if won[k] < most[k]]
        if open_lines:
            won[min(open_lines, key=lambda k: (-claims[k] / (2 * won[k] + 1), k))] += 1
    return won


@pytest.mark.parametrize("seed", range(4))
def test_quotas_are_those_of_highest_quotients(spark, seed):
    rng = random.Random(seed)
    claims = {f"s{i:02}": rng.choice([0.2, 0.5, 1.0, rng.uniform(0, 40), rng.uniform(0, 900)]) for i in range(14)}
    most = dict.fromkeys(claims, 10_000)
    rows = spark.createDataFrame([(0, k, v, most[k]) for k, v in claims.items()], "shard int, line string, claim double, most long")
    got = {r["line"]: r["quota"] for r in apportion(rows).collect()}
    assert got == highest_quotients(claims, most, round(sum(claims.values())))


def test_mix_meets_targets_and_never_repeats_too_often(spark):
    rng = random.Random(5)
    texts = [" ".join(["w"] * int(10 ** rng.uniform(0, 3))) for _ in range(400)] + [None, "", " \n"]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources).withColumn("size", count_words("text"))
    rows = mix_sources(docs, shard_docs=100).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = r["source"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["mix_taken"]
        target[s] = r["mix_target"]
        assert 0 <= r["mix_taken"] <= 3 * r["size"]
    assert target == pytest.approx(level_targets(sizes))
    assert taken == pytest.approx(target, rel=0.02)
    again = mix_sources(docs.repartition(7), shard_docs=100).collect()
    assert sorted((r["doc_id"], r["mix_taken"]) for r in rows) == sorted((r["doc_id"], r["mix_taken"]) for r in again)


def test_taken_words_become_documents(spark):
    rng = random.Random(6)
    texts = ["  ".join(f"{i}w{j}" for j in range(rng.randint(0, 90))) + "\n" for i in range(60)]
    docs = documents(spark, texts, sources=[rng.choice("abc") for _ in texts])
    mixed = mixed_documents(docs)
    assert mixed.schema.names == docs.schema.names
    words = {}
    for r in mixed.collect():
        assert r["text"] in texts[r["doc_id"] - 1] and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    plan = mix_sources(docs.withColumn("size", count_words("text"))).collect()
    assert words == {r["doc_id"]: r["mix_taken"] for r in plan if r["mix_taken"]}


def test_tables_without_words(spark):
    assert mixed_documents(documents(spark, [])).count() == 0
    docs = documents(spark, [None, ""], sources=["a", None]).withColumn("size", count_words("text"))
    assert [r["mix_taken"] for r in mix_sources(docs).collect()] == [0, 0]


def test_small_sources_meet_their_targets_within_a_block(spark):
    sizes = [(i, f"s{i % 2000:04}", 5 + i * 7919 % 30) for i in range(20_000)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    taken, target = {}, {}
    for r in mix_sources(docs).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + r["mix_taken"]
        target[r["source"]] = r["mix_target"]
    assert len(target) == 2000 and max(abs(taken[s] - target[s]) for s in target) <= 16
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.01)
