import hashlib

import pytest
from pyspark.sql import functions as F

from rxcost.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.rows import documents

TEXTS = ["a b", "ab", "a  b", None, "", " \t\n", "AB", "ab", "x" * 200_000, "x" * 200_000 + " ", "a\u00a0b"]


def expected(ids, texts):
    """Group by the text without ASCII white space; the longest original stays, then the smallest id."""
    bare = [("" if t is None else t).translate({c: None for c in b" \t\n\x0b\x0c\r"}) for t in texts]
    out = {}
    for i, text in zip(ids, bare):
        group = [j for j, other in enumerate(bare) if other == text]
        best = min(group, key=lambda j: (-len(texts[j] or ""), ids[j]))
        out[i] = (ids[best], len(group), i == ids[best], hashlib.sha256(text.encode()).hexdigest())
    return out


def found(df):
    return {r["id"]: (r["keep_id"], r["group_size"], r["kept"], r["sha256"]) for r in df.collect()}


@pytest.mark.parametrize("content_hash", [None, lambda c: F.length(c).cast("string"), lambda c: F.lit("same")])
def test_groups_match_brute_force_even_when_hashes_collide(spark, content_hash):
    docs = documents(spark, TEXTS)
    options = {"content_hash": content_hash} if content_hash else {}
    assert found(exact_duplicates(docs, **options)) == expected(range(1, len(TEXTS) + 1), TEXTS)


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, ["same"] * 3 + ["other"] * 2, ids=[5, 5, 9, None, None])
    rows = exact_duplicates(docs).collect()
    assert sorted((r["sha256"][:4], r["kept"]) for r in rows if r["kept"]) == sorted(
        (hashlib.sha256(t).hexdigest()[:4], True) for t in (b"same", b"other")
    )
    kept = drop_exact_duplicates(docs).collect()
    assert sorted(r["text"] for r in kept) == ["other", "same"]


def test_kept_rows_keep_their_columns(spark):
    docs = documents(spark, TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(
        {v[0] for v in expected(range(1, len(TEXTS) + 1), TEXTS).values()}
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
