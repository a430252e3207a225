import numpy as np
import pytest

from rxcost.llm import vectors as v

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute_force(rows, least=v.MIN_COSINE):
    def unit(x):
        if x is None or not x or any(c is None or not np.isfinite(c) for c in x) or not any(x):
            return None
        x = np.asarray(np.asarray(x, np.float32), np.float64)
        return x / np.linalg.norm(x)

    units = [unit(r[1]) for r in rows]
    links = {
        i: {
            j for j, b in enumerate(units)
            if j != i and a is not None and b is not None and len(a) == len(b)
            and rows[i][2] is not None and rows[i][2] == rows[j][2] and a @ b >= least
        }
        for i, a in enumerate(units)
    }
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[rows[i][0]] = (len(links[i]), min(rows[j][0] for j in seen))
    return out


def found(spark, rows):
    df = v.linked_vectors(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA))
    return {r["id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("block", [512, 8])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(v, "BLOCK", block)
    rng, rows = np.random.default_rng(1), []
    for size in [1] * 40 + [3, 9, 40, 90]:
        centre = rng.normal(size=32)
        for _ in range(size):
            rows.append((len(rows), (centre + rng.normal(size=32) * rng.choice([0, 0.02, 0.12, 0.2])).tolist(), len(rows) % 2))
    assert found(spark, rows) == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, x, 1) for i, x in enumerate(odd * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 1), (23, [2.0, 0.0], 1), (24, [2.0, 0.0], 2)]
    rows += [(25, [1.0, 0.0, 0.0], 1), (26, [1.0, 0.0], 1), (27, [3e38, 0.0], 1), (28, [1e-40, 0.0], 1)]
    assert found(spark, rows) == brute_force(rows)


def test_estimates_are_unbiased_and_bounded():
    rng, bits = np.random.default_rng(2), 256
    a = rng.normal(size=(1500, 64))
    b = a + rng.normal(size=a.shape) * 0.2
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    codes, factors = v.encode(a, bits)
    error = np.diag(v.estimates(codes, factors, b, bits)) - (a * b).sum(axis=1)
    assert abs(error.mean()) < 0.002
    assert (-error <= v.slack(factors, 64, 0.97)).all()


def test_empty_table(spark):
    assert found(spark, []) == {}
