"""Whitened embeddings against exact arithmetic on small vectors made up for the tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tillgate.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, place int"


def test_square_sums_are_exact():
    rnd = random.Random(1)
    for bound in (5, 1 << 30, 1 << 48, 1 << 60):
        v = np.array([[rnd.randint(-bound, bound) for _ in range(7)] for _ in range(50)], dtype="int64")
        exact = [[int(c) ** 2 for c in row] for row in v]
        assert whitening.square_sums(v, 1).tolist() == [sum(r) for r in exact]
        assert whitening.square_sums(v, 0).tolist() == [sum(c) for c in zip(*exact)]


def test_whitening_equals_exact_covariance(spark):
    rnd = random.Random(2)
    base = [[rnd.gauss(0, 1 + i) for i in range(6)] for _ in range(200)]
    base = [[v[0], v[1] + v[0], *v[2:]] for v in base]
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6, [1.0, 2.0]]
    rows = [(i % 230, v, "x", 1) for i, v in enumerate(base + base[:40] + odd)] + [(None, base[0], None, None)]
    got = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == 4 * 241

    whole = [tuple(math.floor(256 * float(np.float32(c))) for c in v) for v in base]
    distinct = sorted(set(whole))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    v = np.array([[float(sum((Fraction(x[i]) - Fraction(sums[i], n)) * (Fraction(x[j]) - Fraction(sums[j], n)) for x in distinct) / n)
                   for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(v)
    for r in got:
        if r.vec_id is None or r.vec_id >= 200:
            continue
        x = whole[r.vec_id]
        assert r.n == n and r.identity_error < 1e-9
        assert int(r.deviation) in {sum((n * a - s) ** 2 for a, s in zip(w, sums)) for w in (x, whole[(r.vec_id + 230) % 200])}
        e = values[-r.component]
        assert r.explained == pytest.approx(e / np.trace(v), rel=1e-9)
    firsts = {r.vec_id: r.whitened for r in got if r.component == 1 and r.vec_id is not None and 40 <= r.vec_id < 200}
    want = {i: float((np.array(whole[i]) - np.array(sums) / n) @ vectors[:, -1] / math.sqrt(values[-1])) for i in firsts}
    sign = math.copysign(1, firsts[40] * want[40])
    assert all(firsts[i] == pytest.approx(sign * want[i], abs=1e-9) for i in firsts)


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)], SCHEMA)
    got = whitening.whiten_embeddings(same).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in got] == [(1, 0, None, None, 0.0)] * 4
    assert whitening.whiten_embeddings(same.limit(0)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
