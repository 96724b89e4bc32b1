"""Outlines of sets, which spare comparisons in crowded buckets. All sets are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from vintagestar.llm import linking

WORDS = 8


def crowd(n: int) -> list[list[int]]:
    """Sets that have 70 of 100 elements in common, each followed by one that differs from it in 5."""
    source = random.Random(5)
    common = [source.getrandbits(32) for _ in range(70)]
    found = []
    for _ in range(n):
        own = [source.getrandbits(32) for _ in range(30)]
        found += [common + own, common + own[5:] + [source.getrandbits(32) for _ in range(5)]]
    return found


def outlines_of(spark, sets: list[list[int]]) -> linking.Outlines:
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    parity = linking.parities(np.concatenate(sets), first, WORDS)
    rows = [(k, len(s), p.tolist()) for k, (s, p) in enumerate(zip(sets, parity, strict=True))]
    return linking.Outlines(spark.createDataFrame(rows, "node bigint, size int, parity array<bigint>"), WORDS, 0.8)


def test_outlines_never_tell_similar_sets_apart(spark):
    source = random.Random(6)
    sets = [[source.getrandbits(32) for _ in range(n)] for n in (1, 9, 90, 900, 9000)]
    sets += [s[len(s) // 9 :] for s in sets] + [s + [source.getrandbits(32) for _ in range(len(s) // 5)] for s in sets]
    outlines = outlines_of(spark, sets)
    x, y = outlines.rows.alias("x"), outlines.rows.alias("y")
    met = {tuple(r) for r in x.join(y, outlines.may_match("x", "y")).select("x.node", "y.node").collect()}
    pairs = {(a, b) for a, s in enumerate(sets) for b, t in enumerate(sets) if len({*s} & {*t}) >= 0.8 * len({*s} | {*t})}
    assert len(pairs) > 30 and pairs <= met


def test_a_crowded_bucket_of_unlike_sets_costs_few_comparisons(spark):
    sets = crowd(150)
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs.where("a div 2 = b div 2")

    buckets = spark.range(len(sets)).selectExpr("1L bucket", "id node")
    roots = {r["node"]: r["root"] for r in linking.classes(buckets, similar, outlines_of(spark, sets)).collect()}
    assert len(roots) == len(sets) and all(roots[k] == roots[k + 1] for k in range(0, len(sets), 2))
    assert len(set(roots.values())) == 150
    assert sum(compared) < 2 * len(sets)
