"""Repeated lines against plain Python over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations, count

import numpy as np
import pytest

from vintagestar.llm import lines, tables
from vintagestar.llm.tables import passing, saved


def shingle_set(line: str) -> set[str]:
    return {line[k : k + lines.SHINGLE_CHARS] for k in range(max(len(line) - lines.SHINGLE_CHARS + 1, 1))}


def jaccard(x: str, y: str) -> float:
    x, y = shingle_set(x), shingle_set(y)
    return len(x & y) / len(x | y)


def variants(n: int) -> list[str]:
    """Sentences of random words, each with copies that differ in a few characters."""
    source = random.Random(7)
    words = ["".join(source.choices("abcdefghij", k=source.randint(2, 9))) for _ in range(300)]
    found = []
    for _ in range(n):
        line = " ".join(source.choices(words, k=source.randint(6, 40)))
        found.append(line)
        for _ in range(source.randint(0, 3)):
            copy = list(line)
            for _ in range(source.randint(1, 4)):
                copy[source.randrange(len(copy))] = source.choice("xyz")
            found.append("".join(copy))
    return found


def test_similarities_equal_those_of_sets():
    x = ["", "abc", "abcdefgh", "日本語の文章です", "🙂🙂🙂🙂🙂🙂", "aaaaaaaaaa", "same line of text"]
    y = ["", "abd", "abcdefgx", "日本語の文章でも", "🙂🙂🙂🙂🙂", "aaaaa", "same line of text"]
    expected = [jaccard(a, b) for a, b in zip(x, y, strict=True)]
    assert np.allclose(lines.similarities(x, y), expected)


def test_repeated_lines_equal_classes_over_all_pairs(spark):
    texts = variants(120)
    random.Random(1).shuffle(texts)
    found = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    removed = {r["doc_id"] for r in found.collect()}

    first = list(range(len(texts)))

    def root(k: int) -> int:
        while first[k] != k:
            k = first[k]
        return k

    for a, b in combinations(range(len(texts)), 2):
        if jaccard(texts[a], texts[b]) >= lines.SIMILARITY:
            x, y = sorted((root(a), root(b)))
            first[y] = x
    expected = {k for k in range(len(texts)) if root(k) != k}
    assert len(expected) > 50
    assert removed <= expected
    assert len(removed) >= 0.97 * len(expected)


def test_bands_bring_alike_lines_together_and_hardly_others():
    texts = variants(150)
    keys = lines.band_keys(lines.signatures(texts).astype(np.uint64))
    alike, unlike = [], []
    for a, b in combinations(range(len(texts)), 2):
        similarity = jaccard(texts[a], texts[b])
        met = bool((keys[a] == keys[b]).any())
        if similarity >= lines.SIMILARITY:
            alike.append(met)
        elif similarity < 0.4:
            unlike.append(met)
    assert len(alike) > 50 and np.mean(alike) >= 0.97
    assert len(unlike) > 50_000 and sum(unlike) <= 1


@pytest.fixture
def written(tmp_path, monkeypatch):
    """A function that names the tables written in a test that are still there."""
    numbers = count()
    monkeypatch.setattr(tables, "fresh_folder", lambda spark, purpose: f"{tmp_path}/{purpose}-{next(numbers)}")
    return lambda: {path.parent.name.rsplit("-", 1)[0] for path in tmp_path.rglob("*.parquet")}


def test_only_the_places_of_lines_stay_on_the_shared_disk(spark, written):
    docs = spark.createDataFrame(list(enumerate(variants(30))), "doc_id bigint, text string")
    found = lines.repeated_lines(docs)
    assert written() == {"places"}
    assert found.count() > 0


def test_a_table_that_outlives_a_block_goes_with_the_block_around_it(spark, written):
    with passing(spark, "outer"):
        with passing(spark, "inner"):
            numbers = saved(spark.range(5), "numbers")
            doubled = saved(numbers.selectExpr("id * 2 id"), "doubled", outlives=True)
        assert sorted(r["id"] for r in doubled.collect()) == [0, 2, 4, 6, 8]
        assert written() == {"doubled"}
    assert written() == set()
