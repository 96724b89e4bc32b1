"""The manifest, the mixing of sources and the whitening, compared with plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from vintagestar.llm import manifest, mixing, queries, whitening

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, witness string, size string, at int"


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def docs(spark):
    """A large source, a medium one and small ones; null and empty texts, repeated rows, a null source and id."""
    rng = random.Random(5)
    rows = []
    for k in range(700):
        source = "big" if k < 330 else "mid" if k < 600 else rng.choice(["é", "z", "Z", None, ""])
        words = rng.choice([0, 1, 5, 40, 300])
        text = None if k % 50 == 7 else " ".join(rng.choice(["One", "two", "drei\t", "четыре"]) for _ in range(words))
        rows.append((k * 3, text, None if k % 9 == 0 else "en", source, k, "mine", "mine", 1))
    rows += [rows[3], rows[3], (None, "No id", "en", "big", None, "mine", "mine", 1), (99_999, "word " * 9_000, "en", "alone", 5, "mine", "mine", 1)]
    return spark.createDataFrame(rows, DOCS)


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(r, text):
    values = [None if v is None else str(v) for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)]
    return _h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(nodes):
    """Root and, for every node, its siblings level by level."""
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [_h("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    proofs = []
    for at in range(len(levels[0]) if levels else 1):
        proof = []
        for level in levels:
            run = at // 16 * 16
            proof.append((level[run:at], level[at + 1 : run + 16]))
            at //= 16
        proofs.append(proof)
    return nodes[0], proofs


def test_manifest_equals_trees_built_in_plain_python(spark, docs, tmp_path):
    rows = docs.collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r, r["text"]), r))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        by_source[name].sort(key=lambda x: x[:3])
        trees[name] = _tree([x[2] for x in by_source[name]])
    root, upper = _tree([trees[name][0] for name in names])
    expected = []
    for name, above in zip(names, upper):
        for (_, _, leaf, r), proof in zip(by_source[name], trees[name][1]):
            text = r["text"]
            if r["doc_id"] is not None and text is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            node = _leaf(r, text)
            for left, right in proof + above:
                node = _h("".join([*left, node, *right]))
            siblings = _h("".join("".join(left + right) for left, right in proof + above))
            expected.append((str(r["doc_id"]), leaf, trees[name][0], root, siblings, node, node == root))
    got = queries.proven_documents(spark, _folder(tmp_path, documents=docs)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)
    assert {r["verified"] for r in got} == {True, False}


def test_manifest_keeps_columns_and_takes_an_empty_table(spark, docs):
    leaves = docs.withColumn("leaf", manifest.row_digest(docs.doc_id))
    kept = [c for c in leaves.columns if c != "witness"]
    found = manifest.dataset_manifest(leaves)
    assert found.columns == [*kept, "witness", "subroot", "root"]
    assert sorted(map(str, found.select(*kept).collect())) == sorted(map(str, leaves.select(*kept).collect()))
    assert manifest.dataset_manifest(leaves.limit(0)).count() == 0


def test_mix_meets_the_targets_and_agrees_on_reruns(spark, docs, tmp_path):
    folder = _folder(tmp_path, documents=docs)
    rows = queries.mixed_documents(spark, folder).collect()
    again = queries.mixed_documents(spark, folder).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    sizes = {}
    for r in docs.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    total, target, open_sources = sum(sizes.values()), {}, set(names)
    while True:
        left = total - sum(target.values())
        shares = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if shares[s] > 3 * sizes[s]}
        if not above:
            target |= shares
            break
        target |= {s: 3 * sizes[s] for s in above}
        open_sources -= above
    assert any(target[s] == 3 * sizes[s] for s in names) and open_sources
    taken = dict.fromkeys(names, 0)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["taken"]
    assert max(abs(taken[s] - target[s]) for s in names) <= 3 * mixing.PIECE_WORDS
    assert len(rows) == docs.count()


def test_mix_takes_odd_tables(spark, docs):
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    silent = mixing.mix_sources(docs.where("text is null or text = ''")).collect()
    assert silent and all(r["taken"] == 0 and r["target"] == 0 and r["done"] is None for r in silent)


def _vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")


def test_whitening_equals_the_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    fitted = rng.normal(size=(400, 12)) @ np.diag(np.linspace(0.01, 1, 12)) @ rng.normal(size=(12, 12))
    fitted[:, 5] = 0.25
    odd = [None, [1.0, None] + [0.0] * 10, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    table = _vectors(spark, [list(map(float, v)) for v in fitted] + [list(map(float, fitted[0]))] + odd)
    got = queries.whitened_embeddings(spark, _folder(tmp_path, embeddings=table)).collect()
    x = np.floor(1024 * np.vstack([fitted, fitted[:1]]).astype(np.float32).astype(float)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :8] / np.sqrt(values[:8])
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    found = np.zeros((n, 8))
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
    assert len(got) == n * 8
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-8)


def test_whitening_takes_odd_tables(spark):
    assert whitening.whiten(_vectors(spark, []), "embedding").count() == 0
    same = whitening.whiten(whitening.usable_vectors(_vectors(spark, [[1.0, 2.0]] * 3)), "embedding").collect()
    assert len(same) == 3 and same[0]["whitened"] == [] and same[0]["identity_error"] is None
    line = whitening.usable_vectors(_vectors(spark, [[1.0, 2.0], [2.0, 4.0], [3.0], []]).withColumnRenamed("vec_id", "n"))
    rows = whitening.whiten(line.withColumn("x", line.embedding), "x").collect()
    assert len(rows) == 4 and all(len(r["whitened"]) == 2 for r in rows)
