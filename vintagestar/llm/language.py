"""The language of texts and web pages, fused from several pieces of evidence by Bayes' rule.

* The text: likelihood of its byte trigrams under each language, learned from labelled documents.
* The language that the page's markup declares, and the last label of its host name: how often
  pages of each language have that value.
* The host: the languages of its other pages, smoothed towards those of its domain, and these
  towards those of all pages.

The last three are learned from the pages themselves: their languages by text alone are summed
for every declared value, suffix, host and domain in grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.near_duplicates import GROUP_BYTES, groups_of
from vintagestar.llm.tables import bound, saved, sized
from vintagestar.llm.words import folded_texts, folding_table

#: Trigrams are counted by hash, in so many cells for each language.
CELLS = 1 << 15
#: Trigrams overlap and repeat; a text weighs as much as this many independent ones at most.
TEXT_WEIGHT = 40
#: Pages that the wider group's shares count for when a value, host or domain has few of its own.
PRIOR_PAGES = 5.0
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())

DECLARED = r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?\s*([a-z]{2,3})\b"""
#: Scripts, styles, comments, tags and entities. What is never closed reaches to the end, as in browsers.
MARKUP = r"(?is)<(script|style)\b(?:.*?</\1\s*>|.*)|<!--(?:.*?-->|.*)|<[a-z/!?][^>]*>?|&[a-z0-9#]+;"
HOST = r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def trigram_cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all trigrams of the folded texts, and where each text's begin.

    No trigram reaches into the next text, so a text has the same ones whatever its neighbours are.
    """
    data = np.frombuffer(b"".join(b" " + t + b"  " for t in texts), dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    ends = np.cumsum([len(t) + 3 for t in texts])
    code = np.delete(code, np.concatenate([ends[:-1] - 2, ends[:-1] - 1]))
    starts = np.zeros(len(texts), dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=starts[1:])
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64), starts


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """For each value of lang, the logarithm of each cell's share, learned from all texts.

    Every task adds up its own texts, so what is shuffled and collected depends on the number of
    languages only. Rows without lang or text are left out; no rows give no languages.
    """
    table = folding_table(NOT_LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            at = 0
            for group in groups_of(folded_texts(batch.column("text"), table), GROUP_BYTES):
                cells, starts = trigram_cells(group)
                ends = [*starts[1:], len(cells)]
                for lang, a, b in zip(langs[at : at + len(group)], starts, ends, strict=True):
                    if lang not in sums:
                        sums[lang] = np.zeros(CELLS, dtype=np.int64)
                    sums[lang] += np.bincount(cells[a:b], minlength=CELLS)
                at += len(group)
        for lang, n in sums.items():
            cell = np.flatnonzero(n)
            columns = [pa.array([lang] * len(cell), pa.string()), pa.array(cell, pa.int64()), pa.array(n[cell], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "cell", "n"])

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    model = {}
    for lang, cells in found.groupby("lang"):
        n = np.full(CELLS, 0.5)
        n[cells["cell"].to_numpy()] += cells["n"].to_numpy()
        model[str(lang)] = np.log(n / n.sum())
    return model


def _text_scores(model: dict[str, np.ndarray]):
    """A column function: text -> log likelihood under each language, in the model's order."""
    table, shares = folding_table(NOT_LETTERS), np.array(list(model.values()), dtype=np.float32)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for group in groups_of([b" ".join(t.split()) for t in folded_texts(texts, table)], GROUP_BYTES):
                cells, starts = trigram_cells(group)
                sums = np.array([np.add.reduceat(share[cells], starts, dtype=np.float64) for share in shares])
                n = np.diff([*starts, len(cells)])
                filled = np.array([bool(t) for t in group])
                rows += list((sums / n * np.minimum(n, TEXT_WEIGHT) * filled).T)
            yield pa.array(rows, pa.list_(pa.float64()))

    return score.asNondeterministic()


def _shares(scores: Column) -> Column:
    """Probabilities in proportion to exp(score)."""
    powers = bound(F.array_max(scores), lambda top: F.transform(scores, lambda s: F.exp(s - top)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return bound(total, lambda t: F.transform(powers, lambda e: e / t))


def identify(texts: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``texts`` with lang, probability and text_lang (the language by text alone).

    ``texts`` needs text (plain, or HTML), declared, and host (both may be null); columns lang,
    probability and text_lang are replaced. A missing value is no evidence. With no text either,
    the row takes the most frequent language; with an empty model lang is null.
    """
    columns = [c for c in texts.columns if c not in ("lang", "probability", "text_lang", "text")]
    if not model:
        return texts.select(*columns, *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"))])
    size = len(model)
    names = F.array(*[F.lit(name) for name in model])
    # Hosts are names of labels; a name of one label is its own domain and has no suffix.
    scored = texts.select(*columns, _text_scores(model)("text").alias("_scores"))
    scored = scored.withColumn("_domain", F.substring_index("host", ".", -2)).withColumn(
        "_suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
    )
    scored = saved(scored.withColumn("_own", _shares(F.col("_scores"))), "language-scores")

    def totals(by: str | None) -> DataFrame:
        sums = F.array(*[F.coalesce(F.sum(F.col("_own")[k]), F.lit(0.0)) for k in range(size)])
        if by is None:
            return scored.agg(sums.alias("n"))
        return scored.where(F.col(by).isNotNull()).groupBy(F.col(by).alias(f"_of{by}")).agg(sums.alias(f"_n{by}"))

    every = np.array(totals(None).first()["n"]) + 1.0
    share = F.array(*[F.lit(float(p)) for p in every / every.sum()])
    whole = F.array(*[F.lit(float(n)) for n in every])
    joined = scored
    for by in ("declared", "_suffix", "_domain", "host"):
        joined = joined.join(sized(saved(totals(by), "language-counts"), F.lit(size)), F.col(by) == F.col(f"_of{by}"), "left")

    def total(n: Column) -> Column:
        return F.aggregate(n, F.lit(0.0), lambda a, b: a + b)

    def value_evidence(n: Column) -> Column:
        """log P(value | language), smoothed towards the value's share among all pages."""
        part = total(n) / float(every.sum())
        return F.zip_with(n, whole, lambda here, all_: F.log((here + PRIOR_PAGES * part) / (all_ + PRIOR_PAGES)))

    def smoothed(n: Column, wider: Column) -> Column:
        """Shares of a group without the page itself, smoothed towards a wider group's."""
        others = F.zip_with(n, F.col("_own"), lambda a, own: F.greatest(a - own, F.lit(0.0)))
        return bound(
            total(others) + PRIOR_PAGES, lambda t: F.zip_with(others, wider, lambda a, w: (a + PRIOR_PAGES * w) / t)
        )

    none = F.array_repeat(F.lit(0.0), size)
    joined = joined.withColumn("_wide", F.coalesce(smoothed(F.col("_n_domain"), share), share))
    joined = joined.withColumn("_prior", F.coalesce(smoothed(F.col("_nhost"), F.col("_wide")), F.col("_wide")))
    evidence = [
        F.col("_scores"),
        F.transform("_prior", lambda p: F.log(p)),
        F.coalesce(value_evidence(F.col("_ndeclared")), none),
        F.coalesce(value_evidence(F.col("_n_suffix")), none),
    ]
    fused = evidence[0]
    for more in evidence[1:]:
        fused = F.zip_with(fused, more, lambda a, b: a + b)
    joined = joined.withColumn("_fused", fused).withColumn("_fused", _shares(F.col("_fused")))

    def best(of: str) -> Column:
        return F.element_at(names, F.array_position(of, F.array_max(of)).cast("int"))

    return joined.select(
        *columns, best("_fused").alias("lang"), F.array_max("_fused").alias("probability"), best("_own").alias("text_lang")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Columns text, declared and host from url and html, besides the other columns of the pages."""
    others = [c for c in pages.columns if c not in ("url", "html", "text", "declared", "host")]
    declared, host = F.lower(F.regexp_extract("html", DECLARED, 1)), F.lower(F.regexp_extract("url", HOST, 1))
    return pages.select(
        *others,
        F.regexp_replace("html", MARKUP, " ").alias("text"),
        F.when(declared != "", declared).alias("declared"),
        F.when(host != "", host).alias("host"),
    )
