"""Quality rules with thresholds that adapt to each language and source.

A document is measured in ratios: symbols for each word, characters for each word, repeated lines
and repeated words. Quantile sketches of each measure are built for every language and source and
merged for every language. A document is rejected if a measure lies beyond its group's fence: the
median plus a multiple of the spread that the group's lower half shows. Up to half of a group can
be junk without moving the fence by much, and a group of good documents loses none. Most texts repeat
no line, so the lower half shows no spread there; for repeated lines the third quarter shows it, and
up to a quarter of a group can be junk.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.tables import saved

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Spreads between median and fence, and for each measure the least spread assumed.
REACH = 4
LEAST_SPREAD = {
    "symbols_each": 0.05,
    "chars_each": 1.0,
    "repeated_lines": 0.1,
    "repeated_words": 0.05,
}
#: A language and source with fewer documents takes the thresholds of its language.
LEAST_DOCUMENTS = 100


def repeated_words(words: str) -> Column:
    """Words that lie in a window of five words which the text has more than once.

    ``words`` names a column of word arrays. Equal windows meet by sorting their hashes.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.struct(
            F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW_WORDS)]).alias("hash"), i.alias("at")
        ),
    )
    return F.when(F.size(words) > WINDOW_WORDS, F.array_sort(windows))


def _covered(at: str) -> Column:
    """How many words the windows that begin at the sorted positions cover."""
    steps = F.transform(
        F.col(at), lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col(at), k + 1) - p, F.lit(WINDOW_WORDS)))
    )
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda total, n: total + n), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """The documents with column ``quality``, a struct of counts and whether the base rules fail.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (equal to an earlier
    line), n_repeat_words, base_failed. Null reads as a text without words, which fails the base
    rules, as every text of under ten words does. A column quality is replaced.
    """
    columns = [F.col(c) for c in docs.columns if c != "quality"]
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select(
        *columns,
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+")).alias("_words"),
        lines.alias("_lines"),
    )
    sorted_windows = split.select("*", repeated_words("_words").alias("_windows"))
    same = F.filter(
        F.col("_windows"),
        lambda w, k: (w["hash"] == F.get(F.col("_windows"), k - 1)["hash"])
        | (w["hash"] == F.get(F.col("_windows"), k + 1)["hash"]),
    )
    found = sorted_windows.select("*", F.sort_array(F.transform(same, lambda w: w["at"])).alias("_at"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered("_at"),
    }
    counted = found.select(*columns, *[n.cast("bigint").alias(f"_{name}") for name, n in counts.items()])
    failed = (F.col("_n_words") < MIN_WORDS) | (
        100 * F.col("_n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_n_words")
    )
    # The optimizer moves no filter below a row number. Moved below the counts, a filter on them would
    # count anew for each of its conditions and, within arrays, for each element.
    failed = failed | (F.monotonically_increasing_id() < 0)
    return counted.select(
        *columns, F.struct(*[F.col(f"_{name}").alias(name) for name in counts], failed.alias("base_failed")).alias("quality")
    )


def _ratios() -> dict[str, Column]:
    """The measures that thresholds are set for; null where a text has no words."""
    words = F.when(F.col("quality.n_words") > 0, F.col("quality.n_words"))
    lines = F.when(F.col("quality.n_lines") > 0, F.col("quality.n_lines"))
    return {
        "symbols_each": F.col("quality.n_symbols") / words,
        "chars_each": F.col("quality.word_chars") / words,
        "repeated_lines": F.col("quality.n_dup_lines") / lines,
        "repeated_words": F.col("quality.n_repeat_words") / words,
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """For each lang and source, the greatest value of each measure that a document may have.

    Documents that fail the base rules do not count. Missing values of lang or source form groups
    of their own.
    """
    ratios = _ratios()
    sketches = (
        measured.where(~F.col("quality.base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(m) for m, r in ratios.items()])
    )
    sketches = saved(sketches, "sketches")
    wider = sketches.groupBy(F.col("lang").alias("wide_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in ratios]
    )
    both = sketches.join(wider, F.col("lang").eqNullSafe(F.col("wide_lang")))

    def fence(name: str) -> Column:
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(name)).otherwise(F.col(f"wide_{name}"))
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        edge = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75 if name == "repeated_lines" else 0.1))
        return middle + REACH * F.greatest(F.abs(middle - edge), F.lit(LEAST_SPREAD[name]))

    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[fence(m).alias(f"most_{m}") for m in ratios])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """The measured documents with ``broken`` (measures beyond their threshold) and ``kept``.

    A document is kept if it passes the base rules and breaks no threshold. ``limits`` has a row for
    every lang and source with a document that passes the base rules.
    """
    here = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    broken = F.filter(
        F.array(*[F.when(r > F.col(f"most_{m}"), F.lit(m)) for m, r in _ratios().items()]), lambda m: m.isNotNull()
    )
    columns = [c for c in measured.columns if c not in ("broken", "kept")]
    judged = measured.join(limits, here, "left").select(*columns, broken.alias("broken"))
    return judged.withColumn("kept", ~F.col("quality.base_failed") & (F.size("broken") == 0))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that all rules keep, with their columns as they were."""
    measured = measure(docs)
    limits = saved(thresholds(measured.select("lang", "source", "quality")), "thresholds")
    return judge(measured, limits).where("kept").select(*[c for c in docs.columns if c not in ("quality", "broken", "kept")])
