"""The whole daily job: raw snapshots to processed layer, ranked analytics and the star.

Stages run in order and the first failing one stops the run (its exception propagates). One
``run_ts`` stamps every output of the run, and its date names the run date of every layer.

Each stage is logged with its attempt when it ends. A rerun with the same ``run_ts`` leaves finished stages and
their outputs alone and begins with the one that failed; a run that is finished has nothing left to do.

The cleaned rows are computed once: they are written to the processed layer, and the summary and
the star load read them back from there, which cuts the lineage and avoids scanning and parsing
the raw records again. Raw and kept row counts are observed during that single write.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas
from vintagestar.functions.parsing import parse_measure
from vintagestar.operators import cleaning, summary
from vintagestar.plans import commits, layers, star
from vintagestar.plans.extract import extract_snapshots
from vintagestar.sources.lake import read_dated
from vintagestar.sources.snapshots import read_landed_lines

#: The first run of a day and its retries.
MOST_ATTEMPTS = 3

STAGE_LOG = T.StructType(
    [
        T.StructField("attempt", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        # What the run's report needs of a stage.
        *[T.StructField(c, T.LongType()) for c in ("raw_rows", "facts_inserted", "facts_updated", "facts_untouched")],
        T.StructField("published", T.BooleanType()),
    ]
)


@dataclass
class DailyRoots:
    """Output folders of the daily job."""

    processed: str
    analytics: str
    star: str


def _stage_folder(roots: DailyRoots, run_ts: str) -> str:
    return f"{roots.star.rstrip('/')}/_stages/{re.sub('[^0-9]', '', run_ts)}"


def read_stage_log(spark: SparkSession, roots: DailyRoots, run_ts: str) -> DataFrame:
    """One row for each stage started in each attempt of a run: done or failed, and the rows it wrote."""
    return commits.read_lines(spark, _stage_folder(roots, run_ts), STAGE_LOG).drop("file_name")


def run_daily(
    spark: SparkSession,
    raw: DataFrame,
    current_star: dict[str, DataFrame],
    roots: DailyRoots,
    run_ts: str,
    revisions: str = "max",
) -> DataFrame:
    """Run the daily job, or what is left of it; returns its one-row report.

    Gives up after two retries.
    """
    run_date = dt.datetime.fromisoformat(run_ts).date()
    log = read_stage_log(spark, roots, run_ts).collect()
    done = {r["stage"]: r.asDict() for r in log if r["status"] == "done"}
    attempt = 1 + max((r["attempt"] for r in log), default=0)

    def processed() -> dict:
        counts = Observation("raw_counts")
        observed = raw.observe(
            counts,
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(parse_measure("value").isNotNull()).alias("rows"),
        )
        layers.write_processed(spark, cleaning.clean_observations(observed), roots.processed, run_date)
        return counts.get

    def analytics() -> dict:
        ranked = summary.rank_by_average(summary.country_summary(cleaned()))
        return {"rows": layers.write_analytics(spark, ranked, roots.analytics, run_date).count()}

    def star_load() -> dict:
        load = star.load_star(spark, cleaned(), current_star, roots.star, run_ts, run_date, revisions, attempt=attempt)
        actions = {f"facts_{action}": n for action, n in load.fact_actions.items()}
        return {"rows": sum(actions.values()), "published": load.published, **actions}

    def cleaned() -> DataFrame:
        return read_dated(spark, roots.processed, run_date, schemas.CLEANED).drop("run_date")

    stages: dict[str, Callable[[], dict]] = {"processed": processed, "analytics": analytics, "star": star_load}
    left = [name for name in stages if name not in done]
    if left and attempt > MOST_ATTEMPTS:
        raise RuntimeError(f"the run of {run_ts} has failed {MOST_ATTEMPTS} times in stage {left[0]}; it is not tried again")
    for name in left:
        entry = {"attempt": attempt, "stage": name, "status": "failed"}
        try:
            done[name] = stages[name]()
            entry |= {"status": "done", **done[name]}
        finally:
            commits.write_lines(spark, f"{_stage_folder(roots, run_ts)}/{attempt}-{name}.json", [entry])
    raw_rows, kept_rows = int(done["processed"]["raw_rows"]), int(done["processed"]["rows"])
    report = {
        "raw_rows": raw_rows,
        "kept_rows": kept_rows,
        "dropped_rows": raw_rows - kept_rows,
        "summary_rows": done["analytics"]["rows"],
        **{c: done["star"][c] for c in ("facts_inserted", "facts_updated", "facts_untouched", "published")},
    }
    return spark.createDataFrame([report], REPORT_SCHEMA)


def run_from_responses(
    spark: SparkSession, responses: DataFrame, current_star: dict[str, DataFrame], root: str, run_ts: str
) -> DataFrame:
    """API responses to landed records, then the daily job over these; returns the new fact.

    The fact is returned whether or not its audit let the star be published. Extractions with a failed
    page land nothing and are reported by the extraction. Everything is written under ``root``.
    """
    root = root.rstrip("/")
    landed = extract_snapshots(spark, responses, f"{root}/landing")
    raw = read_landed_lines(spark, landed.landing_root)
    roots = DailyRoots(f"{root}/processed", f"{root}/analytics", f"{root}/star")
    run_daily(spark, raw, current_star, roots, run_ts)
    return star.latest_written(spark, roots.star)["fact_gdp"]


REPORT_SCHEMA = (
    "raw_rows bigint, kept_rows bigint, dropped_rows bigint, summary_rows bigint, "
    "facts_inserted bigint, facts_updated bigint, facts_untouched bigint, published boolean"
)
