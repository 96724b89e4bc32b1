"""Star loads that overlap, run late, fail part-way or bring broken rows. All observations are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.operators import quality, reconcile, summary
from vintagestar.plans import commits, daily, star, valid_star
from vintagestar.streaming import files, incremental
from vintagestar.workspace import fresh_folder

DAY = dt.date(2026, 7, 1)
NOW, LATER = "2027-01-01 06:30:00", "2027-01-01 14:30:00"


def _raw(spark, *rows):
    """(country, year, value) or (country, year, value, indicator, name, day)."""
    full = [(*r, "X", r[0], DAY)[: max(len(r), 3)] + ("X", r[0], DAY)[len(r) - 3 :] for r in rows]
    return spark.createDataFrame(
        [(day, None, (i, i), (c, name), None, str(year), value, None, None, None) for c, year, value, i, name, day in full],
        schemas.OBSERVATIONS_RAW,
    )


def _staging(spark, *rows):
    return star_rows(_raw(spark, *rows))


def star_rows(raw):
    from vintagestar.operators.cleaning import clean_observations

    return clean_observations(raw)


def _values(tables):
    return {(r["country_key"], r["time_key"]): r["gdp_usd"] for r in tables["fact_gdp"].collect()}


def test_of_two_loads_from_one_star_neither_loses_facts(spark):
    root = fresh_folder(spark, "test-overlap")
    first = star.load_star(spark, _staging(spark, ("AA", 2001, "1"), ("BB", 2001, "1")), star.empty_star(spark), root, NOW)
    backfill = star.prepare_load(spark, _staging(spark, ("AA", 2001, "2"), ("CC", 2002, "2")), first.tables, root, LATER)
    today = star.prepare_load(spark, _staging(spark, ("AA", 2001, "3"), ("DD", 2003, "3")), first.tables, root, NOW)
    assert star.commit_load(spark, backfill).published and star.commit_load(spark, today).published
    rows = star.latest_published(spark, root)["fact_gdp"].collect()
    assert {(r["country_key"], r["gdp_usd"], r["loaded_at"].hour) for r in rows} == {
        ("AA", 3.0, 6), ("BB", 1.0, 6), ("CC", 2.0, 14), ("DD", 3.0, 6)}
    assert len({r["measurement_id"] for r in rows}) == 4
    stored = {r["country_key"]: r["measurement_id"] for r in first.tables["fact_gdp"].collect()}
    assert all(r["measurement_id"] == stored.get(r["country_key"], r["measurement_id"]) for r in rows)
    log = commits.read_run_log(spark, root).orderBy("commit_no").collect()
    assert [(r["commit_no"], r["run_ts"].hour) for r in log] == [(1, 6), (2, 14), (3, 6)]
    assert not commits.commit(spark, root, 3, [{"run_id": 1}])


def test_folds_continue_from_the_last_commit_whatever_its_clock_says(spark):
    root = fresh_folder(spark, "test-clock")
    star.load_star(spark, _staging(spark, ("AA", 2001, "5")), star.empty_star(spark), root, "2099-01-01 00:00:00")
    incremental.fold_batch(spark, _raw(spark, ("AA", 2001, "4"), ("BB", 2001, "4")), 0, root)
    incremental.fold_batch(spark, _raw(spark, ("BB", 2001, "6"), ("CC", 2001, "6")), 1, root)
    assert _values(star.latest_published(spark, root)) == {("AA", 2001): 5.0, ("BB", 2001): 6.0, ("CC", 2001): 6.0}


def test_a_load_rewrites_only_the_parts_it_has_candidates_for(spark):
    root = fresh_folder(spark, "test-parts")
    years = [(c, y, "1") for y in range(1990, 2020) for c in ("AA", "BB")]
    first = star.load_star(spark, _staging(spark, *years), star.empty_star(spark), root, NOW)
    second = star.load_star(spark, _staging(spark, ("AA", 2001, "2"), ("CC", 2001, "2")), first.tables, root, LATER)
    before, after = set(first.tables["fact_gdp"].inputFiles()), set(second.tables["fact_gdp"].inputFiles())
    assert len(before - after) == 1 and len(after - before) == 1 and len(before & after) > 5
    assert second.fact_actions == {"inserted": 1, "updated": 1, "untouched": 59}
    assert _values(second.tables) == {(c, y): 1.0 for c, y, _ in years} | {("AA", 2001): 2.0, ("CC", 2001): 2.0}
    ids = [r["measurement_id"] for r in second.tables["fact_gdp"].collect()]
    assert sorted(ids) == list(range(1, 62))


def test_rows_that_break_a_constraint_are_set_aside_and_the_rest_is_published(spark):
    stamp = dt.datetime(2026, 1, 1)
    stored = star.Star({
        "dim_country": spark.createDataFrame(
            [("AA", "Alpha", None, None), ("BB", "Beta", "North", None), ("BB", "Beta", None, None), ("LONG", "Long", None, None),
             ("NN", None, "North", None)], schemas.DIM_COUNTRY),
        "dim_indicator": spark.createDataFrame([("X", "X")], schemas.DIM_INDICATOR),
        "dim_time": spark.createDataFrame([(2001, 2001, 2000, "2000s")], schemas.DIM_TIME),
        "fact_gdp": spark.createDataFrame(
            [(1, "AA", 2001, "X", 1.0, stamp), (2, "AA", 2001, "X", float("nan"), stamp), (3, "AA", 2001, "X", None, stamp),
             (4, "BB", 2001, "X", 4.0, stamp), (5, "LONG", 2001, "X", 5.0, stamp), (6, "NN", 2001, "X", 6.0, stamp),
             (7, "AA", 1899, "X", 7.0, stamp), (8, "BB", 2001, "X", 4.0, stamp)], schemas.FACT),
    })
    root = fresh_folder(spark, "test-valid")
    load = valid_star.publish_valid_star(spark, _staging(spark, ("CC", 2001, "9"), ("TOOLONG", 2001, "1"), ("DD", 2001, "1", "X", None, DAY)), stored, root, NOW)
    assert load.published and star.latest_published(spark, root)["fact_gdp"].count() == 3
    assert all(r["violations"] == 0 for r in quality.star_audit(star.latest_published(spark, root)).collect())
    facts = {(r["measurement_id"], r["country_key"]) for r in load.tables["fact_gdp"].collect()}
    assert {(2, "AA"), (4, "BB")} < facts and {c for _, c in facts} == {"AA", "BB", "CC"}
    kept = [r["region"] for r in load.tables["dim_country"].where("country_key = 'BB'").collect()]
    assert kept == ["North"]
    aside = sorted((r["table_name"], r["reason"], json.loads(r["row"]).get("measurement_id")) for r in valid_star.read_set_aside(spark, load.run_dir).collect())
    assert [a for a in aside if a[0] != "fact_gdp"] == [
        ("dim_country", "max_length", None), ("dim_country", "not_null", None), ("dim_country", "not_null", None),
        ("dim_country", "unique", None), ("staging", "max_length", None)]
    facts_aside = {(reason, i) for table, reason, i in aside if table == "fact_gdp" and i <= 8}
    assert facts_aside == {("unique", 1), ("unique", 3), ("unique", 8), ("foreign_key", 5), ("foreign_key", 6), ("foreign_key", 7)}


def test_a_daily_run_resumes_at_the_stage_that_failed_and_gives_up_in_the_end(spark):
    base = fresh_folder(spark, "test-resume")
    roots = daily.DailyRoots(f"{base}/processed", f"{base}/analytics", f"{base}/star")
    raw, stored = _raw(spark, ("AA", 2001, "1"), ("AA", 2002, None)), star.empty_star(spark)
    broken = {**stored, "fact_gdp": stored["fact_gdp"].unionByName(
        spark.range(1).select(*[F.raise_error(F.lit("made to fail")).cast(f.dataType).alias(f.name) for f in schemas.FACT.fields]))}
    for _ in range(2):
        with pytest.raises(Exception, match="made to fail"):
            daily.run_daily(spark, raw, broken, roots, NOW)
    written = spark.read.parquet(roots.processed).inputFiles()
    assert star.latest_written(spark, roots.star) is None
    report = daily.run_daily(spark, raw, stored, roots, NOW).first()
    assert (report["raw_rows"], report["kept_rows"], report["summary_rows"], report["facts_inserted"], report["published"]) == (2, 1, 1, 1, True)
    assert spark.read.parquet(roots.processed).inputFiles() == written
    log = sorted((r["attempt"], r["stage"], r["status"], r["rows"]) for r in daily.read_stage_log(spark, roots, NOW).collect())
    assert log == [(1, "analytics", "done", 1), (1, "processed", "done", 1), (1, "star", "failed", None), (2, "star", "failed", None), (3, "star", "done", 1)]
    assert commits.newest(spark, roots.star)["attempt"] == 3
    for _ in range(3):
        with pytest.raises(Exception, match="made to fail"):
            daily.run_daily(spark, raw, broken, roots, LATER)
    with pytest.raises(RuntimeError, match="not tried again"):
        daily.run_daily(spark, raw, stored, roots, LATER)


def test_unreadable_files_are_reported_and_the_next_ones_folded(spark, tmp_path):
    def land(day, text):
        folder = tmp_path / "raw" / "year=2026" / "month=07" / f"day={day}"
        os.makedirs(folder)
        (folder / "data.json").write_text(text)

    def records(*rows):
        return json.dumps([{"country": {"id": c, "value": c}, "indicator": {"id": "X"}, "date": y, "value": v, "more": 1} for c, y, v in rows], indent=1)

    root = fresh_folder(spark, "test-files")

    def run():
        stream = files.snapshot_file_stream(spark, f"{tmp_path}/raw/year=*/month=*/day=*", files_per_batch=2)
        files.start_file_load(stream, f"{root}/star", f"{root}/_checkpoint").awaitTermination()

    land("01", records(("AA", "2001", 1.5), ("AA", 2002, "7")))
    land("02", records(("BB", "2001", 2), ("BB", "2002", 2))[:-30])
    run()
    land("03", records(("AA", "2001", 2.5)))
    land("04", "[]")
    land("05", records(("CC", "2001", 1)) + "]")
    run()
    assert _values(star.latest_written(spark, f"{root}/star")) == {("AA", 2001): 2.5, ("AA", 2002): 7.0}
    aside = files.read_unreadable(spark, f"{root}/star").collect()
    assert sorted(str(r["snapshot_date"]) for r in aside) == ["2026-07-02", "2026-07-05"]
    assert all(r["file_path"].endswith("data.json") for r in aside)


def test_growth_bridges_no_gaps_and_shares_ranks(spark):
    nan, stamp = float("nan"), dt.datetime(2026, 1, 1)
    facts = [("AA", 2001, 10.0), ("BB", 2001, 10.0), ("CC", 2001, 0.0), ("DD", 2001, nan), ("AA", 2002, 20.0), ("CC", 2002, 5.0),
             ("CC", 2002, 4.0), ("DD", 2002, 1.0), ("BB", 2003, 7.0), ("AA", 2003, None), ("ZZ", 2003, 9.0)]
    fact = spark.createDataFrame([(k, c, y, "X", v, stamp) for k, (c, y, v) in enumerate(facts)], schemas.FACT)
    countries = spark.createDataFrame([(c, n, None, None) for c, n in [("AA", "A"), ("AA", "B"), ("BB", None), ("CC", "C"), ("DD", "D")]], schemas.DIM_COUNTRY)
    indicators = spark.createDataFrame([("X", "X")], schemas.DIM_INDICATOR)
    years = spark.createDataFrame([(y, y, 2000, "") for y in (2001, 2002, 2003)], schemas.DIM_TIME)
    rows = summary.yearly_country_growth(fact, countries, indicators, years).collect()
    found = {(r["country_key"], r["time_key"]): (r["country_name"], str(r["growth"]), r["rank"], r["previous_rank"]) for r in rows}
    assert found == {
        ("DD", 2001): ("D", "None", 1, None), ("AA", 2001): ("B", "None", 2, None), ("BB", 2001): (None, "None", 2, None),
        ("CC", 2001): ("C", "None", 4, None), ("AA", 2002): ("B", "1.0", 1, 2), ("CC", 2002): ("C", "None", 2, 4),
        ("DD", 2002): ("D", "nan", 3, 1), ("BB", 2003): (None, "None", 1, None)}


def test_reconciliation_has_a_status_for_every_key(spark):
    nan, stamp, old = float("nan"), dt.datetime(2026, 1, 1), dt.date(2026, 6, 1)
    raw = _raw(spark, ("SA", 2001, "1"), ("SA", 2001, "9", "X", "SA", old), ("NA", 2001, "NaN"), ("DI", 2001, "2"), ("WI", 2001, None),
               ("WI", 2001, "3", "X", "WI", old), ("MI", 2001, "4"), ("NO", 2001, None), (None, 2001, "5"), ("NU", 2001, "n/a"))
    facts = [("SA", 1.0), ("SA", None), ("NA", nan), ("DI", 1.0), ("WI", 3.0), ("UN", 7.0), ("NU", None)]
    fact = spark.createDataFrame([(k, c, 2001, "X", v, stamp) for k, (c, v) in enumerate(facts)], schemas.FACT)
    rows = {r["country_key"]: r for r in reconcile.reconcile_fact(raw, fact).collect()}
    assert {k: r["status"] for k, r in rows.items()} == {
        "SA": "same", "NA": "same", "DI": "differs", "WI": "withdrawn", "MI": "missing", "UN": "not_landed", "NU": "same"}
    assert (rows["SA"]["stored_rows"], rows["MI"]["stored_rows"], rows["WI"]["landed_on"]) == (2, 0, DAY)
