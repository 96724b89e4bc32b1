"""Star loads on a two-day scenario built here: upserts, ids, revisions, reruns, deletes."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from vintagestar import schemas
from vintagestar.operators import cleaning, merge, summary
from vintagestar.plans import star
from vintagestar.workspace import fresh_folder

D1, D2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
LANDED = dt.datetime(2026, 7, 1, 6, 0)

# Made-up observations: (day, country id, country name, indicator id, date, value).
ROWS = [
    (D1, "AA", "Alpha", "GDP", "1989", "100"),
    (D1, "AA", "Alpha", "GDP", "1990", "200"),
    (D1, "AA", "Alpha", "GDP", "2020", None),
    (D1, "BB", "Zeta", "GDP", "1999", "50"),
    (D1, "BB", "Zeta", "GDP", "2000", "70"),
    (D1, "CC", "Gamma", "GDP", "2010", None),
    (D1, None, "Nowhere", "GDP", "2009", "10"),
    (D1, "DD", "Delta", "GDP", "2019Q1", "30"),
    (D2, "AA", "Alpha", "GDP", "1989", "100"),
    (D2, "AA", "Alpha", "GDP", "1990", "150"),
    (D2, "AA", "Alpha", "GDP", "2020", "300"),
    (D2, "BB", "Beta", "GDP", "1999", "60"),
    (D2, "BB", "Beta", "GDP", "2035", "90"),
    (D2, "DD", "Delta", None, "2019", "40"),
]


def raw_rows(spark, days):
    data = [
        (d, LANDED, None if ind is None else (ind, ind), (cid, name), "", date, value, "", "", 0)
        for d, cid, name, ind, date, value in ROWS
        if d in days
    ]
    return spark.createDataFrame(data, schemas.OBSERVATIONS_RAW)


def facts(load):
    return {(r["country_key"], r["time_key"]): (r["measurement_id"], r["gdp_usd"]) for r in load.tables["fact_gdp"].collect()}


@pytest.fixture()
def two_runs(spark):
    root = fresh_folder(spark, "test-star")
    run1 = star.load_star(spark, cleaning.clean_observations(raw_rows(spark, {D1})), star.empty_star(spark), root,
                          "2026-07-01 06:30:00", D1)
    run2 = star.load_star(spark, cleaning.clean_observations(raw_rows(spark, {D1, D2})), run1.tables, root,
                          "2026-07-02 06:30:00", D2)
    return root, run1, run2


def test_counts_and_summary(spark):
    raw = raw_rows(spark, {D1, D2})
    audit = cleaning.row_audit(raw).first()
    assert (audit["raw_rows"], audit["kept_rows"], audit["dropped_rows"]) == (14, 12, 2)
    got = {r["country_name"]: (r["avg_gdp_usd"], r["year_count"]) for r in summary.country_summary(cleaning.clean_observations(raw)).collect()}
    assert got == {"Alpha": (170.0, 5), "Beta": (75.0, 2), "Zeta": (60.0, 2), "Delta": (35.0, 2), "Nowhere": (10.0, 1)}
    latest = {r["country_name"]: (r["avg_gdp_usd"], r["year_count"]) for r in summary.country_summary_latest(cleaning.clean_observations(raw)).collect()}
    assert latest["Zeta"] == (70.0, 1) and math.isclose(latest["Alpha"][0], 550 / 3) and latest["Alpha"][1] == 3


def test_two_runs(spark, two_runs):
    root, run1, run2 = two_runs
    f1, f2 = facts(run1), facts(run2)
    assert {k: v for k, (_, v) in f1.items()} == {("AA", 1989): 100, ("AA", 1990): 200, ("BB", 1999): 50, ("BB", 2000): 70}
    assert {k: v for k, (_, v) in f2.items()} == {
        ("AA", 1989): 100, ("AA", 1990): 200, ("BB", 1999): 60, ("BB", 2000): 70, ("AA", 2020): 300, ("BB", 2035): 90}
    assert sorted(i for i, _ in f1.values()) == [1, 2, 3, 4]
    for k, (i, _) in f1.items():
        assert f2[k][0] == i
    assert {f2[("AA", 2020)][0], f2[("BB", 2035)][0]} == {5, 6}
    assert {r["loaded_at"] for r in run2.tables["fact_gdp"].collect()} == {dt.datetime(2026, 7, 2, 6, 30)}
    names = {r["country_key"]: r["country_name"] for r in run2.tables["dim_country"].collect()}
    assert names == {"AA": "Alpha", "BB": "Zeta", "DD": "Delta"}
    years = sorted(r["time_key"] for r in run2.tables["dim_time"].collect())
    assert years == [1989, 1990, 1999, 2000, 2009, 2019, 2020, 2035]
    assert run1.published and run2.published
    assert run2.fact_actions == {"inserted": 2, "updated": 4, "untouched": 0}
    published = star.latest_published(spark, root)
    assert published["fact_gdp"].count() == 6


def test_latest_revisions_and_rerun(spark, two_runs):
    root, run1, run2 = two_runs
    staging = cleaning.clean_observations(raw_rows(spark, {D1, D2}))
    latest = star.load_star(spark, staging, run1.tables, root, "2026-07-02 07:00:00", D2, revisions="latest")
    f = facts(latest)
    assert f[("AA", 1990)][1] == 150 and f[("BB", 1999)][1] == 60
    assert {r["country_key"]: r["country_name"] for r in latest.tables["dim_country"].collect()}["BB"] == "Beta"
    rerun = star.load_star(spark, staging, run2.tables, root, "2026-07-02 08:00:00", D2)
    assert {k: v for k, v in facts(rerun).items()} == facts(run2)


def test_audit_blocks_publishing(spark, two_runs):
    root, run1, _ = two_runs
    bad = raw_rows(spark, {D1}).union(
        spark.createDataFrame([(D2, LANDED, ("GDP", "GDP"), ("LONG", "Too long"), "", "2001", "1", "", "", 0)],
                              schemas.OBSERVATIONS_RAW))
    before = star.latest_published(spark, root)["fact_gdp"].count()
    load = star.load_star(spark, cleaning.clean_observations(bad), run1.tables, root, "2026-07-03 06:30:00", D2)
    assert not load.published
    assert star.latest_published(spark, root)["fact_gdp"].count() == before


def test_cascade_delete(spark, two_runs):
    _, _, run2 = two_runs
    removals = spark.createDataFrame([("BB",), ("bb",), ("ZZ",)], "country_key string")
    fact, dim = merge.cascade_delete(run2.tables["fact_gdp"], run2.tables["dim_country"], removals)
    assert sorted(r["country_key"] for r in fact.collect()) == ["AA", "AA", "AA"]
    assert sorted(r["country_key"] for r in dim.collect()) == ["AA", "DD"]


def test_semi_join_drops_keys_missing_from_a_dimension(spark, two_runs):
    _, _, run2 = two_runs
    dims = dict(run2.tables)
    dims["dim_time"] = dims["dim_time"].where("time_key <> 2035")
    candidates = run2.tables["fact_gdp"].select(*schemas.FACT_KEYS, "gdp_usd")
    kept = merge.semi_join_dimensions(candidates, dims).collect()
    assert len(kept) == 5 and all(r["time_key"] != 2035 for r in kept)


def test_daily_run_report(spark):
    from vintagestar.plans import daily

    base = fresh_folder(spark, "test-daily")
    roots = daily.DailyRoots(f"{base}/processed", f"{base}/analytics", f"{base}/star")
    report = daily.run_daily(spark, raw_rows(spark, {D1, D2}), star.empty_star(spark), roots, "2027-01-01 06:30:00").first()
    assert (report["raw_rows"], report["kept_rows"], report["dropped_rows"], report["summary_rows"]) == (14, 12, 2, 5)
    assert (report["facts_inserted"], report["facts_updated"], report["facts_untouched"]) == (6, 0, 0)
    assert report["published"] is True
    analytics = spark.read.parquet(roots.analytics).where("run_date = DATE'2027-01-01'")
    assert [r["country_name"] for r in analytics.orderBy("rank").collect()][:2] == ["Alpha", "Beta"]


def test_code_without_any_name_blocks_publishing(spark, two_runs):
    root, run1, _ = two_runs
    nameless = raw_rows(spark, {D1}).union(
        spark.createDataFrame([(D2, LANDED, ("GDP", "GDP"), ("EE", None), "", "2001", "5", "", "", 0)],
                              schemas.OBSERVATIONS_RAW))
    load = star.load_star(spark, cleaning.clean_observations(nameless), run1.tables, root, "2026-07-03 06:30:00", D2)
    assert not load.published
    audit = {(r["check_name"], r["table_name"]): r["violations"] for r in load.audit.collect()}
    assert audit[("not_null", "dim_country")] == 1
    assert {r["country_key"]: r["country_name"] for r in load.tables["dim_country"].collect()}["EE"] is None


def test_region_survives_a_name_update(spark):
    stored = spark.createDataFrame([("AA", "Old", "North", "High")], schemas.DIM_COUNTRY)
    source = spark.createDataFrame([("AA", "Alpha"), ("BB", None)], "country_key string, country_name string")
    rows = {r["country_key"]: r for r in merge.upsert_dimension(stored, source, ["country_key"], ["country_name"]).collect()}
    assert (rows["AA"]["country_name"], rows["AA"]["region"], rows["AA"]["income_level"], rows["AA"]["action"]) == (
        "Alpha", "North", "High", "matched")
    assert (rows["BB"]["country_name"], rows["BB"]["region"], rows["BB"]["action"]) == (None, None, "inserted")
