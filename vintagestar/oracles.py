"""Reference SQL (DuckDB dialect) stating what a query returns, for tests of the Spark jobs.

Each statement lives in its own ``.sql`` file beside the module that implements the query, and
reads the stored tables as views under their own names (``observations_raw``, ``gdp_fact`` ...).
Queries whose result is open in part (surrogate ids, which rows a preview shows) or that only
exist as side effects have no statement here; their tests check properties instead.
"""

from __future__ import annotations

from importlib import resources

_OPS = "vintagestar.operators"
_SRC = "vintagestar.sources"

# query name -> (package holding the file, file name)
SQL_FILES: dict[str, tuple[str, str]] = {
    "flatten_records": (_OPS, "flatten_records.sql"),
    "cast_year": (_OPS, "cast_year.sql"),
    "cast_measure": (_OPS, "cast_measure.sql"),
    "clean_observations": (_OPS, "cleaned_observations.sql"),
    "dropped_rows_quarantine": (_OPS, "quarantined_rows.sql"),
    "distinct_on_year": (_OPS, "time_candidates.sql"),
    "top_countries": (_OPS, "top_ten_countries.sql"),
    "revision_report": (_OPS, "value_revisions.sql"),
    "rename_report": (_OPS, "name_changes.sql"),
    "snapshot_audit": (_OPS, "snapshot_row_audit.sql"),
    "semi_join_dimensions": (_OPS, "semi_joined_candidates.sql"),
    "load_dim_country": (_OPS, "country_dim_actions.sql"),
    "cascade_delete": (_OPS, "facts_after_cascade_delete.sql"),
    "facts_by_era": (_OPS, "facts_by_era.sql"),
    "facts_by_country_era": (_OPS, "facts_by_country_era.sql"),
    "catch_up_missed_days": (_OPS, "summaries_of_missed_days.sql"),
    "compact_raw_history": (_OPS, "distinct_raw_records.sql"),
    "reconcile_star": (_OPS, "fact_reconciliation.sql"),
    "yearly_country_growth": (_OPS, "yearly_country_growth.sql"),
    "check_not_null": (_OPS, "required_column_nulls.sql"),
    "check_max_length": (_OPS, "over_long_values.sql"),
    "check_unique": (_OPS, "duplicate_keys.sql"),
    "check_foreign_keys": (_OPS, "broken_fact_references.sql"),
    "latest_published_star": (_OPS, "latest_complete_run.sql"),
    "resume_after_stop": (_OPS, "dates_to_resume.sql"),
    "scan_star_table": (_SRC, "fact_table_scan.sql"),
    "dated_layer_read": (_SRC, "dated_layer_rows.sql"),
    "corrupt_snapshot_detection": (_SRC, "snapshot_file_status.sql"),
    "run_date_parts": (_SRC, "path_date_parts.sql"),
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {
        name: resources.files(package).joinpath(filename).read_text()
        for name, (package, filename) in SQL_FILES.items()
    }
