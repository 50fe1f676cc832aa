"""Reruns and resumes of the staged report leave the tables of one clean run."""

from __future__ import annotations

import pytest
from builders import tables_from_rows, ts

from touchline.plans import insight_jobs, jobs
from touchline.plans.incremental import refresh_report
from touchline.plans.jobs import load
from touchline.plans.pipeline import ReportTables, run_response_report
from touchline.sources import schemas
from touchline.sources.sinks import read_table


def snapshot(spark, root):
    out = ReportTables(root)
    tables = {
        "communications": read_table(spark, out.communications, schema=schemas.COMMUNICATIONS),
        "responses": read_table(spark, out.responses, schema=schemas.RESPONSES),
        "report": read_table(spark, out.report, schema=schemas.REPORT),
    }
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in tables.items()}


def test_rerun_and_resume_match_clean_run(spark, sf0001, tmp_path):
    tables = load(spark, sf0001)
    clean = str(tmp_path / "clean")
    run_response_report(tables, clean)
    expected = snapshot(spark, clean)

    again = str(tmp_path / "again")
    run_response_report(tables, again)
    run_response_report(tables, again)
    assert snapshot(spark, again) == expected

    for stage in (1, 2):
        resumed = str(tmp_path / f"resume{stage}")
        run_response_report(tables, resumed)
        run_response_report(tables, resumed, start_stage=stage)
        assert snapshot(spark, resumed) == expected


NO_LINE = {
    "contact_history": [("telepathy", 1, "SENT", ts("2024-01-10 15:00:00"), 0, 101, "DELIVERED", None)],
    "client_register": [(101, 1)],
}


@pytest.mark.parametrize("rows", [{}, NO_LINE])
def test_tables_without_rows_or_product_lines(spark, tmp_path, rows):
    """Resumed and refreshed tables equal a clean run when there is nothing to credit."""
    tables, clean = tables_from_rows(spark, **rows), str(tmp_path / "clean")
    assert run_response_report(tables, clean).count() == len(rows.get("contact_history", []))
    expected = snapshot(spark, clean)
    for stage in (1, 2):
        run_response_report(tables, clean, start_stage=stage)
        assert snapshot(spark, clean) == expected
    refreshed = str(tmp_path / "refreshed")
    refresh_report(tables, refreshed)
    bulk = tables.replace(batch_contact=tables_from_rows(spark, batch_contact=[(101, ts("2024-01-11 00:00:00"), "dolphin")]).batch_contact)
    for inputs in (bulk, tables):
        assert sorted(map(tuple, refresh_report(inputs, refreshed).collect()), key=repr) == expected["report"]


def test_views_of_unchanged_inputs_share_their_stages(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "output_root", lambda spark: str(tmp_path))
    first = insight_jobs.branch_issue_totals(spark, sf0001).collect()
    monkeypatch.setattr(jobs, "communications_rows", None)  # a call would fail
    monkeypatch.setattr(jobs.attr, "build_responses", None)
    assert sorted(insight_jobs.branch_issue_totals(spark, sf0001).collect(), key=repr) == sorted(first, key=repr)
    assert insight_jobs.time_to_request_stats(spark, sf0001).count() > 0
