"""The propensity model scores every attributable communication and beats chance on held-out contacts."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.models.propensity import fit_and_score, holdout_auc
from touchline.plans.jobs import report_inputs


def test_propensity_held_out(spark, sf001):
    report = report_inputs(spark, sf001)[3]
    result = fit_and_score(report)
    scored = result.scored
    lines = report.filter(F.col("crm_prod_nm").isin("dolphin", "casatka", "pills", "gepard", "monkey", "gepard_saved"))
    assert scored.count() == lines.filter(F.col("contact_dttm").isNotNull()).count()
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scored.filter(F.col("sample") == "holdout").count() > 0
    assert holdout_auc(scored) > 0.6
