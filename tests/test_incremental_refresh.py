"""A report refreshed over growing inputs equals a clean report over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import tables_from_rows, ts
from compare import assert_same
from touchline.operators import sql as osql
from touchline.plans.incremental import refresh_report
from touchline.plans.jobs import load
from touchline.sources.tables import TABLE_NAMES, CrmTables

FIXED = {"product_dict", "campaign_dict", "branch_dict"}


def first_slices(tables: CrmTables, k: int, parts: int = 3) -> CrmTables:
    frames = {}
    for name in TABLE_NAMES:
        df = getattr(tables, name)
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
        frames[name] = df if name in FIXED else df.filter(bucket <= k)
    return CrmTables(**frames)


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_equals_clean_run(spark, odd, duck_odd, tmp_path):
    tables = load(spark, odd)
    root = str(tmp_path / "report")
    for k in range(3):
        refresh_report(first_slices(tables, k), root)
    report = refresh_report(tables, root)
    assert_same(report, duck_odd, osql.REPORT_SQL)
    before = files_under(f"{root}/report")
    refresh_report(tables, root)
    assert files_under(f"{root}/report") == before


def test_a_contact_gains_its_first_offer(spark, tmp_path):
    rows = {
        "contact_history": [("telepathy", 1, "SENT", ts("2024-01-10 15:00:00"), 0, 101, "DELIVERED", None)],
        "offer_dict": [(11, None, "dolphin_kids_01")],
        "campaign_dict": [("CMP1", "x dolphin promo")],
        "client_register": [(101, 1)],
    }
    root = str(tmp_path / "report")
    before = refresh_report(tables_from_rows(spark, **rows), root).collect()
    assert [(r.contact_id, r.offer_id, r.crm_prod_nm) for r in before] == [(1, None, None)]
    # The part of the report without a product line loses its only row.
    after = refresh_report(tables_from_rows(spark, **rows, contact_offer=[(1, 11, "CMP1")]), root).collect()
    assert [(r.contact_id, r.offer_id, r.crm_prod_nm) for r in after] == [(1, 11, "dolphin")]
