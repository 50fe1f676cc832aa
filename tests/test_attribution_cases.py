"""Hand-worked attribution cases: windows, last touch, ties and bulk-contact counts.

Each case gets its own made-up customer; the campaign name classifies as
dolphin and the channel is telepathy unless stated.
"""

from __future__ import annotations

from builders import tables_from_rows, ts
from touchline.operators import sql as osql
from touchline.plans.pipeline import run_response_report

CAMPAIGN = ("CMP1", "x dolphin promo")
PRODUCT = ("dolphin_kids_01", "малыш карта")


def contact(cid, customer, when, channel="telepathy"):
    return (channel, cid, "SENT", ts(when), 0, customer, "DELIVERED", None)


def request(rid, customer, when):
    return ("dolphin", "малыш", customer, rid, ts(when), None, None, None, None)


def build(spark, contacts, offers, requests, batches, tmp_path):
    customers = sorted({c[5] for c in contacts})
    t = tables_from_rows(
        spark,
        contact_history=contacts,
        contact_offer=[(c, o, "CMP1") for c, o in offers],
        offer_dict=[(o, None, "dolphin_kids_01") for _, o in offers if o is not None],
        product_dict=[PRODUCT],
        campaign_dict=[CAMPAIGN],
        client_register=[(c, 1) for c in customers],
        branch_dict=[(1, "main")],
        product_request=requests,
        batch_contact=[(c, ts(w), "dolphin") for c, w in batches],
    )
    report = run_response_report(t, str(tmp_path / "out"))
    return {(r["contact_id"], r["offer_id"]): (r["request_cnt"], r["cnt_batch_contacts_after"]) for r in report.collect()}


def test_window_opens_at_midnight_and_one_day_end_is_exclusive(spark, tmp_path):
    got = build(
        spark,
        [contact(1, 101, "2024-01-10 15:00:00", "telegramm"), contact(2, 102, "2024-01-10 15:00:00", "telegramm")],
        [(1, 11), (2, 21)],
        [request(1001, 101, "2024-01-10 09:00:00"), request(1002, 102, "2024-01-11 00:00:00")],
        [],
        tmp_path,
    )
    assert got[(1, 11)] == (1, 0)
    assert got[(2, 21)] == (0, 0)


def test_seven_day_end_is_exclusive(spark, tmp_path):
    got = build(
        spark,
        [contact(3, 103, "2024-01-10 15:00:00")],
        [(3, 31)],
        [request(1003, 103, "2024-01-16 23:59:59"), request(1004, 103, "2024-01-17 00:00:00")],
        [],
        tmp_path,
    )
    assert got[(3, 31)] == (1, 0)


def test_last_touch_and_offer_tie_break(spark, tmp_path):
    got = build(
        spark,
        [
            contact(4, 104, "2024-01-10 10:00:00"),
            contact(5, 104, "2024-01-12 10:00:00"),
            contact(6, 105, "2024-01-10 10:00:00"),
        ],
        [(4, 41), (5, 51), (6, 501), (6, 502)],
        [request(1005, 104, "2024-01-13 00:00:00"), request(1006, 105, "2024-01-11 00:00:00")],
        [],
        tmp_path,
    )
    assert got[(4, 41)] == (0, 0)
    assert got[(5, 51)] == (1, 0)
    assert got[(6, 501)] == (0, 0)
    assert got[(6, 502)] == (1, 0)


def test_contact_without_offer_is_never_a_candidate(spark, tmp_path):
    # A contact without an offer has no product line, so the earlier contact keeps the request.
    got = build(
        spark,
        [contact(7, 107, "2024-01-10 10:00:00"), contact(8, 107, "2024-01-11 10:00:00")],
        [(7, 71)],
        [request(1007, 107, "2024-01-12 00:00:00")],
        [],
        tmp_path,
    )
    assert got[(7, 71)] == (1, 0)
    assert got[(8, None)] == (None, None)


def test_bulk_contacts_strictly_between_and_summed(spark, tmp_path):
    got = build(
        spark,
        [contact(9, 109, "2024-01-10 10:00:00"), contact(10, 110, "2024-01-10 10:00:00")],
        [(9, 91), (10, 101)],
        [request(1009, 109, "2024-01-12 00:00:00"), request(1010, 109, "2024-01-14 00:00:00")],
        [
            (109, "2024-01-10 10:00:00"),
            (109, "2024-01-11 00:00:00"),
            (109, "2024-01-12 00:00:00"),
            (109, "2024-01-13 00:00:00"),
            (109, "2024-01-20 00:00:00"),
            (110, "2024-01-11 00:00:00"),
            (110, "2024-06-01 00:00:00"),
        ],
        tmp_path,
    )
    assert got[(9, 91)] == (2, 4)
    assert got[(10, 101)] == (0, 2)


def test_identical_rows_multiply_the_bulk_count(spark, tmp_path):
    row = contact(11, 111, "2024-01-10 10:00:00")
    t_rows = build(
        spark,
        [row, row],
        [(11, 111)],
        [request(1011, 111, "2024-01-12 00:00:00")],
        [(111, "2024-01-11 00:00:00")],
        tmp_path,
    )
    # The two copies merge into one response whose bulk count doubles; both report rows show it.
    assert t_rows[(11, 111)] == (1, 2)


def test_hand_cases_agree_with_sql(spark, tmp_path):
    import duckdb

    from compare import assert_same
    from touchline.plans.jobs import load

    contacts = [contact(1, 101, "2024-01-10 15:00:00", "telegramm"), contact(3, 103, "2024-01-10 15:00:00")]
    t = tables_from_rows(
        spark,
        contact_history=contacts,
        contact_offer=[(1, 11, "CMP1"), (3, 31, "CMP1")],
        offer_dict=[(11, None, "dolphin_kids_01"), (31, None, "dolphin_kids_01")],
        product_dict=[PRODUCT],
        campaign_dict=[CAMPAIGN],
        client_register=[(101, 1), (103, 1)],
        branch_dict=[(1, "main")],
        product_request=[request(1001, 101, "2024-01-10 09:00:00"), request(1003, 103, "2024-01-16 23:59:59")],
        batch_contact=[(103, ts("2024-01-12 00:00:00"), "dolphin")],
    )
    folder = tmp_path / "tables"
    from touchline.sources.tables import TABLE_NAMES

    for name in TABLE_NAMES:
        getattr(t, name).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    report = run_response_report(load(spark, str(folder)), str(tmp_path / "out"))
    assert_same(report, con, osql.REPORT_SQL)
