"""Numbers stay gapless and in order while rows arrive, and a late row changes one range only."""

from __future__ import annotations

import random
import uuid

from compare import assert_same
from pyspark.sql import functions as F

from touchline.operators.sql import APP_CONTACTS_SQL
from touchline.plans.growing_app_contacts import GrowingAppContacts
from touchline.session import output_root
from touchline.sources.numbered import NumberedTable
from touchline.sources.tables import CrmTables
from touchline.sources.versions import VersionedTables


def _nulls_last(row):
    return tuple((v is None, v or 0) if not isinstance(v, str) else (False, v) for v in row)


def test_numbers_after_each_change(spark):
    """Small ranges that split, repeated rows, NULLs and one value that a third of the rows share."""
    pick = random.Random(3)
    draw = lambda: (pick.choice([None, 7, 7, *range(5)]), pick.choice([None, *range(60)]))
    table = NumberedTable(spark, f"{output_root(spark)}/numbered-{uuid.uuid4().hex}", ["a", "b"], range_rows=20)
    known = []
    for number, size in enumerate((0, 90, 60)):
        rows = [draw() for _ in range(size)]
        arrived = spark.createDataFrame(rows, "a int, b int")
        table.add(arrived, number)
        known += [r for r in rows if r not in set(known)]
        found = sorted(table.read("n", 5).collect(), key=lambda r: r.n)
        assert [r.n for r in found] == list(range(5, 5 + len(known)))
        assert [(r.a, r.b) for r in found] == sorted(known, key=_nulls_last)


def test_a_late_row_changes_one_range(spark):
    table = NumberedTable(spark, f"{output_root(spark)}/numbered-{uuid.uuid4().hex}", ["a"], range_rows=100)
    table.add(spark.range(0, 2000, 2).select(F.col("id").alias("a")), 0)
    folders = lambda: set(VersionedTables(spark, table.root)._tables["rows"]["parts"].values())
    before = folders()
    table.add(spark.createDataFrame([(501,)], "a long"), 1)
    assert len(before) == 10 and len(before - folders()) == len(folders() - before) == 1
    assert table.read("n").where("a = 1998").first().n == 1001


def test_deliveries_in_any_order_equal_one_build(spark, odd, duck_odd):
    tables = CrmTables.load(spark, odd)
    contacts = GrowingAppContacts(spark, f"{output_root(spark)}/app-{uuid.uuid4().hex}", range_rows=50)
    share = F.pmod(F.xxhash64("gold_customer_id", "creation_dt"), F.lit(2))
    for number in range(2):
        delivery = tables.app_offer_history.where(share <= number)  # earlier rows come again
        contacts.deliver(delivery, tables.client_register, tables.branch_dict, number)
    contacts.deliver(tables.app_offer_history, tables.client_register, tables.branch_dict, 2)  # nothing new
    assert_same(contacts.read(), duck_odd, APP_CONTACTS_SQL)
