"""A stored table whose rows keep gapless numbers in a fixed order while more rows arrive.

A row that arrives late shifts the numbers of all rows behind it. So no final number is stored.
The rows are cut into ranges of the order, each row holds its place within its range, and a small
table holds how many rows lie before each range. New rows change their own ranges and that small
table only; readers add both parts up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.numbering import gapless_row_numbers
from touchline.session import materialize
from touchline.sources.versions import PART, VersionedTables

RANGE, PLACE = "range_id", "place"
# Rows of a range. One that grows to twice as many is split.
RANGE_ROWS = 2_000_000
# A change never cuts ranges smaller than this part of the table. So their number, and with it what
# is sent to every task, stays in the ten thousands at any size.
SMALLEST_SHARE = 10_000


def _position(columns: list[str]) -> Column:
    """A value that sorts as these columns do, ascending with NULLs last."""
    return F.struct(*(part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def _ranges(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(RANGE).distinct().collect()]


class NumberedTable:
    """The table under ``root``, ordered by all of its columns as listed in ``order``."""

    def __init__(self, spark: SparkSession, root: str, order: list[str], range_rows: int = RANGE_ROWS) -> None:
        self.spark, self.root, self.order, self.range_rows = spark, root, order, range_rows

    def add(self, rows: DataFrame, number: int) -> None:
        """Take in the rows that are not stored yet, as change ``number``.

        Repeated rows within one change all stay; a row that an earlier change brought stays as it
        was. A number that is stored already, or a lower one, changes nothing.
        """
        tables = VersionedTables(self.spark, self.root)
        if number <= tables.number:
            return
        rows, change = rows.select(*self.order), tables.change()
        # Range ids are never used again, so the ones after ``last`` are those of this change.
        last, stored = tables.read("ranges").agg(F.max(RANGE), F.sum("rows")).first() if "ranges" in tables else (None, None)
        if last is None:
            merged, touched, others, last = rows.withColumn("before", F.lit(0).cast("long")), None, None, -1
        else:
            arrived = self._unknown(rows, tables)
            touched = _ranges(arrived)
            if not touched:
                return
            ranges = tables.read("ranges")
            merged = tables.read("rows", touched).drop(PLACE).unionByName(arrived)
            merged = merged.join(ranges.select(RANGE, "before"), RANGE).drop(RANGE)
            others = ranges.where(~F.col(RANGE).isin(touched)).select("low", RANGE, "rows")
        written = change.replace("rows", self._cut(merged, last, stored or 0), touched)
        known = change.read("rows", written).groupBy(RANGE).agg(F.min(_position(self.order)).alias("low"), F.count("*").alias("rows"))
        self._store_ranges(known if others is None else known.unionByName(others), change)
        change.commit(number)

    def _unknown(self, rows: DataFrame, tables: VersionedTables) -> DataFrame:
        """The rows that are not stored yet, each with the range that it belongs to."""
        # One row per range; SMALLEST_SHARE bounds their number.
        ranges = F.broadcast(tables.read("ranges").select("low", "next", RANGE))
        at = _position(self.order)
        inside = (F.col("low").isNull() | (F.col("low") <= at)) & (F.col("next").isNull() | (at < F.col("next")))
        placed = materialize(rows.join(ranges, inside).select(*self.order, RANGE), "placed-rows")
        stored = tables.read("rows", _ranges(placed)).select(*(F.col(c).alias(f"_{c}") for c in self.order)).distinct()
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.order))
        return materialize(placed.join(stored, same, "left_anti"), "arrived-rows")

    def _cut(self, rows: DataFrame, last: int, stored: int) -> DataFrame:
        """``rows`` in new ranges, numbered after ``last``, with the place of each row in its range.

        Their column ``before`` tells their old ranges apart. It comes first in the order, because
        copies of a row can end one range and begin the next. ``stored`` is how many rows the whole
        table had before.
        """
        order = [F.col("before"), *(F.col(c).asc_nulls_last() for c in self.order)]
        numbered = gapless_row_numbers(rows, order, "_n", start=0)
        pieces, old = [], numbered.groupBy("before").agg(F.min("_n").alias("first"), F.count("*").alias("n")).collect()
        least = max(self.range_rows, max(stored, sum(r.n for r in old)) // SMALLEST_SHARE)
        for r in old:
            count = max(1, r.n // least)
            pieces.append((r.before, r.first, r.n, count, last + 1))
            last += count
        sizes = self.spark.createDataFrame(pieces, "before long, _first long, _rows long, _pieces long, _id int")
        cut = numbered.join(sizes, "before").withColumn("_at", F.col("_n") - F.col("_first"))
        cut = cut.withColumn("_piece", F.expr("_at * _pieces div _rows"))
        new = (F.col("_id") + F.col("_piece")).cast("int")
        place = F.expr("_at - (_piece * _rows + _pieces - 1) div _pieces")
        return cut.select(*self.order, new.alias(RANGE), place.alias(PLACE), new.alias(PART))

    def _store_ranges(self, ranges: DataFrame, change) -> None:
        """Store where each range begins and ends, and how many rows lie before it."""
        by_low = Window.orderBy("low", RANGE)
        before = F.sum("rows").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
        ranges = ranges.select(
            # The first range takes whatever comes before its first row.
            F.when(F.row_number().over(by_low) > 1, F.col("low")).alias("low"),
            F.lead("low").over(by_low).alias("next"),
            RANGE,
            "rows",
            F.coalesce(before, F.lit(0)).alias("before"),
        )
        change.replace("ranges", ranges.withColumn(PART, F.lit(0)))

    def read(self, name: str, start: int = 1) -> DataFrame:
        """All rows, with their numbers from ``start`` on in the column ``name``."""
        tables = VersionedTables(self.spark, self.root)
        rows = tables.read("rows").join(tables.read("ranges").select(RANGE, "before"), RANGE)
        return rows.select(*self.order, (F.lit(start).cast("long") + F.col("before") + F.col(PLACE)).alias(name))
