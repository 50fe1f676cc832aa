"""Table writes: replace, append by name and replace only the partitions written."""

from __future__ import annotations

from touchline.sources.sinks import append_table, overwrite_partitions, read_table, write_table


def test_write_append_and_partition_overwrite(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "line string, n bigint")
    assert sorted(map(tuple, write_table(first, path).collect())) == [("a", 1), ("b", 2)]
    # Replacing twice leaves the same rows.
    write_table(first, path)
    assert read_table(spark, path).count() == 2
    # Appends align columns by name, whatever their order in the new rows.
    append_table(spark.createDataFrame([(3, "c")], "n bigint, line string"), path)
    assert sorted(map(tuple, read_table(spark, path, ["line", "n"]).collect())) == [("a", 1), ("b", 2), ("c", 3)]

    parts = str(tmp_path / "p")
    write_table(spark.createDataFrame([("a", 1), ("b", 2)], "line string, n bigint"), parts, partition_by=["line"])
    overwrite_partitions(spark.createDataFrame([("b", 20)], "line string, n bigint"), parts, ["line"])
    assert sorted(map(tuple, read_table(spark, parts, ["line", "n"]).collect())) == [("a", 1), ("b", 20)]
