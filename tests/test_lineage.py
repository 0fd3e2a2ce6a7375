"""Written copies of intermediates."""

from wearwatch.operators.lineage import cut_lineage


def test_copy_is_read_by_column(spark):
    copy = cut_lineage(spark.range(100).selectExpr("id", "id % 7 AS a", "id * 2 AS b"))
    assert copy.inputFiles() and copy.agg({"a": "sum"}).first()[0] == sum(i % 7 for i in range(100))
    assert "ReadSchema: struct<a:bigint>" in copy.select("a")._jdf.queryExecution().toString()
