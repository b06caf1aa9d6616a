"""Table helpers: typed table creation, materialisation and column scans."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kestrel.config import new_work_path
from kestrel.sources.tables import create_typed_table, materialize, scan_columns


def test_create_typed_table_only_when_absent(spark):
    path = new_work_path(spark, "typed")
    schema = StructType([StructField("name", StringType()), StructField("score", DoubleType())])
    create_typed_table(spark, path, schema)
    empty = spark.read.parquet(path)
    assert empty.count() == 0 and empty.schema == schema
    spark.createDataFrame([("a", 1.0)], schema).write.mode("append").parquet(path)
    create_typed_table(spark, path, schema)  # present: left as it is
    assert spark.read.parquet(path).count() == 1


def test_materialize_as_view_and_table(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    materialize(df.filter("id > 1"), view_name="later_rows")
    assert [r.id for r in spark.table("later_rows").collect()] == [2]
    path = new_work_path(spark, "snapshot")
    stored = materialize(df, view_name="stored_rows", path=path)
    assert stored.count() == 2 and spark.read.parquet(path).count() == 2
    materialize(df.filter("id = 1"), path=path)  # replaced, not appended
    assert spark.read.parquet(path).count() == 1


def test_scan_columns_projection_and_cap(spark):
    df = spark.createDataFrame([(i, float(i), str(i)) for i in range(10)], "a int, b double, c string")
    assert scan_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert scan_columns(df, None, cap=3).count() == 3
    assert scan_columns(df, ["b"], cap=0).count() == 10
