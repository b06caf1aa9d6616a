"""Land a topic whose registered schemas keep changing in one table that widens by itself.

The registry holds one Avro record schema per identifier.  A field becomes a stored
column for each type that it ever has (``odometer_mi:int``, ``odometer_mi:long``), so files
of different schemas never conflict and nothing is rewritten when a type
widens.  Readers see one column per field, in the widest type.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.functions.avro_records import ARROW_TYPES, RecordField, decode_records, record_fields
from kestrel.sources.tables import path_exists, read_table
from kestrel.sources.topics import MESSAGE_ID, distinct_messages

DEVICE_TOPIC, REGISTRY = "device_messages", "device_schemas"
MAX_SCHEMAS = 10_000  # sent to every task
NUMBER_TYPES = ["int", "long", "double"]  # from narrow to wide
SPARK_TYPES = {"long": "bigint"}

MESSAGE_COLUMNS = "partition int, offset long, timestamp timestamp, schema_id int, error string, value binary"

Schemas = dict[int, list[RecordField]]


def registered_schemas(registry: DataFrame) -> Schemas:
    """The fields of every schema by its identifier (columns ``schema_id``, ``schema_text``)."""
    rows = registry.select("schema_id", "schema_text").limit(MAX_SCHEMAS + 1).collect()
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(f"a registry may have at most {MAX_SCHEMAS} schemas")
    return {r.schema_id: record_fields(r.schema_text) for r in rows}


def _stored(field: RecordField) -> str:
    return f"{field.name}:{field.kind}"


def _table_schema(schemas: Schemas) -> str:
    columns = {_stored(f): f.kind for fields in schemas.values() for f in fields}
    return ", ".join([MESSAGE_COLUMNS, *(f"`{c}` {kind}" for c, kind in columns.items())])


def widest_types(schemas: Schemas) -> dict[str, str]:
    """The type of each field's column; fails if a field has types that do not widen into each other."""
    kinds: dict[str, set[str]] = {}
    for fields in schemas.values():
        for field in fields:
            kinds.setdefault(field.name, set()).add(field.kind)
    widest = {}
    for name, found in kinds.items():
        if len(found) > 1 and not found <= set(NUMBER_TYPES):
            raise TypeError(f"field {name!r} has the types {', '.join(sorted(found))}, which no column can hold")
        widest[name] = max(found, key=NUMBER_TYPES.index) if len(found) > 1 else next(iter(found))
    return widest


def land_records(messages: DataFrame, schemas: Schemas, path: str) -> None:
    """Append the messages to the table at ``path``; those that cannot be decoded are kept with a reason.

    Messages that the table already holds are left out, so landing them again changes nothing.
    """
    spark = messages.sparkSession
    columns = {_stored(f): ARROW_TYPES[f.kind] for fields in schemas.values() for f in fields}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value")
            for rows, schema_id, error, fields in decode_records(values, schemas):
                some, n = batch.take(pa.array(rows)), len(rows)
                found = {_stored(f): column for f, column in fields.items()}
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in (*MESSAGE_ID, "timestamp")), pa.array([schema_id] * n, pa.int32()),
                     pa.array([error] * n, pa.string()), pa.nulls(n, pa.binary()) if error is None else some.column("value"),
                     *(found[c] if c in found else pa.nulls(n, kind) for c, kind in columns.items())],
                    names=[*MESSAGE_ID, "timestamp", "schema_id", "error", "value", *columns])

    new = distinct_messages(messages).select(*MESSAGE_ID, "timestamp", "value")
    if path_exists(spark, f"{path}/_SUCCESS"):
        new = new.join(_stored_rows(spark, path, {}).select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    (new.mapInArrow(decode, _table_schema(schemas)).withColumn("decoded", F.col("error").isNull())
     .write.mode("append").partitionBy("decoded").parquet(path))


def _stored_rows(spark: SparkSession, path: str, schemas: Schemas) -> DataFrame:
    """The table with the columns of ``schemas``; files from before a field existed hold NULL."""
    return spark.read.schema(_table_schema(schemas) + ", decoded boolean").parquet(path)


def quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """Messages that could not be decoded: ``partition, offset, timestamp, schema_id, error, value``."""
    return _stored_rows(spark, path, {}).where("not decoded").select(*MESSAGE_ID, "timestamp", "schema_id", "error", "value")


def used_schemas(spark: SparkSession, path: str) -> DataFrame:
    """``schema_id, n_records, first_seen`` of every schema that landed records use."""
    return _stored_rows(spark, path, {}).where("decoded").groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"))


def landed_records(spark: SparkSession, path: str, schemas: Schemas) -> DataFrame:
    """All decoded records with one column for each field of ``schemas``, in its widest type."""
    kinds = {_stored(f): f for fields in schemas.values() for f in fields}
    columns = [F.coalesce(*(F.col(f"`{c}`").cast(kind) for c, f in kinds.items() if f.name == name)).alias(name)
               for name, kind in widest_types(schemas).items()]
    return _stored_rows(spark, path, schemas).where("decoded").select(*columns)


def column_report(spark: SparkSession, path: str, schemas: Schemas) -> DataFrame:
    """Per column of the landed table: its type, when it was first seen, and its filled and distinct values.

    Only fields of schemas that landed records use are columns of the table.
    """
    used = {r.schema_id: r for r in used_schemas(spark, path).collect()}  # at most one for each registered schema
    schemas = {i: fields for i, fields in schemas.items() if i in used}
    kinds = widest_types(schemas)
    columns = [(name, SPARK_TYPES.get(kind, kind), min(used[i].first_seen for i, fields in schemas.items()
                                                       if any(f.name == name for f in fields)),
                sum(r.n_records for r in used.values())) for name, kind in kinds.items()]
    report = spark.createDataFrame(columns, "column_name string, column_type string, first_seen timestamp, landed_rows bigint")
    if not columns:
        return report.select("column_name", "column_type", "first_seen", F.lit(0).cast("bigint").alias("filled_rows"),
                             F.lit(0).cast("bigint").alias("distinct_values"), "landed_rows")
    # Adding 0 makes -0.0 and 0.0 one value, as they are equal.
    values = F.explode(F.array(*(F.struct(
        F.lit(name).alias("name"), (F.col(f"`{name}`") + F.lit(0.0) if kind == "double" else F.col(f"`{name}`")).cast("string").alias("value"))
        for name, kind in kinds.items()))).alias("v")
    counts = (landed_records(spark, path, schemas).select(values).where("v.value is not null")
              .groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("name").agg(F.sum("n").alias("filled_rows"), F.count(F.lit(1)).alias("distinct_values")))
    return report.join(F.broadcast(counts), report["column_name"] == counts["name"], "left").select(
        "column_name", "column_type", "first_seen", F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "landed_rows")


def widening_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle status topic by its registered schemas and report the columns of the table."""
    schemas = registered_schemas(read_table(spark, data_dir, REGISTRY))
    path = new_work_path(spark, "device_status")
    land_records(read_table(spark, data_dir, DEVICE_TOPIC), schemas, path)
    return column_report(spark, path, schemas)
