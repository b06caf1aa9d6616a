"""Landing by registered schemas, against a plain record-by-record decoder."""

import datetime as dt
import json
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kestrel.functions.avro_records import decode_records, record_fields
from kestrel.plans import devices


def zigzag(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def encode(schema_id, fields, values):
    out = b"\0" + schema_id.to_bytes(4, "big")
    for field, value in zip(fields, values):
        if field.null_branch is not None:
            out += zigzag(field.null_branch if value is None else 1 - field.null_branch)
        if value is None:
            continue
        out += {"boolean": lambda: bytes([value]), "double": lambda: struct.pack("<d", value),
                "string": lambda: zigzag(len(value.encode())) + value.encode()}.get(field.kind, lambda: zigzag(value))()
    return out


def decode_one(value, schemas):
    """(schema, values by field) or None, one byte at a time."""
    if value is None or len(value) < 5 or value[0] or int.from_bytes(value[1:5], "big") not in schemas:
        return None
    schema_id, at, out = int.from_bytes(value[1:5], "big"), 5, {}

    def number():
        nonlocal at
        total = shift = 0
        while True:
            b = value[at]
            total |= (b & 127) << shift
            at, shift = at + 1, shift + 7
            if b < 128:
                assert total < 1 << 64
                return (total >> 1) ^ -(total & 1)
            assert shift < 70

    try:
        for field in schemas[schema_id]:
            if field.null_branch is not None:
                branch = number()
                assert branch in (0, 1)
                if branch == field.null_branch:
                    out[field.name] = None
                    continue
            if field.kind == "double":
                out[field.name], at = struct.unpack_from("<d", value, at)[0], at + 8
            elif field.kind == "boolean":
                assert value[at] < 2
                out[field.name], at = bool(value[at]), at + 1
            else:
                out[field.name] = n = number()
                if field.kind == "string":
                    assert 0 <= n <= len(value) - at
                    out[field.name], at = value[at:at + n].decode(), at + n
                elif field.kind == "int":
                    assert -2**31 <= n < 2**31
        return (schema_id, out) if at == len(value) else None
    except (AssertionError, IndexError, struct.error, UnicodeDecodeError):
        return None


def schema_text(**fields):
    return json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields.items()]})


SCHEMAS = {i: record_fields(text) for i, text in {
    3: schema_text(id="long", name="string", level="int"),
    700: schema_text(name=["null", "string"], level="double", on=["boolean", "null"], id="long"),
    70000: schema_text()}.items()}


def test_decoder_agrees_on_valid_and_damaged_records():
    """Records made up for the test; half of them are deliberately corrupted."""
    rng, values = random.Random(8), [None, b"", b"\0\0\0\0", b"\0\0\0\0\3", b"{}", b"\0\0\1\x11\x70", b"\0\0\1\x11\x70\0"]
    for _ in range(4000):
        number = rng.choice([0, 1, -1, 63, -64, 2**31 - 1, -2**31, 2**31, 2**63 - 1, -2**63, rng.randint(-10**6, 10**6)])
        text = rng.choice(["", "é" * 9, "x" * 200, "🙂"])
        value = (encode(3, SCHEMAS[3], [number, text, number]) if rng.random() < 0.5 else
                 encode(700, SCHEMAS[700], [rng.choice([None, text]), rng.random(), rng.choice([None, True, False]), number]))
        if rng.random() < 0.5:
            damaged = bytearray(value)
            for _ in range(rng.randint(1, 3)):
                damaged[rng.randrange(len(damaged))] = rng.choice([0, 1, 2, 127, 128, 255])
            value = bytes(damaged[:rng.choice([len(value), rng.randrange(len(value) + 1)])]) + rng.choice([b"", b"", b"\0"])
        values.append(value)
    got = [None] * len(values)
    column = pa.array([b"before", *values], pa.binary()).slice(1)
    for rows, schema_id, error, columns in decode_records(column, SCHEMAS):
        for at, row in enumerate(rows.tolist()):
            got[row] = None if error else (schema_id, {f.name: c[at].as_py() for f, c in columns.items()})
    assert [repr(g) for g in got] == [repr(decode_one(v, SCHEMAS)) for v in values]
    assert 1500 < sum(g is not None for g in got) < 3500


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_report(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    registry = pq.read_table(f"{folder}/device_schemas.parquet").to_pylist()
    schemas = {r["schema_id"]: record_fields(r["schema_text"]) for r in registry}
    messages = {(m["partition"], m["offset"]): m for m in pq.read_table(f"{folder}/device_messages.parquet").to_pylist()}
    decoded = [(m["timestamp"], *found) for m in messages.values() if (found := decode_one(m["value"], schemas))]
    order, expected = ["int", "long", "double"], set()
    for name in {n for _, _, record in decoded for n in record}:
        having = [(t, i, record[name]) for t, i, record in decoded if name in record]
        kinds = {f.kind for _, i, _ in having for f in schemas[i] if f.name == name}
        kind = max(kinds, key=order.index) if len(kinds) > 1 else kinds.pop()
        filled = [v for *_, v in having if v is not None]
        expected.add((name, {"long": "bigint"}.get(kind, kind), min(t for t, *_ in having).replace(tzinfo=None),
                      len(filled), len(set(filled)), len(decoded)))
    got = devices.widening_topic_landing(spark, folder)
    assert {(*r[:2], r.first_seen.astimezone(dt.timezone.utc).replace(tzinfo=None), *r[3:]) for r in got.collect()} == expected


def message(offset, value, day=1):
    return None, value, "t", 0, offset, dt.datetime(2024, 3, day), 0


def test_later_loads_widen_the_table(spark, tmp_path):
    """Records made up for the test: a second load brings a new field and a wider type."""
    kind = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    path = str(tmp_path / "landed")
    first = spark.createDataFrame([message(1, encode(3, SCHEMAS[3], [9, "a", 4])), message(2, b"{}")], kind)
    devices.land_records(first, {3: SCHEMAS[3]}, path)
    both = first.unionAll(spark.createDataFrame([message(3, encode(700, SCHEMAS[700], [None, 0.5, True, 8]), 2)], kind))
    for _ in range(2):  # the second time, nothing is new
        devices.land_records(both, SCHEMAS, path)
    landed = devices.landed_records(spark, path, SCHEMAS)
    assert dict(landed.dtypes) == {"id": "bigint", "name": "string", "level": "double", "on": "boolean"}
    assert sorted(map(tuple, landed.collect())) == [(8, None, 0.5, True), (9, "a", 4.0, None)]
    assert [(r.offset, r.error) for r in devices.quarantined_records(spark, path).collect()] == [(2, "no schema header")]


def test_types_that_do_not_widen():
    with pytest.raises(TypeError, match="level"):
        devices.widest_types({1: record_fields(schema_text(level="int")), 2: record_fields(schema_text(level="string"))})
    with pytest.raises(ValueError, match="unsupported"):
        record_fields(schema_text(level={"type": "array", "items": "int"}))


def test_empty_topic(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = spark.read.parquet(f"{folder}/device_messages.parquet").limit(0)
    devices.land_records(empty, SCHEMAS, str(tmp_path / "none"))
    assert devices.column_report(spark, str(tmp_path / "none"), SCHEMAS).count() == 0
