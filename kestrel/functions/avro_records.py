"""Decode framed Avro records by schemas that are only known at run time.

A value is a zero byte, a big-endian schema identifier and one record in standard
Avro binary encoding.  Records are flat: boolean, int, long, double and string
fields, some in a union with null.  All records of a batch that share a
schema are decoded at once, field by field, on Arrow buffers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ARROW_TYPES = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
HEADER = 5
NO_HEADER, UNKNOWN_SCHEMA, BROKEN_RECORD = "no schema header", "unknown schema", "not exactly one record"


class RecordField(NamedTuple):
    name: str
    kind: str
    null_branch: int | None  # of the field's union; None if it is no union


def record_fields(schema_text: str) -> list[RecordField]:
    """The fields of a flat Avro record schema, in order."""
    schema, fields = json.loads(schema_text), []
    for field in schema["fields"]:
        branches = field["type"] if isinstance(field["type"], list) else [field["type"]]
        kinds = [b["type"] if isinstance(b, dict) else b for b in branches]
        valued = [k for k in kinds if k != "null"]
        if len(valued) != 1 or valued[0] not in ARROW_TYPES or len(kinds) > 2:
            raise ValueError(f"field {field['name']!r} has the unsupported type {field['type']}")
        null_branch = kinds.index("null") if "null" in kinds else None
        fields.append(RecordField(field["name"], valued[0], null_branch))
    return fields


class _Reader:
    """Positions in many records that are read side by side; ``ok`` marks those that fit so far."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, start.copy(), end
        self.ok = np.ones(len(start), bool)

    def skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold so many more bytes, and where these start."""
        fits = self.at[rows] + sizes <= self.end[rows]
        self.ok[rows[~fits]] = False
        rows, start = rows[fits], self.at[rows][fits]
        self.at[rows] += sizes if np.isscalar(sizes) else sizes[fits]
        return rows, start

    def numbers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Zig-zag varints: the rows that hold one, and its value."""
        values, pending = np.zeros(len(self.at), np.uint64), rows
        for shift in range(0, 70, 7):
            pending, start = self.skip(pending, 1)
            bytes_ = self.data[start].astype(np.uint64)
            if shift == 63:  # only one bit is left
                self.ok[pending[bytes_ > 1]] = False
            values[pending] |= (bytes_ & np.uint64(127)) << np.uint64(shift)
            pending = pending[bytes_ >= 128]
        self.ok[pending] = False
        rows = rows[self.ok[rows]]
        values = values[rows]
        return rows, (values >> np.uint64(1)).astype(np.int64) ^ -(values & np.uint64(1)).astype(np.int64)

    def column(self, field: RecordField) -> pa.Array:
        """The next field of all records; NULL where a record has none or is broken."""
        rows = np.flatnonzero(self.ok)
        if field.null_branch is not None:
            rows, branch = self.numbers(rows)
            self.ok[rows[(branch < 0) | (branch > 1)]] = False
            rows = rows[branch == 1 - field.null_branch]
        if field.kind == "string":
            rows, sizes = self.numbers(rows)
            self.ok[rows[sizes < 0]] = False
            rows, sizes = rows[sizes >= 0], sizes[sizes >= 0]
            rows, sizes, start = self._sized(rows, sizes)
            return self._strings(rows, start, sizes)
        if field.kind in ("int", "long"):
            rows, values = self.numbers(rows)
            if field.kind == "int":
                fits = np.abs(values + 0.5) < 2**31
                self.ok[rows[~fits]] = False
                rows, values = rows[fits], values[fits]
        elif field.kind == "double":
            rows, start = self.skip(rows, 8)
            values = self.data[start[:, None] + np.arange(8)].copy().view("<f8").ravel()
        else:
            rows, start = self.skip(rows, 1)
            values = self.data[start]
            self.ok[rows[values > 1]] = False
        out = np.zeros(len(self.at), values.dtype)
        out[rows] = values
        missing = np.ones(len(self.at), bool)
        missing[rows] = False
        return pa.array(out, mask=missing).cast(ARROW_TYPES[field.kind], safe=False)

    def _sized(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fits = sizes <= self.end[rows] - self.at[rows]  # sizes may be too large to add
        self.ok[rows[~fits]] = False
        rows, sizes = rows[fits], sizes[fits]
        return rows, sizes, self.skip(rows, sizes)[1]

    def _strings(self, rows: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> pa.Array:
        lengths = np.zeros(len(self.at), np.int64)
        lengths[rows] = sizes
        ends = np.concatenate(([0], np.cumsum(lengths)))
        content = self.data[np.arange(ends[-1]) + np.repeat(start - ends[rows], sizes)]
        missing = np.ones(len(self.at), bool)
        missing[rows] = False
        present = pa.py_buffer(np.packbits(~missing, bitorder="little"))
        texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [present, pa.py_buffer(ends), pa.py_buffer(content)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some are not UTF-8
            values = texts.to_pylist()
            for row in rows.tolist():
                try:
                    values[row] = values[row].decode()
                except UnicodeDecodeError:
                    self.ok[row], values[row] = False, None
            return pa.array(values, pa.string())


def decode_records(values: pa.Array, schemas: dict[int, list[RecordField]]
                   ) -> Iterator[tuple[np.ndarray, int | None, str | None, dict[RecordField, pa.Array]]]:
    """Rows of ``values`` (binary) in groups: ``(rows, schema_id, error, columns)``.

    Each row is in exactly one group, which holds decoded records of one schema with a
    column for each field, or values that fail for one reason.  NULL has no header.
    """
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:][:len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    start, end = offsets[:-1], offsets[1:]
    framed = (end - start >= HEADER) & values.is_valid().to_numpy(zero_copy_only=False)
    framed[framed] = data[start[framed]] == 0
    ids = np.full(len(values), -1, np.int64)
    ids[framed] = data[start[framed, None] + np.arange(1, HEADER)].astype(np.int64) @ (1 << np.arange(24, -1, -8))
    known = np.isin(ids, list(schemas))
    for reason, rows in ((NO_HEADER, np.flatnonzero(~framed)), (UNKNOWN_SCHEMA, np.flatnonzero(framed & ~known))):
        if len(rows):
            yield rows, None, reason, {}
    for schema_id in np.unique(ids[known]).tolist():
        rows = np.flatnonzero(ids == schema_id)
        reader = _Reader(data, start[rows] + HEADER, end[rows])
        columns = {field: reader.column(field) for field in schemas[schema_id]}
        right = reader.ok & (reader.at == reader.end)
        if not right.all():
            yield rows[~right], schema_id, BROKEN_RECORD, {}
        if right.any():
            yield rows[right], schema_id, None, {f: c.filter(pa.array(right)) for f, c in columns.items()}
