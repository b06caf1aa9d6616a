"""Framed Avro ping records, encoded and decoded with built-in column functions.

A framed message is byte 0x00, a 4-byte big-endian schema id, then one Avro
binary record.  Ping records are flat: ``int`` (zig-zag varint), ``double``
(8-byte little-endian IEEE 754) and ``string`` (varint byte length, then
UTF-8).  Decoding reads a handful of big-endian words from the message
(``conv`` of the hex of a substring) and takes bytes, varints and doubles
out of them with shifts and masks, so the whole codec stays inside the JVM
and whole-stage code generation; no Python worker and no external Avro
package is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AvroField:
    name: str
    avro_type: str  # "int", "double" or "string"


# Ping record schemas by registry id.  Id 2 appends a heading.
PING_SCHEMAS: dict[int, tuple[AvroField, ...]] = {
    1: (AvroField("driver_id", "int"), AvroField("latitude", "double"),
        AvroField("longitude", "double"), AvroField("speed_mph", "double"),
        AvroField("timestamp", "string")),
    2: (AvroField("driver_id", "int"), AvroField("latitude", "double"),
        AvroField("longitude", "double"), AvroField("speed_mph", "double"),
        AvroField("timestamp", "string"), AvroField("heading", "double")),
}

# The ping topic writes string lengths as plain (unsigned) varints.  Standard
# Avro zig-zag encodes them like longs; pass ``zigzag_lengths=True`` for that.
ZIGZAG_STRING_LENGTHS = False

_TWO_POW_52 = 4503599627370496.0
_INT_LIMIT = 1 << 32


def _word(value: Column, pos: Column, nbytes: int, signed: bool = False) -> Column:
    """Big-endian integer of the ``nbytes`` bytes at 0-based ``pos``; bytes
    past the end of the message read as zero.  One hex/conv round per word
    keeps the decode cheap: every byte below is taken out with constant
    shifts and masks."""
    text = F.rpad(F.hex(F.substr(value, pos + 1, F.lit(nbytes))), 2 * nbytes, "0")
    return F.conv(text, 16, -10 if signed else 10).cast("long")


def _byte_swap64(x: Column) -> Column:
    """Reverse the byte order of a 64-bit value (little- to big-endian)."""
    out = None
    for k in range(8):
        byte = F.shiftrightunsigned(x, 8 * k).bitwiseAND(0xFF)
        part = F.shiftleft(byte, 8 * (7 - k))
        out = part if out is None else out.bitwiseOR(part)
    return out


def double_parts(bits: Column) -> tuple[Column, Column]:
    """(biased exponent, mantissa) of an IEEE 754 bit pattern."""
    return (F.shiftright(bits, 52).bitwiseAND(0x7FF),
            bits.bitwiseAND(0xFFFFFFFFFFFFF).cast("double"))


def compose_double(negative: Column, exponent: Column, mantissa: Column) -> Column:
    """The double with these sign, biased exponent and mantissa, exactly.

    Every branch multiplies exact values by an exact power of two, so no
    rounding happens; NaN, infinities, subnormals and -0.0 are kept.
    """
    magnitude = (
        F.when(exponent == 0x7FF,
               F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa * F.pow(F.lit(2.0), F.lit(-1074.0)))
        .otherwise((F.lit(1.0) + mantissa / F.lit(_TWO_POW_52))
                   * F.pow(F.lit(2.0), (exponent - 1023).cast("double"))))
    return F.when(negative, -magnitude).otherwise(magnitude)


def _window_bytes(window: Column, count: int) -> list[Column]:
    """The ``count`` bytes of a big-endian word of ``count`` bytes."""
    return [F.shiftrightunsigned(window, 8 * (count - 1 - k)).bitwiseAND(0xFF)
            for k in range(count)]


def _varint(raw_bytes: list[Column]) -> tuple[Column, Column]:
    """(byte length, unsigned value) of a varint given its candidate bytes.
    NULL when no byte ends the varint."""
    length = None
    for k, b in enumerate(raw_bytes):
        length = (F.when(b < 128, F.lit(k + 1)) if length is None
                  else length.when(b < 128, F.lit(k + 1)))
    value = None
    total = None
    for k in range(len(raw_bytes)):
        part = F.shiftleft(raw_bytes[k].bitwiseAND(127).cast("long"), 7 * k)
        total = part if total is None else total + part
        value = (F.when(length == k + 1, total) if value is None
                 else value.when(length == k + 1, total))
    return length, value


def _unzigzag(raw: Column) -> Column:
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-(raw.bitwiseAND(1)))


def decode_framed_pings(messages: DataFrame, value_col: str = "value",
                        zigzag_lengths: bool = ZIGZAG_STRING_LENGTHS) -> DataFrame:
    """Decode framed ping records; adds the payload columns and ``decode_error``.

    Added columns: ``schema_id``, ``driver_id``, ``latitude``, ``longitude``,
    ``speed_mph``, ``ping_time_text``, ``heading`` (NULL for schema 1) and
    ``decode_error`` (NULL when the message decodes; otherwise the reason:
    empty message, bad magic byte, unknown schema id, malformed record,
    truncated record or trailing bytes).  Payload columns of undecodable
    messages are NULL.  All other input columns pass through.

    Every intermediate value (words, single bytes, swapped bit patterns) is
    its own column in its own projection, so each expression reads plain
    column inputs and code generation computes each value once.
    """
    keep = list(messages.columns)
    v, n = F.col(value_col), F.col("_n")
    col = F.col

    def step(df: DataFrame, live: list[str], **cols: Column) -> DataFrame:
        # Only the columns still needed travel on, so every projection stays
        # narrow.  (The fused stage is still larger than the JIT's default
        # method limit; see kestrel.config.JIT_OPTIONS.)
        return df.select(*keep, *live, *[c.alias(name) for name, c in cols.items()])

    df = step(messages, [], _n=F.octet_length(v))
    df = step(df, ["_n"], _head=_word(v, F.lit(0), 5), _w1=_word(v, F.lit(5), 5))
    b1 = _window_bytes(col("_w1"), 5)
    df = step(df, ["_n", "_head"], **{f"_b1_{k}": b for k, b in enumerate(b1)})
    d_len, d_raw = _varint([col(f"_b1_{k}") for k in range(5)])
    df = step(df, ["_n"], _magic=F.shiftrightunsigned(col("_head"), 32),
              _schema=col("_head").bitwiseAND(0xFFFFFFFF), _d_len=d_len, _d_raw=d_raw)
    head = ["_n", "_magic", "_schema", "_d_len", "_d_raw"]
    p_dbl = F.lit(5) + col("_d_len")
    df = step(df, head, _x_lat=_word(v, p_dbl, 8, signed=True),
              _x_lon=_word(v, p_dbl + 8, 8, signed=True),
              _x_speed=_word(v, p_dbl + 16, 8, signed=True),
              _p_str=p_dbl + 24, _w2=_word(v, p_dbl + 24, 5))
    b2 = _window_bytes(col("_w2"), 5)
    doubles = ("lat", "lon", "speed")
    df = step(df, head + ["_p_str"],
              **{f"_bits_{d}": _byte_swap64(col(f"_x_{d}")) for d in doubles},
              **{f"_b2_{k}": b for k, b in enumerate(b2)})
    s_len_len, s_len_raw = _varint([col(f"_b2_{k}") for k in range(5)])
    parts = {}
    for d in doubles:
        exponent, mantissa = double_parts(col(f"_bits_{d}"))
        parts.update({f"_neg_{d}": col(f"_bits_{d}") < 0, f"_exp_{d}": exponent,
                      f"_man_{d}": mantissa})
    df = step(df, head + ["_p_str"], _s_len_len=s_len_len,
              _s_len=_unzigzag(s_len_raw) if zigzag_lengths else s_len_raw, **parts)
    df = step(df, head + ["_p_str", "_s_len_len", "_s_len"],
              **{f"_{d}": compose_double(col(f"_neg_{d}"), col(f"_exp_{d}"), col(f"_man_{d}"))
                 for d in doubles})
    body = head + ["_p_str", "_lat", "_lon", "_speed", "_s_len_len", "_s_len"]
    is_v2 = col("_schema") == 2
    p_txt = col("_p_str") + col("_s_len_len")
    p_tail = p_txt + col("_s_len")
    df = step(df, body, _p_txt=p_txt,
              _end=p_tail + F.when(is_v2, F.lit(8)).otherwise(F.lit(0)),
              _x_head=F.when(is_v2, _word(v, p_tail, 8, signed=True)))
    error = (
        F.when(n.isNull() | (n < 5), F.lit("empty message"))
        .when(col("_magic") != 0, F.lit("bad magic byte"))
        .when(~col("_schema").isin(*PING_SCHEMAS.keys()), F.lit("unknown schema id"))
        # Bytes past the end read as zero, which ends any varint; a record
        # that needed them ends past the message and is reported truncated.
        .when(col("_end") > n, F.lit("truncated record"))
        .when(col("_d_len").isNull() | (col("_d_raw") >= _INT_LIMIT)
              | col("_s_len_len").isNull(), F.lit("malformed record"))
        .when(col("_end") < n, F.lit("trailing bytes")))
    df = step(df, body + ["_p_txt"], _bits_head=_byte_swap64(col("_x_head")),
              decode_error=error)
    h_exp, h_man = double_parts(col("_bits_head"))
    df = step(df, body + ["_p_txt", "decode_error"], _neg_head=col("_bits_head") < 0,
              _exp_head=h_exp, _man_head=h_man)
    ok = col("decode_error").isNull()
    decoded = F.struct(
        F.when(ok, col("_schema").cast("int")).alias("schema_id"),
        F.when(ok, _unzigzag(col("_d_raw")).cast("int")).alias("driver_id"),
        F.when(ok, col("_lat")).alias("latitude"),
        F.when(ok, col("_lon")).alias("longitude"),
        F.when(ok, col("_speed")).alias("speed_mph"),
        F.when(ok, F.substr(v, col("_p_txt") + 1, col("_s_len")).cast("string"))
        .alias("ping_time_text"),
        F.when(ok & is_v2, compose_double(col("_neg_head"), col("_exp_head"), col("_man_head")))
        .alias("heading"),
        col("decode_error").alias("decode_error"))
    # A one-element generator ends the decode.  Filters on the decoded columns
    # (such as "decode_error IS NULL") cannot be pushed through it, so the
    # optimizer never copies the decode expressions into a filter below: the
    # decode runs once per message.
    return df.select(*keep, F.inline(F.array(decoded)))


def _byte_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def zigzag_varint_hex(value: Column, signed: bool = True) -> Column:
    """Hex text of an Avro varint (zig-zag encoded when ``signed``)."""
    v = value.cast("long")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63)) if signed else v
    count = F.lit(1)
    for k in range(1, 10):
        count = count + F.when(F.shiftrightunsigned(z, 7 * k) > 0, F.lit(1)).otherwise(F.lit(0))
    parts = []
    for k in range(10):
        group = F.shiftrightunsigned(z, 7 * k).bitwiseAND(127)
        byte = group + F.when(count > k + 1, F.lit(128)).otherwise(F.lit(0))
        piece = _byte_hex(byte)
        parts.append(piece if k == 0 else F.when(count > k, piece))
    return F.concat_ws("", *parts)


def double_le_hex(value: Column) -> Column:
    """Hex text of a double as 8 little-endian IEEE 754 bytes (NaN kept)."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"),
                     value.cast("double")).cast("long")
    be = F.lpad(F.hex(bits), 16, "0")
    return F.concat(*[F.substr(be, F.lit(2 * k + 1), F.lit(2)) for k in range(7, -1, -1)])


def string_hex(value: Column, zigzag_lengths: bool = ZIGZAG_STRING_LENGTHS) -> Column:
    """Hex text of an Avro string: varint byte length, then UTF-8 bytes."""
    utf8 = F.encode(value, "UTF-8")
    return F.concat(zigzag_varint_hex(F.octet_length(utf8), signed=zigzag_lengths), F.hex(utf8))


def encode_framed_record(schema_id: int, fields: list[tuple[Column, str]],
                         zigzag_lengths: bool = ZIGZAG_STRING_LENGTHS) -> Column:
    """Binary framed Avro value for one flat record.

    ``fields`` are (column, avro type) pairs in schema order.  Every field
    must be non-NULL; callers enforce that contract first.
    """
    pieces = [F.lit("00" + format(schema_id, "08X"))]
    for column, avro_type in fields:
        if avro_type == "int":
            pieces.append(zigzag_varint_hex(column))
        elif avro_type == "double":
            pieces.append(double_le_hex(column))
        elif avro_type == "string":
            pieces.append(string_hex(column, zigzag_lengths))
        else:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
    return F.unhex(F.concat(*pieces))
