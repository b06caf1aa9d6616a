"""JSON post messages: strict decoding with malformed-message detection, and
encoding back to UTF-8 JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

POST_FIELDS = ["user", "text", "location", "timestamp"]
CORRUPT = "_corrupt_record"

# A post is parsed as the value of a field, which shows whether text follows it.
POST_SCHEMA = StructType([StructField("value", StructType([StructField(f, StringType()) for f in POST_FIELDS])),
                          StructField(CORRUPT, StringType())])

# Strict JSON: no single quotes, no bare NaN/Infinity, no comments or
# unquoted names (Spark's defaults already reject the last two).
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def parse_post(text: Column) -> Column:
    """Struct of ``value``, the four post fields, and the corrupt-record column."""
    return _parse_as_value(text, POST_SCHEMA)


def _parse_as_value(text: Column, schema: StructType | str) -> Column:
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), schema, STRICT_JSON_OPTIONS)


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is exactly one complete JSON object; false for NULL.

    The parser ignores what follows a complete value.  So the text must parse as a field's
    value and also as the only element of a list: whatever follows the
    object breaks one of the two.  ``parsed`` is the text parsed by :func:`parse_post`, if that is at hand.
    """
    if parsed is None:
        parsed = _parse_as_value(text, f"value struct<user string>, {CORRUPT} string")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    options = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    as_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<user string>>", options)
    return F.coalesce(parsed["value"].isNotNull() & parsed[CORRUPT].isNull()
                      & trimmed.startswith("{") & trimmed.endswith("}")
                      & (F.size(as_list) == 1) & as_list[0].isNotNull(), F.lit(False))


def encode_post(fields: list[str] | None = None) -> Column:
    """UTF-8 JSON object value of the post fields (NULL fields are left out)."""
    names = fields or POST_FIELDS
    return F.encode(F.to_json(F.struct(*[F.col(n).alias(n) for n in names])), "UTF-8")
