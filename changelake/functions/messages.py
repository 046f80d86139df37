"""Topic messages: encoding, and decoding with exact JSON typing.

A message is a UTF-8 JSON object ``{"id", "wiki", "timestamp", "bot"}``.
Decoding matches field names exactly (case-sensitive).  ``id`` and ``wiki``
keep the text of a JSON string or number; ``timestamp`` must be a JSON
integer in signed 32-bit range; ``bot`` must be a JSON boolean; anything
else is null.  A value that is not one JSON object decodes to four nulls.

``id`` and ``wiki`` are parsed as VARIANT so their JSON type can be checked;
all of it stays inside the JVM.  VARIANT keeps the value of a number, not its
text (``1.50`` reads ``1.5``), so the few messages that may hold other numbers than
plain integers are parsed together with a copy that has its numbers as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.hours import as_col, int32_epoch

MESSAGE_PARSE_SCHEMA = "id variant, wiki variant, timestamp bigint, bot boolean"
DECODED_COLUMNS = ["id", "wiki", "timestamp", "bot"]


# JSON as the standard has it: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# What comes before a number: anything but digits and minus signs, and whole strings.  \G starts where the last match
# ended, so that digits inside a string are never taken for a number.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# A field whose VARIANT may not give back its number's text: a fraction, an exponent, 19 digits or more, or minus zero.
_OTHER_NUMBER = r':[ \t\n\r]*-?(?:0|[0-9]++[.eE]|[0-9]{19})'


def _string_or_number_text(v: Column, quoted: Column) -> Column:
    """The text of a JSON string or number, else null, from its VARIANT and that of the number as a string."""
    t, value = F.schema_of_variant(v), F.variant_get(v, "$", "string")
    is_other_number = (t == "DOUBLE") | t.startswith("DECIMAL") | ((t == "BIGINT") & (value == "0"))
    return F.when(is_other_number, F.variant_get(quoted, "$", "string")).when(t.isin("STRING", "BIGINT"), value)


def value_text(value: Column | str) -> Column:
    """Record value bytes as UTF-8 text."""
    return as_col(value).cast("string")


def with_json_object(df: DataFrame, text: Column, schema: str, into: str, quoted_into: str | None = None) -> DataFrame:
    """Add ``text`` parsed as one JSON object with the fields of ``schema``, or null if it is not one.

    With ``quoted_into``, also add the object with its numbers as strings, or null if all of them are plain integers.

    The text is parsed as the first element of an array whose second is a marker,
    so more text after the object, or a second object, shows up as a changed
    array.  The marker is a hash of the text, which no text can hold by design.
    ``explode`` of a single value keeps its row and stops the optimizer from
    repeating the parse in every expression that uses it.
    """
    marker = F.xxhash64(text)
    copy = F.lit("")
    if quoted_into:
        quoted = F.concat(F.lit(", "), F.regexp_replace(text, _NUMBER, '$1"$2"'))
        copy = F.when(text.rlike(_OTHER_NUMBER), quoted).otherwise(copy)
    wrapped = F.concat(F.lit("["), text, F.lit(', {"_closed": '), marker.cast("string"), F.lit("}"), copy, F.lit("]"))
    parsed = F.from_json(wrapped, f"array<struct<{schema}, _closed bigint>>", STRICT_JSON)
    elements = F.col("_elements")
    is_object = F.get(elements, F.lit(1))["_closed"] == marker
    places = {into: 0} | ({quoted_into: 2} if quoted_into else {})
    return (df.select("*", F.explode(F.array(parsed)).alias("_elements"))
            .withColumns({name: F.when(is_object, F.get(elements, F.lit(i))) for name, i in places.items()})
            .drop("_elements"))


def with_message(records: DataFrame, into: str = "m") -> DataFrame:
    """Add the decoded message of ``value``: ``(id STRING, wiki STRING, timestamp BIGINT, bot BOOLEAN, is_object)``.

    ``timestamp`` is the event time in epoch seconds, already limited to the
    signed 32-bit range.
    """
    m, quoted = F.col("_message"), F.col("_quoted")
    return (with_json_object(records, value_text("value"), MESSAGE_PARSE_SCHEMA, "_message", quoted_into="_quoted")
            .withColumn(into, F.struct(
                _string_or_number_text(m["id"], quoted["id"]).alias("id"),
                _string_or_number_text(m["wiki"], quoted["wiki"]).alias("wiki"),
                int32_epoch(m["timestamp"]).alias("timestamp"),
                m["bot"].alias("bot"),
                m.isNotNull().alias("is_object")))
            .drop("_message", "_quoted"))


def with_event_time(records: DataFrame, into: str) -> DataFrame:
    """Add only the event time of each message (cheaper than a full decode)."""
    return (with_json_object(records, value_text("value"), "timestamp bigint", "_message")
            .withColumn(into, int32_epoch("_message.timestamp")).drop("_message"))


def encode_message(id_: Column | str, wiki: Column | str, timestamp: Column | str,
                   bot: Column | str) -> Column:
    """UTF-8 JSON bytes of the four message fields, nulls written as null."""
    body = F.struct(as_col(id_).alias("id"), as_col(wiki).alias("wiki"),
                    as_col(timestamp).alias("timestamp"), as_col(bot).alias("bot"))
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
