"""Captured server-sent-event frames and the ingest domain rule.

A frame is the text between blank lines of a capture.  Its payload is its
``data:`` lines, each without the prefix and one optional following space,
joined by a newline; a carriage return before a line end is not content.
Frames with no ``data:`` line (comments, heartbeats) carry no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.hours import as_col
from changelake.functions.messages import with_json_object

# Ingest keeps events of encyclopedia language editions: the host is one or
# more lower-case ASCII letters followed by ".wikipedia.org" and nothing else.
WIKIPEDIA_DOMAIN_PATTERN = r"^[a-z]+[.]wikipedia[.]org\z"

# (?m): ^ and $ at every line; (?d): only \n ends a line, so separators such
# as U+2028 inside a JSON string stay part of the payload.
_DATA_LINE = r"(?md)^data: ?(.*?)\r?$"

FEED_PARSE_SCHEMA = "meta variant, id bigint, wiki string, timestamp bigint, bot boolean"

REJECT_NOT_JSON = "not_json"
REJECT_NO_DOMAIN = "no_domain"


def frame_payload(frame: Column | str) -> Column:
    """The frame's joined ``data:`` lines, or null for a frame without any."""
    lines = F.regexp_extract_all(as_col(frame), F.lit(_DATA_LINE), 1)
    return F.when(F.size(lines) > 0, F.array_join(lines, "\n"))


def domain_kept(domain: Column | str) -> Column:
    """True for hosts of encyclopedia language editions; null for null."""
    return as_col(domain).rlike(WIKIPEDIA_DOMAIN_PATTERN)


def with_parsed_payload(frames: DataFrame, into: str) -> DataFrame:
    """Add the payload's ``meta`` (VARIANT), ``id``, ``wiki``, ``timestamp``, ``bot``; null if it is not one object."""
    return with_json_object(frames, F.col("payload"), FEED_PARSE_SCHEMA, into)


def payload_domain(parsed: Column) -> Column:
    """``meta.domain`` when it is a JSON string, else null."""
    d = F.try_variant_get(parsed["meta"], "$.domain", "variant")
    return F.when(F.schema_of_variant(d) == F.lit("STRING"), F.variant_get(d, "$", "string"))


def reject_reason(payload: Column | str, parsed: Column, domain: Column) -> Column:
    """``not_json``, ``no_domain`` or null for a readable payload."""
    return (F.when(as_col(payload).isNull(), F.lit(None).cast("string"))
            .when(parsed.isNull(), F.lit(REJECT_NOT_JSON))
            .when(domain.isNull(), F.lit(REJECT_NO_DOMAIN)))
