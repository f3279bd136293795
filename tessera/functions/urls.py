"""Query-string parsing as column expressions.

The query is the text after the first '?', split at '&' into name=value
pieces; pieces without '=' are ignored, names compare case-insensitively and a
name given twice has its values joined by ','. Values are URL-decoded: '+' is
a space and %XX escapes are UTF-8 bytes; a '%' not followed by two hex digits
stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_decode_lenient(value: Column) -> Column:
    """URL-decode, keeping malformed '%' escapes literally."""
    escaped = F.regexp_replace(value, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def query_pieces(url: Column) -> Column:
    """array<struct<name: string, value: string>> of the url's parameters."""
    query = F.when(F.instr(url, "?") > 0, F.regexp_replace(url, r"^[^?]*\?", "")).otherwise(F.lit(""))
    pieces = F.filter(F.split(query, "&"), lambda p: F.instr(p, "=") > 0)
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.lower(F.substring_index(p, "=", 1)).alias("name"),
            url_decode_lenient(F.regexp_replace(p, r"^[^=]*=", "")).alias("value"),
        ),
    )


def has_param(pieces: Column, name: str) -> Column:
    return F.exists(pieces, lambda s: s["name"] == F.lit(name))


def param(pieces: Column, name: str) -> Column:
    """The parameter's decoded value (repeats joined by ','), NULL when absent."""
    values = F.transform(F.filter(pieces, lambda s: s["name"] == F.lit(name)), lambda s: s["value"])
    return F.when(F.size(values) > 0, F.array_join(values, ","))


def replace_param(url: Column, name: str, value: str) -> Column:
    """The url with ``value`` for every non-empty value of the parameter; all else stays as written."""
    start = F.instr(url, "?")
    pieces = F.transform(
        F.split(F.substring(url, start + 1, F.length(url)), "&"),
        lambda p: F.when(
            (F.instr(p, "=") > 0) & (F.instr(p, "=") < F.length(p)) & (F.lower(F.substring_index(p, "=", 1)) == name),
            F.concat(F.substring_index(p, "=", 1), F.lit(f"={value}")),
        ).otherwise(p),
    )
    return F.when(start > 0, F.concat(F.substring(url, F.lit(1), start), F.array_join(pieces, "&"))).otherwise(url)
