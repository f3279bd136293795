"""Client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUAD = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def client_address(forwarded_for: Column, remote_addr: Column) -> Column:
    """forwarded_for when neither NULL nor empty, else remote_addr."""
    return F.when(forwarded_for.isNotNull() & (forwarded_for != ""), forwarded_for).otherwise(remote_addr)


def ipv4_number(address: Column) -> Column:
    """0 for a NULL or empty address; for the first comma-separated entry,
    trimmed, a.b.c.d (each 0-255) gives a*2^24 + b*2^16 + c*2^8 + d; anything
    else (IPv6, 'unknown') gives NULL."""
    first = F.regexp_replace(F.substring_index(address, ",", 1), r"(?U)^\s+|\s+$", "")
    parts = [F.regexp_extract(first, _QUAD, i).try_cast("long") for i in range(1, 5)]
    valid = first.rlike(_QUAD)
    for p in parts:
        valid = valid & p.isNotNull() & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return (
        F.when(address.isNull() | (address == ""), F.lit(0).cast("long"))
        .when(valid, number)
    )
