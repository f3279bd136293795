"""Generic table checks: key, NULL and length rules, and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_rows(df: DataFrame, table: str, key: str, not_null: list[str] = (), max_len: dict[str, int] | None = None) -> DataFrame:
    """Violations of a table's rules: (table_name, key_value, problem).

    duplicate_key once per repeated key value; null_key per row with a NULL
    key; null_<column> per NULL in a required column; too_long per row whose
    text exceeds its limit in characters.
    """
    parts = [
        df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.lit("duplicate_key").alias("problem")),
        df.filter(F.col(key).isNull())
        .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.lit("null_key").alias("problem")),
    ]
    for column in not_null:
        if column != key:
            parts.append(df.filter(F.col(column).isNull()).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.lit(f"null_{column.removesuffix('_id')}").alias("problem")))
    for column, limit in (max_len or {}).items():
        parts.append(df.filter(F.char_length(column) > limit).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.lit("too_long").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_orphans(child: DataFrame, master: DataFrame, key: str, master_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no master row (NULL keys included)."""
    ids = master.select(F.col(master_key or key).alias("_master_key")).distinct()
    return child.join(ids, child[key] == ids["_master_key"], "left_anti")
