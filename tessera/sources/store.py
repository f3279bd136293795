"""A folder of numbered table versions.

Jobs that change several tables together (documents, archive and queue in the
feedback fold) write the changed tables into a new version folder and then
write a commit marker holding the version's manifest: for every table, the
folders that make it up. Unchanged tables point at older folders instead of
being copied, and an append-only table gains one folder per commit. A table
partitioned by a column can have some partition values replaced: the new
folder holds them and older folders stop serving them. A table can also be
updated by key: the new folder holds the rows of some keys, and reading takes
each key from the last folder that has it. Readers take the newest
committed manifest, so a failed run leaves nothing visible and the previous
version stays intact. Nothing is ever deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
#: Folder value that Spark writes for a NULL partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _folders(self) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(root)]
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def _marker(self, version: int) -> str:
        return f"{self.root}/v{version:08d}/{MARKER}"

    def versions(self) -> list[int]:
        return [v for v in self._folders() if self._fs.exists(self._Path(self._marker(v)))]

    def latest(self) -> int | None:
        return next((v for v in reversed(self._folders()) if self._fs.exists(self._Path(self._marker(v)))), None)

    def _partition_values(self, path: str, column: str) -> tuple[list[str], bool]:
        """The values of ``column`` that the folders below ``path`` hold, and whether NULL is among them."""
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(path))]
        found = [unquote(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}=")]
        return sorted(v for v in found if v != NULL_PARTITION), NULL_PARTITION in found

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {"tables": {}, "meta": {}}
        stream = self._fs.open(self._Path(self._marker(version)))
        try:
            jio = self.spark._jvm.java.io
            text = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return json.loads(text)

    def meta(self, version: int | None = None) -> dict:
        return self.manifest(version).get("meta", {})

    def has(self, table: str, version: int | None = None) -> bool:
        return table in self.manifest(version)["tables"]

    def _updated(self, folders: list, reader) -> DataFrame:
        """Rows of folders of which later ones take over the keys they name."""
        parts, named = [], []
        for number, entry in enumerate(folders):
            path = entry if isinstance(entry, str) else entry["path"]
            parts.append(reader.parquet(f"{self.root}/{path}").withColumn("_folder", F.lit(number)))
            if isinstance(entry, dict):
                key = entry["key"]
                named.append(self._keys(entry).withColumn("_last", F.lit(number)))
        rows, last = parts[0], named[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        for keys in named[1:]:
            last = last.unionByName(keys)
        joined = rows.join(last.groupBy(key).agg(F.max("_last").alias("_last")), key, "left")
        kept = joined.filter(F.col("_last").isNull() | (F.col("_folder") >= F.col("_last")))
        return kept.select([c for c in parts[0].columns if c != "_folder"])

    def _keys(self, entry: dict) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{entry['keys']}").select(entry["key"]).distinct()

    def keys_changed(self, table: str, since: str, version: int | None = None) -> DataFrame | None:
        """Keys updated in ``table`` after ``since`` was made to stand for what it held;
        None if that cannot be told, because the table was replaced in between."""
        tables = self.manifest(version)["tables"]
        old, later = tables[since], tables[table][len(tables[since]) :]
        if tables[table][: len(old)] != old or not later or not all(isinstance(e, dict) and "keys" in e for e in later):
            return None
        keys = self._keys(later[0])
        for entry in later[1:]:
            keys = keys.unionByName(self._keys(entry))
        return keys.distinct()

    def read(self, table: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
        folders = self.manifest(version)["tables"][table]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if any(isinstance(f, dict) and "keys" in f for f in folders):
            return self._updated(folders, reader)
        plain = [f"{self.root}/{f}" for f in folders if isinstance(f, str)]
        parts = []
        if plain:
            parts.append(reader.parquet(*plain))
        for entry in (f for f in folders if isinstance(f, dict)):
            df = reader.parquet(f"{self.root}/{entry['path']}")
            served = F.col(entry["column"]).cast("string").isin(entry["values"])
            if entry.get("nulls"):
                served = served | F.col(entry["column"]).isNull()
            parts.append(df.filter(served))
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def commit(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
               meta: dict | None = None, replace_partitions: dict[str, tuple[DataFrame, str]] | None = None,
               same: dict[str, str] | None = None, update: dict[str, tuple[DataFrame, DataFrame | None, str]] | None = None) -> int:
        """Write a new version: ``replace`` tables get a fresh folder, ``append``
        tables add one folder to their list, ``replace_partitions`` tables
        (DataFrame, partition column) take over the partition values they hold
        from older folders; ``update`` tables (rows, keys, key column) get new rows
        for the keys given, by default those of the rows, and a key without rows
        is gone; ``same`` lets a table name stand for what another
        table holds in this version; other tables keep their folders."""
        current = self.manifest()
        tables = {k: list(v) for k, v in current["tables"].items()}
        # A folder left by a failed run is never reused or removed.
        version = max(self._folders() or [0]) + 1
        rel = f"v{version:08d}"
        for name, df in (replace or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}/{name}")
            tables[name] = [f"{rel}/{name}"]
        for name, df in (append or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}/{name}")
            tables[name] = tables.get(name, []) + [f"{rel}/{name}"]
        for name, (df, column) in (replace_partitions or {}).items():
            df.write.mode("errorifexists").partitionBy(column).parquet(f"{self.root}/{rel}/{name}")
            values, nulls = self._partition_values(f"{self.root}/{rel}/{name}", column)
            kept = []
            for entry in tables.get(name, []):
                left = [v for v in entry["values"] if v not in values]
                still_nulls = entry.get("nulls", False) and not nulls
                if left or still_nulls:
                    kept.append({**entry, "values": left, "nulls": still_nulls})
            tables[name] = kept + [{"path": f"{rel}/{name}", "column": column, "values": values, "nulls": nulls}]
        for name, (df, keys, column) in (update or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}/{name}")
            if keys is not None:
                keys.select(column).write.mode("errorifexists").parquet(f"{self.root}/{rel}/{name}-keys")
            entry = {"path": f"{rel}/{name}", "keys": f"{rel}/{name}" + "-keys" * (keys is not None), "key": column}
            tables[name] = tables[name] + [entry]
        for name, source in (same or {}).items():
            tables[name] = list(tables[source])
        merged_meta = dict(current.get("meta", {}))
        merged_meta.update(meta or {})
        out = self._fs.create(self._Path(self._marker(version)), False)
        try:
            out.write(bytearray(json.dumps({"tables": tables, "meta": merged_meta}).encode("utf-8")))
        finally:
            out.close()
        return version
