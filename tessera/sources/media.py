"""Media files stored as files, read through a data source of their own.

Spark's binary file source leaves out empty files. This one plans its own partitions from
the folder's listing: files are packed together up to a size, and each task reads the bytes
of its files. Without ``content`` no file is opened at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PARTITION_BYTES = 128 << 20
#: Bytes that opening a file is worth, so that many small files are spread too.
OPEN_BYTES = 1 << 20


class Files(InputPartition):
    """Files that one task reads: paths and sizes."""

    def __init__(self, files: list[tuple[str, int]]):
        super().__init__(files)
        self.files = files


def pack_files(files: list[tuple[str, int]], limit: int = PARTITION_BYTES) -> list[list[tuple[str, int]]]:
    """Files in the order given, cut into groups of about ``limit`` bytes."""
    groups, room = [], 0
    for path, size in files:
        if not groups or room < size + OPEN_BYTES:
            groups.append([])
            room = limit
        groups[-1].append((path, size))
        room -= size + OPEN_BYTES
    return groups


class MediaFolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.glob = options["path"], options.get("fileglob", "*")
        self.content = "content" in schema.names

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File]
        seen = [(f.path, f.size) for f in found if not f.base_name.startswith(("_", ".")) and fnmatchcase(f.base_name, self.glob)]
        return [Files(group) for group in pack_files(sorted(seen))] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path, size in partition.files:
            columns = {"file_name": pa.array([path.rsplit("/", 1)[-1]])}
            if self.content:
                with store.open_input_stream(path) as stream:
                    data = stream.read()
                columns |= {"length": pa.array([len(data)], pa.int64()), "content": pa.array([data], pa.binary())}
            else:
                columns["length"] = pa.array([size], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)


class MediaFolder(DataSource):
    """``spark.read.format("media_folder").option("fileGlob", "*.mp3").load(uri)``: file_name, length, content."""

    @classmethod
    def name(cls) -> str:
        return "media_folder"

    def schema(self) -> str:
        return "file_name string, length long, content binary"

    def reader(self, schema: StructType) -> MediaFolderReader:
        return MediaFolderReader(dict(self.options), schema)


def read_media(spark: SparkSession, path: str, file_glob: str = "*", content: bool = True) -> DataFrame:
    """Files under ``path``, empty ones included: file_name, media_id, length and content.

    media_id is the number that the name starts with, NULL if it starts with none. With
    ``content=False`` the bytes are left out and only the folder is listed. Names that start
    with a dot or an underscore are skipped, as in Spark's own sources.
    """
    spark.dataSource.register(MediaFolder)
    reader = spark.read.format("media_folder").option("fileGlob", file_glob)
    if not content:
        reader = reader.schema("file_name string, length long")
    files = reader.load(path if ":/" in path else f"file://{path}")
    number = F.regexp_extract("file_name", r"^([0-9]+)", 1).try_cast("long").alias("media_id")
    return files.select("file_name", number, "length", *["content"] * content)
