"""Media folders read as tables."""

import os

from tessera.sources.media import OPEN_BYTES, pack_files, read_media

# File names and bytes made up for the test.
FILES = {
    "12.mp3": b"abc", "song5.mp3": b"de", "7.mp3": b"", "007-live.wav": b"x" * 3_000_000, "3": b"f", ".hidden.mp3": b"g", "_SUCCESS": b"",
    "99999999999999999999.mp3": b"h", "sub/8 été.mp3": b"i", "٣.mp3": b"j",
}
IDS = {"12.mp3": 12, "7.mp3": 7, "007-live.wav": 7, "3": 3, "8 été.mp3": 8}


def test_every_file_is_a_row_with_its_bytes(spark, tmp_out):
    os.makedirs(f"{tmp_out}/sub")
    for name, data in FILES.items():
        with open(f"{tmp_out}/{name}", "wb") as f:
            f.write(data)
    want = {name.split("/")[-1]: data for name, data in FILES.items() if name[0] not in "._"}
    rows = read_media(spark, tmp_out).collect()
    assert {r.file_name: bytes(r.content) for r in rows} == want and len(rows) == len(want)
    assert all(r.length == len(want[r.file_name]) and r.media_id == IDS.get(r.file_name) for r in rows)
    listed = read_media(spark, f"file://{tmp_out}", "*.mp3", content=False)
    assert listed.columns == ["file_name", "media_id", "length"]
    assert {r.file_name: r.length for r in listed.collect()} == {n: len(d) for n, d in want.items() if n.endswith(".mp3")}


def test_an_empty_folder_has_no_rows(spark, tmp_out):
    assert read_media(spark, tmp_out).count() == 0


def test_files_are_packed_by_size():
    files = [("a", 0), ("b", 50 * OPEN_BYTES), ("c", 60 * OPEN_BYTES), ("d", 500 * OPEN_BYTES), ("e", 1)]
    groups = pack_files(files, 100 * OPEN_BYTES)
    assert sum(groups, []) == files and [[name for name, _ in g] for g in groups] == [["a", "b"], ["c"], ["d"], ["e"]]
