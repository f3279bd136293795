import os

from tessera.operators import integrity, taxonomy
from tessera.sources.media import read_media
from tests.test_taxonomy import codes


def test_check_rows_rules(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([(1, 5, "ab"), (1, None, "abc"), (None, 2, None), (3, 4, "abcd")],
                               "id long, code_id long, description string")
    got = {(r.key_value, r.problem) for r in integrity.check_rows(df, "t", "id", ["id", "code_id"], {"description": 3}).collect()}
    assert got == {(1, "duplicate_key"), (None, "null_key"), (1, "null_code"), (3, "too_long")}


def test_find_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id long, code_id long")
    master = spark.createDataFrame([(10,)], "code_id long")
    assert sorted(r.id for r in integrity.find_orphans(child, master, "code_id").collect()) == [2, 3]


def test_branch_of_given_codes(spark):
    given = spark.createDataFrame([(2,), (5,)], "code_id long")
    got = sorted((r.branch_code_id, r.code_id, r.depth, r.branch_size) for r in taxonomy.branch(codes(spark), given).collect())
    assert got == [(2, 3, 0, 2), (2, 4, 0, 2), (5, 6, 0, 1)]


def test_read_media_files(spark, tmp_out):
    folder = os.path.join(tmp_out, "media")
    os.makedirs(folder)
    for media_id, payload in ((7, b"abc"), (12, b"")):
        with open(os.path.join(folder, f"{media_id}.mp3"), "wb") as f:
            f.write(payload)
    got = {r.media_id: (r.length, bytes(r.content)) for r in read_media(spark, folder, "*.mp3").collect()}
    assert got == {7: (3, b"abc"), 12: (0, b"")}
    assert sorted(r.length for r in read_media(spark, folder).select("media_id", "length").collect()) == [0, 3]
