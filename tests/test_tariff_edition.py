import pytest
from pyspark.sql import functions as F

from tessera.operators import feedback as fold, taxonomy as tree
from tessera.operators.taxonomy import TreeCycleError
from tessera.plans import feedback, taxonomy
from tessera.operators import search
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load


@pytest.fixture(scope="module")
def folded(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edition") / "store")
    taxonomy.run_seed(spark, sf001, root)
    feedback.run_weekly_fold(spark, sf001, root)
    return VersionedStore(spark, root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_cycle_writes_nothing(spark, sf001, folded):
    codes = load(spark, sf001, "tariff_codes")
    top = codes.agg(F.max("code_id")).first()[0]
    ring = spark.createDataFrame([(top + 1, top + 2, "a", True, 1), (top + 2, top + 1, "b", True, 1)], codes.schema)
    version = folded.latest()
    with pytest.raises(TreeCycleError):
        feedback.adopt_edition(folded, codes.unionByName(ring))
    assert folded.latest() == version


def test_a_new_edition_keeps_folded_feedback(spark, sf001, folded):
    codes = load(spark, sf001, "tariff_codes").withColumns({
        "description": F.concat(F.lit("new "), "description"), "is_taxable": F.col("is_taxable") | (F.col("code_id") % 3 == 0),
    })
    archive, queue = rows(folded.read("archive")), rows(folded.read("queue"))
    version = feedback.adopt_edition(folded, codes)
    queued = load(spark, sf001, "code_feedback")
    seeded = tree.merge_descriptions(load(spark, sf001, "code_docs"), tree.path_descriptions(codes))
    want = fold.append_feedback(seeded, fold.concat_feedback(queued, fold.last_id(queued)))
    assert rows(folded.read("documents")) == rows(want)
    assert (rows(folded.read("archive")), rows(folded.read("queue"))) == (archive, queue)
    assert rows(folded.read("postings").select("term", "code_id", "tf")) == rows(search.postings(want).select("term", "code_id", "tf"))
    assert feedback.adopt_edition(folded, codes) == version
