import pytest

from tessera.operators import taxonomy
from tessera.plans import taxonomy as jobs
from tessera.plans.sql import reference_sql
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load
from tests.compare import assert_same, duck

# A small code tree made up for the tests.
SCHEMA = "code_id long, parent_id long, description string, is_taxable boolean, system_id int"
GOLDEN = [
    (1, 0, "Animals", False, 1), (2, 1, "Bovine", False, 1), (3, 2, "cows", True, 1), (4, 2, "beef", True, 1),
    (5, 1, None, False, 1), (6, 5, "goats", True, 1), (7, 0, "Misc", True, 1),
]


def codes(spark, rows=GOLDEN):
    return spark.createDataFrame(rows, SCHEMA)


def test_roots_and_paths_golden(spark):
    tree = codes(spark)
    assert sorted(r.code_id for r in taxonomy.root_codes(tree).collect()) == [1, 7]
    paths = {r.code_id: r.description for r in taxonomy.path_descriptions(tree).collect()}
    assert paths == {1: "", 2: " Bovine", 3: " Bovine cows", 4: " Bovine beef", 5: None, 6: None, 7: ""}


def test_closure_golden(spark):
    rows = {(r.ancestor, r.descendant, r.depth) for r in taxonomy.code_closure(codes(spark)).collect()}
    assert len(rows) == 15
    assert {(2, 3, 0), (1, 3, 1), (0, 3, 2)} <= rows


def test_merge_into_empty_table(spark):
    empty = spark.createDataFrame([], "code_id long, description string")
    merged = taxonomy.merge_descriptions(empty, taxonomy.path_descriptions(codes(spark)))
    assert sorted(r.code_id for r in merged.collect()) == [3, 4, 6, 7]


def test_cycle_fails_and_is_reported(spark):
    rows = GOLDEN + [(10, 11, "x", True, 1), (11, 10, "y", True, 1), (12, 11, "z", True, 1),
                     (13, None, "n", True, 1), (14, 13, "m", True, 1), (15, 99, "o", True, 1)]
    tree = codes(spark, rows)
    with pytest.raises(taxonomy.TreeCycleError):
        taxonomy.code_closure(tree).collect()
    with pytest.raises(taxonomy.TreeCycleError):
        taxonomy.path_descriptions(tree)
    report = {r.code_id: r.problem for r in taxonomy.integrity_report(tree).collect()}
    assert report == {10: "cycle", 11: "cycle", 12: "below_cycle", 13: "null_parent",
                      14: "below_null_parent", 15: "orphan"}


def brute_force_report(rows):
    """Walk up from every code one link at a time."""
    parent = {c: p for c, p, *_ in rows}
    marker = min(p for p in parent.values() if p is not None)
    out = {}
    for code in parent:
        cur, seen, problem = code, set(), None
        while parent[cur] != marker:
            p = parent[cur]
            if p is None or p not in parent:
                kind = "null_parent" if p is None else "orphan"
                problem = kind if cur == code else "below_" + kind
                break
            seen.add(cur)
            cur = p
            if cur == code:
                problem = "cycle"
                break
            if cur in seen:
                problem = "below_cycle"
                break
        if problem:
            out[code] = problem
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_integrity_report_matches_walk_up(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = load(spark, data_dir, "tariff_codes")
    rows = [tuple(r) for r in df.collect()]
    got = {r.code_id: r.problem for r in jobs.tree_integrity_report(spark, data_dir).collect()}
    assert got == brute_force_report(rows)


@pytest.mark.parametrize("name", ["root_codes", "code_closure", "code_subtree_sizes", "path_descriptions",
                                  "branch_members", "code_tree_view", "code_docs_coverage", "seed_code_descriptions",
                                  "feedback_by_branch"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), reference_sql(name))


def test_closure_law(spark, sf001):
    tree = load(spark, sf001, "tariff_codes")
    closure = taxonomy.code_closure(tree).count()
    levels = taxonomy.walk_tree(tree).visited.selectExpr("sum(size(chain))").first()[0]
    assert closure == levels


def test_seed_job_writes_a_version(spark, sf001, tmp_out):
    version = jobs.run_seed(spark, sf001, f"{tmp_out}/store")
    store = VersionedStore(spark, f"{tmp_out}/store")
    assert store.latest() == version == 1
    assert store.read("documents").count() == jobs.seed_code_descriptions(spark, sf001).count()


def test_seed_job_fails_on_cycle_without_writing(spark, tmp_out):
    # A code tree with a loop, made up for the test.
    rows = GOLDEN + [(10, 11, "x", True, 1), (11, 10, "y", True, 1)]
    data_dir = f"{tmp_out}/tables"
    codes(spark, rows).write.parquet(f"{data_dir}/tariff_codes.parquet")
    spark.createDataFrame([(3, "old")], "code_id long, description string").write.parquet(f"{data_dir}/code_docs.parquet")
    with pytest.raises(taxonomy.TreeCycleError):
        jobs.run_seed(spark, data_dir, f"{tmp_out}/store")
    assert VersionedStore(spark, f"{tmp_out}/store").latest() is None


def test_path_options(spark):
    tree = codes(spark)
    with_root = {r.code_id: r.description for r in taxonomy.path_descriptions(tree, include_root=True).collect()}
    assert with_root[1] == " Animals" and with_root[3] == " Animals Bovine cows" and with_root[7] == " Misc"
    under_one = taxonomy.walk_tree(tree, marker=1).reachable.collect()
    assert sorted(r.code_id for r in under_one if r.level == 1) == [2, 5]


def test_a_root_may_be_its_own_parent_in_reports_only(spark, tmp_out):
    rows = [(1, 1), (2, 1), (3, 2), (4, None), (5, 6), (6, 5), (7, 99)]
    table = [(c, p, "text", True, 1) for c, p in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_out}/tariff_codes.parquet")
    got = {r.code_id: r.problem for r in jobs.tree_integrity_report(spark, tmp_out).collect()}
    assert got == brute_force_report(table) == {4: "null_parent", 5: "cycle", 6: "cycle", 7: "orphan"}
    with pytest.raises(Exception, match="own parent"):
        jobs.code_closure(spark, tmp_out)
