"""Edges looked up by one end, values kept as updates, and the loops built on them."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.operators import algorithms as A
from weft.operators import as_of, frontier
from weft.operators.frontier import EdgeIndex, Versions
from weft.plans import member_algorithms as ma
from weft.plans import member_views as mv
from weft.plans import text_jobs
from weft.session import materialize


def as_map(df):
    return {r[0]: r[1] for r in df.collect()}


def test_a_hub_s_edges_span_several_partitions(spark):
    n = F.col("id")
    edges = spark.range(0, 20_000, 1, 8).select(F.when(n % 4 > 0, -1).otherwise(n).alias("src"), n.alias("dst"))
    index = EdgeIndex(edges, "src", piece_edges=1000)
    sizes = [r["count"] for r in index.edges.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 0.4 * 20_000  # one vertex holds three quarters
    hub = index.meet(spark.createDataFrame([(-1, "x"), (4, "y"), (5, "z")], "id long, tag string"))
    assert hub.groupBy("src", "tag").count().count() == 2 and hub.distinct().count() == 15_001
    index.close()


def test_ranks_and_labels_are_the_same_with_split_hubs(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(0, rng.randrange(40)) for _ in range(90)] + [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    v, e = spark.range(40), spark.createDataFrame(rows, "src long, dst long")
    ranks, components = as_map(A.pagerank(v, e)), as_map(A.strongly_connected_components(v, e))
    monkeypatch.setattr(frontier, "PIECE_EDGES", 10)
    assert as_map(A.pagerank(v, e)) == pytest.approx(ranks) and as_map(A.strongly_connected_components(v, e)) == components


def test_newest_value_wins_across_merges(spark):
    values, expected = Versions(spark.range(5).select("id", F.lit(0).alias("value"))), dict.fromkeys(range(5), 0)
    for k in range(1, 2 * frontier.FOLD_ROUNDS + 3):
        values.put(materialize(spark.createDataFrame([(k % 7, k)], "id long, value int")))
        expected[k % 7] = k
    assert as_map(values.current()) == expected == as_map(values.close())


def test_strong_components_follow_fewer_edges_in_every_pass(spark, monkeypatch):
    kept = []

    def counting(df, name="round", **options):
        out = materialize(df, name, **options)
        if name == "cycle-edges":
            kept.append(out.count())
        return out

    monkeypatch.setattr(A, "materialize", counting)
    ids = list(range(60))
    random.Random(3).shuffle(ids)
    rings = [(a, ids[5 * (i // 5) + (i + 1) % 5]) for i, a in enumerate(ids)]  # twelve rings of five
    e = spark.createDataFrame(rings + [(ids[5 * k], ids[5 * k + 6]) for k in range(11)], "src long, dst long")
    found = as_map(A.strongly_connected_components(spark.range(61), e))
    assert found == {60: 60} | {a: min(ids[5 * (i // 5):5 * (i // 5) + 5]) for i, a in enumerate(ids)}
    assert kept[-1] == 0 and all(a > b for a, b in zip(kept, kept[1:]))


def cores(ids, pairs):
    near = {i: set() for i in ids}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {i: set(n) for i, n in near.items()}, {}, 0
    while left:
        i = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[i]))
        core[i] = k
        for j in left.pop(i):
            left[j].discard(i)
    return {(i, len(near[i]), core[i]) for i in ids}


def test_falls_along_a_path_settle_in_one_round():
    ways = [(i, j) for i in range(40) for j in (i - 1, i + 1) if 0 <= j < 40]
    degree = [1, *[2] * 38, 1]
    block = {"id": [i for i, _ in ways], "dst": [j for _, j in ways], "near": [degree[j] for _, j in ways]}
    block["value"] = block["deg"] = [degree[i] for i in block["id"]]
    assert A._settler()(pa.table(block)).to_pydict() == {"id": [*range(1, 39)], "value": [1] * 38, "deg": [2] * 38}


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(6)
    pairs = [(int(40 * rng.random() ** 2), rng.randrange(40)) for _ in range(220)] + [(k, k + 1) for k in range(40, 52)] + [(55, 55)]
    found = A.core_numbers(spark.range(57), spark.createDataFrame(pairs, "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == cores(range(57), pairs)
    assert A.core_numbers(spark.range(2), spark.createDataFrame([], "src long, dst long")).where("core = 0").count() == 2


def test_totals_as_of_with_a_key_over_many_ranges(spark):
    rng = random.Random(4)
    key = lambda: 1 if rng.random() < 0.7 else rng.choice([None, 2, 3, 4])
    rows = [(i, key(), rng.randrange(50)) for i in range(300)]
    changes = [(key(), rng.randrange(50), rng.choice([None, 0.25, -1.5, 3.0])) for _ in range(200)]
    found = as_of.totals_as_of(spark.createDataFrame(rows, "row int, key int, at int"),
                               spark.createDataFrame(changes, "key int, at int, amount double"), partitions=9)
    hits = {i: [x for k, t, x in changes if k == key and k is not None and t <= at and x is not None] for i, key, at in rows}
    assert {r["row"]: (r["changes"], float(r["total"])) for r in found.collect()} == {i: (len(h), sum(h)) for i, h in hits.items()}


@pytest.mark.parametrize("job, sql", [
    (mv.link_target_scores_as_of, mv.TARGET_SCORES_SQL), (mv.member_age_groups, mv.AGE_GROUPS_SQL),
    (mv.link_age_gaps, mv.AGE_GAPS_SQL), (text_jobs.search_index_job, text_jobs.SEARCH_INDEX_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def test_search_index_by_hand(spark, tmp_path):
    lines = [("a", "Don't stop"), ("a", "stop"), ("b", "the stop"), ("c", None), ("c", "!?")]
    spark.createDataFrame(lines, "file_path string, line string").write.parquet(f"{tmp_path}/text_lines.parquet")
    rows = {(r.file_path, r.word): (r.n, r.files, round(r.weight, 4)) for r in text_jobs.search_index_job(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert rows == {("a", "don"): (1, 1, 1.0986), ("a", "t"): (1, 1, 1.0986), ("a", "stop"): (2, 2, 0.8109),
                    ("b", "the"): (1, 1, 1.0986), ("b", "stop"): (1, 2, 0.4055)}
    with pytest.raises(Exception, match="exists"):
        text_jobs.search_index_job(spark, str(tmp_path), f"{tmp_path}/out")


def test_member_profile(spark, sf0001, tmp_path):
    profile = ma.member_profile_job(spark, sf0001, f"{tmp_path}/profile")
    assert profile.columns == ["id", "is_member", "in_degree", "out_degree", "triangles", "component", "component_size", "rank"]
    links = spark.read.parquet(f"{sf0001}/member_links.parquet").select("link_id").distinct().count()
    total = profile.agg(F.sum("in_degree"), F.sum("out_degree"), F.count("*"), F.count_distinct("id")).first()
    assert total[0] == total[1] == links and total[2] == total[3]
    alone = profile.where("in_degree + out_degree = 0")
    assert alone.where("triangles = 0 and component = id and component_size = 1 and abs(rank - 0.15) < 1e-9").count() == alone.count() > 0
