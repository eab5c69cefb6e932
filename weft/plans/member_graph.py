"""One-pass jobs over the member graph (``members``, ``member_links``).

The member graph's vertices are all members plus every link endpoint missing
from ``members`` (role ``'Missing'``, ``is_member`` false).  Its edges are the
``member_links`` rows with each ``link_id`` once: a re-delivered row is an
identical copy.  Parallel links and self-links are kept.

Deduplication shuffles on ``link_id``, which is spread evenly; the per-vertex
aggregations after it combine on the map side, so the hub members that draw a
large share of links never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.operators.sampling import seeded_split
from weft.session import materialize, scratch_path
from weft.sources.tables import read_table

MISSING_ROLE = "Missing"


def member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct links: one row per ``link_id``."""
    return read_table(spark, data_dir, "member_links").dropDuplicates(["link_id"])


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members as vertex rows: ``id, name, age, role, score``."""
    m = read_table(spark, data_dir, "members")
    return m.select(F.col("member_id").alias("id"), "name", "age", "role", "score")


def member_graph(spark: SparkSession, data_dir: str) -> G.Graph:
    """The member graph, with missing endpoints added as ``'Missing'`` vertices."""
    return G.build_graph(
        members(spark, data_dir),
        member_links(spark, data_dir),
        defaults={"role": F.lit(MISSING_ROLE)},
        known_flag="is_member",
    )


def written_member_graph(spark: SparkSession, data_dir: str) -> G.Graph:
    """:func:`member_graph` with ``id, is_member`` and ``src, dst`` only, written once, for loops that read it often."""
    links = materialize(member_links(spark, data_dir).select("src", "dst"), "edges")
    g = G.build_graph(members(spark, data_dir).select("id"), links, known_flag="is_member")
    return G.Graph(materialize(g.vertices, "vertices"), links)


def member_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name, age, role, score, is_member``: the vertex table."""
    return member_graph(spark, data_dir).vertices


def member_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``num_vertices, num_edges``."""
    return G.counts(member_graph(spark, data_dir))


def member_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, degree`` for vertices with incoming links."""
    return G.in_degrees(member_links(spark, data_dir))


def member_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, degree`` for vertices with outgoing links."""
    return G.out_degrees(member_links(spark, data_dir))


def member_total_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, degree``: in plus out, for vertices that touch a link."""
    return G.degrees(member_links(spark, data_dir))


def max_degree_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``direction, id, degree``: the top vertex by in-, out- and total degree."""
    links = member_links(spark, data_dir)
    parts = [
        G.max_degree(deg).select(F.lit(name).alias("direction"), "id", "degree")
        for name, deg in (("in", G.in_degrees(links)), ("out", G.out_degrees(links)), ("total", G.degrees(links)))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def scale_link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, src, dst, weight``: weights times 100, structure unchanged."""
    g = G.Graph(None, member_links(spark, data_dir)).map_edges(weight=(F.col("weight") * 100).cast("int"))
    return g.edges.select("link_id", "src", "dst", "weight")


def link_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, src, dst, transition``: one over the source's out-degree."""
    return G.transition_weights(member_links(spark, data_dir)).select("link_id", "src", "dst", "transition")


def reverse_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, src, dst, weight, relation`` with every link reversed."""
    g = G.reverse(G.Graph(None, member_links(spark, data_dir)))
    return g.edges.select("link_id", "src", "dst", "weight", "relation")


def member_link_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link with the name and age of both endpoints."""
    g = G.Graph(members(spark, data_dir), member_links(spark, data_dir))
    t = G.triplets(g, ["name", "age"], ["name", "age"])
    return t.select("link_id", "src", "dst", "weight", "relation", "src_name", "src_age", "dst_name", "dst_age")


def member_neighbor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, neighbors``: sorted out-neighbour ids of every vertex."""
    return G.neighbor_ids(member_graph(spark, data_dir))


def member_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, neighbors``: out-neighbours as ``(id, name, age)`` structs, by id."""
    g = member_graph(spark, data_dir)
    return G.neighbors(g, ["name", "age"], vertices=members(spark, data_dir))


def older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, n, total, mean`` over in-links from strictly older members.

    Links are counted per target and follower's age before the target's age is
    looked up, so a member with very many followers is a few rows in that join.
    """
    ages = members(spark, data_dir).select("id", "age")
    followers = ages.select(F.col("id").alias("src"), F.col("age").cast("long").alias("src_age"))
    by_age = (member_links(spark, data_dir).join(followers, "src")
              .groupBy(F.col("dst").alias("id"), "src_age").agg(F.count(F.lit(1)).alias("links")))
    older = by_age.join(ages, "id").where(F.col("src_age") > F.col("age"))
    n, total = F.sum("links"), F.sum(F.col("links") * F.col("src_age"))
    return older.groupBy("id").agg(n.alias("n"), total.alias("total"), (total / n).alias("mean"))


def members_with_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, out_degree`` of every vertex, 0 without outgoing links."""
    g = member_graph(spark, data_dir)
    deg = G.out_degrees(g.edges)
    out = G.outer_join_vertices(g, deg, out_degree=F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
    return out.vertices


def _counted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    u = read_table(spark, data_dir, "score_updates")
    return u.where(F.col("member_id").isNotNull() & F.col("amount").isNotNull())


def score_totals_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, total``: summed score adjustments per vertex; unknown ids dropped.

    Amounts carry two decimals, so they are summed as decimals: the total does
    not depend on the order in which partial sums meet.
    """
    g = member_graph(spark, data_dir)
    total = F.sum(F.col("amount").cast("decimal(20,2)")).cast("double").alias("total")
    return G.aggregate_by_vertex(g, _counted_updates(spark, data_dir), total, key="member_id")


def apply_score_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``id, score`` after adding each vertex's total adjustment.

    Vertices without counted updates keep their score, null included.  The whole
    updated vertex table is written as Parquet to ``out_dir``, replacing earlier
    output, or else to a fresh folder under the checkpoint folder.
    """
    g = member_graph(spark, data_dir)
    totals = score_totals_by_member(spark, data_dir)
    updated = G.join_vertices(g, totals, score=F.coalesce(F.col("score"), F.lit(0.0)) + F.col("total"))
    path = out_dir or scratch_path(spark, "scored-members")
    updated.vertices.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "score")


def _merged() -> list:
    return [
        F.count(F.lit(1)).alias("links"),
        F.sum(F.col("weight").cast("long")).alias("total_weight"),
    ]


def canonical_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, links, total_weight`` per unordered pair, lower id first."""
    links = member_links(spark, data_dir)
    return G.canonical_edges(links, *_merged())


def drop_self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose source differs from their target."""
    return G.remove_self_edges(member_links(spark, data_dir)).select("link_id", "src", "dst", "weight", "relation")


def merge_parallel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, links, total_weight`` per ordered pair."""
    links = member_links(spark, data_dir)
    return G.group_edges(links, *_merged())


def known_member_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose role is not ``'Missing'`` and links between two of them.

    Rows are ``kind, id, src, dst``: ``('vertex', id, null, null)`` and
    ``('edge', link_id, src, dst)``.
    """
    g = member_graph(spark, data_dir)
    sub = G.subgraph(g, vpred=F.coalesce(F.col("role") != MISSING_ROLE, F.lit(True)))
    v = sub.vertices.select(F.lit("vertex").alias("kind"), "id", F.lit(None).cast("long").alias("src"),
                            F.lit(None).cast("long").alias("dst"))
    e = sub.edges.select(F.lit("edge").alias("kind"), F.col("link_id").alias("id"), "src", "dst")
    return v.unionByName(e)


def dangling_link_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, src, dst, missing``: links with an endpoint that is not a member."""
    links = member_links(spark, data_dir).select("link_id", "src", "dst")
    ids = members(spark, data_dir).select("id")
    flagged = (
        links.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
        .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left")
    )
    missing = (
        F.when(F.col("src_ok").isNull() & F.col("dst_ok").isNull(), "both")
        .when(F.col("src_ok").isNull(), "src")
        .when(F.col("dst_ok").isNull(), "dst")
    )
    return flagged.select("link_id", "src", "dst", missing.alias("missing")).where(F.col("missing").isNotNull())


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b`` with ``a < b`` for members linked in both directions."""
    pairs = G.remove_self_edges(member_links(spark, data_dir)).select("src", "dst").distinct()
    fwd = pairs.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = pairs.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.join(back, ["a", "b"], "inner")


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``in_degree, vertices``: how many vertices have each in-degree, 0 included."""
    g = member_graph(spark, data_dir)
    deg = G.in_degrees(g.edges)
    per_vertex = g.vertices.select("id").join(deg, "id", "left").select(
        F.coalesce("degree", F.lit(0)).cast("long").alias("in_degree"))
    return per_vertex.groupBy("in_degree").agg(F.count(F.lit(1)).alias("vertices"))


def seeded_split_links(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """``link_id, src, dst`` of the reproducible 10% sample of links."""
    sample, _ = seeded_split(member_links(spark, data_dir), "link_id", fraction, seed)
    return sample.select("link_id", "src", "dst")


def incoming_link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, total_weight``: summed weight of the links each vertex receives.

    A message per link carries its weight to the target; links without a
    weight send nothing, and vertices that receive nothing are absent.
    """
    g = member_graph(spark, data_dir)
    msgs = G.aggregate_messages(g, F.col("weight").cast("long"), None, F.sum)
    return msgs.select("id", F.col("msg").alias("total_weight"))


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """``q, in_degree`` for q = 0.5, 0.9, 0.99, within a rank error of 1 / accuracy."""
    qs = [0.5, 0.9, 0.99]
    deg = G.in_degrees(member_links(spark, data_dir))
    approx = deg.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
    return approx.select(
        F.posexplode("v").alias("i", "in_degree")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("in_degree").cast("long").alias("in_degree"))


# Plain-SQL statements of the same results, over the raw tables by name.
LINKS_SQL = "SELECT DISTINCT * FROM member_links"
VERTICES_SQL = f"""
    SELECT member_id AS id, name, age, role, score, true AS is_member FROM members
    UNION ALL
    SELECT id, NULL, NULL, 'Missing', NULL, false
    FROM (SELECT src AS id FROM ({LINKS_SQL}) UNION SELECT dst FROM ({LINKS_SQL}))
    WHERE id NOT IN (SELECT member_id FROM members)
"""
MEMBER_GRAPH_BUILD_SQL = VERTICES_SQL
MEMBER_GRAPH_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM ({VERTICES_SQL}))::BIGINT AS num_vertices,
           (SELECT count(*) FROM ({LINKS_SQL}))::BIGINT AS num_edges
"""
IN_DEGREES_SQL = f"SELECT dst AS id, count(*)::BIGINT AS degree FROM ({LINKS_SQL}) GROUP BY dst"
OUT_DEGREES_SQL = f"SELECT src AS id, count(*)::BIGINT AS degree FROM ({LINKS_SQL}) GROUP BY src"
TOTAL_DEGREES_SQL = f"""
    SELECT id, count(*)::BIGINT AS degree
    FROM (SELECT src AS id FROM ({LINKS_SQL}) UNION ALL SELECT dst FROM ({LINKS_SQL})) GROUP BY id
"""
MAX_DEGREE_SQL = f"""
    SELECT * FROM (SELECT 'in' AS direction, id, degree FROM ({IN_DEGREES_SQL}) ORDER BY degree DESC, id LIMIT 1)
    UNION ALL
    SELECT * FROM (SELECT 'out', id, degree FROM ({OUT_DEGREES_SQL}) ORDER BY degree DESC, id LIMIT 1)
    UNION ALL
    SELECT * FROM (SELECT 'total', id, degree FROM ({TOTAL_DEGREES_SQL}) ORDER BY degree DESC, id LIMIT 1)
"""
SCALE_LINK_WEIGHTS_SQL = f"SELECT link_id, src, dst, (weight * 100)::INTEGER AS weight FROM ({LINKS_SQL})"
TRANSITION_SQL = f"""
    SELECT link_id, src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS transition FROM ({LINKS_SQL})
"""
REVERSE_SQL = f"SELECT link_id, dst AS src, src AS dst, weight, relation FROM ({LINKS_SQL})"
TRIPLETS_SQL = f"""
    SELECT l.link_id, l.src, l.dst, l.weight, l.relation,
           s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
    FROM ({LINKS_SQL}) l LEFT JOIN members s ON s.member_id = l.src LEFT JOIN members d ON d.member_id = l.dst
"""
NEIGHBOR_IDS_SQL = f"""
    SELECT v.id, coalesce(list_sort(n.ids), []::BIGINT[]) AS neighbors
    FROM ({VERTICES_SQL}) v LEFT JOIN (SELECT src, list(dst) AS ids FROM ({LINKS_SQL}) GROUP BY src) n
         ON n.src = v.id
"""
NEIGHBORS_SQL = f"""
    SELECT v.id, coalesce(n.entries, []) AS neighbors
    FROM ({VERTICES_SQL}) v LEFT JOIN (
        SELECT l.src,
               list({{'id': l.dst, 'name': m.name, 'age': m.age}}
                    ORDER BY l.dst, m.name NULLS FIRST, m.age NULLS FIRST) AS entries
        FROM ({LINKS_SQL}) l LEFT JOIN members m ON m.member_id = l.dst GROUP BY l.src) n ON n.src = v.id
"""
OLDER_FOLLOWERS_SQL = f"""
    SELECT l.dst AS id, count(*)::BIGINT AS n, sum(s.age)::BIGINT AS total, avg(s.age) AS mean
    FROM ({LINKS_SQL}) l JOIN members s ON s.member_id = l.src JOIN members d ON d.member_id = l.dst
    WHERE s.age > d.age GROUP BY l.dst
"""
OUT_DEGREE_ALL_SQL = f"""
    SELECT v.id, coalesce(o.degree, 0)::BIGINT AS out_degree
    FROM ({VERTICES_SQL}) v LEFT JOIN ({OUT_DEGREES_SQL}) o ON o.id = v.id
"""
SCORE_TOTALS_SQL = f"""
    SELECT member_id AS id, sum(amount::DECIMAL(20,2))::DOUBLE AS total FROM score_updates
    WHERE member_id IS NOT NULL AND amount IS NOT NULL AND member_id IN (SELECT id FROM ({VERTICES_SQL}))
    GROUP BY member_id
"""
APPLY_SCORES_SQL = f"""
    SELECT v.id, CASE WHEN t.id IS NULL THEN v.score ELSE coalesce(v.score, 0) + t.total END AS score
    FROM ({VERTICES_SQL}) v LEFT JOIN ({SCORE_TOTALS_SQL}) t ON t.id = v.id
"""
CANONICAL_SQL = f"""
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*)::BIGINT AS links,
           sum(weight)::BIGINT AS total_weight
    FROM ({LINKS_SQL}) GROUP BY 1, 2
"""
DROP_SELF_SQL = f"SELECT link_id, src, dst, weight, relation FROM ({LINKS_SQL}) WHERE src <> dst"
MERGE_PARALLEL_SQL = f"""
    SELECT src, dst, count(*)::BIGINT AS links, sum(weight)::BIGINT AS total_weight FROM ({LINKS_SQL}) GROUP BY 1, 2
"""
KNOWN_SUBGRAPH_SQL = f"""
    WITH v AS (SELECT id FROM ({VERTICES_SQL}) WHERE role IS DISTINCT FROM 'Missing')
    SELECT 'vertex' AS kind, id, NULL::BIGINT AS src, NULL::BIGINT AS dst FROM v
    UNION ALL
    SELECT 'edge', link_id, src, dst FROM ({LINKS_SQL})
    WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
"""
DANGLING_SQL = f"""
    SELECT link_id, src, dst,
           CASE WHEN s.member_id IS NULL AND d.member_id IS NULL THEN 'both'
                WHEN s.member_id IS NULL THEN 'src' ELSE 'dst' END AS missing
    FROM ({LINKS_SQL}) l LEFT JOIN members s ON s.member_id = l.src LEFT JOIN members d ON d.member_id = l.dst
    WHERE s.member_id IS NULL OR d.member_id IS NULL
"""
RECIPROCAL_SQL = f"""
    SELECT DISTINCT a.src AS a, a.dst AS b FROM ({LINKS_SQL}) a JOIN ({LINKS_SQL}) b
    ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""
INCOMING_WEIGHTS_SQL = f"""
    SELECT dst AS id, sum(weight)::BIGINT AS total_weight FROM ({LINKS_SQL}) WHERE weight IS NOT NULL GROUP BY dst
"""
IN_DEGREE_DISTRIBUTION_SQL = f"""
    SELECT coalesce(d.degree, 0)::BIGINT AS in_degree, count(*)::BIGINT AS vertices
    FROM ({VERTICES_SQL}) v LEFT JOIN ({IN_DEGREES_SQL}) d ON d.id = v.id GROUP BY 1
"""
SEEDED_SPLIT_SQL = f"""
    SELECT link_id, src, dst FROM ({LINKS_SQL})
    WHERE ('0x' || substr(md5('42:' || link_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.1
"""
