"""Jobs that restrict, relate or look up the member graph by several attributes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.operators.as_of import totals_as_of
from weft.plans.member_graph import member_graph, member_links, members
from weft.sources.tables import read_table


def _as_rows(g: G.Graph, vertex: list[str], edge: list[str]) -> DataFrame:
    """A graph as one table: ``kind`` is ``vertex`` or ``edge``, ``id`` the vertex id or link id."""
    v = g.vertices.select(F.lit("vertex").alias("kind"), "id", *vertex)
    e = g.edges.select(F.lit("edge").alias("kind"), F.col("link_id").alias("id"), *edge)
    return v.unionByName(e, allowMissingColumns=True)


def member_graph_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members and those links whose pair is also linked as friends, with the graph's own attributes."""
    friends = member_links(spark, data_dir).where("relation = 'friend'")
    known = members(spark, data_dir)
    masked = G.mask(member_graph(spark, data_dir), G.subgraph(G.Graph(known, friends)))
    return _as_rows(masked, ["name"], ["src", "dst", "weight", "relation"]).select(
        "kind", "id", "name", "src", "dst", "weight", "relation")


def older_mentor_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members and the mentor links in which the mentor is older."""
    older = (F.col("relation") == "mentor") & (F.col("src_age") > F.col("dst_age"))
    kept = G.subgraph(member_graph(spark, data_dir), F.col("is_member"), older, ["age"])
    return _as_rows(kept, [], ["src", "dst", "weight"]).select("kind", "id", "src", "dst", "weight")


def member_neighbor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, followers, contacts``: who links to a vertex, with name and age, and all other ends of its links."""
    g = member_graph(spark, data_dir)
    followers = G.neighbors(g, ["name", "age"], direction="in").withColumnRenamed("neighbors", "followers")
    return followers.join(G.neighbor_ids(g, "either").withColumnRenamed("neighbors", "contacts"), "id")


def member_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its latest score update; without one, ``last_change`` is when the member joined."""
    updates = read_table(spark, data_dir, "score_updates").where("member_id is not null")
    row = F.struct("update_id", "amount", "source", "recorded_at")
    latest = updates.groupBy(F.col("member_id").alias("id")).agg(
        F.max_by(row, F.struct("recorded_at", "update_id")).alias("last")).select("id", "last.*")
    joined = read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"), "joined_at")
    return (member_graph(spark, data_dir).vertices.select("id").join(joined, "id", "left").join(latest, "id", "left")
            .select("id", "update_id", "amount", "source", F.coalesce("recorded_at", "joined_at").alias("last_change")))


def role_mixing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src_group, dst_group, links, share``: how members of each role link to each other."""
    group = F.when(~F.col("is_member"), "missing").otherwise(F.coalesce(F.lower("role"), F.lit("unknown")))
    g = member_graph(spark, data_dir)
    g = G.Graph(g.vertices.select("id", group.alias("group")), g.edges.select("src", "dst"))
    pairs = G.triplets(g, ["group"], ["group"]).groupBy("src_group", "dst_group").agg(F.count("*").alias("links"))
    return pairs.withColumn("share", F.col("links") / F.sum("links").over(Window.partitionBy("src_group")))


def member_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, decade, senior``: every vertex's age as its decade and whether it is 60 or older; null without an age."""
    age = F.col("age")
    return member_graph(spark, data_dir).map_vertices(decade=F.floor(age / 10).cast("int") * 10, senior=age >= 60).vertices


def link_age_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, src, dst, gap``: by how many years a link's source is older than its target; null where an age is missing."""
    g = G.map_triplets(member_graph(spark, data_dir), ["age"], ["age"], gap=F.col("src_age") - F.col("dst_age"))
    return g.edges.select("link_id", "src", "dst", "gap")


def link_target_scores_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``link_id, dst, created_at, updates, total``: the score updates a link's target had when the link was made."""
    links = member_links(spark, data_dir).select("link_id", F.col("dst").alias("key"), F.col("created_at").alias("at"))
    updates = read_table(spark, data_dir, "score_updates").select(
        F.col("member_id").alias("key"), F.col("recorded_at").alias("at"), "amount")
    return totals_as_of(links, updates).select(
        "link_id", F.col("key").alias("dst"), F.col("at").alias("created_at"), F.col("changes").alias("updates"),
        F.round("total", 2).cast("double").alias("total"))


LINKS = "links AS (SELECT DISTINCT link_id, src, dst, weight, relation, created_at FROM member_links)"

MEMBER_GRAPH_MASK_SQL = f"""
WITH {LINKS}, friends AS (
  SELECT DISTINCT src, dst FROM links WHERE relation = 'friend'
  AND src IN (SELECT member_id FROM members) AND dst IN (SELECT member_id FROM members))
SELECT 'vertex' AS kind, member_id AS id, name, NULL::BIGINT AS src, NULL::BIGINT AS dst, NULL::INT AS weight,
       NULL AS relation FROM members
UNION ALL
SELECT 'edge', link_id, NULL, src, dst, weight, relation FROM links JOIN friends USING (src, dst)
"""

OLDER_MENTOR_SQL = f"""
WITH {LINKS}
SELECT 'vertex' AS kind, member_id AS id, NULL::BIGINT AS src, NULL::BIGINT AS dst, NULL::INT AS weight FROM members
UNION ALL
SELECT 'edge', link_id, src, dst, weight FROM links JOIN members s ON s.member_id = src JOIN members d ON d.member_id = dst
WHERE relation = 'mentor' AND s.age > d.age
"""

LATEST_UPDATES_SQL = """
WITH v AS (SELECT member_id AS id FROM members UNION SELECT src FROM member_links UNION SELECT dst FROM member_links),
last AS (SELECT * FROM score_updates WHERE member_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY recorded_at DESC, update_id DESC) = 1)
SELECT v.id, update_id, amount, source, coalesce(recorded_at, joined_at) AS last_change
FROM v LEFT JOIN last ON last.member_id = v.id LEFT JOIN members m ON m.member_id = v.id
"""

ROLE_MIXING_SQL = f"""
WITH {LINKS}, grouped AS (SELECT member_id AS id, coalesce(lower(role), 'unknown') AS g FROM members),
pairs AS (SELECT coalesce(s.g, 'missing') AS src_group, coalesce(d.g, 'missing') AS dst_group
          FROM links LEFT JOIN grouped s ON s.id = src LEFT JOIN grouped d ON d.id = dst),
counted AS (SELECT src_group, dst_group, count(*) AS links FROM pairs GROUP BY ALL)
SELECT *, links / sum(links) OVER (PARTITION BY src_group) AS share FROM counted
"""

AGE_GROUPS_SQL = """
WITH v AS (SELECT member_id AS id FROM members UNION SELECT src FROM member_links UNION SELECT dst FROM member_links)
SELECT id, CAST(floor(age / 10) AS INTEGER) * 10 AS decade, age >= 60 AS senior FROM v LEFT JOIN members ON member_id = id
"""

AGE_GAPS_SQL = f"""
WITH {LINKS}
SELECT link_id, src, dst, s.age - d.age AS gap
FROM links LEFT JOIN members s ON s.member_id = src LEFT JOIN members d ON d.member_id = dst
"""

TARGET_SCORES_SQL = f"""
WITH {LINKS}
SELECT link_id, dst, created_at, count(amount) AS updates, coalesce(round(sum(amount), 2), 0) AS total
FROM links LEFT JOIN score_updates ON member_id = dst AND recorded_at <= created_at GROUP BY ALL
"""
