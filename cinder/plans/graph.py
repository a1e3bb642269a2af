"""Jobs on the donation graph and the embedding table: projection, FastRP,
similar nodes, one-hop lookups and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import graph as G
from cinder.operators.components import connected_groups
from cinder.operators.neighbours import nearest_neighbours
from cinder.session import cut_lineage, read_table, run_path

PROJECTED_LABELS = ["Company", "Recipient"]


def _projection(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return G.project_graph(read_table(spark, folder, "parties"), read_table(spark, folder, "links"),
                           PROJECTED_LABELS, ["DONATED"])


def donation_graph_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project companies, recipients and donation edges; store the node and
    edge tables and report node, relationship and NULL-weight counts."""
    nodes, edges = _projection(spark, folder)
    base = run_path(spark, "donation_graph")
    nodes.write.parquet(base + "/nodes")
    edges.write.parquet(base + "/edges")
    return G.graph_summary(spark.read.parquet(base + "/nodes"), spark.read.parquet(base + "/edges"))


def donation_fastrp_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """4-dimensional weighted FastRP embedding of every projected node."""
    nodes, edges = _projection(spark, folder)
    emb = G.fastrp(nodes, edges, dim=4, seed=56, iteration_weights=(0.8, 1.0, 1.0, 1.0))
    return emb.select(F.col("node").alias("party_id"), "embedding")


def _similar_edges(embeddings: DataFrame, k: int = 2) -> DataFrame:
    pairs = nearest_neighbours(embeddings, "party_id", "embedding", k)
    return pairs.select(F.col("id").alias("src_id"), F.col("neighbour_id").alias("dst_id"),
                        F.lit("SIMILAR").alias("link_type"), "rank", F.col("score"))


def donation_similar_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Store each node's two most similar nodes as SIMILAR edges with a score
    and report the edges written and the nodes compared."""
    path = run_path(spark, "similar_edges")
    emb = cut_lineage(donation_fastrp_embeddings(spark, folder))
    _similar_edges(emb).write.parquet(path)
    written = spark.read.parquet(path)
    compared = emb.where(F.exists("embedding", lambda x: x != 0)).count()
    edges_written = written.count()
    return spark.createDataFrame([(edges_written, compared)],
                                 "edges_written bigint, nodes_compared bigint")


def _default_company(parties: DataFrame) -> str | None:
    row = (parties.where((F.col("label") == "Company") & F.col("name").isNotNull()
                         & (F.col("name") != "None"))
           .orderBy("party_id").select("name").limit(1).collect())
    return row[0]["name"] if row else None


def company_similar_lookup(spark: SparkSession, folder: str,
                           company_name: str | None = None) -> DataFrame:
    """For a named company, the similar companies reached by SIMILAR edges,
    with name and number, leaving out the literal name 'None'."""
    parties = read_table(spark, folder, "parties")
    name = company_name or _default_company(parties)
    similar = _similar_edges(cut_lineage(donation_fastrp_embeddings(spark, folder)))
    src = parties.where((F.col("label") == "Company") & (F.col("name") == F.lit(name))).select(
        F.col("party_id").alias("src_id"), F.col("name").alias("company"))
    dst = parties.where((F.col("label") == "Company") & (F.col("name") != "None")).select(
        F.col("party_id").alias("dst_id"), F.col("name").alias("similar_company"),
        F.col("company_number").alias("similar_company_number"))
    return (similar.join(src, "src_id").join(dst, "dst_id")
            .select("company", "similar_company", "similar_company_number", "score"))


def company_controllers(spark: SparkSession, folder: str,
                        company_name: str | None = None) -> DataFrame:
    """People who control a named company, one row per control link."""
    parties = read_table(spark, folder, "parties")
    links = read_table(spark, folder, "links").where(F.col("link_type") == "HAS_CONTROL")
    if company_name is None:
        counts = (links.join(parties.where(F.col("label") == "Company")
                             .select(F.col("party_id").alias("dst_id"), "name"), "dst_id")
                  .where(F.col("name").isNotNull())
                  .groupBy("name").count().orderBy(F.desc("count"), "name").limit(1).collect())
        company_name = counts[0]["name"] if counts else ""
    company = parties.where((F.col("label") == "Company") & (F.col("name") == F.lit(company_name))) \
        .select(F.col("party_id").alias("dst_id"))
    people = parties.where(F.col("label") == "Person").select(
        F.col("party_id").alias("src_id"), F.col("name").alias("person_name"))
    return (links.join(company, "dst_id", "left_semi").join(people, "src_id")
            .select("link_id", F.col("src_id").alias("person_id"), "person_name"))


def _links_between(parties: DataFrame, links: DataFrame, link_type: str, source: str, target: str) -> DataFrame:
    """Links of a type from parties with one label to parties with another."""
    found = links.where(F.col("link_type") == link_type)
    for end, label in (("src_id", source), ("dst_id", target)):
        found = found.join(parties.where(F.col("label") == label).select(F.col("party_id").alias(end)), end, "left_semi")
    return found


def donations_by_controller(spark: SparkSession, folder: str) -> DataFrame:
    """What the companies each person controls gave to each recipient.

    Donations are summed per company and recipient before they meet the
    controllers, so a large donor is not repeated per donation.  A donation
    counts in full for every controller of its company; a missing value counts 0."""
    parties, links = read_table(spark, folder, "parties"), read_table(spark, folder, "links")
    controls = _links_between(parties, links, "HAS_CONTROL", "Person", "Company").select(
        F.col("src_id").alias("person_id"), F.col("dst_id").alias("company_id")).distinct()
    gifts = _links_between(parties, links, "DONATED", "Company", "Recipient").groupBy(
        F.col("src_id").alias("company_id"), F.col("dst_id").alias("recipient_id")).agg(
        F.count(F.lit(1)).alias("donations"), F.sum(F.coalesce(F.nanvl("value", F.lit(0.0)), F.lit(0.0))).alias("total"))
    found = controls.join(gifts, "company_id").groupBy("person_id", "recipient_id").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("donations").alias("donations"), F.sum("total").alias("total"))
    for role in ("person", "recipient"):
        found = found.join(parties.select(F.col("party_id").alias(f"{role}_id"), F.col("name").alias(f"{role}_name")), f"{role}_id")
    return found.select("person_id", "person_name", "recipient_id", "recipient_name", "companies", "donations", "total")


def donation_control_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of companies with common controllers, directly or through other
    companies, and what each group donated.

    A company without a controller is a group by itself.  The group of every
    company is kept as a table in the shared folder.  Donations are summed per
    company first, so a large donor isn't repeated."""
    parties, links = read_table(spark, folder, "parties"), read_table(spark, folder, "links")
    controls = cut_lineage(_links_between(parties, links, "HAS_CONTROL", "Person", "Company")
                           .select(F.col("src_id").alias("a"), F.col("dst_id").alias("b")).distinct())
    roots = cut_lineage(connected_groups(controls))
    companies = parties.where(F.col("label") == "Company").select(F.col("party_id").alias("company_id")).distinct()
    placed = companies.join(roots.withColumnRenamed("node", "company_id"), "company_id", "left").select(
        "company_id", F.coalesce("root", "company_id").alias("root"))
    least = placed.groupBy("root").agg(F.min("company_id").alias("group_id"))
    path = run_path(spark, "company_groups")
    placed.join(least, "root").select("company_id", "group_id", "root").write.parquet(path)
    groups = spark.read.parquet(path)

    value = F.coalesce(F.nanvl("value", F.lit(0.0)), F.lit(0.0))
    gifts = _links_between(parties, links, "DONATED", "Company", "Recipient").groupBy(F.col("src_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("donations"), F.sum(value).alias("total"))
    given = groups.join(gifts, "company_id", "left").groupBy("group_id", "root").agg(
        F.count(F.lit(1)).alias("companies"), F.count("donations").alias("donors"),
        F.coalesce(F.sum("donations"), F.lit(0)).alias("donations"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
    people = (roots.join(controls.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
              .groupBy("root").agg(F.count(F.lit(1)).alias("people")))
    return given.join(people, "root", "left").select(
        "group_id", "companies", F.coalesce("people", F.lit(0)).alias("people"), "donors", "donations", "total")


def embedding_nearest_neighbours(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Each vector's k most similar other vectors by cosine, exactly."""
    pairs = nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k)
    return pairs.select(F.col("id").alias("vec_id"), "rank", "neighbour_id", "score")


def embedding_neighbours_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Up to k similar vectors for every vector.  The block-wise exact search
    is used, so the recall bound holds with recall 1."""
    pairs = nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k)
    return pairs.select(F.col("id").alias("vec_id"), "neighbour_id", "score")


# Control links of the company with the most controllers (ties by name).
COMPANY_CONTROLLERS_SQL = """
WITH ctl AS (SELECT * FROM links WHERE link_type = 'HAS_CONTROL'),
named AS (
  SELECT p.name, count(*) AS n FROM ctl JOIN parties p ON p.party_id = ctl.dst_id
  WHERE p.label = 'Company' AND p.name IS NOT NULL GROUP BY p.name
  ORDER BY n DESC, p.name LIMIT 1
)
SELECT ctl.link_id, ctl.src_id AS person_id, pp.name AS person_name
FROM ctl JOIN parties pp ON pp.party_id = ctl.src_id AND pp.label = 'Person'
WHERE ctl.dst_id IN (SELECT party_id FROM parties WHERE label = 'Company'
                     AND name = (SELECT name FROM named))
"""

# Node, relationship and NULL-weight counts of the donation projection.
DONATION_GRAPH_PROJECTION_SQL = """
WITH n AS (SELECT party_id FROM parties WHERE label IN ('Company', 'Recipient')),
e AS (SELECT * FROM links WHERE link_type = 'DONATED'
      AND src_id IN (SELECT party_id FROM n) AND dst_id IN (SELECT party_id FROM n))
SELECT (SELECT count(*) FROM n) AS node_count, (SELECT count(*) FROM e) AS relationship_count,
       (SELECT count(*) FROM e WHERE value IS NULL) AS null_weights
"""

# Donations per controlling person and recipient.
DONATIONS_BY_CONTROLLER_SQL = """
WITH c AS (
  SELECT DISTINCT p.party_id AS person_id, p.name AS person_name, l.dst_id AS company_id
  FROM links l JOIN parties p ON p.party_id = l.src_id AND p.label = 'Person'
  JOIN parties o ON o.party_id = l.dst_id AND o.label = 'Company'
  WHERE l.link_type = 'HAS_CONTROL'
)
SELECT c.person_id, c.person_name, r.party_id AS recipient_id, r.name AS recipient_name,
       count(DISTINCT c.company_id) AS companies, count(*) AS donations,
       sum(CASE WHEN d.value IS NULL OR isnan(d.value) THEN 0 ELSE d.value END) AS total
FROM c JOIN links d ON d.src_id = c.company_id AND d.link_type = 'DONATED'
JOIN parties r ON r.party_id = d.dst_id AND r.label = 'Recipient'
GROUP BY ALL
"""

# Exact top-2 cosine neighbours of every usable embedding.
EMBEDDING_NEAREST_NEIGHBOURS_SQL = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS e,
         sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) AS n
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
), s AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.e, b.e) / (a.n * b.n) AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)
  WHERE a.n > 0 AND b.n > 0
)
SELECT vec_id, rank::INT AS rank, neighbour_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbour_id) AS rank
  FROM s) WHERE rank <= 2
"""
