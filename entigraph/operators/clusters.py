"""Duplicate clusters from the resolver log.

Clusters are connected components of live positive judgements, found by contracting
stars.  A round is a few shuffle joins; its links are written to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

QID = r"^Q[0-9]+$"


def counting_judgements(j: DataFrame) -> DataFrame:
    """The judgement that counts for each unordered pair: the live one created last (ties: greatest id).

    Rows: a, b (a <= b), judgement, id, created_at.
    """
    live = j.where(F.col("deleted_at").isNull())
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    best = live.groupBy(a.alias("a"), b.alias("b")).agg(
        F.max_by(F.struct("judgement", "id", "created_at"), F.struct("created_at", "id")).alias("w")
    )
    return best.select("a", "b", "w.judgement", "w.id", "w.created_at")


def _hook(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of ``u`` to the least node around ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, comp) for every node of an undirected edge list (src, dst); comp = least node.

    Alternating star contraction: a round first links each node's greater neighbours to
    the least node around it, then its lesser neighbours.  Chains halve in every round, so
    the number of rounds grows with the logarithm of the longest chain and needs no cap.
    Nulls and links of a node to itself are ignored.
    """
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = stored(links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _hook(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        links = stored(small.where(F.col("u") != F.col("v")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("comp")).unionByName(roots.select("node", F.col("node").alias("comp")))


def resolve_clusters(j: DataFrame) -> DataFrame:
    """Member-to-cluster mapping.  Rows: entity_id, canonical_id (members other than the cluster ID).

    Cluster ID: the greatest 'NK-' member, else the QID with the smallest number,
    else the least member as text.
    """
    pos = counting_judgements(j).where(F.col("judgement") == "positive")
    comps = connected_components(pos.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    ids = comps.groupBy("comp").agg(
        F.max(F.when(F.col("node").startswith("NK-"), F.col("node"))).alias("nk"),
        F.min(
            F.when(
                F.regexp_like("node", F.lit(QID)),
                F.struct(F.substr(F.col("node"), F.lit(2)).cast("decimal(38,0)").alias("n"), F.col("node").alias("m")),
            )
        ).alias("q"),
        F.min("node").alias("least"),
    )
    ids = ids.select("comp", F.coalesce("nk", F.col("q.m"), "least").alias("canonical_id"))
    out = comps.join(ids, "comp").select(F.col("node").alias("entity_id"), "canonical_id")
    return out.where(F.col("entity_id") != F.col("canonical_id"))


def cluster_members(mapping: DataFrame) -> DataFrame:
    """(canonical_id, member) including the cluster ID itself as a member."""
    own = mapping.select("canonical_id").distinct().select("canonical_id", F.col("canonical_id").alias("member"))
    return mapping.select("canonical_id", F.col("entity_id").alias("member")).unionByName(own)


def canonical_of(df: DataFrame, mapping: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the cluster ID of ``col``, or ``col`` itself outside any cluster."""
    m = mapping.select(F.col("entity_id").alias("__m_id"), F.col("canonical_id").alias("__m_c"))
    return (
        df.join(m, F.col(col) == F.col("__m_id"), "left")
        .withColumn(out, F.coalesce(F.col("__m_c"), F.col(col)))
        .drop("__m_id", "__m_c")
    )


# Duplicate clusters as SQL CTEs (DuckDB dialect): reachability over live positive
# judgements, then the cluster ID rule.  Used by the reference SQL below.
CLUSTERS_SQL = """
WITH RECURSIVE counting AS (
    SELECT least(source, target) AS a, greatest(source, target) AS b, arg_max(judgement, (created_at, id)) AS j
    FROM judgements WHERE deleted_at IS NULL GROUP BY 1, 2
),
edges AS (
    SELECT a AS x, b AS y FROM counting WHERE j = 'positive'
    UNION SELECT b, a FROM counting WHERE j = 'positive'
),
reach(node, other) AS (
    SELECT x, x FROM edges
    UNION SELECT r.node, e.y FROM reach r JOIN edges e ON e.x = r.other
),
comp AS (SELECT node, min(other) AS comp FROM reach GROUP BY node),
ids AS (
    SELECT comp, coalesce(
        max(node) FILTER (WHERE starts_with(node, 'NK-')),
        arg_min(node, TRY_CAST(substr(node, 2) AS DECIMAL(38, 0))) FILTER (WHERE regexp_full_match(node, 'Q[0-9]+')),
        min(node)) AS canonical_id
    FROM comp GROUP BY comp
),
mapping AS (SELECT c.node AS entity_id, i.canonical_id FROM comp c JOIN ids i USING (comp) WHERE c.node <> i.canonical_id),
members AS (
    SELECT canonical_id, entity_id AS member FROM mapping
    UNION SELECT DISTINCT canonical_id, canonical_id FROM mapping
)"""

# Reference SQL (DuckDB dialect) for resolve_clusters.
RESOLVE_CLUSTERS_SQL = CLUSTERS_SQL + "\nSELECT entity_id, canonical_id FROM mapping\n"

# Reference SQL (DuckDB dialect) for explode_clusters of NK-9xUmbZ4qhdLVbLTXqoVAyZ at 2025-05-26 06:00 UTC.
EXPLODE_CLUSTERS_SQL = CLUSTERS_SQL + """,
m AS (
    SELECT member FROM members WHERE canonical_id = 'NK-9xUmbZ4qhdLVbLTXqoVAyZ'
    UNION SELECT 'NK-9xUmbZ4qhdLVbLTXqoVAyZ'
)
SELECT DISTINCT id, TIMESTAMPTZ '2025-05-26 06:00:00+00' AS deleted_at FROM judgements
WHERE deleted_at IS NULL AND (source IN (SELECT member FROM m) OR target IN (SELECT member FROM m))
"""

# Reference SQL (DuckDB dialect) for audit_clusters.
AUDIT_CLUSTERS_SQL = CLUSTERS_SQL + """,
rel AS (SELECT * FROM statements WHERE version = (SELECT max(version) FROM statements))
SELECT canonical_id AS cluster_id, 'missing_member' AS problem, member AS detail FROM members
WHERE NOT starts_with(member, 'NK-') AND member NOT IN (SELECT entity_id FROM rel)
UNION ALL
SELECT canonical_id, 'several_qids', array_to_string(list_sort(list(member)), ',') FROM members
WHERE regexp_full_match(member, 'Q[0-9]+') GROUP BY canonical_id HAVING count(*) >= 2
UNION ALL
SELECT m.canonical_id, 'same_dataset', r.dataset FROM members m JOIN (SELECT DISTINCT entity_id, dataset FROM rel) r
ON r.entity_id = m.member GROUP BY m.canonical_id, r.dataset HAVING count(DISTINCT m.member) >= 2
"""

# Reference SQL (DuckDB dialect) for superseded_rows of the provisional journal list.
SUPERSEDED_ROWS_SQL = CLUSTERS_SQL + """,
walk(scope, node, path) AS (
    SELECT name, name, [name] FROM datasets
    UNION ALL
    SELECT w.scope, c.child, list_append(w.path, c.child)
    FROM walk w JOIN (SELECT name, unnest(children) AS child FROM datasets WHERE kind = 'collection') c ON c.name = w.node
    WHERE NOT list_contains(w.path, c.child)
),
leaves AS (
    SELECT DISTINCT w.scope, w.node AS dataset FROM walk w JOIN datasets d ON d.name = w.node
    WHERE d.kind IN ('source', 'external')
),
ents AS (SELECT DISTINCT entity_id, dataset FROM statements WHERE version = (SELECT max(version) FROM statements)),
cl AS (SELECT e.entity_id, e.dataset, coalesce(m.canonical_id, e.entity_id) AS cluster FROM ents e LEFT JOIN mapping m USING (entity_id)),
off AS (
    SELECT cluster, list_sort(list_distinct(list(dataset))) AS official FROM cl
    WHERE dataset IN (SELECT dataset FROM leaves WHERE scope = 'sanctions') AND dataset <> 'mr_provisional_journal'
    GROUP BY cluster
)
SELECT DISTINCT c.entity_id, c.cluster AS canonical_id, o.official
FROM cl c JOIN off o USING (cluster) WHERE c.dataset = 'mr_provisional_journal'
"""

# Reference SQL (DuckDB dialect) for canonicalize.
CANONICALIZE_SQL = CLUSTERS_SQL + """,
s AS (
    SELECT DISTINCT ON (id) id, entity_id, prop, prop_type, value FROM statements
    WHERE version = (SELECT max(version) FROM statements)
    ORDER BY id, entity_id NULLS FIRST, canonical_id NULLS FIRST, prop NULLS FIRST, prop_type NULLS FIRST, schema NULLS FIRST, value NULLS FIRST, original_value NULLS FIRST, dataset NULLS FIRST, origin NULLS FIRST, lang NULLS FIRST, external NULLS FIRST, first_seen NULLS FIRST, last_seen NULLS FIRST, version NULLS FIRST
)
SELECT s.id, s.entity_id, coalesce(m1.canonical_id, s.entity_id) AS canonical_id, s.prop,
       CASE WHEN s.prop_type = 'entity' THEN coalesce(m2.canonical_id, s.value) ELSE s.value END AS value
FROM s LEFT JOIN mapping m1 ON m1.entity_id = s.entity_id LEFT JOIN mapping m2 ON m2.entity_id = s.value
"""

# Reference SQL (DuckDB dialect) for write_statements: the least row per id, canonical IDs from the clusters.
WRITE_STATEMENTS_SQL = CLUSTERS_SQL + """,
s AS (
    SELECT DISTINCT ON (id) * FROM statements WHERE version = (SELECT max(version) FROM statements)
    ORDER BY id, entity_id NULLS FIRST, canonical_id NULLS FIRST, prop NULLS FIRST, prop_type NULLS FIRST,
        schema NULLS FIRST, value NULLS FIRST, original_value NULLS FIRST, dataset NULLS FIRST, origin NULLS FIRST,
        lang NULLS FIRST, external NULLS FIRST, first_seen NULLS FIRST, last_seen NULLS FIRST, version NULLS FIRST
)
SELECT s.id, s.entity_id, coalesce(m.canonical_id, s.entity_id) AS canonical_id, s.prop, s.prop_type, s.schema, s.value,
       s.dataset, s.external, s.origin, s.first_seen, s.last_seen
FROM s LEFT JOIN mapping m ON m.entity_id = s.entity_id
"""
