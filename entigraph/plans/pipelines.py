"""Multi-step pipelines: ingestion of landed files and end-to-end runs.

Each job takes (spark, root) and returns its main DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clusters, crawl, deliveries, enrich, entities, graph, history, ingest, landed_ingest, matching, quality, release, resolution, state, training
from ..runtime import Tables, logged, scratch_path, stored
from ..sources import landed, workbooks
from ..sources import statements as stmts
from .jobs import AS_OF, PEPS_SCOPE, SANCTIONS_SCOPE


def ingest_ownership_statements(spark: SparkSession, root: str) -> DataFrame:
    records = landed.read_json_records(Tables(spark, root).landed_files).rows
    return logged(ingest.ingest_ownership_statements(records), "ingest_ownership_statements")


# ---- matching ----

ENRICHMENT_SCOPE = "enrichment"


def _scope_keys(rel: DataFrame, datasets: DataFrame, scope: str) -> DataFrame:
    leaves = F.broadcast(stmts.scope_leaves(datasets, scope))
    return rel.join(leaves, "dataset", "left_semi").select(stmts.entity_key().alias("key")).distinct()


def tokenize_entities(spark: SparkSession, root: str) -> DataFrame:
    return matching.tokenize_entities(stmts.latest(Tables(spark, root).statements))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    unconfirmed = stmts.latest(t.statements, None).where("external")
    return matching.score_pairs(stmts.latest(t.statements), t.judgements, unconfirmed=unconfirmed).select("left_id", "right_id", "probability")


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every judgement with the clusters it was about, as they stood just before it, and what they agreed on."""
    t = Tables(spark, root)
    return training.training_pairs(stmts.latest(t.statements, None), t.judgements)


def screen(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rel = stmts.latest(t.statements)
    return matching.screen(rel, _scope_keys(rel, t.datasets, SANCTIONS_SCOPE), _scope_keys(rel, t.datasets, PEPS_SCOPE))


def cross_reference(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(matching.cross_reference(stmts.latest(t.statements), t.judgements), "cross_reference")


def merge_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Merge requests taken from shared registration numbers, applied to the resolver log."""
    t = Tables(spark, root)
    requests = resolution.merge_on_identifier(stmts.latest(t.statements), t.judgements).select("source", "target")
    return logged(matching.merge_clusters(t.judgements, requests, created_at=AS_OF), "merge_clusters")


def screen_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Screen the sanctions scope against enrichment sources and emit what the matches bring in.

    A positive judgement on a (subject, match) pair emits the match and its
    neighbours as confirmed statements; a negative one drops it; otherwise they
    are emitted as unconfirmed (external) statements.
    """
    t = Tables(spark, root)
    rel = stmts.latest(t.statements, None)
    matches = matching.screen(rel, _scope_keys(rel, t.datasets, ENRICHMENT_SCOPE), _scope_keys(rel, t.datasets, SANCTIONS_SCOPE))
    return enrich.enrich(matches, clusters.counting_judgements(t.judgements), entities.adjacency(enrich.follow_clusters(rel)), rel)


# ---- crawls, releases and state ----

# The release that crawls stamp on their statements.
CRAWL_VERSION = "20250526060000-crawl"
RELEASE_SCOPE = "all_sources"


def crawl_sanctions_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(crawl.crawl_sanctions_list(t.list_rows, t.lookup_rules, t.programs, t.datasets, CRAWL_VERSION, AS_OF), "crawl_sanctions_list")


def crawl_office_holders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl.crawl_office_holders(t.office_terms, t.positions, t.datasets, CRAWL_VERSION, AS_OF)


def build_release(spark: SparkSession, root: str) -> DataFrame:
    """Canonical entity graph of the whole catalogue, validated and exported with a manifest."""
    t = Tables(spark, root)
    mapping = clusters.resolve_clusters(t.judgements)
    current, previous = (
        history.write_statements(stmts.scan_statements(t.statements, t.datasets, RELEASE_SCOPE, v, external=True), mapping) if v else None
        for v in (stmts.greatest_version(t.statements), stmts.previous_version(t.statements))
    )
    return release.build_release(spark, current, scratch_path(spark, "release"), previous)


def publish_release(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    st = t.statements
    version = stmts.greatest_version(st)
    issues = t.issues.where(F.get_json_object("data", "$.version") == F.lit(version))
    return release.publish_release(spark, stmts.release(st, version, None), issues, scratch_path(spark, "publish"), version)


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    return state.registry_tables(Tables(spark, root).registry_records)


def sync_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Replay the newest crawl of the review table against the history before it."""
    reviews = Tables(spark, root).reviews
    newest = reviews.agg(F.max("last_seen_version")).first()[0]
    history_rows = reviews.where(F.col("last_seen_version") < F.lit(newest))
    crawled = reviews.where((F.col("last_seen_version") == F.lit(newest)) & F.col("deleted_at").isNull())
    return state.sync_reviews(history_rows, crawled, newest, AS_OF)


def select_people(spark: SparkSession, root: str) -> DataFrame:
    return state.select_people(stmts.latest(Tables(spark, root).statements), AS_OF)


def classify_positions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state.classify_positions(stmts.latest(t.statements), t.positions)


def ingest_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return landed_ingest.ingest_landed_files(Tables(spark, root).landed_files)


def ingest_sanctions_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    prefixes = t.datasets.select(F.col("name").alias("dataset"), "prefix")
    return logged(landed_ingest.ingest_sanctions_list(t.landed_files, prefixes), "ingest_sanctions_list")


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the delivered workbooks, whose sheets have a title row and two header rows."""
    return logged(workbooks.read_workbooks(Tables(spark, root).bulk_files, skiprows=1, header_rows=2), "read_workbooks")


def _delivery(spark: SparkSession, root: str, dataset: str) -> tuple[DataFrame, str]:
    """The files of one delivered dataset and the prefix of its entity IDs."""
    t = Tables(spark, root)
    prefix = t.datasets.where(F.col("name") == dataset).agg(F.min("prefix")).first()[0]
    return t.bulk_files.where(F.col("dataset") == dataset), prefix or dataset


def ingest_node_edge_tables(spark: SparkSession, root: str) -> DataFrame:
    return logged(deliveries.ingest_node_edge_tables(*_delivery(spark, root, "ln_offshore_graph")), "ingest_node_edge_tables")


def ingest_control_register(spark: SparkSession, root: str) -> DataFrame:
    return logged(deliveries.ingest_control_register(*_delivery(spark, root, "mr_control_register")), "ingest_control_register")


def ingest_legal_entities(spark: SparkSession, root: str) -> DataFrame:
    return logged(deliveries.ingest_legal_entities(*_delivery(spark, root, "ext_lei_registry")), "ingest_legal_entities")


def ingest_coded_list(spark: SparkSession, root: str) -> DataFrame:
    return logged(deliveries.ingest_coded_list(*_delivery(spark, root, "mr_treasury_designations")), "ingest_coded_list")


def ingest_company_registry(spark: SparkSession, root: str) -> DataFrame:
    return logged(deliveries.ingest_company_registry(*_delivery(spark, root, "ka_company_register")), "ingest_company_registry")


def validate_release(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of the latest release may be published; those that fail publish their index and issues only."""
    t = Tables(spark, root)
    rel = stmts.latest(t.statements, None)
    sources = t.datasets.where("enabled and kind = 'source'").select(F.col("name").alias("dataset")).distinct()
    findings = stored(quality.release_findings(rel, sources), "findings")
    decisions = stored(quality.release_decisions(findings, sources), "decisions")
    release.publish_sources(rel, findings, decisions, scratch_path(spark, "validated"))
    return decisions


def trace_sanctioned_ownership(spark: SparkSession, root: str) -> DataFrame:
    """What sanctioned parties own; the risk topic of every party found is written as a statement."""
    t = Tables(spark, root)
    rel = stmts.latest(t.statements)
    found = graph.trace_sanctioned_ownership(rel, clusters.resolve_clusters(t.judgements))
    topics = found.select("entity_id", F.lit("sanction.linked").alias("topic"))
    stored(graph.topic_statements(topics, "ownership_analysis", CRAWL_VERSION, AS_OF), "owned-topics")
    return found


def trace_beneficial_owners(spark: SparkSession, root: str) -> DataFrame:
    """The people who ultimately own each registered company, and how much of it."""
    return graph.trace_beneficial_owners(history.dedupe_snapshot(Tables(spark, root).registry_records))
