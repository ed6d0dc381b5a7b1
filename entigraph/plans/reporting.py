"""Jobs for quality checks, exports, reports, search and graph analysis.

Each takes (spark, root) and returns the result DataFrame; settings of the run are
module constants.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entities, exports, graph, history, quality, reports, search
from ..operators.history import write_statements
from ..operators.clusters import resolve_clusters
from ..runtime import Tables, scratch_path, stored
from ..sources import statements as stmts
from ..sources.store import StoredTable, replace_partitions
from .jobs import AS_OF, AS_OF_TEXT, PEPS_SCOPE, SANCTIONS_SCOPE

# List names and dates that the list reports compare.
LIST_A = "ln_consolidated_list"
LIST_B = "mr_treasury_designations"
KB_PEPS = "kb_peps"
EXCLUDED_ISSUER_DATASET = "ext_lei_registry"
LISTINGS_SINCE = datetime(2025, 5, 13, tzinfo=timezone.utc)
SEARCH_Q, SEARCH_PAGE, SEARCH_LIMIT = "pek", 2, 20
ADV_Q, ADV_TYPES, ADV_DATASETS, ADV_PAGE, ADV_LIMIT = "vor", ["Person"], ["pep"], 1, 50


def _latest(spark, root, external=False):
    return stmts.latest(Tables(spark, root).statements, external)


def _captions(rel: DataFrame) -> DataFrame:
    return entities.assemble_entities(rel).rows.select("id", "caption")


# ---- quality ----


def dataset_statistics(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_statistics(_latest(spark, root))


def check_assertions(spark: SparkSession, root: str) -> DataFrame:
    st = Tables(spark, root).statements
    rel = stmts.latest(st, None)
    stats = quality.dataset_statistics(rel.where(~F.col("external")))
    names = rel.select("dataset").distinct()
    return quality.check_assertions(stats, quality.default_assertions(spark, names))


def suggest_assertions(spark: SparkSession, root: str) -> DataFrame:
    return quality.suggest_assertions(quality.dataset_statistics(_latest(spark, root)))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_references(_latest(spark, root, None))


def self_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.self_references(entities.adjacency(_latest(spark, root)))


def issue_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.issue_summary(Tables(spark, root).issues)


def rejected_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_values(Tables(spark, root).issues)


def audit_entities(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_entities(_latest(spark, root, None))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rel = stmts.latest(t.statements, None)
    stats = quality.dataset_statistics(rel.where(~F.col("external")))
    return quality.catalog_summary(t.datasets, stats, rel, t.issues, stmts.resolve_scope(t.datasets))


def approx_value_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_value_cardinality(_latest(spark, root, None))


def approx_value_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_value_lengths(_latest(spark, root, None))


def approx_frequent_tokens(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.resolution import entity_tokens, matchable_entities

    rel = _latest(spark, root)
    toks = entity_tokens(rel).where(F.col("field") == "np").join(matchable_entities(rel).select("key"), "key", "left_semi")
    return quality.frequent_tokens(toks)


# ---- exports ----


def _ents(rel):
    return entities.assemble_entities(rel).rows


def export_entities(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    return exports.export_entities(_ents(rel), entities.select_targets(rel))


def export_simple_targets(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    targets = stored(entities.select_targets(rel), "targets")
    return exports.export_simple_targets(_ents(entities.statements_of(rel, targets)), rel, targets)


def export_names(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_names(_latest(spark, root))


def export_statements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rel = stmts.latest(t.statements, None)
    written = write_statements(rel, resolve_clusters(t.judgements))
    as_rel = written.where(~F.col("external"))
    kept = entities.promote_schema(as_rel).rows.where(~F.col("conflict")).select("entity_id")
    names = entities.consolidate_names(as_rel)
    dates = entities.consolidate_dates(as_rel)
    return exports.export_statements(written, kept, names, dates)


def export_securities(spark: SparkSession, root: str) -> DataFrame:
    """Only securities and sanctioned entities are assembled; each has a statement that says so."""
    rel = _latest(spark, root)
    wanted = rel.where("schema = 'Security' or (prop = 'topics' and value = 'sanction')").select(stmts.entity_key().alias("key"))
    rel = entities.statements_of(rel, stored(wanted.distinct(), "sanctioned-and-securities"))
    return exports.export_securities(_ents(rel), rel)


def export_maritime(spark: SparkSession, root: str) -> DataFrame:
    """Only entities with a statement as a vessel are assembled."""
    rel = _latest(spark, root)
    vessels = rel.where("schema = 'Vessel'").select(stmts.entity_key().alias("key"))
    rel = entities.statements_of(rel, stored(vessels.distinct(), "vessels"))
    return exports.export_maritime(_ents(rel), rel)


def load_search_index(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the latest release into the search table ``table`` (default: a new one)."""
    return StoredTable(spark, table or scratch_path(spark, "search")).upsert(exports.search_rows(_latest(spark, root)), "entity_id")


def export_nested_targets(spark: SparkSession, root: str) -> DataFrame:
    """Entities and references are needed several times, so each is computed once.

    Only assembled entities can be embedded, so references to others are left out.
    """
    rel = _latest(spark, root)
    ents = stored(_ents(rel), "entities")
    adj, targets = stored(entities.adjacency(rel, ents.select("id")), "references"), stored(entities.select_targets(rel), "targets")
    return exports.nest_entities(ents, adj, targets)


def nest_entities(spark: SparkSession, root: str) -> DataFrame:
    return export_nested_targets(spark, root)


def export_linkage_records(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    return exports.export_linkage_records(_ents(rel), rel, entities.adjacency(rel))


# Default column layout of the mapped export: (column, property, mode).
MAPPED_COLUMNS = [
    exports.MappedColumn("name", "name"),
    exports.MappedColumn("country", "country"),
    exports.MappedColumn("alias", "alias", "cell", ascii=True),
    exports.MappedColumn("birth_date", "birthDate", "column", most=2),
]


def export_mapped(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_mapped(_ents(_latest(spark, root)), MAPPED_COLUMNS)


# ---- reports and search ----


def _leaves(spark, root, scope):
    return stmts.scope_leaves(Tables(spark, root).datasets, scope)


def name_country_variants(spark: SparkSession, root: str) -> DataFrame:
    return search.name_country_variants(_latest(spark, root), _leaves(spark, root, PEPS_SCOPE))


def list_gap(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    return search.list_gap(rel, _captions(rel), LIST_A, LIST_B)


def sanction_timeline(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    return search.sanction_timeline(rel, _leaves(spark, root, SANCTIONS_SCOPE), _captions(rel))


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    return search.new_listings(_latest(spark, root), LISTINGS_SINCE, [KB_PEPS])


def issuer_isins(spark: SparkSession, root: str) -> DataFrame:
    return search.issuer_isins(_latest(spark, root), EXCLUDED_ISSUER_DATASET)


def source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return search.source_conflicts(_latest(spark, root), LIST_A, KB_PEPS, "birthDate")


def company_names(spark: SparkSession, root: str) -> DataFrame:
    return search.company_names(_latest(spark, root), _leaves(spark, root, SANCTIONS_SCOPE))


def _flat(spark, root):
    return exports.search_rows(_latest(spark, root))


def search_index(spark: SparkSession, root: str) -> DataFrame:
    return search.search(_flat(spark, root), SEARCH_Q, SEARCH_PAGE, SEARCH_LIMIT)


def advanced_search(spark: SparkSession, root: str) -> DataFrame:
    return search.advanced_search(_flat(spark, root), ADV_Q, ADV_TYPES, ADV_DATASETS, ADV_PAGE, ADV_LIMIT)


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.source_counts(_flat(spark, root))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return search.facet_values(_flat(spark, root))


# ---- graph ----


def link_paths(spark: SparkSession, root: str) -> DataFrame:
    return graph.link_paths(_ents(_latest(spark, root)))


def expand_matches(spark: SparkSession, root: str) -> DataFrame:
    rel = _latest(spark, root)
    schemas = entities.entity_schema(rel)
    seeds = (
        entities.with_key(rel)
        .where((F.col("prop") == "topics") & (F.col("value") == "sanction"))
        .select(F.col("key").alias("seed_id"))
        .distinct()
        .join(schemas.select(F.col("key").alias("seed_id")), "seed_id", "left_semi")
    )
    return graph.expand_matches(entities.adjacency(rel), schemas, seeds)


def analyze_graph_topics(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Risk labels that spread over one link; they are also written as statements of an analysis source into ``table``."""
    st = Tables(spark, root).statements
    version = stmts.greatest_version(st)
    added = stored(graph.analyze_graph_topics(stmts.release(st, version)), "added-topics")
    replace_partitions(graph.topic_statements(added, "graph_analysis", version, AS_OF), table or scratch_path(spark, "topic-statements"))
    return added


def pep_influence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return graph.pep_influence(stmts.latest(t.statements), t.positions, AS_OF_TEXT)


def resolve_countries(spark: SparkSession, root: str) -> DataFrame:
    return graph.resolve_countries(Tables(spark, root).territory_claims)


def sanctions_by_program(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sanctions_by_program(stmts.latest(t.statements), t.programs)


def delta_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    st = Tables(spark, root).statements
    cur, prev = stmts.latest(st), stmts.release(st, stmts.previous_version(st))
    return reports.delta_by_dataset(history.publish_delta(cur, prev).select("entity_id", "op"), cur, prev)
