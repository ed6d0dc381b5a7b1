"""Jobs over a data folder: each takes (spark, root) and returns the result DataFrame.

``root`` is a folder holding one Parquet table per name (statements, judgements,
datasets, ...).  Parameters that a job fixes (run time, scopes, list names) are
module constants here so one place states the run's settings.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, clusters, domain, entities, history, mapping, reports, resolution
from ..runtime import Tables, logged, scratch_path, stored
from ..sources import landed, store
from ..sources import statements as stmts

# The run time of the current release.
AS_OF = datetime(2025, 5, 26, 6, 0, 0, tzinfo=timezone.utc)
AS_OF_TEXT = "2025-05-26T06:00:00"
AS_OF_DATE = "2025-05-26"


def _latest(spark: SparkSession, root: str, external: bool | None = False) -> DataFrame:
    return stmts.latest(Tables(spark, root).statements, external)


def most_sanctioned(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_sanctioned(_latest(spark, root))


def promote_schema(spark: SparkSession, root: str) -> DataFrame:
    return logged(entities.promote_schema(_latest(spark, root, None)), "promote_schema")


def assemble_entities(spark: SparkSession, root: str) -> DataFrame:
    return logged(entities.assemble_entities(_latest(spark, root)), "assemble_entities")


def select_targets(spark: SparkSession, root: str) -> DataFrame:
    return entities.select_targets(_latest(spark, root))


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    return entities.adjacency(_latest(spark, root))


def consolidate_names(spark: SparkSession, root: str) -> DataFrame:
    return entities.consolidate_names(_latest(spark, root))


def consolidate_dates(spark: SparkSession, root: str) -> DataFrame:
    return entities.consolidate_dates(_latest(spark, root))


def resolve_scope(spark: SparkSession, root: str) -> DataFrame:
    return stmts.resolve_scope(Tables(spark, root).datasets)


def scan_statements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stmts.scan_statements(t.statements, t.datasets, "sanctions", None, external=False)


# ---- landed list rows and statement cleaning ----


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(cleaning.assign_ids(t.list_rows, t.datasets), "assign_ids")


def map_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed statements of all landed list rows by one declared mapping."""
    t = Tables(spark, root)
    return logged(mapping.map_records(t.list_rows, t.datasets), "map_records")


def apply_lookups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.apply_lookups(t.list_rows, t.lookup_rules)


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.lookup_coverage(t.list_rows, t.lookup_rules)


def clean_statements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(cleaning.clean_statements(stmts.latest(t.statements, None), t.lookup_rules), "clean_statements")


def validate_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return logged(cleaning.validate_identifiers(_latest(spark, root, None)), "validate_identifiers")


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return logged(cleaning.normalize_dates(Tables(spark, root).list_rows), "normalize_dates")


def collapse_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.collapse_date_ranges(Tables(spark, root).office_terms)


def normalize_numbers(spark: SparkSession, root: str) -> DataFrame:
    return logged(cleaning.normalize_numbers(_latest(spark, root, None)), "normalize_numbers")


def build_names(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.build_names(Tables(spark, root).registry_records)


def split_party_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(cleaning.split_party_names(t.list_rows, t.lookup_rules), "split_party_names")


def split_values(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.split_values(Tables(spark, root).list_rows)


def clean_notes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.clean_notes(t.list_rows, t.lookup_rules)


def build_addresses(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.build_addresses(Tables(spark, root).list_rows)


def extract_wallets(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.extract_wallets(Tables(spark, root).list_rows)


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.audit_columns(Tables(spark, root).list_rows)


def group_record_blocks(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.group_record_blocks(Tables(spark, root).list_rows)


# ---- domain builders ----


def build_sanctions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(domain.build_sanctions(t.list_rows, t.programs, t.datasets), "build_sanctions")


def build_identifications(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(domain.build_identifications(t.list_rows, t.datasets), "build_identifications")


def build_securities(spark: SparkSession, root: str) -> DataFrame:
    return domain.build_securities(_latest(spark, root, None))


def active_sanctions(spark: SparkSession, root: str) -> DataFrame:
    return domain.active_sanctions(_latest(spark, root), AS_OF_TEXT)


def occupancy_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return domain.occupancy_status(t.office_terms, t.datasets, AS_OF).select("term_id", "status")


def build_occupancies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return domain.build_occupancies(t.office_terms, t.datasets, AS_OF)


def build_positions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return logged(domain.build_positions(t.office_terms, t.datasets), "build_positions")


def recent_enforcements(spark: SparkSession, root: str) -> DataFrame:
    return domain.recent_enforcements(Tables(spark, root).list_rows, AS_OF.date())


def orient_edges(spark: SparkSession, root: str) -> DataFrame:
    return domain.orient_edges(_latest(spark, root))


def build_documentation(spark: SparkSession, root: str) -> DataFrame:
    return domain.build_documentation(_latest(spark, root))


# ---- resolution ----

# The over-merged cluster that the explode job undoes, and the provisional list.
EXPLODE_IDS = ["NK-9xUmbZ4qhdLVbLTXqoVAyZ"]
PROVISIONAL_LIST = "mr_provisional_journal"
SANCTIONS_SCOPE = "sanctions"
PEPS_SCOPE = "peps"


def resolve_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.resolve_clusters(Tables(spark, root).judgements)


def canonicalize(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    mapping = clusters.resolve_clusters(t.judgements)
    one = stmts.one_per_id(stmts.latest(t.statements, None))
    out = clusters.canonical_of(one, mapping, "entity_id", "canonical_id2")
    # Only links can name a cluster's member; other values, which may be very common, stay spread by statement.
    out = out.withColumn("link", F.when(F.col("prop_type") == "entity", F.col("value")).otherwise(F.col("id")))
    out = clusters.canonical_of(out, mapping, "link", "mapped_value")
    return out.select(
        "id",
        "entity_id",
        F.col("canonical_id2").alias("canonical_id"),
        "prop",
        F.when(F.col("prop_type") == "entity", F.col("mapped_value")).otherwise(F.col("value")).alias("value"),
    )


def write_statements(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the latest release into ``table`` (default: a new one), replacing only the datasets it holds."""
    t = Tables(spark, root)
    rows = history.write_statements(stmts.latest(t.statements, None), clusters.resolve_clusters(t.judgements))
    return store.replace_partitions(rows, table or scratch_path(spark, "statements"))


def explode_clusters(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).judgements
    return resolution.explode_clusters(j, clusters.resolve_clusters(j), EXPLODE_IDS, AS_OF)


def prune_judgements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolution.prune_judgements(t.judgements, t.statements)


def audit_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolution.audit_clusters(clusters.resolve_clusters(t.judgements), stmts.latest(t.statements, None))


def superseded_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    official = stmts.scope_leaves(t.datasets, SANCTIONS_SCOPE)
    return resolution.superseded_rows(
        stmts.latest(t.statements, None), clusters.resolve_clusters(t.judgements), PROVISIONAL_LIST, official
    )


def merge_on_identifier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolution.merge_on_identifier(stmts.latest(t.statements), t.judgements)


def dedupe_edges(spark: SparkSession, root: str) -> DataFrame:
    return resolution.dedupe_edges(_latest(spark, root))


def merge_open_edges(spark: SparkSession, root: str) -> DataFrame:
    return resolution.merge_open_edges(_latest(spark, root))


def suggest_by_name(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolution.suggest_by_name(stmts.latest(t.statements), t.judgements)


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return resolution.candidate_pairs(_latest(spark, root))


def _scope_keys(rel: DataFrame, datasets: DataFrame, scope: str) -> DataFrame:
    leaves = F.broadcast(stmts.scope_leaves(datasets, scope))
    return rel.join(leaves, "dataset", "left_semi").select(stmts.entity_key().alias("key")).distinct()


def match_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rel = stmts.latest(t.statements)
    return resolution.match_candidates(
        rel, _scope_keys(rel, t.datasets, SANCTIONS_SCOPE), _scope_keys(rel, t.datasets, PEPS_SCOPE)
    )


def blocking_recall(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rel = stmts.latest(t.statements)
    pairs = resolution.candidate_pairs(rel, key="entity_id")
    present = rel.select("entity_id").distinct()
    return resolution.blocking_recall(pairs, clusters.resolve_clusters(t.judgements), present)


# ---- releases and history ----


def _two_releases(spark: SparkSession, root: str, external: bool | None = False):
    st = Tables(spark, root).statements
    vs = stmts.versions(st)
    cur = stmts.release(st, vs[-1], external)
    prev = stmts.release(st, vs[-2], external) if len(vs) > 1 else cur.limit(0)
    return cur, prev


def carry_first_seen(spark: SparkSession, root: str) -> DataFrame:
    st = Tables(spark, root).statements
    vs = stmts.versions(st)
    cur = stmts.release(st, vs[-1], None)
    prev = stmts.release(st, vs[-2] if len(vs) > 1 else None, None)
    return logged(history.count_carried(stored(history.carry_first_seen(cur, prev, AS_OF), "first-seen")), "carry_first_seen")


def publish_delta(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Changes since the previous release, also written as JSON lines into the release folder (default: a new one)."""
    cur, prev = _two_releases(spark, root)
    delta = stored(history.publish_delta(cur, prev), "delta")
    delta.write.mode("overwrite").json(f"{folder or scratch_path(spark, 'release')}/delta.json")
    return delta


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Since when and until when each source listed each party."""
    t = Tables(spark, root)
    return history.listing_history(t.statements, clusters.resolve_clusters(t.judgements))


def merge_aware_delta(spark: SparkSession, root: str) -> DataFrame:
    cur, prev = _two_releases(spark, root)
    return history.merge_aware_delta(cur, prev)


def target_delta(spark: SparkSession, root: str) -> DataFrame:
    cur, prev = _two_releases(spark, root)
    return history.target_delta(cur, prev)


def diff_runs(spark: SparkSession, root: str) -> DataFrame:
    st = Tables(spark, root).statements
    vs = stmts.versions(st)
    a, b = stmts.release(st, vs[-2] if len(vs) > 1 else None, None), stmts.release(st, vs[-1], None)
    return history.diff_runs(a, b, False).unionByName(history.diff_runs(a, b, True))


def dedupe_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_summary(history.dedupe_snapshot(Tables(spark, root).registry_records))


def fold_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return history.fold_snapshots(Tables(spark, root).registry_records)


def sync_position_state(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the positions of the latest release with the curated ones and upsert them into ``table`` (default: a new one)."""
    t = Tables(spark, root)
    rows = history.sync_position_state(stmts.latest(t.statements), t.positions)
    return store.StoredTable(spark, table or scratch_path(spark, "positions")).upsert(rows, "entity_id")


def pending_reviews(spark: SparkSession, root: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Open reviews of each dataset; fails if a dataset has more than its limit."""
    return history.within_limits(history.pending_reviews(Tables(spark, root).reviews), limits or {})


def detect_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.detect_drift(Tables(spark, root).landed_files)


# ---- landed files ----


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).landed_files


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.read_delimited(_landed(spark, root)), "read_delimited")


def read_json_records(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.read_json_records(_landed(spark, root)), "read_json_records")


def read_xml_records(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.read_xml_records(_landed(spark, root)), "read_xml_records")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.read_archives(_landed(spark, root)), "read_archives")


def extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.extract_html_tables(_landed(spark, root)), "extract_html_tables")


def extract_page_content(spark: SparkSession, root: str) -> DataFrame:
    return landed.extract_page_content(_landed(spark, root))


def read_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    return logged(landed.read_fixed_width(_landed(spark, root)), "read_fixed_width")


def read_dated_dumps(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_dated_dumps(_landed(spark, root))
