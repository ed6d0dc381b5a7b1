"""The statement store: releases, scopes and the canonical entity key.

Each release (``version``) is a full snapshot.  Picking a release first turns into a
literal filter, so Parquet row groups and, on a table partitioned by ``dataset`` and
``version``, whole folders of other releases are skipped at scan time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATEMENT_COLUMNS = [
    "id",
    "entity_id",
    "canonical_id",
    "prop",
    "prop_type",
    "schema",
    "value",
    "original_value",
    "dataset",
    "origin",
    "lang",
    "external",
    "first_seen",
    "last_seen",
    "version",
]


def entity_key() -> Column:
    """The entity a statement belongs to: its cluster ID when resolved, else its source ID."""
    return F.coalesce(F.col("canonical_id"), F.col("entity_id"))


def versions(st: DataFrame) -> list[str]:
    """Release names in ascending order (one small aggregate over the version column)."""
    rows = st.select("version").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def greatest_version(st: DataFrame) -> str | None:
    # Few versions are left to compare once equal ones are put together.
    row = st.select("version").distinct().agg(F.max("version")).first()
    return row[0] if row else None


def previous_version(st: DataFrame, current: str | None = None) -> str | None:
    vs = versions(st)
    if current is None:
        current = vs[-1] if vs else None
    older = [v for v in vs if current is not None and v < current]
    return older[-1] if older else None


def release(st: DataFrame, version: str | None, external: bool | None = False) -> DataFrame:
    """Statements of one release; ``external=False`` drops unconfirmed enrichment rows."""
    out = st.where(F.col("version") == F.lit(version))
    if external is False:
        out = out.where(~F.col("external"))
    return out


def latest(st: DataFrame, external: bool | None = False) -> DataFrame:
    """Statements of the greatest release."""
    return release(st, greatest_version(st), external)


def resolve_scope(datasets: DataFrame) -> DataFrame:
    """(scope, dataset) for every catalogue entry and each leaf dataset it covers.

    A source or external dataset is a leaf and its own scope; a collection covers the
    leaves of its children, recursively.  Children without a catalogue row are ignored
    and a collection already on the current path is not expanded again, so cycles end.
    """
    spark = datasets.sparkSession
    query = """
    WITH RECURSIVE walk(scope, node, path) AS (
        SELECT name, name, array(name) FROM {ds}
        UNION ALL
        SELECT w.scope, c.child, array_append(w.path, c.child)
        FROM walk w
        JOIN (SELECT name, explode(children) AS child FROM {ds} WHERE kind = 'collection') c
          ON c.name = w.node
        WHERE NOT array_contains(w.path, c.child)
    )
    SELECT DISTINCT w.scope, w.node AS dataset
    FROM walk w JOIN {ds} d ON d.name = w.node
    WHERE d.kind IN ('source', 'external')
    """
    return spark.sql(query, ds=datasets.select("name", "kind", "children"))


def scope_leaves(datasets: DataFrame, scope: str) -> DataFrame:
    """Leaf dataset names of one scope, as a one-column frame ``dataset``."""
    return resolve_scope(datasets).where(F.col("scope") == F.lit(scope)).select("dataset")


def scan_statements(
    st: DataFrame, datasets: DataFrame, scope: str, version: str | None = None, external: bool = False
) -> DataFrame:
    """Statements of a scope's leaf datasets at one release.

    The leaf list of a catalogue is small and fixed, so it is broadcast; the
    statement side is never shuffled.
    """
    if version is None:
        version = greatest_version(st)
    leaves = F.broadcast(scope_leaves(datasets, scope))
    rel = release(st, version, None if external else False)
    return rel.join(leaves, "dataset", "left_semi").select(*st.columns)


# Reference SQL (DuckDB dialect) for resolve_scope.
RESOLVE_SCOPE_SQL = """
WITH RECURSIVE walk(scope, node, path) AS (
    SELECT name, name, [name] FROM datasets
    UNION ALL
    SELECT w.scope, c.child, list_append(w.path, c.child)
    FROM walk w
    JOIN (SELECT name, unnest(children) AS child FROM datasets WHERE kind = 'collection') c ON c.name = w.node
    WHERE NOT list_contains(w.path, c.child)
)
SELECT DISTINCT w.scope, w.node AS dataset
FROM walk w JOIN datasets d ON d.name = w.node
WHERE d.kind IN ('source', 'external')
"""


def one_per_id(st: DataFrame, key: str = "id") -> DataFrame:
    """One row per statement id: the least row of the id, compared column by column.

    Unlike keeping the first row seen, the choice does not depend on task order, so a
    recomputed task after a lost executor picks the same row.
    """
    others = [c for c in st.columns if c != key]
    return st.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*")
