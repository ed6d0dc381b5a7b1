"""Entity assembly and graph joins over one release of statements.

Inputs are statements of one release (see ``sources.statements.release``).  The
entity key is ``coalesce(canonical_id, entity_id)``.  Aggregations are staged so a
hot key (an over-merged cluster) is first reduced per (key, prop) or
(key, prop, value) on many tasks before a per-key group sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lattice
from ..functions.text import RISK_TOPICS, sorted_set
from ..runtime import Output, issues_frame
from ..sources.statements import entity_key

# Reverse property names: how an entity that is referenced sees the reference.
# (referencing schema or None for any, property) -> reverse property.
REVERSE_PROPS: dict[tuple[str | None, str], str] = {
    (None, "entity"): "sanctions",
    ("Passport", "holder"): "identification",
    ("CryptoWallet", "holder"): "cryptoWallets",
    ("Occupancy", "holder"): "positionOccupancies",
    (None, "post"): "occupancies",
    (None, "owner"): "ownershipOwner",
    (None, "asset"): "ownershipAsset",
    (None, "director"): "directorshipDirector",
    (None, "organization"): "directorshipOrganization",
    (None, "person"): "familyPerson",
    (None, "relative"): "familyRelative",
    (None, "subject"): "unknownLinkSubject",
    (None, "object"): "unknownLinkTo",
    (None, "issuer"): "securities",
}


def reverse_prop(schema, prop):
    """Column expression for the reverse property name of a reference."""
    out = None
    for (sch, p), rev in REVERSE_PROPS.items():
        cond = prop == F.lit(p)
        if sch is not None:
            cond = cond & (schema == F.lit(sch))
        out = F.when(cond, F.lit(rev)) if out is None else out.when(cond, F.lit(rev))
    return out.otherwise(prop)


def with_key(rel: DataFrame) -> DataFrame:
    return rel.withColumn("key", entity_key())


def statements_of(rel: DataFrame, keys: DataFrame) -> DataFrame:
    """Statements of the entities that the first column of ``keys`` names."""
    wanted = keys.select(F.col(keys.columns[0]).alias("_wanted"))
    return rel.join(wanted, entity_key().eqNullSafe(F.col("_wanted")), "left_semi")


def entity_schemata(rel: DataFrame) -> DataFrame:
    """(key, schemata): the distinct schema values of each entity.  Bounded per key."""
    return with_key(rel).groupBy("key").agg(F.collect_set("schema").alias("schemata"))


def promote_schema(rel: DataFrame) -> Output:
    """Most specific common schema of each entity, or a conflict.

    Rows: entity_id, schema, conflict.  Issues: one error per conflicting entity.
    """
    sch = entity_schemata(rel).select(
        F.col("key").alias("entity_id"), lattice.common_schema(F.col("schemata")).alias("schema"), "schemata"
    )
    rows = sch.select("entity_id", "schema", F.col("schema").isNull().alias("conflict"))
    issues = issues_frame(
        sch.where(F.col("schema").isNull()),
        "error",
        "Schema conflict",
        F.col("entity_id"),
        schemata=F.array_join(F.array_sort("schemata"), ","),
    )
    return Output(rows, issues)


def entity_schema(rel: DataFrame) -> DataFrame:
    """(key, schema) for entities without a schema conflict."""
    return (
        entity_schemata(rel)
        .select("key", lattice.common_schema(F.col("schemata")).alias("schema"))
        .where(F.col("schema").isNotNull())
    )


def assemble_entities(rel: DataFrame) -> Output:
    """Group statements into entities.

    One row per key with a common schema: schema, caption, properties (prop to sorted
    distinct values, 'id' left out), datasets, referents, first_seen, last_seen.
    Entities with a schema conflict give no row and an error issue.
    """
    st = with_key(rel)
    # Rows that are equal in every column count once.
    name_row = F.when(F.col("prop") == "name", F.xxhash64(*[F.col(c) for c in rel.columns]))
    # Stage 1, per (key, prop, value): how many rows hold it (names only).  Most values are held by
    # one row, so rows go straight to the tasks of stage 2 instead of being grouped before that.
    values = (
        st.select("key", "prop", "value", name_row.alias("name_row"))
        .repartition("key", "prop")
        .groupBy("key", "prop", "value")
        .agg(F.count_distinct("name_row").alias("n_rows"))
    )
    # Stage 2, per (key, prop): sorted values and the most held value.
    props = values.groupBy("key", "prop").agg(
        F.sort_array(F.collect_list("value")).alias("values"),
        F.min_by("value", F.struct((-F.col("n_rows")).alias("n"), F.col("value"))).alias("top"),
    )
    # Beside them, per key and source record: what an entity takes from all its rows, in few and short rows.
    sources = st.groupBy("key", "dataset", "entity_id", "schema").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    sources = sources.select(
        "key", F.array("dataset").alias("datasets"), F.array("entity_id").alias("referents"), "schema", "first_seen", "last_seen"
    )  # in arrays, null counts too
    # Stage 3, per key: one small row per property and source record.  The rows of a key are spread over the
    # tasks of stage 2, so they are sent as they are instead of being gathered there first.
    not_id = F.col("prop") != "id"
    ent = props.unionByName(sources, allowMissingColumns=True).repartition("key").groupBy("key").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.when(not_id, F.struct("prop", "values"))))).alias("properties"),
        F.max(F.when(F.col("prop") == "name", F.col("top"))).alias("name_caption"),
        F.min(F.when(not_id, F.array_min("values"))).alias("least_value"),
        F.flatten(F.collect_set("datasets")).alias("datasets"),
        F.flatten(F.collect_set("referents")).alias("referents"),
        F.collect_set("schema").alias("schemata"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select(
        F.col("key").alias("id"),
        lattice.common_schema(F.col("schemata")).alias("schema"),
        F.coalesce("name_caption", "least_value").alias("caption"),
        "properties",
        F.array_sort("datasets").alias("datasets"),
        F.array_sort(F.array_remove("referents", F.col("key"))).alias("referents"),
        "first_seen",
        "last_seen",
        "schemata",
    )
    # Conflicts are found from the schemata alone, without assembling anything.
    return Output(ent.where(F.col("schema").isNotNull()).drop("schemata"), promote_schema(rel).issues)


def prop_values(ent: DataFrame, *props: str):
    """Union of the value arrays of several properties of an assembled entity."""
    arrays = [F.coalesce(F.col("properties")[p], F.array().cast("array<string>")) for p in props]
    out = arrays[0]
    for a in arrays[1:]:
        out = F.concat(out, a)
    return out


def is_target(topics) -> "F.Column":
    return F.arrays_overlap(topics, F.array(*[F.lit(t) for t in RISK_TOPICS]))


def select_targets(rel: DataFrame, schemata: list[str] | None = None) -> DataFrame:
    """Entities with a row of the given schemata (default: LegalEntity and descendants) and a risk topic.

    Rows: entity_id, topics (all sorted distinct topics values).
    """
    allowed = schemata or lattice.descendants("LegalEntity")
    # First one short row per entity and topic (null for all other statements).
    topic = F.when(F.col("prop") == "topics", F.col("value")).alias("topic")
    st = with_key(rel).groupBy("key", topic).agg(F.max(F.col("schema").isin(allowed)).alias("fits"))
    agg = st.groupBy("key").agg(F.max("fits").alias("fits"), sorted_set("topic").alias("topics"))
    return agg.where(F.col("fits") & is_target(F.col("topics"))).select(F.col("key").alias("entity_id"), "topics")


def adjacency(rel: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Each reference between existing entities, forward and inverted.

    ``existing`` holds the IDs of the entities that count in its first column; by default all of ``rel`` do.
    Rows: id, prop, other_id, inverted.  The inverted row carries the reverse property.
    """
    st = with_key(rel)
    keys = st.select(F.col("key").alias("value")).distinct() if existing is None else existing.select(F.col(existing.columns[0]).alias("value"))
    refs = (
        st.where(F.col("prop_type") == "entity")
        .select("key", "prop", "value", "schema")
        .distinct()
        .join(keys, "value", "left_semi")
    )
    fwd = refs.select(F.col("key").alias("id"), "prop", F.col("value").alias("other_id"), F.lit(False).alias("inverted"))
    inv = refs.select(
        F.col("value").alias("id"),
        reverse_prop(F.col("schema"), F.col("prop")).alias("prop"),
        F.col("key").alias("other_id"),
        F.lit(True).alias("inverted"),
    )
    return fwd.unionByName(inv).distinct()


def consolidate_names(rel: DataFrame) -> DataFrame:
    """Drop weak aliases among an entity's names and collapse case variants.

    A name is weak when its lower-cased form is a lower-cased weakAlias of the entity
    and it is shorter than 15 characters or a single word; weak names go unless that
    would remove every name.  Of names equal ignoring case, one in mixed case is kept
    if any, then the least as text.  Rows: entity_id, name.
    """
    st = with_key(rel)
    names = st.where(F.col("prop") == "name").select("key", F.col("value").alias("name")).distinct()
    weak_forms = (
        st.where(F.col("prop") == "weakAlias").select("key", F.lower("value").alias("lname")).distinct()
    )
    flagged = names.withColumn("lname", F.lower("name")).join(
        weak_forms.withColumn("weak_form", F.lit(True)), ["key", "lname"], "left"
    )
    one_word = F.size(F.split(F.trim(F.col("name")), r"(?U)\s+")) <= 1
    flagged = flagged.withColumn(
        "weak", F.coalesce(F.col("weak_form"), F.lit(False)) & ((F.length("name") < 15) | one_word)
    )
    all_weak = flagged.groupBy("key").agg(F.bool_and("weak").alias("all_weak"))
    kept = flagged.join(all_weak, "key").where(~F.col("weak") | F.col("all_weak"))
    mixed = (F.col("name") != F.upper("name")) & (F.col("name") != F.lower("name"))
    return kept.groupBy("key", "lname").agg(
        F.min_by("name", F.struct(F.when(mixed, 0).otherwise(1), F.col("name"))).alias("name")
    ).select(F.col("key").alias("entity_id"), "name")


def consolidate_dates(rel: DataFrame) -> DataFrame:
    """Drop date values that are a prefix of a longer date of the same entity and property.

    Each value contributes its proper prefixes; a value found among them is dropped.
    This is an anti join on (entity, prop, value), never a pairing of values.
    """
    st = with_key(rel).where(F.col("prop_type") == "date")
    vals = st.select(F.col("key").alias("entity_id"), "prop", "value").distinct()
    prefixes = (
        vals.where(F.length("value") > 1)
        .select(
            "entity_id",
            "prop",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda n: F.substr(F.col("value"), F.lit(1), n))
            ).alias("value"),
        )
        .distinct()
    )
    return vals.join(prefixes, ["entity_id", "prop", "value"], "left_anti")


# Reference SQL (DuckDB dialect) for select_targets.
SELECT_TARGETS_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
)
SELECT key AS entity_id, coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'topics'))), []) AS topics
FROM rel GROUP BY key
HAVING bool_or(schema IN ('LegalEntity', 'Person', 'Organization', 'Company'))
   AND bool_or(prop = 'topics' AND value IN ('sanction', 'sanction.linked', 'debarment', 'export.control', 'crime',
       'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))
"""

# Reference SQL (DuckDB dialect) for consolidate_names.
CONSOLIDATE_NAMES_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
names AS (SELECT DISTINCT key, value AS name FROM rel WHERE prop = 'name'),
weak AS (SELECT DISTINCT key, lower(value) AS lname FROM rel WHERE prop = 'weakAlias'),
f AS (
    SELECT n.key, n.name,
           (w.lname IS NOT NULL AND (length(n.name) < 15 OR len(string_split_regex(trim(n.name), '\\s+')) <= 1)) AS weak
    FROM names n LEFT JOIN weak w ON w.key = n.key AND w.lname = lower(n.name)
),
g AS (SELECT key, bool_and(weak) AS all_weak FROM f GROUP BY key),
k AS (SELECT f.* FROM f JOIN g USING (key) WHERE NOT f.weak OR g.all_weak)
SELECT key AS entity_id,
       arg_min(name, (CASE WHEN name <> upper(name) AND name <> lower(name) THEN 0 ELSE 1 END, name)) AS name
FROM k GROUP BY key, lower(name)
"""

# Reference SQL (DuckDB dialect) for adjacency.
ADJACENCY_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
refs AS (
    SELECT DISTINCT key, prop, value, schema FROM rel
    WHERE prop_type = 'entity' AND value IN (SELECT key FROM rel)
)
SELECT key AS id, prop, value AS other_id, false AS inverted FROM refs
UNION
SELECT value, CASE
    WHEN prop = 'entity' THEN 'sanctions'
    WHEN prop = 'holder' AND schema = 'Passport' THEN 'identification'
    WHEN prop = 'holder' AND schema = 'CryptoWallet' THEN 'cryptoWallets'
    WHEN prop = 'holder' AND schema = 'Occupancy' THEN 'positionOccupancies'
    WHEN prop = 'post' THEN 'occupancies'
    WHEN prop = 'owner' THEN 'ownershipOwner'
    WHEN prop = 'asset' THEN 'ownershipAsset'
    WHEN prop = 'director' THEN 'directorshipDirector'
    WHEN prop = 'organization' THEN 'directorshipOrganization'
    WHEN prop = 'person' THEN 'familyPerson'
    WHEN prop = 'relative' THEN 'familyRelative'
    WHEN prop = 'subject' THEN 'unknownLinkSubject'
    WHEN prop = 'object' THEN 'unknownLinkTo'
    WHEN prop = 'issuer' THEN 'securities'
    ELSE prop END, key, true
FROM refs
"""

# Reference SQL (DuckDB dialect) for consolidate_dates.
CONSOLIDATE_DATES_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
v AS (SELECT DISTINCT key AS entity_id, prop, value FROM rel WHERE prop_type = 'date')
SELECT * FROM v a
WHERE NOT EXISTS (
    SELECT 1 FROM v b
    WHERE b.entity_id = a.entity_id AND b.prop = a.prop AND length(b.value) > length(a.value) AND starts_with(b.value, a.value)
)
"""
