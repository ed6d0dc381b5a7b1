"""Source rows to typed statements by a declared mapping, checked against the schema of each entity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lattice
from ..runtime import Output, issues_frame
from .cleaning import with_entity_ids

#: Properties by the schema that declares them; schemata below it have them too.
PROPERTIES = {
    "Thing": ("name", "alias", "topics", "notes", "country"),
    "LegalEntity": ("idNumber",),
    "Person": ("birthDate",),
}


@dataclass(frozen=True)
class Mapping:
    """Which schema each value of ``type_column`` stands for, and which property each column fills.

    ``separators`` names the columns whose cells hold several values.
    """

    type_column: str
    schemata: dict[str, str]
    columns: dict[str, str]
    separators: dict[str, str]


#: Cells of landed sanctions lists.
LIST_ROWS = Mapping(
    type_column="type",
    schemata={"person": "Person", "company": "Company", "organization": "Organization", "vessel": "Vessel", "entity": "LegalEntity"},
    columns={"name": "name", "alias": "alias", "topics": "topics", "notes": "notes", "country": "country", "dob": "birthDate", "id_number": "idNumber"},
    separators={"alias": ";", "topics": ";"},
)


def properties_of(schema: str) -> list[str]:
    """All properties that entities of a schema may have, inherited ones included."""
    return sorted({p for s in lattice.ancestors(schema) for p in PROPERTIES.get(s, ())})


def map_records(rows: DataFrame, datasets: DataFrame, mapping: Mapping = LIST_ROWS) -> Output:
    """Statements (dataset, entity_id, schema, prop, value) of all rows, each once.

    Values are trimmed and otherwise kept as written.  A row with at least one value also states its
    entity's ID.  Issues: values whose property the schema lacks, and rows that give no entity
    because ID, type or values are missing.
    """
    kind = F.lower(F.trim(F.col(mapping.type_column)))
    schemata = F.create_map(*[F.lit(x) for pair in mapping.schemata.items() for x in pair])
    allowed = F.create_map(*[x for s in mapping.schemata.values() for x in (F.lit(s), F.array(*map(F.lit, properties_of(s))))])

    def values(column: str, prop: str):
        cell = F.coalesce(F.col(column), F.lit(""))
        parts = F.split(cell, F.lit(mapping.separators[column])) if column in mapping.separators else F.array(cell)
        return F.transform(parts, lambda v: F.struct(F.lit(prop).alias("prop"), F.trim(v).alias("value")))

    found = F.filter(F.concat(*[values(c, p) for c, p in mapping.columns.items()]), lambda v: v["value"] != "")
    typed = with_entity_ids(rows, datasets).withColumn("schema", schemata[kind]).withColumn("found", found)
    fits = F.col("entity_id").isNotNull() & F.col("schema").isNotNull()
    typed = typed.withColumn("kept", F.when(fits, F.filter("found", lambda v: F.array_contains(allowed[F.col("schema")], v["prop"]))).otherwise(F.filter("found", lambda v: F.lit(False))))
    own = F.array(F.struct(F.lit("id").alias("prop"), F.col("entity_id").alias("value")))
    stated = typed.where(F.size("kept") > 0).select("dataset", "entity_id", "schema", F.explode(F.concat("kept", own)).alias("v"))
    misfits = typed.where(fits).select("line_id", "entity_id", "schema", F.explode("found").alias("v"))
    misfits = misfits.where(~F.array_contains(allowed[F.col("schema")], F.col("v.prop")))
    lost = typed.where(F.size("kept") == 0)
    reason = F.when(F.col("entity_id").isNull(), "no ID").when(F.col("schema").isNull(), "unknown type").otherwise("no value")
    issues = issues_frame(
        misfits, "warning", "Property is not in the schema", F.col("entity_id"), line_id=F.col("line_id"), schema=F.col("schema"), prop=F.col("v.prop"), value=F.col("v.value")
    ).unionByName(issues_frame(lost, "warning", "Row gives no entity", F.col("entity_id"), line_id=F.col("line_id"), reason=reason))
    return Output(stated.select("dataset", "entity_id", "schema", "v.prop", "v.value").distinct(), issues)


# Reference SQL (DuckDB dialect) for map_records.
MAP_RECORDS_SQL = """
WITH ided AS (
    SELECT r.*, d.prefix,
        CASE WHEN trim(r.id) <> '' THEN trim(r.id) ELSE coalesce(trim(r.name), '') || coalesce(trim(r.dob), '') END AS part
    FROM list_rows r LEFT JOIN datasets d ON d.name = r.dataset
),
typed AS (
    SELECT *, prefix || '-' || sha1(dataset || part) AS entity_id,
        CASE lower(trim(type)) WHEN 'person' THEN 'Person' WHEN 'company' THEN 'Company' WHEN 'organization' THEN 'Organization'
            WHEN 'vessel' THEN 'Vessel' WHEN 'entity' THEN 'LegalEntity' END AS schema
    FROM ided WHERE part <> ''
),
cells AS (
    SELECT line_id, dataset, entity_id, schema, unnest([
        {'prop': 'name', 'vals': [name]}, {'prop': 'alias', 'vals': string_split(alias, ';')}, {'prop': 'topics', 'vals': string_split(topics, ';')},
        {'prop': 'notes', 'vals': [notes]}, {'prop': 'country', 'vals': [country]},
        {'prop': 'birthDate', 'vals': CASE WHEN schema = 'Person' THEN [dob] ELSE [] END},
        {'prop': 'idNumber', 'vals': CASE WHEN schema <> 'Vessel' THEN [id_number] ELSE [] END}], recursive := true)
    FROM typed WHERE schema IS NOT NULL AND entity_id IS NOT NULL
),
found AS (SELECT dataset, entity_id, schema, prop, trim(value) AS value FROM (SELECT *, unnest(vals) AS value FROM cells) WHERE trim(value) <> '')
SELECT DISTINCT * FROM found
UNION
SELECT DISTINCT dataset, entity_id, schema, 'id', entity_id FROM found
"""
