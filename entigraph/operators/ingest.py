"""Bulk ingestion of landed source files into parties, links and statements.

Each ingest starts from the rows a landed-file reader produced and resolves
references with equi-joins on (file_id, statement or node ID), so a file's records
meet on the same shuffle key and no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import Output, issues_frame
from ..sources.landed import READ_JSON_RECORDS_SQL


def ingest_ownership_statements(records: DataFrame) -> Output:
    """Ownership links from beneficial-ownership statements.

    ``records`` are JSON-lines rows (file_id, line_no, statement_id, statement_type,
    record).  An ownership-or-control statement qualifies when its subject names an
    entity statement of the same file and its interested party names a known person
    or an entity statement of that file; unknown and anonymous persons are skipped.
    Rows: file_id, statement_id, owner_ref, asset_ref, interest_type, share, start_date.
    """
    v = F.parse_json("record")
    typed = records.select(
        "file_id",
        "statement_id",
        "statement_type",
        F.variant_get(v, "$.personType", "string").alias("person_type"),
    ).distinct()
    entities = typed.where(F.col("statement_type") == "entityStatement").select(
        "file_id", F.col("statement_id").alias("ref"), F.lit(True).alias("is_entity")
    ).distinct()
    known = typed.where(
        (F.col("statement_type") == "personStatement") & (F.col("person_type") == "knownPerson")
    ).select("file_id", F.col("statement_id").alias("ref"), F.lit(True).alias("is_person")).distinct()
    own = records.where(F.col("statement_type") == "ownershipOrControlStatement").select(
        "file_id",
        "statement_id",
        F.variant_get(v, "$.subject.describedByEntityStatement", "string").alias("asset_ref"),
        F.variant_get(v, "$.interestedParty.describedByPersonStatement", "string").alias("person_ref"),
        F.variant_get(v, "$.interestedParty.describedByEntityStatement", "string").alias("entity_ref"),
        F.from_json(
            F.get_json_object("record", "$.interests"),
            "array<struct<type:string,share:struct<exact:double>,startDate:string>>",
        ).alias("interests"),
    )
    asset_ok = entities.select("file_id", F.col("ref").alias("asset_ref"), F.col("is_entity").alias("asset_ok"))
    person_ok = known.select("file_id", F.col("ref").alias("person_ref"), F.col("is_person").alias("person_ok"))
    owner_ent_ok = entities.select("file_id", F.col("ref").alias("entity_ref"), F.col("is_entity").alias("owner_ent_ok"))
    j = (
        own.join(asset_ok, ["file_id", "asset_ref"], "left")
        .join(person_ok, ["file_id", "person_ref"], "left")
        .join(owner_ent_ok, ["file_id", "entity_ref"], "left")
    )
    owner = F.when(F.col("person_ok"), F.col("person_ref")).when(F.col("owner_ent_ok"), F.col("entity_ref"))
    ok = F.coalesce(F.col("asset_ok"), F.lit(False)) & owner.isNotNull()
    good = j.where(ok).select(
        "file_id", "statement_id", owner.alias("owner_ref"), "asset_ref", F.explode_outer("interests").alias("i")
    )
    rows = good.where(F.col("i").isNotNull()).select(
        "file_id",
        "statement_id",
        "owner_ref",
        "asset_ref",
        F.col("i.type").alias("interest_type"),
        F.col("i.share.exact").alias("share"),
        F.col("i.startDate").alias("start_date"),
    )
    issues = issues_frame(j.where(~ok), "info", "Ownership statement skipped", None, file_id=F.col("file_id"), statement_id=F.col("statement_id"))
    return Output(rows, issues)


# Reference SQL (DuckDB dialect) for ingest_ownership_statements.
INGEST_OWNERSHIP_STATEMENTS_SQL = "WITH recs AS (" + READ_JSON_RECORDS_SQL + """),
r AS (SELECT file_id, statement_id, statement_type, CAST(record AS JSON) AS js FROM recs),
ents AS (SELECT DISTINCT file_id, statement_id FROM r WHERE statement_type = 'entityStatement'),
known AS (SELECT DISTINCT file_id, statement_id FROM r WHERE statement_type = 'personStatement' AND js ->> 'personType' = 'knownPerson'),
own AS (
    SELECT file_id, statement_id, js ->> '$.subject.describedByEntityStatement' AS asset_ref,
           js ->> '$.interestedParty.describedByPersonStatement' AS person_ref,
           js ->> '$.interestedParty.describedByEntityStatement' AS entity_ref,
           CAST(js -> 'interests' AS JSON[]) AS interests
    FROM r WHERE statement_type = 'ownershipOrControlStatement'
),
ok AS (
    SELECT o.*, CASE WHEN k.statement_id IS NOT NULL THEN o.person_ref WHEN e2.statement_id IS NOT NULL THEN o.entity_ref END AS owner_ref
    FROM own o
    JOIN ents e1 ON e1.file_id = o.file_id AND e1.statement_id = o.asset_ref
    LEFT JOIN known k ON k.file_id = o.file_id AND k.statement_id = o.person_ref
    LEFT JOIN ents e2 ON e2.file_id = o.file_id AND e2.statement_id = o.entity_ref
),
i AS (SELECT file_id, statement_id, owner_ref, asset_ref, unnest(interests) AS it FROM ok WHERE owner_ref IS NOT NULL)
SELECT file_id, statement_id, owner_ref, asset_ref, it ->> 'type' AS interest_type,
       CAST(it -> '$.share.exact' AS DOUBLE) AS share, it ->> 'startDate' AS start_date
FROM i
"""
