"""Crawls: landed source rows to statements with provenance.

A crawl maps each source row to (entity_id, schema, prop, value) triples with one
projection per property group, unions them, cleans values and stamps the result as
statements.  Values that cleaning rejects become issues, never silent drops.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions import rules as R
from ..functions.text import sha1_hex, squash
from ..runtime import Output, issues_frame
from ..sources.statements import one_per_id
from .cleaning import build_addresses, clean_notes, normalize_dates, split_values, with_entity_ids
from .domain import build_occupancies, build_sanctions

# Property types of the properties crawls emit.
PROP_TYPES = {
    "id": "id",
    "name": "name",
    "alias": "name",
    "topics": "topic",
    "notes": "text",
    "country": "country",
    "nationality": "country",
    "birthDate": "date",
    "deathDate": "date",
    "idNumber": "identifier",
    "address": "address",
    "entity": "entity",
    "authority": "string",
    "programId": "string",
    "program": "string",
    "startDate": "date",
    "endDate": "date",
    "holder": "entity",
    "post": "entity",
    "status": "string",
    "sourceUrl": "url",
}


def prop_type(prop: Column) -> Column:
    out = None
    for p, t in PROP_TYPES.items():
        out = F.when(prop == p, F.lit(t)) if out is None else out.when(prop == p, F.lit(t))
    return out.otherwise(F.lit("string"))


def to_statements(triples: DataFrame, version: str, as_of: datetime, origin: str = "crawl") -> DataFrame:
    """(dataset, entity_id, schema, prop, value, original_value) rows as statements.

    The statement ID hashes dataset, entity, property, value and the external flag.
    """
    ts = F.lit(as_of).cast("timestamp")
    out = triples.select(
        sha1_hex(F.col("dataset"), F.col("entity_id"), F.col("prop"), F.col("value"), F.lit("false")).alias("id"),
        "entity_id",
        F.lit(None).cast("string").alias("canonical_id"),
        "prop",
        prop_type(F.col("prop")).alias("prop_type"),
        "schema",
        "value",
        "original_value",
        "dataset",
        F.lit(origin).alias("origin"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(False).alias("external"),
        ts.alias("first_seen"),
        ts.alias("last_seen"),
        F.lit(version).alias("version"),
    )
    return one_per_id(out)


def _triple(df: DataFrame, schema: Column, prop: str, value: Column, original: Column | None = None) -> DataFrame:
    return df.select(
        "dataset",
        "entity_id",
        schema.alias("schema"),
        F.lit(prop).alias("prop"),
        value.alias("value"),
        (original if original is not None else F.lit(None).cast("string")).alias("original_value"),
    )


def crawl_sanctions_list(rows: DataFrame, rules: DataFrame, programs: DataFrame, datasets: DataFrame, version: str, as_of: datetime) -> Output:
    """Landed list rows to one release of statements: parties, sanctions and addresses.

    Type cells pick the schema by the 'type' lookups; country cells go through the
    country lookups; names are squashed; dates are parsed to ISO prefixes.  Rows
    without ID parts, unknown programmes and unparsable dates become issues.
    """
    ided = with_entity_ids(rows, datasets).where(F.col("entity_id").isNotNull())
    type_rules = R.load_rules(rules, "type")
    rid, vals = R.apply(type_rules, F.lower(F.trim("type")))
    schema = F.when(rid.isNotNull(), F.get(vals, 0)).otherwise(F.lit("LegalEntity"))
    base = ided.withColumn("_schema", schema)
    s = F.col("_schema")
    triples = [
        _triple(base, s, "id", F.col("entity_id")),
        _triple(base.where(F.trim("name") != ""), s, "name", squash(F.col("name")), F.col("name")),
        _triple(base.where(F.trim("id_number") != ""), s, "idNumber", F.trim("id_number")),
    ]
    pieces = split_values(base, ("alias", "topics"))
    keyed = base.select("line_id", "dataset", "entity_id", "_schema")
    p = pieces.join(keyed, "line_id")
    triples.append(_triple(p.where(F.col("column") == "alias"), s, "alias", squash(F.col("value")), F.col("value")))
    triples.append(_triple(p.where(F.col("column") == "topics"), s, "topics", F.lower(F.col("value"))))
    notes = clean_notes(base, rules).join(keyed, "line_id")
    triples.append(_triple(notes, s, "notes", F.col("note")))
    country_rules = R.load_rules(rules, "type.country")
    crid, cvals = R.apply(country_rules, F.lower(F.trim("country")))
    countries = base.where(F.trim("country") != "").select(
        "line_id", "dataset", "entity_id", "_schema", F.explode(cvals).alias("c"), F.trim("country").alias("raw")
    )
    is_code = F.regexp_like("c", F.lit("^([a-z]{2}|suhh|zz)$"))
    unresolved = issues_frame(countries.where(~is_code), "warning", "Unknown country", F.col("entity_id"), line_id=F.col("line_id"), value=F.col("raw"))
    countries = countries.where(is_code)
    triples.append(_triple(countries, s, "country", F.col("c"), F.col("raw")))
    born = normalize_dates(base, ("dob",)).rows.where(F.col("value").isNotNull()).join(keyed, "line_id")
    triples.append(_triple(born.where(s == "Person"), s, "birthDate", F.col("value"), F.col("original")))
    addr = build_addresses(base).join(keyed, "line_id")
    triples.append(_triple(addr, s, "address", F.col("full")))
    sanc = build_sanctions(rows, programs, datasets)
    listed = normalize_dates(rows, ("listed_on",)).rows.where(F.col("value").isNotNull()).groupBy("line_id").agg(
        F.min("value").alias("listed")
    )
    sanc_rows = sanc.rows.withColumnRenamed("entity_id", "party").withColumn("entity_id", F.col("sanction_id"))
    sanc_dates = (
        with_entity_ids(rows, datasets)
        .select("line_id", F.col("entity_id").alias("party"))
        .join(listed, "line_id")
        .groupBy("party")
        .agg(F.min("listed").alias("listed"))
    )
    sanc_rows = sanc_rows.join(sanc_dates, "party", "left")
    sch = F.lit("Sanction")
    for prop, col in (("id", "sanction_id"), ("entity", "party"), ("authority", "authority"), ("country", "country"), ("programId", "program_id"), ("startDate", "listed")):
        triples.append(_triple(sanc_rows.where(F.col(col).isNotNull()), sch, prop, F.col(col)))
    out = triples[0]
    for t in triples[1:]:
        out = out.unionByName(t)
    out = out.where(F.col("value").isNotNull() & (F.col("value") != ""))
    statements = to_statements(out, version, as_of)
    rejected = normalize_dates(base, ("dob",)).issues
    no_id = issues_frame(with_entity_ids(rows, datasets).where(F.col("entity_id").isNull()), "warning", "Row has no ID parts", None, line_id=F.col("line_id"))
    return Output(statements, sanc.issues.unionByName(rejected).unionByName(no_id).unionByName(unresolved))


def crawl_office_holders(terms: DataFrame, positions: DataFrame, datasets: DataFrame, version: str, as_of: datetime) -> DataFrame:
    """Office-holder rows to Person, Position and Occupancy statements.

    Only terms that give a PEP status are kept (curated positions marked not-PEP
    drop theirs); holders get role.pep and the position's countries.
    """
    occ = build_occupancies(terms, datasets, as_of)
    live = positions.where(F.col("deleted_at").isNull()).groupBy("entity_id").agg(F.max_by("is_pep", "created_at").alias("is_pep"))
    occ = occ.join(live.withColumnRenamed("entity_id", "position_id"), "position_id", "left").where(
        F.coalesce(F.col("is_pep"), F.lit(True))
    )
    t = terms.select("term_id", "dataset", "name", "birth_date", "death_date", "position", "position_topics", "start_date", "end_date")
    x = occ.join(t, "term_id")
    person = x.select("dataset", F.col("person_id").alias("entity_id"), "name", "birth_date", "death_date", "add_countries", "topic")
    pos = x.select("dataset", F.col("position_id").alias("entity_id"), "position", "position_topics", "add_countries")
    occ_id = F.concat(F.lit("occ-"), sha1_hex(F.col("person_id"), F.col("position_id"), F.coalesce("start_date", F.lit("")), F.coalesce("end_date", F.lit(""))))
    o = x.withColumn("entity_id", occ_id)
    P, S, O = F.lit("Person"), F.lit("Position"), F.lit("Occupancy")
    parts = [
        _triple(person, P, "id", F.col("entity_id")),
        _triple(person, P, "name", squash(F.col("name")), F.col("name")),
        _triple(person, P, "birthDate", dates.iso_prefix(F.col("birth_date"))),
        _triple(person, P, "deathDate", dates.iso_prefix(F.col("death_date"))),
        _triple(person, P, "topics", F.col("topic")),
        _triple(person.select("dataset", "entity_id", F.explode("add_countries").alias("c")), P, "country", F.col("c")),
        _triple(pos, S, "id", F.col("entity_id")),
        _triple(pos, S, "name", squash(F.col("position"))),
        _triple(pos.select("dataset", "entity_id", F.explode("position_topics").alias("tp")), S, "topics", F.col("tp")),
        _triple(pos.select("dataset", "entity_id", F.explode("add_countries").alias("c")), S, "country", F.col("c")),
        _triple(o, O, "id", F.col("entity_id")),
        _triple(o, O, "holder", F.col("person_id")),
        _triple(o, O, "post", F.col("position_id")),
        _triple(o, O, "startDate", dates.iso_prefix(F.col("start_date"))),
        _triple(o, O, "endDate", dates.iso_prefix(F.col("end_date"))),
        _triple(o, O, "status", F.col("status")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return to_statements(out.where(F.col("value").isNotNull() & (F.col("value") != "")), version, as_of)
