"""Export jobs.  Each returns a DataFrame; writing is a plain DataFrameWriter call.

Exports that pull in neighbours (sanctions, addresses, issued securities) aggregate
each neighbour kind per referenced entity first and then join once, so a hub entity
never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import documents, lattice
from ..functions.text import RISK_TOPICS, cell, sorted_set, squash, utc_text
from ..functions.unicode import to_ascii
from ..runtime import stored
from .entities import prop_values, statements_of, with_key


def _empty():
    return F.array().cast("array<string>")


def _semi(c: Column) -> Column:
    return F.regexp_replace(c, ";", ",")


def typed_values(rel: DataFrame) -> DataFrame:
    """(key, countries, addresses, identifiers, phones, emails) value sets by property type.

    Entities without any such value have no row.
    """
    st = with_key(rel).where(F.col("prop_type").isin("country", "address", "identifier", "phone", "email") | (F.col("prop") == "flag"))

    def by(cond):
        return sorted_set(F.when(cond, F.col("value")))

    pt = F.col("prop_type")
    return st.groupBy("key").agg(
        by(pt == "country").alias("t_countries"),
        by(F.col("prop") == "flag").alias("t_flags"),
        by((pt == "country") & (F.col("prop") != "flag")).alias("t_countries_noflag"),
        by(pt == "address").alias("t_addresses"),
        by((pt == "identifier") & (F.col("prop") != "programId")).alias("t_identifiers"),
        by(pt == "phone").alias("t_phones"),
        by(pt == "email").alias("t_emails"),
    )


def export_entities(ent: DataFrame, targets: DataFrame) -> DataFrame:
    """One JSON line per entity.  Rows: id, line."""
    t = targets.select(F.col("entity_id").alias("id"), F.lit(True).alias("target"))
    j = ent.join(t, "id", "left")
    obj = F.struct(
        "id",
        "schema",
        "caption",
        "properties",
        "datasets",
        "referents",
        utc_text(F.col("first_seen")).alias("first_seen"),
        utc_text(F.col("last_seen")).alias("last_seen"),
        F.coalesce("target", F.lit(False)).alias("target"),
    )
    return j.select("id", F.to_json(obj).alias("line"))


def export_simple_targets(ent: DataFrame, rel: DataFrame, targets: DataFrame) -> DataFrame:
    """The 16-column target table with adjacent sanctions and addresses pulled in."""
    st = with_key(rel)
    tv = typed_values(statements_of(rel, targets))
    sanc_rows = st.where(F.col("schema") == "Sanction")
    sanc = sanc_rows.groupBy("key").agg(
        sorted_set(F.when(F.col("prop") == "entity", F.col("value"))).alias("targets"),
        *[sorted_set(F.when(F.col("prop") == p, F.col("value"))).alias(p) for p in ("program", "reason", "status", "startDate", "endDate", "programId")],
    )
    desc = F.array_join(F.concat(*[F.col(p) for p in ("program", "reason", "status", "startDate", "endDate")]), " - ")
    per_target = (
        sanc.select(F.explode("targets").alias("tkey"), desc.alias("desc"), "programId")
        .groupBy("tkey")
        .agg(F.collect_set("desc").alias("s_desc"), F.flatten(F.collect_list("programId")).alias("s_programs"))
    )
    addr = st.where((F.col("schema") == "Address") & (F.col("prop") == "full")).select(
        F.col("key").alias("addr_id"), F.col("value").alias("full")
    )
    linked = (
        st.where(F.col("prop") == "addressEntity")
        .select(F.col("key").alias("tkey"), F.col("value").alias("addr_id"))
        .join(addr, "addr_id")
        .groupBy("tkey")
        .agg(F.collect_set("full").alias("l_addr"))
    )
    base = (
        targets.select(F.col("entity_id").alias("id"))
        .join(ent, "id")
        .join(tv.withColumnRenamed("key", "id"), "id", "left")
        .join(per_target.withColumnRenamed("tkey", "id"), "id", "left")
        .join(linked.withColumnRenamed("tkey", "id"), "id", "left")
    )

    def arr(c):
        return F.coalesce(F.col(c), _empty())

    aliases = F.array_remove(prop_values(base, "name", "alias"), F.coalesce(F.col("caption"), F.lit("")))
    return base.select(
        "id",
        "schema",
        F.coalesce("caption", F.lit("")).alias("name"),
        cell(aliases).alias("aliases"),
        cell(prop_values(base, "birthDate")).alias("birth_date"),
        cell(arr("t_countries")).alias("countries"),
        cell(F.concat(arr("t_addresses"), arr("l_addr"))).alias("addresses"),
        cell(arr("t_identifiers")).alias("identifiers"),
        cell(arr("s_desc")).alias("sanctions"),
        cell(arr("t_phones")).alias("phones"),
        cell(arr("t_emails")).alias("emails"),
        cell(F.concat(prop_values(base, "programId"), arr("s_programs"))).alias("program_ids"),
        cell(F.col("datasets")).alias("dataset"),
        utc_text(F.col("first_seen")).alias("first_seen"),
        utc_text(F.col("last_seen")).alias("last_seen"),
        utc_text(F.col("last_seen")).alias("last_change"),
    )


def export_names(rel: DataFrame) -> DataFrame:
    """Distinct names over three characters, once regardless of case.  Rows: name."""
    n = rel.where(F.col("prop_type") == "name").select(squash(F.col("value")).alias("name"))
    n = n.where(F.length("name") > 3)
    return n.groupBy(F.lower("name").alias("lname")).agg(F.min("name").alias("name")).select("name")


def export_statements(written: DataFrame, entities: DataFrame, names: DataFrame, dates: DataFrame) -> DataFrame:
    """Statements that survive consolidation, with canonical IDs.

    ``entities`` holds the canonical IDs of entities that assemble without a schema
    conflict; ``names`` and ``dates`` the kept (entity_id, name) and
    (entity_id, prop, value) rows.
    """
    w = written.join(entities.select(F.col("entity_id").alias("canonical_id")), "canonical_id", "left_semi")
    kept_names = names.select(F.col("entity_id").alias("canonical_id"), F.col("name").alias("value"), F.lit(True).alias("_n")).distinct()
    kept_dates = dates.select(F.col("entity_id").alias("canonical_id"), "prop", "value", F.lit(True).alias("_d"))
    w = w.join(kept_names, ["canonical_id", "value"], "left").join(kept_dates, ["canonical_id", "prop", "value"], "left")
    keep = (
        F.when(F.col("prop_type") == "name", F.col("_n").isNotNull())
        .when(F.col("prop_type") == "date", F.col("_d").isNotNull())
        .otherwise(F.lit(True))
    )
    return w.where(keep).select("id", "canonical_id", "entity_id", "prop", "value", "dataset", "first_seen", "last_seen")


def export_securities(ent: DataFrame, rel: DataFrame) -> DataFrame:
    """Sanctioned organisations with own and issued ISINs.  Rows: id, caption, isins, own_isins, datasets, countries."""
    st = with_key(rel)
    orgs = ent.where(
        F.col("schema").isin("Organization", "Company", "LegalEntity")
        & F.array_contains(F.coalesce(F.col("properties")["topics"], _empty()), "sanction")
    )
    sec = ent.where(F.col("schema") == "Security").select(
        prop_values(ent, "issuer").alias("issuers"), prop_values(ent, "isin").alias("isins")
    )
    issued = sec.select(F.explode("issuers").alias("id"), "isins").select("id", F.explode("isins").alias("isin"))
    issued = issued.groupBy("id").agg(F.collect_set("isin").alias("issued"))
    countries = st.where(F.col("prop_type") == "country").groupBy(F.col("key").alias("id")).agg(
        sorted_set("value").alias("countries")
    )
    j = orgs.join(issued, "id", "left").join(countries, "id", "left")
    own = prop_values(j, "isin")
    allv = F.array_sort(F.array_distinct(F.concat(own, F.coalesce("issued", _empty()))))

    def fix(a):
        return F.transform(a, _semi)

    return j.where(F.size(allv) > 0).select(
        "id",
        _semi(F.col("caption")).alias("caption"),
        fix(allv).alias("isins"),
        fix(F.array_sort(own)).alias("own_isins"),
        fix(F.col("datasets")).alias("datasets"),
        fix(F.coalesce("countries", _empty())).alias("countries"),
    )


def export_maritime(ent: DataFrame, rel: DataFrame) -> DataFrame:
    """One row per vessel IMO number (vessels without one kept with '')."""
    tv = typed_values(rel).withColumnRenamed("key", "id")
    v = ent.where(F.col("schema") == "Vessel").join(tv, "id", "left")
    imos = F.array_distinct(F.filter(F.transform(prop_values(v, "imoNumber"), lambda x: F.trim(x)), lambda x: x != ""))
    risk = F.filter(prop_values(v, "topics"), lambda t: t.isin(*RISK_TOPICS))
    aliases = F.array_remove(prop_values(v, "name", "alias"), F.coalesce(F.col("caption"), F.lit("")))
    rows = v.select(
        F.lit("VESSEL").alias("type"),
        F.coalesce("caption", F.lit("")).alias("caption"),
        F.explode(F.when(F.size(imos) > 0, imos).otherwise(F.array(F.lit("")))).alias("imo"),
        cell(risk).alias("risk"),
        cell(F.coalesce("t_countries_noflag", _empty())).alias("countries"),
        cell(F.coalesce("t_flags", _empty())).alias("flag"),
        cell(prop_values(v, "mmsi")).alias("mmsi"),
        "id",
        cell(prop_values(v, "sourceUrl")).alias("url"),
        cell(F.col("datasets")).alias("datasets"),
        cell(aliases).alias("aliases"),
    )
    return rows.select("type", "caption", _semi(F.col("imo")).alias("imo"), "risk", "countries", "flag", "mmsi", "id", "url", "datasets", "aliases")


# Search-table columns filled with the greatest value of one property.
SEARCH_SINGLE = {
    "first_name": "firstName",
    "last_name": "lastName",
    "birth_date": "birthDate",
    "country": "country",
    "nationality": "nationality",
    "gender": "gender",
    "passport_number": "passportNumber",
    "id_number": "idNumber",
    "source_url": "sourceUrl",
}


def search_rows(rel: DataFrame) -> DataFrame:
    """The 16-column search table, one row per entity."""
    st = with_key(rel)

    def greatest(p):
        return F.max(F.when(F.col("prop") == p, F.col("value")))

    def joined(p, sep):
        s = sorted_set(F.when(F.col("prop") == p, F.col("value")))
        return F.when(F.size(s) > 0, F.array_join(s, sep))

    agg = st.groupBy("key").agg(
        F.max("schema").alias("schema"),
        F.array_join(sorted_set("dataset"), ", ").alias("dataset"),
        greatest("name").alias("name"),
        joined("alias", "; ").alias("alias"),
        *[greatest(p).alias(c) for c, p in SEARCH_SINGLE.items() if c not in ("passport_number", "id_number", "source_url")],
        joined("address", "; ").alias("address"),
        *[greatest(SEARCH_SINGLE[c]).alias(c) for c in ("passport_number", "id_number", "source_url")],
        sorted_set(F.when(F.col("prop") == "topics", F.col("value"))).alias("topics"),
    )
    return agg.select(
        F.col("key").alias("entity_id"),
        "schema",
        "dataset",
        "name",
        "alias",
        "first_name",
        "last_name",
        "birth_date",
        "country",
        "nationality",
        "gender",
        "address",
        "passport_number",
        "id_number",
        "source_url",
        "topics",
    )


#: Bytes of nested documents, on average, that a task puts together.
GROUP_BYTES = 64_000_000


def nest_entities(ent: DataFrame, adj: DataFrame, roots: DataFrame) -> DataFrame:
    """Embed each root's neighbours to one level.

    Edge entities are passed through at no cost: the neighbours of an adjacent edge
    are embedded inside it.  IDs already on the path are skipped.  Rows: id, nested (JSON).

    What stands where is worked out from IDs alone.  Roots are then dealt into groups, and an entity is sent
    once to each group that embeds it: a large entity with many links is not sent again for every link.
    The number of groups follows the size of the documents, which bounds what a task holds and writes.
    """
    kinds = ent.select(F.col("id").alias("nid"), F.col("schema").isin(*lattice.EDGE_ENDS).alias("is_edge"))
    hop1 = roots.select(F.col("entity_id").alias("root")).join(adj, F.col("root") == F.col("id")).select(
        "root", "prop", F.col("other_id").alias("nid")
    )
    hop1 = hop1.where(F.col("nid") != F.col("root")).join(kinds, "nid")
    edges = hop1.where("is_edge").select("root", F.col("nid").alias("edge"))
    hop2 = (
        edges.join(adj, F.col("edge") == F.col("id"))
        .where((F.col("other_id") != F.col("root")) & (F.col("other_id") != F.col("edge")))
        .select("root", "edge", "prop", F.col("other_id").alias("nid"))
        .join(kinds.select("nid"), "nid")
        .repartition("root", "edge")  # once for both groupings and the join
        .groupBy("root", "edge", "prop")
        .agg(F.collect_list("nid").alias("ids"))
        .groupBy("root", "edge")
        .agg(F.collect_list(F.struct("prop", "ids")).alias("nested"))
    )
    h = hop1.join(hop2.withColumnRenamed("edge", "nid"), ["root", "nid"], "left")
    h = stored(h.select("root", "prop", F.struct(F.col("nid").alias("id"), "nested").alias("item")), "links")
    per = h.repartition("root").groupBy("root", "prop").agg(F.collect_list("item").alias("items"))
    per = per.groupBy("root").agg(F.collect_list(F.struct("prop", "items")).alias("adjacent"))

    card = ent.select(F.col("id").alias("nid"), F.to_json(F.struct("id", "schema", "caption", "properties")).cast("binary").alias("text"))
    embedded = h.select("root", F.explode(F.concat(F.array("item.id"), F.coalesce(F.flatten("item.nested.ids"), _empty()))).alias("nid"))
    written = embedded.select("nid").union(roots.select("entity_id")).groupBy("nid").count()
    size = written.join(card, "nid").agg(F.sum(F.col("count") * F.length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    group = F.pmod(F.xxhash64("root"), F.lit(groups)).cast("int").alias("group")
    cards = embedded.select(group, "nid").distinct().join(card, "nid")
    head = F.to_json(F.struct(F.col("root").alias("id"), "schema", "caption", "properties", "datasets")).cast("binary").alias("text")
    heads = roots.select(F.col("entity_id").alias("root")).join(ent.withColumnRenamed("id", "root"), "root").join(per, "root", "left")
    rows = heads.select(group, "root", head, "adjacent").unionByName(cards, allowMissingColumns=True)
    # The entities that a group embeds have no root, so they come before its roots.
    rows = rows.repartitionById(groups, F.col("group")).sortWithinPartitions("group", "root")
    out = rows.mapInArrow(documents.embed, "id string, nested binary")
    return out.select("id", F.col("nested").cast("string").alias("nested"))


def export_linkage_records(ent: DataFrame, rel: DataFrame, adj: DataFrame) -> DataFrame:
    """Record-linkage feed: typed names, addresses, dates, identifiers and relationship pointers.

    Names and addresses are de-duplicated ignoring case and punctuation.  Rows: id, record (JSON).
    """
    tv = typed_values(rel).withColumnRenamed("key", "id")
    j = ent.where(F.col("schema").isin(*lattice.descendants("LegalEntity"), "Vessel")).join(tv, "id", "left")

    def folded(a):
        keyed = F.transform(a, lambda v: F.struct(F.regexp_replace(F.lower(v), r"[\p{P}\s]+", "").alias("k"), v.alias("v")))
        # As the variable of a lambda, the sorted array is built once and not again for each value.
        first = F.transform(
            F.array(F.array_sort(keyed)), lambda a: F.filter(a, lambda s, i: (i == 0) | (F.get(a, i - 1)["k"] != s["k"]))
        )[0]
        return F.transform(first, lambda s: s["v"])

    rels = adj.where(~F.col("inverted")).groupBy(F.col("id")).agg(
        F.array_sort(F.collect_set(F.struct(F.col("prop").alias("rel"), F.col("other_id").alias("to")))).alias("rels")
    )
    j = j.join(rels, "id", "left")
    rec = F.struct(
        F.lit("ENTITIES").alias("DATA_SOURCE"),
        F.col("id").alias("RECORD_ID"),
        F.when(F.col("schema") == "Person", F.lit("PERSON")).when(F.col("schema") == "Vessel", F.lit("VESSEL")).otherwise(F.lit("ORGANIZATION")).alias("RECORD_TYPE"),
        folded(prop_values(j, "name", "alias")).alias("NAMES"),
        folded(F.coalesce("t_addresses", _empty())).alias("ADDRESSES"),
        F.array_sort(F.array_distinct(prop_values(j, "birthDate", "incorporationDate"))).alias("DATES"),
        F.coalesce("t_identifiers", _empty()).alias("IDENTIFIERS"),
        F.coalesce("t_countries", _empty()).alias("COUNTRIES"),
        F.coalesce("rels", F.array()).alias("RELATIONSHIPS"),
        F.col("id").alias("REL_ANCHOR_KEY"),
    )
    return j.select("id", F.to_json(rec).alias("record"))


@dataclass(frozen=True)
class MappedColumn:
    """How the values of a property fill a column of a flat export.

    ``spread``: one value a "row", numbered "column"s (name_1 to name_``most``), or all in one "cell", joined with ``separator``.
    ``rewrite`` replaces values; those it does not name stay, unless ``only_rewritten``.
    """

    name: str
    prop: str
    spread: str = "row"
    most: int = 1000
    unique: bool = True
    sort: bool = True
    ascii: bool = False
    separator: str = ";"
    rewrite: dict[str, str] | None = None
    only_rewritten: bool = False

    def values(self) -> Column:
        found = F.coalesce(F.col("properties")[self.prop], _empty())
        if self.rewrite is not None:
            new = F.create_map(*[F.lit(x) for pair in self.rewrite.items() for x in pair]) if self.rewrite else F.lit(None).cast("map<string,string>")
            found = F.transform(found, lambda v: new[v] if self.only_rewritten else F.coalesce(new[v], v))
            found = F.filter(found, lambda v: v.isNotNull())
        if self.ascii:
            found = F.when(F.size(found) > 0, F.split(to_ascii(F.array_join(found, "\x1f")), "\x1f")).otherwise(_empty())
        found = F.array_distinct(found) if self.unique else found
        return F.slice(F.array_sort(found) if self.sort else found, 1, self.most)


def export_mapped(ent: DataFrame, columns: list[MappedColumn]) -> DataFrame:
    """Flatten entities into configured columns.

    Columns that spread over rows are filled side by side, the last value repeated; an entity without
    values gets one row with empty cells.
    """
    out = [F.col("id"), F.col("schema"), F.col("caption")]
    for c in columns:
        if c.spread == "column":
            out.extend(F.get(c.values(), i).alias(f"{c.name}_{i + 1}") for i in range(c.most))
        else:
            out.append((F.array_join(c.values(), c.separator) if c.spread == "cell" else c.values()).alias(c.name))
    df, rows = ent.select(*out), [c.name for c in columns if c.spread == "row"]
    if not rows:
        return df
    n_rows = F.greatest(F.lit(1), F.lit(1), *[F.size(n) for n in rows])
    df = df.withColumn("_row", F.explode(F.sequence(F.lit(0), n_rows - 1)))
    for n in rows:
        df = df.withColumn(n, F.coalesce(F.get(F.col(n), F.least(F.col("_row"), F.size(n) - 1)), F.lit("")))
    return df.drop("_row")


# Reference SQL (DuckDB dialect) for export_names.
EXPORT_NAMES_SQL = """
WITH n AS (
    SELECT trim(regexp_replace(value, '\\s+', ' ', 'g')) AS name FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external AND prop_type = 'name'
)
SELECT min(name) AS name FROM n WHERE length(name) > 3 GROUP BY lower(name)
"""

# Reference SQL (DuckDB dialect) for load_search_index (the search table with nothing to upsert into).
LOAD_SEARCH_INDEX_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
)
SELECT key AS entity_id, max(schema) AS schema,
       array_to_string(list_sort(list_distinct(list(dataset))), ', ') AS dataset,
       max(value) FILTER (WHERE prop = 'name') AS name,
       array_to_string(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'alias'))), '; ') AS alias,
       max(value) FILTER (WHERE prop = 'firstName') AS first_name,
       max(value) FILTER (WHERE prop = 'lastName') AS last_name,
       max(value) FILTER (WHERE prop = 'birthDate') AS birth_date,
       max(value) FILTER (WHERE prop = 'country') AS country,
       max(value) FILTER (WHERE prop = 'nationality') AS nationality,
       max(value) FILTER (WHERE prop = 'gender') AS gender,
       array_to_string(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'address'))), '; ') AS address,
       max(value) FILTER (WHERE prop = 'passportNumber') AS passport_number,
       max(value) FILTER (WHERE prop = 'idNumber') AS id_number,
       max(value) FILTER (WHERE prop = 'sourceUrl') AS source_url,
       coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'topics'))), []) AS topics
FROM rel GROUP BY key
"""


def _assemble_sql() -> str:
    from .resolution import ASSEMBLE_ENTITIES_SQL

    return ASSEMBLE_ENTITIES_SQL


def _cell_sql(values: str) -> str:
    """SQL (DuckDB dialect) for an export cell over a list expression."""
    cleaned = f"list_transform(coalesce({values}, []), lambda x: replace(trim(x), ';', ','))"
    kept = f"list_filter({cleaned}, lambda x: x IS NOT NULL AND x <> '')"
    return f"coalesce(array_to_string(list_sort(list_distinct({kept})), ';'), '')"


# Reference SQL (DuckDB dialect) for export_maritime.
EXPORT_MARITIME_SQL = (
    "WITH ents AS (" + _assemble_sql() + """),
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
tv AS (
    SELECT key, list(value) FILTER (WHERE prop_type = 'country' AND prop <> 'flag') AS cn, list(value) FILTER (WHERE prop = 'flag') AS fl
    FROM rel GROUP BY key
),
v AS (
    SELECT e.*, tv.cn, tv.fl,
           list_distinct(list_filter(list_transform(coalesce(map_extract_value(e.properties, 'imoNumber'), []), lambda x: trim(x)), lambda x: x <> '')) AS imos
    FROM ents e LEFT JOIN tv ON tv.key = e.id WHERE e.schema = 'Vessel'
)
SELECT 'VESSEL' AS type, coalesce(caption, '') AS caption, replace(unnest(CASE WHEN len(imos) > 0 THEN imos ELSE [''] END), ';', ',') AS imo,
       """ + _cell_sql("list_filter(map_extract_value(properties, 'topics'), lambda t: t IN ('sanction', 'sanction.linked', 'debarment', "
                      "'export.control', 'crime', 'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))") + """ AS risk,
       """ + _cell_sql("cn") + """ AS countries,
       """ + _cell_sql("fl") + """ AS flag,
       """ + _cell_sql("map_extract_value(properties, 'mmsi')") + """ AS mmsi,
       id,
       """ + _cell_sql("map_extract_value(properties, 'sourceUrl')") + """ AS url,
       """ + _cell_sql("datasets") + """ AS datasets,
       """ + _cell_sql("list_filter(list_concat(coalesce(map_extract_value(properties, 'name'), []), "
                      "coalesce(map_extract_value(properties, 'alias'), [])), lambda x: x <> coalesce(caption, ''))") + """ AS aliases
FROM v
"""
)

# Reference SQL (DuckDB dialect) for export_simple_targets.
EXPORT_SIMPLE_TARGETS_SQL = (
    "WITH ents AS (" + _assemble_sql() + """),
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
t AS (
    SELECT key FROM rel GROUP BY key
    HAVING bool_or(schema IN ('LegalEntity', 'Person', 'Organization', 'Company'))
       AND bool_or(prop = 'topics' AND value IN ('sanction', 'sanction.linked', 'debarment', 'export.control', 'crime',
           'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))
),
tv AS (
    SELECT key, list(value) FILTER (WHERE prop_type = 'country') AS tc, list(value) FILTER (WHERE prop_type = 'address') AS ta,
           list(value) FILTER (WHERE prop_type = 'identifier' AND prop <> 'programId') AS ti,
           list(value) FILTER (WHERE prop_type = 'phone') AS tp, list(value) FILTER (WHERE prop_type = 'email') AS te
    FROM rel GROUP BY key
),
sanc AS (
    SELECT key, list_distinct(list(value) FILTER (WHERE prop = 'entity')) AS targets,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'program'))), []) AS program,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'reason'))), []) AS reason,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'status'))), []) AS status,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'startDate'))), []) AS sdate,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'endDate'))), []) AS edate,
           coalesce(list(value) FILTER (WHERE prop = 'programId'), []) AS pids
    FROM rel WHERE schema = 'Sanction' GROUP BY key
),
sd AS (SELECT unnest(targets) AS tkey, array_to_string(program || reason || status || sdate || edate, ' - ') AS descr, pids FROM sanc),
pt AS (SELECT tkey, list(descr) AS s_desc, flatten(list(pids)) AS s_programs FROM sd GROUP BY tkey),
addr AS (SELECT key AS addr_id, value AS afull FROM rel WHERE schema = 'Address' AND prop = 'full'),
la AS (SELECT r.key AS tkey, list(a.afull) AS l_addr FROM rel r JOIN addr a ON a.addr_id = r.value WHERE r.prop = 'addressEntity' GROUP BY r.key),
b AS (
    SELECT e.id, e.schema, e.caption, e.properties, e.datasets, e.first_seen, e.last_seen,
           tv.tc, tv.ta, tv.ti, tv.tp, tv.te, pt.s_desc, pt.s_programs, la.l_addr
    FROM t JOIN ents e ON e.id = t.key LEFT JOIN tv ON tv.key = e.id LEFT JOIN pt ON pt.tkey = e.id LEFT JOIN la ON la.tkey = e.id
)
SELECT id, schema, coalesce(caption, '') AS name,
       """ + _cell_sql("list_filter(coalesce(map_extract_value(properties, 'name'), []) || coalesce(map_extract_value(properties, 'alias'), []), "
                      "lambda x: x <> coalesce(caption, ''))") + """ AS aliases,
       """ + _cell_sql("map_extract_value(properties, 'birthDate')") + """ AS birth_date,
       """ + _cell_sql("tc") + """ AS countries,
       """ + _cell_sql("coalesce(ta, []) || coalesce(l_addr, [])") + """ AS addresses,
       """ + _cell_sql("ti") + """ AS identifiers,
       """ + _cell_sql("s_desc") + """ AS sanctions,
       """ + _cell_sql("tp") + """ AS phones,
       """ + _cell_sql("te") + """ AS emails,
       """ + _cell_sql("coalesce(map_extract_value(properties, 'programId'), []) || coalesce(s_programs, [])") + """ AS program_ids,
       """ + _cell_sql("datasets") + """ AS dataset,
       strftime(first_seen, '%Y-%m-%dT%H:%M:%S') AS first_seen,
       strftime(last_seen, '%Y-%m-%dT%H:%M:%S') AS last_seen,
       strftime(last_seen, '%Y-%m-%dT%H:%M:%S') AS last_change
FROM b
"""
)

# Reference SQL (DuckDB dialect) for export_securities.
EXPORT_SECURITIES_SQL = (
    "WITH ents AS (" + _assemble_sql() + """),
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
orgs AS (
    SELECT * FROM ents WHERE schema IN ('Organization', 'Company', 'LegalEntity')
      AND list_contains(coalesce(map_extract_value(properties, 'topics'), []), 'sanction')
),
sec AS (
    SELECT unnest(coalesce(map_extract_value(properties, 'issuer'), [])) AS oid, map_extract_value(properties, 'isin') AS isins
    FROM ents WHERE schema = 'Security'
),
iss AS (SELECT oid, list_distinct(flatten(list(isins))) AS issued FROM sec WHERE isins IS NOT NULL GROUP BY oid),
ctry AS (SELECT key, list_sort(list_distinct(list(value))) AS countries FROM rel WHERE prop_type = 'country' GROUP BY key),
j AS (
    SELECT o.id, o.caption, coalesce(map_extract_value(o.properties, 'isin'), []) AS own, coalesce(i.issued, []) AS issued,
           o.datasets, coalesce(c.countries, []) AS countries
    FROM orgs o LEFT JOIN iss i ON i.oid = o.id LEFT JOIN ctry c ON c.key = o.id
)
SELECT id, replace(caption, ';', ',') AS caption,
       list_transform(list_sort(list_distinct(own || issued)), lambda x: replace(x, ';', ',')) AS isins,
       list_transform(list_sort(own), lambda x: replace(x, ';', ',')) AS own_isins,
       list_transform(datasets, lambda x: replace(x, ';', ',')) AS datasets,
       list_transform(countries, lambda x: replace(x, ';', ',')) AS countries
FROM j WHERE len(list_distinct(own || issued)) > 0
"""
)

# Reference SQL (DuckDB dialect) for export_entities; lines compare as parsed JSON.
EXPORT_ENTITIES_SQL = (
    "WITH ents AS (" + _assemble_sql() + """),
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
t AS (
    SELECT key FROM rel GROUP BY key
    HAVING bool_or(schema IN ('LegalEntity', 'Person', 'Organization', 'Company'))
       AND bool_or(prop = 'topics' AND value IN ('sanction', 'sanction.linked', 'debarment', 'export.control', 'crime',
           'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))
)
SELECT e.id, CAST(to_json({
    'id': e.id, 'schema': e.schema, 'caption': e.caption, 'properties': e.properties, 'datasets': e.datasets,
    'referents': e.referents, 'first_seen': strftime(e.first_seen, '%Y-%m-%dT%H:%M:%S'),
    'last_seen': strftime(e.last_seen, '%Y-%m-%dT%H:%M:%S'), 'target': t.key IS NOT NULL}) AS VARCHAR) AS line
FROM ents e LEFT JOIN t ON t.key = e.id
"""
)
