"""Map large deliveries of registers and lists to entities.

Every job returns facts: (entity_id, schema, prop, value), each once.  Records of one entity may
lie in different files; they meet through equal entity IDs, never in one task.  Relations and
owners are entities of their own whose properties name both ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_prefix, parse_date
from ..runtime import Output, issues_frame
from ..sources.deliveries import read_elements, read_table
from ..sources.landed import read_json_records

#: Schema and properties of both ends by what each relation is defined to mean: a parent consolidates the
#: accounts of a company that it holds; an umbrella holds its subfunds; a feeder fund holds shares
#: of its master fund; a manager directs a fund; a branch is the same legal person as its head office, so nobody holds it.
LEI_RELATIONS = {
    "IS_DIRECTLY_CONSOLIDATED_BY": ("Ownership", "asset", "owner"),
    "IS_ULTIMATELY_CONSOLIDATED_BY": ("Ownership", "asset", "owner"),
    "IS_SUBFUND_OF": ("Ownership", "asset", "owner"),
    "IS_FEEDER_TO": ("Ownership", "owner", "asset"),
    "IS_FUND-MANAGED_BY": ("Directorship", "organization", "director"),
    "IS_INTERNATIONAL_BRANCH_OF": ("UnknownLink", "subject", "object"),
}


def _id(prefix: str, *parts: Column | str) -> Column:
    """An entity ID from parts that identify a record; null if a part is missing."""
    return F.concat(F.lit(prefix), *[x for p in parts for x in (F.lit("-"), F.col(p) if isinstance(p, str) else p)])


def _made_id(prefix: str, *parts: Column | str) -> Column:
    """An entity ID from the hash of parts that may be missing."""
    return F.concat(F.lit(f"{prefix}-"), F.sha1(F.to_json(F.struct(*parts))))


def _facts(rows: DataFrame, entity_id: Column, schema: Column | str, **props: Column) -> DataFrame:
    """Facts about one entity per row.  A property may be a text or a list of texts."""
    named = rows.select(entity_id.alias("entity_id"), (F.lit(schema) if isinstance(schema, str) else schema).alias("schema"), *[c.alias(p) for p, c in props.items()])
    lists = [F.col(p) if named.schema[p].dataType.typeName() == "array" else F.array(p) for p in props]

    def pairs(prop: str, values: Column) -> Column:
        own = F.transform(values, lambda v: F.struct(F.lit(prop).alias("prop"), v.alias("value")))
        return F.coalesce(own, F.array().cast("array<struct<prop:string,value:string>>"))

    facts = F.concat(*map(pairs, props, lists))
    return named.where("entity_id is not null").select("entity_id", "schema", F.inline(facts))


def _output(facts: list[DataFrame], issues: list[DataFrame]) -> Output:
    rows = reduce(DataFrame.unionByName, facts).where("schema is not null and prop is not null and trim(value) <> ''").distinct()
    return Output(rows, reduce(DataFrame.unionByName, issues))


class _Tables:
    """The CSV tables of a delivery by kind; remembers the issues of those that were read."""

    def __init__(self, files: DataFrame):
        self.files, self.issues = files, []

    def __call__(self, kind: str, columns: str) -> DataFrame:
        schema = ", ".join(f"{c} string" for c in columns.split())
        out = read_table(self.files.where(F.col("kind") == kind), schema)
        self.issues.append(out.issues)
        return out.rows.select("record.*").distinct()


def ingest_node_edge_tables(files: DataFrame, prefix: str) -> Output:
    """Entities, officers and their links from the node and link files of an offshore graph.

    The ``rules`` of the delivery map each kind of link, in any case, to a schema and its two
    properties; a rule without a schema drops its links.  An address node is folded into the nodes
    that link to it.  Links of an unknown kind or to unknown nodes are issues.
    """
    table = _Tables(files)
    companies = table("entities", "node_id name incorporation_date country_codes")
    officers = table("officers", "node_id name country_codes")
    addresses = table("addresses", "node_id address country_codes")
    rules = table("rules", "link schema start_prop end_prop").withColumns({"link": F.lower("link"), "known": F.lit(True)})
    links = table("relationships", "node_id_start node_id_end link start_date end_date").withColumn("link", F.lower("link")).distinct()
    countries = F.split(F.lower("country_codes"), ";")

    nodes = companies.select("node_id", F.lit("Company").alias("schema")).unionByName(officers.select("node_id", F.lit("LegalEntity").alias("schema")))
    nodes = nodes.groupBy("node_id").agg(F.min("schema").alias("schema"))
    places = addresses.groupBy("node_id").agg(F.min(F.struct("address", "country_codes")).alias("place"))
    ends = nodes.withColumn("place", F.lit(None).cast(places.schema["place"].dataType)).unionByName(places.withColumn("schema", F.lit(None).cast("string")), allowMissingColumns=True)

    full = links.join(rules, "link", "left")
    full = full.join(nodes.select(F.col("node_id").alias("node_id_start"), F.col("schema").alias("start_schema")), "node_id_start", "left")
    full = full.join(ends.select(F.col("node_id").alias("node_id_end"), F.col("schema").alias("end_schema"), "place"), "node_id_end", "left")
    at = full.where("start_schema is not null and place is not null").select("node_id_start", "start_schema", "place.*")
    edges = full.where("start_schema is not null and end_schema is not null and schema is not null")
    edge_id = _made_id(f"{prefix}-link", "node_id_start", "node_id_end", "link", "start_date", "end_date")
    ends_of_edge = F.array(F.struct(F.col("start_prop").alias("prop"), _id(prefix, "node_id_start").alias("value")), F.struct(F.col("end_prop").alias("prop"), _id(prefix, "node_id_end").alias("value")))
    facts = [
        _facts(companies, _id(prefix, "node_id"), "Company", name=F.col("name"), incorporationDate=parse_date(F.col("incorporation_date")), country=countries),
        _facts(officers, _id(prefix, "node_id"), "LegalEntity", name=F.col("name"), country=countries),
        _facts(at, _id(prefix, "node_id_start"), F.col("start_schema"), address=F.col("address"), country=countries),
        _facts(edges, edge_id, F.col("schema"), role=F.col("link"), startDate=parse_date(F.col("start_date")), endDate=parse_date(F.col("end_date"))),
        edges.select(edge_id.alias("entity_id"), "schema", F.inline(ends_of_edge)),
    ]
    lost = full.where("start_schema is null or (end_schema is null and place is null) or (known is null and place is null)")
    bad = issues_frame(lost, "warning", "Link of unknown kind or to an unknown node", _id(prefix, "node_id_start"), link=F.col("link"), end=F.col("node_id_end"))
    return _output(facts, [*table.issues, bad])


def ingest_control_register(files: DataFrame, prefix: str) -> Output:
    """Companies, their controllers and dated ownerships from a register of control.

    Numbered columns (``SectorText_1``, ``PreviousName_1``, ...) become lists.  Birth dates have the
    precision of a month.  Companies that only controllers mention keep their number; a record that
    names no controller is an issue.
    """
    read = read_table(files.where(F.col("kind") == "companies"))
    cells = F.col("record")
    numbered = lambda start: F.map_values(F.map_filter(cells, lambda k, v: k.startswith(start)))
    companies = _facts(
        read.rows.withColumn("number", cells["CompanyNumber"]),
        _id(prefix, "number"),
        "Company",
        name=cells["CompanyName"],
        registrationNumber=F.col("number"),
        status=cells["CompanyStatus"],
        incorporationDate=parse_date(cells["IncorporationDate"]),
        sector=numbered("SectorText_"),
        previousName=numbered("PreviousName_"),
    )
    data = "kind string, name string, links struct<self:string>, notified_on string, ceased_on string, natures_of_control array<string>, date_of_birth struct<year:int,month:int>"
    lines = read_json_records(files.where(F.col("kind") == "controllers"))
    control = lines.rows.select(F.from_json("record", f"company_number string, data struct<{data}>").alias("r")).select("r.company_number", "r.data.*").distinct()
    named = control.where("trim(name) <> '' and company_number is not null")
    person, owner = F.col("kind").startswith("individual-"), _made_id(prefix, "company_number", "links", "name")
    schema = F.when(person, "Person").when(F.col("kind").startswith("corporate-"), "Company").otherwise("LegalEntity")
    born = F.concat_ws("-", F.format_string("%04d", "date_of_birth.year"), F.when(F.col("date_of_birth.month").isNotNull(), F.format_string("%02d", "date_of_birth.month")))
    facts = [
        companies,
        _facts(named, _id(prefix, "company_number"), "Company", registrationNumber=F.col("company_number")),
        _facts(named, owner, schema, name=F.trim("name"), birthDate=F.when(person & F.col("date_of_birth.year").isNotNull(), born)),
        _facts(
            named,
            _made_id(f"{prefix}-own", "company_number", "links", "name", "notified_on"),
            "Ownership",
            owner=owner,
            asset=_id(prefix, "company_number"),
            role=F.col("natures_of_control"),
            startDate=parse_date(F.col("notified_on")),
            endDate=parse_date(F.col("ceased_on")),
        ),
    ]
    nameless = control.where("name is null or trim(name) = '' or company_number is null")
    bad = issues_frame(nameless, "info", "Record names no controller", _id(prefix, "company_number"), kind=F.col("kind"))
    return _output(facts, [read.issues, lines.issues, bad])


def ingest_legal_entities(files: DataFrame, prefix: str) -> Output:
    """Legal entities with bank codes, securities and legal forms; ownerships, other relations and successions.

    An entity that issued a security is tagged as a public company.
    Relations count if both ends are entities of the register; the dates are those of the relation,
    not of an accounting period.  Other relations and unmapped kinds are issues.
    """
    table = _Tables(files)
    text = "array<struct<_VALUE:string>>"
    entity = f"LegalName:{text},LegalJurisdiction:{text},EntityStatus:{text},EntityCreationDate:{text},LegalForm:array<struct<EntityLegalFormCode:{text}>>,SuccessorEntity:array<struct<SuccessorLEI:{text}>>"
    found = read_elements(files.where(F.col("kind") == "records"), "LEIRecord", f"LEI {text}, Entity array<struct<{entity},SuccessorLEI:{text}>>, SuccessorEntity array<struct<SuccessorLEI:{text}>>")
    first = lambda c: F.get(c, F.lit(0))["_VALUE"]
    e = F.get("record.Entity", F.lit(0))
    later = F.flatten(F.concat(*[F.transform(F.coalesce(c, F.array()), lambda s: F.coalesce(s["SuccessorLEI"], F.array())) for c in (F.col("record.SuccessorEntity"), e["SuccessorEntity"])]))
    records = found.rows.select(
        first(F.col("record.LEI")).alias("LEI"),
        first(e["LegalName"]).alias("name"),
        F.lower(first(e["LegalJurisdiction"])).alias("jurisdiction"),
        first(e["EntityStatus"]).alias("status"),
        iso_prefix(first(e["EntityCreationDate"])).alias("created"),
        first(F.get(e["LegalForm"], F.lit(0))["EntityLegalFormCode"]).alias("code"),
        later["_VALUE"].alias("successors"),
    ).where("LEI is not null").distinct()
    forms = table("forms", "code name").groupBy("code").agg(F.min("name").alias("form"))
    known = records.select("LEI").distinct()
    securities = table("isins", "LEI ISIN").where("ISIN is not null").join(known, "LEI", "left_semi")
    isin = F.upper("ISIN")
    lei = _id(prefix, "LEI")

    node = f"array<struct<NodeID:{text},NodeIDType:{text}>>"
    periods = f"array<struct<RelationshipPeriod:array<struct<StartDate:{text},EndDate:{text},PeriodType:{text}>>>>"
    related = read_elements(files.where(F.col("kind") == "relations"), "Relationship", f"StartNode {node}, EndNode {node}, RelationshipType {text}, RelationshipPeriods {periods}")
    period = F.get(F.filter(F.get("record.RelationshipPeriods", F.lit(0))["RelationshipPeriod"], lambda p: first(p["PeriodType"]) == "RELATIONSHIP_PERIOD"), F.lit(0))
    relations = related.rows.select(
        first(F.get("record.StartNode", F.lit(0))["NodeID"]).alias("start"),
        first(F.get("record.EndNode", F.lit(0))["NodeID"]).alias("end"),
        first(F.col("record.RelationshipType")).alias("kind"),
        iso_prefix(first(period["StartDate"])).alias("since"),
        iso_prefix(first(period["EndDate"])).alias("until"),
    ).distinct()
    for side in ("start", "end"):
        relations = relations.join(known.select(F.col("LEI").alias(side), F.lit(True).alias(f"{side}_known")), side, "left")
    mapped = relations.where(F.col("kind").isin(*LEI_RELATIONS) & F.col("start_known") & F.col("end_known"))
    link = _made_id(f"{prefix}-link", "start", "end", "kind", "since")
    edges = []
    for schema, start_prop, end_prop in dict.fromkeys(LEI_RELATIONS.values()):
        own = mapped.where(F.col("kind").isin(*[k for k, v in LEI_RELATIONS.items() if v == (schema, start_prop, end_prop)]))
        props = {start_prop: _id(prefix, "start"), end_prop: _id(prefix, "end"), "role": F.col("kind"), "startDate": F.col("since"), "endDate": F.col("until")}
        edges.append(_facts(own, link, schema, **props))
    succession = records.select("LEI", F.explode("successors").alias("next")).join(known.withColumnRenamed("LEI", "next"), "next", "left_semi")
    facts = [
        _facts(records.join(forms, "code", "left"), lei, "Company", name=F.col("name"), leiCode=F.col("LEI"), jurisdiction=F.col("jurisdiction"), status=F.col("status"), incorporationDate=F.col("created"), legalForm=F.coalesce("form", "code")),
        _facts(table("bics", "LEI BIC").join(known, "LEI", "left_semi"), lei, "Company", swiftBic=F.upper("BIC")),
        _facts(securities, lei, "Company", topics=F.lit("corp.public")),
        _facts(securities, F.concat(F.lit("isin-"), isin), "Security", isin=isin, issuer=lei),
        _facts(succession, _made_id(f"{prefix}-next", "LEI", "next"), "Succession", predecessor=lei, successor=_id(prefix, "next")),
        *edges,
    ]
    lost = relations.where(~F.coalesce(F.col("kind").isin(*LEI_RELATIONS) & F.col("start_known") & F.col("end_known"), F.lit(False)))
    bad = issues_frame(lost, "warning", "Relation of unknown kind or to an unknown entity", _id(prefix, "start"), kind=F.col("kind"), end=F.col("end"))
    return _output(facts, [found.issues, related.issues, *table.issues, bad])


def ingest_coded_list(files: DataFrame, prefix: str) -> Output:
    """Parties of a sanctions list in which every kind, country and feature is a code.

    ``codes`` say what each code stands for; one without a target is not used.  Features become
    properties, dates with the precision that their range has, and locations become addresses.
    Documents and entries are entities that name their party.  Unknown codes and parties are issues.
    """
    table = _Tables(files)
    codes = table("codes", "type code label target").groupBy("type", "code").agg(F.min(F.struct("label", "target")).alias("means"))

    def decoded(rows: DataFrame, kind: str, column: str, out: str) -> DataFrame:
        own = codes.where(F.col("type") == kind).select(F.col("code").alias(column), F.col("means.label").alias(f"{out}_label"), F.col("means.target").alias(out))
        return rows.join(own, column, "left")

    parties = decoded(table("parties", "party_id party_type name"), "party", "party_type", "schema")
    known = parties.where("schema is not null").groupBy("party_id").agg(F.min("schema").alias("schema"))
    places = decoded(table("locations", "location_id street city postal_code country"), "country", "country", "land")
    line = F.concat_ws(", ", "street", F.concat_ws(" ", "postal_code", "city"))
    places = places.groupBy("location_id").agg(F.min(F.struct(line.alias("line"), "land")).alias("place"))
    features = decoded(table("features", "feature_id party_id feature_type value location_id date_from date_to"), "feature", "feature_type", "prop")
    features = features.join(known, "party_id", "left").join(places, "location_id", "left")
    start, end = F.col("date_from"), F.col("date_to")
    year, month = F.substring(start, 1, 4), F.substring(start, 1, 7)
    when = (
        F.when(end.isNull() | (start == end), F.array(start))
        .when((start == F.concat(year, F.lit("-01-01"))) & (end == F.concat(year, F.lit("-12-31"))), F.array(year))
        .when((start == F.concat(month, F.lit("-01"))) & (F.try_to_date(end) == F.last_day(F.try_to_date(start))), F.array(month))
        .otherwise(F.array_distinct(F.array(year, F.substring(end, 1, 4))))
    )
    used = features.where("schema is not null and prop is not null")
    values = F.when(F.col("value").isNotNull(), F.array("value")).otherwise(when)
    plain = used.where("place is null and prop <> 'addressEntity'").select(_id(prefix, "party_id").alias("entity_id"), "schema", "prop", F.explode(values).alias("value"))
    documents = decoded(decoded(table("documents", "document_id party_id document_type number country"), "document", "document_type", "kind"), "country", "country", "land")
    documents = documents.join(known, "party_id", "left")
    entries = table("entries", "entry_id party_id program listed_on").join(known, "party_id", "left")
    party = _id(prefix, "party_id")
    facts = [
        _facts(parties, party, F.col("schema"), name=F.col("name")),
        plain,
        _facts(used.where("place is not null"), party, F.col("schema"), address=F.col("place.line"), country=F.col("place.land")),
        _facts(documents.where("schema is not null and number is not null"), _id(f"{prefix}-doc", "document_id"), F.col("kind"), holder=party, number=F.col("number"), type=F.col("kind_label"), country=F.col("land")),
        _facts(entries.where("schema is not null"), _id(f"{prefix}-entry", "entry_id"), "Sanction", entity=party, programId=F.col("program"), listingDate=parse_date(F.col("listed_on"))),
    ]
    lost = [
        parties.where("schema_label is null").select("party_id", F.lit("party type").alias("what"), F.col("party_type").alias("code")),
        features.where("prop_label is null").select("party_id", F.lit("feature type").alias("what"), F.col("feature_type").alias("code")),
        features.where("prop = 'addressEntity' and place is null").select("party_id", F.lit("location").alias("what"), F.col("location_id").alias("code")),
        documents.where("kind_label is null").select("party_id", F.lit("document type").alias("what"), F.col("document_type").alias("code")),
        *[x.where("schema is null").select("party_id", F.lit("party").alias("what"), F.col("party_id").alias("code")) for x in (features, documents, entries)],
    ]
    bad = issues_frame(reduce(DataFrame.unionByName, lost).distinct(), "warning", "Code or reference without a meaning", party, what=F.col("what"), code=F.col("code"))
    return _output(facts, [*table.issues, bad])


def ingest_company_registry(files: DataFrame, prefix: str) -> Output:
    """Company records of all dumps of a register, with their owners, directors and successions.

    Rows: company_id, dump_date, inn, ogrn, name, short_name, form, registered, ended, and the lists
    owners, directors, predecessors, successors of (link_id, party_id, person, name, role, since, share, until).
    Owners and directors hold their role ``until`` the company ended, if it did.
    A company keeps its ID where a dump leaves out one of its two numbers.  The stake is part of an
    owner's ``link_id``, so a changed stake is a new link.  A company without any number is an issue.
    """
    person, firm = "array<struct<_last:string,_first:string,_father:string,_inn:string>>", "array<struct<_name:string,_inn:string,_ogrn:string>>"
    schema = (
        "_inn string, _ogrn string, _form string, _registered string, _file struct<_date:string>, name array<struct<_full:string,_short:string>>, ended array<struct<_date:string>>, "
        f"director array<struct<_role:string,_since:string,person:{person}>>, predecessor {firm}, successor {firm}, "
        f"owner array<struct<_role:string,_since:string,person:{person},organisation:{firm},share:array<struct<_nominal:string>>>>"
    )
    read = read_elements(files.where(F.col("kind") == "companies"), "company", schema)
    records = read.rows.select("record.*").distinct().withColumn("record_id", F.sha1(F.to_json(F.struct("*"))))
    zero, none = F.lit(0), F.lit(None).cast("string")

    def party(kind: str, human: Column | None, body: Column | None, role: Column, since: Column, share: Column) -> Column:
        full = F.concat_ws(" ", human["_last"], human["_first"], human["_father"]) if human is not None else none
        is_person = human.isNotNull() if human is not None else F.lit(False)
        return F.struct(
            F.lit(kind).alias("kind"),
            is_person.alias("person"),
            (F.when(is_person, full).otherwise(body["_name"]) if body is not None else full).alias("name"),
            F.coalesce(human["_inn"] if human is not None else none, body["_inn"] if body is not None else none).alias("inn"),
            (body["_ogrn"] if body is not None else none).alias("ogrn"),
            role.alias("role"),
            since.alias("since"),
            share.alias("share"),
        )

    lists = [
        F.transform("owner", lambda o: party("owners", F.get(o["person"], zero), F.get(o["organisation"], zero), o["_role"], o["_since"], F.get(o["share"], zero)["_nominal"])),
        F.transform("director", lambda d: party("directors", F.get(d["person"], zero), None, d["_role"], d["_since"], none)),
        F.transform("predecessor", lambda x: party("predecessors", None, x, none, none, none)),
        F.transform("successor", lambda x: party("successors", None, x, none, none, none)),
    ]
    kinds = ("owners", "directors", "predecessors", "successors")
    item = "struct<kind:string,person:boolean,name:string,inn:string,ogrn:string,role:string,since:string,share:string>"
    parties = records.select("record_id", F.explode(F.concat(*[F.coalesce(x.cast(f"array<{item}>"), F.array().cast(f"array<{item}>")) for x in lists])).alias("p")).select("record_id", "p.*")
    # The first number stands for a company wherever any record tells which second number it belongs to.
    numbers = records.select(F.col("_inn").alias("inn"), F.col("_ogrn").alias("ogrn")).unionByName(parties.where("not person").select("inn", "ogrn"))
    numbers = numbers.where("inn is not null and ogrn is not null").groupBy("ogrn").agg(F.min("inn").alias("inn_known"))

    companies = records.join(numbers, records["_ogrn"] == numbers["ogrn"], "left").withColumn("company_id", _id(prefix, F.coalesce("_inn", "inn_known", "_ogrn")))
    ended = parse_date(F.get("ended", zero)["_date"])
    owner_of = companies.select("record_id", "company_id", ended.alias("company_ended"))
    linked = parties.join(numbers, "ogrn", "left").join(owner_of, "record_id").withColumn("number", F.coalesce("inn", "inn_known", "ogrn"))
    party_id = F.coalesce(_id(prefix, "number"), _made_id(prefix, "company_id", "name"))
    linked = linked.withColumn("party_id", party_id).withColumn("link_id", _made_id(f"{prefix}-link", "kind", "company_id", "party_id", "role", "since", "share"))
    until = F.when(F.col("kind").isin("owners", "directors"), F.col("company_ended")).alias("until")
    entry = F.struct("link_id", "party_id", "person", "name", "role", "since", "share", until)
    nested = linked.groupBy("record_id").agg(*[F.array_sort(F.collect_set(F.when(F.col("kind") == k, entry))).alias(k) for k in kinds])
    rows = companies.where("company_id is not null").join(nested, "record_id", "left").select(
        "company_id",
        F.col("_file._date").alias("dump_date"),
        F.coalesce("_inn", "inn_known").alias("inn"),
        F.col("_ogrn").alias("ogrn"),
        F.get("name", zero)["_full"].alias("name"),
        F.get("name", zero)["_short"].alias("short_name"),
        F.col("_form").alias("form"),
        parse_date(F.col("_registered")).alias("registered"),
        ended.alias("ended"),
        *[F.coalesce(k, F.array().cast(nested.schema[k].dataType)).alias(k) for k in kinds],
    )
    bad = issues_frame(companies.where("company_id is null"), "warning", "Company without a number", None, name=F.get("name", zero)["_full"])
    return Output(rows, read.issues.unionByName(bad))
