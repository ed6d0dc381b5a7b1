"""Register deliveries and release checks on small made-up files and statements."""

import json

from entigraph.operators import deliveries

NS = 'xmlns:x="urn:made-up"'


def _files(spark, **kinds):
    """Each kind is one file; text that starts with '<' is XML, with '{' JSON lines, else CSV."""
    mime = {"<": "application/xml", "{": "application/x-ndjson"}
    rows = [(i, k, mime.get(text[0], "text/csv"), bytearray(text.encode())) for i, (k, text) in enumerate(kinds.items())]
    return spark.createDataFrame(rows, "file_id long, kind string, mime_type string, content binary")


def _by_entity(out):
    found = {}
    for r in out.rows.collect():
        found.setdefault((r["schema"], r["entity_id"]), {}).setdefault(r["prop"], set()).add(r["value"])
    return found


def test_offshore_graph(spark):
    files = _files(
        spark,
        entities="node_id,name,incorporation_date,country_codes\n1, Alfa Ltd ,2001-02-03,cy;PA\n1,Alfa Ltd,2001-02-03,cy;PA\n",
        officers="node_id,name,country_codes\n2,Bo Lint,\n",
        addresses='node_id,address,country_codes\n3,"1 Main Street, Town",us\n',
        rules="link,schema,start_prop,end_prop\nshareholder of,Ownership,owner,asset\nsimilar name as,,,\n",
        relationships="node_id_start,node_id_end,link,start_date,end_date\n2,1,Shareholder Of,2005-01-01,\n2,3,registered address,,\n2,1,similar name as,,\n2,9,shareholder of,,\n2,1,cousin of,,\n",
    )
    out = deliveries.ingest_node_edge_tables(files, "off")
    found = _by_entity(out)
    link = next(v for (schema, _), v in found.items() if schema == "Ownership")
    assert found[("Company", "off-1")] == {"name": {"Alfa Ltd"}, "incorporationDate": {"2001-02-03"}, "country": {"cy", "pa"}}
    assert found[("LegalEntity", "off-2")] == {"name": {"Bo Lint"}, "address": {"1 Main Street, Town"}, "country": {"us"}}
    assert link == {"owner": {"off-2"}, "asset": {"off-1"}, "role": {"shareholder of"}, "startDate": {"2005-01-01"}}
    assert len(found) == 3 and out.issues.count() == 2


def test_control_register(spark):
    person = {"company_number": "07", "data": {"kind": "individual-person-with-significant-control", "name": "Ada Vorn", "links": {"self": "/7/a"}, "notified_on": "2020-01-02", "natures_of_control": ["votes"], "date_of_birth": {"year": 1980, "month": 4}}}
    nobody = {"company_number": "07", "data": {"kind": "persons-with-significant-control-statement", "links": {"self": "/7/b"}, "notified_on": "2020-01-02"}}
    files = _files(
        spark,
        companies=" CompanyName,CompanyNumber,IncorporationDate,SectorText_1,SectorText_2, PreviousName_1\nX LLC,01,03/02/2001,mining,,OLD X\n",
        controllers=json.dumps(person) + "\n" + json.dumps(nobody) + "\n",
    )
    out = deliveries.ingest_control_register(files, "reg")
    found = _by_entity(out)
    assert found[("Company", "reg-01")] == {"name": {"X LLC"}, "registrationNumber": {"01"}, "incorporationDate": {"2001-02-03"}, "sector": {"mining"}, "previousName": {"OLD X"}}
    assert found[("Company", "reg-07")] == {"registrationNumber": {"07"}}
    (owner, about), = [(i, v) for (schema, i), v in found.items() if schema == "Person"]
    assert about == {"name": {"Ada Vorn"}, "birthDate": {"1980-04"}}
    (link,) = [v for (schema, _), v in found.items() if schema == "Ownership"]
    assert link == {"owner": {owner}, "asset": {"reg-07"}, "role": {"votes"}, "startDate": {"2020-01-02"}}
    assert out.issues.count() == 1


def test_legal_entities(spark):
    record = "<x:LEIRecord><x:LEI>{0}</x:LEI><x:Entity><x:LegalName>Firm {0}</x:LegalName><x:LegalForm><x:EntityLegalFormCode>K1</x:EntityLegalFormCode></x:LegalForm></x:Entity>{1}</x:LEIRecord>"
    node = "<x:{0}Node><x:NodeID>{1}</x:NodeID></x:{0}Node>"
    period = "<x:RelationshipPeriod><x:StartDate>{}-01-01T00:00:00Z</x:StartDate><x:PeriodType>{}</x:PeriodType></x:RelationshipPeriod>"
    periods = f"<x:RelationshipPeriods>{period.format(2001, 'ACCOUNTING_PERIOD')}{period.format(2002, 'RELATIONSHIP_PERIOD')}</x:RelationshipPeriods>"
    relation = lambda a, b, kind: f"<x:Relationship>{node.format('Start', a)}{node.format('End', b)}<x:RelationshipType>{kind}</x:RelationshipType>{periods}</x:Relationship>"
    successor = "<x:SuccessorEntity><x:SuccessorLEI>B</x:SuccessorLEI></x:SuccessorEntity>"
    files = _files(
        spark,
        records=f"<x:d {NS}>{record.format('A', successor)}<!-- no record -->{record.format('B', '')}</x:d>",
        relations=f"<x:d {NS}>{relation('A', 'B', 'IS_DIRECTLY_CONSOLIDATED_BY')}{relation('A', 'Z', 'IS_FEEDER_TO')}{relation('A', 'B', 'IS_NEIGHBOUR_OF')}</x:d>",
        bics="LEI,BIC\nA,abcd\nZ,none\n",
        isins="LEI,ISIN\nB,XS01\n",
        forms="code,name\nK1,Foundation\n",
    )
    out = deliveries.ingest_legal_entities(files, "lei")
    found = _by_entity(out)
    assert found[("Company", "lei-A")] == {"name": {"Firm A"}, "leiCode": {"A"}, "legalForm": {"Foundation"}, "swiftBic": {"ABCD"}}
    assert found[("Company", "lei-B")]["topics"] == {"corp.public"}
    assert found[("Security", "isin-XS01")] == {"isin": {"XS01"}, "issuer": {"lei-B"}}
    rest = {schema: v for (schema, _), v in found.items() if schema in ("Ownership", "Succession")}
    assert rest["Ownership"] == {"asset": {"lei-A"}, "owner": {"lei-B"}, "role": {"IS_DIRECTLY_CONSOLIDATED_BY"}, "startDate": {"2002-01-01"}}
    assert rest["Succession"] == {"predecessor": {"lei-A"}, "successor": {"lei-B"}}
    assert len(found) == 5 and out.issues.count() == 2


def test_coded_list(spark):
    files = _files(
        spark,
        codes="type,code,label,target\nparty,1,Person party,Person\nfeature,2,Birthdate,birthDate\nfeature,3,Known Location,addressEntity\nfeature,4,Remark,\ndocument,5,Passport,Passport\ncountry,6,Land,ru\n",
        parties="party_id,party_type,name\n10,1,Ada Vorn\n",
        features="feature_id,party_id,feature_type,value,location_id,date_from,date_to\n1,10,2,,,1980-01-01,1980-12-31\n2,10,3,,7,,\n3,10,4,secret,,,\n4,99,2,,,1990-01-01,1990-01-01\n5,10,2,,,1981-02-01,1981-02-28\n",
        locations="location_id,street,city,postal_code,country\n7,1 Main Street,Town,123,6\n",
        documents="document_id,party_id,document_type,number,country\n1,10,5,AB1,6\n",
        entries="entry_id,party_id,program,listed_on\n1,10,P-1,2020-01-02\n",
    )
    out = deliveries.ingest_coded_list(files, "l")
    assert _by_entity(out) == {
        ("Person", "l-10"): {"name": {"Ada Vorn"}, "birthDate": {"1980", "1981-02"}, "address": {"1 Main Street, 123 Town"}, "country": {"ru"}},
        ("Passport", "l-doc-1"): {"holder": {"l-10"}, "number": {"AB1"}, "type": {"Passport"}, "country": {"ru"}},
        ("Sanction", "l-entry-1"): {"entity": {"l-10"}, "programId": {"P-1"}, "listingDate": {"2020-01-02"}},
    }
    assert [json.loads(r["data"]) for r in out.issues.collect()] == [{"what": "party", "code": "99"}]


def test_company_registry(spark):
    company = '<x:company {}><x:name full="F"/><x:ended date="2024-05-06"/><x:owner role="founder" since="2001-01-01"><x:person last="Vorn" first="Ada" inn="5"/><x:share nominal="{}"/></x:owner></x:company>'
    files = _files(
        spark,
        companies=f'<x:dump {NS} date="2025-01-01">{company.format("inn=\"1\" ogrn=\"2\"", 10)}<x:company><x:name full="No number"/></x:company></x:dump>',
    ).unionByName(_files(spark, companies=f'<x:dump {NS} date="2025-02-01">{company.format("ogrn=\"2\"", 20)}</x:dump>'))
    out = deliveries.ingest_company_registry(files, "r")
    first, second = out.rows.orderBy("dump_date").collect()
    assert first["company_id"] == second["company_id"] == "r-1"
    (a,), (b,) = first["owners"], second["owners"]
    assert (a["party_id"], a["name"], a["share"], b["share"]) == ("r-5", "Vorn Ada", "10", "20") and a["link_id"] != b["link_id"]
    assert first["ended"] == a["until"] == "2024-05-06"
    assert first["directors"] == [] and out.issues.count() == 1


STATEMENT = "dataset string, entity_id string, canonical_id string, schema string, prop string, prop_type string, value string, external boolean, last_seen timestamp"


def _statements(spark, rows):
    return spark.createDataFrame([(ds, e, None, schema, prop, kind, value, ext, None) for ds, e, schema, prop, kind, value, ext in rows], STATEMENT)
