"""What jobs without reference SQL are for, on small made-up rows."""

import datetime

from pyspark.sql import functions as F

from entigraph.operators import exports, landed_ingest, state
from entigraph.sources import statements

FIELDS = "entity_id string, canonical_id string, schema string, prop string, prop_type string, value string, dataset string"


def facts(spark, *rows):
    """Statements from (entity, schema, prop, value)."""
    kinds = {"name": "name", "country": "country", "birthDate": "date", "holder": "entity", "post": "entity", "topics": "topic", "idNumber": "identifier"}
    return spark.createDataFrame([(e, None, s, p, kinds.get(p, "string"), v, f"d-{e}") for e, s, p, v in rows], FIELDS)


def test_scan_of_a_collection(spark):
    datasets = spark.createDataFrame([("all", "collection", ["a", "more"]), ("more", "collection", ["b", "all"]), ("a", "source", None), ("b", "external", None), ("c", "source", None)], "name string, kind string, children array<string>")
    rows = [(d, v, x) for d in "abc" for v in ("v1", "v2") for x in (False, True)]
    st = spark.createDataFrame(rows, "dataset string, version string, external boolean")
    assert sorted(map(tuple, statements.scan_statements(st, datasets, "all").collect())) == [("a", "v2", False), ("b", "v2", False)]
    assert statements.scan_statements(st, datasets, "all", "v1", external=True).count() == 4


def test_people_of_a_knowledge_base(spark):
    people = {"Q1": "1950-02-01", "Q2": "1899", "Q3": "1915-05-26", "Q4": "1915-05-25", "Q5": "2015", "x6": "1950"}
    rel = facts(spark, *[(e, "Person", "birthDate", d) for e, d in people.items()], ("Q1", "Person", "country", "bb"), ("Q1", "Person", "name", "A"))
    as_of = datetime.datetime(2025, 5, 26)
    assert {r.entity_id: r.country for r in state.select_people(rel, as_of).collect()} == {"Q1": "bb", "Q3": None, "Q5": None}
    assert {r.entity_id for r in state.select_people(rel, as_of, strict=True).collect()} == {"Q1", "Q3"}


def test_register_keeps_parties_of_older_dumps(spark, sf001):
    """Every person that a link names has a row, also if only an older dump holds them."""
    records = spark.read.parquet(f"{sf001}/registry_records.parquet")
    tables = state.registry_tables(records)
    known = {r.id for r in tables.where("`table` = 'persons'").collect()}
    every = records.select(F.explode("ownerships.owner.person.id").alias("id")).union(records.select(F.explode("directorships.director.id")))
    assert {r.id for r in every.where("id is not null").distinct().collect()} == known


def test_quoted_cells_of_archive_members(spark, tmp_path):
    import io
    import zipfile

    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("m.csv", 'a,b\n"1,2","x\ny"\n')
    fields = "file_id long, dataset string, path string, fetched_at timestamp, mime_type string, encoding string, content binary"
    files = spark.createDataFrame([(1, "d", "p", None, "application/zip", None, bytearray(data.getvalue()))], fields)
    found = landed_ingest.ingest_landed_files(files).select("record_no", "field", "value").collect()
    assert sorted(map(tuple, found)) == [(1, "a", "1,2"), (1, "b", "x\ny")]


def test_mapped_columns(spark):
    values = {"name": ["Zoë", "Al", "Al"], "country": ["bb", "xx"], "alias": ["é", "ß1", "b"], "date": ["3", "1", "2"]}
    ent = spark.createDataFrame([("e", "Person", "Zoë", values), ("f", "Person", None, {})], "id string, schema string, caption string, properties map<string,array<string>>")
    columns = [
        exports.MappedColumn("n", "name"),
        exports.MappedColumn("raw", "name", "cell", unique=False, sort=False, separator="|"),
        exports.MappedColumn("c", "country", rewrite={"bb": "Bland"}, only_rewritten=True),
        exports.MappedColumn("a", "alias", "cell", ascii=True),
        exports.MappedColumn("d", "date", "column", most=2),
    ]
    found = exports.export_mapped(ent, columns).drop("schema", "caption")
    assert found.columns == ["id", "n", "raw", "c", "a", "d_1", "d_2"]
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("e", "Al", "Zoë|Al|Al", "Bland", "1;b;e", "1", "2"),
        ("e", "Zoë", "Zoë|Al|Al", "Bland", "1;b;e", "1", "2"),
        ("f", "", "", "", "", None, None),
    ]
