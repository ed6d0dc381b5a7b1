"""Releases, crawls and feeds on small made-up statements and list rows."""

import csv
import datetime
import glob
import json

import pytest
from pyspark.sql import functions as F

from entigraph.operators import crawl, entities, exports, history, landed_ingest, release, reports

DAY = datetime.datetime(2025, 1, 1)
KINDS = {"name": "name", "country": "country", "birthDate": "date", "owner": "entity", "asset": "entity", "director": "entity", "organization": "entity", "topics": "topic", "idNumber": "identifier", "isin": "identifier", "issuer": "entity", "sourceUrl": "url"}
FIELDS = "id string, entity_id string, canonical_id string, prop string, prop_type string, schema string, value string, dataset string, external boolean, origin string, first_seen timestamp, last_seen timestamp, version string"


def statements(spark, *rows, merged=None):
    """Statements from (entity, schema, prop, value)."""
    merged = merged or {}
    full = [(f"{e}-{p}-{v}", e, merged.get(e, e), p, KINDS.get(p, "string"), s, v, "d", False, None, DAY, DAY, "v1") for e, s, p, v in rows]
    return spark.createDataFrame(full, FIELDS)


def lines(folder, name):
    return [json.loads(x) for f in glob.glob(f"{folder}/{name}/part-*") for x in open(f)]


def table(folder, name):
    return [r for f in glob.glob(f"{folder}/{name}/part-*") for r in csv.DictReader(open(f), escapechar="\\")]


def test_release_holds_all_exports(spark, tmp_path):
    firm = [("a", "Company", "name", "Alfa"), ("a", "Company", "topics", "sanction"), ("s", "Security", "isin", "XS01"), ("s", "Security", "issuer", "a2")]
    boat = [("b", "Vessel", "name", "Boat"), ("b", "Vessel", "imoNumber", "9074729"), ("o", "Ownership", "owner", "a2"), ("o", "Ownership", "asset", "b")]
    merged = {"a2": "a"}
    now = statements(spark, *firm, *boat, ("a2", "Company", "name", "Alfa Ltd"), merged=merged)
    before = statements(spark, *firm, ("z", "Person", "name", "Gone"), merged=merged)
    files = release.build_release(spark, now, str(tmp_path), before)
    names = {r.path.split("/")[0] for r in files.collect()}
    assert names >= {"entities.ftm.json", "targets.nested.json", "targets.simple.csv", "linkage.json", "securities.csv", "maritime.csv", "names.txt", "statements.csv", "search.parquet", "delta.json", "statistics.json"}
    # The security changed too: its issuer led nowhere before.
    assert {(r["entity_id"], r["op"]) for r in lines(tmp_path, "delta.json")} == {("a", "MOD"), ("b", "ADD"), ("o", "ADD"), ("s", "MOD"), ("z", "DEL")}
    # The security and the ownership name a source ID that was merged into the company.
    assert [(r["id"], r["isins"]) for r in table(tmp_path, "securities.csv")] == [("a", "XS01")]
    assert [r["imo"] for r in table(tmp_path, "maritime.csv")] == ["9074729"]
    (nested,) = lines(tmp_path, "targets.nested.json")
    (link,) = [x for items in nested["adjacent"].values() for x in items if x["id"] == "o"]
    assert nested["id"] == "a" and [x["id"] for items in link["nested"].values() for x in items] == ["b"]


def test_failed_run_publishes_no_data(spark, tmp_path):
    rel = statements(spark, ("a", "Company", "name", "Alfa"))
    issues = spark.createDataFrame([("warning", "odd")], "level string, message string")
    paths = lambda out: {r.path.split("/")[0] for r in out.collect()}
    assert paths(release.publish_release(spark, rel, issues, str(tmp_path / "good"), "v1")) == {"index.json", "issues.json", "statements"}
    failed = issues.withColumn("level", F.lit("error"))
    assert paths(release.publish_release(spark, rel, failed, str(tmp_path / "bad"), "v1")) == {"index.json", "issues.json"}


def test_changes_by_source(spark):
    now, before = statements(spark, ("a", "Company", "name", "New"), ("b", "Company", "name", "B")), statements(spark, ("a", "Company", "name", "Old"), ("c", "Company", "name", "C"))
    changes = history.publish_delta(now, before).select("entity_id", "op")
    assert sorted(map(tuple, reports.delta_by_dataset(changes, now, before).collect())) == [("d", "ADD", 1), ("d", "DEL", 1), ("d", "MOD", 1)]


def test_carried_statements_are_counted(spark):
    now, before = statements(spark, ("a", "Company", "name", "A"), ("b", "Company", "name", "B"), ("b", "Company", "name", "C")), statements(spark, ("a", "Company", "name", "A"))
    out = history.count_carried(history.carry_first_seen(now, before, datetime.datetime(2025, 2, 1)))
    assert sorted((r["carried"], r["statements"]) for r in (json.loads(x.data) for x in out.issues.collect())) == [(False, 2), (True, 1)]


def test_open_reviews_over_the_limit(spark):
    pending = spark.createDataFrame([("a", 3, DAY), ("b", 9, DAY)], "dataset string, pending long, oldest timestamp")
    assert history.within_limits(pending, {"a": 3}).count() == 2
    with pytest.raises(ValueError, match="b has 9, limit 8"):
        history.within_limits(pending, {"a": 3, "b": 8})


def test_linkage_records(spark):
    rel = statements(spark, ("a", "Person", "name", "Ann Lee"), ("a", "Person", "name", "ANN-LEE"), ("a", "Person", "birthDate", "1980"), ("a", "Person", "idNumber", "7"), ("o", "Ownership", "owner", "a"), ("o", "Ownership", "asset", "c"), ("c", "Company", "name", "C"))
    found = {r.id: json.loads(r.record) for r in exports.export_linkage_records(entities.assemble_entities(rel).rows, rel, entities.adjacency(rel)).collect()}
    ann = found["a"]
    assert set(found) == {"a", "c"} and (ann["RECORD_TYPE"], len(ann["NAMES"]), ann["DATES"], ann["IDENTIFIERS"]) == ("PERSON", 1, ["1980"], ["7"])


def test_sanctions_export(spark):
    subject = '<x:subject id="1" type="P"><x:name>Ann Lee</x:name><x:name>A. Lee</x:name><x:alias>Annie</x:alias><x:birthdate>1980</x:birthdate>{}</x:subject>'
    parts = '<x:regulation programme="P1" start="2020-02-01"/><x:regulation programme="P1" start="2020-01-01"/><x:document type="Passport" country="BB">X9</x:document><x:document type="card"> </x:document><x:address country="CC">1 Main Street</x:address>'
    text = f'<x:list xmlns:x="urn:made-up">{subject.format(parts)}{subject.format(parts)}<x:subject type="E"><x:name>No ID</x:name></x:subject><x:subject id="2" type="E"><x:birthdate>1999</x:birthdate></x:subject></x:list>'
    files = spark.createDataFrame([(1, "d", "application/xml", bytearray(text.encode()))], "file_id long, dataset string, mime_type string, content binary")
    out = landed_ingest.ingest_sanctions_list(files, spark.createDataFrame([("d", "pre")], "dataset string, prefix string"))
    rows = out.rows.where("prop <> 'id'").collect()
    (ann,) = {r.entity_id for r in rows if r.schema == "Person"}
    by = lambda schema: sorted((r.prop, r.value) for r in rows if r["schema"] == schema)
    assert by("Person") == [("address", "1 Main Street"), ("alias", "A. Lee"), ("alias", "Annie"), ("birthDate", "1980"), ("country", "cc"), ("name", "Ann Lee")]
    assert by("Passport") == [("country", "bb"), ("holder", ann), ("number", "X9"), ("type", "passport")]
    assert by("Sanction") == [("entity", ann), ("programId", "P1"), ("startDate", "2020-01-01")]
    assert not by("LegalEntity") and out.issues.count() == 1


def test_crawls_make_one_release(spark, sf001):
    """Every sanction names a party of the release; every holder of an office is tagged and has a term."""
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    out = crawl.crawl_sanctions_list(read("list_rows"), read("lookup_rules"), read("programs"), read("datasets"), "v9", DAY)
    found = out.rows.cache()
    parties = found.where("prop = 'id' and schema <> 'Sanction'").select(F.col("entity_id").alias("value")).distinct()
    assert parties.count() > 0 and found.count() == found.select("id").distinct().count()
    assert found.where("schema = 'Sanction' and prop = 'entity'").join(parties, "value", "left_anti").count() == 0

    terms = crawl.crawl_office_holders(read("office_terms"), read("positions"), read("datasets"), "v9", DAY).cache()
    ids = {s: {r[0] for r in terms.where((F.col("schema") == s) & (F.col("prop") == p)).select(v).distinct().collect()} for s, p, v in (("Person", "topics", "entity_id"), ("Occupancy", "holder", "value"))}
    assert ids["Person"] and ids["Person"] == ids["Occupancy"]
    assert {r[0] for r in terms.where("prop = 'status'").select("value").distinct().collect()} <= {"current", "ended", "unknown"}
