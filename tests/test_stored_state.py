"""Stored tables, the run log, reviews and position topics, on made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from entigraph.functions.records import canonical
from entigraph.operators import mapping, state
from entigraph.runtime import logged
from entigraph.sources import landed


def test_issues_are_logged(spark, tmp_path):
    spark.conf.set("spark.entigraph.issues", f"{tmp_path}/log")
    try:
        columns = [*mapping.LIST_ROWS.columns, "id", "type", "dataset"]
        cells = [{"name": " Ann ", "dob": "1970", "id": "1", "type": "Person"}, {"name": "Boat", "id_number": "5", "id": "2", "type": "vessel"}, {"id": "3", "type": "vessel"}, {"name": "X", "type": "car"}]
        rows = spark.createDataFrame([(n, *[("src" if c == "dataset" else r.get(c, "")) for c in columns]) for n, r in enumerate(cells)], "line_id long, " + ", ".join(f"{c} string" for c in columns))
        datasets = spark.createDataFrame([("src", "s")], "name string, prefix string")
        found = logged(mapping.map_records(rows, datasets), "mapping")
        assert {(r.schema, r.prop, r.value) for r in found.where("prop != 'id'").collect()} == {("Person", "name", "Ann"), ("Person", "birthDate", "1970"), ("Vessel", "name", "Boat")}
        log = spark.read.parquet(f"{tmp_path}/log/mapping").select("message", F.get_json_object("data", "$.line_id").alias("line")).collect()
        assert sorted(map(tuple, log)) == [("Property is not in the schema", "1"), ("Row gives no entity", "2"), ("Row gives no entity", "3")]
    finally:
        spark.conf.unset("spark.entigraph.issues")


def test_trailer_count(spark):
    """A file with fewer records than its trailer states is an error."""
    line = "00000001" + "1" + "A company".ljust(160)
    content = {n: "\n".join(["header", line, f"99999999 {n}"]).encode() for n in (1, 2)}
    files = spark.createDataFrame([(n, "text/plain", "utf-8", bytearray(c)) for n, c in content.items()], "file_id long, mime_type string, encoding string, content binary")
    issues = landed.read_fixed_width(files).issues.collect()
    assert [(i.level, '"file_id":2' in i.data) for i in issues] == [("error", True)]


def test_list_order_is_no_change():
    assert canonical('{"b": [2, {"x": 1, "a": [3, 1]}], "a": null}') == canonical('{"a": null, "b": [{"a": [1, 3], "x": 1}, 2]}')
    assert canonical("[1, 1]") != canonical("[1]") and canonical("no json") == "no json" and canonical(None) is None


def test_reviews(spark):
    """Reordered lists and markup change nothing, a real change closes the old revision."""
    day = datetime.datetime(2025, 1, 1)
    fields = "id long, key string, dataset string, source_value string, original_extraction string, extracted_data string, accepted boolean, crawler_version int, last_seen_version string, modified_at timestamp, deleted_at timestamp"

    def review(key, source, data, accepted=True, version=1):
        return (len(key), key, "d", source, data, data, accepted, version, "v1", day, None)

    old = [review(k, "<b>Ann</b>, Bo", '["a", "b"]') for k in ("same", "reordered", "source", "data", "both", "crawler")] + [review("open", "Ann", '["a"]', False)]
    new = [review("same", "Ann Bo", '["a", "b"]'), review("reordered", "Cy", '["b", "a"]'), review("source", "Cy", '["a", "b"]'), review("data", "ann, bo", '["c"]'), review("both", "Cy", '["c"]')]
    new += [review("crawler", "Ann Bo", '["a", "b"]', version=2), review("open", "Ann", '["c"]'), review("fresh", "Dee", "[]")]
    found = state.sync_reviews(spark.createDataFrame(old, fields), spark.createDataFrame(new, fields), "v2", day + datetime.timedelta(days=1)).collect()
    actions = {k: sorted(r.action for r in found if r.key == k) for k in {r.key for r in found}}
    assert actions == {"same": ["seen"], "reordered": ["seen"], "source": ["seen"], "data": ["seen"], "both": ["close", "revise"], "crawler": ["close", "revise"], "open": ["refresh"], "fresh": ["insert"]}
    assert all((r.deleted_at is not None) == (r.action == "close") for r in found)
    assert {r.extracted_data for r in found if r.key == "both" and r.action == "revise"} == {'["c"]'}


def test_positions_inherit_topics(spark):
    offices = [("office", None, ["role.pep"]), ("chief", "office", ["gov.national"]), ("deputy chief", "chief", ["gov.state"]), ("x", "y", []), ("y", "x", ["gov.muni"])]
    offices = spark.createDataFrame(offices, "title string, parent string, topics array<string>")
    names = {"p1": "Deputy Chief of Here", "p2": "Chief of There", "p3": "Friend of Them", "p4": "X", "p5": "Chief of Old"}
    rows = [(p, "Position", "name", n) for p, n in names.items()] + [(p, "Position", "country", "dd" if p == "p5" else "aa") for p in names]
    rel = spark.createDataFrame([*rows, ("p3", "Position", "dissolutionDate", "2001")], "entity_id string, schema string, prop string, value string")
    curated = spark.createDataFrame([("p2", True, None, datetime.datetime(2025, 1, 1))], "entity_id string, is_pep boolean, deleted_at timestamp, created_at timestamp")
    found = {r.position_id: r.topics for r in state.classify_positions(rel, curated, offices).collect()}
    assert found == {"p1": ["gov.national", "role.pep"], "p2": ["gov.national", "role.pep"], "p4": ["gov.muni"]}
