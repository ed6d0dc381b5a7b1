"""Entities merged from very many source records, on made-up statements."""

import json
import time

import pytest
from pyspark.sql import functions as F

from entigraph.operators import exports
from entigraph.operators.entities import adjacency, assemble_entities
from entigraph.operators.exports import export_linkage_records
from entigraph.plans import reporting


def test_an_entity_of_many_sources_is_assembled_in_proportionate_time(spark):
    """Comparing each source ID with all others would take minutes."""
    n, props = 40_000, ("name", "alias", "notes", "address")
    rel = spark.range(n).select(
        F.concat(F.lit("s-"), "id").alias("entity_id"),
        F.lit("NK-1").alias("canonical_id"),
        F.explode(F.array(*[F.lit(p) for p in props])).alias("prop"),
        F.lit("Company").alias("schema"),
        F.concat(F.lit("value "), "id").alias("value"),
        F.concat(F.lit("d-"), F.col("id") % 3).alias("dataset"),
        F.lit("2025-05-26").cast("timestamp").alias("first_seen"),
        F.lit("2025-05-26").cast("timestamp").alias("last_seen"),
    )
    begun = time.monotonic()
    sizes = F.transform(F.map_values("properties"), lambda v: F.size(v))
    found = assemble_entities(rel).rows.select("datasets", F.size("referents"), sizes).collect()
    assert [tuple(r) for r in found] == [(["d-0", "d-1", "d-2"], n, [n] * len(props))]
    assert time.monotonic() - begun < 20


def test_an_entity_of_many_names_is_exported_for_linkage_in_proportionate_time(spark):
    """Names that differ in case and punctuation only count once; sorting all names for each of them would take minutes."""
    n = 5_000
    names = spark.range(n).select(F.explode(F.array(F.concat(F.lit("Name "), "id"), F.concat(F.lit("NAME-"), "id"))).alias("value"))
    rel = names.select(
        F.lit("s-1").alias("entity_id"),
        F.lit("NK-1").alias("canonical_id"),
        F.lit("name").alias("prop"),
        F.lit("name").alias("prop_type"),
        F.lit("Company").alias("schema"),
        "value",
        F.lit("d").alias("dataset"),
        F.lit("2025-05-26").cast("timestamp").alias("first_seen"),
        F.lit("2025-05-26").cast("timestamp").alias("last_seen"),
    )
    begun = time.monotonic()
    (found,) = export_linkage_records(assemble_entities(rel).rows, rel, adjacency(rel)).collect()
    assert sorted(json.loads(found.record)["NAMES"]) == sorted(f"NAME-{i}" for i in range(n))
    assert time.monotonic() - begun < 20


@pytest.fixture(scope="module")
def merged_folder(spark, tmp_path_factory):
    """Statements of a company and a vessel, each merged from 40,000 source records."""
    props = [("name", "name", "'One ' || id"), ("topics", "topic", "'sanction'"), ("isin", "identifier", "'I' || id"), ("notes", "text", "'note ' || id")]
    rows = spark.range(40_000).select("id", F.explode(F.array(*[F.struct(F.lit(p).alias("prop"), F.lit(k).alias("prop_type"), F.expr(v).alias("value")) for p, k, v in props])).alias("p"))
    rows = rows.select("id", "p.*", F.explode(F.array(*[F.struct(F.lit(k).alias("canonical_id"), F.lit(s).alias("schema")) for k, s in (("NK-1", "Company"), ("NK-2", "Vessel"))])).alias("e"))
    seen = F.lit("2025-05-26").cast("timestamp")
    rows = rows.select(
        F.concat("e.canonical_id", F.lit("-"), "id").alias("entity_id"), "e.*", "prop", "prop_type", "value", F.lit("d").alias("dataset"),
        F.lit(False).alias("external"), seen.alias("first_seen"), seen.alias("last_seen"), F.lit("1").alias("version"),
    )
    folder = str(tmp_path_factory.mktemp("merged"))
    rows.write.parquet(f"{folder}/statements.parquet")
    return folder


# Exports, and the entities that each one holds.
EXPORTS = {
    "export_entities": ["NK-1", "NK-2"],
    "export_maritime": ["NK-2"],
    "export_nested_targets": ["NK-1"],
    "export_securities": ["NK-1"],
    "export_simple_targets": ["NK-1"],
    "nest_entities": ["NK-1"],
}


@pytest.mark.parametrize("name", EXPORTS)
def test_exports_of_merged_entities_take_proportionate_time(spark, merged_folder, name):
    begun = time.monotonic()
    found = getattr(reporting, name)(spark, merged_folder).collect()
    assert sorted(r.id for r in found) == EXPORTS[name]
    assert time.monotonic() - begun < 20


@pytest.fixture(scope="module")
def mixed_folder(spark, tmp_path_factory):
    """Made-up statements of a sanctioned company, its security, a vessel and a person."""
    rows = [("c", "Company", "topics", "topic", "sanction"), ("c", "Company", "name", "name", "Acme"), ("s", "Security", "isin", "identifier", "I1")]
    rows += [("s", "Security", "issuer", "entity", "c"), ("v", "Vessel", "name", "name", "Ship"), ("p", "Person", "name", "name", "Ann")]
    seen = F.lit("2025-05-26").cast("timestamp")
    df = spark.createDataFrame(rows, "entity_id string, schema string, prop string, prop_type string, value string").select(
        "*", F.lit(None).cast("string").alias("canonical_id"), F.lit("d").alias("dataset"), F.lit(False).alias("external"),
        seen.alias("first_seen"), seen.alias("last_seen"), F.lit("1").alias("version"),
    )
    folder = str(tmp_path_factory.mktemp("mixed"))
    df.write.parquet(f"{folder}/statements.parquet")
    return folder


@pytest.mark.parametrize("name, needed", [("export_maritime", {"v"}), ("export_securities", {"c", "s"}), ("export_simple_targets", {"c"})])
def test_exports_assemble_only_the_entities_that_they_need(spark, mixed_folder, monkeypatch, name, needed):
    assembled = set()

    def assemble(rel):
        assembled.update(r.entity_id for r in rel.select("entity_id").distinct().collect())
        return assemble_entities(rel)

    monkeypatch.setattr(reporting.entities, "assemble_entities", assemble)
    assert getattr(reporting, name)(spark, mixed_folder).count() == 1
    assert assembled == needed


@pytest.mark.parametrize("name", ["export_nested_targets", "nest_entities"])
def test_nested_targets_are_put_together_from_entities_assembled_once(spark, mixed_folder, name):
    found = getattr(reporting, name)(spark, mixed_folder)
    assert not [f for f in found.inputFiles() if "statements.parquet" in f]
    assert list(json.loads(found.collect()[0].nested)["adjacent"]) == ["securities"]


def test_embedded_entities_are_not_sent_again_for_each_grouping(spark, mixed_folder, capsys):
    """Whole entities are long rows; they are sent by target and link, and by target, but not by property too."""
    reporting.nest_entities(spark, mixed_folder).explain()
    sent = [x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(root#" in x]
    assert sent and not [x for x in sent if "prop#" in x]


def test_a_large_entity_is_sent_once_to_each_group_that_embeds_it(spark, monkeypatch):
    """A made-up company with a long note owns 300 sanctioned firms and has a security; each firm embeds it, through its ownership."""
    note, n = "x" * 10_000, 300
    ent = [("big", "Company", {"notes": [note]}), ("s", "Security", {}), *((f"f{i}", "Company", {}) for i in range(n)), *((f"o{i}", "Ownership", {}) for i in range(n))]
    ents = spark.createDataFrame([(k, s, None, p, ["d"]) for k, s, p in ent], "id string, schema string, caption string, properties map<string,array<string>>, datasets array<string>")
    links = [("s", "issuer", "big", "securities"), *((f"o{i}", "owner", "big", "ownershipOwner") for i in range(n)), *((f"o{i}", "asset", f"f{i}", "ownershipAsset") for i in range(n))]
    adj = spark.createDataFrame([x for a, p, b, back in links for x in ((a, p, b, False), (b, back, a, True))], "id string, prop string, other_id string, inverted boolean")
    roots = spark.createDataFrame([(f"f{i}",) for i in range(n)] + [("big",)], "entity_id string")
    sent, embed = spark.sparkContext.accumulator(0), exports.documents.embed

    def counted(batches):
        def seen():
            for b in batches:
                sent.add(sum(t == "big" for t in b.column("nid").to_pylist()))
                yield b

        yield from embed(seen())

    monkeypatch.setattr(exports.documents, "embed", counted)
    monkeypatch.setattr(exports, "GROUP_BYTES", 1_000_000)  # of 3.1 million
    found = {r.id: json.loads(r.nested) for r in exports.nest_entities(ents, adj, roots).collect()}
    assert sent.value == 4 and len(found) == n + 1
    big = {"id": "big", "schema": "Company", "properties": {"notes": [note]}}
    for i in range(n):
        owned = {"id": f"o{i}", "schema": "Ownership", "properties": {}, "nested": {"owner": [big]}}
        assert found[f"f{i}"] == {"id": f"f{i}", "schema": "Company", "properties": {}, "datasets": ["d"], "adjacent": {"ownershipAsset": [owned]}}
    assert {k: len(v) for k, v in found["big"]["adjacent"].items()} == {"securities": 1, "ownershipOwner": n}


def test_the_rows_of_an_entity_are_sent_before_they_are_gathered(spark, mixed_folder, capsys):
    assemble_entities(spark.read.parquet(f"{mixed_folder}/statements.parquet")).rows.explain()
    lines = [x.split("- ", 1)[-1] for x in capsys.readouterr().out.splitlines()]
    gathered = [i for i, x in enumerate(lines) if x.startswith("ObjectHashAggregate(keys=[key#") and "partial_collect_set(datasets#" in x]
    assert len(gathered) == 1 and lines[gathered[0] + 1].startswith("Exchange hashpartitioning(key#")


def test_values_are_counted_without_building_sets_for_each_value(spark, mixed_folder, capsys):
    """Sets for every single value took most of the time; only properties and entities gather values."""
    reporting.export_entities(spark, mixed_folder).select("line").explain()
    by_value = [x for x in capsys.readouterr().out.splitlines() if "ObjectHashAggregate(keys=[key#" in x and ", value#" in x.split("functions=")[0]]
    assert by_value == []
