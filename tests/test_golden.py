"""Worked examples for the cleaning, domain, resolution and history jobs.

All inputs here are small rows made up for the test.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from entigraph.functions import lattice
from entigraph.operators import cleaning, clusters, entities, history

LIST_COLS = [
    "line_id", "dataset", "source_file", "line_no", "ref_no", "id", "type", "name", "alias", "topics", "notes",
    "program_ids", "street", "city", "postal_code", "country", "id_number", "dob", "rel_type", "rel_other",
    "rel_summary", "rel_start", "rel_end", "listed_on",
]
ST_SCHEMA = (
    "id string, entity_id string, canonical_id string, prop string, prop_type string, schema string, value string, "
    "original_value string, dataset string, origin string, lang string, external boolean, first_seen timestamp, "
    "last_seen timestamp, version string"
)
RULE_SCHEMA = (
    "rule_id bigint, lookup string, kind string, pattern string, lowercase boolean, normalize boolean, "
    "values array<string>, prop string, attributes array<struct<key:string,value:string>>, priority int"
)


def list_rows(spark, cells):
    rows = []
    for i, c in enumerate(cells, start=1):
        row = {k: "" for k in LIST_COLS}
        row.update(line_id=i, dataset="testdataset1", source_file="f.csv", line_no=i, ref_no=str(i))
        row.update(c)
        rows.append(tuple(row[k] for k in LIST_COLS))
    schema = ", ".join(f"{c} {'bigint' if c in ('line_id', 'line_no') else 'string'}" for c in LIST_COLS)
    return spark.createDataFrame(rows, schema)


def statements(spark, rows, version="v1"):
    ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    out = []
    for n, (eid, canon, prop, ptype, schema, value) in enumerate(rows):
        out.append((f"s{n}-{eid}-{prop}-{value}", eid, canon, prop, ptype, schema, value, None, "ds", None, None, False, ts, ts, version))
    return spark.createDataFrame(out, ST_SCHEMA)


def test_hash_ids(spark):
    ds = spark.createDataFrame([("testdataset1", "osv")], "name string, prefix string")
    rows = list_rows(spark, [{"name": "john", "dob": "doe"}, {"name": "", "dob": " "}])
    got = {r["line_id"]: r["entity_id"] for r in cleaning.assign_ids(rows, ds).rows.collect()}
    assert got[1] == "osv-d5fdc7f711d0d9fd15421102d272e475a236005c"
    assert got[2] is None


@pytest.mark.parametrize(
    "text,want",
    [
        ("2. März 2023", ["2023-03-02"]),
        ("2023-01", ["2023-01"]),
        ("banana", [None]),
        ("circa 2024", ["2024"]),
        ("26/07/1984", ["1984-07-26"]),
        ("31/02/2020", ["2020"]),
        ("29901", ["1981-11-11"]),
        ("02.02.1937; 02.02.1938", ["1937", "1938"]),
    ],
)
def test_normalize_dates(spark, text, want):
    rows = list_rows(spark, [{"dob": text}])
    got = sorted((r["value"] for r in cleaning.normalize_dates(rows, ("dob",)).rows.collect()), key=str)
    assert got == sorted(want, key=str)


def test_normalize_numbers(spark):
    st = statements(spark, [("e1", None, "amount", "number", "Thing", v) for v in ("1000", "999.791", "2000tons", "n/a")])
    got = {r["value"]: (r["number"], r["unit"]) for r in cleaning.normalize_numbers(st).rows.collect()}
    assert got == {"1000": ("1000", None), "999.791": ("999.79", None), "2000tons": ("2000", "t"), "n/a": (None, None)}


def test_split_party_names(spark):
    rules = spark.createDataFrame([], RULE_SCHEMA)
    rows = list_rows(
        spark,
        [
            {"type": "company", "name": "A B C, Ltd., D E F, Inc."},
            {"type": "company", "name": "Smith, John"},
            {"type": "company", "name": "A and B Ltd."},
            {"type": "person", "name": "Doe, Jane"},
        ],
    )
    out = cleaning.split_party_names(rows, rules)
    got = sorted((r["line_id"], r["part_no"], r["name"]) for r in out.rows.collect())
    assert got == [(1, 1, "A B C Ltd."), (1, 2, "D E F Inc."), (2, 1, "Smith, John"), (3, 1, "A and B Ltd.")]
    assert out.issues.count() == 1


def test_lookup_lowercase(spark):
    rules = spark.createDataFrame(
        [(1, "type.country", "match", "MOORICA", True, False, ["us"], None, [], 10)], RULE_SCHEMA
    )
    rows = list_rows(spark, [{"country": "moorica"}, {"country": " xx "}])
    got = sorted((r["line_id"], r["value"], r["rule_id"]) for r in cleaning.apply_lookups(rows, rules).collect())
    assert got == [(1, "us", 1), (2, "xx", None)]


@pytest.mark.parametrize(
    "schemata,want",
    [
        (["Person", "LegalEntity"], "Person"),
        (["Asset", "Organization"], "Company"),
        (["Person", "Company"], None),
        (["Vessel", "Company"], None),
        (["Sanction", "Thing"], "Sanction"),
        (["Airplane"], "Airplane"),
        (["Airplane", "Person"], None),
    ],
)
def test_common_schema(spark, schemata, want):
    df = spark.createDataFrame([(schemata,)], "s array<string>")
    assert df.select(lattice.common_schema(F.col("s"))).first()[0] == want


OCC_ROWS = [
    (True, None, None, {}, "current"),
    (False, None, None, {}, None),
    (True, "1950-01-01", "2021-01-02", {}, "current"),
    (True, "1950-01-01", "2020-12-31", {}, "ended"),
    (False, "1950-01-01", "2016-01-01", {}, None),
    (False, "1950-01-01", "2016-01-01", {"topics": ["gov.national"]}, "ended"),
    (False, "1950-01-01", "2001-01-01", {"topics": ["gov.national"]}, None),
    (False, "1981-01-01", None, {"dissolved": "2017-01-01"}, "ended"),
    (True, "2001-01-01", None, {"dissolved": "2015-01-01"}, None),
    (True, "1981-01-01", None, {}, None),
    (False, "1981-01-15", None, {}, "unknown"),
    (True, "2020-01-01", None, {"died": "2016-01-01"}, None),
    (True, "2020-01-01", None, {"born": "1910-01-01"}, None),
]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return list(groups.values())


def test_resolve_clusters_matches_union_find(spark):
    def t(day):
        return datetime(2024, 1, day, tzinfo=timezone.utc)

    j = [
        (1, "a", "b", "positive", t(1), None),
        (2, "b", "c", "positive", t(2), None),
        (3, "c", "NK-x", "positive", t(3), None),
        (4, "d", "e", "positive", t(1), None),
        (5, "e", "d", "negative", t(5), None),
        (6, "f", "Q20", "positive", t(1), None),
        (7, "Q3", "f", "positive", t(1), None),
        (8, "g", "h", "positive", t(1), t(2)),
        (9, "i", "j", "unsure", t(1), None),
    ]
    df = spark.createDataFrame(j, "id long, source string, target string, judgement string, created_at timestamp, deleted_at timestamp")
    got = {r["entity_id"]: r["canonical_id"] for r in clusters.resolve_clusters(df).collect()}
    groups = _union_find([("a", "b"), ("b", "c"), ("c", "NK-x"), ("f", "Q20"), ("Q3", "f")])
    want = {}
    for g in groups:
        nk = [m for m in g if m.startswith("NK-")]
        q = sorted((int(m[1:]), m) for m in g if m[0] == "Q" and m[1:].isdigit())
        cid = max(nk) if nk else (q[0][1] if q else min(g))
        want.update({m: cid for m in g if m != cid})
    assert got == want


def test_identifiers(spark):
    st = statements(
        spark,
        [
            ("v", None, "imoNumber", "identifier", "Vessel", "IMO 9074729"),
            ("v", None, "imoNumber", "identifier", "Vessel", "9074728"),
            ("s", None, "isin", "identifier", "Security", "US0378331005"),
            ("s", None, "isin", "identifier", "Security", "US0378331006"),
        ],
    )
    got = {r["value"]: (r["valid"], r["normalised"]) for r in cleaning.validate_identifiers(st).rows.collect()}
    assert got == {
        "IMO 9074729": (True, "IMO9074729"),
        "9074728": (False, "9074728"),
        "US0378331005": (True, "US0378331005"),
        "US0378331006": (False, "US0378331006"),
    }


def test_publish_delta(spark):
    def ent(eid, name):
        return [(eid, None, "id", "id", "Person", eid), (eid, None, "name", "name", "Person", name)]

    r1 = statements(spark, ent("B", "b") + ent("C", "c") + ent("CX", "cx") + ent("D", "d"), "v1")
    r2 = statements(spark, ent("A", "a") + ent("B", "b") + ent("C", "c2") + ent("CX", "cx"), "v2")
    got = {r["entity_id"]: r["op"] for r in history.publish_delta(r2, r1).collect()}
    assert got == {"A": "ADD", "C": "MOD", "D": "DEL"}
    assert {r["op"] for r in history.publish_delta(r1, None).collect()} == {"ADD"}


def test_consolidate_dates(spark):
    st = statements(spark, [("e", None, "birthDate", "date", "Person", v) for v in ("1975", "1975-03", "1975-03-02", "1980")])
    got = sorted(r["value"] for r in entities.consolidate_dates(st).collect())
    assert got == ["1975-03-02", "1980"]


def test_collapse_date_ranges(spark):
    df = spark.createDataFrame(
        [(1, "2020-01-01", "2020-12-31"), (2, "2020-02-01", "2020-02-29"), (3, "2020-05-05", "2020-05-05"), (4, "2020-01-02", "2020-12-31"), (5, "2020", "2021")],
        "term_id long, start_date string, end_date string",
    )
    got = {r["term_id"]: r["value"] for r in cleaning.collapse_date_ranges(df).collect()}
    assert got == {1: "2020", 2: "2020-02", 3: "2020-05-05", 4: None}


@pytest.mark.parametrize("chunk", [2, 3, 65536])
def test_record_blocks_across_chunks(spark, chunk):
    refs = ["A", "A", "B", "A", "A", "C", "C"]
    rows = list_rows(spark, [{"ref_no": r, "source_file": "f1"} for r in refs] + [{"ref_no": "A", "source_file": "f2"}])
    got = sorted(
        (r["line_id"], r["source_file"], r["record_key"], r["block_line"])
        for r in cleaning.group_record_blocks(rows, chunk).collect()
    )
    assert got == [
        (1, "f1", "A", 1), (2, "f1", "A", 2), (3, "f1", "B", 1), (4, "f1", "A-2", 1),
        (5, "f1", "A-2", 2), (6, "f1", "C", 1), (7, "f1", "C", 2), (8, "f2", "A", 1),
    ]


@pytest.mark.parametrize("n", [0, 1, 7, 13, 40])
def test_least_tokens_matches_sorting(spark, n):
    import random

    from entigraph.operators.resolution import least_tokens

    rng = random.Random(7)
    # Made-up tokens with shared prefixes, short prefixes of longer tokens and non-ASCII letters.
    alphabet = ["a", "b", "é", "z", "0", ":"]
    tokens = sorted({"np:" + "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 5))) for _ in range(60)})
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = sorted(r["token"] for r in least_tokens(df, n).collect())
    assert got == tokens[:n]
