"""Rows that are easily lost or doubled: damaged files, ties, empty batches, merges that only conflict together.

All names, addresses and files here are made up for the tests.
"""

import hashlib
import io
import json
import zipfile
from datetime import datetime

from entigraph.operators import cleaning, history
from entigraph.sources import landed
from entigraph.streaming import jobs as streams

FILES = "file_id long, dataset string, path string, fetched_at timestamp, mime_type string, encoding string, content binary"


def _files(spark, mime, contents):
    return spark.createDataFrame([(n, "d", f"p{n}", None, mime, "utf-8", c) for n, c in enumerate(contents)], FILES)


def test_csv_keeps_long_fields_and_lone_returns(spark):
    long = "x" * 200_000
    files = _files(spark, "text/csv", [f"a,b\r\n1,{long}\r\n2,c\rd\n3,e\n".encode()])
    cells = {(r.row_no, r.column): r.value for r in landed.read_delimited(files).rows.collect()}
    assert cells == {(1, "a"): "1", (1, "b"): long, (2, "a"): "2", (2, "b"): "c\rd", (3, "a"): "3", (3, "b"): "e"}


def test_damaged_archive_is_one_issue(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("good.csv", "a,b\n" * 50)
        z.writestr("bad.csv", "".join(chr(97 + n * n % 26) for n in range(5000)))
    good = buffer.getvalue()
    at = good.index(b"bad.csv") + 60
    bad = good[:at] + bytes(b ^ 0xFF for b in good[at : at + 200]) + good[at + 200 :]
    out = landed.read_archives(_files(spark, "application/zip", [bad, good, b"no archive"]))
    assert sorted((r.file_id, r.member) for r in out.rows.collect()) == [(1, "bad.csv"), (1, "good.csv")]
    assert out.issues.count() == 2


def test_fetches_at_the_same_time_each_get_a_row(spark):
    digest = lambda x: hashlib.sha1(x.encode()).hexdigest()  # the text's digest
    rows = [(n, "p", datetime(2025, 1, day), digest(x), digest(x)) for n, day, x in [(1, 1, "a"), (2, 2, "b"), (3, 2, "a"), (4, 5, "a")]]
    found = history.drift_from_digests(spark.createDataFrame(rows, "file_id long, path string, fetched_at timestamp, bytes_sha1 string, text_sha1 string"))
    assert sorted((r.file_id, r.previous_file_id, r.bytes_changed) for r in found.collect()) == [(2, 1, True), (3, 1, False), (4, 3, False)]


def test_newest_batch_may_be_empty(spark, tmp_path):
    rows = spark.createDataFrame([("a", "b")], "entity_id string, canonical_id string")
    rows.write.parquet(f"{tmp_path}/batch=0")
    rows.limit(0).write.parquet(f"{tmp_path}/batch=1")
    assert streams._latest_batch(spark, str(tmp_path)).count() == 0
    assert streams._latest_batch(spark, str(tmp_path), below=1).count() == 1


def test_wallet_address_has_no_tail_of_its_own(spark):
    address = "bc1" + "q2" * 18
    notes = spark.createDataFrame([(1, f"pays to {address}.")], "line_id long, notes string")
    assert [tuple(r) for r in cleaning.extract_wallets(notes).collect()] == [(1, address, "BTC")]


LOG = "id long, source string, target string, judgement string, score double, user string, created_at timestamp, deleted_at timestamp"


def test_edge_with_two_assets_nests_both(spark):
    from entigraph.operators.exports import nest_entities

    kind = "id string, schema string, caption string, properties map<string,array<string>>, datasets array<string>"
    ent = spark.createDataFrame([(i, k, i, {"name": [i]}, ["d"]) for i, k in [("p", "Person"), ("o", "Ownership"), ("x", "Company"), ("y", "Company")]], kind)
    adj = spark.createDataFrame([("p", "ownershipOwner", "o"), ("o", "owner", "p"), ("o", "asset", "x"), ("o", "asset", "y")], "id string, prop string, other_id string")
    (row,) = nest_entities(ent, adj, spark.createDataFrame([("p",)], "entity_id string")).collect()
    inner = json.loads(row.nested)["adjacent"]["ownershipOwner"][0]["nested"]
    assert sorted(c["id"] for c in inner["asset"]) == ["x", "y"]
