"""Jobs checked against plain-Python versions of their definitions over the same tables."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from entigraph.plans import jobs, reporting


def _dedupe(records):
    best = {}
    for r in records:
        le = r["legal_entity"] or {}
        order = (le.get("incorporation_date") is None, le.get("incorporation_date"), le.get("name") is None, le.get("name"))
        k = (r["id"], r["snapshot_date"])
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    return [v[1] for v in best.values()]


def _links(record):
    for o in record.get("ownerships") or []:
        owner = o.get("owner") or {}
        party = (owner.get("person") or {}).get("id") or (owner.get("legal_entity") or {}).get("id")
        yield o["id"], ("ownership", party, None, o.get("start_date"), o.get("end_date"))
    for d in record.get("directorships") or []:
        yield d["id"], ("directorship", (d.get("director") or {}).get("id"), d.get("role"), d.get("start_date"), d.get("end_date"))


def fold(records):
    recs = _dedupe(records)
    by_company = {}
    for r in recs:
        by_company.setdefault(r["id"], {})[r["snapshot_date"]] = r
    out = {}
    for company, dumps in by_company.items():
        dates = sorted(dumps)
        seen = {}
        for d in dates:
            for link_id, vals in _links(dumps[d]):
                seen[link_id] = (d, vals)
        for link_id, (last, (kind, party, role, start, end)) in seen.items():
            if last == dates[-1]:
                end_date = end
            elif end is not None:
                end_date = end
            else:
                nxt = min(x for x in dates if x > last)
                succ = [
                    v[3]
                    for _, v in _links(dumps[nxt])
                    if kind == "directorship" and v[0] == "directorship" and role is not None and v[2] == role
                    and v[3] is not None and v[3] > last
                ]
                end_date = (min(succ) if succ else nxt) - timedelta(days=1)
            out[(company, link_id)] = (kind, party, role, start, end_date, last)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_snapshots_matches_day_by_day_fold(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    records = pq.read_table(os.path.join(path, "registry_records.parquet")).to_pylist()
    want = fold(records)
    got = {
        (r["company_id"], r["link_id"]): (r["kind"], r["party_id"], r["role"], r["start_date"], r["end_date"], r["last_seen"])
        for r in jobs.fold_snapshots(spark, path).collect()
    }
    assert got == want


SUFFIXES = ("LLC", "Ltd.", "JSC", "GmbH", "S.A.", "Inc.", "PJSC", "OOO", "Limited")


def split_name(name, rules):
    import re

    if name in rules:
        return list(rules[name]), False
    if " and " in name or " & " in name or " + " in name:
        return [name], True
    alt = "|".join(re.escape(s) for s in SUFFIXES)
    text = re.sub(rf",(\s*)(?=(?:{alt})(?![A-Za-z]))", r"\1", name)
    parts = [p.strip() for p in text.split(",") if p.strip()]
    has_suffix = [bool(re.search(rf"(?:^|\s)(?:{alt})(?![A-Za-z])", p)) for p in parts]
    if not parts or (len(parts) == 2 and not any(has_suffix) and not any(" " in p for p in parts)):
        return [name], False
    return parts, False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_party_names_matches_plain_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = pq.read_table(os.path.join(path, "list_rows.parquet")).to_pylist()
    rules = {
        r["pattern"]: r["values"]
        for r in sorted(pq.read_table(os.path.join(path, "lookup_rules.parquet")).to_pylist(), key=lambda r: (-r["priority"], r["rule_id"]), reverse=True)
        if r["lookup"] == "names" and r["kind"] == "match"
    }
    want = set()
    for r in rows:
        if r["name"] and r["name"].strip() and r["type"].strip().lower() != "person":
            parts, _ = split_name(r["name"], rules)
            want |= {(r["line_id"], i + 1, p) for i, p in enumerate(parts)}
    got = {(r["line_id"], r["part_no"], r["name"]) for r in jobs.split_party_names(spark, path).collect()}
    assert got == want


def _html_cells(html_text):
    """Header slugs and data rows of the first table, by splitting on tag starts."""
    import html as htmllib
    import re

    def text(fragment):
        return " ".join(htmllib.unescape(re.sub(r"<[^>]*>", "", fragment)).split())

    def slug(s):
        return re.sub(r"[^a-z0-9]+", "_", s.lower()).strip("_")

    m = re.search(r"<table\b[^>]*>(.*?)(</table>|$)", html_text, re.S | re.I)
    if not m:
        return None, []
    rows = re.split(r"<tr\b[^>]*>", m.group(1), flags=re.I)[1:]
    parsed = []
    for row in rows:
        row = re.split(r"</tr>", row, flags=re.I)[0]
        cells = re.split(r"<(t[dh])\b[^>]*>", row, flags=re.I)
        parsed.append([(cells[i].lower(), text(re.split(r"</t[dh]>", cells[i + 1], flags=re.I)[0])) for i in range(1, len(cells), 2)])
    if not parsed:
        return None, []
    return [slug(t) for _, t in parsed[0]], parsed[1:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_html_tables_match_regex_split(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    files = pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist()
    want = set()
    for f in files:
        if f["mime_type"] != "text/html":
            continue
        headers, rows = _html_cells(bytes(f["content"]).decode(f["encoding"] or "utf-8", errors="replace"))
        if headers is None or any(h == "" for h in headers):
            continue
        for i, row in enumerate(rows, start=1):
            tds = [t for kind, t in row if kind == "td"]
            if len(tds) == len(headers):
                want |= {(f["file_id"], i, h, v or None) for h, v in zip(headers, tds)}
    got = {(r["file_id"], r["row_no"], r["header"], r["value"]) for r in jobs.extract_html_tables(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_detect_drift_matches_plain_python(spark, data_dir, folder):
    import hashlib
    import re

    path = os.path.join(data_dir, folder)
    files = pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist()
    by_path = {}
    for f in files:
        by_path.setdefault(f["path"], []).append(f)
    want = set()
    for fetches in by_path.values():
        for f in fetches:
            earlier = [g for g in fetches if g["fetched_at"] < f["fetched_at"]]
            if not earlier:
                continue
            p = max(earlier, key=lambda g: (g["fetched_at"], g["file_id"]))

            def norm(b):
                return re.sub(r"\s+", "", bytes(b).decode("utf-8", errors="replace").lower())

            want.add((
                f["file_id"], p["file_id"], f["path"],
                hashlib.sha1(bytes(f["content"])).digest() != hashlib.sha1(bytes(p["content"])).digest(),
                norm(f["content"]) != norm(p["content"]),
            ))
    got = {tuple(r) for r in jobs.detect_drift(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_delimited_matches_plain_python(spark, data_dir, folder):
    import csv
    import io

    path = os.path.join(data_dir, folder)
    want = set()
    for f in pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist():
        if f["mime_type"] != "text/csv":
            continue
        text = bytes(f["content"]).decode(f["encoding"] or "utf-8", errors="replace")
        lines = [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]
        header = lines[0] if lines else []
        for n, rec in enumerate(lines[1:], start=1):
            want |= {(f["file_id"], n, c, v) for c, v in zip(header, rec)}
    got = {tuple(r) for r in jobs.read_delimited(spark, path).collect()}
    assert got == want


def test_approx_value_cardinality_within_bounds(spark, data_dir):
    from .helpers import duck

    path = os.path.join(data_dir, "sf0.1")
    exact = {
        (d, p): (n, rows)
        for d, p, n, rows in duck(path).sql(
            "SELECT dataset, prop, count(DISTINCT value), count(*) FROM statements "
            "WHERE version = (SELECT max(version) FROM statements) GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["dataset"], r["prop"]): (r["distinct_values"], r["rows"]) for r in reporting.approx_value_cardinality(spark, path).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, (est, rows) in got.items() if abs(est - exact[k][0]) <= 0.05 * exact[k][0] and rows == exact[k][1])
    assert close >= 0.95 * len(got)
    assert all(est >= 1 for est, _ in got.values())


def test_approx_value_lengths_within_bounds(spark, data_dir):
    from .helpers import duck

    path = os.path.join(data_dir, "sf0.1")
    lengths = {}
    for pt, n in duck(path).sql(
        "SELECT prop_type, length(value) FROM (SELECT DISTINCT ON (id) * FROM statements "
        "WHERE version = (SELECT max(version) FROM statements) ORDER BY id)"
    ).fetchall():
        lengths.setdefault(pt, []).append(n)
    for r in reporting.approx_value_lengths(spark, path).collect():
        xs = sorted(lengths[r["prop_type"]])
        assert r["max"] == xs[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            true_rank = q * len(xs)
            ranks = [i for i, x in enumerate(xs, start=1) if x == r[col]]
            assert ranks and min(abs(i - true_rank) for i in ranks) <= 0.01 * len(xs) + 1


def test_approx_frequent_tokens_within_bounds(spark, data_dir):
    from entigraph.operators.resolution import entity_tokens, matchable_entities
    from entigraph.sources import statements as stmts

    path = os.path.join(data_dir, "sf0.1")
    rel = stmts.latest(spark.read.parquet(os.path.join(path, "statements.parquet")))
    toks = entity_tokens(rel).where("field = 'np'").join(matchable_entities(rel).select("key"), "key", "left_semi")
    exact = {r["token"]: r["n"] for r in toks.groupBy("token").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r["token"]: r["entities"] for r in reporting.approx_frequent_tokens(spark, path).collect()}
    assert all(t in got for t, n in exact.items() if n >= 0.001 * total)
    assert all(exact[t] >= 0.0005 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.0001 * total for t in got)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, start=1):
        cur = [i]
        for j, cb in enumerate(b, start=1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggest_by_name_matches_plain_python(spark, data_dir, folder):
    import re

    from .helpers import duck

    path = os.path.join(data_dir, folder)
    rows = duck(path).sql(
        "SELECT coalesce(canonical_id, entity_id) AS key, schema, prop, value FROM statements "
        "WHERE version = (SELECT max(version) FROM statements) AND NOT external"
    ).fetchall()
    people = {k for k, s, _, _ in rows if s == "Person"}
    names, countries, words = {}, {}, {}
    for k, _, p, v in rows:
        if k not in people:
            continue
        if p == "name":
            names.setdefault(k, set()).add(v.lower())
            words.setdefault(k, set()).update(w for w in re.split(r"[^\w]+|[\d_]+", v.lower()) if len(w) >= 3)
        if p in ("nationality", "country"):
            countries.setdefault(k, set()).add(v)
    judged = {
        tuple(sorted((s, t)))
        for s, t in duck(path).sql("SELECT source, target FROM judgements WHERE deleted_at IS NULL").fetchall()
    }
    keys = sorted(people)
    want = {}
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if not (countries.get(a, set()) & countries.get(b, set())) or not (words.get(a, set()) & words.get(b, set())):
                continue
            if tuple(sorted((a, b))) in judged:
                continue
            best = max(1 - _lev(x, y) / max(len(x), len(y)) for x in names[a] for y in names[b])
            if round(best, 6) > 0.6:
                want[(a, b)] = round(best, 6)
    got = {(r["left_id"], r["right_id"]): r["score"] for r in jobs.suggest_by_name(spark, path).collect()}
    assert got == want


def _landed(data_dir, folder, mime):
    path = os.path.join(data_dir, folder)
    return path, [f for f in pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist() if f["mime_type"] == mime]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_archives_matches_zipfile(spark, data_dir, folder):
    import io
    import zipfile

    path, files = _landed(data_dir, folder, "application/zip")
    want = set()
    for f in files:
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(f["content"]))) as zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        data = zf.read(info)
                        want.add((f["file_id"], info.filename, len(data), data.decode("utf-8", errors="replace")))
        except zipfile.BadZipFile:
            pass
    got = {tuple(r) for r in jobs.read_archives(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_xml_records_matches_regex_split(spark, data_dir, folder):
    import re

    path, files = _landed(data_dir, folder, "application/xml")
    want = []
    for f in files:
        text = re.sub(r"<!--.*?-->", "", bytes(f["content"]).decode("utf-8"), flags=re.S)
        for attrs, body in re.findall(r"<(?:\w+:)?subject\b([^>]*)>(.*?)</(?:\w+:)?subject>", text, flags=re.S):
            a = dict(re.findall(r'(\w+)="([^"]*)"', attrs))
            name = re.search(r"<(?:\w+:)?name\b[^>]*>(.*?)</(?:\w+:)?name>", body, flags=re.S)
            birth = re.search(r"<(?:\w+:)?birthdate\b[^>]*>(.*?)</(?:\w+:)?birthdate>", body, flags=re.S)
            regs = tuple(
                (dict(re.findall(r'(\w+)="([^"]*)"', r)).get("programme"), dict(re.findall(r'(\w+)="([^"]*)"', r)).get("start"))
                for r in re.findall(r"<(?:\w+:)?regulation\b([^>]*)/?>", body)
            )
            want.append((f["file_id"], a.get("id"), a.get("type"), name.group(1).strip() if name else None,
                         birth.group(1).strip() if birth else None, regs))
    got = [
        (r["file_id"], r["subject_id"], r["type"], r["name"], r["birthdate"], tuple((g["programme"], g["start"]) for g in r["regulations"]))
        for r in jobs.read_xml_records(spark, path).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_links_match_regex_split(spark, data_dir, folder):
    import html as htmllib
    import re

    path, files = _landed(data_dir, folder, "text/html")
    want = {}
    for f in files:
        text = bytes(f["content"]).decode(f["encoding"] or "utf-8", errors="replace")
        links = [
            (" ".join(htmllib.unescape(re.sub(r"<[^>]*>", "", label)).split()), htmllib.unescape(href))
            for href, label in re.findall(r'<a\b[^>]*\bhref="([^"]*)"[^>]*>(.*?)</a>', text, flags=re.S | re.I)
        ]
        want[f["file_id"]] = links
    got = {r["file_id"]: [(l["label"], l["href"]) for l in r["links"]] for r in jobs.extract_page_content(spark, path).collect()}
    assert got == want
