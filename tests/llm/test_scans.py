"""License phrases, personal data and nearest neighbours against brute force."""

import random
import re

import numpy as np

from entigraph.llm import licenses, neighbours, privacy
from tests.llm.rows import documents, frame, sorted_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICE = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this Software and associated documentation files"


def test_licenses(spark):
    rows = documents() + [
        (900, "Under the MIT-License; mit license, General Public License 2 and mit mit license"),
        (901, "general public. License"),
        (902, f"First words. {NOTICE} (the rest)"),
        (903, "permission is granted to copy the documentation"),
        (904, "mit"),
    ]
    want = []
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        starts = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        first, last = min(starts, default=(None,))[0], max(starts, default=(None,))[0]
        want.append((i, len(words), len(starts), first, last, ",".join(sorted({x for _, x in starts}))))
    found = licenses.find_licenses(frame(spark, rows))
    assert sorted_rows(found.drop("labels", "score").collect()) == sorted_rows(want)
    labels = {r.doc_id: r.labels for r in found.collect()}
    assert labels[902] == "mit" and labels[900] == "gpl,mit" and labels[901] == "gpl" and labels[903] == labels[904] == ""
    assert licenses.find_licenses(frame(spark, rows).limit(0)).count() == 0


def test_every_notice_has_its_own_label(spark):
    rows = [*enumerate(licenses.NOTICES), (-1, "this work is licensed under a contract")]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert found == {-1: ("", 0.0)} | {i: (label, 1.0) for i, label in enumerate(licenses.NOTICES.values())}


#: The plain forms of the patterns.  The numbers and addresses below are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            good = {"ip": lambda m=m: max(map(int, m[0].split("."))) <= 255, "card": lambda d=digits, ok=luhn: 16 <= len(d) <= 19 and ok, "phone": lambda d=digits: 8 <= len(d) <= 15}
            if kind == "email" or good[kind]():
                yield kind, m.start(), m.end(), m[0]


def test_personal_data(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab1 .@+-()9", k=rng.randint(1, 80))) for _ in range(600)]
    texts += ["a@b.c_x@d.e@f.g é 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "😀4111111111111111 x@y.zz", "9" * 30_000, "a" * 30_000 + "@b.cc", "1.2.3.4 " * 500, "17 1.2.3.4 " * 20_000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].direct] == list(_spans(text)), text[:80]


def test_revealing_words(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=30)) for _ in range(200)]
    told = [f"alpha beta payroll user{n}@mail.example gamma" for n in range(12)]
    docs = spark.createDataFrame(list(enumerate(plain + told)), "doc_id long, text string")
    found = privacy.find_personal_data(docs).join(docs, "doc_id")
    assert {t.match for r in found.collect() for t in r.terms} == {"payroll"}
    blank = found.select(privacy.blank_out(found.text, found.direct, found.terms)).distinct().collect()
    assert ("alpha beta  [email] gamma",) in [tuple(r) for r in blank]


def test_revealing_words_far_from_the_data(spark):
    """Every place counts, however far from the data; documents without data keep the word.  All texts are made up."""
    rng = random.Random(6)
    plain = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=30)) for _ in range(200)] + ["alpha payroll"]
    far = "alpha beta " * 30
    told = [f"Payroll 😀 {far}payroll é{n}@mail.example, b@mail.example {far}salary" for n in range(12)]
    docs = spark.createDataFrame(list(enumerate(plain + told)), "doc_id long, text string")
    for r in privacy.find_personal_data(docs).join(docs, "doc_id").collect():
        want = [m.span() for m in re.finditer("payroll|salary", r.text.lower())] if "@" in r.text else []
        assert [(t.start, t.end) for t in r.terms if t.match != "é"] == want


def test_chance_reveals_nothing(spark):
    """Rare words that share documents with personal data by chance stay.  All texts are made up."""
    rng = random.Random(7)
    texts = [" ".join(f"{a}{b}" for a, b in zip(rng.choices("abcdefghij", k=40), rng.choices(["k", "l", "m", "no", "p", "q", "r", "s"], k=40), strict=True)) for _ in range(30)]
    docs = spark.createDataFrame([(n, t + f" u{n}@mail.example" * (n % 2)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert not any(r.terms for r in privacy.find_personal_data(docs, strength=0.3).collect())
    assert not any(r.terms for r in privacy.find_personal_data(docs.where("doc_id % 2 = 1")).collect())


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    data = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((3000, 24)))]
    data += [(5000 + i, data[100][1]) for i in range(20)] + [data[100]]
    odd = [(9000, None), (9050, [0.0] * 24), (9100, [float("nan")] * 24), (9150, [None] * 24), (9200, [1.0]), (None, data[0][1]), (9250, [float("inf")] * 24)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(table, table.vec_id % 50 == 0).collect()
    ids, vectors = np.array([i for i, _ in data[:-1]]), np.array([v for _, v in data[:-1]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    queries = [i for i in ids if i % 50 == 0]
    for q in queries:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        near = unit @ unit[list(ids).index(q)]
        near[ids == q] = -9
        true = ids[np.lexsort((ids, -near.round(12)))[:5]]
        hits += len(set(true) & {r.vec_id for r in own})
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - near[list(ids).index(r.vec_id)]) < 1e-12 for r in own)
    assert len(found) == 5 * len(queries) and hits >= 0.9 * len(found)
    assert [r.vec_id for r in found if r.query_id == 100] == [5000, 5001, 5002, 5003, 5004]
    few = spark.createDataFrame(data[:3], table.schema)
    assert neighbours.find_neighbours(few, few.vec_id == 0).count() == 2
    assert neighbours.find_neighbours(table.limit(0), table.vec_id == 0).count() == 0
