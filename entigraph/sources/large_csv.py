"""Cut large CSV files at record ends, so that many tasks read one file.

Where a record ends depends on all quotes before it.  So a file is first cut anywhere, and each chunk
tells for every state that it may begin in (in quotes, within a cell, ...) in which state it ends and
where its first record ends.  Chained from the start of the file, these answers give the true record ends.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a chunk.
CHUNK = 16_000_000
#: Encodings in which the bytes of quotes, commas and line feeds may be parts of other characters.
UNSAFE = r"(?i)16|32|utf-?_?7|2022|hz|ucs"

_CELL = rb'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+)?|[^",\n][^,\n]*+)?'
_RECORD = re.compile(_CELL + rb"(?:," + _CELL + rb")*+\n")
_CELLS = re.compile(rb"(?:" + _CELL + rb",)*+")
_OPEN, _CLOSED = re.compile(rb'"(?:[^"]++|"")*+'), re.compile(rb'"(?:[^"]++|"")*+"')
#: Shortest text that leads to each state: start of a record, of a later cell, a CR at the start of a
#: record, within a plain cell, in quotes, after a quote in quotes.
STATES = [b"", b",", b"\r", b"x", b'"', b'""']


def _state(tail: bytes) -> int:
    """The state after ``tail``, which begins a record and does not end it."""
    cell = tail[_CELLS.match(tail).end() :]
    if tail in (b"", b"\r") or not cell:
        return STATES.index(tail if tail in (b"", b"\r") else b",")
    return 4 if _OPEN.fullmatch(cell) else 5 if _CLOSED.fullmatch(cell) else 3


def scan(chunk: bytes) -> list[dict[str, int | None]]:
    """For each state to begin in: the state at the end, the records ended, the end of the first and whether it is blank."""
    answers, known = [], {}
    for lead in STATES:
        data, at, ends, blanks = lead + chunk, 0, [], []
        while m := _RECORD.match(data, at):
            blanks.append(m.end() - at <= 2 and m[0] in (b"\n", b"\r\n"))
            at = m.end()
            ends.append(at - len(lead))
            if ends[-1] in known:  # from here on all is as for an earlier state
                break
        rows = len(ends) - sum(blanks)
        if ends and ends[-1] in known:
            first = answers[0]
            state, rows = first["state"], rows + first["rows"] - known[ends[-1]]
        else:
            state = _state(data[at:])
        answers.append({"state": state, "rows": rows, "first": ends[0] if ends else None, "blank": int(bool(blanks and blanks[0]))})
        if not lead:
            total = 0
            for end, blank in zip(ends, blanks, strict=True):
                total += not blank
                known[end] = total
    return answers


def _header(chunk: bytes) -> bytes | None:
    """The first record that is not blank."""
    at = 0
    while m := _RECORD.match(chunk, at):
        if m[0] not in (b"\n", b"\r\n"):
            return m[0]
        at = m.end()
    return None


def _scan_batches(batches):
    for pdf in batches:
        first = [_header(bytes(c)) if n == 0 else None for n, c in zip(pdf["no"], pdf["chunk"], strict=True)]
        yield pd.DataFrame({"file": pdf["file"], "no": pdf["no"], "answers": [scan(bytes(c)) for c in pdf["chunk"]], "header": first})


def is_large(content: Column, encoding: Column, chunk: int = CHUNK) -> Column:
    return (F.octet_length(content) > chunk) & ~F.coalesce(F.regexp_like(encoding, F.lit(UNSAFE)), F.lit(False))


def cut(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pieces of large files that begin and end with records: file_id, encoding, content, rows_before.

    ``rows_before`` counts the data rows of the file in earlier pieces.  Every piece but the first gets
    the file's header in front, so each reads like a file of its own.
    """
    files = files.select(F.xxhash64("file_id", "encoding", "content").alias("file"), "file_id", "encoding", "content")
    size = F.octet_length("content")
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / chunk))).alias("no")
    chunks = files.select("file", "content", numbers).select("file", "no", F.expr(f"substring(content, cast(no * {chunk} + 1 as int), {chunk})").alias("chunk"))
    answers = "array<struct<state:int,rows:long,first:long,blank:int>>"
    # A repeated file is scanned once.
    scanned = chunks.dropDuplicates(["file", "no"]).mapInPandas(_scan_batches, f"file long, no long, answers {answers}, header binary")
    whole = scanned.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("no", "answers"))).alias("chunks"), F.max("header").alias("header"))

    def follow(done: Column, c: Column) -> Column:
        a = F.get(c["answers"], done["state"])
        here = F.struct((c["no"] * chunk + a["first"]).alias("at"), (done["rows"] + 1 - a["blank"]).alias("rows"))
        cuts = F.when(a["first"].isNotNull() & (c["no"] > 0), F.array_append(done["cuts"], here)).otherwise(done["cuts"])
        return F.struct(a["state"].alias("state"), (done["rows"] + a["rows"]).alias("rows"), cuts.alias("cuts"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("rows"), F.array(F.struct(F.lit(0).cast("long").alias("at"), F.lit(1).cast("long").alias("rows"))).alias("cuts"))
    # Without a header in the first chunk the file stays whole.
    cuts = F.when(F.col("header").isNotNull(), F.aggregate("chunks", start, follow)["cuts"]).otherwise(start["cuts"])
    ranges = whole.select("file", "header", cuts.alias("cuts")).select("file", "header", "cuts", F.posexplode("cuts").alias("k", "cut"))
    pieces = files.join(ranges, "file").withColumn("end", F.coalesce(F.get("cuts", F.col("k") + 1)["at"], size))
    content = F.expr("substring(content, cast(cut.at + 1 as int), cast(end - cut.at as int))")
    content = F.when(F.col("k") == 0, content).otherwise(F.concat("header", content))
    return pieces.select("file_id", "encoding", content.alias("content"), (F.col("cut.rows") - 1).alias("rows_before")).repartition("file_id", "rows_before")
