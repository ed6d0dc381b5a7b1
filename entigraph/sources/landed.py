"""Readers for landed source files (one row per fetched file, content as bytes).

Formats that Spark expressions can split (JSON lines, fixed width, dated paths)
stay in the JVM.  CSV with quoted newlines, XML, HTML and zip archives are parsed
per file with the standard library inside ``mapInPandas``; files are spread over
tasks, and each output row carries its file_id so later joins stay distributed.
A parser that fails on one file reports an issue row instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import re
import zlib
import sys
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import Output, issues_frame
from . import large_csv

# Task-side parsers are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = ["file_id", "mime_type", "encoding", "content"]


def decode(content: bytes, encoding: str | None) -> str:
    """Bytes to text with the declared encoding; invalid bytes become U+FFFD."""
    try:
        return bytes(content).decode(encoding or "utf-8", errors="replace")
    except LookupError:
        return bytes(content).decode("utf-8", errors="replace")


def squash_text(s: str) -> str:
    return " ".join(s.split())


def slug_text(s: str) -> str:
    out, prev_us = [], False
    for ch in s.lower():
        if "a" <= ch <= "z" or "0" <= ch <= "9":
            out.append(ch)
            prev_us = False
        elif not prev_us:
            out.append("_")
            prev_us = True
    return "".join(out).strip("_")


def _files(files: DataFrame, mime: str) -> DataFrame:
    return files.where(F.col("mime_type") == mime).select(*FILE_COLUMNS)


def _split(parsed: DataFrame, columns: list[str]) -> Output:
    """Split a parser's output into data rows and issue rows (``issue`` not null)."""
    rows = parsed.where(F.col("issue").isNull()).select(*columns)
    issues = parsed.where(F.col("issue").isNotNull()).select(
        F.lit("warning").alias("level"),
        F.col("issue").alias("message"),
        F.lit(None).cast("string").alias("entity_id"),
        F.to_json(F.struct("file_id")).alias("data"),
    )
    return Output(rows, issues)


# ---- CSV ----

CSV_SCHEMA = "file_id long, row_no int, column string, value string, issue string"


def csv_records(text: str):
    """Records of a CSV text whose lines end at CRLF or LF; a lone CR is part of its cell."""
    csv.field_size_limit(sys.maxsize)
    if not re.search("\r(?!\n)", text):
        yield from csv.reader(io.StringIO(text, newline=""))
        return
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    for rec in csv.reader(io.StringIO(re.sub("\r(?!\n)", stand_in, text), newline="")):
        yield [cell.replace(stand_in, "\r") for cell in rec]


def _csv_batches(batches):
    for pdf in batches:
        for fid, enc, content, row_no in zip(pdf["file_id"], pdf["encoding"], pdf["content"], pdf["rows_before"]):
            out = []
            header = None
            try:
                for rec in csv_records(decode(content, enc)):
                    if not rec:
                        continue
                    if header is None:
                        header = rec
                        continue
                    row_no += 1
                    for col, val in zip(header, rec):
                        out.append((fid, row_no, col, val, None))
            except csv.Error as exc:
                out.append((fid, None, None, None, f"Unreadable CSV: {exc}"))
            yield pd.DataFrame(out, columns=["file_id", "row_no", "column", "value", "issue"])


def read_delimited(files: DataFrame, chunk: int = large_csv.CHUNK) -> Output:
    """CSV files as cells keyed by header text.  Rows: file_id, row_no, column, value.

    A file of more than ``chunk`` bytes is cut at record ends and read by several tasks.
    """
    found = _files(files, "text/csv")
    large = F.coalesce(large_csv.is_large(F.col("content"), F.col("encoding"), chunk), F.lit(False))
    small = found.where(~large).select("file_id", "encoding", "content", F.lit(0).cast("long").alias("rows_before"))
    if not found.where(large).isEmpty():
        small = small.unionByName(large_csv.cut(found.where(large), chunk))
    parsed = small.mapInPandas(_csv_batches, CSV_SCHEMA)
    return _split(parsed, ["file_id", "row_no", "column", "value"])


# ---- JSON lines (JVM only) ----


def _lines(files: DataFrame, mime: str) -> DataFrame:
    """(file_id, line_no, line) for every line of files of one type, decoded as UTF-8."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return (
        files.where(F.col("mime_type") == mime)
        .select("file_id", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))
    )


def read_json_records(files: DataFrame) -> Output:
    """JSON-lines files as one row per object.  Rows: file_id, line_no, statement_id, statement_type, record."""
    lines = _lines(files, "application/x-ndjson").where(F.trim("line") != "")
    v = F.try_parse_json("line")
    parsed = lines.withColumn("v", v).withColumn("is_obj", F.schema_of_variant("v").startswith("OBJECT"))
    good = parsed.where(F.col("is_obj"))
    rows = good.select(
        "file_id",
        "line_no",
        F.variant_get("v", "$.statementID", "string").alias("statement_id"),
        F.variant_get("v", "$.statementType", "string").alias("statement_type"),
        F.col("line").alias("record"),
    )
    bad = parsed.where(~F.coalesce(F.col("is_obj"), F.lit(False)))
    issues = bad.select(
        F.lit("warning").alias("level"),
        F.lit("Unparsable JSON line").alias("message"),
        F.lit(None).cast("string").alias("entity_id"),
        F.to_json(F.struct("file_id", "line_no")).alias("data"),
    )
    return Output(rows, issues)


# ---- XML ----

XML_SCHEMA = (
    "file_id long, subject_id string, type string, name string, birthdate string, "
    "regulations array<struct<programme:string,start:string>>, issue string"
)


def local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _xml_batches(batches):
    for pdf in batches:
        out = []
        for fid, enc, content in zip(pdf["file_id"], pdf["encoding"], pdf["content"]):
            try:
                root = ElementTree.fromstring(bytes(content))
            except ElementTree.ParseError as exc:
                out.append((fid, None, None, None, None, None, f"Unreadable XML: {exc}"))
                continue
            for el in root.iter():
                if not isinstance(el.tag, str) or local_name(el.tag) != "subject":
                    continue
                attrs = {local_name(k): v for k, v in el.attrib.items()}
                name = birth = None
                regs = []
                for ch in el:
                    if not isinstance(ch.tag, str):
                        continue
                    tag = local_name(ch.tag)
                    if tag == "name" and name is None:
                        name = (ch.text or "").strip()
                    elif tag == "birthdate" and birth is None:
                        birth = (ch.text or "").strip()
                    elif tag == "regulation":
                        a = {local_name(k): v for k, v in ch.attrib.items()}
                        regs.append({"programme": a.get("programme"), "start": a.get("start")})
                out.append((fid, attrs.get("id"), attrs.get("type"), name, birth, regs, None))
        yield pd.DataFrame(out, columns=["file_id", "subject_id", "type", "name", "birthdate", "regulations", "issue"])


def read_xml_records(files: DataFrame) -> Output:
    """Namespaced XML exports as one row per subject element (namespaces and comments ignored)."""
    parsed = _files(files, "application/xml").mapInPandas(_xml_batches, XML_SCHEMA)
    return _split(parsed, ["file_id", "subject_id", "type", "name", "birthdate", "regulations"])


# ---- zip archives ----

ZIP_SCHEMA = "file_id long, member string, n_bytes long, text string, issue string"


def _zip_batches(batches):
    for pdf in batches:
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            out = []
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        data = zf.read(info)
                        out.append((fid, info.filename, len(data), data.decode("utf-8", errors="replace"), None))
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError) as exc:
                # Damaged or encrypted members make the whole archive unreadable.
                out = [(fid, None, None, None, f"Unreadable archive: {exc}")]
            yield pd.DataFrame(out, columns=["file_id", "member", "n_bytes", "text", "issue"])


def read_archives(files: DataFrame) -> Output:
    """Zip archives as one row per member file.  Rows: file_id, member, n_bytes, text."""
    parsed = _files(files, "application/zip").mapInPandas(_zip_batches, ZIP_SCHEMA)
    return _split(parsed, ["file_id", "member", "n_bytes", "text"])


# ---- HTML ----


class _PageParser(HTMLParser):
    """Collects body text, links, and the cells of the first table of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.text: list[str] = []
        self.links: list[dict] = []
        self._link: list[str] | None = None
        self._href: str | None = None
        self.in_body = False
        self.table_depth = 0
        self.table_done = False
        self.rows: list[list[tuple[str, list[str]]]] = []
        self._row: list[tuple[str, list[str]]] | None = None
        self._cell: tuple[str, list[str]] | None = None

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append(self._cell)
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.in_body = True
        elif tag == "a":
            href = dict(attrs).get("href")
            if href is not None:
                self._link, self._href = [], href
        elif tag == "table":
            self.table_depth += 1
        elif self.table_depth == 1 and not self.table_done:
            if tag == "tr":
                self._close_row()
                self._row = []
            elif tag in ("td", "th"):
                self._close_cell()
                if self._row is None:
                    self._row = []
                self._cell = (tag, [])

    def handle_endtag(self, tag):
        if tag == "a" and self._link is not None:
            self.links.append({"label": squash_text("".join(self._link)), "href": self._href})
            self._link = None
        elif tag == "table":
            if self.table_depth == 1 and not self.table_done:
                self._close_row()
                self.table_done = True
            self.table_depth = max(0, self.table_depth - 1)
        elif self.table_depth == 1 and not self.table_done:
            if tag == "tr":
                self._close_row()
            elif tag in ("td", "th"):
                self._close_cell()
        elif tag == "body":
            self.in_body = False

    def handle_data(self, data):
        if self.in_body:
            self.text.append(data)
        if self._link is not None:
            self._link.append(data)
        if self._cell is not None:
            self._cell[1].append(data)

    def finish(self):
        self.close()
        if not self.table_done and self.table_depth >= 1:
            self._close_row()


def _parse_page(content, enc) -> _PageParser:
    p = _PageParser()
    p.feed(decode(content, enc))
    p.finish()
    return p


TABLE_SCHEMA = "file_id long, row_no int, header string, value string, issue string"


def _table_batches(batches):
    for pdf in batches:
        out = []
        for fid, enc, content in zip(pdf["file_id"], pdf["encoding"], pdf["content"]):
            rows = _parse_page(content, enc).rows
            if not rows:
                continue
            headers = [slug_text(squash_text("".join(parts))) for _, parts in rows[0]]
            if any(h == "" for h in headers):
                out.append((fid, None, None, None, "Page with an empty header quarantined"))
                continue
            for i, row in enumerate(rows[1:], start=1):
                cells = [c for c in row if c[0] == "td"]
                if len(cells) != len(headers):
                    out.append((fid, i, None, None, f"Row with {len(cells)} cells for {len(headers)} headers"))
                    continue
                for h, (_, parts) in zip(headers, cells):
                    v = squash_text("".join(parts))
                    out.append((fid, i, h, v or None, None))
        yield pd.DataFrame(out, columns=["file_id", "row_no", "header", "value", "issue"])


def extract_html_tables(files: DataFrame) -> Output:
    """The first table of each HTML page as cells keyed by slugged header.  Rows: file_id, row_no, header, value."""
    parsed = _files(files, "text/html").mapInPandas(_table_batches, TABLE_SCHEMA)
    return _split(parsed, ["file_id", "row_no", "header", "value"])


CONTENT_SCHEMA = "file_id long, text string, links array<struct<label:string,href:string>>"


def _content_batches(batches):
    for pdf in batches:
        out = []
        for fid, enc, content in zip(pdf["file_id"], pdf["encoding"], pdf["content"]):
            p = _parse_page(content, enc)
            out.append((fid, squash_text("".join(p.text)), p.links))
        yield pd.DataFrame(out, columns=["file_id", "text", "links"])


def extract_page_content(files: DataFrame) -> DataFrame:
    """Plain body text and links of each HTML page.  Rows: file_id, text, links."""
    return _files(files, "text/html").mapInPandas(_content_batches, CONTENT_SCHEMA)


# ---- fixed width (JVM only) ----

# Field positions (1-based start, length) of the two record types of register dumps.
COMPANY_FIELDS = {"record_id": (1, 8), "name": (10, 160)}
PERSON_FIELDS = {"record_id": (1, 8), "person_no": (10, 12), "last_name": (22, 50), "first_name": (72, 50), "birth_date": (122, 8)}
TRAILER_PREFIX = "99999999"


def read_fixed_width(files: DataFrame) -> Output:
    """Fixed-width register dumps: company ('1') and person ('2') records.

    The header line and the trailer are skipped; other lines are quarantined with
    their line number, and a file whose trailer states another count is an error.  Rows: file_id, line_no, record_type, record_id, name,
    person_no, last_name, first_name, birth_date.
    """
    lines = _lines(files, "text/plain")
    lines = lines.where((F.col("line_no") > 1) & ~F.col("line").startswith(TRAILER_PREFIX))
    rtype = F.substr("line", F.lit(9), F.lit(1))

    def field(spec, name):
        if name not in spec:
            return F.lit(None).cast("string")
        start, length = spec[name]
        v = F.trim(F.substr("line", F.lit(start), F.lit(length)))
        return F.when(v != "", v)

    cols = ["record_id", "name", "person_no", "last_name", "first_name", "birth_date"]
    exprs = [F.when(rtype == "1", field(COMPANY_FIELDS, c)).otherwise(field(PERSON_FIELDS, c)).alias(c) for c in cols]
    known = rtype.isin("1", "2") & (F.length("line") >= 9)
    rows = lines.where(known).select("file_id", "line_no", rtype.alias("record_type"), *exprs)
    quarantine = lines.where(~known & (F.trim("line") != "")).select(
        F.lit("warning").alias("level"),
        F.lit("Unknown fixed-width line").alias("message"),
        F.lit(None).cast("string").alias("entity_id"),
        F.to_json(F.struct("file_id", "line_no", "line")).alias("data"),
    )
    wrong = trailer_check(files, rows).where(~F.coalesce("ok", F.lit(False)))
    short = issues_frame(wrong, "error", "Record count differs from the trailer", None, file_id=F.col("file_id"), records=F.col("records"), stated=F.col("stated"))
    return Output(rows, quarantine.unionByName(short))


def trailer_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Record count of each fixed-width file against the count its trailer states.

    Rows: file_id, records, stated, ok.
    """
    trailer = _lines(files, "text/plain").where(F.col("line").startswith(TRAILER_PREFIX)).select(
        "file_id", F.regexp_extract("line", r"(\d+)\s*$", 1).try_cast("bigint").alias("stated")
    )
    counts = rows.groupBy("file_id").agg(F.count("*").alias("records"))
    return counts.join(trailer, "file_id", "full").select(
        "file_id", "records", "stated", (F.col("records") == F.col("stated")).alias("ok")
    )


# ---- dated dumps ----


def read_dated_dumps(files: DataFrame) -> DataFrame:
    """Dump date from each file's path and whether it is its dataset's newest dump.

    Rows: file_id, dataset, dump_date, is_latest.
    """
    seg = F.regexp_extract("path", r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    dated = files.select("file_id", "dataset", F.try_to_date(F.when(seg != "", seg), "yyyy-MM-dd").alias("dump_date"))
    latest = dated.groupBy("dataset").agg(F.max("dump_date").alias("latest"))
    return dated.join(latest, "dataset", "left").select(
        "file_id", "dataset", "dump_date", F.coalesce(F.col("dump_date") == F.col("latest"), F.lit(False)).alias("is_latest")
    )

# Reference SQL (DuckDB dialect) for read_dated_dumps.
READ_DATED_DUMPS_SQL = """
WITH d AS (
    SELECT file_id, dataset,
           TRY_CAST(nullif(regexp_extract(path, '(^|/)(\\d{4}-\\d{2}-\\d{2})(/|$)', 2), '') AS DATE) AS dump_date
    FROM landed_files
)
SELECT file_id, dataset, dump_date, coalesce(dump_date = max(dump_date) OVER (PARTITION BY dataset), false) AS is_latest
FROM d
"""

# Lines of landed files of one type as a SQL CTE (DuckDB dialect); {mime} is filled in.
_LINES_SQL = """
WITH f AS (SELECT file_id, decode(content) AS text FROM landed_files WHERE mime_type = '{mime}'),
l AS (
    SELECT file_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS raw
    FROM (SELECT file_id, string_split(text, chr(10)) AS lines FROM f)
),
lines AS (SELECT file_id, line_no, regexp_replace(raw, '\\r$', '') AS line FROM l)"""

# Reference SQL (DuckDB dialect) for read_fixed_width.
READ_FIXED_WIDTH_SQL = _LINES_SQL.replace("{mime}", "text/plain") + """,
k AS (
    SELECT *, substr(line, 9, 1) AS t FROM lines
    WHERE line_no > 1 AND NOT starts_with(line, '99999999') AND substr(line, 9, 1) IN ('1', '2') AND length(line) >= 9
)
SELECT file_id, line_no, t AS record_type, nullif(trim(substr(line, 1, 8)), '') AS record_id,
       CASE WHEN t = '1' THEN nullif(trim(substr(line, 10, 160)), '') END AS name,
       CASE WHEN t = '2' THEN nullif(trim(substr(line, 10, 12)), '') END AS person_no,
       CASE WHEN t = '2' THEN nullif(trim(substr(line, 22, 50)), '') END AS last_name,
       CASE WHEN t = '2' THEN nullif(trim(substr(line, 72, 50)), '') END AS first_name,
       CASE WHEN t = '2' THEN nullif(trim(substr(line, 122, 8)), '') END AS birth_date
FROM k
"""

# Reference SQL (DuckDB dialect) for read_json_records.
READ_JSON_RECORDS_SQL = _LINES_SQL.replace("{mime}", "application/x-ndjson") + """
SELECT file_id, line_no, CAST(line AS JSON) ->> 'statementID' AS statement_id,
       CAST(line AS JSON) ->> 'statementType' AS statement_type, line AS record
FROM lines WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""
