"""Spreadsheet workbooks (XLSX) landed as files: cells to rows keyed by slugged headers.

An XLSX file is a zip of XML parts; each file is parsed in one task with the
standard library (shared strings, inline strings, hyperlinks), emitting one row
per non-empty cell.  Header handling — skipped rows, multi-row headers joined,
slugs, ``column_N`` for blank headers, ``<header>_url`` link columns, dropping
empty rows — is done with DataFrame joins and aggregates.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import slug
from ..runtime import Output

cloudpickle.register_pickle_by_value(sys.modules[__name__])

XLSX_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = "file_id long, sheet string, row int, col int, value string, url string, issue string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t"))


def _rels(zf: zipfile.ZipFile, path: str) -> dict[str, str]:
    if path not in zf.namelist():
        return {}
    root = ElementTree.fromstring(zf.read(path))
    return {r.get("Id"): r.get("Target") for r in root.iter(f"{_NS_PKG}Relationship")}


def workbook_cells(content: bytes):
    """(sheet, row, col, value, url) for every non-empty cell of a workbook."""
    with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
        names = zf.namelist()
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_NS_MAIN}si")]
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rels = _rels(zf, "xl/_rels/workbook.xml.rels")
        for sheet in book.iter(f"{_NS_MAIN}sheet"):
            target = rels.get(sheet.get(f"{_NS_REL}id"), "")
            part = target.lstrip("/") if target.startswith("/") else "xl/" + target
            root = ElementTree.fromstring(zf.read(part))
            sheet_rels = _rels(zf, part.rsplit("/", 1)[0] + "/_rels/" + part.rsplit("/", 1)[1] + ".rels")
            links = {h.get("ref"): sheet_rels.get(h.get(f"{_NS_REL}id")) for h in root.iter(f"{_NS_MAIN}hyperlink")}
            for c in root.iter(f"{_NS_MAIN}c"):
                ref = c.get("r")
                kind = c.get("t")
                v = c.find(f"{_NS_MAIN}v")
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = _text(c)
                else:
                    value = v.text if v is not None else None
                if value is None or value.strip() == "":
                    continue
                row = int(re.search(r"\d+", ref).group(0))
                yield sheet.get("name"), row, _col_index(ref), value, links.get(ref)


def _cell_batches(batches):
    for pdf in batches:
        out = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                out.extend((fid, *cell, None) for cell in workbook_cells(content))
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, AttributeError) as exc:
                out.append((fid, None, None, None, None, None, f"Unreadable workbook: {exc}"))
        yield pd.DataFrame(out, columns=["file_id", "sheet", "row", "col", "value", "url", "issue"])


def read_workbooks(files: DataFrame, skiprows: int = 0, header_rows: int = 1) -> Output:
    """Rows of every sheet keyed by slugged headers.

    After ``skiprows`` rows, the next ``header_rows`` rows form the header (their
    texts joined by a space per column, then slugged; a blank header is
    ``column_N``).  Each later row gives one output row per cell; a cell with a
    hyperlink also gives ``<header>_url``.  Rows: file_id, sheet, row_no, column, value.
    """
    wb = files.where(
        (F.col("mime_type") == XLSX_MIME) | F.lower(F.col("path")).endswith(".xlsx")
    ).select("file_id", "content")
    cells = wb.mapInPandas(_cell_batches, CELL_SCHEMA)
    good = cells.where(F.col("issue").isNull())
    rows = good.select("file_id", "sheet", "row").distinct().withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("file_id", "sheet").orderBy("row"))
    )
    ranked = good.join(rows, ["file_id", "sheet", "row"]).where(F.col("rank") > skiprows)
    head = ranked.where(F.col("rank") <= skiprows + header_rows)
    headers = head.groupBy("file_id", "sheet", "col").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]), " ").alias("h")
    )
    body = ranked.where(F.col("rank") > skiprows + header_rows)
    named = body.join(headers, ["file_id", "sheet", "col"], "left").withColumn(
        "column", F.coalesce(F.when(slug(F.col("h")) != "", slug(F.col("h"))), F.concat(F.lit("column_"), F.col("col").cast("string")))
    )
    row_no = (F.col("rank") - skiprows - header_rows).cast("int")
    values = named.select("file_id", "sheet", row_no.alias("row_no"), "column", "value")
    urls = named.where(F.col("url").isNotNull()).select(
        "file_id", "sheet", row_no.alias("row_no"), F.concat("column", F.lit("_url")).alias("column"), F.col("url").alias("value")
    )
    issues = cells.where(F.col("issue").isNotNull()).select(
        F.lit("warning").alias("level"),
        F.col("issue").alias("message"),
        F.lit(None).cast("string").alias("entity_id"),
        F.to_json(F.struct("file_id")).alias("data"),
    )
    return Output(values.unionByName(urls), issues)
