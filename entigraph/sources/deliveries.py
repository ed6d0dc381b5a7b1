"""Readers for large deliveries that are split over many files: one row per record.

A file is parsed in one task and its records leave it in small parts, so a file of any
length needs little memory besides its own bytes.  A file that breaks off gives the records
before the break and an issue.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import Output
from .landed import csv_records, decode, local_name

# The parsers are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Records that leave a task together.
PART = 5_000


def _csv_rows(content: bytes):
    header = None
    for cells in csv_records(decode(content, None)):
        if cells and header is None:
            header = [h.strip() for h in cells]
        elif cells:
            yield {h: c.strip() for h, c in zip(header, cells) if c.strip()}


def element_record(el: ElementTree.Element) -> dict:
    """An element as a record: attributes as ``_name``, its text as ``_VALUE``, children as lists."""
    record = {f"_{local_name(k)}": v.strip() for k, v in el.attrib.items() if v.strip()}
    if el.text and el.text.strip():
        record["_VALUE"] = el.text.strip()
    for child in el:
        if isinstance(child.tag, str):
            record.setdefault(local_name(child.tag), []).append(element_record(child))
    return record


def _xml_rows(content: bytes, tag: str):
    root = about = None
    for event, el in ElementTree.iterparse(io.BytesIO(content), events=("start", "end")):
        if root is None:
            root, about = el, {f"_{local_name(k)}": v for k, v in el.attrib.items()}
        if event == "end" and local_name(el.tag) == tag:
            yield element_record(el) | {"_file": about}
            root.clear()


def _read(files: DataFrame, schema: str, rows) -> Output:
    def parse(batches):
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                out, issue = [], None
                try:
                    for record in rows(bytes(content)):
                        out.append((file_id, json.dumps(record), None))
                        if len(out) == PART:
                            yield pd.DataFrame(out, columns=["file_id", "record", "issue"])
                            out = []
                except (csv.Error, ElementTree.ParseError) as exc:
                    issue = f"File breaks off: {exc}"
                if issue:
                    out.append((file_id, None, issue))
                yield pd.DataFrame(out, columns=["file_id", "record", "issue"])

    parsed = files.select("file_id", "content").mapInPandas(parse, "file_id long, record string, issue string")
    records = parsed.where("issue is null").select("file_id", F.from_json("record", schema).alias("record"))
    issues = parsed.where("issue is not null").select(
        F.lit("warning").alias("level"), F.col("issue").alias("message"), F.lit(None).cast("string").alias("entity_id"), F.to_json(F.struct("file_id")).alias("data")
    )
    return Output(records, issues)


def read_table(files: DataFrame, schema: str = "map<string,string>") -> Output:
    """CSV files as (file_id, record).  Headers and cells are trimmed; empty cells are null, or absent from a map."""
    return _read(files, schema, _csv_rows)


def read_elements(files: DataFrame, tag: str, schema: str) -> Output:
    """The ``tag`` elements of XML files as (file_id, record), without namespaces.

    ``schema`` names attributes ``_name``, text ``_VALUE`` and lists of child elements by their
    tag; ``_file`` holds the attributes of the root element.
    """
    return _read(files, schema, lambda content: _xml_rows(content, tag))
