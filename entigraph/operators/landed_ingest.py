"""Ingestion of every landed file type into uniform source rows and list statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import sha1_hex
from ..runtime import Output, issues_frame
from ..sources import landed
from ..sources.deliveries import read_elements


def ingest_landed_files(files: DataFrame) -> DataFrame:
    """Parse every landed file by its type into long source rows.

    Rows: file_id, format, record_no, field, value.  CSV, HTML tables and zip CSV
    members give one row per cell; XML one row per subject field; JSON lines one row
    per top-level field; fixed-width files one row per record field.
    """
    csv = landed.read_delimited(files).rows.select(
        "file_id", F.lit("csv").alias("format"), F.col("row_no").cast("long").alias("record_no"), F.col("column").alias("field"), "value"
    )
    html = landed.extract_html_tables(files).rows.select(
        "file_id", F.lit("html").alias("format"), F.col("row_no").cast("long").alias("record_no"), F.col("header").alias("field"), "value"
    )
    xml = landed.read_xml_records(files).rows
    # Record numbers must not depend on partitioning, so a recomputed task numbers them alike.
    in_file = Window.partitionBy("file_id").orderBy("subject_id", "type", "name", "birthdate")
    xml_rows = xml.withColumn("record_no", F.row_number().over(in_file).cast("long")).select(
        "file_id",
        F.lit("xml").alias("format"),
        "record_no",
        F.explode(
            F.map_from_arrays(
                F.array(F.lit("subject_id"), F.lit("type"), F.lit("name"), F.lit("birthdate"), F.lit("regulations")),
                F.array("subject_id", "type", "name", "birthdate", F.to_json("regulations")),
            )
        ).alias("field", "value"),
    )
    js = landed.read_json_records(files).rows.select(
        "file_id",
        F.lit("jsonl").alias("format"),
        F.col("line_no").cast("long").alias("record_no"),
        F.explode(F.from_json("record", "map<string,string>")).alias("field", "value"),
    )
    fw = landed.read_fixed_width(files).rows
    fixed = fw.select(
        "file_id",
        F.lit("fixed").alias("format"),
        F.col("line_no").cast("long").alias("record_no"),
        F.explode(
            F.map_from_arrays(
                F.array(*[F.lit(c) for c in ("record_type", "record_id", "name", "person_no", "last_name", "first_name", "birth_date")]),
                F.array("record_type", "record_id", "name", "person_no", "last_name", "first_name", "birth_date"),
            )
        ).alias("field", "value"),
    ).where(F.col("value").isNotNull())
    members = landed.read_archives(files).rows
    # Members are read like CSV files of their own.
    member_files = members.select("file_id", F.lit("text/csv").alias("mime_type"), F.lit("utf-8").alias("encoding"), F.encode("text", "utf-8").alias("content"))
    zipped = landed.read_delimited(member_files).rows.select(
        "file_id", F.lit("zip").alias("format"), F.col("row_no").cast("long").alias("record_no"), F.col("column").alias("field"), "value"
    )
    return csv.unionByName(html).unionByName(xml_rows).unionByName(js).unionByName(fixed).unionByName(zipped)


#: A subject of an XML sanctions export: elements and attributes that are used.
SUBJECT = (
    "_id string, _type string, name array<struct<_VALUE:string>>, alias array<struct<_VALUE:string>>, birthdate array<struct<_VALUE:string>>, "
    "regulation array<struct<_programme:string,_start:string>>, document array<struct<_VALUE:string,_type:string,_country:string>>, "
    "address array<struct<_VALUE:string,_country:string>>"
)


def ingest_sanctions_list(files: DataFrame, prefix_of: DataFrame) -> Output:
    """XML sanctions exports to parties, their documents, and one sanction per regulation.

    The first name of a subject is its name, further names and aliases are aliases.  A regulation listed
    several times for one subject keeps its earliest start date.  Documents without a number and
    subjects without an ID are left out, the latter as issues.  ``prefix_of`` maps dataset to ID prefix.
    Rows: entity_id, schema, prop, value, dataset, each once.
    """
    read = read_elements(files.where(F.col("mime_type") == "application/xml"), "subject", SUBJECT)
    subjects = read.rows.join(files.select("file_id", "dataset"), "file_id").join(prefix_of, "dataset", "left")
    subjects = subjects.select("dataset", F.coalesce("prefix", F.lit("x")).alias("prefix"), "record.*").distinct()

    def made_id(*parts: Column) -> Column:
        return F.concat(F.col("prefix"), F.lit("-"), sha1_hex(F.col("dataset"), *parts))

    def facts(rows: DataFrame, entity_id: Column, schema: Column, **props: Column) -> DataFrame:
        """One row per value of each property, which is a list of texts."""

        def pairs(prop: str, values: Column) -> Column:
            return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.struct(F.lit(prop).alias("prop"), F.trim(x).alias("value")))

        every = F.concat(*[pairs(p, v) for p, v in {"id": F.array(entity_id), **props}.items()])
        return rows.select(entity_id.alias("entity_id"), schema.alias("schema"), "dataset", F.inline(every))

    person = F.col("_type") == "P"
    names = F.filter(F.col("name._VALUE"), lambda n: F.trim(n) != "")
    more = F.concat(F.slice(names, 2, 1_000_000), F.coalesce(F.col("alias._VALUE"), F.array().cast("array<string>")))
    listed = subjects.where("_id is not null").withColumn("party", made_id(F.col("_id")))
    parties = facts(
        listed,
        F.col("party"),
        F.when(person, "Person").otherwise("LegalEntity"),
        name=F.slice(names, 1, 1),
        alias=F.coalesce(more, F.col("alias._VALUE")),
        birthDate=F.when(person, F.col("birthdate._VALUE")),
        address=F.col("address._VALUE"),
        country=F.transform("address._country", F.lower),
    )
    papers = listed.select("dataset", "prefix", "party", F.inline("document")).where("trim(_VALUE) <> ''")
    kind = F.lower(F.trim("_type"))
    documents = facts(
        papers,
        made_id(F.lit("Document"), F.col("party"), F.coalesce(kind, F.lit("")), F.trim("_VALUE")),
        F.when(kind == "passport", "Passport").otherwise("Identification"),
        holder=F.array("party"),
        number=F.array("_VALUE"),
        type=F.array(kind),
        country=F.array(F.lower("_country")),
    )
    rules = listed.select("dataset", "prefix", "party", F.inline("regulation")).groupBy("dataset", "prefix", "party", "_programme").agg(F.min("_start").alias("start"))
    sanctions = facts(
        rules,
        made_id(F.lit("Sanction"), F.col("party"), F.col("_programme")),
        F.lit("Sanction"),
        entity=F.array("party"),
        programId=F.array("_programme"),
        startDate=F.array("start"),
    )
    rows = parties.unionByName(documents).unionByName(sanctions).where("entity_id is not null and value <> ''").distinct()
    nameless = issues_frame(subjects.where("_id is null"), "warning", "Subject without an ID", None, dataset=F.col("dataset"), name=F.get("name._VALUE", F.lit(0)))
    return Output(rows.select("entity_id", "schema", "prop", "value", "dataset"), read.issues.unionByName(nameless))
