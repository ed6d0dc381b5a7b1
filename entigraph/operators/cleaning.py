"""Mapping and cleaning jobs over landed list rows and statements.

Each job is a projection or a small staged aggregate over whole tables.  Small fixed
catalogue tables (datasets, lookup rules, programmes) are broadcast or compiled into
expressions; the data tables are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, identifiers, rules as R
from ..functions.unicode import nfc
from ..functions.text import sha1_hex, squash
from ..runtime import Output, issues_frame
from ..sources.statements import one_per_id

# Columns of a sanctions list row that the list mapping reads, and bookkeeping columns.
MAPPED_COLUMNS = (
    "id",
    "type",
    "name",
    "alias",
    "topics",
    "notes",
    "program_ids",
    "street",
    "city",
    "postal_code",
    "country",
    "id_number",
    "dob",
)
IGNORED_COLUMNS = ("line_id", "dataset", "source_file", "line_no", "ref_no")

# Legal-form suffixes that a comma may precede inside one party name.
LEGAL_SUFFIXES = ("LLC", "Ltd.", "JSC", "GmbH", "S.A.", "Inc.", "PJSC", "OOO", "Limited")

# Wallet address patterns by currency; when several match one address the later wins.
WALLET_PATTERNS = (
    ("ETH", r"0x[a-fA-F0-9]{40}"),
    ("BTC", r"bc1[a-zA-HJ-NP-Z0-9]{25,39}|[13][a-km-zA-HJ-NP-Z1-9]{25,39}"),
    ("DASH", r"X[1-9A-HJ-NP-Za-km-z]{33}"),
    ("XMR", r"4[0-9AB][1-9A-HJ-NP-Za-km-z]{93}"),
    ("XRP", r"r[0-9a-zA-Z]{24,34}"),
    ("LTC", r"ltc1[a-zA-HJ-NP-Z0-9]{25,39}|[LM3][a-km-zA-HJ-NP-Z1-9]{25,39}"),
    ("BCH", r"bitcoincash:q[a-z0-9]{41}"),
    ("DOGE", r"D[5-9A-HJ-NP-U][1-9A-HJ-NP-Za-km-z]{32}"),
    ("TRON", r"T[1-9A-HJ-NP-Za-km-z]{33}"),
)

# Holder schema by the type cell of a list row.
HOLDER_TYPES = {"person": "Person", "company": "Company", "organization": "Organization", "entity": "LegalEntity"}


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def with_entity_ids(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``entity_id``: dataset prefix + '-' + SHA-1 of dataset and the row's key parts.

    The parts are the trimmed id cell when present, else the trimmed name and dob
    cells; empty parts are skipped and a row with no part gets a null ID.
    """
    prefixes = datasets.select(F.col("name").alias("dataset"), F.col("prefix"))
    parts = F.when(_nonempty(F.col("id")), F.array(F.trim("id"))).otherwise(
        F.filter(F.array(F.trim("name"), F.trim("dob")), lambda p: p.isNotNull() & (p != ""))
    )
    out = rows.join(prefixes, "dataset", "left").withColumn("_parts", parts)
    digest = F.sha1(F.concat(F.col("dataset"), F.array_join("_parts", "")).cast("binary"))
    return out.withColumn(
        "entity_id", F.when(F.size("_parts") > 0, F.concat(F.col("prefix"), F.lit("-"), digest))
    ).drop("_parts")


def assign_ids(rows: DataFrame, datasets: DataFrame) -> Output:
    ided = with_entity_ids(rows, datasets)
    issues = issues_frame(
        ided.where(F.col("entity_id").isNull()), "warning", "Row has no ID parts", None, line_id=F.col("line_id")
    )
    return Output(ided.select("line_id", "entity_id"), issues)


def apply_lookups(rows: DataFrame, rules: DataFrame, column: str = "country", lookup: str = "type.country") -> DataFrame:
    """Patch one cell of every row by the rules of a lookup group.

    Rows: line_id, value (each result value; none when the rule drops it), rule_id.
    """
    rs = R.load_rules(rules, lookup)
    v = F.trim(F.col(column))
    rid, vals = R.apply(rs, v)
    out = rows.select("line_id", rid.alias("rule_id"), vals.alias("_vals"))
    return out.select("line_id", F.explode("_vals").alias("value"), "rule_id").distinct()


def lookup_coverage(rows: DataFrame, rules: DataFrame, column: str = "country", lookup: str = "type.country") -> DataFrame:
    """Rules that never win and values that no rule or known code covers.

    Rows: kind ('unused_rule' or 'unmatched_value'), value, rows.
    """
    rs = R.load_rules(rules, lookup)
    spark = rows.sparkSession
    v = F.trim(F.col(column))
    tagged = rows.select(v.alias("value"), R.winning_rule(rs, v).alias("rule_id"))
    per_value = tagged.groupBy("value", "rule_id").agg(F.count("*").alias("rows"))
    fired = per_value.where(F.col("rule_id").isNotNull()).select("rule_id").distinct()
    rule_df = spark.createDataFrame([(r.rule_id, r.pattern) for r in rs], "rule_id bigint, pattern string")
    unused = rule_df.join(fired, "rule_id", "left_anti").select(
        F.lit("unused_rule").alias("kind"), F.col("pattern").alias("value"), F.lit(0).cast("bigint").alias("rows")
    )
    known = F.regexp_like(F.lower("value"), F.lit("^[a-z]{2}$")) | (F.lower("value") == "suhh")
    unmatched = (
        per_value.where(F.col("rule_id").isNull() & (F.col("value") != "") & ~known)
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"))
        .select(F.lit("unmatched_value").alias("kind"), "value", "rows")
    )
    return unused.unionByName(unmatched)


def clean_statements(st: DataFrame, rules: DataFrame) -> Output:
    """Type-clean statement values (one row per statement id).

    name: squashed, NFC, rejected without a letter.  country: lower-cased, country
    lookups applied, rejected unless two letters, 'suhh' or 'zz'.  date: leading ISO
    prefix kept, rejected without one.  Others: trimmed.  Rows: id, prop_type, value,
    original_value, rejected.
    """
    rs = R.load_rules(rules, "type.country")
    one = one_per_id(st)
    raw = F.col("value")
    name_v = nfc(squash(raw))
    name_v = F.when(F.regexp_like(name_v, F.lit(r"\p{L}")), name_v)
    c = F.lower(F.trim(raw))
    rid, vals = R.apply(rs, c)
    looked = F.get(vals, 0)
    country_v = F.when(F.regexp_like(looked, F.lit("^[a-z]{2}$")) | looked.isin("suhh", "zz"), looked)
    date_v = dates.iso_prefix(F.trim(raw))
    pt = F.col("prop_type")
    cleaned = (
        F.when(pt == "name", name_v)
        .when(pt == "country", country_v)
        .when(pt == "date", date_v)
        .otherwise(F.trim(raw))
    )
    out = one.select("id", "entity_id", "prop", "prop_type", raw.alias("input"), "original_value", cleaned.alias("value"))
    out = out.select(
        "id",
        "entity_id",
        "prop",
        "prop_type",
        "input",
        "value",
        F.when(F.col("value").isNull() | (F.col("value") != F.col("input")), F.col("input"))
        .otherwise(F.col("original_value"))
        .alias("original_value"),
        (F.col("value").isNull() & F.col("input").isNotNull()).alias("rejected"),
    )
    issues = issues_frame(
        out.where("rejected"),
        "warning",
        "Rejected property value",
        F.col("entity_id"),
        prop=F.col("prop"),
        value=F.col("input"),
    )
    return Output(out.select("id", "prop_type", "value", "original_value", "rejected"), issues)


def validate_identifiers(st: DataFrame) -> Output:
    """Check IMO and ISIN values; invalid values are kept and flagged.

    Rows: id, prop, value, normalised, valid.
    """
    one = one_per_id(st.where(F.col("prop").isin("imoNumber", "isin")))
    imo_ok, imo_norm = identifiers.imo_parts(F.col("value"))
    isin_ok, isin_norm = identifiers.isin_parts(F.col("value"))
    valid = F.when(F.col("prop") == "imoNumber", imo_ok).otherwise(isin_ok)
    norm = F.when(F.col("prop") == "imoNumber", imo_norm).otherwise(isin_norm)
    out = one.select("id", "entity_id", "prop", "value", valid.alias("valid"), norm.alias("_norm"))
    out = out.withColumn("normalised", F.when(F.col("valid"), F.col("_norm")).otherwise(F.col("value")))
    issues = issues_frame(
        out.where(~F.col("valid")), "warning", "Invalid identifier", F.col("entity_id"), prop=F.col("prop"), value=F.col("value")
    )
    return Output(out.select("id", "prop", "value", "normalised", "valid"), issues)


def normalize_dates(rows: DataFrame, columns=("dob", "listed_on")) -> Output:
    """Free-text dates to ISO prefixes, keeping the precision the text has.

    Rows: line_id, column, value (null for a rejected text), original (trimmed cell).
    """
    cells = rows.select(
        "line_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.trim(F.col(c)).alias("original")) for c in columns])).alias("c"),
    ).select("line_id", "c.column", "c.original")
    cells = cells.where(F.col("original").isNotNull() & (F.col("original") != ""))
    parsed = cells.withColumn("_vals", dates.parse_dates(F.col("original")))
    out = parsed.select(
        "line_id",
        "column",
        F.explode(F.when(F.size("_vals") > 0, F.col("_vals")).otherwise(F.array(F.lit(None).cast("string")))).alias(
            "value"
        ),
        "original",
    ).distinct()
    issues = issues_frame(
        out.where(F.col("value").isNull()), "warning", "Rejected date", None, line_id=F.col("line_id"), value=F.col("original")
    )
    return Output(out, issues)


def collapse_date_ranges(df: DataFrame, key: str = "term_id", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Reduce full from/to dates to the widest ISO prefix both share.

    Equal dates give that date; 1 January to 31 December of one year gives the year;
    the first to the last day of one month gives the month; else null.
    """
    day = r"^\d{4}-\d{2}-\d{2}$"
    s, e = F.col(start), F.col(end)
    full = F.regexp_like(s, F.lit(day)) & F.regexp_like(e, F.lit(day))
    sd, ed = F.try_to_date(s, "yyyy-MM-dd"), F.try_to_date(e, "yyyy-MM-dd")
    same_year = F.substr(s, F.lit(1), F.lit(4)) == F.substr(e, F.lit(1), F.lit(4))
    same_month = F.substr(s, F.lit(1), F.lit(7)) == F.substr(e, F.lit(1), F.lit(7))
    value = (
        F.when(s == e, s)
        .when(same_year & (F.substr(s, F.lit(6), F.lit(5)) == "01-01") & (F.substr(e, F.lit(6), F.lit(5)) == "12-31"), F.substr(s, F.lit(1), F.lit(4)))
        .when(same_month & (F.dayofmonth(sd) == 1) & (ed == F.last_day(ed)), F.substr(s, F.lit(1), F.lit(7)))
    )
    return df.where(full).select(F.col(key), value.alias("value"))


def normalize_numbers(st: DataFrame) -> Output:
    """Numeric text to a number and a unit.

    Whole numbers stay whole; others are rounded half-even to two decimals.  Ton
    spellings become 't'.  Rows: id, value, number, unit.
    """
    one = one_per_id(st.where(F.col("prop_type") == "number"))
    v = F.trim(F.col("value"))
    lead = F.regexp_extract(v, r"^(-?[0-9][0-9,]*(?:\.[0-9]+)?)", 1)
    rest = F.trim(F.substr(v, F.length(lead) + 1, F.length(v)))
    dec = F.regexp_replace(lead, ",", "").try_cast("decimal(38,10)")
    whole = dec == F.floor(dec)
    number = F.when(lead != "", F.when(whole, F.floor(dec).cast("string")).otherwise(F.bround(dec, 2).cast("decimal(38,2)").cast("string")))
    unit = F.when(F.lower(rest).isin("ton", "tons", "tonne", "tonnes"), F.lit("t")).when(rest != "", rest)
    out = one.select("id", "entity_id", "value", number.alias("number"), F.when(lead != "", unit).alias("unit"))
    issues = issues_frame(
        out.where(F.col("number").isNull()), "warning", "Rejected number", F.col("entity_id"), value=F.col("value")
    )
    return Output(out.select("id", "value", "number", "unit"), issues)


def build_names(records: DataFrame) -> DataFrame:
    """Person names from register owners and directors, one row per person id.

    The occurrence with the greatest seen_date wins (ties: least name parts).  A given
    full name wins; else first, father and last name join by single spaces.
    """
    owners = records.select(F.explode("ownerships.owner.person").alias("p"))
    directors = records.select(F.explode("directorships.director").alias("p"))
    people = owners.unionByName(directors).where(F.col("p").isNotNull() & F.col("p.id").isNotNull()).select("p.*")
    order = F.struct(
        (-F.coalesce(F.unix_date("seen_date"), F.lit(-10**8))).alias("d"),
        F.col("name"),
        F.col("first_name"),
        F.col("father_name"),
        F.col("last_name"),
    )
    best = people.groupBy("id").agg(
        F.min_by(F.struct("name", "first_name", "father_name", "last_name"), order).alias("b")
    )

    def clean(c):
        t = F.trim(c)
        return F.when(t != "", t)

    first, father, last = clean(F.col("b.first_name")), clean(F.col("b.father_name")), clean(F.col("b.last_name"))
    joined = F.concat_ws(" ", first, father, last)
    name = F.coalesce(clean(F.col("b.name")), F.when(joined != "", joined))
    return best.select(
        F.col("id").alias("person_id"),
        name.alias("name"),
        first.alias("first_name"),
        father.alias("father_name"),
        last.alias("last_name"),
    )


def _suffix_alt() -> str:
    import re

    return "|".join(re.escape(s) for s in LEGAL_SUFFIXES)


def split_party_names(rows: DataFrame, rules: DataFrame) -> Output:
    """Split joint party names of non-person rows on commas, protecting legal-form suffixes.

    A 'names' lookup rule matching the whole name gives its values.  Names joined by
    'and', '&' or '+' stay whole with a warning; 'Last, First' stays whole.
    Rows: line_id, part_no, name.
    """
    rs = [r for r in R.load_rules(rules, "names") if r.kind == "match"]
    name = F.col("name")
    base = rows.where(_nonempty(name) & (F.lower(F.trim("type")) != "person"))
    rid = R.winning_rule(rs, name)
    alt = _suffix_alt()
    protected = F.regexp_replace(name, f",(\\s*)(?=(?:{alt})(?![A-Za-z]))", "$1")
    parts = F.filter(F.transform(F.split(protected, ","), lambda p: F.trim(p)), lambda p: p != "")

    def has_suffix(p):
        return F.regexp_like(p, F.lit(f"(?:^|\\s)(?:{alt})(?![A-Za-z])"))

    last_first = (F.size(parts) == 2) & F.forall(parts, lambda p: ~has_suffix(p) & ~F.instr(p, " ").cast("boolean"))
    joined = F.regexp_like(name, F.lit(r" and | & | \+ "))
    result = (
        F.when(rid.isNotNull(), R.rule_values(rs, rid))
        .when(joined | last_first | (F.size(parts) == 0), F.array(name))
        .otherwise(parts)
    )
    out = base.select("line_id", result.alias("_parts"), (rid.isNull() & joined).alias("_ambiguous"), name.alias("_name"))
    rows_out = out.select("line_id", F.posexplode("_parts").alias("pos", "name")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("part_no"), "name"
    )
    issues = issues_frame(
        out.where("_ambiguous"), "warning", "Ambiguous party name", None, line_id=F.col("line_id"), value=F.col("_name")
    )
    return Output(rows_out, issues)


def split_values(rows: DataFrame, columns=("alias", "topics", "program_ids"), sep: str = ";") -> DataFrame:
    """Split multi-valued cells into one trimmed, non-empty value per row.

    Rows: line_id, column, pos (1-based among kept pieces), value.
    """
    import re

    cells = rows.select(
        "line_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in columns])).alias("c"),
    ).select("line_id", "c.column", "c.cell")
    pieces = F.filter(F.transform(F.split(F.col("cell"), re.escape(sep)), lambda p: F.trim(p)), lambda p: p != "")
    return cells.select("line_id", "column", F.posexplode(pieces).alias("pos", "value")).select(
        "line_id", "column", (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def clean_notes(rows: DataFrame, rules: DataFrame, strip_brackets: bool = False) -> DataFrame:
    """Notes without publisher boilerplate, links and extra white space.  Rows: line_id, note."""
    note = F.col("notes")
    for r in R.load_rules(rules, "notes"):
        if r.kind == "regex":
            note = F.regexp_replace(note, r.pattern, "")
    note = F.regexp_replace(note, r"https?://\S+", " ")
    if strip_brackets:
        note = F.regexp_replace(note, r"\(.*\)", "")
    note = squash(note)
    return rows.select("line_id", note.alias("note")).where(F.col("note").isNotNull() & (F.col("note") != ""))


def build_addresses(rows: DataFrame) -> DataFrame:
    """One address line per row with a shared ID and PO boxes moved out of postcodes.

    Rows: line_id, address_id, full, po_box, country.
    """
    street, postal, city, country = (F.trim(F.col(c)) for c in ("street", "postal_code", "city", "country"))
    is_box = F.regexp_like(postal, F.lit("(?i)^po box"))
    po_box = F.when(is_box, postal)
    postal = F.when(~is_box, postal)

    def ne(c):
        return F.when(c != "", c)

    pc_city = F.concat_ws(" ", ne(postal), ne(city))
    full = F.concat_ws(", ", ne(street), ne(po_box), ne(pc_city))
    ctry = F.when(F.length(country) == 2, F.lower(country))
    out = rows.select("line_id", full.alias("full"), po_box.alias("po_box"), ctry.alias("country"))
    out = out.where(F.col("full") != "")
    return out.select(
        "line_id",
        F.concat(F.lit("addr-"), sha1_hex(F.coalesce("country", F.lit("")), F.lower("full"))).alias("address_id"),
        "full",
        "po_box",
        "country",
    )


def _tag_wallet(currency: str, order: int):
    return lambda a: F.struct(a.alias("address"), F.lit(currency).alias("currency"), F.lit(order).alias("order"))


def extract_wallets(rows: DataFrame) -> DataFrame:
    """Cryptocurrency wallet addresses mined from notes.  Rows: line_id, address, currency."""
    found = F.array(
        *[
            F.transform(F.regexp_extract_all(F.col("notes"), F.lit(f"({pat})"), 1), _tag_wallet(cur, i))
            for i, (cur, pat) in enumerate(WALLET_PATTERNS)
        ]
    )
    hits = rows.select("line_id", F.explode(F.flatten(found)).alias("w")).select("line_id", "w.*")
    return hits.groupBy("line_id", "address").agg(F.max_by("currency", "order").alias("currency"))


def audit_columns(rows: DataFrame) -> DataFrame:
    """Source columns holding data that the list mapping does not read.  Rows: dataset, column, rows."""
    unmapped = [c for c in rows.columns if c not in MAPPED_COLUMNS and c not in IGNORED_COLUMNS]
    if not unmapped:
        return rows.sparkSession.createDataFrame([], "dataset string, column string, rows bigint")
    aggs = [F.count_if(_nonempty(F.col(c).cast("string"))).alias(c) for c in unmapped]
    per = rows.groupBy("dataset").agg(*aggs)
    long = per.unpivot("dataset", unmapped, "column", "rows")
    return long.where(F.col("rows") > 0).select("dataset", "column", F.col("rows").cast("bigint"))


def group_record_blocks(rows: DataFrame, chunk_lines: int = 65536) -> DataFrame:
    """Records from runs of consecutive lines sharing a reference number.

    A reference number reused later in the file starts a new record suffixed '-n'.
    Rows: line_id, source_file, record_key, block_line.

    A file is cut into chunks of ``chunk_lines`` line numbers, so one huge file is
    spread over many tasks.  Breaks between runs are found inside each chunk; the
    first line of a chunk is compared with the last line of the file's previous
    chunk through a per-chunk summary (one small row per chunk), which also carries
    the running line and block counts that turn chunk-local positions into
    positions in the file.
    """
    base = rows.select("line_id", "source_file", "line_no", "ref_no").withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines))
    )
    in_chunk = Window.partitionBy("source_file", "_chunk").orderBy("line_no", "line_id")
    lines = base.withColumn("_prev", F.lag("ref_no").over(in_chunk)).withColumn("_rn", F.row_number().over(in_chunk))
    chunks = lines.groupBy("source_file", "_chunk").agg(
        F.count("*").alias("_n"),
        F.max_by("ref_no", F.struct("line_no", "line_id")).alias("_last"),
        F.count_if((F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(F.col("ref_no"))).alias("_inner_breaks"),
    )
    across = Window.partitionBy("source_file").orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "source_file",
        "_chunk",
        F.lag("_last").over(across).alias("_chunk_prev"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"),
    )
    lines = lines.join(chunks, ["source_file", "_chunk"])
    prev = F.when(F.col("_rn") == 1, F.col("_chunk_prev")).otherwise(F.col("_prev"))
    first_of_file = (F.col("_rn") == 1) & (F.col("_lines_before") == 0)
    lines = lines.withColumn("_new", (first_of_file | ~prev.eqNullSafe(F.col("ref_no"))).cast("int"))
    lines = lines.withColumn("_idx", F.col("_lines_before") + F.col("_rn"))
    starts = lines.groupBy("source_file", "_chunk").agg(F.sum("_new").alias("_k"))
    starts = starts.select(
        "source_file", "_chunk", F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_blocks_before")
    )
    lines = lines.join(starts, ["source_file", "_chunk"]).withColumn(
        "_block", F.col("_blocks_before") + F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    blocks = lines.where(F.col("_new") == 1).select("source_file", "ref_no", "_block", F.col("_idx").alias("_start"))
    blocks = blocks.withColumn(
        "_nth", F.row_number().over(Window.partitionBy("source_file", "ref_no").orderBy("_block"))
    ).drop("ref_no")
    out = lines.join(blocks, ["source_file", "_block"])
    key = F.when(F.col("_nth") == 1, F.col("ref_no")).otherwise(F.concat_ws("-", F.col("ref_no"), F.col("_nth").cast("string")))
    return out.select(
        "line_id", "source_file", key.alias("record_key"), (F.col("_idx") - F.col("_start") + 1).cast("int").alias("block_line")
    )


# Reference SQL (DuckDB dialect) for collapse_date_ranges.
COLLAPSE_DATE_RANGES_SQL = """
SELECT term_id,
  CASE
    WHEN start_date = end_date THEN start_date
    WHEN substr(start_date, 1, 4) = substr(end_date, 1, 4) AND substr(start_date, 6, 5) = '01-01'
         AND substr(end_date, 6, 5) = '12-31' THEN substr(start_date, 1, 4)
    WHEN substr(start_date, 1, 7) = substr(end_date, 1, 7) AND substr(start_date, 9, 2) = '01'
         AND CAST(end_date AS DATE) = last_day(CAST(end_date AS DATE)) THEN substr(start_date, 1, 7)
  END AS value
FROM office_terms
WHERE regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}') AND regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}')
"""

# Reference SQL (DuckDB dialect) for group_record_blocks.
GROUP_RECORD_BLOCKS_SQL = """
WITH l AS (
    SELECT line_id, source_file, line_no, ref_no,
           CASE WHEN lag(ref_no) OVER w IS NOT DISTINCT FROM ref_no THEN 0 ELSE 1 END AS new
    FROM list_rows WINDOW w AS (PARTITION BY source_file ORDER BY line_no, line_id)
),
b AS (
    SELECT *, sum(new) OVER (PARTITION BY source_file ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS block FROM l
),
k AS (
    SELECT source_file, block, row_number() OVER (PARTITION BY source_file, ref_no ORDER BY block) AS nth
    FROM b WHERE new = 1
)
SELECT b.line_id, b.source_file,
       CASE WHEN k.nth = 1 THEN b.ref_no ELSE b.ref_no || '-' || k.nth END AS record_key,
       CAST(row_number() OVER (PARTITION BY b.source_file, b.block ORDER BY b.line_no, b.line_id) AS INTEGER) AS block_line
FROM b JOIN k USING (source_file, block)
"""

# Reference SQL (DuckDB dialect) for assign_ids.
ASSIGN_IDS_SQL = """
SELECT l.line_id,
       CASE WHEN trim(l.id) <> '' THEN d.prefix || '-' || sha1(l.dataset || trim(l.id))
            WHEN trim(l.name) <> '' OR trim(l.dob) <> '' THEN d.prefix || '-' || sha1(l.dataset || trim(l.name) || trim(l.dob))
       END AS entity_id
FROM list_rows l LEFT JOIN datasets d ON d.name = l.dataset
"""

# Reference SQL (DuckDB dialect) for split_values.
SPLIT_VALUES_SQL = """
WITH c AS (
    SELECT line_id, 'alias' AS "column", alias AS cell FROM list_rows
    UNION ALL SELECT line_id, 'topics', topics FROM list_rows
    UNION ALL SELECT line_id, 'program_ids', program_ids FROM list_rows
),
p AS (SELECT line_id, "column", list_filter(list_transform(string_split(cell, ';'), lambda x: trim(x)), lambda x: x <> '') AS parts FROM c)
SELECT line_id, "column", CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos, unnest(parts) AS value FROM p
"""

# Reference SQL (DuckDB dialect) for audit_columns.
AUDIT_COLUMNS_SQL = """
SELECT dataset, col AS "column", count(*) AS rows
FROM (
    SELECT dataset,
           unnest(['rel_type', 'rel_other', 'rel_summary', 'rel_start', 'rel_end', 'listed_on']) AS col,
           unnest([rel_type, rel_other, rel_summary, rel_start, rel_end, listed_on]) AS v
    FROM list_rows
)
WHERE trim(v) <> ''
GROUP BY ALL
"""

# Reference SQL (DuckDB dialect) for build_addresses.
BUILD_ADDRESSES_SQL = """
WITH t AS (
    SELECT line_id, trim(street) AS street, trim(postal_code) AS pc, trim(city) AS city, trim(country) AS country
    FROM list_rows
),
p AS (
    SELECT line_id, street, CASE WHEN lower(pc) LIKE 'po box%' THEN pc END AS po_box,
           CASE WHEN lower(pc) LIKE 'po box%' THEN '' ELSE pc END AS pc, city, country
    FROM t
),
f AS (
    SELECT line_id, po_box, CASE WHEN length(country) = 2 THEN lower(country) END AS country,
           concat_ws(', ', nullif(street, ''), nullif(po_box, ''), nullif(concat_ws(' ', nullif(pc, ''), nullif(city, '')), '')) AS "full"
    FROM p
)
SELECT line_id, 'addr-' || sha1(coalesce(country, '') || lower("full")) AS address_id, "full", po_box, country
FROM f WHERE "full" <> ''
"""

# Matching of country cells against 'type.country' rules, shared by the two lookup queries.
_COUNTRY_MATCHES = """
WITH rules AS (SELECT * FROM lookup_rules WHERE lookup = 'type.country'),
cells AS (SELECT line_id, trim(country) AS v FROM list_rows),
hits AS (
    SELECT c.line_id, c.v, r.rule_id, r.priority, r."values" AS vals
    FROM cells c JOIN rules r ON CASE
        WHEN r.kind = 'match' THEN (CASE WHEN r.lowercase THEN lower(c.v) = lower(r.pattern) ELSE c.v = r.pattern END)
        WHEN r.kind = 'contains' THEN (CASE WHEN r.lowercase THEN contains(lower(c.v), lower(r.pattern)) ELSE contains(c.v, r.pattern) END)
        WHEN r.kind = 'regex' THEN (CASE WHEN r.lowercase THEN regexp_matches(lower(c.v), lower(r.pattern)) ELSE regexp_matches(c.v, r.pattern) END)
        ELSE false END
),
win AS (SELECT line_id, arg_min(rule_id, (-priority, rule_id)) AS rule_id FROM hits GROUP BY line_id)
"""

# Reference SQL (DuckDB dialect) for apply_lookups on country cells.
APPLY_LOOKUPS_SQL = _COUNTRY_MATCHES + """
SELECT DISTINCT c.line_id, v.value, w.rule_id
FROM cells c JOIN win w USING (line_id) JOIN rules r ON r.rule_id = w.rule_id, unnest(r."values") AS v(value)
UNION
SELECT c.line_id, c.v, CAST(NULL AS BIGINT) FROM cells c WHERE c.line_id NOT IN (SELECT line_id FROM win)
"""

# Reference SQL (DuckDB dialect) for lookup_coverage on country cells.
LOOKUP_COVERAGE_SQL = _COUNTRY_MATCHES + """
SELECT 'unused_rule' AS kind, pattern AS value, CAST(0 AS BIGINT) AS rows
FROM rules WHERE rule_id NOT IN (SELECT rule_id FROM win)
UNION ALL
SELECT 'unmatched_value', v, count(*) FROM cells
WHERE line_id NOT IN (SELECT line_id FROM win) AND v <> ''
  AND NOT (regexp_full_match(lower(v), '[a-z]{2}') OR lower(v) = 'suhh')
GROUP BY v
"""

# Reference SQL (DuckDB dialect) for extract_wallets.
EXTRACT_WALLETS_SQL = """
WITH p(ord, currency, pat) AS (VALUES
    (0, 'ETH', '0x[a-fA-F0-9]{40}'),
    (1, 'BTC', 'bc1[a-zA-HJ-NP-Z0-9]{25,39}|[13][a-km-zA-HJ-NP-Z1-9]{25,39}'),
    (3, 'DASH', 'X[1-9A-HJ-NP-Za-km-z]{33}'),
    (4, 'XMR', '4[0-9AB][1-9A-HJ-NP-Za-km-z]{93}'),
    (5, 'XRP', 'r[0-9a-zA-Z]{24,34}'),
    (6, 'LTC', 'ltc1[a-zA-HJ-NP-Z0-9]{25,39}|[LM3][a-km-zA-HJ-NP-Z1-9]{25,39}'),
    (8, 'BCH', 'bitcoincash:q[a-z0-9]{41}'),
    (9, 'DOGE', 'D[5-9A-HJ-NP-U][1-9A-HJ-NP-Za-km-z]{32}'),
    (10, 'TRON', 'T[1-9A-HJ-NP-Za-km-z]{33}')
),
hits AS (
    SELECT l.line_id, unnest(regexp_extract_all(l.notes, p.pat)) AS address, p.ord, p.currency
    FROM list_rows l CROSS JOIN p
)
SELECT line_id, address, arg_max(currency, ord) AS currency FROM hits GROUP BY line_id, address
"""

# Reference SQL (DuckDB dialect) for normalize_numbers.
NORMALIZE_NUMBERS_SQL = """
WITH s AS (
    SELECT DISTINCT id, value FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND prop_type = 'number'
),
p AS (SELECT id, value, trim(value) AS v, regexp_extract(trim(value), '^(-?[0-9][0-9,]*(\\.[0-9]+)?)', 1) AS lead FROM s),
q AS (SELECT *, TRY_CAST(replace(lead, ',', '') AS DECIMAL(38, 10)) AS d, trim(substr(v, length(lead) + 1)) AS rest FROM p)
SELECT id, value,
       CASE WHEN lead = '' THEN NULL
            WHEN d = floor(d) THEN CAST(CAST(floor(d) AS HUGEINT) AS VARCHAR)
            ELSE CAST(CAST(round_even(d, 2) AS DECIMAL(38, 2)) AS VARCHAR) END AS number,
       CASE WHEN lead = '' THEN NULL
            WHEN lower(rest) IN ('ton', 'tons', 'tonne', 'tonnes') THEN 't'
            WHEN rest <> '' THEN rest END AS unit
FROM q
"""

# Reference SQL (DuckDB dialect) for build_names.
BUILD_NAMES_SQL = """
WITH o AS (SELECT unnest(ownerships) AS o FROM registry_records),
d AS (SELECT unnest(directorships) AS d FROM registry_records),
people AS (
    SELECT o.owner.person AS p FROM o WHERE o.owner.person IS NOT NULL
    UNION ALL SELECT d.director FROM d WHERE d.director IS NOT NULL
),
ranked AS (
    SELECT p.id AS person_id, p.name AS name, p.first_name AS first_name, p.father_name AS father_name, p.last_name AS last_name,
           row_number() OVER (PARTITION BY p.id ORDER BY p.seen_date DESC NULLS LAST, p.name ASC NULLS FIRST,
               p.first_name ASC NULLS FIRST, p.father_name ASC NULLS FIRST, p.last_name ASC NULLS FIRST) AS rn
    FROM people WHERE p.id IS NOT NULL
),
t AS (
    SELECT person_id, nullif(trim(name), '') AS n, nullif(trim(first_name), '') AS f,
           nullif(trim(father_name), '') AS fa, nullif(trim(last_name), '') AS l
    FROM ranked WHERE rn = 1
)
SELECT person_id, coalesce(n, nullif(concat_ws(' ', f, fa, l), '')) AS name, f AS first_name, fa AS father_name, l AS last_name
FROM t
"""

# Parsed date values of the dob and listed_on cells, as SQL CTEs (DuckDB dialect).
_PARSED_DATES = """
WITH c AS (
    SELECT line_id, 'dob' AS "column", trim(dob) AS original FROM list_rows
    UNION ALL SELECT line_id, 'listed_on', trim(listed_on) FROM list_rows
),
t AS (
    SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(original,
        'Januar', 'Jan'), 'Februar', 'Feb'), 'März', 'Mar'), 'April', 'Apr'), 'Mai', 'May'), 'Juni', 'Jun'),
        'Juli', 'Jul'), 'August', 'Aug'), 'September', 'Sep'), 'Oktober', 'Oct'), 'November', 'Nov'), 'Dezember', 'Dec') AS g
    FROM c WHERE original <> ''
),
p AS (
    SELECT *, CASE
        WHEN regexp_full_match(g, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(g, '%Y-%m-%d') IS NOT NULL THEN g
        WHEN regexp_full_match(g, '\\d{4}-(0[1-9]|1[0-2])') THEN g
        WHEN regexp_full_match(g, '\\d{4}') THEN g
        WHEN regexp_full_match(g, '\\d{1,2}/\\d{1,2}/\\d{4}') AND try_strptime(g, '%d/%m/%Y') IS NOT NULL
            THEN strftime(try_strptime(g, '%d/%m/%Y'), '%Y-%m-%d')
        WHEN regexp_full_match(g, '\\d{1,2}\\. [A-Za-z]{3} \\d{4}') AND try_strptime(g, '%d. %b %Y') IS NOT NULL
            THEN strftime(try_strptime(g, '%d. %b %Y'), '%Y-%m-%d')
        WHEN regexp_full_match(g, '\\d{1,2}\\.\\d{1,2}\\.\\d{4}') AND try_strptime(g, '%d.%m.%Y') IS NOT NULL
            THEN strftime(try_strptime(g, '%d.%m.%Y'), '%Y-%m-%d')
        WHEN regexp_full_match(g, '\\d{1,6}') AND CAST(g AS INTEGER) BETWEEN 4000 AND 100000
            THEN strftime(DATE '1899-12-30' + CAST(g AS INTEGER), '%Y-%m-%d')
        END AS one
    FROM t
),
y AS (
    SELECT line_id, "column", original,
           list_distinct(list_filter(regexp_extract_all(g, '[0-9]+'), lambda x: length(x) = 4 AND CAST(x AS INTEGER) BETWEEN 1800 AND 2100)) AS years
    FROM p WHERE one IS NULL
),
parsed AS (
    SELECT line_id, "column", one AS value, original FROM p WHERE one IS NOT NULL
    UNION ALL SELECT line_id, "column", unnest(years), original FROM y WHERE len(years) > 0
    UNION ALL SELECT line_id, "column", NULL, original FROM y WHERE len(years) = 0
)"""

# Reference SQL (DuckDB dialect) for normalize_dates.
NORMALIZE_DATES_SQL = _PARSED_DATES + "\nSELECT DISTINCT line_id, \"column\", value, original FROM parsed\n"

# Reference SQL (DuckDB dialect) for clean_statements.
CLEAN_STATEMENTS_SQL = """
WITH rules AS (SELECT * FROM lookup_rules WHERE lookup = 'type.country'),
s AS (
    SELECT DISTINCT ON (id) * FROM statements WHERE version = (SELECT max(version) FROM statements)
    ORDER BY id, entity_id NULLS FIRST, canonical_id NULLS FIRST, prop NULLS FIRST, prop_type NULLS FIRST, schema NULLS FIRST, value NULLS FIRST, original_value NULLS FIRST, dataset NULLS FIRST, origin NULLS FIRST, lang NULLS FIRST, external NULLS FIRST, first_seen NULLS FIRST, last_seen NULLS FIRST, version NULLS FIRST
),
c AS (SELECT id, prop_type, value AS input, original_value, lower(trim(value)) AS cv FROM s),
hits AS (
    SELECT c.id, r.rule_id, r.priority, r."values" AS vals
    FROM c JOIN rules r ON CASE
        WHEN r.kind = 'match' THEN (CASE WHEN r.lowercase THEN c.cv = lower(r.pattern) ELSE c.cv = r.pattern END)
        WHEN r.kind = 'contains' THEN (CASE WHEN r.lowercase THEN contains(c.cv, lower(r.pattern)) ELSE contains(c.cv, r.pattern) END)
        WHEN r.kind = 'regex' THEN (CASE WHEN r.lowercase THEN regexp_matches(c.cv, lower(r.pattern)) ELSE regexp_matches(c.cv, r.pattern) END)
        ELSE false END
),
win AS (SELECT id, arg_min(vals, (-priority, rule_id)) AS vals FROM hits GROUP BY id),
x AS (
    SELECT c.*, CASE WHEN w.id IS NULL THEN c.cv ELSE w.vals[1] END AS looked,
           nfc_normalize(trim(regexp_replace(c.input, '\\s+', ' ', 'g'))) AS nm
    FROM c LEFT JOIN win w USING (id)
),
y AS (
    SELECT *, CASE prop_type
        WHEN 'name' THEN CASE WHEN regexp_matches(nm, '\\p{L}') THEN nm END
        WHEN 'country' THEN CASE WHEN regexp_full_match(looked, '[a-z]{2}') OR looked IN ('suhh', 'zz') THEN looked END
        WHEN 'date' THEN nullif(regexp_extract(trim(input), '^(\\d{4}(-\\d{2}(-\\d{2})?)?)', 1), '')
        ELSE trim(input) END AS value
    FROM x
)
SELECT id, prop_type, value,
       CASE WHEN value IS NULL OR value <> input THEN input ELSE original_value END AS original_value,
       (value IS NULL AND input IS NOT NULL) AS rejected
FROM y
"""

# Reference SQL (DuckDB dialect) for clean_notes (strip_brackets off).
CLEAN_NOTES_SQL = """
WITH pats AS (
    SELECT coalesce(list(pattern ORDER BY priority DESC, rule_id), []) AS p
    FROM lookup_rules WHERE lookup = 'notes' AND kind = 'regex'
),
n AS (
    SELECT l.line_id, list_reduce(list_prepend(l.notes, pats.p), lambda acc, x: regexp_replace(acc, x, '', 'g')) AS a
    FROM list_rows l, pats
),
m AS (SELECT line_id, trim(regexp_replace(regexp_replace(a, 'https?://\\S+', ' ', 'g'), '\\s+', ' ', 'g')) AS note FROM n)
SELECT line_id, note FROM m WHERE note IS NOT NULL AND note <> ''
"""

# Reference SQL (DuckDB dialect) for validate_identifiers.
VALIDATE_IDENTIFIERS_SQL = """
WITH s AS (
    SELECT DISTINCT ON (id) id, prop, value FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND prop IN ('imoNumber', 'isin') ORDER BY id
),
imo AS (
    SELECT id, prop, value, regexp_extract(upper(regexp_replace(value, '\\s+', '', 'g')), '^(?:IMO)?([0-9]{7})$', 1) AS d FROM s
    WHERE prop = 'imoNumber'
),
isin AS (
    SELECT id, prop, value, upper(value) AS v,
           array_to_string(list_transform(string_split(upper(value), ''),
               lambda c: CASE WHEN regexp_full_match(c, '[A-Z]') THEN CAST(ascii(c) - 55 AS VARCHAR) ELSE c END), '') AS digits
    FROM s WHERE prop = 'isin'
),
checked AS (
    SELECT id, prop, value,
           d <> '' AND (7 * CAST(d[1] AS INT) + 6 * CAST(d[2] AS INT) + 5 * CAST(d[3] AS INT) + 4 * CAST(d[4] AS INT)
               + 3 * CAST(d[5] AS INT) + 2 * CAST(d[6] AS INT)) % 10 = CAST(d[7] AS INT) AS valid,
           'IMO' || d AS norm
    FROM imo
    UNION ALL
    SELECT id, prop, value,
           regexp_full_match(v, '[A-Z]{2}[A-Z0-9]{9}[0-9]')
           AND list_sum(list_transform(range(1, length(digits) + 1), lambda i: CASE
               WHEN i % 2 = 0 THEN (CAST(substr(reverse(digits), i, 1) AS INT) * 2) // 10 + (CAST(substr(reverse(digits), i, 1) AS INT) * 2) % 10
               ELSE CAST(substr(reverse(digits), i, 1) AS INT) END)) % 10 = 0 AS valid,
           v AS norm
    FROM isin
)
SELECT id, prop, value, CASE WHEN valid THEN norm ELSE value END AS normalised, coalesce(valid, false) AS valid FROM checked
"""
