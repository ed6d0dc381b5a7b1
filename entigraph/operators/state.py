"""Register history tables, curated review state and knowledge-base selections."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.records import canonical_json
from ..functions.text import sha1_hex, sorted_set
from ..runtime import stored
from .history import dedupe_snapshot, fold_snapshots

# Longest review key kept as is; longer keys are cut and suffixed with their hash.
MAX_KEY_LENGTH = 255


def registry_tables(records: DataFrame) -> DataFrame:
    """Fold all register dumps and split them into five tables.

    Tables: ownership and directorship links with end dates (from the fold),
    successions, persons and legal entities (latest record of each, also of parties that left since).
    Rows: table, id, record (JSON).
    """
    links = fold_snapshots(records)
    latest = dedupe_snapshot(records)
    latest = latest.groupBy("id").agg(F.max_by(F.struct(*latest.columns), "snapshot_date").alias("r")).select("r.*")
    own = links.where(F.col("kind") == "ownership").select(
        F.lit("ownerships").alias("table"), F.col("link_id").alias("id"), F.to_json(F.struct(*links.columns)).alias("record")
    )
    dirs = links.where(F.col("kind") == "directorship").select(
        F.lit("directorships").alias("table"), F.col("link_id").alias("id"), F.to_json(F.struct(*links.columns)).alias("record")
    )
    succ = latest.select("id", F.explode("successions").alias("s")).select(
        F.lit("successions").alias("table"),
        F.col("s.id").alias("id"),
        F.to_json(
            F.struct(
                F.col("id").alias("company_id"),
                F.coalesce("s.predecessor_id", "s.predecessor.id").alias("predecessor_id"),
                F.coalesce("s.successor_id", "s.successor.id").alias("successor_id"),
                F.col("s.seen_date").alias("seen_date"),
            )
        ).alias("record"),
    )
    # A link may outlive its place in the newest record, so its parties come from every dump.
    every = dedupe_snapshot(records)
    people = (
        every.select(F.explode("ownerships.owner.person").alias("p"))
        .unionByName(every.select(F.explode("directorships.director").alias("p")))
        .where(F.col("p.id").isNotNull())
        .groupBy(F.col("p.id").alias("id"))
        .agg(F.max(F.struct(F.col("p.seen_date").alias("seen"), F.col("p").alias("p"))).alias("best"))
        .select("id", F.col("best.p").alias("p"))
        .select(F.lit("persons").alias("table"), "id", F.to_json("p").alias("record"))
    )
    owner_les = every.select(F.explode("ownerships.owner.legal_entity").alias("e")).where(F.col("e.id").isNotNull())
    les = (
        latest.select(F.col("legal_entity").alias("e"))
        .unionByName(owner_les)
        .groupBy(F.col("e.id").alias("id"))
        .agg(F.max(F.struct(F.col("e.seen_date").alias("seen"), F.col("e").alias("e"))).alias("best"))
        .select("id", F.col("best.e").alias("e"))
        .select(F.lit("legal_entities").alias("table"), "id", F.to_json("e").alias("record"))
    )
    return own.unionByName(dirs).unionByName(succ).unionByName(people).unionByName(les)


def review_key(key) -> F.Column:
    """Keys over the length limit are cut and suffixed with their SHA-1."""
    return F.when(F.length(key) > MAX_KEY_LENGTH, F.concat(F.substr(key, F.lit(1), F.lit(MAX_KEY_LENGTH - 41)), F.lit("-"), sha1_hex(key))).otherwise(key)


def _plain_source(text) -> F.Column:
    """The letters and digits of a source text, so that markup, case and punctuation make no change."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, r"<[^>]*>", " ")), r"[^\p{L}\p{N}]+", " "))


def sync_reviews(state: DataFrame, extractions: DataFrame, version: str, now: datetime) -> DataFrame:
    """Merge a crawl's extractions into the review history (type-2 revisions).

    A key gets a new revision when it is new, when the crawler version rose, or when
    both the source text and the extraction changed; the revision it replaces is closed.  If only the
    extraction changed, an unaccepted revision is refreshed in place; any other is marked seen.
    The order of lists and keys in an extraction is no change.
    Rows: the written review rows with ``action`` (insert, revise, close, refresh, seen).
    """
    ex = extractions.withColumn("key", review_key(F.col("key"))).withColumn("canonical", canonical_json("original_extraction"))
    cur = state.where(F.col("deleted_at").isNull()).withColumn("key", review_key(F.col("key")))
    cur = cur.groupBy("key").agg(F.max_by(F.struct(*[F.col(c) for c in cur.columns if c != "key"]), F.struct("modified_at", "id")).alias("c"))
    cur = cur.withColumn("canonical", canonical_json("c.original_extraction"))
    j = ex.alias("e").join(cur.alias("s"), "key", "left")
    changed_source = _plain_source(F.col("e.source_value")) != _plain_source(F.col("s.c.source_value"))
    changed_data = F.col("e.canonical") != F.col("s.canonical")
    action = (
        F.when(F.col("s.c").isNull(), F.lit("insert"))
        .when(F.col("e.crawler_version") > F.col("s.c.crawler_version"), F.lit("revise"))
        .when(changed_source & changed_data, F.lit("revise"))
        .when(~F.col("s.c.accepted") & changed_data, F.lit("refresh"))
        .otherwise(F.lit("seen"))
    )
    j = stored(j.withColumn("action", action).select("key", F.struct("e.*").alias("e"), F.col("s.c").alias("c"), "action"), "reviews")
    seen, now = F.col("action") == "seen", F.lit(now).cast("timestamp")

    def unless_seen(column: str, new=None):
        return F.when(seen, F.col(f"c.{column}")).otherwise(F.col(f"e.{column}") if new is None else new).alias(column)

    written = j.select(
        "key",
        F.col("e.dataset").alias("dataset"),
        unless_seen("source_value"),
        unless_seen("original_extraction"),
        unless_seen("extracted_data", F.col("e.original_extraction")),
        unless_seen("accepted", F.lit(False)),
        unless_seen("crawler_version"),
        F.lit(version).alias("last_seen_version"),
        unless_seen("modified_at", now),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        "action",
    )
    copied = ("dataset", "source_value", "original_extraction", "extracted_data", "accepted", "crawler_version", "last_seen_version", "modified_at")
    closed = j.where("action = 'revise'").select("key", *[F.col(f"c.{c}").alias(c) for c in copied], now.alias("deleted_at"), F.lit("close").alias("action"))
    return written.unionByName(closed)


def select_people(rel: DataFrame, as_of: datetime, strict: bool = False) -> DataFrame:
    """Real humans of a knowledge base: QID persons born from 1900 and at most 110 years ago.

    A birth date without month or day counts if any day in it does.

    Strict selection also drops minors and the dead.  Country by fallback order:
    nationality, then country, then citizenship.  Rows: entity_id, name, birth_date,
    death_date, country.
    """
    oldest = f"{as_of.year - 110:04d}{as_of:-%m-%d}"
    adult = (as_of.date() - timedelta(days=365 * 18)).isoformat()
    p = rel.where((F.col("schema") == "Person") & F.regexp_like("entity_id", F.lit(r"^Q[0-9]+$")))

    def first(prop):
        return F.min(F.when(F.col("prop") == prop, F.col("value")))

    agg = p.groupBy("entity_id").agg(
        first("name").alias("name"),
        first("birthDate").alias("birth_date"),
        first("deathDate").alias("death_date"),
        first("nationality").alias("nat"),
        first("country").alias("ctry"),
        first("citizenship").alias("cit"),
    )
    keep = (F.col("birth_date") >= F.lit("1900")) & (F.col("birth_date") >= F.substring(F.lit(oldest), F.lit(1), F.length("birth_date")))
    if strict:
        keep = keep & F.col("death_date").isNull() & (F.col("birth_date") <= F.lit(adult))
    return agg.where(keep).select(
        "entity_id", "name", "birth_date", "death_date", F.coalesce("nat", "ctry", "cit").alias("country")
    )


# Government levels from highest to lowest; a position at one level drops the next lower.
GOV_LEVELS = ("gov.national", "gov.state", "gov.muni")
DISSOLVED_BEFORE = "1990-12-26"


#: Countries that ended before then.
ENDED_COUNTRIES = ("dd",)
#: Kinds of office by title: the kind each belongs to, and the topics it adds to those of that kind.
OFFICES = {
    "public office": (None, ["role.pep"]),
    "executive office": ("public office", ["gov.executive"]),
    "head": ("executive office", ["gov.head"]),
    "governor": ("executive office", ["gov.state"]),
    "minister": ("executive office", []),
    "deputy minister": ("minister", []),
    "member": ("public office", ["gov.legislative"]),
    "judge": ("public office", ["gov.judicial"]),
    "ambassador": ("public office", ["role.diplo"]),
}


def office_topics(offices: DataFrame) -> DataFrame:
    """(title, topics): the topics of each kind of office with those it inherits; circles end.

    ``offices``: title, parent, topics.
    """
    query = """
    WITH RECURSIVE climb(title, at, path) AS (
        SELECT title, title, array(title) FROM {offices}
        UNION ALL
        SELECT c.title, o.parent, array_append(c.path, o.parent) FROM climb c JOIN {offices} o ON o.title = c.at
        WHERE o.parent IS NOT NULL AND NOT array_contains(c.path, o.parent)
    )
    SELECT c.title, array_sort(collect_set(t.topic)) AS topics
    FROM climb c LEFT JOIN (SELECT title, explode(topics) AS topic FROM {offices}) t ON t.title = c.at GROUP BY c.title
    """
    return offices.sparkSession.sql(query, offices=offices)


def classify_positions(rel: DataFrame, positions: DataFrame, offices: DataFrame | None = None) -> DataFrame:
    """Government positions with a country that still existed after 1990-12-26, with PEP topics.

    Topics are those stated and those of the position's title and the kinds of office above it; a
    position without any is none of government.  A higher government level removes the next lower one; positions that the curated
    table marks as not PEP are dropped.  Rows: position_id, caption, countries, topics, is_pep.
    """
    if offices is None:
        offices = rel.sparkSession.createDataFrame([(t, p, x) for t, (p, x) in OFFICES.items()], "title string, parent string, topics array<string>")
    pos = rel.where(F.col("schema") == "Position").groupBy(F.col("entity_id").alias("position_id")).agg(
        F.min(F.when(F.col("prop") == "name", F.col("value"))).alias("caption"),
        sorted_set(F.when((F.col("prop") == "country") & ~F.col("value").isin(*ENDED_COUNTRIES), F.col("value"))).alias("countries"),
        sorted_set(F.when(F.col("prop") == "topics", F.col("value"))).alias("stated"),
        F.max(F.when(F.col("prop") == "dissolutionDate", F.col("value"))).alias("dissolved"),
    )
    pos = pos.where((F.size("countries") > 0) & (F.col("dissolved").isNull() | (F.col("dissolved") >= DISSOLVED_BEFORE)))
    pos = pos.withColumn("title", F.lower(F.trim(F.substring_index("caption", " of ", 1)))).join(office_topics(offices), "title", "left")
    topics = F.array_sort(F.array_union("stated", F.coalesce("topics", F.array().cast("array<string>"))))
    for higher, lower in zip(GOV_LEVELS, GOV_LEVELS[1:]):
        topics = F.when(F.array_contains(topics, higher), F.array_remove(topics, lower)).otherwise(topics)
    curated = positions.where(F.col("deleted_at").isNull()).groupBy(F.col("entity_id").alias("position_id")).agg(
        F.max_by("is_pep", "created_at").alias("is_pep")
    )
    out = pos.select("position_id", "caption", "countries", topics.alias("topics")).where(F.size("topics") > 0).join(curated, "position_id", "left")
    return out.where(F.coalesce(F.col("is_pep"), F.lit(True)))
