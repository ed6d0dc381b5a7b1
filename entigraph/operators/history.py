"""Releases, change capture, register history and curated state.

Release-to-release comparisons hash each entity's content once per side, so the
full outer join shuffles one digest per entity instead of its whole content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import RISK_TOPICS, sorted_set
from ..runtime import Output, issues_frame
from ..sources.statements import one_per_id
from .clusters import CLUSTERS_SQL, canonical_of
from .entities import select_targets, with_key

# Properties left out of the merge-aware change feed because they change on every run.
VOLATILE_PROPS = ("topics", "position", "education", "modifiedAt")


def write_statements(rel: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per statement id with canonical_id set from the current clusters.

    All copied columns of a row come from one input row with that id.
    """
    one = one_per_id(rel)
    m = mapping.select(F.col("entity_id").alias("_m"), F.col("canonical_id").alias("_c"))
    out = one.join(m, F.col("entity_id") == F.col("_m"), "left")
    return out.select(
        "id",
        "entity_id",
        F.coalesce("_c", "entity_id").alias("canonical_id"),
        "prop",
        "prop_type",
        "schema",
        "value",
        "dataset",
        "external",
        "origin",
        "first_seen",
        "last_seen",
    )


def carry_first_seen(current: DataFrame, previous: DataFrame, as_of) -> DataFrame:
    """Stamp statements: first_seen carried from the previous release's confirmed statement.

    Rows: id, first_seen, last_seen, carried.
    """
    ids = current.select("id").distinct()
    prev = previous.where(~F.col("external")).groupBy("id").agg(F.min("first_seen").alias("prev_first"))
    ts = F.lit(as_of).cast("timestamp")
    return ids.join(prev, "id", "left").select(
        "id",
        F.coalesce("prev_first", ts).alias("first_seen"),
        ts.alias("last_seen"),
        F.col("prev_first").isNotNull().alias("carried"),
    )


def count_carried(stamped: DataFrame) -> Output:
    """Stamped statements, with the numbers of new and of carried ones as notes for the run log."""
    numbers = stamped.groupBy("carried").count()
    return Output(stamped, issues_frame(numbers, "info", "Statements stamped", None, carried=F.col("carried"), statements=F.col("count")))


def entity_content(rel: DataFrame, exclude_props=()) -> DataFrame:
    """(key, schemata, props, digest) per entity of one release.

    props are the sorted distinct 'prop:value' strings (prop 'id' and ``exclude_props``
    left out); digest is a SHA-1 over schemata and props.
    """
    st = with_key(rel)
    keep = (F.col("prop") != "id") & ~F.col("prop").isin(*exclude_props) if exclude_props else F.col("prop") != "id"
    pv = F.when(keep, F.concat_ws(":", F.col("prop"), F.col("value")))
    agg = st.groupBy("key").agg(sorted_set("schema").alias("schemata"), sorted_set(pv).alias("props"))
    digest = F.sha1(F.to_json(F.struct("schemata", "props")).cast("binary"))
    return agg.withColumn("digest", digest)


def empty_digest() -> Column:
    """Digest of an entity with no content items."""
    return F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("h"))


def entity_digest(rel: DataFrame, exclude_props=(), with_schema: bool = True) -> DataFrame:
    """(key, digest) per entity: count and sum of 64-bit hashes of its distinct content items.

    Items are 'schema' markers (optional) and 'prop:value' strings (prop 'id' and
    ``exclude_props`` left out).  The digest does not depend on order and is built by
    partial aggregation, so no entity's content is ever gathered into one array.
    """
    st = with_key(rel)
    keep = (F.col("prop") != "id") & ~F.col("prop").isin(*exclude_props) if exclude_props else F.col("prop") != "id"
    prop_item = F.when(keep, F.concat(F.lit("p\u0001"), F.concat_ws(":", F.col("prop"), F.col("value"))))
    parts = [prop_item]
    if with_schema:
        parts.append(F.concat(F.lit("s\u0001"), F.col("schema")))
    items = st.select("key", F.explode(F.array(*parts)).alias("item")).where(F.col("item").isNotNull()).distinct()
    return items.groupBy("key").agg(
        F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("item").cast("decimal(38,0)")).alias("h")).alias("digest")
    )


def entity_keys(rel: DataFrame) -> DataFrame:
    return with_key(rel).select("key").distinct()


def publish_delta(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """ADD, MOD and DEL records between two releases.  Rows: entity_id, op, schemata, props.

    Releases are compared by content digests; the content arrays are built only for
    the entities that are added or modified.
    """
    if previous is None:
        cur = entity_content(current)
        return cur.select(F.col("key").alias("entity_id"), F.lit("ADD").alias("op"), "schemata", "props")
    cur = entity_digest(current)
    prev = entity_digest(previous).withColumnRenamed("digest", "prev_digest")
    j = cur.join(prev, "key", "full")
    op = (
        F.when(F.col("prev_digest").isNull(), F.lit("ADD"))
        .when(F.col("digest").isNull(), F.lit("DEL"))
        .when(F.col("digest") != F.col("prev_digest"), F.lit("MOD"))
    )
    changes = j.select("key", op.alias("op")).where(F.col("op").isNotNull())
    shown = changes.where(F.col("op") != "DEL").select("key")
    content = entity_content(with_key(current).join(shown, "key", "left_semi").drop("key")).select("key", "schemata", "props")
    return changes.join(content, "key", "left").select(F.col("key").alias("entity_id"), "op", "schemata", "props")


def listing_history(st: DataFrame, mapping: DataFrame) -> DataFrame:
    """Unbroken runs of releases in which a source listed a party, merged duplicates being one party.

    A source lists a party if it gives it a risk topic.  Only releases that hold the source count, so a
    missing delivery ends no listing.  Rows: entity_id, dataset, listed_in, delisted_in (the source's next release
    after the run; null if it still lists the party), topics.
    """
    st = st.where(~F.col("external"))
    order = Window.partitionBy("dataset").orderBy("version")
    deliveries = st.select("dataset", "version").distinct().select("dataset", "version", F.row_number().over(order).alias("n"), F.lead("version").over(order).alias("next"))
    listed = st.where((F.col("prop") == "topics") & F.col("value").isin(*RISK_TOPICS)).select("entity_id", "dataset", "version", "value").distinct()
    listed = canonical_of(listed, mapping, "entity_id", "party").groupBy("party", "dataset", "version").agg(F.collect_set("value").alias("topics"))
    listed = listed.join(deliveries, ["dataset", "version"])
    run = F.col("n") - F.row_number().over(Window.partitionBy("party", "dataset").orderBy("n"))
    runs = listed.withColumn("run", run).groupBy("party", "dataset", "run").agg(
        F.min("version").alias("listed_in"), F.max_by("next", "n").alias("delisted_in"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("topics")))).alias("topics")
    )
    return runs.select(F.col("party").alias("entity_id"), "dataset", "listed_in", "delisted_in", "topics")


# Reference SQL (DuckDB dialect) for listing_history.
LISTING_HISTORY_SQL = (
    CLUSTERS_SQL
    + """,
st AS (SELECT * FROM statements WHERE NOT external),
deliveries AS (
    SELECT dataset, version, row_number() OVER w AS n, lead(version) OVER w AS next
    FROM (SELECT DISTINCT dataset, version FROM st) WINDOW w AS (PARTITION BY dataset ORDER BY version)
),
listed AS (
    SELECT DISTINCT coalesce(m.canonical_id, st.entity_id) AS party, dataset, version, value
    FROM st LEFT JOIN mapping m ON m.entity_id = st.entity_id
    WHERE prop = 'topics' AND value IN ("""
    + ", ".join(f"'{t}'" for t in RISK_TOPICS)
    + """)
),
runs AS (
    SELECT party, dataset, version, value, next, n, n - dense_rank() OVER (PARTITION BY party, dataset ORDER BY n) AS run
    FROM listed JOIN deliveries USING (dataset, version)
)
SELECT party AS entity_id, dataset, min(version) AS listed_in, first(next ORDER BY n DESC) AS delisted_in, list_sort(list_distinct(list(value))) AS topics
FROM runs GROUP BY party, dataset, run
"""
)


def merge_aware_delta(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Change feed ignoring volatile properties and reporting merges through the survivor.

    A previous-only ID that is now a referent of a current entity is merged away: it
    gives no row, and its survivor is MOD with the merged IDs.  Rows: entity_id, op, merged.
    """
    cur = entity_digest(current, VOLATILE_PROPS)
    prev = entity_digest(previous, VOLATILE_PROPS).withColumnRenamed("digest", "prev_digest")
    j = cur.join(prev, "key", "full")
    refs = with_key(current).select(F.col("key").alias("survivor"), F.col("entity_id").alias("key")).distinct()
    prev_only = j.where(F.col("digest").isNull()).select("key")
    merged = prev_only.join(refs, "key").groupBy("survivor").agg(sorted_set("key").alias("merged"))
    merged_ids = prev_only.join(refs, "key", "left_semi").withColumn("gone", F.lit(True))
    x = j.join(merged.withColumnRenamed("survivor", "key"), "key", "left").join(merged_ids, "key", "left")
    op = (
        F.when(F.col("gone"), F.lit(None))
        .when(F.col("merged").isNotNull() & F.col("digest").isNotNull(), F.lit("MOD"))
        .when(F.col("prev_digest").isNull(), F.lit("ADD"))
        .when(F.col("digest").isNull(), F.lit("DEL"))
        .when(F.col("digest") != F.col("prev_digest"), F.lit("MOD"))
    )
    return x.select(
        F.col("key").alias("entity_id"),
        op.alias("op"),
        F.coalesce("merged", F.array().cast("array<string>")).alias("merged"),
    ).where(F.col("op").isNotNull())


def target_delta(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Change feed of risk targets, with previous targets re-keyed through referents.

    Rows: entity_id, op (ADD, DEL, MERGED, MOD).
    """
    cur_t = select_targets(current).select(F.col("entity_id").alias("key"))
    prev_t = select_targets(previous).select(F.col("entity_id").alias("pid"))
    refs = with_key(current).select(F.col("entity_id").alias("pid"), F.col("key").alias("via_ref")).distinct()
    keys = with_key(current).select(F.col("key").alias("pid")).distinct().withColumn("via_key", F.col("pid"))
    rekeyed = (
        prev_t.join(refs.groupBy("pid").agg(F.min("via_ref").alias("via_ref")), "pid", "left")
        .join(keys, "pid", "left")
        .select("pid", F.coalesce("via_ref", "via_key", "pid").alias("key"))
    )
    content_cur = entity_keys(current).join(entity_digest(current, with_schema=False), "key", "left").select(
        "key", F.coalesce("digest", empty_digest()).alias("c_cur")
    )
    content_prev = entity_keys(previous).join(entity_digest(previous, with_schema=False), "key", "left").select(
        F.col("key").alias("pid"), F.coalesce("digest", empty_digest()).alias("c_prev")
    )
    grouped = (
        rekeyed.join(content_prev, "pid", "left")
        .groupBy("key")
        .agg(F.collect_list(F.struct("pid", "c_prev")).alias("prevs"))
    )
    x = cur_t.withColumn("is_cur", F.lit(True)).join(grouped, "key", "full").join(content_cur, "key", "left")
    n = F.size(F.coalesce("prevs", F.array()))
    first = F.col("prevs")[0]
    op = (
        F.when(F.col("is_cur").isNotNull() & (F.col("prevs").isNull()), F.lit("ADD"))
        .when(F.col("is_cur").isNull(), F.lit("DEL"))
        .when((n >= 2) | (first["pid"] != F.col("key")), F.lit("MERGED"))
        .when(~first["c_prev"].eqNullSafe(F.col("c_cur")), F.lit("MOD"))
    )
    return x.select(F.col("key").alias("entity_id"), op.alias("op")).where(F.col("op").isNotNull())


def diff_runs(a: DataFrame, b: DataFrame, with_external: bool) -> DataFrame:
    """Entities whose (ID, content) is only in release A or only in release B.

    Rows: with_external, entity_id, side.
    """
    if not with_external:
        a, b = a.where(~F.col("external")), b.where(~F.col("external"))
    ca = entity_digest(a).withColumn("in_a", F.lit(True))
    cb = entity_digest(b).withColumn("in_b", F.lit(True))
    j = ca.join(cb, ["key", "digest"], "full")
    side = F.when(F.col("in_b").isNull(), F.lit("a_only")).when(F.col("in_a").isNull(), F.lit("b_only"))
    return (
        j.select(F.lit(with_external).alias("with_external"), F.col("key").alias("entity_id"), side.alias("side"))
        .where(F.col("side").isNotNull())
        .distinct()
    )


def dedupe_snapshot(records: DataFrame) -> DataFrame:
    """One register record per company and dump: the earliest incorporation date wins.

    Rows keep every record column.
    """
    inc = F.col("legal_entity.incorporation_date")
    name = F.col("legal_entity.name")
    order = F.struct(inc.isNull().alias("a"), inc.alias("b"), name.isNull().alias("c"), name.alias("d"))
    best = records.groupBy("id", "snapshot_date").agg(F.min_by(F.struct(*records.columns), order).alias("r"))
    return best.select("r.*")


def snapshot_summary(deduped: DataFrame) -> DataFrame:
    return deduped.select(
        "id",
        "snapshot_date",
        F.col("legal_entity.incorporation_date").alias("incorporation_date"),
        F.col("legal_entity.name").alias("name"),
        F.coalesce(F.size("ownerships"), F.lit(0)).cast("int").alias("owners"),
        F.coalesce(F.size("directorships"), F.lit(0)).cast("int").alias("directors"),
    )


def register_links(deduped: DataFrame) -> DataFrame:
    """(company_id, snapshot_date, link_id, kind, party_id, role, start_date, end_date) for every link."""
    own = deduped.select("id", "snapshot_date", F.explode("ownerships").alias("l")).select(
        F.col("id").alias("company_id"),
        "snapshot_date",
        F.col("l.id").alias("link_id"),
        F.lit("ownership").alias("kind"),
        F.coalesce(F.col("l.owner.person.id"), F.col("l.owner.legal_entity.id")).alias("party_id"),
        F.lit(None).cast("string").alias("role"),
        F.col("l.start_date").alias("start_date"),
        F.col("l.end_date").alias("end_date"),
    )
    dirs = deduped.select("id", "snapshot_date", F.explode("directorships").alias("l")).select(
        F.col("id").alias("company_id"),
        "snapshot_date",
        F.col("l.id").alias("link_id"),
        F.lit("directorship").alias("kind"),
        F.col("l.director.id").alias("party_id"),
        F.col("l.role").alias("role"),
        F.col("l.start_date").alias("start_date"),
        F.col("l.end_date").alias("end_date"),
    )
    return own.unionByName(dirs)


def fold_snapshots(records: DataFrame) -> DataFrame:
    """Fold all dumps into each company's links with end dates for vanished links.

    A company missing from a dump is unchanged there.  A link last seen before the
    company's latest dump ends the day before the company's next dump (for a
    director, the day before a same-role successor's start when that is known),
    unless it carries its own end date.  Rows: company_id, link_id, kind, party_id,
    role, start_date, end_date, last_seen.
    """
    deduped = dedupe_snapshot(records)
    links = register_links(deduped)
    dumps = deduped.groupBy(F.col("id").alias("company_id")).agg(
        F.array_sort(F.collect_set("snapshot_date")).alias("dumps")
    )
    latest = links.groupBy("company_id", "link_id").agg(
        F.max("snapshot_date").alias("last_seen"),
        F.max_by(F.struct("kind", "party_id", "role", "start_date", "end_date"), "snapshot_date").alias("r"),
    )
    x = latest.join(dumps, "company_id").select(
        "company_id",
        "link_id",
        "last_seen",
        "r.*",
        F.array_max("dumps").alias("latest_dump"),
        F.get(F.filter("dumps", lambda d: d > F.col("last_seen")), 0).alias("next_dump"),
    )
    succ = links.where(F.col("kind") == "directorship").select(
        "company_id", F.col("snapshot_date").alias("next_dump"), "role", F.col("start_date").alias("succ_start")
    )
    x = x.join(succ, ["company_id", "next_dump", "role"], "left")
    later = F.when(F.col("succ_start") > F.col("last_seen"), F.col("succ_start"))
    x = x.groupBy(*[c for c in x.columns if c != "succ_start"]).agg(F.min(later).alias("succ_start"))
    end = F.when(F.col("last_seen") == F.col("latest_dump"), F.col("end_date")).otherwise(
        F.coalesce(
            F.col("end_date"),
            F.when(F.col("kind") == "directorship", F.date_sub("succ_start", 1)),
            F.date_sub("next_dump", 1),
        )
    )
    return x.select(
        "company_id", "link_id", "kind", "party_id", "role", "start_date", end.alias("end_date"), "last_seen"
    )


def sync_position_state(rel: DataFrame, positions: DataFrame) -> DataFrame:
    """Merge positions seen in a release into the curated positions table.

    Curated is_pep and topics win when is_pep is decided; deleted rows are not revived.
    Rows: entity_id, caption, countries, is_pep, topics, status.
    """
    seen = (
        rel.where(F.col("schema") == "Position")
        .groupBy("entity_id")
        .agg(
            F.min(F.when(F.col("prop") == "name", F.col("value"))).alias("s_caption"),
            sorted_set(F.when(F.col("prop") == "country", F.col("value"))).alias("s_countries"),
            sorted_set(F.when(F.col("prop") == "topics", F.col("value"))).alias("s_topics"),
        )
        .withColumn("seen", F.lit(True))
    )
    live = positions.where(F.col("deleted_at").isNull())
    cur = live.groupBy("entity_id").agg(
        F.max_by(F.struct("caption", "countries", "is_pep", "topics"), F.struct("created_at", "id")).alias("c")
    ).select("entity_id", F.col("c.caption").alias("c_caption"), F.col("c.countries").alias("c_countries"),
             F.col("c.is_pep").alias("c_is_pep"), F.col("c.topics").alias("c_topics"), F.lit(True).alias("curated"))
    j = seen.join(cur, "entity_id", "full")
    decided = F.col("curated").isNotNull() & F.col("c_is_pep").isNotNull()
    status = F.when(F.col("curated").isNull(), F.lit("new")).when(F.col("seen").isNull(), F.lit("unseen")).otherwise(
        F.lit("updated")
    )
    return j.select(
        "entity_id",
        F.when(F.col("seen").isNotNull(), F.col("s_caption")).otherwise(F.col("c_caption")).alias("caption"),
        F.when(F.col("seen").isNotNull(), F.col("s_countries")).otherwise(F.col("c_countries")).alias("countries"),
        F.when(decided, F.col("c_is_pep")).alias("is_pep"),
        F.when(decided, F.col("c_topics"))
        .when(F.col("seen").isNotNull(), F.col("s_topics"))
        .otherwise(F.col("c_topics"))
        .alias("topics"),
        status.alias("status"),
    )


def pending_reviews(reviews: DataFrame) -> DataFrame:
    """Live unaccepted reviews seen in the latest crawl version, per dataset.

    Rows: dataset, pending, oldest.
    """
    version = reviews.agg(F.max("last_seen_version").alias("v"))
    live = reviews.where(F.col("deleted_at").isNull() & ~F.col("accepted"))
    cur = live.join(F.broadcast(version), F.col("last_seen_version") == F.col("v"), "left_semi")
    return cur.groupBy("dataset").agg(F.count("*").alias("pending"), F.min("modified_at").alias("oldest"))


def within_limits(pending: DataFrame, limits: dict[str, int]) -> DataFrame:
    """``pending`` as it is, unless a dataset has more open reviews than its limit: that raises ValueError."""
    if limits:
        allowed = pending.sparkSession.createDataFrame(list(limits.items()), "dataset string, most long")
        over = pending.join(allowed, "dataset").where("pending > most").orderBy("dataset").select("dataset", "pending", "most").collect()
        if over:
            raise ValueError("Too many open reviews: " + ", ".join(f"{r.dataset} has {r.pending}, limit {r.most}" for r in over))
    return pending


def file_digests(files: DataFrame) -> DataFrame:
    """(file_id, path, fetched_at, bytes_sha1, text_sha1): content reduced to digests before any shuffle.

    Text is decoded as UTF-8 (invalid bytes become U+FFFD), lower-cased and stripped of
    all white space.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    norm = F.regexp_replace(F.lower(text), r"(?U)\s+", "")
    return files.select(
        "file_id",
        "path",
        "fetched_at",
        F.sha1("content").alias("bytes_sha1"),
        F.sha1(norm.cast("binary")).alias("text_sha1"),
    )


def detect_drift(files: DataFrame) -> DataFrame:
    """For each re-fetch, whether its bytes and its text changed since the latest earlier fetch.

    Rows: file_id, previous_file_id, path, bytes_changed, text_changed.
    """
    return drift_from_digests(file_digests(files))


def with_previous(df: DataFrame, group: str, chunk: Column, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``p``: a struct of the ``carry`` columns of the previous row of the same group.

    Rows are ordered by ``order`` inside chunks of the group (``chunk`` must grow with
    the order), so a group with a huge number of rows is spread over many window
    partitions; the first row of a chunk takes the last row of the group's previous
    chunk from a per-chunk summary (one small row per chunk).
    """
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(group, "_chunk").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(F.struct(*carry)).over(w))
    last = d.groupBy(group, "_chunk").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    last = last.select(group, "_chunk", F.lag("_last").over(Window.partitionBy(group).orderBy("_chunk")).alias("_before"))
    d = d.join(last, [group, "_chunk"])
    return d.withColumn("p", F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_lag"))).drop(
        "_chunk", "_rn", "_lag", "_before"
    )


def drift_from_digests(d: DataFrame) -> DataFrame:
    """detect_drift over precomputed file digests (fetches of one path chunked by day)."""
    day = F.floor(F.unix_seconds("fetched_at") / F.lit(86400))
    # Of fetches at the same time, the one with the greatest ID stands for that time.
    times = d.groupBy("path", "fetched_at").agg(F.max(F.struct("file_id", "bytes_sha1", "text_sha1")).alias("f"))
    times = with_previous(times, "path", day, ["fetched_at"], ["f"]).where(F.col("p").isNotNull())
    x = d.join(times.select("path", "fetched_at", F.col("p.f").alias("p")), ["path", "fetched_at"])
    return x.select(
        "file_id",
        F.col("p.file_id").alias("previous_file_id"),
        "path",
        (F.col("bytes_sha1") != F.col("p.bytes_sha1")).alias("bytes_changed"),
        (F.col("text_sha1") != F.col("p.text_sha1")).alias("text_changed"),
    )


# Reference SQL (DuckDB dialect) for pending_reviews.
PENDING_REVIEWS_SQL = """
SELECT dataset, count(*) AS pending, min(modified_at) AS oldest FROM reviews
WHERE deleted_at IS NULL AND NOT accepted AND last_seen_version = (SELECT max(last_seen_version) FROM reviews)
GROUP BY dataset
"""

# Reference SQL (DuckDB dialect) for carry_first_seen at the run time 2025-05-26 06:00 UTC.
CARRY_FIRST_SEEN_SQL = """
WITH vs AS (SELECT DISTINCT version FROM statements),
cv AS (SELECT max(version) AS v FROM vs),
pv AS (SELECT max(version) AS v FROM vs WHERE version < (SELECT v FROM cv)),
ids AS (SELECT DISTINCT id FROM statements WHERE version = (SELECT v FROM cv)),
p AS (SELECT id, min(first_seen) AS fs FROM statements WHERE version = (SELECT v FROM pv) AND NOT external GROUP BY id)
SELECT ids.id, coalesce(p.fs, TIMESTAMPTZ '2025-05-26 06:00:00+00') AS first_seen,
       TIMESTAMPTZ '2025-05-26 06:00:00+00' AS last_seen, p.fs IS NOT NULL AS carried
FROM ids LEFT JOIN p USING (id)
"""

# Reference SQL (DuckDB dialect) for dedupe_snapshot.
DEDUPE_SNAPSHOT_SQL = """
SELECT id, snapshot_date, incorporation_date, name, owners, directors FROM (
    SELECT id, snapshot_date, legal_entity.incorporation_date AS incorporation_date, legal_entity.name AS name,
           CAST(coalesce(len(ownerships), 0) AS INTEGER) AS owners,
           CAST(coalesce(len(directorships), 0) AS INTEGER) AS directors,
           row_number() OVER (PARTITION BY id, snapshot_date
                              ORDER BY legal_entity.incorporation_date NULLS LAST, legal_entity.name NULLS LAST) AS rn
    FROM registry_records
) WHERE rn = 1
"""

# Reference SQL (DuckDB dialect) for publish_delta.
PUBLISH_DELTA_SQL = """
WITH vs AS (SELECT DISTINCT version FROM statements),
cv AS (SELECT max(version) AS v FROM vs),
pv AS (SELECT max(version) AS v FROM vs WHERE version < (SELECT v FROM cv)),
cur AS (
    SELECT coalesce(canonical_id, entity_id) AS key, list_sort(list_distinct(list(schema))) AS schemata,
           coalesce(list_sort(list_distinct(list(prop || ':' || value) FILTER (WHERE prop <> 'id'))), []) AS props
    FROM statements WHERE version = (SELECT v FROM cv) AND NOT external GROUP BY 1
),
prev AS (
    SELECT coalesce(canonical_id, entity_id) AS key, list_sort(list_distinct(list(schema))) AS schemata,
           coalesce(list_sort(list_distinct(list(prop || ':' || value) FILTER (WHERE prop <> 'id'))), []) AS props
    FROM statements WHERE version = (SELECT v FROM pv) AND NOT external GROUP BY 1
)
SELECT coalesce(c.key, p.key) AS entity_id,
       CASE WHEN p.key IS NULL THEN 'ADD' WHEN c.key IS NULL THEN 'DEL' ELSE 'MOD' END AS op,
       c.schemata, c.props
FROM cur c FULL OUTER JOIN prev p ON c.key = p.key
WHERE p.key IS NULL OR c.key IS NULL OR c.schemata <> p.schemata OR c.props <> p.props
"""

# Reference SQL (DuckDB dialect) for sync_position_state.
SYNC_POSITION_STATE_SQL = """
WITH rel AS (SELECT * FROM statements WHERE version = (SELECT max(version) FROM statements) AND NOT external),
seen AS (
    SELECT entity_id, min(value) FILTER (WHERE prop = 'name') AS s_caption,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'country'))), []) AS s_countries,
           coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'topics'))), []) AS s_topics
    FROM rel WHERE schema = 'Position' GROUP BY entity_id
),
cur AS (
    SELECT entity_id, arg_max({'caption': caption, 'countries': countries, 'is_pep': is_pep, 'topics': topics}, (created_at, id)) AS r
    FROM positions WHERE deleted_at IS NULL GROUP BY entity_id
)
SELECT coalesce(s.entity_id, c.entity_id) AS entity_id,
       CASE WHEN s.entity_id IS NOT NULL THEN s.s_caption ELSE c.r.caption END AS caption,
       CASE WHEN s.entity_id IS NOT NULL THEN s.s_countries ELSE c.r.countries END AS countries,
       CASE WHEN c.entity_id IS NOT NULL AND c.r.is_pep IS NOT NULL THEN c.r.is_pep END AS is_pep,
       CASE WHEN c.entity_id IS NOT NULL AND c.r.is_pep IS NOT NULL THEN c.r.topics
            WHEN s.entity_id IS NOT NULL THEN s.s_topics ELSE c.r.topics END AS topics,
       CASE WHEN c.entity_id IS NULL THEN 'new' WHEN s.entity_id IS NULL THEN 'unseen' ELSE 'updated' END AS status
FROM seen s FULL OUTER JOIN cur c ON s.entity_id = c.entity_id
"""

# Reference SQL (DuckDB dialect) for diff_runs between the middle and the greatest release.
DIFF_RUNS_SQL = """
WITH vs AS (SELECT DISTINCT version FROM statements),
bv AS (SELECT max(version) AS v FROM vs),
av AS (SELECT max(version) AS v FROM vs WHERE version < (SELECT v FROM bv)),
two AS (SELECT * FROM statements WHERE version = (SELECT v FROM av) OR version = (SELECT v FROM bv)),
base AS (
    SELECT true AS with_external, version, coalesce(canonical_id, entity_id) AS key, schema, prop, value FROM two
    UNION ALL
    SELECT false, version, coalesce(canonical_id, entity_id), schema, prop, value FROM two WHERE NOT external
),
c AS (
    SELECT with_external, version, key, list_sort(list_distinct(list(schema))) AS sch,
           coalesce(list_sort(list_distinct(list(prop || ':' || value) FILTER (WHERE prop <> 'id'))), []) AS props
    FROM base GROUP BY ALL
),
a AS (SELECT * FROM c WHERE version = (SELECT v FROM av)),
b AS (SELECT * FROM c WHERE version = (SELECT v FROM bv))
SELECT DISTINCT a.with_external, a.key AS entity_id, 'a_only' AS side FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.with_external = a.with_external AND b.key = a.key AND b.sch = a.sch AND b.props = a.props)
UNION
SELECT DISTINCT b.with_external, b.key, 'b_only' FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.with_external = b.with_external AND a.key = b.key AND a.sch = b.sch AND a.props = b.props)
"""

# Reference SQL (DuckDB dialect) for merge_aware_delta.
MERGE_AWARE_DELTA_SQL = """
WITH vs AS (SELECT DISTINCT version FROM statements),
cv AS (SELECT max(version) AS v FROM vs),
pv AS (SELECT max(version) AS v FROM vs WHERE version < (SELECT v FROM cv)),
cur AS (
    SELECT coalesce(canonical_id, entity_id) AS key, list_sort(list_distinct(list(schema))) AS sch,
           coalesce(list_sort(list_distinct(list(prop || ':' || value)
               FILTER (WHERE prop NOT IN ('id', 'topics', 'position', 'education', 'modifiedAt')))), []) AS props
    FROM statements WHERE version = (SELECT v FROM cv) AND NOT external GROUP BY 1
),
prev AS (
    SELECT coalesce(canonical_id, entity_id) AS key, list_sort(list_distinct(list(schema))) AS sch,
           coalesce(list_sort(list_distinct(list(prop || ':' || value)
               FILTER (WHERE prop NOT IN ('id', 'topics', 'position', 'education', 'modifiedAt')))), []) AS props
    FROM statements WHERE version = (SELECT v FROM pv) AND NOT external GROUP BY 1
),
refs AS (
    SELECT DISTINCT coalesce(canonical_id, entity_id) AS survivor, entity_id
    FROM statements WHERE version = (SELECT v FROM cv) AND NOT external
),
prev_only AS (SELECT key FROM prev WHERE key NOT IN (SELECT key FROM cur)),
merged AS (
    SELECT r.survivor AS key, list_sort(list_distinct(list(p.key))) AS merged
    FROM prev_only p JOIN refs r ON r.entity_id = p.key GROUP BY r.survivor
),
gone AS (SELECT key FROM prev_only WHERE key IN (SELECT entity_id FROM refs)),
allk AS (SELECT key FROM cur UNION SELECT key FROM prev),
ops AS (
    SELECT a.key AS entity_id,
           CASE WHEN c.key IS NOT NULL AND m.key IS NOT NULL THEN 'MOD'
                WHEN p.key IS NULL THEN 'ADD'
                WHEN c.key IS NULL THEN 'DEL'
                WHEN c.sch <> p.sch OR c.props <> p.props THEN 'MOD' END AS op,
           coalesce(m.merged, []) AS merged
    FROM allk a LEFT JOIN cur c USING (key) LEFT JOIN prev p USING (key) LEFT JOIN merged m USING (key)
    WHERE a.key NOT IN (SELECT key FROM gone)
)
SELECT * FROM ops WHERE op IS NOT NULL
"""

# Reference SQL (DuckDB dialect) for target_delta.
TARGET_DELTA_SQL = """
WITH vs AS (SELECT DISTINCT version FROM statements),
cv AS (SELECT max(version) AS v FROM vs),
pv AS (SELECT max(version) AS v FROM vs WHERE version < (SELECT v FROM cv)),
cur AS (SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements WHERE version = (SELECT v FROM cv) AND NOT external),
prev AS (SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements WHERE version = (SELECT v FROM pv) AND NOT external),
cur_t AS (
    SELECT key FROM cur GROUP BY key
    HAVING bool_or(schema IN ('LegalEntity', 'Person', 'Organization', 'Company'))
       AND bool_or(prop = 'topics' AND value IN ('sanction', 'sanction.linked', 'debarment', 'export.control', 'crime',
           'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))
),
prev_t AS (
    SELECT key AS pid FROM prev GROUP BY key
    HAVING bool_or(schema IN ('LegalEntity', 'Person', 'Organization', 'Company'))
       AND bool_or(prop = 'topics' AND value IN ('sanction', 'sanction.linked', 'debarment', 'export.control', 'crime',
           'crime.fin', 'poi', 'role.pep', 'role.rca', 'corp.disqual', 'role.oligarch'))
),
refs AS (SELECT entity_id AS pid, min(key) AS via_ref FROM cur GROUP BY entity_id),
keys AS (SELECT DISTINCT key FROM cur),
rekeyed AS (
    SELECT p.pid, coalesce(r.via_ref, k.key, p.pid) AS key
    FROM prev_t p LEFT JOIN refs r ON r.pid = p.pid LEFT JOIN keys k ON k.key = p.pid
),
ccur AS (SELECT key, coalesce(list_sort(list_distinct(list(prop || ':' || value) FILTER (WHERE prop <> 'id'))), []) AS c FROM cur GROUP BY key),
cprev AS (SELECT key AS pid, coalesce(list_sort(list_distinct(list(prop || ':' || value) FILTER (WHERE prop <> 'id'))), []) AS c FROM prev GROUP BY key),
g AS (SELECT key, count(*) AS n, min(pid) AS pid1 FROM rekeyed GROUP BY key),
x AS (
    SELECT coalesce(ct.key, g.key) AS key, ct.key IS NOT NULL AS is_cur, g.n, g.pid1
    FROM cur_t ct FULL OUTER JOIN g ON g.key = ct.key
),
ops AS (
    SELECT x.key AS entity_id, CASE
        WHEN x.is_cur AND x.n IS NULL THEN 'ADD'
        WHEN NOT x.is_cur THEN 'DEL'
        WHEN x.n >= 2 OR x.pid1 <> x.key THEN 'MERGED'
        WHEN coalesce(cp.c, []) <> coalesce(cc.c, []) THEN 'MOD' END AS op
    FROM x LEFT JOIN ccur cc ON cc.key = x.key LEFT JOIN cprev cp ON cp.pid = x.pid1
)
SELECT * FROM ops WHERE op IS NOT NULL
"""
