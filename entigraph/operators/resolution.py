"""Entity resolution: blocking, candidate pairs, merge proposals and cluster audits.

Blocking turns each matchable entity into weighted tokens.  Frequent tokens are
stopped per field, so no block is a hub; the remaining shared tokens pair entities
through an equi-join on the token, and pair scores are summed with a map-side
partial aggregate before the pair shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lattice
from ..runtime import cut_lineage, stored
from .clusters import CLUSTERS_SQL as CLUSTERS_CTE
from .clusters import QID, cluster_members, counting_judgements
from .entities import with_key

# Boost of each blocking field, and the share (percent) of its most frequent tokens stopped.
FIELD_BOOST = {"np": 5.0, "i": 10.0}
FIELD_STOP_PCT = {"np": 1.0, "i": 0.0}
#: Letters counted together when names are compared; frequent ones are in different groups.
LETTER_GROUPS = ["aqz", "ebx", "ijy", "ofw", "nvp", "rgk", "sch", "tmd", "lu "]


def matchable_entities(rel: DataFrame, key: str = "key") -> DataFrame:
    """(key, schema) of entities whose common schema is matchable (conflicts skipped)."""
    st = rel.withColumn("key", F.col(key)) if key != "key" else with_key(rel)
    sch = st.groupBy("key").agg(lattice.common_schema(F.collect_set("schema")).alias("schema"))
    return sch.where(F.col("schema").isin(*lattice.MATCHABLE))


def entity_tokens(rel: DataFrame, key: str = "key") -> DataFrame:
    """Blocking tokens once per entity: (key, field, token).

    np: pieces of 3 to 30 characters of the lower-cased name values split on
    characters other than letters and digits.  i: lower-cased identifier values
    without white space.
    """
    st = rel.withColumn("key", F.col(key)) if key != "key" else with_key(rel)
    names = st.where(F.col("prop") == "name").select(
        "key", F.explode(F.split(F.lower("value"), r"[^\p{L}\p{N}]+")).alias("piece")
    )
    np_tok = names.where(F.length("piece").between(3, 30)).select(
        "key", F.lit("np").alias("field"), F.concat(F.lit("np:"), "piece").alias("token")
    )
    ids = st.where(F.col("prop_type") == "identifier").select(
        "key",
        F.lit("i").alias("field"),
        F.concat(F.lit("i:"), F.regexp_replace(F.lower("value"), r"(?U)\s+", "")).alias("token"),
    )
    return np_tok.unionByName(ids).distinct()


def stopwords(tokens: DataFrame, pct: dict[str, float] = FIELD_STOP_PCT) -> DataFrame:
    """Per field, the floor(d x pct / 100) tokens held by most entities (ties: least token).

    The cut is found on the small histogram of token frequencies, so no single task
    ranks a whole field: tokens above the threshold count are all stopped, and only
    the ties at the threshold are ordered by token.  Rows: field, token.
    """
    spark = tokens.sparkSession
    freq = tokens.groupBy("field", "token").agg(F.count("*").alias("n"))
    hist = freq.groupBy("field", "n").agg(F.count("*").alias("tokens")).collect()
    parts = []
    for field, p in pct.items():
        rows = sorted(((r["n"], r["tokens"]) for r in hist if r["field"] == field), reverse=True)
        d = sum(t for _, t in rows)
        k = int(d * p // 100)
        if k <= 0:
            continue
        taken, threshold, rest = 0, None, 0
        for n, t in rows:
            if taken + t >= k:
                threshold, rest = n, k - taken
                break
            taken += t
        f = freq.where(F.col("field") == field)
        above = f.where(F.col("n") > threshold).select("field", "token")
        ties = least_tokens(f.where(F.col("n") == threshold).select("token"), rest).withColumn("field", F.lit(field))
        parts.append(above.unionByName(ties.select("field", "token")))
    if not parts:
        return spark.createDataFrame([], "field string, token string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def least_tokens(tokens: DataFrame, n: int) -> DataFrame:
    """The ``n`` least values of column ``token``; each task keeps its own least ones, so none sorts them all."""
    return tokens.select("token").orderBy("token").limit(n)


def term_weights(tokens: DataFrame, stop: DataFrame, boost: dict[str, float] = FIELD_BOOST) -> DataFrame:
    """Kept tokens with weight = boost / kept tokens of that entity in that field.

    Rows: key, field, token, weight.
    """
    kept = tokens.join(stop, ["field", "token"], "left_anti")
    per = kept.groupBy("key", "field").agg(F.count("*").alias("len"))
    b = None
    for f, v in boost.items():
        b = F.when(F.col("field") == f, F.lit(v)) if b is None else b.when(F.col("field") == f, F.lit(v))
    return kept.join(per, ["key", "field"]).select("key", "field", "token", (b / F.col("len")).alias("weight"))


def weighted_tokens(rel: DataFrame, keys: DataFrame | None = None, key: str = "key") -> DataFrame:
    """Kept blocking tokens of matchable entities with their weights.

    The token table (far smaller than the statements) is checkpointed once; the
    stopword histogram and the weights are derived from that copy.
    Rows: key, field, token, weight, schema.
    """
    ents = matchable_entities(rel, key)
    if keys is not None:
        ents = ents.join(keys, "key", "left_semi")
    toks = cut_lineage(entity_tokens(rel, key).join(ents, "key"))
    w = term_weights(toks.select("key", "field", "token"), stopwords(toks.select("key", "field", "token")))
    return w.join(toks.select("key", "field", "token", "schema"), ["key", "field", "token"])


def _best_pairs(pairs: DataFrame, judged: DataFrame | None, limit: int) -> DataFrame:
    if judged is not None:
        pairs = pairs.join(judged, ["left_id", "right_id"], "left_anti")
    return pairs.orderBy(F.col("score").desc(), "left_id", "right_id").limit(limit)


def _block_join(tokens: DataFrame, *columns: str) -> DataFrame:
    """Pairs of compatible entities with a common token: left_id, right_id and both sides' ``columns`` as l_..., r_..."""
    sides = [
        tokens.select(F.col("key").alias(f"{name}_id"), "token", F.col("schema").alias(f"{name[0]}_schema"), *[F.col(c).alias(f"{name[0]}_{c}") for c in columns])
        for name in ("left", "right")
    ]
    return sides[0].join(sides[1], "token").where((F.col("left_id") > F.col("right_id")) & lattice.compatible(F.col("l_schema"), F.col("r_schema")))


def _first_blocks(tokens: DataFrame, most: int) -> int | None:
    """The token frequency at which blocks, taken from the smallest on, make more than ``most`` pairs; None if all make fewer."""
    made = 0
    for held, n in sorted(tokens.groupBy("held", "token").count().groupBy("held").count().collect()):
        made += n * held * (held - 1) // 2
        if made > most:
            return held
    return None


def pairs_above(tokens: DataFrame, least: float) -> DataFrame:
    """All pairs with a score of at least ``least``, without building hopeless ones.

    ``tokens``: key, field, token, schema, held (entities with the token).  The tokens of each entity are
    put in order, rarest first.  If the first token that a pair shares comes late in one side's order,
    that side has too few tokens left for the score; so only tokens early enough on both sides make
    pairs.  Entities with very different numbers of tokens cannot score high either.
    Rows: left_id, right_id, score.
    """
    least -= 1e-6
    fields = list(FIELD_BOOST)
    later = Window.partitionBy("key").orderBy(F.desc("held"), F.desc("token")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.lit(0.0)
    for f in fields:
        own = F.count_if(F.col("field") == f)
        tokens = tokens.withColumn(f"n_{f}", own.over(Window.partitionBy("key"))).withColumn(f"left_{f}", own.over(later))
        reach += F.when(F.col(f"left_{f}") > 0, FIELD_BOOST[f] * (1 + F.col(f"left_{f}") / F.col(f"n_{f}"))).otherwise(0.0)
    early = tokens.where(reach >= least)
    most = F.lit(0.0)
    for f in fields:
        low, high = F.least(f"l_n_{f}", f"r_n_{f}"), F.greatest(f"l_n_{f}", f"r_n_{f}")
        most += F.when(low > 0, FIELD_BOOST[f] * (1 + low / high)).otherwise(0.0)
    pairs = _block_join(early, *[f"n_{f}" for f in fields]).where(most >= least).select("left_id", "right_id").distinct()
    sets = tokens.groupBy("key").agg(*[F.collect_list(F.when(F.col("field") == f, F.col("token"))).alias(f) for f in fields])
    for side in ("left", "right"):
        pairs = pairs.join(sets.select(F.col("key").alias(f"{side}_id"), *[F.col(f).alias(f"{side}_{f}") for f in fields]), f"{side}_id")
    score = F.lit(0.0)
    for f in fields:
        shared = F.size(F.array_intersect(f"left_{f}", f"right_{f}"))
        score += F.when(shared > 0, shared * (FIELD_BOOST[f] / F.size(f"left_{f}") + FIELD_BOOST[f] / F.size(f"right_{f}"))).otherwise(0.0)
    return pairs.select("left_id", "right_id", F.round(score, 6).alias("score")).where(F.col("score") >= least)


def candidate_pairs(rel: DataFrame, limit: int = 10000, key: str = "key", judged: DataFrame | None = None, first: int = 100) -> DataFrame:
    """The best-scoring pairs of possibly duplicate entities, without those in ``judged`` (left_id, right_id).

    Pairs share a kept token, left > right, and have compatible schemata; score is the
    sum over shared tokens of both sides' weights.  The smallest blocks come first, up to about
    ``first`` pairs for each one wanted.  Their best scores are a bound that the pairs of
    larger blocks must reach.  Rows: left_id, right_id, score.
    """
    w = weighted_tokens(rel, key=key)
    w = stored(w.join(w.groupBy("token").agg(F.count("*").alias("held")), "token"), "weighted-tokens")
    common = _first_blocks(w, first * limit)
    rare = w if common is None else w.where(F.col("held") < common)
    pairs = _block_join(rare, "weight").groupBy("left_id", "right_id").agg(F.round(F.sum(F.col("l_weight") + F.col("r_weight")), 6).alias("score"))
    best = _best_pairs(pairs, judged, limit)
    if common is None:
        return best
    found, least = best.agg(F.count("*"), F.min("score")).first()
    return _best_pairs(pairs_above(w, least if found == limit else 0.0), judged, limit)


def match_candidates(rel: DataFrame, index_keys: DataFrame, subject_keys: DataFrame, k: int = 75) -> DataFrame:
    """Top-k index candidates per subject, scored by index-side token weights.

    ``index_keys`` and ``subject_keys`` are one-column frames ``key``.  Rows:
    subject_id, candidate_id, score, rank.
    """
    return probe_index(build_index(rel, index_keys), rel, subject_keys, k)


def build_index(rel: DataFrame, index_keys: DataFrame) -> DataFrame:
    """Weighted blocking index of the given entities.  Rows: candidate_id, token, weight, cs (schema)."""
    w = weighted_tokens(rel, index_keys)
    return w.select(F.col("key").alias("candidate_id"), "token", "weight", F.col("schema").alias("cs"))


def probe_index(idx: DataFrame, rel: DataFrame, subject_keys: DataFrame, k: int = 75) -> DataFrame:
    """Top-k index candidates for each subject entity of ``rel``, scored by index-side weights.

    Subject tokens that are stopped or absent in the index simply find no match.
    Rows: subject_id, candidate_id, score, rank.
    """
    sub_ents = matchable_entities(rel).join(subject_keys, "key", "left_semi")
    toks = entity_tokens(rel)
    subj = toks.join(sub_ents, "key").select(F.col("key").alias("subject_id"), "token", F.col("schema").alias("ss"))
    scored = (
        subj.join(idx, "token")
        .where((F.col("subject_id") != F.col("candidate_id")) & lattice.compatible(F.col("ss"), F.col("cs")))
        .groupBy("subject_id", "candidate_id")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("subject_id").orderBy(F.col("score").desc(), "candidate_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "subject_id", "candidate_id", "score", F.col("rank").cast("int")
    )


def merge_on_identifier(rel: DataFrame, j: DataFrame, prop: str = "registrationNumber") -> DataFrame:
    """Merge proposals for entities sharing an identifier value.

    Each holder other than the least key points at the least key, unless both are
    QIDs or the pair's counting judgement is negative.  Rows: source, target, judgement.
    """
    st = with_key(rel).where(F.col("prop") == prop).select("key", F.trim("value").alias("v")).distinct()
    least = st.groupBy("v").agg(F.min("key").alias("target"), F.count("*").alias("n")).where(F.col("n") >= 2)
    pairs = st.join(least, "v").where(F.col("key") != F.col("target")).select(F.col("key").alias("source"), "target")
    pairs = pairs.where(~(F.regexp_like("source", F.lit(QID)) & F.regexp_like("target", F.lit(QID)))).distinct()
    neg = counting_judgements(j).where(F.col("judgement") == "negative").select("a", "b")
    pairs = pairs.join(
        neg,
        (F.least("source", "target") == F.col("a")) & (F.greatest("source", "target") == F.col("b")),
        "left_anti",
    )
    return pairs.select("source", "target", F.lit("positive").alias("judgement"))


# Edge schemata, their end properties, whether they are directed, and the extra property.
EDGE_SIGNATURES = {
    "Ownership": ("owner", "asset", True, "percentage"),
    "Directorship": ("director", "organization", True, "role"),
    "Family": ("person", "relative", False, "relationship"),
    "UnknownLink": ("subject", "object", False, "role"),
}


def edge_records(rel: DataFrame, schemata=tuple(EDGE_SIGNATURES)) -> DataFrame:
    """One row per edge with exactly one value in each end.

    Rows: key, schema, src, dst (undirected edges ordered), starts, ends, extra.
    """
    st = with_key(rel)
    out = None
    for schema in schemata:
        a, b, directed, extra = EDGE_SIGNATURES[schema]
        e = (
            st.where(F.col("schema") == schema)
            .groupBy("key")
            .agg(
                F.collect_set(F.when(F.col("prop") == a, F.col("value"))).alias("a"),
                F.collect_set(F.when(F.col("prop") == b, F.col("value"))).alias("b"),
                F.array_sort(F.collect_set(F.when(F.col("prop") == "startDate", F.col("value")))).alias("starts"),
                F.array_sort(F.collect_set(F.when(F.col("prop") == "endDate", F.col("value")))).alias("ends"),
                F.array_sort(F.collect_set(F.when(F.col("prop") == extra, F.col("value")))).alias("extra"),
            )
            .where((F.size("a") == 1) & (F.size("b") == 1))
        )
        x, y = F.col("a")[0], F.col("b")[0]
        src = x if directed else F.least(x, y)
        dst = y if directed else F.greatest(x, y)
        part = e.select("key", F.lit(schema).alias("schema"), src.alias("src"), dst.alias("dst"), "starts", "ends", "extra")
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_edges(rel: DataFrame) -> DataFrame:
    """Positive judgements merging edges with equal signatures into the least key.

    Signature: schema, ends, sorted start dates, end dates and extra values.
    Rows: source, target, judgement.
    """
    e = edge_records(rel)
    sig = ["schema", "src", "dst", "starts", "ends", "extra"]
    least = e.groupBy(*sig).agg(F.min("key").alias("target"), F.count("*").alias("n")).where(F.col("n") >= 2)
    return (
        e.join(least, sig)
        .where(F.col("key") != F.col("target"))
        .select(F.col("key").alias("source"), "target", F.lit("positive").alias("judgement"))
    )


def merge_open_edges(rel: DataFrame) -> DataFrame:
    """Merge an open-ended edge with a closed one starting the same day between the same ends.

    Only ownerships and directorships (same role).  Rows: source (greater key),
    target (lesser key), judgement.
    """
    e = edge_records(rel, ("Ownership", "Directorship")).where(F.size("starts") == 1)
    e = e.withColumn("role", F.when(F.col("schema") == "Directorship", F.col("extra")))
    grp = ["schema", "src", "dst", "role", F.col("starts")[0].alias("start")]
    g = e.groupBy(*grp).agg(
        F.collect_set(F.struct("key", F.size("ends").alias("n_end"))).alias("members")
    )
    ok = (
        (F.size("members") == 2)
        & (F.size(F.filter("members", lambda m: m["n_end"] == 0)) == 1)
        & (F.size(F.filter("members", lambda m: m["n_end"] == 1)) == 1)
        & (F.size(F.array_distinct(F.transform("members", lambda m: m["key"]))) == 2)
    )
    keys = F.transform("members", lambda m: m["key"])
    return g.where(ok).select(
        F.array_max(keys).alias("source"), F.array_min(keys).alias("target"), F.lit("positive").alias("judgement")
    )


def explode_clusters(j: DataFrame, mapping: DataFrame, ids: list[str], deleted_at) -> DataFrame:
    """Retire every live judgement touching a member of the given clusters.  Rows: id, deleted_at."""
    members = cluster_members(mapping).where(F.col("canonical_id").isin(ids)).select("member")
    members = members.unionByName(j.sparkSession.createDataFrame([(i,) for i in ids], "member string")).distinct()
    live = j.where(F.col("deleted_at").isNull())
    hit = live.join(members, F.col("source") == F.col("member"), "left_semi").unionByName(
        live.join(members, F.col("target") == F.col("member"), "left_semi")
    )
    return hit.select("id").distinct().select("id", F.lit(deleted_at).cast("timestamp").alias("deleted_at"))


def prune_judgements(j: DataFrame, st: DataFrame) -> DataFrame:
    """Live judgements to retire: machine suggestions, and those about IDs no release uses.

    Rows: id, reason.
    """
    used = (
        st.select(F.col("entity_id").alias("u"))
        .unionByName(st.select(F.col("canonical_id").alias("u")))
        .where(F.col("u").isNotNull())
        .distinct()
    )
    live = j.where(F.col("deleted_at").isNull())
    s_used = live.join(used, F.col("source") == F.col("u"), "left_semi").select("id").withColumn("s_ok", F.lit(True))
    t_used = live.join(used, F.col("target") == F.col("u"), "left_semi").select("id").withColumn("t_ok", F.lit(True))
    x = live.join(s_used, "id", "left").join(t_used, "id", "left")
    src_ok = F.coalesce("s_ok", F.lit(False)) | F.col("source").startswith("NK-")
    tgt_ok = F.coalesce("t_ok", F.lit(False)) | F.col("target").startswith("NK-")
    reason = F.when(F.col("judgement") == "no_judgement", F.lit("suggestion")).when(~src_ok | ~tgt_ok, F.lit("unused"))
    return x.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def audit_clusters(mapping: DataFrame, release_rows: DataFrame) -> DataFrame:
    """Broken clusters: missing members, several QIDs, two members from one dataset.

    Rows: cluster_id, problem, detail.
    """
    members = cluster_members(mapping).select(F.col("canonical_id").alias("cluster_id"), "member")
    existing = release_rows.select(F.col("entity_id").alias("member")).distinct()
    missing = (
        members.where(~F.col("member").startswith("NK-"))
        .join(existing, "member", "left_anti")
        .select("cluster_id", F.lit("missing_member").alias("problem"), F.col("member").alias("detail"))
    )
    qids = (
        members.where(F.regexp_like("member", F.lit(QID)))
        .groupBy("cluster_id")
        .agg(F.array_sort(F.collect_set("member")).alias("q"))
        .where(F.size("q") >= 2)
        .select("cluster_id", F.lit("several_qids").alias("problem"), F.array_join("q", ",").alias("detail"))
    )
    in_ds = release_rows.select(F.col("entity_id").alias("member"), "dataset").distinct()
    same = (
        members.join(in_ds, "member")
        .groupBy("cluster_id", "dataset")
        .agg(F.count_distinct("member").alias("n"))
        .where(F.col("n") >= 2)
        .select("cluster_id", F.lit("same_dataset").alias("problem"), F.col("dataset").alias("detail"))
    )
    return missing.unionByName(qids).unionByName(same)


def superseded_rows(release_rows: DataFrame, mapping: DataFrame, provisional: str, official: DataFrame) -> DataFrame:
    """Provisional-list entities whose cluster also holds an entity from an official list.

    ``official`` is a one-column frame ``dataset``.  Rows: entity_id, canonical_id, official.
    """
    ents = release_rows.select("entity_id", "dataset").distinct()
    m = mapping.select(F.col("entity_id").alias("_m"), F.col("canonical_id").alias("_c"))
    ents = ents.join(m, F.col("entity_id") == F.col("_m"), "left").select(
        "entity_id", "dataset", F.coalesce("_c", "entity_id").alias("cluster")
    )
    prov = ents.where(F.col("dataset") == provisional).select("entity_id", "cluster").distinct()
    off = (
        ents.join(F.broadcast(official), "dataset", "left_semi")
        .where(F.col("dataset") != provisional)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_set("dataset")).alias("official"))
    )
    return prov.join(off, "cluster").select("entity_id", F.col("cluster").alias("canonical_id"), "official")


def _letter_groups(name) -> "F.Column":
    """How many characters of a name fall into each group of letters."""
    return F.array(*[F.length(name) - F.length(F.translate(name, letters, "")) for letters in LETTER_GROUPS])


def _least_edits(a, b) -> "F.Column":
    """A lower bound of the edit distance of two names from their letter groups: each edit changes a group by one at most."""
    more = F.aggregate(F.zip_with(a, b, lambda x, y: F.greatest(x - y, F.lit(0))), F.lit(0), lambda n, x: n + x)
    fewer = F.aggregate(F.zip_with(a, b, lambda x, y: F.greatest(y - x, F.lit(0))), F.lit(0), lambda n, x: n + x)
    return F.greatest(more, fewer)


def suggest_by_name(rel: DataFrame, j: DataFrame, threshold: float = 0.6) -> DataFrame:
    """People sharing a country and a name word, scored by edit similarity of their names.

    Edit distances are computed only for names whose lengths and letters leave the threshold within reach.
    Pairs judged live in either order are skipped.  Rows: left_id, right_id, score.
    """
    st = with_key(rel)
    people = st.where(F.col("schema") == "Person").select("key").distinct()
    pr = st.join(people, "key", "left_semi")
    countries = pr.where(F.col("prop").isin("nationality", "country")).select("key", F.col("value").alias("c")).distinct()
    names = pr.where(F.col("prop") == "name").select("key", F.lower("value").alias("name")).distinct()
    words = (
        names.select("key", F.explode(F.split("name", r"[^\p{L}]+")).alias("w"))
        .where(F.length("w") >= 3)
        .distinct()
    )
    blocks = words.join(countries, "key").select("key", "w", "c").distinct()
    l = blocks.select(F.col("key").alias("left_id"), "w", "c")
    r = blocks.select(F.col("key").alias("right_id"), "w", "c")
    pairs = l.join(r, ["w", "c"]).where(F.col("left_id") > F.col("right_id")).select("left_id", "right_id").distinct()
    live = j.where(F.col("deleted_at").isNull()).select(
        F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")
    ).distinct()
    pairs = pairs.join(live, (F.col("right_id") == F.col("a")) & (F.col("left_id") == F.col("b")), "left_anti")
    names = names.withColumn("n", F.length("name")).withColumn("letters", _letter_groups(F.col("name")))
    ln = names.select(F.col("key").alias("left_id"), F.col("name").alias("ln"), F.col("n").alias("l_n"), F.col("letters").alias("l_letters"))
    rn = names.select(F.col("key").alias("right_id"), F.col("name").alias("rn"), F.col("n").alias("r_n"), F.col("letters").alias("r_letters"))
    longer = F.greatest("l_n", "r_n")
    sim = 1 - F.levenshtein("ln", "rn") / longer
    most = (1 - threshold) * longer + 1e-6
    scored = (
        pairs.join(ln, "left_id")
        .join(rn, "right_id")
        .where((F.abs(F.col("l_n") - F.col("r_n")) <= most) & (_least_edits("l_letters", "r_letters") <= most))
        .groupBy("left_id", "right_id")
        .agg(F.round(F.max(sim), 6).alias("score"))
    )
    return scored.where(F.col("score") > threshold)


def blocking_recall(pairs: DataFrame, mapping: DataFrame, present: DataFrame) -> DataFrame:
    """Share of present IDs in duplicate clusters that blocking pairs with a true duplicate.

    ``present`` is a one-column frame ``entity_id``.  Rows: ids_in_clusters, ids_found, recall.
    """
    mem = cluster_members(mapping).join(present.withColumnRenamed("entity_id", "member"), "member", "left_semi")
    sizes = mem.groupBy("canonical_id").agg(F.count("*").alias("n"))
    in_clusters = mem.join(sizes.where(F.col("n") >= 2), "canonical_id", "left_semi")
    lc = in_clusters.select(F.col("member").alias("left_id"), F.col("canonical_id").alias("lc"))
    rc = in_clusters.select(F.col("member").alias("right_id"), F.col("canonical_id").alias("rc"))
    true_pairs = pairs.join(lc, "left_id").join(rc, "right_id").where(F.col("lc") == F.col("rc"))
    found = (
        true_pairs.select(F.col("left_id").alias("member"))
        .unionByName(true_pairs.select(F.col("right_id").alias("member")))
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    counts = in_clusters.join(found, "member", "left").agg(
        F.count("*").alias("ids_in_clusters"), F.count("hit").alias("ids_found")
    )
    return counts.select(
        "ids_in_clusters",
        "ids_found",
        F.when(F.col("ids_in_clusters") > 0, F.col("ids_found") / F.col("ids_in_clusters")).alias("recall"),
    )


# Reference SQL (DuckDB dialect) for prune_judgements.
PRUNE_JUDGEMENTS_SQL = """
WITH used AS (SELECT entity_id AS u FROM statements UNION SELECT canonical_id FROM statements WHERE canonical_id IS NOT NULL)
SELECT id, CASE WHEN judgement = 'no_judgement' THEN 'suggestion' ELSE 'unused' END AS reason
FROM judgements
WHERE deleted_at IS NULL AND (
    judgement = 'no_judgement'
    OR (source NOT IN (SELECT u FROM used) AND NOT starts_with(source, 'NK-'))
    OR (target NOT IN (SELECT u FROM used) AND NOT starts_with(target, 'NK-')))
"""

# Reference SQL (DuckDB dialect) for merge_on_identifier on registrationNumber.
MERGE_ON_IDENTIFIER_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
v AS (SELECT DISTINCT key, trim(value) AS v FROM rel WHERE prop = 'registrationNumber'),
least_key AS (SELECT v, min(key) AS target FROM v GROUP BY v HAVING count(*) >= 2),
counting AS (
    SELECT least(source, target) AS a, greatest(source, target) AS b,
           arg_max(judgement, (created_at, id)) AS judgement
    FROM judgements WHERE deleted_at IS NULL GROUP BY 1, 2
)
SELECT DISTINCT v.key AS source, l.target, 'positive' AS judgement
FROM v JOIN least_key l USING (v)
WHERE v.key <> l.target
  AND NOT (regexp_full_match(v.key, 'Q[0-9]+') AND regexp_full_match(l.target, 'Q[0-9]+'))
  AND NOT EXISTS (
      SELECT 1 FROM counting c
      WHERE c.a = least(v.key, l.target) AND c.b = greatest(v.key, l.target) AND c.judgement = 'negative'
  )
"""

# Edge records as SQL CTEs (DuckDB dialect), shared by the reference SQL below.
_EDGES = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
e AS (
    SELECT key, schema,
        list_distinct(list(value) FILTER (WHERE prop = CASE schema WHEN 'Ownership' THEN 'owner'
            WHEN 'Directorship' THEN 'director' WHEN 'Family' THEN 'person' ELSE 'subject' END)) AS a,
        list_distinct(list(value) FILTER (WHERE prop = CASE schema WHEN 'Ownership' THEN 'asset'
            WHEN 'Directorship' THEN 'organization' WHEN 'Family' THEN 'relative' ELSE 'object' END)) AS b,
        coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'startDate'))), []) AS starts,
        coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'endDate'))), []) AS ends,
        coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = CASE schema WHEN 'Ownership' THEN 'percentage'
            WHEN 'Directorship' THEN 'role' WHEN 'Family' THEN 'relationship' ELSE 'role' END))), []) AS extra
    FROM rel WHERE schema IN ('Ownership', 'Directorship', 'Family', 'UnknownLink') GROUP BY key, schema
),
s AS (
    SELECT key, schema,
        CASE WHEN schema IN ('Family', 'UnknownLink') THEN least(a[1], b[1]) ELSE a[1] END AS src,
        CASE WHEN schema IN ('Family', 'UnknownLink') THEN greatest(a[1], b[1]) ELSE b[1] END AS dst,
        starts, ends, extra
    FROM e WHERE len(a) = 1 AND len(b) = 1
)"""

# Reference SQL (DuckDB dialect) for dedupe_edges.
DEDUPE_EDGES_SQL = _EDGES + """,
g AS (SELECT schema, src, dst, starts, ends, extra, min(key) AS target FROM s GROUP BY ALL HAVING count(*) >= 2)
SELECT s.key AS source, g.target, 'positive' AS judgement
FROM s JOIN g USING (schema, src, dst, starts, ends, extra) WHERE s.key <> g.target
"""

# Reference SQL (DuckDB dialect) for merge_open_edges.
MERGE_OPEN_EDGES_SQL = _EDGES + """,
o AS (
    SELECT *, CASE WHEN schema = 'Directorship' THEN extra END AS role FROM s
    WHERE schema IN ('Ownership', 'Directorship') AND len(starts) = 1
),
g AS (
    SELECT schema, src, dst, role, starts[1] AS start, list_distinct(list(key)) AS keys,
           count(DISTINCT key) FILTER (WHERE len(ends) = 0) AS open_n,
           count(DISTINCT key) FILTER (WHERE len(ends) = 1) AS closed_n
    FROM o GROUP BY schema, src, dst, role, starts[1]
)
SELECT list_max(keys) AS source, list_min(keys) AS target, 'positive' AS judgement
FROM g WHERE len(keys) = 2 AND open_n = 1 AND closed_n = 1
"""


def lattice_sql() -> str:
    """The schema lattice as two SQL value lists: descendant masks and mask names."""
    masks = ", ".join(f"('{s}', {lattice.descendant_mask(s)})" for s in lattice.all_schemata())
    names = ", ".join(f"({m}, '{s}')" for m, s in sorted(lattice.mask_to_schema().items()))
    return f"schema_masks(schema, mask) AS (VALUES {masks}), mask_names(mask, schema) AS (VALUES {names})"


# Reference SQL (DuckDB dialect) for candidate_pairs (top 10,000).
CANDIDATE_PAIRS_SQL = (
    "WITH " + lattice_sql() + """,
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
ents AS (
    SELECT k.key, n.schema, k.mask FROM (
        SELECT r.key, bit_and(m.mask) AS mask FROM rel r JOIN schema_masks m ON m.schema = r.schema GROUP BY r.key
    ) k JOIN mask_names n ON n.mask = k.mask
    WHERE n.schema IN ('Person', 'Company', 'Organization', 'LegalEntity', 'Vessel')
),
pieces AS (
    SELECT key, unnest(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}]+')) AS piece FROM rel WHERE prop = 'name'
),
tokens AS (
    SELECT DISTINCT key, 'np' AS field, 'np:' || piece AS token FROM pieces WHERE length(piece) BETWEEN 3 AND 30
    UNION
    SELECT DISTINCT key, 'i', 'i:' || regexp_replace(lower(value), '\\s+', '', 'g') FROM rel WHERE prop_type = 'identifier'
),
t AS (SELECT * FROM tokens WHERE key IN (SELECT key FROM ents)),
freq AS (SELECT field, token, count(*) AS n FROM t GROUP BY field, token),
ranked AS (
    SELECT field, token, row_number() OVER (PARTITION BY field ORDER BY n DESC, token) AS rk,
           count(*) OVER (PARTITION BY field) AS d
    FROM freq
),
stop AS (
    SELECT field, token FROM ranked
    WHERE rk <= floor(d * CASE field WHEN 'np' THEN 1 ELSE 0 END / 100)
),
kept AS (SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.field = t.field AND s.token = t.token)),
w AS (
    SELECT k.key, k.token, (CASE k.field WHEN 'np' THEN 5.0 ELSE 10.0 END) / count(*) OVER (PARTITION BY k.key, k.field) AS weight,
           e.mask
    FROM kept k JOIN ents e USING (key)
)
SELECT l.key AS left_id, r.key AS right_id, round(sum(l.weight + r.weight), 6) AS score
FROM w l JOIN w r ON l.token = r.token AND l.key > r.key AND (l.mask & r.mask) <> 0
GROUP BY l.key, r.key
ORDER BY score DESC, left_id, right_id
LIMIT 10000
"""
)

# Reference SQL (DuckDB dialect) for promote_schema.
PROMOTE_SCHEMA_SQL = (
    "WITH " + lattice_sql() + """,
rel AS (SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements WHERE version = (SELECT max(version) FROM statements)),
k AS (SELECT r.key, bit_and(m.mask) AS mask FROM rel r JOIN schema_masks m ON m.schema = r.schema GROUP BY r.key)
SELECT k.key AS entity_id, n.schema, n.schema IS NULL AS conflict FROM k LEFT JOIN mask_names n ON n.mask = k.mask
"""
)

# Reference SQL (DuckDB dialect) for assemble_entities.
ASSEMBLE_ENTITIES_SQL = (
    "WITH " + lattice_sql() + """,
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
k AS (SELECT r.key, bit_and(m.mask) AS mask FROM rel r JOIN schema_masks m ON m.schema = r.schema GROUP BY r.key),
nm AS (SELECT key, value, count(*) AS n FROM (SELECT DISTINCT * FROM rel WHERE prop = 'name') GROUP BY key, value),
cap AS (SELECT key, arg_min(value, (-n, value)) AS name_caption FROM nm GROUP BY key),
props AS (SELECT key, prop, list_sort(list_distinct(list(value))) AS vals FROM rel WHERE prop <> 'id' GROUP BY key, prop),
pm AS (SELECT key, map_from_entries(list((prop, vals) ORDER BY prop)) AS properties, min(list_min(vals)) AS least_value FROM props GROUP BY key),
head AS (
    SELECT key, list_sort(list_distinct(list(dataset))) AS datasets,
           list_sort(list_distinct(list(entity_id) FILTER (WHERE entity_id <> key))) AS referents,
           min(first_seen) AS first_seen, max(last_seen) AS last_seen
    FROM rel GROUP BY key
)
SELECT head.key AS id, n.schema, coalesce(cap.name_caption, pm.least_value) AS caption,
       coalesce(pm.properties, MAP {}) AS properties, head.datasets, coalesce(head.referents, []) AS referents,
       head.first_seen, head.last_seen
FROM head JOIN k USING (key) JOIN mask_names n ON n.mask = k.mask LEFT JOIN cap USING (key) LEFT JOIN pm USING (key)
"""
)

# Reference SQL (DuckDB dialect) for match_candidates: sanctions index, PEP subjects, k = 75.
MATCH_CANDIDATES_SQL = (
    "WITH RECURSIVE " + lattice_sql() + """,
walk(scope, node, path) AS (
    SELECT name, name, [name] FROM datasets
    UNION ALL
    SELECT w.scope, c.child, list_append(w.path, c.child)
    FROM walk w JOIN (SELECT name, unnest(children) AS child FROM datasets WHERE kind = 'collection') c ON c.name = w.node
    WHERE NOT list_contains(w.path, c.child)
),
leaves AS (
    SELECT DISTINCT w.scope, w.node AS dataset FROM walk w JOIN datasets d ON d.name = w.node
    WHERE d.kind IN ('source', 'external')
),
rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
ents AS (
    SELECT k.key, k.mask FROM (
        SELECT r.key, bit_and(m.mask) AS mask FROM rel r JOIN schema_masks m ON m.schema = r.schema GROUP BY r.key
    ) k JOIN mask_names n ON n.mask = k.mask
    WHERE n.schema IN ('Person', 'Company', 'Organization', 'LegalEntity', 'Vessel')
),
idx_keys AS (SELECT DISTINCT key FROM rel WHERE dataset IN (SELECT dataset FROM leaves WHERE scope = 'sanctions')),
sub_keys AS (SELECT DISTINCT key FROM rel WHERE dataset IN (SELECT dataset FROM leaves WHERE scope = 'peps')),
pieces AS (
    SELECT key, unnest(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}]+')) AS piece FROM rel WHERE prop = 'name'
),
tokens AS (
    SELECT DISTINCT key, 'np' AS field, 'np:' || piece AS token FROM pieces WHERE length(piece) BETWEEN 3 AND 30
    UNION
    SELECT DISTINCT key, 'i', 'i:' || regexp_replace(lower(value), '\\s+', '', 'g') FROM rel WHERE prop_type = 'identifier'
),
it AS (SELECT * FROM tokens WHERE key IN (SELECT key FROM ents) AND key IN (SELECT key FROM idx_keys)),
freq AS (SELECT field, token, count(*) AS n FROM it GROUP BY field, token),
ranked AS (
    SELECT field, token, row_number() OVER (PARTITION BY field ORDER BY n DESC, token) AS rk,
           count(*) OVER (PARTITION BY field) AS d
    FROM freq
),
stop AS (SELECT field, token FROM ranked WHERE rk <= floor(d * CASE field WHEN 'np' THEN 1 ELSE 0 END / 100)),
kept AS (SELECT it.* FROM it WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.field = it.field AND s.token = it.token)),
w AS (
    SELECT k.key, k.token, (CASE k.field WHEN 'np' THEN 5.0 ELSE 10.0 END) / count(*) OVER (PARTITION BY k.key, k.field) AS weight,
           e.mask
    FROM kept k JOIN ents e USING (key)
),
st AS (
    SELECT t.key, t.token, e.mask FROM tokens t JOIN ents e USING (key) WHERE t.key IN (SELECT key FROM sub_keys)
),
scored AS (
    SELECT s.key AS subject_id, w.key AS candidate_id, round(sum(w.weight), 6) AS score
    FROM st s JOIN w ON w.token = s.token AND s.key <> w.key AND (s.mask & w.mask) <> 0
    GROUP BY 1, 2
)
SELECT subject_id, candidate_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY score DESC, candidate_id) AS rank FROM scored
) WHERE rank <= 75
"""
)

# Reference SQL (DuckDB dialect) for blocking_recall: blocking keyed by source entity IDs.
BLOCKING_RECALL_SQL = (
    CLUSTERS_CTE
    + ",\npairs AS ("
    + CANDIDATE_PAIRS_SQL.replace("coalesce(canonical_id, entity_id) AS key", "entity_id AS key")
    + """),
present AS (SELECT DISTINCT entity_id FROM statements WHERE version = (SELECT max(version) FROM statements) AND NOT external),
mem AS (SELECT * FROM members WHERE member IN (SELECT entity_id FROM present)),
big AS (SELECT canonical_id FROM mem GROUP BY canonical_id HAVING count(*) >= 2),
inc AS (SELECT * FROM mem WHERE canonical_id IN (SELECT canonical_id FROM big)),
tp AS (
    SELECT p.left_id, p.right_id FROM pairs p
    JOIN inc l ON l.member = p.left_id JOIN inc r ON r.member = p.right_id AND r.canonical_id = l.canonical_id
),
found AS (SELECT left_id AS m FROM tp UNION SELECT right_id FROM tp)
SELECT count(*) AS ids_in_clusters, count(*) FILTER (WHERE member IN (SELECT m FROM found)) AS ids_found,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE member IN (SELECT m FROM found)) / count(*) END AS recall
FROM inc
"""
)

# Reference SQL (DuckDB dialect) for export_statements.
EXPORT_STATEMENTS_SQL = CLUSTERS_CTE + ", " + lattice_sql() + """,
s AS (
    SELECT DISTINCT ON (id) * FROM statements WHERE version = (SELECT max(version) FROM statements)
    ORDER BY id, entity_id NULLS FIRST, canonical_id NULLS FIRST, prop NULLS FIRST, prop_type NULLS FIRST,
        schema NULLS FIRST, value NULLS FIRST, original_value NULLS FIRST, dataset NULLS FIRST, origin NULLS FIRST,
        lang NULLS FIRST, external NULLS FIRST, first_seen NULLS FIRST, last_seen NULLS FIRST, version NULLS FIRST
),
w AS (
    SELECT s.id, s.entity_id, coalesce(m.canonical_id, s.entity_id) AS canonical_id, s.prop, s.prop_type, s.schema, s.value,
           s.dataset, s.external, s.first_seen, s.last_seen
    FROM s LEFT JOIN mapping m ON m.entity_id = s.entity_id
),
r AS (SELECT *, canonical_id AS key FROM w WHERE NOT external),
k AS (SELECT r.key, bit_and(sm.mask) AS mask FROM r JOIN schema_masks sm ON sm.schema = r.schema GROUP BY r.key),
kept AS (SELECT k.key FROM k JOIN mask_names n ON n.mask = k.mask),
nm AS (SELECT DISTINCT key, value AS name FROM r WHERE prop = 'name'),
weak AS (SELECT DISTINCT key, lower(value) AS lname FROM r WHERE prop = 'weakAlias'),
f AS (
    SELECT nm.key, nm.name,
           (weak.lname IS NOT NULL AND (length(nm.name) < 15 OR len(string_split_regex(trim(nm.name), '\\s+')) <= 1)) AS is_weak
    FROM nm LEFT JOIN weak ON weak.key = nm.key AND weak.lname = lower(nm.name)
),
g AS (SELECT key, bool_and(is_weak) AS all_weak FROM f GROUP BY key),
cn AS (
    SELECT f.key, arg_min(f.name, (CASE WHEN f.name <> upper(f.name) AND f.name <> lower(f.name) THEN 0 ELSE 1 END, f.name)) AS name
    FROM f JOIN g USING (key) WHERE NOT f.is_weak OR g.all_weak GROUP BY f.key, lower(f.name)
),
dv AS (SELECT DISTINCT key, prop, value FROM r WHERE prop_type = 'date'),
cd AS (
    SELECT * FROM dv a WHERE NOT EXISTS (
        SELECT 1 FROM dv b WHERE b.key = a.key AND b.prop = a.prop AND length(b.value) > length(a.value) AND starts_with(b.value, a.value)
    )
)
SELECT w.id, w.canonical_id, w.entity_id, w.prop, w.value, w.dataset, w.first_seen, w.last_seen FROM w
WHERE w.canonical_id IN (SELECT key FROM kept)
  AND (w.prop_type <> 'name' OR EXISTS (SELECT 1 FROM cn WHERE cn.key = w.canonical_id AND cn.name = w.value))
  AND (w.prop_type <> 'date' OR EXISTS (SELECT 1 FROM cd WHERE cd.key = w.canonical_id AND cd.prop = w.prop AND cd.value = w.value))
"""
