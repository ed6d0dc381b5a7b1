"""Ready jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import Tables
from . import centroids, exact_dedup, language, licenses, manifest, mixing, neighbours, ngram_join, privacy, products, quality, repeats, tokenization
from .vectors import whole

#: Curated text counts for three fifths; within a domain English for half, then evenly.
MIX_WEIGHTS = {("curated",): 3, ("crawled",): 2, (None, "en"): 3}


def mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_dedup.find_duplicates(Tables(spark, folder).documents)


def mix_levels() -> dict:
    """The levels of the mixing tree: short source names are hand-picked collections, the rest is crawled text."""
    domain = F.when(F.regexp_like("source", F.lit(r"^src[0-9]$")), "curated").otherwise("crawled")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used when sources are mixed to their target weights."""
    mixed = mixing.mix(Tables(spark, folder).documents, mix_levels(), MIX_WEIGHTS)
    return mixed.select("row.doc_id", "domain", "lang", "source", "n_tokens", "epochs")


def _held_out(parts: int, part: int):
    """Whether a document is kept from learning: one part of a hash of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = Tables(spark, folder).documents.select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    model = language.fit(docs.where(~held_out))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", F.col("lang_score").alias("score")).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    t = Tables(spark, folder)
    held_out = _held_out(5, 0)
    measured = quality.measure(t.documents)
    forest = quality.fit(measured, t.labels.where(~held_out))
    scored = quality.score(measured, forest).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece tokens of every document, and whether they decode to the same text."""
    return tokenization.encode_documents(Tables(spark, folder).documents)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near duplicates of each other, directly or through others."""
    return ngram_join.find_near_duplicates(Tables(spark, folder).documents)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    return licenses.find_licenses(Tables(spark, folder).documents)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbours.find_neighbours(Tables(spark, folder).embeddings, F.col("vec_id") % 50 == 0)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    def places(spans):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind):
        return F.size(F.filter("direct", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = privacy.find_personal_data(Tables(spark, folder).documents)
    counts = [count(kind) for kind in privacy.PATTERNS]
    base = F.array_join(places(F.col("direct")), ",")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.array_join(places(F.concat("direct", "terms")), ",").alias("spans"))


def find_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 200 bytes or more that occur elsewhere too."""
    return repeats.find_repeats(Tables(spark, folder).documents).drop("spans")


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a manifest of the table, and whether a copy of the documents still matches it.

    The copy stands for one that was altered on its way: a fifth of its documents lost their capital letters.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    copy = manifest.leaf_digest(*[altered if c == "text" else F.col(c) for c in columns])
    built = manifest.build(Tables(spark, folder).documents, columns, carry={"copy": copy})
    proven = manifest.prove(built).withColumn("folded_root", manifest.fold(F.col("copy"), F.col("proof")))
    root = F.lit(built.root)
    proof = manifest.proof_digest(F.col("proof")).alias("proof_sha256")
    return proven.select(F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), proof, "folded_root", (F.col("folded_root") == root).alias("verified"))


def find_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with others, in steps of 1/256."""
    vectors = Tables(spark, folder).embeddings.select("vec_id", whole(F.col("embedding"), 256).alias("embedding"))
    return products.find_largest(vectors, F.col("vec_id") % 50 == 0)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, in steps of 1/64."""
    vectors = Tables(spark, folder).embeddings.select("vec_id", whole(F.col("embedding"), 64).alias("embedding"))
    return centroids.find_clusters(vectors)
