"""Language ID, quality scores, SentencePiece encoding and mixing."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from entigraph.llm import language, mixing, quality, tokenization
from entigraph.llm.pieces import load_pieces
from tests.llm.rows import documents, frame, prose


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(tokenization.default_model())


def test_same_score_as_the_library(pieces):
    """The library, given the same pieces and scores as a unigram model, finds equally good segmentations."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(tokenization.default_model(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for p, score in zip(proto.pieces, pieces.scores, strict=True):
        if np.isfinite(score):
            p.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    coder = tokenization.Encoder(pieces)
    for text in ["Hello world", "several  spaces   here ", "Größe café 日本語 😀", "thetheinginger " * 20]:
        ids, _ = coder.encode([text])
        total = lambda x: sum(s for s in pieces.scores[list(x)] if np.isfinite(s))  # a name for the sum
        assert len(ids) == len(library.encode(text)) and total(ids) == pytest.approx(total(library.encode(text)))


def test_round_trip(spark):
    rows = documents()
    found = tokenization.encode_documents(frame(spark, rows)).collect()
    assert len(found) == len(rows) and all(r.round_trip for r in found)
    assert all((r.tokens is None) == (t is None) and len(r.tokens or []) == r.n_tokens for r, (_, t) in zip(found, rows, strict=True))


def test_word_score_sums_all_segmentations(pieces):
    rng = np.random.default_rng(0)
    model = language.Model(pieces, ["a", "b"], np.log(rng.dirichlet(np.ones(len(pieces.scores) + 1), 2).T))
    word = language.letters_of("there")
    ids = {s: i for i, s in enumerate(pieces.surface) if s and np.isfinite(pieces.scores[i])}

    def total(rest, k):
        if not rest:
            return 1.0
        return sum(np.exp(model.log_probs[ids[rest[:n]], k]) * total(rest[n:], k) for n in range(1, len(rest) + 1) if rest[:n] in ids)

    assert np.allclose(np.exp(language.word_scores(model, [word])[0]), [total(b" there", k) for k in (0, 1)])


def test_language(spark):
    rng = random.Random(1)
    rows = [(n, prose(rng, 40, "abcde" if n % 2 else "mnopq"), "first" if n % 2 else "second") for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 ?! ²", "first")], docs.schema)
    found = {r.row.doc_id: r for r in language.predict(docs.where("doc_id >= 200").union(odd), model).collect()}
    assert all(found[n].lang_pred == ("first" if n % 2 else "second") for n in range(200, 300))
    assert all(found[n].lang_pred == "und" and found[n].lang_score == 0 for n in (900, 901, 902))
    kept = language.drop_unidentified(docs.union(odd), model)
    assert kept.columns == docs.columns and kept.count() == 300
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


def test_texts_in_no_learned_language_go(spark):
    """Long texts in other letters than the learned ones go; a learned script without pieces stays.  All texts are made up."""
    rng = random.Random(8)
    letters = {"first": "abcde", "second": "mnopq", "third": "ሀለሐመ"}
    rows = [(n, prose(rng, 40, letters[lang]), lang) for n, lang in enumerate([*letters] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    others = spark.createDataFrame([(900 + n, prose(rng, 200, a), None) for n, a in enumerate(["uvwxyz", "жзий", "fghijk"])], docs.schema)
    kept = language.drop_unidentified(docs.union(others), language.fit(docs.where("doc_id < 120")))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(180))


def test_quality(spark):
    rng = random.Random(3)
    rows = [(n, prose(rng, 50) if n % 3 else " | ".join([prose(rng, 1)] * 30), int(n % 3 > 0)) for n in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(1, None), (None, 1), (7777, 0)], "doc_id long, quality int")
    measured = quality.measure(docs)
    found = {r.id: r.score for r in quality.score(measured, quality.fit(measured, labels)).collect()}
    assert len(found) == 602 and all((found[i] >= 0.5) == bool(q) for i, _, q in rows[400:])
    assert all(0 <= s <= 1 for s in found.values())
    assert quality.score(measured, quality.fit(measured, labels.limit(0))).select("score").distinct().count() == 1


def test_quality_scores_do_not_depend_on_the_sample(spark):
    """Six of seven equal texts are good, whether all of them are learned from or few."""
    docs = spark.range(2100).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 7 > 0).cast("int").alias("quality"))
    measured = quality.measure(docs)
    for most in (25_000, 300):
        score = quality.score(measured, quality.fit(measured, labels, most)).first().score
        assert score == pytest.approx(6 / 7, abs=0.03)


def test_flat_trees_follow_their_splits():
    rng = np.random.default_rng(2)
    stats = rng.standard_normal((500, 3))
    forest = quality.grow(stats, (stats[:, 1] > 0.3).astype(float), trees=5, depth=2)
    for row, score in zip(stats[:20], forest.score(stats[:20]), strict=True):
        margin = forest.start
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf, strict=True):
            node = 0
            while node < 3:
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - 3]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def _mixed(spark, sizes, **options):
    rows = [(n, "w " * 10, d, s) for n, (d, s) in enumerate(x for x, count in sizes.items() for _ in range(count))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mixed = mixing.mix(docs, {"domain": F.col("domain"), "source": F.col("source")}, **options)
    return {(r.domain, r.source): r.t for r in mixed.groupBy("domain", "source").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("t")).collect()}


def test_budgets_pass_to_siblings_first(spark):
    sizes = {("a", "x"): 2, ("a", "y"): 100, ("b", "z"): 100}
    found = _mixed(spark, sizes, weights={("a",): 1, ("b",): 1}, total=1000, max_epochs=2)
    assert found == {("a", "x"): 40, ("a", "y"): 460, ("b", "z"): 500}
    found = _mixed(spark, {("a", "x"): 2, ("a", "y"): 3, ("b", "z"): 100}, weights={}, total=1000, max_epochs=2)
    assert found == {("a", "x"): 40, ("a", "y"): 60, ("b", "z"): 900}


def test_mixing_odd_rows(spark):
    docs = frame(spark, documents())
    mixed = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {}, max_epochs=3)
    again = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {}, max_epochs=3)
    rows = sorted((r.row.doc_id or 0, r.epochs) for r in mixed.collect())
    assert rows == sorted((r.row.doc_id or 0, r.epochs) for r in again.collect()) and rows
    assert mixing.repeat_by_epochs(mixed).columns == docs.columns
    assert mixing.repeat_by_epochs(mixed).count() == sum(e for _, e in rows)
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0


def test_model_path_comes_from_the_environment():
    assert tokenization.default_model().startswith(os.environ["TOKENIZER_DIR"])
