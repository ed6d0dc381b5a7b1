"""Personal data in texts, and the words around it that would give it away.

Emails, IP addresses, card and phone numbers are found by their form.  How much another word
reveals of them is measured over the whole corpus: a word that shares documents with personal data
far more often than chance would have it discloses the data even after it is blanked out.  Such a
word is marked too, at every place in every document that holds personal data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

#: Patterns by kind, in the order of the result.  Each starts where the run of its first characters
#: starts (or where the match before ended), so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a pattern cannot match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"\p{L}+"
#: Matches whose places are added up together.
BLOCK = 256
_SPANS = "array<struct<kind:string,start:int,end:int,match:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def locate(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All (``wanted``) matches of ``pattern`` in order, as (kind, start, end, match); places count code points.

    Places are running sums of lengths.  They are added up block by block, so the time grows in step with the matches.
    """
    between, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = _once(matches, lambda m: F.arrays_zip(F.slice(between, F.lit(1), F.size(m)), m).cast("array<struct<gap:string,match:string>>"))

    def add(done: Column, step: Column) -> Column:
        start = (done["end"] + F.length(step["gap"])).cast("int")
        end = (start + F.length(step["match"])).cast("int")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["match"].alias("match"))
        spans = F.array_append(done["spans"], span)
        if wanted:
            spans = F.when(wanted(step["match"]), spans).otherwise(done["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    def blocks(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda n: F.slice(steps, n * BLOCK + 1, F.lit(BLOCK)))

    def starts(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))

        def skip(done: Column, block: Column) -> Column:
            size = F.aggregate(block, F.lit(0), lambda n, s: n + F.length(s["gap"]) + F.length(s["match"]))
            return F.struct((done["end"] + size).alias("end"), F.array_append(done["starts"], done["end"]).alias("starts"))

        return F.aggregate(blocks, first, skip)["starts"]

    def place(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("end"), F.array().cast(_SPANS).alias("spans")), add)["spans"]

    found = _once(steps, lambda s: F.when(F.size(s) > 0, _once(blocks(s), lambda b: F.flatten(F.zip_with(b, starts(b), place)))))
    return F.coalesce(found, F.array().cast(_SPANS))


def _luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits holds."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["match"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "ip", span["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(span["kind"] == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def direct_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, card and phone numbers, by kind and place."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = locate(text, pattern, kind)
        found.append(F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(F.array().cast(_SPANS)) if kind in _NEEDS else spans)
    return F.filter(F.concat(*found), _valid)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case, without emails (no other personal data has letters)."""
    rest = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    words = F.array_distinct(F.split(rest, r"\P{L}+"))
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), F.lower))


def _places(text: Column, direct: Column, words: Column) -> Column:
    """Every place of ``words`` in a text, found in the parts between its emails."""
    before = F.concat(F.array(F.lit(0)), F.transform(F.filter(direct, lambda s: s["kind"] == "email"), lambda s: s["end"]))

    def within(part: Column, before: Column) -> Column:
        return F.transform(
            locate(part, _WORD, "term", lambda w: F.array_contains(words, F.lower(w))),
            lambda w: F.struct(w["kind"].alias("kind"), (w["start"] + before).alias("start"), (w["end"] + before).alias("end"), F.lower(w["match"]).alias("match")),
        )

    return F.flatten(F.zip_with(F.split(text, PATTERNS["email"]), before, within))


def revealing_words(docs: DataFrame, company: DataFrame, strength: float, least: int, text_col: str = "text") -> DataFrame:
    """(match, disclosure): words that reveal personal data.  ``company`` has a row (match) for each word of each document with some.

    A word's disclosure is its pointwise mutual information with personal data over the information
    of personal data itself: 1 if the word is in no document without it, 0 if it tells nothing.
    Words that share fewer than ``least`` documents with personal data prove nothing, nor do words
    whose share is so likely by chance that one of the vocabulary would reach it anyway (Chernoff's
    bound).  Copies count as documents of their own.
    """
    words = _words(F.col(text_col).cast("string"))
    everywhere = docs.select(F.explode(words).alias("match")).groupBy("match").agg(F.count("*").alias("n"))
    near = company.groupBy("match").agg(F.count("*").alias("near"))
    counts = stored(everywhere.join(near, "match", "left").select("match", "n", F.coalesce("near", F.lit(0)).alias("near")), "words")
    total, sums, vocabulary = counts.agg(F.sum("n"), F.sum("near"), F.count("*")).first()
    if not sums or sums == total:
        return counts.select("match", F.lit(0.0).alias("disclosure")).limit(0)
    chance = sums / total
    information = -F.log(F.lit(chance))
    shared = F.log(F.col("near") / F.col("n")) + information
    apart = F.col("n") - F.col("near")
    evidence = F.col("near") * shared + F.when(apart > 0, apart * F.log(apart / F.col("n") / (1 - chance))).otherwise(0)
    proven = counts.where((F.col("near") >= least) & (evidence >= F.log(F.lit(float(vocabulary)))))
    return proven.select("match", (shared / information).alias("disclosure")).where(F.col("disclosure") >= strength)


def find_personal_data(docs: DataFrame, strength: float = 0.8, least: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its ID, ``direct`` spans (by kind and place) and revealing ``terms`` (by place).

    A span is (kind, start, end, match) in code points, its end exclusive.  A null text counts as
    empty.  Other columns are ignored, and rows listed twice each get their result.  With nothing
    personal in the corpus, or in every document, no word reveals anything.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = docs.select(F.col(id_col).alias("id"), text.alias("text"), direct_spans(text).alias("direct"))
    personal = F.when(F.size("direct") > 0, F.col("text"))
    found = stored(spans.select("id", F.monotonically_increasing_id().alias("row"), "direct", personal.alias("text")), "spans")
    company = found.where("text is not null").select("row", F.explode(_words(F.col("text"))).alias("match"))
    telling = stored(revealing_words(docs, company, strength, least, text_col), "revealing")
    words = company.join(telling, "match").groupBy("row").agg(F.collect_list("match").alias("words"))
    terms = F.when(F.col("words").isNotNull(), _places(F.col("text"), F.col("direct"), F.col("words"))).otherwise(F.array().cast(_SPANS))
    return found.join(words, "row", "left").select(F.col("id").alias(id_col), "direct", terms.alias("terms"))


def blank_out(text: Column, direct: Column, terms: Column) -> Column:
    """The text with personal data replaced by its kind in brackets and revealing words removed."""
    spans = F.array_sort(F.concat(direct, terms), lambda a, b: a["start"] - b["start"])

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["end"] + 1, F.greatest(s["start"] - done["end"], F.lit(0)))
        mark = F.when((s["kind"] == "term") | (s["start"] < done["end"]), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.concat(done["text"], gap, mark).alias("text"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), add)
    return F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
