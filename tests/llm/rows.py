"""Small tables that the tests build.  All texts, names and numbers in them are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, id string, digest string"


def prose(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents():
    """Copies, near copies, shared passages, repeated lines, and odd texts, as (doc_id, text)."""
    rng = random.Random(5)
    passage = prose(rng, 70)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(8)]
    base = prose(rng, 120).split()
    for _ in range(25):
        words = base.copy()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[0]] * 6 + [texts[1].upper(), texts[2].replace(" ", " \n\t"), "same line again and again\n" * 40, "x" * 900, "é" * 300]
    texts += ["", "", None, " \n ", "one", "One", "two words", "two  words", "word " * 3000, "日本語 のテキスト ▁ 😀", " a b  "]
    rows = list(enumerate(texts, start=3))
    rows += [rows[5], (None, texts[4]), (None, None), (7, "another text under an ID that is taken")]
    return rows


def frame(spark, rows):
    """A table with the given (doc_id, text), a null in every other column somewhere, and clashing names."""
    full = [(i, t, None if n % 7 == 0 else "en", None if n % 5 == 0 else f"src{n % 13}", n, None, "row", "id", "x") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def sorted_rows(found):
    return sorted((tuple(r) for r in found), key=repr)
