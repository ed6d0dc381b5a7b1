"""Large CSV files read in pieces give the same rows as whole ones; all texts are made up."""

import random

import pytest

from entigraph.sources import landed
from entigraph.sources.large_csv import STATES, scan


def texts():
    """Random texts of the characters that matter, most of them malformed, and some proper files."""
    rng = random.Random(6)
    for n in range(60):
        yield "".join(rng.choices(['"', ",", "\n", "\r\n", "\r", "a", "é"], weights=[3, 3, 3, 1, 0.5, 5, 1], k=rng.randint(1, 250)))
    for n in range(20):
        cells = ["plain", 'with "quotes"', "a,b", "two\nlines", "", "\r\n\r\n", "ü" * 30]
        rows = [["h1", "h2", "h3"]] + [rng.choices(cells, k=rng.randint(1, 4)) for _ in range(40)]
        yield "\n".join(",".join('"' + c.replace('"', '""') + '"' if rng.random() < 0.5 or set(c) & set('",\n\r') else c for c in row) for row in rows)


@pytest.mark.parametrize("chunk", [7, 64])
def test_pieces_equal_whole_files(spark, chunk):
    rows = [(n, "text/csv", ("utf-8", None, "latin-1", "utf-16")[n % 4], bytearray(t.encode("utf-16" if n % 4 == 3 else "utf-8"))) for n, t in enumerate(texts())]
    files = spark.createDataFrame(rows, "file_id long, mime_type string, encoding string, content binary").repartition(3)
    whole, pieces = landed.read_delimited(files), landed.read_delimited(files, chunk)
    want = sorted(map(tuple, whole.rows.collect()))
    assert len(want) > 1000 and sorted(map(tuple, pieces.rows.collect())) == want


def test_states_chain():
    """A chunk's answer for the state that the text before it leads to is the answer for the whole text."""
    for text in texts():
        raw = text.encode()
        for at in range(1, len(raw), 11):
            before, after = scan(raw[:at])[0], scan(raw[at:])
            whole = scan(raw)[0]
            assert after[before["state"]]["state"] == whole["state"] and before["rows"] + after[before["state"]]["rows"] == whole["rows"]
    assert len(STATES) == len(scan(b""))
