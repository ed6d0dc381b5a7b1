"""Near duplicates by a Jaccard join: a blocked sparse product of documents and n-grams.

The document by n-gram matrix is cut into blocks of columns.  Each block counts in how many
documents its n-grams occur and returns the shared ones; an n-gram of a single document can
link nothing.  Size bounds then discard documents: a partner must share so much that one of a
document's few rarest n-grams is among the partner's rarest, and documents whose rarest
n-grams are all their own drop out.  What is left falls into groups, in which products of
blocks of rows add up the overlaps of all pairs.  Only links that connect something leave a
block, so groups of near copies never turn into lists of pairs.

The result is exact: no caps on the size of groups or the number of partners.  A text is
handled once, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clusters import connected_components
from ..runtime import stored
from .shingles import shingle_sets
from .tokenization import slices, spans

#: Texts and shingles that share one group of column blocks, characters hashed at once, rows of a row block.
CHUNK_TEXTS, CHUNK_SHINGLES, AT_ONCE, ROWS = 60_000, 1_000_000, 500_000, 2_000
#: Columns are full if a row's hold this part of all n-grams; rows it is multiplied with first in that case.
FULL, FIRST = 4, 8
#: An n-gram is known by its column block and this many bits.
_LOW, _HIGH = np.uint64(32), np.uint64(40)


def _bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _binary(rows: list[bytes | None]) -> pa.Array:
    return pa.array(rows, pa.binary())


def _column_blocks(texts: DataFrame, blocks: int) -> DataFrame:
    """The incidence matrix in pieces of one chunk of documents by one block of columns.

    A chunk also sends its documents' keys, IDs and set sizes along with one of its pieces.
    """
    schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("block", T.IntegerType()),
            *[T.StructField(c, T.BinaryType()) for c in ("row", "low", "high", "often", "sizes")],
            T.StructField("keys", T.ArrayType(T.LongType())),
            T.StructField("ids", T.ArrayType(texts.schema["id"].dataType)),
        ]
    )

    def chunk(keys: list, ids: list, rows: list, hashes: list, kind: pa.DataType) -> pa.RecordBatch:
        row, h = np.concatenate(rows), np.concatenate(hashes)
        sizes = np.bincount(row, minlength=len(keys))
        block = (h >> _HIGH) % np.uint64(blocks)
        order = np.argsort(block.astype(np.min_scalar_type(blocks)), kind="stable")
        row, h, block = row[order].astype(np.uint16), h[order], block[order]
        own, starts = np.unique(block, return_index=True)
        ends = [*starts[1:], len(block)]
        parts = [slice(a, b) for a, b in zip(starts, ends, strict=True)]
        none = [None] * len(parts)
        columns = [
            pa.array([keys[0]] * (len(parts) + 1), pa.int64()),
            pa.array([*own.astype(np.int32), keys[0] % blocks], pa.int32()),
            _binary([*[_bytes(row[p]) for p in parts], None]),
            _binary([*[_bytes(h[p].astype(np.uint32)) for p in parts], None]),
            _binary([*[_bytes((h[p] >> _LOW).astype(np.uint8)) for p in parts], None]),
            _binary([*none, None]),
            _binary([*none, _bytes(sizes.astype(np.int64))]),
            pa.array([*none, keys], pa.list_(pa.int64())),
            pa.array([*none, ids], pa.list_(kind)),
        ]
        return pa.record_batch(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, rows, hashes, kind = [], [], [], [], None
        for batch in batches:
            all_keys, all_ids, all_texts = (c.to_pylist() for c in batch.columns)
            kind = batch.schema.field(1).type
            for a, b in slices(all_texts, AT_ONCE):
                row, h = shingle_sets(all_texts[a:b])
                rows.append(row + len(keys))
                hashes.append(h)
                keys += all_keys[a:b]
                ids += all_ids[a:b]
                if sum(map(len, hashes)) >= CHUNK_SHINGLES or len(keys) >= CHUNK_TEXTS - 10_000:
                    yield chunk(keys, ids, rows, hashes, kind)
                    keys, ids, rows, hashes = [], [], [], []
        if keys:
            yield chunk(keys, ids, rows, hashes, kind)

    # Sorted, so that a task that runs again cuts the same chunks.
    return texts.select("key", "id", "text").sortWithinPartitions("key").mapInArrow(run, schema)


def _shared_columns(table: pa.Table) -> pa.Table:
    """Of one block of columns, keep the n-grams of several documents and say how often each occurs."""
    with_rows = table.filter(table["row"].is_valid())
    about = table.filter(table["row"].is_null())
    low = [np.frombuffer(x, np.uint32) for x in with_rows["low"].to_pylist()]
    if not low:
        return about
    high = [np.frombuffer(x, np.uint8) for x in with_rows["high"].to_pylist()]
    gram = (np.concatenate(high).astype(np.int64) << 32) | np.concatenate(low)
    order = np.argsort(gram)
    ranked = gram[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
    counts = np.diff([*starts, len(ranked)])
    often = np.empty(len(gram), np.uint32)
    often[order] = np.repeat(counts, counts)
    columns = {c: [] for c in ("row", "low", "high", "often")}
    end = 0
    for row, lo, hi in zip(with_rows["row"].to_pylist(), low, high, strict=True):
        n = often[end : end + len(lo)]
        end += len(lo)
        keep = n > 1
        for c, v in (("row", np.frombuffer(row, np.uint16)), ("low", lo), ("high", hi), ("often", n)):
            columns[c].append(_bytes(v[keep]))
    for c, v in columns.items():
        with_rows = with_rows.set_column(with_rows.schema.get_field_index(c), table.schema.field(c), _binary(v))
    return pa.concat_tables([with_rows, about])


def _rarest(table: pa.Table, percent: int, schema: T.StructType) -> pa.Table:
    """For the documents of one chunk: key, id, size, and if they may have partners, rarest and shared n-grams."""
    about = table.filter(table["sizes"].is_valid())
    sizes = np.frombuffer(about["sizes"][0].as_py(), np.int64)
    rows = table.filter(table["row"].is_valid()).select(["block", "row", "low", "high", "often"]).to_pydict()
    row = np.frombuffer(b"".join(rows["row"]), np.uint16).astype(np.int64)
    block = np.repeat(np.array(rows["block"], np.int64), [len(x) // 2 for x in rows["row"]])
    gram = (block << 40) | (np.frombuffer(b"".join(rows["high"]), np.uint8).astype(np.int64) << 32) | np.frombuffer(b"".join(rows["low"]), np.uint32)
    order = np.lexsort((gram, np.frombuffer(b"".join(rows["often"]), np.uint32), row))
    gram = gram[order]
    shared = np.bincount(row, minlength=len(sizes))
    ends = np.cumsum(shared)
    # Partners share at least this part of the larger set, so among so many of the rarest one is common to both.
    rare = sizes - -(-percent * sizes // 100) + 1 - (sizes - shared)
    may = (rare > 0) & (shared > 0)
    spans = [(e - s, e, r) if ok else None for e, s, r, ok in zip(ends, shared, rare, may, strict=True)]
    return pa.table(
        [
            about["keys"].combine_chunks().flatten(),
            about["ids"].combine_chunks().flatten(),
            pa.array(sizes),
            pa.array([gram[s[0] : s[0] + s[2]] if s else None for s in spans], pa.list_(pa.int64())),
            _binary([_bytes(gram[s[0] : s[1]]) if s else None for s in spans]),
        ],
        names=schema.names,
    )


def linked(sizes: np.ndarray, grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all rows of ``left`` and ``right`` that are linked to each other.

    A row of the product is the sum of the columns of its n-grams.  Only rows that links do not connect
    yet matter.  In a group of copies one link connects a row to all the others, so where columns
    are full a row is multiplied with a few others first, then with twice as many of those still apart.
    """
    width, begin = np.zeros((2, len(sizes)), np.int64)
    width[right] = [len(grams[r]) for r in right]
    begin[right] = np.cumsum(width[right]) - width[right]
    columns, column = np.unique(np.concatenate([grams[r] for r in right]), return_inverse=True)
    owner = np.repeat(right, width[right])[np.argsort(column, kind="stable")]
    count = np.bincount(column, minlength=len(columns))
    start = np.cumsum(count) - count
    label, found, own = np.arange(len(sizes)), [], np.zeros(len(columns), bool)

    def connect(row: int, others: np.ndarray, overlap: np.ndarray) -> None:
        near = others[(100 * overlap >= percent * (sizes[others] + sizes[row] - overlap)) & (overlap > 0)]
        groups, one = np.unique(label[near], return_index=True)
        new = groups != label[row]
        if new.any():
            found.extend((int(row), int(k)) for k in near[one[new]])
            label[np.isin(label, groups[new])] = label[row]

    for row in left:
        apart = right[label[right] != label[row]]
        if not len(apart) or not len(columns):
            continue
        at = np.searchsorted(columns, grams[row])
        at = at[columns[np.minimum(at, len(columns) - 1)] == grams[row]]
        if FULL * count[at].sum() < width[apart].sum():
            overlap = np.bincount(owner[spans(start[at], count[at])], minlength=len(sizes))
            connect(row, apart, overlap[apart])
            continue
        own[at], some = True, FIRST
        while len(apart):
            part = apart[:some]
            shared = own[column[spans(begin[part], width[part])]]
            connect(row, part, np.bincount(np.repeat(np.arange(len(part)), width[part])[shared], minlength=len(part)))
            apart, some = apart[some:], 2 * some
            apart = apart[label[apart] != label[row]]
        own[at] = False
    return found


def _row_blocks(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Lay out the candidates of each group in products of row blocks: unit, a, b, own, key, size, grams.

    Small groups are packed together; a large one is cut into blocks, each of which meets each.
    """
    sizes = groups.groupBy("comp").count().select("comp", F.ceil(F.col("count") / ROWS).cast("int").alias("blocks"))
    packs = max(1, -(-groups.count() // ROWS))
    placed = groups.join(sizes, "comp").select(
        F.col("node").alias("key"),
        "blocks",
        F.when(F.col("blocks") > 1, F.col("comp")).otherwise(F.pmod(F.xxhash64("comp"), F.lit(packs))).alias("unit"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"),
    )
    met = candidates.join(placed, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("unit", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "blocks", "key", "size", "grams")


def _product(table: pa.Table, percent: int) -> pa.Table:
    own, keys = table["own"].to_numpy(), table["key"].to_numpy()
    grams = [np.frombuffer(x, np.int64) for x in table["grams"].to_pylist()]
    a, b = table["a"][0].as_py(), table["b"][0].as_py()
    left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
    pairs = linked(table["size"].to_numpy(), grams, left, right, percent) if len(left) and len(right) else []
    return pa.table({"src": pa.array([int(keys[i]) for i, _ in pairs], pa.int64()), "dst": pa.array([int(keys[j]) for _, j in pairs], pa.int64())})


def _components(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(key, size, id, component_id, keeper) of every distinct text.

    ``id`` is the smallest ID with that text and ``keeper`` says whether it is the one text that
    stands for its component.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).groupBy("text").agg(F.min("id").alias("id")).withColumn("key", F.xxhash64("text"))
    kind = T.StructType(
        [
            T.StructField("key", T.LongType()),
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("size", T.LongType()),
            T.StructField("rarest", T.ArrayType(T.LongType())),
            T.StructField("grams", T.BinaryType()),
        ]
    )
    incidence = _column_blocks(texts, blocks)
    shared = incidence.groupBy("block").applyInArrow(_shared_columns, incidence.schema)
    sets = stored(shared.groupBy("chunk").applyInArrow(lambda table: _rarest(table, percent, kind), kind), "sets")

    lists = sets.where("rarest is not null").select("key", F.explode("rarest").alias("gram"))
    heads = lists.groupBy("gram").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head < last")
    groups = stored(connected_components(lists.join(heads, "gram").select(F.col("key").alias("src"), F.col("head").alias("dst"))), "groups")
    units = _row_blocks(sets.where("rarest is not null").select("key", "size", "grams"), groups)
    links = units.groupBy("unit", "blocks", "a", "b").applyInArrow(lambda table: _product(table, percent), "src long, dst long")
    found = connected_components(links).withColumnRenamed("node", "key")

    members = sets.select("key", "id").join(found, "key")
    least = members.groupBy("comp").agg(F.min(F.struct("id", "key")).alias("least"))
    members = members.select("key", "comp").join(least, "comp").select("key", F.col("least.id").alias("component_id"), F.col("least.key").alias("kept"))
    return sets.select("key", "id", "size").join(members, "key", "left").select(
        "key", "size", "id", F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("kept") == F.col("key"), F.lit(True)).alias("keeper")
    )


def find_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its ID, n_shingles and component_id.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest ID that links lead to.  A text
    without words is linked with nothing, and its component is its own ID.  Rows are told apart by
    text, so one ID with two texts can be in two components.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("row_id"), _key(text_col).alias("key")).join(_components(docs, percent, id_col, text_col), "key")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("row_id"))
    return rows.select(F.col("row_id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component of near duplicates, with all its columns; texts without words all stay."""
    kept = _components(docs, percent, id_col, text_col).where("keeper").select("key", "size", "id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), _key(text_col).alias("key")).join(kept, "key")
    rows = rows.where((F.col("size") == 0) | F.col("row_id").eqNullSafe(F.col("id")))
    return rows.dropDuplicates(["row_id", "key"]).select("row.*")


def _key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
