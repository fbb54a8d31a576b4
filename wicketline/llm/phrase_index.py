"""Find passages of given items in documents with a positional inverted index.

Documents are gathered into blocks.  For each of its words, a block stores the
places where the word occurs.  To find a passage, the place list of its rarest
word in the block names the candidates, and the lists of the other words, shifted
by their distance from it, confirm or drop them, rarest first.  Lists that may be
off by some words give proximity matches in the same way.

Blocks are rows of a written table that tasks search one by one, so neither a
frequent word nor a passage that many documents share gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.llm.tables import BLOCKS_PER_FILE, read_table, written

WINDOW = 10
#: Words of a block; a document with more is cut into parts that share ``OVERLAP`` words.
BLOCK_WORDS = 1 << 18
OVERLAP = 63
#: Items are searched for in portions of about so many bytes of text; each portion is broadcast.
PORTION_BYTES = 2_000_000
ITEM_WORDS = 10_000
#: A-Z becomes a-z; 0-9, a-z and all that isn't ASCII is kept; anything else parts words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
INDEX = """
    terms binary, counts binary, places binary,
    rows array<long>, doc_ids array<long>, starts array<long>, sizes array<int>, n_words array<int>
"""


def parts(text: bytes | None, size: int, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """A text's words in parts of at most ``size``, each after the first repeating ``overlap`` words."""
    start, rest = 0, (text or b"").translate(FOLDED)
    while True:
        words = rest.split(None, size)
        if len(words) <= size:
            yield start, words
            return
        rest = words.pop()
        yield start, words
        start += size - overlap
        rest = b" ".join([*words[size - overlap :], rest])


def _block(words: list[bytes], documents: list[tuple]) -> pa.RecordBatch:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy()
    arrays = [
        pa.array([b" ".join(coded.dictionary.to_pylist())], pa.binary()),
        pa.array([np.bincount(ids, minlength=len(coded.dictionary)).astype("<u4").tobytes()], pa.binary()),
        pa.array([np.argsort(ids, kind="stable").astype("<u4").tobytes()], pa.binary()),
    ]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    arrays += [pa.array([list(column)], pa.list_(kind)) for column, kind in zip(zip(*documents), types)]
    return pa.RecordBatch.from_arrays(
        arrays, ["terms", "counts", "places", "rows", "doc_ids", "starts", "sizes", "n_words"]
    )


def build_index(docs: DataFrame, block_words: int = BLOCK_WORDS, overlap: int = OVERLAP) -> DataFrame:
    """Write the positional index of all words of ``docs``, one row per block of documents.

    Each row of ``docs`` gets a number of its own, so repeated and null doc_ids
    stay apart.  A null text has no words.  Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[bytes] = []
        documents: list[tuple] = []
        for batch in batches:
            rows, doc_ids = batch.column("row").to_pylist(), batch.column("doc_id").to_pylist()
            for row, doc_id, text in zip(rows, doc_ids, batch.column("text")):
                for start, found in parts(text.as_py(), block_words, overlap):
                    documents.append((row, doc_id, start, len(found), len(found) - (overlap if start else 0)))
                    words += found
                    if len(words) >= block_words:
                        yield _block(words, documents)
                        words, documents = [], []
        if documents:
            yield _block(words, documents)

    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text")
    )
    return written(numbered.mapInArrow(index, INDEX), "phrase-index", BLOCKS_PER_FILE)


class Passages:
    """All windows of consecutive words of some items; a shorter item is one window."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.item_ids = [item_id for item_id, _ in items]
        coded = pa.array([w for _, words in items for w in words], pa.binary()).dictionary_encode()
        self.terms, self.words = coded.dictionary, coded.indices.to_numpy()
        sizes = np.array([len(words) for _, words in items], np.int64)
        windows = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(items)), windows)
        first = np.repeat(np.cumsum(sizes) - sizes, windows)
        self.start = first + np.arange(len(first)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(sizes, window)[self.item]
        self.window = window

    def find(self, terms: bytes, counts: bytes, places: bytes, starts: np.ndarray, ends: np.ndarray, slop: int):
        """Window, part of the block, first and last place of each match.

        ``starts`` and ``ends`` bound the parts; no match leaves its part.
        """
        nothing = np.zeros((4, 0), np.int64)
        counts, places = np.frombuffer(counts, "<u4").astype(np.int64), np.frombuffer(places, "<u4").astype(np.int64)
        if not len(places) or not len(self.start):
            return nothing
        known = pa.compute.index_in(self.terms, value_set=pa.array(terms.split(b" "), pa.binary()))
        # Term numbers are multiplied by the block's size below, which passes 32 bits.
        known = known.fill_null(-1).to_numpy().astype(np.int64)[self.words]
        offsets = np.arange(self.window)
        inside = offsets < self.length[:, None]
        word = known[np.where(inside, self.start[:, None] + offsets, 0)]
        complete = np.flatnonzero(((word >= 0) | ~inside).all(axis=1))
        if not len(complete):
            return nothing
        word, inside = word[complete], inside[complete]
        rarity = np.argsort(np.where(inside, counts[word], len(places) + 1), axis=1, kind="stable")
        word = np.take_along_axis(word, rarity, axis=1)
        # Lists one after another, each place made larger than all of earlier lists.
        span = len(places)
        lists = np.repeat(np.arange(len(counts)) * span, counts) + places
        begin = np.cumsum(counts) - counts
        times = counts[word[:, 0]]
        match = np.repeat(np.arange(len(complete)), times)
        anchor = places[np.repeat(begin[word[:, 0]] - np.cumsum(times) + times, times) + np.arange(len(match))]
        part = np.searchsorted(starts, anchor, "right") - 1
        first, last = anchor, anchor
        for k in range(1, self.window):
            needed = k < self.length[complete][match]
            expected = anchor + rarity[match, k] - rarity[match, 0]
            low = np.maximum(expected - slop, starts[part])
            high = np.minimum(expected + slop, ends[part] - 1)
            base = word[match, k] * span
            found = lists[np.minimum(np.searchsorted(lists, base + low), span - 1)] - base
            kept = ~needed | ((found >= low) & (found <= high))
            first = np.where(needed, np.minimum(first, found), first)[kept]
            last = np.where(needed, np.maximum(last, found), last)[kept]
            match, anchor, part = match[kept], anchor[kept], part[kept]
        return np.stack([complete[match], part, first, last])

    def runs(self, found: np.ndarray):
        """Item, part, first place and end of each stretch that an item's matches cover together."""
        window, part, first, last = found
        item = self.item[window]
        order = np.lexsort((last, first, part, item))
        item, part, first, end = item[order], part[order], first[order], last[order] + 1
        if not len(item):
            return item, part, first, end
        group = np.concatenate([[0], np.cumsum((np.diff(item) != 0) | (np.diff(part) != 0))])
        # Groups are set apart, so that one running maximum serves all of them.
        step = int(end.max()) + 1
        reach = np.maximum.accumulate(end + group * step)
        new = np.concatenate([[True], (first + group * step)[1:] > reach[:-1]])
        starts = np.flatnonzero(new)
        ends = np.concatenate([starts[1:], [len(item)]]) - 1
        return item[starts], part[starts], first[starts], (reach - group * step)[ends]


def _item_parts(items: DataFrame, window: int) -> DataFrame:
    """item_id, words (parted by spaces): items, long ones in parts that keep every window whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column("item_id"), batch.column("text").to_pylist()):
                found = [b" ".join(words) for _, words in parts(text, ITEM_WORDS + window, window - 1) if words]
                ids = pa.array([item_id.as_py()] * len(found), batch.schema.field("item_id").type)
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"item_id {kind}, words binary"
    )


def find_passages(
    index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0, portion_bytes: int = PORTION_BYTES
) -> DataFrame:
    """row, doc_id, item_id, first, end: the stretches of documents that windows of an item cover.

    ``first`` and ``end`` count words of the document from 0.  With ``slop`` 0, the
    words of a window follow each other as in the item; else each may be so many
    words off its place as counted from the window's rarest word.  Items with null
    or wordless text match nothing.  A stretch in a part that two blocks share can
    be returned twice.  ``window`` and ``slop`` together must not pass the overlap of
    the index.
    """
    if window + 2 * slop > OVERLAP + 1:
        raise ValueError("such long passages could lie across the parts of a document")
    spark = index.sparkSession
    cut = written(_item_parts(items, window), "items").withColumn("portion_hash", F.abs(F.xxhash64("words") % 1_000_003))
    size = cut.agg(F.sum(F.length("words"))).first()[0] or 0
    portions = int(size // portion_bytes) + 1
    kind = items.schema["item_id"].dataType.simpleString()
    item_type = cut.select("item_id").limit(0).toArrow().schema.field("item_id").type
    schema = f"row long, doc_id long, item_id {kind}, first long, end long"

    def search(portion: int) -> DataFrame:
        rows = cut.filter(F.col("portion_hash") % portions == portion).select("item_id", "words").collect()
        passages = spark.sparkContext.broadcast(Passages([(r.item_id, bytes(r.words).split(b" ")) for r in rows], window))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sought = passages.value
            for batch in batches:
                for block in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                    sizes = np.array(block["sizes"], np.int64)
                    ends = np.cumsum(sizes)
                    starts = ends - sizes
                    found = sought.find(block["terms"], block["counts"], block["places"], starts, ends, slop)
                    item, part, first, end = sought.runs(found)
                    shift = np.array(block["starts"], np.int64)[part] - starts[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.array(block["rows"], np.int64)[part]),
                            pa.array([block["doc_ids"][i] for i in part], pa.int64()),
                            pa.array([sought.item_ids[i] for i in item], item_type),
                            pa.array(first + shift),
                            pa.array(end + shift),
                        ],
                        ["row", "doc_id", "item_id", "first", "end"],
                    )

        return index.drop("n_words").mapInArrow(find, schema)

    found = search(0)
    for portion in range(1, portions):
        found = found.union(search(portion))
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """How much of each document consists of passages of the items.

    One row per row of ``docs``: doc_id, n_words, n_hit (words inside a passage),
    n_items (distinct item_ids with a passage there), items_sha256 (of their
    item_ids, sorted as strings and joined by commas), contaminated.  Null and
    wordless texts have no hit; items with a null id count for n_hit only.
    """
    index = build_index(docs, **options)
    found = written(find_passages(index, items, window), "passages")
    # Stretches in order of their start: each adds what none before it has covered.
    before = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (
        found.withColumn("new", F.greatest(F.col("end") - covered, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .withColumnRenamed("row", "hit_row")
    )
    sizes = (
        index.select(F.explode(F.arrays_zip("rows", "doc_ids", "n_words")).alias("part"))
        .groupBy("part.rows", "part.doc_ids")
        .agg(F.sum("part.n_words").alias("n_words"))
    )
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(hits, sizes["rows"] == hits["hit_row"], "left").select(
        F.col("doc_ids").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
