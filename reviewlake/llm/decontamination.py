"""Finding benchmark texts in training documents by suffix arrays, and removing what holds them.

Documents are handled in shards of some million words. All of a shard's suffixes (the text from one
word on) are sorted, so that those beginning with given words lie together. Every suffix of every test
text is then searched in every shard by bisection, which gives its longest verbatim match and all places
of its first words. No document is moved or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.common import WordHasher, stored, text_slices
from reviewlake.sources.tables import read_table

#: Words of a test text that a document must repeat in a row to count as contaminated.
WINDOW = 10
#: Words per shard; a longer document is a shard of its own.
SHARD_WORDS = 1 << 21
#: Bytes of test texts that are searched at a time; more are searched in further passes.
BLOCK_BYTES = 32 << 20


class LetterHasher(WordHasher):
    """Hashes words of letters, digits and non-ASCII characters; the case of A to Z is ignored."""

    def __init__(self) -> None:
        super().__init__()
        code = np.arange(256)
        self.space = ~((code >= 128) | np.isin(code, [*b"0123456789"]) | np.isin(code | 32, range(97, 123)))
        self.values[self.space] = 0


@dataclass
class BenchmarkTexts:
    """The words of some test texts as numbers from 1, a 0 after each text, and where windows begin."""

    vocabulary: np.ndarray
    words: np.ndarray
    left: np.ndarray
    window: np.ndarray
    item: np.ndarray
    names: list[str | None]
    span: int = field(init=False)
    bits: int = field(init=False)

    def __post_init__(self) -> None:
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.span = 62 // self.bits

    @classmethod
    def of(cls, texts: pa.Array, names: list[str | None], window: int) -> BenchmarkTexts:
        hasher, hashes, counts = LetterHasher(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, rows in text_slices(texts):
            found, at = hasher.words(data, rows)
            hashes.append(found)
            counts.append(np.diff(at))
        vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.concatenate(counts)
        item = np.repeat(np.arange(len(counts)), counts + 1)
        place = np.arange(len(item)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
        left = counts[item] - place
        words = np.zeros(len(item), np.int64)
        words[left > 0] = number + 1
        least = np.minimum(counts, window)[item]
        return cls(vocabulary, words, left, np.where(left >= least, least, 0), item, names)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words that no test text has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, bits: int, span: int, depth: int) -> np.ndarray:
    """Places of all words other than 0, ordered by the `depth` words from there on.

    Suffixes are first sorted by `span` words at once. Those still tied are sorted again by the rank of
    what follows, which doubles the number of words compared each time (Larsson and Sadakane, 2007).
    """
    padded, key = np.append(words, np.zeros(span, np.int64)), np.zeros(len(words), np.int64)
    for j in range(span):
        key = key << bits | padded[j:j + len(words)]
    at = np.flatnonzero(words)
    key = key[at]
    order = np.argsort(key)
    at, key = at[order], key[order]
    group = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1])[:len(at)],
                                           np.arange(len(at)), 0))
    rank = np.zeros(len(words) + 1, np.int64)
    rank[at] = group + 1
    while span < depth:
        same = np.append(False, group[1:] == group[:-1])[:len(at)]
        tied = np.flatnonzero(same | np.append(same[1:], False)[:len(at)])
        if not len(tied):
            break
        key = group[tied] << 32 | rank[np.minimum(at[tied] + span, len(words))]
        order = np.argsort(key)
        at[tied], key = at[tied][order], key[order]
        first = np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(tied)), 0)
        group[tied] = tied[np.maximum.accumulate(first)]
        rank[at[tied]] = group[tied] + 1
        span *= 2
    return at


class Shard:
    """The suffix array of some documents' words, each document followed by a 0."""

    def __init__(self, words: np.ndarray, tests: BenchmarkTexts) -> None:
        self.tests, self.words = tests, np.append(words, 0)
        self.order = suffix_array(words, tests.bits, tests.span, int(tests.left.max(initial=0)))

    def compared(self, places: np.ndarray, tests: np.ndarray, depth: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        """How documents' suffixes compare with test suffixes: -1, 0 or 1, and the words in common."""
        sign, common = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        live, step = np.flatnonzero(depth > 0), 0
        while len(live):
            found = np.sign(self.words[places[live] + step] - self.tests.words[tests[live] + step])
            sign[live], step = found, step + 1
            live = live[found == 0]
            common[live] = step
            live = live[depth[live] > step]
        return sign, common

    def bisected(self, tests: np.ndarray, depth: np.ndarray, after: bool = False) -> np.ndarray:
        """The first suffix, in order, that is not before (or is after) each test suffix's `depth` words."""
        low, high = np.zeros(len(tests), np.int64), np.full(len(tests), len(self.order))
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            sign, _ = self.compared(self.order[middle], tests[open_], depth[open_])
            before = sign < after
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]

    def longest(self) -> tuple[np.ndarray, np.ndarray]:
        """Of every test suffix, the longest match in this shard: number of words, and where it begins."""
        every = np.arange(len(self.tests.words))
        best, place = np.zeros(len(every), np.int64), np.zeros(len(every), np.int64)
        if len(self.order):
            point = self.bisected(every, self.tests.left)
            for near in (point - 1, point):
                at = self.order[np.clip(near, 0, len(self.order) - 1)]
                _, common = self.compared(at, every, self.tests.left)
                place = np.where(common > best, at, place)
                best = np.maximum(common, best)
        return best, place

    def hits(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What test windows occur in the documents that begin at `starts`.

        Returns how many more windows begin than end at each word, and the pairs of document and item.
        """
        tests, pairs = self.tests, np.zeros(0, np.int64)
        change, items = np.zeros(len(self.words), np.int64), len(tests.names)
        length, _ = self.longest()
        found = np.flatnonzero((tests.window > 0) & (length >= tests.window))
        low, size = self.bisected(found, tests.window[found]), tests.window[found]
        high = self.bisected(found, size, after=True)
        # Equal windows of several items are one stretch of the suffix array.
        _, first, same = np.unique(low * (size.max(initial=0) + 1) + size, return_index=True,
                                   return_inverse=True)
        members = np.split(np.argsort(same, kind="stable"), np.cumsum(np.bincount(same))[:-1])
        for k, rows in zip(first, members):
            at = self.order[low[k]:high[k]]
            np.add.at(change, at, 1)
            np.add.at(change, at + size[k], -1)
            docs = np.unique(np.searchsorted(starts, at, "right") - 1)
            own = np.unique(tests.item[found[rows]])
            for part in np.array_split(docs, 1 + len(docs) * len(own) // SHARD_WORDS):
                pairs = np.append(pairs, (part[:, None] * items + own).ravel())
            if len(pairs) > 4 * SHARD_WORDS:
                pairs = np.unique(pairs)
        pairs = np.unique(pairs)
        return change, pairs // max(1, items), pairs % max(1, items)


def _shards(batches: Iterator[pa.RecordBatch], tests: BenchmarkTexts
            ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Whole documents in runs of about SHARD_WORDS words: the rows, all words, and each row's first."""
    hasher, rows, words, counts = LetterHasher(), [], [], []

    def shard() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        sizes = np.concatenate(counts) + 1
        return pa.Table.from_batches(rows), np.concatenate(words), np.cumsum(sizes) - sizes

    for batch in batches:
        for first, data, ends in text_slices(batch["text"]):
            hashes, at = hasher.words(data, ends)
            count = np.diff(at)
            spaced = np.zeros(len(hashes) + len(count), np.int64)
            spaced[np.arange(len(hashes)) + np.repeat(np.arange(len(count)), count)] = tests.numbers(hashes)
            rows.append(batch.slice(first, len(count)))
            words.append(spaced)
            counts.append(count)
            if sum(map(len, words)) >= SHARD_WORDS:
                yield shard()
                rows, words, counts = [], [], []
    if rows:
        yield shard()


def _test_blocks(items: DataFrame, window: int, item_col: str, text: str) -> Iterator[tuple[bool, BenchmarkTexts]]:
    """The test texts in blocks of about BLOCK_BYTES bytes, and whether more follow.

    Only one block is on the driver at a time.
    """
    rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        yield block + 1 < blocks, BenchmarkTexts.of(part["text"], part["item"].to_pylist(), window)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  item_col: str = "item_id", text: str = "text") -> DataFrame:
    """Where documents repeat `window` words in a row of a test text.

    Words are runs of letters, digits and non-ASCII characters, the case of A to Z ignored. A test text
    with fewer words counts where all of them are repeated; one without words never does. Returns one row
    per document, repeated ones included: id, n_words, spans (struct of the first word, from 0, and the
    one after the last; they don't touch) and items (ids of the test texts as strings, each once, in
    order; null ids are left out). Null and empty texts have no words.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.lit(0).cast("long").alias(
        "n_words"), F.expr("cast(array() as array<struct<first:long,end:long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for more, tests in _test_blocks(items, window, item_col, text):
        found = _searched(found, tests, more)
        if more:
            found = stored(found, "contamination")
    return found


def _searched(docs: DataFrame, tests: BenchmarkTexts, keep_text: bool) -> DataFrame:
    """Add what one block of test texts finds to the spans and items of earlier ones."""
    columns = [c for c in docs.columns if keep_text or c != "text"]
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts in _shards(batches, tests):
            change, doc, item = Shard(words, tests).hits(starts)
            items = [set(x) for x in rows["items"].to_pylist()]
            for d, i in zip(doc.tolist(), item.tolist()):
                items[d].add(tests.names[i])
            for d, spans in enumerate(rows["spans"].to_pylist()):
                for s in spans:
                    change[starts[d] + s["first"]] += 1
                    change[starts[d] + s["end"]] -= 1
            hit = np.diff(np.cumsum(change) > 0, prepend=False, append=False)
            first, end = np.flatnonzero(hit)[::2], np.flatnonzero(hit)[1::2]
            own = np.searchsorted(starts, first, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(first - starts[own]), pa.array(end - starts[own])], ["first", "end"])
            offsets = pa.array(np.searchsorted(own, np.arange(len(starts) + 1)).astype(np.int32))
            sizes = np.diff(np.append(starts, len(words))) - 1
            made = pa.table({
                "id": rows["id"], "text": rows["text"], "n_words": pa.array(sizes),
                "spans": pa.ListArray.from_arrays(offsets, spans).cast(spans_type),
                "items": pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))})
            yield from made.select(columns).to_batches()

    return docs.mapInArrow(search, docs.select(columns).schema)


def longest_matches(docs: DataFrame, items: DataFrame, least: int = WINDOW, id_col: str = "doc_id",
                    item_col: str = "item_id", text: str = "text") -> DataFrame:
    """Of every suffix of every test text, the longest verbatim match in any document.

    Returns item (its id as a string), item_word (where the suffix begins, from 0), length in words,
    id and word (the document and where the match begins). Of equally long matches, that with the smallest
    id and word of those that the shards report stays. Matches under `least` words are left out.
    """
    rows, out = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), None
    for _, tests in _test_blocks(items, least, item_col, text):
        def search(batches: Iterator[pa.RecordBatch], tests: BenchmarkTexts = tests) -> Iterator[pa.RecordBatch]:
            begins = np.searchsorted(tests.item, tests.item)
            for docs_, words, starts in _shards(batches, tests):
                length, place = Shard(words, tests).longest()
                kept = np.flatnonzero(length >= least)
                doc = np.searchsorted(starts, place[kept], "right") - 1
                yield from pa.table({
                    "item": pa.array([tests.names[i] for i in tests.item[kept]], pa.string()),
                    "item_word": pa.array(kept - begins[kept]), "length": pa.array(length[kept]),
                    "id": docs_["id"].take(pa.array(doc)), "word": pa.array(place[kept] - starts[doc]),
                }).to_batches()

        kind = rows.schema["id"].dataType.simpleString()
        part = rows.mapInArrow(search, f"item string, item_word long, length long, id {kind}, word long")
        out = part if out is None else out.unionByName(part)
    best = out.groupBy("item", "item_word").agg(
        F.min(F.struct((-F.col("length")).alias("_l"), "id", "word")).alias("_b"))
    return best.select("item", "item_word", (-F.col("_b._l")).alias("length"), "_b.id", "_b.word")


def without_test_texts(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The documents, with all their columns, that repeat no `window` words of a test text."""
    found = contamination(docs.select(F.struct(*docs.columns).alias("id"), F.col(text).alias("text")),
                          items, window, "id")
    return found.where(F.size("spans") == 0).select("id.*")


def n_hit(spans: str = "spans") -> Column:
    """The number of words within spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat ten words in a row of a benchmark text, and of
    which ones (a SHA-256 of their ids)."""
    found = contamination(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
