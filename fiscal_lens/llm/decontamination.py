"""Find documents that contain benchmark items, whole, in pieces or reordered.

Greedy string tiling: the longest run of words that an item and a document share
is marked in both, then the longest among what is left, and so on down to
``MIN_MATCH`` words. The marked share of the item is its coverage. Moving the
sentences of an item around costs little coverage, while common phrases give
little. Karp-Rabin hashes compare all runs of one length at once.

Items and documents meet where they share a seed, a run of ``MIN_MATCH`` words.
The benchmark goes to the executors in blocks of bounded size and each block is
held against all documents, so the corpus is never shuffled. Only pairs whose
seeds could cover enough of the item are tiled.

Words are runs of letters and digits, A-Z in lower case. Null and empty texts,
of documents or items, match nothing. An item shorter than ``MIN_MATCH`` words
matches where it occurs as a whole. Repeated documents or items each count on
their own; texts of any length are read whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import Runs, slices

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# Benchmark words per block; with hashes and positions about 40 bytes each.
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 20

# ASCII letters to lower case, other ASCII characters but digits to spaces; bytes of other letters stay.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and where each text starts among them."""
    parts = [(t or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split() for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=starts[1:])
    everything = np.empty(starts[-1], object)
    everything[:] = [w for p in parts for w in p]
    return pd.util.hash_array(everything, categorize=False), starts


def tile(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in doc, words), longest first."""
    sides = [Runs(item), Runs(doc)]
    marked = [np.zeros(len(item) + 1, np.int64), np.zeros(len(doc) + 1, np.int64)]

    def free_runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = sides[side].of(length)
        before = np.concatenate(([0], np.cumsum(marked[side][:-1])))
        places = np.flatnonzero(before[length : length + len(hashes)] == before[: len(hashes)])
        return places, hashes[places]

    def shared(length: int) -> bool:
        return bool(np.isin(free_runs(0, length)[1], free_runs(1, length)[1]).any())

    tiles, most = [], min(len(item), len(doc))
    while most >= least and shared(least):
        # If a run is shared, so are its parts: search the longest length by halving.
        low = least
        while low < most:
            middle = (low + most + 1) // 2
            low, most = (middle, most) if shared(middle) else (low, middle - 1)
        (at_item, in_item), (at_doc, in_doc) = free_runs(0, low), free_runs(1, low)
        places = defaultdict(list)
        for i, h in zip(at_item[::-1].tolist(), in_item[::-1].tolist(), strict=True):
            places[h].append(i)
        for j in at_doc[np.isin(in_doc, in_item)].tolist():
            if marked[1][j : j + low].any():
                continue
            waiting = places[int(sides[1].of(low)[j])]
            while waiting and marked[0][waiting[-1] : waiting[-1] + low].any():
                waiting.pop()
            if waiting:
                i = waiting.pop()
                tiles.append((i, j, low))
                marked[0][i : i + low] = marked[1][j : j + low] = 1
        most = low - 1 if low > least else 0
    return tiles


class ItemIndex:
    """A block of benchmark items, looked up by the hashes of their seeds."""

    def __init__(self, ids: list, texts: list[str | None], min_match: int = MIN_MATCH):
        self.ids, self.min_match = ids, min_match
        self.words, self.starts = word_hashes(texts)
        sizes = np.diff(self.starts)
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        runs = Runs(self.words)
        for length in set(np.minimum(sizes[sizes > 0], min_match).tolist()):
            hashes = runs.of(length)
            places = np.arange(len(hashes))
            item = np.searchsorted(self.starts, places, "right") - 1
            inside = (places + length <= self.starts[item + 1]) & (np.minimum(sizes[item], min_match) == length)
            places = places[inside]
            order = np.argsort(hashes[places], kind="stable")
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes[places] >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds[length] = hashes[places][order], places[order], known

    def matches(self, texts: list[str | None], min_coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, coverage, tiles) for every text that covers an item enough."""
        words, starts = word_hashes(texts)
        runs = Runs(words)
        covered: dict[int, list[np.ndarray]] = defaultdict(list)
        for length, (hashes, places, known) in self.seeds.items():
            found = runs.of(length)
            at = np.flatnonzero(known[found >> np.uint64(64 - _FILTER_BITS)])
            first, last = np.searchsorted(hashes, found[at], "left"), np.searchsorted(hashes, found[at], "right")
            text = np.searchsorted(starts, at, "right") - 1
            hit = (last > first) & (at + length <= starts[text + 1])
            # Each seed counts once per text, however often the text repeats it.
            seeds = np.unique(np.stack([text[hit], first[hit], last[hit]]), axis=1)
            for t, a, b in seeds.T.tolist():
                covered[t].append((places[a:b, None] + np.arange(length)).ravel())
        sizes = np.diff(self.starts)
        for t, parts in covered.items():
            # The words that seeds cover bound the coverage from above.
            items = np.searchsorted(self.starts, np.unique(np.concatenate(parts)), "right") - 1
            ks, most = np.unique(items, return_counts=True)
            for k in ks[most >= min_coverage * sizes[ks]].tolist():
                item = self.words[self.starts[k] : self.starts[k + 1]]
                tiles = tile(item, words[starts[t] : starts[t + 1]], min(self.min_match, len(item)))
                coverage = sum(size for _, _, size in tiles) / len(item)
                if coverage >= min_coverage:
                    yield t, k, coverage, len(tiles)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about block_words words."""
    total = benchmark.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    n_blocks = int(total // block_words) + 1
    for block in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = rows.select("item_id", "text").collect()
        yield ItemIndex([r.item_id for r in items], [r.text for r in items])


def _per_block(spark: SparkSession, index: ItemIndex, body: Callable) -> Callable:
    shared = spark.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from body(batch, shared.value)

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """doc_id, item_id, coverage and n_tiles of every item that a document covers enough."""
    doc_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType

    def pairs(batch: pa.RecordBatch, index: ItemIndex) -> Iterator[pa.RecordBatch]:
        found = list(index.matches(batch.column("text").to_pylist(), min_coverage))
        if found:
            texts, ks, coverage, tiles = zip(*found, strict=True)
            items = [index.ids[k] for k in ks]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(texts)),
                    pa.array(items, pa.int64()) if set(map(type, items)) <= {int, type(None)} else pa.array(items),
                    pa.array(coverage, pa.float64()),
                    pa.array(tiles, pa.int64()),
                ],
                names=["doc_id", "item_id", "coverage", "n_tiles"],
            )

    schema = T.StructType([T.StructField("doc_id", doc_type), T.StructField("item_id", item_type)])
    schema = schema.add("coverage", "double").add("n_tiles", "long")
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, block_words):
        out = out.union(docs.select("doc_id", "text").mapInArrow(_per_block(docs.sparkSession, index, pairs), schema))
    return out


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The rows of docs that cover no item enough; all columns pass through."""

    def clean(batch: pa.RecordBatch, index: ItemIndex) -> Iterator[pa.RecordBatch]:
        keep = np.ones(batch.num_rows, bool)
        keep[[found[0] for found in index.matches(batch.column(at).to_pylist(), min_coverage)]] = False
        yield batch.filter(pa.array(keep))

    at = docs.columns.index("text")
    for index in _blocks(benchmark, block_words):
        docs = docs.mapInArrow(_per_block(docs.sparkSession, index, clean), docs.schema)
    return docs
