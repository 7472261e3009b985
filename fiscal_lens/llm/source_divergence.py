"""Source divergence audit: how the vocabulary of each source differs from others.

For every language and source the audit compares term probabilities with those of each
other source of the language, and lists the terms that the source uses more than the
language as a whole. The vocabulary of a language are the terms in at least
``MIN_DOCUMENTS`` of its documents; a term is a run of letters or other non-ASCII
characters, A-Z in lower case.

The sorted vocabulary becomes a minimal acyclic transducer, or several for consecutive
parts of it, so that none takes more than one task's memory. All texts then stream
through it and give the ordinals of their terms, which are counted per source. Equal
divergences rank by ordinal. Counts are compared in tiles of neighbouring ordinals, all
sources of a language at a time.

All arithmetic is exact, in billionths. Null text, language or source count as ''. Very
long texts are read whole, repeated documents count each time, a source without terms is
compared like others, and an empty table gives an empty audit. Only the columns text,
lang and source are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.llm.text import END, slices, words_of
from fiscal_lens.llm.transducer import Transducer
from fiscal_lens.operators.ranking import global_position
from fiscal_lens.session import intermediates, materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms in one transducer, and bytes of transducers sent to the executors at once.
TRANSDUCER_TERMS = 1 << 17
BROADCAST_BYTES = 64 << 20
# Terms compared in one tile, and numbers that a tile may hold.
TILE_TERMS, TILE_CELLS = 1 << 12, 1 << 22

# What a byte of text becomes: letters in lower case, bytes of non-ASCII characters, spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts, each text followed by END, and the number of terms per
    text, END included. No text may be null."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    plain = bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]).translate(_TERMS)
    return words_of(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """lang, term and n_docs: in how many documents of the language the term occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, sizes = terms_of(batch.column(0))
            encoded, langs = terms.dictionary_encode(), batch.column(1).dictionary_encode()
            row = np.repeat(np.arange(len(sizes)), sizes)
            lang = langs.indices.to_numpy()[row]
            found = pa.table({"row": row, "lang": lang, "term": encoded.indices}).group_by(["row", "lang", "term"], use_threads=False)
            n = found.aggregate([]).group_by(["lang", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            columns = [langs.dictionary.take(n["lang"].combine_chunks()), encoded.dictionary.take(n["term"].combine_chunks())]
            out = pa.RecordBatch.from_arrays([*columns, n["count_all"].combine_chunks()], ["lang", "term", "n"])
            yield out.filter(pc.not_equal(out["term"], END))

    parts = docs.select("text", "lang").mapInArrow(counted, "lang string, term string, n long")
    return parts.groupBy("lang", "term").agg(F.sum("n").alias("n_docs"))


def transducers(vocabulary: DataFrame) -> DataFrame:
    """One row for each run of up to TRANSDUCER_TERMS terms of a language: its first term
    and ordinal, and the transducer."""

    def built(terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("ordinal")
        spelled = terms["term"].cast(pa.binary()).to_pylist()
        t = Transducer.build(spelled)
        row = {
            "lang": terms["lang"][0].as_py(), "first": spelled[0], "ordinal": terms["ordinal"][0].as_py(), "arcs": t.arcs.tobytes(),
            "targets": t.targets.tobytes(), "skips": t.skips.tobytes(), "accepting": t.accepting.tobytes(), "start": t.start,
        }
        return pa.Table.from_pylist([row])

    run = F.floor(F.col("ordinal") / TRANSDUCER_TERMS).alias("run")
    schema = "lang string, first binary, ordinal long, arcs binary, targets binary, skips binary, accepting binary, start long"
    return vocabulary.groupBy("lang", run).applyInArrow(built, schema)


class Vocabulary:
    """The transducers of one language; terms of others are unknown to it."""

    def __init__(self, rows: list[dict]):
        rows = sorted(rows, key=lambda r: r["ordinal"])
        self.first = np.array([r["first"] for r in rows], object)
        self.parts = [
            (
                r["ordinal"],
                Transducer(
                    np.frombuffer(r["arcs"], np.int64), np.frombuffer(r["targets"], np.int32),
                    np.frombuffer(r["skips"], np.int32), np.frombuffer(r["accepting"], bool), r["start"],
                ),
            )
            for r in rows
        ]

    def ordinals(self, words: pa.Array) -> np.ndarray:
        """The ordinal of each word in the whole vocabulary, -1 for unknown ones."""
        found = np.full(len(words), -1, np.int64)
        part = np.zeros(len(words), np.int64)
        if len(self.parts) > 1:
            spelled = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
            part = np.searchsorted(self.first, spelled, side="right") - 1
        for k, (before, transducer) in enumerate(self.parts):
            here = np.flatnonzero(part == k)
            ordinal = transducer.ordinals(words.take(pa.array(here)))
            found[here] = np.where(ordinal < 0, -1, ordinal + before)
        return found


def term_counts(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """lang, source, ordinal and n: how often each source uses each term. ``stored`` are
    the transducers; the texts pass once through each BROADCAST_BYTES of them."""
    spark = docs.sparkSession
    sizes = stored.select("ordinal", sum(F.length(c) for c in ("arcs", "targets", "skips", "accepting")).alias("size"))
    rounds: list[list[int]] = []
    left = 0
    for ordinal, size in sorted(map(tuple, sizes.collect())):
        if size > left:
            rounds.append([])
            left = BROADCAST_BYTES
        rounds[-1].append(ordinal)
        left -= size
    total = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    for chosen in rounds:
        by_lang: dict[str, list[dict]] = {}
        for row in stored.where(F.col("ordinal").between(chosen[0], chosen[-1])).toArrow().to_pylist():
            by_lang.setdefault(row["lang"], []).append(row)
        shared = spark.sparkContext.broadcast(by_lang)

        def counted(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = {lang: Vocabulary(rows) for lang, rows in shared.value.items()}
            for batch in slices(batches):
                terms, sizes = terms_of(batch.column(0))
                encoded = terms.dictionary_encode()
                codes = encoded.indices.to_numpy()
                langs, sources = batch.column(1).dictionary_encode(), batch.column(2).dictionary_encode()
                lang, source = (np.repeat(x.indices.to_numpy(), sizes) for x in (langs, sources))
                ordinal = np.full(len(codes), -1, np.int64)
                for k, name in enumerate(langs.dictionary.to_pylist()):
                    if name in known:
                        here = lang == k
                        own, at = np.unique(codes[here], return_inverse=True)
                        ordinal[here] = known[name].ordinals(encoded.dictionary.take(pa.array(own)))[at]
                kept = ordinal >= 0
                n = pa.table({"lang": lang[kept], "source": source[kept], "ordinal": ordinal[kept]})
                n = n.group_by(["lang", "source", "ordinal"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                names = [x.dictionary.take(n[c].combine_chunks()) for c, x in (("lang", langs), ("source", sources))]
                numbers = [n[c].combine_chunks() for c in ("ordinal", "count_all")]
                yield pa.RecordBatch.from_arrays([*names, *numbers], ["lang", "source", "ordinal", "n"])

        parts = docs.select("text", "lang", "source").mapInArrow(counted, total.schema)
        total = total.union(materialize(parts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))))
        shared.destroy()
    return total


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)``, in two steps that stay within 64 bits."""
    whole, rest = np.divmod(counts * 31250, totals)
    return 1 + whole * 32000 + rest * 32000 // totals


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much probabilities p differ from q, term by term."""
    return (p - q) * (p - q) // q


def compared(tile: pa.Table) -> pa.Table:
    """The parts of one tile in all divergences: of sources from each other, and of the
    tile's foremost terms of each source from the language."""
    heads = tile.filter(pc.is_null(tile["ordinal"])).sort_by("source")
    cells = tile.filter(pc.is_valid(tile["ordinal"]))
    sources = heads["source"].combine_chunks()
    low, high, size = (heads[c][0].as_py() for c in ("low", "high", "vocabulary"))
    counts = np.zeros((len(sources) + 1, high - low + 1), np.int64)
    at = pc.index_in(cells["source"], sources).to_numpy()
    counts[at, cells["ordinal"].to_numpy() - low] = cells["n"].to_numpy()
    counts[-1] = counts[:-1].sum(0)
    totals = heads["n"].to_numpy()
    totals = np.append(totals, totals.sum())[:, None] + size
    p = billionths(counts + 1, np.maximum(totals, 1))
    others, language = p[:-1], p[-1]

    out = []
    for k in range(len(sources)):
        pairs = np.delete(np.arange(len(sources)), k)
        away = divergence(p[k], others).sum(1)[pairs]
        found = np.flatnonzero((counts[k] > 0) & (p[k] > language))
        value = divergence(p[k][found], language[found])
        first = np.lexsort((found, -value))[:TOP_TERMS]
        n = len(pairs) + len(first)
        item = pa.concat_arrays([sources.take(pa.array(pairs)), pa.nulls(len(first), pa.string())])
        ordinal = pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(found[first] + low)])
        columns = [pa.repeat(heads["lang"][0], n), pa.repeat(sources[k], n), item, ordinal, pa.array(np.append(away, value[first]))]
        out.append(pa.Table.from_arrays(columns, ["lang", "source", "item", "ordinal", "value"]))
    return pa.concat_tables(out)


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank. Part ``pair`` has all other sources of
    the language, ``term`` the TOP_TERMS terms that set the source most apart from it."""
    with intermediates(docs.sparkSession):
        texts = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
        kept = document_frequencies(texts).where(F.col("n_docs") >= MIN_DOCUMENTS).select("lang", "term")
        vocabulary = materialize(global_position(kept, ["lang", "term"], "ordinal"))
        counts = materialize(term_counts(texts, materialize(transducers(vocabulary))))

        groups = texts.groupBy("lang", "source").agg(F.lit(None).cast("long").alias("ordinal"))
        used = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
        langs = vocabulary.groupBy("lang").agg(
            F.count(F.lit(1)).alias("vocabulary"), F.min("ordinal").alias("first"), F.max("ordinal").alias("last")
        )
        groups = materialize(groups.join(used, ["lang", "source"], "left").join(langs, "lang", "left"))
        most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
        width = max(1, min(TILE_TERMS, TILE_CELLS // most))

        def tile(ordinal):
            return F.floor(F.coalesce(ordinal, F.lit(0)) / width)

        heads = groups.select(
            "*", F.explode(F.sequence(tile(F.col("first")), tile(F.col("last")))).alias("tile")
        ).select(
            "lang", "tile", "source", "ordinal", F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"),
            F.greatest(F.col("tile") * width, F.coalesce("first", F.lit(0))).alias("low"),
            F.least((F.col("tile") + 1) * width - 1, F.coalesce("last", F.lit(-1))).alias("high"),
        )
        cells = counts.select("lang", tile(F.col("ordinal")).alias("tile"), "source", "ordinal", "n")
        parts = materialize(
            heads.unionByName(cells, allowMissingColumns=True)
            .groupBy("lang", "tile")
            .applyInArrow(compared, "lang string, source string, item string, ordinal long, value long")
        )

        pairs = parts.where("item IS NOT NULL").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        group = Window.partitionBy("lang", "source")
        terms = parts.where("item IS NULL").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "ordinal")))
        terms = terms.where(F.col("rank") <= TOP_TERMS).drop("item").join(vocabulary, ["lang", "ordinal"])
        columns = ["lang", "source", "part", "item", "value", "rank"]
        ranked = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))
        return materialize(
            ranked.withColumn("part", F.lit("pair")).select(columns)
            .union(terms.withColumn("part", F.lit("term")).withColumnRenamed("term", "item").select(columns)),
            keep=True,
        )
