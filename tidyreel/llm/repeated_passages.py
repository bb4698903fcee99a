"""Passages that documents repeat from earlier ones, found with phrase automata.

A passage is repeated where 50 consecutive words also stand in a document with a smaller id.

1. Every window of 50 words picks the phrase of 14 words in it that hashes lowest. Equal windows pick
   equal phrases, and neighbours mostly the same one, so a twentieth of all phrases stands for every
   window. Phrases picked in two or more documents are the recurring ones.
2. Documents are dealt to shards. Each shard gets the recurring phrases of its own documents, compiles
   them into an Aho-Corasick automaton whose letters are words, and streams its documents through it.
3. Windows around the phrases located are compared exactly, by hashes of all their words. Runs of
   windows that documents share as a whole are settled together, only the rest one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.tables import documents, identified_texts, shuffle_width, stored

WINDOW, PHRASE = 50, 14
#: Windows settled together at most; only one phrase repeated over and over makes longer runs.
LONGEST_RUN = 64

#: Bits of the filter that keeps most other texts out of the last shuffle: 16 MB, whatever the input's size.
FILTER_BITS = 27

LOCATED = ("doc_id long, text_hash long, n_words long, kept_sha256 string, "
           "runs array<struct<run:long,at:int,windows:array<long>>>")
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    Words are separated by ASCII white space and compared as they are. A word is removed when a
    window of 50 words over it also starts in a document with a smaller id. Windows are judged on
    the texts as given. ``kept_sha256`` is the hash of the kept words joined by single spaces. A null
    text has no words, and a text of fewer than 50 loses none. Rows sharing an id remove nothing
    from each other; a row without an id neither loses words nor makes others lose any.
    """
    shards = shuffle_width(docs.sparkSession)
    texts = identified_texts(docs, id_col, text_col).withColumns(
        {"shard": F.expr(f"cast(pmod(xxhash64(doc_id, octet_length(text)), {shards}) as int)"), "text_hash": F.xxhash64("text")})
    phrases = _recurring_phrases(texts)
    dealt = (phrases.select("shard", "phrase", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                             F.lit(None).cast("long").alias("text_hash"))
             .unionByName(texts.withColumn("phrase", F.lit(None).cast("string")))
             .repartitionById(shards, "shard").sortWithinPartitions(F.col("phrase").isNull()))
    located = stored(dealt.select("phrase", "doc_id", "text", "text_hash").mapInArrow(_locate, LOCATED), "located")
    runs = located.where("doc_id is not null").select("doc_id", "text_hash", F.inline("runs"))
    distinct = stored(runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.first("windows").alias("windows")), "distinct-runs")
    windows = distinct.select("run", "first", F.posexplode("windows").alias("step", "window"))
    earliest = windows.groupBy("window").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    single = windows.join(earliest, "window").where("low < first").select("run", "first", "step")
    # Later documents lose a run as a whole, its first document the single windows that are older, wherever it has the run.
    settled = distinct.select("run", "first", F.lit(None).cast("int").alias("step")).unionByName(single)
    begin = F.col("at") + F.coalesce("step", F.lit(0))
    repeats = (runs.select("doc_id", "text_hash", "run", "at", F.size("windows").alias("size")).join(settled, "run")
               .where("if(step is null, first < doc_id, first = doc_id)")
               .select("doc_id", "text_hash", begin.alias("at"), (begin + F.when(F.col("step").isNull(), F.col("size")).otherwise(1)).alias("to"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "to")).alias("spans")))
    repeats = stored(repeats, "repeats")
    whole = (located.select("doc_id", "text_hash", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
             .join(repeats, ["doc_id", "text_hash"], "left_anti").drop("text_hash"))
    cut = (texts.select("doc_id", "text_hash", "text").where(_among(repeats)).join(repeats, ["doc_id", "text_hash"])
           .select("doc_id", "text", F.col("spans.at").alias("starts"), F.col("spans.to").alias("ends")).mapInArrow(_remove, RESULT))
    return whole.unionByName(cut)


def _among(rows: DataFrame) -> Column:
    """Is a text perhaps one of ``rows``? True for all of them and for few others, by a filter of fixed size."""
    bit = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash"), 64 - FILTER_BITS)
    words_set = (rows.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[words_set["word"].to_numpy()] = words_set["bits"].to_numpy()
    known = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def among(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((known.value[at >> 6] >> (at & 63)) & 1 == 1)

    return among(bit)


def repeated_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that the documents table repeats."""
    return repeated_passages(documents(spark, folder))


def _recurring_phrases(texts: DataFrame) -> DataFrame:
    """Phrases picked in two or more documents, once for each shard that has one of them.

    Counting first within a shard keeps the rows of a very common phrase down to one per shard.
    """
    picked = texts.select("shard", "doc_id", "text").where("doc_id is not null").mapInArrow(_pick, "shard int, doc_id long, phrase string")
    bounds = (F.min("low").alias("low"), F.max("high").alias("high"))
    by_shard = picked.groupBy("phrase", "shard").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return (by_shard.groupBy("phrase").agg(*bounds, F.collect_list("shard").alias("shards")).where("low < high")
            .select("phrase", F.explode("shards").alias("shard")))


def _letters(hashes: np.ndarray) -> np.ndarray:
    """One ASCII letter per word. With few letters an automaton's nodes stay small, and so fast to leave."""
    return (hashes & np.uint64(63)).astype(np.uint8) + np.uint8(ord("0"))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _runs(found: words.Words, lowest: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of wanted windows of one text that picked the same phrase: their starts and ends."""
    at = np.flatnonzero(wanted)
    text = np.searchsorted(found.bounds, at, side="right")
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(text) > 0) | (lowest[at[1:]] != lowest[at[:-1]])
    first = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(place % LONGEST_RUN == 0)
    return at[first], at[np.append(first[1:], len(at)) - 1] + 1 if len(at) else at


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.text_slices(batch.column("text")):
            found = words.find_words(data, offsets, words.SPACED, False)
            if len(found.starts) < WINDOW:
                continue
            hashes = found.hashes()
            phrases = words.window_hashes(hashes, PHRASE)
            lowest = _lowest(phrases, WINDOW - PHRASE + 1)
            starts, _ = _runs(found, lowest, words.window_starts(found.bounds, WINDOW)[: len(lowest)])
            choices = np.arange(WINDOW - PHRASE + 1)
            at = starts + np.argmin(phrases[starts[:, None] + choices], axis=1)
            spelled = _letters(hashes)[at[:, None] + np.arange(PHRASE)]
            ends = (np.arange(len(at) + 1) * PHRASE).astype(np.int32)
            rows = pa.array(row + np.searchsorted(found.bounds, at, side="right") - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard").take(rows), batch.column("doc_id").take(rows),
                 pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(spelled.tobytes())])],
                names=["shard", "doc_id", "phrase"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard's automaton from its phrases, which come first, and stream its documents through it."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for batch in batches:
        known = batch.num_rows - batch.column("phrase").null_count
        for phrase in batch.column("phrase").slice(0, known).to_pylist():
            automaton.add_word(phrase)
        if known == batch.num_rows:
            continue
        if automaton.kind == ahocorasick.TRIE:
            automaton.make_automaton()
        batch = batch.slice(known)
        for row, data, offsets in words.text_slices(batch.column("text")):
            yield _located(automaton, batch.slice(row, len(offsets) - 1), words.find_words(data, offsets, words.SPACED, False))


def _located(automaton: ahocorasick.Automaton, batch: pa.RecordBatch, found: words.Words) -> pa.RecordBatch:
    starts = ends = windows = np.zeros(0, dtype=np.int64)
    if automaton.kind == ahocorasick.AHOCORASICK and len(found.starts) >= WINDOW:
        hashes = found.hashes()
        phrases = words.window_hashes(hashes, PHRASE)
        there = np.fromiter((end for end, _ in automaton.iter(_letters(hashes).tobytes().decode("ascii"))), dtype=np.int64)
        located = np.full(len(phrases), np.iinfo(np.uint64).max, dtype=np.uint64)
        located[there - PHRASE + 1] = phrases[there - PHRASE + 1]
        lowest = _lowest(phrases, WINDOW - PHRASE + 1)
        wanted = words.window_starts(found.bounds, WINDOW)[: len(lowest)] & (_lowest(located, WINDOW - PHRASE + 1) == lowest)
        starts, ends = _runs(found, lowest, wanted)
        windows = words.window_hashes(hashes, WINDOW)
    chosen = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    own = windows[np.arange(chosen[-1]) + np.repeat(starts - chosen[:-1], ends - starts)].astype(np.uint64)
    whole = words.mix(np.add.reduceat(words.mix(own + np.uint64(1)), chosen[:-1]) + own[chosen[:-1]]) if len(starts) else own
    per_text = np.searchsorted(starts, found.bounds)
    at = starts - found.bounds[np.searchsorted(found.bounds, starts, side="right") - 1]
    runs = pa.StructArray.from_arrays(
        [pa.array(whole.view(np.int64)), pa.array(at.astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(chosen.astype(np.int32)), pa.array(own.view(np.int64)))], names=["run", "at", "windows"])
    # Hashed as if nothing is removed, which holds for most texts; only the others are read once more.
    joined, bounds = found.joined(np.ones(len(found.starts), dtype=bool))
    hashed = [hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(found.bounds)), pa.array(hashed, pa.string()),
         pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), runs)],
        names=["doc_id", "text_hash", "n_words", "kept_sha256", "runs"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.text_slices(batch.column("text")):
            found, count = words.find_words(data, offsets, words.SPACED, False), len(offsets) - 1
            cover = np.zeros(len(found.starts) + 1, dtype=np.int64)
            for name, change, reach in (("starts", 1, 0), ("ends", -1, WINDOW - 1)):
                spans = batch.column(name).slice(row, count)
                text = np.repeat(np.arange(count), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                np.add.at(cover, spans.flatten().to_numpy() + found.bounds[text] + reach, change)
            kept = np.cumsum(cover[:-1]) == 0
            joined, bounds = found.joined(kept)
            left = np.concatenate([[0], np.cumsum(kept)])[found.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, count), pa.array(np.diff(found.bounds)), pa.array(np.diff(found.bounds) - np.diff(left)),
                 pa.array([hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)])],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])
