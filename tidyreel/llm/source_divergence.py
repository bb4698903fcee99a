"""How the words of a source differ from those of its language and of other sources.

Terms are counted by fixed-width digests; their text stays behind in the shared folder and is joined
back only for the terms of the result. The smallest and largest text of a digest tell whether two
terms share it, and such digests are counted again by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.tables import documents, stored

#: Bytes of terms: letters and all non-ASCII characters.
LETTERS = words.ALPHANUMERIC.copy()
LETTERS[ord("0") : ord("9") + 1] = False
#: A term; ``twin`` is its text if another term has the same digest, else empty.
TERM = ["lang", "digest", "twin"]


@dataclass(frozen=True)
class Settings:
    """Terms count from ``min_documents`` of a language on. Shares are per ``unit``, each count raised by ``smoothing``.

    A task adds up ``held_rows`` counts before it hands them on. At most ``tile_sources`` sources on
    either side are compared at once, over about ``tile_terms`` terms.
    """

    min_documents: int = 30
    smoothing: int = 5
    unit: int = 1_000_000_000
    top_terms: int = 50
    digest_bits: int = 64
    held_rows: int = 1 << 20
    tile_sources: int = 256
    tile_terms: int = 2048


def _distinct(found: words.Words, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An example of each distinct word, and which of them each word is. Equal digests alone do not count as equal."""
    own = digests.copy()
    while True:
        _, example, which = np.unique(own, return_index=True, return_inverse=True)
        other = np.flatnonzero(~found.same(np.arange(len(own)), example[which]))
        if not len(other):
            return example, which
        own[other] = words.mix(own[other] + np.uint64(1))


def _slice_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, settings: Settings) -> pa.Table:
    """Occurrences and documents of each term by group, for the texts of one slice."""
    found = words.find_words(data, offsets, LETTERS, True)
    digests = found.hashes() >> np.uint64(64 - settings.digest_bits)
    example, which = _distinct(found, digests)
    pairs, counts = np.unique(which * len(groups) + words.text_of_word(found.bounds), return_counts=True)
    term, text = np.divmod(pairs, max(len(groups), 1))
    width = int(groups.max(initial=0)) + 1
    cells, place, n_docs = np.unique(term * width + groups[text], return_inverse=True, return_counts=True)
    term, group = np.divmod(cells, width)
    spelled = pa.array([found.data[a:b].tobytes() for a, b in zip(found.starts[example].tolist(), found.ends[example].tolist(), strict=True)], pa.binary())
    return pa.table({"digest": digests[example][term].view(np.int64), "group": group, "n": np.bincount(place, counts, len(cells)).astype(np.int64),
                     "n_docs": n_docs, "term": spelled.take(pa.array(term))})


def _combined(parts: list[pa.Table], groups: list[tuple[str, str]]) -> pa.RecordBatch:
    """The counts of several slices as one batch. ``named`` marks one row per term."""
    rows = pa.concat_tables(parts).combine_chunks()
    digest, group = rows["digest"].to_numpy(), rows["group"].to_numpy()
    order = np.lexsort((group, digest))
    digest, group = digest[order], group[order]
    terms = rows["term"].combine_chunks().take(pa.array(order))
    named = np.ones(len(order), dtype=bool)
    named[1:] = (digest[1:] != digest[:-1]) | ~pc.equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)
    first = named.copy()
    first[1:] |= group[1:] != group[:-1]
    starts = np.flatnonzero(first)
    lang, source = (pa.array([pair[i] for pair in groups], pa.string()) for i in (0, 1))
    sums = [np.add.reduceat(rows[name].to_numpy()[order], starts) if len(starts) else starts for name in ("n", "n_docs")]
    at = pa.array(group[starts])
    return pa.RecordBatch.from_arrays([lang.take(at), source.take(at), pa.array(digest[starts]), *map(pa.array, sums),
                                       terms.take(pa.array(starts)).cast(pa.string()), pa.array(named[starts])],
                                      names=["lang", "source", "digest", "n", "n_docs", "term", "named"])


def term_counts(docs: DataFrame, settings: Settings) -> DataFrame:
    """Partial counts of terms by language and source, to be added up. ``docs`` has ``lang``, ``source`` and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        parts: list[pa.Table] = []
        for batch in batches:
            own = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
            for first, data, offsets in words.text_slices(batch.column("text")):
                numbers = np.array([groups.setdefault(pair, len(groups)) for pair in own[first : first + len(offsets) - 1]])
                parts.append(_slice_counts(data, offsets, numbers, settings))
                if sum(map(len, parts)) > settings.held_rows:
                    yield _combined(parts, list(groups))
                    groups, parts = {}, []
        if parts:
            yield _combined(parts, list(groups))

    return docs.mapInArrow(count, "lang string, source string, digest long, n long, n_docs long, term string, named boolean")


def _frequent(counts: DataFrame, settings: Settings) -> DataFrame:
    """Terms in enough documents of their language, with their occurrences there."""
    return (counts.groupBy(*TERM).agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
            .where(F.col("n_docs") >= settings.min_documents).drop("n_docs"))


def frequent_terms(counts: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The kept terms, their texts, and all counts with terms of equal digests told apart."""
    counts = counts.withColumn("twin", F.lit(""))
    terms = stored(_frequent(counts, settings), "terms")
    texts = stored(counts.where("named").select("digest", "term").join(terms.select("digest").distinct(), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")), "term-texts")
    shared = texts.where("text <> last").select("digest", F.lit(True).alias("shared"))
    if not shared.isEmpty():
        counts = counts.join(shared, "digest", "left").withColumn("twin", F.when(F.col("shared"), F.col("term")).otherwise(F.lit("")))
        terms = stored(_frequent(counts, settings), "terms")
    return terms, texts.select("digest", "text"), counts


def _share(count: str, total: str, settings: Settings) -> Column:
    """One more than the whole units of a smoothed share. Decimals hold products beyond a long."""
    return F.expr(f"1 + ({settings.unit} * cast({count} + {settings.smoothing} as decimal(25, 0))) "
                  f"div cast({total} + {settings.smoothing} * n_terms as decimal(25, 0))")


def _tile_gaps(rows: pa.Table) -> pa.Table:
    """What the terms of one group add to the distance of each two sources, beyond that of sources without them."""
    place, source = np.unique(rows["place"].to_numpy(), return_inverse=True)
    base, tile = np.zeros((2, len(place)), dtype=np.int64)
    base[source], tile[source] = rows["base"].to_numpy(), rows["tile"].to_numpy()
    used = rows["term"].is_valid().to_numpy()
    term = rows["term"].filter(used).combine_chunks().dictionary_encode()
    shares = np.repeat(base[:, None], len(term.dictionary), axis=1)
    shares[source[used], term.indices.to_numpy()] = rows["share"].to_numpy()[used]
    left, right = np.flatnonzero(tile == rows["low"][0].as_py()), np.flatnonzero(tile == rows["high"][0].as_py())
    out = [np.zeros((3, 0), dtype=np.int64)]
    for i in left:
        others = right[right > i]
        gaps = np.abs(shares[others] - shares[i]).sum(axis=1) - np.abs(base[others] - base[i]) * shares.shape[1]
        out.append(np.stack([np.full(len(others), place[i]), place[others], gaps]))
    a, b, gap = np.concatenate(out, axis=1)
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(a), pa.string()), "a": a, "b": b, "gap": gap})


def _source_distances(shares: DataFrame, groups: DataFrame, settings: Settings) -> DataFrame:
    """Distance of every two sources of a language, over all its kept terms.

    A language's sources are compared in tiles and its terms in blocks, so a group is of bounded
    size, and hands on one sum for each two sources. Every block has a row without a term for each
    source, as one that lacks all terms of a block differs from the others too.
    """
    last_block, columns = f"n_terms div {settings.tile_terms}", ["lang", "place", "n_sources", "base", "block", "term", "share"]
    rows = shares.withColumns({"block": F.expr(f"pmod(xxhash64(digest, twin), {last_block} + 1)"), "term": F.concat("digest", F.lit(" "), "twin")})
    everywhere = groups.withColumns({"block": F.explode(F.expr(f"sequence(0L, {last_block})")), "term": F.lit(None).cast("string"), "share": F.col("base")})
    tiled = (rows.select(columns).unionByName(everywhere.select(columns)).withColumn("tile", F.expr(f"place div {settings.tile_sources}"))
             .withColumn("other", F.explode(F.expr(f"sequence(0, (n_sources - 1) div {settings.tile_sources})")))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "n_sources"))
    gaps = (tiled.groupBy("lang", "low", "high", "block").applyInArrow(_tile_gaps, "lang string, a long, b long, gap long")
            .groupBy("lang", "a", "b").agg(F.sum("gap").alias("gap")))
    here = groups.select("lang", "source", "place", "base", "n_terms")
    there = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("base").alias("item_base"))
    pairs = (here.join(there, "lang").where("place <> item_place")
             .withColumns({"a": F.least("place", "item_place"), "b": F.greatest("place", "item_place")}))
    return (pairs.join(gaps, ["lang", "a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    (F.col("n_terms") * F.abs(F.col("base") - F.col("item_base")) + F.coalesce("gap", F.lit(0))).alias("value")))


def source_divergence(docs: DataFrame, settings: Settings = Settings(), lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """Which sources of a language differ most, and by which terms a source stands out.

    Terms are runs of letters and non-ASCII characters, with A-Z as a-z. A language keeps the terms
    in ``min_documents`` of its documents, and each source has a share of every one of them. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item): part
    ``pair`` has every other source of the language with the sum of differences between the shares,
    part ``term`` the ``top_terms`` terms with the largest excess over the share in the language.

    Null texts, languages and sources count as empty. Sources without any kept term have pairs but
    no terms; a language's only source has no pairs. Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
                         for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms, texts, counts = frequent_terms(stored(term_counts(docs, settings), "term-counts"), settings)
    counts = stored(counts.groupBy(*TERM, "source").agg(F.sum("n").alias("n")).join(terms, TERM), "kept-counts")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "n_terms", "lang_total"])
              .withColumns({"base": F.when(F.col("n_terms") > 0, _share("0", "total", settings)).otherwise(0),
                            "place": F.row_number().over(by_source) - 1, "n_sources": F.count("*").over(Window.partitionBy("lang"))}))
    groups = stored(groups, "sources")
    shares = (counts.join(groups, ["lang", "source"])
              .withColumns({"share": _share("n", "total", settings), "excess": _share("n", "total", settings) - _share("lang_n", "lang_total", settings)}))
    best = Window.partitionBy("lang", "source").orderBy(F.col("excess").desc())
    telling = (shares.where("excess > 0").withColumn("rank", F.rank().over(best)).where(F.col("rank") <= settings.top_terms)
               .join(texts, "digest").select("lang", "source", F.lit("term").alias("part"),
                                             F.when(F.col("twin") == "", F.col("text")).otherwise(F.col("twin")).alias("item"), F.col("excess").alias("value")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return (_source_distances(shares, groups, settings).unionByName(telling).withColumn("rank", ranked)
            .where((F.col("part") == "pair") | (F.col("rank") <= settings.top_terms)))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents table differ."""
    return source_divergence(documents(spark, folder))
