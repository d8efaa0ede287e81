"""Language-model scores: stupid backoff over the corpus's own word pairs.

A word after another one scores count(pair) / count(first word) if the pair occurs in any
other document, else ``BACKOFF`` times the word's share of the corpus. A document's score
is the mean log of its words' scores: low for text unlike the rest. A document's own pairs
never vouch for themselves.

This is a join of exploded pairs with a table of pair counts, partitioned by the hash of
the pair, and a sum by document. Pairs are moved in packed arrays instead of single rows,
so the counting, the join and the sum share one shuffle.

Words are counted exactly, by their 64-bit hash, in a stored table that grows with the
corpus. Words that make up more than one in ``COMMON`` of all words are fewer than that;
every task gets them with their counts, and pairs name them by their place among them.
Rarer words keep their hash, and what their counts change in a document's score is added
by a join with the stored table. Pairs that make up more than one in ``FREQUENT`` of all
pairs are at most that many; they are counted beforehand and sent to every task, so no
part of the shuffle fills with one pair.

Defined cases: null and empty texts have no words and the score is null. The first word of
a text counts by its share. Repeated rows, and rows that share a doc_id, are one document
given more than once: their pairs are added up under the id, once for each row. An empty
table gives an empty result. Other columns do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cropspark.llm.batches import limit_batches, slices
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

BACKOFF = 0.4
COMMON = (1 << 20) - 1
#: Stands for a rarer word where common words have their place.
RARE = COMMON
#: Comes before the first word of a text; no place among the common words.
START = np.full(1, 2**64 - 1, np.uint64)
PAIR_BUCKETS = 1 << 20
#: Rows in which the table of pair counts is added up.
SLICES = 32
FREQUENT = 5_000
#: Pairs in one part of the shuffle, about 8 MB.
PART_PAIRS = 500_000
#: Bytes of texts whose pairs a task holds at once, if a single text is not longer.
SLICE = 1 << 21


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) ^ (second + (first >> np.uint64(7)))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def _text_pairs(texts: pa.Array) -> np.ndarray:
    words = [word_hashes(text.as_py() or "") for text in texts]
    return np.concatenate([pair_hashes(text[:-1], text[1:]) for text in words])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(PAIR_BUCKETS)).astype(np.int64)


def _counted(hashes: np.ndarray, name: str) -> pa.RecordBatch:
    found, counts = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], [name, "count"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(slices(batch, 0, SLICE) for batch in batches):
        yield _counted(np.concatenate([word_hashes(text.as_py() or "") for text in batch.column(0)]), "word")


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts of pairs by bucket, in slices."""
    table = np.zeros(PAIR_BUCKETS, np.int64)
    for batch in chain.from_iterable(slices(batch, 0, SLICE) for batch in batches):
        table += np.bincount(_bucket(_text_pairs(batch.column(0))), minlength=PAIR_BUCKETS)
    packed = [part.tobytes() for part in np.split(table, SLICES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int64()), pa.array(packed)], ["slice", "counts"])


def _added(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in rows["counts"])
    return pa.table({"slice": rows["slice"].slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def _frequent_pairs(batches: Iterator[pa.RecordBatch], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs that fall into full buckets."""
    for batch in chain.from_iterable(slices(batch, 0, SLICE) for batch in batches):
        pairs = _text_pairs(batch.column(0))
        yield _counted(pairs[buckets[_bucket(pairs)]], "pair")


@dataclass(frozen=True)
class CorpusCounts:
    """The number of words, the folder with the count of each, and common words and frequent pairs by hash."""

    words: int
    stored: str
    common: np.ndarray
    #: Logs of the common words' counts, and 0 at ``RARE``.
    logs: np.ndarray
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    frequent_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def log_share(self) -> float:
        """Log of the backed-off score of a word that occurs once."""
        return math.log(BACKOFF / max(1, self.words))

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the common ones, or ``RARE``."""
        if not len(self.common):
            return np.full(len(words), RARE)
        places = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[places] == words, places, RARE)


def _by_hash(rows: DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The rows' hashes in order, and their counts."""
    found = rows.select(name, "count").toPandas()
    hashes = found[name].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy(np.int64)[order]


def count_corpus(docs: DataFrame, common: int = COMMON) -> CorpusCounts:
    """Counts over every text; the driver gets at most ``common`` words and ``FREQUENT`` pairs."""
    spark, stored = docs.sparkSession, work_dir(docs.sparkSession, "word-counts")
    limit_batches(spark)
    texts = docs.select("text")
    counted = texts.mapInArrow(_word_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counted.write.parquet(stored)
    counted = spark.read.parquet(stored)
    words = counted.agg(F.sum("count")).first()[0] or 0
    hashes, counts = _by_hash(counted.where(F.col("count") > words // common), "word")
    logs = np.zeros(RARE + 1)
    logs[: len(counts)] = np.log(counts)
    tallied = texts.mapInArrow(_tally, "slice long, counts binary").groupBy("slice").applyInArrow(_added, "slice long, counts binary")
    table = np.zeros((SLICES, PAIR_BUCKETS // SLICES), np.int64)
    for row in tallied.collect():
        table[row.slice] = np.frombuffer(row.counts, np.int64)
    table = table.ravel()
    least = max(2, int(table.sum()) // FREQUENT)
    full = partial(_frequent_pairs, buckets=table > least)
    pairs = texts.mapInArrow(full, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    return CorpusCounts(words, stored, hashes, logs, *_by_hash(pairs.where(F.col("count") > least), "pair"))


#: What is sent of a part's pairs: their words' places in 40 bits, their document, and how often they stand there.
POSTED = {"low": np.uint32, "high": np.uint8, "docs": np.int64, "times": np.int32}
#: Hashes of the pairs' rarer words, in the order of the pairs.
HASHES = {"firsts": np.uint64, "seconds": np.uint64}
#: What documents score without the pairs sent.
ALONE = {"ids": np.int64, "sizes": np.int64, "scores": np.float64}
PACKED = {**POSTED, **HASHES, **ALONE}


def _post_pairs(batches: Iterator[pa.RecordBatch], counts: CorpusCounts, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows for each part with the pairs of a slice of texts; one of them also has what the documents score without pairs."""
    for batch in chain.from_iterable(slices(batch, 1, SLICE) for batch in batches):
        ids = np.asarray(batch.column(0).to_pylist(), np.int64)
        sizes, scores = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        posted = [(START[:0], START[:0], START[:0], ids[:0], ids[:0], ids[:0], ids[:0])]
        for number, text in enumerate(batch.column(1)):
            words = word_hashes(text.as_py() or "")
            if not len(words):
                continue
            sizes[number], words = len(words), np.concatenate([START, words])
            places = counts.places(words)
            logs = counts.logs[places]
            scores[number] = sizes[number] * counts.log_share + logs[1:].sum()
            pairs, at, times = np.unique(pair_hashes(words[:-1], words[1:]), return_index=True, return_counts=True)
            first, second = places[at], places[at + 1]
            both = (first != RARE) & (second != RARE)
            known = np.minimum(np.searchsorted(counts.frequent, pairs), max(0, len(counts.frequent) - 1))
            frequent = both & (counts.frequent[known] == pairs) if len(counts.frequent) else np.zeros(len(pairs), bool)
            others = counts.frequent_counts[known[frequent]] - times[frequent]
            change = counts.log_share + logs[at[frequent]] + logs[at[frequent] + 1]
            scores[number] += (times[frequent] * (np.log(np.maximum(others, 1)) - change))[others > 0].sum()
            # A common first word's score is complete.
            rest = ~frequent & ((at > 0) | (second == RARE))
            at = at[rest]
            posted.append((pairs[rest], words[at], words[at + 1], first[rest], second[rest], np.full(len(at), ids[number]), times[rest]))
        pairs, firsts, seconds, first, second, docs, times = (np.concatenate(column) for column in zip(*posted))
        codes = first << 20 | second
        columns = [column.astype(kind) for column, kind in zip((codes & 0xFFFFFFFF, codes >> 32, docs, times), POSTED.values())]
        part = (pairs >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        home = int(ids[0]) % parts if len(ids) else 0
        rows = []
        for number in range(parts):
            chosen = order[ends[number] : ends[number + 1]]
            if number == home or len(chosen):
                hashes = firsts[chosen[first[chosen] == RARE]], seconds[chosen[second[chosen] == RARE]]
                alone = (ids, sizes, scores) if number == home else (ids[:0],) * 3
                rows.append((number, *(column.tobytes() for column in (*(column[chosen] for column in columns), *hashes, *alone))))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", *PACKED])


def _in_other_documents(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each pair stands in the other documents."""
    order = np.argsort(pairs, kind="stable")
    starts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order[:1]]))
    others = np.zeros(len(pairs), np.int64)
    if len(pairs):
        totals = np.add.reduceat(times[order].astype(np.int64), starts)
        others[order] = np.repeat(totals, np.diff(starts, append=len(pairs)))
    return others - times


def _join_counts(rows: pa.Table, counts: CorpusCounts) -> pa.Table:
    """Count a part's pairs over all documents, and add up by document what the known ones change.

    Rows with a word say how many times the log of its count belongs to the document's score.
    """
    sent = {name: np.concatenate([np.frombuffer(row.as_py(), kind) for row in rows[name]]) for name, kind in PACKED.items()}
    docs, times = sent["docs"], sent["times"]
    codes = sent["high"].astype(np.int64) << 32 | sent["low"]
    first, second = codes >> 20, codes & RARE
    firsts, seconds = first.astype(np.uint64), second.astype(np.uint64)
    firsts[first == RARE], seconds[second == RARE] = sent["firsts"], sent["seconds"]
    others = _in_other_documents(pair_hashes(firsts, seconds), times)
    known = (others > 0) & ~((first == RARE) & (firsts == START))
    change = np.log(others[known]) - counts.log_share - counts.logs[first[known]] - counts.logs[second[known]]
    changed, owners = np.unique(docs[known], return_inverse=True)
    gains = np.bincount(owners, times[known] * change, minlength=len(changed))
    # A rarer word counts where it is scored by its share, and where a known pair begins with it.
    shares, begins = ~known & (second == RARE), known & (first == RARE)
    words = np.concatenate([seconds[shares], firsts[begins]]).view(np.int64)
    signed = np.concatenate([times[shares], -times[begins]]).astype(np.int64)
    sums = len(sent["ids"]) + len(changed)
    return pa.table({
        "doc_id": np.concatenate([sent["ids"], changed, docs[shares], docs[begins]]),
        "n_words": np.concatenate([sent["sizes"], np.zeros(len(changed) + len(words), np.int64)]),
        "log_score": np.concatenate([sent["scores"], gains, np.zeros(len(words))]),
        "word": pa.array(np.concatenate([np.zeros(sums, np.int64), words]), mask=np.arange(sums + len(words)) < sums),
        "times": np.concatenate([np.zeros(sums, np.int64), signed]),
    })


def score_documents(docs: DataFrame, counts: CorpusCounts) -> DataFrame:
    """doc_id, n_words and score (mean log score of a word) of every document."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "scores")
    parts = max(1, counts.words // PART_PAIRS)
    schema = ", ".join(["part long", *(f"{name} binary" for name in PACKED)])
    posted = docs.select("doc_id", "text").mapInArrow(partial(_post_pairs, counts=counts, parts=parts), schema)

    def join_counts(rows: pa.Table) -> pa.Table:
        return _join_counts(rows, counts)

    joined = posted.groupBy("part").applyInArrow(join_counts, "doc_id long, n_words long, log_score double, word long, times long")
    joined.write.parquet(path)
    joined = spark.read.parquet(path)
    rarer = joined.where("word is not null").join(spark.read.parquet(counts.stored), "word")
    rarer = rarer.select("doc_id", "n_words", (F.col("times") * F.log("count")).alias("log_score"))
    scores = joined.where("word is null").select("doc_id", "n_words", "log_score").union(rarer)
    summed = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return summed.select("doc_id", "n_words", F.try_divide("log_score", "n_words").alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document against all others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(docs, count_corpus(docs))
