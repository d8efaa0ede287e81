"""Near-duplicate documents by Order MinHash, checked by banded alignment.

Order MinHash samples, for each of ``SKETCHES`` random orders, the ``SAMPLED``
smallest k-mers of a text (k = 5 words, repeated k-mers numbered by occurrence) and
hashes them in the order in which they stand in the text. Two texts share a sketch
only if they have the same passages in the same order, so sketches follow edit
similarity, where plain MinHash sees only which passages occur.

The smallest and the largest id among the texts that share a sketch are its ends. Each text
is first compared with the end that it has most sketches in common with, so a group of a
thousand copies costs one comparison a member. Every comparison aligns the two word sequences in a band around the
diagonal and counts the words to insert, delete or replace. A pair is linked if at least
``MIN_SIMILARITY`` of the longer text stands unchanged. Linked documents form a class;
exact copies are joined to it first, by a digest of their text, and cost no comparison.

Where texts of several classes still share a sketch, they are dealt into small groups by
chance, whose ends are one member of the first and one of the last class in the group, and
each text is again compared with one end. That is repeated for as long as it joins many of
them, so a large group of texts that differ from its ends, but not from each other, costs
each member a few comparisons as well.

What is left are mostly texts with a common passage. Of these, every pair from different
classes is looked at. Each text has a profile, its number of words in each of ``PROFILE`` hash
buckets. Profiles that are further apart than the allowed changes can bring them rule a pair
out for certain; all others are aligned. With that many buckets different words seldom meet
in one, so few pairs are aligned that have too few words in common. So each pair that shares a sketch ends up in one
class or is known not to be linked.

Two texts with a share J of common k-mers share one sketch with a chance near J**2. With 72
sketches a pair with J = 0.8 (one word in 50 changed) is never missed in practice, and one
with J = 0.5 less than once in 10**8 pairs. Where every fifth word is changed, at the limit
of what counts as linked, J is about 0.2 and nine in ten pairs are found.

Defined cases: a null text is like no other, its document a class of its own; empty
texts are copies of each other. A text under five words is one k-mer. Rows that share
a doc_id are taken as one document. An empty table gives an empty result. Other
columns do not matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm.batches import limit_batches, slices
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

SHINGLE_WORDS = 5
SAMPLED = 2
SKETCHES = 72
MIN_SIMILARITY = 0.8

#: Marks for ids whose texts are compared (half a megabyte).
ID_BUCKETS = 1 << 22

#: Buckets of a text's profile, one byte each, and of the short form that is compared first.
PROFILE, SHORT_PROFILE = 1 << 11, 1 << 7
#: Members of a group whose profiles are compared in one go, and rows in one part of the shuffle.
BLOCK, PART_ROWS = 1 << 10, 25_000

#: Members of the small groups that texts of several classes are dealt into.
DEALT = 8
#: Another round of small groups follows while at least one in so many comparisons joins two texts.
WORTHWHILE = 64

#: Half width of the first band; wider ones follow only where it cannot decide.
BAND = 16
#: Pairs aligned side by side, and array cells handled at once.
LANES, CELLS = 512, 1 << 20
#: Bytes of texts that a task compares at once, if a single pair is not longer.
SLICE = 1 << 21

_RANDOM = np.random.default_rng(7)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_SKETCH_FACTORS = _RANDOM.integers(1, 1 << 63, SKETCHES, np.uint64) | np.uint64(1)


def word_numbers(text: str) -> np.ndarray:
    words = text.lower().encode().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each k-mer in text order; equal k-mers differ by their occurrence."""
    if len(words) < SHINGLE_WORDS:
        words = np.pad(words, (0, SHINGLE_WORDS - len(words)))
    count = len(words) - SHINGLE_WORDS + 1
    hashes = sum(words[i : i + count].astype(np.uint64) * factor for i, factor in enumerate(_WORD_FACTORS))
    hashes = _mixed(hashes)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    places = np.arange(count)
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
    hashes[order] = ordered + occurrence.astype(np.uint64) * _WORD_FACTORS[0]
    return hashes


def order_sketches(words: np.ndarray) -> np.ndarray:
    """``SKETCHES`` numbers; two texts share one if they share its sampled k-mers in the same order."""
    hashes = shingle_hashes(words)
    sampled = min(SAMPLED, len(hashes))
    sketches = np.empty(SKETCHES, np.uint64)
    step = max(1, CELLS // len(hashes))
    for start in range(0, SKETCHES, step):
        factors = _SKETCH_FACTORS[start : start + step, None]
        values = hashes[None, :] * factors
        values ^= values >> np.uint64(32)
        chosen = np.argpartition(values, sampled - 1, axis=1)[:, :sampled]
        chosen.sort(axis=1)
        combined = factors[:, 0].copy()
        for column in chosen.T:
            combined = _mixed(combined + hashes[column])
        sketches[start : start + step] = combined
    return sketches


def profile(words: np.ndarray) -> bytes:
    """Words in each bucket, up to 255; cutting higher counts never sets two profiles further apart."""
    # Checksums of words that differ in a few letters only are related; mixed ones are not.
    buckets = _mixed(words.astype(np.uint64)) % np.uint64(PROFILE)
    return np.minimum(np.bincount(buckets.astype(np.int64), minlength=PROFILE), 255).astype(np.uint8).tobytes()


SKETCHED = "doc_id long, digest binary, sketches array<long>"


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(slices(batch, 1, SLICE) for batch in batches):
        texts = [value.as_py() for value in batch.column(1)]
        digests = pa.array([blake2b(text.encode(), digest_size=16).digest() for text in texts], pa.binary())
        sketches = [order_sketches(word_numbers(text)).view(np.int64) for text in texts]
        offsets = pa.array(np.arange(0, len(texts) * SKETCHES + 1, SKETCHES), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sketches)))
        yield pa.RecordBatch.from_arrays([batch.column(0), digests, lists], ["doc_id", "digest", "sketches"])


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(slices(batch, 1, SLICE) for batch in batches):
        words = [word_numbers(text.as_py()) for text in batch.column(1)]
        sizes, profiles = pa.array(map(len, words), pa.int64()), pa.array(map(profile, words), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, profiles], ["doc_id", "n_words", "profile"])


def aligned_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Words to insert, delete or replace, on the best way that stays within ``band`` of the diagonal.

    Never below the true distance, and equal to it wherever it is at most ``band``.
    The pairs' lengths differ by at most ``band``. All pairs are aligned in step.
    """
    rows = max(len(a) for a, _ in pairs)
    width = 2 * band + 1
    left = np.zeros((rows + 1, len(pairs), 1), np.int64)
    right = np.full((len(pairs), rows + width + 1), -1, np.int64)
    for lane, (a, b) in enumerate(pairs):
        left[1 : len(a) + 1, lane, 0] = a
        right[lane, band + 1 : band + 1 + len(b)] = b
    ends = np.array([len(a) for a, _ in pairs])
    shifts = np.array([len(b) - len(a) + band for a, b in pairs])
    found = np.zeros(len(pairs), np.int64)
    steps = np.arange(width)
    far = 1 << 40
    costs = np.tile(np.where(steps >= band, steps - band, far), (len(pairs), 1))
    beyond = np.full((len(pairs), 1), far)
    for row in range(rows + 1):
        if row:
            kept = costs + (right[:, row : row + width] != left[row])
            kept = np.minimum(kept, np.concatenate([costs[:, 1:], beyond], axis=1) + 1)
            if row <= band:
                kept[:, : band - row] = far
                kept[:, band - row] = row
            costs = np.minimum.accumulate(kept - steps, axis=1) + steps
        over = ends == row
        if over.any():
            found[over] = costs[over, shifts[over]]
    return found


def allowed_changes(longest: np.ndarray) -> np.ndarray:
    return np.floor(longest * (1 - MIN_SIMILARITY) + 1e-9).astype(int)


def linked(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each pair of word sequences, whether at least ``MIN_SIMILARITY`` of the longer one is unchanged."""
    counted = {id(words): words for pair in pairs for words in pair}
    counted = {number: Counter(words.tolist()) for number, words in counted.items()}
    longest = np.array([max(len(a), len(b)) for a, b in pairs])
    allowed = allowed_changes(longest)
    result = np.zeros(len(pairs), bool)
    undecided = []
    for i, (a, b) in enumerate(pairs):
        if abs(len(a) - len(b)) <= allowed[i]:
            # Each change spares at most one word of the longer text.
            common = (counted[id(a)] & counted[id(b)]).total()
            if longest[i] - common <= allowed[i]:
                undecided.append(i)
    band = BAND
    while undecided:
        undecided.sort(key=lambda i: -longest[i])
        fitting = [i for i in undecided if abs(len(pairs[i][0]) - len(pairs[i][1])) <= band]
        while fitting:
            # The first pair is the longest.
            lanes = fitting[: min(LANES, max(1, CELLS // int(longest[fitting[0]] + 2 * band)))]
            fitting = fitting[len(lanes) :]
            result[lanes] = aligned_distances([pairs[i] for i in lanes], band) <= allowed[lanes]
        # A way within the band that is too long may have a shorter one outside it.
        undecided = [i for i in undecided if not result[i] and band < allowed[i]]
        band *= 4
    return result


def _linked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(slices(batch, 2, SLICE) for batch in batches):
        # A text is in many pairs where a passage is common.
        numbers = lru_cache(None)(word_numbers)
        same = linked([(numbers(a.as_py()), numbers(b.as_py())) for a, b in zip(batch.column(2), batch.column(3))])
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["node", "to"]).filter(pa.array(same))


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """Each document's sketches (doc_id, sketch) that others have too, with the smallest and largest id and the number of those who do."""
    posted = sketched.select("doc_id", F.explode("sketches").alias("sketch"))
    groups = posted.groupBy("sketch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("size"))
    return posted.join(groups.where("first < last"), "sketch")


def likeliest_pairs(ends: DataFrame) -> DataFrame:
    """Pairs (node, to) of each doc_id with that ``end`` of its groups which comes most often."""
    counted = ends.where("doc_id <> end").groupBy("doc_id", "end").agg((-F.count("*")).alias("rarity"))
    pairs = counted.groupBy("doc_id").agg(F.min(F.struct("rarity", "end")).alias("best")).select("doc_id", "best.end")
    return pairs.select(F.greatest("doc_id", "end").alias("node"), F.least("doc_id", "end").alias("to")).distinct()


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (node, to) of documents, each with one end of the groups that share a sketch with it."""
    return likeliest_pairs(shared.select("doc_id", F.explode(F.array("first", "last")).alias("end")))


def _close_profiles(rows: pa.Table) -> pa.Table:
    """Pairs (node, to) of different classes whose profiles do not rule out a link, among members of the same two blocks."""
    ids, classes, sizes = (rows[name].to_numpy() for name in ("doc_id", "class_id", "n_words"))
    profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
    short = np.minimum(profiles.reshape(len(ids), -1, SHORT_PROFILE).sum(axis=1, dtype=np.int64), 255).astype(np.uint8)

    def close(counts: np.ndarray, one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
        allowed = 2 * allowed_changes(np.maximum(sizes[one], sizes[other])) - np.abs(sizes[one] - sizes[other])
        mine, theirs = counts[one], counts[other]
        return (np.maximum(theirs, mine) - np.minimum(theirs, mine)).sum(axis=1, dtype=np.int64) <= allowed

    places = rows["places"].combine_chunks()
    owners, places = pc.list_parent_indices(places).to_numpy(), pc.list_flatten(places)
    sketch, low, high, block = (places.field(name).to_numpy() for name in ("sketch", "low", "high", "block"))
    order = np.lexsort((block, high, low, sketch))
    new = np.any([np.diff(column[order]) != 0 for column in (sketch, low, high)], axis=0)
    found = [np.zeros(0, np.int64)]
    for members in np.split(order, np.flatnonzero(new) + 1):
        one_block = low[members[0]] == high[members[0]]
        middle = np.count_nonzero(block[members] == low[members[0]])
        texts = owners[members]
        for at, text in enumerate(texts[:middle]):
            others = texts[at + 1 if one_block else middle :]
            others = others[classes[others] != classes[text]]
            others = others[close(short, text, others)]
            found.append(np.maximum(others, text) * len(ids) + np.minimum(others, text))
    # Texts that share many sketches meet in many groups.
    found = np.unique(np.concatenate(found))
    one, other = np.divmod(found, len(ids))
    step = CELLS // PROFILE
    kept = [close(profiles, one[at : at + step], other[at : at + step]) for at in range(0, len(found), step)]
    kept = np.concatenate([np.zeros(0, bool), *kept])
    one, other = ids[one[kept]], ids[other[kept]]
    return pa.table({"node": np.maximum(one, other), "to": np.minimum(one, other)})


def _mixed_sketches(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the ``shared`` sketches that texts of several ``classes`` have: doc_id, class_id, sketch and its size."""
    known = classes.select(F.col("node").alias("doc_id"), F.col("to").alias("class_id"))
    posted = shared.select("doc_id", "sketch").join(known, "doc_id", "left")
    posted = posted.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sizes = posted.groupBy("sketch").agg(F.count("*").alias("size"), F.min("class_id").alias("a"), F.max("class_id").alias("b"))
    return posted.join(sizes.where("a < b").select("sketch", "size"), "sketch")


def dealt_pairs(shared: DataFrame, classes: DataFrame, attempt: int) -> DataFrame:
    """Pairs (node, to) of different classes, each text with one end of its small groups of texts that share a sketch.

    A text's group depends on its id and the ``attempt``, so texts that share many sketches
    meet the same ends in most of them.
    """
    groups = F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.col("size") / DEALT, F.lit(1))))).cast("long")
    members = _mixed_sketches(shared, classes).withColumn("group", F.pmod(F.xxhash64(F.lit(attempt), "doc_id"), groups))
    ends = members.groupBy("sketch", "group").agg(
        *[end(F.struct(F.col("class_id").alias("end_class"), F.col("doc_id").alias("end"))).alias(name) for name, end in (("first", F.min), ("last", F.max))]
    )
    ends = ends.where("first.end_class < last.end_class").select("sketch", "group", F.inline(F.array("first", "last")))
    return likeliest_pairs(members.join(ends, ["sketch", "group"]).where("class_id <> end_class"))


def remaining_pairs(texts: DataFrame, shared: DataFrame, classes: DataFrame, path: str) -> DataFrame:
    """Pairs (node, to) that have one of the ``shared`` sketches in common, are in different ``classes`` and may be linked."""
    _mixed_sketches(shared, classes).withColumn("blocks", F.ceil(F.col("size") / BLOCK)).write.parquet(f"{path}/mixed")
    members = texts.sparkSession.read.parquet(f"{path}/mixed")
    profiles = _only_likely(texts, members).mapInArrow(_profile_rows, "doc_id long, n_words long, profile binary")
    parts = 1 + (members.agg(F.sum("blocks")).first()[0] or 0) // PART_ROWS
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    members = members.withColumn("part", F.pmod(F.xxhash64("sketch", "low", "high"), F.lit(parts)))
    # A text's profile goes to each part once, however many of its sketches are there.
    places = F.collect_list(F.struct("sketch", "low", "high", "block")).alias("places")
    members = members.groupBy("part", "doc_id", "class_id").agg(places).join(profiles, "doc_id")
    return members.groupBy("part").applyInArrow(_close_profiles, "node long, to long").distinct()


def connected(links: DataFrame, path: str) -> DataFrame:
    """The smallest member (to) of each linked document's (node) component, for all but that member.

    ``links`` are pairs with ``node > to``. Every round hangs the neighbours of each
    document on the smallest of them, first the larger ones, then the smaller ones,
    and stores the links under ``path``; the number of rounds grows with the logarithm
    of the longest chain.
    """
    spark, before, number = links.sparkSession, None, 0
    while True:
        links.write.parquet(f"{path}/{number}")
        links = spark.read.parquet(f"{path}/{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before, number = now, number + 1
        both = links.union(links.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = smaller.union(lowest.select("node", F.col("low").alias("to"))).distinct()


def _only_likely(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``texts`` without most of the rows that are not in ``needed``, so that a join shuffles few of them.

    Marks the hash buckets of the needed ids, at most ``ID_BUCKETS``, and lets their rows pass.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    marked = np.zeros(ID_BUCKETS, bool)
    marked[needed.select(bucket.alias("bucket")).distinct().toPandas()["bucket"].to_numpy(np.int64)] = True
    packed = np.packbits(marked)

    @F.pandas_udf("boolean")
    def is_marked(buckets: pd.Series) -> pd.Series:
        numbers = buckets.to_numpy()
        return pd.Series((packed[numbers >> 3] >> (7 - (numbers & 7)) & 1).astype(bool))

    return texts.where(is_marked(bucket))


def store_texts(pairs: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The texts of all documents in ``pairs``, written to ``path``."""
    needed = pairs.select(F.explode(F.array("node", "to")).alias("doc_id")).distinct()
    likely = _only_likely(texts, needed)
    likely.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` whose texts are linked."""
    for column in ("node", "to"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(column), F.col("text").alias(f"{column}_text")), column)
    return pairs.select("node", "to", "node_text", "to_text").mapInArrow(_linked_rows, "node long, to long")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document; class_id is the smallest doc_id of its class."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    limit_batches(spark)
    texts = docs.select("doc_id", "text").where("text is not null")
    texts.mapInArrow(_sketch_rows, SKETCHED).write.parquet(f"{path}/sketches")
    sketched = spark.read.parquet(f"{path}/sketches")
    copies = sketched.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    # Equal texts have equal sketches; any copy's will do.
    distinct = sketched.join(copies, "digest").where("doc_id = copy_of").dropDuplicates(["doc_id"])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    shared = stored(shared_sketches(distinct), "shared")
    pairs = stored(candidate_pairs(shared), "pairs/0")
    # Whoever shares a sketch is in these pairs, so no other texts are needed later.
    texts = store_texts(pairs, texts, f"{path}/texts")
    classes = connected(linked_pairs(pairs, texts), f"{path}/classes-0")
    for attempt in count(1):
        compared = spark.read.parquet(f"{path}/pairs/*")
        pairs = stored(dealt_pairs(shared, classes, attempt).join(compared, ["node", "to"], "left_anti"), f"pairs/{attempt}")
        links = stored(linked_pairs(pairs, texts), f"links/{attempt}")
        found = links.count()
        if found:
            classes = connected(classes.union(links), f"{path}/classes-{attempt}")
        if found * WORTHWHILE <= pairs.count():
            break
    compared = spark.read.parquet(f"{path}/pairs/*")
    pairs = stored(remaining_pairs(texts, shared, classes, path).join(compared, ["node", "to"], "left_anti"), "remaining")
    classes = connected(classes.union(linked_pairs(pairs, texts)), f"{path}/classes")
    classes = classes.select(F.col("node").alias("copy_of"), F.col("to").alias("class"))
    known = sketched.select("doc_id", "digest").join(copies, "digest").join(classes, "copy_of", "left")
    known = known.select("doc_id", F.coalesce("class", "copy_of").alias("class_id"))
    return known.union(docs.where("text is null").select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that another one of their class stands for."""
    spare = duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
