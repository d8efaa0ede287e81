"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: small letters, accents dropped, letters of other scripts that
look Latin and digits or signs that stand for letters replaced, so that spellings meant
to evade a word list meet the same entries.

The lexicon is learned from labelled documents. Its entries are word beginnings (four
letters or more) that are far more frequent in toxic documents; an entry's weight is the
log of that ratio. Beginnings catch inflected forms that no list has in full. Where an
entry's word, alone or with a neighbour, stands mostly in clean documents, it becomes an
exception phrase, and a match inside one does not count. One automaton finds entries
and exceptions in a single pass over a text.

The weights of a text's matches are added up and divided by the log of its length; a
logistic curve fitted on the same labelled documents turns that into a score from 0 to 1.

The lexicon is fitted on at most ``LABELLED_DOCUMENTS`` documents (those with the
smallest hashes of their ids), of which near copies count once. Language, source and id
are never part of a score.

Defined cases: null and empty texts have no matches and get the score of a clean text.
Repeated rows get equal scores, an empty table gives an empty result. Without labelled
documents of both kinds the lexicon is empty and every score is 0. Other columns do not
matter.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm.near_duplicates import order_sketches, word_numbers
from cropspark.sources.tables import read_table

LABELLED_DOCUMENTS = 5_000
#: One in so many documents is held out from learning, to measure the scores on.
FOLDS = 5

SHORTEST_ENTRY, LONGEST_ENTRY = 4, 16
#: An entry is so many times as frequent in toxic documents as in clean ones, and has
#: so many standard deviations more toxic documents than chance would give it.
ENTRY_RATIO, ENTRY_DEVIATIONS = 4.0, 7.0
#: Clean documents of an exception phrase at least, and for each toxic one it is in.
EXCEPTION_DOCUMENTS = 5
#: An entry gives way to a longer one that covers this share of its documents.
SAME_COVER = 0.9

#: Digits and signs written for letters.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ѕ": "s", "ј": "j", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
}


class _Folding(dict):
    """What ``str.translate`` writes for each character; worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        sign = chr(code)
        plain, category = unicodedata.normalize("NFKD", sign)[0], unicodedata.category(sign)
        if plain.isascii() and plain.isalpha():
            self[code] = plain.lower()
        elif sign.isalpha():
            self[code] = plain if code < 0x250 else sign
        else:
            # Marks belong to their letter, invisible signs to their word; everything else ends a word.
            self[code] = "" if category == "Cf" or 0x300 <= code < 0x370 else sign if category[0] == "M" else " "
        return self[code]


FOLDING = _Folding({ord(sign): letter for sign, letter in (LEET | HOMOGLYPHS).items()})


def fold(text: str | None) -> str:
    """The text's words in plain small letters, each between two blanks."""
    return f" {' '.join(unicodedata.normalize('NFC', text or '').lower().translate(FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, exception phrases, and the curve from strength to score."""

    entries: dict[str, float]
    exceptions: frozenset[str]
    slope: float
    middle: float

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            automaton.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def matches(self, folded: str) -> list[tuple[int, float]]:
        """Start and weight of the entries that no exception phrase covers."""
        if not self.entries:
            return []
        found = [(end - length + 1, length, weight) for end, (length, weight) in self._automaton.iter(folded)]
        spared = {
            start + shift
            for start, length, weight in found
            if weight is None
            for shift, letter in enumerate(folded[start : start + length - 1])
            if letter == " "
        }
        return [(start, weight) for start, _, weight in found if weight is not None and start not in spared]

    def strength(self, folded: str) -> float:
        """Total weight of the matches by the log of the number of words."""
        return sum(weight for _, weight in self.matches(folded)) / math.log(10 + folded.count(" "))

    def score(self, text: str | None) -> float:
        if not self.entries:
            return 0.0
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * (self.strength(fold(text)) - self.middle)))))


def _word_beginnings(counts: Counter) -> Counter:
    found = Counter()
    for word, count in counts.items():
        for end in range(SHORTEST_ENTRY, min(len(word), LONGEST_ENTRY) + 1):
            found[word[:end]] += count
    return found


def _entries(toxic: list[str], clean: list[str]) -> dict[str, float]:
    in_toxic = _word_beginnings(Counter(word for text in toxic for word in set(text.split())))
    in_clean = _word_beginnings(Counter(word for text in clean for word in set(text.split())))
    share = len(toxic) / (len(toxic) + len(clean))
    ratio = {}
    for entry, count in in_toxic.items():
        both = count + in_clean[entry]
        if count - both * share >= ENTRY_DEVIATIONS * math.sqrt(both * share * (1 - share)):
            ratio[entry] = count / share * (1 - share) / (in_clean[entry] + 0.5)
    marked = {entry for entry, value in ratio.items() if value >= ENTRY_RATIO}
    covered = {entry[:-1] for entry in marked if in_toxic[entry] >= SAME_COVER * in_toxic[entry[:-1]]}
    chosen = marked - covered
    shortest = {e for e in chosen if not any(e[:end] in chosen for end in range(SHORTEST_ENTRY, len(e)))}
    return {entry: math.log(ratio[entry]) for entry in shortest}


def _phrases(lexicon: Lexicon, texts: list[str]) -> Counter:
    """Words in which entries match, alone and with each neighbour."""
    found = Counter()
    for text in texts:
        for start, _ in lexicon.matches(text):
            word = text[start + 1 : text.index(" ", start + 1)]
            before, after = text[:start].rpartition(" ")[2], text[start + len(word) + 2 :].partition(" ")[0]
            found.update({word, f"{before} {word}".strip(), f"{word} {after}".strip()})
    return found


def learn(labelled: list[tuple[str, int]]) -> Lexicon:
    """A lexicon from texts labelled 1 (toxic) or 0."""
    seen: set[int] = set()
    texts: tuple[list[str], list[str]] = ([], [])
    for text, label in labelled:
        sketches = order_sketches(word_numbers(text)).tolist()
        if seen.isdisjoint(sketches):
            texts[label].append(fold(text))
        seen.update(sketches)
    clean, toxic = texts
    entries = _entries(toxic, clean) if toxic and clean else {}
    lexicon = Lexicon(entries, frozenset(), 0.0, 0.0)
    in_clean, in_toxic = _phrases(lexicon, clean), _phrases(lexicon, toxic)
    exceptions = frozenset(phrase for phrase, count in in_clean.items() if count >= EXCEPTION_DOCUMENTS * max(1, in_toxic[phrase]))
    lexicon = Lexicon(entries, exceptions, 0.0, 0.0)
    if not entries:
        return lexicon
    strengths = np.array([lexicon.strength(text) for text in [*clean, *toxic]])
    return Lexicon(entries, exceptions, *_fit_curve(strengths, np.arange(len(strengths)) >= len(clean)))


def _fit_curve(strengths: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton's method with both kinds weighing the same."""
    features = np.stack([strengths, np.ones(len(strengths))], axis=1)
    weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.diag([0.01, 0.0]) * len(labels)
    curve = np.zeros(2)
    for _ in range(50):
        scores = 1 / (1 + np.exp(-features @ curve))
        gradient = features.T @ (weights * (labels - scores)) - penalty @ curve
        curvature = (features * (weights * scores * (1 - scores))[:, None]).T @ features + penalty + np.eye(2) * 1e-9
        curve += np.linalg.solve(curvature, gradient)
    slope = max(curve[0], 1e-6)
    return float(slope), float(-curve[1] / slope)


def _score_rows(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [lexicon.score(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score of every document."""
    return docs.select("doc_id", "text").mapInArrow(partial(_score_rows, lexicon=lexicon), "doc_id long, score double")


def held_out(folds: int, fold_number: int) -> Column:
    """Whether a document's id falls into the fold that learning leaves out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold_number


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the labelled documents (doc_id, toxic) that are not held out."""
    known = labels.where("toxic is not null").where(~held_out(FOLDS, 0)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)  # bounds the broadcast and what is collected
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null").orderBy("doc_id").collect()
    return learn([(row.text, row.toxic) for row in rows])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, learn_lexicon(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(FOLDS, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
