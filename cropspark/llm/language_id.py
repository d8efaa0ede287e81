"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every string that occurs in
it. A text is parsed greedily against it: the longest string from the current place that
occurs in the language's text is one phrase, then the next begins. Text in the same
language needs few, long phrases. The number of phrases times the log of the automaton's
text length, for each letter, is the cross-parsing entropy in bits; the language with the
lowest one wins.

Texts are reduced to small letters and single blanks. They are cut into blocks of
``BLOCK`` characters that are parsed side by side, one array step for each character
place; a cut ends a phrase early, in all languages alike. So whole texts are parsed,
however long, with a few operations on arrays for each character.

Each language is learned from at most ``SAMPLE_CHARS`` characters, taken from the
labelled documents with the smallest hashes of their ids (``SAMPLE_DOCUMENTS`` for each
language at most).

Defined cases: a null text, or one without a letter, is ``und`` with score 0. Repeated
rows get equal results, an empty table gives an empty one. Without labelled text every
document is ``und``. Other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cropspark.sources.tables import read_table

SAMPLE_DOCUMENTS = 60
SAMPLE_CHARS = 30_000
#: Letters told apart: the most frequent ones of the labelled text. The rest share one number.
ALPHABET = 120
BLOCK = 512
#: Blocks parsed side by side.
LANES = 4_096

#: One in so many documents, with this remainder, is held out from learning.
FOLDS, HELD_OUT_FOLD = 4, 2
UNDETERMINED = "und"

BLANK, OTHER, FIRST_LETTER = 0, 1, 2


def _letters(text: str) -> np.ndarray:
    """Code points of the small letters of a text, with 0 for all other characters."""
    lowered = text.lower()
    codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
    return np.where(_IS_LETTER[codes], codes, 0)


_IS_LETTER = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Next state by state and symbol, -1 where the string does not occur; state 0 is the start."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    table = np.full((len(following), width), -1, np.int32)
    for state, steps in enumerate(following):
        table[state, list(steps)] = list(steps.values())
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the symbol of each code point, and all automata in one table of steps.

    A step holds twice the row of the next state, plus 1 if a new phrase begins there.
    """

    languages: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each character by text and language, and the number of letters of each text."""
        blocks, owners = [], []
        sizes, letters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for number, text in enumerate(texts):
            codes = _letters(text)
            letters[number] = np.count_nonzero(codes)
            symbols = self.symbols[codes]
            symbols = symbols[(symbols != BLANK) | np.concatenate([[True], symbols[:-1] != BLANK])] if len(symbols) else symbols
            sizes[number] = len(symbols)
            for start in range(0, len(symbols), BLOCK):
                blocks.append(symbols[start : start + BLOCK])
                owners.append(number)
        phrases = np.zeros((len(texts), len(self.languages)))
        order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
        for start in range(0, len(order), LANES):
            lanes = order[start : start + LANES]
            np.add.at(phrases, [owners[i] for i in lanes], self._phrases([blocks[i] for i in lanes]))
        return phrases * self.bits / np.maximum(sizes, 1)[:, None], letters

    def _phrases(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Phrases by block and language; blocks come longest first."""
        lengths = np.array([len(block) for block in blocks])
        places = np.zeros((lengths[0], len(blocks)), np.int32)
        for lane, block in enumerate(blocks):
            places[: len(block), lane] = block
        state = np.repeat(self.starts[:, None], len(blocks), axis=1)
        found = np.ones(state.shape, np.int32)
        active = len(blocks)
        for place, symbols in enumerate(places):
            while lengths[active - 1] <= place:
                active -= 1
            step = self.steps.take(state[:, :active] + symbols[:active])
            found[:, :active] += step & 1
            state[:, :active] = step >> 1
        return found.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and its lead over the second one: 0 (none) to 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        entropy, letters = self.parse([text or "" for text in texts])
        best = entropy.argmin(axis=1)
        ordered = np.sort(entropy, axis=1)
        second = ordered[:, 1] if len(self.languages) > 1 else ordered[:, 0] * 2
        lead = np.where(letters > 0, 1 - ordered[:, 0] / np.maximum(second, 1e-9), 0.0)
        return [self.languages[i] if n else UNDETERMINED for i, n in zip(best, letters)], lead.tolist()


def learn(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from texts by language."""
    codes = {lang: np.concatenate([_letters(f"{text} ") for text in texts])[:SAMPLE_CHARS] for lang, texts in sorted(samples.items())}
    codes = {lang: values for lang, values in codes.items() if values.any()}
    symbols = np.full(0x110000, OTHER, np.int32)
    symbols[0] = BLANK
    if codes:
        known, counts = np.unique(np.concatenate(list(codes.values())), return_counts=True)
        frequent = known[np.lexsort((known, -counts))]
        frequent = frequent[frequent != 0][:ALPHABET]
        symbols[frequent] = FIRST_LETTER + np.arange(len(frequent))
    width = int(symbols.max()) + 1
    tables, starts, bits, row = [], [], [], 0
    for values in codes.values():
        own = symbols[values]
        own = own[(own != BLANK) | np.concatenate([[True], own[:-1] != BLANK])]
        following = suffix_automaton(own.tolist(), width)
        # A missing step ends the phrase: the symbol opens the next one, from the start.
        restart = np.maximum(following[0], 0)
        ended = following < 0
        tables.append(((np.where(ended, restart, following) + row) * width << 1 | ended).astype(np.int32).ravel())
        starts.append(row * width)
        bits.append(np.log2(len(own) + 1))
        row += len(following)
    steps = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    return LanguageModel(list(codes), symbols, steps, np.array(starts, np.int32), np.array(bits))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from the documents (doc_id, text, lang) that have a language and are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    known = docs.where((fold != HELD_OUT_FOLD) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Ranked by id alone, so that no text is sorted; the limit bounds what is collected.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("lang", "place").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return learn(samples)


def _predicted_rows(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores = model.predict([text.as_py() for text in batch.column(1)])
        columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    return docs.select("doc_id", "text").mapInArrow(partial(_predicted_rows, model=model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    predicted = predict_languages(docs, learn_languages(docs))
    return predicted.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
