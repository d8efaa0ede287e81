"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by the vocabulary's split pattern and each piece is encoded by
itself. Instead of merging pairs again and again, an Aho-Corasick automaton over
the vocabulary (bytes mapped one to one to Latin-1 characters) finds the longest
token at every byte in one pass. The encoder walks from longest match to longest
match and steps back to a shorter one whenever two neighbours could not stand
side by side in a merged result. That test looks at two tokens only and is
remembered, and no byte position is entered again once it has failed, so the time
is linear in the piece's length, also for megabytes without a blank. A sequence
whose neighbours are all compatible is the one that merging by rank gives.

Tokens are stored as little-endian unsigned 32-bit integers in one binary value:
a quarter of the memory of a column of longs, and ready to be written to training
shards.

Defined cases: a null text is encoded like an empty one, as zero tokens. Rows are
independent, so repeated rows give repeated results and an empty table gives an
empty one. All other columns are kept as they are; columns named like an output
are replaced.
"""

from __future__ import annotations

import base64
import gc
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from cropspark.llm.batches import limit_batches
from cropspark.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Encoded words and pieces that a worker remembers (about 60 MB); as many from before may be kept beside them.
CACHE_SIZE = 300_000
#: Pairs of neighbouring tokens whose compatibility is remembered.
KNOWN_PAIRS = 500_000
#: Longer ones are rare and not remembered, so the caches stay small.
CACHED_CHARS = 64


#: A space that white space precedes and no visible character follows.
SPACE_IN_RUN = regex.compile(r"\s (?!\S)").search


class _Remembered(dict):
    """Results of a function by argument; when it is full, those not asked for since the last time go."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHE_SIZE:
            self._earlier = dict(self)
            self.clear()
        value = self._earlier.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= CACHED_CHARS:
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self._find_pieces = regex.compile(pattern).findall
        self._compatible: dict[tuple[int, int], bool]
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._shorter: dict[int, int | None] = {}
        self._automaton = ahocorasick.Automaton()
        # Only tokens that merging can produce take part in the walk; the others
        # occur only where they are a whole piece.
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            halves = self._last_merge(token, rank)
            if len(token) == 1 or halves:
                self._halves[rank] = halves
                self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        for rank in self._halves:
            token = self.token_bytes[rank]
            prefixes = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next((p for p in prefixes if p in self._halves), None)
        self._automaton.make_automaton()
        self.forget()

    def forget(self) -> None:
        """Give up the memory of remembered words and pairs."""
        self._units = _Remembered(self._encode_unit)
        self._compatible = {}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``; null where merging never makes it."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left in self._halves and right in self._halves and self._stay_apart(left, right, rank):
                return left, right
        return None

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether two tokens form next to each other, up to the merge of rank ``before``.

        Takes back the merges on both sides of the seam, latest first. Merging goes
        by rank and from left to right, so the pair that touches the seam at any
        moment must not rank ahead of the merge taken back last.
        """
        while True:
            joined = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            if joined is not None and joined < before:
                return False
            parts_left, parts_right = self._halves[left], self._halves[right]
            if parts_left and (left > right or not parts_right):
                before, left = left, parts_left[1]
            elif parts_right:
                before, right = right + 1, parts_right[0]
            else:
                return True

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes together gives just these tokens."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) >= KNOWN_PAIRS:
                self._compatible.clear()
            known = self._compatible[left, right] = self._stay_apart(left, right, len(self.ranks))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        longest: list[int | None] = [None] * (size + 1)
        for end, (back, rank) in self._automaton.iter(piece.decode("latin-1")):
            longest[end - back] = rank  # ends ascend, so the longest stays
        token_bytes, shorter, compatible = self.token_bytes, self._shorter, self._compatible
        dead: set[int] = set()
        tokens: list[int] = []
        at, token, last = 0, longest[0], None
        while at < size:
            while token is not None:
                end = at + len(token_bytes[token])
                if end not in dead:
                    if last is None or compatible.get((last, token)) or self.compatible(last, token):
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                at, last, token = end, token, longest[end]
            else:
                dead.add(at)
                at -= len(token_bytes[tokens.pop()])
                token, last = shorter[last], tokens[-1] if tokens else None
        return tokens

    def _encode_unit(self, unit: str) -> bytes:
        pieces = self._find_pieces(unit)
        if len(pieces) > 1:
            # A piece by itself is one piece again, so words and pieces share one memory.
            return b"".join(map(self._units.__getitem__, pieces))
        tokens = self.encode_piece(unit.encode())
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str | None) -> bytes:
        """The text's tokens as little-endian unsigned 32-bit integers.

        The split pattern always starts a new piece at a space next to a visible
        character, so words with the space before them can be encoded and remembered
        one by one. Texts with longer runs of white space are encoded as one unit.
        """
        if not text:
            return b""
        if SPACE_IN_RUN(text):
            return self._encode_unit(text)
        first, *others = text.split(" ")
        return b"".join(map(self._units.__getitem__, [first, *map(" ".__add__, others)]))

    def decode(self, tokens: bytes | None) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def read_rank_file(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The bytes of a rank file (under 1 MB) in a folder, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _with_binary(
    df: DataFrame,
    source: str,
    targets: list[str],
    convert: Callable[[pa.Array], list[list[bytes]]],
    finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``df`` with the ``targets`` (binary) computed from ``source`` batch by batch; ``finish`` runs at the end of each task."""
    kept = df.drop(*[target for target in targets if target != source])
    schema = StructType([*kept.schema.fields])
    for target in targets:
        schema.add(target, BinaryType())

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in given:
            made = [pa.array(column, pa.binary()) for column in convert(batch.column(batch.schema.get_field_index(source)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *targets])
        finish()

    limit_batches(df.sparkSession)
    return kept.mapInArrow(batches, schema)


def _forget_codecs() -> None:
    _codec.cache_clear()
    # What a codec remembers refers back to it.
    gc.collect()


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with each text's tokens in a binary column ``tokens``.

    Python workers outlive their tasks, so each task gives its memory back to the jobs that follow.
    """

    def convert(texts):
        encode = _codec(rank_file, pattern).encode
        return [[encode(text.as_py()) for text in texts]]

    return _with_binary(docs, text_col, ["tokens"], convert, _forget_codecs)


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with the bytes of each row's ``tokens`` in a binary column ``decoded``."""

    def convert(tokens):
        decode = _codec(rank_file, SPLIT_PATTERN).decode
        return [[decode(value.as_py()) for value in tokens]]

    return _with_binary(encoded, "tokens", ["decoded"], convert)


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with each text's ``tokens`` and their bytes, ``decoded``, by one Python worker a task instead of two."""

    def convert(texts):
        codec = _codec(rank_file, SPLIT_PATTERN)
        tokens = [codec.encode(text.as_py()) for text in texts]
        return [tokens, [codec.decode(value) for value in tokens]]

    return _with_binary(docs, "text", ["tokens", "decoded"], convert)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of tokens and decoded bytes for every document.

    The digests let two systems compare their encodings without moving texts.
    """
    rank_file = read_rank_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(docs, rank_file).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
