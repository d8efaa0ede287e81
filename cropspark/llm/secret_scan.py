"""Secret scan: known credential formats, and strings that look randomly drawn.

Known formats are found by pattern: values assigned to a name such as ``token``,
access key ids, and long hexadecimal strings. Keys in no known format are found by
their randomness. Every long run of key characters that mixes letters and digits
is tested against the hypothesis that its characters were drawn evenly and
independently from the alphabet of its encoding (hexadecimal, base 32, base 36 or
base 64), with four tests: chi-squared on the character counts and on the counts of
letters, digits and signs, the number of runs above and below the middle of the
alphabet, and the correlation of neighbours. Fisher's method joins the p values.

A string is dismissed as ordinary text when the hypothesis is rejected. Rejections
are controlled over the whole corpus by the Benjamini-Hochberg rule, in each class
of length by itself: short strings carry less evidence, and without classes the many
long ones would set their limit. At most a share ``FALSE_DISMISSALS`` of what is
dismissed is expected to be a real key. What is not dismissed is reported.

Everything is a DataFrame expression; the corpus-wide rule needs one small table of
p value counts by class.

Positions are code points, the end exclusive. Defined cases: a null text is scanned
like an empty one and has no secrets; redaction leaves it null. Rows are independent
once the limits are known, so repeated rows give equal results and an empty table an
empty one. Other columns are kept; columns named like an output are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cropspark.sources.tables import read_table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: Runs of characters that encoded keys consist of.
KEY_CHARACTER = "[A-Za-z0-9+/_=-]"
KEY_LIKE = KEY_CHARACTER + "{20,}"

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEXADECIMAL, "random": KEY_LIKE}

#: Pattern of a whole string, and the alphabet of its encoding; the first that fits counts.
ENCODINGS = [
    ("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("^(?:[0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
]
BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

FALSE_DISMISSALS = 0.01
#: Steps of the natural log of a p value in the table of counts, and the smallest value told apart.
LOG_STEP, LEAST_LOG = 0.05, -60.0

REPLACEMENT = "[secret]"

#: Positions are summed up in chunks of so many matches.
CHUNK = 256

#: Private-use characters: one stands for key characters inside an assignment, the other for the first where a text has it.
COVERED, OTHER = "\ue000", "\ue001"


def _running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... values, chunk by chunk, so that no long array is copied for each value."""

    def sums(part: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(part, none, lambda done, x: F.array_append(done, x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK))
    chunks = F.transform(starts, lambda start: sums(F.slice(values, start, CHUNK)))
    return _let(
        chunks,
        lambda chunks: F.flatten(
            F.zip_with(
                chunks,
                sums(F.transform(chunks, lambda chunk: F.coalesce(F.try_element_at(chunk, F.lit(-1)), F.lit(0)))),
                lambda chunk, end: F.transform(chunk, lambda x: x + end - F.element_at(chunk, -1)),
            )
        ),
    )


def _ends(text: Column, pattern: str, matches: Column) -> Column:
    """Where a pattern's matches end, from the lengths of what lies between them."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    return _let(F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)), _running_sums)


def _located(text: Column, pattern: str, matches: Column, passes: Column, kind: str) -> Column:
    """Spans of the matches whose flag in ``passes`` is true."""
    spans = F.zip_with(
        _ends(text, pattern, matches),
        F.arrays_zip(matches.alias("match"), passes.alias("passes")),
        lambda end, found: F.struct(
            (end - F.length(found["match"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            end.alias("end"),
            found["passes"].alias("passes"),
        ),
    )
    kept = F.transform(F.filter(spans, lambda s: s["passes"]), lambda s: s.dropFields("passes"))
    return F.when(F.exists(passes, lambda ok: ok), kept).otherwise(F.array().cast("array<struct<start:int,order:int,end:int>>"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _log_tail(z: Column) -> Column:
    """Log of the chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(10.0)), F.lit(-4.0))
    return -F.log1p(F.exp(1.5976 * z + 0.07056 * z * z * z))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def _class_excess(text: Column, alphabet: Column) -> Column:
    """Chi-squared over capitals, small letters, digits and signs, as a standard normal value."""
    share = F.length(text) / F.length(alphabet)
    total, classes = F.lit(0.0), F.lit(-1.0)
    for characters in ("[A-Z]", "[a-z]", "[0-9]", "[+/]"):
        expected = _count(alphabet, characters) * share
        gap = _count(text, characters) - expected
        total += F.when(expected > 0, gap * gap / expected).otherwise(0.0)
        classes += F.when(expected > 0, 1.0).otherwise(0.0)
    return (F.cbrt(total / classes) - (1 - 2 / (9 * classes))) / F.sqrt(2 / (9 * classes))


def _count_excess(text: Column, alphabet: Column) -> Column:
    """Chi-squared over all characters of the alphabet, as a standard normal value."""
    size, n = F.length(alphabet), F.length(text)
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda total, letter: total + F.pow(n - F.length(F.replace(text, letter, F.lit(""))), F.lit(2.0)),
    )
    return (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)


def _neighbours(text: Column, alphabet: Column) -> Column:
    """Each character's place and the next one's, from -1 to 1 around the middle of the alphabet."""
    places = F.transform(F.split(text, ""), lambda c: (2 * F.position(c, alphabet) - 1 - F.length(alphabet)) / F.length(alphabet))
    return _let(
        places,
        lambda p: F.zip_with(
            F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        ),
    )


def randomness_log_p(token: Column) -> Column:
    """Natural log of the p value of "evenly and independently drawn" for one string."""
    alphabet = F.lit(BASE_64)
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.translate(F.regexp_replace(token, "=+", ""), "-_", "+/")
    known = F.struct(alphabet.alias("alphabet"), plain.alias("text"))
    known = _let(known, lambda x: x.withField("text", F.when(x["alphabet"] == BASE_64, x["text"]).otherwise(F.lower(x["text"]))))

    def tests(x: Column) -> Column:
        text, alphabet = x["text"], x["alphabet"]
        steps = F.length(text) - 1
        # Variance of a place: a uniform draw from ``size`` even steps between -1 and 1.
        size = F.length(alphabet)
        variance = (size * size - 1) / (3 * size * size)
        sums = F.aggregate(
            _neighbours(text, alphabet),
            F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("products")),
            lambda total, p: F.struct(
                (total["turns"] + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0)).alias("turns"),
                (total["products"] + p["a"] * p["b"]).alias("products"),
            ),
        )
        two_sided = _let(
            sums,
            lambda s: _log_tail(F.abs(2 * s["turns"] - steps) / F.sqrt(steps))
            + _log_tail(F.abs(s["products"]) / F.sqrt(steps) / variance)
            + 2 * F.ln(F.lit(2.0)),
        )
        return -(_log_tail(_count_excess(text, alphabet)) + _log_tail(_class_excess(text, alphabet)) + two_sided)

    evidence = F.greatest(_let(known, tests), F.lit(0.0))
    return _let(evidence, lambda e: F.ln(1 + e + e * e / 2 + e * e * e / 6) - e)


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token))).cast("int")


def _mixed(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def dismissal_limits(docs: DataFrame) -> dict[int, float]:
    """By length class, the log p value up to which a string counts as ordinary text."""
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(KEY_LIKE), F.lit(0))
    tokens = docs.select(F.explode(F.filter(found, _mixed)).alias("token"))
    step = F.ceil(F.greatest(randomness_log_p(F.col("token")), F.lit(LEAST_LOG)) / LOG_STEP).alias("step")
    counts = tokens.select(_length_class(F.col("token")).alias("length_class"), step).groupBy("length_class", "step").count()
    by_class = Window.partitionBy("length_class")
    upward = by_class.orderBy("step").rangeBetween(Window.unboundedPreceding, 0)
    share = F.sum("count").over(upward) / F.sum("count").over(by_class)
    rejected = counts.withColumn("share", share).where(F.col("step") * LOG_STEP <= F.ln(F.lit(FALSE_DISMISSALS) * F.col("share")))
    # One row for each length class: at most as many as a length has binary digits.
    limits = rejected.groupBy("length_class").agg((F.max("step") * LOG_STEP).alias("limit")).collect()
    return {row.length_class: row.limit for row in limits}


def _drawn(token: Column, limits: dict[int, float]) -> Column:
    """Whether a key-like string is reported: mixed, and not dismissed as ordinary text."""
    limit = F.lit(float("-inf"))
    for length_class, value in limits.items():
        limit = F.when(_length_class(token) == length_class, value).otherwise(limit)
    return F.when(_mixed(token), randomness_log_p(token) > limit).otherwise(False)


def _written(text: Column, pattern: str, matches: Column, passes: Column, change) -> Column:
    """``text`` with ``change`` applied to every match whose flag in ``passes`` is true."""
    new = F.zip_with(matches, passes, lambda match, ok: F.when(ok, change(match)).otherwise(match))
    pieces = F.zip_with(F.split(text, pattern, -1), new, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))
    return F.when(F.exists(passes, lambda ok: ok), F.array_join(F.flatten(pieces), "")).otherwise(text)


def _passing(text: Column, limits: dict[int, float]) -> dict[str, Column]:
    """By kind, a flag for each match of its pattern: whether it is a secret."""
    found = {kind: F.col(f"__found_{kind}") for kind in KINDS}
    values = F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2))
    return {
        "assign": F.when(F.size(found["assign"]) > 0, F.transform(values, lambda v: F.length(v) >= ASSIGNED_VALUE_CHARS)).otherwise(
            F.array().cast("array<boolean>")
        ),
        "access": F.transform(found["access"], lambda _: F.lit(True)),
        "hex": F.transform(found["hex"], lambda _: F.lit(True)),
        "random": F.transform(found["random"], lambda token: _drawn(token, limits)),
    }


def find_secrets(docs: DataFrame, limits: dict[int, float]) -> DataFrame:
    """``docs`` with ``secrets``: sorted spans (start, order, end), ``order`` being the place in ``KINDS``.

    Strings found by their randomness are added where no known format covers them.
    """
    text = F.coalesce("text", F.lit(""))
    # Each step is a column of its own, so that no pattern is matched twice.
    found = docs.drop("secrets").withColumns(
        {f"__found_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()}
    )
    passing = _passing(text, limits)
    found = found.withColumns({f"__passes_{kind}": passing[kind] for kind in KINDS[:3]})
    # Known formats other than assignments lie inside one key-like string. Assignments can reach over several, so their
    # key characters are covered in a text of the same length, whose key-like strings then show what an assignment touches.
    plain = F.translate(text, COVERED, OTHER)
    covered = _written(
        plain, ASSIGNED, F.col("__found_assign"), F.col("__passes_assign"), lambda match: F.regexp_replace(match, KEY_CHARACTER, COVERED)
    )
    touched = F.regexp_extract_all(covered, F.lit(KEY_LIKE.replace("[", f"[{COVERED}")), F.lit(0))
    found = found.withColumn("__touched", F.when(F.size("__found_random") > 0, touched).otherwise(F.array().cast("array<string>")))
    apart = F.zip_with(
        "__found_random",
        "__touched",
        lambda token, seen: F.when(F.contains(seen, F.lit(COVERED)) | token.rlike(HEXADECIMAL) | token.rlike(ACCESS_KEY), False).otherwise(
            _drawn(token, limits)
        ),
    )
    found = found.withColumn("__passes_random", apart)
    spans = {kind: _located(text, PATTERNS[kind], F.col(f"__found_{kind}"), F.col(f"__passes_{kind}"), kind) for kind in KINDS}
    return found.select(*docs.drop("secrets").columns, F.array_sort(F.concat(*spans.values())).alias("secrets"))


def redact(docs: DataFrame, limits: dict[int, float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, kind by kind, by ``REPLACEMENT``."""
    columns = docs.columns
    for kind in KINDS:
        text = F.coalesce("text", F.lit(""))
        found = docs.withColumn(f"__found_{kind}", F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)))
        found = found.withColumn(f"__passes_{kind}", _passing(text, limits)[kind])
        changed = _written(text, PATTERNS[kind], F.col(f"__found_{kind}"), F.col(f"__passes_{kind}"), lambda _: F.lit(REPLACEMENT))
        docs = found.withColumn("text", F.when(F.col("text").isNotNull(), changed)).select(*columns)
    return docs


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["order"]], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, dismissal_limits(docs)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["order"] < KINDS.index("random"))
    kinds = F.transform(base, lambda s: s["order"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, order))).cast("long").alias(f"n_{kind}") for order, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
