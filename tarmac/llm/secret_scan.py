"""Find and remove secrets in texts, with Spark SQL functions only.

Three fixed shapes (assigned values, access keys, long hexadecimal strings) are
matched by pattern.  What they leave of other long strings are candidates: a
window slides over each, and the Shannon entropy of its characters is kept up to
date from the counts of the character that enters and the one that leaves.  A
candidate is a secret if any window looks random for the window's own character
class, so a name or a separator beside a secret does not hide it.  Windows that
touch a word of the allow-list do not count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Whole runs only, so a minimum length in the pattern drops the same runs as a later test.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 8

WINDOW = 20
# Class of a window, its pattern, and the least entropy (bits a character) of a secret.
CLASSES = (
    ("hexadecimal", "^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    ("one case and digits", "^(?=.*[0-9])(?=.*[A-Za-z])([a-z0-9]+|[A-Z0-9]+)$", 3.7),
    ("mixed", "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.8),
)
_LATER = "hijklmnopqrstuvwxyz"
# Alphabets and rows of digits are taken to their end, so that no rest of one looks random.
ALLOWED = (
    "(?i)example|sample|placeholder|changeme|x{6,}|0{8,}|0?1234567(?:8(?:90?)?)?"
    f"|abcdefg{''.join(f'(?:{c}' for c in _LATER)}{')?' * len(_LATER)}"
    "|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
)

KINDS = ("assign", "access", "hex", "entropy")


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first, as (start, end, text); places are characters."""
    state = "array<struct<start:int,end:int,text:string>>"
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(done: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["gap"]
        one = F.struct(start.alias("start"), (start + F.length(x["text"])).alias("end"), x["text"].alias("text"))
        return F.concat(done, F.array(one)).cast(state)

    # The text is its matches and the gaps before them, with one gap more at the end.
    both = F.filter(
        F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("text"), g.alias("gap"))),
        lambda x: x["text"].isNotNull(),
    )
    return F.aggregate(both, F.array().cast(state), add)


def _has_random_window(text: Column) -> Column:
    """Whether any ``WINDOW`` characters of ``text`` have the entropy that their class needs."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def random(window: Column, bits: Column) -> Column:
        tests = (window.rlike(pattern) & (bits >= needed) for _, pattern, needed in CLASSES)
        return reduce(Column.__or__, tests)

    def slide(a: Column, enters: Column) -> Column:
        # Only the window's own characters are looked at, so the time grows with the length alone.
        window, full = a["window"], F.length(a["window"]) == WINDOW
        n_out = count(window, F.substring(window, 1, 1))
        left = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        n_in = count(left, enters)
        total = a["total"] + weight(n_in + 1) - weight(n_in)
        total += F.when(full, weight(n_out - 1) - weight(n_out)).otherwise(0.0)
        window = F.concat(left, enters)
        found = (F.length(window) == WINDOW) & random(window, F.log2(F.lit(float(WINDOW))) - total / WINDOW)
        now = F.struct(total.alias("total"), window.alias("window"), found.alias("found"))
        return F.when(a["found"], a).otherwise(now)

    start = F.struct(F.lit(0.0).alias("total"), F.lit("").alias("window"), F.lit(False).alias("found"))
    slid = F.aggregate(F.split(text, ""), start, slide, lambda a: a["found"])
    return F.when(F.length(text) >= WINDOW, slid).otherwise(False)


def _random(found: Column) -> Column:
    return F.exists(F.split(found["text"], ALLOWED, -1), _has_random_window)


def _uncovered(found: Column, spans: Column) -> Column:
    """The parts of a match, at least ``WINDOW`` long, that none of ``spans`` (by start) covers."""
    state = "struct<at:int,parts:array<struct<start:int,end:int,text:string>>>"

    def step(a: Column, s: Column) -> Column:
        part = F.struct(
            a["at"].alias("start"), s["start"].alias("end"),
            F.substring(found["text"], a["at"] - found["start"] + 1, s["start"] - a["at"]).alias("text"),
        )
        parts = F.when(s["start"] - a["at"] >= WINDOW, F.concat(a["parts"], F.array(part))).otherwise(a["parts"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), parts.alias("parts")).cast(state)

    inside = F.filter(spans, lambda s: (s["start"] < found["end"]) & (found["start"] < s["end"]))
    end = F.struct(found["end"].alias("start"), F.lit(3).alias("kind"), found["end"].alias("end"))
    start = F.struct(found["start"].alias("at"), F.array().alias("parts")).cast(state)
    return F.aggregate(F.concat(inside, F.array(end)), start, step, lambda a: a["parts"])


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: (start, kind, end) of each, by start, then kind.

    Places count characters, the end is exclusive, and kind is an index into
    ``KINDS``.  Strings found by entropy leave out what a fixed shape already
    covers.  A null or empty text has no secrets.  All rows and
    columns stay, but a column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    shapes = {
        "_assign": F.when(text.contains("=") | text.contains(":"), matches(text, ASSIGN)).otherwise(none),
        "_access": F.when(text.contains("AKIA"), matches(text, ACCESS)).otherwise(none),
        "_hex": F.when(text.rlike(HEX), matches(text, HEX)).otherwise(none),
        "_entropy": F.when(text.rlike(CANDIDATE), matches(text, CANDIDATE)).otherwise(none),
    }

    def spans(column: str, kind: int) -> Column:
        return F.transform(
            column,
            lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")),
        )

    found = docs.withColumns(shapes).withColumn(
        "_assign", F.filter("_assign", lambda x: F.length(F.regexp_extract(x["text"], ASSIGN, 1)) >= MIN_ASSIGNED)
    )
    found = found.withColumn(
        "_base", F.array_sort(F.concat(*(spans(f"_{k}", i) for i, k in enumerate(KINDS[:3]))))
    )
    rest = F.flatten(F.transform("_entropy", lambda x: _uncovered(x, F.col("_base"))))
    found = found.withColumn("_entropy", F.filter(rest, _random))
    return found.withColumn("secrets", F.array_sort(F.concat("_base", spans("_entropy", 3)))).drop("_base", *shapes)


def redact(found: DataFrame, text_column: str = "text", marker: str = "<secret>") -> DataFrame:
    """Rows of ``find_secrets`` with each secret in the text replaced by ``marker``."""

    def step(a: Column, s: Column) -> Column:
        before = F.substring(text_column, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(a["text"], before, F.lit(marker)))
            .otherwise(a["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "secrets", start, step,
        lambda a: F.concat(a["text"], F.substring(text_column, a["at"] + 1, F.length(text_column))),
    )
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text_column)))


def secret_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of ``find_secrets``: counts by kind, all spans, a digest of the fixed shapes'."""

    def listed(spans: Column) -> Column:
        kind = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        id_column,
        *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
