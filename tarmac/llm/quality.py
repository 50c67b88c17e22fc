"""Quality rules learned from labelled documents, with Spark SQL functions only.

Every text is measured by a few statistics.  A decision list of threshold rules
is learned from labelled ones by sequential covering: grow a rule until it picks
low-quality documents only, prune it on rows it was not grown on, keep it if it
holds there, and go on with the rows it leaves.  The list becomes one ordered
Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.expressions import let

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SAMPLE_ROWS = 20_000
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "shout_share": "n_shouts / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with statistics of each whole text.

    Adds n_words and word_chars (words end at ASCII white space), n_symbols,
    n_capitals, n_shouts (runs of exclamation marks), n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line) and n_repeat_words (words
    in eight-word windows that the text has twice or more).  All are 0 for a null
    or empty text.  All rows stay; columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    by_words = let(
        F.array_remove(F.split(text, SPACES), ""),
        lambda x: F.struct(
            F.size(x).alias("n"),
            F.length(F.array_join(x, "")).alias("chars"),
            _repeat_words(x).alias("repeated"),
        ),
    )
    return (
        docs.withColumns({"_by_words": by_words, "_by_lines": by_lines})
        .withColumns(
            {
                "n_words": F.col("_by_words.n").cast("long"),
                "word_chars": F.col("_by_words.chars").cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
                "n_shouts": F.regexp_count(text, F.lit("!+")).cast("long"),
                "n_lines": F.col("_by_lines.n").cast("long"),
                "n_dup_lines": (F.col("_by_lines.n") - F.col("_by_lines.different")).cast("long"),
                "n_repeat_words": F.col("_by_words.repeated").cast("long"),
            }
        )
        .drop("_by_words", "_by_lines")
    )


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur twice or more."""

    def joined(hashes: Column, shift: int) -> Column:
        """Hashes of runs twice as long, from those of runs of ``shift`` words."""
        n = F.size(hashes) - shift
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + shift, n), lambda a, b: F.xxhash64(a, b))

    def covered(places: Column) -> Column:
        """Words in windows that begin at these places."""
        steps = F.zip_with(
            places,
            F.slice(places, 2, F.size(places)),
            lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    def places(ordered: Column) -> Column:
        """Where the windows begin whose neighbour in the order is equal."""

        def twice(x: Column, j: Column) -> Column:
            near = (F.get(ordered, j + k)["h"] for k in (-1, 1))
            return F.when(reduce(Column.__or__, (x["h"].eqNullSafe(y) for y in near)), x["i"])

        return F.array_sort(F.array_compact(F.transform(ordered, twice)))

    def count(windows: Column) -> Column:
        # Most texts repeat no window and need no sorting.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(let(ordered, places), covered)).otherwise(0)

    one = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(let(let(one, lambda x: joined(x, 1)), lambda x: joined(x, 2)), lambda x: joined(x, 4))
    return F.when(F.size(words) >= WINDOW, let(windows, count)).otherwise(0)


def base_failed() -> Column:
    """Too short, or mostly repetition, whatever has been learned."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    """feature >= threshold, or feature < threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] >= self.threshold) == self.above

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def feature(name: str) -> Column:
    """A statistic or share, 0 where there is nothing to divide by."""
    part, _, whole = FEATURES[name].partition(" / ")
    value = F.col(part).cast("double")
    return F.coalesce(F.try_divide(value, F.col(whole)), F.lit(0.0)) if whole else value


def _covered(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def _purity(rows: list[dict]) -> float:
    """Share of low-quality rows, drawn towards 0 for few rows."""
    return sum(r["low"] for r in rows) / (len(rows) + 2)


def _grow(rows: list[dict], max_conditions: int, cuts: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and any(not r["low"] for r in rows):
        best, best_score = None, _purity(rows)
        for name in FEATURES:
            ordered = sorted(rows, key=lambda r: r[name])
            low = [0]
            for r in ordered:
                low.append(low[-1] + r["low"])
            n = len(ordered)
            for at in {k * n // cuts for k in range(1, cuts)} | {i for i in range(1, n) if ordered[i]["low"] != ordered[i - 1]["low"]}:
                if at == 0 or ordered[at][name] == ordered[at - 1][name]:
                    continue
                middle = (ordered[at][name] + ordered[at - 1][name]) / 2
                for above, hit, size in ((True, low[n] - low[at], n - at), (False, low[at], at)):
                    # Purity first, weighed by how many low-quality rows stay in.
                    score = hit / (size + 2) * (hit / max(low[n], 1)) ** 0.25
                    if score > best_score:
                        best, best_score = Condition(name, above, middle), score
        if best is None:
            break
        rule += (best,)
        rows = _covered((best,), rows)
    return rule


def learn_rules(
    rows: list[dict], max_rules: int = 8, max_conditions: int = 3, min_purity: float = 0.97, cuts: int = 64
) -> list[Rule]:
    """Ordered rules for low quality, from rows of all features and ``low`` (True or False).

    Every third row is held back for pruning.  A rule counts if at least
    ``min_purity`` of what it covers is of low quality, on both parts.
    """
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < max_rules and any(r["low"] for r in grow):
        rule = _grow(grow, max_conditions, cuts)
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1 :] for i in range(len(rule))), key=lambda x: _purity(_covered(x, prune)))
            if _purity(_covered(shorter, prune)) < _purity(_covered(rule, prune)):
                break
            rule = shorter
        parts = [_covered(rule, part) for part in (grow, prune)]
        if not rule or any(not p or sum(r["low"] for r in p) < min_purity * len(p) for p in parts):
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, prune))
    return rules


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    quality_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Learn rules from at most ``sample_rows`` labelled documents (quality 0 is low).

    Labels with a null id or quality, or without a document, teach nothing.  The
    rows with the smallest hashes of their ids are taken, so the sample is the
    same on every run.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(quality_column).alias("_quality"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    rows = text_statistics(texts.join(F.broadcast(chosen), "_id")).select(
        base_failed().alias("failed"),
        F.xxhash64("_id", F.lit(1)).alias("_order"),
        (F.col("_quality") == 0).alias("low"),
        *(feature(n).alias(n) for n in FEATURES),
    ).collect()
    open_rows = (r.asDict() for r in rows if not r["failed"])
    return learn_rules(sorted(open_rows, key=lambda r: r["_order"]))


def passes(rules: list[Rule]) -> Column:
    """The decision list as a condition on ``text_statistics``: False at the first rule that holds."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(reduce(Column.__and__, (c.column() for c in rule)), False).otherwise(verdict)
    return verdict
