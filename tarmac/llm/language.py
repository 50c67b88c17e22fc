"""Language of a text by cross-parsing against labelled text.

For each language, a suffix automaton of labelled text recognises every piece of
it.  A new text is cut greedily into the longest pieces the automaton knows; the
language that needs the fewest phrases for its length wins.  The automata are
plain transition tables, so many texts advance one symbol at a time together.
Symbols are the UTF-8 bytes of lower-case letters, few enough for any script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import arrays

SAMPLE_DOCS = 200
REFERENCE_CHARS = 24_000
BLOCK_CHARS = 256
UNKNOWN = "und"

_PAD, _BREAK, _RARE = 0, 1, 2


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions (state, symbol) of the smallest automaton that knows all pieces of ``text``; -1: none."""
    table = np.full((2 * len(text) + 2, symbols), -1, np.int32)
    link, length, last, n = [-1], [0], 0, 1
    for c in text:
        now, n = n, n + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and table[p, c] < 0:
            table[p, c] = now
            p = link[p]
        if p >= 0:
            q = int(table[p, c])
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                copy, n = n, n + 1
                table[copy] = table[q]
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[now] = copy
                while p >= 0 and table[p, c] == q:
                    table[p, c] = copy
                    p = link[p]
        last = now
    return table[:n]


class LanguageModel:
    """Parsers for several languages over one alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        # The lower-case form of each letter; 0 for any other character.
        characters = map(chr, range(0x110000))
        self.letters = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32, 0x110000)
        used = np.zeros(256, bool)
        for text in samples.values():
            used[self._bytes(text)] = True
        used[0] = False
        self.symbols = np.full(256, _RARE, np.uint8)
        self.symbols[0] = _BREAK
        self.symbols[used] = _RARE + 1 + np.arange(used.sum())
        self.width = int(self.symbols.max()) + 1
        self.steps = [self._steps(samples[x]) for x in self.languages]

    def _bytes(self, text: str) -> np.ndarray:
        """UTF-8 bytes of the letters; anything between two words is one zero."""
        letters = self.letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
        return np.frombuffer(letters[keep].tobytes().decode("utf-32-le").encode(), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        """Symbols of a text; anything between two words counts as one break."""
        return self.symbols[self._bytes(text)]

    def _steps(self, sample: str) -> np.ndarray:
        """2 * (next state's first cell) + (1 where a new phrase has to begin), by state and symbol."""
        table = suffix_automaton(self.encode(sample).tolist(), self.width).astype(np.int64)
        begin = np.where(table[0] < 0, 0, table[0])
        steps = np.where(table < 0, 2 * begin * self.width + 1, 2 * table * self.width)
        steps[0, table[0] >= 0] |= 1
        steps[:, _PAD] = 2 * np.arange(len(table)) * self.width
        return steps.ravel().astype(np.int32)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases a symbol that each text (row) needs in each language (column)."""
        size = np.array([len(t) for t in texts])
        blocks = -(-size // BLOCK_CHARS)
        grid = np.zeros(int(blocks.sum()) * BLOCK_CHARS, np.uint8)
        if len(grid):
            at = (np.cumsum(blocks) - blocks) * BLOCK_CHARS
            grid[arrays.gather(size, at)] = np.concatenate(texts)
        columns = np.ascontiguousarray(grid.reshape(-1, BLOCK_CHARS).T).astype(np.int32)
        owner = np.repeat(np.arange(len(texts)), blocks)
        out = np.zeros((len(texts), len(self.languages)))
        for k, steps in enumerate(self.steps):
            state = np.zeros(columns.shape[1], np.int32)
            count = np.zeros(columns.shape[1], np.int32)
            for symbols in columns:
                step = steps[state + symbols]
                count += step & 1
                state = step >> 1
            out[:, k] = np.bincount(owner, count, len(texts))
        return out / np.maximum(size, 1)[:, None]


def fit(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
    reference_chars: int = REFERENCE_CHARS,
) -> LanguageModel:
    """Learn from a bounded sample of labelled documents.

    Of each language at most ``sample_docs`` documents are looked at, in the order
    of their ids' hashes, and joined up to ``reference_chars`` characters.  Texts
    of at most a twentieth of that come first, so that many documents speak for
    a language.  Rows with a null text, or with a null or ``und`` language, teach nothing.
    """
    long = (F.length(text_column) > reference_chars // 20).alias("long")
    key = F.xxhash64(F.col(id_column), F.lit(3))
    rows = labelled.where((F.col(language_column) != UNKNOWN) & F.col(text_column).isNotNull())
    first = Window.partitionBy("lang").orderBy("long", "key", "id")
    chosen = (
        rows.select(F.col(language_column).alias("lang"), long, key.alias("key"), F.col(id_column).alias("id"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= sample_docs)
        .select("id")
        .distinct()
    )
    texts = (
        rows.withColumnRenamed(id_column, "id")
        .join(F.broadcast(chosen), "id")
        .select(language_column, F.left(text_column, F.lit(reference_chars)), long, F.xxhash64("id", F.lit(3)).alias("key"))
        .orderBy("long", "key")
        .collect()
    )
    samples: dict[str, dict[str, None]] = {}
    for language, text, *_ in texts:
        samples.setdefault(language, {})[text] = None  # copies speak once
    joined = {k: "\n".join(v)[:reference_chars] for k, v in samples.items()}
    return LanguageModel({k: v for k, v in joined.items() if any(c.isalpha() for c in v)})


def detect(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, from the whole text alone.

    The score, 0 to 1, is how much the best language stands out from the second.
    A text without a letter, an empty or a null one is ``und`` with score 0.  All
    rows and columns stay, but columns with these two names are replaced.  Equal
    phrase counts go to the language first in the alphabet.
    """
    docs = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in arrays.slices(batches, text_column):
            texts = [model.encode(t or "") for t in batch.column(text_column).to_pylist()]
            known = np.array([bool((t >= _RARE).any()) for t in texts]) & bool(model.languages)
            found = [UNKNOWN] * len(texts)
            score = np.zeros(len(texts))
            if known.any():
                phrases = model.phrases(texts)
                order = np.argsort(phrases, 1, kind="stable")
                best = phrases[np.arange(len(texts)), order[:, 0]]
                second = phrases[np.arange(len(texts)), order[:, min(1, order.shape[1] - 1)]]
                score = np.where(known, 1 - best / np.maximum(second, 1e-9), 0.0).clip(0, 1)
                found = [model.languages[k] if ok else UNKNOWN for k, ok in zip(order[:, 0], known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")
