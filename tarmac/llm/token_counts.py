"""Token counts that follow edits without encoding whole documents again.

A document keeps the places of its pre-tokens and a tree of their token counts.
Where pre-tokens begin depends on what follows, never on what came before.  So an
edit is encoded from a few pre-tokens before it until a new pre-token begins where
an old one did; the counts between are replaced, and with them the sums above.
Places and trees are columns of a table, which can be stored and edited again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.byte_bpe import memo
from tarmac.llm.pretokens import pretokens

PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A pre-token ends at most three characters before the last one that decided its end.
CONTEXT = 3

FAN = 64  # pre-tokens, or segments, under one sum

Edit = tuple[int, int, str]
Batches = Iterator[pa.RecordBatch]

EDITS = "array<struct<start:int,end:int,text:string>>"
KEPT = ("n_tokens", "places", "counts", "sums")
KEPT_TYPES = "n_tokens long, places array<int>, counts array<int>, sums array<int>"
EDITED_TYPES = f"{KEPT_TYPES}, n_tokens_before long, n_pretokens_before long, n_encoded_again long"


class CountTree:
    """Sums of token counts over segments of pre-tokens; level 0 has a leaf for each."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray | None = None):
        """``sums`` are the levels above the leaves, one after the other, if they are known."""
        self.levels = [np.asarray(counts, np.int64)]
        at = 0
        while len(last := self.levels[-1]) > 1:
            size = -(-len(last) // FAN)
            self.levels.append(_summed(last) if sums is None else np.array(sums[at : at + size], np.int64))
            at += size

    @property
    def total(self) -> int:
        return int(self.levels[-1].sum())

    def replace(self, start: int, end: int, counts: np.ndarray) -> None:
        """Put new leaves in the place of those from start to end; update the sums above.

        With as many leaves as before, only their own segments are summed again, else
        also those after them, whose leaves have moved.
        """
        moved = len(counts) != end - start
        leaves = self.levels[0]
        self.levels[0] = np.concatenate([leaves[:start], counts, leaves[end:]])
        for k in range(1, len(self.levels)):
            below = self.levels[k - 1]
            start, end = start // FAN, len(self.levels[k]) if moved else -(-end // FAN)
            new = _summed(below[start * FAN : None if moved else end * FAN])
            self.levels[k] = np.concatenate([self.levels[k][:start], new, self.levels[k][end:]])
        if moved:  # the tree may have become higher or lower
            while len(self.levels[-1]) > 1:
                self.levels.append(_summed(self.levels[-1]))
            while len(self.levels) > 1 and len(self.levels[-2]) <= 1:
                self.levels.pop()


def _summed(counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, np.arange(0, len(counts), FAN)) if len(counts) else counts


def apply_edits(
    text: str,
    starts: Sequence[int],
    tree: CountTree,
    edits: Sequence[Edit],
    count: Callable[[list[bytes]], np.ndarray],
) -> tuple[str, list[int], int]:
    """The edited text, where its pre-tokens begin, and how many were encoded.

    ``starts`` are the places (in characters) where the text's pre-tokens begin;
    ``tree`` has their counts and then those of the edited text.  Edits replace
    text[start:end]; they are in order and do not overlap.  ``count`` gives the
    number of tokens of each of some pre-tokens.
    """
    parts, at = [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        at = end
    edited = "".join([*parts, text[at:]])
    i, shift, encoded, done = 0, 0, 0, 0  # shift: from old places to new ones
    places: list[int] = []
    while i < len(edits):
        leaf = max(done, bisect_right(starts, edits[i][0]) - 1 - CONTEXT, 0)
        places += [p + shift for p in starts[done:leaf]]
        place = (starts[leaf] if leaf < len(starts) else len(text)) + shift
        first = len(places)
        found: list[bytes] = []
        until = len(starts)
        while place < len(edited):
            m = PATTERN.match(edited, place)
            places.append(place)
            found.append(m[0].encode())
            place = m.end()
            while i < len(edits) and edits[i][0] + shift + len(edits[i][2]) <= place:
                shift += len(edits[i][2]) - (edits[i][1] - edits[i][0])
                i += 1
            old = bisect_left(starts, place - shift)
            near = i < len(edits) and edits[i][0] + shift <= place + CONTEXT
            passed = i == 0 or place - shift >= edits[i - 1][1]
            if not near and passed and i > 0 and old < len(starts) and starts[old] == place - shift and old > leaf:
                until = old
                break
        else:
            i = len(edits)
        tree.replace(first, first + until - leaf, count(found))
        encoded += len(found)
        done = until
    return edited, places + [p + shift for p in starts[done:]], encoded


def _upper_levels(counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums above the leaves for many trees at once, and where each tree's begin.

    The leaves of tree i are counts[first[i]:first[i + 1]].
    """
    levels, sizes = [], []
    while (np.diff(first) > 1).any():
        size = np.where(np.diff(first) > 1, -(-np.diff(first) // FAN), 0)
        so_far = np.concatenate([[0], np.cumsum(counts)])
        tree = np.repeat(np.arange(len(size)), size)
        nth = np.arange(len(tree)) - np.repeat(np.cumsum(size) - size, size)
        low = first[tree] + nth * FAN
        counts = so_far[np.minimum(low + FAN, first[tree + 1])] - so_far[low]
        first = np.concatenate([[0], np.cumsum(size)])
        levels.append(counts)
        sizes.append(size)
    if not levels:
        return np.zeros(0, np.int64), np.zeros(len(first), np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.sum(sizes, 0))])
    sums = np.zeros(bounds[-1], np.int64)
    at = bounds[:-1].copy()
    for level, size in zip(levels, sizes):
        sums[arrays.gather(size, at)] = level
        at += size
    return sums, bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _counter(vocabulary: Broadcast):
    """Count every text's tokens; other columns pass through."""

    def run(batches: Batches) -> Batches:
        known = memo(vocabulary)
        for batch in arrays.slices(batches):
            data, bounds = arrays.utf8(batch.column("text"))
            at, first = pretokens(data, bounds)
            _, counts = known.encode(data, at[:-1], at[1:])
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            places = characters[at[:-1]] - np.repeat(characters[bounds[:-1]], np.diff(first))
            so_far = np.concatenate([[0], np.cumsum(counts)])
            own = [
                pa.array(so_far[first[1:]] - so_far[first[:-1]], pa.int64()),
                _lists(places, first), _lists(counts, first), _lists(*_upper_levels(counts, first)),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, *KEPT])

    return run


def _editor(vocabulary: Broadcast):
    """Bring rows of ``_counter`` up to date with their edits."""

    def run(batches: Batches) -> Batches:
        known = memo(vocabulary)

        def count(strings: list[bytes]) -> np.ndarray:
            ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
            data = np.frombuffer(b"".join(strings), np.uint8)
            return known.encode(data, np.concatenate([[0], ends])[:-1].astype(np.int64), ends)[1]

        for batch in batches:
            edits, n_tokens = batch.column("edits"), batch.column("n_tokens").to_numpy().copy()
            again, source = np.zeros(len(batch), np.int64), np.arange(len(batch))
            changed: dict[str, list] = {name: [] for name in ("text", *KEPT[1:])}
            for row in np.flatnonzero(edits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist():
                text, places, counts, sums = (batch.column(name)[row] for name in changed)
                text = text.as_py() or ""
                chosen, end = [], 0
                for e in sorted(edits[row].as_py(), key=lambda e: (e["start"], e["end"])):
                    if end <= e["start"] <= e["end"] <= len(text):
                        chosen.append((e["start"], e["end"], e["text"] or ""))
                        end = e["end"]
                tree = CountTree(counts.values.to_numpy(), sums.values.to_numpy())
                text, places, again[row] = apply_edits(text, places.as_py(), tree, chosen, count)
                n_tokens[row], source[row] = tree.total, len(batch) + len(changed["text"])
                new = (text, places, tree.levels[0], np.concatenate([tree.levels[0][:0], *tree.levels[1:]]))
                for values, value in zip(changed.values(), new):
                    values.append(value)
            columns = dict(zip(batch.schema.names, batch.columns))
            n_pretokens = columns["counts"].value_lengths().cast(pa.int64())
            for name, values in changed.items():
                both = pa.concat_arrays([columns[name], pa.array(values, columns[name].type)])
                columns[name] = both.take(pa.array(source))
            columns |= {
                "n_tokens_before": columns["n_tokens"], "n_pretokens_before": n_pretokens,
                "n_tokens": pa.array(n_tokens), "n_encoded_again": pa.array(again),
            }
            del columns["edits"]
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _rows(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> tuple[DataFrame, str]:
    text = F.col(text_column).cast("string").alias("text")
    rows = docs.select(F.col(id_column).alias("doc_id"), text, *more)
    return rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, "


def count_tokens(
    docs: DataFrame, vocabulary: Broadcast, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The token count of every text, with all that later edits need.

    Returns doc_id, text, n_tokens, places (where its pre-tokens begin, in
    characters), counts (the tokens of each) and sums (the tree above the counts).
    Store it to apply edits with :func:`edit_counts`.  A null text counts as empty.
    All rows stay.
    """
    rows, names = _rows(docs, id_column, text_column)
    return rows.mapInArrow(_counter(vocabulary), names + KEPT_TYPES)


def edit_counts(counted: DataFrame, edits: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``counted`` after ``edits``, of which only the surroundings are encoded.

    ``edits`` has a doc_id and an array ``edits`` of (start, end, text) structs:
    characters from start to end are replaced.  Edits are taken by start; one that
    overlaps an earlier one, or reaches beyond the text, is ignored.  Returns the
    columns of ``counted``, to be stored and edited again, and n_tokens_before,
    n_pretokens_before and n_encoded_again (pre-tokens encoded for the edits).
    Documents without edits stay as they are.  Each document may have one row of edits.
    """
    rows = counted.join(edits.select("doc_id", F.col("edits").cast(EDITS)), "doc_id", "left")
    names = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, "
    return rows.select("doc_id", "text", *KEPT, "edits").mapInArrow(_editor(vocabulary), names + EDITED_TYPES)


def count_and_edit(
    docs: DataFrame, vocabulary: Broadcast, id_column: str = "doc_id", text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """``edit_counts`` right after ``count_tokens`` in one pass, for edits that are a column of ``docs``."""
    rows, names = _rows(docs, id_column, text_column, F.col(edits_column).cast(EDITS).alias("edits"))
    counter, editor = _counter(vocabulary), _editor(vocabulary)
    return rows.mapInArrow(lambda batches: editor(counter(batches)), names + EDITED_TYPES)
