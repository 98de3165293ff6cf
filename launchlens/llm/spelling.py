"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Then their letter counts
differ by a surplus of at most one and a deficit of at most one. Words are arranged in a trie by the counts of
successive groups of letters; a depth-first search walks it with this budget, and the words at the leaves that it
reaches are compared letter by letter.

The vocabulary grows with the corpus, so the trie is dealt out to tasks by its upper levels. A word goes where its own
upper counts lead, and also where they lead with one letter fewer, its budget then partly spent. Every two near words
thus meet in exactly one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .workers import ship_package

LEAST_LETTERS = 5
LEAST_TIMES = 3
#: How many times as frequent a near word must be to count as a word's proper form.
FORM_FACTOR = 2
#: Letters whose code points agree modulo this number share a level of the trie; the first levels deal words out.
GROUPS = 24
UPPER = 12
#: Words that a task compares with each other, on average, and comparisons that it makes at once.
WORDS_A_PART = 150_000
PAIRS_AT_ONCE = 1_000_000
#: Odd multipliers: the sum over upper levels of count times multiplier names a place in the upper trie.
_PLACES = np.random.default_rng(12).integers(1, 1 << 62, UPPER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

RUNS = r"[a-zÀ-ÿ]+"


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): runs of Latin letters, A to Z in lower case, of at least five letters, that occur three times."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(F.regexp_extract_all(small, F.lit(RUNS), F.lit(0))).alias("word"))
    return words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_TIMES)


class Letters:
    """The letters of many words in one array, and how many of each word fall into each group."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of words are one edit apart; compares pairs of equal lengths together."""
        a, b = np.where(self.sizes[a] >= self.sizes[b], a, b), np.where(self.sizes[a] >= self.sizes[b], b, a)
        found = np.zeros(len(a), bool)
        lengths = self.sizes[a] * 2 + (self.sizes[a] > self.sizes[b])
        order = np.argsort(lengths, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(lengths[order])) + 1).tolist(), len(order)]
        for lo, hi in zip(cuts, cuts[1:]):
            step = max(1, 20_000_000 // int(lengths[order[lo]] + 1))
            for k in range(lo, hi, step):
                some = order[k:min(hi, k + step)]
                found[some] = self._near(a[some], b[some])
        return found

    def _near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = int(self.sizes[b[0]])
        at = np.arange(size)
        longer, shorter = self.codes[self.starts[a][:, None] + at], self.codes[self.starts[b][:, None] + at]
        same = longer == shorter
        if self.sizes[a[0]] == size:
            return (~same).sum(1) == 1
        shifted = self.codes[self.starts[a][:, None] + at + 1] == shorter
        first_change = np.where(same.all(1), size, same.argmin(1))
        return (shifted | (at < first_change[:, None])).all(1)


def search(classes: np.ndarray, vectors: np.ndarray, starts: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk the trie of ``vectors`` below their root ``classes`` and yield (searcher, leaf) pairs.

    ``starts`` holds for each walk the searching vector, the root that it enters, and by how many letters what it finds
    may have more and fewer. Walks proceed in blocks, the deepest first, so few are open at a time.
    """
    width, levels, node = int(vectors.max(initial=0)) + 3, [], classes
    for counts in vectors.T:
        keys, node = np.unique(node * width + counts + 1, return_inverse=True)
        levels.append(keys)
    leaf = np.argsort(node, kind="stable")
    ends = np.cumsum(np.bincount(node))
    open_ = [(0, *starts)]
    while open_:
        level, who, at, more, fewer = open_.pop()
        if len(who) > PAIRS_AT_ONCE:
            half = len(who) // 2
            open_ += [(level, *(x[:half] for x in (who, at, more, fewer))), (level, *(x[half:] for x in (who, at, more, fewer)))]
        elif level == len(levels):
            sizes = np.diff(ends, prepend=0)[at]
            total = np.cumsum(sizes)
            for k in np.split(np.arange(len(who)), np.searchsorted(total, np.arange(PAIRS_AT_ONCE, total[-1] if len(total) else 0, PAIRS_AT_ONCE))):
                if len(k):
                    size = sizes[k]
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    yield np.repeat(who[k], size), leaf[np.repeat(ends[at[k]] - size, size) + within]
        elif len(who):
            grown = []
            for change, may in ((0, slice(None)), (1, more > 0), (-1, fewer > 0)):
                key = at[may] * width + vectors[who[may], level] + 1 + change
                child = np.minimum(np.searchsorted(levels[level], key), len(levels[level]) - 1)
                hit = levels[level][child] == key
                grown.append((who[may][hit], child[hit], more[may][hit] - (change == 1), fewer[may][hit] - (change == -1)))
            open_.append((level + 1, *map(np.concatenate, zip(*grown))))


def _dealt(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Every word with its place in the upper trie, and again for each place with one letter fewer."""
    for batch in batches:
        upper = Letters(batch["word"].to_pylist()).counts[:, :UPPER].astype(np.uint64)
        place = (upper * _PLACES).sum(1, dtype=np.uint64)
        for spent in range(UPPER + 1):
            rows = np.arange(len(place)) if spent == 0 else np.flatnonzero(upper[:, spent - 1])
            there = place[rows] - (_PLACES[spent - 1] if spent else np.uint64(0))
            mixed = there ^ (there >> np.uint64(31))
            columns = [pa.array((mixed % np.uint64(parts)).astype(np.int32)), pa.array(there.view(np.int64)), pa.array(np.full(len(rows), spent, np.int32)),
                       batch["word"].take(pa.array(rows)), batch["n"].take(pa.array(rows))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "place", "spent", "word", "n"])


def _near_in_part(table: pa.Table) -> pa.Table:
    """For the words of one part: how many near words they meet here, and the most frequent of them."""
    words, n, spent = table["word"].to_pylist(), table["n"].to_numpy(), table["spent"].to_numpy()
    letters = Letters(words)
    place = np.unique(table["place"].to_numpy(), return_inverse=True)[1]
    root, everyone, part_spent = place * 2 + (spent > 0), np.arange(len(words)), np.flatnonzero(spent)
    # A word with its whole budget looks for others like it. One that has spent a letter looks for words that have not
    # and may have a letter more, and for words that have spent another letter.
    who = np.concatenate([everyone, part_spent])
    at = np.concatenate([place * 2, place[part_spent] * 2 + 1])
    more = np.concatenate([np.ones(len(words), np.int64), np.zeros(len(part_spent), np.int64)])
    fewer = np.concatenate([(spent == 0).astype(np.int64), np.zeros(len(part_spent), np.int64)])
    pairs = [np.empty((2, 0), np.int64)]
    for a, b in search(root, letters.counts[:, UPPER:], (who, at, more, fewer)):
        once = np.where((spent[a] > 0) == (spent[b] > 0), (a < b) & ((spent[a] == 0) | (spent[a] != spent[b])), True)
        a, b = a[once], b[once]
        hit = letters.near(a, b)
        pairs.append(np.stack([a[hit], b[hit]]))
    a, b = np.concatenate(pairs, axis=1)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    alphabetic = np.empty(len(words), np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = everyone
    order = np.lexsort((alphabetic[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    best = np.full(len(words), -1)
    best[a[first]] = b[first]
    n_near = np.bincount(a, minlength=len(words))
    rows = np.flatnonzero((spent == 0) | (n_near > 0))
    form = pa.array(best[rows], mask=best[rows] < 0)
    return pa.table({"word": table["word"].take(pa.array(rows)), "n": n[rows], "n_near": n_near[rows], "form": table["word"].take(form), "form_n": table["n"].take(form)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) for distinct ``words`` with their frequency ``n``: how many near words each has,
    and the most frequent of these, the first in code-point order among equals."""
    ship_package(words.sparkSession)
    parts = max(words.sparkSession.sparkContext.defaultParallelism, -(-words.count() * (1 + UPPER // 2) // WORDS_A_PART))
    dealt = words.select("word", "n").mapInArrow(lambda batches: _dealt(batches, parts), "part int, place long, spent int, word string, n long")
    found = dealt.groupBy("part").applyInArrow(_near_in_part, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word of ``links`` ends.

    Each round doubles how far a word looks ahead. Forms are more frequent than their words, so there are no circles.
    """
    roots, _ = saved(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, _ = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not roots.filter("moved").head(1):
            return roots.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every frequent word of the texts with its proper form.

    A form is the word's most frequent near word, if that is at least twice as frequent as the word itself; else it is
    null, and so is its frequency ``form_n``. ``root`` is the last of the forms that follow from a word, or the word.
    Null and empty texts hold no words, and equal texts count each time. Other columns are not used.
    """
    words, _ = saved(count_words(documents), "words")
    proper = F.col("form_n") >= FORM_FACTOR * F.col("n")
    found, _ = saved(near_words(words).select("word", "n", "n_near", F.when(proper, F.col("form")).alias("form"), F.when(proper, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
