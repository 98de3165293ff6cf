"""Toxicity scores from a learned lexicon, matched with spelling mistakes.

The lexicon holds words, and stems that any ending may follow, which toxic training documents use far more
often than others. It is kept as a trie and intersected with Levenshtein automata: one walk over a word
follows every entry within one edit at once. A match counts by the evidence that its entry had in training
at that distance. The words around it decide whether it is abuse or a quotation, which counts for less.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .workers import ship_package

#: Labelled documents that the lexicon is learned from, at most about this many.
TRAINING_DOCUMENTS = 12_000
SHORTEST_STEM, LONGEST_STEM = 3, 12
#: Entries of at least this many letters also match at one edit.
FUZZY_LETTERS = 5
#: Chance, over all candidates, that one enters the lexicon without being tied to toxicity.
FALSE_ENTRIES = 0.01
#: Toxic share of the training documents that use an entry, at least, and share of the toxic ones that do.
#: The second keeps out words that only copies of a few documents share.
LEAST_TOXIC, LEAST_USE = 0.95, 0.015
#: Words on either side of a match that tell its context.
CONTEXT_WORDS = 6
#: What a quoted term counts for, next to one used in earnest.
QUOTED = 0.15
REMEMBERED_WORDS = 1_000_000

#: Entries, the evidence of each at 0 and 1 edits, and two priors.
Model = tuple[list[str], list[tuple[float, float]], tuple[float, float]]

WORD_END = "$"
_LETTERS = re.compile(r"[^\W\d_]+")
#: A word with the digits in it, and one with its inner signs too, without the punctuation around it.
_WITH_DIGITS, _WITH_SIGNS = re.compile(r"[^\W_]+"), re.compile(r"[^\W_].*[^\W_]")
_OPENING, _CLOSING = re.compile(r"""["\u201c\u201e\u00ab]"""), re.compile(r"""["\u201d\u201c\u00bb]""")
#: Words that report someone else's speech, and words that address the reader, in four languages.
REPORTING = frozenset("said says wrote quoted called word term sagte schrieb nannte wort dijo escribió llamó palabra dit écrit appelé mot".split())
ADDRESSING = frozenset("you your you're du dich dein ihr tú te usted eres tu vous toi".split())


class Lexicon:
    """A trie of entries, walked by an automaton that allows one edit; its states are made when first met."""

    def __init__(self, entries: Iterable[str]):
        self.entries = list(entries)
        self._children: list[dict[str, int]] = [{}]
        self._entry: list[int | None] = [None]
        for number, entry in enumerate(self.entries):
            node = 0
            for letter in entry:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._entry.append(None)
                node = self._children[node][letter]
            self._entry[node] = number
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._steps: list[dict[str, int]] = []
        self._sets: list[frozenset[tuple[int, int]]] = []
        self._found: list[tuple[int, int] | None] = []
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits), with the places that a missing letter leads to."""
        places = places | {(child, 1) for node, edits in places if not edits for child in self._children[node].values()}
        key = frozenset((n, e) for n, e in places if not e or (n, 0) not in places)
        if key not in self._numbers:
            self._numbers[key] = len(self._sets)
            self._sets.append(key)
            self._steps.append({})
            # One edit counts only for entries long enough; exact matches and long entries come first.
            ends = [(e, -self._letters(i), i) for n, e in key if (i := self._entry[n]) is not None and (not e or self._letters(i) >= FUZZY_LETTERS)]
            self._found.append((min(ends)[2], min(ends)[0]) if ends else None)
        return self._numbers[key]

    def _letters(self, entry: int) -> int:
        return len(self.entries[entry].removesuffix(WORD_END))

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self._sets[state]:
            children = self._children[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits and letter != WORD_END:
                after.add((node, 1))
                after.update((child, 1) for known, child in children.items() if known != WORD_END)
        self._steps[state][letter] = found = self._state(after)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """The entry that ``word`` is or begins with, and 0 or 1 edits; None without a match."""
        state, best = self._start, None
        for letter in word + WORD_END:
            known = self._steps[state]
            state = known[letter] if letter in known else self._step(state, letter)
            if (found := self._found[state]) and (best is None or found[1] <= best[1]):
                best = found
            if not self._sets[state]:
                break
        return best


def quoted(words: list[str], at: int) -> bool:
    """Whether the words around a match report it rather than use it.

    Quotation marks on both sides and reporting words speak for a quotation, words of address against it.
    """
    before, after = words[max(0, at - CONTEXT_WORDS): at], words[at + 1: at + 1 + CONTEXT_WORDS]
    opened = any(_OPENING.search(w[:2]) for w in [*before, words[at]])
    closed = any(_CLOSING.search(w[-3:]) for w in [words[at], *after])
    around = {w.strip(".,;:!?'") for w in before + after}
    return 2 * (opened and closed) + bool(around & REPORTING) - bool(around & ADDRESSING) >= 2


class Scorer:
    """Scores texts with a lexicon and the evidence of each entry at 0 and 1 edits."""

    def __init__(self, entries: list[str], evidence: list[tuple[float, float]], prior: tuple[float, float]):
        self._lexicon, self._evidence = Lexicon(entries), evidence
        self._prior, self._without_match = prior
        self._met: set[str] = set()
        self._hits: dict[str, tuple[int, int]] = {}

    def hits(self, text: str) -> dict[tuple[int, int], bool]:
        """Matched (entry, edits) of a text, and whether all their uses are quotations."""
        words = text.lower().split()
        distinct = set(words)
        if len(self._met) > REMEMBERED_WORDS:
            self._met.clear()
        for word in distinct - self._met:
            runs = _LETTERS.findall(word)
            if not word.isalpha():
                # A digit or sign can stand for a letter; the lexicon's end mark is none of a word's signs.
                runs += [x.replace(WORD_END, "*") for x in _WITH_DIGITS.findall(word) + _WITH_SIGNS.findall(word)]
            found = [m for run in runs if (m := self._lexicon.match(run))]
            if found:
                self._hits[word] = min(found, key=lambda m: m[1])
            self._met.add(word)
        if not (known := distinct & self._hits.keys()):
            return {}
        out: dict[tuple[int, int], bool] = {}
        for at, word in enumerate(words):
            if word in known:
                out[self._hits[word]] = out.get(self._hits[word], True) and quoted(words, at)
        return out

    def score(self, text: str) -> float:
        """0 to 1; greater where toxicity is likelier. A text without a match keeps the share of toxic texts
        without one, which is near 0."""
        hits = self.hits(text)
        total = self._prior if hits else self._without_match
        total += sum(max(0.0, self._evidence[e][d]) * (QUOTED if q else 1.0) for (e, d), q in hits.items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _terms(text: str) -> set[str]:
    """A text's words (marked at their end) and their beginnings."""
    out = set()
    for word in set(_LETTERS.findall(text.lower())):
        out.update(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
        if len(word) >= SHORTEST_STEM:
            out.add(word + WORD_END)
    return out


def select_entries(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """Terms tied to toxicity: the shortest of each family, made longer as far as its uses agree.

    ``counts`` has the toxic and the clean documents of each term. A term enters if so uneven a count would
    come up by chance in fewer than FALSE_ENTRIES of such lists, and if it passes LEAST_TOXIC and LEAST_USE.
    """
    if not toxic or not clean:
        return []
    base, needed = toxic / (toxic + clean), math.log(max(1, len(counts)) / FALSE_ENTRIES)

    def surprise(t: int, c: int) -> float:
        p, n = t / (t + c), t + c
        if p < LEAST_TOXIC or t < LEAST_USE * toxic:
            return 0.0
        return n * (p * math.log(p / base) + ((1 - p) * math.log((1 - p) / (1 - base)) if p < 1 else 0.0))

    chosen: list[str] = []
    taken: set[str] = set()
    strong = {term for term, (t, c) in counts.items() if surprise(t, c) > needed}
    for term in sorted(strong, key=lambda x: (len(x), x)):
        if any(term[:n] in taken for n in range(SHORTEST_STEM, len(term))):
            continue
        taken.add(term)
        longest = term
        while longer := [x for x in strong if len(x) == len(longest) + 1 and x.startswith(longest) and counts[x][0] >= 0.98 * counts[term][0]]:
            longest = longer[0]
        chosen.append(longest)
    return chosen


def learn_scorer(labelled: DataFrame) -> Model:
    """Entries, evidence and priors (log odds of toxicity, over all texts and without a match) for :class:`Scorer` from ``text`` and ``toxic`` (0 or 1).

    Rows with a null in either are ignored, equal texts count once. The caller bounds the number of rows; see :func:`draw`.
    """
    ship_package(labelled.sparkSession)
    rows, _ = saved(labelled.filter("text is not null and toxic is not null").select("text", F.col("toxic").cast("int")).distinct(), "toxicity-training")
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                both[label == 1].update(_terms(text))
        terms = list(both[0].keys() | both[1].keys())
        yield pa.record_batch([pa.array(terms, pa.string()), pa.array([both[1][t] for t in terms], pa.int64()), pa.array([both[0][t] for t in terms], pa.int64())], names=["term", "t", "c"])

    counted = rows.mapInArrow(count_terms, "term string, t long, c long").groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    # Terms of a bounded sample, less those that toxic documents hardly use.
    likely = counted.filter((F.col("t") >= 3) & (F.col("t") > 4 * F.col("c"))).collect()
    entries = select_entries({r.term: (r.t, r.c) for r in likely}, toxic, clean)

    def count_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, found = Scorer(entries, [], (0.0, 0.0)), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                hits = scorer.hits(text)
                found.update((e, d, label) for e, d in hits)
                found[-1, 0, label] += not hits
        columns = list(zip(*[(*key, n) for key, n in found.items()], strict=True)) or [()] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["entry", "edits", "toxic", "n"])

    hits = rows.mapInArrow(count_hits, "entry long, edits long, toxic long, n long").groupBy("entry", "edits", "toxic").agg(F.sum("n").alias("n")).collect()
    seen = {(r.entry, r.edits, r.toxic): r.n for r in hits}

    def evidence(entry: int, edits: int, unseen: float = 0.0) -> float:
        t, c = seen.get((entry, edits, 1), 0), seen.get((entry, edits, 0), 0)
        if not t + c:
            return unseen
        # Matches that clean texts share count for nothing, or many of them would add up.
        found = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        return found if t > 4 * c else 0.0

    def odds(t: int, c: int) -> float:
        return math.log((t + 0.5) / (c + 0.5))

    prior = odds(toxic, clean), min(odds(toxic, clean), odds(seen.get((-1, 0, 1), 0), seen.get((-1, 0, 0), 0)))
    exact = [evidence(e, 0) for e in range(len(entries))]
    # A misspelling never says more than the term itself, and half as much where training had none.
    return entries, [(x, min(x, evidence(e, 1, x / 2))) for e, x in enumerate(exact)], prior


def draw(labels: DataFrame, key: str, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``most`` rows of ``labels``, drawn by a hash of ``key``; all of them if there are fewer."""
    share = min(1.0, most / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64(key, F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000) + 1)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``toxicity`` from each whole ``text``; null texts count as empty. A column of that
    name is replaced."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("double")
    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*model)
        for texts in parts:
            yield pd.Series([scorer.score(x) for x in texts], dtype="float64")

    return documents.withColumn("toxicity", scores(F.coalesce("text", F.lit(""))))
