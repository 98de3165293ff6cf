"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to four characters) in order of frequency. A
document gets the language whose profile is nearest to its own: every n-gram of the document adds the
number of places it is out of place, or the full profile length where the language does not have it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .workers import ship_package

LONGEST_GRAM = 4
PROFILE_SIZE = 400
#: Labelled documents of each language that its profile is learned from, at most about this many.
TRAINING_DOCUMENTS = 20_000
#: Letters whose n-grams are counted at once; counting takes about 60 bytes for each.
LETTERS_AT_ONCE = 1 << 20
UNDETERMINED = "und"


def letters_only(text: str) -> F.Column:
    """Lower-case letters with one space in place of everything else."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}]+", " ")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's n-grams, ascending, and how often each occurs."""
    points = np.frombuffer(f" {text.strip()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    grams, key = [], np.zeros(len(points), dtype=np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        key = (key[: len(points) - n + 1] * np.uint32(0x9E3779B1)) ^ (points[n - 1:] + np.uint32(n << 24))
        grams.append(key)
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(text: str) -> np.ndarray:
    """The text's profile: its most frequent n-grams, ties in order of their hashes."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def total_counts(texts: Iterable[str], letters_at_once: int = LETTERS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all ``texts`` and how often each occurs, as :func:`gram_counts` gives them for one text.

    Texts are joined and counted some at a time, so memory depends on the n-grams that differ, not on the texts' length.
    """
    grams, counts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
    some, letters = [], 0
    for text in chain(texts, [None]):
        if text is not None:
            some.append(text)
            letters += len(text)
        if some and (text is None or letters >= letters_at_once):
            more, n = gram_counts(" ".join(some))
            grams, at = np.unique(np.concatenate([grams, more]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
            some, letters = [], 0
    return grams, counts


def learn_profiles(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``lang``, ``gram``, ``place`` (from 0): one profile per language of ``labelled`` (``text``, ``lang``).

    Rows without a language or text are ignored. Of a language with more than ``max_documents`` rows, about
    so many are drawn by a hash of the text; the text with the least hash always takes part, so every language
    gets a profile.
    """
    ship_package(labelled.sparkSession)
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(1_000_000)).alias("_draw"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"), F.min("_draw").alias("_least"))
    drawn = known.join(F.broadcast(sizes), "lang").filter(
        (F.col("_draw") < F.lit(1_000_000 * max_documents) / F.col("_rows")) | (F.col("_draw") == F.col("_least")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["letters"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                grams, counts = total_counts(texts)
                yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    counted = (drawn.select("lang", letters_only("text").alias("letters")).mapInArrow(run, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counted.withColumn("place", place).filter(F.col("place") < PROFILE_SIZE).select("lang", "gram", "place")


class Profiles:
    """Language profiles as one table of places, so a document is compared to all languages at once."""

    def __init__(self, langs: list[str], grams: np.ndarray, places: np.ndarray):
        self.langs, self.grams, self.places = langs, grams, places

    @classmethod
    def of(cls, learned: DataFrame) -> Profiles:
        rows = learned.toPandas()  # PROFILE_SIZE rows per language
        langs = sorted(rows["lang"].unique())
        grams = np.unique(rows["gram"].to_numpy(dtype=np.int64))
        places = np.full((len(grams) + 1, len(langs)), PROFILE_SIZE, dtype=np.int32)
        lang_of = {x: i for i, x in enumerate(langs)}
        places[np.searchsorted(grams, rows["gram"]), rows["lang"].map(lang_of)] = rows["place"]
        return cls(langs, grams.astype(np.uint32), places)

    def nearest(self, text: str) -> tuple[str, float]:
        """The language at the least out-of-place distance (ties: first by name), and 1 less that distance
        as a share of the greatest possible one."""
        own = top_grams(text)
        at = np.searchsorted(self.grams, own)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != own] = len(self.grams)
        places = self.places[at]
        moved = np.where(places < PROFILE_SIZE, np.abs(places - np.arange(len(own))[:, None]), PROFILE_SIZE).sum(axis=0)
        best = int(moved.argmin())
        return self.langs[best], 1.0 - float(moved[best]) / (PROFILE_SIZE * len(own))


def identify_language(documents: DataFrame, learned: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1) from each whole ``text``.

    A null text, one without a letter, and every text when nothing was learned get ``und`` and score 0.
    Columns of those two names are replaced.
    """
    profiles = Profiles.of(learned)

    @F.pandas_udf("lang string, score double")
    def nearest(letters: pd.Series) -> pd.DataFrame:
        blank = (UNDETERMINED, 0.0)
        found = [profiles.nearest(x) if profiles.langs and x.strip() else blank for x in letters]
        return pd.DataFrame(found, columns=["lang", "score"])

    # Marks such as accents belong to words, but make none.
    letters = F.when(F.col("text").rlike(r"\p{L}"), letters_only("text")).otherwise("")
    # Spark copies a deterministic function into every filter on its result and would call it twice.
    rated = documents.withColumn("_found", nearest.asNondeterministic()(letters))
    return rated.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")
