"""Sampling documents so that sources, languages and topics take given shares of the tokens.

Iterative proportional fitting: documents are added up to cells (source, language, topic), and the cells'
weights are scaled to the target share of each dimension in turn until all of them hold. A document is
then kept with a probability in proportion to its cell's weight; the greatest is 1, so the expected shares
are exactly the fitted ones. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint
from .scripts import UNSPACED
from .storage import saved

DIMENSIONS = ("source", "lang", "topic")
#: Present shares are raised to these powers for the default targets: small sources and languages gain, topics
#: nearly keep their shares.
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 0.95}
#: What a value gains at most in each dimension, next to one that had all tokens. The greatest gain sets the
#: probability of all other documents, so without a bound one rare value would thin out the whole corpus.
MOST_GAIN = 2.0
TOLERANCE = 1e-6
ROUNDS_AT_ONCE = 4
#: Cells that one task scales; beyond that they are spread over more tasks.
CELLS_PER_TASK = 200_000

#: Words that tell a topic, in order of precedence.
TOPICS = {
    "law": ("license", "licence", "copyright", "warranty", "warranties", "liabilit", "court"),
    "computing": ("software", "github", "function", "import ", "compiler", "database", "server"),
    "commerce": ("casino", "discount", "shipping", "price", "buy now", "free bets"),
    "health": ("patient", "medical", "disease", "vaccine", "therapy"),
    "science": ("theorem", "experiment", "hypothesis", "molecul", "quantum"),
}


def word_count(text: str) -> Column:
    """Words of a text: its runs of visible characters, and each letter of a script without spaces."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # Texts of single bytes alone have no such letters, and the shorter pattern is faster.
    words = F.when(F.octet_length(whole) == F.length(whole), F.regexp_count(whole, F.lit(r"\S++")))
    return words.otherwise(F.regexp_count(whole, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]++"))).cast("long")


def topic_of(text: str) -> Column:
    """The first topic of TOPICS whose words the text holds, else ``general``."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))

    def tells(words: tuple[str, ...]) -> Column:
        return reduce(Column.__or__, [F.contains(lower, F.lit(w)) for w in words])

    return reduce(lambda rest, t: F.when(tells(t[1]), t[0]).otherwise(rest), reversed(TOPICS.items()), F.lit("general"))


def tempered(cells: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """``cells`` with ``goal``: their ``tokens`` times the gain of their value in each of ``dimensions``.

    Shares taken from these goals never contradict each other, however sources, languages and topics go together.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    goal = F.col("tokens").cast("double")
    for name in dimensions:
        share = F.sum("tokens").over(Window.partitionBy(name)) / F.lit(total)
        goal = goal * F.least(F.pow(share, F.lit(TEMPER[name] - 1)), F.lit(MOST_GAIN))
    return cells.withColumn("goal", goal)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``factor``: how many times its present share of ``tokens`` each cell should have.

    ``targets`` gives for each dimension its values and their ``share``, on any scale. Values without a
    share get factor 0, shares of values that no cell has are ignored. Fitting ends when every dimension
    is within TOLERANCE, or when rounds no longer bring it nearer because the targets contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("factor", F.lit(0.0))
    fitted = cells.withColumn("_w", F.col("tokens") / F.lit(float(total)))
    for name, shares in targets.items():
        fitted = fitted.join(shares.select(name, F.col("share").alias(f"_{name}")), name, "left").fillna(0.0, [f"_{name}"])
    tasks = -(-fitted.count() // CELLS_PER_TASK)
    fitted = checkpoint(fitted.coalesce(1) if tasks == 1 else fitted.repartition(tasks))
    for name in targets:
        present = fitted.select(name, f"_{name}").distinct().agg(F.sum(f"_{name}")).first()[0] or 1.0
        fitted = fitted.withColumn(f"_{name}", F.col(f"_{name}") / F.lit(present))

    def held(name: str) -> Column:
        return F.sum("_w").over(Window.partitionBy(name))

    before = float("inf")
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            for name in targets:
                fitted = fitted.withColumn("_w", F.when(F.col("_w") > 0, F.col("_w") * F.col(f"_{name}") / held(name)).otherwise(0.0))
        fitted = checkpoint(fitted)
        off = fitted.select(F.greatest(F.lit(0.0), *[F.abs(held(name) - F.col(f"_{name}")) for name in targets]).alias("off")).agg(F.max("off")).first()[0]
        if off < TOLERANCE or off > 0.9 * before:
            break
        before = off
    return fitted.withColumn("factor", F.col("_w") * F.lit(float(total)) / F.col("tokens")).drop("_w", *[f"_{name}" for name in targets])


def sample_to_targets(documents: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, with_text: bool = True) -> DataFrame:
    """``documents`` with ``n_tokens``, ``topic``, ``probability`` and ``sampled``.

    ``targets`` is as in :func:`rake`; a dimension without an entry takes its tempered present shares, in which
    no value gains more than MOST_GAIN, so a rare one leaves the others their documents. The
    draw depends on ``doc_id`` and ``seed`` alone, so a repeated run keeps the same documents, and rows of
    one ``doc_id`` with the same probability stay or go together; rows without an id are drawn by their text. Null sources and languages count as one value, the
    empty text. Texts without a word have no tokens to weigh and follow their cell. Columns of the four
    names are replaced. Weights and topics are written once, with the other columns, since finding them reads every
    text whole; the result has no ``text`` unless ``with_text``.
    """
    named = {name: F.coalesce(F.col(name), F.lit("")) for name in DIMENSIONS}
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    counted = documents.withColumns({"n_tokens": word_count("text"), "topic": topic_of("text"), "_drawn": drawn})
    counted, _ = saved(counted if with_text else counted.drop("text"), "weighed-documents")
    # A cell of blank texts alone still needs a weight.
    cells = counted.groupBy(*[named[d].alias(d) for d in DIMENSIONS]).agg(
        F.greatest(F.sum("n_tokens"), F.lit(1)).alias("tokens"))
    given = targets or {}
    cells = checkpoint(tempered(checkpoint(cells), [d for d in DIMENSIONS if d not in given]))
    wanted = {d: given[d] if d in given else cells.groupBy(d).agg(F.sum("goal").alias("share")) for d in DIMENSIONS}
    factors = checkpoint(rake(cells, wanted).select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "factor"))
    top, n_cells = factors.agg(F.max("factor"), F.count(F.lit(1))).first()
    factors = factors.select(*[f"_{d}" for d in DIMENSIONS], (F.col("factor") / F.lit(top or 1.0)).alias("_probability"))
    same = reduce(Column.__and__, [named[d] == F.col(f"_{d}") for d in DIMENSIONS])
    joined = counted.join(F.broadcast(factors) if n_cells <= CELLS_PER_TASK else factors, same, "left")
    draw = F.pmod("_drawn", F.lit(1 << 52)) / F.lit(float(1 << 52))
    joined = joined.withColumn("probability", F.coalesce("_probability", F.lit(0.0)))
    return joined.withColumn("sampled", draw < F.col("probability")).drop("_probability", "_drawn", *[f"_{d}" for d in DIMENSIONS])
