"""A quality classifier made of readable rules over text statistics.

Boosted trees propose rules (every path of a tree is a conjunction of limits on
statistics), a lasso logistic regression keeps the few that matter, and the
kept rules run as an ordinary Spark column expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import as_bytes, bound_batches, read_table

STATISTICS = [
    "log_bytes",
    "log_words",
    "word_length",
    "longest_word",
    "distinct_words",
    "top_word",
    "same_as_before",
    "distinct_lines",
    "words_per_line",
    "upper",
    "digits",
    "beyond_ascii",
    "stops",
    "bars",
    "exclamations",
    "other_marks",
]
UPPER, DIGITS = range(65, 91), range(48, 58)
MARKS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,|!'-"]


def statistics_of(data: bytes) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    words, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    often = Counter(words)
    return [
        float(np.log1p(len(data))),
        float(np.log1p(len(words))),
        len(data) / n,
        float(max(map(len, often), default=0)),
        len(often) / n,
        max(often.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        counts[UPPER].sum() / size,
        counts[DIGITS].sum() / size,
        counts[128:].sum() / size,
        counts[ord(".")] / n,
        counts[ord("|")] / n,
        counts[ord("!")] / n,
        counts[MARKS].sum() / n,
    ]


def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics_of(data) for data in as_bytes(texts)], dtype=np.float64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c.copy()) for c in rows.T], STATISTICS)


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a text; a null text counts as empty."""
    kind = ", ".join(f"{name}: double" for name in STATISTICS)
    return F.arrow_udf(_statistics, f"struct<{kind}>")(text)


#: A limit: statistic number, whether it must lie above, and the bound.
Limit = tuple[int, bool, float]


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int, depth: int, bins: int = 32) -> list[tuple[Limit, ...]]:
    """The distinct paths of boosted regression trees for the 0/1 labels."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    margin, rules = np.full(len(y), np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))), {}
    for _ in range(trees):
        residual = y - 1 / (1 + np.exp(-margin))
        nodes = [((), np.arange(len(y)))]
        for _ in range(depth):
            below = []
            for path, rows in nodes:
                best = (1e-6, None)
                for k, e in enumerate(edges):
                    n = np.bincount(binned[rows, k], minlength=len(e) + 1).cumsum()[:-1]
                    total = np.bincount(binned[rows, k], residual[rows], len(e) + 1).cumsum()
                    rest, left = len(rows) - n, total[:-1]
                    gain = left**2 / np.maximum(n, 1) + (total[-1] - left) ** 2 / np.maximum(rest, 1) - total[-1] ** 2 / len(rows)
                    gain[(n < 5) | (rest < 5)] = 0
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), (k, int(gain.argmax())))
                if best[1] is None:
                    below.append((path, rows))
                    continue
                k, cut = best[1]
                above = binned[rows, k] > cut
                for side in (False, True):
                    longer = (*path, (k, side, float(edges[k][cut])))
                    rules[tuple(sorted(longer))] = None
                    below.append((longer, rows[above == side]))
            nodes = below
        for _, rows in nodes:
            p = 1 / (1 + np.exp(-margin[rows]))
            margin[rows] += 0.3 * residual[rows].sum() / max((p * (1 - p)).sum(), 1e-3)
    return list(rules)


def lasso_weights(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of an L1-penalised logistic regression (accelerated proximal steps)."""
    x = np.hstack([np.ones((len(x), 1)), x]).astype(np.float32)
    direction = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        direction /= np.linalg.norm(direction)
    step = 4 * len(x) / float(np.linalg.norm(x @ direction) ** 2 * 1.05)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    pace = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        moved = ahead - step * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = (moved + (pace - 1) / next_pace * (moved - weights)).astype(np.float32)
        weights, pace = moved, next_pace
    return float(weights[0]), weights[1:].astype(float)


@dataclass
class RuleEnsemble:
    """Weighted rules; without any rule every text scores one half."""

    intercept: float = 0.0
    rules: list[tuple[float, tuple[Limit, ...]]] = field(default_factory=list)

    def score(self, stats: str) -> Column:
        """The chance of label 1, from the struct column ``stats``."""
        total = F.lit(self.intercept)
        for weight, limits in self.rules:
            holds = F.lit(True)
            for k, above, bound in limits:
                value = F.col(f"{stats}.{STATISTICS[k]}")
                holds = holds & (value > bound if above else value <= bound)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules as text, the heaviest first."""
        said = lambda k, above, bound: f"{STATISTICS[k]} {'>' if above else '<='} {bound:.4g}"
        return [f"{w:+.3f} if {' and '.join(said(*x) for x in r)}" for w, r in sorted(self.rules, key=lambda r: -abs(r[0]))]


def fit_rules(x: np.ndarray, y: np.ndarray, *, trees: int = 40, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit an ensemble to statistics (one row per text) and 0/1 labels."""
    if len(np.unique(y)) < 2:
        return RuleEnsemble(0.0 if len(y) == 0 else 4.0 if y[0] else -4.0)
    # A path needs values above a bin's edge, so ties at the edge stay below.
    rules = grow_rules(x, y, trees, depth)
    holds = np.ones((len(x), len(rules)), dtype=bool)
    for k, limits in enumerate(rules):
        for stat, above, bound in limits:
            holds[:, k] &= x[:, stat] > bound if above else x[:, stat] <= bound
    intercept, weights = lasso_weights(holds, y, penalty)
    return RuleEnsemble(intercept, [(float(w), r) for w, r in zip(weights, rules) if abs(w) > 1e-4])


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 12_000,
) -> RuleEnsemble:
    """Learn rules for ``label_col`` from labelled documents.

    At most ``max_rows`` labelled ids are used, chosen by a hash of the id;
    only their statistics leave the cluster.  Null ids and labels are ignored.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", statistics(F.col("text")).alias("stats"))
    rows = sorted(sample.select("id", "label", "stats.*").collect())
    table = np.array(rows, dtype=np.float64).reshape(-1, 2 + len(STATISTICS))
    return fit_rules(table[:, 2:], table[:, 1])


def score_quality(docs: DataFrame, rules: RuleEnsemble, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance of good quality (0 to 1).

    An input column named ``score`` is replaced.  Empty and null texts are
    scored by the same rules.
    """
    bound_batches(docs.sparkSession)
    scored = docs.withColumn("_statistics", statistics(F.col(text_col)))
    return scored.withColumn("score", rules.score("_statistics")).drop("_statistics")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rules = train_quality_rules(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
