"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A stretch of text that the toxic dictionary compresses better than the
ordinary one resembles toxic text.  A text is cut into windows, each window is
compressed with both, and what the toxic dictionary saves is calibrated into a
probability on labelled texts that trained no dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, texts
from shelfwise.sources.tables import read_table

#: Labelled texts of each class used for training, and the longest of them in characters.
TRAINING_TEXTS, TRAINING_CHARS = 2_000, 20_000

#: Bytes of a window, and how far it reaches into the next one.
WINDOW, OVERLAP = 48, 8

#: Words of ordinary text that both dictionaries hold.
ORDINARY_WORDS = 4_000

#: A run of letters marks toxic text from this log-likelihood ratio on, if that is also
#: this share of the clearest run's and the run is this many times as common there.
EVIDENCE, SHARE, CONTRAST = 8.0, 0.08, 12

#: Scores from here on count as toxic.
THRESHOLD = 0.3


def plain(text: str) -> str:
    """Lower case with single spaces, which the dictionaries are made of."""
    return f" {' '.join(text.lower().split())} "


def letter_runs(text: str) -> set[str]:
    """Runs of 5 to 11 letters inside the text's words, their borders included."""
    return {w[i:i + n] for w in {f" {w} " for w in text.split()}
            for n in (5, 6, 7, 8, 9, 11) for i in range(len(w) - n + 1)}


def telling_runs(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Runs far more common in toxic texts, the longest spellings, best first.

    No two share four letters, so the dictionary stays short.
    """
    seen = Counter(g for t in toxic for g in letter_runs(t))
    kept = {g for g, n in seen.items() if n >= 4}
    other = Counter(g for t in ordinary for g in letter_runs(t) & kept)
    runs = sorted(kept)
    a, b = (np.array([c[g] for g in runs], float) for c in (seen, other))
    na, nb = len(toxic), max(1, len(ordinary))

    def fit(k: np.ndarray, n: int, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-9, 1 - 1e-9)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    both = (a + b) / (na + nb)
    ratio = fit(a, na, a / na) + fit(b, nb, b / nb) - fit(a, na, both) - fit(b, nb, both)
    clear = (ratio >= max(EVIDENCE, SHARE * ratio.max(initial=0))) & (a / na >= CONTRAST * b / nb)
    order = [i for i in np.lexsort((np.arange(len(runs)), -ratio)) if clear[i]]
    chosen, taken = [], set()
    for i in order:
        longest = max((runs[j] for j in order if runs[i] in runs[j] and a[j] >= 0.7 * a[i]),
                      key=len)
        parts = {longest[j:j + 4] for j in range(len(longest) - 3)}
        if not taken & parts:
            chosen.append(longest)
            taken |= parts
    return chosen


def compressor(dictionary: bytes):
    """Compress with a dictionary; literals stay as they are, so lengths compare evenly."""
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=1, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=shared).compress


class Distance:
    """What the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = compressor(ordinary), compressor(toxic)

    def features(self, text: str) -> np.ndarray:
        data = plain(text).encode("utf-8", "surrogatepass")
        saved = np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in (
            data[i:i + WINDOW + OVERLAP] for i in range(0, len(data), WINDOW))], float)
        top = np.sort(saved)[::-1][:3]
        return np.array([1.0, saved.mean(), (saved >= 3).mean(), top[0], top.mean(),
                         np.log1p(np.maximum(saved, 0).sum())])


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights that turn savings into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scorer(self):
        distance = Distance(self.ordinary, self.toxic)
        return lambda text: float(
            1 / (1 + np.exp(-np.clip(distance.features(text) @ self.weights, -30, 30))))


def logistic(x: np.ndarray, y: np.ndarray, each: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic fit by Newton steps; row ``i`` counts ``each[i]`` times."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (each * (p - y)) + ridge * w
        curve = (x * (each * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def train(labelled: list[tuple[str, int]], ordinary: float = 1.0) -> ToxicityModel:
    """Fit on ``(text, toxic)`` pairs: even ones train dictionaries, odd ones calibrate.

    Each ordinary text stands for ``ordinary`` times as many as a toxic one.
    The weights are shifted so that the best F1 on the calibration texts lies
    at ``THRESHOLD``.  Without texts of both kinds every score is near 0.
    """
    sides = [[(plain(t), y) for t, y in labelled if y == kind] for kind in (0, 1)]
    fit = [[t for t, _ in side[::2]] for side in sides]
    check = [row for side in sides for row in side[1::2]]
    common = Counter(w for t in fit[0] for w in t.split())
    base = b"".join(f" {w}".encode() for w, _ in sorted(
        common.items(), key=lambda i: (-i[1], i[0]))[:ORDINARY_WORDS][::-1]) + b" " * 8
    runs = telling_runs(fit[1], fit[0]) if fit[1] else []
    toxic = base + "|".join(runs[::-1]).encode()
    if not runs or len({y for _, y in check}) < 2:
        return ToxicityModel(base, base, np.array([-5.0, 0, 0, 0, 0, 0]))
    distance = Distance(base, toxic)
    x = np.array([distance.features(t) for t, _ in check])
    y = np.array([label for _, label in check])
    each = np.where(y == 1, 1.0, ordinary)
    weights = logistic(x, y, each)
    order = np.argsort(-(x @ weights), kind="stable")
    margin, hits = (x @ weights)[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.cumsum(each[order]) + y.sum())
    best = int(np.argmax(np.where(np.r_[margin[1:] < margin[:-1], True], f1, 0)))
    between = margin[best:best + 2].mean()
    weights[0] += np.log(THRESHOLD / (1 - THRESHOLD)) - between
    return ToxicityModel(base, toxic, weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, n: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on up to ``n`` labelled texts of each class, drawn by a hash of their id.

    Held-out rows, null labels and texts above ``TRAINING_CHARS`` take no part.
    Ids are drawn from narrow columns, and only the drawn rows' texts are
    fetched; of repeated ids the least text counts.  Equal input gives an equal
    model; without labels of both kinds every score is near 0.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    rows = texts(docs).where(~held_out(F.col("doc_id")) & (F.length("text") <= TRAINING_CHARS))
    usable = rows.select("doc_id").distinct().join(known, "doc_id")
    total = dict(known.groupBy("toxic").count().collect())
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for kind in (0, 1)]
    ids = docs.sparkSession.createDataFrame(chosen[0].union(chosen[1]).collect(), usable.schema)
    found = (rows.join(F.broadcast(ids), "doc_id").groupBy("doc_id", "toxic")  # at most 2 * n ids
             .agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    drawn = [(r["text"], kind) for kind in (0, 1) for r in found if r["toxic"] == kind]
    share = [sum(y == kind for _, y in drawn) / max(1, total.get(kind, 0)) for kind in (0, 1)]
    return train(drawn, share[1] / share[0] if all(share) else 1.0)


def toxicity_score(model: ToxicityModel):
    """The model as a column function over texts."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for batch in batches:
            yield pd.Series([of(t) for t in batch], dtype="float64")

    return lambda text: score(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a null or empty text is scored as empty."""
    docs = documents(spark, data_dir)
    score = toxicity_score(fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
