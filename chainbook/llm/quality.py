"""Document quality from a text classifier and the sites the documents come from.

A logistic classifier judges each text.  Its evidence is combined with what the
other documents of the same host and path look like: their mean scores are shrunk
level by level, path toward host and host toward the whole corpus, by a strength
that the spread between groups itself suggests (hierarchical empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled
from chainbook.llm.words import LOWER_VALUES, RunHashes, mix, slices, word_spans

# Labelled documents that the classifier is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 10000
# Features kept for each label, the most telling ones, and the least deviation (in standard errors) that counts.
FEATURES, LEAST_DEVIATION = 256, 5.0
# A feature that makes up this share of a text's words counts as dense.
DENSE = 0.05

_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_ENDING, _REPEAT = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(feature, row within the slice, words of each row)`` for consecutive slices of ``texts``.

    The features of a text are its words without a closing punctuation mark, the
    last three bytes of its words and the fact that a word repeats the one before.
    """
    for _, data, bounds in slices(texts):
        starts, ends = word_spans(data, bounds)
        hashes = RunHashes(data, LOWER_VALUES)
        marked = _PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
        words, endings = hashes.of(starts, ends - marked), mix(hashes.of(np.maximum(starts, ends - 3), ends) ^ _ENDING)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1])) + 1
        features = np.r_[words, endings, np.full(len(again), _REPEAT)]
        yield features, np.r_[rows, rows, rows[again]], np.bincount(rows, minlength=len(bounds) - 1)


def _design(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Presence and density of each selected feature, and a constant."""
    dense = counts >= np.maximum(1, DENSE * words)[:, None]
    return np.c_[counts > 0, dense, np.ones(len(counts), bool)]


class TextClassifier:
    """The probability that a text is of good quality and not toxic, from two logistic models."""

    def __init__(self, samples: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray):
        """``samples`` holds features, counts and number of words of each text; ``labels`` a column for each model."""
        flat = np.concatenate([np.zeros(0, np.uint64), *(s[0] for s in samples)])
        rows = np.repeat(np.arange(len(samples)), [len(s[0]) for s in samples])
        known, index = np.unique(flat, return_inverse=True)
        n, seen = len(samples), np.bincount(index, minlength=len(known))
        chosen = np.zeros(0, np.int64)
        for label in labels.T:
            rate = label.mean() if n else 0.0
            hits = np.bincount(index, weights=label[rows], minlength=len(known))
            spread = np.sqrt(np.maximum(seen * (1 - seen / max(n, 1)) * rate * (1 - rate), 1e-9))
            strength = np.where(seen >= 5, np.abs(hits - seen * rate) / spread, 0)
            best = np.argsort(-strength, kind="stable")[:FEATURES]
            chosen = np.union1d(chosen, best[strength[best] >= LEAST_DEVIATION])
        self.features = known[chosen]
        column = np.full(len(known), -1, np.int32)
        column[chosen] = np.arange(len(chosen))
        column = column[index]
        hit = np.flatnonzero(column >= 0)
        counts = np.zeros((n, len(chosen)), np.int32)
        counts[rows[hit], column[hit]] = np.concatenate([np.zeros(0, np.int32), *(s[1] for s in samples)])[hit]
        design = _design(counts, np.array([s[2] for s in samples], dtype=np.float64))
        self.weights = np.stack([_fitted(design, label) for label in labels.T], axis=1)
        if not n:
            # Nothing speaks against any text.
            self.weights[-1] = 10.0

    def __call__(self, texts: pa.Array) -> np.ndarray:
        scores = [np.zeros(0)]
        for features, rows, words in text_features(texts):
            counts = np.zeros((len(words), len(self.features)))
            if len(self.features):
                at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
                hit = self.features[at] == features
                np.add.at(counts, (rows[hit], at[hit]), 1)
            good, clean = (1 / (1 + np.exp(-(_design(counts, words) @ self.weights)))).T
            scores.append(good * clean)
        return np.concatenate(scores)


def _fitted(design: np.ndarray, label: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the constant is not penalised."""
    weights, ridge = np.zeros(design.shape[1]), np.full(design.shape[1], penalty)
    # A class that never occurs would push the constant to infinity.
    ridge[-1] = 1e-3
    for _ in range(12):
        slope, curve = -ridge * weights, np.diag(ridge)
        # Blocks of rows keep the copies small.
        for first in range(0, len(design), 1000):
            block = design[first : first + 1000].astype(np.float64)
            chance = 1 / (1 + np.exp(-np.clip(block @ weights, -30, 30)))
            slope += block.T @ (label[first : first + 1000] - chance)
            curve += (block * (chance * (1 - chance))[:, None]).T @ block
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fitted_classifier(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> TextClassifier:
    """The classifier for ``labels`` (``doc_id``, ``quality``, ``toxic``), fitted on at most ``training_rows`` of them."""
    usable = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long"), F.col("quality") > 0, F.coalesce(F.col("toxic") <= 0, F.lit(True))
    )
    usable = usable.toDF("doc_id", "good", "clean").dropDuplicates(["doc_id"])
    sample = settled(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows), "labels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counts, sizes = [], [], []
            for features, rows, words in text_features(batch["text"]):
                order = np.argsort(rows, kind="stable")
                cuts = np.cumsum(np.bincount(rows, minlength=len(words)))[:-1]
                for own in np.split(features[order], cuts):
                    kinds, times = np.unique(own, return_counts=True)
                    lists.append(kinds.view(np.int64))
                    counts.append(times.astype(np.int32))
                sizes += words.tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["good"],
                    batch["clean"],
                    pa.array(lists, pa.list_(pa.int64())),
                    pa.array(counts, pa.list_(pa.int32())),
                    pa.array(sizes, pa.int64()),
                ],
                ["good", "clean", "features", "counts", "words"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    schema = "good boolean, clean boolean, features array<long>, counts array<int>, words long"
    found = texts.select("good", "clean", "text").mapInArrow(run, schema).toArrow()
    features, counts = (
        [x.values.to_numpy() for x in found[c]] for c in ("features", "counts")
    )
    samples = [(f.view(np.uint64), c, n) for f, c, n in zip(features, counts, found["words"].to_pylist(), strict=True)]
    answers = np.array([found["good"].to_pylist(), found["clean"].to_pylist()], dtype=np.float64).T
    return TextClassifier(samples, answers.reshape(-1, 2))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth, from the spread of the group means around it."""
    noise = F.sum(prior * (1 - prior))
    spread = F.sum(F.col("n") * (F.col("total") / F.col("n") - prior) ** 2)
    row = groups.agg(noise.alias("noise"), spread.alias("spread"), F.sum("n").alias("n"), F.sum(prior * (1 - prior) * F.col("n")).alias("all")).first()
    if not row.n:
        return 1.0
    # What the spread exceeds the sampling noise by is the variance between groups.
    between = max(row.spread - row.noise, 1e-9) / row.n
    return float(np.clip(row["all"] / row.n / between - 1, 1.0, 1e6))


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """``(site, section, site_score)`` from rows of ``host``, ``path`` and ``text_score``, and the corpus mean."""
    paths = settled(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("total")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 0.5 if whole is None else float(np.clip(whole, 1e-6, 1 - 1e-6))
    own = _strength(hosts, F.lit(mean))
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("total") + own * mean) / (F.col("n") + own)).alias("host_score"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    own = _strength(joined, F.col("host_score"))
    score = (F.col("total") + own * F.col("host_score")) / (F.col("n") + own)
    sites = joined.select(F.col("host").alias("site"), F.col("path").alias("section"), score.alias("site_score"))
    return settled(sites, "sites"), mean


def judged(docs: DataFrame, labels: DataFrame, keep: list[str], host: str = "source", path: str = "lang", threshold: float = 0.5) -> DataFrame:
    """``(row, text_score, site_score, score, kept)`` for every row of ``docs``; ``row`` holds the columns ``keep``.

    ``text_score`` is the classifier's probability that the text is good and not
    toxic, ``site_score`` the mean expected at its host and path, and ``score``
    combines both.  Documents that score below ``threshold`` are not kept.  NULL
    and empty texts are judged as texts without words.  NULL hosts and paths form groups of
    their own.  Without labels every text scores alike and all are kept.
    """
    classifier = fitted_classifier(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(classifier(batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["host"], batch["path"], scores], ["row", "host", "path", "text_score"])

    def scored(columns: list[str]) -> DataFrame:
        row = F.struct(*columns) if columns else F.struct(F.lit(True).alias("any"))
        rows = docs.select(row.alias("row"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
        schema = rows.select("row", "host", "path", F.lit(0.0).alias("text_score")).schema
        return rows.mapInArrow(run, schema)

    sites, mean = site_posteriors(scored([]))

    def odds(p: Column) -> Column:
        p = F.greatest(F.lit(1e-9), F.least(p, F.lit(1 - 1e-9)))
        return F.log(p / (1 - p))

    same_site = F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section"))
    joined = scored(keep).join(sites, same_site)
    total = odds(F.col("text_score")) + odds(F.col("site_score")) - odds(F.lit(mean))
    score = 1 / (1 + F.exp(-total))
    return joined.select("row", "text_score", "site_score", score.alias("score"), (score >= threshold).alias("kept"))


def quality_scores(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``(doc_id, text_score, site_score, score, kept)`` for every row of ``docs`` (see :func:`judged`)."""
    return judged(docs, labels, ["doc_id"], **options).select("row.doc_id", "text_score", "site_score", "score", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns included, that are kept (see :func:`judged`)."""
    return judged(docs, labels, docs.columns, **options).where("kept").select("row.*")
