"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only some toxic documents are labelled, and the rest of the corpus is a mixture. The
classifier is a logistic model over hashed words, trained in numpy with the
non-negative positive-unlabelled risk: the unlabelled texts stand for negatives after
the share of toxic texts that they must hold (the class prior) is subtracted, and the
remaining negative risk is kept from falling below zero, which is where such models overfit.
"""

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import plain_words

THRESHOLD = 0.3
FEATURES = 1 << 18
MAX_POSITIVE = 4_000        # toxic texts that training reads at most
MAX_UNLABELLED = 12_000     # unlabelled texts that training reads at most
MIN_CONTRAST = 5.0          # standard errors by which a word's share of toxic and of other texts must differ


def word_features(text: str | None) -> np.ndarray:
    """Hashed ids of the distinct words of a whole text."""
    words = set(plain_words(text))
    return np.unique(np.fromiter(map(crc32, words), "u4", len(words)) % FEATURES)


def fit(positive: list, unlabelled: list, prior: float, steps: int = 300, rate: float = 0.05,
        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Train on lists of feature arrays; returns (weights, bias) of a logistic model.

    ``prior`` is the share of positives in the unlabelled texts. The risk is
    ``prior * R(positive, 1) + max(0, R(unlabelled, 0) - prior * R(positive, 0))``. While the
    second part is negative, its gradient is followed backwards. A ``prior`` that is higher than the
    words of the unlabelled texts allow is lowered, since it would make every text toxic. Words that are about as
    common in both kinds of text are left out. Without positive texts the model gives
    every text the prior.
    """
    base = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not positive or not unlabelled:
        return np.zeros(FEATURES, "f4"), base
    n_pos, n_unl = len(positive), len(unlabelled)
    toxic_texts, other_texts = (np.bincount(np.concatenate(rows), minlength=FEATURES) for rows in (positive, unlabelled))
    share = (toxic_texts + other_texts + 1) / (n_pos + n_unl + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_unl))
    telling = np.abs(toxic_texts / n_pos - other_texts / n_unl) >= MIN_CONTRAST * error
    signs = telling & (toxic_texts / n_pos > other_texts / n_unl)
    if signs.any():
        # Unlabelled texts hold a sign of toxicity at least as often as the toxic ones among them do. The sign that
        # bounds the prior most surely counts: among many rare words, some are missing there by chance.
        often = (other_texts[signs] + 1) / n_unl / (toxic_texts[signs] / n_pos)
        spread = np.sqrt(1 / (other_texts[signs] + 1) + 1 / toxic_texts[signs])
        surest = np.argmin(often * np.exp(MIN_CONTRAST * spread))
        prior = min(prior, float(often[surest] * np.exp(spread[surest])))
        base = float(np.log(prior / max(1 - prior, 1e-6)))
    texts = [row[telling[row]] for row in positive + unlabelled]
    owner = np.repeat(np.arange(len(texts)), [len(row) for row in texts])
    word = np.concatenate(texts)
    toxic = np.arange(len(texts)) < len(positive)

    weights, bias = np.zeros(FEATURES), base
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owner, weights[word], len(texts)) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)
        negative_risk = as_negative[~toxic].mean() - prior * as_negative[toxic].mean()
        slope = np.where(toxic, -prior * chance / n_pos, chance / n_unl)
        slope = slope + np.where(toxic, prior * (chance - 1) / n_pos, 0) if negative_risk >= 0 else -slope
        gradient = np.r_[np.bincount(word, slope[owner], FEATURES) + decay * weights, slope.sum()]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2      # Adam
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights.astype("f4"), float(bias)


def held_out(doc_id) -> F.Column:
    """Documents that never take part in training: a fixed quarter, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> tuple[np.ndarray, float]:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Texts with a label of 1 are the positives. The unlabelled texts are drawn from the
    whole corpus whatever their labels, so they hold toxic ones at the corpus's own rate.
    Held-out documents are left out of both. At most ``MAX_POSITIVE`` and
    ``MAX_UNLABELLED`` texts, chosen by a hash of their ids, are read. ``prior`` defaults to
    the share of toxic texts among the labelled ones. Where all labels are toxic, it is the share of
    documents that are labelled so, the least that it can be. Repeated rows count once.
    """
    marks = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .filter(~held_out(F.col("doc_id"))))
    order = F.xxhash64("doc_id", F.lit("train"))
    ids = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
    if prior is None:
        toxic, labelled = marks.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
        prior = toxic / max(labelled if toxic < labelled else ids.count(), toxic, 1)
    positive = marks.filter("toxic = 1").select("doc_id").join(ids, "doc_id").orderBy(order).limit(MAX_POSITIVE)
    unlabelled = ids.orderBy(order).limit(MAX_UNLABELLED)
    chosen = positive.withColumn("positive", F.lit(True)).union(unlabelled.withColumn("positive", F.lit(False)))

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: word_features(t).astype("<u4").tobytes())

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "positive"])
    rows = texts.select("positive", features(F.coalesce("text", F.lit(""))).alias("words")).collect()
    read = {kind: [np.frombuffer(row["words"], "<u4") for row in rows if row["positive"] == kind] for kind in (True, False)}
    return fit(read[True], read[False], float(prior))


def toxicity(model: tuple[np.ndarray, float], text) -> F.Column:
    """The chance, from 0 to 1, that a text is toxic. Null and empty texts get the model's base rate."""
    weights = model[0][np.flatnonzero(model[0])]
    places = np.flatnonzero(model[0])
    bias = model[1]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = np.zeros(FEATURES)
        table[places] = weights
        margin = np.array([table[word_features(t)].sum() + bias for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(train(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more, with the same columns."""
    return docs.filter(toxicity(train(docs, labels), F.col("text")) < THRESHOLD)
