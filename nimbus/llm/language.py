"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of character 1- to 3-grams, hashed into ``BUCKETS``
features. How many training texts hold each feature is counted over all of
them. The weights are learned by follow-the-regularised-leader with L1 and L2
penalties, on about ``rows_per_language`` texts of every language, drawn by a
hash of their id; a fifth of these is set aside to calibrate the temperature
that turns scores into probabilities. Prediction reads whole texts, long ones
in blocks of ``BLOCK`` characters.

Defined results for odd rows: a NULL text, or one without a letter, is ``und``
with score 0, and so is every text if there is nothing to learn from. Rows with
a NULL language or id are predicted but never learned from. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.sources.tables import read_table

BUCKETS = 1 << 15
BLOCK = 1 << 20
UNKNOWN = "und"
SLOTS = 10**15  # a row's place in the draw; fine enough for any number of rows


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed character 1-, 2- and 3-gram occurs in ``text``."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), BLOCK):
        # Two characters of the block before complete the grams that cross over.
        block = text[max(0, at - 2) : at + BLOCK].lower()
        new = len(block) - len(text[at : at + BLOCK].lower()) if at else 0
        chars = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = chars * np.uint32(0x9E3779B1)
        for n in (1, 2, 3):
            if n > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> 15)) * np.uint32(0x85EBCA6B) + chars[n - 1 :] * np.uint32(0xC2B2AE35)
            ending_in_block = grams[max(0, new - n + 1) :]
            counts += np.bincount(ending_in_block >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur and their TF-IDF weights, scaled to length one."""
    features = np.flatnonzero(counts)
    weights = np.log1p(counts[features]) * idf[features]
    return features, (weights / (np.linalg.norm(weights) or 1)).astype(np.float32)


@dataclass
class Model:
    """Feature weights by language, with the statistics they were learned on."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        features, values = weigh(gram_counts(text), self.idf)
        odds = softmax(values @ self.weights[features] / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 5,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Multinomial logistic weights (features x classes) by FTRL-proximal steps."""
    pull, squares = np.zeros((2, BUCKETS, classes), np.float32)

    def leader(at) -> np.ndarray:
        step = (1 + np.sqrt(squares[at])) / rate + l2
        return -np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - l1, 0) / step

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            weights = leader(at)
            miss = softmax(values @ weights)
            miss[label] -= 1
            slope = values[:, None] * miss
            grown = squares[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    return leader(slice(None))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature with the least log loss on texts that were set aside.

    One wrong label is assumed beyond those seen, so that a perfect score on few
    texts doesn't pass for certainty.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 2)
    right = np.eye(scores.shape[1])[labels] * (1 - doubt) + doubt / scores.shape[1]
    loss = lambda t: -(right * np.log(softmax(scores / t) + 1e-12)).sum(1).mean()
    return float(min(np.geomspace(0.01, 10, 100), key=loss))


def document_frequency(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for whole in batch[text]:
                found += gram_counts(whole or "") > 0
            rows += len(batch)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"feature": np.append(at, -1), "n": np.append(found[at], rows)})

    counts = texts.select(text).mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    by_feature = np.zeros(BUCKETS + 1, np.int64)
    for feature, n in counts.collect():
        by_feature[feature] = n
    return by_feature[:-1], int(by_feature[-1])


def slots_drawn(wanted: int, n: int) -> int:
    """How many of ``SLOTS`` to draw so that about ``wanted`` of ``n`` rows are."""
    return min(SLOTS, -(-wanted * SLOTS // n))


def learn(labelled: DataFrame, text: str, lang: str, row_id: str, rows_per_language: int = 500) -> Model:
    """Fit a model on the rows of ``labelled`` that have a language and an id."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(row_id).isNotNull())
    per_language = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(per_language)
    if not languages:
        return Model([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    found, n_texts = document_frequency(labelled, text)
    idf = np.log((1 + n_texts) / (1 + found)) + 0.1

    # The expected number of rows drawn is the same however many there are.
    draw = F.pmod(F.xxhash64(F.col(row_id), F.lit("sample")), F.lit(SLOTS))
    share = F.lit(0)
    for name, n in per_language.items():
        share = F.when(F.col(lang) == name, slots_drawn(rows_per_language, n)).otherwise(share)
    aside = F.pmod(F.xxhash64(F.col(row_id), F.lit("aside")), F.lit(5)) == 0

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [weigh(gram_counts(whole or ""), idf) for whole in batch["text"]]
            yield pd.DataFrame(
                {
                    "row_id": batch["row_id"],
                    "label": batch["lang"].map(languages.index),
                    "aside": batch["aside"],
                    "features": [p[0].astype(np.int32).tobytes() for p in pairs],
                    "weights": [p[1].tobytes() for p in pairs],
                }
            )

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row_id", "features"])
        read = lambda x: [
            (np.frombuffer(r.features, np.int32), np.frombuffer(r.weights, np.float32), r.label) for r in x.itertuples()
        ]
        weights = follow_the_leader(read(rows[~rows["aside"]]), len(languages))
        kept = read(rows[rows["aside"]])
        scores = np.array([values @ weights[at] for at, values, _ in kept]).reshape(-1, len(languages))
        temperature = calibrate(scores, np.array([label for *_, label in kept], int))
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "temperature": [temperature]})

    fitted = (
        labelled.where(draw < share)
        .select(
            F.col(row_id).cast("string").alias("row_id"), F.col(lang).alias("lang"), F.col(text).alias("text"),
            aside.alias("aside"),
        )
        .mapInPandas(weighed, "row_id string, label int, aside boolean, features binary, weights binary")
        .groupBy()
        .applyInPandas(train, "weights binary, temperature double")
        .first()
    )
    if fitted is None:
        return Model([], idf, np.zeros((BUCKETS, 0)), 1.0)
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(BUCKETS, len(languages))
    return Model(languages, idf, weights, fitted["temperature"])


def identify(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for every text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn(docs.where(~held_out), "text", "lang", "doc_id")
    return (
        docs.select("doc_id", held_out.alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
    )
