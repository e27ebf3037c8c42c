"""Toxicity scores from a few dense features, boosted trees and an isotonic calibration.

The lexicon is learned from labelled texts: words, and word beginnings for
coined or inflected forms, that stand in toxic texts far more often than in
others. A text's features are its density of such words, how near they stand to
words that address the reader, and its rates of capitals, punctuation and
obfuscated spelling. Boosted trees turn them into a raw score and an isotonic
regression, fitted on rows that neither the lexicon nor the trees have seen,
turns that into a probability.

Fitting uses a bounded sample of labelled rows (``SAMPLE_ROWS``); scoring is one pass over all
texts. A null or empty text is scored like any other, from features of zero. If
the labels hold only one class, every score is that class. If too few rows are
left for a calibration, scores are those of the trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import spans
from shelfscope.llm.boosting import Trees, train
from shelfscope.session import stored_once

SAMPLE_ROWS = 20_000
STEM = 5
# A lexicon entry stands in this many toxic texts at least, and in toxic texts this many times as often as in others.
MIN_TEXTS, MIN_RATIO = 5, 20.0
NEAR_WORDS = 5
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = [
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton", "ta",
    "vous", "votre", "usted", "ustedes", "vosotros", "ti", "tus",
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_letter = np.zeros(256, dtype=bool)
_letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_mark = np.isin(np.arange(256), np.frombuffer(b"!?.,;:", dtype=np.uint8))
_disguise = np.isin(np.arange(256), np.frombuffer(b"0134579@$*!#", dtype=np.uint8))


def word_hashes(words: list[str]) -> np.ndarray:
    """Sorted hashes of ``words``, as ``features`` computes them."""
    found = [spans.RunningHash(t.data).of(t.bounds[:-1], t.bounds[1:]) for t in spans.chunks(pa.array(words, pa.string()))]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


def _among(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(keys), dtype=bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def features(texts: spans.Texts, lexicon: np.ndarray, stems: np.ndarray, address: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    data, n = _lower[texts.data], texts.count
    letter = _letter[data]
    start, end, text = texts.runs(letter)
    hashes = spans.RunningHash(data)
    name = hashes.of(start, end)
    listed = _among(name, lexicon)
    stem = (end - start > STEM) & _among(hashes.of(start, np.minimum(start + STEM, end)), stems)
    bad = listed | stem

    # Words since the last, and until the next, word of address in the same text.
    place = np.arange(len(start))
    spoken = place[_among(name, address)]
    near = np.zeros(len(start), dtype=bool)
    if len(spoken):
        after = np.searchsorted(spoken, place)
        for other in (spoken[np.minimum(after, len(spoken) - 1)], spoken[np.maximum(after - 1, 0)]):
            near |= (np.abs(other - place) <= NEAR_WORDS) & (text[other] == text)

    count = lambda mask: np.bincount(text[mask], minlength=n)
    words = np.bincount(text, minlength=n)
    size = np.maximum(np.diff(texts.bounds), 1)
    upper = texts.per_text(texts.data != data)
    inside = np.zeros(len(data), dtype=bool)
    inside[1:-1] = letter[:-2] & letter[2:] & _disguise[data[1:-1]]
    per_word = np.maximum(words, 1)
    return np.column_stack([
        count(listed) / per_word,
        count(stem) / per_word,
        np.log1p(count(bad)),
        count(bad & near) / np.maximum(count(bad), 1),
        upper / size,
        texts.per_text(_mark[data]) / size,
        texts.per_text(inside) / per_word,
        np.log1p(words),
    ])


def learn_lexicon(rows: DataFrame, stem: bool) -> list[str]:
    """Words of ``rows(text, label)`` that mark toxic texts, or their first ``STEM`` letters."""
    words = F.split(F.translate("text", UPPER, LOWER), r"[\x00-\x60\x7b-\x7f]+")
    if stem:
        words = F.transform(F.filter(words, lambda w: F.octet_length(w) > STEM), lambda w: F.left(w, F.lit(STEM)))
    total = rows.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    counts = rows.select("label", F.explode(F.array_distinct(words)).alias("word")).filter("word <> ''").groupBy("word")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") / total.toxic) / ((F.col("clean") + 0.5) / (total.clean + 1))
    return [r.word for r in counts.filter((F.col("toxic") >= MIN_TEXTS) & (ratio >= MIN_RATIO)).select("word").collect()]


def fit(labelled: DataFrame) -> Callable[[Column], Column]:
    """A column function that scores texts, learned from ``labelled(text, label)`` with labels 0 and 1.

    ``labelled`` should be a bounded sample such as ``sample_labels`` returns. A
    fifth of it is kept for the calibration.
    """
    rows = stored_once(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label")))
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    base, calibration = rows.filter(~held), rows.filter(held)
    share = base.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return lambda text: F.lit(share)

    spark = labelled.sparkSession
    # Entries stand in at least MIN_TEXTS of the sampled texts, so the sample bounds the lexicon.
    tables = word_hashes(learn_lexicon(base, stem=False)), word_hashes(learn_lexicon(base, stem=True)), word_hashes(SECOND_PERSON)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for chunk in spans.chunks(batch) for row in features(chunk, *tables).tolist()], pa.list_(pa.float64()))

    measured = F.arrow_udf(measure, "array<double>")
    trees = Trees(train(base.select(measured("text").alias("features"), "label")))
    shared = spark.sparkContext.broadcast((tables, trees))

    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, trees = shared.value
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(trees.probability(features(c, *tables)) for c in spans.chunks(batch))]))

    raw_score = F.arrow_udf(raw, "double")
    if calibration.select("label").distinct().count() < 2:
        return raw_score.asNondeterministic()
    steps = IsotonicRegression(featuresCol="raw").fit(calibration.select(raw_score("text").alias("raw"), "label"))
    bounds, values = steps.boundaries.toArray(), steps.predictions.toArray()

    def calibrated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for scores in raw(batches):
            yield pa.array(np.interp(scores.to_numpy(), bounds, values))

    return F.arrow_udf(calibrated, "double").asNondeterministic()


def sample_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of ``sample`` labelled documents at most, picked by the hash of their id.

    A document labelled more than once counts as toxic if any label says so.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")
