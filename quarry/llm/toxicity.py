"""A convolutional classifier that scores whole texts for toxicity.

Words are embedded by hashing: a word's vector is the sum of three table rows,
chosen by the word and by its first four and six bytes, so that inflected forms
share what was learned about their stem.  Filters of several widths slide over
the word vectors, each keeps its highest response anywhere in the text
(max pooling), and a logistic unit combines them.

The model is small and is trained with NumPy on a bounded sample of labelled
rows; scoring runs on every text, in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from quarry.llm import batches
from quarry.sources.tables import table_path

#: Most labelled rows that a model is trained on, taken by hash of their id.
TRAINING_ROWS = 6000
REJECT_SCORE = 0.7

STEMS = (4, 6)
KINDS = 1 + len(STEMS)
BUCKET_BITS = 17
BLANK = KINDS << BUCKET_BITS  # the table's last row, always zero
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
PAD = max(WIDTHS) - 1
EPOCHS = 8
TEXTS_PER_STEP = 64
LEARNING_RATE = 0.01

#: Frequent function words, by which a text is put into a language group.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with",
    "de": "der die und das nicht ist ein zu mit von",
    "fr": "le la les des et est une dans que pour",
    "es": "el los las y del una por con para se",
}


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word (one line each) and the texts' word offsets."""
    data, offsets = batches.text_bytes(texts)
    lines, places = [np.zeros((0, KINDS), np.int32)], [np.zeros(0, np.int64)]
    for low, sums, starts, ends in batches.word_chunks(data, offsets):
        hashes = [batches.range_hashes(sums, starts, ends)]
        hashes += [batches.range_hashes(sums, starts, np.minimum(starts + n, ends)) for n in STEMS]
        lines.append(np.stack([
            (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + (k << BUCKET_BITS)
            for k, h in enumerate(hashes)], axis=1))
        places.append(starts + low)
    return np.concatenate(lines), np.searchsorted(np.concatenate(places), offsets)


def padded(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features with blank words after every text, so filters never cross texts."""
    out = np.full((len(features) + PAD * (len(rows) - 1), KINDS), BLANK, np.int32)
    shift = PAD * np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    out[np.arange(len(features)) + shift] = features
    return out, rows + PAD * np.arange(len(rows))


def _language_table() -> np.ndarray:
    table = np.full(1 << BUCKET_BITS, len(FUNCTION_WORDS), np.int8)
    for language, words in enumerate(FUNCTION_WORDS.values()):
        rows = word_features(pa.array([words]))[0][:, 0]
        table[rows] = language
    return table


def language_groups(features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The language whose function words are most frequent; 4 if there are none."""
    n = len(FUNCTION_WORDS)
    kinds = _language_table()[features[:, 0]]
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    known = kinds < n
    counts = np.bincount(owner[known] * n + kinds[known], minlength=n * (len(rows) - 1)).reshape(-1, n)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), n)


@dataclass
class Model:
    """Embedding table, filters, output weights and a threshold per language."""

    table: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Every filter's response at every word; later words count as blank."""
        parts = vectors @ self.filters
        out, column = [], 0
        for width in WIDTHS:
            total = parts[:, column:column + FILTERS].copy()
            for j in range(1, width):
                column += FILTERS
                total[:-j] += parts[j:, column:column + FILTERS]
            column += FILTERS
            out.append(total)
        return np.maximum(np.concatenate(out, axis=1) + self.offsets, 0)

    def vectors(self, features: np.ndarray) -> np.ndarray:
        total = self.table[features[:, 0]]
        for k in range(1, KINDS):
            total += self.table[features[:, k]]
        return total

    def margins(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The logistic unit's input for each text."""
        out = []
        features, rows = padded(features, rows)
        for low, high in batches.row_ranges(rows, 1 << 16):
            best = np.zeros((high - low, len(self.weights)), np.float32)
            # a very long text goes through in parts that overlap by a filter's width
            for start in range(rows[low], rows[high], 1 << 16):
                stop = min(rows[high], start + (1 << 16))
                found = self.responses(self.vectors(features[start:min(stop + PAD, rows[high])]))
                found = found[:stop - start]
                inside = np.clip(rows[low:high] - start, 0, None)
                live = np.flatnonzero((rows[low:high] < stop) & (rows[low + 1:high + 1] > start))
                best[live] = np.maximum(best[live], np.maximum.reduceat(found, inside[live]))
            out.append(best @ self.weights + self.bias)
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def scores(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``REJECT_SCORE`` lies at the language's threshold."""
        z = self.margins(features, rows) - self.thresholds[language_groups(features, rows)]
        return 1 / (1 + np.exp(-np.clip(z + np.log(REJECT_SCORE / (1 - REJECT_SCORE)), -30, 30)))


def _initial_table(features, rows, labels, rng) -> np.ndarray:
    """Small random vectors whose first entry is the bucket's log odds of label 1."""
    owner = np.repeat(np.arange(len(labels)), np.diff(rows))
    seen = np.zeros((2, BLANK + 1))
    for k in range(KINDS):
        pairs = np.unique((owner << 32) | features[:, k])
        bucket, text = pairs & 0xFFFFFFFF, pairs >> 32
        for label in (0, 1):
            seen[label] += np.bincount(bucket[labels[text] == label], minlength=BLANK + 1)
    rate, prior = labels.mean(), 5.0
    odds = np.log((seen[1] + prior * rate) / (seen[0] + prior * (1 - rate)) * (1 - rate) / rate)
    table = rng.normal(0, 0.05, (BLANK + 1, DIMENSIONS)).astype(np.float32)
    table[:, 0] = odds
    table[seen.sum(axis=0) == 0] = 0
    return table


def train(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> Model | None:
    """Fit the network by Adam on mini-batches; None unless both labels occur.

    A fifth of the texts is kept out of the fit and, with the rest, sets the
    thresholds: per language group the cut with the fewest errors, drawn
    towards the cut of all texts where a group has few positive ones.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return None
    rng = np.random.default_rng(seed)
    columns = FILTERS * sum(WIDTHS)
    filters = rng.normal(0, 0.1, (DIMENSIONS, columns)).astype(np.float32)
    filters[0] = np.abs(filters[0])
    filters[0, 0] = 1
    weights = np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
    weights[0] = 1
    model = Model(_initial_table(features, rows, labels, rng), filters,
                  np.zeros(len(weights), np.float32), weights, 0.0,
                  np.zeros(len(FUNCTION_WORDS) + 1))
    z = model.margins(features, rows)
    model.bias = -float(_best_cut(z, labels))
    state = {}

    def step(name, value, gradient, t, touched=slice(None)):
        first, second = state.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        first[touched] = 0.9 * first[touched] + 0.1 * gradient
        second[touched] = 0.99 * second[touched] + 0.01 * gradient ** 2
        value[touched] -= LEARNING_RATE * (first[touched] / (1 - 0.9 ** t)) / (
            np.sqrt(second[touched] / (1 - 0.99 ** t)) + 1e-6)

    bias = np.array([model.bias], np.float32)
    owner_of = np.repeat(np.arange(len(WIDTHS)), FILTERS)
    fitted = np.flatnonzero(rng.random(len(labels)) < 0.8)
    t = 0
    for _ in range(EPOCHS):
        rng.shuffle(fitted)
        for start in range(0, len(fitted), TEXTS_PER_STEP):
            t += 1
            chosen = fitted[start:start + TEXTS_PER_STEP]
            own = [features[rows[i]:rows[i + 1]] for i in chosen]
            part, at = padded(np.concatenate(own), np.cumsum([0, *map(len, own)]))
            vectors = model.vectors(part)
            found = model.responses(vectors)
            places = np.stack([low + found[low:high].argmax(axis=0)
                               for low, high in zip(at[:-1], at[1:])])
            best = np.take_along_axis(found, places, axis=0)
            error = 1 / (1 + np.exp(-(best @ model.weights + bias[0]))) - labels[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = np.outer(error, model.weights) * (best > 0)
            filter_step, words, changes = np.zeros_like(model.filters), [], []
            column = 0
            for w, width in enumerate(WIDTHS):
                mine = np.flatnonzero(owner_of == w)
                for j in range(width):
                    place = np.minimum(places[:, mine] + j, len(part) - 1)
                    for f, c in zip(mine, range(column, column + FILTERS)):
                        at_word = place[:, f - mine[0]]
                        filter_step[:, c] = back[:, f] @ vectors[at_word]
                        words.append(part[at_word])
                        changes.append(np.outer(back[:, f], model.filters[:, c]))
                    column += FILTERS
            buckets, changes = np.concatenate(words), np.concatenate(changes)
            touched, inverse = np.unique(buckets, return_inverse=True)
            gradient = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(gradient, inverse.reshape(buckets.shape).T, changes[None])
            step("table", model.table, gradient, t, touched)
            model.table[BLANK] = 0
            step("filters", model.filters, filter_step, t)
            step("offsets", model.offsets, back.sum(axis=0), t)
            step("weights", model.weights, error @ best, t)
            step("bias", bias, error.sum(keepdims=True), t)
            model.bias = float(bias[0])
    z, groups = model.margins(features, rows), language_groups(features, rows)
    overall = _best_cut(z, labels)
    for g in range(len(model.thresholds)):
        own = groups == g
        positive = labels[own].sum()
        cut = _best_cut(z[own], labels[own]) if 0 < positive < own.sum() else overall
        share = positive / (positive + 10)
        model.thresholds[g] = share * cut + (1 - share) * overall
    return model


def _best_cut(z: np.ndarray, labels: np.ndarray) -> float:
    """Middle of the widest gap between scores among the cuts with fewest errors."""
    order = np.argsort(z)
    ordered, y = z[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    errors, gaps = errors[1:-1], np.diff(ordered)
    if not len(gaps):
        return 0.0
    gaps = np.where(errors == errors[gaps > 0].min(initial=len(y)), gaps, 0)
    best = int(gaps.argmax())
    return float(ordered[best] + ordered[best + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
        rows: int = TRAINING_ROWS) -> Model | None:
    """Train on at most ``rows`` labelled documents for which ``learn`` holds.

    The sample is chosen by a hash of the id.  Rows without an id or label are
    left out; a null text has no words.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    known = known if learn is None else known.where(learn)
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``rows`` rows

    def features(column):
        words, at = word_features(column)
        return [pa.array([words[low:high].tobytes() for low, high in zip(at[:-1], at[1:])], pa.binary())]

    sample = batches.with_columns_of(texts, "text", [StructField("features", BinaryType())], features)
    sample = sample.select("doc_id", "toxic", "features").toArrow().sort_by("doc_id")
    words = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, KINDS) for x in sample["features"]]
    at = np.cumsum([0, *map(len, words)])
    model = train(np.concatenate([np.zeros((0, KINDS), np.int32), *words]), at,
                  sample["toxic"].to_numpy().astype(np.int64))
    del sample, words
    batches.give_back_memory()
    return model


def with_scores(docs: DataFrame, model: Model | None, text: str = "text",
                name: str = "toxic_score") -> DataFrame:
    """``docs`` with a toxicity score per row; without a model every score is 0."""

    def score(column):
        if model is None:
            return [pa.array(np.zeros(len(column)))]
        return [pa.array(model.scores(*word_features(column)).astype(np.float64))]

    return batches.with_columns_of(docs, text, [StructField(name, DoubleType())], score)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids that models must not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; labels of held-out ids play no part in it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit(docs, labels, ~held_out())
    return with_scores(docs, model, name="score").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that score ``REJECT_SCORE`` or more."""
    scored = with_scores(docs, fit(docs, labels), name="__toxic_score")
    return scored.where(F.col("__toxic_score") < REJECT_SCORE).drop("__toxic_score")
