"""Toxicity categories from a chain of linear classifiers."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.groups import staged
from reelflow.llm.slices import map_texts

#: Labelled rows that the chain learns from, at most; the ones with the lowest hashes.
TRAINING_ROWS = 20_000
#: Chi-squared statistic from which a word feature is used: among a million features
#: without any bearing on a category, less than one reaches it.
TELLING = 28.0
#: Parts into which training rows are dealt for out-of-fold predictions.
FOLDS = 3
#: Words are described by themselves and by their beginnings of these lengths, which
#: inflected forms share.
BEGINNINGS = (4, 5, 6)
WORDS = re.compile(r"[^\W_]+")


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class Link:
    """One category's model: weights of features, and of the categories before it."""

    category: str
    intercept: float
    weights: dict[str, float]
    earlier: tuple[float, ...]


class WordWeights(dict):
    """Each word's place in a table that holds the sums of its features' weights, a column per link."""

    MAX_WORDS = 300_000

    def __init__(self, links: tuple[Link, ...]):
        self.links, self.table = links, array("d")

    def __missing__(self, word: str) -> int:
        self.table.extend(sum(link.weights.get(f, 0.0) for f in word_features(word)) for link in self.links)
        self[word] = len(self)
        return self[word]

    def total(self, words: set[str]) -> np.ndarray:
        if len(self) > self.MAX_WORDS:
            self.clear()
            self.table = array("d")
        places = list(map(self.__getitem__, words))
        return np.frombuffer(self.table).reshape(-1, len(self.links))[places].sum(axis=0) if places else np.zeros(len(self.links))


@dataclass(frozen=True)
class ToxicityChain:
    """Categories in order; each sees the probabilities of those before it."""

    links: tuple[Link, ...]

    def chances(self, text: Column) -> Column:
        """The probability of each category, as a struct with a field for each.

        A null or empty text is scored as a text without words.  Only the text goes to
        Python; a row's other columns stay where they are.
        """
        links = self.links
        fields = [link.category for link in links]

        @F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in fields]))
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = WordWeights(links)
            for texts in batches:
                scores = np.tile([link.intercept for link in links], (len(texts), 1))
                for row, content in enumerate(texts):
                    scores[row] += known.total(set(WORDS.findall((content.as_py() or "").lower())))
                found = np.empty_like(scores)
                for n, link in enumerate(links):
                    total = scores[:, n] + found[:, :n] @ np.array(link.earlier)
                    found[:, n] = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.StructArray.from_arrays([pa.array(found[:, n]) for n in range(len(links))], fields)

        # A filter on the result would otherwise compute it once more for itself.
        return score.asNondeterministic()(text)

    def probabilities(self, docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """Columns ``keep`` and ``<category>_probability`` for every document, whatever its key."""
        scored = docs.select(*[docs[name] for name in keep], self.chances(docs[text]).alias("_chances"))
        return scored.select(*keep, *[F.col("_chances")[link.category].alias(f"{link.category}_probability") for link in self.links])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], key: str = "doc_id", text: str = "text") -> ToxicityChain:
    """Fit one logistic regression per category on labelled documents, in the given order.

    A later category is trained with the probabilities that earlier models give to rows
    they were not trained on, as it will meet them on new documents.  At most
    ``TRAINING_ROWS`` labelled rows are used.  A row whose label is null is left out for
    that category.  A category without both kinds of labels always gets the share of
    positive ones it has seen, or 0 if there are none.
    """
    chosen = labels.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(TRAINING_ROWS)
    labelled = docs.select(key, text).join(chosen.select(key, *categories), key)

    def run(texts: list[str], _: pa.RecordBatch) -> list[pa.Array]:
        words = [set(WORDS.findall(content.lower())) for content in texts]
        return [pa.array([[f for w in each for f in word_features(w)] for each in words], pa.list_(pa.string()))]

    added = T.StructType().add("features", T.ArrayType(T.StringType()))
    rows = staged(map_texts(labelled, text, [key, *categories], added, lambda: run), "labelled")
    vocabulary = _telling_features(rows, categories)
    if vocabulary:
        counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="features", outputCol="_counts")
        rows = counts.transform(rows).drop("features")
    rows = rows.withColumn("_fold", F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(FOLDS)))
    links: list[Link] = []
    for n, category in enumerate(categories):
        before = [f"_p{i}" for i in range(n)]
        data = rows if not vocabulary else VectorAssembler(inputCols=["_counts", *before], outputCol="_x").transform(rows)
        known = data.where(F.col(category).isNotNull()).withColumn("_y", F.col(category).cast("double"))
        share = known.agg(F.avg("_y")).first()[0] or 0.0
        if not vocabulary or share in (0.0, 1.0):
            links.append(Link(category, float(np.log((share + 1e-9) / (1 - share + 1e-9))), {}, (0.0,) * n))
            rows = rows.withColumn(f"_p{n}", F.lit(share))
            continue
        model = _fit(known)
        weights = model.coefficients.toArray()
        used = {f: float(w) for f, w in zip(vocabulary, weights, strict=False) if w}
        links.append(Link(category, float(model.intercept), used, tuple(map(float, weights[len(vocabulary) :]))))
        if n + 1 < len(categories):
            parts = []
            for fold in range(FOLDS):
                rest = _fit(known.where(F.col("_fold") != fold))
                held_out = rest.transform(data.where(F.col("_fold") == fold))
                parts.append(held_out.withColumn(f"_p{n}", vector_to_array("_probability")[1]).select(*rows.columns, f"_p{n}"))
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.union(part)
            rows = staged(rows, "out-of-fold")
    return ToxicityChain(tuple(links))


def _fit(data: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol="_x", labelCol="_y", probabilityCol="_probability", regParam=0.0005, maxIter=40, standardization=False).fit(data)


def _telling_features(rows: DataFrame, categories: tuple[str, ...]) -> list[str]:
    """For each category the features whose presence says most about it, by the chi-squared statistic."""
    uses = rows.select(F.explode(F.array_distinct("features")).alias("feature"), *categories)
    counted = [f for c in categories for f in (F.count(c).alias(f"n_{c}"), F.sum(F.col(c).cast("long")).alias(f"p_{c}"))]
    totals = rows.agg(*counted).first()
    counts = staged(uses.groupBy("feature").agg(*counted), "features")
    found: set[str] = set()
    for c in categories:
        total, positive = totals[f"n_{c}"], totals[f"p_{c}"]
        if not total or positive in (0, total):
            continue
        n, p, share = F.col(f"n_{c}"), F.col(f"p_{c}"), positive / total
        chi = F.pow(p - n * share, 2) / (n * share * (1 - share)) * total / (total - n + 1e-9)
        # They come from the training rows, whose number is limited.
        found.update(row["feature"] for row in counts.where(chi >= TELLING).select("feature").collect())
    return sorted(found)


def toxicity(docs: DataFrame, chain: ToxicityChain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, each category's probability, and ``toxic``: whether the last category is likely."""
    scored = chain.probabilities(docs, text, (key,))
    return scored.withColumn("toxic", F.col(f"{chain.links[-1].category}_probability") >= 0.5)
