"""Text classification of advertisements by title and description.

The model is a logistic regression on binary bag-of-words features, fitted by MLlib on all training
ads. Every word significantly associated with the label is stored in a table and hashed to a feature
index. Weights are quantised to integers, so scores are exact sums and identical texts get identical
predictions regardless of partitioning.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from jobtide.errors import JobtideError
from jobtide.functions.expressions import aliased_columns, string_array
from jobtide.functions.numbers import ratio
from jobtide.functions.text import words
from jobtide.operators.joins import lookup
from jobtide.operators.labels import get_latest_hand_labels
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

_SLOTS_PER_WORD = 16
_WEIGHT_UNIT = 1e-3
_REGULARISATION = 2e-3
_MAX_ITERATIONS = 40

# Keep a word if its chi-square statistic is this many standard deviations above the null mean.
_SIGNIFICANCE_THRESHOLD = 2

_FEATURES = f"""array_distinct(concat(
    transform({words("title")}, word -> 'title:' || word), {words("description")}
))"""


def label_examples(
    ads: DataFrame, manual_labels: DataFrame, label_name: str
) -> DataFrame:
    """Return each ad with its ``features``, latest manual ``label`` and ``data_split``."""
    labels = manual_labels.select(
        "label_id", "source_job_id", "held_out", *aliased_columns(label=label_name)
    )
    split = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN held_out THEN 'test' ELSE 'train' END"
    return (
        ads.select(
            "source_job_id",
            *aliased_columns(
                features=_FEATURES, has_description="description IS NOT NULL"
            ),
        )
        .join(get_latest_hand_labels(labels), "source_job_id", "left")
        .select(
            "source_job_id",
            "features",
            "has_description",
            "label",
            *aliased_columns(data_split=split),
        )
    )


@dataclass(frozen=True)
class TextClassifier:
    """A linear classifier with one intercept per label and a table of per-feature ``weights``."""

    labels: list[str]
    intercepts: list[int]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        scratch: Folder | None = None,
        max_weights: int = 1 << 22,
    ) -> "TextClassifier":
        """Train on ads with ``features`` and a ``label``; the input is scanned several times.

        The fitted model is collected and broadcast, and has at most ``max_weights`` weights across
        all labels. Features are hashed, so a smaller model has more hash collisions.
        """
        label_counts = dict(
            sorted(examples.groupBy("label").count().take(max_weights + 1))
        )
        if len(label_counts) > max_weights:
            raise JobtideError("There are more labels than the model has weights.")
        labels = list(label_counts)
        counts = list(label_counts.values())
        target = f"int(array_position({string_array(labels)}, label)) - 1"
        tokens = examples.select(
            "source_job_id", *aliased_columns(target=target), "features"
        ).select(
            "source_job_id",
            "target",
            *aliased_columns(feature="explode_outer(features)"),
        )
        vocabulary = materialize(_select_significant_features(tokens, counts), scratch)
        num_features = min(
            _SLOTS_PER_WORD * vocabulary.count(), max_weights // max(len(labels), 1)
        )
        if not num_features:
            placeholder_weights = vocabulary.select(
                "*", *aliased_columns(weights="array(0L)")
            )
            return cls(
                labels,
                _quantise_weights(np.log(counts)),
                placeholder_weights.where("false"),
            )

        hashed = vocabulary.select(
            "feature", *aliased_columns(term="xxhash64(feature)")
        )
        # Deduplicate identical texts into one weighted example; this does not change the optimum.
        weighted_examples = (
            lookup(tokens, hashed, "feature", "left")
            .groupBy("source_job_id", "target")
            .agg(*aliased_columns(terms="sort_array(collect_list(term))"))
            .groupBy("terms", "target")
            .agg(*aliased_columns(copies="count(*)"))
        )
        vectorizer = HashingTF(
            numFeatures=num_features, inputCol="terms", outputCol="vector"
        )
        model = LogisticRegression(
            featuresCol="vector",
            labelCol="target",
            weightCol="copies",
            family="multinomial",
            regParam=_REGULARISATION,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        ).fit(vectorizer.transform(weighted_examples))

        coefs = model.coefficientMatrix.toArray().T
        nonzero = np.flatnonzero(coefs.any(axis=1))
        slot_weights = {
            "slot": nonzero,
            "weights": pa.array(
                _quantise_weights(coefs[nonzero]), pa.list_(pa.int64())
            ),
        }
        slot_weights = broadcast(
            examples.sparkSession.createDataFrame(pa.table(slot_weights))
        )
        # HashingTF and Spark SQL compute the same Murmur3 hash for numeric values.
        weights = hashed.select(
            "feature", *aliased_columns(slot=f"pmod(hash(term), {num_features})")
        )
        weights = materialize(weights.join(slot_weights, "slot").drop("slot"), scratch)
        return cls(labels, _quantise_weights(model.interceptVector.toArray()), weights)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction`` and ``confidence``, both null if untrained."""
        passthrough_cols = [
            column for column in examples.columns if column != "features"
        ]
        if not self.labels:
            null_cols = aliased_columns(
                prediction="string(NULL)", confidence="double(NULL)"
            )
            return examples.select(*passthrough_cols, *null_cols)
        scores = f"""aggregate(
            collect_list(weights),
            CAST(array({", ".join(map(str, self.intercepts))}) AS ARRAY<BIGINT>),
            (totals, next) -> zip_with(totals, next, (total, weight) -> total + weight)
        )"""
        argmax = "int(array_position(scores, highest))"
        odds = f"exp((score - highest) * {_WEIGHT_UNIT}D)"
        return (
            examples.select(
                *passthrough_cols, *aliased_columns(feature="explode_outer(features)")
            )
            .transform(lookup, self.weights, "feature", "left")
            .groupBy(*passthrough_cols)
            .agg(*aliased_columns(scores=scores))
            .select("*", *aliased_columns(highest="array_max(scores)"))
            .select(
                *passthrough_cols,
                *aliased_columns(
                    prediction=f"element_at({string_array(self.labels)}, {argmax})",
                    confidence=f"1 / aggregate(scores, 0D, (total, score) -> total + {odds})",
                ),
            )
        )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with accuracy and the majority-class baseline on test ads with descriptions."""
    return (
        predictions.where("data_split = 'test' AND has_description")
        .groupBy("label")
        .agg(*aliased_columns(ads="count(*)", correct="count_if(prediction = label)"))
        .agg(
            *aliased_columns(
                test_ads="coalesce(sum(ads), 0)",
                accuracy=ratio("sum(correct)", "sum(ads)"),
                commonest_label_share=ratio("max(ads)", "sum(ads)"),
            )
        )
    )


def _select_significant_features(
    tokens: DataFrame, label_counts: list[int]
) -> DataFrame:
    """Select all words whose presence depends on the label, using a chi-square test."""
    if len(label_counts) < 2:
        return tokens.select("feature").where("false")
    total = sum(label_counts)
    dof = len(label_counts) - 1
    class_prior = (
        f"array({', '.join(f'{count / total}D' for count in label_counts)})[target]"
    )
    chi_square = ratio("squares - pow(ads, 2)", f"ads * (1 - ads / {total})")
    return (
        tokens.where("feature IS NOT NULL")
        .groupBy("feature", "target")
        .count()
        .groupBy("feature")
        .agg(
            *aliased_columns(
                ads="sum(count)", squares=f"sum(pow(count, 2) / {class_prior})"
            )
        )
        .where(
            f"ads > 1 AND {chi_square} > {dof + _SIGNIFICANCE_THRESHOLD * math.sqrt(2 * dof)}D"
        )
        .select("feature")
    )


def _quantise_weights(values: np.ndarray) -> list:
    return np.rint(values / _WEIGHT_UNIT).astype(np.int64).tolist()
