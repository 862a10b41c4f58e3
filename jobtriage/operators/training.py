"""The four-category model: feature scaling, class-balanced training, scoring and serialization."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.functions.sql import array_of, literal
from jobtriage.operators import newton
from jobtriage.operators.features import FeatureEncoder, model_input
from jobtriage.operators.labels import ClassSizes, count_class_sizes, class_weight
from jobtriage.operators.regression import MAX_ITERATIONS, fit_regression
from jobtriage.operators.scoring import INTERCEPT, Scorecard, score
from jobtriage.operators.tables import constant_table
from jobtriage.sources.storage import materialize
from jobtriage.vocabulary import CATEGORIES, WEIGHT_COLUMNS

log = logging.getLogger(__name__)

# Inverse L2 regularization strength.
DEFAULT_C = 1.0
# MLlib's solver needs no Python workers but makes about 70 passes over a dense copy of the features.
# Above this job count, the Newton solver is cheaper, needing only a few passes over packed blocks.
MAX_MLLIB_JOBS = 100_000

_WEIGHTS_SCHEMA = dict.fromkeys(WEIGHT_COLUMNS, "double")


def build_training_examples(features_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the encoded jobs that have a `target` and assemble their features into an `inputs` vector."""
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(map(model_input, names))})")
    )
    return features_df.filter("target IS NOT NULL").select(
        "target", feature_vector.alias("inputs")
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation (0 for constant features)."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    def divisor(self, name: str) -> float:
        """Return the feature's standard deviation, or 1 to leave a constant feature unscaled."""
        return self.deviations[name] or 1.0

    def scaled(self, name: str) -> str:
        """Return a SQL expression for the standardized feature."""
        centred = f"{model_input(name)} - {literal(self.means[name])}"
        return f"({centred}) / {literal(self.divisor(name))}"


def fit_scaler_and_count_classes(
    examples_df: DataFrame, names: Sequence[str]
) -> tuple[Scaler, ClassSizes]:
    """Fit the scaler and compute class sizes in a single pass.

    MLlib's own scaler would use the sample rather than the population standard deviation.
    """
    summary_col = Summarizer.metrics("count", "mean", "variance").summary(
        F.col("inputs")
    )
    class_sizes_col = F.array(
        *(F.count_if(F.col("target") == code) for code in range(len(CATEGORIES)))
    )
    # Summarizer fails on empty input. Grouping by a constant returns no rows instead.
    stats_rows = (
        examples_df.groupBy(F.lit("all")).agg(summary_col, class_sizes_col).collect()
    )
    if not stats_rows:
        return Scaler(dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0)), {}
    _, (count, means, variances), class_sizes = stats_rows[0]
    stddevs = np.sqrt(variances.toArray() * (count - 1) / count)
    scaler = Scaler(
        dict(zip(names, means.toArray().tolist())), dict(zip(names, stddevs.tolist()))
    )
    return scaler, {code: size for code, size in enumerate(class_sizes) if size}


@dataclass(frozen=True)
class CategoryModel:
    """The encoder, scaler and coefficients for scoring jobs. Coefficients apply to standardized features."""

    encoder: FeatureEncoder
    scaler: Scaler
    coefficients: Scorecard

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the prediction columns to encoded features."""
        return score(features_df, self.scorecard())

    def scorecard(self) -> Scorecard:
        """Convert the coefficients to equivalent weights for unscaled features."""
        scorecard = {}
        for category, weights in self.coefficients.items():
            slopes = {
                name: weights[name] / self.scaler.divisor(name)
                for name in self.encoder.names
            }
            offset = sum(
                slope * self.scaler.means[name] for name, slope in slopes.items()
            )
            scorecard[category] = {INTERCEPT: weights[INTERCEPT] - offset, **slopes}
        return scorecard

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients, ranked and sorted by each feature's largest absolute weight."""
        importance = {
            name: max(abs(weights[name]) for weights in self.coefficients.values())
            for name in self.encoder.names
        }
        ranked = enumerate(
            sorted(importance, key=lambda name: (-importance[name], name)), start=1
        )
        rows = [
            (name, *self._weights(name), rank)
            for rank, name in [*ranked, (None, INTERCEPT)]
        ]
        schema = {"feature": "string", **_WEIGHTS_SCHEMA, "weight_rank": "int"}
        return constant_table(spark, rows, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a small table with one row per feature and one for the intercept."""
        means = self.scaler.means
        stddevs = self.scaler.deviations
        rows = [
            (
                position,
                name,
                *encoding,
                means.get(name),
                stddevs.get(name),
                *self._weights(name),
            )
            for position, name, *encoding in [
                (0, INTERCEPT, None, None),
                *self.encoder.to_rows(),
            ]
        ]
        schema = {
            **self.encoder.SCHEMA,
            "mean": "double",
            "deviation": "double",
            **_WEIGHTS_SCHEMA,
        }
        return constant_table(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> CategoryModel:
        """Load a model from a table produced by `to_table`."""
        rows = table.collect()
        feature_rows = [row for row in rows if row.feature != INTERCEPT]
        scaler = Scaler(
            means={row.feature: row.mean for row in feature_rows},
            deviations={row.feature: row.deviation for row in feature_rows},
        )
        coefficients = {
            category: {row.feature: row[column] for row in rows}
            for category, column in zip(CATEGORIES, WEIGHT_COLUMNS)
            if rows[0][column] is not None
        }
        return cls(FeatureEncoder.from_rows(feature_rows), scaler, coefficients)

    def _weights(self, name: str) -> list[float | None]:
        return [
            self.coefficients.get(category, {}).get(name) for category in CATEGORIES
        ]


def train(
    features_df: DataFrame, encoder: FeatureEncoder, c: float = DEFAULT_C
) -> CategoryModel:
    """Fit the model on the encoded jobs that have a `target`.

    Minimizes `c` times the class-weighted log loss plus half the sum of squared coefficients.
    Classes absent from the training data are never predicted. If there are no labels, all classes
    are equally likely. `features_df` is scanned twice, so materialize it first.
    """
    return train_per_encoder(features_df, [encoder], c)[0]


def train_per_encoder(
    features_df: DataFrame, encoders: Sequence[FeatureEncoder], c: float = DEFAULT_C
) -> list[CategoryModel]:
    """Fit a separate model on each encoder's features. See `train` for details."""
    class_sizes = count_class_sizes(features_df)
    if len(class_sizes) > 1 and sum(class_sizes.values()) > MAX_MLLIB_JOBS:
        return _train_on_blocks(features_df, encoders, class_sizes, c)
    return [_train_with_mllib(features_df, encoder, c) for encoder in encoders]


def _train_on_blocks(
    features_df: DataFrame,
    encoders: Sequence[FeatureEncoder],
    class_sizes: ClassSizes,
    c: float,
) -> list[CategoryModel]:
    names = list(dict.fromkeys(name for encoder in encoders for name in encoder.names))
    subsets = [list(map(names.index, encoder.names)) for encoder in encoders]
    with newton.packed(
        features_df.filter("target IS NOT NULL"), list(map(model_input, names))
    ) as blocks:
        means, stddevs = newton.compute_feature_stats(blocks)
        solutions = newton.fit_blocks(
            blocks, means, stddevs, class_sizes, subsets, c, MAX_ITERATIONS
        )
    models = []
    for encoder, subset, solution in zip(encoders, subsets, solutions):
        stats = (
            dict(zip(encoder.names, stat[subset].tolist())) for stat in (means, stddevs)
        )
        models.append(
            _build_model(
                encoder,
                Scaler(*stats),
                [CATEGORIES[code] for code in class_sizes],
                solution,
            )
        )
    return models


def _train_with_mllib(
    features_df: DataFrame, encoder: FeatureEncoder, c: float
) -> CategoryModel:
    names = encoder.names
    examples_df = materialize(build_training_examples(features_df, names))
    scaler, class_sizes = fit_scaler_and_count_classes(examples_df, names)
    categories = [CATEGORIES[code] for code in class_sizes] or CATEGORIES
    if len(class_sizes) > 1 and any(scaler.deviations.values()):
        solution = _solve(examples_df, scaler, class_sizes, c)
    else:
        log.warning(
            "the labelled jobs differ too little to learn from: class sizes %s",
            class_sizes,
        )
        solution = np.zeros((len(categories), 1 + len(names)))
    return _build_model(encoder, scaler, categories, solution)


def _build_model(
    encoder: FeatureEncoder,
    scaler: Scaler,
    categories: Sequence[str],
    solution: np.ndarray,
) -> CategoryModel:
    coefficients = (
        dict(zip((INTERCEPT, *encoder.names), weights)) for weights in solution.tolist()
    )
    return CategoryModel(encoder, scaler, dict(zip(categories, coefficients)))


def _solve(
    examples_df: DataFrame, scaler: Scaler, class_sizes: ClassSizes, c: float
) -> np.ndarray:
    """Fit the regression and return one row of intercept and coefficients per class in `class_sizes`."""
    scale_factors = np.array(
        [1 / stddev if stddev else 0.0 for stddev in scaler.deviations.values()]
    )
    transformer = ElementwiseProduct(
        scalingVec=scale_factors, inputCol="inputs", outputCol="scaled"
    )
    weighted_df = transformer.transform(examples_df).selectExpr(
        f"array_position({array_of(class_sizes)}, target) - 1 AS label",
        f"{class_weight(class_sizes)} AS weight",
        "scaled",
    )
    intercepts, slopes = fit_regression(
        weighted_df, sum(class_sizes.values()), len(scale_factors), c
    )
    slopes[:, scale_factors == 0] = 0.0
    # The features were scaled but not centred, so only the intercepts need adjusting.
    intercepts = intercepts + slopes @ (scale_factors * list(scaler.means.values()))
    return np.column_stack([intercepts - intercepts.mean(), slopes])
