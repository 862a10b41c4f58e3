"""Multinomial logistic regression with MLlib, preconditioned to reduce passes over the data.

Each solver iteration is one pass, and correlated features can require up to two hundred iterations.
Decorrelating them with a rotation cuts this to about fifty. The loss and L2 penalty are invariant
under rotation, so rotating the solution back gives the optimum of the original problem.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import DCT, PCA, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame

MAX_ITERATIONS = 1000
# Below this row count, the overhead of launching a task in every iteration outweighs its work.
MIN_ROWS_PER_TASK = 12_000
# Low-variance threshold, as a multiple of the penalty. Below it, the penalty outweighs the loss.
_FLAT_VARIANCE = 10


def fit_regression(
    train_df: DataFrame, num_rows: int, size: int, c: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the intercept and coefficients of each class.

    `train_df` should be materialised and have `num_rows` rows, with a zero-based `label`, a `weight`
    with mean 1, and a `scaled` vector of `size` features that have unit variance or are constant.
    """
    # MLlib averages the loss over the rows, whereas our objective sums it.
    reg_param = 1 / (c * num_rows)
    rotation, axes = _fit_rotation(train_df, size, reg_param)
    rotated_df = rotation.transform(train_df).select("label", "weight", "features")
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(rotated_df.coalesce(math.ceil(num_rows / MIN_ROWS_PER_TASK)))
    return model.interceptVector.toArray(), model.coefficientMatrix.toArray() @ axes.T


def _fit_rotation(
    train_df: DataFrame, size: int, reg_param: float
) -> tuple[PipelineModel, np.ndarray]:
    """Fit a rotation from `scaled` to `features`. Return the pipeline and a matrix with its axes as columns.

    The rotation is based on PCA. MLlib scales every component to unit variance, which would inflate
    the penalty on those with near-zero variance. The lowest-variance components are therefore rotated
    again with an inverse DCT to distribute their variance evenly.
    """
    pca_model = PCA(k=size, inputCol="scaled", outputCol="principal").fit(train_df)
    variances = pca_model.explainedVariance.toArray() * size
    variance_threshold = _FLAT_VARIANCE * reg_param
    cutoff = next(
        i
        for i in range(size)
        if variances[i + 1 :].sum() <= variance_threshold * (size - i)
    )
    high_var = list(range(cutoff))
    low_var = list(range(cutoff, size))

    stages = [
        pca_model,
        VectorSlicer(inputCol="principal", outputCol="flat", indices=low_var),
        DCT(inverse=True, inputCol="flat", outputCol="shared"),
    ]
    if high_var:
        stages.append(
            VectorSlicer(inputCol="principal", outputCol="kept", indices=high_var)
        )
    input_cols = ["kept", "shared"] if high_var else ["shared"]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))

    axes = pca_model.pc.toArray()
    return PipelineModel(stages), np.hstack(
        [axes[:, high_var], axes[:, low_var] @ _cosine_basis(len(low_var))]
    )


def _cosine_basis(size: int) -> np.ndarray:
    """Return the orthonormal matrix that applies the inverse DCT to a row vector."""
    indices = np.arange(size)
    cosines = np.cos(np.pi * np.outer(indices, indices + 0.5) / size)
    return cosines / np.linalg.norm(cosines, axis=1, keepdims=True)
