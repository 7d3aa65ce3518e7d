"""Tests for MLlib compatibility of stored feature vectors, plus a dense logistic regression reference."""

import shutil

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector
from shelfmine.operators.matrix import build_document_term_matrix, build_feature_vectors
from tests.support import COUNT_SCHEMA, make_df, collect_rows, write_table
from tests.test_scaling import explain_plan


def reference_probabilities(vectors, labels, train_mask, penalty):
    """Fit L2-regularized logistic regression with Newton's method and return the predicted probabilities.

    The optimal weights lie in the span of the training vectors, so the problem is solved in a basis of that span.
    """
    features = np.column_stack(
        [np.ones(len(vectors)), vectors @ np.linalg.qr(vectors[train_mask].T).Q]
    )
    weights = np.zeros(features.shape[1])
    ridge = penalty * (np.arange(features.shape[1]) > 0)
    x_train = features[train_mask]
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - labels[train_mask]) + ridge * weights
        )
    return 1 / (1 + np.exp(-features @ weights))


def test_feature_vectors_are_mllib_compatible_without_python_udfs(spark, tmp_path):
    counts = make_df(
        spark, COUNT_SCHEMA, [("x", "sea", 3), ("x", "war", 4), ("y", "sky", 2)]
    )
    vectors = build_feature_vectors(build_document_term_matrix(counts))
    assert "Python" not in explain_plan(vectors)
    vectors.write.parquet(f"{tmp_path}/vectors")
    stored_df = spark.read.parquet(f"{tmp_path}/vectors")
    assert collect_rows(stored_df) == [
        ("x", 7, SparseVector(3, {0: 3, 2: 4})),
        ("y", 2, SparseVector(3, {1: 2})),
    ]
    assert (
        isinstance(stored_df.first().features, SparseVector)
        and LDA(k=2, maxIter=1).fit(stored_df).vocabSize() == 3
    )
