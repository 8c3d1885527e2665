"""Per-partition partial sums of the logistic loss and its derivatives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOSS_TERMS_SCHEMA = "term bigint, value double"


def loss_terms(batches: Iterator[pa.RecordBatch], coefficients: np.ndarray):
    """Yield the weighted loss, its gradient and its flattened Hessian, one value per row.

    Each input batch holds the 0/1 label, the weight, and one feature column per coefficient.
    """
    n_params = len(coefficients)
    terms = np.zeros(1 + n_params + n_params * n_params)
    for batch in batches:
        label, weight, *columns = (column.to_numpy() for column in batch.columns)
        features = np.stack(columns)
        margin = coefficients @ features
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        terms[0] += weight @ (softplus - label * margin)
        terms[1 : 1 + n_params] += features @ (weight * (probability - label))
        curvature = weight * probability * (1 - probability)
        terms[1 + n_params :] += ((features * curvature) @ features.T).ravel()
    yield pa.record_batch({"term": np.arange(len(terms)), "value": terms})
