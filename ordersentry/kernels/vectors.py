"""Batch encoding of raw feature columns as sparse vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersentry.kernels.arrays import to_list_array


def encode(
    columns: Sequence[pa.Array], scales: Sequence[tuple], blocks: Sequence[tuple]
) -> pa.StructArray:
    """Build Spark sparse vector structs: scaled numeric features, then one-hot categoricals.

    ``columns`` holds one column per scale (median, spread), then one per block (categories, index
    of the category that imputes nulls). Null numbers encode as 0 and unseen categories as all zeros.
    """
    n_rows, size = len(columns[0]), len(scales)
    indices = np.empty((len(columns), n_rows), np.int32)
    values = np.zeros((len(columns), n_rows))
    for i, (median, spread) in enumerate(scales):
        indices[i] = i
        if median is not None:
            scaled = pc.divide(pc.subtract(columns[i], median), spread)
            values[i] = scaled.fill_null(0.0).to_numpy()
    for i, (categories, fill_code) in enumerate(blocks, len(scales)):
        raw_codes = pc.index_in(
            columns[i], pa.array(categories, columns[i].type)
        ).fill_null(-1)
        codes = pc.if_else(columns[i].is_null(), fill_code, raw_codes).to_numpy()
        indices[i], values[i], size = size + codes, codes >= 0, size + len(categories)

    is_nonzero = values.T != 0
    lengths = is_nonzero.sum(axis=1)
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, size, np.int32),
        "indices": to_list_array(indices.T[is_nonzero], lengths),
        "values": to_list_array(values.T[is_nonzero], lengths),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
