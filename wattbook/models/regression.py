"""Single-pass linear regression for a small number of features."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 penalty on each weight, relative to its feature's mean square. It only stabilizes nearly collinear features.
RIDGE = 1e-5


def fit_linear(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a ridge regression and return its prediction as a column expression. Predicts 0 if `training` is empty.

    MLlib's estimator makes a second pass for its training summary, which would require caching all the features.
    """
    products = _gram_matrix(
        training.select(F.lit(1.0).alias("one"), *features, label.alias("label"))
    )
    xtx, xty = products[:-1, :-1], products[:-1, -1]
    intercept, *weights = np.linalg.lstsq(xtx + RIDGE * np.diag(xtx.diagonal()), xty)[
        0
    ].tolist()
    return sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )


def _gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix: the product of each pair of columns, summed over all rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_cols, num_cols))
        for batch in batches:
            values = np.column_stack(batch.columns)
            total += values.T @ values
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    num_cols = len(df.columns)
    cells = (
        df.mapInArrow(aggregate_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    products = np.zeros((num_cols, num_cols))
    for cell, product in cells.collect():
        products.flat[cell] = product
    return products
