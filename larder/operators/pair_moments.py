"""Executor-side aggregation for `pairwise_correlations`: moments for every pair of sparse columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = """x int, y int, rows bigint, comoment double,
    mean_x double, squares_x double, min_x double, max_x double,
    mean_y double, squares_y double, min_y double, max_y double"""


class PairMoments:
    """Running central moments. Entry [i, j] describes column i over the rows where both i and j are non-null."""

    def __init__(self, columns: int):
        shape = (columns, columns)
        self.rows = np.zeros(shape, np.int64)
        self.mean, self.squares, self.comoment = np.zeros((3, *shape))
        self.min, self.max = np.full((2, *shape), np.nan)

    def add(self, values: np.ndarray) -> None:
        """Update the moments from a batch of shape (columns, rows), with nulls encoded as NaN.

        Each pair is computed only over the non-null rows of its sparser column, which skips most of a sparse table.
        """
        not_null = ~np.isnan(values)
        densest_first = np.argsort(-not_null.sum(axis=1))
        for rank, column in enumerate(densest_first):
            rows = np.flatnonzero(not_null[column])
            if rank and rows.size:
                denser_columns = densest_first[:rank]
                self._add_pairs(
                    denser_columns,
                    column,
                    values[np.ix_(denser_columns, rows)],
                    values[column, rows],
                )

    def _add_pairs(
        self, x_cols: np.ndarray, y_col: int, x_values: np.ndarray, y_values: np.ndarray
    ) -> None:
        """Apply the Chan-Golub-LeVeque pairwise update, which is numerically stable for values far from zero."""
        valid = ~np.isnan(x_values)
        n_prev = self.rows[x_cols, y_col]
        n_batch = valid.sum(axis=1)
        weight = n_batch / np.maximum(n_prev + n_batch, 1)
        deviations, deltas = [], []
        for index, values in (
            ((x_cols, y_col), x_values),
            ((y_col, x_cols), np.where(valid, y_values, np.nan)),
        ):
            mean = np.where(valid, values, 0).sum(axis=1) / np.maximum(n_batch, 1)
            deviation = np.where(valid, values - mean[:, None], 0)
            delta = mean - self.mean[index]
            self.rows[index] += n_batch
            self.mean[index] += delta * weight
            self.squares[index] += (
                np.einsum("ij,ij->i", deviation, deviation)
                + n_prev * weight * delta * delta
            )
            self.min[index] = np.fmin(self.min[index], np.fmin.reduce(values, axis=1))
            self.max[index] = np.fmax(self.max[index], np.fmax.reduce(values, axis=1))
            deviations.append(deviation)
            deltas.append(delta)
        self.comoment[x_cols, y_col] += (
            np.einsum("ij,ij->i", *deviations) + n_prev * weight * deltas[0] * deltas[1]
        )
        self.comoment[y_col, x_cols] = self.comoment[x_cols, y_col]

    def to_arrow(self) -> pa.RecordBatch:
        """Return a record batch matching `SCHEMA`, with one row per observed column pair x < y."""
        x, y = np.array(np.nonzero(np.triu(self.rows, 1)), np.int32)
        fields = {
            "x": x,
            "y": y,
            "rows": self.rows[x, y],
            "comoment": self.comoment[x, y],
        }
        for suffix, index in (("x", (x, y)), ("y", (y, x))):
            fields |= {
                f"{name}_{suffix}": getattr(self, name)[index]
                for name in ("mean", "squares", "min", "max")
            }
        return pa.RecordBatch.from_pydict(fields)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of numeric arrays into one row of moments per pair of array indices."""
    moments = None
    for batch in batches:
        values = (
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
            .T
        )
        moments = moments or PairMoments(len(values))
        moments.add(np.ascontiguousarray(values))
    if moments:
        yield moments.to_arrow()
