"""Tiled multiplication of sparse matrices stored as (`row`, `column`, `value`) DataFrames."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, lit, pmod, struct

from tillhouse.functions.columns import floor_div
from tillhouse.storage.scratch import TempWorkspace, materialize

TILE_SIZE = 256
MAX_SQUARINGS = 64
_EPSILON = 1e-30

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def multiply(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Compute the matrix product by joining non-empty tiles and multiplying them on the executors."""
    pairs_df = (
        _to_tiles(left_df)
        .toDF("i", "k", "left")
        .join(_to_tiles(right_df).toDF("k", "j", "right"), "k")
    )
    partitioned_df = pairs_df.repartition("i", "j")
    return _sum_cells(
        partitioned_df.mapInArrow(
            _multiply_tiles, "row long, column long, value double"
        )
    )


def geometric_series(matrix_df: DataFrame) -> tuple[DataFrame, float]:
    """Return M + M^2 + M^3 + ... for a non-negative matrix, and its relative rounding error.

    Each iteration doubles the number of terms, so the iteration count is logarithmic in the number
    of significant terms. Each is checkpointed, so losing an executor costs at most one iteration.
    """
    # Interleave the partial sum (even rows) and the current power (odd rows), so that a single
    # multiplication updates both.
    row = col("row")
    original_row = floor_div("row", 2)
    state_df = matrix_df.withColumn("row", explode(array(2 * row, 2 * row + 1)))
    with TempWorkspace() as workspace:
        for iteration in range(MAX_SQUARINGS):
            state_df = workspace.store("series", state_df)
            sum_df, power_df = state_df.filter(row % 2 == 0), state_df.filter(
                row % 2 != 0
            )
            power_df = power_df.withColumn("row", original_row)
            if (power_df.agg(F.sum("value")).first()[0] or 0) < _EPSILON:
                rounding_error = sys.float_info.epsilon * 2 ** (iteration + 3)
                return (
                    materialize(sum_df.withColumn("row", original_row)),
                    rounding_error,
                )
            state_df = _sum_cells(sum_df.union(multiply(state_df, power_df)))
    raise ValueError("the powers of the matrix do not vanish")


def _sum_cells(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy("row", "column").agg(F.sum("value").alias("value"))


def _to_tiles(matrix_df: DataFrame) -> DataFrame:
    cell = struct(pmod("row", lit(TILE_SIZE)), pmod("column", lit(TILE_SIZE)), "value")
    tiles = matrix_df.groupBy(
        floor_div("row", TILE_SIZE), floor_div("column", TILE_SIZE)
    )
    return tiles.agg(collect_list(cell))


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, left, right in zip(
            batch["i"], batch["j"], batch["left"], batch["right"]
        ):
            product = _to_dense(left.values) @ _to_dense(right.values)
            rows, columns = np.nonzero(product)
            cells = [
                rows + TILE_SIZE * i.as_py(),
                columns + TILE_SIZE * j.as_py(),
                product[rows, columns],
            ]
            yield pa.record_batch(cells, ["row", "column", "value"])


def _to_dense(cells: pa.StructArray) -> np.ndarray:
    rows, columns, values = (field.to_numpy() for field in cells.flatten())
    tile = np.zeros((TILE_SIZE, TILE_SIZE))
    tile[rows, columns] = values
    return tile
