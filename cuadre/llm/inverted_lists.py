"""Near-duplicate candidate search over inverted lists, without shuffling the full vectors.

Each vector is encoded in its nearest list, its *home* list, and also searches the higher-numbered
lists that it probes. Lists that differ only in their last coarse centroid form a *cell*. A vector
is shuffled once to each cell it searches, as its codes and an int8-quantised copy (``rough``).

Within a list, lookup tables give the distance from each int8 vector to the codes of each home
vector, and pairs that pass are rechecked using both int8 copies. Both filters allow for worst-case
encoding and rounding error, so they have no false negatives; only too few probes can miss a match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.llm.arrays import runs
from cuadre.llm.frames import TILE_KEY, in_tiles
from cuadre.llm.quantiser import Quantiser, squared_distances, unit_vectors
from cuadre.llm.texts import as_binary, to_list_array, utf8_bytes
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_ENCODED_SCHEMA = (
    "lists array<bigint>, codes binary, error float, rough binary, scale float"
)
_CELL_KEY = ["label", "length", "cell"]
# Allows for single-precision rounding error in a squared distance.
_ROUNDING_TOLERANCE = 1e-4
_BLOCK_BYTES = 32 << 20
# Estimated per-row overhead in a block, excluding the int8 vector.
_ROW_BYTES = 64
_MEMBER_BATCH_SIZE = 512


def candidates(
    vectors_df: DataFrame, quantiser: Quantiser, min_cosine: float, block_size: int
) -> DataFrame:
    """Return each ``original`` with every ``list`` where it may match, and an ``is_home`` flag.

    ``vectors_df`` must also have ``label``, ``length`` and ``embedding`` columns. A cell is split
    into tiles if it is large or has a list of more than ``block_size`` vectors.
    """
    schema = StructType(
        [*vectors_df.drop("embedding").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    index_df = materialize(vectors_df.mapInArrow(partial(_encode, quantiser), schema))
    probes_df = _explode_by_cell(index_df, len(quantiser.levels[-1]))

    exploded_df = probes_df.select(
        *_CELL_KEY, F.posexplode("lists").alias("place", "list")
    )
    list_stats_df = exploded_df.groupBy(*_CELL_KEY, "list").agg(
        F.count("*").alias("size"), F.count_if(F.col("place") == 0).alias("rows")
    )
    row_load = (quantiser.levels[0].shape[1] + _ROW_BYTES) / _BLOCK_BYTES
    num_blocks = F.greatest(F.max("size") / block_size, F.sum("rows") * row_load)
    cell_stats_df = list_stats_df.groupBy(*_CELL_KEY).agg(
        (num_blocks / F.sum("rows")).alias("load"), (num_blocks < 1).alias("is_whole")
    )
    joined_df = lookup(probes_df, materialize(cell_stats_df), _CELL_KEY, ["original"])
    is_host = F.col("is_whole") | F.col("is_home")
    tiles_df = in_tiles(joined_df, _CELL_KEY, "original", is_host, F.col("load"))

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(quantiser, math.sqrt(2 - 2 * min_cosine), tile)

    output_schema = (
        f"original {dict(vectors_df.dtypes)['original']}, list bigint, is_home boolean"
    )
    grouped_tiles = tiles_df.drop("load", "is_whole", "block").groupBy(
        *_CELL_KEY, *TILE_KEY
    )
    return grouped_tiles.applyInArrow(filter_tile, output_schema).distinct()


def unit_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix of unit vectors. All must have the same dimension."""
    return unit_vectors(
        pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    )


def _explode_by_cell(index_df: DataFrame, lists_per_cell: int) -> DataFrame:
    """Explode to one row per vector and probed cell, with its ``lists`` there, home list first."""
    home_list = F.col("lists")[0]
    # Compare two vectors only in the higher-numbered of their home lists, so each pair counts once.
    probed = F.filter("lists", lambda number: number >= home_list)
    cells = F.array_distinct(
        F.transform(probed, lambda number: number - number % lists_per_cell)
    )
    cell_lists = F.filter(
        probed, lambda number: number - number % lists_per_cell == F.col("cell")
    )
    exploded_df = index_df.withColumn("cell", F.explode(cells))
    return exploded_df.withColumns(
        {"lists": cell_lists, "is_home": F.col("cell") <= home_list}
    )


def _encode(
    quantiser: Quantiser, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in pc.unique(batch["length"]):
            rows = batch.filter(pc.equal(batch["length"], dimension))
            points = quantiser.project(unit_matrix(rows))
            list_ids = quantiser.nearest_lists(points)
            codes, errors = quantiser.encode(
                points - quantiser.centroids(list_ids[:, 0])
            )
            scales = np.maximum(np.abs(points).max(axis=1), _ROUNDING_TOLERANCE) / 127
            yield (
                rows.drop_columns("embedding")
                .append_column(
                    "lists",
                    to_list_array(
                        list_ids.ravel(), np.full(len(rows), list_ids.shape[1])
                    ),
                )
                .append_column("codes", as_binary(codes))
                .append_column("error", pa.array(errors, pa.float32()))
                .append_column(
                    "rough", as_binary(np.rint(points / scales[:, None]).astype("i1"))
                )
                .append_column("scale", pa.array(scales, pa.float32()))
            )


def _filter_candidates(
    quantiser: Quantiser, max_distance: float, tile: pa.Table
) -> pa.Table:
    """Return the probes in a tile whose vector may be within ``max_distance`` of another."""
    tile = tile.combine_chunks()
    row_indices = pc.list_parent_indices(tile["lists"])
    list_ids = pc.list_flatten(tile["lists"])
    row_indices = row_indices.to_numpy()
    list_ids = list_ids.to_numpy()
    is_home = (np.diff(row_indices, prepend=-1) > 0) & tile["is_home"].to_numpy()[
        row_indices
    ]
    encoded = tile.select(["codes", "error", "rough", "scale"])
    is_candidate = np.zeros(len(row_indices), bool)
    order = np.argsort(list_ids, kind="stable")
    unique_list_ids, sizes = runs(list_ids[order])
    for list_id, probes in zip(unique_list_ids, np.split(order, np.cumsum(sizes))):
        if is_home[probes].any():
            inverted_list = _InvertedList(
                quantiser, list_id, encoded.take(row_indices[probes])
            )
            is_candidate[probes] = inverted_list.near_another(
                np.flatnonzero(is_home[probes]), max_distance
            )
    columns = {
        "original": tile["original"].take(row_indices),
        "list": list_ids,
        "is_home": is_home,
    }
    return pa.table(columns).filter(is_candidate)


class _InvertedList:
    """The vectors in a tile that belong to or probe one inverted list."""

    def __init__(self, quantiser: Quantiser, number: int, rows: pa.Table) -> None:
        self._quantiser = quantiser
        self._codes, quantised = (
            utf8_bytes(rows[name].combine_chunks())[0].reshape(len(rows), -1)
            for name in ("codes", "rough")
        )
        self._errors = rows["error"].to_numpy()
        scales = rows["scale"].to_numpy()
        self._points = quantised.view(np.int8) * scales[:, None]
        self._residuals = self._points - quantiser.centroids(number)
        # Rounding error is at most half a quantisation step per component.
        self._blur = scales * (math.sqrt(quantised.shape[1]) / 2)

    def near_another(self, home_indices: np.ndarray, max_distance: float) -> np.ndarray:
        """Flag vectors that may be within ``max_distance`` of another, if either is a home vector.

        Pairs whose vectors are both already flagged are skipped, which saves most of the work in
        dense clusters.
        """
        is_near = np.zeros(len(self._points), bool)
        all_indices = np.arange(len(self._points))
        for batch in np.array_split(
            home_indices, math.ceil(len(home_indices) / _MEMBER_BATCH_SIZE)
        ):
            matched = batch[is_near[batch]]
            unmatched = batch[~is_near[batch]]
            is_near[self._in_close_pairs(unmatched, all_indices, max_distance)] = True
            is_near[
                self._in_close_pairs(matched, all_indices[~is_near], max_distance)
            ] = True
        return is_near

    def _in_close_pairs(
        self, targets: np.ndarray, queries: np.ndarray, max_distance: float
    ) -> np.ndarray:
        if not len(targets):
            return targets
        code_distances = self._quantiser.table_distances(
            self._codes[targets], self._residuals[queries]
        )
        radius = (
            max_distance
            + self._errors[targets, None]
            + self._blur[queries].max(initial=0)
        )
        is_close = (code_distances <= radius**2 + _ROUNDING_TOLERANCE) & (
            targets[:, None] != queries
        )
        targets = targets[is_close.any(axis=1)]
        queries = queries[is_close.any(axis=0)]

        int8_distances = squared_distances(self._points[targets], self._points[queries])
        radius = max_distance + self._blur[targets, None] + self._blur[queries]
        is_close = (int8_distances <= radius**2 + _ROUNDING_TOLERANCE) & (
            targets[:, None] != queries
        )
        return np.append(targets[is_close.any(axis=1)], queries[is_close.any(axis=0)])
