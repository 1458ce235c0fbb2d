"""Spatial partitioning into tiles of bounded size, which keeps spatial joins local even on skewed data.

An oversized region is recursively split into slabs at the quantiles of its widest axis until each piece fits
in a tile. Outliers far from the region's core, such as buildings geocoded to (0, 0), go into separate slabs;
otherwise they would inflate the bounding boxes until none could be pruned.

Each level of the tree is a table of bounding boxes. Probes (query points) descend with one equi-join per level,
pruning boxes beyond the search distance, and are cogrouped with the remaining tiles' points in bounded groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rentlens.functions.sql import array, case_when, literal
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.joins import is_estimated_small, lookup_join
from rentlens.operators.ranking import first_per_group
from rentlens.storage import materialize_as_parquet

TILE_POINTS = 1024
SLABS = 32
PROBES_PER_GROUP = 2048


@dataclass(frozen=True)
class Tiling:
    """A spatial index: ``points`` labeled with their ``region`` (tile), and one ``regions`` table per tree level.

    Each level stores its regions' ``parent``, bounding box, point count and total weight. A tile holds up to
    ``scale`` times ``TILE_POINTS`` points and is compared with about ``scale`` times ``PROBES_PER_GROUP`` probes at once.
    """

    axes: Sequence[str]
    points: DataFrame
    regions: Sequence[DataFrame]
    scale: int = 1

    @classmethod
    def build(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        group_expr: str = "''",
        scale: int = 1,
    ) -> "Tiling":
        """Partition ``points`` into tiles, separately for each value of the string expression ``group_expr``.

        Points need a ``weight`` column and finite coordinates. Fewer than ``TILE_POINTS`` may share one position.
        """
        pending_df = materialize_as_parquet(
            derive_columns(
                points, parent="string(NULL)", region=root_region(group_expr)
            )
        )
        level = _describe_regions(pending_df, axes)
        tiled_dfs, regions = [], []
        while not (
            oversized_df := level.filter(f"region_points > {scale * TILE_POINTS}")
        ).isEmpty():
            split_df = materialize_as_parquet(
                _split_regions(pending_df, oversized_df, axes, scale * TILE_POINTS)
            )
            tiled_dfs.append(split_df.filter("parent IS NULL"))
            pending_df = split_df.filter("parent IS NOT NULL")
            level = _describe_regions(pending_df, axes)
            regions.append(level.drop(*(f"{axis}_cuts" for axis in axes)))
        return cls(
            list(axes),
            reduce(DataFrame.unionByName, [*tiled_dfs, pending_df]).drop("parent"),
            regions,
            scale,
        )

    @property
    def levels(self) -> int:
        """The tree depth: the maximum number of splits from a root region to a tile."""
        return len(self.regions)

    def home_tiles(self, probes: DataFrame, key: str, min_points: int) -> DataFrame:
        """Route each probe from its root ``region`` to one nearby tile, preferring those with at least ``min_points``."""
        columns = probes.columns
        order_by = [f"region_points < {min_points}", self._to_nearest_edge(), "region"]
        for level in self.regions:
            probes = project(
                first_per_group(_descend_level(probes, level), [key], order_by),
                *columns,
            )
        return materialize_as_parquet(probes)

    def tiles_in_reach(self, probes: DataFrame, reach: str) -> DataFrame:
        """Return one row per probe and tile whose bounding box is within distance ``reach`` of the probe."""
        columns = probes.columns
        for level in self.regions:
            probes = project(
                _descend_level(probes, level).filter(self._is_in_reach(reach)), *columns
            )
        return materialize_as_parquet(probes)

    def cover(self, probes: DataFrame, radius: str) -> DataFrame:
        """Return the regions that cover the circle of ``radius`` around each probe.

        A fully enclosed region is not expanded: its row has its weight in ``enclosed`` and a null ``region``.
        Only boundary tiles keep their ID, so the cost scales with the perimeter rather than the area.
        """
        columns = [name for name in probes.columns if name != "region"]
        is_enclosed = f"{self._to_farthest_corner()} < {radius} * (1 - 1e-9)"
        probes = derive_columns(probes, enclosed="bigint(NULL)")
        for level in self.regions:
            probes = project(
                _descend_level(probes, level).filter(self._is_in_reach(radius)),
                *columns,
                region=f"IF({is_enclosed}, NULL, region)",
                enclosed=f"IF({is_enclosed}, region_weight, enclosed)",
            )
        return materialize_as_parquet(probes)

    def compare(
        self,
        probe_tiles: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        num_tasks: int | None = None,
    ) -> DataFrame:
        """Apply ``kernel(probes, points)`` to each probed tile, sharding the probes of hot tiles to limit skew.

        Spark sizes tasks by their input, so set ``num_tasks`` if the kernel's output is much larger than its input.
        """
        shard_count_expr = f"int(ceil(count(*) / {self.scale * PROBES_PER_GROUP}))"
        shard_counts_df = materialize_as_parquet(
            aggregate(probe_tiles, ["region"], shards=shard_count_expr)
        )
        probe_hash = f"hash({', '.join(probe_tiles.columns)})"
        sides = [
            derive_columns(
                lookup_join(probe_tiles, shard_counts_df, ["region"], "inner"),
                shard=f"pmod({probe_hash}, shards)",
            ),
            derive_columns(
                lookup_join(self.points, shard_counts_df, ["region"], "inner"),
                shard="explode(sequence(0, shards - 1))",
            ),
        ]
        if num_tasks is None and is_estimated_small(probe_tiles):
            # The input is small but CPU-heavy, so prevent AQE from coalescing it into a single task.
            num_tasks = probe_tiles.sparkSession.sparkContext.defaultParallelism
        if num_tasks is not None:
            sides = [side.repartition(num_tasks, "region", "shard") for side in sides]
        # Both sides share lineage; re-alias their columns to avoid ambiguous column references.
        probes, points = (
            side.toDF(*side.columns).groupBy("region", "shard") for side in sides
        )
        return probes.cogroup(points).applyInArrow(kernel, schema)

    def _is_in_reach(self, reach: str) -> str:
        # The tolerance keeps borderline boxes so that the exact point comparison decides them.
        return f"{self._to_nearest_edge()} <= {reach} * (1 + 1e-9)"

    def _to_nearest_edge(self) -> str:
        """Build an expression for a probe's distance to its bounding box: 0 if it is inside or the box is null."""
        return _euclidean_norm_expr(
            [
                f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0D)"
                for axis in self.axes
            ]
        )

    def _to_farthest_corner(self) -> str:
        return _euclidean_norm_expr(
            [
                f"greatest({axis} - {axis}_low, {axis}_high - {axis})"
                for axis in self.axes
            ]
        )


def root_region(group_expr: str = "''") -> str:
    """Build an expression for a group's root region ID. A child's ID is its parent's ID prefixed with one letter."""
    return f"concat(':', {group_expr})"


def _euclidean_norm_expr(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _descend_level(probes: DataFrame, level: DataFrame) -> DataFrame:
    """Join each probe to the children of its ``region`` and their bounding boxes. Probes already in a tile keep it."""
    children_df = lookup_join(
        probes.withColumnRenamed("region", "parent"), level, ["parent"]
    )
    return derive_columns(children_df, region="coalesce(region, parent)")


def _describe_regions(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Compute each region's point count, weight, bounding box and candidate split quantiles on every axis."""
    quantile_levels = literal([slab / SLABS for slab in range(1, SLABS)])
    agg_exprs = {"region_points": "count(*)", "region_weight": "sum(weight)"}
    for axis in axes:
        agg_exprs |= {
            f"{axis}_low": f"min({axis})",
            f"{axis}_high": f"max({axis})",
            f"{axis}_cuts": f"percentile_approx({axis}, {quantile_levels}, {16 * SLABS})",
        }
    return materialize_as_parquet(aggregate(points, ["parent", "region"], **agg_exprs))


def _plan_splits(
    oversized_df: DataFrame, axes: Sequence[str], max_tile_points: int
) -> DataFrame:
    """Choose each region's split axis (``_axis``), split points (``_cuts``) and outlier bounds on every axis.

    The core is the central 75% of values on each axis. The bounds extend beyond it by the widest axis's core width.
    """
    core_low = f"_cuts[{SLABS // 8 - 1}]"
    core_high = f"_cuts[{SLABS - 1 - SLABS // 8}]"
    axis_candidates = array(
        f"struct({axis}{core_high} - {axis}{core_low} AS core, {axis}_high - {axis}_low AS width,"
        f" {index} AS axis, {axis}_high AS top, {axis}_cuts AS cuts)"
        for index, axis in enumerate(axes)
    )
    # A slightly oversized region uses only a subset of the split points, to avoid producing tiny tiles.
    stride = f"greatest(1, {SLABS * max_tile_points // 2} DIV region_points)"
    return project(
        derive_columns(oversized_df, widest=f"array_max({axis_candidates})"),
        "region",
        _axis="widest.axis",
        _top="widest.top",
        _cuts=f"filter(widest.cuts, (cut, i) -> (i + 1) % {stride} = 0)",
        **{f"_{axis}_from": f"{axis}{core_low} - widest.core" for axis in axes},
        **{f"_{axis}_to": f"{axis}{core_high} + widest.core" for axis in axes},
    )


def _split_regions(
    points: DataFrame,
    oversized_df: DataFrame,
    axes: Sequence[str],
    max_tile_points: int,
) -> DataFrame:
    """Assign the points of oversized regions to slabs. All other points keep their region and get a null ``parent``."""
    outlier_cases = {
        f"{axis} NOT BETWEEN _{axis}_from AND _{axis}_to": SLABS + index
        for index, axis in enumerate(axes)
    }
    # If a split point equals the maximum, that value gets its own slab so that every split makes progress.
    slab_expr = case_when(
        outlier_cases,
        "size(filter(_cuts, cut -> cut < _value OR (cut = _top AND cut = _value)))",
    )
    split_plan_df = _plan_splits(oversized_df, axes, max_tile_points)
    joined_df = derive_columns(
        lookup_join(points, split_plan_df, ["region"]), _value=f"{array(axes)}[_axis]"
    )
    return project(
        joined_df,
        *(name for name in points.columns if name not in ("parent", "region")),
        parent="IF(_cuts IS NULL, NULL, region)",
        region=f"IF(_cuts IS NULL, region, concat(chr(65 + {slab_expr}), region))",
    )
