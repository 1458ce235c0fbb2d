"""Geospatial features: distance to the market center and density of nearby buildings."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rentlens.features.step import Step
from rentlens.functions.geo import (
    cartesian_miles,
    chord_miles,
    haversine_miles,
    has_valid_coordinates,
)
from rentlens.operators.frames import (
    aggregate,
    conform_to_schema,
    derive_columns,
    project,
)
from rentlens.operators.joins import size_upper_bound, size_aware_join
from rentlens.operators.neighbors import build_radius_tiling, sum_weights_within_radii
from rentlens.operators.tiles import Tiling
from rentlens.storage import materialize_as_parquet

NEIGHBOR_RADII_MILES = {"properties_within_1mi": 1.0, "properties_within_5mi": 5.0}
COORDINATE_COLUMNS = ("latitude", "longitude")
_LOCATION_TYPES = {"market_name": "string", "latitude": "double", "longitude": "double"}


def market_centers(records_df: DataFrame) -> DataFrame:
    """Return each market's centroid, averaged over the records that have both coordinates."""
    geocoded_df = conform_to_schema(records_df, _LOCATION_TYPES).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _LOCATION_TYPES)
    )
    return aggregate(
        geocoded_df,
        ["market_name"],
        center_latitude="avg(latitude)",
        center_longitude="avg(longitude)",
    )


@dataclass(frozen=True)
class CenterDistance(Step):
    """Adds the distance in miles from each building to its market center."""

    centers: DataFrame
    size: int

    @classmethod
    def learn(cls, train_df: DataFrame) -> "CenterDistance":
        centers_df = materialize_as_parquet(market_centers(train_df))
        return cls(centers_df, size_upper_bound(centers_df))

    def apply(self, df: DataFrame) -> DataFrame:
        if not set(_LOCATION_TYPES) <= set(df.columns):
            return df
        distance_expr = haversine_miles(
            *COORDINATE_COLUMNS, "center_latitude", "center_longitude"
        )
        distances_df = derive_columns(
            size_aware_join(df, self.centers, ["market_name"], self.size),
            _miles=distance_expr,
        )
        return project(
            distances_df,
            *df.columns,
            dist_to_market_center="IF(_miles < 1e-6, 0D, _miles)",
        )


@dataclass(frozen=True)
class NeighborCounts(Step):
    """Counts the other stored buildings within one and five miles.

    Neighbor counts are geographic facts rather than estimated statistics, so this step is fitted on all splits.
    """

    sites: Tiling
    rows_are_stored: bool = True

    @classmethod
    def learn(cls, records_df: DataFrame) -> "NeighborCounts":
        return cls(
            build_radius_tiling(_distinct_locations(records_df), ("x", "y", "z"))
        )

    def for_new_rows(self) -> "NeighborCounts":
        return replace(self, rows_are_stored=False)

    def apply(self, df: DataFrame) -> DataFrame:
        return self.counted_for(df).apply(df)

    def counted_for(self, buildings_df: DataFrame) -> "CountedNeighbors":
        """Precompute neighbor counts for these buildings' locations and return them as a lookup step."""
        radii = {
            name: chord_miles(miles) for name, miles in NEIGHBOR_RADII_MILES.items()
        }
        raw_counts_df = sum_weights_within_radii(
            self.sites,
            _distinct_locations(buildings_df).drop("weight"),
            COORDINATE_COLUMNS,
            radii,
        )
        exclude_self_exprs = {
            name: f"{name} - {int(self.rows_are_stored)}" for name in radii
        }
        counts_df = materialize_as_parquet(
            derive_columns(raw_counts_df, **exclude_self_exprs)
        )
        return CountedNeighbors(counts_df, size_upper_bound(counts_df))


@dataclass(frozen=True)
class CountedNeighbors(Step):
    """Joins precomputed neighbor counts on coordinates. Buildings without valid coordinates get a count of 0."""

    counts: DataFrame
    size: int

    def apply(self, df: DataFrame) -> DataFrame:
        if not _has_coordinates(df):
            return df
        joined_df = size_aware_join(df, self.counts, COORDINATE_COLUMNS, self.size)
        return project(
            joined_df,
            *df.columns,
            **{name: f"greatest({name}, 0)" for name in NEIGHBOR_RADII_MILES},
        )


@dataclass(frozen=True)
class NeighborCountsPlaceholder(Step):
    """Adds zero-valued placeholders for the ``NeighborCounts`` columns while the rest of a pipeline is fitted."""

    def apply(self, df: DataFrame) -> DataFrame:
        return (
            derive_columns(df, **dict.fromkeys(NEIGHBOR_RADII_MILES, "0L"))
            if _has_coordinates(df)
            else df
        )


def _has_coordinates(df: DataFrame) -> bool:
    return set(COORDINATE_COLUMNS) <= set(df.columns)


def _distinct_locations(buildings_df: DataFrame) -> DataFrame:
    """Deduplicate valid coordinates, weighted by building count, so that each location is processed once."""
    locations_df = aggregate(
        conform_to_schema(buildings_df, _LOCATION_TYPES).filter(
            has_valid_coordinates(*COORDINATE_COLUMNS)
        ),
        COORDINATE_COLUMNS,
        weight="count(*)",
    )
    return derive_columns(locations_df, **cartesian_miles(*COORDINATE_COLUMNS))
