"""Feature pipelines: ordered steps that are fitted once, saved, and applied to both stored and new buildings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rentlens.columns import IS_TRAIN
from rentlens.features.encoding import TargetEncoding
from rentlens.features.geospatial import (
    CenterDistance,
    NeighborCounts,
    NeighborCountsPlaceholder,
)
from rentlens.features.imputation import (
    MEDIAN_IMPUTED_COLUMNS,
    ConstantFill,
    DonorFill,
    DropSparse,
)
from rentlens.features.outliers import WINSORIZED_COLUMNS, Clip, Winsorize
from rentlens.features.ratios import Ratios
from rentlens.features.step import Step
from rentlens.features.temporal import Temporal
from rentlens.operators.frames import conform_to_schema
from rentlens.operators.partitions import repartition_if_small
from rentlens.session import run_concurrently
from rentlens.sources.tables import RECORD_TYPES

# A recipe is a list of stages, each a list of functions that fit a step on the training data. No step is fitted on
# the output of another in the same stage, so a stage's steps are fitted concurrently and then applied in order.
Recipe = Sequence[Sequence[Callable[[DataFrame], Step]]]

_AGE_COLUMNS = ("building_age", "years_since_sale")
_winsorize_all = partial(
    Winsorize.learn,
    columns=(*WINSORIZED_COLUMNS, *_AGE_COLUMNS, "dist_to_market_center"),
)


def rent_recipe(fixed_ranges: bool = False) -> Recipe:
    """Return the rent recipe: derive, impute, cap outliers, encode. ``fixed_ranges`` clips instead of winsorizing."""
    return [
        [Temporal.learn],
        [
            CenterDistance.learn,
            NeighborCountsPlaceholder.learn,
            Ratios.learn,
            partial(
                ConstantFill.learn, median=(*MEDIAN_IMPUTED_COLUMNS, *_AGE_COLUMNS)
            ),
            DonorFill.learn,
        ],
        [DropSparse.learn, Clip.learn if fixed_ranges else _winsorize_all],
        [TargetEncoding.learn],
    ]


def days_on_market_recipe() -> Recipe:
    """Return the days-on-market recipe: impute first, then derive and encode, and winsorize last."""
    return [
        [ConstantFill.learn, DonorFill.learn],
        [DropSparse.learn],
        [
            CenterDistance.learn,
            NeighborCountsPlaceholder.learn,
            Temporal.learn,
            Ratios.learn,
            TargetEncoding.learn,
        ],
        [_winsorize_all],
    ]


@dataclass(frozen=True)
class FeaturePipeline:
    """A sequence of fitted steps, applied in order."""

    steps: Sequence[Step]

    @classmethod
    def learn(
        cls, records_df: DataFrame, recipe: Recipe
    ) -> tuple["FeaturePipeline", DataFrame]:
        """Fit a recipe on the training split; return the pipeline and the feature table for all records.

        Neighbor counting is the only step that shuffles records, and no step is fitted on the counts. It therefore
        runs concurrently with fitting and is joined only once, so the fitting passes remain column-pruned scans.
        """

        def count_neighbors() -> tuple[Step, Step]:
            neighbor_step = NeighborCounts.learn(records_df)
            return neighbor_step, neighbor_step.counted_for(records_df)

        pipeline, (neighbor_step, precomputed_step) = run_concurrently(
            records_df.sparkSession,
            lambda: cls._learn_stages(records_df.filter(IS_TRAIN), recipe),
            count_neighbors,
        )
        return pipeline._counting_by(neighbor_step), pipeline._counting_by(
            precomputed_step
        ).apply(repartition_if_small(records_df))

    def apply(self, records_df: DataFrame) -> DataFrame:
        """Compute the feature table for stored records."""
        for step in self.steps:
            records_df = step.apply(records_df)
        return records_df

    def apply_to_new(
        self, buildings_df: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Compute features for buildings that are not stored records. Missing columns are treated as null."""
        inference_pipeline = FeaturePipeline(
            [step.for_new_rows() for step in self.steps]
        )
        return inference_pipeline.apply(
            conform_to_schema(buildings_df, RECORD_TYPES, passthrough_columns)
        )

    @classmethod
    def _learn_stages(cls, train_df: DataFrame, recipe: Recipe) -> "FeaturePipeline":
        steps, stage_steps = [], []
        for stage in recipe:
            train_df = cls(stage_steps).apply(train_df)
            stage_steps = run_concurrently(
                train_df.sparkSession, *(partial(learn, train_df) for learn in stage)
            )
            steps += stage_steps
        return cls(steps)

    def _counting_by(self, neighbor_step: Step) -> "FeaturePipeline":
        return FeaturePipeline(
            [
                neighbor_step if isinstance(step, NeighborCountsPlaceholder) else step
                for step in self.steps
            ]
        )
