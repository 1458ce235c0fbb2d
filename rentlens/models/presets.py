"""Default model hyperparameters and search spaces for tuning."""

from dataclasses import replace

from rentlens.models.boosting import BoostSettings
from rentlens.models.forest import ForestSettings
from rentlens.models.selection import build_param_grid

RENT_FOREST = ForestSettings(trees=200, max_depth=20, min_leaf=2)
DAYS_FOREST = ForestSettings(trees=200, max_depth=15, min_leaf=5)
OPPORTUNITY_FOREST = ForestSettings(trees=100, max_depth=15, min_leaf=5)
# The forest for the cross-validated training run, and a smaller one for explanations and audits.
CROSS_VALIDATION_FOREST = ForestSettings(
    trees=100, max_depth=15, min_split=10, min_leaf=1, features="third"
)
AUDIT_FOREST = ForestSettings(trees=50, max_depth=10, min_leaf=1, features="third")

RENT_BOOSTING = BoostSettings(rounds=200, max_depth=5, rate=0.05, row_share=0.9)
DEEP_RENT_BOOSTING = replace(RENT_BOOSTING, max_depth=10)
DAYS_BOOSTING = BoostSettings(
    rounds=200, max_depth=5, rate=0.05, row_share=1.0, min_leaf=5, loss="huber"
)
# One boosting round with a learning rate of 1 and no subsampling is a plain regression tree.
SINGLE_TREE = BoostSettings(rounds=1, max_depth=5, rate=1.0, row_share=1.0)

# Candidate values for each grid search. No tree reaches a depth of 100, so that value means unlimited.
FOREST_SEARCH_SPACES = {
    "compact": {
        "trees": (100, 200),
        "max_depth": (10, 20, 30),
        "min_split": (5, 10),
        "min_leaf": (2, 4),
    },
    "wide": {
        "trees": (100, 200, 300),
        "max_depth": (10, 20, 30, 100),
        "min_split": (2, 5, 10),
        "min_leaf": (1, 2, 4),
        "features": ("sqrt", "log2"),
    },
}
_WIDE_BOOSTING_SPACE = {
    "rounds": (100, 200, 300),
    "rate": (0.01, 0.05, 0.1),
    "row_share": (0.8, 0.9, 1.0),
    "column_share": (0.8, 0.9, 1.0),
    "l1": (0.0, 0.1, 1.0),
    "l2": (1.0, 5.0, 10.0),
}
BOOSTING_SEARCH_SPACES = {
    "compact": {
        "rounds": (50, 100, 200),
        "rate": (0.05, 0.1),
        "size": ({"max_depth": 3, "max_leaves": 7}, {"max_depth": 5, "max_leaves": 31}),
        "restraint": (
            {"row_share": 1.0, "column_share": 1.0, "l1": 0.0, "l2": 1.0},
            {"row_share": 0.8, "column_share": 0.8, "l1": 1.0, "l2": 10.0},
        ),
    },
    "by_depth": _WIDE_BOOSTING_SPACE | {"max_depth": (3, 5, 7)},
    "by_leaves": _WIDE_BOOSTING_SPACE
    | {"max_depth": (5, 10, 15), "max_leaves": (31, 50, 100)},
}


def forest_grid(search_space: str = "compact") -> list[ForestSettings]:
    """Build the parameter grid for a ``FOREST_SEARCH_SPACES`` entry: 24 candidates for 'compact', 216 for 'wide'."""
    return build_param_grid(RENT_FOREST, **FOREST_SEARCH_SPACES[search_space])


def boosting_grid(search_space: str = "compact") -> list[BoostSettings]:
    """Build the parameter grid for a ``BOOSTING_SEARCH_SPACES`` entry.

    There are 24 candidates for 'compact', 2,187 for 'by_depth' and 6,561 for 'by_leaves'.
    """
    return build_param_grid(RENT_BOOSTING, **BOOSTING_SEARCH_SPACES[search_space])
