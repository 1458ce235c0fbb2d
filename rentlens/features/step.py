"""Base class for feature steps."""

from pyspark.sql import DataFrame


class Step:
    """A transformation with fitted state. Subclasses are dataclasses so that the state can be serialized.

    ``learn`` fits on the training rows and ``apply`` transforms any rows, so held-out data cannot leak into
    a feature. A step adds a feature only if the DataFrame has the required input columns.
    """

    @classmethod
    def learn(cls, train_df: DataFrame, **settings: object) -> "Step":
        """Fit the step on the training data. A stateless step only stores its settings."""
        return cls(**settings)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add or replace the step's columns."""
        raise NotImplementedError

    def for_new_rows(self) -> "Step":
        """Return the variant of this step to use for buildings that are not stored records."""
        return self
