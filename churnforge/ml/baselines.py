"""Class balance and the two baselines that models are compared against: majority class and a heuristic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.domain import CHURN
from churnforge.functions.labels import map_labels
from churnforge.functions.values import flag

BASELINE, HAND_RULE = "baseline", "hand_rule"

SHORT_TENURE_MONTHS = 3


@dataclass(frozen=True)
class ClassBalance:
    """Counts of retained and churned customers in a training set."""

    stayers: int
    churners: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "ClassBalance":
        return cls(
            *train_df.agg(
                *(F.count_if(F.col(CHURN) == label) for label in (0, 1))
            ).first()
        )

    @property
    def rows(self) -> int:
        return self.stayers + self.churners

    @property
    def prior(self) -> float:
        return self.churners / self.rows

    @property
    def majority(self) -> int:
        """The majority class label, used as the baseline prediction. Ties resolve to 0 (retained)."""
        return int(self.churners > self.stayers)

    @property
    def weights(self) -> tuple[float, ...]:
        """The (retained, churned) class weights applied by `weigh`; 0 for an empty class."""
        return tuple(
            self.rows / (class_size * 2) if class_size else 0.0
            for class_size in (self.stayers, self.churners)
        )

    def weigh(self, train_df: DataFrame) -> DataFrame:
        """Add `class_size` and a balanced `weight`, so each class accounts for half of the total weight."""
        class_size = map_labels(F.col(CHURN), {0: self.stayers, 1: self.churners}).cast(
            "bigint"
        )
        return train_df.withColumns(
            {"class_size": class_size, "weight": self.rows / (class_size * 2)}
        )


def heuristic_prediction() -> Column:
    """Predict churn for short-tenure customers who have complained."""
    return flag((F.col("tenure") <= SHORT_TENURE_MONTHS) & (F.col("complain") == 1))
