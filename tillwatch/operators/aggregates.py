"""Aggregates supported in lookback windows, and the SQL that derives them from running totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tillwatch.functions.fixed_point import FixedPoint, is_finite_sql
from tillwatch.operators.running import RunningTotal


@dataclass(frozen=True)
class Count:
    """The number of events that match the SQL condition ``where``."""

    name: str
    where: str = "true"


@dataclass(frozen=True)
class Sum:
    """The sum of the column ``of``, or 0 if there are no values."""

    name: str
    of: str


@dataclass(frozen=True)
class Mean:
    """The mean of the column ``of``, or null if there are no values."""

    name: str
    of: str


Feature = Count | Sum | Mean


class FeatureTotals:
    """The integer running ``totals`` needed to compute ``features``, over the event columns selected by ``inputs``.

    ``encodings`` maps each column from :func:`get_fractional_columns` to its fixed-point integer encoding.
    Expressions are SQL strings because building hundreds of them through the ``Column`` API is slow.
    """

    def __init__(
        self, features: Sequence[Feature], encodings: Mapping[str, FixedPoint]
    ):
        self._splits = encodings
        self._counts: dict[Feature, str] = {}
        self._sums: dict[Feature, list[str]] = {}
        self.inputs: list[str] = []
        self.totals: list[RunningTotal] = []
        for index, feature in enumerate(features):
            self._add_feature(feature, f"_input{index}")

    def between(self, feature: Feature, start: str, end: str) -> str:
        """Return SQL that computes a feature from the running-total structs at a lookback's start and end."""

        def delta_sql(total: str) -> str:
            return f"({end}.{total} - coalesce({start}.{total}, 0L))"

        if isinstance(feature, Count):
            return f"coalesce({delta_sql(self._counts[feature])}, 0L)"
        sums = [delta_sql(total) for total in self._sums[feature]]
        encoding = self._splits.get(feature.of)
        if isinstance(feature, Sum):
            return f"coalesce({encoding.join_sql(sums) if encoding else sums[0]}, 0)"
        count = delta_sql(self._counts[feature])
        return (
            encoding.join_sql(sums, count)
            if encoding
            else f"try_divide({sums[0]}, {count})"
        )

    def _add_feature(self, feature: Feature, input_col: str) -> None:
        if isinstance(feature, Count):
            self.inputs.append(f"({feature.where}) AS {input_col}")
            self._counts[feature] = self._add_total(f"IF({input_col}, 1, 0)")
            return
        self.inputs.append(f"`{feature.of}` AS {input_col}")
        parts = (
            self._splits[feature.of].split_sql(input_col)
            if feature.of in self._splits
            else [input_col]
        )
        self._sums[feature] = [self._add_total(part) for part in parts]
        if isinstance(feature, Mean):
            self._counts[feature] = self._add_total(
                f"IF({is_finite_sql(input_col)}, 1, 0)"
            )

    def _add_total(self, expr: str) -> str:
        self.totals.append(RunningTotal(f"_total{len(self.totals)}", "sum", expr))
        return self.totals[-1].name


def get_fractional_columns(events: DataFrame, features: Sequence[Feature]) -> list[str]:
    """The columns that the features add up and that are not whole numbers."""
    summed_cols = dict.fromkeys(
        feature.of for feature in features if not isinstance(feature, Count)
    )
    return [
        column
        for column in summed_cols
        if not isinstance(events.schema[column].dataType, IntegralType)
    ]
