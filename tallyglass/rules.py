"""Profile constants and the thresholds used to select a column's chart type."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Type classes: the values of `data_type`.
NUMBER = "NUMBER"
STRING = "STRING"
DATE = "DATE"
BOOLEAN = "BOOLEAN"

# Chart types: the values of `graph_type`.
ALL_UNIQUE = "ALL_UNIQUE"
ALL_SAME = "ALL_SAME"
PIE = "PIE"
COLUMN = "COLUMN"
TOP4 = "TOP4"
LIKELY_UNIQUE = "LIKELY_UNIQUE"

# Label of the bar that aggregates all values outside the top k.
OTHER = "Other"

PAGE_SIZE = 100

CALENDAR_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ChartRules:
    """Rules for classifying and charting columns.

    Attributes:
        pie_max: Maximum distinct count for a pie chart.
        bin_threshold: Minimum distinct count at which numbers and dates are binned.
        bins: Number of equal-width numeric histogram bins. An extra bin holds the upper bound.
        round_to: Numeric bounds are rounded outward to multiples of this value.
        date_bins: Target number of date bins. Bin widths are whole days.
        top: Number of most frequent values shown before the "Other" bar.
        wide_types: If false, only 32-bit integers and doubles count as numbers and only dates
            as dates, so that long identifiers and timestamps get top values, not histograms.
    """

    pie_max: int = 3
    bin_threshold: int = 10
    bins: int = 10
    round_to: int = 10
    date_bins: int = 24
    top: int = 3
    wide_types: bool = True

    def __post_init__(self):
        for name in (
            "pie_max",
            "bin_threshold",
            "bins",
            "round_to",
            "date_bins",
            "top",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def max_bars(self) -> int:
        """Upper bound on bars per chart. Whole-day widths can double the number of date bins."""
        return max(
            self.pie_max,
            self.bin_threshold,
            self.bins + 1,
            2 * self.date_bins,
            self.top + 1,
        )

    def type_class(self, data_type: DataType) -> str:
        """Classify a Spark type as NUMBER, DATE, BOOLEAN or STRING."""
        numeric_types = NumericType if self.wide_types else (IntegerType, DoubleType)
        date_types = CALENDAR_TYPES if self.wide_types else DateType
        if isinstance(data_type, numeric_types):
            return NUMBER
        if isinstance(data_type, date_types):
            return DATE
        return BOOLEAN if isinstance(data_type, BooleanType) else STRING


DEFAULT_RULES = ChartRules()
