"""Thresholds on ratios of set sizes, evaluated in integer arithmetic so that ties are exact."""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Count = TypeVar("Count", int, np.ndarray, Column)


class Threshold(NamedTuple):
    numerator: int
    denominator: int

    @classmethod
    def of(cls, ratio: float) -> "Threshold":
        if not 0 < ratio <= 1:
            raise ValueError(f"a similarity lies above 0 and up to 1, unlike {ratio}")
        return cls(*Fraction(ratio).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, count: Count, total: Count) -> Count:
        return count * self.denominator >= total * self.numerator

    def least_of(self, total: int) -> int:
        """Return the minimum count out of `total` that meets the threshold."""
        return -(-total * self.numerator // self.denominator)
