"""SQL aggregates whose partial results can be merged without subtraction."""

from dataclasses import dataclass, replace
from typing import ClassVar, Self


@dataclass(frozen=True)
class Aggregator:
    """An aggregate of the SQL expression ``value``. Nulls are skipped."""

    value: str
    function: ClassVar[str]

    def of_rows(self, over: str = "") -> str:
        """Return SQL that aggregates a group, or the window frame given by ``over``."""
        return f"{self.function}({self.value}) {over}"

    def of_parts(self, partial: str, over: str) -> str:
        """Return SQL that merges the partial aggregates in ``partial`` across a window frame."""
        return f"{self.function}({partial}) {over}"

    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges the partial aggregates of two disjoint sets of rows. Either may be null."""
        raise NotImplementedError

    def only(self, condition: str) -> Self:
        return replace(self, value=f"IF({condition}, {self.value}, NULL)")


class Sum(Aggregator):
    """A sum that returns 0 for empty input."""

    function = "sum"

    def of_rows(self, over: str = "") -> str:
        return f"coalesce({super().of_rows(over)}, 0)"

    def merge(self, left: str, right: str) -> str:
        return _null_safe_add_sql(left, right)


class Min(Aggregator):
    function = "min"

    def merge(self, left: str, right: str) -> str:
        return f"least({left}, {right})"


class Max(Aggregator):
    function = "max"

    def merge(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


class Moments(Aggregator):
    """A struct of count ``n``, sum ``total``, sum of squared deviations ``m2``, minimum ``low`` and maximum ``high``.

    Partial aggregates are merged with the pairwise update of Chan, Golub and LeVeque. Unlike subtracting
    running sums of squares, this is numerically stable in the presence of very large amounts.
    """

    def of_rows(self, over: str = "") -> str:
        n, total, variance, low, high = (
            f"{function}({self.value}) {over}"
            for function in ("count", "sum", "var_pop", "min", "max")
        )
        return _moments_struct_sql(n, total, f"{variance} * {n}", low, high)

    def of_parts(self, partial: str, over: str) -> str:
        n = f"sum({partial}.n) {over}"
        total = f"sum({partial}.total) {over}"
        m2 = f"sum({partial}.m2 + {_between_group_m2_sql(f'{partial}.n', f'{partial}.total', n, total)}) {over}"
        return _moments_struct_sql(
            n, total, m2, f"min({partial}.low) {over}", f"max({partial}.high) {over}"
        )

    def merge(self, left: str, right: str) -> str:
        n, total, m2 = (
            _null_safe_add_sql(f"{left}.{field}", f"{right}.{field}")
            for field in ("n", "total", "m2")
        )
        between_m2 = _between_group_m2_sql(
            f"{left}.n", f"{left}.total", f"{right}.n", f"{right}.total"
        )
        low = f"least({left}.low, {right}.low)"
        high = f"greatest({left}.high, {right}.high)"
        return _moments_struct_sql(n, total, f"{m2} + {between_m2}", low, high)

    @staticmethod
    def mean(moments: str) -> str:
        """Return SQL for the mean, which is exact when all values are equal."""
        return f"IF({moments}.low = {moments}.high, {moments}.low, try_divide({moments}.total, {moments}.n))"

    @staticmethod
    def deviation(moments: str, sample: bool) -> str:
        """Return SQL for the standard deviation: exactly 0 if all values are equal, and null if there are too few."""
        m2 = f"IF({moments}.low = {moments}.high, 0D, {moments}.m2)"
        return f"sqrt(try_divide({m2}, greatest({moments}.n - {int(sample)}, 0)))"


def _null_safe_add_sql(left: str, right: str) -> str:
    return f"coalesce({left}, 0) + coalesce({right}, 0)"


def _moments_struct_sql(n: str, total: str, m2: str, low: str, high: str) -> str:
    return f"named_struct('n', {n}, 'total', {total}, 'm2', {m2}, 'low', {low}, 'high', {high})"


def _between_group_m2_sql(n_a: str, total_a: str, n_b: str, total_b: str) -> str:
    """Return SQL for the sum of squared deviations due to the difference between two group means."""
    mean_diff = f"{total_a} / {n_a} - {total_b} / {n_b}"
    return f"IF({n_a} > 0 AND {n_b} > 0, pow({mean_diff}, 2) * {n_a} * {n_b} / ({n_a} + {n_b}), 0D)"
