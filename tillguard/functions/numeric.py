"""Helpers for non-finite values, exact literals, monetary amounts, binning and deterministic random numbers."""

from collections.abc import Iterable
from fractions import Fraction

# Added to divisors that may be zero.
EPSILON = "1e-8D"


def double(value: float | None) -> str:
    """Format a Python number as a bit-exact SQL double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format a Python string as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_fraction(proportion: float | Fraction) -> Fraction:
    """Convert a proportion to its intended fraction: 0.95 becomes 19/20, not its binary approximation."""
    return Fraction(proportion).limit_denominator(10**9)


def is_finite(value: str) -> str:
    """Check that a value is finite: false for infinities and NaN (which Spark sorts above them), null for null."""
    return f"(abs({value}) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    return " AND ".join(is_finite(value) for value in values)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding down. Exact over the full 64-bit range."""
    return f"({dividend} div {divisor} - IF({dividend} % {divisor} < 0, 1, 0))"


def floor_double(value: str) -> str:
    """Return the floor as a double; the built-in ``floor`` saturates at the limits of a long."""
    return f"(rint({value}) - IF(rint({value}) > {value}, 1D, 0D) + 0D)"


def round_to_cents(amount: str) -> str:
    """Round an amount half-up to cents, as a decimal that sums exactly. Overflows to null at 1e22."""
    return f"try_cast({amount} AS DECIMAL(24, 2))"


def overflow_amount(amount: str) -> str:
    """Return the amount if it is finite but too large for ``round_to_cents``, otherwise 0."""
    return f"IF(abs({amount}) >= 1e22D AND {is_finite(amount)}, {amount}, 0D)"


def bin_number(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based index of a value's equal-width bin. The last bin includes ``high``."""
    bin_index = f"floor({n_bins} * ({value} - {low}) / ({high} - {low}))"
    return f"IF({high} = {low}, 0, int(least({n_bins - 1}, {bin_index})))"


def bin_edge(bin_index: str, low: str, high: str, n_bins: int) -> str:
    return f"{low} + ({bin_index}) * ({high} - {low}) / {n_bins}"


def random_key(salt: str, seed: int, *id_exprs: str) -> str:
    """Hash the arguments to a deterministic pseudorandom long, so retries and reruns get the same value.

    Different salts give independent values, and two distinct long ids never collide.
    """
    return f"xxhash64({text(salt)}, {seed}L, {', '.join(id_exprs)})"


def random_uniform(salt: str, seed: int, *id_exprs: str) -> str:
    """Map ``random_key`` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_key(salt, seed, *id_exprs)}, 12) + 0.5D) / {2**52}D)"
