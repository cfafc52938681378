"""Exact monetary sums, rounding, and statistics that handle constant inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

# The largest double below 0.5. Adding it and truncating rounds every double correctly, whereas
# adding 0.5 would incorrectly round this value itself up.
_ALMOST_HALF = 0.49999999999999994


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.zeroifnull(money_sum(amount))


def round_to_whole(value: Column) -> Column:
    """Round a double half away from zero to a whole decimal; null if non-finite or on overflow."""
    shifted = value + F.signum(value) * _ALMOST_HALF
    result_type = "decimal(38,0)"
    # Casting via BIGINT is several times faster, and doubles beyond its range are already integers.
    return F.coalesce(
        shifted.try_cast("bigint").cast(result_type), shifted.try_cast(result_type)
    )


def floor_log2(value: Column) -> Column:
    """Return floor(log2(value)) for a positive 32-bit integer; otherwise null."""
    # Adding 0.5 keeps the logarithm away from integers, where rounding error affects the floor.
    return F.when(value > 0, F.floor(F.log2(value + 0.5)).cast("int"))


def percent_of(part: Column, total: Column) -> Column:
    """Compute 100 * part / total for two counts, with exact half-up rounding to two decimals."""
    basis_points = F.call_function("div", part * 20_000 + total, total * 2)
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def sample_variance(value: Column) -> Column:
    """Return the sample variance: exactly 0 for constant input, null for fewer than two values."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    x_variance = sample_variance(F.when(y.isNotNull(), x))
    y_variance = sample_variance(F.when(x.isNotNull(), y))
    return F.try_divide(F.covar_samp(x, y), F.sqrt(x_variance * y_variance))
