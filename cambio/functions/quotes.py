"""Native column expressions for quote values.

Everything here compiles to JVM expressions inside whole-stage codegen; no Python runs
per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cambio import settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_exact(x, places: int = settings.PRICE_PLACES) -> Column:
    """Round a double half to even on its exact binary value, as Python's ``round`` does.

    ``x * 10**places`` may itself be rounded, which turns values just below or above a tie
    into an exact tie. The product's rounding error is recovered without extra precision by
    splitting ``x`` into a float-precision head and an exact tail (Dekker, 1971): both
    partial products are exact, so their sum minus the rounded product is the error. A tie
    with a non-zero error is resolved towards the true value; real ties go to even.
    """
    x = _col(x)
    scale = float(10 ** places)
    p = x * F.lit(scale)
    safe = F.when(F.abs(x) < F.lit(1e30), x).otherwise(F.lit(0.0))
    head = safe.cast("float").cast("double")
    err = (head * F.lit(scale) - p) + (safe - head) * F.lit(scale)
    r = F.rint(p)
    fixed = F.when(
        (F.abs(p - r) == F.lit(0.5)) & (err != F.lit(0.0)) & (F.abs(x) < F.lit(1e30)),
        p + F.lit(0.5) * F.signum(err),
    ).otherwise(r)
    return fixed / F.lit(scale)


def spread(ask="ask", bid="bid", places: int = settings.PRICE_PLACES) -> Column:
    """Ask minus bid, scaled, rounded half to even on the double product, then unscaled.

    Null when either side is null or NaN; negative zero becomes zero; crossed quotes give a
    negative spread.
    """
    ask, bid = _col(ask), _col(bid)
    scale = float(10 ** places)
    value = F.rint((ask - bid) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
    return F.when(F.isnan(ask) | F.isnan(bid), F.lit(None).cast("double")).otherwise(value)


def trend_label(
    pct="pct_change",
    threshold: float = settings.TREND_THRESHOLD,
    up: str = settings.TREND_UP,
    down: str = settings.TREND_DOWN,
    stable: str = settings.TREND_STABLE,
) -> Column:
    """Label a percent change: up above the threshold, down below its negative, else stable.

    Null and NaN are stable, and so are both bounds. Spark orders NaN above every number,
    so NaN is tested first.
    """
    pct = _col(pct)
    return (
        F.when(pct.isNull() | F.isnan(pct), F.lit(stable))
        .when(pct > F.lit(threshold), F.lit(up))
        .when(pct < F.lit(-threshold), F.lit(down))
        .otherwise(F.lit(stable))
    )


def stored_decimal(x, dtype: DecimalType) -> Column:
    """Coerce a double to a stored decimal: shortest round-trip form, half away from zero.

    NaN, infinities and values outside the decimal's range become null; a finite input
    with a null result is an overflow.
    """
    return _col(x).try_cast(dtype)


def pair_code(symbol="symbol", quote: str = settings.QUOTE_CURRENCY) -> Column:
    """The pair code of a ticker: ``SYMBOL-QUOTE``."""
    return F.concat(_col(symbol), F.lit("-" + quote))


def month_start(ts="source_ts") -> Column:
    """First day of the month of a zoneless timestamp, as a date (null stays null)."""
    return F.trunc(F.to_date(_col(ts)), "month")
