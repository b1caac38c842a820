"""Column expressions of the quote pipeline: rounding, spread, trend and storage coercion."""

from cambio.functions.quotes import (
    pair_code,
    round_half_even_exact,
    spread,
    stored_decimal,
    trend_label,
)

__all__ = ["pair_code", "round_half_even_exact", "spread", "stored_decimal", "trend_label"]
