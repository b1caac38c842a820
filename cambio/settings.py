"""Defaults of the quote pipeline. Every function takes these as overridable parameters."""

# Currency every instrument is quoted against; the pair code is SYMBOL-QUOTE.
QUOTE_CURRENCY = "BRL"

# Trend labels (up, down, stable) are output data and stay in Portuguese.
TREND_UP = "alta"
TREND_DOWN = "baixa"
TREND_STABLE = "estável"
TREND_LABELS = (TREND_UP, TREND_DOWN, TREND_STABLE)

# A percent change above this many percentage points is a trend, at or below is stable.
TREND_THRESHOLD = 0.5

# Places kept when rounding prices and spreads, and when rounding report aggregates.
PRICE_PLACES = 4
REPORT_PLACES = 4

# Storage limits of the history table.
PAIR_MAX_CHARS = 20
NAME_MAX_CHARS = 100

# Retry policy of the HTTP fetch: attempts, first backoff in seconds, timeout in seconds.
MAX_ATTEMPTS = 4
INITIAL_BACKOFF_S = 2
TIMEOUT_S = 15
# Seconds between requests to one host: the market API takes ten a minute.
HOST_INTERVAL_S = 6
USER_AGENT = "cambio-quote-fetch/1.0"

# Market requests carry this many asset ids per page.
MARKET_PAGE_SIZE = 250

# Request parameters of the two sources.
FX_BASE = "BRL"
MARKET_VS_CURRENCY = "brl"
MARKET_CHANGE_WINDOW = "24h"

# Storage violations, in the order they are checked.
VIOLATIONS = ("null_pair", "pair_too_long", "name_too_long", "value_overflow")

# Dimension tables at most this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 200_000

# Endpoints of the two sources; deployments override them.
FX_ENDPOINT = "https://fx.example.invalid/latest"
MARKET_ENDPOINT = "https://market.example.invalid/coins/markets"
