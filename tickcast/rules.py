"""Forecast defaults, minimum history thresholds and error message templates."""

from tickcast.functions.times import DAY, HOUR

# Request defaults: hourly forecast lookback (days), forecast horizon (periods) and minute forecast lookback (hours).
DEFAULT_DAYS = 30
DEFAULT_PERIODS = 24
DEFAULT_HOURS = 6

HOURLY_LOOKBACK = DEFAULT_DAYS * DAY

# Minimum number of points needed to fit a model, and the preferred minimum for an hourly series.
MIN_POINTS = 10
PREFERRED_HOURLY_POINTS = 24

# In an all-symbol run, symbols with fewer hourly points fall back to minute forecasts with this lookback and horizon.
FALLBACK_LOOKBACK = HOUR
FALLBACK_PERIODS = 60

# Error message templates for reports and responses.
NOT_SUPPORTED = "Symbol %s not supported"
INSUFFICIENT_DATA = "Insufficient data for %s"
INSUFFICIENT_DATA_IN_BATCH = (
    f"Insufficient data for %s (need at least {MIN_POINTS} points, got %d)"
)
FIT_FAILED = "Failed to create model for %s"
PREDICTION_FAILED = "Failed to generate forecast for %s"
SAVE_FAILED = "Failed to save forecast for %s"
