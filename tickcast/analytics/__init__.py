"""Read-only reports on ticks, forecasts and the raw feed. Each takes DataFrames and an explicit ``now``."""
