"""Model hyperparameters and seasonality definitions."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Seasonality:
    """A seasonal component with period ``period_days``, modelled as a Fourier series of ``order`` harmonics."""

    name: str
    period_days: float
    order: int

    def __post_init__(self) -> None:
        if self.period_seconds < 1 or self.order < 1:
            raise ValueError(
                f"Seasonality {self.name} needs a positive period and order"
            )

    @property
    def period_seconds(self) -> int:
        """The period in whole seconds."""
        return round(self.period_days * SECONDS_PER_DAY)


WEEKLY = Seasonality("weekly", 7, 3)
DAILY = Seasonality("daily", 1, 8)

# The feature export splits daily seasonality into a standard term and a higher-order custom term whose first
# harmonics are the same.
EXPORTED_SEASONALITIES = (
    WEEKLY,
    Seasonality("daily", 1, 4),
    Seasonality("custom", 1, 8),
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Larger prior scales make the trend and seasonalities more flexible.

    By default every seasonality is fitted to every series. On a series shorter than its period, a seasonality is
    confounded with the trend and the forecast may be unstable; ``min_cycles=1`` excludes such seasonalities.
    """

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    interval_width: float = 0.8
    max_changepoints: int = 25
    seasonalities: tuple[Seasonality, ...] = (DAILY, WEEKLY)
    min_cycles: float = 0.0

    def __post_init__(self) -> None:
        if min(self.changepoint_prior_scale, self.seasonality_prior_scale) <= 0:
            raise ValueError("Prior scales must be positive")
        if not 0 < self.interval_width < 1:
            raise ValueError("interval_width must lie strictly between 0 and 1")

    @property
    def interval_deviations(self) -> float:
        """The z-score of the prediction interval: its half-width in standard deviations."""
        return NormalDist().inv_cdf((1 + self.interval_width) / 2)


DEFAULT_SETTINGS = ModelSettings()
