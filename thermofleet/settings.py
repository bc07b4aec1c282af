"""Configuration for ingestion, calibration and forecasting."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Model and service parameters.

    Attributes:
        alpha: Exponential smoothing factor: the weight of the latest error in a sensor's bias.
        log_length: Maximum number of entries retained in a sensor's error log.
        neighbours: Number of KNN neighbours, and so the minimum hours of history for a forecast.
        horizon_hours: Forecast horizon.
        blend_hours: Lead time at which the latest reading's blend weight decays to zero.
        bootstrap_days: Lookback window for a sensor's initial load.
        lookback_days: Lookback window for incremental loads.
        time_zone: Time zone of all stored wall-clock timestamps.
        zone_label: Time zone label displayed on the status board.
        mae_target: Forecasts pass when their mean absolute error is below this, in degrees.
    """

    alpha: float = 0.2
    log_length: int = 15
    neighbours: int = 5
    horizon_hours: int = 48
    blend_hours: int = 4
    bootstrap_days: int = 15
    lookback_days: int = 1
    time_zone: str = "+05:30"
    zone_label: str = "IST"
    mae_target: float = 1.5

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(f"alpha must lie in (0, 1], not {self.alpha}")
        for name in ("log_length", "neighbours", "horizon_hours", "blend_hours"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 0 <= self.lookback_days <= self.bootstrap_days:
            raise ValueError("lookback_days must lie between 0 and bootstrap_days")


DEFAULTS = Settings()
