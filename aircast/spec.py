"""Shared constants and the feature specification.

One frozen :class:`FeatureSpec` drives both training and serving, so the
feature list a model was fitted on is the one it is scored with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Pollutant formulas the forecaster handles.
POLLUTANTS = ("NO2", "O3")

# Daily limits in µg/m³ used for the Good/Bad status and the severity bands.
LIMITS = {"O3": 120.0, "NO2": 40.0}

# Numeric columns of the combined daily panel, in panel order.
PANEL_MEASURES = ("no2", "o3")
WEATHER_COLUMNS = ("wind_speed", "mean_temp", "global_radiation", "precipitation",
                   "pressure", "minimum_visibility", "humidity")
PANEL_NUMERIC = PANEL_MEASURES + WEATHER_COLUMNS

# Feed weather fields (API names) in response-body order.
FEED_FIELDS = ("temp", "humidity", "precip", "windspeed", "sealevelpressure",
               "visibility", "solarradiation")

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Columns that get lags and 7-row means; the NO2 model also uses precipitation and pressure.
BASE_LAG_COLUMNS = ("no2", "o3", "wind_speed", "mean_temp", "global_radiation",
                    "minimum_visibility", "humidity")
EXTRA_LAG_COLUMNS = {"NO2": ("precipitation", "pressure"), "O3": ()}

CALENDAR_FEATURES = ("weekday_sin", "weekday_cos", "month_sin", "month_cos")


@dataclass(frozen=True)
class FeatureSpec:
    """Everything that defines a feature matrix for one target pollutant."""

    target: str
    lags: int = 7
    sma: int = 7
    period: int = 365
    before: int = 7
    after: int = 3
    horizons: int = 3
    same_day: tuple[str, ...] = PANEL_NUMERIC
    lag_columns: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if self.target not in POLLUTANTS:
            raise ValueError(f"target must be one of {POLLUTANTS}, got {self.target!r}")
        if not self.lag_columns:
            object.__setattr__(self, "lag_columns",
                               BASE_LAG_COLUMNS + EXTRA_LAG_COLUMNS[self.target])

    @property
    def target_column(self) -> str:
        return self.target.lower()

    def last_year_offsets(self) -> list[tuple[str, int]]:
        """(suffix, rows back) pairs for the year-ago features, o3 before no2."""
        out = [("last_year", self.period)]
        out += [(f"last_year_{i}_days_before", self.period + i) for i in range(1, self.before + 1)]
        out.append((f"last_year_{self.after}_days_after", self.period - self.after))
        return out

    def feature_names(self) -> list[str]:
        names = list(self.same_day) + list(CALENDAR_FEATURES)
        names += [f"{c}_lag_{k}" for c in self.lag_columns for k in range(1, self.lags + 1)]
        names += [f"{c}_sma_{self.sma}" for c in self.lag_columns]
        for suffix, _ in self.last_year_offsets():
            names += [f"o3_{suffix}", f"no2_{suffix}"]
        return names

    def target_names(self) -> list[str]:
        return [f"{self.target_column}_plus_{h}_day" for h in range(1, self.horizons + 1)]


def spec_for(target: str) -> FeatureSpec:
    return FeatureSpec(target=target)
