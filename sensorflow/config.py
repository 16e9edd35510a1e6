"""Rules and constants of the telemetry pipeline, gathered in one place.

Every operator takes a :class:`Rules` argument that defaults to :data:`DEFAULT_RULES`,
so a deployment can tighten a range or move a threshold without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five measured signals plus the air-quality index, in wire order.
MEASURES = ("pm25", "pm10", "co2", "temperature", "humidity")
MEASURES_WITH_AQI = MEASURES + ("aqi",)

# Quality labels, alert levels and the stored alert type.
VALID = "VALID"
INVALID = "INVALID"
NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
DATA_QUALITY = "DATA_QUALITY"
ALERT_TYPE = "AIR_QUALITY"
ALERT_METRIC = "AQI"

# Registry enumerations: device status values and the metrics a device may report.
DEVICE_STATUSES = ("ACTIVE", "INACTIVE", "MAINTENANCE")
DEVICE_METRICS = ("PM25", "PM10", "CO2", "TEMPERATURE", "HUMIDITY", "AQI")

# Label used when a device points at a station that does not exist.
UNKNOWN_LOCATION_NAME = "Unknown location"


@dataclass(frozen=True)
class Rules:
    """Validation ranges, anomaly baselines and alert thresholds.

    valid_ranges: inclusive (low, high) per measure; a reading outside any of them,
        or with a NULL or NaN measure, is INVALID.
    baselines: (centre, scale) per scored measure; the anomaly score is the largest
        ``abs(x - centre) / scale``, rounded to ``score_digits`` places.
    """

    valid_ranges: dict = field(
        default_factory=lambda: {
            "pm25": (0.0, 500.0),
            "pm10": (0.0, 600.0),
            "co2": (250.0, 10000.0),
            "temperature": (-50.0, 70.0),
            "humidity": (0.0, 100.0),
            "aqi": (0, 500),
        }
    )
    baselines: dict = field(
        default_factory=lambda: {
            "pm25": (12.0, 35.0),
            "pm10": (25.0, 80.0),
            "co2": (420.0, 800.0),
            "temperature": (20.0, 20.0),
            "humidity": (50.0, 35.0),
        }
    )
    score_digits: int = 3
    aqi_critical: int = 151
    co2_critical: float = 2000.0
    aqi_warning: int = 101
    co2_warning: float = 1200.0
    score_warning: float = 2.5
    # Thresholds reported on stored alerts.
    alert_threshold_critical: float = 151.0
    alert_threshold_warning: float = 101.0
    # AQI derived from particulates: the larger of pm25 / 35.4 and pm10 / 154, times 100,
    # rounded and clamped to 1..500.
    aqi_pm25_divisor: float = 35.4
    aqi_pm10_divisor: float = 154.0
    aqi_min: int = 1
    aqi_max: int = 500
    # Sliding statistics: one-minute windows every ten seconds, two-minute watermark.
    window_size_s: int = 60
    window_slide_s: int = 10
    watermark_s: int = 120
    # Micro-batches of the reference deployment are arrival minutes.
    batch_seconds: int = 60


DEFAULT_RULES = Rules()
