"""Job parameters with the stream job's defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class MetricsConfig:
    """Window, watermark and anomaly settings of the metrics job.

    Durations are in milliseconds so that window arithmetic stays in exact integers.
    """

    duration_ms: int = 30_000
    slide_ms: int = 10_000
    threshold_pct: float = 0.3
    watermark_ms: int = 120_000
    family: str = "m"

    def __post_init__(self):
        if self.duration_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("window duration and slide must be positive")
        if self.slide_ms > self.duration_ms:
            raise ValueError("the slide may not exceed the window duration")

    @property
    def duration(self) -> str:
        return f"{self.duration_ms} milliseconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_ms} milliseconds"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_ms} milliseconds"

    def with_(self, **changes) -> "MetricsConfig":
        return replace(self, **changes)


DEFAULT_METRICS = MetricsConfig()
HOURLY_METRICS = MetricsConfig(duration_ms=3 * 3_600_000, slide_ms=3_600_000)
TUMBLING_1M_METRICS = MetricsConfig(duration_ms=60_000, slide_ms=60_000)

# Views read from the serving table, as the dashboard shows them.
SNAPSHOT_LIMIT = 500
PREVIEW_LIMIT = 5
CHART_HORIZON_S = 120
TOP_SYMBOLS = 5
MIN_BAR_PCT = 6

# Producer settings for the trade log.
LOG_TOPIC = "crypto-trades"
LOG_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "lz4",
}
