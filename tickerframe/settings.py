"""Configuration shared by the data jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Settings for data loading and feature engineering.

    Attributes:
        start: Start date of the prices to load (inclusive).
        end: End date of the prices to load (exclusive).
        market: Symbol of the fund used as the market benchmark.
        window: Window size in rows for the rolling correlation and beta. The columns keep their ``_30``
            names at any window size, so stored tables and models remain compatible.
        time_zone: Time zone used to derive the date of a fetched article.
        text_limit: Maximum characters per article passed to the classifier, or ``None`` for no limit.
        train_share: Fraction of the master table's rows used for training.
        symbols: Listed stocks to process, or ``None`` for all. If set, stages overwrite only these symbols' rows.
    """

    start: date = date(2025, 4, 1)
    end: date = date(2026, 3, 31)
    market: str = "MKT"
    window: int = 30
    time_zone: str = "UTC"
    text_limit: int | None = 512
    train_share: float = 0.8
    symbols: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"start ({self.start}) must be before end ({self.end})")
        if self.window < 2:
            raise ValueError(f"window must be at least 2 rows, not {self.window}")
        if not 0 <= self.train_share <= 1:
            raise ValueError(f"train_share must be from 0 to 1, not {self.train_share}")

    @property
    def days(self) -> int:
        """Number of calendar days in the date range, an upper bound on the number of bars per symbol."""
        return (self.end - self.start).days


DEFAULTS = Settings()
