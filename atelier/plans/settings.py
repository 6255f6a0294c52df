"""Settings of one daily run of the salon jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class DailyRun:
    """The moment a run reports on and the parameters its searches use.

    ``as_of`` is a zone-free timestamp; jobs never read the wall clock, so a
    run can be repeated and yields the same result.
    """

    as_of: dt.datetime
    wanted_date: dt.date
    price: int
    band: int = 1000
    search_categories: tuple[int, ...] = (1, 2, 3)
    revenue_months: tuple[int, ...] = tuple(range(0, 14))
    backfill_from: dt.date | None = None
    backfill_to: dt.date | None = None
    buffer_days: int = 15
    max_uses: int = 3
    lead_days: int = 7
    keep_days: int = 7
    overdue_min_days: int = 1
    late_after_hours: int = 48
    sample_fraction: float = 0.01
    sample_seed: int = 7
    bride_id: int | None = None
    calendar_until: dt.date | None = None
    away_seamstress_id: int | None = None
    moves_from: dt.date | None = None

    @property
    def today(self) -> dt.date:
        return self.as_of.date()


# The run the shipped snapshot of the salon tables was taken for: Tuesday
# 2026-06-16 at 10:00, a search for a 3,500 ILS dress wanted on 2026-07-15, and
# a movements backfill over the first half of June.
SNAPSHOT_RUN = DailyRun(
    as_of=dt.datetime(2026, 6, 16, 10, 0, 0),
    wanted_date=dt.date(2026, 7, 15),
    price=3500,
    backfill_from=dt.date(2026, 6, 1),
    backfill_to=dt.date(2026, 6, 16),
    bride_id=2,
    calendar_until=dt.date(2026, 12, 31),
    away_seamstress_id=1,
    moves_from=dt.date(2026, 6, 23),
)
