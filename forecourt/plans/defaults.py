"""Defaults shared by the change jobs: the batch time they stamp and the first new ids."""

from __future__ import annotations

import datetime as dt

BATCH_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FIRST_SALE_ID = 8_000_000_000_001
FIRST_BUYER_ID = 7_000_000_000_001
