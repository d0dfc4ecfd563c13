"""Timestamps for made-up rows."""

from __future__ import annotations

import datetime as dt


def ts(text: str | None) -> dt.datetime | None:
    """A naive timestamp from 'YYYY-MM-DD HH:MM[:SS[.f]]' (None stays None)."""
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(text)
