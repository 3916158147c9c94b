"""The booking conflict rule for room availability, on timestamps and on integer intervals.

A stay is *proper* if check-in precedes check-out. The tables also contain *empty* stays (equal
timestamps) and *inverted* stays (check-out before check-in), which the rule also handles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, least, shiftright

from innledger.functions.dates import epoch_micros


class Stay(NamedTuple):
    """The check-in and check-out of a stay, as column expressions."""

    checkin: Column
    checkout: Column

    @classmethod
    def of(cls, alias: str | None = None) -> Stay:
        """Build a stay from ``checkin_date`` and ``checkout_date``, with an optional join alias."""
        prefix = f"{alias}." if alias else ""
        return cls(col(f"{prefix}checkin_date"), col(f"{prefix}checkout_date"))

    @property
    def is_proper(self) -> Column:
        return self.checkin < self.checkout

    @property
    def nights(self) -> Column:
        """The number of nights; zero or negative for same-day, empty and inverted stays."""
        return datediff(self.checkout, self.checkin)

    @property
    def earliest(self) -> Column:
        return least(self.checkin, self.checkout)

    @property
    def latest(self) -> Column:
        return greatest(self.checkin, self.checkout)

    @property
    def first_tick(self) -> Column:
        """The instant just after check-in, in ticks (half microseconds since the epoch).

        Ticks convert the rule's mix of open and closed bounds to closed integer intervals. An
        existing stay covers the interval between its two ticks, in either order. A proper request
        conflicts with every interval it overlaps. An empty or inverted request conflicts with a
        proper stay that covers either of its ticks, and with any other stay that covers both.
        """
        return epoch_micros(self.checkin) * 2 + 1

    @property
    def last_tick(self) -> Column:
        """The instant just before check-out; see :attr:`first_tick`."""
        return epoch_micros(self.checkout) * 2 - 1

    def conflicts_with(self, existing: Stay) -> Column:
        """Return whether this stay starts during ``existing``, ends during it, or contains it.

        Back-to-back stays do not conflict. For empty and inverted stays the rule is not
        symmetric, and it differs from the usual two-comparison overlap test.
        """
        starts_during = (existing.checkin <= self.checkin) & (
            self.checkin < existing.checkout
        )
        ends_during = (existing.checkin < self.checkout) & (
            self.checkout <= existing.checkout
        )
        contains = (self.checkin <= existing.checkin) & (
            existing.checkout <= self.checkout
        )
        return starts_during | ends_during | contains


def with_tick_intervals(stays: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi``, the inclusive bounds of each stay's tick interval."""
    stay = Stay.of()
    ticks = stays.withColumns({"lo": stay.first_tick, "hi": stay.last_tick})
    return ticks.withColumns({"lo": least("lo", "hi"), "hi": greatest("lo", "hi")})


def tick_bucket(tick: Column) -> Column:
    """Return the bucket index of ``tick``, using buckets of 2**40 ticks (about six days)."""
    return shiftright(tick, 40)
