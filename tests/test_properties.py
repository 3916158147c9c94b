"""The steps that run inside tasks, against brute force on generated input."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.operators.admission import _RoomCalendar
from innledger.operators.covering import _query_prefix_coverage
from innledger.operators.vacancies import _assign_best_fit
from tests.one_by_one import has_conflict

property_settings = settings(max_examples=500, deadline=None, database=None)
times = st.integers(0, 12)
stays = st.tuples(times, times)


def to_tick_interval(stay):
    checkin, checkout = stay
    return 2 * checkin + 1, 2 * checkout - 1


@property_settings
@given(held=st.lists(stays, max_size=8), asked=stays)
def test_a_calendar_blocks_exactly_what_the_rule_does(held, asked):
    calendar = _RoomCalendar()
    for stay in held:
        calendar.hold(*to_tick_interval(stay))
    assert calendar.blocks(*to_tick_interval(asked)) == any(
        has_conflict(*asked, *stay) for stay in held
    )


@property_settings
@given(
    spans=st.lists(st.tuples(times, st.integers(1, 3), st.integers(-9, 9))),
    needed=times,
)
def test_every_prefix_counts_the_spans_that_reach_far_enough(spans, needed):
    table = pd.DataFrame(spans, columns=["hi", "weight", "label"])
    prefixes = np.arange(len(spans) + 1)
    weights, labels = _query_prefix_coverage(
        table, prefixes, np.full(len(prefixes), needed)
    )
    for prefix in prefixes:
        reaching = [span for span in spans[:prefix] if span[0] >= needed]
        assert weights[prefix] == sum(span[1] for span in reaching)
        assert not reaching or labels[prefix] == min(span[2] for span in reaching)


@property_settings
@given(
    free=st.lists(stays.map(sorted), max_size=4),
    wanted=st.lists(stays.map(sorted), max_size=9),
)
def test_best_fit_fills_only_free_ticks_and_leaves_no_stay_that_fits(free, wanted):
    spans = [(lo, False, hi, room) for room, (lo, hi) in enumerate(free)]
    spans += [(lo, True, hi, stay) for stay, (lo, hi) in enumerate(wanted)]
    free_ticks = [set(range(lo, hi + 1)) for lo, hi in free]
    waiting = {stay: set(range(lo, hi + 1)) for stay, (lo, hi) in enumerate(wanted)}
    for stay, room, *_ in _assign_best_fit(iter(sorted(spans))):
        assert waiting[stay] <= free_ticks[room]
        free_ticks[room] -= waiting.pop(stay)
    assert not any(needed <= room for needed in waiting.values() for room in free_ticks)
