"""Tests that compare date interval operations with a day-by-day reference implementation."""

import random
from datetime import date, timedelta
from itertools import groupby

from tallyvault.operators import periods
from tests.build import create_dataframe
from tests.compare import assert_same_rows

SCHEMA = "key int, start_date date, end_date date, value int"
DAYS = [date(1969, 10, 1) + timedelta(days=offset) for offset in range(400)]


def generate_random_periods(seed):
    """Generate random periods, including empty and inverted ones, with key 0 as a hot key."""
    rng = random.Random(seed)
    rows = []
    for key in [0] * 2 * periods.HOT_KEY_PERIOD_THRESHOLD + [1, 2, 3] * 8:
        start = rng.choice(DAYS[5:300])
        duration = timedelta(days=rng.choice([-2, 0, 1, 1, 2, 3, 5, 40]))
        rows.append((key, start, start + duration, rng.randrange(30)))
    return rows


def get_values_as_of(rows, key, day):
    return [
        value
        for row_key, start, end, value in rows
        if row_key == key and start <= day < end
    ]


def runs(get_state):
    for key in range(4):
        for state, days in groupby(DAYS, lambda day, key=key: get_state(key, day)):
            days = list(days)
            if state is not None:
                yield key, days[0], days[-1] + timedelta(days=1), state


def test_best_covering_period(spark):
    rows = generate_random_periods(1) + [(0, date.min, date.max, 99)]
    lookups = [(key, day) for key in range(5) for day in (*DAYS, date.min, date.max)]
    lookups_df = create_dataframe(spark, lookups * 2, "key int, day date")
    result_df = periods.find_best_covering_value(
        lookups_df, create_dataframe(spark, rows, SCHEMA), ["key"], "min"
    )
    assert_same_rows(
        result_df,
        [
            (key, day, min(get_values_as_of(rows, key, day), default=None))
            for key, day in lookups
        ],
    )


def test_timeline_resumes_lower_priority_period_after_overlap(spark):
    rows = generate_random_periods(2)
    expected = runs(
        lambda key, day: max(get_values_as_of(rows, key, day), default=0) % 3 or None
    )
    assert_same_rows(
        periods.build_timeline(
            create_dataframe(spark, rows, SCHEMA), ["key"], "nullif(value % 3, 0)"
        ),
        list(expected),
    )


def test_subtract_periods(spark):
    base_periods = generate_random_periods(3)
    excluded_periods = generate_random_periods(4)[100:]
    expected = runs(
        lambda key, day: bool(get_values_as_of(base_periods, key, day))
        and not get_values_as_of(excluded_periods, key, day)
        or None
    )
    remaining_df = periods.subtract_periods(
        create_dataframe(spark, base_periods, SCHEMA),
        create_dataframe(spark, excluded_periods, SCHEMA),
        ["key"],
    )
    assert_same_rows(remaining_df, [period[:3] for period in expected])
