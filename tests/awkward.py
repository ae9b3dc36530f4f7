"""Generators for small random tables with many nulls, ties, duplicates, boundary values and hot keys.

All names, numbers and corrupted lines are synthetic.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tallyvault.operators.masters import INDIVIDUAL_LABEL, SOURCES
from tallyvault.operators.survivorship import PHONE_TYPES
from tests.build import OPEN_END_DATE, parse_date, time, write_tables

EDGE_CASE_DATES = [
    parse_date(text)
    for text in (
        "2011-06-30 2019-12-31 2020-01-01 2020-02-29 2021-03-15 2022-12-31 2023-01-31 2023-02-01 2024-05-05 "
        "2024-12-31 2025-01-31 2025-02-01 2025-02-02"
    ).split()
]
EDGE_CASE_TIMESTAMPS = [
    time(text)
    for text in (
        "2024-03-10T02:30 2024-11-03T01:30 2024-12-12T00:00 2024-12-29T23:59:59 2025-01-01T00:00 2025-01-15T00:00 "
        "2025-01-16T00:00 2025-01-20T10:00"
    ).split()
]
PROCESSED_TIMESTAMPS = [
    time(text)
    for text in "2020-01-09T23:59:59 2020-01-10 2023-01-10 2025-01-01 2025-01-20T03:00".split()
]
STATUSES = ["opened"] * 4 + ["closed"] * 3 + ["blocked", "arrested", "reserved"]
STATUSES += ["aressted", "Closed", "", " ", "#$%^&", None]
PHONE_NUMBERS = ["+9990000000000"] * 5 + [
    "+999 (200) 000-0001",
    " +9992000000002 ",
    "200-0003",
    "",
    'ё\n"',
    "😀",
    "￮",
    None,
]
NAMES = [
    "Зорвант Лейн Микор",
    "зорвант  лейн микор ",
    "Zorvant Leyn",
    "Zorvan Leyn",
    "Артель «Тумо»",
    "A",
    " ",
]
EDGE_CASE_CELLS = [
    "",
    " ",
    "+1",
    "1.0",
    "١",
    "2147483648",
    "-0",
    "9" * 20,
    "yes",
    " T ",
    "FALSE",
    "2023-02-29",
    "2024-1-05",
]
EDGE_CASE_CELLS += ["0000-01-01", "0001-01-01", "2024-01-05\n"]
EDGE_CASE_CELLS += ["2024-01-05 24:00:00", "2024-01-05T10:00:00", "2024-03-10 02:30:00"]


def generate_edge_case_log(
    seed: int, min_rows: int = 250, orderly: bool = False
) -> list[tuple]:
    """Generate change log rows. Unless ``orderly``, some land before capture or have malformed operation codes."""
    choice = random.Random(seed).choice
    operations = [*"IIUUUUUDDu", None] + ([] if orderly else ["", "U1"])
    delays = [0, 1, 1, 1, 599, 600, 601, 90_000, 2_000_000] + (
        [] if orderly else [-700]
    )
    log_rows = []
    while len(log_rows) < min_rows:
        captured_at = choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=choice([0, 0, -0.000001, 0.25, 600, 1200, 1800.5, 86_400])
        )
        created_at = choice(
            [
                EDGE_CASE_TIMESTAMPS[1],
                EDGE_CASE_TIMESTAMPS[1],
                EDGE_CASE_TIMESTAMPS[0],
                time("2023-01-01T12:00:00.000100"),
                None,
            ]
        )
        row_image = (
            choice(STATUSES),
            created_at,
            choice([captured_at, created_at, None]),
        )
        change = (*row_image, choice(operations), choice([captured_at] * 12 + [None]))
        account_id = choice([7, 7, 7, 7, *range(-1, 12)])
        for _ in range(choice([1, 1, 2, 3])):
            log_rows.append(
                (
                    choice([account_id, account_id, choice(range(20))]),
                    *change,
                    captured_at + timedelta(seconds=choice(delays)),
                )
            )
    return log_rows + _build_quick_closure_rows()


def _build_quick_closure_rows() -> list[tuple]:
    """Build rows for an account with two creation dates, closed near both bounds of its first day, then reopened."""
    events = [("opened", "I", 0), ("opened", "U", 90_000)]
    events += [
        ("closed", "U", seconds)
        for seconds in (-0.000001, 0, 50_000, 86_400, 86_400.000001)
    ]
    return [
        (
            99,
            status,
            created_at,
            None,
            operation,
            captured_at,
            captured_at + timedelta(days=days_late),
        )
        for created_at, days_late in (
            (EDGE_CASE_TIMESTAMPS[0], 0),
            (EDGE_CASE_TIMESTAMPS[1], 40),
            (None, 0),
        )
        for status, operation, seconds in events
        for captured_at in [EDGE_CASE_TIMESTAMPS[3] + timedelta(seconds=seconds)]
    ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def make_period() -> tuple[date, date]:
        return choice(EDGE_CASE_DATES), choice([choice(EDGE_CASE_DATES), OPEN_END_DATE])

    def make_nullable_period() -> tuple[date | None, ...]:
        return tuple(choice([bound] * 12 + [None]) for bound in make_period())

    def make_audit_fields() -> tuple:
        return (
            choice(["etl", "clerk"]),
            rng.random() < 0.15,
            choice(PROCESSED_TIMESTAMPS),
        )

    def make_party_id() -> int:
        return choice([5] * 6 + list(range(30)))

    def make_account_num() -> str:
        well_formed = [
            f"40817017{serial:012d}" for serial in [0] * 12 + list(range(25))
        ]
        return choice([*well_formed, "4081701700", " 1", "1" * 20 + "\n"])

    def make_source() -> str | None:
        return choice([*SOURCES, *SOURCES, *["MDMP"] * 8, "mdmp", "KOLX", None])

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        return [
            row
            for row in (make_row() for _ in range(count))
            for _ in range(choice([1, 1, 1, 2]))
        ]

    def make_account() -> tuple:
        status = choice([1] * 6 + [2, 3, 4, 9])
        codes = (
            choice(["017", "023", "xxx"]),
            choice(["40817", "42301", "00000"]),
            status,
            choice(["01", "02"]),
        )
        return (
            make_account_num(),
            choice(["card", "loan"]),
            choice(EDGE_CASE_DATES),
            choice([None, choice(EDGE_CASE_DATES)]),
            *codes,
            *make_period(),
            *make_audit_fields(),
        )

    def make_contact() -> tuple:
        value = choice([choice(PHONE_NUMBERS), f"+99920000000{choice(range(60)):02d}"])
        quality_fields = choice([True, True, False, False, None]), choice(
            ["GOOD", "GOOD", "not_good", "BAD", None]
        )
        contact_type = choice([*PHONE_TYPES, *PHONE_TYPES, "Email", None])
        return (
            choice([make_party_id()] * 20 + [None]),
            *make_nullable_period(),
            contact_type,
            value,
            *quality_fields,
            make_source(),
            choice(PROCESSED_TIMESTAMPS),
        )

    row_factories = {
        "bank_account": make_account,
        "counterparty": lambda: (
            make_party_id(),
            choice(NAMES),
            choice([1, 1, 2, 3]),
            *make_period(),
            *make_audit_fields(),
            make_source(),
        ),
        "counterparty_x_account": lambda: (
            make_party_id(),
            make_account_num(),
            *make_period(),
            *make_audit_fields(),
        ),
    }

    def make_feed_line(line_id: int) -> tuple:
        table = choice(list(row_factories))
        cells = [
            "" if value is None else str(value) for value in row_factories[table]()
        ]
        for _ in range(choice([0, 1, 1, 2])):
            cells[rng.randrange(len(cells))] = choice(EDGE_CASE_CELLS)
        text = ";".join(cells)
        return (
            line_id,
            choice([table] * 20 + [table.upper()]),
            choice([text] * 15 + [text + ";", text[:20], "", None]),
        )

    log_rows = generate_edge_case_log(seed, orderly=seed % 2 == 1)
    labels = [INDIVIDUAL_LABEL, INDIVIDUAL_LABEL.upper(), "организация"]
    return write_tables(
        folder,
        account_data_changes=log_rows,
        account_data=[
            (choice([row[0], row[0], row[0] + 15, None]), *row[1:4])
            for row in rng.choices(log_rows, k=60)
        ],
        bank_account=generate_with_duplicates(make_account, 260),
        counterparty=generate_with_duplicates(row_factories["counterparty"], 140),
        counterparty_x_account=generate_with_duplicates(
            row_factories["counterparty_x_account"], 90
        ),
        counterparty_contact=generate_with_duplicates(make_contact, 500),
        counterparty_x_uniq_counterparty=generate_with_duplicates(
            lambda: (
                *(choice([make_party_id()] * 15 + [None]) for _ in range(2)),
                *make_nullable_period(),
            ),
            60,
        ),
        model_feed=[
            make_feed_line(line_id) for line_id in rng.sample(range(1000), 400)
        ],
        dict_currency=generate_with_duplicates(
            lambda: (
                choice(["017", "023"]),
                choice("ABC"),
                "n",
                "c",
                *make_period(),
                *make_audit_fields(),
            ),
            8,
        ),
        dict_balance_account=generate_with_duplicates(
            lambda: (
                choice(["408", "423"]),
                choice(["40817", "42301"]),
                "A",
                choice("xyz"),
                *make_period(),
                *make_audit_fields(),
            ),
            8,
        ),
        dict_bank_branch=generate_with_duplicates(
            lambda: (
                choice(["01", "02"]),
                choice(NAMES),
                choice(PHONE_NUMBERS),
                choice(PHONE_NUMBERS),
                *make_period(),
                *make_audit_fields(),
            ),
            12,
        ),
        dict_counterparty_type=[(1, INDIVIDUAL_LABEL, "MDMP", *make_audit_fields())]
        + generate_with_duplicates(
            lambda: (
                choice([1, 2, 3]),
                choice(labels),
                make_source(),
                *make_audit_fields(),
            ),
            12,
        ),
    )
