"""Tests for loading reference tables from spreadsheet exports and replaying quarantined rows. Data is synthetic."""

import pytest

from tallyvault.functions.parsing import parse_timestamp
from tallyvault.operators.quality import ConstraintViolation
from tallyvault.plans import model_loads
from tallyvault.plans.defaults import LOAD_USER, RUN_TIME
from tallyvault.plans.model_loads_sql import RETRIED_LINES_SQL
from tallyvault.sources import schemas
from tests.build import OPEN_END_DATE, parse_date, create_dataframe, time, write_tables
from tests.compare import assert_matches_sql, assert_same_rows

BRANCH_HEADER = "bank_cd;bank_name;bank_address;bank_phone"


@pytest.mark.parametrize("encoding", ["windows-1251", "utf-8-sig"])
def test_loads_custom_csv_dialect_with_crlf_or_lf_line_endings(
    spark, tmp_path, target, encoding
):
    records = [
        BRANCH_HEADER.replace(";", ","),
        '007,Отделение №1,"a\r\nb\nc",',
        '008,"x,""y""",,""',
        '009,z, w ,"end\r"',
    ]
    (tmp_path / "exports").mkdir()
    for filename, line_ending in {"dos.csv": "\r\n", "unix.csv": "\n"}.items():
        (tmp_path / "exports" / filename).write_bytes(
            line_ending.join([*records, ""]).encode(encoding)
        )
    export_paths = {"dict_bank_branch": str(tmp_path / "exports")}
    loaded_df = model_loads.load_dictionaries(
        spark, export_paths, target, separator=",", encoding=encoding
    )
    expected = [
        ("007", "Отделение №1", "a\r\nb\nc", None),
        ("008", 'x,"y"', None, ""),
        ("009", "z", " w ", "end\r"),
    ]
    assert_same_rows(
        loaded_df.select("code", "label", "detail_1", "detail_2"), expected * 2
    )


def test_each_load_overwrites_party_types(spark, tmp_path, target):
    (tmp_path / "types.csv").write_bytes(
        b"counterparty_type_cd;counterparty_type_desc;src_cd\r\n1;a;\r\n1;b;MDMP\r\n"
    )
    for _ in range(2):
        loaded_df = model_loads.load_dictionary(
            spark, "dict_counterparty_type", str(tmp_path / "types.csv"), target
        )
    assert_same_rows(
        loaded_df,
        [
            (1, *attributes, LOAD_USER, False, RUN_TIME)
            for attributes in [("a", None), ("b", "MDMP")]
        ],
    )


def test_refresh_versions_inserted_updated_and_deleted_codes(spark, tmp_path, target):
    def refresh(year, *records):
        (tmp_path / "export.csv").write_text(
            "\n".join([BRANCH_HEADER, *(f"{record};;" for record in records)])
        )
        path = str(tmp_path / "export.csv")
        load_time = time(f"{year}-01-01T12:00")
        return model_loads.refresh_dictionary(
            spark, "dict_bank_branch", path, target, load_time
        )

    refresh(2020, "1;same", "2;old", "3;gone")
    refresh(2021, "1;same", "2;mistake")
    refresh(2021, "1;same", "2;new")
    history_df = refresh(2022, "1;same", "2;new", "3;gone")
    start_2020, start_2021, start_2022 = (
        parse_date(f"{year}-01-01") for year in (2020, 2021, 2022)
    )
    assert_same_rows(
        history_df.select(
            "bank_name", "effective_from_date", "effective_to_date", "deleted_flg"
        ),
        [
            ("same", start_2020, OPEN_END_DATE, False),
            ("old", start_2020, start_2021, False),
            ("new", start_2021, OPEN_END_DATE, False),
            ("gone", start_2020, start_2021, False),
            ("gone", start_2021, start_2022, True),
            ("gone", start_2022, OPEN_END_DATE, False),
        ],
    )
    assert_same_rows(refresh(2022, "1;same", "2;new", "3;gone"), history_df)
    with pytest.raises(ConstraintViolation, match="null or repeated"):
        refresh(2023, "1;same", "1;other")
    with pytest.raises(ConstraintViolation, match="later than"):
        refresh(2019, "1;same")


def test_parses_only_complete_and_valid_timestamps(spark):
    # The first timestamp falls in the session time zone's daylight saving gap.
    inputs = [
        "2024/03/10 02:30:00",
        "2025/02/30 00:00:00",
        "2025/01/01 24:00:00",
        "0000/01/01 00:00:00",
        "2025/01/01",
    ]
    parsed_df = create_dataframe(
        spark, zip([*inputs, "2025/01/01 00:00:00x", None]), "text string"
    ).select(parse_timestamp("text"))
    assert_same_rows(parsed_df, [(time("2024-03-10T02:30"),), *[(None,)] * 6])


def test_replay_loads_parseable_rows_once_and_keeps_invalid_rows_quarantined(
    spark, tmp_path, target
):
    dates = [
        "2024-01-05",
        "05.01.2024",
        "2024/01/05",
        "2024-1-5",
        "5.1.2024",
        "31.02.2024",
        "20240105",
        "２024-1-5",
    ]
    lines = [
        (
            line_id,
            "counterparty_x_account",
            f"7;408;{date_text};31.12.2999;etl;f;{date_text} 23:59:59",
        )
        for line_id, date_text in enumerate(dates)
    ]
    source = write_tables(tmp_path, model_feed=lines)
    model = model_loads.ModelTables(spark, target)
    for _ in range(2):
        assert_matches_sql(
            model_loads.feed_quarantine_replay(spark, source, target),
            RETRIED_LINES_SQL,
            source,
        )
    expected_link = (
        7,
        "408",
        parse_date("2024-01-05"),
        OPEN_END_DATE,
        "etl",
        False,
        time("2024-01-05T23:59:59"),
    )
    assert_same_rows(
        model.read(model.tables["counterparty_x_account"]), [expected_link] * 4
    )
    assert_same_rows(
        model.read(model.quarantine).select(schemas.MODEL_FEED.names), lines[4:]
    )
