"""Tests for price, label, color and export parsing against hand-computed results. Malformed inputs are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from lotwatch.functions.colors import repaired_color
from lotwatch.functions.prices import format_price
from lotwatch.functions.text import loose_name
from lotwatch.operators import cleaning
from lotwatch.sources.tables import HISTORY_ROWS, ITEM_EXPORT
from tests.market import make_dataframe, collect_records


def apply_operator(
    spark, operator, input_column, inputs, *output_columns, table=HISTORY_ROWS
):
    """Apply ``operator`` and return a mapping from each input string to its output column values."""
    rows = collect_records(
        operator(
            make_dataframe(
                spark,
                table,
                [{"item_url": "a", "name": "b", input_column: text} for text in inputs],
            )
        )
    )
    results = [tuple(row[column] for column in output_columns) for row in rows]
    return dict(
        zip(
            inputs,
            results if len(output_columns) > 1 else [value for (value,) in results],
            strict=True,
        )
    )


def evaluate_expression(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)})).select(
        function(col("value")).alias("value")
    )
    return dict(zip(inputs, (row["value"] for row in collect_records(df)), strict=True))


def test_lenient_price_parsing(spark):
    expected = {
        "12 000 ₽": 12000,
        "1&nbsp;234,50 ₽": 1234.5,
        "1\xa0234,50 ₽": 1234.5,
        ",5": 0.5,
        "5.": 5,
        "-5": 5,
        "1e3": 13,
        "470 руб.": 470,
        "0": 0,
        "470,50 руб.": None,
        "1.234,50": None,
        "٣": None,
        ".": None,
        "": None,
        None: None,
        "9" * 400: None,
        "x" * 50_000 + "7": 7,
    }
    assert (
        apply_operator(
            spark, cleaning.normalize_prices, "price_text", expected, "price"
        )
        == expected
    )


def test_unparseable_price_is_flagged_and_falls_back_to_zero(spark):
    expected = {"—": (False, 0), "0": (True, 0), "7": (True, 7)}
    assert (
        apply_operator(
            spark,
            cleaning.normalize_prices,
            "price_text",
            expected,
            "price_ok",
            "fallback_price",
        )
        == expected
    )


def test_strict_price_parsing(spark):
    expected = {
        "12 000 ₽": 12000,
        "1&nbsp;234,50 ₽": Decimal("1234.5"),
        "\t500\xa0₽\n": 500,
        "-5": -5,
        "+5.": 5,
        ",5": Decimal("0.5"),
        "1e3": 1000,
        "0.00000000005": Decimal("1e-10"),
        "-0.00000000005": Decimal("-1e-10"),
        "0.00000000004999": 0,
        "1e-999999999": 0,
        "0e999999999999": 0,
        "0" * 60 + "7": 7,
        "1" + "0" * 60 + "e-59": 10,
        "9" * 28: int("9" * 28),
        "9" * 28 + ".99999999995": None,
        "1e28": None,
        "1e2147483647": None,
        "1\xa0234,50 ₽": None,
        "&nb₽sp;5": None,
        "470 руб.": None,
        "1.234,50": None,
        "5d": None,
        "NaN": None,
        "1e": None,
        "": None,
        None: None,
    }
    assert (
        apply_operator(
            spark, cleaning.normalize_prices_strict, "price_text", expected, "price"
        )
        == expected
    )


def test_decodes_deal_labels(spark):
    text = "05.03.2025, 14:07:09"
    deal_ts = datetime(2025, 3, 5, 14, 7, 9, tzinfo=UTC)
    expected = {
        text: (deal_ts, 1, 1, "ok"),
        f"{text} x25": (deal_ts, 25, 1, "ok"),
        f"{text}+7": (deal_ts, 1, 7, "ok"),
        f"{text} x5 +3": (deal_ts, 5, 1, "ok"),
        f"{text}\xa0\nx5": (deal_ts, 5, 1, "ok"),
        f"{text} x0": (deal_ts, 0, 1, "ok"),
        f"{text} x0000000000000003": (deal_ts, 3, 1, "ok"),
        f"{text} x2147483647": (deal_ts, 2147483647, 1, "ok"),
        f"{text} X5": (deal_ts, 1, 1, "ok"),
        f"{text} х5": (deal_ts, 1, 1, "ok"),
        f"{text} и {text} x5": (deal_ts, 1, 1, "ok"),
        f"{'слово ' * 20_000}{text} +2": (deal_ts, 1, 2, "ok"),
        f"{text} x2147483648": (deal_ts, None, 1, "bad_number"),
        f"{text} +99999999999999999999": (deal_ts, 1, None, "bad_number"),
        "01.01.0001, 00:00:00": (datetime(1, 1, 1, tzinfo=UTC), 1, 1, "ok"),
        "09.03.2025, 02:30:00": (datetime(2025, 3, 9, 2, 30, tzinfo=UTC), 1, 1, "ok"),
        f"31.02.2025, 10:00:00 x5 {text}": (None, 1, 1, "bad_date"),
        "05.03.2025, 24:00:00": (None, 1, 1, "bad_date"),
        "05.03.2025, 23:59:60": (None, 1, 1, "bad_date"),
        "01.01.0000, 00:00:00 x99999999999": (None, 1, 1, "bad_date"),
        "05.03.2025,\xa014:07:09": (None, 1, 1, "no_match"),
        "вчера": (None, 1, 1, "no_match"),
        None: (None, 1, 1, "no_match"),
    }
    columns = ("deal_ts", "quantity", "enchant_level", "label_status")
    assert (
        apply_operator(
            spark, cleaning.decode_deal_labels, "label_text", expected, *columns
        )
        == expected
    )


def test_unparseable_labels_fall_back_to_placeholder_timestamps(spark):
    expected = {
        "вчера": datetime(2025, 1, 1, tzinfo=UTC),
        "31.02.2025, 10:00:00": datetime(1970, 1, 1, tzinfo=UTC),
    }
    assert (
        apply_operator(
            spark, cleaning.decode_deal_labels, "label_text", expected, "fallback_ts"
        )
        == expected
    )


def test_converts_label_timestamps_from_page_timezone_to_utc(spark):
    history_df = make_dataframe(
        spark, HISTORY_ROWS, [{"label_text": "05.03.2025, 01:00:00"}]
    )
    decoded_df = cleaning.decode_deal_labels(history_df, "Europe/Moscow")
    assert collect_records(decoded_df)[0]["deal_ts"] == datetime(
        2025, 3, 4, 22, tzinfo=UTC
    )


def test_decodes_plain_labels(spark):
    text = "05.03.2025, 14:07:09"
    invalid_result = (False, None, None, None)
    expected = {
        f"\xa0{text}\n": (True, 1, 0, "#EEEEEE"),
        f"{text} x5": invalid_result,
        f"в {text}": invalid_result,
        "5.03.2025, 14:07:09": invalid_result,
        "30.02.2025, 14:07:09": invalid_result,
        None: invalid_result,
    }
    columns = ("valid", "quantity", "enchant_level", "row_color")
    assert (
        apply_operator(
            spark, cleaning.decode_plain_deals, "label_text", expected, *columns
        )
        == expected
    )


def test_extracts_row_colors(spark):
    expected = {
        "color: red; top: 0;": ("red top: 0", "red"),
        "background-color: black; color: red;": ("background-black red", "black"),
        "\xa0COLOR: Red\u3000": ("COLOR: Red", "Red"),
        "a:b:c": ("a:b:c", "b"),
        "inherit; color: red": ("inherit red", None),
        "color:": ("color:", ""),
        None: ("", None),
    }
    assert (
        apply_operator(
            spark,
            cleaning.extract_row_colors,
            "style",
            expected,
            "row_color",
            "first_color",
        )
        == expected
    )


def test_color_repair(spark):
    expected = {
        "color: red;": "red",
        "color:red;": "color:red",
        "COLOR: red;": "COLOR: red",
        "color: red ; ": "red ",
        "color: red;\t": "red\t",
        " color: red;": " color: red;",
    }
    assert evaluate_expression(spark, repaired_color, expected) == expected


def test_price_format(spark):
    expected = {
        0.0: "0.00 ₽",
        1.005: "1.01 ₽",
        1.0049996: "1.01 ₽",
        1.004999: "1.00 ₽",
        999.999: "1 000.00 ₽",
        1234567.891: "1 234 567.89 ₽",
        -123456.0: "-123 456.00 ₽",
        -0.001: "0.00 ₽",
        1e36: "1" + " 000" * 12 + ".00 ₽",
        None: None,
    }
    assert evaluate_expression(spark, format_price, expected) == expected


def test_name_normalization(spark):
    expected = {" Е\u0308МКИЙ\xa0\t фильтр ": "ёмкий фильтр", "TITLE": "title", "": ""}
    assert evaluate_expression(spark, loose_name, expected) == expected


def test_parses_exported_liquidity(spark):
    expected = {
        " 2.5e1 ": (25, False, "ok"),
        "0001-01-01 00:00:00": (None, True, "ok"),
        "  ": (None, True, "ok"),
        "Infinity": (None, False, "bad_liquidity"),
        "-1e999": (None, False, "bad_liquidity"),
        "5\n": (None, False, "bad_liquidity"),
    }
    columns = ("liquidity", "unmeasured", "status")
    assert (
        apply_operator(
            spark,
            cleaning.parse_item_export,
            "liquidity",
            expected,
            *columns,
            table=ITEM_EXPORT,
        )
        == expected
    )


def test_parses_exported_timestamps(spark):
    expected = {
        "2025-03-30 21:56:00.1840909": (
            datetime(2025, 3, 30, 21, 56, 0, 184090, UTC),
            "ok",
        ),
        "2025-03-30 21:56:00.5": (datetime(2025, 3, 30, 21, 56, 0, 500000, UTC), "ok"),
        "0001-01-01 00:00:00": (None, "ok"),
        "2025-03-30 21:56:00.12345678": (None, "bad_time"),
        "2025-03-30T21:56:00": (None, "bad_time"),
        "2025-02-29 00:00:00": (None, "bad_time"),
    }
    columns = ("last_updated", "status")
    actual = apply_operator(
        spark,
        cleaning.parse_item_export,
        "last_updated",
        expected,
        *columns,
        table=ITEM_EXPORT,
    )
    assert actual == expected
