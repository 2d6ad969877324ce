"""Tests for column expressions on valid, edge-case and synthetic malformed inputs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import create_dataframe, collect_rows
from tillstar.functions import numbers, retail, times
from tillstar.functions.dates import parse_date
from tillstar.functions.free_form_dates import parse_free_form_date
from tillstar.functions.phones import valid_phone

MARCH_4 = date(1999, 3, 4)


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input (a scalar or tuple matching the schema) to an expression's result."""

    def evaluate_expression(column_fn, inputs, schema="text string"):
        inputs = list(inputs)
        df = create_dataframe(
            spark,
            [value if isinstance(value, tuple) else (value,) for value in inputs],
            schema,
        )
        results = collect_rows(df.select(column_fn(*map(F.col, df.columns))))
        return {value: result for value, (result,) in zip(inputs, results, strict=True)}

    return evaluate_expression


def test_parse_date_supports_all_default_formats(evaluate):
    inputs = [
        *(
            "1999-03-04",
            "1999-3-4",
            "1999/3/4",
            "1999 March 04",
            "mar 1999 4",
            "4 MARCH 1999",
            "March 4, 1999",
        ),
        *("03/04/1999", "19990304", "1999-3-4 9:41:07", "  1999-03-04 "),
    ]
    assert evaluate(parse_date, inputs) == dict.fromkeys(inputs, MARCH_4)


def test_parse_date_prefers_month_first_and_falls_back_to_day_first(evaluate):
    expected = {
        "4/3/1999": date(1999, 4, 3),
        "25/3/1999": date(1999, 3, 25),
        "2/30/1999": None,
    }
    assert evaluate(parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(evaluate):
    inputs = [
        *(
            None,
            "",
            "QX7ZK2LM9P",
            "March 1999",
            "1999",
            "2001-02-30",
            "0000-01-01",
            "1999-03-04x",
        ),
        *(
            "1999-03-04\n",
            "4  March 1999",
            "4 Marc 1999",
            "1999-3-4 24:00:00",
            "99-3-4",
            "1999-003-04",
        ),
    ]
    assert evaluate(parse_date, inputs) == dict.fromkeys(inputs)


def test_parse_date_accepts_day_skipped_by_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert evaluate(parse_date, ["30 Dec 2011"]) == {"30 Dec 2011": date(2011, 12, 30)}


def test_date_formats_are_configurable(evaluate):
    expected = {"4.3.1999": MARCH_4, "March 1999": date(1999, 3, 1), "1999-03-04": None}
    assert (
        evaluate(lambda col: parse_date(col, ["d.M.yyyy", "MMMM yyyy"]), expected)
        == expected
    )
    with pytest.raises(ValueError, match="Unknown field 'yy'"):
        parse_date(F.col("text"), ["d.M.yy"])


def test_parse_free_form_date(evaluate):
    inputs = [
        *(
            "Thursday, March 4th, 1999",
            "the 4th of March 1999",
            "Thu, 04 Mar 1999 09:41:07 +0100",
            "04-Mar-99",
        ),
        *(
            "1999-03-04T09:41:07.123Z",
            "1999-03-04T23:41:07-05:00",
            "19990304T094107",
            "19990304094107",
        ),
        *(
            "Mar. 4 '99",
            "4.3.1999",
            "04.03.99",
            "1999.03.04",
            "3-4-1999",
            "3/4/99",
            "04MAR1999",
            "1999-03-04x",
        ),
        *(
            "Donnerstag, den 4. März 1999",
            "on March 4, 1999 at 9 p.m.",
            "Thu Mar  4 09:41:07 UTC 1999",
            "99-03-04",
        ),
    ]
    assert evaluate(parse_free_form_date, inputs) == dict.fromkeys(inputs, MARCH_4)


def test_parse_free_form_date_infers_day_and_century_and_rejects_invalid_input(
    evaluate,
):
    common_cases = {
        "1 Sept 30": date(2030, 9, 1),
        "1 Sept 31": date(1931, 9, 1),
        "4/3/1999": date(1999, 4, 3),
    }
    common_cases |= dict.fromkeys(
        [
            None,
            "",
            "unknown",
            "QX7ZK2LM9P",
            "3K4M1999XZ",
            "30th February 2001",
            "31/31/2010",
        ]
    )
    expected = common_cases | dict.fromkeys(
        ["October 2011", "2011-10"], date(2011, 10, 1)
    )
    assert evaluate(parse_free_form_date, expected) == expected
    require_day_results = evaluate(
        lambda col: parse_free_form_date(col, require_day=True), expected
    )
    assert require_day_results == dict.fromkeys(expected) | common_cases


def test_parse_weight(evaluate):
    expected = {
        **dict.fromkeys(["1.6kg", "1.6 kg", "1600g"], 1.6),
        **dict.fromkeys(["12 x 100g", "2 x 3 x 0.2kg", "12  x  100 g"], 1.2),
        **{"500ml": 0.5, "16oz": 0.4536, "80g .": 0.08, "1 x " * 5000 + "1g": 0.001},
        **dict.fromkeys(
            [
                None,
                "",
                "kg",
                "12x100g",
                "5KG",
                "5mg",
                "2lb",
                "100",
                "1dg",
                "1e3g",
                "1kg ",
                "1g . .",
            ]
        ),
    }
    assert evaluate(numbers.parse_weight, expected) == pytest.approx(expected)


def test_parse_price(evaluate):
    expected = {
        "£9.99": Decimal("9.99"),
        " 9.995 ": Decimal("10.00"),
        "-£.005": Decimal("-0.01"),
    }
    expected |= dict.fromkeys([None, "£1,299.00", "£", "1e2", "£9999999999.995"])
    assert evaluate(numbers.parse_price, expected) == expected


def test_parse_card_number_preserves_all_digits(evaluate):
    expected = {
        "???8000000000000001": "8000000000000001",
        "9" * 19: "9" * 19,
        " 0123 ": "0123",
    }
    expected |= dict.fromkeys([None, "???", "9" * 20, "80-00", "12\n"])
    assert evaluate(numbers.parse_card_number, expected) == expected


def test_parse_staff_count(evaluate):
    expected = dict.fromkeys(["J78", "7n8", " 78"], 78) | dict.fromkeys(
        [None, "abc", "7-8", "-7", "1" * 10]
    )
    assert evaluate(numbers.parse_staff_count, expected) == expected


def test_strict_parse_number_raises_on_invalid_input_but_allows_null(spark):
    strict_expr = numbers.parse_number(F.col("text"), "double", strict=True)
    assert collect_rows(
        create_dataframe(spark, [("1.5",), (None,)], "text string").select(strict_expr)
    ) == [(1.5,), (None,)]
    with pytest.raises(PySparkException, match="Not a number: 1,5"):
        create_dataframe(spark, [("1,5",)], "text string").select(strict_expr).collect()


def test_divide_money_rounds_once_half_away_from_zero(evaluate):
    cases = [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("0.01", -2, "-0.01"),
        ("49999.99", 10**7, "0.00"),
    ]
    expected = {
        (Decimal(amount), divisor): Decimal(result) for amount, divisor, result in cases
    } | {(Decimal(1), 0): None}
    assert (
        evaluate(numbers.divide_money, expected, "amount decimal(38,2), divisor bigint")
        == expected
    )


def test_only_gb_phone_numbers_are_validated(evaluate):
    valid = [
        "020 7946 0123",
        "+44(0)20 7946 0123",
        "(01632) 960123",
        "011 44 20 7946 0123 ext.123",
        "07700-900123",
    ]
    invalid = [
        "12345",
        "+49 30 123456",
        "020 7946 0123 x12",
        " 020 7946 0123",
        "020 7946 0123\n",
    ]
    expected = {(phone, "GB"): phone for phone in valid} | {
        (phone, "GB"): None for phone in invalid
    }
    expected |= {("12345", "DE"): "12345", ("12345", None): "12345"}
    assert evaluate(valid_phone, expected, "phone string, country string") == expected


def test_timestamps_from_parts(evaluate):
    expected = {
        ("2021", "03", "14", "2:30:0"): datetime(2021, 3, 14, 2, 30),
        ("0001", "1", "1", "00:00:00"): datetime(1, 1, 1),
        ("2021", "2", "29", "00:00:00"): None,
        ("2021", "1", "1", "24:00:00"): None,
        ("2021", "1", "1", "12:00"): None,
        ("21", "1", "1", "12:00:00"): None,
        ("2021", None, "1", "12:00:00"): None,
    }
    assert (
        evaluate(
            times.timestamp_from_parts,
            expected,
            "y string, m string, d string, t string",
        )
        == expected
    )


def test_time_functions_ignore_daylight_saving(evaluate):
    midnight = datetime(2021, 3, 14)
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    schema = "earlier timestamp_ntz, later timestamp_ntz"
    assert evaluate(times.seconds_between, [(midnight, dst_gap_time)], schema) == {
        (midnight, dst_gap_time): 9000
    }
    assert evaluate(times.hour_start, [dst_gap_time], "time timestamp_ntz") == {
        dst_gap_time: datetime(2021, 3, 14, 2)
    }


def test_duration_formatting(evaluate):
    template = '"hours": 25, "minutes": 1 , "seconds": 1 , "milliseconds": {}'
    micros = 90_061_050_000
    assert evaluate(times.duration_text, [micros, None], "micros bigint") == {
        micros: template.format(50),
        None: None,
    }
    raw_fraction_results = evaluate(
        lambda col: times.duration_text(col, raw_fraction=True),
        [micros],
        "micros bigint",
    )
    assert raw_fraction_results == {micros: template.format(5)}


def test_weight_class_lower_bounds_are_inclusive(evaluate):
    expected = {
        0.5: "small",
        0.9999999999999999: "medium",
        10.0: "large",
        24.99: "large",
        25.0: "freight",
        None: None,
    }
    assert evaluate(retail.weight_class, expected, "weight double") == expected
    with pytest.raises(ValueError, match="one more label"):
        retail.weight_class(F.col("weight"), bounds=[1])


def test_sales_channel_and_availability_flag(evaluate):
    channels = {"Web Portal": "Web", "web portal": "Offline", None: "Offline"}
    assert evaluate(retail.sales_channel, channels) == channels
    flags = {"available": True, "withdrawn": False, "Available": None}
    assert evaluate(retail.availability_flag, flags) == flags


def test_cards_are_valid_through_end_of_expiry_month(evaluate):
    expected = {
        "02/24": date(2024, 2, 29),
        "12/99": date(2099, 12, 31),
        "13/24": None,
        "2/24": None,
    }
    assert evaluate(retail.last_valid_day, expected) == expected


def test_great_circle_distance(evaluate):
    expected = {
        (0.0, 0.0, 0.0, 180.0): 20015.087,
        (51.5, 0.0, 51.5, 0.0): 0,
        (0.0, 0.0, None, 0.0): None,
    }
    distances = evaluate(
        retail.great_circle_km, expected, "a double, b double, c double, d double"
    )
    assert distances == pytest.approx(expected)
