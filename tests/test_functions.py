import datetime
import decimal

from pyspark.sql import functions as F

from spendlens.functions.fiscal import fiscal_year, growth_pct
from spendlens.functions.parse import parse_date, parse_integer, parse_money, parse_timestamp
from spendlens.functions.text import NA_TOKENS, TEXT_SENTINELS, normalize_name, trim_and_nullify, trim_unicode


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr("s")).collect()]


def test_normalize_name(spark):
    got = _one_col(spark, [" Action Date ", "A  B", "award_id_piid", "Award ID PIID"], normalize_name)
    assert got == ["action_date", "a__b", "award_id_piid", "award_id_piid"]


def test_trim_unicode(spark):
    values = ["\tx", "x\n", " x　", "  ", None, "a\nb", " x "]
    assert _one_col(spark, values, trim_unicode) == ["x", "x", "x", "", None, "a\nb", "x"]


def test_text_sentinels(spark):
    values = [" nan ", "None", "", "NONE", "N/A", "NaN"]
    got = _one_col(spark, values, lambda c: trim_and_nullify(c, TEXT_SENTINELS))
    assert got == [None, None, None, "NONE", "N/A", "NaN"]


def test_na_tokens(spark):
    values = [" N/A ", "NULL", "NONE", "unknown", "many", "-1.#IND", "<NA>", "#N/A N/A"]
    got = _one_col(spark, values, lambda c: trim_and_nullify(c, NA_TOKENS))
    assert got == [None, None, "NONE", "unknown", "many", None, None, None]
    assert len(NA_TOKENS) == 19


def test_money(spark):
    values = [" 2 ", "1e3", "1.005", "-1.005", "1,000", "$5", "1d", "inf", "1e30", "NaN", "5.", "+7.5"]
    got = [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
           .orderBy("i").select(trim_unicode("s").alias("t")).select(parse_money("t")).collect()]
    d = decimal.Decimal
    assert got == [d("2.00"), d("1000.00"), d("1.01"), d("-1.01"), None, None, None, None, None, None, d("5.00"), d("7.50")]


def test_money_limit(spark):
    got = _one_col(spark, ["999999999999999999.99", "1000000000000000000", "-999999999999999999.995"], parse_money)
    assert got == [decimal.Decimal("999999999999999999.99"), None, None]


def test_integer(spark):
    got = _one_col(spark, ["2021.0", "2.5", "many", "3", "1e-30", "2.021e3", "99999999999"], parse_integer)
    assert got == [2021, None, None, 3, None, 2021, None]


def test_dates(spark):
    values = ["2021-03-04", "3/4/2021", "9999-12-31", "2021-02-30", "2021-03-04 junk", "12:30:00",
              "2021-03-04 00:00:00", "2024-02-29", "2023-02-29", "12/31/2020", "13/1/2021", "2021-3-4"]
    d = datetime.date
    expected = [d(2021, 3, 4), d(2021, 3, 4), d(9999, 12, 31), None, None, None,
                d(2021, 3, 4), d(2024, 2, 29), None, d(2020, 12, 31), None, None]
    assert _one_col(spark, values, parse_date) == expected


def test_timestamps(spark):
    values = ["2021-03-04 05:06:07+02", "2021-03-04 05:06:07", "2021-03-04 05:06:07.5",
              "2021-03-04 05:06:07.123456+00", "2021-03-04 05:06:07+05:30", "2021-03-04", "2021-03-04 24:00:00"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(F.date_format(parse_timestamp("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == ["2021-03-04 03:06:07.000000", "2021-03-04 05:06:07.000000", "2021-03-04 05:06:07.500000",
                   "2021-03-04 05:06:07.123456", "2021-03-03 23:36:07.000000", None, None]


def test_fiscal_year_and_growth(spark):
    df = spark.createDataFrame(
        [(datetime.date(2020, 10, 1), 100, 110), (datetime.date(2021, 9, 30), 0, 5), (None, -5, 5)],
        "d date, a int, b int",
    )
    rows = df.select(fiscal_year("d").alias("fy"), growth_pct(F.col("a"), F.col("b")).alias("g")).collect()
    assert [r.fy for r in rows] == [2021, 2021, None]
    assert rows[0].g == 10.0 and rows[1].g is None and rows[2].g is None


def test_whole_numbers_are_judged_by_their_digits(spark):
    texts = {"2021.0": 2021, "20210e-1": 2021, "1.5e1": 15, "0e-400": 0, "1e-400": None, "2021.0000000000000000001": None, "1e99999999999": None, "-3.": -3}
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    assert {r.n: r.v for r in df.select("n", parse_integer("n").alias("v")).collect()} == texts
