import datetime
import decimal
import tempfile

from spendlens.sources.csv_io import read_csv, read_csv_inferred, write_csv


def test_round_trip(spark):
    # Made-up text exercising CSV quoting: commas, quotes, newlines, padding, trailing backslashes.
    rows = [
        (1, 'a,b "q" \nline2\\', decimal.Decimal("1.50"), datetime.date(2021, 3, 4), datetime.datetime(2021, 3, 4, 5, 6, 7, 123456)),
        (2, "", None, None, None),
        (3, None, decimal.Decimal("-0.01"), datetime.date(9999, 12, 31), None),
        (4, "  pad  ", decimal.Decimal("0"), None, None),
        (5, "end\\", None, None, None),
        (6, '""', None, None, None),
        (7, "\0", None, None, None),
        (8, "\0\0", None, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, t string, m decimal(20,2), d date, ts timestamp")
    path = tempfile.mkdtemp(prefix="spendlens-csv-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["id"] in ("int", "bigint")
