"""Dates are read the same way at fixed places and by pattern."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from saldo.functions.dates import parse_dmy


@pytest.mark.parametrize("sep", ["-", "."])
def test_only_whole_calendar_dates_are_read(spark, sep):
    # Damaged texts are made up for the test.
    good = {"18-01-2018": date(2018, 1, 18), "1-1-2018": date(2018, 1, 1), "29-02-2020": date(2020, 2, 29)}
    bad = ["1 -01-2018", "1T-01-2018", " 1-01-2018", "18-1 -2018", "18-01-+201", "18-01- 201", "29-02-2018", "18/01/2018", "18-01-2018 ", "", None]
    texts = [t and t.replace("-", sep) for t in [*good, *bad]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_dmy(F.col("t"), sep)).collect()]
    assert got == [*good.values(), *[None] * len(bad)]
