"""Point-in-time exchange rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import rate_or_one
from saldo.operators.versions import version_days_open


def rate_versions_by_day(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    """(on_date, currency_rk, data_actual_date, reduced_cource) for every version valid that day.

    A rate version is valid on d when data_actual_date <= d and its end is NULL
    or >= d.  The table is bounded by currencies x days, not by data volume.
    """
    return version_days_open(rates, "data_actual_date", "data_actual_end_date", lo, hi, ["currency_rk"]).select(
        "on_date", "currency_rk", "data_actual_date", "reduced_cource"
    )


def daily_rates(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    """The rate that applies to each currency on each day of [lo, hi] where one is valid.

    Columns: on_date, currency_rk, reduced_cource (NULL when the chosen version
    has no rate), source_date (the chosen version's data_actual_date).
    """
    v = rate_versions_by_day(rates, lo, hi)
    return (
        v.groupBy("on_date", "currency_rk")
        .agg(F.max_by(F.struct("reduced_cource", "data_actual_date"), F.col("data_actual_date")).alias("_c"))
        .select("on_date", "currency_rk",
                F.col("_c.reduced_cource").alias("reduced_cource"),
                F.col("_c.data_actual_date").alias("source_date"))
    )


def with_rate(df: DataFrame, rate_table: DataFrame, day_col: str = "on_date",
              currency_col: str = "currency_rk", out: str = "rate") -> DataFrame:
    """Left-join the day's rate of ``currency_col``; no rate, NULL rate or NULL currency give 1."""
    r = rate_table.select(
        F.col("on_date").alias("_rd"), F.col("currency_rk").alias("_rc"), F.col("reduced_cource").alias("_rr")
    )
    joined = df.join(r, (df[day_col] == r["_rd"]) & (df[currency_col] == r["_rc"]), "left")
    return joined.withColumn(out, rate_or_one(F.col("_rr"))).drop("_rd", "_rc", "_rr")
