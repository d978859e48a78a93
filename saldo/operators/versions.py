"""Lookups into versioned dimensions (validity intervals per key)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the row with the greatest ``order`` (ties are broken arbitrarily)."""
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
    )


def account_versions_on(requests: DataFrame, accounts: DataFrame, day_col: str = "on_date") -> DataFrame:
    """For each requested (day, account_rk), the account version valid that day.

    A version is valid on d when data_actual_date <= d <= data_actual_end_date;
    among several the latest data_actual_date wins.  Requests are expected to be
    distinct, so an account with many postings is looked up once per day and a
    hot account does not skew this join.
    """
    a = accounts.withColumnRenamed("account_rk", "_acct")
    joined = requests.join(
        a,
        (requests["account_rk"] == a["_acct"])
        & (a["data_actual_date"] <= requests[day_col])
        & (a["data_actual_end_date"] >= requests[day_col]),
        "inner",
    ).drop("_acct")
    return latest_per_key(joined, [day_col, "account_rk"], "data_actual_date")


def day_spine(start: Column, end: Column, lo: date, hi: date) -> Column:
    """Days of [start, end] clipped to [lo, hi]; empty when the interval is inverted.

    ``sequence`` counts down for an inverted interval, so it is guarded first.
    """
    s = F.greatest(start, F.lit(lo))
    e = F.least(end, F.lit(hi))
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def versions_touching(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Versions valid on some day of [lo, hi]; inverted ones never are."""
    return accounts.where(
        (F.col("data_actual_date") <= F.lit(hi)) & (F.col("data_actual_end_date") >= F.lit(lo))
        & (F.col("data_actual_date") <= F.col("data_actual_end_date"))
    )


def overlapping_keys(versions: DataFrame) -> DataFrame:
    """Accounts of which a version starts before an earlier one has ended."""
    before = Window.partitionBy("account_rk").orderBy("data_actual_date").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.coalesce(F.max("data_actual_end_date").over(before) >= F.col("data_actual_date"), F.lit(False))
    return versions.select("account_rk", overlaps.alias("_ov")).where("_ov").select("account_rk").distinct()


def account_intervals(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Disjoint validity intervals of each account within [lo, hi], each carrying the
    columns of the version chosen on those days (the valid one with the latest start),
    plus ``valid_from`` and ``valid_to``.

    Versions of one account rarely overlap: for those accounts each clipped
    version is its own interval.  Only accounts with overlapping versions are
    expanded to days to pick the latest version per day.  One window over the
    versions finds them, so no aggregation runs over account-days.
    """
    v = versions_touching(accounts, lo, hi)
    overlapping = overlapping_keys(v)
    plain = v.join(overlapping, "account_rk", "left_anti").select(
        *v.columns,
        F.greatest(F.col("data_actual_date"), F.lit(lo)).alias("valid_from"),
        F.least(F.col("data_actual_end_date"), F.lit(hi)).alias("valid_to"),
    )
    mixed = v.join(overlapping, "account_rk", "left_semi")
    days = mixed.select(
        F.explode(day_spine(F.col("data_actual_date"), F.col("data_actual_end_date"), lo, hi)).alias("on_date"),
        *mixed.columns,
    )
    picked = latest_per_key(days, ["on_date", "account_rk"], "data_actual_date")
    single = picked.select(*v.columns, F.col("on_date").alias("valid_from"), F.col("on_date").alias("valid_to"))
    return plain.unionByName(single)


def account_days(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """One row per (on_date, account_rk) in [lo, hi] with a valid version: the chosen one.

    This is the spine of the daily balance mart: one row per active account-day.
    """
    iv = account_intervals(accounts, lo, hi)
    return iv.select(F.explode(F.sequence("valid_from", "valid_to")).alias("on_date"), *accounts.columns)


def account_timeline(accounts: DataFrame) -> DataFrame:
    """One row per account and longest run of days on which the same version counts: the valid one with the latest start.

    Adds ``valid_from`` and ``valid_to``, both included.  Days without a valid version belong to no
    run.  Versions cut the time of their account into spans, so no row is made per day and
    far dates cost nothing.
    """
    v = accounts.where(F.col("data_actual_date") <= F.col("data_actual_end_date"))
    by_time = Window.partitionBy("account_rk").orderBy("valid_from")
    cuts = v.select("account_rk", F.explode(F.array("data_actual_date", F.date_add("data_actual_end_date", 1))).alias("valid_from")).distinct()
    spans = cuts.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_time), 1)).where("valid_to is not null")
    covered = spans.join(v, "account_rk").where(F.col("valid_from").between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    counts = latest_per_key(covered, ["account_rk", "valid_from", "valid_to"], "data_actual_date")
    follows = (F.lag("data_actual_date").over(by_time) == F.col("data_actual_date")) & (F.date_add(F.lag("valid_to").over(by_time), 1) == F.col("valid_from"))
    runs = counts.withColumn("_new", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(by_time))
    others = [c for c in accounts.columns if c != "account_rk"]
    return runs.groupBy("account_rk", "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first(F.struct(*others)).alias("_v")
    ).select("account_rk", "valid_from", "valid_to", *[F.col(f"_v.{c}").alias(c) for c in others])


def version_days_open(df: DataFrame, start: str, end: str, lo: date, hi: date, keys: list[str]) -> DataFrame:
    """Explode versions with an open (NULL) end over the days of [lo, hi] they cover."""
    span = day_spine(F.col(start), F.coalesce(F.col(end), F.lit(hi)), lo, hi)
    return df.where(F.col(start) <= F.lit(hi)).select(F.explode(span).alias("on_date"), *df.columns)

