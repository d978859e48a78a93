"""Raw feed tables and the rules that make them usable.

``clean_feed`` is the single definition of a usable feed row that every job
reads; quarantine and quality reports are its complement, built from the same
checks (see :mod:`saldo.sources.specs`).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.sources.specs import (
    ACCOUNT,
    BALANCE,
    CURRENCY,
    KEYED_FEEDS,
    LEDGER,
    POSTING,
    RATE,
    FeedSpec,
)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one raw feed table stored as Parquet under ``feed_dir``."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def last_row_wins(df: DataFrame, keys: tuple[str, ...], order: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the highest ``order``.

    ``max_by`` is a plain aggregate, so Spark combines map-side before the
    shuffle and a key sent many times never piles up in one task.
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def clean_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Usable rows of a feed, conformed to warehouse types, last sent per key."""
    rows = spec.conform(raw.where(spec.usable()))
    if not spec.key:
        return rows
    won = last_row_wins(rows, spec.key)
    return won.select(*spec.columns)


def clean_postings(raw: DataFrame) -> DataFrame:
    """Usable postings: strict ``d-m-yyyy`` date and both accounts present.

    Repeated rows stay; each is a posting of its own.
    """
    return clean_feed(raw, POSTING)


class Feeds:
    """The six raw feeds of one delivery and their cleaned forms."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    @cached_property
    def postings(self) -> DataFrame:
        return clean_feed(self.raw(POSTING.name), POSTING)

    @cached_property
    def accounts(self) -> DataFrame:
        return clean_feed(self.raw(ACCOUNT.name), ACCOUNT)

    @cached_property
    def balances(self) -> DataFrame:
        return clean_feed(self.raw(BALANCE.name), BALANCE)

    @cached_property
    def currencies(self) -> DataFrame:
        return clean_feed(self.raw(CURRENCY.name), CURRENCY)

    @cached_property
    def rates(self) -> DataFrame:
        return clean_feed(self.raw(RATE.name), RATE)

    @cached_property
    def ledger(self) -> DataFrame:
        return clean_feed(self.raw(LEDGER.name), LEDGER)


# ---------------------------------------------------------------- quarantine

def posting_rejections(raw: DataFrame) -> DataFrame:
    """Every posting row that cleaning drops, unchanged, with its first failing check."""
    date_check = [ch for ch in POSTING.checks() if ch.problem == "bad_date"][0].failed
    reason = (
        F.when(F.col("oper_date").isNull(), F.lit("oper_date_missing"))
        .when(date_check, F.lit("oper_date_invalid"))
        .when(F.col("credit_account_rk").isNull(), F.lit("credit_account_missing"))
        .when(F.col("debet_account_rk").isNull(), F.lit("debet_account_missing"))
    )
    return raw.select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def failed_checks(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per feed row and failed check: (feed, line_no, column_name, problem)."""
    checks = spec.checks()
    hits = F.array(*[
        F.when(ch.failed, F.struct(F.lit(ch.column).alias("column_name"), F.lit(ch.problem).alias("problem")))
        for ch in checks
    ])
    line_no = F.col("line_no") if "line_no" in raw.columns else F.lit(None)
    return (
        raw.select(line_no.cast("bigint").alias("line_no"), F.explode(F.array_compact(hits)).alias("h"))
        .select(F.lit(spec.name).alias("feed"), "line_no", "h.column_name", "h.problem")
    )


def keyed_feed_rejections(feeds: Feeds) -> DataFrame:
    """Failed checks of all five keyed feeds."""
    parts = [failed_checks(feeds.raw(s.name), s) for s in KEYED_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def superseded_counts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Usable rows that lose to a usable row of the same key with a higher line_no."""
    rows = spec.conform(raw.where(spec.usable()))
    top = F.max("line_no").over(Window.partitionBy(*spec.key))
    return (
        rows.select((F.col("line_no") < top).alias("lost"))
        .agg(F.count_if("lost").alias("bad_rows"))
        .select(F.lit(spec.name).alias("feed"), F.lit("").alias("column_name"),
                F.lit("superseded").alias("problem"), "bad_rows")
    )


def repeated_postings(raw: DataFrame) -> DataFrame:
    """Posting rows beyond the first of each group of identical rows (nulls equal)."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return (
        raw.groupBy(*cols).count()
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("bad_rows"))
        .select(F.lit(POSTING.name).alias("feed"), F.lit("").alias("column_name"),
                F.lit("repeated").alias("problem"), "bad_rows")
    )


def feed_quality(feeds: Feeds) -> DataFrame:
    """Counts per (feed, column_name, problem) of rows breaking the feed's rules."""
    checks = reduce(DataFrame.unionByName, [
        failed_checks(feeds.raw(s.name), s) for s in (POSTING,) + KEYED_FEEDS
    ])
    counted = checks.groupBy("feed", "column_name", "problem").agg(F.count(F.lit(1)).alias("bad_rows"))
    extra = [superseded_counts(feeds.raw(s.name), s) for s in KEYED_FEEDS]
    extra.append(repeated_postings(feeds.raw(POSTING.name)))
    return counted.unionByName(reduce(DataFrame.unionByName, extra)).where(F.col("bad_rows") > 0)


def _key_text(cols: list) -> F.Column:
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def duplicate_keys(feeds: Feeds) -> DataFrame:
    """Key values sent more than once, with the winning line and distinct row count."""
    parts = []
    for spec in KEYED_FEEDS:
        raw = feeds.raw(spec.name)
        key_cols = []
        for k in spec.key:
            if k in spec.date_columns:
                key_cols.append(F.date_format(_parse(spec, k), "yyyy-MM-dd"))
            elif spec.columns[k] == "date":
                key_cols.append(F.date_format(F.col(k), "yyyy-MM-dd"))
            else:
                key_cols.append(F.col(k))
        present = reduce(lambda a, b: a & b, [c.isNotNull() for c in key_cols])
        body = [c for c in raw.columns if c != "line_no"]
        parts.append(
            raw.where(present)
            .groupBy(_key_text(key_cols).alias("key_text"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.max("line_no").cast("bigint").alias("last_line_no"),
                F.count_distinct(F.struct(*body)).alias("distinct_rows"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(spec.name).alias("feed"), "key_text", "rows", "last_line_no", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _parse(spec: FeedSpec, c: str):
    from saldo.functions.dates import parse_dmy

    return parse_dmy(F.col(c), spec.date_columns[c])


def inverted_versions(feeds: Feeds) -> DataFrame:
    """Versions whose validity ends before it starts, in the four versioned feeds."""
    dims = (
        (ACCOUNT, feeds.accounts, "data_actual_date", "data_actual_end_date"),
        (CURRENCY, feeds.currencies, "data_actual_date", "data_actual_end_date"),
        (RATE, feeds.rates, "data_actual_date", "data_actual_end_date"),
        (LEDGER, feeds.ledger, "start_date", "end_date"),
    )
    parts = []
    for spec, df, start, end in dims:
        key = [F.date_format(F.col(k), "yyyy-MM-dd") if spec.columns[k] == "date" else F.col(k)
               for k in spec.key]
        parts.append(
            df.where(F.col(end) < F.col(start)).select(
                F.lit(spec.name).alias("feed"), _key_text(key).alias("key_text"),
                F.col(start).alias("start_date"), F.col(end).alias("end_date"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
