"""Bar quality checks, their per-ticker summary and the validity gate.

Duplicates are judged on deliveries (one row per distinct ``ingest_seq``);
the four value checks on clean bars. A ticker may be used only if none of
its clean bars has a value issue: one bad bar rejects the whole series,
while duplicates alone are resolved by keeping the first arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast import schema

ISSUE_COLUMNS = ["ticker", "trade_date", "ingest_seq", *schema.BAR_VALUE_COLUMNS, "issue_type"]

# Flag column per value issue, in report order.
FLAG_OF = {
    "Missing": "is_missing",
    "Invalid_Prices": "is_invalid_prices",
    "Invalid_Volume": "is_invalid_volume",
    "Invalid_HL": "is_invalid_hl",
}

# Human-readable description of each issue type, used in text reports.
DESCRIPTIONS = {
    "Duplicates": "Rows sharing a trade date (the first arrival is kept)",
    "Missing": "Rows with a missing value",
    "Invalid_Prices": "Rows with a price at or below zero",
    "Invalid_Volume": "Rows with a volume at or below zero",
    "Invalid_HL": "Rows whose high is below their low",
}


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def issue_flags() -> dict[str, Column]:
    """Boolean expressions of the four value checks over a clean bar."""
    return {
        "is_missing": F.exists(F.array(*[F.col(c).isNull() for c in schema.BAR_VALUE_COLUMNS]),
                               lambda x: x),
        "is_invalid_prices": _false_if_null(
            F.exists(F.array(*[F.col(c) <= 0 for c in schema.PRICE_COLUMNS]), lambda x: x)),
        "is_invalid_volume": _false_if_null(F.col("volume") <= 0),
        "is_invalid_hl": _false_if_null(F.col("high") < F.col("low")),
    }


def with_issue_flags(clean: DataFrame) -> DataFrame:
    flags = issue_flags()
    out = clean.withColumns(flags)
    return out.withColumn("is_blocking", F.greatest(*[F.col(c) for c in flags]))


def value_issue_rows(clean: DataFrame, issue_type: str) -> DataFrame:
    """Clean bars reported under one value issue type."""
    flag = issue_flags()[FLAG_OF[issue_type]]
    return (clean.where(flag).withColumn("issue_type", F.lit(issue_type))
            .select(*ISSUE_COLUMNS))


def duplicate_rows(deliv: DataFrame) -> DataFrame:
    """Every delivery whose ticker and trade date were delivered more than once."""
    per_date = Window.partitionBy("ticker", "trade_date")
    return (deliv.withColumn("n_deliveries", F.count(F.lit(1)).over(per_date))
            .where(F.col("n_deliveries") > 1)
            .withColumn("issue_type", F.lit("Duplicates"))
            .select(*ISSUE_COLUMNS))


def all_issue_rows(deliv: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of all five reports; a bar under two value types appears twice."""
    flagged = with_issue_flags(clean)
    stacked = F.explode(F.array_compact(F.array(*[
        F.when(F.col(flag), F.lit(name)) for name, flag in FLAG_OF.items()])))
    values = (flagged.where(F.col("is_blocking"))
              .select(*ISSUE_COLUMNS[:-1], stacked.alias("issue_type")))
    return duplicate_rows(deliv).unionByName(values)


def duplicate_counts(deliv: DataFrame) -> DataFrame:
    """Per ticker, the number of deliveries reported as duplicates (aggregates only)."""
    per_date = deliv.groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("ticker").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")
        .alias("n_duplicates"))


def value_issue_counts(clean: DataFrame) -> DataFrame:
    """Per ticker, clean bars and the rows under each value issue type."""
    flagged = with_issue_flags(clean)

    def n(flag: str) -> Column:
        return F.count(F.when(F.col(flag), F.lit(1)))

    return flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        n("is_missing").alias("n_missing"),
        n("is_invalid_prices").alias("n_invalid_prices"),
        n("is_invalid_volume").alias("n_invalid_volume"),
        n("is_invalid_hl").alias("n_invalid_hl"),
        n("is_blocking").alias("n_blocking"),
    )


def quality_counts(deliv: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per ticker with clean bars: every issue count and the validity verdict."""
    counts = value_issue_counts(clean).join(duplicate_counts(deliv), "ticker", "left")
    return counts.select(
        "ticker", "n_bars",
        F.coalesce(F.col("n_duplicates"), F.lit(0)).cast("long").alias("n_duplicates"),
        "n_missing", "n_invalid_prices", "n_invalid_volume", "n_invalid_hl",
        (F.col("n_blocking") == 0).alias("is_valid"),
    )


def gate(clean: DataFrame) -> DataFrame:
    """Per ticker: ``is_valid`` and the number of clean bars with a value issue."""
    return (value_issue_counts(clean)
            .select("ticker", (F.col("n_blocking") == 0).alias("is_valid"), "n_blocking"))


def summary(deliv: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows per ticker and issue type, omitting types with no rows."""
    return summary_of(quality_counts(deliv, clean))


def summary_of(counts: DataFrame) -> DataFrame:
    """The summary of ``quality_counts``."""
    count_cols = ["n_duplicates", "n_missing", "n_invalid_prices", "n_invalid_volume", "n_invalid_hl"]
    entries = F.array(*[
        F.struct(F.lit(name).alias("issue_type"), F.lit(i + 1).alias("issue_order"),
                 F.col(c).alias("n_rows"))
        for i, (name, c) in enumerate(zip(schema.ISSUES, count_cols))])
    return (counts.select("ticker", F.inline(entries))
            .where(F.col("n_rows") > 0)
            .select("ticker", "issue_type", F.col("issue_order").cast("int"),
                    F.col("n_rows").cast("long")))


def keep_valid_series(clean: DataFrame) -> DataFrame:
    """Clean bars of tickers without value issues.

    Written as a window over the ticker, ordered by date with a whole-series
    frame, so that it shares the exchange and the sort with the indicator
    windows that normally follow.
    """
    flagged = with_issue_flags(clean)
    per_ticker = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return (flagged.withColumn("_bad", F.max(F.col("is_blocking").cast("int")).over(per_ticker))
            .where(F.col("_bad") == 0)
            .drop("_bad", "is_blocking", *issue_flags().keys()))
