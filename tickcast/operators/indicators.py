"""Technical indicators per series, all in one exchange.

Trailing indicators are windows over ``partitionBy(keys).orderBy(trade_date)``.
The exponential averages are recursions from a series' first bar: they are
running sums within blocks of bars, joined by the value each block ends with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions import windows as wf

AVERAGES = ("ema12", "ema26", "macd", "signal_line")


#: Bars per block of a recursive average; the weights within a block stay far from a double's limits.
BLOCK = 256


def _recursive_averages(bars: DataFrame, keys, spans: dict[str, tuple[str, int]]) -> DataFrame:
    """Adds a_t = q a_(t-1) + (1 - q) x_t, q = 1 - 2 / (span + 1), from the first x on, for each name -> (x, span).

    Needs _block and _place, a bar's block and its place in it from 1 on. Within a block the recursion is a weighted
    running sum. What came before enters through the value that the last block ended with, which is folded from the
    ends of the few blocks of a series. Bars without a close repeat the value before them.
    """
    q = {name: 1 - 2 / (span + 1) for name, (_, span) in spans.items()}
    in_block = Window.partitionBy(*keys, "_block").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(*keys).orderBy("_block", "trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, counts = F.col("_place"), F.col("close").isNotNull()
    bars = bars.withColumns({f"_own_{name}": F.sum(F.when(counts, F.col(x)) * (1 - q[name]) * q[name] ** -place).over(in_block) * q[name] ** place
                             for name, (x, _) in spans.items()})
    bars = bars.withColumns({f"_{part}_{name}": column for name, (x, _) in spans.items() for part, column in (
        ("ends", F.collect_list(F.when(counts & (place == BLOCK), F.col(f"_own_{name}"))).over(so_far)),
        ("first", F.first(F.when(counts, F.col(x)), ignorenulls=True).over(so_far)))})

    def carried(name: str) -> Column:
        ends = F.slice(f"_ends_{name}", F.lit(1), F.col("_block"))
        return F.aggregate(ends, F.col(f"_first_{name}"), lambda before, own: own + before * q[name] ** BLOCK)

    return (bars.withColumns({name: F.col(f"_own_{name}") + carried(name) * q[name] ** place for name in spans})
            .drop(*[f"_{part}_{name}" for part in ("own", "ends", "first") for name in spans]))


def add_exponential_averages(bars: DataFrame, keys=("ticker",), fast: int = 12, slow: int = 26, signal: int = 9,
                             stop_at_gap: bool = True) -> DataFrame:
    """Add ema12, ema26, macd and signal_line: e_t = (1 - a) e_(t-1) + a x_t from the first close, a = 2 / (span + 1).

    From a series' first missing close onwards all four are null, or with ``stop_at_gap`` off the missing closes are
    skipped. All windows share the partitioning of the other indicators.
    """
    so_far = wf.series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.count("close").over(so_far)
    placed = (bars.withColumns({"_n": F.greatest(n, F.lit(1)) - 1, "_gap": F.count("*").over(so_far) > n})
              .withColumns({"_block": F.floor(F.col("_n") / BLOCK).cast("int"), "_place": (F.col("_n") % BLOCK + 1).cast("double")}))
    averaged = _recursive_averages(placed, keys, {"ema12": ("close", fast), "ema26": ("close", slow)})
    averaged = _recursive_averages(averaged.withColumn("macd", F.col("ema12") - F.col("ema26")), keys, {"signal_line": ("macd", signal)})
    if stop_at_gap:
        averaged = averaged.withColumns({name: F.when(~F.col("_gap"), F.col(name)) for name in AVERAGES})
    return averaged.select(*bars.columns, *AVERAGES)


def add_indicators(bars: DataFrame, keys=("ticker",), periods: dict | None = None,
                   stop_at_gap: bool = True, averages: bool = True) -> DataFrame:
    """Add returns, moving averages, RSI, MACD, Bollinger bands, volume averages,
    volatility and the next-close target to each series.

    ``periods`` overrides the defaults (ma 5/20/50, rsi 14, ema 12/26, signal 9,
    band 20 bars, volume 5/20). ``stop_at_gap`` is that of
    ``add_exponential_averages``; without ``averages`` those columns are left
    out and all work stays in windows.
    """
    p = {"ma_short": 5, "ma_mid": 20, "ma_long": 50, "rsi": 14, "ema_fast": 12,
         "ema_slow": 26, "signal": 9, "band": 20, "vol_short": 5, "vol_long": 20}
    p.update(periods or {})
    keys = list(keys)
    w = wf.series_window(keys)
    close = F.col("close")
    prev_close = F.lag("close").over(w)
    change = close - prev_close

    step1 = bars.select(
        "*",
        (F.try_divide(close, prev_close) - F.lit(1.0)).alias("returns"),
        wf.full_window(F.avg, "close", w, p["ma_short"]).alias("ma5"),
        wf.full_window(F.avg, "close", w, p["ma_mid"]).alias("ma20"),
        wf.full_window(F.avg, "close", w, p["ma_long"]).alias("ma50"),
        F.greatest(change, F.lit(0.0)).alias("_gain"),
        F.greatest(-change, F.lit(0.0)).alias("_loss"),
        wf.full_window(F.stddev_samp, "close", w, p["band"]).alias("bb_std"),
        wf.full_window(F.avg, "volume", w, p["vol_short"]).cast("double").alias("volume_ma5"),
        wf.full_window(F.avg, "volume", w, p["vol_long"]).cast("double").alias("volume_ma20"),
        F.lead("close").over(w).alias("target"),
    )
    g = wf.full_window(F.avg, "_gain", w, p["rsi"])
    lo = wf.full_window(F.avg, "_loss", w, p["rsi"])
    out = step1.withColumn("rsi", F.try_divide(g * 100.0, g + lo)).withColumns({
        "bb_middle": F.col("ma20"),
        "bb_upper": F.col("ma20") + F.col("bb_std") * 2.0,
        "bb_lower": F.col("ma20") - F.col("bb_std") * 2.0,
        "volatility": F.try_divide(F.col("bb_std"), F.col("ma20")),
    }).withColumnsRenamed({"_gain": "gain", "_loss": "loss"})
    if not averages:
        return out
    return add_exponential_averages(out, keys, p["ema_fast"], p["ema_slow"], p["signal"], stop_at_gap)
