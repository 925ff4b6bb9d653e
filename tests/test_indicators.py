"""Exponential averages against published values, values worked out by hand and the plain recursion."""

import pytest

from tickcast.operators.indicators import add_exponential_averages


# Adjusted closes of a share from 3 January 2022 on, with the MACD and signal line published for them.
CLOSES = [178.6456298828, 176.3783569336, 171.686706543, 168.8206939697, 168.9875030518, 169.0071716309, 171.84375,
          172.285446167, 169.0071716309, 169.8709106445, 166.6613464355, 163.1573486328, 161.4691162109, 159.4079437256,
          158.6325531006, 156.8265838623]
MACD = [0.0, -0.1808650786, -0.6947700564, -1.3181123377, -1.7781579893, -2.1167597045, -2.1316435749, -2.0837774706,
        -2.284043563, -2.3460159527, -2.6238682069, -3.0911782796, -3.5567511135, -4.0454073941, -4.4440107703,
        -4.8497287876]
SIGNAL_LINE = [0.0, -0.0361730157, -0.1678924239, -0.3979364066, -0.6739807232, -0.9625365194, -1.1963579305,
               -1.3738418385, -1.5558821834, -1.7139089373, -1.8959007912, -2.1349562889, -2.4193152538, -2.7445336819,
               -3.0844290996, -3.4374890372]


def bars(spark, closes, ticker="A"):
    rows = [(ticker, day, close) for day, close in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date int, close double").orderBy("close")


def averages(df, column):
    return [r[column] for r in df.orderBy("trade_date").collect()]


def test_known_values(spark):
    assert averages(add_exponential_averages(bars(spark, [1.0, 2.0, 3.0]), fast=3), "ema12") == [1.0, 1.5, 2.25]


def test_published_values(spark):
    got = add_exponential_averages(bars(spark, CLOSES))
    assert averages(got, "macd") == pytest.approx(MACD, abs=1e-8)
    assert averages(got, "signal_line") == pytest.approx(SIGNAL_LINE, abs=1e-8)


def test_no_python_in_the_plan(spark, capsys):
    add_exponential_averages(bars(spark, [1.0])).explain()
    assert not any(word in capsys.readouterr().out for word in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("stop", [True, False])
def test_missing_close(spark, stop):
    got = averages(add_exponential_averages(bars(spark, [1.0, 2.0, None, 3.0]), fast=3, stop_at_gap=stop), "ema12")
    assert got == ([1.0, 1.5, None, None] if stop else [1.0, 1.5, 1.5, 2.25])


def test_long_series_keeps_its_first_bar(spark):
    closes = [1e15] + [float(i % 7) for i in range(1500)]
    expected = [closes[0]]
    for close in closes[1:]:
        expected.append(expected[-1] * 25 / 27 + close * 2 / 27)
    assert averages(add_exponential_averages(bars(spark, closes)), "ema26") == pytest.approx(expected, rel=1e-9)


def test_no_bars(spark):
    assert add_exponential_averages(bars(spark, [1.0]).where("false")).count() == 0
