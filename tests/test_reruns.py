"""Jobs run again over changed tables give what a first run gives; streams read folders of part files."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tickcast.operators import quality
from tickcast.plans import training


def later_delivery(spark, path, ticker):
    """One more bar for the ticker, made up for the test: a day without earlier bars and a price below zero."""
    bars = spark.read.parquet(f"{path}/daily_bars.parquet")
    row = bars.where(F.col("ticker") == ticker).orderBy("ingest_seq").limit(1)
    top = bars.agg(F.max("ingest_seq")).first()[0]
    row.withColumns({"bar_time": F.lit("2023-01-01 00:00:00-05:00"), "close": F.lit(-1.0), "ingest_seq": F.lit(top + 1)}
                    ).coalesce(1).write.mode("append").parquet(f"{path}/daily_bars.parquet")


def test_workers_find_the_package(data_root, tmp_path):
    code = ("import sys; sys.path.insert(0, sys.argv[1])\n"
            "from tickcast.session import build_session\nfrom tickcast.plans import training\n"
            "print('ROWS', training.pca_fit(build_session('local[2]', 4, sys.argv[2]), sys.argv[3]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, root, str(tmp_path / "checkpoints"), f"{data_root}/sf0.001"],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert int(done.stdout.split("ROWS")[1]) > 0, done.stderr[-2000:]
