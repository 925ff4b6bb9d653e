"""Writing jobs: exports read back equal, merges and streams equal their batch results,
and interrupted runs end like uninterrupted ones."""

import os
import shutil
import tempfile

import pytest

from tickcast.operators import quality
from tickcast.plans import bar_jobs_sql as sql
from tickcast.plans import inputs
from tickcast.streaming import bar_quality
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_quality_equals_batch(spark, data_dir):
    state = tempfile.mkdtemp(prefix="stream-quality-")
    streamed = bar_quality.run(spark, data_dir, state)
    assert_same(streamed, duck(data_dir, sql.QUALITY_CHECK_RUN_SQL), ["ticker"])
    again = bar_quality.run(spark, data_dir, state)
    assert again.count() == streamed.count()
