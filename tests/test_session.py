from __future__ import annotations

import os
import tempfile
import time
from glob import glob

import pytest
from pyspark.sql import functions as F

from kadry.llm.tables import stored
from kadry.session import cut_lineage


@pytest.mark.parametrize("keep", [stored, cut_lineage])
def test_shuffles_of_intermediate_tables_do_not_stay_on_disk(spark, keep):
    folder = spark.sparkContext.getConf().get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))
    files = lambda: set(glob(f"{folder}/blockmgr-*/*/shuffle_*"))
    before = files()
    rows = keep(spark.range(10_000).groupBy(F.expr("id % 1000").alias("k")).count())
    until = time.time() + 10
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert rows.agg(F.sum("count")).first()[0] == 10_000
