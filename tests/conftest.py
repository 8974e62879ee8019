import os

import pytest
from pyspark.sql import SparkSession

from leadflow.schemas import FUNNEL_COLUMNS, raw_funnel_schema, raw_targets_schema
from leadflow.session import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[4]").appName("leadflow-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    configure(s)
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        d = str(tmp_path_factory.mktemp("checkpoints"))
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def funnel_rows(spark, rows):
    """Raw lead rows from dicts; unnamed business columns are NULL."""
    full = []
    for i, r in enumerate(rows):
        d = {c: None for c in FUNNEL_COLUMNS}
        d["src_file"] = "exports/funnel_email_2018-11-10_s00.csv"
        d["src_line"] = i + 2
        d.update(r)
        full.append(tuple(d[c] for c in [*FUNNEL_COLUMNS, "src_file", "src_line"]))
    return spark.createDataFrame(full, raw_funnel_schema())


def target_rows(spark, rows):
    return spark.createDataFrame(rows, raw_targets_schema())
