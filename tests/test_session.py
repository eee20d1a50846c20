"""A local session whose deployment names no checkpoint folder still runs the writing jobs."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from postlens.session import ensure_checkpoint_dir, work_path
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
base = ensure_checkpoint_dir(spark)
assert base and spark.sparkContext.getCheckpointDir()
target = work_path(spark, "probe")
spark.range(5).checkpoint().write.parquet(target)
print("rows", spark.read.parquet(target).count())
spark.stop()
"""


def test_local_session_without_checkpoint_setting():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="postlens-noconf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows 5" in out.stdout
