"""Intermediate results leave nothing behind."""

import os
import subprocess
import sys

SESSION = """
import os, sys
from exitpulse.session import build_session, new_run_dir
from exitpulse.sources.store import materialise
spark = build_session("local[1]", extra={"spark.checkpoint.dir": sys.argv[1]})
spark.range(5).write.parquet(new_run_dir(spark, "kept"))
assert materialise(spark.range(3)).count() == 3
print(sum("stage-" in d for top in os.walk(sys.argv[1]) for d in top[1]))
spark.stop()
"""


def test_staging_folders_go_with_their_session(tmp_path):
    done = subprocess.run([sys.executable, "-c", SESSION, str(tmp_path)], capture_output=True, text=True, cwd=os.getcwd(), timeout=300)
    assert done.returncode == 0, done.stderr
    left = [d for top in os.walk(tmp_path) for d in top[1]]
    assert done.stdout.split()[-1] == "1"
    assert not any("stage-" in d for d in left) and any("kept-" in d for d in left)
