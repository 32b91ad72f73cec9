import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from sproutline.llm.scratch import materialise
from sproutline.session import build_session
spark = build_session("local[2]")
spark.sparkContext.setCheckpointDir(sys.argv[2])
assert materialise(spark.range(100), "numbers").count() == 100
spark.stop()
"""


def test_intermediate_tables_go_when_the_session_was_stopped_first(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-c", SCRIPT, repo, str(tmp_path)], check=True, timeout=300)
    assert not [name for _, folders, files in os.walk(tmp_path) for name in files]
