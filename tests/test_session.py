"""Intermediate data: shared storage on a cluster, and no leftovers."""

import os
import subprocess
import sys

import pytest

from pitchframe.session import discard, materialize, scale_conf, shared_dir


def test_discarded_frames_leave_no_files(spark):
    frame = materialize(spark.range(5))
    folder = frame.stored_at.removeprefix("file:")
    assert frame.count() == 5 and os.path.isdir(folder)
    discard(frame)
    assert not os.path.exists(folder)


def test_frames_go_with_the_process(tmp_path):
    code = (f"from pitchframe.session import *\ns = build_session('local[1]')\n"
            f"ensure_checkpoint_dir(s, {str(tmp_path)!r})\nprint(materialize(s.range(3)).stored_at)")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    folder = out.strip().splitlines()[-1].removeprefix("file:")
    assert os.path.isdir(os.path.dirname(folder)) and not os.path.exists(folder)


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda name, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session)


def test_settings_grow_with_the_input():
    small, large = scale_conf(1 << 30), scale_conf(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "32000"
