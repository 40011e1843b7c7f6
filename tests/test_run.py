"""Tests that concurrent threads in a run share the same state and scratch directories."""

import tempfile
import time

from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS
from townledger.storage import scratch
from townledger.storage.folders import Location


def with_delay(func):
    def wrapper(*args, **kwargs):
        time.sleep(0.2)
        return func(*args, **kwargs)

    return wrapper


def test_concurrent_threads_share_state_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "new_folder", with_delay(Location.new_folder))
    run = Run(spark, tmp_path, DEFAULTS)
    paths = run_concurrently(spark, lambda _: run.state.path, range(4))
    assert set(paths.values()) == {run.state.path}
    assert Run(spark, tmp_path, DEFAULTS).state.path != run.state.path


def test_concurrent_threads_share_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(tempfile, "mkdtemp", with_delay(tempfile.mkdtemp))
    scratch._local_scratch_dir.cache_clear()
    paths = run_concurrently(
        spark, lambda _: scratch.get_scratch_location(spark).path, range(4)
    )
    assert set(paths.values()) == {scratch.get_scratch_location(spark).path}
