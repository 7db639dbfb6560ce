"""Multi-step jobs must release the native memory used to compile each step."""

import platform

from reelmart.runtime import scratch
from reelmart.runtime.memory import release_native_memory


def test_materialize_releases_native_memory(spark, monkeypatch):
    reports = []

    def release_memory_spy(session):
        reports.append(release_native_memory(session))

    monkeypatch.setattr(scratch, "release_native_memory", release_memory_spy)
    assert scratch.materialize(spark.range(3), "trial").count() == 3
    (report,) = reports
    assert platform.libc_ver()[0] != "glibc" or "Trim native heap" in report
