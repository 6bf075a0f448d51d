"""The collection command and its exit status."""

from __future__ import annotations

from feedlake.plans import collect_job
from feedlake.sources import lake as K

from .test_ingest import _landing, _registry


def test_exit_status_and_outcomes(spark, tmp_path, capsys):
    landing, registry, root = (str(tmp_path / name) for name in ("landing", "registry", "lake"))
    _landing(spark).write.parquet(landing)
    _registry(spark).write.parquet(registry)
    given = ["--landing", landing, "--registry", registry, "--lake", root]
    assert collect_job.main([*given, "a", "nosuch"]) == 1
    assert K.read_status(spark, K.Lake(root).status_path).isEmpty()
    assert collect_job.main([*given, "a"]) == 0
    assert collect_job.main(given) == 1  # system b has failed polls
    printed = capsys.readouterr().out
    assert "[failed] b: 5 polls, 2 failed" in printed and "[ok] idle: 0 polls" in printed
    rows = K.read_status(spark, K.Lake(root).status_path).count()
    assert collect_job.main(given) == 1
    assert K.read_status(spark, K.Lake(root).status_path).count() == rows > 0
