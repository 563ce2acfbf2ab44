import time
from unittest import mock

from likeminded import workspace
from likeminded.sources import store


def test_shuffle_cleanup_triggers_gc_only_for_long_running_steps(monkeypatch):
    session = mock.Mock()
    mock_gc = session.sparkContext._jvm.System.gc
    with workspace.releasing_shuffles(session):
        pass
    assert not mock_gc.called

    monkeypatch.setattr(workspace, "_RELEASE_SECONDS", 0.01)
    deadline = time.monotonic() + 30
    with workspace.releasing_shuffles(session):
        while not mock_gc.called and time.monotonic() < deadline:
            time.sleep(0.01)
        n_calls_before_exit = mock_gc.call_count
    assert 0 < n_calls_before_exit < mock_gc.call_count


def test_overwrite_table_uses_shuffle_cleanup(spark, tmp_path):
    with mock.patch.object(
        store, "releasing_shuffles", wraps=workspace.releasing_shuffles
    ) as cleanup_spy:
        assert (
            store.overwrite_table(spark.range(3), str(tmp_path / "numbers")).count()
            == 3
        )
    cleanup_spy.assert_called_once_with(spark)
