"""Fault injection for testing job recovery."""

from collections.abc import Callable
from threading import Lock
from unittest.mock import patch

from tailback.storage.filesystem import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds and return the number of failed attempts.

    The first write to each table fails after its files are written but before they are published.
    """
    original_publish = Folder.publish
    attempted_paths = set()
    lock = Lock()

    def fail_once(folder: Folder, staging_name: str, name: str) -> None:
        with lock:
            is_first_attempt = folder.path not in attempted_paths
            attempted_paths.add(folder.path)
        if is_first_attempt:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_publish(folder, staging_name, name)

    with patch.object(Folder, "publish", fail_once):
        for failure_count in range(20):
            try:
                job()
                return failure_count
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job never finished")
