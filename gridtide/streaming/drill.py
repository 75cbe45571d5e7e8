"""Recovery drill: inject a failure just before the main job's pointer write, then restart it."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gridtide.storage.store import PowerStore
from gridtide.streaming.power import PowerStream
from gridtide.streaming.replay import Replay


class InjectedFailure(Exception):
    """Raised deliberately by a recovery drill."""


class FaultInjectingStore(PowerStore):
    """A store that fails instead of writing its pointer, after both layouts are written."""

    stopped = False

    def move_pointer(self, label: str = "") -> None:
        """Set ``stopped`` and raise :class:`InjectedFailure` without updating the pointer."""
        self.stopped = True
        raise InjectedFailure(
            f"Recovery drill: stopping before the pointer write of {label}"
        )


def run_until_stopped(messages: DataFrame, folder: str) -> bool:
    """Run the main job and fail its next pointer write. Return False if no window is left to write."""
    store = FaultInjectingStore(messages.sparkSession, folder)
    try:
        with suppress(InjectedFailure):
            PowerStream(store).catch_up(messages)
    except StreamingQueryException:
        if not store.stopped:
            raise
    return store.stopped


def run_restart_drill(messages: DataFrame, folder: str) -> PowerStore:
    """Replay a stored topic into a new store in three parts, injecting a failure in the second.

    Raise ``RuntimeError`` if the failure is not triggered even though a valid message has been read.
    """
    replay = Replay.in_parts(messages, 3)
    store = PowerStore(messages.sparkSession, folder)
    job = PowerStream(store)
    job.start(replay.release()).awaitTermination()
    if not run_until_stopped(replay.release(), folder) and job.panes.commits():
        raise RuntimeError("The drill did not stop the job, so it proves nothing")
    return PowerStream(store).catch_up(replay.release()).store
