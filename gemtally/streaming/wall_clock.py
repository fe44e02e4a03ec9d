"""Advance a live job's stream time while its input is idle."""

import time

from gemtally.functions.times import micros
from gemtally.streaming.run import END_OF_INPUT_US, StreamRun


class IdleClock:
    """Advances stream time from the latest arrival once the input has been idle for the run's ``silence_s``."""

    def __init__(self, run: StreamRun) -> None:
        self._run = run
        self._newest_us: int | None = None
        self._heard_at = self._marked_at = time.monotonic()

    def heard(self, arrival_us: int) -> None:
        if self._newest_us is None or arrival_us > self._newest_us:
            self._newest_us, self._heard_at = arrival_us, time.monotonic()

    def tick(self, idle_s: float) -> None:
        """Emit a heartbeat for the elapsed time if one is due, backing off the longer the input stays idle."""
        now = time.monotonic()
        overdue_s = now - self._heard_at - self._run.silence_s
        is_running = self._newest_us is not None and self._newest_us < END_OF_INPUT_US
        if (
            is_running
            and overdue_s > 0
            and now - self._marked_at >= max(self._run.interval_s, overdue_s / 4)
        ):
            self._marked_at = now
            self._run.mark(self._newest_us + micros(overdue_s))
