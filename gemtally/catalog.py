"""Registry of built-in queries and streaming jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gemtally import models, plans, streaming
from gemtally.sources.tables import ADS, JOIN_CHANGES, PURCHASES, WIRE_LINES, Table
from gemtally.streaming import (
    ad_outcomes,
    changelogs,
    clock_firing,
    closed_windows,
    joins,
    revenue,
    screening,
    stalls,
    users,
)
from gemtally.streaming.run import Job, StreamRun

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job and its input tables, in argument order.

    Jobs that only maintain totals accept input in any order and provide a ``totals`` function to aggregate them.
    """

    job: Job
    tables: tuple[Table, ...]
    totals: Callable[[StreamRun], DataFrame] | None = None

    @property
    def parameters(self) -> dict[str, float]:
        """The job's configurable parameters, such as window size in seconds, mapped to their defaults."""
        params = inspect.signature(self.job).parameters.values()
        return {
            param.name: param.default
            for param in params
            if param.default is not param.empty
        }


# Jobs available through the 'stream' command.
STREAMING_JOBS = {
    "active-buyers": StreamingJob(
        users.count_active_buyers, (PURCHASES,), users.active_buyers
    ),
    "ad-outcomes": StreamingJob(ad_outcomes.decide_ads, (PURCHASES, ADS)),
    "burst-alerts": StreamingJob(screening.alert_on_bursts, (PURCHASES,)),
    "changelog-merge": StreamingJob(
        changelogs.merge_changelogs, (JOIN_CHANGES,), changelogs.joined_rows
    ),
    "clock-firing": StreamingJob(
        clock_firing.fire_by_clock, (WIRE_LINES,), clock_firing.current_firings
    ),
    "dedup": StreamingJob(screening.drop_resends, (PURCHASES,)),
    "disorder": StreamingJob(closed_windows.measure_disorder, (WIRE_LINES,)),
    "event-time-revenue": StreamingJob(
        revenue.total_by_event_time, (PURCHASES,), revenue.with_late_sales
    ),
    "feed-stalls": StreamingJob(stalls.report_stalls, (WIRE_LINES,)),
    "partial-fire": StreamingJob(
        revenue.fire_partials, (PURCHASES,), revenue.fired_totals
    ),
    "sessions": StreamingJob(users.sessionize, (PURCHASES, ADS)),
    "sliding-revenue": StreamingJob(
        revenue.total_sliding, (PURCHASES,), revenue.sliding_totals
    ),
    "top-packs": StreamingJob(revenue.rank_packs, (PURCHASES,), revenue.leaderboard),
    "typed-window-join": StreamingJob(joins.join_typed_streams, (PURCHASES, ADS)),
    "user-totals": StreamingJob(
        users.upsert_user_totals, (PURCHASES, ADS), users.user_totals
    ),
}


def queries() -> dict[str, Query]:
    """Discover all public ``(spark, data_dir)`` functions in the plans, streaming and models packages."""
    queries_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring as plain text."""
    return (inspect.getdoc(function) or "").partition("\n")[0].replace("``", "")
