"""Capture a job's physical plans, including those of intermediate actions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import attrgetter
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each write or collect in the block, including inside micro-batches."""
    plans = []

    def patch_actions(target_cls: type, method_names: list[str], get_df: Callable):
        def wrap_action(action: Callable) -> Callable:
            def wrapper(instance, *args, **kwargs):
                plans.append(
                    get_df(instance)._jdf.queryExecution().sparkPlan().toString()
                )
                return action(instance, *args, **kwargs)

            return wrapper

        return patch.multiple(
            target_cls,
            **{name: wrap_action(getattr(target_cls, name)) for name in method_names}
        )

    with (
        patch_actions(DataFrameWriter, ["save", "parquet"], attrgetter("_df")),
        patch_actions(DataFrame, ["collect", "toArrow"], lambda df: df),
    ):
        yield plans
