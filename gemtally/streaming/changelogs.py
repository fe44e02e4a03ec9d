"""Incrementally maintain materialized join results from their insert/delete changelogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gemtally.functions.numbers import floor_div
from gemtally.operators.purchase_ads import JOINED_TIMES, change_sign
from gemtally.sources.activity import USER_AND_PACK
from gemtally.sources.tables import JOIN_CHANGES
from gemtally.storage import cached
from gemtally.streaming.past import BatchHistory
from gemtally.streaming.replay import drain
from gemtally.streaming.run import StreamRun

CHANGE_KEY = ["run_id", "change_no"]
JOINED_ROW_KEY = ["run_id", *USER_AND_PACK, *JOINED_TIMES]
# A run's consecutive change numbers are bucketed together, since a batch tends to look them up together.
_CHANGES_PER_BUCKET = 65_536


def merge_changelogs(changes: DataFrame, run: StreamRun) -> None:
    """Apply each change exactly once, regardless of arrival order. Changes of unknown kind go to ``quarantine``.

    A change can be redelivered at any time, so deduplication keys must be retained indefinitely.
    They are stored in the ``seen`` table to avoid unbounded state store growth.
    """
    balances = _balance_history(run)
    seen = BatchHistory(
        run, "seen", ["run_id", floor_div("change_no", _CHANGES_PER_BUCKET)]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_changes = batch.distinct()
        if batch_id:
            new_changes = new_changes.join(
                seen.before(batch_id, near=batch), CHANGE_KEY, "left_anti"
            )
        with cached(new_changes):
            run.append("seen", new_changes.select(*CHANGE_KEY), batch_id)
            run.append(
                "quarantine", new_changes.filter(change_sign().isNull()), batch_id
            )
            run.append(
                "balances",
                _aggregate_balances(new_changes.withColumn("copies", change_sign())),
                batch_id,
            )
        seen.compact(batch_id)
        balances.compact(batch_id)

    run.execute(changes, write_batch)


def joined_rows(run: StreamRun) -> DataFrame:
    """Return the join result after all changes merged so far, with each row's multiplicity in ``copies``."""
    return _aggregate_balances(
        _balance_history(run).before(run.finished_batches())
    ).filter(col("copies") > 0)


def _balance_history(run: StreamRun) -> BatchHistory:
    return BatchHistory(run, "balances", JOINED_ROW_KEY, _aggregate_balances)


def _aggregate_balances(rows: DataFrame) -> DataFrame:
    """Compute inserts minus deletes per joined row. A negative balance means a delete arrived before its insert."""
    return (
        rows.groupBy(*JOINED_ROW_KEY)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") != 0)
    )


def changelog_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the result of each join run from its changelog.

    Changes are deduplicated and may arrive out of order: a delete that arrives before its insert still
    cancels it. ``copies`` is the number of times a row occurs in the result.
    """
    return joined_rows(drain(spark, data_dir, [JOIN_CHANGES], merge_changelogs))


CHANGELOG_MERGE_STREAM_SQL = """
SELECT run_id, user_id, gem_pack_id, purchase_time, process_time, ad_time, ad_process_time,
       count(*) FILTER (change_kind = '+I') - count(*) FILTER (change_kind = '-D') AS copies
FROM (SELECT DISTINCT * FROM join_changes) GROUP BY ALL HAVING copies > 0
"""
