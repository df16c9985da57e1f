"""Emit one alert per driver and rule when the driver's alarm count first exceeds the rule's threshold."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetrisk.errors import InputError
from fleetrisk.functions.alarms import FATIGUE_RULE, SPEEDING_RULE, AlarmRule
from fleetrisk.operators.ranking import get_top_n_rows
from fleetrisk.sources.batches import AppendTable, KeyedTable
from fleetrisk.streaming.feeds import cached

WATCHED_RULES = (FATIGUE_RULE, SPEEDING_RULE)
COUNT_KEY = ("driver", "rule")
COUNT_SCHEMA = "driver string, rule string, alarms int, last_row_no bigint"
ALERT_COLUMNS = (*COUNT_KEY, "row_no", "alarm_start_time")
ALERT_SCHEMA = (
    "driver string, rule string, row_no bigint, alarm_start_time timestamp_ntz"
)


def build_watchlist_writer(
    alarms: DataFrame,
    alerts: AppendTable,
    counts: KeyedTable,
    rules: Sequence[AlarmRule] = WATCHED_RULES,
) -> DataStreamWriter:
    """Build a writer that appends each alert in the micro-batch that triggers it.

    Batches must arrive in ``row_no`` order. An alarm that precedes those already counted for its driver and rule would
    change which alarm triggers the alert, so an out-of-order batch fails the stream before any of it is written.
    """
    return alarms.writeStream.foreachBatch(
        partial(raise_alerts, alerts=alerts, counts=counts, rules=rules)
    )


def raise_alerts(
    alarms: DataFrame,
    batch_id: int,
    alerts: AppendTable,
    counts: KeyedTable,
    rules: Sequence[AlarmRule],
) -> None:
    """Emit alerts for one micro-batch. Counts are committed last, so a retried batch starts from the same counts."""
    if counts.has(batch_id):
        return
    matches = rank_rule_matches(alarms, rules).join(
        counts.read(), list(COUNT_KEY), "left"
    )
    with cached(
        matches.withColumn("place", F.col("place") + F.zeroifnull("alarms"))
    ) as matches:
        if late_row := matches.filter(F.col("row_no") < F.col("last_row_no")).first():
            raise InputError(
                f"batch {batch_id} is out of turn: row {late_row.row_no} of driver {late_row.driver} comes after row "
                f"{late_row.last_row_no} was counted. Deliver the files in row_no order, or read them as one batch into a "
                "new output folder"
            )
        counted_matches = matches.filter(F.col("place") <= F.col("fires_at"))
        alerts.append(
            counted_matches.filter(F.col("place") == F.col("fires_at")).select(
                *ALERT_COLUMNS
            ),
            batch_id,
        )
        agg_exprs = F.max("place").alias("alarms"), F.max("row_no").alias("last_row_no")
        counts.upsert(counted_matches.groupBy(*COUNT_KEY).agg(*agg_exprs), batch_id)


def rank_rule_matches(alarms: DataFrame, rules: Sequence[AlarmRule]) -> DataFrame:
    """Return the first matching alarms per driver and rule, ranked in ``place``. Later ones cannot trigger alerts."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.threshold + 1).alias("fires_at"),
            rule.matches(F.col("alarm_type")).alias("is_hit"),
        )
        for rule in rules
    ]
    alarms = alarms.filter(
        reduce(or_, (rule.matches(F.col("alarm_type")) for rule in rules))
    )
    matches = alarms.select(
        "driver", "row_no", "alarm_start_time", F.inline(F.array(*rule_structs))
    ).filter("is_hit")
    return get_top_n_rows(
        matches.drop("is_hit"),
        ["row_no"],
        max(rule.threshold for rule in rules) + 1,
        COUNT_KEY,
    )
