"""Finding what is left of staff whose registration was deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.operators import decode as C
from traintrack.operators.joins import growing

POSITION = ["msg_partition", "msg_offset"]


def unregistered(rows: DataFrame, registration: DataFrame) -> DataFrame:
    """The rows with a staffid that is no registration's id."""
    ids = registration.select(F.col("id").alias(S.KEY))
    return rows.filter(F.col(S.KEY).isNotNull()).join(growing(ids), S.KEY, "left_anti")


def messages_of_deleted(log: DataFrame, registration: DataFrame) -> DataFrame:
    """Staffid, position and time of every decodable message about deleted staff."""
    keyed = C.curate(log, ["msg_partition", "msg_timestamp"]).select(S.KEY, *POSITION, "msg_timestamp")
    return unregistered(keyed, registration)


def deleted_staff(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Per deleted staffid, whether the target holds it, and how many messages the log has and since when none.

    ``stored`` holds the target's rows of deleted staff, ``messages`` comes from :func:`messages_of_deleted`.
    """
    never = F.lit(None).cast("timestamp_ntz")
    held = stored.select(S.KEY, F.lit(True).alias("in_target"), F.lit(0).alias("n"), never.alias("at"))
    sent = messages.select(S.KEY, F.lit(False).alias("in_target"), F.lit(1).alias("n"), F.col("msg_timestamp").alias("at"))
    return held.unionByName(sent).groupBy(S.KEY).agg(
        F.bool_or("in_target").alias("in_target"), F.sum("n").alias("messages"), F.max("at").alias("last_message")
    )
