"""Table operators over raw replies: status split, empty-body filter, dedup.

Replies are delivered at least once, so a table can hold identical copies of
a reply (same ``response_id``).  The status filters keep copies; callers
that need one row per reply dedup as late and as narrow as they can.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import is_empty_body
from feedframe.session import stored


def ok_responses(replies: DataFrame) -> DataFrame:
    """Replies whose HTTP status is exactly 200 (201, 204 and NULL fail)."""
    return replies.where(F.col("status") == F.lit(200))


def failure_message(status: str = "status", body: str = "body", error: str = "error"):
    """Logged text of a failed reply: '<status> - <body>', or the transport error."""
    return F.when(
        F.col(status).isNull(), F.col(error)
    ).otherwise(F.concat(F.col(status).cast("string"), F.lit(" - "), F.coalesce(F.col(body), F.lit(""))))


def failed_responses(replies: DataFrame) -> DataFrame:
    """Every reply that is not a 200, NULL status included, with its message.

    Together with :func:`ok_responses` this covers every input row once.
    """
    return replies.where(~F.col("status").eqNullSafe(F.lit(200))).withColumn(
        "message", failure_message()
    )


def nonempty_payloads(replies: DataFrame, body: str = "body") -> DataFrame:
    """200 replies whose body is not NULL and not an empty JSON form."""
    return ok_responses(replies).where(~is_empty_body(body))


def dedup_replies(replies: DataFrame, key: Sequence[str] = ("response_id",)) -> DataFrame:
    """One row per reply; copies are identical, so any one of them is kept.

    Keys that occur more than once are found from the key columns alone.  Only the
    replies with such a key, or with a null in it, are shuffled with their bodies.
    """
    key = list(key)
    repeated = stored(replies.groupBy(key).count().where("count > 1").select(key), "dedup_replies")
    has_null = reduce(Column.__or__, (F.col(k).isNull() for k in key))
    copies = replies.join(repeated, key, "left_semi").union(replies.where(has_null))
    once = replies.where(~has_null).join(repeated, key, "left_anti")
    return once.select(replies.columns).union(copies.select(replies.columns).dropDuplicates(key))
