"""Flatten weather replies into observations.

The pipeline is ``status = 200`` -> drop empty bodies -> decode once ->
validate -> project four columns.  A reply becomes an observation when its
body is a JSON object whose ``main.temp`` is a number, ``dt`` an integer within
the years 1 to 9999 and
``weather`` a non-empty array.  Everything else on a 200 reply is sent to a
quarantine with the first reason that applies.  The whole plan is narrow
(no exchange) until the final dedup of copies, which shuffles only the small
projected rows, never the bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import (
    first_condition,
    is_empty_body,
    is_json_object,
    json_array_size,
    json_decode,
    kelvin_to_celsius,
    nested_field,
    repeated_keys,
)
from feedframe.functions.time import calendar_seconds, epoch_to_utc_text
from feedframe.operators.responses import ok_responses

OBSERVATION_COLUMNS = ("location", "temperature_c", "weather_condition", "timestamp")

# Quarantine reasons, in the order they are tested.
REASONS = ("empty", "not_json", "no_temp", "no_dt", "no_weather")


def decode_payloads(
    replies: DataFrame,
    keep: Sequence[str],
    body: str = "body",
    extra: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Decode each body once into the payload fields.

    Returns ``keep`` columns plus ``body``, ``is_empty``, ``parsed``,
    ``name``, ``temp`` (kelvin), ``dt``, ``n_conditions`` and
    ``condition``, plus any ``extra`` fields (name -> (JSON path, kind)).
    The parse sits under a generator so that filters on the
    decoded fields cannot be pushed below it and parse the body again.
    """
    keep = list(keep)
    with repeated_keys(replies.sparkSession):
        decoded = replies.select(
            *keep,
            F.col(body).alias("body"),
            F.explode(F.array(json_decode(body))).alias("_v"),
        )
    v = F.col("_v")
    return decoded.select(
        *keep,
        "body",
        is_empty_body("body").alias("is_empty"),
        is_json_object("body", v).alias("parsed"),
        nested_field(v, "$.name", "string").alias("name"),
        nested_field(v, "$.main.temp", "number").alias("temp"),
        calendar_seconds(nested_field(v, "$.dt", "integer")).alias("dt"),
        json_array_size(v, "$.weather").alias("n_conditions"),
        first_condition(v).alias("condition"),
        *[nested_field(v, path, kind).alias(name) for name, (path, kind) in (extra or {}).items()],
    )


def invalid_reason() -> Column:
    """First quarantine reason of a decoded reply, NULL when it is usable."""
    return (
        F.when(F.col("is_empty"), F.lit("empty"))
        .when(~F.col("parsed"), F.lit("not_json"))
        .when(F.col("temp").isNull(), F.lit("no_temp"))
        .when(F.col("dt").isNull(), F.lit("no_dt"))
        .when(F.coalesce(F.col("n_conditions"), F.lit(0)) == 0, F.lit("no_weather"))
    )


def classify_replies(replies: DataFrame, keep: Sequence[str] = ("response_id", "station_id")) -> DataFrame:
    """All 200 replies, decoded, with ``reason`` (NULL for usable ones)."""
    return decode_payloads(ok_responses(replies), keep).withColumn("reason", invalid_reason())


def usable_payloads(
    replies: DataFrame, keep: Sequence[str], extra: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """``decode_payloads`` of the replies that become observations, copies included."""
    return decode_payloads(ok_responses(replies), keep, extra=extra).where(invalid_reason().isNull())


def observation_project(
    decoded: DataFrame,
    temperature_name: str = "temperature_c",
    keep: Sequence[str] = (),
    on_invalid: str = "drop",
    with_dt: bool = False,
) -> DataFrame:
    """Build the four-column observation record from decoded payloads.

    ``on_invalid="drop"`` filters invalid payloads out; ``"fail"`` stops the
    job at the first one, as a single-record transform would.  ``keep``
    carries request or reply keys through, ``with_dt`` the raw epoch second.
    """
    valid = F.col("parsed") & F.col("temp").isNotNull() & F.col("dt").isNotNull() & (
        F.coalesce(F.col("n_conditions"), F.lit(0)) > 0
    )
    if "is_empty" in decoded.columns:
        valid = valid & ~F.col("is_empty")
    if on_invalid == "drop":
        checked = decoded.where(valid)
    elif on_invalid == "fail":
        checked = decoded.where(
            F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit("invalid weather payload")).cast("boolean"))
        )
    else:
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    extra = [F.col("dt")] if with_dt else []
    return checked.select(
        *keep,
        F.col("name").alias("location"),
        kelvin_to_celsius("temp").alias(temperature_name),
        F.col("condition").alias("weather_condition"),
        epoch_to_utc_text("dt").alias("timestamp"),
        *extra,
    )


def weather_etl(
    replies: DataFrame,
    keep: Sequence[str] = ("response_id", "station_id"),
    temperature_name: str = "temperature_c",
    with_dt: bool = False,
    dedup: bool = True,
) -> DataFrame:
    """Observations of the usable replies, one row per ``response_id``.

    With ``dedup=False`` copies of a reply stay; callers whose aggregates
    cannot be changed by identical copies (max, min, sketches) skip a shuffle.
    """
    decoded = decode_payloads(ok_responses(replies), keep)
    obs = observation_project(decoded, temperature_name, keep=keep, on_invalid="drop", with_dt=with_dt)
    # Copies of a reply are identical, so their projections are too: a
    # distinct over the narrow rows is a hash aggregate on small keys.
    return obs.distinct() if dedup and "response_id" in keep else obs


def usable_flag() -> Column:
    """True for a decoded reply that becomes an observation."""
    return F.col("_status").eqNullSafe(F.lit(200)) & invalid_reason().isNull()


def reply_outcomes(replies: DataFrame, key: str = "request_id") -> DataFrame:
    """Per ``key``: answered, answered with 200, and answered usably, in one pass.

    Only 200 bodies are decoded; copies need no dedup since the flags are maxima.
    """
    prepared = replies.select(
        key,
        F.col("status").alias("_status"),
        F.when(F.col("status") == F.lit(200), F.col("body")).alias("_body"),
    )
    decoded = decode_payloads(prepared, keep=(key, "_status"), body="_body")
    return decoded.groupBy(key).agg(
        F.lit(True).alias("answered"),
        F.coalesce(F.max(F.col("_status") == F.lit(200)), F.lit(False)).alias("any_ok"),
        F.max(usable_flag()).alias("usable"),
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid 200 replies with their reason and unchanged body."""
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "station_id", "reason", "body"
    )
