"""Request URL construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ENDPOINT = "https://weather.invalid/current"


def request_url(endpoint: str, lat: Column, lon: Column) -> Column:
    """``endpoint?lat=<lat>&lon=<lon>``; NULL when a coordinate is NULL.

    Coordinates print as the shortest text that parses back to the same
    double.  The credential is not part of the URL: the transport adds it
    when it sends the request, so it never reaches a column or a plan.
    """
    return F.concat(
        F.lit(endpoint), F.lit("?lat="), lat.cast("string"), F.lit("&lon="), lon.cast("string")
    )
