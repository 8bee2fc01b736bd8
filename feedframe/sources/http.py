"""HTTP fetching of a request table, one GET per row.

Concurrency is bounded by the number of partitions (one client per task,
requests sent one after another inside a task), and each request has a
timeout.  The ``transport`` is a picklable callable ``(url, timeout, attempt)
-> (status, body)``, with attempts counted from 1 for each request; it adds any
credential itself, so credentials never
appear in a column, a plan or an error text.  A transport error becomes a
row with NULL status and the error text, after ``retries`` further tries.

Fetching is a side effect inside a lazy plan: every action re-runs it.
Store the result (``fetch_and_store``) before branching from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Transport = Callable[[str, float, int], tuple[int, str | None]]

REPLY_SCHEMA = "tries INT, status INT, body STRING, error STRING"


def urllib_transport(credential_param: str | None = None, credential: str | None = None) -> Transport:
    """A transport built on the standard library; the credential is appended here."""

    def send(url: str, timeout: float, attempt: int) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        full = url
        if credential_param and credential:
            full = f"{url}&{credential_param}={credential}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return send


def http_fetch(
    requests: DataFrame,
    transport: Transport,
    url_col: str = "url",
    timeout: float = 10.0,
    partitions: int = 8,
    retries: int = 1,
) -> DataFrame:
    """The columns of ``requests`` with ``tries``, ``status``, ``body`` and ``error`` of each.

    ``partitions`` is the most requests in flight at once, so it follows from what the
    endpoint can bear, not from the size of the table.  A request without a URL is not
    sent and has 0 tries.
    """
    import pandas as pd

    def get(url: str | None) -> tuple[int, int | None, str | None, str | None]:
        if url is None:
            return 0, None, None, "no url"
        for attempt in range(1, retries + 2):
            try:
                status, body = transport(url, timeout, attempt)
                return attempt, int(status), body, None
            except Exception as exc:
                # Report the failure kind, not its text, which may echo the URL with a key.
                error = type(exc).__name__
        return retries + 1, None, None, error

    def fetch(batches):
        for pdf in batches:
            replies = list(zip(*map(get, pdf[url_col]))) or [()] * 4
            kinds = {"tries": "Int32", "status": "Int32", "body": "object", "error": "object"}
            yield pdf.assign(**{c: pd.Series(v, pdf.index, k) for (c, k), v in zip(kinds.items(), replies)})

    schema = StructType([*requests.schema.fields, *StructType.fromDDL(REPLY_SCHEMA).fields])
    return requests.repartition(partitions).mapInPandas(fetch, schema)


def fetch_and_store(requests: DataFrame, transport: Transport, path: str, **options) -> DataFrame:
    """Fetch once, store the responses as Parquet and return the stored table."""
    http_fetch(requests, transport, **options).write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)
