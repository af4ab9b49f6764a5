"""Pages of the marketplace API, fetched on executors.

Requests that name the same url share one question to the API.  An answer is a
row with the url, its status, the milliseconds it took and its body; a broken
connection has no status.  Answers come over HTTP, or from a table of recorded
ones, which is joined by url however large it is.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .api import classify_responses

ANSWERS = "url string, status_code int, elapsed_ms bigint, body string"
#: Seconds after which an answer comes too late to be used.
TIMEOUT = 30.0
Transport = Callable[[str], tuple[int, str]]


class FetchError(RuntimeError):
    """The API did not answer some requests, or refused them."""


def http_transport(timeout: float = TIMEOUT, headers: dict | None = None) -> Transport:
    """An HTTP GET that returns status and body, also for error statuses."""
    def get(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers or {}), timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode("utf-8", "replace")
    return get


def over_http(transport: Transport, connections: int = 16) -> Callable[[DataFrame], DataFrame]:
    """Ask the API itself, from at most ``connections`` tasks at a time.  Connections that break have an answer without a status."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                start, status, body = time.monotonic(), None, None
                try:
                    status, body = transport(url)
                except OSError:  # refused, reset and timed-out connections
                    pass
                rows.append((url, status, int(1000 * (time.monotonic() - start)), body))
            answers = pd.DataFrame(rows, columns=["url", "status_code", "elapsed_ms", "body"])
            yield answers.astype({"status_code": "Int32"})

    return lambda urls: urls.repartition(connections, "url").mapInPandas(ask, ANSWERS)


def from_recordings(recordings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answer from recorded answers, one per url.  A url without a recording has no answer."""
    return lambda urls: urls.join(recordings.select("url", "status_code", "elapsed_ms", "body"), "url")


def fetch_pages(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], timeout: float = TIMEOUT, fail_on_error: bool = True) -> DataFrame:
    """Every request with its answer and ``outcome``.

    The outcome is ``no_answer`` (nothing under this url), ``broken`` (the
    connection), ``timeout`` (the answer took longer than ``timeout`` seconds)
    or what :func:`classify_responses` makes of the answer.  Late and broken
    answers have no body.  Answers are stored first, as asking again
    may give others.  With ``fail_on_error`` the job fails if any request has no
    answer, or one with an error status.  A null url has no answer.
    """
    answers = stored(ask(requests.select("url").where("url is not null").distinct()), "api-answers")
    late = F.coalesce(F.col("elapsed_ms") > 1000 * timeout, F.lit(False))
    complete = ~late & F.col("status_code").isNotNull()
    judged = classify_responses(answers).withColumns({
        "body": F.when(complete, F.col("body")), "elements": F.when(complete, F.col("elements")),
        "outcome": F.when(late, "timeout").when(F.col("status_code").isNull(), "broken").otherwise(F.col("outcome"))})
    pages = requests.join(judged, "url", "left").withColumn("outcome", F.coalesce("outcome", F.lit("no_answer")))
    if fail_on_error:
        lost = pages.where(F.col("outcome").isin("no_answer", "broken", "timeout", "http_error")).select("url", "status_code", "outcome").limit(5).collect()
        if lost:
            raise FetchError("requests failed: " + ", ".join(f"{r.url} ({r.status_code or r.outcome})" for r in lost))
    return pages
