"""Send the requests in a request table to a web service from the executors."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame


class Response(NamedTuple):
    """An HTTP response. All fields are null after a timeout or a connection error."""

    http_status: int | None = None
    content_type: str | None = None
    content: bytes | None = None


Transport = Callable[[str, Mapping[str, str], float], Response]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a single GET request (the default transport).

    Failures are returned rather than raised, so they are recorded in the landing table.
    """
    request = urllib.request.Request(url, headers=headers)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            # A file: URL, as used to replay a local mirror, has no status.
            return Response(
                response.status or 200,
                response.headers.get("Content-Type"),
                response.read(),
            )
    except (OSError, http.client.HTTPException):
        return Response()


@dataclass(frozen=True)
class Service:
    """Connection settings and concurrency limit for a web service.

    If set, ``replay`` is used instead of the transport. It takes the whole request table and the
    timeout, and returns the same output as :func:`send`, e.g. by joining recorded responses.
    """

    base_url: str
    max_concurrency: int = 8
    timeout_seconds: float = 60
    headers: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = http_get
    replay: Callable[[DataFrame, float], DataFrame] | None = None


def send(requests: DataFrame, service: Service) -> DataFrame:
    """Send each request and add ``fetched_at`` and the :class:`Response` fields to its row.

    Each task sends one request at a time, so the number of partitions caps the load on the
    service. Every action resends the requests, so materialize the result before using it.
    """
    if service.replay is not None:
        return service.replay(requests, service.timeout_seconds)

    def fetch_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                path = urllib.parse.quote(request["request_path"], safe="/,@")
                url = service.base_url.rstrip("/") + path
                response = service.transport(
                    url, service.headers, service.timeout_seconds
                )
                fetch_metadata = {"fetched_at": pd.Timestamp.now("UTC")}
                yield pd.DataFrame([request | fetch_metadata | response._asdict()])

    response_schema = (
        "fetched_at timestamp, http_status int, content_type string, content binary"
    )
    return requests.repartition(service.max_concurrency).mapInPandas(
        fetch_responses, f"{requests.schema.toDDL()}, {response_schema}"
    )
