"""Post documents from the executors, with retries and a limit on concurrent requests.

Executor-side code depends only on the standard library and Arrow and is pickled by value, so
this package does not need to be installed on the executors.
"""

import http.client
import random
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.functions.responses import TRANSIENT_CODES
from haulcast.settings import MAX_ATTEMPTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Response code recorded for an internal error. Like any unknown code, it is not retried.
UNEXPECTED_ERROR = 0

_ATTEMPT_SCHEMA = pa.schema(
    {
        "natural_key": pa.string(),
        "attempt_no": pa.int32(),
        "attempted_at_utc": pa.timestamp("us"),
        "response_code": pa.int32(),
        "response_body": pa.string(),
    }
)


class Transport(Protocol):
    """Interface for sending requests to the receiver. Each task uses its own copy."""

    def post(self, endpoint: str, natural_key: str, body: str) -> tuple[int, str]:
        """Return the response status and body. Raise `OSError` if no response is received."""

    def close(self) -> None:
        """Close any open connection."""


@dataclass(frozen=True)
class PostingPolicy:
    """Concurrency, retry and batching settings for posting documents.

    Attributes:
        in_flight: Maximum number of concurrent requests across the cluster.
        max_attempts: Maximum number of attempts per document per run.
        first_wait: Initial backoff in seconds, doubled on each subsequent retry. Random jitter
            of up to `first_wait` is added so that tasks do not retry simultaneously.
        longest_wait: Maximum backoff in seconds.
        portion: Documents posted per recorded batch. After an interruption, at most one batch
            is resent.
    """

    in_flight: int = 5
    max_attempts: int = MAX_ATTEMPTS
    first_wait: float = 1.0
    longest_wait: float = 16.0
    portion: int = 2_000

    def waits(self) -> Iterator[float]:
        """Yield the backoff in seconds before each attempt, starting with zero."""
        yield 0.0
        for retry in range(self.max_attempts - 1):
            yield min(self.first_wait * (2**retry + random.random()), self.longest_wait)


class HttpTransport:
    """Transport that posts JSON over a single keep-alive connection.

    Redirects are not followed because the headers contain credentials.
    """

    def __init__(
        self, base_url: str, headers: Mapping[str, str], timeout: float = 30.0
    ) -> None:
        self._url = urlsplit(base_url)
        if self._url.scheme not in ("http", "https") or not self._url.hostname:
            raise ValueError("the receiver's address must be an http or https URL")
        self._headers = {
            "Content-Type": "application/json",
            "Accept": "application/json",
        }
        self._headers.update(headers)
        self._timeout = timeout
        self._connection: http.client.HTTPConnection | None = None

    def post(self, endpoint: str, natural_key: str, body: str) -> tuple[int, str]:
        path = self._url.path.rstrip("/") + endpoint
        headers = {**self._headers, "Idempotency-Key": natural_key}
        self._connection = self._connection or self._connect()
        try:
            self._connection.request("POST", path, body.encode(), headers)
            response = self._connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            self.close()
            raise ConnectionError(f"{type(error).__name__}: {error}") from error

    def close(self) -> None:
        if self._connection:
            self._connection.close()
            self._connection = None

    def _connect(self) -> http.client.HTTPConnection:
        is_https = self._url.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        return connection_cls(self._url.hostname, self._url.port, timeout=self._timeout)


def post_documents(
    documents: DataFrame, transport: Transport, policy: PostingPolicy
) -> DataFrame:
    """Post the documents lazily, returning one row per attempt.

    Every action on the result posts the documents again, so write it exactly once.

    Each of the `policy.in_flight` tasks posts its partition sequentially, oldest event first. A
    retried task resends its documents, which the receiver can deduplicate by natural key.
    """

    def post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(transport):
            for batch in batches:
                attempts = [
                    attempt
                    for document in batch.to_pylist()
                    for attempt in post_document(document, transport, policy)
                ]
                yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)

    return (
        documents.repartition(policy.in_flight, "natural_key")
        .sortWithinPartitions("event_time", "natural_key")
        .select("natural_key", "endpoint", "payload_json")
        .mapInArrow(
            post_batches, from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
        )
    )


def post_document(
    document: Mapping[str, str],
    transport: Transport,
    policy: PostingPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[dict]:
    """Post a document, retrying transient failures up to the limit, and yield every attempt.

    An unexpected error counts as a permanent failure of this document, so it does not block others.
    """
    key = document["natural_key"]
    for attempt_no, delay in enumerate(policy.waits(), start=1):
        if delay:
            sleep(delay)
        try:
            code, body = transport.post(
                document["endpoint"], key, document["payload_json"]
            )
        except OSError as error:
            code, body = None, str(error)
        except Exception as error:
            transport.close()
            code, body = UNEXPECTED_ERROR, f"{type(error).__name__}: {error}"
        now = datetime.now(UTC).replace(tzinfo=None)
        yield dict(
            zip(_ATTEMPT_SCHEMA.names, (key, attempt_no, now, code, body), strict=True)
        )
        if code is not None and not any(
            low <= code <= high for low, high in TRANSIENT_CODES
        ):
            return
