"""Receivers, which take a DataFrame of documents and return a DataFrame of delivery attempts."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulcast.delivery.posting import PostingPolicy, Transport, post_documents
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.joins import prefilter_by_keys
from haulcast.sources.files import Location
from haulcast.sources.schemas import TABLE_SCHEMAS, to_ddl


class Receiver(Protocol):
    @property
    def portion(self) -> int | None:
        """Maximum batch size for `answer`, or None if repeating a call has no cost."""

    def answer(
        self, documents: DataFrame, feed: str, run_started: datetime
    ) -> DataFrame:
        """Deliver outbox documents and return the attempts in the `delivery_attempts` schema.

        Reading the result must not trigger another delivery. Attempts for other keys are ignored,
        and a document with no attempts counts as a transient failure.
        """


@dataclass(frozen=True)
class LiveReceiver:
    """Receiver that posts documents and stores every attempt under `attempt_log`."""

    transport: Transport
    attempt_log: Location
    policy: PostingPolicy = PostingPolicy()

    @property
    def portion(self) -> int:
        return self.policy.portion

    def answer(
        self, documents: DataFrame, feed: str, run_started: datetime
    ) -> DataFrame:
        batch_dir = (
            self.attempt_log / f"{run_started:%Y%m%dT%H%M%S}-{feed}-{uuid4().hex[:12]}"
        )
        attempts_df = post_documents(
            documents, self.transport, self.policy
        ).withColumns(
            {"feed": lit(feed), "run_started_utc": timestamp_ntz_literal(run_started)}
        )
        attempts_df.write.parquet(batch_dir.uri)
        return _read_attempts(batch_dir)

    def attempts(self) -> DataFrame:
        """Return the attempts from all runs, in the schema the delivery reports expect."""
        return _read_attempts(self.attempt_log)


@dataclass(frozen=True)
class ReplayReceiver:
    """Receiver that replays recorded responses, for dry runs or when another service posts.

    Only attempts matching the run's start time are returned, unless `any_run` is set.
    """

    attempts: DataFrame
    any_run: bool = False
    portion: int | None = None

    def answer(
        self, documents: DataFrame, feed: str, run_started: datetime
    ) -> DataFrame:
        attempts_df = self.attempts.filter(col("feed") == feed)
        if self.any_run:
            return prefilter_by_keys(attempts_df, documents, "natural_key")
        return attempts_df.filter(
            col("run_started_utc") == timestamp_ntz_literal(run_started)
        )


def _read_attempts(location: Location) -> DataFrame:
    reader = location.spark.read.schema(to_ddl(TABLE_SCHEMAS["delivery_attempts"]))
    return reader.parquet(location.uri, recursiveFileLookup=True)
