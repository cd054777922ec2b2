"""Process a stream of requests for any number of tables in a long-running query."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from instep.plans.journal import Journal
from instep.plans.request_json import request_from_json
from instep.session import create_local_df
from instep.streaming.deliveries import Inbox, list_batches
from instep.streaming.ordering import Subscription, start_ordered_stream

# Each request is a single-row batch containing its sequence number and JSON payload.
REQUEST_SCHEMA = "batch_no int, request string"


def send_requests(
    spark: SparkSession, inbox: Inbox, payloads: Sequence[str], after: int = 0
) -> int:
    """Send JSON requests numbered from ``after + 1``, and return the ``after`` value for the next call."""
    requests_df = create_local_df(
        spark, REQUEST_SCHEMA, list(enumerate(payloads, start=after + 1))
    )
    inbox.deliver(requests_df, list_batches(requests_df, follows=after or None))
    return after + len(payloads)


def serve_requests(subscription: Subscription, journal: Journal) -> StreamingQuery:
    """Execute incoming requests in sequence order, recording one response per request in the journal.

    If a request fails or cannot be parsed, the error is recorded as its response and processing continues.
    Requests reference their data by path only; all row processing runs as Spark jobs.
    """
    warehouse = journal.warehouse

    def process_requests(df: DataFrame, _: list[int]) -> None:
        for batch_no, payload in (
            df.select("batch_no", "request")
            .distinct()
            .orderBy("batch_no")
            .toLocalIterator()
        ):
            journal.read_and_answer(
                batch_no, partial(request_from_json, warehouse.spark, payload)
            )

    return start_ordered_stream(
        subscription, warehouse, journal.name, process_requests, journal.last_request
    )
