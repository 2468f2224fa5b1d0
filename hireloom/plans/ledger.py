"""Ledger tables for idempotent request processing.

A job commits each request's verdict together with its effects. This quarantines rejected requests for
inspection and lets a rerun pick up exactly the unprocessed requests, including late-arriving ones.
"""

from pyspark.sql import DataFrame

from hireloom.functions.sql import is_in
from hireloom.operators.app_log import requests
from hireloom.sources.layout import Layout
from hireloom.sources.store import Store
from hireloom.sources.tables import Table


def ledger(name: str) -> Table:
    """Define a table of logged requests and their verdicts, sorted for lookups by ``seq``."""
    schema = "seq BIGINT, logged_at TIMESTAMP, name STRING, target_id STRING, payload STRING, verdict STRING"
    return Table(name, schema, layout=Layout(("seq",)))


def get_unprocessed_requests(
    store: Store, ledger_table: Table, log: DataFrame, *request_names: str
) -> DataFrame:
    """Return the requests in ``log`` with the given names that are not yet in ``ledger_table``."""
    processed = store.read_matching(
        ledger_table, log.filter(is_in("name", request_names)), ["seq"]
    )
    return requests(log, *request_names).join(
        processed.select("seq"), "seq", "left_anti"
    )
