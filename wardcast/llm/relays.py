"""Route many small lookups to the partitions that serve them, keeping group sizes bounded as the corpus grows.

If every sender wrote directly to every partition, a hot key would skew one group, and messages would shrink to
single lookups as the partition count grows. Instead, senders are hashed into *regions* and write one message per
*range* of partitions. Each (region, range) group is a *relay*: it deduplicates lookups and forwards them to
narrower ranges. Replies follow the reverse path. Each hop is one group-by, and a few hops suffice at any scale.
"""

import math
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from wardcast.llm.arrays import (
    run_start_mask,
    to_list_array,
    pack_binary,
    unpack_binary,
)
from wardcast.session import get_shuffle_partitions

# (sender, section) identifies a message's source. Requests also list each lookup's partition, in ascending order.
ADDRESS_SCHEMA = "sender bigint, section bigint, range bigint"
REQUEST = f"{ADDRESS_SCHEMA}, parts array<int>"
REPLY = f"{ADDRESS_SCHEMA}, answers binary"

# Each partition gets its own task, up to this limit or the session's shuffle partition count, whichever is larger.
MAX_TASKS = 1 << 15


class RelayTopology(NamedTuple):
    """A route to ``n_parts`` partitions through ``n_relays`` relay levels, with about ``fan_in`` senders per group."""

    n_parts: int
    fan_in: int
    n_relays: int

    @classmethod
    def between(cls, n_senders: int, n_parts: int, max_fan_in: int) -> Self:
        """Build the route with the fewest hops within ``max_fan_in``, using the same fan-in at every hop."""
        if max_fan_in < 2:
            raise ValueError("a relay must merge at least two senders")
        n_hops = 1
        while max_fan_in**n_hops < n_senders:
            n_hops += 1
        return cls(
            n_parts,
            min(math.ceil(max(n_senders, 1) ** (1 / n_hops)), max_fan_in),
            n_hops - 1,
        )

    @property
    def span(self) -> int:
        """The number of regions, and of partitions per range, at the first hop."""
        return self.fan_in**self.n_relays

    @property
    def onward(self) -> Self:
        """The remaining route after the first relay."""
        return self._replace(n_relays=self.n_relays - 1)

    def envelopes(
        self, sender: int, section: int, parts: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the REQUEST columns for lookups to the sorted ``parts``, and each message's offset into the lookups."""
        message_starts = np.flatnonzero(run_start_mask(parts // self.span))
        offsets = np.append(message_starts, len(parts))
        columns = {
            "sender": np.full(len(message_starts), sender),
            "section": np.full(len(message_starts), section),
            "range": parts[message_starts].astype(np.int64) // self.span,
            "parts": to_list_array(parts.astype(np.int32), offsets),
        }
        return columns, offsets


class RequestHandler(Protocol):
    """Handles one type of lookup. Must not depend on the order of ``requests``, because a relay reads them twice."""

    reply_schema: str

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return the replies to all requests for one partition."""

    def merge(
        self, requests: pa.Table, sender: int, section: int, route: RelayTopology
    ) -> pa.RecordBatch:
        """Deduplicate the lookups and return the requests for the relay to forward."""

    def pass_back(self, requests: pa.Table, answers: np.ndarray) -> pa.Table:
        """Build a relay's replies from the answers to the requests it forwarded."""


def build_replies(
    requests: pa.Table, answers: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build the REPLY columns: each request's address and its slice of the one-byte ``answers``."""
    addresses = requests.select(["sender", "section", "range"])
    return addresses.append_column(
        "answers", pack_binary(answers.astype(np.uint8), offsets)
    )


def first_step(requests: DataFrame, route: RelayTopology) -> GroupedData:
    """Group requests for the first hop: by relay, or by target partition if the route has no relays."""
    if route.n_relays:
        region_expr = f"pmod(xxhash64(sender, section), {route.span}) AS region"
        return requests.selectExpr("*", region_expr).groupBy("region", "range")
    # Assign partitions to tasks round-robin, because hash partitioning would load the tasks unevenly.
    n_tasks = min(
        route.n_parts, max(MAX_TASKS, get_shuffle_partitions(requests.sparkSession))
    )
    assigned_requests = requests.selectExpr("*", f"int(range % {n_tasks}) AS task")
    return assigned_requests.repartitionById(n_tasks, col("task")).groupBy(
        "task", "range"
    )


def exchange_requests(
    requests: DataFrame, route: RelayTopology, handler: RequestHandler
) -> DataFrame:
    """Return one reply per request. The requests must have the columns built by ``route.envelopes``."""
    groups = first_step(requests, route)
    if not route.n_relays:
        return groups.applyInArrow(
            lambda group: handler.answer(group), handler.reply_schema
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        relay_key = (group[name][0].as_py() for name in ("region", "range"))
        return pa.table(handler.merge(group, *relay_key, route.onward))

    def propagate_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
        return handler.pass_back(
            group,
            unpack_binary(replies.sort_by("range")["answers"].combine_chunks())[0],
        )

    next_hop_replies = exchange_requests(
        groups.applyInArrow(forward_requests, requests.schema), route.onward, handler
    )
    return groups.cogroup(next_hop_replies.groupBy("sender", "section")).applyInArrow(
        propagate_replies, handler.reply_schema
    )
