"""Shuffle many small entries by batching them into few Spark rows.

A message (or parcel) is one row that holds, as packed arrays, all entries sent from one group to
another. With one message per pair of groups, a million groups would degrade to one row per entry.
Large group counts therefore use a two-stage shuffle through relays. The number of messages that
each sender, relay and receiver handles is then about the square root of the group count. Both
strategies deliver the same entries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from rallyframe.llm import ragged

MESSAGE_SCHEMA = "receiver int, sender int, columns array<binary>"

# At this many groups, a sender with a million entries averages fewer than ten per direct message.
MOST_DIRECT_GROUPS = 2**17


@dataclass(frozen=True)
class Route:
    """Routes messages from sender groups to receiver groups, both numbered from zero.

    Each range of ``stride`` senders has one relay for each range of ``stride`` receivers. A stride
    of 1 needs no relays.
    """

    stride: int

    @classmethod
    def between(cls, num_groups: int) -> "Route":
        return cls(
            1 if num_groups <= MOST_DIRECT_GROUPS else math.isqrt(num_groups - 1) + 1
        )

    def pack(
        self, group_key: pa.ChunkedArray, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack entries into messages from the group identified by the ``group_key`` column.

        The message count is lowest if ``receivers`` is sorted, or in the order `unpack` returned.
        """
        sender = group_key[0].as_py()
        if self.stride == 1:
            return _build_messages(sender, receivers, columns)
        relays = sender - sender % self.stride + receivers // self.stride
        return _build_messages(sender, relays, [*columns, receivers.astype(np.int32)])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Group messages by their final ``receiver``, forwarding them through relays if needed."""
        if self.stride > 1:
            parcels = parcels.groupBy("receiver").applyInArrow(forward, MESSAGE_SCHEMA)
        return parcels.groupBy("receiver")

    def unpack(self, parcels: pa.Table, *dtypes: type) -> list[np.ndarray]:
        """Return each delivered entry's sender, followed by the columns passed to `pack`."""
        columns = [
            _get_payload_column(parcels, i)[0].view(dtype)
            for i, dtype in enumerate(dtypes)
        ]
        if self.stride == 1:
            return [_repeat_senders(parcels, 0, columns[0].itemsize), *columns]
        return [_get_payload_column(parcels, len(dtypes))[0].view(np.int32), *columns]


def forward(parcels: pa.Table) -> pa.Table:
    """Repack one relay's messages, replacing the receivers in the last column with the senders."""
    last_index = len(parcels["columns"][0]) - 1
    receivers = _get_payload_column(parcels, last_index)[0].view(np.int32)
    payloads = (_get_payload_column(parcels, i)[0] for i in range(last_index))
    columns = [data.view(f"u{len(data) // len(receivers)}") for data in payloads]
    columns.append(_repeat_senders(parcels, last_index, receivers.itemsize))
    order = np.argsort(receivers, kind="stable")
    relay = parcels["receiver"][0].as_py()
    return _build_messages(
        relay, receivers[order], [column[order] for column in columns]
    )


def _build_messages(
    sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Build one message for each run of consecutive equal receivers."""
    runs = ragged.run_offsets(receivers)
    num_messages = len(runs) - 1
    num_columns = len(columns)
    by_column = pa.concat_arrays(
        [ragged.to_binaries(column, runs) for column in columns]
    )
    by_message = by_column.take(
        np.arange(num_messages * num_columns)
        .reshape(num_columns, num_messages)
        .T.reshape(-1)
    )
    return pa.table(
        {
            "receiver": receivers[runs[:-1]].astype(np.int32),
            "sender": np.full(num_messages, sender, np.int32),
            "columns": ragged.to_lists(
                by_message, num_columns * np.arange(num_messages + 1)
            ),
        }
    )


def _get_payload_column(parcels: pa.Table, place: int) -> tuple[np.ndarray, np.ndarray]:
    return ragged.to_bytes(pc.list_element(parcels["columns"].combine_chunks(), place))


def _repeat_senders(parcels: pa.Table, place: int, entry_bytes: int) -> np.ndarray:
    """Repeat each message's sender once per entry in the payload column at index ``place``."""
    byte_lengths = pc.binary_length(
        pc.list_element(parcels["columns"].combine_chunks(), place)
    )
    return np.repeat(
        parcels["sender"].to_numpy(), byte_lengths.to_numpy() // entry_bytes
    )
