"""JSON-RPC client used by each task to fetch a chunk of blocks."""

from __future__ import annotations

import http.client
import json
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from chaintally.settings import Settings
from chaintally.sources.replies import GET_BLOCK, GET_LOGS, GET_RECEIPT

Transport = Callable[[str], str]


@dataclass
class HttpTransport:
    """Persistent HTTP transport. The URL often contains an API key, so it is omitted from plans, logs and errors."""

    url: str = field(repr=False)
    timeout_seconds: float = 30.0
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __call__(self, request: str) -> str:
        endpoint = urlsplit(self.url)
        if self._connection is None:
            connection_cls = (
                http.client.HTTPSConnection
                if endpoint.scheme == "https"
                else http.client.HTTPConnection
            )
            self._connection = connection_cls(
                endpoint.hostname, endpoint.port, timeout=self.timeout_seconds
            )
        try:
            path = (endpoint.path or "/") + (
                f"?{endpoint.query}" if endpoint.query else ""
            )
            self._connection.request(
                "POST", path, request.encode(), {"Content-Type": "application/json"}
            )
            return self._connection.getresponse().read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            self._connection.close()
            raise

    def __reduce__(self) -> tuple:
        """Exclude the connection when pickling so that each task opens its own."""
        return type(self), (self.url, self.timeout_seconds)


@dataclass
class Call:
    """An RPC call with each attempt's response body (None if no response) and its result (None until it succeeds)."""

    method: str
    params: Sequence[object]
    block_number: int | None = None
    bodies: list[str | None] = field(default_factory=list)
    result: object = None


@dataclass(frozen=True)
class RpcClient:
    """Sends calls in batches of `batch_size`, trying each up to `attempts` times with exponential backoff."""

    transport: Transport
    attempts: int = 4
    pause_seconds: float = 0.5
    batch_size: int = 100

    def make(self, calls: list[Call]) -> list[Call]:
        """Execute `calls`, update them in place and return them. Only failed calls are retried."""
        for attempt in range(self.attempts):
            pending = [call for call in calls if call.result is None]
            if pending and attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            for offset in range(0, len(pending), self.batch_size):
                self._try(pending[offset : offset + self.batch_size])
        return calls

    def fetch_chunk(
        self, numbers: list[int], methods: Collection[str], settings: Settings
    ) -> Iterator[list[Call]]:
        """Execute `methods` for the block `numbers`, sorted ascending, and yield one list of calls per method."""
        blocks = self.make(
            [
                Call(GET_BLOCK, [hex(number), GET_RECEIPT in methods], number)
                for number in numbers
            ]
        )
        yield blocks
        if GET_RECEIPT in methods:
            txs = (
                (block.block_number, tx_hash)
                for block in blocks
                for tx_hash in _extract_tx_hashes(block.result)
            )
            yield self.make(
                [Call(GET_RECEIPT, [tx_hash], number) for number, tx_hash in txs]
            )
        if GET_LOGS in methods:
            yield self._logs(numbers, settings)

    def _try(self, calls: list[Call]) -> None:
        batch = [
            {"jsonrpc": "2.0", "id": i, "method": c.method, "params": c.params}
            for i, c in enumerate(calls)
        ]
        try:
            body = self.transport(json.dumps(batch))
        except (OSError, http.client.HTTPException):
            body = None
        replies = _parse_batch_response(body)
        for request_id, call in enumerate(calls):
            if replies is None:
                call.bodies.append(body)
            elif request_id in replies:
                call.bodies.append(json.dumps(replies[request_id]))
                call.result = (
                    replies[request_id].get("result")
                    if replies[request_id].get("error") is None
                    else None
                )
            else:
                call.bodies.append(None)

    def _logs(self, numbers: list[int], settings: Settings) -> list[Call]:
        """Fetch the range's logs in one call and record one `Call` per block. Bisect ranges that the node rejects."""
        block_range = {"fromBlock": hex(numbers[0]), "toBlock": hex(numbers[-1])}
        log_filter = {
            "address": settings.token_contract,
            "topics": [settings.transfer_topic],
        }
        (call,) = self.make([Call(GET_LOGS, [block_range | log_filter], numbers[0])])
        if len(numbers) == 1:
            return [call]
        if not any(call.bodies):
            return [
                Call(GET_LOGS, call.params, number, call.bodies) for number in numbers
            ]
        logs = _group_logs_by_block(call.result, range(numbers[0], numbers[-1] + 1))
        if logs is None:
            midpoint = len(numbers) // 2
            return self._logs(numbers[:midpoint], settings) + self._logs(
                numbers[midpoint:], settings
            )
        bodies = {
            number: json.dumps({"jsonrpc": "2.0", "id": 0, "result": logs[number]})
            for number in numbers
        }
        return [
            Call(GET_LOGS, call.params, number, [*call.bodies[:-1], body])
            for number, body in bodies.items()
        ]


def _parse_batch_response(body: str | None) -> dict[int, dict] | None:
    """Return the replies keyed by request ID, or None if `body` is not a valid batch response."""
    try:
        replies = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(replies, list):
        return None
    return {
        reply["id"]: reply
        for reply in replies
        if isinstance(reply, dict) and isinstance(reply.get("id"), int)
    }


def _group_logs_by_block(result: object, numbers: range) -> dict[int, list] | None:
    """Group logs by block number. Return None unless `result` is a list of logs, all from blocks in `numbers`."""
    logs: dict[int, list] = {number: [] for number in numbers}
    try:
        for log in result:
            logs[int(log["blockNumber"], 16)].append(log)
    except (KeyError, TypeError, ValueError):
        return None
    return logs if isinstance(result, list) else None


def _extract_tx_hashes(block: object) -> list[str]:
    transactions = block.get("transactions") if isinstance(block, dict) else None
    if not isinstance(transactions, list):
        return []
    return [
        tx["hash"] for tx in transactions if isinstance(tx, dict) and tx.get("hash")
    ]
