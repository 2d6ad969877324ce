"""GET requests for JSON objects, with timeouts and retries. This runs inside tasks."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

Answer = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], Answer]


def http_get(url: str, headers: Mapping[str, str], timeout_seconds: float) -> Answer:
    """The status and body of a GET request; both are ``None`` if no answer came."""
    try:
        with urlopen(
            Request(url, headers=dict(headers)), timeout=timeout_seconds
        ) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as refusal:
        return refusal.code, refusal.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """How to call a service.

    A call that times out, is throttled, meets a server fault or is cut off is tried up to
    ``attempts`` times, with pauses that double from ``first_pause_seconds``.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 4
    timeout_seconds: float = 30
    first_pause_seconds: float = 0.5
    transport: Transport = http_get

    def calls(self, url: str) -> Iterator[dict]:
        """A record of every attempt, the failed ones included."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, self.headers, self.timeout_seconds)
            received_at = datetime.now(UTC).replace(tzinfo=None)
            yield {
                "attempt": attempt,
                "received_at": received_at,
                "http_status": status,
                "body_text": body,
            }
            if not _is_retryable(status, body):
                return


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status != 200:
        return status is None or status in (408, 429) or status >= 500
    try:
        return not isinstance(json.loads(body or ""), dict)
    except ValueError:
        return True
