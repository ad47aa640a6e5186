"""A file-based lease for exclusive write access to a directory, across applications and machines.

Each writer creates its own lease file and then checks for others. Of two concurrent writers, at
least one sees the other, so the file system only needs list-after-write consistency. The holder
renews its file periodically; if the holder crashes, the lease expires. Lease file ages are
measured using only the file system's clock.
"""

import logging
import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from homefeed import storage

LEASE_DURATION = timedelta(minutes=2)
ACQUIRE_TIMEOUT = timedelta(hours=1)

_RENEWALS_PER_LEASE = 8
# A holder stops writing after this fraction of the duration, well before another can take over.
_SAFE_LEASE_FRACTION = 0.75
_POLL_SECONDS = 0.25
_MAX_BACKOFF_SECONDS = 1.0
_LOG = logging.getLogger(__name__)
_TRANSFERRED_LEASES: set["Lease"] = set()


class LeaseError(RuntimeError):
    """Another writer holds the lease, or may have taken it over."""


class Lease:
    """Acquires the lease for `role`, or raises `LeaseError`. The lease is held until released."""

    def __init__(
        self,
        spark: SparkSession,
        lease_dir: str,
        role: str,
        duration: timedelta = LEASE_DURATION,
    ):
        for other in list(_TRANSFERRED_LEASES):
            if other._folder == lease_dir:
                other._release_if_done()
        self._spark = spark
        self._folder = lease_dir
        self._seconds = duration.total_seconds()
        self._name = f"{role}.{round(1000 * self._seconds)}.{uuid.uuid4().hex}"
        self._own = storage.OwnedFolderRegistry(spark)
        self._file = self._own.claim(f"{lease_dir}/{self._name}")
        self._file_lock = threading.Lock()
        self._use_lock = threading.Lock()
        self._released = threading.Event()
        self._query: StreamingQuery | None = None

        self._renew()
        if other_holder := self._rival():
            self.release()
            raise LeaseError(f"{lease_dir} is held by the {other_holder}")
        self._own.release_at_exit(self._file)
        threading.Thread(target=self._keep, name=f"lease-{role}", daemon=True).start()

    def __enter__(self) -> "Lease":
        return self

    def __exit__(self, *error) -> None:
        self.release()

    def confirm(self) -> None:
        """Raise if released or expired. Call before each write to stop a stalled holder."""
        if self._released.is_set() or self._has_lapsed():
            raise LeaseError(f"the lease on {self._folder} has lapsed")

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Hold the lease throughout a streaming write, even if the query is stopped meanwhile."""
        with self._use_lock:
            self.confirm()
            yield
            self.confirm()

    def hand_over(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Start a streaming query and hold the lease until it terminates."""
        try:
            self._query = start_query()
        except BaseException:
            self.release()
            raise
        _TRANSFERRED_LEASES.add(self)
        return self._query

    def release(self) -> None:
        with self._file_lock:
            self._released.set()
            self._own.release(self._file)
        _TRANSFERRED_LEASES.discard(self)

    def _rival(self) -> str | None:
        entries = {
            entry.name: entry for entry in storage.listing(self._spark, self._folder)
        }
        now = entries.pop(self._name).modified
        for name, entry in entries.items():
            role, duration_ms, _ = name.rsplit(".", 2)
            if (remaining_ms := entry.modified + int(duration_ms) - now) > 0:
                return f"{role}; if that has died, its lease lapses in {remaining_ms / 1000:.0f} s"
        return None

    def _renew(self) -> None:
        started_at = time.time()
        storage.write_text(self._spark, self._file)
        self._renewed_at = started_at

    def _has_lapsed(self) -> bool:
        return time.time() - self._renewed_at > _SAFE_LEASE_FRACTION * self._seconds

    def _release_if_done(self) -> None:
        if self._query and not self._query.isActive and not self._use_lock.locked():
            self.release()

    def _keep(self) -> None:
        while not self._released.wait(_POLL_SECONDS) and not self._has_lapsed():
            try:
                self._release_if_done()
                with self._file_lock:
                    is_due = (
                        time.time() - self._renewed_at
                        > self._seconds / _RENEWALS_PER_LEASE
                    )
                    if is_due and not self._released.is_set():
                        self._renew()
            except (Py4JError, OSError) as error:
                _LOG.warning("could not renew the lease on %s: %s", self._folder, error)


def acquire_lease(
    spark: SparkSession, lease_dir: str, role: str, timeout: timedelta = ACQUIRE_TIMEOUT
) -> Lease:
    """Acquire a per-write lease, retrying while it is held. Raises `LeaseError` after `timeout`.

    Also waits for a crashed holder's lease to expire, so a restarted job resumes automatically.
    """
    deadline = time.monotonic() + timeout.total_seconds()
    has_warned = False
    while True:
        try:
            return Lease(spark, lease_dir, role)
        except LeaseError as error:
            if time.monotonic() >= deadline:
                raise
            if not has_warned:
                _LOG.warning("waiting, as %s", error)
                has_warned = True
        # Concurrent writers may both back off, so add jitter to keep their retries from colliding.
        time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))
