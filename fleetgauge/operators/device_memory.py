"""Per-device collector state and the state transitions caused by a run of messages.

Each message's status depends on earlier statuses, which no fixed set of window functions can express. This is
therefore the only collection step that runs in Python on the executors.

The *lead* is the message with the highest sequence number in the current boot. A message becomes the lead if it has
a higher sequence number, or if it indicates a reboot by having both a lower sequence number and a lower uptime.
"""

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np

# Null sentinel for sequence numbers, uptimes and round-trip times, none of which can be negative.
ABSENT = -1

# Default number of sequence numbers retained for duplicate detection. The current boot's highest ones are kept.
DEFAULT_SEQ_CAPACITY = 2000


def _is_reboot(seq: int, uptime: int, lead_seq: int, lead_uptime: int) -> bool:
    return seq < lead_seq and ABSENT < uptime < lead_uptime


def _get_highest_seqs(seqs: Iterable[int], capacity: int) -> list[int]:
    return sorted(set(seqs))[-capacity:]


class LeadCandidate(NamedTuple):
    """A message that could be the first in its run to become the lead, and the final state that would result."""

    seq: int
    uptime: int
    by_reboot: bool
    final_uptime: int
    last_boot: int | None


class RunSummary(NamedTuple):
    """The effect of a run of messages on any initial state. For typical runs, its size does not grow with run length.

    The run is split into segments at each position where its last boot could start. ``stretches`` holds the highest
    sequence numbers of each segment and is indexed by ``LeadCandidate.last_boot``.
    """

    takeovers: list[LeadCandidate]
    stretches: list[list[int]]
    rtt_ms: int


@dataclass
class DeviceState:
    """Sequence tracking state for one device.

    ``seen`` is sorted ascending and ends with the lead's sequence number. ``uptime`` is the lead's uptime, and
    ``rtt_ms`` is the round-trip time of the latest pong.
    """

    seen: list[int] = field(default_factory=list)
    uptime: int = ABSENT
    rtt_ms: int = ABSENT
    capacity: int = DEFAULT_SEQ_CAPACITY

    @classmethod
    def thawed(cls, serialised: bytes | None, capacity: int) -> Self:
        """Deserialise the output of ``frozen``, or return an empty state for None."""
        if serialised is None:
            return cls(capacity=capacity)
        values = np.frombuffer(zlib.decompress(serialised), "<i8")
        return cls(
            values[2:].cumsum()[-capacity:].tolist(), *values[:2].tolist(), capacity
        )

    def frozen(self) -> bytes:
        """Serialise the state using delta encoding and zlib compression.

        Nearly all sequence number deltas are 1, so 16 KB compresses to a few hundred bytes.
        """
        deltas = np.diff(np.array([0, *self.seen], "<i8"))
        return zlib.compress(
            np.array([self.uptime, self.rtt_ms], "<i8").tobytes() + deltas.tobytes()
        )

    @property
    def is_empty(self) -> bool:
        return not self.seen and self.rtt_ms == ABSENT

    def follow(
        self, seqs: Sequence[int], uptimes: Sequence[int], rtts: Sequence[int]
    ) -> dict[str, list]:
        """Update the state with messages in arrival order and return their status, lost and last_rtt_ms columns."""
        statuses, lost_counts, last_rtts = [], [], []
        for seq, uptime, rtt_ms in zip(seqs, uptimes, rtts, strict=True):
            status, lost = (None, 0) if seq == ABSENT else self._classify(seq, uptime)
            statuses.append(status)
            lost_counts.append(lost)
            last_rtts.append(self.rtt_ms)
            if rtt_ms != ABSENT:
                self.rtt_ms = rtt_ms
        return {"status": statuses, "lost": lost_counts, "last_rtt_ms": last_rtts}

    def _classify(self, seq: int, uptime: int) -> tuple[str, int]:
        seen = self.seen
        if not seen or _is_reboot(seq, uptime, seen[-1], self.uptime):
            self.seen, self.uptime = [seq], uptime
            return ("restart" if seen else "first"), 0
        gap_size = seq - seen[-1] - 1
        if gap_size >= 0:
            seen.append(seq)
            self.uptime = uptime
            result = ("gap" if gap_size else "ok"), gap_size
        else:
            index = bisect_left(seen, seq)
            if seen[index] == seq:
                return "duplicate", 0
            seen.insert(index, seq)
            result = "out_of_order", 0
        del seen[: -self.capacity]
        return result

    def skip(self, summary: RunSummary) -> None:
        """Apply a run summary, producing the same state as calling ``follow`` on the run's messages."""
        lead_seq = self.seen[-1] if self.seen else ABSENT
        segments = [self.seen, *summary.stretches]
        for seq, uptime, by_reboot, final_uptime, last_boot in summary.takeovers:
            if (
                _is_reboot(seq, uptime, lead_seq, self.uptime)
                if by_reboot
                else seq > lead_seq
            ):
                self.uptime = final_uptime
                if last_boot is not None:
                    segments = summary.stretches[last_boot:]
                break
        self.seen = _get_highest_seqs(chain(*segments), self.capacity)
        if summary.rtt_ms != ABSENT:
            self.rtt_ms = summary.rtt_ms


def summarise_run(
    seqs: Sequence[int],
    uptimes: Sequence[int],
    rtts: Sequence[int],
    capacity: int = DEFAULT_SEQ_CAPACITY,
) -> RunSummary:
    """Summarise a run of messages independently of the initial device state.

    The initial state only determines which message becomes the lead first; later transitions depend on the run alone.
    It is therefore enough to list the candidates with their final states, dropping any that the next one subsumes.
    """
    messages = [
        message for message in zip(seqs, uptimes, strict=True) if message[0] != ABSENT
    ]
    final_states: dict[int, tuple[int, int | None]] = {}
    candidates: list[LeadCandidate] = []
    for index, by_reboot in _iter_lead_candidates(messages):
        final_uptime, last_boot = _resolve_final_state(messages, index, final_states)
        if by_reboot and last_boot is None:
            last_boot = index
        candidate = LeadCandidate(*messages[index], by_reboot, final_uptime, last_boot)
        if candidates and _subsumes(candidate, candidates[-1]):
            candidates.pop()
        candidates.append(candidate)
    offsets = sorted(
        {0}
        | {
            candidate.last_boot
            for candidate in candidates
            if candidate.last_boot is not None
        }
    )
    segment_by_offset = {
        offset: segment_index for segment_index, offset in enumerate(offsets)
    }
    return RunSummary(
        [
            candidate._replace(last_boot=segment_by_offset.get(candidate.last_boot))
            for candidate in candidates
        ],
        [
            _get_highest_seqs((seq for seq, _ in messages[start:stop]), capacity)
            for start, stop in pairwise([*offsets, len(messages)])
        ],
        next((rtt_ms for rtt_ms in reversed(rtts) if rtt_ms != ABSENT), ABSENT),
    )


def _iter_lead_candidates(
    messages: Sequence[tuple[int, int]],
) -> Iterator[tuple[int, bool]]:
    """Yield ``(index, by_reboot)`` for each message that could be the first to replace the lead.

    Only a message with a new maximum sequence number or minimum uptime can replace a lead that no earlier message
    replaced. Messages tied at the maximum sequence number never replace a lead with that number, regardless of
    uptime, so a second minimum uptime is tracked that excludes them.
    """
    max_seq = ABSENT
    min_uptime = math.inf
    min_uptime_below_max_seq = math.inf
    for index, (seq, uptime) in enumerate(messages):
        if seq > max_seq:
            max_seq = seq
            min_uptime_below_max_seq = min_uptime
            yield index, False
        if (
            ABSENT
            < uptime
            < (min_uptime if seq == max_seq else min_uptime_below_max_seq)
        ):
            min_uptime = min(min_uptime, uptime)
            if seq < max_seq:
                min_uptime_below_max_seq = uptime
            yield index, True


def _resolve_final_state(
    messages: Sequence[tuple[int, int]],
    lead_index: int,
    cache: dict[int, tuple[int, int | None]],
) -> tuple[int, int | None]:
    """Return the final lead's uptime and the index of the last reboot after ``lead_index``, memoised in ``cache``."""
    path = [lead_index]
    for index in range(lead_index + 1, len(messages)):
        if path[-1] in cache:
            break
        if messages[index][0] > messages[path[-1]][0] or _is_reboot(
            *messages[index], *messages[path[-1]]
        ):
            path.append(index)
    final_uptime, last_boot = cache.setdefault(path[-1], (messages[path[-1]][1], None))
    for later, earlier in pairwise(reversed(path)):
        if last_boot is None and messages[later][0] < messages[earlier][0]:
            last_boot = later
        cache[earlier] = final_uptime, last_boot
    return cache[lead_index]


def _subsumes(later: LeadCandidate, earlier: LeadCandidate) -> bool:
    """Return whether ``later`` replaces every lead that ``earlier`` does, with the same final state."""
    if later[2:] != earlier[2:]:
        return False
    return not later.by_reboot or (
        later.seq <= earlier.seq and later.uptime <= earlier.uptime
    )
