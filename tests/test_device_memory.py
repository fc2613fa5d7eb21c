"""Test device state against the reference implementation, and run summaries against per-message processing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.operators.device_memory import (
    ABSENT,
    DEFAULT_SEQ_CAPACITY,
    DeviceState,
    summarise_run,
)
from tests.plain_collector import classify_sequence

SMALL_CAPACITY = 4
history_strategy = st.lists(
    st.tuples(st.integers(ABSENT, 9), st.integers(ABSENT, 6), st.integers(ABSENT, 1)),
    max_size=25,
)


def columns(messages):
    return [[message[index] for message in messages] for index in range(3)]


def verdicts(history, capacity=DEFAULT_SEQ_CAPACITY):
    result = DeviceState(capacity=capacity).follow(
        *columns([(seq, uptime, ABSENT) for seq, uptime in history])
    )
    return list(zip(result["status"], result["lost"], strict=True))


def test_classifies_duplicates_gaps_and_reboots():
    steps = [
        ((7, 35), ("first", 0)),
        ((8, 40), ("ok", 0)),
        ((8, 40), ("duplicate", 0)),
        ((12, 60), ("gap", 3)),
        ((1, 4), ("restart", 0)),
        ((4, 20), ("gap", 2)),
        ((3, 20), ("out_of_order", 0)),
        ((3, 20), ("duplicate", 0)),
        ((3, ABSENT), ("duplicate", 0)),
        ((3, 15), ("restart", 0)),
    ]
    assert verdicts([message for message, _ in steps]) == [
        expected for _, expected in steps
    ]


def test_state_retains_only_highest_2000_sequence_numbers():
    history = [(seq, 0) for seq in [*range(1, 2002), 2, 1, 1]]
    assert [status for status, _ in verdicts(history)[-3:]] == [
        "duplicate",
        "out_of_order",
        "out_of_order",
    ]


@settings(max_examples=1000, deadline=None)
@given(history_strategy)
def test_sequence_classification_matches_reference_implementation(messages):
    history = [(seq, uptime) for seq, uptime, _ in messages if seq != ABSENT]
    nullable_history = [
        (seq, None if uptime == ABSENT else uptime) for seq, uptime in history
    ]
    assert verdicts(history, SMALL_CAPACITY) == classify_sequence(
        nullable_history, SMALL_CAPACITY
    )


@settings(max_examples=3000, deadline=None)
@given(history_strategy, history_strategy)
def test_applying_run_summary_matches_processing_each_message(prior_messages, messages):
    expected_state = DeviceState(capacity=SMALL_CAPACITY)
    expected_state.follow(*columns(prior_messages))
    actual_state = DeviceState.thawed(expected_state.frozen(), SMALL_CAPACITY)
    expected_state.follow(*columns(messages))
    actual_state.skip(summarise_run(*columns(messages), SMALL_CAPACITY))
    assert actual_state == expected_state


@pytest.mark.parametrize(
    "message",
    [
        pytest.param(lambda i: (i, i // 5), id="steady"),
        pytest.param(lambda i: (i % 300, i % 300), id="rebooting"),
        pytest.param(lambda i: (50_000 - i, 50_000 - i), id="newest first"),
        pytest.param(lambda i: (7, 7), id="copies"),
        pytest.param(lambda i: (i % 9000, ABSENT), id="without uptime"),
    ],
)
def test_run_summary_size_is_bounded(message):
    summary = summarise_run(
        *columns([(*message(index), ABSENT) for index in range(50_000)])
    )
    assert len(summary.takeovers) <= 4
    assert sum(map(len, summary.stretches)) <= 4000
