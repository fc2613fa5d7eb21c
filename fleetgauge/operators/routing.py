"""Message routing based on topics of the form ``site/iot/<group>/<device>/<route>``."""

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.schemas import UNKNOWN_DEVICE

ROUTES = ("telemetry", "status", "pong")


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``route`` (``ignored`` for unknown topic suffixes), ``group_name`` and ``topic_device`` (null if absent)."""
    when_clauses = " ".join(
        f"WHEN endswith(topic, '/{route}') THEN '{route}'" for route in ROUTES
    )
    return messages_df.selectExpr("*", "split(topic, '/') AS _levels").selectExpr(
        *messages_df.columns,
        f"CASE {when_clauses} ELSE 'ignored' END AS route",
        "coalesce(get(_levels, 2), '') AS group_name",
        "if(size(_levels) >= 5 AND get(_levels, 3) <> '', get(_levels, 3), NULL) AS topic_device",
    )


def filter_by_routes(messages_df: DataFrame, *routes: str) -> DataFrame:
    """Keep only the messages on the given routes."""
    return messages_df.filter(
        " OR ".join(f"endswith(topic, '/{route}')" for route in routes)
    )


def summarize_route_traffic(messages_df: DataFrame) -> DataFrame:
    """Compute message count, payload bytes and first and last arrival time per route and device."""
    return (
        route_messages(messages_df)
        .groupBy(
            "route", *exprs(f"coalesce(topic_device, '{UNKNOWN_DEVICE}') AS device_id")
        )
        .agg(
            *exprs(
                "count(*) AS messages",
                "sum(octet_length(payload)) AS payload_bytes",
                "min(recv_ms) AS first_recv_ms",
                "max(recv_ms) AS last_recv_ms",
            )
        )
    )
