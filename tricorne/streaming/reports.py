"""Report row construction for the streaming triangle count estimate."""

import logging
from datetime import UTC, datetime
from fractions import Fraction
from math import comb, floor
from typing import Any

ESTIMATE_REPORT_SCHEMA = (
    "batch_no BIGINT, batch_edges BIGINT, edges_seen BIGINT, sample_size BIGINT, phase STRING, admitted BIGINT, "
    "sample_triangles BIGINT, xi DOUBLE, estimate BIGINT, estimate_rounded_xi BIGINT, "
    "started_at TIMESTAMP, sampled_at TIMESTAMP, finished_at TIMESTAMP"
)

log = logging.getLogger(__name__)


def log_event_time(event: str) -> str:
    """Log an event with the current UTC time and return the ISO timestamp for use in a report row."""
    now = datetime.now(UTC).isoformat()
    log.info("%s at %s", event, now)
    return now


def build_estimate_row(
    batch_no: int,
    batch_edges: int,
    edges_seen: int,
    capacity: int,
    admitted: int,
    sample_triangles: int,
) -> dict[str, Any]:
    """Compute and log a batch's metrics. Mirrors ``functions.estimator`` for a single row, using exact arithmetic."""
    xi = max(Fraction(1), Fraction(comb(edges_seen, 3), comb(capacity, 3)))
    if edges_seen <= capacity:
        phase = "fill"
    else:
        phase = "replace" if edges_seen - batch_edges >= capacity else "top_up"
    row = {
        "batch_no": batch_no,
        "batch_edges": batch_edges,
        "edges_seen": edges_seen,
        "sample_size": min(edges_seen, capacity),
        "phase": phase,
        "admitted": admitted,
        "sample_triangles": sample_triangles,
        "xi": float(xi),
        "estimate": _as_bigint(_round_half_up(xi * sample_triangles)),
        "estimate_rounded_xi": _as_bigint(_round_half_up(xi) * sample_triangles),
    }
    if not admitted:
        log.warning(
            "batch %d admitted none of its %d edges to the sample",
            batch_no,
            batch_edges,
        )
    log.info("%s", " ".join(f"{name}={value}" for name, value in row.items()))
    return row


def _as_bigint(value: int) -> int | None:
    return value if value < 2**63 else None


def _round_half_up(value: Fraction) -> int:
    return floor(value + Fraction(1, 2))
