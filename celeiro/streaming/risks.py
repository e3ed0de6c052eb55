"""Append climate-risk files to the fact table as they land."""

from __future__ import annotations

from celeiro.lakehouse.star import StoredStar
from celeiro.plans.load import append_batch
from celeiro.plans.zoning import RISKS
from celeiro.streaming.inbox import MicroBatch, StreamJob


def add_risks(star: StoredStar, batch: MicroBatch) -> None:
    """Append the batch. The fact table has no key and keeps duplicates, so replays are detected by batch name."""
    append_batch(star, RISKS, batch.rows, batch.name)


RISK_LOAD_JOB = StreamJob("risk-load", RISKS.feed, add_risks)
