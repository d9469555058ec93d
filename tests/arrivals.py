"""Synthetic pages and updates for incremental ingestion and streaming tests."""

import json
from datetime import UTC, datetime, timedelta

from citelake.sources import raw_zone
from tests.odd_corpus import START
from tests.support import as_tuples


def page(
    page_id: int,
    work_ids: list[str],
    hour: int = 12,
    batch_id: str = "b1",
    day: int = 5,
) -> tuple:
    body = json.dumps({"results": [{"id": work_id} for work_id in work_ids]})
    return page_id, "openalex", batch_id, datetime(2026, 1, day, hour, tzinfo=UTC), body


def update(update_id: int, work_id: str, title: str | None, minute: int = 0) -> dict:
    return {
        "update_id": update_id,
        "sent_at": START + timedelta(minutes=minute),
        "work_id": work_id,
        "title": title,
    }


def read_ingested_ids(spark, raw_zone_path) -> list[str]:
    return [
        work_id
        for (work_id,) in as_tuples(
            raw_zone.read_raw_zone(spark, str(raw_zone_path), "openalex"), "openalex_id"
        )
    ]
