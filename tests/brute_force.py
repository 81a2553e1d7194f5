"""Pure-Python reference implementations of the loader and models, used to verify the Spark jobs on small inputs."""

import gzip
import hashlib
import json
import re
from collections import namedtuple
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from viewledger import schemas

Staged = namedtuple("Staged", schemas.STAGING)
Fact = namedtuple("Fact", schemas.FACT)


def parse_file_records(content: bytes) -> list | None:
    """Parse the records of a gzipped JSON Lines file. Return None for a zero-byte or corrupt file."""
    if not content:
        return None
    try:
        values = [
            json.loads(line)
            for line in gzip.decompress(content).decode().split("\n")
            if line.strip()
        ]
    except (OSError, EOFError, ValueError):
        return None
    return [
        row
        for value in values
        for row in (value if isinstance(value, list) else [value])
    ]


def expected_raw_rows(
    files: list[tuple], base_ingested_at: datetime, skip_corrupt_dates: bool = True
) -> list[tuple]:
    """Return the expected raw rows for landed files. Each date is ingested one second after the previous date."""
    files_by_date = {}
    for key, _, content in files:
        if match := re.match(r"raw/entity=videos/date=(\d{4}-\d\d-\d\d)/", key):
            files_by_date.setdefault(match[1], {})[key] = parse_file_records(content)
    rows = []
    for index, (date_str, contents) in enumerate(sorted(files_by_date.items())):
        if _is_date(date_str) and not (
            skip_corrupt_dates and None in contents.values()
        ):
            lineage = (
                date.fromisoformat(date_str),
                base_ingested_at + timedelta(seconds=index),
            )
            rows += [
                (json.dumps(row), *lineage, key)
                for key, records in contents.items()
                for row in records or []
            ]
    return rows


def typed(raw_rows: list[tuple]) -> list[Staged]:
    rows = []
    for payload, *lineage in raw_rows:
        try:
            get = json.loads(payload).get
            published_at, extracted_at = (
                _parse_iso(datetime, get(name))
                for name in ("published_at", "extracted_at")
            )
            row = Staged(
                *map(
                    get,
                    ("video_id", "channel_id", "title", "channel_title", "description"),
                ),
                published_at and published_at.replace(tzinfo=None),
                *(int(get(name) or 0) for name in schemas.COUNTERS),
                get("topic_categories"),
                _parse_iso(date, get("snapshot_date")),
                extracted_at
                and extracted_at.replace(tzinfo=extracted_at.tzinfo or UTC),
                *lineage,
            )
        except (AttributeError, ValueError):
            continue
        rows.append(row)
    return rows


def staged(raw_rows: list[tuple]) -> dict[tuple, Staged]:
    rows = sorted(
        typed(raw_rows),
        key=lambda row: _nulls_first_key(
            [row.ingested_at, row.extracted_at, row.source_file, *row]
        ),
    )
    return {(row.video_id, row.snapshot_date): row for row in rows}


def expected_engagement_rate(views: int, engagements: int) -> float | None:
    with localcontext(prec=60):
        return (
            float(
                (Decimal(100 * engagements) / views).quantize(
                    Decimal("0.0001"), ROUND_HALF_UP
                )
            )
            if views
            else None
        )


def fact(raw_rows: list[tuple]) -> dict[tuple, Fact]:
    rows, previous_counters = {}, {}
    for (video_id, day), row in sorted(
        staged(raw_rows).items(), key=lambda entry: entry[0][1] or date.max
    ):
        counters = (row.view_count, row.like_count, row.comment_count)
        deltas = [
            max(curr - prev, 0)
            for curr, prev in zip(counters, previous_counters.get(video_id, counters))
        ]
        previous_counters[video_id] = counters
        surrogate_key = hashlib.md5(
            f"{video_id or ''}|{day or ''}".encode()
        ).hexdigest()
        engagement_rate = expected_engagement_rate(
            row.view_count, row.like_count + row.comment_count
        )
        rows[video_id, day] = Fact(
            surrogate_key,
            video_id,
            row.channel_id,
            day,
            *deltas,
            *counters,
            engagement_rate,
        )
    return rows


def expected_fact_after_merge(
    existing: dict[tuple, Fact], raw_rows: list[tuple]
) -> dict[tuple, Fact]:
    """Return the expected fact table after an incremental merge with a two-day lookback."""
    watermark = max(filter(None, (day for _, day in existing)), default=None)
    if watermark is None:
        return existing | fact(raw_rows)
    return existing | {
        key: row
        for key, row in fact(raw_rows).items()
        if key[1] and key[1] >= watermark - timedelta(2)
    }


def _parse_iso(target_type: type, text: str | None):
    return None if text is None else target_type.fromisoformat(text)


def _is_date(text: str) -> bool:
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def _nulls_first_key(value) -> tuple:
    if value is None:
        return ()
    return (
        ([_nulls_first_key(element) for element in value],)
        if isinstance(value, list)
        else (value,)
    )
