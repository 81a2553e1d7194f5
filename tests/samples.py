"""Builders for synthetic test records, raw rows and landing files. Malformed samples are intentional."""

import gzip
import json
import random
from datetime import date, datetime, time, timedelta

ABSENT = object()


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-09-01."""
    return date(2026, 8, 31) + timedelta(number)


def make_timestamp(number: int, hour: float = 1) -> datetime:
    return datetime.combine(day(number), time()) + timedelta(hours=hour)


def make_record(
    video: str | None, number: int, views, likes=0, comments=0, **overrides
) -> dict:
    """Build a daily snapshot record for a video, omitting fields set to ABSENT."""
    defaults = {
        "video_id": video,
        "channel_id": "c1",
        "channel_title": "One",
        "title": f"Video {video}",
        "description": "",
        "published_at": "2026-08-01T12:00:00Z",
        "view_count": views,
        "like_count": likes,
        "comment_count": comments,
        "topic_categories": [],
        "snapshot_date": str(day(number)),
        "extracted_at": f"{day(number)}T00:30:00.000000+00:00",
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def file_key(number: int, payload_number: int = 1, entity: str = "videos") -> str:
    return f"raw/entity={entity}/date={day(number)}/payload_{payload_number}.json.gz"


def make_raw_row(
    payload: dict | str, number: int, hour: float = 1, file: int = 1
) -> tuple:
    """Build the raw table row for a payload loaded on the given day."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return text, day(number), make_timestamp(number, hour), file_key(number, file)


def make_on_time_rows(*records: dict) -> list[tuple]:
    """Build raw rows whose load date equals their snapshot date."""
    return [
        make_raw_row(row, (date.fromisoformat(row["snapshot_date"]) - day(0)).days)
        for row in records
    ]


def gzip_json_array(*records) -> bytes:
    return gzip.compress(json.dumps(records).encode())


def gzip_json_lines(*records) -> bytes:
    return gzip.compress("".join(json.dumps(row) + "\n" for row in records).encode())


def make_edge_case_history(days: range = range(24, 35), seed: int = 7) -> list[tuple]:
    """Build raw rows with gaps, decreasing counts, renames, null keys, ties, duplicates, late loads and bad payloads."""
    rng = random.Random(seed)

    def sample_value(default, *alternatives):
        return default if rng.random() < 0.8 else rng.choice(alternatives)

    rows = [
        make_raw_row(text, days[0])
        for text in ("", "null", "[1]", '"text"', '{"video_id": "a"')
    ]
    for index, video_id in enumerate(
        ["a", "A", "a ", "b", "é", "\U0001f3ac", "\uffee", "", None]
    ):
        views = 10 ** (index % 5)
        for number in days:
            views += rng.randrange(400)
            for _ in range(sample_value(1, 0, 2, 3)):
                payload = make_record(
                    video_id,
                    number,
                    sample_value(
                        views,
                        views // 2,
                        str(views),
                        0,
                        -3,
                        5_000_000_000,
                        None,
                        ABSENT,
                        "n/a",
                    ),
                    sample_value(views // 20, None, -1),
                    sample_value(views // 90, ABSENT),
                    channel_id=sample_value(f"c{index % 3}", "c0", "", None),
                    channel_title=sample_value(
                        f"Channel {index % 3}", "Shared", "shared ", None
                    ),
                    title=sample_value(
                        f"Über {index % 2} talk-show", 'A "new"\nÜBER title', None
                    ),
                    published_at=sample_value(
                        f"{day(days[0] - 3)}T0{index % 2}:00:00Z",
                        "2025-01-01T23:00:00-05:00",
                        None,
                    ),
                    topic_categories=sample_value(
                        [f"t{index % 4}", "all"], [], ["t1", "t1", None], None
                    ),
                    snapshot_date=sample_value(
                        str(day(number)), *[str(day(number))] * 4, None, "2026-02-30"
                    ),
                )
                raw_row = make_raw_row(
                    payload,
                    number + sample_value(0, 1, 2, 3, 6),
                    rng.choice([1, 1, 9]),
                    rng.randrange(2),
                )
                rows += [raw_row] * sample_value(1, 2)
    return rows
