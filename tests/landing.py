"""Build small test inputs and write them as JSON Lines files. All sales and ids are synthetic."""

import json
import os
from pathlib import Path

FETCHED_AT = "2025-03-03T01:00:00"


def write_landing_file(landing_dir: Path, *rows: dict | str) -> str:
    """Add a file with a later mtime than the existing ones. String rows are written verbatim."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    path = landing_dir / f"{file_index:03d}.json"
    path.write_text(
        "".join(f"{r if isinstance(r, str) else json.dumps(r)}\n" for r in rows)
    )
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(landing_dir)


def search(query_seq: int, query_text: str | None, tier: str | None = "1") -> dict:
    return {"query_seq": query_seq, "query_text": query_text, "tier": tier}


def items(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:02d}" for i in range(count)]


def make_page_response(
    fetch_id: int, query_seq: int, hits: list, total: int = 500, **others
) -> dict:
    """Build a response for page 0. Each hit may be a dict or just an item id."""
    hit_objects = [{"itemId": hit} if isinstance(hit, str) else hit for hit in hits]
    return {
        "fetch_id": fetch_id,
        "query_seq": query_seq,
        "page_no": 0,
        "url": f"https://search.example/{fetch_id}",
        "http_status": 200,
        "fetched_at": FETCHED_AT,
        "body": json.dumps({"hits": hit_objects, "totalHits": total}),
    } | others


def delivery(hit_id: int, hit: dict | str, **others) -> dict:
    return {
        "hit_id": hit_id,
        "batch_id": 1,
        "query_text": "rookie card",
        "tier": "1",
        "search_url": "https://search.example/?query=rookie%20card",
        "fetched_at": FETCHED_AT,
        "hit": hit if isinstance(hit, str) else json.dumps(hit),
    } | others


def make_lookup_response(
    response_id: int, card_id: str, answered_as: str | None = None, **graders: dict
) -> dict:
    population_data = [
        {
            "grader": grader,
            "name": "Ann Example",
            "card_gem_rate": 0.25,
            "grades": grades,
        }
        for grader, grades in graders.items()
    ]
    return {
        "response_id": response_id,
        "requested_id": card_id,
        "http_status": 200,
        "fetched_at": FETCHED_AT,
        "body": json.dumps(
            {"gemrate_id": answered_as or card_id, "population_data": population_data}
        ),
    }
