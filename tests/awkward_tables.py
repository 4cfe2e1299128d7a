"""Small synthetic test tables covering ties, boundary values, malformed input and hot keys.

A third of the facts belong to one user on one campaign, and a sixth are duplicates of a single row.
Timestamps fall on a coarse grid, plus or minus a microsecond, to hit window boundaries exactly.
"""

import random
from datetime import date, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from adtally import schemas
from tests.support import NOON, create_arrow_table, as_json, event, make_fact_row

TABLE_SCHEMAS = {
    "ad_events": schemas.FACTS,
    "ingest_requests": schemas.INGEST_REQUESTS,
    "topic_records": schemas.TOPIC_RECORDS,
    "decoded_events": schemas.TYPED_EVENTS,
    "daily_deltas": schemas.DAILY_DELTAS,
    "report_requests": schemas.REPORT_REQUESTS,
    "consumer_commits": schemas.CONSUMER_COMMITS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "campaign_budgets": schemas.CAMPAIGN_BUDGETS,
}

CAMPAIGNS = [
    "camp_7",
    "camp_7 ",
    "CAMP_7",
    "camp_10",
    "camp_2",
    " ",
    "ｚ",
    "\U0001f388",
    "a/b=c%'\"",
]
USERS = ["", "u1", "u2", "U2", "user:1", "shared", *(f"v{i}" for i in range(12))]
PUBLISHERS = ["", "shared", "p1", "p2", "p\n3", "é", "é", *(f"q{i}" for i in range(8))]
TIMES = [
    *(
        None,
        "2026-03-09",
        "2026-03-01T23:30:00-05:00",
        "2026-03-02 00:10+0530",
        "2026-03-10T11:00:00Z",
    ),
    *(
        "2026-03-10T10:59:59.999999999",
        "2026-03-10T10:00Z",
        "2026-03-08T02:30:00",
        "1969-12-31T23:59:59.5+18",
    ),
    *(
        "",
        "2026",
        "2026-02-30",
        "2026-03-10T24:00",
        "2026-03-10T10:00+18:01",
        "2026-03-10t10:00",
        "2026-03-10Z",
    ),
]
EDGE_CASE_AMOUNTS = [
    "4.5",
    "-.5e1",
    "",
    " 1",
    "1d",
    "NaN",
    "true",
    "1e999",
    True,
    False,
    [1],
    {"usd": 1},
    1e15,
    -9.2e18,
]
EDGE_CASE_VALUES = [None, 7, 1.5, False, "", ["x"], {"z": 1, "a": [None, "é"]}]
MALFORMED_JSON = [
    *(
        None,
        "",
        "null",
        "7",
        '"text"',
        "{",
        "[",
        "{'a': 1}",
        '{"a": NaN}',
        "[Infinity]",
        '{"a": 1,}',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        "[] []",
        "[],1",
        '{"a": 1}]',
        '{"a": 1, "a": 2}',
        '[{"a": 1, "a": 2}]',
    ),
    *("{}", " {} ", "[]", "[null]", "[[], 1]"),
]


def write_tables(
    output_dir: Path, tables: dict[str, list[dict[str, Any]]], num_files: int = 3
) -> str:
    """Write each table as multiple Parquet files so that even small tables are read by multiple tasks."""
    for name, schema in TABLE_SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            arrow_table = create_arrow_table(
                tables.get(name, [])[part::num_files], schema
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)
    return {
        "ad_events": _make_facts(rng),
        "ingest_requests": _make_requests(rng),
        "topic_records": _make_records(rng),
        "decoded_events": _make_typed_events(rng),
        "daily_deltas": _make_deltas(rng),
        "report_requests": _make_report_requests(rng),
        "consumer_commits": _commits(rng),
        "erasure_requests": [
            {"erasure_id": i, "user_id": user, "requested_at": NOON}
            for i, user in enumerate([None, "", "u1", "u1", "U2", "v%", "v1 ", "v3"])
        ],
        "campaign_budgets": _make_budgets(rng),
    }


def _make_facts(rng: random.Random) -> list[dict[str, Any]]:
    def make_row(**overrides: Any) -> dict[str, Any]:
        event_type = rng.choices(schemas.EVENT_TYPES, [8, 5, 4, 1, 1, 1])[0]
        day_offset = rng.choice([-9, -8, -2, -1, 0, 1, 5, 6, 7, 15, 16, 22])
        seconds = day_offset * 86_400 + rng.choice([0, 0, 30, 60, 1860, 3600, 43_200])
        seconds += rng.choice([0, 0, 0, 1e-6, -1e-6])
        price = rng.choice(
            [0.0, -2.0, 0.05, 1.25, 1.25, 3.0, 3000.0, rng.randrange(1, 999) / 100]
        )
        columns = {
            "event_id": rng.choice(
                ["", f"e{rng.randrange(600)}", f"e{rng.randrange(600)}"]
            ),
            "campaign_id": rng.choice(CAMPAIGNS),
            "user_id": rng.choice(USERS),
            "publisher_domain": rng.choice(PUBLISHERS),
            "placement_type": rng.choice(["", "banner", "Banner", "video"]),
            **{
                name: rng.choice(["", "x", "y"])
                for name in ("line_item_id", "creative_id", "advertiser_id")
            },
            **{name: rng.choice(["", "x"]) for name in ("device_type", "geo_country")},
            "clearing_price_cpm": price,
            "bid_price_cpm": rng.choice([0.0, 1.25, 5.0]),
            "revenue_usd": round(price / 1000, 6) if event_type == "win" else 0.0,
            "conversion_value_usd": rng.choice([0.0, -3.5, 19.99]),
        }
        return make_fact_row(event_type, seconds, **columns | overrides)

    regular_rows = [make_row() for _ in range(900)]
    hot_key_rows = [
        make_row(
            campaign_id="camp_7",
            user_id="u1",
            publisher_domain=rng.choice(["p1", "p1", "p2"]),
        )
        for _ in range(600)
    ]
    duplicates = [
        make_fact_row(
            "impression",
            -9 * 86_400 - 1,
            event_id="e1",
            campaign_id="camp_2",
            user_id="u2",
        )
    ] * 300
    outliers = [
        make_fact_row("video_start", -60 * 365 * 86_400.5, campaign_id="only video")
    ]
    rows = (
        regular_rows
        + hot_key_rows
        + duplicates
        + outliers
        + rng.sample(regular_rows + hot_key_rows, 50)
    )
    return rng.sample(rows, len(rows))


def _make_json_event(rng: random.Random, fault_rate: float) -> dict[str, Any]:
    valid_event = event(
        rng.choice(schemas.EVENT_TYPES),
        campaign_id=rng.choice(["camp_7", rng.choice(CAMPAIGNS)]),
        timestamp=rng.choice(
            [*TIMES[:9], 1773144000, 1773144000123, 1773144000.25, -1]
        ),
        clearing_price_cpm=rng.choice([None, 4, 0.0625, -2.5, "3.25"]),
        user_id=rng.choice(USERS),
        event_id=f"e{rng.randrange(50)}",
    )
    faults = [
        {"event_type": rng.choice(["Click", " win", *EDGE_CASE_VALUES])},
        {
            "timestamp": rng.choice(
                [*TIMES, *EDGE_CASE_VALUES, 2e10, 2e10 + 1, 253402300800000, 1e30]
            )
        },
        {rng.choice(schemas.AMOUNTS): rng.choice(EDGE_CASE_AMOUNTS)},
        {"event_type": "win", "clearing_price_cpm": rng.choice(EDGE_CASE_AMOUNTS)},
        {
            rng.choice(
                ["campaign_id", "user_id", "event_id", "User_Id", "new key"]
            ): rng.choice(EDGE_CASE_VALUES)
        },
    ]
    return valid_event | (rng.choice(faults) if rng.random() < fault_rate else {})


def _make_requests(rng: random.Random) -> list[dict[str, Any]]:
    bodies = [
        [_make_json_event(rng, 0.4) for _ in range(rng.randrange(1, 4))]
        for _ in range(300)
    ]
    bodies += [
        [event("win", campaign_id="camp_7", clearing_price_cpm=2)]
    ] * 160 + MALFORMED_JSON * 2
    return [
        {
            "request_id": f"r{i}",
            "received_at": NOON + timedelta(seconds=rng.randrange(9) / 4),
            "request_body": as_json(body),
        }
        for i, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _make_records(rng: random.Random) -> list[dict[str, Any]]:
    payloads = [_make_json_event(rng, 0.6) for _ in range(600)] + MALFORMED_JSON * 2
    return [
        {
            "topic": rng.choices([schemas.DEFAULT_TOPIC, "other"], [9, 1])[0],
            "partition_id": rng.choice([0, 0, 1, 2, 7]),
            "record_offset": 5_000_000_000 + 3 * i,
            "appended_at": NOON + timedelta(hours=rng.randrange(-14, 14)),
            "record_key": rng.choice([None, "", "camp_7", "camp_2"]),
            "payload": as_json(payload),
        }
        for i, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]


def _make_typed_events(rng: random.Random) -> list[dict[str, Any]]:
    amounts = [None, 0.0625, 4.0, -2.5, 0.0005, 0.0015] * 4 + [
        float("nan"),
        float("-inf"),
        1e15,
    ]
    rows = [
        {
            "event_id": rng.choice(
                [None, "", "e1", "e1", f"e{rng.randrange(40)}", f"n{rng.randrange(40)}"]
            ),
            "event_type": rng.choice([*schemas.EVENT_TYPES, "win", "WIN", None]),
            "time_text": rng.choice(TIMES + TIMES[:9]),
            "campaign_id": rng.choice([*CAMPAIGNS, "", None]),
            "creative_id": rng.choice([None, "", 'line\nbreak "quoted" \\']),
            **{name: rng.choice(amounts) for name in schemas.AMOUNTS},
            "received_at": NOON + timedelta(hours=rng.choice([0, 0, 13])),
        }
        for _ in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _make_deltas(rng: random.Random) -> list[dict[str, Any]]:
    def make_row(campaign: str, day_offset: int, spend: float) -> dict[str, Any]:
        counts = {name: rng.choice([0, 0, 1, 32]) for name in schemas.COUNTS}
        return {
            "event_date": date(2025, 12, 20) + timedelta(day_offset),
            "campaign_id": campaign,
            "spend_usd": spend,
        } | counts

    spends = [0.0, -0.001, 0.000001, 0.00005, 0.1, 0.2] * 5 + [25.0]
    random_rows = [
        make_row(
            rng.choice(["camp_7", rng.choice(CAMPAIGNS)]),
            rng.randrange(75),
            rng.choice(spends),
        )
        for _ in range(500)
    ]
    steady_rows = [
        make_row("steady", day_offset, 0.1 if day_offset < 40 else 0.7)
        for day_offset in range(45)
    ]
    return random_rows + steady_rows + rng.sample(random_rows, 30)


def _make_report_requests(rng: random.Random) -> list[dict[str, Any]]:
    def pick_date() -> date | None:
        return rng.choice(
            [None, *[date(2025, 12, 10) + timedelta(rng.randrange(100))] * 4]
        )

    campaigns = [None, "", "unknown", *CAMPAIGNS, *["camp_7"] * 6]
    return [
        {
            "report_id": i,
            "requested_at": NOON,
            "campaign_id": rng.choice(campaigns),
            "date_from": pick_date(),
            "date_to": pick_date(),
        }
        for i in range(200)
    ]


def _make_budgets(rng: random.Random) -> list[dict[str, Any]]:
    def pick_date(*offsets: int) -> date:
        return date(2026, 3, 3) + timedelta(rng.choice([-1, 0, 1, *offsets]))

    return [
        {
            "budget_id": i,
            "campaign_id": rng.choice(["", "steady", *CAMPAIGNS, *["camp_7"] * 6]),
            "start_date": pick_date(-9, -40, -70),
            "end_date": pick_date(-20, 30, 900),
            "budget_usd": rng.choice(
                [None, 0.0, -1.0, 0.1, 0.3, 2.5, 30.0, 200.0, 9e11]
            ),
        }
        for i in range(300)
    ]


def _commits(rng: random.Random) -> list[dict[str, Any]]:
    return [
        {
            "consumer_group": rng.choice(
                ["fact-writer", "fact-writer", "Fact-Writer", "audit"]
            ),
            "topic": rng.choice([schemas.DEFAULT_TOPIC] * 6 + ["other", "gone"]),
            "partition_id": rng.choice([0, 1, 2, 9]),
            "next_offset": 5_000_000_000 + rng.choice([rng.randrange(2000), 9999]),
            "committed_at": NOON + timedelta(days=rng.choice([0, 1, 36_500])),
        }
        for _ in range(40)
    ]
