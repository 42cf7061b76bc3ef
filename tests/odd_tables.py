"""Generate small edge-case tables with nulls, duplicates, ties, a skewed track_id and boundary timestamps.

All values are synthetic, including the malformed JSON and corrupt files.
"""

import gzip
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from unicodedata import normalize

from tests.support import BASE_TIME, local_midnight, utc

TERMS = [
    *(
        "hoà",
        "hòa",
        normalize("NFD", "hòa"),
        "HOÀ",
        "trà sưã",
        "trà sữa",
        "tra sua",
        "Trà  sữa ",
        "trà\tsữa\n",
    ),
    *(
        "chaó gà",
        "cháo gà",
        "chao ga",
        "chao gaa",
        "bún đậu",
        "Bún Đậu",
        "bun dau",
        "qúa ngon",
        "gìa",
        "piña",
    ),
    *(
        "1a",
        "Ba",
        "an",
        "àa",
        "~",
        "a b",
        "a_b",
        "寿司",
        "🍜",
        "ＡＢ",
        " ",
        "\u0301",
        "",
        None,
        "phở bò " * 40,
    ),
]
TRACKS = ["0" * 16] * 5 + ["t1", "t2", "t3", "T1", "t1 ", "t4", "t5", "", None]
PAGES = ["home", "home", "search", "search", "cart", "Home", "", None]
POSITIONS = [
    "1",
    "2",
    "3",
    "9",
    "10",
    "007",
    "+2",
    " 4 ",
    "-1",
    "0",
    "2.5",
    "n/a",
    "99999999999",
    "4\n",
    "٣",
    "",
    None,
]
REGIONS = ["1", "1", "1", "2", " 2", "127", "-128", "128", "r2", "", None]
PLATFORMS = ["ios", "ios", "android", "IOS", "", None]
BAD_TIMES = [
    None,
    "",
    "-",
    "2025-02-30 01:00:00 +0700",
    "2025-03-10 24:00:00 Z",
    "2025-03-10 08:00:00 +1801",
]
LOG_NAMES = [
    *(
        "s.c1.20250309_0230.json.gz",
        "s.c1.20250309_0830.json.gz",
        "s.c1.20250309_1440.json.gz",
    ),
    *(
        "s.c1.20250310_0840.json.gz",
        "s.c1.20250310_0840_1.json.gz",
        "s.c1.20250310_0840.resent.json.gz",
    ),
    *(
        "s.c2.20250310_0840-20250311_0840.json.gz",
        "s.c2.20251310_0840.json.gz",
        "_hidden.json.gz",
        ".dot.json.gz",
    ),
    *(
        "ghi chú+[1]%20.json.gz",
        "a:b.json.gz",
        "007.json.gz",
        "done.json.gz",
        "half.json.gz",
        "empty.json.gz",
    ),
    *(
        "s.c1.20250312_0840.JSON.GZ",
        "s.c1.20250312_0840.json.gz.tmp",
        ".lock",
        "notes.txt",
        "_done",
    ),
]


def _random_time(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(BAD_TIMES)
    seconds = rng.choice([0, 1, 59, 60, 300, 301]) + rng.choice(
        [0, 1800, 3599, 5400, 7201]
    )
    tz = timezone(timedelta(minutes=rng.choice([420, 420, 420, 0, -300, 330, 1080])))
    timestamp = (
        BASE_TIME + timedelta(days=rng.randrange(-2, 9), seconds=seconds)
    ).astimezone(tz)
    return timestamp.strftime(
        rng.choice(["%Y-%m-%d %H:%M:%S %z", "%Y-%-m-%-d %-H:%-M:%-S %:z"])
    ).replace("+0000", "Z")


def _random_record(rng: random.Random) -> dict:
    return {
        "fluentd_time": _random_time(rng),
        "track_id": rng.choice(TRACKS),
        "page_id": rng.choice(PAGES),
        "block_id": rng.choice(["feed", "feed", "", None]),
        "search_term": rng.choice(TERMS),
        "position": rng.choice(POSITIONS),
        "region": rng.choice(REGIONS),
        "platform": rng.choice(PLATFORMS),
        "utm_term": rng.choice([None] * 8 + ["", "ad", "Ad"]),
    }


def _random_impressions(rng: random.Random) -> list[dict]:
    records = []
    for _ in range(500):
        base_record, received_at = _random_record(rng), BASE_TIME + timedelta(
            hours=rng.choice([0, 1, 2, 3]), days=rng.randrange(-2, 9)
        )
        for dish_id in rng.sample([*range(12), None], rng.randint(1, 4)):
            record = base_record | {
                "parent_dish_id": dish_id,
                "position": rng.choice(POSITIONS),
            }
            delays = [
                0,
                *rng.sample(
                    [0, 5, 86_400, 86_401, 150_000, 172_801, 400_000],
                    rng.choice([0, 0, 0, 3]),
                ),
            ]
            records += [
                record | {"received_at": received_at + timedelta(seconds=delay)}
                for delay in delays
            ]
    record_ids = rng.sample(range(-200_000, 200_000), len(records))
    return [
        record | {"record_id": record_id}
        for record, record_id in zip(records, record_ids)
    ]


def _random_payload(rng: random.Random) -> str:
    fields = _random_record(rng) | {
        "position": rng.choice([*POSITIONS, 3, 12, 2.5]),
        "region": rng.choice([*REGIONS, 1, 300]),
        "search_term": rng.choice([*TERMS, 42, True]),
        "shop_id": rng.choice([1, 2, None]),
        "sponsored": rng.choice([True, False]),
        "distance_km": rng.choice([1, 2.25, None]),
        "tags": rng.choice([[], ["a", None], None]),
        "device": rng.choice(
            [{"platform": "ios 15"}, {"model": "m", "platform": None}, None]
        ),
        "ab_group": rng.choice([1, "a"]),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.85
    }
    payload = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        payload[:-9],
        payload + "}",
        payload + payload,
        payload[:-1] + ",}",
        f"[{payload}]",
        f" {payload}\t",
    ]
    edge_cases += [
        "{'a': 1}",
        "{}",
        "",
        " ",
        "7",
        "null",
        '{"page_id": "first", "page_id": "last"}',
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else payload


def _random_log_lines(rng: random.Random) -> list[tuple]:
    payloads = {
        name: [_random_payload(rng) for _ in range(rng.randint(3, 30))]
        for name in LOG_NAMES
    }
    del payloads["empty.json.gz"]
    original = payloads["s.c1.20250310_0840.json.gz"]
    payloads |= {
        "s.c1.20250310_0840.resent.json.gz": original,
        "notes.txt": original,
        "unlisted.json.gz": original,
    }
    payloads["s.c1.20250310_0840_1.json.gz"] = original[::-1]
    return [
        (name, line_no, payload)
        for name, file_payloads in payloads.items()
        for line_no, payload in zip(
            sorted(rng.sample(range(1, 100_000), len(file_payloads))), file_payloads
        )
    ]


def _total(rng: random.Random) -> dict:
    day = local_midnight(1) + timedelta(
        days=rng.randrange(45), hours=rng.choice([0, 0, 7, -1])
    )
    return {
        "date": day if rng.random() < 0.9 else None,
        "track_id": rng.choice(TRACKS),
        "page_id": rng.choice(PAGES),
        "search_term": rng.choice(TERMS),
        "block_id": rng.choice(["feed", "", None]),
        "region": rng.choice([1, 1, 2, 0, None]),
        "platform": rng.choice(PLATFORMS),
    }


def _random_archived_row(rng: random.Random) -> dict:
    return {
        **{name: value or "" for name, value in _random_record(rng).items()},
        "source_stem": rng.choice(["done", "gone", "half"]),
        "date": rng.choice([datetime(2025, 3, 9), datetime(2025, 3, 10), None]),
        "region": rng.choice([1, None]),
        "shop_id": rng.choice([1, 2, 3, None]),
        "sponsored": rng.choice([True, False, None]),
        "distance_km": rng.choice([Decimal("0.01"), Decimal("9999.99"), None]),
        "tags": rng.choice([None, [], [None], ["b", "a", "b"], ["Á"]]),
        "device": rng.choice([None, {"platform": None, "model": ""}]),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    blank_key = {
        "track_id": "",
        "page_id": "",
        "search_term": "",
        "block_id": "",
        "region": 0,
        "platform": "",
    }
    keys = [{}, blank_key, *(_total(rng) for _ in range(400))]
    run_times = [
        "20250310T014000",
        "20250310T014059",
        "20250311T014000",
        "20250308T193000",
    ]
    run_times += ["20250230T000000", "", None]
    archive_names = [
        "done.parquet",
        "done.orc",
        "gone.parquet",
        "half.parquet.tmp",
        "007",
    ]
    valid_gzip = gzip.compress(
        b'{"search_term": "ho\\u00e0"}{}\n[1] 2 "x" null {\n"search_term": 5, "a": 1, "a": 2}'
    )
    return {
        "impressions": _random_impressions(rng),
        "log_lines": _random_log_lines(rng),
        "landing_files": [
            (
                name,
                rng.randrange(99),
                utc(2025, 3, rng.choice([10, 11]), 1, 40, 0, rng.choice([0, 1])),
            )
            for name in LOG_NAMES
        ],
        "archive_files": [(name, BASE_TIME) for name in archive_names],
        "archived_impressions": [
            row
            for _ in range(150)
            for row in [_random_archived_row(rng)] * rng.randint(1, 2)
        ],
        "gzip_files": [
            (f"{n}.json.gz", BASE_TIME, content)
            for n, content in enumerate([valid_gzip, valid_gzip[:-6], b""])
        ],
        "stored_totals": [
            key
            | {
                "max_position": rng.choice([1, 3, 10, 120, 0, None]),
                "count_event": rng.choice([1, 2, 50, 0, None]),
            }
            for key in keys + rng.choices(keys[:40], k=200)
        ],
        "rollup_batches": [
            rng.choice([*keys[:20], *({"track_id": f"new{n}"} for n in range(10))])
            | {"batch_id": rng.randrange(8), "attempt": rng.choice([2, 2, 3])}
            | {
                "max_position": rng.choice(POSITIONS),
                "count_event": rng.choice([1, 4, None]),
            }
            for _ in range(200)
        ],
        "run_log": [(date(2025, 3, 10), "load"), (date(2025, 3, 11), "Load")],
        "run_requests": [
            (
                request_id,
                rng.choice(["load", "Load", "load ", "", None]),
                rng.choice(run_times),
            )
            for request_id in rng.sample(range(1000), 60)
        ],
    }
