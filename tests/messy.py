"""Generate sessions with data quality issues, using low-cardinality values so collisions are common."""

import random
from datetime import datetime, timedelta

from tests.builders import HOST, hit, product, session

LABELS = [
    *(
        "red shoe",
        "Red  Shoe!",
        "shoe red",
        "red shoes",
        "rde shoe",
        "tênis",
        "TÊNIS",
        "a&b",
    ),
    *("red", "ring", "", " ", "???", None, "red shoe", "tênis", "red\x0bshoe"),
]
PATHS = [
    *(
        "/?q=red+shoes",
        "/?q=shoe%20red&sort=Price&Sort=Price&page",
        "/?q=TENIS#x=1",
        "/?q=tênis",
    ),
    *(
        "/?q=a&b&=1&c=d=e",
        "/?q=t%C3%AAnis",
        "/?q=50%+red",
        "/?q=%FFring",
        "/x#?q=rde+shoe",
    ),
    *("/", None),
]
SKUS = [
    "A",
    "B",
    "A-1",
    "A-M",
    "B-38",
    "A-xs",
    "B-D-7",
    "B-D-7-M",
    "B-D-7-xs",
    "-7",
    "",
    None,
]
DATES = [
    "20240212",
    "20240219",
    "20240225",
    "20240226",
    "20240229",
    "20240301",
    "20240303",
]
BAD_DATES = [None, "", "20240230", "2024-03-01", "20240301 ", "00000101", "20240301\n"]
SUFFIXES = [
    "sessions_{}",
    "sessions_app_{}",
    "sessions_{}_restored",
    "sessions_{}_2",
    "scratch",
]


def _generate_products(rng: random.Random):
    def generate_line_item():
        quantity = rng.choice([None, 0, 1, 2])
        price = rng.choice([None, 0, 8, 12.5, -4])
        return product(
            rng.choice(SKUS), rng.choice([True, False, False, None]), quantity, price
        )

    line_items = [
        generate_line_item() if rng.random() < 0.95 else None
        for _ in range(rng.randrange(5))
    ]
    return line_items if rng.random() < 0.85 else None


def _generate_hit(rng: random.Random):
    hit_record = hit(
        rng.choice(PATHS),
        _generate_products(rng),
        number=rng.choice([None, *range(1, 10)]),
        action=rng.choice(["0", "0", "1", "3", "5", "6", "6", None]),
        category=rng.choice(["search", "search", "Search", None, None, None]),
        label=rng.choice(LABELS),
        host=rng.choice([HOST, "staging.test", None]),
    )
    if rng.random() < 0.1:
        hit_record[rng.choice(["page", "ecommerceAction", "eventInfo"])] = None
    return hit_record if rng.random() < 0.98 else None


def generate_messy_sessions(count: int, seed: int = 0) -> list[dict]:
    """Generate at least `count` synthetic sessions, including some exact duplicates."""
    rng, sessions = random.Random(seed), []
    while len(sessions) < count:
        session_record = session(
            *[_generate_hit(rng) for _ in range(rng.randrange(12))],
            visitor=rng.choice([None, "", "shared", "shared", *"abcdef"]),
            visit=rng.choice([None, 1, 2, 3]),
            date=rng.choice(DATES * 4 + BAD_DATES),
            total=rng.choice([None, None, 0, 8, 25, -8]),
            network=rng.choice(["home"] * 6 + ["Home ", "Big OFFICE", None]),
            table_suffix=rng.choice(SUFFIXES).format(rng.choice([*DATES, "20240230"])),
            landed_at=datetime(2024, 3, 2, 7) + timedelta(days=rng.randrange(-1, 2)),
        )
        if rng.random() < 0.1:
            session_record[rng.choice(["totals", "geonetwork", "hits"])] = None
        sessions += [session_record] * rng.choice([1, 1, 1, 2])
    return sessions
