"""Generate small synthetic source tables with a high rate of edge cases.

Low-cardinality ids and timestamps make ties, late-arriving versions and conflicts frequent. A
third of the rows share one hot key, and malformed payloads, nulls and duplicate rows are injected
throughout.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

_DAYS = [
    datetime(2023, 11, 30, 23),
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 31, 23),
    datetime(2024, 2, 2, 23),
    datetime(2024, 2, 22, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 20, 12),
]
_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0.5, 899.999999, 900, 3600, 3600.000001, 5400, 7200)
]
_EDGE_CASE_TIMES = [datetime(2021, 12, 31), datetime(2022, 1, 1), datetime(2500, 1, 1)]
_OTHER_STATUSES = ["OPEN", "CANCELLED", "CANCELLED", "closed", "CLOSED ", "", None]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '{"order_id": "o1"',
    '{"order_id": "o1"} x',
    "{'a': 1}",
    '"text"',
    "7",
]
_INVALID_VALUES = [
    None,
    "",
    "n/a",
    "1,5",
    " 1",
    "1e2",
    True,
    [1],
    {"a": 1},
    -1,
    "-0.004",
    10**13,
    2.9,
]
_INVALID_TIMES = [
    None,
    "",
    "2024",
    "2024-02-30 12:00:00",
    "2024-01-01 10:00:00Z",
    20240101,
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, prefix: str, cardinality: int):
        number = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.mostly(
            f"{prefix}{number}", ["", f"{prefix.upper()}1", f"{prefix}1 ", "я😀"]
        )

    def document_id(self, prefix: str, cardinality: int):
        return self.mostly(self.key(prefix, cardinality), ["é" * 255, "x" * 256], 0.03)

    def time(self):
        return self.choice(_DAYS) + self.choice(_OFFSETS)

    def changed(self):
        return self.mostly(self.time(), _EDGE_CASE_TIMES[:2])

    def number(self, *values):
        value = self.choice(values)
        return self.mostly(self.mostly(value, [str(value)], 0.2), _INVALID_VALUES, 0.04)

    def payload(self, fields: dict) -> str:
        sampled_fields = [
            (name, value) for name, value in fields.items() if self.random() > 0.02
        ]
        self.shuffle(sampled_fields)
        return self.mostly(
            json.dumps(dict(sampled_fields), ensure_ascii=self.random() < 0.5),
            _MALFORMED_PAYLOADS,
        )

    def landed(self, rows: list[tuple], copies: bool = True) -> list[tuple]:
        rows_with_ids = [(3 * i - 7, *row) for i, row in enumerate(rows)]
        rows_with_ids += self.sample(rows_with_ids, len(rows) // 10) if copies else []
        return self.sample(rows_with_ids, len(rows_with_ids))


def _random_order(rng: _RandomDataGenerator) -> tuple:
    def random_item():
        price = Decimal(rng.choice(["100.05", "100.05", "150", "-3"]))
        fields = {
            "id": rng.key("p", 14),
            "name": rng.choice(["Soup", "Суп"]),
            "price": price,
        }
        return rng.mostly({k: rng.mostly(v, [None]) for k, v in fields.items()}, [None])

    return (
        rng.document_id("o", 70),
        rng.mostly(rng.time(), [None, *_EDGE_CASE_TIMES]),
        rng.changed(),
        rng.mostly("CLOSED", _OTHER_STATUSES, 0.4),
        rng.mostly({"id": rng.key("r", 9)}, [None, {"id": None}]),
        rng.mostly({"id": rng.key("u", 16)}, [None, {"id": None}]),
        rng.mostly([random_item() for _ in range(rng.randrange(4))], [None]),
        rng.choice([None, "", 'two "forks",\r\nno\tspoons \\ \u2028 🙂']),
    )


def _random_event(rng: _RandomDataGenerator) -> tuple:
    def random_line_item():
        fields = {
            "product_id": rng.mostly(rng.key("p", 16), [None, 7]),
            "quantity": rng.number(1, 2, 0),
            "price": rng.number(100.05, 150, 1.005),
            "product_cost": rng.number(100.05, 200.1, 0.02, 333.33),
            "bonus_payment": rng.number(0, 0, 30, 250),
            "bonus_grant": rng.number(0, 7.5, 10),
        }
        return rng.mostly(fields, [None, 5, "line", [], {}])

    line_items = rng.mostly(
        [random_line_item() for _ in range(rng.randrange(6))],
        [None, "none", {"a": [[1]]}],
    )
    fields = {
        "order_id": rng.mostly(rng.key("o", 75), [None, 1]),
        "product_payments": line_items,
    }
    event_type = rng.mostly(
        "bonus_transaction", ["user_rank", "Bonus_Transaction", ""], 0.15
    )
    return rng.time(), event_type, rng.payload(fields)


def _random_courier(rng: _RandomDataGenerator) -> tuple:
    name = rng.mostly(rng.choice(["Sam", "Ли", ""]), [None, 3])
    return rng.time(), rng.payload({"_id": rng.key("c", 12), "name": name})


def _random_delivery(rng: _RandomDataGenerator) -> tuple:
    fields = {
        "delivery_id": rng.mostly(rng.key("d", 150), [None, 4]),
        "order_id": rng.mostly(rng.key("o", 75), [None]),
        "courier_id": rng.mostly(rng.key("c", 14), [None]),
        "order_ts": rng.mostly(rng.time().isoformat(" "), _INVALID_TIMES),
        "delivery_ts": rng.mostly(
            rng.time().isoformat(rng.choice(" T")), _INVALID_TIMES
        ),
        "rate": rng.number(5, 5, 5, 5, 5, 4, 4, 3, 0, 6),
        "sum": rng.number(500.02, 2000.05, 9000, -0.005),
        "tip_sum": rng.number(0, 0.1, 20, -50),
    }
    return rng.time(), rng.payload(
        fields | rng.mostly({}, [{"_id": ""}, {"_id": "d2"}])
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    logins = [
        None,
        "",
        "  ",
        "Ann ",
        "ann",
        "É",
        "é",
        *(f"login{n}" for n in range(25)),
    ]
    names = ["Anna", "Anna", "anna ", "", None]
    users = [
        (rng.document_id("u", 15), rng.choice(names), rng.choice(logins), rng.changed())
        for _ in range(60)
    ]
    restaurants = [
        (rng.document_id("r", 8), rng.choice(names), rng.changed()) for _ in range(40)
    ]
    events = [_random_event(rng) for _ in range(260)]
    events += [(rng.time(), *event[1:]) for event in rng.choices(events[:20], k=25)]
    thresholds = [(1, "50"), (2, "500"), (3, "500"), (-1, "2000.00001"), (5, "5000")]
    return {
        "bonus_ranks": rng.landed(
            [
                (f"Rank {n}", Decimal(n), Decimal(threshold))
                for n, threshold in thresholds
            ],
            copies=False,
        ),
        "bonus_users": rng.landed(
            [(rng.key("u", 18),) for _ in range(30)], copies=False
        ),
        "bonus_outbox": rng.landed(events, copies=False),
        "user_docs": rng.landed(users),
        "restaurant_docs": rng.landed(restaurants),
        "order_docs": rng.landed([_random_order(rng) for _ in range(400)]),
        "courier_feed": rng.landed([_random_courier(rng) for _ in range(45)]),
        "delivery_feed": rng.landed([_random_delivery(rng) for _ in range(500)]),
        "load_cursors": [
            (1, "bonus_outbox", '{"last_loaded_id": 200}'),
            (2, "bonus_users", '{"last_loaded_id": 9000000000}'),
            (4, "sales_facts", '{"last_loaded_id": null}'),
            (5, "order_docs", '{"last_loaded_ts": "2024-01-31T23:00:00.5"}'),
            (6, "user_docs", '{"last_loaded_ts": '),
            (9, "retired", '{"paused": true}'),
        ],
    }
