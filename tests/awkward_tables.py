"""Small raw tables of edge cases: nulls, NaN, ties, duplicates, skewed keys and malformed text.

All data here is synthetic, including the personal data, credentials, chat turns and corrupted
payloads.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lakeworks.sources.tables import SCHEMAS, table_path
from tests.support import arrow_table

NAN = float("nan")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    'a,"b"\r\nc\\',
    " Ünï\t",
    "<&>'",
    "😀",
    "Ａ",
    "x\n",
]
ASSET_IDS = [
    "HOT",
    "hot",
    "",
    "A 1",
    "A 1 ",
    "É-2",
    "NA",
    *(f"A-{n}" for n in range(90)),
]
REGIONS = ["north", "north", "south", "North", None, ""]
DAYS = [date(2025, 10, 31), date(2025, 11, 30), date(2025, 12, 1), date(2025, 12, 31)]
DAYS += [date(2026, 1, 2), date(2026, 1, 3)]
EMAILS = [
    None,
    "",
    "  ",
    "a@example.com",
    " A@Example.COM ",
    "\ta@example.com",
    "b@example.com\n",
]
MALFORMED_JSON = [
    None,
    "",
    "[]",
    "7",
    "null",
    '{"results":[',
    "{'a':1}",
    '{"a":1} x',
    '{"a":1}{}',
]
SENSITIVE_TEXTS = [
    'PassWord = "a@example.com"',
    'token="x\ny"',
    "zoë.x+1@mail.example.org",
    "a@b.com1c@d.org",
    "+1 (555) 010-0199",
    "é900-12-3456",
    "x900-12-3456",
    "0000111122223333",
    "00001111222233334",
    "192.0.2.1.7",
    "_192.0.2.1",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables to ``data_dir``. Any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _TableGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def asset_id(self):
        return (
            "HOT"
            if self.random() < 0.35
            else self.one(*ASSET_IDS[:12], None, "UNKNOWN")
        )

    def moment(self):
        hours = self.randrange(0, 40) * 3 + self.one(0, 0, 312)
        offset = self.one(0, 0, 0, 1, -1, 1_800_000_000, 1_800_000_001)
        return datetime(2025, 12, 30) + timedelta(hours=hours, microseconds=offset)

    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 40

    def some_of(self, **fields):
        return {
            name: self.maybe(value)
            for name, value in fields.items()
            if self.random() < 0.85
        }

    def prose(self):
        length = self.one(1, 3, 40, 41, 199, 200, 201, 360, 361)
        words = self.choices(
            ["ab", "ÇD", "e\xa0f", *SENSITIVE_TEXTS], [30, 9, 9] + [1] * 11, k=length
        )
        return "".join(
            word + self.one(" ", " ", " ", "\r\n", "\t", "\v", "  ") for word in words
        )

    def assets(self):
        return [
            (
                asset_id,
                self.one(
                    "MAIN", "MAIN", "MAIN", "main", "EAST", self.one(*EDGE_CASE_TEXTS)
                ),
                self.one(
                    "pump", "pump", "boiler", "Pump", "pump ", "crane\x01", None, ""
                ),
                self.one(2001, 2020, None),
                self.one(10.0, 10.0, 10.0, 7.5, 0.0, -0.0, -3.0, None, NAN),
            )
            for asset_id in ASSET_IDS
        ]

    def power_readings(self):
        powers = [0.1, 0.2, -0.3, 0.0, 10.0, 20.0, 1.005, 160.0, 900.5, None, NAN]
        return [
            (
                n,
                self.asset_id(),
                self.maybe(self.moment()),
                self.one(*powers),
                self.maybe(20.5),
            )
            for n in self.sample(range(2**60, 2**60 + 5000), 500)
        ]

    def maintenance_logs_raw(self):
        formats = [
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
            "%m/%d/%Y %H:%M",
            "%d-%b-%Y %H:%M",
        ]
        edge_case_times = [
            None,
            "N/A",
            "soon",
            "02/30/2026 01:00",
            "1/2/2026 01:00",
            "09-MAR-2025 02:30",
        ]
        edge_case_times += ["2026-01-02 07:05:09 ", "2026-01-02"]
        numbers = [
            "3.5 hrs",
            "$1,204.505",
            "-$7",
            "(12)",
            "1e3",
            ".5",
            "2.5 hrs.",
            "tbd",
            "",
            None,
        ]
        return self.with_repeats(
            [
                (
                    self.one(*(f"L{n}" for n in range(60)), None, "", "null", " "),
                    self.asset_id(),
                    self.one(
                        self.moment().strftime(self.one(*formats)),
                        self.one(*edge_case_times),
                    ),
                    self.one(
                        "O.P.",
                        "Degraded (off)",
                        "shut-off",
                        "non-operational",
                        "NA",
                        None,
                    ),
                    self.one(*numbers),
                    self.one(*numbers),
                    self.one(*EDGE_CASE_TEXTS),
                )
                for _ in range(150)
            ]
        )

    def work_order(self):
        timestamps = [
            "2026-01-02T07:05:09",
            "2026-03-08T02:05:09Z",
            "2026-02-30T07:05:09",
        ]
        order = self.some_of(
            id=f"W{self.randrange(20)}",
            asset=self.some_of(
                id=self.asset_id(), facility=self.one("MAIN", "main", "EAST")
            ),
            priority=self.one(*EDGE_CASE_TEXTS),
            opened_at=self.one(*timestamps),
            assigned_to=self.some_of(user="kim", User="other"),
        )
        parts = [
            self.maybe(
                self.some_of(
                    sku="P1", qty=self.one(3, -1), unit_cost=self.one(0.335, 2)
                )
            )
            for _ in range(self.randrange(4))
        ]
        return self.maybe(self.some_of(work_order=order, parts=parts))

    def work_order_payloads(self):
        bodies = [
            json.dumps(
                {"results": [self.work_order() for _ in range(n)]},
                indent=self.one(None, 1),
            )
            for n in range(14)
        ]
        bodies += [
            bodies[5],
            bodies[6][:-2],
            bodies[7] + "]",
            '{"Results":[{}]}',
            *MALFORMED_JSON,
        ]
        return [(n, self.moment(), body) for n, body in enumerate(bodies)]

    def energy_test_features(self):
        ratings = [5.0, 40.5, 200.0, 90.0, NAN]
        return [
            (n, self.one(*ratings), self.maybe(self.random()), n % 7 + 1.0, n % 4)
            for n in range(-20, 200)
        ]

    def energy_train(self):
        return [
            (*row, self.maybe(self.uniform(-5, 50)))
            for row in self.energy_test_features()
        ]

    def sensor_messages(self):
        powers = [
            41.5,
            7,
            -2.0,
            1e30,
            "41.5",
            "-3",
            "1e3",
            "",
            "NaN",
            "7\n",
            True,
            [1],
            {"a": 1},
        ]

        def generate_payload():
            fields = self.some_of(
                asset_id=self.one("A-1", "", " "),
                ts=self.one(
                    "2026-03-08T02:05:09", "2026-01-02 07:05:09", "2026-01-02T07:05:09Z"
                ),
                **self.one(
                    {"kw": 3},
                    {"kw": "4.5"},
                    {"Extra": [1]},
                    {"extra": 1},
                    {"a.b c": 2.0},
                ),
                **self.one(
                    {}, {"power_kw": self.one(*powers), "temp_c": self.one(20, 20.5)}
                ),
                **self.one(
                    {}, {"device": self.some_of(firmware="3.10", radio={"rssi": -80})}
                ),
            )
            return json.dumps(
                fields, indent=self.one(None, None, 1), ensure_ascii=False
            )

        payloads = [generate_payload() for _ in range(200)] + [
            '{"":1,"${x}":2,"dt":3}',
            *MALFORMED_JSON,
        ]
        return self.with_repeats(
            [(n, "A", self.moment(), text) for n, text in enumerate(payloads)]
        )

    def orders_raw(self):
        def generate_order_time():
            day = date(2025, 12, 24) + timedelta(days=self.randrange(12))
            edge_case = self.one("2025-02-30", "0001-01-01", "", None)
            return self.one(f"{day} 14:20:05", f"{day}", f"{day}x", edge_case)

        rows = [
            (
                self.randrange(250),
                self.one(1, 1, self.randrange(12), self.randrange(40), None),
                self.one(100.0, 0.1, 0.2, 999.9, 1.005, 100.02, 0.0, -5.0, None, NAN),
                generate_order_time(),
                self.one(
                    None,
                    datetime(2025, 10, 31, 23, 59, 59, 999_999),
                    datetime(2025, 11, 1),
                ),
                self.one(*EMAILS),
                self.one("pending", "active", "closed", "Pending", None),
                self.one(*REGIONS),
                self.one(*EDGE_CASE_TEXTS),
                self.one(*DAYS),
            )
            for _ in range(400)
        ]
        valid_row = (
            900,
            1,
            None,
            None,
            None,
            "",
            "active",
            None,
            None,
            date(2026, 1, 10),
        )
        return [*self.with_repeats(rows), valid_row]

    def customers_raw(self):
        return self.with_repeats(
            [
                (
                    change_id,
                    self.randrange(35),
                    self.one("I", "U", "U", "d", "D"),
                    self.one(None, datetime(2025, 11, 1), self.moment()),
                    self.one(*EDGE_CASE_TEXTS),
                    self.one(*EMAILS),
                    self.one(None, "", "1234", "900-12-3456", "😀😀😀😀😀"),
                    self.one(*REGIONS),
                    self.one(None, "", " \n", "same", "Same", self.prose()),
                    self.one(*DAYS),
                )
                for change_id in range(110)
            ]
        )

    def api_page(self, page_no, last_page):
        amounts = [1.5, 0, " 2.50 ", "1e3", "-.5", "1,5", "NaN", "1d", "", True]
        emails = [*EMAILS, "\xa0Ö@example.com\u2003"]
        records = [
            self.some_of(
                id=self.randrange(30),
                email=self.one(*emails),
                amount=self.one(*amounts),
            )
            for _ in range(0 if page_no == last_page else 4)
        ]
        final_cursor = self.one(None, None, "c2", "nowhere", "")
        next_cursor = final_cursor if page_no == last_page else f"c{page_no + 1}"
        return json.dumps({"results": records, "next_cursor": next_cursor})

    def api_responses(self):
        rows = []
        for feed, last_page in enumerate(
            [70, 33, 32, *self.choices(range(1, 5), k=40)]
        ):
            for page_no in range(1, last_page + 2):
                body = self.api_page(page_no, last_page)
                statuses = self.one(
                    [200], [200], [429, 200], [None, 503, 200], [200, 500]
                )
                if feed > 2 and self.random() < 0.15:
                    statuses = self.one([], [403, 200], [429, 500, 599, 200], [200])
                    body = self.one(body, self.one(*MALFORMED_JSON))
                cursor = None if page_no == 1 else f"c{page_no}"
                for attempt, status in enumerate(statuses, 1):
                    rows.append(
                        (f"f{feed}", page_no, attempt, cursor, status, None, body)
                    )
        return rows

    def access_log(self):
        datasets = [
            "gold.a",
            "gold.a.b",
            "silver.c",
            "Gold.d",
            "bronze",
            ".e",
            "",
            None,
        ]
        events = [
            (
                self.one(1, 1, 2, 3, 4, None),
                self.maybe(self.moment()),
                self.one("analyst", "Analyst", "guest", None),
                self.one("read", "write", "delete", "list", None),
                self.one(*datasets),
                self.one("allowed", "allowed", "denied", None),
                self.maybe(self.randrange(60)),
            )
            for _ in range(400)
        ]
        for step in range(11):
            for action, dataset_no in (("read", step), ("write", step + 1)):
                events.append(
                    (
                        5,
                        None,
                        "loader",
                        action,
                        f"chain.{dataset_no}",
                        "allowed",
                        100 + step,
                    )
                )
        return self.with_repeats(
            [(event_id, *event) for event_id, event in enumerate(events)]
        )

    def access_grants(self):
        values = {
            "rows": REGIONS,
            "cells": REGIONS,
            "tag": ["public", "contact", "pii", "PII", None],
            "zone": ["gold", "silver", "", None],
            "collection": ["0", "1", "01", "-2", None],
        }
        principals = ["analyst", "guest", "auditor", "support"]
        kinds = self.choices(list(values), k=50)
        return [
            (self.one(*principals), kind, self.one(*values[kind])) for kind in kinds
        ]

    def documents(self):
        texts = [self.prose() for _ in range(25)]
        texts += [
            texts[0].upper(),
            " ".join(texts[1].split(" ")) + "\f",
            None,
            "",
            " \r\n",
            "\xa0",
        ]
        texts += ["\ufeffmarked", "é", "e\u0301", *["copied text"] * 12]
        return [
            (n - 3, text, "en", self.one("web", None)) for n, text in enumerate(texts)
        ]

    def benchmark(self):
        return list(enumerate([self.prose(), "copied text", " ", None]))

    def embeddings(self):
        vectors = [[self.gauss(0, 1) for _ in range(64)] for _ in range(40)]
        invalid_vectors = [None, [], [0.0] * 64, vectors[0][:63]]
        invalid_vectors += [
            [value, *vectors[0][1:]] for value in (None, NAN, float("-inf"))
        ]
        all_vectors = [*vectors, *invalid_vectors, *vectors[:1] * 20]
        self.shuffle(all_vectors)
        return [
            (n, vector, self.one(0, 0, 1, -2, 3, None))
            for n, vector in enumerate(all_vectors)
        ]

    def conversations(self):
        return self.with_repeats(
            [
                (
                    self.one(1, 1, 2, self.randrange(9)),
                    self.maybe(self.randrange(-1, 12)),
                    self.maybe(self.one("user", "assistant", "")),
                    self.one(*EDGE_CASE_TEXTS, "\u2028"),
                )
                for _ in range(80)
            ]
        )

    def orders(self):
        return [
            (n, self.maybe(n % 5), "O", self.maybe(1.5), self.moment())
            for n in range(40)
        ]

    def lineitem(self):
        keys = [self.one(3, self.randrange(20, 60)) for _ in range(80)]
        return self.with_repeats(
            [(key, 1, 1, 1, 1.0, self.one(2.5, None, NAN)) for key in keys]
        )
