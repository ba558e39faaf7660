"""Small synthetic test tables that cover the edge cases their schemas allow.

Values have low cardinality, so ties, duplicates and hot keys are common. Timestamps fall on or one microsecond either
side of window boundaries, nullable columns are often null, and message payloads are deliberately corrupted.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import at

CITIES = ["A", "A", "A", "a", "A ", "B, Upper", 'C "old"\ntown', "é", "é", "", None]
ZONES = ["north", "north", "south", "", None]
ITEMS = ["item_1"] * 4 + [
    "item_2",
    "item_020",
    "item_21",
    "item_3_x",
    "item_",
    "x_1234567890",
    "item_ 4",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    "2025-03-01T00:04:59.999999Z",
    "2025-03-01T00:05:00Z",
    "2025-03-01T05:35:00.25+05:30",
    "2025-03-09T02:30:00",
    "2025-02-30T00:00:00Z",
    "2025-03-01",
    "2025",
    "pending",
    "",
    20250301,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "timed out",
    "[1, 2]",
    "[{}]",
    "null",
    "12",
    '"text"',
    "{}",
    "{'city': 'A'}",
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            "order_messages": self.messages(260),
            "processed_messages": self.messages(120),
            "landed_orders": self.repeated(self.landed_order, 300)
            + [{"ingest_time": at()}],
            "accepted_orders": self.repeated(self.accepted_order, 400),
            "processing_events": self.repeated(self.processing_event, 400),
            "delivery_events": self.repeated(self.delivery_event, 400),
            "store_orders": self.repeated(self.store_order, 120),
            "cart_lines": self.repeated(self.cart_line, 200),
            "item_catalog": [
                {"item_id": item, "category": category, "price": price}
                for item, category, price in [
                    ("item_1", "Dairy", 5),
                    ("item_2", "dairy", 1000),
                    ("", "Dairy", 0),
                ]
            ],
            "catalog_exports": self.exports(),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def repeated(self, factory, count: int) -> list[dict]:
        rows = [factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def some(self, factory) -> list:
        return [factory() for _ in range(self.pick(0, 1, 1, 2, 3, 6))]

    def time(self) -> datetime:
        """Return a random timestamp near midnight on one of three dates."""
        minutes = self.pick(0, 0, 1440, 4320) + self.pick(
            0, 5, 10, 17, 27, 30, 60, 120, self.random.randint(-40, 130)
        )
        return at(minutes, self.pick(-1, 0, 0, 0, 1, 250_000))

    def event(self) -> dict:
        return {
            "event_id": self.pick("hot", None, *[f"e{self.random.randrange(150)}"] * 3),
            "event_type": self.pick("order_placed", None),
            "event_time": self.pick(None, *[self.time()] * 9),
            "order_id": self.pick(
                "hot", "hot", None, "", *[f"o{self.random.randrange(120)}"] * 6
            ),
            "ingestion_time": self.time(),
            "source_system": self.pick("app", "App", None),
        }

    def order(self) -> dict:
        return self.event() | {
            "user_id": self.pick("guest", None, "", f"u{self.random.randrange(60)}"),
            "city": self.pick(*CITIES),
            "zone": self.pick(*ZONES),
            "order_amount": self.pick(0, 5, 5, 10, -5, 2**31 - 1, None),
            "payment_method": self.pick("CASH", "CASH", "CARD", ""),
            "platform": self.pick("web", "", None),
            "ingest_time": self.time(),
        }

    def line(self) -> dict | None:
        quantity = self.pick(0, 1, 1, 2, 2**31 - 1, None)
        total = self.pick(5.0, 5.0, 5.004, 4.99, 10.0, None)
        return self.pick(
            None,
            *[{"item_id": self.pick(*ITEMS), "quantity": quantity, "line_total": total}]
            * 9,
        )

    def accepted_order(self) -> dict:
        lines = self.some(self.line)
        return self.order() | {
            "items_parsed": lines,
            "item_count": self.pick(len(lines), len(lines), -1),
        }

    def json_line(self):
        line = {
            "item_id": self.pick(*ITEMS),
            "quantity": self.pick(0, 1, 2),
            "unit_price": 5,
            "line_total": 5,
        }
        edge_value = self.pick(
            -1, "2", 1.5, 2.0, 2**31 - 1, 2**31, None, [1], {"quantity": 1}, True
        )
        corrupted = line | {
            self.pick("quantity", "unit_price", "line_total"): edge_value
        }
        return self.pick(
            *[line] * 14,
            corrupted,
            corrupted,
            corrupted,
            self.pick(None, "see note", 7, [line], {}),
        )

    def landed_order(self) -> dict:
        items = [
            None if line is None else json.dumps(line)
            for line in self.some(self.json_line)
        ]
        items = [
            text and self.pick(*[text] * 30, text[:-1], text + "}", text + text)
            for text in items
        ]
        count = self.pick(*[len(items)] * 8, len(items) + 1, None)
        payment = self.pick("CASH", "CASH", "CASH", "", None)
        return self.order() | {
            "items": self.pick(*[items] * 12, None),
            "item_count": count,
            "payment_method": payment,
        }

    def message_text(self) -> str | None:
        lines = self.some(self.json_line)
        payload = self.order() | {"items": lines, "item_count": len(lines)}
        del payload["ingestion_time"]
        payload |= {
            field: self.pick(*TIMESTAMP_STRINGS)
            for field in ("event_time", "ingest_time", "order_processed_time")
        }
        field = self.pick(*payload, "items_count", "City", 'say "hi"')
        payload[field] = self.pick(
            3, "3", 2.5, 2**31, True, None, {"city": "inner"}, [], 'a "b" \\'
        )
        text = json.dumps(payload, ensure_ascii=self.pick(True, False))
        truncated = text[: self.random.randrange(len(text))]
        return self.pick(
            *[text] * 12,
            truncated,
            truncated,
            f" {text}\n",
            text + text,
            self.pick(*MALFORMED_PAYLOADS),
        )

    def messages(self, count: int) -> list[dict]:
        payloads = [self.message_text() for _ in range(count)] + MALFORMED_PAYLOADS
        offsets = self.random.sample(range(-5, 10 * count), len(payloads))
        return [
            {"msg_offset": offset, "arrived_at": self.time(), "value": text}
            for offset, text in zip(offsets, payloads)
        ]

    def processing_event(self) -> dict:
        status = self.pick(
            "PACKED", "PACKED", "PACKED", "packed", "CANCELLED", "DELIVERED", None
        )
        return self.event() | {
            "processing_status": status,
            "processing_time_seconds": self.pick(-1, 60, 9999, None),
        }

    def delivery_event(self) -> dict:
        status = self.pick(
            "DELIVERED",
            "DELIVERED",
            "DELIVERED",
            "FAILED",
            "RETURNED",
            "PACKED",
            "CANCELLED",
            None,
        )
        return self.event() | {
            "delivery_status": status,
            "delivery_time_minutes": self.pick(0, 1, 12, 240, 241, None),
        }

    def till_line(self) -> dict | None:
        quantity = self.pick(-1, 1, 3, 2**31 - 1, None)
        price = self.money()
        return self.pick(
            None,
            *[{"product_id": self.pick(*ITEMS), "quantity": quantity, "price": price}]
            * 6,
        )

    def money(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, ("0.00", "0.00", "0.10", "0.30", "-1.99", "99999999.99")),
            None,
        )

    def store_order(self) -> dict:
        return self.order() | {
            "customer_id": self.pick("guest", None),
            "store_id": self.pick("s1", "S1", None),
            "order_channel": self.pick("till", None),
            "total_amount": self.money(),
            "discount_amount": self.money(),
            "order_items": self.pick(None, *[self.some(self.till_line)] * 6),
        }

    def cart_line(self) -> dict:
        order_id = self.event()["order_id"]
        quantity = self.pick(-1, 0, 2, 2**31 - 1, None)
        line_no = self.pick(1, 2, None)
        item_id = self.pick(*ITEMS)
        return {
            "order_id": order_id,
            "line_no": line_no,
            "item_id": item_id,
            "quantity": quantity,
        }

    def exports(self) -> list[dict]:
        items = [
            {"item_id": "item_1", "category": "Dairy", "price": price}
            for price in (5, "5", 5.5, 2**31, None)
        ]
        valid_json = json.dumps([*items, {"Item_id": "item_2", "extra": [1]}], indent=2)
        rows = [
            (9, 0, "[{}]"),
            (3, 5, valid_json),
            (2, 5, "[{}]"),
            (4, 6, valid_json[:-2]),
            (5, 7, "{}"),
            (6, 8, "[{}, 1]"),
        ]
        rows += [
            (7, 9, "[{}, null]"),
            (8, 10, valid_json + valid_json),
            (1, 11, "[[{}]]"),
        ]
        return [
            {"export_id": export_id, "exported_at": at(minutes), "body": body}
            for export_id, minutes, body in rows
        ]
