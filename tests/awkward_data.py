"""A small random dataset with duplicate keys, tied values and frequent JSON schema violations.

All data, including the deliberately corrupted response bodies, is synthetic.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

from reviewlake.queries.common import DEFAULT_MERCHANT
from tests.rows import InputDataBuilder

LOAD_IDS = range(1, 10)
REQUEST_MERCHANTS = [
    DEFAULT_MERCHANT,
    DEFAULT_MERCHANT,
    DEFAULT_MERCHANT,
    "other",
    "unknown",
]
MERCHANTS = [
    *REQUEST_MERCHANTS,
    DEFAULT_MERCHANT,
    DEFAULT_MERCHANT,
    None,
    "",
    DEFAULT_MERCHANT.upper(),
    f"{DEFAULT_MERCHANT} ",
]
SKUS = [*"ABCDEFGH", "A", "A", "a", " A", " ", "", None, "\uffee", "\U0001f381"]
URLS = [*(f"u{number}" for number in range(60)), "u1", "u1", "U1", "", None, None, "s1"]
SERVICE_IDS = [*(f"s{number}" for number in range(200)), *[None] * 40, *[""] * 10, "u2"]
RATINGS = [1, 2, 3, 4, 5, 1, 2, 4, 5, None, None, 0, 6, -1, 10]
CATALOG_RATINGS = [1.0, 2.5, 3.0, 3.5, 4.0, 4.6, 5.0, 0.0, 5.5, None]
TITLES = ["Mug", "mug", "Étoile", "\uffee", "\U0001f381", "", None]
WORDS = [
    "great",
    "GREAT",
    "great!",
    "bad",
    "Poor",
    "love",
    "not",
    "très",
    "fine",
    "bad\u200bfit",
]
WHITESPACE = [" ", " ", " ", "\t", "\n", "\u00a0", "\u2003", "\x1c", "\x85", "  "]
# Timestamps on both sides of the day, month and period boundaries that the queries use.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, month, day, tzinfo=UTC) for month, day in [(1, 1), (1, 2), (3, 27)]
]
BOUNDARY_TIMESTAMPS += [
    BOUNDARY_TIMESTAMPS[0] - timedelta(days) for days in (7, 30, 31, 90, 365)
]
TIMESTAMP_OFFSETS = [
    timedelta(),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=12),
]
MISTYPED_VALUES = [
    None,
    4.5,
    4.0,
    "3",
    7,
    True,
    [],
    [1],
    {},
    {"x": 1},
    "n/a",
    "2025-01-01",
    2**63,
]
MISTYPED_VALUES += ["2025-02-30T00:00:00Z", "2025-01-01T10:00:00"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "7",
    "[]",
    "{}",
    '{"reviews": {}, "products": null}',
]


class EdgeCaseGenerator:
    """Generates rows by sampling from small pools of values."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def fill(self, inputs: InputDataBuilder) -> None:
        """Write all seven input tables."""
        responses = [self.response(response_id) for response_id in self.ids(400)]
        inputs.add("review_pages", *map(self.page, self.ids(120)))
        inputs.add(
            "review_docs", *map(self.delivery, self.ids(300)), *self.redeliveries()
        )
        inputs.add(
            "rating_responses", *responses, *self.random.choices(responses, k=60)
        )
        inputs.add("bronze_reviews", *map(self.stored_review, range(150)))
        inputs.add("bronze_review_products", *map(self.stored_product, range(700)))
        inputs.add("bronze_product_ratings", *map(self.catalog_row, range(14)))
        inputs.add("load_runs", *map(self.load, LOAD_IDS[1:]))

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-500, 5000), count)

    def sometimes(self, probability: float, value, default=None):
        return value if self.random.random() < probability else default

    def instant(self) -> datetime:
        return self.pick(BOUNDARY_TIMESTAMPS) + self.pick(TIMESTAMP_OFFSETS)

    def text(self) -> str | None:
        fragments = (
            self.pick(WORDS) + self.pick(WHITESPACE) for _ in range(self.pick(range(5)))
        )
        return self.sometimes(0.8, self.pick(["", " "]) + "".join(fragments))

    def product(self) -> dict:
        return {
            "product": self.sometimes(
                0.95, {"sku": self.pick(SKUS), "title": self.pick(TITLES)}
            ),
            "rating": self.sometimes(0.9, {"rating": self.pick(RATINGS)}),
            "review": self.text(),
            "created_at": self.sometimes(0.9, self.instant()),
        }

    def service(self) -> dict:
        scale = {"min": self.pick([1, 0, None]), "max": self.pick([5, 10, None])}
        return {
            "id": self.pick(SERVICE_IDS),
            "rating": {"rating": self.pick(RATINGS)} | scale,
            "created_at": self.sometimes(0.9, self.instant()),
            "moderation_status": self.pick(
                ["published", "unmoderated", "Unmoderated", "", None]
            ),
            "feedback_verification_state": self.pick(["verified", "unverified", None]),
            "helpful_votes": self.pick([0, 0, 3, -1, None]),
        }

    def review(self) -> dict:
        products = [
            self.sometimes(0.95, self.product()) for _ in range(self.pick(range(5)))
        ]
        return {
            "url": self.pick(URLS),
            "id": self.pick(["r1", "2", None]),
            "merchant": self.sometimes(0.95, {"identifier": self.pick(MERCHANTS)}),
            "customer": self.sometimes(0.5, {"display_name": 'A "B" \\ C'}),
            "service": self.sometimes(0.9, self.service()),
            "products": self.sometimes(0.9, products),
            "locale": self.pick(["en_GB", "en-gb", "fr_FR", "", None]),
            "last_updated_date": self.sometimes(0.9, self.instant()),
        }

    def arrival(self) -> dict:
        return {
            "load_id": self.pick(LOAD_IDS),
            "request_merchant": self.pick(REQUEST_MERCHANTS),
            "fetched_at": self.instant(),
        }

    def delivery(self, number: int) -> dict:
        return {"delivery_id": number} | self.arrival() | self.review()

    def redeliveries(self) -> list[dict]:
        """Generate repeated deliveries of unchanged reviews."""
        reviews = [self.review() | {"url": f"same{number}"} for number in range(4)]
        return [
            {"delivery_id": 9000 + n} | self.arrival() | self.pick(reviews)
            for n in range(20)
        ]

    def reply(self, payload: dict) -> dict:
        body = json.dumps(
            self.on_the_wire(payload),
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([0, 1]),
        )
        malformed_body = self.pick(
            [*MALFORMED_BODIES, body[:-1], body + "]", body + body, body + " x"]
        )
        status = self.sometimes(
            0.85, self.pick([200, 200, 399]), self.pick([None, 400, 503])
        )
        return self.arrival() | {
            "http_status": status,
            "body": self.sometimes(0.85, body, malformed_body),
        }

    def on_the_wire(self, value):
        """Make a value JSON-serializable, randomly dropping fields and injecting mistyped values."""
        if self.random.random() < 0.03:
            return self.pick(MISTYPED_VALUES)
        if isinstance(value, dict):
            retained_keys = (key for key in value if self.random.random() < 0.97)
            return {key: self.on_the_wire(value[key]) for key in retained_keys}
        if isinstance(value, list):
            return [self.on_the_wire(element) for element in value]
        if isinstance(value, datetime):
            tz = timezone(timedelta(minutes=self.pick([0, 0, -330, 60])))
            return value.astimezone(tz).isoformat().replace("+00:00", "Z")
        return value

    def page(self, number: int) -> dict:
        reviews = [self.review() for _ in range(self.pick(range(6)))]
        for review in reviews[::2]:
            review["channel"] = self.pick(["email", "sms"])
            if review["service"]:
                reply = {
                    "author": "Shop",
                    "resolved": False,
                    "created_at": self.instant(),
                }
                review["service"]["reply"] = reply
            for product in filter(None, review["products"] or []):
                product["media"] = [{"kind": "photo", "megabytes": 1.5}] * self.pick(
                    range(3)
                )
        total_pages = self.pick([None, -1, 0, 1, 3, 4, 6, 10**15])
        return self.reply(
            {"summary": {"meta": {"pages": total_pages}}, "reviews": reviews}
        ) | {
            "fetch_id": number,
            "listing_id": self.pick(range(20)),
            "page": self.pick([1, 1, 1, 2, 2, 3, 4, 5, 0, -1, 2**31 - 1]),
        }

    def response(self, number: int) -> dict:
        sku = self.pick(SKUS) or "unreviewed"
        answers = [self.answer(sku) for _ in range(self.pick([0, 1, 1, 1, 2, 3]))]
        request = {"request_sku": sku, "since_period": self.pick([None, "30days"])}
        return self.reply({"products": answers}) | {"response_id": number} | request

    def answer(self, sku: str) -> dict:
        rating = self.pick([*CATALOG_RATINGS, 4, 86])
        return {
            "sku": self.sometimes(0.4, sku, self.pick(SKUS)),
            "title": self.pick(TITLES),
            "rating": self.pick([rating, {"rating": rating, "count": 3}]),
            "average_rating": self.sometimes(0.5, self.pick([*CATALOG_RATINGS, 3])),
            "review_text": self.text(),
        }

    def stored_review(self, number: int) -> dict:
        lineage = {"_row_id": self.row_id(number), "_load_id": self.pick(LOAD_IDS)}
        return lineage | flatten_dict(self.review())

    def stored_product(self, number: int) -> dict:
        parent_id = self.sometimes(0.95, self.row_id(self.pick(range(160))))
        lineage = {
            "_row_id": self.row_id(number),
            "_parent_id": parent_id,
            "_list_idx": number % 3,
        }
        return lineage | flatten_dict(self.product())

    def catalog_row(self, number: int) -> dict:
        return {
            "_row_id": self.row_id(number),
            "_load_id": self.pick(LOAD_IDS[:3]),
            "sku": self.pick(SKUS),
            "rating": self.pick([*CATALOG_RATINGS, float("nan")]),
            "average_rating": self.sometimes(
                0.5, self.pick([*CATALOG_RATINGS, float("nan")])
            ),
            "review_text": self.text(),
        }

    def load(self, load_id: int) -> dict:
        write_modes = [
            "merge",
            "append",
            "replace",
            "append",
            "merge",
            "Merge",
            "append",
            "merge",
        ]
        return {
            "load_id": load_id,
            "started_at": self.instant(),
            "write_mode": write_modes[load_id - LOAD_IDS[1]],
            "max_pages": self.pick([0, 1, 3, 100, 100]),
            "include_ratings": self.pick([True, True, False]),
            "period_days": self.pick([None, 0, 30, -7]),
            "since_date": self.pick([None, date(2024, 12, 25), date(2025, 1, 1)]),
            "until_date": self.pick([None, date(2025, 1, 1)]),
        }

    @staticmethod
    def row_id(number: int) -> str:
        return "aZ\uffee\U0001f381"[number % 4] + str(number)


def flatten_dict(document: dict, prefix: str = "") -> dict:
    """Flatten nested dictionaries, joining keys with '__'."""
    columns = {}
    for key, value in document.items():
        name = prefix + key
        columns |= (
            flatten_dict(value, f"{name}__")
            if isinstance(value, dict)
            else {name: value}
        )
    return columns
