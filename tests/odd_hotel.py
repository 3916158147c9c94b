"""Generate a small random hotel dataset with as many edge cases as the table schemas allow.

All names, addresses, phone numbers and invalid values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# In the test session time zone, DST skips from 02:00 to 03:00 on this day.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
TICK = timedelta(microseconds=1)

SPELLINGS = [
    "Águeda",
    "AGUEDA ",
    "agueda",
    " Agueda",
    "Águe da",
    "Ωμέγα",
    "ΩΜΕΓΑ  ",
    "霧島",
    "",
]
EDGE_CASE_TEXTS = [
    'say "hi", ok',
    "two\nlines\r\n",
    "\0\r",
    "#\\",
    " ",
    "🙂" * 50,
    "x" * 51,
    "null",
]
NAMES = ["Zoë", "ZOE ", "Ivo"]
EMAILS = ["", " ", "a@x.example", " A@X.EXAMPLE", "12"] + [
    f"{n}@x.example" for n in range(25)
]
PHONES = ["", "n/a", "+0 (1) 2", "012", "12", "١٢"] + [
    f"555-01{n:02}" for n in range(25)
]
BIRTH_DATE_STRINGS = [
    *["1990-05-17", "2000-02-29 23:59:59", "1000-01-01", "9999-12-31", "1582-10-10"]
    * 5,
    *[
        "0999-12-31",
        "1999-02-29",
        "1990-05-17 24:00:00",
        "1990-05-17T10:00:00",
        "1990-5-17",
    ],
    *["1990-05-17\n", " 1990-05-17", "1990", "", "1990-05-17 10:00:60"],
]
BOOKING_TIMES = [
    datetime(2023, 1, 1),
    datetime(2023, 2, 28, 12),
    datetime(2024, 1, 31, 10),
    datetime(2024, 2, 29, 10),
    DST_GAP_TIME,
    datetime(2025, 1, 1),
    datetime(2025, 10, 31),
]
SEASONS = [
    datetime(1969, 12, 25),
    DST_GAP_TIME - timedelta(days=3),
    datetime(2026, 1, 3, 12),
]


class _RandomDataGenerator(random.Random):
    def ids(self, count):
        """Return distinct IDs, including zero, a negative value and one that exceeds 32 bits."""
        return [1, 0, -3, 5_000_000_000, *self.sample(range(2, count * 3), count - 4)]

    def refer(self, ids):
        """Sample a foreign key that is skewed toward the first ID and occasionally unmatched."""
        draw = self.random()
        return 999_999 if draw < 0.02 else ids[0] if draw < 0.3 else self.choice(ids)

    def money(self):
        return (
            Decimal(self.choice([0, 1, -1205, 10_000, self.randrange(-999, 99_999)]))
            / 100
        )

    def booking_time(self):
        offset = timedelta(minutes=self.choice([0, 0, 30, 60, 90, 150]))
        return (
            self.choice(BOOKING_TIMES) + offset + self.choice([-1, 0, 0, 0, 1]) * TICK
        )

    def stay(self, window_days):
        checkin = self.choice(SEASONS) + timedelta(days=self.randrange(window_days))
        nights = self.choice(
            [1, 1, 2, 3, 5, 0.25, 0, -1, -4, 70 if self.random() < 0.2 else 2]
        )
        checkout = (
            checkin + timedelta(days=nights) + self.choice([-1, 0, 0, 0, 0, 1]) * TICK
        )
        return {"checkin_date": checkin, "checkout_date": checkout}

    def feed(self, rows):
        """Build a feed whose ``seq`` order is independent of statement IDs and timestamps."""
        return self.deliver(
            {
                **self.blank(row),
                "seq": seq,
                "statement_id": self.randrange(-5, len(rows)),
                "received_at": self.choice(
                    [datetime(2024, 3, 11, 2, 30), datetime(2024, 4, 1)]
                ),
            }
            for seq, row in zip(self.ids(len(rows)), rows)
        )

    def blank(self, row):
        return {
            name: None if self.random() < 0.015 else value
            for name, value in row.items()
        }

    def deliver(self, rows):
        rows = list(rows)
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_hotel(seed):
    """Generate the fifteen input tables as lists of dicts, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    ids = {
        "customer_id": rng.ids(60),
        "room_id": rng.ids(12),
        "service_id": [1, 2, 3, 4, -128, 200],
        "reservation_item_id": [1, 2, 127],
        "paymenttype_id": [1, 2, 300],
        "reservation_id": rng.ids(150),
    }

    def sample_foreign_keys(*keys):
        return {key: rng.refer(ids[key]) for key in keys}

    def make_customer():
        return {
            "first_name": rng.choice(NAMES),
            "last_name": rng.choice(NAMES[:2]),
            "email": rng.choice(EMAILS),
            "date_of_birth": rng.choice(
                [date(2004, 2, 29), date(1900, 1, 1), date(2024, 3, 11)]
            ),
            "origin": rng.choice(SPELLINGS),
            "phone_number": rng.choice(PHONES),
        }

    def make_booking(window_days, locations):
        return {
            **sample_foreign_keys(
                "customer_id", "service_id", "reservation_item_id", "room_id"
            ),
            "reservation_date": rng.booking_time(),
            "reservation_location": rng.choice(locations),
            "number_of_stay": rng.choice([1, 1, 2, 2, 3, 5, 7, 0, -1, 2_000_000_000]),
            **rng.stay(window_days),
        }

    reservations = {
        n: {"reservation_id": n, **make_booking(30, SPELLINGS)}
        for n in ids["reservation_id"]
    }

    def make_payment(payment_id):
        row = sample_foreign_keys("customer_id", "reservation_id", "paymenttype_id")
        booked_at = reservations.get(row["reservation_id"], {}).get(
            "reservation_date", DST_GAP_TIME
        )
        offset = rng.choice([0] * 12 + [1, -1_500_000]) * TICK
        return dict(
            row,
            payment_id=payment_id,
            payment_date=booked_at + offset,
            amount=rng.money(),
        )

    def make_payment_request():
        row = make_payment(
            rng.choice([None, rng.randrange(400, 470), rng.randrange(400, 470)])
        )
        return row | ({"payment_date": None} if rng.random() < 0.5 else {})

    def make_customer_request():
        existing = rng.choice(customers)
        if rng.random() < 0.1:
            return existing | {"date_of_birth": str(existing["date_of_birth"])}
        return make_customer() | {
            "customer_id": rng.choice(
                [None, existing["customer_id"], rng.randrange(500, 510)]
            ),
            "date_of_birth": rng.choice(BIRTH_DATE_STRINGS),
            "origin": rng.choice(SPELLINGS + EDGE_CASE_TEXTS),
        }

    def make_review(review_id):
        comments = rng.choice(
            ["Fine", "", "NOT fine"] * 6 + ["é" * 32_767 + "x", "é" * 32_768]
        )
        rating = rng.choice([1, 2, 3, 4, 5, 5, -7, 10])
        row = {
            **sample_foreign_keys("customer_id", "reservation_id"),
            "rating": rating,
            "comments": comments,
        }
        return {**rng.blank(row), "review_id": review_id}

    def make_key_change(seq):
        row = {
            "change_kind": rng.choice(["rekey", "rekey", "rekey", "delete", "Delete"])
        }
        for key in {"customer_id", rng.choice(list(ids))}:
            candidates = ids[key][:25] + [999_999, 77, *range(7000, 7012)]
            row |= {key: rng.choice(candidates), f"new_{key}": rng.choice(candidates)}
        return {**rng.blank(row), "seq": seq}

    def make_log_entry(log_id):
        booking = reservations.get(
            rng.refer(ids["reservation_id"]), {"reservation_id": 999_999}
        )
        n = booking["reservation_id"]
        room_id = rng.choice([booking.get("room_id", 1)] * 4 + [77])
        n = rng.choice([n] * 12 + [f"{n:030}", f"+{n}", 2**63, -(2**63), "١"])
        line = f"Room Reserved - Reservation ID: {n}, Room ID: {room_id}"
        line = rng.choice(
            [line] * 16 + [line + "\n", line.upper(), line + "9" * 20, ""]
        )
        msg = rng.choice(["Room Reserved"] * 9 + ["room reserved"])
        return dict(
            log_id=log_id, log_details=line, msg=msg, log_timestamp=rng.booking_time()
        )

    def make_edit():
        target_key = sample_foreign_keys("reservation_id")
        new_values = make_booking(2, SPELLINGS[:2] * 4 + EDGE_CASE_TEXTS)
        source = rng.choice(
            [new_values, reservations.get(target_key["reservation_id"], new_values)]
        )
        fraction = rng.choice([0, 0.1, 0.3, 1])
        return target_key | {
            name: source[name] for name in new_values if rng.random() < fraction
        }

    def make_stored_review(review_id):
        foreign_keys = sample_foreign_keys("customer_id", "reservation_id")
        return dict(foreign_keys, review_id=review_id, rating=3, comments="")

    def make_price_list(key, name_column):
        return [
            {key: n, name_column: f"No. {n}", "price": rng.money()}
            for n in [*ids[key], 77]
        ]

    customers = [{"customer_id": n, **make_customer()} for n in ids["customer_id"]]
    room_types = ["Suite", "Suite", "suite", "Attic"]
    return {
        "customers": customers,
        "rooms": [
            dict(room_id=n, room_number=1, room_type=rng.choice(room_types))
            | {"price_per_night": rng.money()}
            for n in [*ids["room_id"], 77]
        ],
        "services": make_price_list("service_id", "service_name"),
        "reservationitems": make_price_list(
            "reservation_item_id", "reservation_item_name"
        ),
        "payment_type": make_price_list("paymenttype_id", "paymenttype_name"),
        "reservations": list(reservations.values()),
        "payments": [make_payment(n) for n in rng.ids(140)],
        "reviews": rng.deliver(map(make_review, rng.ids(100))),
        "reservation_requests": rng.feed(
            [make_booking(150, SPELLINGS + EDGE_CASE_TEXTS) for _ in range(600)]
        ),
        "payment_requests": rng.feed([make_payment_request() for _ in range(250)]),
        "customer_requests": rng.feed([make_customer_request() for _ in range(150)]),
        "key_changes": rng.deliver(map(make_key_change, rng.ids(200))),
        "stored_reviews": list(map(make_stored_review, rng.ids(20))),
        "stored_log": list(map(make_log_entry, rng.ids(250))),
        "reservation_edits": rng.feed([make_edit() for _ in range(300)]),
    }
