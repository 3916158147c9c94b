"""The order-dependent jobs as plain loops over one row at a time, to test the real ones against."""

from collections import Counter, defaultdict
from itertools import count

ROOM_UNAVAILABLE_MESSAGE = "Room not available for the specified date range"
BOOKING_PARENTS = {
    "customers": "customer_id",
    "services": "service_id",
    "reservationitems": "reservation_item_id",
    "rooms": "room_id",
}


def has_conflict(a, b, x, y):
    """Whether the request (a, b), which may lack a date, conflicts with the held stay (x, y)."""
    return (
        (a is not None and x <= a < y)
        or (b is not None and x < b <= y)
        or (a is not None and b is not None and a <= x and b >= y)
    )


def get_stay_dates(row):
    return row["checkin_date"], row["checkout_date"]


def deduplicate_and_sort(rows, key="seq"):
    """A feed without its repeats, in order of ``key``."""
    return sorted({row[key]: row for row in rows}.values(), key=lambda row: row[key])


def statements(rows):
    grouped = defaultdict(list)
    for row in deduplicate_and_sort(rows):
        grouped[row["statement_id"]].append(row)
    return sorted(grouped.items())


class BookingState:
    """The stored tables, and the stays that are held so far."""

    def __init__(self, hotel, stays):
        self.by_id = {
            name: {next(iter(row.values())): row for row in rows}
            for name, rows in hotel.items()
        }
        self.held = defaultdict(list)
        self.hold(stays)

    def hold(self, stays):
        for stay in stays:
            self.held[stay["room_id"]].append(stay)

    def blockers(self, row, also=()):
        same_room = self.held[row["room_id"]] + [
            s for s in also if s["room_id"] == row["room_id"]
        ]
        return [
            stay
            for stay in same_room
            if has_conflict(*get_stay_dates(row), *get_stay_dates(stay))
        ]

    def knows(self, row, parents):
        return all(row[key] in self.by_id[table] for table, key in parents.items())

    def booking_status(self, row, also=()):
        if len(row["reservation_location"] or "") > 50:
            return "domain"
        if None in row.values():
            return "not_null"
        if not self.knows(row, BOOKING_PARENTS):
            return "foreign_key"
        return "unavailable" if self.blockers(row, also) else "accepted"

    def price(self, booking):
        try:
            return booking["number_of_stay"] * (
                self.by_id["rooms"][booking["room_id"]]["price_per_night"]
                + self.by_id["services"][booking["service_id"]]["price"]
                + self.by_id["reservationitems"][booking["reservation_item_id"]][
                    "price"
                ]
            )
        except KeyError:
            return None

    def knows_payer(self, row):
        return self.knows(
            row, {"customers": "customer_id", "payment_type": "paymenttype_id"}
        )


def _process_bookings(hotel, requests):
    desk = BookingState(hotel, hotel["reservations"])
    ids = count(max(desk.by_id["reservations"], default=0) + 1)
    for row in requests:
        status = desk.booking_status(row)
        if status == "accepted":
            desk.hold([row])
        yield row, status, next(ids) if status == "accepted" else None


def ingest_reservations(hotel):
    for row, status, new_id in _process_bookings(
        hotel, deduplicate_and_sort(hotel["reservation_requests"])
    ):
        error = (
            ("45000", ROOM_UNAVAILABLE_MESSAGE)
            if status == "unavailable"
            else (None, None)
        )
        yield row["seq"], status, new_id, *error


def stream_reservations(hotel):
    for row, status, new_id in _process_bookings(
        hotel, deduplicate_and_sort(hotel["reservation_requests"])
    ):
        if status == "accepted":
            line = (
                f"Room Reserved - Reservation ID: {new_id}, Room ID: {row['room_id']}"
            )
            yield row["seq"], new_id, row["room_id"], *get_stay_dates(row), line


def ingest_reservations_by_month(hotel):
    def month(row):
        return row["received_at"].date().replace(day=1)

    months = defaultdict(list)
    for row, *verdict in _process_bookings(
        hotel, sorted(deduplicate_and_sort(hotel["reservation_requests"]), key=month)
    ):
        months[month(row)].append(verdict)
    for first_day, verdicts in months.items():
        ids = [new_id for _, new_id in verdicts if new_id is not None]
        unavailable = sum(status == "unavailable" for status, _ in verdicts)
        counts = len(verdicts) - len(ids) - unavailable, unavailable, len(ids), len(ids)
        yield first_day, *counts, min(ids, default=None), max(ids, default=None)


def resume_reservation_ingest(hotel):
    return ingest_reservations_by_month(hotel)


def room_admission(hotel):
    desk = BookingState(hotel, [])
    for row in deduplicate_and_sort(hotel["reservation_requests"]):
        if None not in (row["room_id"], *get_stay_dates(row)):
            blockers = [stay["seq"] for stay in desk.blockers(row)]
            desk.hold([] if blockers else [row])
            yield row["seq"], row["room_id"], not blockers, min(blockers, default=None)


def ingest_reservations_atomic(hotel):
    desk = BookingState(hotel, hotel["reservations"])
    for statement_id, rows in statements(hotel["reservation_requests"]):
        for done, row in enumerate(rows):
            status = desk.booking_status(row, also=rows[:done])
            if status != "accepted":
                fault = status if status == "unavailable" else "invalid"
                yield statement_id, len(rows), fault, row["seq"]
                break
        else:
            desk.hold(rows)
            yield statement_id, len(rows), "accepted", None


def ingest_payments_atomic(hotel):
    desk = BookingState(hotel, [])
    taken = set(desk.by_id["payments"])
    for statement_id, rows in statements(hotel["payment_requests"]):
        supplied, amount = set(), 0
        for row in rows:
            booking = desk.by_id["reservations"].get(row["reservation_id"], {})
            due = desk.price(booking)
            if booking and row["payment_date"] not in (
                None,
                booking["reservation_date"],
            ):
                fault = "date_mismatch"
            elif due is None or abs(due) >= 10**10 or not desk.knows_payer(row):
                fault = "invalid"
            elif row["payment_id"] in taken or row["payment_id"] in supplied:
                fault = "primary_key"
            else:
                supplied |= {row["payment_id"]} - {None}
                amount += due
                continue
            yield statement_id, len(rows), fault, row["seq"], None
            break
        else:
            taken |= supplied
            yield statement_id, len(rows), "accepted", None, amount


def rebuild_and_report(hotel):
    desk = BookingState(hotel, [])
    kept = {}
    for row in deduplicate_and_sort(hotel["reservations"], "reservation_id"):
        if desk.knows(row, BOOKING_PARENTS) and not desk.blockers(row):
            desk.hold([row])
            kept[row["reservation_id"]] = row
    paid = [
        p
        for p in hotel["payments"]
        if p["reservation_id"] in kept and desk.knows_payer(p)
    ]
    reviewed = [
        row
        for row in desk.by_id["reviews"].values()
        if None not in row.values()
        and row["reservation_id"] in kept
        and row["customer_id"] in desk.by_id["customers"]
        and len(row["comments"].encode()) <= 65_535
    ]
    for name in ("customers", "rooms", "services", "reservationitems", "payment_type"):
        yield name, len(hotel[name]), 0, None
    revenue = sum(desk.price(kept[p["reservation_id"]]) for p in paid)
    for name, rows in {
        "reservations": kept,
        "payments": paid,
        "reviews": reviewed,
    }.items():
        yield name, len(rows), len(desk.by_id[name]) - len(rows), (
            revenue if rows is paid else None
        )
    yield "log", len(kept), 0, None


def continue_database(hotel):
    booked = _process_bookings(
        hotel, deduplicate_and_sort(hotel["reservation_requests"])
    )
    new = [
        {"reservation_id": new_id, **row}
        for row, _, new_id in booked
        if new_id is not None
    ]
    reservations = hotel["reservations"] + new
    desk = BookingState(hotel | {"reservations": reservations}, [])
    payments = list(hotel["payments"])
    taken = set(desk.by_id["payments"])
    for row in deduplicate_and_sort(hotel["payment_requests"]):
        booking = desk.by_id["reservations"].get(row["reservation_id"], {})
        due = desk.price(booking)
        if due is None or abs(due) >= 10**10 or row["payment_id"] in taken:
            continue
        if desk.knows_payer(row) and row["payment_date"] in (
            None,
            booking["reservation_date"],
        ):
            payments.append(row | {"amount": due})
            taken |= {row["payment_id"]} - {None}
    reviews = hotel["stored_reviews"] + [
        row | {"review_id": None}
        for row in deduplicate_and_sort(hotel["reviews"], "review_id")
        if None not in row.values()
        and len(row["comments"].encode()) <= 65_535
        and desk.knows(
            row, {"customers": "customer_id", "reservations": "reservation_id"}
        )
    ]
    for name, rows, key, measure in [
        ("reservations", reservations, "reservation_id", "number_of_stay"),
        ("payments", payments, "payment_id", "amount"),
        ("reviews", reviews, "review_id", "rating"),
        ("log", hotel["stored_log"] + new, "log_id", None),
    ]:
        ids = [row[key] for row in rows if row.get(key) is not None]
        last_id = max(ids, default=0) + len(rows) - len(ids) if rows else None
        yield name, len(rows), last_id, sum(row.get(measure, 0) for row in rows)
    stays = sum(
        row["customer_id"] == 1 and desk.price(row) is not None for row in reservations
    )
    paid = [
        p["amount"]
        for p in payments
        if p["customer_id"] == 1 and 1 in desk.by_id["customers"]
    ]
    yield "Invoice_Head_Total", len(paid) * stays, None, sum(paid) * stays


def _apply_edits(hotel):
    """Each accepted edit that changes something, with its reservation before and after."""
    desk = BookingState(hotel, [])
    current = desk.by_id["reservations"]
    for edit in deduplicate_and_sort(hotel["reservation_edits"]):
        supplied = {
            table: key
            for table, key in BOOKING_PARENTS.items()
            if edit[key] is not None
        }
        old = current.get(edit["reservation_id"])
        if (
            old
            and desk.knows(edit, supplied)
            and len(edit["reservation_location"] or "") <= 50
        ):
            new = {
                name: value if edit[name] is None else edit[name]
                for name, value in old.items()
            }
            current[edit["reservation_id"]] = new
            if new != old:
                yield edit, old, new


def reservation_change_log(hotel):
    ids = count(max((line["log_id"] for line in hotel["stored_log"]), default=0) + 1)
    for edit, old, new in _apply_edits(hotel):
        for name in (name for name in old if old[name] != new[name]):
            change = name, str(old[name]), str(new[name])
            yield next(ids), edit["seq"], edit["reservation_id"], *change, edit[
                "received_at"
            ]


def stream_reservation_history(hotel):
    versions = {
        row["reservation_id"]: [(None, None, row)] for row in hotel["reservations"]
    }
    for edit, _, new in _apply_edits(hotel):
        versions[edit["reservation_id"]].append((edit["seq"], edit["received_at"], new))
    for key, chain in versions.items():
        ends = [start for _, start, _ in chain[1:]] + [None]
        for number, ((seq, start, row), end) in enumerate(zip(chain, ends)):
            yield key, number, seq, start, end, *list(row.values())[1:]


def trace_key_changes(keys, changes):
    """``(original, final, count, last seq)`` of each key that ``(seq, old, new)`` changes move."""
    holders, moved = {key: key for key in keys}, {}
    for seq, old, new in sorted(changes):
        if old in holders and new not in holders:
            original = holders[new] = holders.pop(old)
            moved[original] = (
                original,
                new,
                moved.get(original, (0, 0, 0))[2] + 1,
                seq,
            )
    return list(moved.values())


def replay_key_changes(hotel):
    rekeys = [
        row
        for row in deduplicate_and_sort(hotel["key_changes"])
        if row["change_kind"] == "rekey"
    ]
    changes = [
        (row["seq"], row["customer_id"], row["new_customer_id"]) for row in rekeys
    ]
    children = (
        hotel["reservations"]
        + hotel["payments"]
        + deduplicate_and_sort(hotel["reviews"], "review_id")
    )
    child_rows = Counter(row["customer_id"] for row in children)
    keys = [row["customer_id"] for row in hotel["customers"]]
    for move in trace_key_changes(
        keys, [change for change in changes if None not in change]
    ):
        yield *move, child_rows[move[0]]
