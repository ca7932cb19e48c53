"""A plain one-request-at-a-time replay of the ticket lifecycle, used as the expected result.

It keeps the whole state in Python dictionaries and applies each typed
command in ``seq`` order, exactly as the rules read.  In the mixed log every
request takes the next id of its kind, so that
later requests can refer to rows created earlier in the same batch.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

BOOK = "POST /api/bookings"
CUSTOMER_BOOK = "POST /api/customer/bookings"
PAY = "POST /api/sales"
CUSTOMER_PAY = "POST /api/customer/bookings/:id/pay"
CART_PAY = "POST /api/customer/cart/pay"
CART_REMOVE = "POST /api/customer/cart/remove"
REFUND = "POST /api/refunds"
CUSTOMER_REFUND = "POST /api/customer/sales/:id/refund"


def cents(value) -> int:
    return int((Decimal(value) * 100).to_integral_value())


class Replay:
    def __init__(self, t: dict, first_seq: int, in_turn: bool = False):
        self.first_seq = first_seq
        self.in_turn = in_turn
        self.taken = {"bookings": 0, "sales": 0, "refunds": 0}
        self.passengers = {r["id"]: r for r in t["passengers"]}
        self.passports = {r["passport"] for r in t["passengers"]}
        self.users = {r["id"]: dict(r) for r in t["users"]}
        self.flights = {r["id"]: r for r in t["flights"]}
        self.tariffs = {r["id"]: r for r in t["tariffs"]}
        self.bookings = {r["id"]: dict(r) for r in t["bookings"]}
        self.seats = {r["flight_id"]: dict(r) for r in t["seats"]}
        self.units = {r["id"]: dict(r) for r in t["seat_units"]}
        self.sales = {r["id"]: dict(r) for r in t["ticket_sales"]}
        self.sale_of = {r["booking_id"]: r["id"] for r in t["ticket_sales"]}
        self.refunded = {}
        self.refund_count = {}
        for r in t["refunds"]:
            self.refunded[r["sale_id"]] = self.refunded.get(r["sale_id"], 0) + cents(r["amount"])
            self.refund_count[r["sale_id"]] = self.refund_count.get(r["sale_id"], 0) + 1
        self.hw_bookings = max(self.bookings, default=0)
        self.hw_sales = max(self.sales, default=0)
        self.hw_refunds = max((r["id"] for r in t["refunds"]), default=0)
        self.hw_units = max(self.units, default=0)
        self.hw_passengers = max(self.passengers, default=0)
        self.max_flight = max([*self.seats, *(u["flight_id"] for u in self.units.values())], default=0)
        self.free = {}
        self.unit_of = {}
        self.labels = {}
        for uid, u in self.units.items():
            self.labels.setdefault(u["flight_id"], set()).add(u["seat_no"])
            if u["booking_id"] is not None:
                self.unit_of.setdefault(u["booking_id"], set()).add(uid)
            if u["status"] == "available" and u["booking_id"] is None:
                heapq.heappush(self.free.setdefault(u["flight_id"], []), uid)

    def take_ids(self, c: dict) -> None:
        """Set aside the ids that a request of the mixed log takes, accepted or not."""
        route, lines = c["route"], len(c["booking_ids"] or []) if c["route"] == CART_PAY else 0
        self.first_id = {
            "bookings": self.hw_bookings + self.taken["bookings"] + 1, "sales": self.hw_sales + self.taken["sales"] + 1,
            "refunds": self.hw_refunds + self.taken["refunds"] + 1}
        self.taken["bookings"] += route in (BOOK, CUSTOMER_BOOK)
        self.taken["sales"] += lines + (route in (PAY, CUSTOMER_PAY))
        self.taken["refunds"] += route in (REFUND, CUSTOMER_REFUND)

    def new_id(self, kind: str, hw: int, seq: int, pos: int = 0) -> int:
        return self.first_id[kind] + pos if self.in_turn else hw + seq - self.first_seq + 1 + pos

    # ---------------------------------------------------------------- seats

    def _pop_free(self, flight_id):
        heap = self.free.get(flight_id, [])
        while heap:
            uid = heap[0]
            u = self.units[uid]
            if u["status"] == "available" and u["booking_id"] is None:
                return uid
            heapq.heappop(heap)
        return None

    def _release_unit(self, booking_id) -> int:
        freed = 0
        for uid in sorted(self.unit_of.pop(booking_id, set())):
            u = self.units[uid]
            u["status"], u["booking_id"] = "available", None
            heapq.heappush(self.free.setdefault(u["flight_id"], []), uid)
            freed += 1
            counter = self.seats.get(u["flight_id"])
            if counter is not None:
                counter["available_seats"] = min(counter["total_seats"], counter["available_seats"] + 1)
        return freed

    def _repair(self, flight_id, ts):
        counter = self.seats[flight_id]
        have = self.labels.setdefault(flight_id, set())
        span = self.max_flight + 1
        for n in range(1, counter["total_seats"] + 1):
            label = "S%03d" % n
            if label in have:
                continue
            uid = self.hw_units + (n - 1) * span + flight_id
            self.units[uid] = {"id": uid, "flight_id": flight_id, "seat_no": label,
                               "status": "available", "booking_id": None, "created_at": ts}
            have.add(label)
            heapq.heappush(self.free.setdefault(flight_id, []), uid)

    def book(self, c, passenger_id, repair):
        counter = self.seats.get(c["flight_id"])
        if counter is None:
            return "no_counter", None
        if counter["available_seats"] <= 0:
            return "sold_out", None
        uid = self._pop_free(c["flight_id"])
        if uid is None and repair and counter["total_seats"] > 0:
            self._repair(c["flight_id"], c["ts"])
            uid = self._pop_free(c["flight_id"])
        if uid is None:
            return "no_unit", None
        if passenger_id is None or passenger_id not in self.passengers:
            return "unknown_passenger", None
        bid = self.new_id("bookings", self.hw_bookings, c["seq"])
        self.bookings[bid] = {"id": bid, "passenger_id": passenger_id,
                              "flight_id": c["flight_id"], "created_at": c["ts"]}
        u = self.units[uid]
        u["status"], u["booking_id"] = "held", bid
        self.unit_of.setdefault(bid, set()).add(uid)
        counter["available_seats"] -= 1
        return None, (bid, u["seat_no"])

    def actor_passenger(self, actor, link):
        user = self.users.get(actor)
        if user is None:
            return False, None
        if user["passenger_id"] is None and link:
            passport = f"AUTO-LINK-{actor}"
            if passport not in self.passports:
                pid = self.hw_passengers + actor
                self.passengers[pid] = {"id": pid, "passport": passport}
                self.passports.add(passport)
                user["passenger_id"] = pid
        return True, user["passenger_id"]

    # ---------------------------------------------------------------- payment

    def price(self, booking_id):
        b = self.bookings.get(booking_id)
        if b is None:
            return None
        f = self.flights.get(b["flight_id"])
        if f is None or f["tariff_id"] not in self.tariffs:
            return None
        return self.tariffs[f["tariff_id"]]["price"]

    def pay(self, c, booking_id, owner, pos=0):
        price = self.price(booking_id)
        if price is None:
            return "not_found", None
        if owner is not False and (owner is None or owner != self.bookings[booking_id]["passenger_id"]):
            return "not_owner", None
        if booking_id in self.sale_of:
            return "already_paid", None
        sid = self.new_id("sales", self.hw_sales, c["seq"], pos)
        self.sales[sid] = {"id": sid, "booking_id": booking_id, "amount": price, "created_at": c["ts"]}
        self.sale_of[booking_id] = sid
        for uid in self.unit_of.get(booking_id, ()):
            self.units[uid]["status"] = "sold"
        return None, (sid, price)

    def cancel(self, booking_id, owner):
        b = self.bookings.get(booking_id)
        if b is None:
            return "not_found"
        if owner is None or owner != b["passenger_id"]:
            return "not_owner"
        if booking_id in self.sale_of:
            return "already_paid"
        del self.bookings[booking_id]
        self._release_unit(booking_id)
        return None

    # ---------------------------------------------------------------- refunds

    def refund(self, c, sale_id, amount, customer, owner):
        sale = self.sales.get(sale_id)
        if customer:
            b = self.bookings.get(sale["booking_id"]) if sale else None
            f = self.flights.get(b["flight_id"]) if b else None
            if f is None:
                return "not_found", None
            if owner is None or owner != b["passenger_id"]:
                return "not_owner", None
            if f["is_completed"]:
                return "flight_completed", None
        elif sale is None:
            return "not_found", None
        cap = cents(sale["amount"])
        before = self.refunded.get(sale_id, 0)
        had_any = self.refund_count.get(sale_id, 0) > 0
        add = cents(amount)
        if before + add > cap:
            return "exceeds_sale", None
        self.refunded[sale_id] = before + add
        self.refund_count[sale_id] = self.refund_count.get(sale_id, 0) + 1
        rid = self.new_id("refunds", self.hw_refunds, c["seq"])
        freed = False
        if not (had_any and before >= cap) and before + add >= cap:
            freed = self._release_unit(sale["booking_id"]) > 0
        return None, (rid, freed)


def step(state: Replay, c: dict) -> dict:
    """Apply one ticket request."""
    if state.in_turn:
        state.take_ids(c)
    route = c["route"]
    o = {"seq": c["seq"], "route": route, "accepted": False, "reason": None}
    if route in (BOOK, CUSTOMER_BOOK):
        o.update(flight_id=c["flight_id"], seat_no=None, booking_id=None)
        if c["malformed"]:
            o["reason"] = "malformed"
        elif route == BOOK:
            if c["passenger_id"] <= 0 or c["flight_id"] <= 0:
                o["reason"] = "invalid"
            else:
                reason, made = state.book(c, c["passenger_id"], repair=False)
                o["reason"] = reason
        else:
            known, pid = state.actor_passenger(c["actor_user_id"], link=True)
            if not known:
                o["reason"] = "unknown_user"
            elif c["flight_id"] <= 0:
                o["reason"] = "invalid"
            else:
                reason, made = state.book(c, pid, repair=True)
                o["reason"] = reason
        if o["reason"] is None:
            o["accepted"] = True
            o["booking_id"], o["seat_no"] = made
    elif route in (PAY, CUSTOMER_PAY):
        booking = c["target_id"] if route == CUSTOMER_PAY else c["booking_id"]
        o.update(booking_id=booking, amount=None, sale_id=None)
        if c["malformed"]:
            o["reason"] = "malformed"
        elif booking is None or booking <= 0:
            o["reason"] = "invalid"
        else:
            owner = False
            if route == CUSTOMER_PAY:
                owner = state.users.get(c["actor_user_id"], {}).get("passenger_id")
            reason, made = state.pay(c, booking, owner)
            o["reason"] = reason
            if reason is None:
                o["accepted"] = True
                o["sale_id"], o["amount"] = made
    elif route in (CART_PAY, CART_REMOVE):
        key = "paid_booking_ids" if route == CART_PAY else "removed_booking_ids"
        o.update({key: [], "skipped": 0})
        if c["malformed"]:
            o["reason"] = "malformed"
        elif not c["booking_ids"]:
            o["reason"] = "invalid"
        else:
            o["accepted"] = True
            owner = state.users.get(c["actor_user_id"], {}).get("passenger_id")
            done, skipped = [], 0
            for pos, bid in enumerate(c["booking_ids"]):
                if route == CART_PAY:
                    reason, _ = state.pay(c, bid, owner, pos)
                else:
                    reason = state.cancel(bid, owner)
                if reason is None:
                    done.append(bid)
                else:
                    skipped += 1
            o[key], o["skipped"] = done, skipped
    elif route in (REFUND, CUSTOMER_REFUND):
        customer = route == CUSTOMER_REFUND
        sale = c["target_id"] if customer else c["sale_id"]
        o.update(sale_id=sale, amount=c["amount"], seat_freed=False, refund_id=None)
        if c["malformed"]:
            o["reason"] = "malformed"
        elif sale is None or sale <= 0 or c["amount"] < 0:
            o["reason"] = "invalid"
        else:
            owner = state.users.get(c["actor_user_id"], {}).get("passenger_id")
            reason, made = state.refund(c, sale, c["amount"], customer, owner)
            o["reason"] = reason
            if reason is None:
                o["accepted"] = True
                o["refund_id"], o["seat_freed"] = made
    return o


def replay(t: dict, cmds: list[dict], in_turn: bool = False) -> tuple[dict[int, dict], Replay]:
    """Outcomes by seq for typed commands (the ``read_commands`` columns), and the tables afterwards."""
    cmds = sorted(cmds, key=lambda c: c["seq"])
    state = Replay(t, cmds[0]["seq"] if cmds else 0, in_turn)
    return {c["seq"]: step(state, c) for c in cmds}, state
