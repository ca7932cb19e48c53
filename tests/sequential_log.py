"""A plain replay of the whole request log: every request in turn on the tables that earlier ones left."""

from __future__ import annotations

import heapq

from tests import sequential as S
from tests import sequential_admin as A

SINGULAR = {"airlines": "code", "passengers": "passport"}


class LogReplay(S.Replay):
    def __init__(self, t: dict, seqs: list[int]):
        super().__init__(t, 0, in_turn=True)
        self.place = {seq: n for n, seq in enumerate(sorted(set(seqs)), 1)}
        self.airlines = {r["id"]: dict(r) for r in t["airlines"]}
        for name in ("tariffs", "passengers", "flights"):
            setattr(self, name, {r["id"]: dict(r) for r in t[name]})
        self.highest = {name: max(getattr(self, name), default=0)
                        for name in ("airlines", "tariffs", "passengers", "flights", "users")}
        self.accounts = {(r["provider"], r["provider_user_id"]): r["user_id"] for r in t["oauth_accounts"]}
        self.reports = []

    def next_id(self, table):
        return self.highest[table] + self.now

    def add_passenger(self, name, passport, last="", contact="N/A"):
        pid = self.next_id("passengers")
        self.passengers[pid] = {"id": pid, "full_name": name, "passport": passport, "last_name": last, "contact_number": contact}
        return pid

    def actor_passenger(self, actor, link):
        user = self.users.get(actor)
        if user is None:
            return False, None
        passport = f"AUTO-LINK-{actor}"
        if user["passenger_id"] is None and link and not self.holder("passengers", "passport", passport):
            user["passenger_id"] = self.add_passenger(user["email"], passport)
        return True, user["passenger_id"]

    def holder(self, table, key, value):
        return next((i for i, r in getattr(self, table).items() if r[key] == value), None)

    def add_user(self, c, role, name, passport, last, contact):
        uid = self.next_id("users")
        pid = self.add_passenger(name, passport(uid), last, contact)
        self.users[uid] = {"id": uid, "email": c["email"], "role": role, "passenger_id": pid, "created_at": c["ts"]}
        return uid

    # ------------------------------------------------------------------ requests

    def apply(self, c):
        self.now = self.place[c["seq"]]
        route, user = c["route"], self.users.get(c["actor_user_id"])
        refused = A.screen(route, user and user["role"], user is not None)
        ticket = route in (S.BOOK, S.CUSTOMER_BOOK, S.PAY, S.CUSTOMER_PAY, S.CART_PAY, S.CART_REMOVE, S.REFUND, S.CUSTOMER_REFUND)
        if ticket and not refused:
            return S.step(self, c)["reason"]
        if ticket:
            self.take_ids(c)
        return refused or self.admin(c)

    def admin(self, c):
        method, path = c["route"].split(" ")
        if path == "/api/auth/register":
            return self.register(c)
        if path == "/api/auth/oauth/google/callback":
            return self.sign_in(c)
        if path == "/api/reports":
            return self.report(c)
        if path == "/api/customer/profile":
            return self.profile(c)
        if path.startswith("/api/admin/"):
            return self.set_role(c) if path.endswith("/role") else self.complete(c)
        table = A._table(c["route"])
        if method == "DELETE":
            return self.delete(table, c)
        if table == "flights":
            return self.create_flight(c) if method == "POST" else self.patch_flight(c)
        return self.write(table, c, method == "POST")

    def write(self, table, c, create):
        target, rows, key = c["target_id"], getattr(self, table), SINGULAR.get(table)
        if c["malformed"]:
            return "malformed"
        if (not create and (target is None or target <= 0)) or A._body_invalid(table, c):
            return "invalid"
        if not create and target not in rows:
            return "not_found"
        if key and self.holder(table, key, c[key]) not in (None, None if create else target):
            return "conflict"
        fields = {"airlines": ["name", "code"], "tariffs": ["name", "price"], "passengers": ["full_name", "passport"]}[table]
        if create:
            target = self.next_id(table)
            rows[target] = {"id": target, "last_name": "", "contact_number": ""} if table == "passengers" else {"id": target}
        rows[target].update({f: c[f] for f in fields})

    def delete(self, table, c):
        target, rows = c["target_id"], getattr(self, table)
        if target is None or target <= 0:
            return "invalid"
        if target not in rows:
            return "not_found"
        users, column = {"airlines": (self.flights, "airline_id"), "tariffs": (self.flights, "tariff_id"),
                         "flights": (self.bookings, "flight_id"), "passengers": (self.bookings, "passenger_id")}[table]
        if any(r[column] == target for r in users.values()):
            return "in_use"
        del rows[target]
        if table == "flights":
            self.seats.pop(target, None)
            self.free.pop(target, None)
            self.units = {i: u for i, u in self.units.items() if u["flight_id"] != target}
        if table == "passengers":
            for user in self.users.values():
                if user["passenger_id"] == target:
                    user["passenger_id"] = None

    def create_flight(self, c):
        if c["malformed"]:
            return "malformed"
        total = c["total_seats"]
        available = total if c["available_seats"] == 0 and total > 0 else c["available_seats"]
        if c["flight_number"] == "" or c["airline_id"] <= 0 or c["tariff_id"] <= 0 or total < 0:
            return "invalid"
        if not 0 <= available <= total:
            return "invalid_available"
        if self.holder("flights", "flight_number", c["flight_number"]) or c["airline_id"] not in self.airlines \
                or c["tariff_id"] not in self.tariffs:
            return "conflict"
        fid = self.next_id("flights")
        self.flights[fid] = {
            "id": fid, **{f: c[f] for f in ("flight_number", "airline_id", "tariff_id", "departure_time", "arrival_time")},
            "origin": c["origin"] or "Не указано", "destination": c["destination"] or "Не указано",
            "is_completed": False, "completed_at": None}
        self.seats[fid] = {"flight_id": fid, "total_seats": total, "available_seats": available}
        for n in range(1, total + 1):
            uid = (fid << 20) + n
            self.units[uid] = {"id": uid, "flight_id": fid, "seat_no": "S%03d" % n, "status": "available", "booking_id": None}
            heapq.heappush(self.free.setdefault(fid, []), uid)
            self.labels.setdefault(fid, set()).add("S%03d" % n)

    def patch_flight(self, c):
        target = c["target_id"]
        if c["malformed"]:
            return "malformed"
        if target is None or target <= 0 or c["airline_id"] <= 0 or c["tariff_id"] <= 0 or c["flight_number"] == "":
            return "invalid"
        if target not in self.flights:
            return "not_found"
        if self.holder("flights", "flight_number", c["flight_number"]) not in (None, target) \
                or c["airline_id"] not in self.airlines or c["tariff_id"] not in self.tariffs:
            return "conflict"
        given = ("flight_number", "airline_id", "tariff_id", "origin", "destination", "departure_time", "arrival_time")
        self.flights[target].update({f: c[f] for f in given if c[f] not in ("", None)})

    def complete(self, c):
        target = c["target_id"]
        if c["malformed"]:
            return "malformed"
        if target is None or target <= 0:
            return "invalid"
        if target not in self.flights:
            return "not_found"
        self.flights[target].update(is_completed=c["is_completed"], completed_at=c["ts"] if c["is_completed"] else None)

    def set_role(self, c):
        target = c["target_id"]
        if target is None or target <= 0 or c["malformed"] or c["role"] not in A.ROLES:
            return "invalid"
        if c["actor_user_id"] == target and c["role"] != "admin":
            return "self_demotion"
        if target not in self.users:
            return "not_found"
        self.users[target]["role"] = c["role"]

    def profile(self, c):
        if c["malformed"]:
            return "malformed"
        if c["name"] == "" or c["contact_number"] == "":
            return "invalid"
        _, pid = self.actor_passenger(c["actor_user_id"], link=True)
        if pid is not None:
            self.passengers[pid].update(full_name=c["name"], last_name=c["lastname"], contact_number=c["contact_number"])

    def register(self, c):
        if c["malformed"]:
            return "malformed"
        if c["email"] == "":
            return "invalid"
        if self.holder("users", "email", c["email"]):
            return "email_taken"
        self.add_user(c, "customer" if self.users else "admin", c["name"] or c["email"], lambda uid: f"AUTO-{uid}",
                      c["lastname"], c["contact_number"] or "N/A")

    def sign_in(self, c):
        if c["malformed"]:
            return "malformed"
        pair = c["provider"], c["provider_user_id"]
        if pair not in self.accounts:
            self.accounts[pair] = self.holder("users", "email", c["email"]) or self.add_user(
                c, "customer", c["email"], lambda uid: f"{c['provider'].upper()}-{c['provider_user_id']}", "", "N/A")

    def report(self, c):
        if c["malformed"]:
            return "malformed"
        if c["report_type"] == "" or len(c["report_type"]) > 64:
            return "invalid"
        self.reports.append((self.now, c["report_type"]))
