"""Plain one-request-at-a-time versions of the admin, identity and request-log jobs.

Each function takes Python rows of the stored tables and typed commands (as
dictionaries) and returns the expected outcome per seq.
"""

from __future__ import annotations

import datetime as dt
import hashlib

MAX = {"code": 16, "passport": 32}
ROLES = {"admin", "agent", "customer"}


def _body_invalid(table, c):
    if table == "airlines":
        return c["name"] == "" or c["code"] == "" or len(c["code"]) > MAX["code"]
    if table == "tariffs":
        return c["name"] == "" or c["price"] < 0 or abs(c["price"]) >= 10 ** 10
    return c["full_name"] == "" or c["passport"] == "" or len(c["passport"]) > MAX["passport"]


TABLE_OF = {"/api/airlines": "airlines", "/api/tariffs": "tariffs", "/api/passengers": "passengers",
            "/api/flights": "flights"}
KEY_OF = {"airlines": "code", "passengers": "passport"}


def _table(route):
    path = route.split(" ")[1]
    for prefix, table in TABLE_OF.items():
        if path.startswith(prefix):
            return table
    raise KeyError(route)


def insert_rows(t, cmds):
    keys = {table: {r[KEY_OF[table]] for r in t[table]} for table in KEY_OF}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        table = _table(c["route"])
        if c["malformed"]:
            reason = "malformed"
        elif _body_invalid(table, c):
            reason = "invalid"
        elif table in KEY_OF and c[KEY_OF[table]] in keys[table]:
            reason = "conflict"
        else:
            reason = None
            if table in KEY_OF:
                keys[table].add(c[KEY_OF[table]])
        out[c["seq"]] = {"accepted": reason is None, "reason": reason}
    return out


def update_rows(t, cmds):
    rows = {table: {r["id"]: dict(r) for r in t[table]} for table in ("airlines", "tariffs", "passengers")}
    start = {table: {r[KEY_OF[table]]: r["id"] for r in t[table]} for table in KEY_OF}
    claimed = {table: {} for table in KEY_OF}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        table = _table(c["route"])
        target = c["target_id"]
        if c["malformed"]:
            reason = "malformed"
        elif target is None or target <= 0 or _body_invalid(table, c):
            reason = "invalid"
        elif target not in rows[table]:
            reason = "not_found"
        else:
            reason = None
            if table in KEY_OF:
                key = c[KEY_OF[table]]
                holder = start[table].get(key)
                if (holder is not None and holder != target) or claimed[table].get(key, target) != target:
                    reason = "conflict"
                else:
                    claimed[table][key] = target
        out[c["seq"]] = {"accepted": reason is None, "reason": reason, "target_id": target}
    return out


def delete_rows(t, cmds):
    alive = {table: {r["id"] for r in t[table]} for table in ("airlines", "tariffs", "flights", "passengers")}
    flights = {r["id"]: r for r in t["flights"]}
    booked_flights = {r["flight_id"] for r in t["bookings"]}
    booked_passengers = {r["passenger_id"] for r in t["bookings"]}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        table = _table(c["route"])
        target = c["target_id"]
        if target is None or target <= 0:
            reason = "invalid"
        elif target not in alive[table]:
            reason = "not_found"
        else:
            if table == "airlines":
                used = any(f["airline_id"] == target for fid, f in flights.items() if fid in alive["flights"])
            elif table == "tariffs":
                used = any(f["tariff_id"] == target for fid, f in flights.items() if fid in alive["flights"])
            elif table == "flights":
                used = target in booked_flights
            else:
                used = target in booked_passengers
            reason = "in_use" if used else None
            if not used:
                alive[table].discard(target)
        out[c["seq"]] = {"accepted": reason is None, "reason": reason, "target_id": target}
    return out


def create_flights(t, cmds):
    numbers = {r["flight_number"] for r in t["flights"]}
    airlines = {r["id"] for r in t["airlines"]}
    tariffs = {r["id"] for r in t["tariffs"]}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        available = c["available_seats"]
        if not c["malformed"] and available == 0 and c["total_seats"] > 0:
            available = c["total_seats"]
        if c["malformed"]:
            reason = "malformed"
        elif c["flight_number"] == "" or c["airline_id"] <= 0 or c["tariff_id"] <= 0 or c["total_seats"] < 0:
            reason = "invalid"
        elif available < 0 or available > c["total_seats"]:
            reason = "invalid_available"
        elif c["flight_number"] in numbers or c["airline_id"] not in airlines or c["tariff_id"] not in tariffs:
            reason = "conflict"
        else:
            reason = None
            numbers.add(c["flight_number"])
        out[c["seq"]] = {"accepted": reason is None, "reason": reason,
                         "flight_number": c["flight_number"], "total_seats": c["total_seats"],
                         "available_seats": available}
    return out


def patch_flights(t, cmds):
    flights = {r["id"]: dict(r) for r in t["flights"]}
    start = {r["flight_number"]: r["id"] for r in t["flights"]}
    claimed = {}
    airlines = {r["id"] for r in t["airlines"]}
    tariffs = {r["id"] for r in t["tariffs"]}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        target = c["target_id"]
        if c["malformed"] or target is None or target <= 0 or c["airline_id"] <= 0 \
                or c["tariff_id"] <= 0 or c["flight_number"] == "" or target not in flights:
            continue
        holder = start.get(c["flight_number"])
        if (holder is not None and holder != target) or claimed.get(c["flight_number"], target) != target \
                or c["airline_id"] not in airlines or c["tariff_id"] not in tariffs:
            continue
        claimed[c["flight_number"]] = target
        f = flights[target]
        f["flight_number"], f["airline_id"], f["tariff_id"] = c["flight_number"], c["airline_id"], c["tariff_id"]
        for col in ("origin", "destination"):
            if c[col] != "":
                f[col] = c[col]
        for col in ("departure_time", "arrival_time"):
            if c[col] is not None:
                f[col] = c[col]
    return flights


def set_flights_completed(t, cmds):
    flights = {r["id"]: dict(r) for r in t["flights"]}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        target = c["target_id"]
        if c["malformed"] or target is None or target <= 0 or target not in flights:
            continue
        flights[target]["is_completed"] = c["is_completed"]
        flights[target]["completed_at"] = c["ts"] if c["is_completed"] else None
    return flights


def set_roles(t, cmds):
    users = {r["id"] for r in t["users"]}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        target = c["target_id"]
        if target is None or target <= 0 or c["malformed"] or c["role"] not in ROLES:
            reason = "invalid"
        elif c["actor_user_id"] == target and c["role"] != "admin":
            reason = "self_demotion"
        elif target not in users:
            reason = "not_found"
        else:
            reason = None
        out[c["seq"]] = {"accepted": reason is None, "reason": reason, "role": c["role"]}
    return out


def update_profiles(t, cmds):
    users = {r["id"] for r in t["users"]}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        if c["malformed"]:
            reason = "malformed"
        elif c["name"] == "" or c["contact_number"] == "":
            reason = "invalid"
        elif c["actor_user_id"] not in users:
            reason = "unknown_user"
        else:
            reason = None
        out[c["seq"]] = {"accepted": reason is None, "reason": reason, "user_id": c["actor_user_id"]}
    return out


def register_users(t, cmds):
    emails = {r["email"] for r in t["users"]}
    empty = not t["users"]
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        if c["malformed"]:
            reason = "malformed"
        elif c["email"] == "":
            reason = "invalid"
        elif c["email"] in emails:
            reason = "email_taken"
        else:
            reason = None
        role = None
        if reason is None:
            role = "admin" if empty else "customer"
            empty = False
            emails.add(c["email"])
        out[c["seq"]] = {"accepted": reason is None, "reason": reason, "role": role,
                         "email": c["email"]}
    return out


def resolve_identities(t, cmds):
    by_email = {}
    for r in sorted(t["users"], key=lambda r: r["id"]):
        by_email.setdefault(r["email"], ("stored", r["id"]))
    links = {}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        if c["malformed"]:
            out[c["seq"]] = {"outcome": "malformed", "user": None}
            continue
        pair = (c["provider"], c["provider_user_id"])
        if pair in links:
            out[c["seq"]] = {"outcome": "matched", "user": links[pair]}
        elif c["email"] in by_email:
            links[pair] = by_email[c["email"]]
            out[c["seq"]] = {"outcome": "linked", "user": links[pair]}
        else:
            user = ("new", c["seq"])
            by_email[c["email"]] = user
            links[pair] = user
            out[c["seq"]] = {"outcome": "created", "user": user}
    return out


def _naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def audit_token_use(t, uses, logouts):
    tokens = {}
    for r in sorted(t["refresh_tokens"], key=lambda r: r["id"]):
        tokens.setdefault(bytes(r["token_hash"]), {k: _naive(v) for k, v in r.items()})
    outs = sorted((_naive(r["ts"]), r["actor_user_id"]) for r in logouts if r["actor_user_id"] is not None)
    used = set()
    out = {}
    for c in sorted(uses, key=lambda c: c["seq"]):
        if c["malformed"] or c["refresh_token"] == "":
            out[c["seq"]] = ("malformed", None)
            continue
        tok = tokens.get(hashlib.sha256(c["refresh_token"].encode("utf-8")).digest())
        ts = _naive(c["ts"])
        if tok is None or ts < tok["created_at"]:
            out[c["seq"]] = ("unknown", None)
        elif tok["id"] in used:
            out[c["seq"]] = ("replayed", tok["id"])
        elif (tok["revoked_at"] is not None and tok["revoked_at"] <= ts) or any(
                u == tok["user_id"] and tok["created_at"] <= lt <= ts for lt, u in outs):
            out[c["seq"]] = ("revoked", tok["id"])
        elif ts >= tok["expires_at"]:
            out[c["seq"]] = ("expired", tok["id"])
        else:
            used.add(tok["id"])
            out[c["seq"]] = ("accepted", tok["id"])
    return out


def screen(route, role, has_user):
    open_routes = {"POST /api/auth/register", "GET /api/auth/oauth/google/callback", "POST /api/auth/refresh"}
    if route in open_routes:
        return None
    if not has_user:
        return "unauthenticated"
    method, path = route.split(" ", 1)
    admin_resource = any(path == p or path.startswith(p + "/") for p in TABLE_OF)
    admin_only = (method in ("POST", "PUT", "DELETE") and admin_resource) or route == "POST /api/reports" \
        or path.startswith("/api/admin/")
    if admin_only and role != "admin":
        return "forbidden"
    if path.startswith("/api/customer/") and role not in ("customer", "admin"):
        return "forbidden"
    return None
