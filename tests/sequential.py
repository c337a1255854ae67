"""One-request-at-a-time models of the guards, as plain Python over small tables.

Each model walks the requests in seq order and keeps the state a row store
would keep; the Spark jobs must give the same verdicts and ids.
"""

from __future__ import annotations

import unicodedata

_EXTRA = {"đ": "d"}


def key(s):
    """Case- and accent-insensitive comparison key (spaces count)."""
    if s is None:
        return None
    out = unicodedata.normalize("NFD", s.lower())
    out = "".join(c for c in out if not unicodedata.category(c).startswith("M"))
    return "".join(_EXTRA.get(c, c) for c in out)


def register(users, requests):
    """users: list of dict(user_id, username, email); requests: dicts with seq, username, password, email."""
    emails = {key(u["email"]) for u in users if u["email"] is not None}
    names = {key(u["username"]) for u in users if u["username"] is not None}
    last = max([u["user_id"] for u in users if u["user_id"] is not None] or [0])
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        u, p, e = r["username"], r["password"], r["email"]
        if (u is not None and len(u) > 50) or (p is not None and len(p) > 255) or (e is not None and len(e) > 100):
            out[r["seq"]] = ("TOO_LONG", None)
        elif e is not None and key(e) in emails:
            out[r["seq"]] = ("EMAIL_TAKEN", None)
        elif u is not None and key(u) in names:
            out[r["seq"]] = ("USERNAME_TAKEN", None)
        elif u is None or p is None or e is None:
            out[r["seq"]] = ("NULL_VALUE", None)
        else:
            last += 1
            emails.add(key(e))
            names.add(key(u))
            out[r["seq"]] = ("ACCEPTED", last)
    return out


def befriend(users, friends, requests):
    """Friend guard one request at a time against stored and accepted edges."""
    known = {u["user_id"] for u in users if u["user_id"] is not None}
    edges = {(f["user_id"], f["friend_id"]) for f in friends if f["user_id"] is not None and f["friend_id"] is not None}
    last = max([f["friendship_id"] for f in friends if f["friendship_id"] is not None] or [0])
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        a, b, s = r["user_id"], r["friend_id"], r["status"]
        if a is None or b is None:
            v = "NULL_VALUE"
        elif s is not None and len(s) > 20:
            v = "TOO_LONG"
        elif a == b:
            v = "SELF_REQUEST"
        elif (a, b) in edges:
            v = "DUPLICATE_REQUEST"
        elif (b, a) in edges:
            v = "REVERSE_REQUEST"
        elif a not in known or b not in known:
            v = "UNKNOWN_USER"
        else:
            v = "ACCEPTED"
        if v == "ACCEPTED":
            last += 1
            edges.add((a, b))
            out[r["seq"]] = (v, last)
        else:
            out[r["seq"]] = (v, None)
    return out


def like(users, posts, likes, requests):
    """Like guard one distinct request at a time."""
    known_u = {u["user_id"] for u in users}
    known_p = {p["post_id"] for p in posts}
    pairs = {(lk["user_id"], lk["post_id"]) for lk in likes}
    last = max([lk["like_id"] for lk in likes] or [0])
    out = {}
    seen = set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        u, p = r["user_id"], r["post_id"]
        if u is None or p is None:
            v = "NULL_VALUE"
        elif p not in known_p:
            v = "UNKNOWN_POST"
        elif u not in known_u:
            v = "UNKNOWN_USER"
        elif (u, p) in pairs:
            v = "DUPLICATE_LIKE"
        else:
            v = "ACCEPTED"
        if v == "ACCEPTED":
            last += 1
            pairs.add((u, p))
            out[r["seq"]] = (v, last)
        else:
            out[r["seq"]] = (v, None)
    return out


def replay(start, changes):
    """Apply (seq, delta) changes in seq order to a counter with the zero floor at each decrement."""
    v = start
    for _, d in sorted(changes):
        if d == 1:
            v = None if v is None else v + 1
        else:
            v = v - 1 if (v is not None and v > 0) else 0
    return v
