"""A one-change-at-a-time simulator of the change log, used only as a brute-force reference in tests."""

from __future__ import annotations

import json
import math
import re

from panelspark import schemas

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def strip(s):
    return None if s is None else s.strip(WS)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def trunc(v):
    return None if v is None else int(math.trunc(v))


def parse(body):
    if body is None:
        return None
    try:
        v = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v


def validate(ch):
    op, store = ch["op"], ch["store"]
    if op in ("patch", "delete"):
        if store == "sql" and ch["record_id"] is None:
            return "bad_target"
        if store == "doc" and not re.fullmatch(r"[0-9A-Fa-f]{24}", ch["doc_id"] or ""):
            return "bad_target"
    return body_error(ch)


def body_error(ch):
    op = ch["op"]
    if op in ("create", "patch"):
        body = parse(ch["body"])
        if not isinstance(body, dict):
            return "bad_json"
        if op == "create":
            name = body.get("country_name")
            if not isinstance(name, str) or strip(name) == "":
                return "missing_name"
            y = body.get("year")
            if not is_num(y) or float(y) != math.floor(float(y)):
                return "bad_year"
        fields = schemas.CREATE_NUMBER_FIELDS if op == "create" else schemas.PATCH_FIELDS
        for f in fields:
            v = body.get(f)
            if v is not None and not is_num(v):
                return "bad_number"
        if op == "patch" and all(body.get(f) is None for f in schemas.PATCH_FIELDS):
            return "empty_patch"
    return None


def ordered(changes):
    seen, out = set(), []
    for ch in sorted(changes, key=lambda c: (c["received_at"], c["change_id"])):
        if ch["change_id"] not in seen:
            seen.add(ch["change_id"])
            out.append(ch)
    return out


def simulate_sql(changes, economies, facts, rates):
    econ = {e["country_id"]: dict(e) for e in economies}
    index = {}
    for cid in sorted(econ):
        index.setdefault(strip(econ[cid]["country_name"]).lower(), cid)
    rows = {f["id"]: dict(f) for f in facts}
    by_key = {(f["country_id"], f["year"]): f["id"] for f in facts}
    rate = {(r["country_id"], r["year"]): dict(r) for r in rates}
    next_cid = max(econ, default=0) + 1
    next_id = max(rows, default=0) + 1
    next_rate = max((r["id"] for r in rates), default=0) + 1
    statuses = {}
    for ch in ordered([c for c in changes if c["store"] == "sql"]):
        cid_ = ch["change_id"]
        err = body_error(ch)
        op = ch["op"]
        if err:
            statuses[cid_] = (op, "invalid", None if op == "create" else ch["record_id"])
            continue
        body = parse(ch["body"]) if op != "delete" else {}
        if op == "create":
            name = strip(body["country_name"])
            key = name.lower()
            if key not in index:
                cur = body.get("currency")
                cur = cur if isinstance(cur, str) else None
                econ[next_cid] = {"country_id": next_cid, "country_name": name, "currency": cur or schemas.DEFAULT_CURRENCY}
                index[key] = next_cid
                next_cid += 1
            cid = index[key]
            year = int(body["year"])
            if (cid, year) in by_key:
                statuses[cid_] = (op, "duplicate", by_key[(cid, year)])
                continue
            row = {"id": next_id, "country_id": cid, "year": year, "population": trunc(body.get("population"))}
            for m in schemas.MEASURES:
                v = body.get(m)
                row[m] = None if v is None else float(v)
            rows[next_id] = row
            by_key[(cid, year)] = next_id
            ama, imf = body.get("ama_exchange_rate"), body.get("imf_exchange_rate")
            if ama is not None or imf is not None:
                old = rate.get((cid, year))
                rid = old["id"] if old else next_rate
                if not old:
                    next_rate += 1
                rate[(cid, year)] = {"id": rid, "country_id": cid, "year": year, "ama_exchange_rate": None if ama is None else float(ama), "imf_based_exchange_rate": None if imf is None else float(imf)}
            statuses[cid_] = (op, "created", next_id)
            next_id += 1
        elif op == "patch":
            rid = ch["record_id"]
            if rid not in rows:
                statuses[cid_] = (op, "not_found", rid)
                continue
            row = rows[rid]
            changed = False
            for f in schemas.PATCH_INDICATOR_FIELDS:
                v = body.get(f)
                if v is None:
                    continue
                new = trunc(v) if f == "population" else float(v)
                if row[f] != new:
                    changed = True
                row[f] = new
            r = rate.get((row["country_id"], row["year"]))
            if r is not None:
                for f, col in (("ama_exchange_rate", "ama_exchange_rate"), ("imf_exchange_rate", "imf_based_exchange_rate")):
                    v = body.get(f)
                    if v is None:
                        continue
                    if r[col] != float(v):
                        changed = True
                    r[col] = float(v)
            statuses[cid_] = (op, "updated" if changed else "unchanged", rid)
        else:
            rid = ch["record_id"]
            if rid not in rows:
                statuses[cid_] = (op, "not_found", rid)
                continue
            row = rows.pop(rid)
            key = (row["country_id"], row["year"])
            by_key.pop(key, None)
            rate.pop(key, None)
            statuses[cid_] = (op, "deleted", rid)
    return statuses, rows, rate, econ


DOC_PATHS = {
    "population": ("demographics", "population"),
    "per_capita_gni": ("demographics", "per_capita_gni"),
    "ama_exchange_rate": ("exchange_rates", "ama_exchange_rate"),
    "imf_exchange_rate": ("exchange_rates", "imf_based_exchange_rate"),
}
for _f in ["gdp", "gni_usd", "exports", "imports", "final_consumption_expenditure", "government_consumption", "household_consumption", "gross_capital_formation", "gross_fixed_capital_formation"]:
    DOC_PATHS[_f] = ("economic_indicators", _f)


def simulate_docs(changes, docs):
    """Statuses of non-create changes, and the surviving stored documents' patched values."""
    store = {d["doc_id"]: {k: (dict(v) if isinstance(v, dict) else v) for k, v in d.items()} for d in docs}
    statuses = {}
    created = 0
    for ch in ordered([c for c in changes if c["store"] == "doc"]):
        err = validate(ch)
        op = ch["op"]
        if err:
            statuses[ch["change_id"]] = (op, "invalid")
            continue
        if op == "create":
            created += 1
            statuses[ch["change_id"]] = (op, "created")
            continue
        did = ch["doc_id"]
        if did not in store:
            statuses[ch["change_id"]] = (op, "not_found")
            continue
        if op == "delete":
            store.pop(did)
            statuses[ch["change_id"]] = (op, "deleted")
            continue
        body = parse(ch["body"])
        doc = store[did]
        changed = False
        for f, (g, field) in DOC_PATHS.items():
            v = body.get(f)
            if v is None:
                continue
            new = trunc(v) if f == "population" else float(v)
            if doc.get(g) is None:
                doc[g] = {k: None for k in schemas.DOC_GROUPS[g]}
            if doc[g].get(field) != new:
                changed = True
            doc[g][field] = new
        statuses[ch["change_id"]] = (op, "updated" if changed else "unchanged")
    return statuses, store, created
