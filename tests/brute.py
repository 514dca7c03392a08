"""Plain-Python models of the stage CSV rules and the raw document rules."""

from __future__ import annotations

import json

COMPANY = ("symbol", "asset_type", "name", "description", "exchange", "currency",
           "country", "sector", "industry", "market_capitalization")
LIMITS = {"symbol": 50, "asset_type": 50, "exchange": 50, "currency": 50, "country": 70, "name": 100}


def csv_records(text: str):
    """Records of CSV text as lists of (raw_value, enclosed), char by char."""
    records, fields, buf = [], [], []
    enclosed = in_quotes = False
    i, n = 0, len(text)
    started = False
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"' and not buf and not enclosed:
            in_quotes = enclosed = started = True
        elif ch == ",":
            fields.append(("".join(buf), enclosed))
            buf, enclosed, started = [], False, True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            fields.append(("".join(buf), enclosed))
            if not (len(fields) == 1 and fields[0] == ("", False)):
                records.append(fields)
            fields, buf, enclosed, started = [], [], False, False
        else:
            buf.append(ch)
            started = True
        i += 1
    if buf or fields or started:
        fields.append(("".join(buf), enclosed))
        records.append(fields)
    return records


def _int(text):
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def load_company_file(content: str):
    """(rows, first_bad, reason) for one company file."""
    recs = csv_records(content)[1:]
    rows, bad = [], None
    for no, rec in enumerate(recs, start=1):
        vals = [None if (not enc and raw in ("", "NULL", "null")) else raw for raw, enc in rec]
        reason = None
        if len(vals) != 10:
            reason = "width"
        else:
            row = dict(zip(COMPANY, vals))
            cap = row["market_capitalization"]
            if cap is not None and _int(cap) is None:
                reason = "number"
            elif any(row[k] is not None and len(row[k]) > lim for k, lim in LIMITS.items()):
                reason = "length"
            else:
                row["market_capitalization"] = None if cap is None else _int(cap)
                rows.append((no, row))
        if reason and bad is None:
            bad = (no, reason)
    return rows, bad


MESSAGE_KEYS = ("Information", "Note", "Error Message")
PROFILE_KEYS = ("Symbol", "AssetType", "Name", "Description", "Exchange", "Currency", "Country",
                "Sector", "Industry", "MarketCapitalization")


def _parse(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def series_verdict(key: str, body: str):
    if not key.endswith(".json"):
        return "not_json_object_key", None
    obj = _parse(body)
    if obj is None:
        return "unparsable", None
    if "Meta Data" not in obj and "Weekly Time Series" not in obj and any(k in obj for k in MESSAGE_KEYS):
        return "api_message", next(obj[k] for k in MESSAGE_KEYS if k in obj)
    meta = obj.get("Meta Data")
    if not isinstance(meta, dict) or not isinstance(meta.get("2. Symbol"), str):
        return "missing_symbol", None
    if not isinstance(obj.get("Weekly Time Series"), dict):
        return "missing_series", None
    return None, None


def overview_verdict(key: str, body: str):
    if not key.endswith(".json"):
        return "not_json_object_key", []
    obj = _parse(body)
    if obj is None:
        return "unparsable", []
    missing = [k for k in PROFILE_KEYS if k not in obj or obj[k] is None]
    if not obj:
        return "empty", missing
    if any(k in obj for k in MESSAGE_KEYS) and "Symbol" not in obj:
        return "api_message", missing
    if any(k not in obj for k in PROFILE_KEYS):
        return "missing_field", missing
    if missing:
        return "null_field", missing
    return None, missing


def _num(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def series_rows(doc_id, body):
    obj = json.loads(body)
    out = []
    for k, v in obj["Weekly Time Series"].items():
        out.append((doc_id, obj["Meta Data"]["2. Symbol"], k, _num(v.get("1. open")), _num(v.get("4. close"))))
    return out
