"""A plain-Python reading of the CSV rules, as a brute-force check of the scan.

Fields split on commas outside double quotes, a doubled quote inside quotes
is one quote, a final carriage return belongs to no field; empty fields are
NULL; integers are an optional sign and digits within 32 bits; doubles a
decimal number with optional fraction and exponent; timestamps
'yyyy-MM-dd', optionally ' ' or 'T' and 'HH:mm:ss', a fraction and an
offset, UTC without one.  Anything else is NULL and marks the line
malformed, as does a field count other than the schema's.
"""

from __future__ import annotations

import datetime as dt
import re

REQUEST_TYPES = ["ts", "s", "s", "s", "i", "i", "s"]
SHOP_TYPES = ["ts", "i", "s", "s", "i", "s", "i", "s", "s", "s", "s", "d", "s", "d", "s"]
TYPES = {"requests": REQUEST_TYPES, "shop": SHOP_TYPES}

_INT = re.compile(r"[+-]?[0-9]+\Z")
_DBL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\Z")


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    i = 0
    while i < len(line):
        c = line[i]
        if quoted:
            if c == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(c)
        elif c == '"':
            quoted = True
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def convert(value: str, kind: str):
    """(value, ok) for one field."""
    if value == "":
        return None, True
    if kind == "s":
        return value, True
    if kind == "i":
        if _INT.match(value) and -(2**31) <= int(value) < 2**31:
            return int(value), True
        return None, False
    if kind == "d":
        return (float(value), True) if _DBL.match(value) else (None, False)
    m = _TS.match(value)
    if not m:
        return None, False
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int(((frac or "") + "000000")[:6]))
    except ValueError:
        return None, False
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        o = off[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(o[:2]), minutes=int(o[2:]))
    return t, True


def parse(line: str, log_type: str):
    """(typed row, malformed) of one data line."""
    if line.endswith("\r"):
        line = line[:-1]
    kinds = TYPES[log_type]
    fields = split(line)
    bad = len(fields) != len(kinds)
    row = []
    for k, kind in enumerate(kinds):
        v, ok = convert(fields[k], kind) if k < len(fields) else (None, True)
        bad = bad or not ok
        row.append(v)
    return tuple(row), bad


def is_data_line(line_no: int, line: str) -> bool:
    return line_no > 1 and line not in ("", "\r")
