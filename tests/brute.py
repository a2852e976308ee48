"""Plain-Python versions of the loaders, written for clarity, used as the
expected results for small inputs."""

from __future__ import annotations

import datetime as dt
import re

LOADER_BLANKS = " \t\n\r\x00\x0b"
CYRILLIC = re.compile("[а-яА-ЯёЁ]")


def fold(s):
    return None if s is None else s.lower().replace("ё", "е")


def feminine(m):
    if m.endswith("ий") or m.endswith("ый"):
        return m[:-2] + "ая"
    return m + "а"


def tokens(body):
    return list(enumerate(body.split(" ")))


def parse_string(s, i):
    """Parse a quoted string starting at s[i] == "'"; return (value, next index)."""
    out = []
    i += 1
    while i < len(s):
        ch = s[i]
        if ch == "\\":
            if i + 1 >= len(s):
                return None, None
            nxt = s[i + 1]
            out.append({"n": "\n", "r": "\r", "t": "\t", "0": "\x00"}.get(nxt, nxt))
            i += 2
        elif ch == "'":
            return "".join(out), i + 1
        else:
            out.append(ch)
            i += 1
    return None, None


def parse_insert(text):
    """(table, tuples) of a complete INSERT line, or (table, None) if cut off."""
    m = re.match(r"INSERT INTO `([^`]+)` VALUES ", text)
    table, i, tuples = m.group(1), m.end(), []
    while True:
        if i >= len(text) or text[i] != "(":
            return table, None
        i += 1
        fields = []
        while True:
            if i >= len(text):
                return table, None
            if text[i] == "'":
                v, i = parse_string(text, i)
                if i is None:
                    return table, None
                fields.append(("s", v))
            else:
                j = i
                while j < len(text) and text[j] not in ",)'":
                    j += 1
                raw = text[i:j]
                fields.append(("n", None) if raw == "NULL" else ("r", raw))
                i = j
            if i >= len(text):
                return table, None
            if text[i] == ",":
                i += 1
                continue
            if text[i] == ")":
                i += 1
                break
            return table, None
        tuples.append(fields)
        if text[i:] == ";":
            return table, tuples
        if i < len(text) and text[i] == ",":
            i += 1
            continue
        return table, None


def field(f, kind):
    tag, v = f
    if tag == "n":
        return None, True
    if kind == "long":
        try:
            return int(v), True
        except (TypeError, ValueError):
            return None, False
    if kind == "date":
        try:
            return dt.date.fromisoformat(v), True
        except (TypeError, ValueError):
            return None, False
    return v, True


def sequential_unique(rows, keys, stored=None):
    """rows: list of dicts in insertion order; keys: [(key_fn, reason)].
    Returns the list of statuses, inserting one row after another."""
    taken = [set(stored[i]) if stored else set() for i in range(len(keys))]
    out = []
    for r in rows:
        status = "accepted"
        for i, (fn, reason) in enumerate(keys):
            k = fn(r)
            if k is not None and k in taken[i]:
                status = reason
                break
        if status == "accepted":
            for i, (fn, _) in enumerate(keys):
                k = fn(r)
                if k is not None:
                    taken[i].add(k)
        out.append(status)
    return out
