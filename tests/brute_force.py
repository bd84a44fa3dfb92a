"""Plain-Python versions of the line rules, written as simple scanners, used
to check the Spark expressions row by row."""

from __future__ import annotations

import datetime
import re

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def split_line(line: str, n: int = 8) -> list[str | None]:
    """Quote-aware positional split; see ``loglens.functions.lines``."""
    if line.endswith("\r"):
        line = line[:-1]
    fields: list[str] = []
    i = 0
    size = len(line)
    while True:
        if i < size and line[i] == '"':
            j = i + 1
            value = []
            closed = False
            while j < size:
                ch = line[j]
                if ch == "\\" and j + 1 < size and line[j + 1] == '"':
                    value.append('"')
                    j += 2
                    continue
                if ch == '"' and (j + 1 == size or line[j + 1] == " "):
                    closed = True
                    break
                value.append(ch)
                j += 1
            fields.append("".join(value))
            i = j + 1 if closed else size
        else:
            j = line.find(" ", i)
            j = size if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= size:
            break
        i += 1  # the separating space
        if i == size:
            fields.append("")
            break
    out = [f if f != "" else None for f in fields[:n]]
    return out + [None] * (n - len(out))


def is_blank(line: str) -> bool:
    return line.strip(" \t\n\x0b\x0c\r") == ""


def log_date(text: str | None) -> datetime.date | None:
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4})", text)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    try:
        return datetime.date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
    except ValueError:
        return None


WELL_FORMED = re.compile(
    r"[^ ]+ [^ ]+ [^ ]+ \[([0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) "
    r'[+-][0-9]{4}\] "[^"]*" [0-9]{3} (?:[0-9]+|-)(?: "[^"]*" "[^"]*")?'
)


def line_defect(line: str) -> str | None:
    body = line
    body = body.rstrip(" ")
    if body.endswith("\r"):
        body = body[:-1]
    body = body.rstrip(" ")
    if body == "":
        return "blank"
    m = WELL_FORMED.fullmatch(body)
    if not m:
        return "malformed"
    month = m.group(1).split("/")[1].lower()
    hh, mm, ss = int(m.group(2)), int(m.group(3)), int(m.group(4))
    if month not in MONTHS or hh > 23 or mm > 59 or ss > 59:
        return "malformed"
    return None if log_date(m.group(1)) else "bad_date"
