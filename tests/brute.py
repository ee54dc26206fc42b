"""Plain-Python restatements of the text rules, for brute-force comparison.

These run on collected rows of small test tables only; they state each rule
as directly as possible with Python's ``re`` (Unicode \\s and \\w).
"""

from __future__ import annotations

import datetime as dt
import re

DELETED = str.maketrans("", "", ",&/")
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
STRICT = re.compile(
    rf"([0-9]*[A-Za-z]+[0-9]+[A-Za-z]*)\s+((?:(?!{DATE})[\w\s#-])+?)\s+([0-9]+)\s+([0-9]*)\s+([0-9]+)\s+([A-Z])\s+({DATE})"
)
LENIENT = re.compile(
    rf"([A-Za-z]+[0-9]+[A-Za-z]*)\s+([\w\s#-]+?)\s+([0-9]+)\s+([0-9]*)\s+([0-9]+)\s+([A-ZW])\s+({DATE})"
)
MENTION = re.compile(r"(?<!\w)21[A-Z]{2,3}[0-9]{2,3}(?!\w)")
TITLE = re.compile(r"^[A-Z0-9\s,.\-:()&+#]+$")
STOP = {"CIE MARKS", "SEE MARKS", "CREDITS", "EXAM HOURS", "COURSE OBJECTIVES"}


def header(text: str):
    t = text.translate(DELETED)
    m = re.search(r"University\s+Seat\s+Number\s*:\s*(\S+)", t, re.I)
    usn = m.group(1) if m else "Unknown"
    m = re.search(r"Student\s+Name\s*:", t, re.I)
    name = t[m.end():].split("\n", 1)[0].strip() if m else "Unknown"
    m = re.search(r"Semester\s*:\s*(\S+)", t, re.I)
    sem = 0
    if m:
        d = re.match(r"[0-9]+", m.group(1))
        sem = int(d.group()) if d else 0
    return usn, name, sem


def _int(s):
    return int(s) if s else None


def _date(s):
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def marks(text: str, strict: bool = True):
    t = text.translate(DELETED)
    pattern = STRICT if strict else LENIENT
    out = []
    for pos, m in enumerate(pattern.finditer(t)):
        code, name, im, em, tm, res, date = m.groups()
        out.append((pos, code, name.strip(), _int(im), _int(em), _int(tm), res, _date(date)))
    return out


def audit_card(text):
    """(rows, rejected lines) of one readable card."""
    t = text.translate(DELETED)
    ends = [m.end() for m in STRICT.finditer(t)]
    rejected = 0
    start = 0
    for line in t.split("\n"):
        stop = start + len(line)
        has_end = any(start < e <= stop for e in ends)
        if re.search(DATE + r"\s*$", line.rstrip("\n")) and re.match(r"[^\W_]", line) and not has_end:
            if re.search(DATE + r"\s*\Z", line):
                rejected += 1
        start = stop + 1
    return len(ends), rejected


def mentions(text: str):
    """(mention_pos, code, section, title) of every mention."""
    found = list(MENTION.finditer(text))
    out = []
    for i, m in enumerate(found):
        end = found[i + 1].start() if i + 1 < len(found) else len(text)
        title = "Unknown"
        for line in reversed(text[: m.start()].splitlines()):
            s = line.strip()
            if s and TITLE.match(s) and s not in STOP:
                title = s
                break
        out.append((i, m.group(), text[m.start():end].strip(), title))
    return out


def deduped(text: str):
    """Per code: its first mention, titles used once in mention order (code, pos, title, section)."""
    used, seen, out = set(), set(), []
    for pos, code, section, title in mentions(text):
        if title != "Unknown":
            if title in used:
                title = "Unknown"
            else:
                used.add(title)
        if code in seen:
            continue
        seen.add(code)
        out.append((code, pos, title, section))
    return out


def kept_subjects(text: str):
    """Per code: first mention, with titles used once, semester 3-8 only."""
    out = []
    for code, pos, title, section in deduped(text):
        sem = int(re.match(r"21[A-Z]{2,3}([0-9])", code).group(1))
        if 3 <= sem <= 8:
            out.append((code, sem, pos, title, section))
    return out


def repaired(internal, external, total, result):
    """(external, total, result) after the gap-filling rules of grading."""
    if result == "W":
        return 0, internal, result
    ext = external or 0
    return ext, (total if total is not None else internal + ext), (result if result is not None else "Unknown")
