"""Personal data in texts, also where it is disguised, with spans in the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it is.
Then a chain of transducers rewrites disguises: look-alike letters and digits of other scripts,
spelled digits, and words or brackets that stand for "@" and ".". Each transducer records which
source characters every new character came from, so what is detected in the rewritten text maps
back to a span of the source. A found value counts only if rewriting touched it.

Defined results: a null text counts as empty; spans count code points, with exclusive ends;
matches that fail a check (range, length, check digit) are dropped without another try.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and fixed starts keep all searches linear in the length of a text.
_NAME = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones.
_LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТУХавеікморсјѕтухһԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορυ",
    "ABEKMHOPCTYXaveikmopcjstyxhdgABEZHIKMNOPTYXavopu", strict=True))
# Full-width ASCII, and the decimal digits of two common scripts.
_LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_LOOK_ALIKES |= {chr(zero + n): str(n) for zero in (0x0660, 0x0966) for n in range(10)}
_FOREIGN = re.compile("[" + re.escape("".join(_LOOK_ALIKES)) + "]")

_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
                "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"
# Spelled digits count in runs of three or more, or beside a figure.
_SPELLED = re.compile(rf"(?<![^\W\d_])(?:plus[\s-]++)?{_WORD}(?:[\s-]++(?:{_WORD}|\d++)(?![^\W\d_]))"
                      r"{2,}+", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(plus)[\s-]+|({_WORD})(?:[\s-]+(?={_WORD}|\d))?|(\d)[\s-]+(?={_WORD})",
                           re.IGNORECASE)
# Every such run holds this after its first part; the search is fast in lower-case text.
_SPELLED_HINT = re.compile(rf"[\s-](?:{_WORD}|\d+)[\s-]+(?:{_WORD}|\d)")

_BRACKETED = re.compile(r"[\[({<]\s*(?:(at|@)|(dot|\.|punkt|punto|point))\s*[\])}>]\s*",
                        re.IGNORECASE)
# Bare words stand for signs only where a whole address follows: name at host dot com.
# An address starts with its run of characters, or right after another address. Names and hosts have up
# to 16 parts of up to 64 characters, which bounds the time that one start can take.
_PART = "[A-Za-z0-9-]{1,64}+"
_NAME_PART = "[A-Za-z0-9_%+-]{1,64}+"
_DOT = r"(?:\.|\s++dot\s++)"
_SPOKEN = re.compile(rf"(?:(?<![A-Za-z0-9_%+-])|(?<=[A-Za-z])(?=[%+-])){_NAME_PART}(?:{_DOT}{_NAME_PART})"
                     rf"{{0,15}}+(?:\s++at\s++|@){_PART}(?:{_DOT}{_PART}){{0,15}}?{_DOT}"
                     r"(?:com|org|net|edu|gov|info|biz|io|co|eu|us|uk|de|fr|es|it|nl|ch|at|ca|au)\b",
                     re.IGNORECASE)
# Every such address with a word for a sign holds this: "dot", or "at" before a dotted host.
_SPOKEN_HINT = re.compile(r"\s(?:dot\s|at\s+[A-Za-z0-9-]+\.)", re.IGNORECASE)
_SPOKEN_SIGN = re.compile(r"\s+(?:(at)|(dot))\s+", re.IGNORECASE)

Span = tuple[str, int, int]


class Rewritten:
    """A text with, for each character, the source span that it came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts: range | list[int] = range(len(text))
        self.ends: range | list[int] = range(1, len(text) + 1)
        self.changed: list[tuple[int, int]] = []

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ordered edits (start, end, new text) and carry the source spans along."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            text += [self.text[at:start], new]
            first, last = self.starts[start], self.ends[end - 1]
            starts += [*self.starts[at:start], *[first] * len(new)]
            ends += [*self.ends[at:start], *[last] * len(new)]
            self.changed.append((first, last))
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts, self.ends = [*starts, *self.starts[at:]], [*ends, *self.ends[at:]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses: a host after an @, and as much of a name before it as is free."""
    free, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        if host:
            start = at
            while start > free and text[start - 1] in _NAME:
                start -= 1
            if start < at:
                yield start, host.end()
                free = host.end()
        at = text.find("@", at + 1)


def detect(text: str) -> list[Span]:
    """Spans (kind, start, end) of plain personal data, by kind and start."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part) <= 3 and int(part or 0) <= 255
                         for part in (digits.lstrip("0") for digits in m[0].split(".")))]
        for found in _CARD.finditer(text):
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *found.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _undisguised(text: str) -> Rewritten:
    """``text`` after all transducers."""
    out = Rewritten(text)
    out.replace([(m.start(), m.end(), _LOOK_ALIKES[m[0]]) for m in _FOREIGN.finditer(text)])
    if _SPELLED_HINT.search(out.text.lower()):
        out.replace([(part.start(), part.end(),
                      "+" if part[1] else part[3] or _DIGIT_WORDS[part[2].lower()])
                     for run in _SPELLED.finditer(out.text)
                     for part in _SPELLED_PART.finditer(out.text, run.start(), run.end())])
    signs, end = [], 0
    for found in _BRACKETED.finditer(out.text):
        start = found.start()
        while start > end and out.text[start - 1].isspace():
            start -= 1
        end = found.end()
        signs.append((start, end, "@" if found[1] else "."))
    out.replace(signs)
    if _SPOKEN_HINT.search(out.text):
        out.replace([(sign.start(), sign.end(), "@" if sign[1] else ".")
                     for spoken in _SPOKEN.finditer(out.text)
                     for sign in _SPOKEN_SIGN.finditer(out.text, spoken.start(), spoken.end())])
    return out


def disguised(text: str) -> list[Span]:
    """Spans of personal data that only show once disguises are undone."""
    out = _undisguised(text)
    if not out.changed:
        return []
    spans = []
    for kind, start, end in detect(out.text):
        first, last = out.source(start, end)
        if any(low < last and first < high for low, high in out.changed):
            spans.append((kind, first, last))
    return spans


def _joined(spans: list[Span]) -> str:
    ordered = sorted(set(spans), key=lambda s: (KINDS.index(s[0]), *s[1:]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: plain spans, and all spans with the disguised ones.

    Spans are text, ``kind:start:end`` joined by commas in order of kind and start.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = detect(text)
                base = _joined(plain)
                rows.append((*(sum(s[0] == kind for s in plain) for kind in KINDS),
                             hashlib.sha256(base.encode()).hexdigest(),
                             _joined(plain + disguised(text))))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                "base_sha256 string, spans string")
