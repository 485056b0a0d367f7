"""Find and mask personal data by expanding anchors.

An Aho-Corasick automaton walks each text once and stops at at-signs, plus
signs, digits, address schemes and words that announce an account or a secret.  At each
stop a small parser finds where the item begins and ends and checks it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spans are listed by start, then in this order.  The first four are the exact base kinds.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = 4

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An address that carries a user name: scheme://user@host or scheme://user:password@host.
LOGIN = re.compile(r"://[^\s/@<>\"']+@[^\s<>\"']+")
# What follows a cue word: linking words as in "account number is", up to four separators, then a value.
VALUE = re.compile(r"(?:[\s_:=\"'#-]{0,4}(?:(?:number|num|code|id|is|was)\b|(?:no|nr)\b\.?)){0,3}"
                   r"[\s:=\"'#]{1,4}([A-Za-z0-9_-]{8,})", re.I)
# A bank account number with its country and check digits, whole or in groups.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ \xa0-]?[A-Z0-9]){11,30}")
CUES = ("account", "iban", "passport", "password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "ssn")

SPANS_SCHEMA = ("n_email long, n_ip long, n_card long, n_phone long, n_other long, "
                "base_sha256 string, spans string, masked string")


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in ("@", "+", "://"):
        automaton.add_word(sign, (sign, len(sign)))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def iban_end(text: str, begin: int) -> int | None:
    """Where the IBAN that begins at ``begin`` ends; None if there is none.

    Words in capitals may follow it, so the longest run of whole groups with a right checksum counts.
    """
    if begin and text[begin - 1].isalnum() or not (item := IBAN.match(text, begin)):
        return None
    for end in range(item.end(), begin + 14, -1):
        if text[end - 1].isalnum() and not text[end:end + 1].isalnum():
            code = re.sub("[^A-Z0-9]", "", text[begin:end])
            if len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
    return None


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every item, in code points, sorted; kind is a place in ``KINDS``.

    Items of one kind do not overlap.  A candidate that fails its check is
    passed over whole.
    """
    found = []
    free = [0] * len(KINDS)  # where the next item of a kind may begin
    for last, (anchor, length) in automaton.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= free[1]:
                if item := IP.match(text, at):
                    free[1] = item.end()
                    if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in item.groups()):
                        found.append((at, 1, item.end()))
                else:
                    free[1] = DIGITS.match(text, at).end()
            if at >= free[2] and (item := CARD.match(text, at)):
                free[2] = item.end()
                digits = re.sub("[ -]", "", item[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((at, 2, item.end()))
            if at - 2 >= free[5] and "A" <= text[at - 1] <= "Z" and (end := iban_end(text, at - 2)):
                free[5] = end
                found.append((at - 2, 5, end))
        elif anchor == "@":
            begin = at
            while begin > free[0] and text[begin - 1] in LOCAL_CHARACTERS:
                begin -= 1
            if begin < at and (item := HOST.match(text, at + 1)):
                free[0] = item.end()
                found.append((begin, 0, item.end()))
        elif anchor == "+":
            if at >= free[3] and (item := PHONE.match(text, at)):
                free[3] = item.end()
                if 10 <= len(re.sub("[^0-9]", "", item[0])) <= 15:
                    found.append((at, 3, item.end()))
        elif anchor == "://":
            begin = at
            while begin > free[4] and text[begin - 1].isascii() and text[begin - 1].isalnum():
                begin -= 1
            if begin < at and (item := LOGIN.match(text, at)):
                free[4] = item.end()
                found.append((begin, 4, item.end()))
        elif last + 1 >= free[5] and (item := VALUE.match(text, last + 1)):
            if any(c.isdigit() for c in item[1]):
                free[5] = iban_end(text, item.start(1)) or item.end(1)
                found.append((item.start(1), 5, free[5]))
    return sorted(found)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each item replaced by its kind in angle brackets; overlapping items become one."""
    parts, at = [], 0
    for begin, kind, end in spans:
        if begin >= at:
            parts += [text[at:begin], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """The personal data of every text.

    Returns ``doc`` (the row as it came) and ``found`` with the counts of each
    base kind and of the others together, ``base_sha256`` (hex digest of the base spans), ``spans``
    (all spans, as ``kind:start:end`` joined by commas) and, if asked for,
    ``masked``, the text with the items replaced.  A null text has no spans and stays null.
    """
    @F.pandas_udf(SPANS_SCHEMA)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton()
        for texts in batches:
            rows = []
            for text in texts:
                spans = find_spans(text, automaton) if text else []
                names = [f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans]
                base = [name for name, span in zip(names, spans) if span[1] < BASE_KINDS]
                counts = [sum(span[1] == kind for span in spans) for kind in range(BASE_KINDS)]
                rows.append((*counts, len(spans) - len(base), hashlib.sha256(",".join(base).encode()).hexdigest(),
                             ",".join(names), mask(text, spans) if masked and text else text if masked else None))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in SPANS_SCHEMA.split(", ")])

    return docs.select(F.struct("*").alias("doc"), scan("text").alias("found"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked and ``n_chars`` brought up to date."""
    found = personal_data(docs, masked=True)
    changed = F.col("found.spans") != ""
    new = {"text": F.col("found.masked"),
           "n_chars": F.when(changed, F.char_length("found.masked")).otherwise(F.col("doc.n_chars"))
           if "n_chars" in docs.columns else None}
    return found.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if new.get(c) is not None
                          else F.col("doc").getField(c).alias(c) for c in docs.columns])
