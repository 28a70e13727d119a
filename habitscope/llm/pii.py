"""Finding and masking personal data.

One pass of an Aho-Corasick automaton over each text finds anchors: at-signs, ``://``, digits, plus
signs and words such as "IBAN". At each anchor a small parser expands to the boundaries of the email
address, IP address, card, phone or account number around it and validates what it found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from habitscope.llm.store import map_batches

#: The kinds of spans, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "account", "url")
BASE_KINDS = KINDS[:4]
#: Words that announce an account number or another personal identifier, in any case.
CUES = ("iban", "account", "acct", "passport", "ssn", "social security", "tax id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: How many characters an IBAN has without spaces, by country. For other countries every length is tried.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){7,16}(?![0-9])")
#: Letters and digits in any order, with a digit among them; or a series of letters before the digits.
PASSPORT = re.compile(r"(?:(?=[A-Z]*[0-9])[A-Z0-9]{6,12}|[A-Z]{1,3}[ -][0-9]{5,9}|[a-z]{1,2}[0-9]{6,9})(?![A-Za-z0-9])")
AFTER_CUE = re.compile(r"(?:[ \t]+(?:no\.|nr\.|(?:number|no|nr|is)(?![a-z])))?[ \t]*[:#=]?[ \t]*", re.IGNORECASE)
CREDENTIALS = re.compile(r"[^\s/?#@]+@[^\s/?#@]+[^\s<>\"']*")


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, ("digit" if anchor.isdigit() else anchor, len(anchor)))
    for cue in CUES:
        found.add_word(cue, ("passport" if cue == "passport" else "cue", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def iban_end(text: str, start: int) -> int | None:
    """Where the valid IBAN that starts at ``start`` ends; capitals and digits may follow it."""
    if not (m := IBAN.match(text, start)):
        return None
    ends = [k + 1 for k in range(*m.span()) if text[k] != " "]
    length = IBAN_LENGTHS.get(m[0][:2])
    tried = ends[length - 1:length] if length else reversed(ends[14:])
    return next((end for end in tried if valid_iban(text[start:end])), None)


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each piece of personal data, in code points and by kind, then start.
    Spans of one kind never overlap; spans of different kinds may."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    lowered = text.encode().lower().decode()  # A to Z alone, so that every place stays the same
    for last, (anchor, size) in automaton().iter(lowered):
        at = last - size + 1
        if anchor == "digit":
            if at >= free["card"]:
                if m := CARD.match(text, at):
                    free["card"] = m.end()
                    if len(m[0]) >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                        found["card"].append(m.span())
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    free["ip"] = m.end()
                    if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in m[0].split(".")):
                        found["ip"].append(m.span())
                else:
                    free["ip"] = DIGITS.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                free["email"] = m.end()
                found["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                free["phone"] = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found["phone"].append(m.span())
        elif anchor in ("cue", "passport"):
            start = AFTER_CUE.match(text, last + 1).end()
            alone = not text[max(at - 1, 0):at].isalnum() and not text[last + 1:last + 2].isalnum()
            if alone and start >= free["account"]:
                end = iban_end(text, start)
                if not end:
                    patterns = (ACCOUNT, PASSPORT) if anchor == "passport" else (ACCOUNT,)
                    end = max(m.end() if (m := p.match(text, start)) else 0 for p in patterns)
                if end:
                    free["account"] = end
                    found["account"].append((start, end))
        else:  # a scheme: only addresses that carry a user's name or password are personal
            start = at
            while start > free["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := CREDENTIALS.match(text, last + 1)):
                free["url"] = m.end()
                found["url"].append((start, m.end()))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_pii(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, how many emails, IP addresses, cards and phones it has, the
    SHA-256 of the list of those spans, and the list of all spans as ``kind:start:end``.

    A null or empty text has no spans. Repeated rows each get a row. Other columns of the input are
    not read and not returned."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [spans_of(text.as_py() or "") for text in batch.column(1)]
            base = [[s for s in row if s[0] in BASE_KINDS] for row in rows]
            counts = [pa.array([sum(s[0] == kind for s in row) for row in base], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(listed(row).encode()).hexdigest() for row in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(listed, rows), pa.string())],
                [id_column, *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    rows = docs.select(id_column, text_column)
    return map_batches(rows, find, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; where spans overlap, the one
    that starts first (the longest of those) names the whole stretch."""
    spans = sorted(spans_of(text or ""), key=lambda s: (s[1], -s[2]))
    out, at = [], 0
    for k, (kind, start, end) in enumerate(spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def mask_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same documents and columns with personal data masked in the text; a null stays null."""
    at = docs.columns.index(text_column)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            yield batch.set_column(at, batch.schema.field(at), pa.array([masked(t.as_py()) for t in column], column.type))

    return map_batches(docs, mask, docs.schema)
