"""Personal data and secrets in texts, found by expanding anchors.

One Aho-Corasick pass over a text reports anchors: at-signs, plus signs, digits,
``://`` and cue words such as ``password``. A small parser for the kind of anchor
then reads outward from it, finds the exact boundaries and validates the value, so
the cost follows the length of the text and the number of anchors.

Kinds are ``email``, ``ip``, ``card`` and ``phone``, then ``login`` (the user part of
a URL), ``account`` (a number after a cue such as IBAN) and ``secret`` (a password,
token or access key). Positions count code points, the end is exclusive. Null and
empty texts have no spans; spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")

# Words that announce an account number or a secret; found in lower, upper and title case.
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn")
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")
ACCESS_KEY = "AKIA"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Logins and secrets may have any length. A login never backtracks, and holds no slash, so no text is read again from the next "://".
LOGIN = re.compile(r"[^\s/@:]++:[^\s/@]++(?=@)")
ACCOUNT = re.compile(r"(?: (?:no|number|nr)\.?)?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){6,33})(?![A-Za-z0-9])")
SECRET = re.compile(r"""\s{0,2}[=:]\s{0,2}["']?([A-Za-z0-9+/_.~-]{8,})""")
KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    found.add_word(ACCESS_KEY, ("key", len(ACCESS_KEY)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.upper(), cue.title()):
                found.add_word(form, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card number."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text, by kind in the order of ``KINDS``, then by start."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    for last, (anchor, size) in _anchors().iter(text or ""):
        at, after = last - size + 1, last + 1
        if anchor == "digit":
            if at >= done["ip"] and (at == 0 or text[at - 1] not in "0123456789" or at == done["ip"]) and (m := ADDRESS.match(text, at)):
                done["ip"] = m.end()
                if all(map(_small, m.group().split("."))):
                    spans["ip"].append(m.span())
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                if 13 <= m.end() - at <= 37:
                    digits = m.group().replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        spans["card"].append(m.span())
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, after)):
                done["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "plus":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "scheme":
            if m := LOGIN.match(text, after):
                spans["login"].append(m.span())
        elif anchor == "key":
            if at >= done["secret"] and (at == 0 or not text[at - 1].isalnum()) and (m := KEY_ID.match(text, at)):
                done["secret"] = m.end()
                spans["secret"].append(m.span())
        elif at >= done[anchor] and (m := (ACCOUNT if anchor == "account" else SECRET).match(text, after)) and re.search("[0-9]", m[1]):
            done[anchor] = m.end(1)
            spans[anchor].append(m.span(1))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span, or union of overlapping spans, replaced by its kind, such as ``[EMAIL]``."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@F.pandas_udf(T.StructType([T.StructField("spans", T.ArrayType(SPAN)), T.StructField("masked", T.StringType())]))
def _searched(texts: pd.Series) -> pd.DataFrame:
    found = [find_spans(t) for t in texts]
    named = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
    return pd.DataFrame({"spans": named, "masked": [masked(t, s) for t, s in zip(texts, found, strict=True)]})


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` with all personal data of each whole text; other columns stay."""
    return docs.withColumn("spans", _searched(F.col(text))["spans"])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text`` by the names of its kinds; null texts stay null."""
    return docs.withColumn(text, _searched(F.col(text))["masked"])
