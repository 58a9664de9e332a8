"""Personal data in whole texts, also where it is written in disguise.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers.
Texts that hold signs of disguise (look-alike letters, spelled-out digits, "at"
and "dot" for the signs) are also rewritten into plain form.  Every character
of the rewritten text knows which characters it came from, so what the same
patterns find there is reported at its place in the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.texts import map_texts
from tarmac.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones, and what they look like.
LOOKALIKES = dict(zip(
    "аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "aeopcyxijshdqwABEKMHOPCTXIJSABEZHIKMNOPTYXo", strict=True))
# Full-width forms repeat the printable ASCII characters at a fixed distance.
LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
LOOKALIKES |= {"﹫": "@", "․": ".", "。": ".", "\xa0": " ", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-"}
# Digits of other scripts and of mathematical alphabets.
LOOKALIKES |= {char: str(unicodedata.decimal(char)) for char in map(chr, range(0x80, 0x110000)) if char.isdecimal()}
# Characters without width.
LOOKALIKES |= dict.fromkeys("\xad​‌‍⁠﻿", "")
# Spelled digits from nought to nine in English, German, French and Spanish.
SPELLED = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for digit, word in enumerate(words.split())}
DIGIT_WORD = rf"(?:{'|'.join(sorted(SPELLED, key=len, reverse=True))})"
# A run of three or more spelled digits.
DIGIT_RUN = rf"(?<!\w){DIGIT_WORD}(?:[\s,-]+{DIGIT_WORD}){{2,}}(?!\w)"
BRACKETED = r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]"
# The word "at" before a domain, whose dot may be in disguise too.
SPACED_AT = r"at\s+(?=[\w-]+(?:\.[\w-]|\s*[\[({<]\s*(?:dot|\.)|\s+dot\s))"
DISGUISE = re.compile(rf"{BRACKETED}|\s{SPACED_AT}|\bdot\b|{DIGIT_RUN}|[{''.join(map(re.escape, LOOKALIKES))}]", re.IGNORECASE)
# All white space before a sign, taken from its beginning only: a long run of blanks is looked at once.
SPACE_BEFORE = r"(?<!\s)\s*+"
REWRITE = re.compile(
    rf"(?P<at>{SPACE_BEFORE}[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<!\s)\s++{SPACED_AT})"
    rf"|(?P<dot>{SPACE_BEFORE}[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<digits>{DIGIT_RUN})", re.IGNORECASE)
WORD = re.compile(r"\w+")


def emails(text: str):
    """(start, end) of e-mail addresses, found outward from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of undisguised personal data by kind, leftmost first; matches that fail a kind's test are dropped."""
    found = {kind: [] for kind in KINDS}
    found["email"] = list(emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = NOT_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found["card"].append(match.span())
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found["phone"].append(match.span())
    return found


def plain_form(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the first and the end position in ``text`` of each of its characters."""
    made: list[tuple[str, int, int]] = []

    def copy(start: int, end: int) -> None:
        for at in range(start, end):
            char = LOOKALIKES.get(text[at], text[at])
            if char:
                made.append((char, at, at + 1))

    # Look-alikes give way one for one, so that the rewriting rules see plain letters at the same places.
    folded = "".join(LOOKALIKES.get(char, char) or char for char in text)
    done = 0
    for match in REWRITE.finditer(folded):
        copy(done, match.start())
        done = match.end()
        if match["digits"]:
            made += [(SPELLED[word[0].lower()], match.start() + word.start(), match.start() + word.end())
                     for word in WORD.finditer(match[0])]
        else:
            made.append(("@" if match["at"] else ".", *match.span()))
    copy(done, len(text))
    return "".join(char for char, _, _ in made), [start for _, start, _ in made], [end for _, _, end in made]


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Spans of personal data that only the plain form of the text shows and that no span in ``plain`` covers."""
    added = {kind: [] for kind in KINDS}
    if not DISGUISE.search(text):
        return added
    clear, starts, ends = plain_form(text)
    taken = sorted(span for spans in plain.values() for span in spans)
    reach = [0]
    for _, end in taken:
        reach.append(max(reach[-1], end))
    for kind, spans in plain_spans(clear).items():
        for first, last in spans:
            start, end = starts[first], ends[last - 1]
            if clear[first:last] != text[start:end] and reach[bisect_left(taken, (start + 1, 0))] < end:
                added[kind].append((start, end))
    return added


def joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    """kind:start:end of each span, by kind and then place, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every whole text.

    The counts and the digest cover what is written plainly; ``spans`` also
    lists what is written in disguise.  Positions count code points, ends are
    exclusive.  A null text counts as empty; repeated rows give repeated results.
    """
    def columns(texts: list[str]) -> dict:
        plain = [plain_spans(text) for text in texts]
        every = [{kind: spans[kind] + more[kind] for kind in KINDS}
                 for spans, more in ((spans, disguised_spans(text, spans)) for text, spans in zip(texts, plain))]
        return {f"n_{kind}": [len(spans[kind]) for spans in plain] for kind in KINDS} | {
            "base_sha256": [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in plain],
            "spans": [joined(spans) for spans in every]}

    return map_texts(docs, columns, ", ".join(f"n_{kind} bigint" for kind in KINDS)
                     + ", base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
