"""Pseudonyms for personal data that keep its format.

Card numbers, social security and phone numbers, network addresses, dates, mail
addresses and credentials are found by pattern and validated. Each valid value
is numbered within all values of its format, the number is permuted by a keyed
Feistel network, and the result is written back in the same format. Equal
values get equal pseudonyms in every document, so they stay linked; whoever
holds the key can restore them.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers

ROUNDS = 8
#: Session setting that holds the key in hex.
KEY_SETTING = "parkledger.pseudonyms.key"

#: What is looked for, in this order at each place.
PATTERNS = {
    "mail": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "credential": r"(?<!\w)(?:AKIA[0-9A-Z]{16}(?!\w)|(?:password|passwd|token|secret|api_key)\s*[=:]\s*[\"']?[^\s\"']{6,})",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\d(?:[ .-]\d\d){4})(?!\w)"
    # Without a country: an area code in brackets, or groups with dashes or dots.
    r"|(?<![\w+-])(?<!\d\.)(?:(?:1[ .-]?)?\([2-9]\d\d\)[ .-]?\d{3}[ .-]?\d{4}|(?:1[.-])?[2-9]\d\d(?P<p>[.-])\d{3}(?P=p)\d{4}"
    r"|\(0\d{1,4}\)[ -]?\d{3,4}[ -]?\d{3,4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|(?<!\d )0\d(?P<q>[ .-])\d\d(?:(?P=q)\d\d){3}(?! \d))(?!\d|[.-]\d)"
    # Groups with spaces may be a row of numbers, so both codes must be valid and no other number may stand beside.
    r"|(?<![\w+-])(?<!\d[ .,])(?:1 )?[2-9]\d\d [2-9]\d\d \d{4}(?![\w-]|[ .,]\d)",
    "date": r"(?<![\w.-])(?:\d{4}(?P<s>[-/.])\d\d?(?P=s)\d\d?|\d\d?(?P<t>[-/.])\d\d?(?P=t)\d{4}|\d{8}(?=T\d{4}))(?![\d-])",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?P<u>[ -])\d{4}(?P=u)\d{4}(?P=u)\d{4}|\d{4}(?P<v>[ -])\d{6}(?P=v)\d{5})(?![\w-])",
}


def permuted(number: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to size - 1 in which no number stays where it is, or its inverse."""
    moved = (_feistel(number, size, key, False) + (-1 if back else 1)) % size
    return _feistel(moved, size, key, True)


def _feistel(number: int, size: int, key: bytes, back: bool) -> int:
    """Alternating rounds on the two digits of a number in bases that span `size`; repeated while the result is too large."""
    a = isqrt(size - 1) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(number, b)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            own, other, base = (left, right, a) if turn % 2 == 0 else (right, left, b)
            drawn = int.from_bytes(blake2b(f"{size}/{turn}/{other}".encode(), key=key, digest_size=16).digest())
            own = (own - drawn if back else own + drawn) % base
            left, right = (own, right) if turn % 2 == 0 else (left, own)
        number = left * b + right
        if number < size:
            return number


def _spell(places: list[tuple[str, str]], key: bytes, back: bool) -> str:
    """Permute a value given as (character, all characters that may stand there) for each place."""
    number, sizes = 0, [len(all_) for _, all_ in places]
    for (character, all_), size in zip(places, sizes, strict=True):
        number = number * size + all_.index(character)
    number = permuted(number, prod(sizes), key, back) if prod(sizes) > 1 else number
    out = []
    for (_, all_), size in zip(reversed(places), reversed(sizes), strict=True):
        number, at = divmod(number, size)
        out.append(all_[at])
    return "".join(reversed(out))


_DIGITS = "0123456789"
_CLASSES = [_DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]


def _refill(shape: str, characters: str) -> str:
    """Put characters into the places of a text's digits, in order."""
    rest = iter(characters)
    return "".join(next(rest) if c in _DIGITS else c for c in shape)


def _letters(text: str, key: bytes, back: bool) -> str:
    """Permute ASCII letters and digits, each within its class; other signs stay."""
    places = [(c, next((k for k in _CLASSES if c in k), c)) for c in text]
    return _spell(places, key, back)


def _mail(text: str, key: bytes, back: bool) -> str:
    name, _, host = text.partition("@")
    return f"{_letters(name, key, back)}@{host}"


def _credential(text: str, key: bytes, back: bool) -> str:
    named = re.match(r"AKIA|\w+\s*[=:]\s*[\"']?", text)[0]
    return named + _letters(text[len(named) :], key, back)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+1|\+\d\d|1|\(?0|", text)[0]
    digits = [c for c in text[len(country) :] if c in _DIGITS]
    if not 7 <= len(digits) <= 13:
        return None
    leading = {0, 3} if country in ("+1", "1", "") and len(digits) == 10 else {0}
    places = [(c, "23456789" if i in leading and c in "23456789" else _DIGITS[:2] if i in leading else _DIGITS) for i, c in enumerate(digits)]
    return country + _refill(text[len(country) :], _spell(places, key, back))


@cache
def _days(month_digits: int, day_digits: int, least_day: int) -> list[date]:
    """All days from 1900 to 2099 whose month and day can be written with so many digits, from `least_day` of each month on."""
    first = date(1900, 1, 1)
    days = (first + timedelta(i) for i in range((date(2100, 1, 1) - first).days))
    return [d for d in days if d.month < 10**month_digits and least_day <= d.day < 10**day_digits]


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Permute a date among those that are read in the same order of day and month.

    Where two orders are possible, the second is taken only if the first gives
    no date, so its day is above 12. Its pseudonym's day is as well: it reads
    the same way and never meets that of a date in the first order.
    """
    parts = re.split(r"\D", text) if not text.isdigit() else [text[:4], text[4:6], text[6:]]
    numbers = list(map(int, parts))
    layouts = ["ymd"] if len(parts[0]) == 4 else ["mdy", "dmy"] if "/" in text else ["dmy", "mdy"]
    for layout in layouts:
        given, digits = dict(zip(layout, numbers, strict=True)), dict(zip(layout, map(len, parts), strict=True))
        try:
            day = date(given["y"], given["m"], given["d"])
        except ValueError:
            continue
        days = _days(digits["m"], digits["d"], 1 if layout == layouts[0] else 13)
        place = bisect_left(days, day)
        if days[place : place + 1] == [day]:
            new = days[permuted(place, len(days), key, back)]
            written = {"y": f"{new.year:04}", "m": f"{new.month:0{digits['m']}}", "d": f"{new.day:0{digits['d']}}"}
            return _refill(text, "".join(written[k] for k in layout))
    return None


def _social(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permuted(number, 898 * 99 * 9999, key, back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    number = permuted(int.from_bytes(map(int, parts)), 2**32, key, back)
    return ".".join(map(str, number.to_bytes(4)))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = "".join(c for c in text if c in _DIGITS)
    if check_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    new = digits[0] + _spell([(c, _DIGITS) for c in digits[1:-1]], key, back)
    return _refill(text, new + check_digit(new))


_WRITERS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "mail": _mail, "credential": _credential, "phone": _phone, "date": _date, "social": _social, "address": _address, "card": _card,
}


_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)


def replaced(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were.

    `back` restores the values.
    """
    count = 0

    def write(found: re.Match) -> str:
        nonlocal count
        kind = found.lastgroup
        new = _WRITERS[kind](found[0], blake2b(kind.encode(), key=key, digest_size=32).digest(), back)
        count += new is not None
        return found[0] if new is None else new

    return _ANY.sub(write, text), count


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key that the session's setting names; without one, a new random key for this run."""
    given = spark.conf.get(KEY_SETTING, "")
    return bytes.fromhex(given) if given else secrets.token_bytes(32)


def pseudonymiser(key: bytes, back: bool = False) -> Callable[[Column], Column]:
    """A column function: text -> struct<text, replaced int>. A null text stays null, with 0 replaced."""
    prepare_workers()

    @F.arrow_udf("struct<text: string, replaced: int>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [replaced(t, key, back) if t is not None else (None, 0) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())], ["text", "replaced"])

    return replace


def pseudonymised(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """The documents with personal data in `text` replaced; all rows and other columns stay."""
    replace = pseudonymiser(key or pseudonym_key(docs.sparkSession))
    return docs.withColumn("text", replace(F.col("text"))["text"])


def document_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced: doc_id, text, replaced."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = pseudonymiser(pseudonym_key(spark))(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.text", "found.replaced")
