"""Format-preserving pseudonyms for personal data.

Card, phone and social security numbers, network addresses, mail addresses, access tokens
and dates are found by pattern and validated (check digits, ranges, the calendar). Each is
then permuted among all values of its own format by a keyed Feistel network: a card number
becomes another valid card number with the same spacing, a date another date. Equal values
get equal pseudonyms in every document, so links between documents survive, and without
the key nobody can tell which value stood there.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import DataFrame

_PATTERNS = {
    # a name is read once, from its start, however long it is
    "mail": r"(?<![\w.+%-])[\w.+%-]++@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "token": r"(?<![\w])[0-9A-Fa-f]{32,64}(?![\w])",
    "card": r"(?<![\d.])(?:\d{4}(?P<four>[ -])\d{4}(?P=four)\d{4}(?P=four)\d{4}"
            r"|\d{4}(?P<six>[ -])\d{6}(?P=six)\d{5}|\d{13,19})(?![\d])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "day": r"(?<![\d-])(?:\d{4}-\d\d-\d\d|\d\d(?P<part>[./])\d\d(?P=part)\d{4})(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in _PATTERNS.items()))
_DIGIT_OR_AT = re.compile(r"[\d@]")
_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to the end of 2099


def permuted(value: int, size: int, key: bytes, rounds: int = 8) -> int:
    """The place of `value` in a keyed permutation of 0 to `size` - 1.

    A Feistel network over the next even number of bits, repeated until the result is in
    range again, which takes four steps at most on average.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(rounds):
            data = bytes([i]) + right.to_bytes(width, "big")
            mixed = hashlib.blake2b(data, key=key, digest_size=min(64, width)).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _spelled(text: str, alphabets: list[str], key: bytes) -> str:
    """Permute the characters that lie in one of the alphabets, as one number; keep the rest."""
    radix = [next((a for a in alphabets if c in a), "") for c in text]
    value, size = 0, 1
    for c, a in zip(text, radix, strict=True):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value = permuted(value, size, key) if size > 1 else 0
    out = []
    for c, a in zip(reversed(text), reversed(radix), strict=True):
        if a:
            value, i = divmod(value, len(a))
            c = a[i]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 - i % 2)
        total += d - 9 * (d > 9)
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    new = _spelled(digits[:-1], [_DIGITS], key)
    rest = iter(new + _check_digit(new))
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _phone(text: str, key: bytes) -> str | None:
    if not 8 <= sum(c.isdigit() for c in text) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
    return country + _spelled(text[len(country):], [_DIGITS], key)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _day(text: str, key: bytes) -> str | None:
    orders = ["ymd"] if text[4] == "-" else ["dmy", "mdy"]
    for order in orders:
        values = dict(zip(order, map(int, re.split(r"\D", text)), strict=True))
        try:
            day = (date(values["y"], values["m"], values["d"]) - _FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        new = _FIRST_DAY + timedelta(permuted(day, _DAYS, key))
        parts = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
        return re.search(r"\D", text)[0].join(parts[c] for c in order)
    return None


def _is_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _social(text: str, key: bytes) -> str | None:
    if not _is_social(text):
        return None
    while True:  # on along the permutation to the next valid number
        text = _spelled(text, [_DIGITS], key)
        if _is_social(text):
            return text


@lru_cache(maxsize=None)
def _kin(block: int, kind: str) -> str:
    """The letters of one kind (lower or upper case, or without case) among 128 neighbours in Unicode."""
    return "".join(c for c in map(chr, range(128 * block, 128 * block + 128)) if unicodedata.category(c) == kind)


def _mail(text: str, key: bytes) -> str | None:
    name, host = text.split("@")
    kinds = {(ord(c) // 128, unicodedata.category(c)) for c in name if c.isalpha()}
    new = _spelled(name, [_DIGITS, *(_kin(*kind) for kind in sorted(kinds))], key)
    return None if new == name else new + "@" + host


def _token(text: str, key: bytes) -> str:
    new = _spelled(text.lower(), [_HEX], key)
    return new.upper() if text.upper() == text else new


_MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "mail": _mail, "token": _token, "card": _card, "phone": _phone,
    "address": _address, "day": _day, "social": _social,
}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms in place of personal data, and their number."""
    if not _DIGIT_OR_AT.search(text):
        return text, 0
    count = 0

    def replace(found: re.Match) -> str:
        nonlocal count
        kind = found.lastgroup
        own = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
        new = _MAKERS[kind](found[0], own)
        count += new is not None
        return found[0] if new is None else new

    return _ANY.sub(replace, text), count


def pseudonymise_documents(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text and replaced (how many pseudonyms) of every row, over its whole text.

    A NULL text stays NULL and an empty one empty; repeated rows come out alike; numbers
    that fail their validation stay as they are. An empty table gives no rows, and a very long
    text takes time in line with its length. Only doc_id and text are read. Rows are worked on
    where they lie, without a shuffle.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            done = [(None, 0) if t is None else pseudonymise(t, secret) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                ["doc_id", "text", "replaced"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, text string, replaced long")
