"""Format-preserving pseudonyms for personal data.

Card and account numbers, phone and social security numbers, network addresses, dates, e-mail addresses and
credentials are found by their form and checked (check digits, ranges, the calendar). A keyed Feistel network
then permutes each value among the valid values of its form: a text keeps its layout, and equal values get equal
pseudonyms, so that documents stay linked. Only the key's holder could undo it.

Defined results: a null text stays null and an empty one empty; text without personal data is returned unchanged;
equal rows get equal results; an empty table gives an empty result. Other columns are kept as they are.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

#: One group per kind. A match needs a digit, "@", "=", ":" or "AKIA", the start of a kind of access key.
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<credential>\bAKIA[0-9A-Z]{16}\b|\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?[\w+/-]{8,})"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))"
    r"|(?P<day>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\w/-]|\.\d))"
    r"|(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d))"
    r"|(?P<phone>(?<![\w.(+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?![\w-]))"
)
_POSSIBLE = re.compile(r"[0-9@=:]|AKIA")


def luhn_valid(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban_rest(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def permute(text: str, alphabet: str, key: bytes, tweak: str) -> str:
    """A keyed permutation of the strings of this length over the alphabet."""
    base, half = len(alphabet), len(text) // 2
    sizes = (base**half, base ** (len(text) - half))
    number = 0
    for c in text:
        number = number * base + alphabet.index(c)
    a, b = divmod(number, sizes[1])
    for r in range(ROUNDS):
        size = sizes[r % 2]
        mark = blake2b(f"{tweak}|{len(text)}|{r}|{b}".encode(), key=key, digest_size=32).digest()
        a, b = b, (a + int.from_bytes(mark, "big")) % size
    number, out = a * sizes[1] + b, []  # an even number of rounds: both halves are in place again
    for _ in text:
        number, c = divmod(number, base)
        out.append(alphabet[c])
    return "".join(reversed(out))


def _refill(text: str, alphabet: str, letters: str) -> str:
    """The text with its characters of the alphabet replaced in order."""
    new = iter(letters)
    return "".join(next(new) if c in alphabet else c for c in text)


def _scramble(text: str, key: bytes, kind: str) -> str:
    """Permute the digits, capitals and small letters of a text within their kinds; hexadecimal digits as one."""
    alphabets = (_DIGITS + "abcdef",) if re.fullmatch("[0-9a-f]+", text) else (_DIGITS, _LOWER, _UPPER)
    for alphabet in alphabets:
        if own := "".join(c for c in text if c in alphabet):
            text = _refill(text, alphabet, permute(own, alphabet, key, kind))
    return text


def _numbers(text: str, key: bytes, kind: str, valid: Callable[[str], bool]) -> str | None:
    """Permute the digits among those that are valid, by walking on until one is."""
    digits = "".join(c for c in text if c in _DIGITS)
    if not valid(digits):
        return None
    new = permute(digits, _DIGITS, key, kind)
    while not valid(new):
        new = permute(new, _DIGITS, key, kind)
    return _refill(text, _DIGITS, new)


def _day(text: str, key: bytes) -> str | None:
    mark = re.search(r"[^\d]", text)[0]
    parts = [int(x) for x in text.split(mark)]

    def read(y: int, m: int, d: int) -> int | None:
        try:
            at = date(y, m, d).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        return at if 0 <= at < _DAYS else None

    order = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}[mark]  # where year, month and day stand
    if (at := read(*(parts[k] for k in order))) is None and mark == "/":
        order = (2, 1, 0)
        at = read(*(parts[k] for k in order))
    if at is None:
        return None
    while True:
        at = int(permute(f"{at:05}", _DIGITS, key, "day"))
        new = date.fromordinal(_FIRST_DAY + at) if at < _DAYS else None
        if new and (mark != "/" or order == (2, 0, 1) or new.day > 12):  # day/month stays readable as such
            break
    fields = dict(zip(order, (new.year, new.month, new.day)))
    wide = re.search(r"(?<!\d)0", text) or mark == "-"
    return mark.join(f"{fields[k]:02}" if wide else str(fields[k]) for k in range(3))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, bytes.fromhex(permute(bytes(parts).hex(), _DIGITS + "abcdef", key, "address"))))


def _account(text: str, key: bytes) -> str | None:
    value = text.replace(" ", "")
    if not 15 <= len(value) <= 34 or _iban_rest(value) != 1:
        return None
    new = value[:2] + "00" + _scramble(value[4:], key, "account")
    new = f"{new[:2]}{98 - _iban_rest(new):02}{new[4:]}"
    return _refill(text, _DIGITS + _UPPER, new)


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


@lru_cache(maxsize=100_000)
def pseudonym(text: str, kind: str, key: bytes) -> str | None:
    """The pseudonym of a value of this kind, or None if the value isn't valid."""
    if kind == "email":
        name, _, last = text.rpartition(".")
        return f"{_scramble(name, key, kind)}.{last}"
    if kind == "credential":
        value = re.search(r"(?:(?<=AKIA)|(?<!\w))(?!AKIA)[\w+/-]+\Z", text)[0]
        return text[: len(text) - len(value)] + _scramble(value, key, kind)
    if kind == "phone":
        head = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]  # the country's code stays
        usual = lambda d: 7 <= len(d) <= 14 and d[0] not in "01"
        plain = lambda d: 7 <= len(d) <= 14
        rest = text[len(head) :]
        new = _numbers(rest, key, kind, usual) or _numbers(rest, key, kind, lambda d: plain(d) and not usual(d))
        return new and head + new
    if kind == "card":
        return _numbers(text, key, kind, lambda d: luhn_valid(d) and d[0] != "0")
    if kind == "social":
        return _numbers(text, key, kind, _social)
    return {"day": _day, "address": _address, "account": _account}[kind](text, key)


def replace_private(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """The text with pseudonyms, and the kind of each value replaced, in order."""
    kinds: list[str] = []
    if not text or not _POSSIBLE.search(text):
        return text, kinds

    def new(match: re.Match) -> str:
        if (value := pseudonym(match[0], match.lastgroup, key)) is None:
            return match[0]
        kinds.append(match.lastgroup)
        return value

    return PATTERN.sub(new, text), kinds


def pseudonymise(text: Column, key: bytes | None = None) -> Column:
    """Struct of text and kinds. Without a key, one is drawn that nobody keeps: values stay linked within this job."""
    key = key or secrets.token_bytes(32)

    @F.pandas_udf("text string, kinds array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_private(t, key) for t in texts.where(texts.notna(), None)], columns=["text", "kinds"])

    return run(text)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and the kinds of data found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", pseudonymise(F.col("text")).alias("new")).select("doc_id", "new.*")
