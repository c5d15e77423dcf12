"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, bank accounts, social security numbers, network addresses, dates, e-mail names and
credentials are found by their format and checked (check digits, calendar, ranges), so ordinary numbers stay. Each value is
replaced by another valid value of the same format, chosen by a Feistel network under a secret key. Equal values
get equal pseudonyms in all documents, different values get different ones, and no value is its own pseudonym.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import pieces

KEY_SETTING = "spark.tablelab.pseudonymKey"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


def _feistel(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of range(size), or its inverse: swap and shift two halves, again while the result is out of range."""
    half = 1 << ((size - 1).bit_length() + 1) // 2
    width = (half.bit_length() + 7) // 8 + 8
    while True:
        left, right = divmod(value, half)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            known = left if back else right
            noise = int.from_bytes(blake2b(b"%d %d %d" % (turn, size, known), key=key, digest_size=min(width, 64)).digest())
            if back:
                left, right = (right - noise) % half, left
            else:
                left, right = right, (left + noise) % half
        value = left * half + right
        if value < size:
            return value


def pseudonym(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """The next valid value after `value` in a secret order of range(size): one to one, and never `value` if there is another."""
    place = _feistel(value, size, key)
    while True:
        place = (place + 1) % size
        found = _feistel(place, size, key, back=True)
        if valid(found) or found == value:
            return found


def _luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(digit) * (2 - at % 2) for at, digit in enumerate(reversed(digits))]
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def _refill(found: str, digits: str) -> str:
    """Put new digits in place of the old ones, keeping everything between them."""
    fresh = iter(digits)
    return "".join(next(fresh) if character.isdigit() else character for character in found)


def _card(found: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, found))
    if not 13 <= len(digits) <= 19 or _luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body, size = digits[1:-1], len(digits) - 2
    fresh = digits[0] + str(pseudonym(int(body), 10**size, key)).zfill(size)
    return _refill(found, fresh + _luhn_digit(fresh))


def _phone(found: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d", found)
    rest = found[country.end() :] if country else found
    digits = "".join(filter(str.isdigit, rest))
    if not 7 <= len(digits) <= 14 or digits[0] in "01" and not country:
        return None
    size, first = len(digits), digits[0] in "01"
    fresh = pseudonym(int(digits), 10**size, key, lambda x: (str(x).zfill(size)[0] in "01") == first)
    return found[: len(found) - len(rest)] + _refill(rest, str(fresh).zfill(size))


def _address(found: str, key: bytes) -> str | None:
    def public(value: int) -> bool:
        return 0 < value >> 24 < 224 and value >> 24 != 127

    parts = [int(part) for part in found.split(".")]
    value = int.from_bytes(bytes(parts)) if max(parts) < 256 else 0
    return ".".join(map(str, pseudonym(value, 1 << 32, key, public).to_bytes(4))) if public(value) else None


def _social(found: str, key: bytes) -> str | None:
    def issued(value: int) -> bool:
        return value // 10**6 not in (0, 666) and value < 9 * 10**8 and value // 10**4 % 100 > 0 and value % 10**4 > 0

    value = int(found.replace("-", ""))
    return _refill(found, str(pseudonym(value, 10**9, key, issued)).zfill(9)) if issued(value) else None


def _account(found: str, key: bytes) -> str | None:
    def remainder(text: str) -> int:
        return int("".join(str(int(character, 36)) for character in text)) % 97

    text = found.replace(" ", "")
    if not 15 <= len(text) <= 34 or remainder(text[4:] + text[:4]) != 1:
        return None
    body = _letters_and_digits(text[4:], key)
    fresh = iter(f"{text[:2]}{98 - remainder(f'{body}{text[:2]}00'):02d}{body}")
    return "".join(" " if character == " " else next(fresh) for character in found)


def _date(found: str, key: bytes) -> str | None:
    iso = found[4] == "-"
    first, second, third = (int(part) for part in re.split(r"[-/.]", found))
    day_first = not iso and first > 12
    try:
        day = date(first, second, third) if iso else date(third, second, first) if day_first else date(third, first, second)
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    # Days after the 12th stay so: they alone can stand first, and a date has one pseudonym however it is written.
    late = day.day > 12
    days = (LAST_DAY - FIRST_DAY).days + 1
    fresh = FIRST_DAY + timedelta(pseudonym((day - FIRST_DAY).days, days, key, lambda x: ((FIRST_DAY + timedelta(x)).day > 12) == late))
    if iso:
        return fresh.isoformat()
    parts, mark = (fresh.day, fresh.month) if day_first else (fresh.month, fresh.day), re.search(r"[/.]", found)[0]
    padded = re.match(r"\d\d\D\d\d\D", found)
    return mark.join([*(f"{part:02d}" if padded else str(part) for part in parts), str(fresh.year)])


def _credential(found: str, key: bytes) -> str:
    """Access keys keep their prefix, and hexadecimal text stays hexadecimal."""
    if found.startswith("AKIA"):
        return "AKIA" + _letters_and_digits(found[4:], key)
    if re.fullmatch(r"[0-9a-f]{8,}", found):
        return f"{pseudonym(int(found, 16), 16 ** len(found), key):0{len(found)}x}"
    return _letters_and_digits(found, key)


def _letters_and_digits(found: str, key: bytes) -> str:
    """Replace letters by letters of the same case and digits by digits."""
    sets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    kinds = [next((own for own in sets if character in own), character) for character in found]
    value, size = 0, 1
    for character, own in zip(found, kinds, strict=True):
        value, size = value * len(own) + own.index(character), size * len(own)
    value = pseudonym(value, size, key) if size > 1 else 0
    fresh = []
    for own in reversed(kinds):
        value, at = divmod(value, len(own))
        fresh.append(own[at])
    return "".join(reversed(fresh))


#: Each kind of value: its format, and its pseudonym or None if the value is not valid. Earlier kinds win.
KINDS: dict[str, tuple[re.Pattern[str], Callable[[str, bytes], str | None]]] = {
    "credential": (
        re.compile(r"""(?<=token = ")[^"\s]{6,}|(?i:(?<=password[=:])|(?<=secret[=:])|(?<=token[=:])|(?<=api_key[=:]))[^\s"',;]{6,}|\bAKIA[0-9A-Z]{16}\b"""),
        _credential,
    ),
    "email": (re.compile(r"[\w.%+-]++(?=@[\w-]+(?:\.[\w-]+)+)"), _letters_and_digits),
    "bank account": (re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _account),
    "card": (re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"), _card),
    "date": (re.compile(r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([/.])\d{1,2}\1\d{4})(?![\w/-])"), _date),
    "network address": (re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"), _address),
    "social security": (re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), _social),
    "phone": (re.compile(r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"), _phone),
}

#: What a text must contain for a kind to be worth looking for.
_HINTS = {"credential": re.compile(r"[Tt]oken|[Pp]assword|[Ss]ecret|api_key|AKIA|TOKEN|PASSWORD|SECRET"), "email": re.compile("@")}
_DIGITS = re.compile(r"\d[\d .()/-]{5}|[A-Z]\d\d")


_NUMBER = re.compile(r"\d+")
#: Numbers that stand in a row, as a card number does beside its expiry date or security code.
_NUMBERS = re.compile(r"(?<![\w.+-])\d+(?:[ -]\d+)+(?![\w-])")


def _cards_among_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Where 13 to 19 digits begin and end with a number of a longer row: payment cards' first digits first, then from the left, longest first.

    Their groups have three digits or more, but for the last, and one kind of separator, so that columns of small numbers and
    neighbouring phone numbers are not taken for cards.
    """
    for row in _NUMBERS.finditer(text):
        groups = [group.span() for group in _NUMBER.finditer(text, *row.span())]
        found = []
        for at, (begin, _) in enumerate(groups):
            ends, size = [], 0
            for place in range(at, len(groups)):
                first, end = groups[place]
                size += end - first
                if size > 19 or place > at + 1 and text[first - 1] != text[groups[at + 1][0] - 1]:
                    break
                if size >= 13:
                    ends.append(end)
                if end - first < 3:
                    break
            found += [(begin, end) for end in reversed(ends)]
        yield from sorted(found, key=lambda span: text[span[0]] not in "23456")


def hide_personal_data(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced. A value replaced once is not looked at again."""
    numbers = _DIGITS.search(text)
    found: list[tuple[int, int, str]] = []
    for kind, (pattern, replace) in KINDS.items():
        if not (_HINTS[kind].search(text) if kind in _HINTS else numbers):
            continue
        own = blake2b(kind.encode(), key=key, digest_size=32).digest()
        spans = (match.span() for match in pattern.finditer(text))
        for begin, end in chain(_cards_among_numbers(text), spans) if kind == "card" else spans:
            if all(end <= a or begin >= b for a, b, _ in found) and (fresh := _remembered(kind, text[begin:end], own)) is not None:
                found.append((begin, end, fresh))
    if not found:
        return text, 0
    parts, last = [], 0
    for begin, end, fresh in sorted(found):
        parts += [text[last:begin], fresh]
        last = end
    return "".join([*parts, text[last:]]), len(found)


@lru_cache(maxsize=100_000)
def _remembered(kind: str, value: str, key: bytes) -> str | None:
    return KINDS[kind][1](value, key)


def pseudonymise(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """Replace personal data in `column` of every row; all other columns stay, and `n_hidden` counts the values replaced.

    `key` (16 to 64 bytes) decides the pseudonyms: keep it to link later documents, drop it to make them final. Null texts
    stay null and count 0. An existing column `n_hidden` is replaced. An empty table gives an empty result.
    """
    others = [name for name in docs.columns if name not in (column, "n_hidden")]
    schema = docs.select(*others, F.col(column).cast("string").alias(column)).withColumn("n_hidden", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, column):
            changed = [(None, 0) if text is None else hide_personal_data(text, key) for text in batch.column(len(others)).to_pylist()]
            texts, counts = zip(*changed, strict=True) if changed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(others)], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=[*others, column, "n_hidden"]
            )

    return docs.select(*others, F.col(column).cast("string").alias(column)).mapInArrow(run, schema)


def session_key(spark: SparkSession) -> bytes:
    """The key in the session's setting `spark.tablelab.pseudonymKey` (hexadecimal), or a new random one that nobody keeps."""
    return bytes.fromhex(spark.conf.get(KEY_SETTING, "") or secrets.token_hex(32))


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text of `documents` with pseudonyms for personal data."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
