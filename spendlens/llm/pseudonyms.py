"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that pass their format's check are replaced by others of the same
format. Each replacement is a keyed permutation of the format's values, so equal values stay equal
across documents and different ones stay apart, while without the key none can be traced back.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: A date or IP address after a number, which is not part of that number.
OTHER = r"""(?<![\w./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d/[0-3]?\d/(?:19|20)\d\d|[0-3]?\d\.[0-3]?\d\.(?:19|20)\d\d)(?!(?!T\d)[\w/-])
    |(?<![\w./-])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"""
#: What is looked for, in order of preference. A number takes in all groups of digits that follow each other.
PATTERN = re.compile(
    rf"""(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}})
    |(?P<secret>\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*["']?(?P<value>[^\s"']{{6,}})|\bAKIA[0-9A-Z]{{16}}\b)
    |(?P<date>(?<![\w./-])(?:\d{{4}}-\d{{2}}-\d{{2}}|\d{{1,2}}/\d{{1,2}}/\d{{4}}|\d{{1,2}}\.\d{{1,2}}\.\d{{4}})(?!(?!T\d)[\w/-]))
    |(?P<ip>(?<![\w.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\w|\.\d))
    |(?P<number>(?<![\w.])\+?\(?\d(?:[ ().-]{{0,2}}(?!{OTHER})\d){{8,}}(?!\w|\.\d))""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
#: How the digits of cards are usually grouped, and how phone numbers that stand beside other numbers are written.
CARD = re.compile(r"\d+|(?:\d{4}[ -]){3,4}\d{1,4}|\d{4}[ -]\d{6}[ -]\d{4,5}")
PHONE = re.compile(r"[+(].*|0\d.*|(?!\d+\.\d+$)[^ ]*|\d{3} \d{3}[ -]\d{4}")
#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: What looks like a phone number but is a count with separated thousands. "612 345 678" may be either and is taken for a number to call.
COUNT = re.compile(r"[1-9]\d?(?:( )\d{3}(?:\1\d{3})+|(?:\.\d{3}){2,})")
#: What may be an international bank account number, and words that follow it.
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.ASCII)
#: Every pattern needs one of these.
HINT = re.compile(r"\d|@|[=:]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of the numbers below ``size``; every ``kind`` of value has its own.

    A Feistel network over two nearly equal halves permutes slightly more numbers than needed;
    results outside the range go through it again until they fall inside.
    """
    if size < 2:
        return value
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    length = (size.bit_length() + 7) // 8
    while True:
        left, right = divmod(value, right_size)
        for i in range(0, ROUNDS, 2):
            left = (left + _digest(key, kind, size, i, right, length)) % left_size
            right = (right + _digest(key, kind, size, i + 1, left, length)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _digest(key: bytes, kind: str, size: int, round_: int, half: int, length: int) -> int:
    message = f"{kind} {size} {round_} {half}".encode()
    out = hmac.digest(key, message, "sha256")
    return int.from_bytes(out if length <= 24 else hashlib.shake_256(out).digest(length + 8), "big")


def _spell(text: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """Permute the characters of ``text`` that lie in one of the alphabets, each within its alphabet."""
    spots = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value, size = 0, 1
    for i, a in spots:
        value, size = value * len(a) + a.index(text[i]), size * len(a)
    value = permute(value, size, key, f"{kind} {''.join(a[0] for _, a in spots)}")
    out = list(text)
    for i, a in reversed(spots):
        value, at = divmod(value, len(a))
        out[i] = a[at]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    doubled = [int(d) * 2 for d in digits[::-2]]
    total = sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[-2::-2]))
    return str(-total % 10)


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1] and not _is_book(digits)


def _is_book(digits: str) -> bool:
    """Whether digits are an ISBN of ten or thirteen digits with the right check digit."""
    if len(digits) == 13 and digits.startswith(("978", "979")):
        return (sum(map(int, digits[::2])) + 3 * sum(map(int, digits[1::2]))) % 10 == 0
    return len(digits) == 10 and sum(int(d) * (10 - i) for i, d in enumerate(digits)) % 11 == 0


def _is_phone(text: str, digits: str) -> bool:
    if COUNT.fullmatch(text) or _is_book(digits) and (len(digits) == 13 or re.fullmatch(r"\d+([ -])\d+\1\d+\1\d", text)):
        return False
    return 9 <= len(digits) <= 15 and (text[0] in "+(" or re.search(r"\d[ ().-]+\d", text) is not None)


def _number(text: str, key: bytes) -> str:
    """Card numbers keep a valid check digit, phone numbers their country code, however they are written."""
    digits = re.sub(r"\D", "", text)
    if _is_card(digits):
        new = _spell(digits[:-1], key, "card", (DIGITS,))
        new += luhn_digit(new)
    else:
        prefix = 0 if text[0] == "+" else 2 if digits.startswith("00") else None
        country = 0 if prefix is None else COUNTRY.match(digits, prefix).end()
        new = digits[:country] + _spell(digits[country:], key, "phone", (DIGITS,))
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), text)


def _numbers(text: str, key: bytes) -> tuple[str, int]:
    """Groups of digits with the card and phone numbers among them replaced, and how many those are.

    Numbers may follow each other, as a card's number and its expiry date do. Of all ways to tell them
    apart the one that leaves the fewest digits over counts, where usual groupings of cards weigh more.
    """
    groups = [m.span() for m in re.finditer(r"\+?\(?\d+", text)]
    worth, ends = [0] * (len(groups) + 1), [0] * len(groups)
    for i in reversed(range(len(groups))):
        worth[i], start, digits = worth[i + 1], groups[i][0], ""
        for j in range(i, len(groups)):
            end = groups[j][1]
            digits += text[groups[j][0] : end].lstrip("+(")
            if len(digits) > 19:
                break
            run = text[start:end]
            if _is_card(digits):
                own = len(digits) * (3 if CARD.fullmatch(run) else 2)
            elif _is_phone(run, digits) and (
                len(run) == len(text) or PHONE.fullmatch(run) and not {text[start - 1 : start], text[end : end + 1]} & {"-", "."}
            ):
                own = len(digits) * 2
            else:
                continue
            if own + worth[j + 1] > worth[i]:
                worth[i], ends[i] = own + worth[j + 1], j + 1
    out, at, i, count = [], 0, 0, 0
    while i < len(groups):
        if ends[i]:
            start, end = groups[i][0], groups[ends[i] - 1][1]
            out += [text[at:start], _number(text[start:end], key)]
            at, count = end, count + 1
        i = ends[i] or i + 1
    return "".join(out) + text[at:], count


def _check_digits(account: str) -> str:
    """Check digits of an account number, whose third and fourth characters they are."""
    number = int("".join(str(int(c, 36)) for c in f"{account[4:]}{account[:2]}00"))
    return f"{98 - number % 97:02}"


def _accounts(text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and replacement of each account number with valid check digits; country and grouping stay."""
    at = 0
    while match := ACCOUNT.search(text, at):
        at, found = match.start() + 4, match[0]
        while len(plain := found.replace(" ", "")) >= 15:
            if _check_digits(plain) == plain[2:4]:
                new = plain[:4] + _spell(plain[4:], key, f"account {plain[:2]}", (DIGITS, LETTERS.upper()))
                rest = iter(new[:2] + _check_digits(new) + new[4:])
                at = match.start() + len(found)
                yield match.start(), at, re.sub("[^ ]", lambda _: next(rest), found)
                break
            found = found.rpartition(" ")[0]


def _date(text: str, key: bytes) -> str | None:
    """Another day from 1900 to 2099; day and month stand in the order that makes the date valid, day first."""
    parts = re.split(r"\D", text)
    orders = [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        try:
            day = datetime.date(*(int(parts[i]) for i in order)).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
        for i, value in zip(order, (new.year, new.month, new.day)):
            parts[i] = str(value).zfill(len(parts[i]))
        first, second = re.findall(r"\D", text)
        return f"{parts[0]}{first}{parts[1]}{second}{parts[2]}"
    return None


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _replace(match: re.Match, key: bytes) -> str | None:
    found, kind = match[0], next(k for k in ("email", "secret", "date", "ip") if match[k])
    if kind == "email":
        name, domain = found.split("@")
        host, dot, top = domain.rpartition(".")
        return _spell(name.lower(), key, "email", (LETTERS, DIGITS)) + "@" + _spell(host.lower(), key, "domain", (LETTERS, DIGITS)) + dot + top
    if kind == "secret":
        value = match["value"] or found
        alphabets = (HEX,) if re.fullmatch(r"[0-9a-f]+", value) else (LETTERS, LETTERS.upper(), DIGITS)
        new = _spell(value, key, "secret", alphabets) if match["value"] else "AKIA" + _spell(value[4:], key, "secret", alphabets)
        return found[: len(found) - len(value)] + new
    return {"date": _date, "ip": _ip}[kind](found, key)


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """A text with its personal data replaced, and the number of replacements."""
    if not text or not HINT.search(text):
        return text, 0
    count = 0

    def new(match: re.Match) -> str:
        nonlocal count
        if match["number"]:
            out, found = _numbers(match[0], key)
            count += found
            return out
        out = _replace(match, key)
        count += out is not None
        return match[0] if out is None else out

    done, at = [], 0
    for start, end, account in _accounts(text, key):
        done += [PATTERN.sub(new, text[at:start]), account]
        at, count = end, count + 1
    return "".join(done) + PATTERN.sub(new, text[at:]), count


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", count: str | None = "n_replaced") -> DataFrame:
    """``docs`` with personal data in the ``text`` column replaced, and the number of replacements per row.

    Replaced are card numbers and international account numbers (valid check digits), phone numbers, existing dates from 1900 to 2099,
    IPv4 addresses, e-mail addresses, and passwords, tokens and access keys. What fails its format's
    check stays, as do null and empty texts, every other column, and the rest of each text. Without a
    ``count`` name the columns stay as they are.
    """

    @F.pandas_udf("text string, n int")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymised(t, key) for t in texts], columns=["text", "n"])

    done: Column = of(F.col(text))
    out = docs.withColumn("__done", done)
    new = {text: F.col("__done.text")} | ({count: F.col("__done.n")} if count else {})
    return out.withColumns(new).drop("__done")
