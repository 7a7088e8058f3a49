"""Replacing personal data by surrogates of the same kind and form.

A surrogate is a keyed permutation of the value within its own form: digits become digits,
vowels vowels, consonants consonants, in the same script, and given names other given names of
the same gender and script. A permutation never gives two values one surrogate, and the same
value gets the same surrogate in every document, without a table of what has been replaced.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Given names that are recognised, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Amelia Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emma Eva Hannah Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Nina Olivia Patricia Sarah Sofia Sophie Susan Victoria",
    ("latin", "male"): "Alexander Antonio Carlos Charles Daniel David Felix Francisco George Hans Henri James Jean John Jorge Joseph Juan Lucas Luis Mark Michael Miguel Oliver Paul Peter Pierre Richard Robert Thomas William",
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    ("cyrillic", "male"): "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей",
}
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
# Further scripts in which names are written: runs of letters that stand for each other.
_letters = lambda first, last: "".join(chr(c) for c in range(first, last + 1))
NAME_SCRIPTS = (
    _letters(0x621, 0x64A), _letters(0x5D0, 0x5EA), _letters(0x905, 0x939), _letters(0x561, 0x586), _letters(0x10D0, 0x10F0),
    _letters(0xE01, 0xE2E), _letters(0x3041, 0x3096), _letters(0x30A1, 0x30FA), _letters(0xAC00, 0xD7A3), _letters(0x4E00, 0x9FA5),
)
ROUNDS = 6

_given = {name: tuple(names.split()) for names in GIVEN_NAMES.values() for name in names.split()}
_name = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
_ipv4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_more_names = rf"(?:[ -](?:{_name}|[^\W\d_a-zа-яα-ω]\.(?= ))){{0,3}}"  # further names and initials
_full_name = rf"{_name}{_more_names}"
_titles = "Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Don|Doña|Signor|Signora|Господин|Госпожа"
_closings = "regards|sincerely|cheers|thanks|yours truly|grüße|grüßen|cordialement|saludos|atentamente|с уважением"
_introductions = "my name is|name:|signed|signed:|signed by|signed by:|written by|author:|contact:|dear|ich heiße|je m'appelle|me llamo|mein name ist|mi nombre es|меня зовут"
_said = "said|says|wrote|writes|told|asked|replied|sagte|schrieb|fragte"

# Kinds in the order in which they are looked for; a group marks the personal part of a match.
# What has no words in ``_hints`` holds a digit.
_patterns = [
    ("email", re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")),
    ("phone", re.compile(rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?(?!{_ipv4})\d{{2,4}}){{1,3}}(?!\d)")),
    ("secret", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)-----END")),
    ("secret", re.compile(r"(?<![0-9a-fA-F])(?=[a-fA-F]*\d)(?=\d*[a-fA-F])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9a-fA-F])")),
    ("secret", re.compile(r"(?<![\w-])(?:(?:AKIA|ASIA)([0-9A-Z]{16})|(?:gh[opusr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-|AIza)([\w-]{16,}))(?![\w-])", re.ASCII)),
    ("secret", re.compile(r"(?<![\w-])eyJ([\w-]{8,}\.[\w-]{8,}\.[\w-]*)", re.ASCII)),
    ("secret", re.compile(r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?(?: ?= ?|: ?)[\"']?([^\s\"',;]*\d[^\s\"',;]{5,}|[^\s\"',;]{5,}\d)")),
    ("secret", re.compile(r"(?<![\w/+-])(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]{32,}(?![\w/+-])", re.ASCII)),
    ("iban", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    ("national id", re.compile(r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-CEGHJ-PR-TW-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|(?:\d{8}|[XYZ]\d{7})-?[A-HJ-NP-TV-Z]|[12] \d{2} \d{2} \d{2} \d{3} \d{3} \d{2})(?![\w-])")),
    ("address", re.compile(rf"(?<![\d.]){_ipv4}")),
    ("address", re.compile(r"(?<![\w:.])(?=[\da-fA-F:]*\d)[\da-fA-F]{1,4}:(?:[\da-fA-F]{0,4}:){1,6}[\da-fA-F]{1,4}(?![\w:])")),
    ("card", re.compile(r"(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d])")),
    ("phone", re.compile(r"(?<![\w.+-])(?:\(\d{2,5}\)[ .-]?\d{2,4}[ .-]?\d{3,4}(?:[ .-]\d{2,4})?|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9](?:[ .]\d{2}){4})(?![ .-]?\d|\w)")),
    ("name", re.compile(rf"\b(?:{'|'.join(_given)})\b{_more_names}")),
    ("name", re.compile(rf"\b(?:{_titles})\b\.? ({_full_name})")),
    ("name", re.compile(rf"(?i:{_closings}),?[ \t]*\n\s*({_full_name})[ \t]*(?:\n|$)")),
    ("name", re.compile(rf"\b(?i:{_introductions}) ({_full_name})")),
    ("name", re.compile(rf"\b({_name} {_name}),? (?:{_said})\b")),
]
_words = lambda alternatives: tuple(alternatives.lower().split("|"))
_hints = dict(
    zip(
        [pattern for kind, pattern in _patterns if kind == "name"],
        [_words("|".join(_given)), _words(_titles), _words(_closings), _words(_introductions), _words(_said)],
        strict=True,
    )
)
_hints |= {_patterns[0][1]: ("@",), _patterns[2][1]: ("private key",)}
_digit = re.compile(r"\d")
_hex = re.compile(r"[0-9a-fA-F]+")
LETTERS = ("0123456789", "abcdefghijklmnopqrstuvwxyz")
SECRET_PIECE = 64  # characters of a secret that are permuted together


def permuted(value: int, size: int, key: bytes, purpose: str) -> int:
    """``value`` under a keyed permutation of 0 .. size-1: a Feistel network over the next even
    number of bits, repeated until it lands in the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{purpose}/{size}/{turn}/{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(message, key=key, digest_size=min(64, half // 8 + 8)).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def respelled(text: str, key: bytes, purpose: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """``text`` with the characters of the alphabets permuted together, each within its alphabet;
    case and all other characters stay."""
    places = [(i, a) for i, c in enumerate(text.lower()[: len(text)]) for a in alphabets if c in a]
    value, size = 0, 1
    for i, a in places:
        value, size = value * len(a) + a.index(text[i].lower()), size * len(a)
    if size == 1:
        return text
    replaced_at = {i for i, _ in places}
    form = "".join(c if i not in replaced_at else "." for i, c in enumerate(text))
    value = permuted(value, size, key, f"{purpose}/{form}/{[alphabets.index(a) for _, a in places]}")
    found = list(text)
    for i, a in reversed(places):
        value, at = divmod(value, len(a))
        found[i] = a[at].upper() if text[i].isupper() else a[at]
    return "".join(found)


def _digits_put_in(form: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def _put_in(form: str, characters: str) -> str:
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in form)


def _check_digit(digits: str) -> int:
    """The Luhn check digit that would follow ``digits``."""
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def email_surrogate(value: str, key: bytes) -> str:
    name, _, end = value.rpartition(".")
    return f"{respelled(name.lower(), key, 'email')}.{end}"


def phone_surrogate(value: str, key: bytes) -> str:
    """The last nine digits are replaced. What comes before, a country code or a leading zero, stays, so
    a number has one surrogate however it is set and with or without its country code."""
    digits = "".join(c for c in value if c.isdigit())
    kept = max(len(digits) - 9, int(digits[0] == "0"))
    new = respelled(digits[kept:], key, "phone")
    while not kept and new[0] == "0":
        new = respelled(new, key, "phone")
    return _digits_put_in(value, digits[:kept] + new)


def card_surrogate(value: str, key: bytes) -> str:
    """Valid numbers stay valid, others stay as far from valid as they are."""
    digits = "".join(c for c in value if c.isdigit())
    body = respelled(digits[:-1], key, "card")
    last = (_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10
    return _digits_put_in(value, f"{body}{last}")


def address_surrogate(value: str, key: bytes) -> str:
    """Global addresses stay global, private and reserved ones keep to their own; of the longer
    addresses of version 6, the provider's first 32 bits stay."""
    if ":" in value:
        network, host = divmod(int(ipaddress.IPv6Address(value)), 1 << 96)
        return str(ipaddress.IPv6Address(network << 96 | permuted(host, 1 << 96, key, f"address{network}")))
    own = ipaddress.IPv4Address(".".join(str(int(part)) for part in value.split(".")))
    found = own
    while True:
        found = ipaddress.IPv4Address(permuted(int(found), 1 << 32, key, "address"))
        if found.is_global == own.is_global:
            return str(found)


@functools.cache
def _next_names(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name's successor in a keyed circle of all, so that no name stands for itself."""
    circle = sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
    return dict(zip(circle, circle[1:] + circle[:1], strict=True))


def name_surrogate(value: str, key: bytes) -> str:
    """Listed given names become others of their list, all other parts of a name are respelled. Each
    part has its own surrogate, the same in shorter and longer forms of a name."""

    def one(name: str) -> str:
        if name in _given:
            return _next_names(_given[name], key)[name]
        new = respelled(name, key, "family", ALPHABETS + NAME_SCRIPTS)
        while new in _given:
            new = respelled(new, key, "family", ALPHABETS + NAME_SCRIPTS)
        return new

    return "".join(part if part in " -" else one(part) for part in re.split("([ -])", value))


def secret_surrogate(value: str, key: bytes) -> str:
    """Hexadecimal secrets stay hexadecimal, in others letters and digits keep their places."""
    alphabets = ("0123456789abcdef",) if _hex.fullmatch(value) else LETTERS
    respell = lambda text: "".join(
        respelled(text[at : at + SECRET_PIECE], key, f"secret{at or ''}", alphabets) for at in range(0, len(text), SECRET_PIECE)
    )
    found = respell(value)
    while alphabets is LETTERS and _hex.fullmatch(found):
        found = respell(found)
    return found


def iban_surrogate(value: str, key: bytes) -> str:
    """The country stays; valid numbers stay valid, others stay as far from valid as they are."""
    plain = value.replace(" ", "")
    due = lambda account: 98 - int("".join(str(int(c, 36)) for c in f"{account}{plain[:2]}00")) % 97
    account = respelled(plain[4:], key, f"iban{plain[:2]}", LETTERS)
    check = (due(account) + int(plain[2:4]) - due(plain[4:]) - 2) % 97 + 2
    return _put_in(value, f"{plain[:2]}{check:02}{account}")


def national_id_surrogate(value: str, key: bytes) -> str:
    return _put_in(value, respelled("".join(c for c in value if c.isalnum()), key, "national id", LETTERS))


SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": email_surrogate, "phone": phone_surrogate, "secret": secret_surrogate,
    "address": address_surrogate, "card": card_surrogate, "name": name_surrogate,
    "iban": iban_surrogate, "national id": national_id_surrogate,
}


def found_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text; where two overlap, the one looked for first."""
    spans: list[tuple[int, int, str]] = []  # in order, none overlapping
    lowered, has_digit = text.lower(), _digit.search(text) is not None
    for kind, pattern in _patterns:
        if not (any(word in lowered for word in _hints[pattern]) if pattern in _hints else has_digit):
            continue
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex or 0)
            if kind == "address" and ":" in m[0] and not _is_address(m[0]):
                continue
            at = bisect.bisect_left(spans, (start,))
            if (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
                spans.insert(at, (start, end, kind))
    return spans


def _is_address(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """``text`` with surrogates, and (kind, value, surrogate) for each replacement."""
    parts, found, at = [], [], 0
    for start, end, kind in found_entities(text):
        value = text[start:end]
        surrogate = SURROGATES[kind](value, key)
        if surrogate == value:  # a name in a script that has no alphabet here
            continue
        parts += [text[at:start], surrogate]
        found.append((kind, str(ipaddress.IPv6Address(value)) if kind == "address" and ":" in value else value, surrogate))
        at = end
    return "".join([*parts, text[at:]]), found


ENTITY = T.StructType().add("kind", "string").add("value", "string").add("surrogate", "string")


def with_surrogates(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``text`` with surrogates, and ``entities`` (kind, value, surrogate) of each row.

    Names in scripts other than those of ``ALPHABETS`` and ``NAME_SCRIPTS`` stay and are not among the
    entities. A null text stays null and has no entities; an empty table gives an empty result. Repeated rows are replaced alike; other columns
    are ignored. ``key`` (up to 64 bytes) decides the surrogates: keep it to replace later texts
    alike, and drop ``entities`` before the texts are passed on.
    """
    schema = T.StructType([docs.schema[id_col]]).add("text", "string").add("entities", T.ArrayType(ENTITY))
    kind = pa.list_(pa.struct([(f.name, pa.string()) for f in ENTITY]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [replaced(t.as_py() or "", key) for t in batch.column(1)]
            texts = pa.array([t if old.is_valid else None for (t, _), old in zip(results, batch.column(1), strict=True)], pa.string())
            entities = pa.array([[dict(zip(ENTITY.names, e, strict=True)) for e in found] for _, found in results], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, entities], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(replace, schema)


def surrogate_collisions(replaced_docs: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value, over all documents: (kind, surrogate, values).

    Values that differ only in case or in how a number is set are the same value. The result is
    empty unless texts replaced with different keys were put together.
    """
    same = lambda c, kind: (
        F.when(kind.isin("phone", "card"), F.regexp_replace(c, r"[^0-9+]", ""))
        .when(kind.isin("iban", "national id"), F.regexp_replace(c, r"[^0-9A-Z]", ""))
        .otherwise(F.lower(c))
    )
    entities = replaced_docs.select(F.explode("entities").alias("e")).select("e.*")
    return (
        entities.select("kind", same(F.col("value"), F.col("kind")).alias("value"), same(F.col("surrogate"), F.col("kind")).alias("surrogate"))
        .distinct()
        .groupBy("kind", "surrogate")
        .agg(F.count("*").alias("values"))
        .filter("values > 1")
    )
