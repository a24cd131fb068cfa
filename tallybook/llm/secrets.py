"""Credentials in texts: patterns, and encoded keys confirmed by their structure.

Long base64 and hex runs are mostly harmless identifiers.  They are
reported as keys only if they decode to a key encoding: a DER sequence whose
nested lengths add up, an SSH blob that names its algorithm, an OpenSSH
private key, or a signed token whose header is JSON with an algorithm.  A
key ends where the lengths in it say, whatever text follows.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value

#: Kinds in the order they are listed in when they start at the same place.
KINDS = ("assign", "access", "hex", "token", "key")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED = re.compile("password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
DIGIT = "[A-Za-z0-9+/_-]"
#: The first digits of each key encoding, in base64 or hex, where a run of digits starts.
KEY_START = re.compile(rf"(?:(?<!{DIGIT})|(?<=\\n))(?=M[A-P]|AAAA|b3BlbnNzaC1rZXktdjE|30|000000){DIGIT}{{32}}")
#: A line of a wrapped key, with the break before it; breaks may be escaped, as in JSON, and lines indented.
KEY_LINE = re.compile(rf"(?:[ \t]*(?:\\r|\r)?(?:\\n|\n)[ \t]*)?(?!-----)({DIGIT}+)")
PADDING = re.compile("={0,2}")
NOT_HEX = re.compile("[^0-9a-fA-F]")
#: Types of the elements that keys and certificates consist of, and more of them than any has.
KEY_TAGS, KEY_ELEMENTS = (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1), 16
#: What follows the algorithm's name in an SSH key: s is a text after its length, a digit a number of so many bytes.
SSH_FIELDS = {
    "ssh-rsa": "ss", "ssh-dss": "ssss", "ssh-ed25519": "s", "sk-ssh-ed25519": "ss", "sk-ecdsa-sha2-nistp256": "sss",
    "ecdsa-sha2-nistp256": "ss", "ecdsa-sha2-nistp384": "ss", "ecdsa-sha2-nistp521": "ss",
}
CERTIFICATE_FIELDS = "84ss88sssss"
OPENSSH_PRIVATE, OPENSSH_PRIVATE_FIELDS = b"openssh-key-v1\0", "sss4ss"
RESULT = "array<struct<start: int, kind: int, end: int>>"


def der_content(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the content of the DER element at ``at`` starts and, by its header, ends."""
    if at + 2 > len(data):
        return None
    first, start = data[at + 1], at + 2
    if first & 0x80:
        size = first & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        first, start = int.from_bytes(data[start : start + size]), start + size
    return start, start + first


class Digits:
    """A stretch of encoded lines: its digits without the line breaks, and where each stands in the text.

    All keys that start in a stretch share it, so that many false starts in
    one long stretch take no longer than one.
    """

    def __init__(self, text: str, start: int):
        self.text, self.end = text, start
        self.places, self.firsts, lines, n = [], [], [], 0
        while line := KEY_LINE.match(text, self.end):
            self.places.append(line.start(1))
            self.firsts.append(n)
            lines.append(line[1])
            n += len(line[1])
            self.end = line.end()
        self.all = "".join(lines)
        self.hex_from, self.hex_to = 0, 0

    def at(self, place: int) -> int:
        """Number of the digit at a place in the text."""
        line = bisect_right(self.places, place) - 1
        return self.firsts[line] + place - self.places[line]

    def place_after(self, digit: int) -> int:
        """The place in the text behind the digit before this one."""
        line = max(bisect_left(self.firsts, digit) - 1, 0)
        return self.places[line] + digit - self.firsts[line]

    def is_hex(self, start: int, end: int) -> bool:
        if not self.hex_from <= start < self.hex_to:
            other = NOT_HEX.search(self.all, start)
            self.hex_from, self.hex_to = start, other.start() if other else len(self.all)
        return end <= self.hex_to


def to_bytes(digits: str, is_hex: bool) -> bytes:
    if is_hex:
        return bytes.fromhex(digits) if re.fullmatch("(?:[0-9a-fA-F]{2})+", digits) else b""
    whole = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(whole + "=" * (-len(whole) % 4), altchars=b"-_" if re.search("[-_]", whole) else None)


class Encoded:
    """Bytes encoded from one digit of a stretch on."""

    def __init__(self, digits: Digits, place: int):
        self.digits, self.start = digits, digits.at(place)
        self.is_hex = digits.all[self.start].isdigit()  # no key starts with a digit in base64

    def read(self, n_bytes: int, skip: int = 0) -> bytes:
        """``n_bytes`` bytes behind the first ``skip``, or all there are."""
        first = 2 * skip if self.is_hex else skip // 3 * 4
        extra = 0 if self.is_hex else skip % 3
        start = self.start + first
        return to_bytes(self.digits.all[start : start + self.size(n_bytes + extra)], self.is_hex)[extra : extra + n_bytes]

    def size(self, n_bytes: int) -> int:
        return 2 * n_bytes if self.is_hex else -(-4 * n_bytes // 3)

    def end(self, n_bytes: int) -> int:
        """The place in the text where ``n_bytes`` bytes, or all there are, end with their padding."""
        end = self.digits.place_after(min(self.start + self.size(n_bytes), len(self.digits.all)))
        return end if self.is_hex else PADDING.match(self.digits.text, end).end()

    def holds(self, n_bytes: int) -> bool:
        end = self.start + self.size(n_bytes)
        return end <= len(self.digits.all) and (not self.is_hex or self.digits.is_hex(self.start, end))


def der_size(data: Encoded) -> int | None:
    """Size of a DER sequence of elements that fill it exactly, as keys have; None for anything else."""
    outer = der_content(data.read(6), 0)
    if outer is None or outer[1] < 24 or not data.holds(outer[1]):
        return None
    at, elements = outer[0], 0
    while at < outer[1]:
        header = data.read(min(6, outer[1] - at), at)
        inner = der_content(header, 0)
        elements += 1
        if inner is None or at + inner[1] > outer[1] or header[0] not in KEY_TAGS or elements > KEY_ELEMENTS:
            return None
        at += inner[1]
    return outer[1] if elements >= 2 else None


def key_end(data: Encoded) -> int | None:
    """Where an encoded key ends in the text; None if there is no key.

    An SSH key that is cut off, or of an unknown algorithm, ends with its digits.
    """
    head = data.read(64)
    if head[:1] == b"\x30":
        size = der_size(data)
        return None if size is None else data.end(size)
    if head.startswith(OPENSSH_PRIVATE):
        size, fields = len(OPENSSH_PRIVATE), OPENSSH_PRIVATE_FIELDS
    elif re.match(rb"\x00\x00\x00[\x07-\x30](ssh-|ecdsa-sha2-|sk-)", head) and len(head) > 4 + head[3]:
        size = 4 + head[3]
        name = head[4:size].decode("latin-1").removesuffix("@openssh.com")
        fields = SSH_FIELDS.get(name.removesuffix("-cert-v01"))
        if fields and name.endswith("-cert-v01"):
            fields = "s" + fields + CERTIFICATE_FIELDS
    else:
        return None
    if fields is None:
        return data.end(len(data.digits.all))
    for field in fields:
        size += 4 + int.from_bytes(data.read(4, size)) if field == "s" else int(field)
    if re.search(rb"-gcm@|-poly1305@", head):  # these ciphers put a tag of 16 bytes behind the key
        size += 16
    return data.end(size)


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each encoded key."""
    at, digits = 0, None
    while run := KEY_START.search(text, at):
        if digits is None or run.start() >= digits.end:
            digits = Digits(text, run.start())
        end = key_end(Encoded(digits, run.start()))
        if end is not None:
            yield run.start(), end
        at = end or run.end()


def is_signed_token(token: str) -> bool:
    head = token.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):  # RecursionError: nested too deep for a header
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding, in order; kinds are places in ``KINDS``."""
    text = text or ""
    found = []
    if ASSIGNED.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [(start, 4, end) for start, end in encoded_keys(text)]
    return sorted(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Adds ``_secrets``, an array of ``start``, ``kind`` (place in ``KINDS``) and ``end``.

    Offsets count characters, end exclusive.  Findings of one kind never
    overlap; findings of different kinds may.  A null or empty text has none.
    """
    ship_by_value(__name__)

    @F.pandas_udf(RESULT)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find(t)] for t in texts], dtype=object)

    return documents.withColumn("_secrets", spans(F.col("text")))
