"""Spans of secrets in texts: named patterns, and encoded keys and tokens that are confirmed by their structure.

Patterns find assignments to password-like names, access key ids and long
hexadecimal numbers. Private keys and signed tokens have no telling characters,
and most text that looks like base64 is none, so candidates are decoded and
parsed before they are reported:

* ``private_key``: base64 (also over several lines, or of a whole PEM file) or hex that
  decodes to an RSA, EC or PKCS #8 key, encrypted or not, or to an OpenSSH key. All nested lengths must
  fill the encoding exactly, and the parts must be those of a private key; public keys
  and certificates are not reported.
* ``signed_token``: three base64url parts whose first is a JSON object that
  names an algorithm, and whose second decodes.

Spans count code points, with an exclusive end. They are ordered by start, then
by the order of kinds. A null or empty text has none.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """A kind of secret found by its characters alone. ``size`` is the least length of group ``part``."""

    kind: str
    regex: re.Pattern
    part: int
    size: int
    needs: tuple[str, ...] = ()  # one of these stands in every lower-cased text with a match


PATTERNS = (
    Pattern(
        "assign",
        re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        2, 6, ("passw", "secret", "token", "api"),
    ),
    Pattern("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    Pattern("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = (*(p.kind for p in PATTERNS), "private_key", "signed_token")

# DER starts with the byte 0x30, the other encodings with fixed text, which gives their first characters in base64 and hex.
BASE64_KEY = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{10,}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]737368)[0-9A-Fa-f]{20,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]*+)")
FIRST_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|\\r\\n|\\n)[ \t]*([A-Za-z0-9+/]+)")
OPENSSH, PEM, PEM_END = b"openssh-key-v1\0", b"-----BEGIN", re.compile(rb"-----END [^-\n]*-----\s*")
# Encodings beyond this many bytes are no keys; an RSA key of 65,536 bits has 37,000.
KEY_BYTES = 1 << 16

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def decode64(text: str) -> bytes:
    """Bytes of base64 text in either alphabet; padding may be missing. Raises binascii.Error if it is none."""
    text = text.replace("-", "+").replace("_", "/")
    return binascii.a2b_base64(text + "=" * (-len(text) % 4), strict_mode=True)


def element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``; None if its length is malformed."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        digits = size & 0x7F
        if not 1 <= digits <= 4 or start + digits > len(data):
            return None
        size, start = int.from_bytes(data[start : start + digits]), start + digits
    return tag, start, start + size


def children(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[start:end]`` exactly; None if they don't."""
    found = []
    while start < end:
        part = element(data, start)
        if part is None or part[2] > end:
            return None
        found.append(part)
        start = part[2]
    return found


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER element with the parts of a private key."""
    whole = element(data, 0)
    if whole is None or whole[0] != SEQUENCE or whole[2] != len(data) or not (parts := children(data, *whole[1:])):
        return False
    tags = [tag for tag, _, _ in parts]

    def algorithm(part: tuple[int, int, int]) -> bool:
        inside = children(data, *part[1:])
        return part[0] == SEQUENCE and bool(inside) and inside[0][0] == OBJECT_ID

    if tags[0] == INTEGER and data[parts[0][1] : parts[0][2]] in (b"\0", b"\1"):
        rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
        elliptic = len(tags) >= 2 and tags[1] == OCTETS and all(t in (0xA0, 0xA1) for t in tags[2:])
        return rsa or elliptic or (len(tags) >= 3 and tags[2] == OCTETS and algorithm(parts[1]))
    return tags == [SEQUENCE, OCTETS] and algorithm(parts[0])  # encrypted


def openssh_end(data: bytes) -> int | None:
    """Where the OpenSSH key at the start of ``data`` ends; None if it is incomplete or malformed."""
    at, keys = len(OPENSSH), 1
    if not data.startswith(OPENSSH):
        return None
    for field in range(5):  # cipher, key derivation and its options; after the number of keys a public and the private part
        if field == 3:
            keys, at = int.from_bytes(data[at : at + 4]), at + 4
        size = int.from_bytes(data[at : at + 4])
        at += 4 + size
        if at > len(data) or keys != 1 or (field in (0, 4) and not size):
            return None
    return at


def key_size(data: bytes) -> int | None:
    """Bytes that the encoding which starts with ``data`` claims; None if no key starts so."""
    whole = element(data, 0)
    if whole is None or whole[0] != SEQUENCE or not 16 <= whole[2] <= KEY_BYTES:
        return None
    inner = element(data, whole[1])
    # A version number or an algorithm stands first.
    return whole[2] if inner and inner[0] in (INTEGER, SEQUENCE) and inner[2] <= whole[2] else None


def gathered(text: str, start: int, count: int) -> tuple[str, int]:
    """Up to ``count`` base64 characters from ``start`` on, over line breaks, and where they end."""
    pieces, at = [], start
    line = FIRST_LINE.match(text, start)
    while line and count:
        at = min(line.end(), line.start(line.re.groups) + count)
        pieces.append(text[line.start(line.re.groups) : at])
        count -= len(pieces[-1])
        line = NEXT_LINE.match(text, at)
    return "".join(pieces), at


def base64_key(text: str, start: int) -> int | None:
    """Where the base64 private key that starts at ``start`` ends; None if there is none."""
    if text[start] == "M":
        size, is_key = key_size(decode64(text[start : start + 12])), is_der_key
    else:
        found = gathered(text, start, KEY_BYTES)[0]
        data = decode64(found[: len(found) - (len(found) % 4 == 1)])
        last = PEM_END.search(data)
        size = openssh_end(data) or (last and last.end())
        is_key = lambda data: not data.startswith(PEM) or any(encoded_keys(data.decode("latin-1")))
    if size is None:
        return None
    count = -(-size * 4 // 3)
    found, end = gathered(text, start, count)
    if len(found) < count or not is_key(decode64(found)):
        return None
    padding = len(re.match("=*", text[end : end + -count % 4])[0])
    return None if FIRST_LINE.match(text, end + padding) else end + padding


def hex_key(found: str) -> bool:
    data = bytes.fromhex(found) if len(found) % 2 == 0 else b""
    return is_der_key(data) or openssh_end(data) == len(data) > 0


def is_token(head: str, body: str, signature: str) -> bool:
    """Whether three base64url parts are a signed token."""
    header = json.loads(decode64(head))
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and bool(decode64(body)) and (bool(decode64(signature)) or header["alg"].lower() == "none")


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Encoded private keys and signed tokens in ``text``."""

    def confirmed(check, *parts):
        try:
            return check(*parts)
        except (ValueError, RecursionError):  # not base64, not UTF-8 or not JSON
            return None

    done = 0
    for found in BASE64_KEY.finditer(text):
        start = found.start()
        inside = not text.endswith("\\n", 0, start) and FIRST_LINE.match(text[max(start - 1, 0) : start])
        if start >= done and not inside and (end := confirmed(base64_key, text, start)):
            yield "private_key", start, end
            done = end
    for found in HEX_KEY.finditer(text):
        if confirmed(hex_key, found[0]):
            yield "private_key", found.start(), found.end()
    for found in TOKEN.finditer(text):
        if confirmed(is_token, *found.groups()):
            yield "signed_token", found.start(), found.end()


def secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``."""
    lower = text.lower()
    found = []
    for p in PATTERNS:
        if not p.needs or any(word in lower for word in p.needs):
            found += [(p.kind, *m.span()) for m in p.regex.finditer(text) if len(m[p.part]) >= p.size]
    found += encoded_keys(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(text: Column) -> Column:
    """The secrets in each text, as an array of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([secrets(t.as_py() or "") for t in batch], kind)

    return F.arrow_udf(run, "array<struct<kind:string,start:long,end:long>>").asNondeterministic()(text)
