"""Secrets in texts: by their looks, and by the structure of what they encode.

Passwords behind their name, access key ids and long hexadecimal numbers are
found by pattern.  Keys and signed tokens are reported only if they prove to be
such: a candidate in base64 or hexadecimal is decoded and read as a private key,
whose nested lengths must fit one another, or as a token with a JSON header that
names a signature algorithm.  The lengths inside a key also tell where it ends.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from binascii import Error as NotEncoded
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values

_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_PASSWORD = 6

#: What is found by pattern, and what is found by structure; spans that start together are listed in this order.
BY_PATTERN = ("assign", "access", "hex")
BY_STRUCTURE = ("key", "signed")

#: Base64 that starts like a DER sequence or an OpenSSH key, over several lines or with written-out line ends.
_KEY_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M[A-P]|b3BlbnNzaC1rZXk)[A-Za-z0-9+/_-]{14,}(?:(?:\r?\n|\\n)[A-Za-z0-9+/_-]+)*={0,2}")
_KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{60,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]{10,}\.ey[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{16,}")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _der_size(data: bytes) -> tuple[int, int]:
    """Header and content length of the DER value that ``data`` starts with; a content length of -1 if it is none."""
    if len(data) < 2:
        return 0, -1
    if data[1] < 0x80:
        return 2, data[1]
    n = data[1] & 0x7F
    if not 0 < n < 5 or len(data) < 2 + n:
        return 0, -1
    return 2 + n, int.from_bytes(data[2 : 2 + n], "big")


def _der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of the DER values in a row; none if their lengths don't fill ``data`` exactly."""
    fields = []
    while data:
        header, size = _der_size(data)
        if size < 0 or header + size > len(data):
            return []
        fields.append((data[0], data[header : header + size]))
        data = data[header + size :]
    return fields


def _is_private_key(sequence: bytes) -> bool:
    """Whether the content of a DER sequence is a private key: RSA, DSA, EC, or any in PKCS#8, encrypted or not."""
    fields = _der_fields(sequence)
    tags = [tag for tag, _ in fields]
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return [tag for tag, _ in _der_fields(fields[1][1])][:1] == [_OBJECT_ID]
    if tags == [_SEQUENCE, _OCTETS]:
        inner = _der_fields(fields[0][1])
        return [tag for tag, _ in inner] == [_OBJECT_ID, _SEQUENCE]
    if tags[:2] == [_INTEGER, _OCTETS]:
        return fields[0][1] == b"\1" and len(fields[1][1]) >= 20
    return len(tags) in (6, 9, 10) and set(tags[:9]) == {_INTEGER} and fields[0][1] in (b"\0", b"\1") and len(fields[1][1]) >= 32


def _openssh_size(data: bytes) -> int:
    """Length of the OpenSSH key that ``data`` starts with, or 0: strings behind their lengths, with a number of keys between them."""
    at, keys = len(_OPENSSH), None
    left = 3
    while left:
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        left -= 1
        if at > len(data):
            return 0
        if not left and keys is None:
            keys = int.from_bytes(data[at : at + 4], "big")
            at, left = at + 4, keys + 1
            if not 0 < keys < 100:
                return 0
    return at


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with; 0 if it starts with none."""
    if data.startswith(_OPENSSH):
        return _openssh_size(data)
    header, size = _der_size(data)
    if data[:1] != bytes([_SEQUENCE]) or size < 0 or header + size > len(data):
        return 0
    return header + size if _is_private_key(data[header : header + size]) else 0


def _keys(text: str) -> Iterator[tuple[str, int, int]]:
    for found in _KEY_BASE64.finditer(text):
        # Places of the signs that count, so that the end of the key can be told in a text with line ends.
        lines = re.sub(r"\r?\n|\\n", lambda m: " " * len(m[0]), found[0].rstrip("="))
        signs = lines.replace(" ", "").replace("-", "+").replace("_", "/")
        size = private_key_size(b64decode(signs[: len(signs) // 4 * 4] + (signs[len(signs) // 4 * 4 :] + "==" if len(signs) % 4 > 1 else "")))
        if size:
            needed = -(-size * 4 // 3)
            last = next(m for n, m in enumerate(re.finditer(r"\S", lines), 1) if n == needed)
            end = found.start() + last.end()
            while size % 3 and end < len(text) and text[end] == "=":
                end += 1
            yield "key", found.start(), end
    for found in _KEY_HEX.finditer(text):
        size = private_key_size(bytes.fromhex(found[0][: len(found[0]) // 2 * 2]))
        if size:
            yield "key", found.start(), found.start() + 2 * size


def _json_object(part: str) -> dict:
    try:
        value = json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (NotEncoded, ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _signed_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    for found in _SIGNED.finditer(text):
        header, claims, _ = found[0].split(".")
        algorithm = _json_object(header).get("alg")
        if isinstance(algorithm, str) and algorithm.lower() != "none" and _json_object(claims):
            yield "signed", found.start(), found.end()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, exclusive) of every secret in a text, by start and then in the order of the kinds."""
    found = [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= SHORTEST_PASSWORD]
    found += [("access", *m.span()) for m in _ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in _LONG_HEX.finditer(text)]
    found += [*_keys(text), *_signed_tokens(text)]
    kinds = BY_PATTERN + BY_STRUCTURE
    return sorted(found, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def scan(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``secrets``: an array of ``kind``, ``start`` and ``end`` for every secret in the whole text.

    Spans of different kinds may overlap.  A null text has none, like an empty
    one.  Equal rows give equal results, an empty table an empty one, and columns
    that ``keep`` does not name are left out, whatever their names.
    """

    def run(values: list[bytes | None]) -> dict[str, list]:
        texts = (v.decode("utf-8", "replace") if v else "" for v in values)
        return {"secrets": [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts]}

    return map_values(df, keep, text, "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>", run)


def of_kinds(secrets: str | Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(secrets, lambda span: span["kind"].isin(*kinds))


def as_text(secrets: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
