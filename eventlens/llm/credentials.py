"""Secrets in texts: passwords in assignments, access keys, long hex strings, private keys and tokens.

Assignments, access keys and hex strings are found by their form alone.  Base64, hex and dotted
candidates are decoded as well, and reported as keys or tokens only if what they hold is built
like one: nested lengths that add up, a key file's marker, or a signed token's header.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

#: Kinds in order of report.  The first three are found by form, the others by structure.
KINDS = ("assign", "access", "hex", "der", "openssh", "token")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: What may stand between the lines of a key: real or escaped line breaks, and indents.
BREAK = re.compile(r"(?:(?:\\+[rn]|\\?\r?\n)[ \t]*)+")
#: Base64 may be broken into lines, as in key files.
BASE64 = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:{BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
#: How private keys begin in Base64: a sequence of any length that opens with version 0 or 1, or a key file's marker.
BEGINNING = re.compile(r"M(?:[A-H][AEIMQUYcgkosw048]CAQ[AE]|I[GH].AgE[AB]|I[I-L]..[AQgw]IBA)|b3BlbnNzaC1r")
#: Characters of the longest sequence that begins like that.
LONGEST = 87_388
LONG_HEX = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))


def spans(text: str | None) -> list[tuple[int, int, int]]:
    """All findings as (start, end, index of the kind), by start and then kind.

    Positions count code points; the end is exclusive.  A null text is empty.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda x: (x[0], x[2], x[1]))


def _confirmed(text: str) -> Iterator[tuple[int, int, int]]:
    for m in BASE64.finditer(text):
        yield from _keys(m[0], m.start())
    for m in LONG_HEX.finditer(text):
        data = bytes.fromhex(m[0])
        if key := _key(data):
            yield m.start(), m.start() + 2 * key[1], KINDS.index(key[0])
    if "eyJ" in text:
        for m in TOKEN.finditer(text):
            if _is_token(m[0]):
                yield m.start(), m.end(), KINDS.index("token")


def _keys(candidate: str, at: int) -> Iterator[tuple[int, int, int]]:
    """The keys in a run of Base64 that begins at ``at``; other text may run into them on either side."""
    chars = BREAK.sub("", candidate).rstrip("=")
    lines: list[tuple[int, int]] = []  # where each line begins, without and with the breaks before it
    done = 0
    for start in sorted({0, *(k.start() for k in BEGINNING.finditer(chars))}):
        short = start and chars[start] == "M"
        if start < done or not (key := _key(_decoded(chars[start:start + LONGEST] if short else chars[start:]))):
            continue
        if not lines:
            lines.append((0, 0))
            for gap in BREAK.finditer(candidate):
                lines.append((lines[-1][0] + gap.start() - lines[-1][1], gap.end()))
        kind, size = key
        done = start + (size * 4 + 2) // 3
        first, last = (lines[bisect_right(lines, (n, len(candidate))) - 1] for n in (start, done - 1))
        end = last[1] + done - last[0]
        end += len(re.match("={0,2}", candidate[end:end + 2])[0])
        yield at + first[1] + start - first[0], at + end, KINDS.index(kind)


def _decoded(chars: str) -> bytes:
    chars = chars[:len(chars) - (len(chars) % 4 == 1)]
    return base64.b64decode(chars + "=" * (-len(chars) % 4))


def _key(data: bytes) -> tuple[str, int] | None:
    """The kind of key that the data begins with, and its size in bytes."""
    if data.startswith(b"openssh-key-v1\0"):
        return ("openssh", _openssh_size(data)) if _strings_fit(data[15:]) else None
    return ("der", _element(data, 0)[2]) if _is_der_key(data) else None


def _openssh_size(data: bytes) -> int:
    """Where the private part ends, after as many public keys as are announced; all, if it is cut short."""
    at, cipher = 15, b""
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4], "big")
        cipher, at = cipher or data[at + 4:at + 4 + size], at + 4 + size
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    while keys >= 0 and at < len(data):
        keys, at = keys - 1, at + 4 + int.from_bytes(data[at:at + 4], "big")
    # these ciphers add a tag
    return min(len(data), at + 16 * (b"gcm" in cipher or b"poly1305" in cipher))


def _strings_fit(data: bytes) -> bool:
    """Whether cipher, key derivation and its options follow, each after its 4-byte length."""
    for _ in range(3):
        size = int.from_bytes(data[:4], "big")
        if len(data) < 4 + size:
            return False
        data = data[4 + size:]
    return len(data) >= 4 and int.from_bytes(data[:4], "big") >= 1


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``, if it fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size > 127:
        wide = size - 128
        if not 1 <= wide <= 4 or at + wide > len(data):
            return None
        size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
    return (tag, at, at + size) if at + size <= len(data) else None


def _is_der_key(data: bytes) -> bool:
    """Whether this begins with a sequence that opens with a small version number, followed by numbers, an
    algorithm or a key, whose lengths fill the outer one exactly: RSA, EC and PKCS#8 private keys."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30:
        return False
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data[:outer[2]], at)
        if not inner:
            return False
        if not tags and (inner[0] != 2 or inner[2] - inner[1] != 1 or data[inner[1]] > 1):
            return False
        tags.append(inner[0])
        at = inner[2]
    return tags[:3] == [2, 0x30, 4] or tags[:2] == [2, 4] or len(tags) >= 6 and set(tags) == {2}


def _is_token(text: str) -> bool:
    """Whether the first part is a JSON header that names an algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """The secrets in each text of a column, as ``kind``, ``start`` and ``end``; none for null texts."""
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans(t)] for t in texts.to_pylist()],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(StringType())
def redact_secrets(texts: pa.Array) -> pa.Array:
    """Each text with its secrets replaced by ``[secret]``; overlapping findings become one."""
    return pa.array([None if t is None else redacted(t) for t in texts.to_pylist()], pa.string())


def redacted(text: str) -> str:
    kept, at = [], 0
    for start, end, _ in spans(text):
        if start >= at:
            kept += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])
