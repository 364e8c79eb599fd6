"""Find credentials in texts and confirm encoded ones by their structure.

Three patterns give the base findings. Further ones are reported only after
decoding: private keys whose nested lengths fit exactly, also where their lines are
indented, escaped or encoded once more, and signed tokens whose header names an
algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.tables import keyed_texts, map_arrow
from sparselogit.sources.tables import read_table

# Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Greedy runs of the class: shorter ones would be dropped anyway.
HEX = re.compile(r"[0-9a-f]{16,}")
# Lines may be indented, and their breaks escaped as in JSON strings.
BREAK = r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
BASE64 = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:{BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
# The letter of an escaped break is not part of the line after it.
BASE64_LINE = re.compile(r"(?:\\+[nrt])*([A-Za-z0-9+/]+)")
HEX_BYTES = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
OPENSSH = b"openssh-key-v1\0"
# What a text with any finding has: the start of an assignment's value, an access key, a run of
# hex or base64 digits, or a signed token. Arrow's engine finds it far faster than the patterns above.
POSSIBLE = "|".join([
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    r"AKIA[A-Z0-9]{14}", r"[0-9a-f]{16}", r"[A-Za-z0-9+/]{40}", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]",
])


def nested_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER values that fill `data` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: one DER sequence that starts with a small
    version number and holds key material, or an OpenSSH key file."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), []
        while at + 4 <= len(data) and len(fields) < 3:  # cipher, key derivation, its options
            size = int.from_bytes(data[at:at + 4], "big")
            if at + 4 + size > len(data):
                return False
            fields.append(data[at + 4:at + 4 + size])
            at += 4 + size
        return len(fields) == 3 and fields[0].isascii() and at + 4 <= len(data)
    outer = nested_fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = nested_fields(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 2 or inner[0][1] not in (b"\0", b"\1"):
        return False
    if inner[1][0] == 0x30:  # PKCS #8: algorithm, then the key in an octet string
        return inner[2][0] == 4 and bool(nested_fields(inner[1][1]))
    # An RSA key has nine integers, an elliptic-curve key an octet string after its version.
    return len(inner) >= 9 and all(tag == 2 for tag, _ in inner[:9]) or inner[1][0] == 4 and len(inner[1][1]) >= 16


def key_size(data: bytes) -> int | None:
    """How many bytes the key that `data` starts with has by its own lengths, or None."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        count, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        for _ in range(count + 1):  # the public keys, then all private ones together
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return None
        return at
    if len(data) < 2 or data[0] != 0x30:
        return None
    if data[1] < 0x80:
        return 2 + data[1]
    more = data[1] & 0x7F
    return 2 + more + int.from_bytes(data[2:2 + more], "big") if more <= 4 else None


def decoded(packed: str) -> bytes:
    """The whole bytes of base64 text without padding, wherever it was cut."""
    packed = packed[:len(packed) - (len(packed) % 4 == 1)]
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def encoded_keys(text: str, files: bool = True) -> list[tuple[int, int]]:
    """(start, end) of private keys in base64; with `files`, also the lines that hold
    the key of a key file which is encoded as a whole.

    A key may start at any line of a run and ends with the line that its own length
    gives, so neighbouring lines that look like base64 don't hide it.
    """
    found = []
    for run in BASE64.finditer(text):
        escaped = text[run.start() - 1:run.start()] == "\\"
        lines = [m.span(1) for m in BASE64_LINE.finditer(text, run.start() - escaped, run.end())]
        packed = "".join([text[a:b] for a, b in lines])
        ends = list(accumulate(b - a for a, b in lines))
        firsts = [0, *ends[:-1]]
        stops = [*(b for _, b in lines[:-1]), run.end()]  # the last line has the padding
        free = 0
        for i, (start, _) in enumerate(lines):
            if i < free or text[start] not in "Mb":  # a DER sequence or an OpenSSH key starts so
                continue
            first = firsts[i]
            data = decoded(packed[first:first + 20])
            if data == OPENSSH:
                data = decoded(packed[first:])
            size = key_size(data)
            end = first + (4 * size + 2) // 3 if size else len(packed)
            last = bisect_left(ends, end)
            if last == len(ends) or ends[last] != end:
                if not data.startswith(OPENSSH):
                    continue
                last = len(ends) - 1  # a key that was cut short
            if is_private_key(decoded(packed[first:ends[last]])):
                found.append((start, stops[last]))
                free = last + 1
        # Lines before an encoded file may shift it against the start of the run.
        for shift in {first % 4 for first in firsts} if files else ():
            data = decoded(packed[shift:])
            if b"-----BEGIN" in data:
                for a, b in encoded_keys(data.decode("latin-1"), files=False):
                    # The lines with the first and the last bit of the key.
                    i, j = (bisect_left(ends, shift + bit // 6 + 1) for bit in (8 * a, 8 * b - 1))
                    found.append((lines[i][0], stops[j]))
    return sorted(set(found))


def is_signed_token(header: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names an algorithm."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all findings, by start and then by kind; code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += [(start, end, "key") for start, end in encoded_keys(text)]
    for m in HEX_BYTES.finditer(text):
        if m[0][:2] == "30" and is_private_key(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), "key"))
    if "eyJ" in text:
        found += [(m.start(), m.end(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _scan(batches):
    for batch in batches:
        texts = batch.column("text")
        searched = pc.if_else(pc.match_substring_regex(texts, POSSIBLE), texts, pa.scalar(None, texts.type))
        rows = [find_secrets(t) if t else [] for t in searched.to_pylist()]
        kind = pa.array([[x[2] for x in r] for r in rows], pa.list_(pa.string()))
        start = pa.array([[x[0] for x in r] for r in rows], pa.list_(pa.int64()))
        end = pa.array([[x[1] for x in r] for r in rows], pa.list_(pa.int64()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "kinds": kind, "starts": start, "ends": end})


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and an array `findings` of (kind, start, end) for every row of `docs`.

    Positions are code points, the end exclusive. A null or empty text has no
    findings; repeated rows are scanned like any others; extra columns are ignored.
    """
    found = map_arrow(keyed_texts(docs, id_col, text_col), _scan,
                      "doc_id long, kinds array<string>, starts array<long>, ends array<long>")
    zipped = F.arrays_zip(F.col("kinds").alias("kind"), F.col("starts").alias("start"), F.col("ends").alias("end"))
    return found.select("doc_id", zipped.alias("findings"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern findings, all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def joined(findings):
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))
