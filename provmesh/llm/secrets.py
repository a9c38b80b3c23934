"""Secrets in text: known forms, and strings that look random by their Shannon entropy."""

from __future__ import annotations

import hashlib
import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 24
MIN_REST = 6  # characters that are reported beside a known secret
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
# Bits per character from which a window looks random, by the characters of the candidate.
MIN_ENTROPY = [(re.compile(r"[0-9A-Fa-f]+"), 3.2), (re.compile(r"[A-Za-z0-9]+"), 3.9), (re.compile(r".+"), 4.0)]
# Strings that are varied but public: UUIDs, the alphabet and digits in order, examples, paths.
ALLOWED = re.compile(r"""[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|abcdefgh|12345678|example|sample|placeholder
                         |^/?([a-z_-]+/)+[a-z_-]*$""", re.IGNORECASE | re.VERBOSE)


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of strings in a known form."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def random_part(string: str, threshold: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches the threshold.

    Entropy is log2(n) - sum(c * log2(c)) / n over the counts c of the n characters. A step of
    the window changes two counts, so only their terms are updated.
    """
    term = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, c in enumerate(string):
        if i >= window:
            n = counts[string[i - window]]
            counts[string[i - window]] = n - 1
            total += term[n - 1] - term[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += term[n + 1] - term[n]
        if i >= window - 1 and log2(window) - total / window >= threshold:
            first = i - window + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def _random_span(string: str) -> tuple[int, int] | None:
    """The random-looking part of a string with letters and digits, unless it is on the allow-list."""
    if not any(map(str.isdigit, string)) or not any(map(str.isalpha, string)) or ALLOWED.search(string):
        return None
    return random_part(string, next(t for form, t in MIN_ENTROPY if form.fullmatch(string)))


def random_strings(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of random-looking strings outside the known secrets.

    What a known secret leaves of a longer string is judged by itself. A rest too short for that, but
    with at least MIN_REST characters, counts if the whole string looks random.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        inside = [s for s in known if s[0] < m.end() and m.start() < s[1]]
        whole = _random_span(m[0])
        if not inside:
            found += [(m.start() + whole[0], m.start() + whole[1], "entropy")] if whole else []
            continue
        at = m.start()
        for a, b, _ in [*inside, (m.end(), m.end(), "")]:
            part = _random_span(text[at:a]) if a - at >= WINDOW else None
            if part:
                found.append((at + part[0], at + part[1], "entropy"))
            elif whole and MIN_REST <= a - at < WINDOW:
                found.append((at, a, "entropy"))
            at = max(at, b)
    return found


def find_secrets(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Secrets in a known form, and all secrets, each by start and kind."""
    order = lambda s: (s[0], KINDS.index(s[2]))
    known = sorted(known_secrets(text), key=order)
    return known, sorted(known + random_strings(text, known), key=order)


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form and the spans of all secrets.

    ``spans`` lists kind:start:end in code points, end exclusive; ``base_sha256`` is the digest of
    the same list without the strings found by entropy. Missing texts count as empty.
    """

    def search(batches):
        for batch in batches:
            rows = []
            for text in each_text(batch.column("text")):
                known, spans = find_secrets(text)
                kinds = [k for _, _, k in known]
                rows.append((*(kinds.count(k) for k in KINDS[:3]),
                             hashlib.sha256(_listed(known).encode()).hexdigest(), _listed(spans)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
