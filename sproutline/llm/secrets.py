"""Secret scanning with linking of multipart credentials.

Three patterns are strong enough to report on their own. Weak parts (an account
name, an unlabelled random-looking token, a service address) mean nothing alone;
they are reported only when complementary parts stand near each other, found by
an interval join of the parts' positions within one text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The strong patterns, in the order in which spans at the same position are listed.
STRONG = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
# Parts that only count next to others: who logs in, with what, and where.
WEAK = {
    "account": re.compile(r"""\b(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}+""",
                          re.IGNORECASE | re.ASCII),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"),
    "endpoint": re.compile(r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]{3,}+(?::[0-9]{1,5})?", re.ASCII),
}
KINDS = [*STRONG, *WEAK]
SCOPE = 300  # code points between parts of one credential at most
LEAST_ENTROPY = 3.5  # bits per character of an unlabelled token

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the strong patterns, leftmost and non-overlapping per kind."""
    found = [(m.start(), m.end(), "assign") for m in STRONG["assign"].finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in STRONG["access"].finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in STRONG["hex"].finditer(text)]
    return found


def looks_random(token: str) -> bool:
    """Mixed letters and digits with the entropy of generated text."""
    if not (re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token)):
        return False
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) >= LEAST_ENTROPY


def near(spans: list[Span], others: list[Span], scope: int) -> np.ndarray:
    """For each span, whether any of ``others`` starts or ends within ``scope`` of it."""
    if not spans or not others:
        return np.zeros(len(spans), bool)
    starts = np.sort([s for s, _, _ in others])
    ends = np.sort([e for _, e, _ in others])
    low = np.array([s - scope for s, _, _ in spans])
    high = np.array([e + scope for _, e, _ in spans])
    # Overlapping intervals: those that start before the scope ends, less those that end before it starts.
    return np.searchsorted(starts, high, "right") > np.searchsorted(ends, low, "left")


def linked_spans(text: str, strong: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak parts that stand within ``scope`` of the parts which complete a credential.

    An account needs a secret, an unlabelled token needs an account or access
    identifier, and an endpoint needs both an identifier and a secret.
    """
    account = [(m.start(), m.end(), "account") for m in WEAK["account"].finditer(text)]
    identifiers = account + [s for s in strong if s[2] == "access"]
    if not identifiers:
        return []
    opaque = [(m.start(), m.end(), "opaque") for m in WEAK["opaque"].finditer(text) if looks_random(m[0])]
    taken = [s for s in strong]
    opaque = [s for s, hit in zip(opaque, near(opaque, taken, 0)) if not hit]
    opaque = [s for s, hit in zip(opaque, near(opaque, identifiers, scope)) if hit]
    secrets = opaque + [s for s in strong if s[2] != "access"]
    account = [s for s, hit in zip(account, near(account, secrets, scope)) if hit]
    identifiers = account + [s for s in strong if s[2] == "access"]
    endpoint = [(m.start(), m.end(), "endpoint") for m in WEAK["endpoint"].finditer(text)]
    both = near(endpoint, identifiers, scope) & near(endpoint, secrets, scope)
    return opaque + account + [s for s, hit in zip(endpoint, both) if hit]


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` by start, then kind, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: ``doc_id``, counts of the strong kinds, ``base_sha256``
    (digest of the strong spans) and ``spans`` (all spans, linked parts included).

    Positions are code points with exclusive ends. A null text is scanned as an
    empty one, a null ``doc_id`` is passed on, repeated rows are scanned each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strong = strong_spans(text)
                counts = Counter(k for _, _, k in strong)
                rows.append((counts["assign"], counts["access"], counts["hex"],
                             hashlib.sha256(written(strong).encode()).hexdigest(),
                             written(strong + linked_spans(text, strong, scope))))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
