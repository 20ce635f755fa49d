"""Find credentials in texts, including parts that only matter together.

Clear patterns (assigned secrets, cloud access keys, long hex strings) count
by themselves.  An account name, a random-looking string or a web address is
weak evidence; it is reported only where the parts that complete a credential
lie in the same scope, within SCOPE code points of each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read

SCOPE = 300
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"""(?:client|account|tenant|access_?key)_?id["']?\x20*[:=]\x20*["']?[\w.@-]{4,}""",
                        re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}")
ENDPOINT = re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|mongodb)://[\w.:@/-]+", re.ASCII)

Span = tuple[int, int, int]  # start, index into KINDS, end


class Spans:
    """Spans of some kinds in order, for scope lookups.  They may overlap."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [start for start, _, _ in spans]
        self.ends = list(accumulate((end for _, _, end in spans), max))  # the farthest so far

    def near(self, start: int, end: int, reach: int = SCOPE) -> bool:
        """Whether a span lies within ``reach`` of the interval: of those that
        start before its far edge, one ends behind the near edge."""
        i = bisect_left(self.starts, end + reach)
        return i > 0 and self.ends[i - 1] > start - reach


def find_spans(text: str) -> list[Span]:
    """All reported spans of a text in order of start, then kind."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += access + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    names = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    if not access and not names:
        return sorted(base)  # no weak part can be completed
    clear = Spans(base)
    loose = [s for s in ((m.start(), 4, m.end()) for m in RANDOM.finditer(text)) if not clear.near(s[0], s[2], 0)]
    secrets = Spans([s for s in base if s[1] != 1] + loose)
    identifiers = Spans(access + names)
    found = base + [s for s in names if secrets.near(s[0], s[2])]
    found += [s for s in loose if identifiers.near(s[0], s[2])]
    found += [s for s in ((m.start(), 5, m.end()) for m in ENDPOINT.finditer(text))
              if secrets.near(s[0], s[2]) and identifiers.near(s[0], s[2])]
    return sorted(found)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each reported stretch replaced by one ``<KIND>`` mark."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secret_spans`` (array of start, end, kind; code points, end
    exclusive) and ``redacted`` (the text without them) to each row.

    Null text has no spans and stays null.  Columns of the two names are
    replaced; repeated rows stay; an empty table stays empty."""
    docs = docs.drop("secret_spans", "redacted")
    result = "array<struct<start:int,end:int,kind:string>>"

    @F.pandas_udf(f"struct<spans:{result},text:string>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [find_spans(t) if t else [] for t in batch]
            yield pd.DataFrame({
                "spans": [[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in f] for f in found],
                "text": [redact(t, f) if f else t for t, f in zip(batch, found)]})

    return docs.withColumn("_found", scan("text")).withColumns(
        {"secret_spans": F.col("_found.spans"), "redacted": F.col("_found.text")}).drop("_found")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = scan_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secret_spans")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")

    clear = F.filter("secret_spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(clear), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))
