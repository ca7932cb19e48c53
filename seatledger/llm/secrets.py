"""Find credentials in texts, and link the parts of credentials that come in pieces.

Some secrets are plain from their form: an assignment to a password-like name
(``assign``), an access key id (``access``), a long hexadecimal string (``hex``).
Others look like ordinary data until their counterparts stand beside them.  These
weak candidates are kept only when an interval join within a scope, ``scope``
characters on either side, finds the parts that complete them:

* ``key``: an unbroken mixed-case run of 32 or more base-64 characters, with an
  access identifier or a login name in scope;
* ``login``: a user or client name being assigned, with a secret in scope;
* ``endpoint``: a URL, with both an identifier and a secret in scope.

Spans are code-point ranges, end exclusive.  Null and empty texts have no
spans.  Scopes never reach beyond a document, so the scan needs no shuffle, and
a document's candidates are joined by binary search in its sorted intervals.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
NO_CASE = re.IGNORECASE | re.ASCII
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", NO_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Z+/]*[a-z0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}")
LOGIN = re.compile(r"""(?:username|login|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.=-]{3,}""", NO_CASE)
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Secrets that are plain from their form."""
    return [
        *(("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6),
        *(("access", *m.span()) for m in ACCESS.finditer(text)),
        *(("hex", *m.span()) for m in HEX.finditer(text)),
    ]


def _within(spans: list[Span], scope: int):
    """A test whether any of the spans lies within ``scope`` characters of a given one."""
    starts, ends = sorted(s[1] for s in spans), sorted(s[2] for s in spans)
    return lambda span: bisect_right(starts, span[2] + scope) > bisect_left(ends, span[1] - scope)


def linked_spans(text: str, base: list[Span], scope: int) -> list[Span]:
    """Weak candidates that complementary parts within the scope confirm."""
    logins = [("login", *m.span()) for m in LOGIN.finditer(text)]
    identifiers = [s for s in base if s[0] == "access"] + logins
    if not identifiers:
        return []
    near_identifier = _within(identifiers, scope)
    found = {(start, end) for _, start, end in base}
    keys = [s for m in KEY.finditer(text) if m.span() not in found and near_identifier(s := ("key", *m.span()))]
    near_secret = _within([s for s in base if s[0] != "access"] + keys, scope)
    urls = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    return [*keys, *filter(near_secret, logins), *(u for u in urls if near_secret(u) and near_identifier(u))]


def scan(text: str | None, scope: int) -> list[Span]:
    """All spans of a text by start, then kind."""
    base = base_spans(text) if text else []
    spans = base + (linked_spans(text, base, scope) if text else [])
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column, scope: int = 300) -> Column:
    """The spans of a text column as array<struct<kind, start, end>>; null texts give an empty array."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scan(t, scope)]
                          for t in texts.array], dtype=object)

    return spans(F.coalesce(text, F.lit("")))


def redact_secrets(text: Column, scope: int = 300, mark: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``mark``; null stays null."""

    def cut(value: str | None) -> str | None:
        kept, at = [], 0
        for _, start, end in scan(value, scope):
            if start >= at:
                kept += [value[at:start], mark]
            at = max(at, end)
        return "".join(kept) + value[at:] if at else value

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t) for t in texts.array], dtype=object)

    return F.when(text.isNotNull(), redacted(F.coalesce(text, F.lit(""))))


def secret_report(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Per document: secrets of each plain kind, a checksum of them, and all spans in one string."""
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("_spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select("doc_id", find_secrets(F.col("text"), scope).alias("_spans")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
