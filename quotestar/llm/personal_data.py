"""Find personal data by fixed patterns, and further spans by weak supervision.

E-mail and IP addresses, card numbers and international phone numbers follow
fixed patterns. Keys, national phone numbers and names do not, so several
labelers vote on each candidate: its shape (regular expressions), words that
announce or rule it out (gazetteers), and the characters around it (context).
Expectation-maximisation estimates from their agreement how reliable each
labeler is; the resulting probabilities train the classifier that decides.

Votes and features take few values. A candidate is thus summed up by a short
signature, and only counts of signatures leave the cluster.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import stored

FIXED_KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CANDIDATES = {
    "key": re.compile(r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{20,}+"),
    "local_phone": re.compile(r"(?<![0-9+])(?<!\+[0-9] )(?<!\+[0-9]{2} )\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])"),
    "person": re.compile(r"(?<!\w)[A-Z][a-z]{2,15} [A-Z][a-z]{2,20}(?!\w)"),
}
SHAPES = {
    "key": re.compile(r"(?:[0-9a-f]{32,}|(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])[0-9A-Za-z_-]{20,128})"),
    "local_phone": re.compile(r"\([2-9][0-9]{2}\) [0-9]{3}-[0-9]{4}|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}"),
    "person": re.compile(r"[A-Z][a-z]+ [A-Z][a-z]+"),
}
# Words before a span that announce it, words that rule it out, and common given names.
ANNOUNCE = {
    "key": {"token", "key", "secret", "password", "passwd", "pwd", "apikey", "api_key", "bearer", "credential"},
    "local_phone": {"phone", "tel", "telephone", "telefon", "mobile", "cell", "call", "fax", "contact"},
    "person": {"mr", "mrs", "ms", "dr", "prof", "name", "contact", "signed", "dear", "regards"},
}
RULE_OUT = {"isbn", "issn", "sha1", "sha256", "md5", "checksum", "commit", "revision", "version", "order", "invoice"}
GIVEN_NAMES = {
    "Alice", "Andrew", "Anna", "Anthony", "Barbara", "Carlos", "Charles", "Christopher", "Daniel", "David", "Elizabeth",
    "Emily", "Emma", "Francisco", "Hannah", "James", "Jennifer", "Jessica", "John", "Joseph", "Juan", "Julia", "Karen",
    "Laura", "Linda", "Lisa", "Manuel", "Maria", "Mark", "Mary", "Matthew", "Michael", "Nancy", "Patricia", "Paul",
    "Peter", "Richard", "Robert", "Sandra", "Sarah", "Stefan", "Steven", "Susan", "Thomas", "William", "Wolfgang",
}
_WORDS = re.compile(r"\w+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return doubled % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns in ``text``, in order."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) <= 37 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(a, b, FIXED_KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def signature(text: str, start: int, end: int, kind: str) -> str:
    """The kind, the votes of all labelers (+ for, - against, 0 for none) and the features of a candidate."""
    span, before = text[start:end], text[max(0, start - 40):start]
    words = [w.lower() for w in _WORDS.findall(before)[-3:]]
    known = kind == "person" and span.split()[0] in GIVEN_NAMES
    votes = [
        "+" if SHAPES[kind].fullmatch(span) else "-",
        "+" if known or ANNOUNCE[kind] & set(words) else "-" if RULE_OUT & set(words) or kind == "person" else "0",
        "+" if re.search(r"[=:]\s?[\"']?$|\b(?:Mr|Mrs|Ms|Dr)\.? $", before) else "0" if before[-1:] in "\"'(" else "-",
        "0" if kind == "person" else "+" if len(set(span)) >= 6 else "-",
    ]
    band = min(len(span) // 16, 4)
    digits = 4 * sum(map(str.isdigit, span)) // len(span)
    return f"{kind}|{''.join(votes)}|{band}|{digits}"


def _all_spans(text: str) -> list[dict]:
    fixed = fixed_spans(text)
    starts, ends = [a for a, _, _ in fixed], list(accumulate((b for _, b, _ in fixed), max))

    def overlaps(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)  # fixed spans that start before the end
        return earlier > 0 and ends[earlier - 1] > start

    spans = [{"kind": k, "start": a, "end": b, "signature": None} for a, b, k in fixed]
    for kind, pattern in CANDIDATES.items():
        spans += [{"kind": kind, "start": m.start(), "end": m.end(), "signature": signature(text, *m.span(), kind)}
                  for m in pattern.finditer(text) if not overlaps(*m.span())]
    return sorted(spans, key=lambda s: s["start"])


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern marks a true span, and how often each labeler votes so for either truth.

    ``votes`` holds -1, 0 or 1 per pattern and labeler, ``counts`` how often a
    pattern occurs. Starts from the majority and alternates between estimating
    truths and labelers.
    """
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    table = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        logs = []
        for side, share in enumerate((1 - truth, truth)):
            weight = share * counts
            for v in (-1, 0, 1):
                table[side, :, v + 1] = ((votes == v) * weight[:, None]).sum(axis=0) + 1
            table[side] /= table[side].sum(axis=1, keepdims=True)
            chosen = np.take_along_axis(table[side].T, votes + 1, axis=0)
            logs.append(np.log(chosen).sum(axis=1) + np.log(weight.sum() + 1))
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return truth, table


def train_classifier(counts: dict[str, int]) -> dict[str, float]:
    """Probability of a true span for every signature of ``counts``, by regression on its features."""
    names = sorted(counts)
    if not names:
        return {}
    weight = np.array([counts[n] for n in names], float)
    parts = [n.split("|") for n in names]
    votes = np.array([["-0+".index(v) - 1 for v in p[1]] for p in parts])
    truth = np.empty(len(names))
    for kind in CANDIDATES:
        own = np.array([p[0] == kind for p in parts])
        if own.any():
            truth[own] = reliabilities(votes[own], weight[own])[0]
    features = [{p[0], *(f"{p[0]}{i}{v}" for i, v in enumerate(p[1])), f"{p[0]}band{p[2]}", f"{p[0]}digits{p[3]}"}
                for p in parts]
    columns = sorted(set().union(*features))
    x = np.array([[c in f for c in columns] for f in features], float)
    w = np.zeros(len(columns))
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (truth - p)) - w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(columns))
        w += np.linalg.solve(bend, slope)
    return dict(zip(names, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs`` (doc_id, text).

    ``spans`` is an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive), ``fixed`` (found by a fixed pattern) and ``score``, ordered by start
    and then kind. Kinds may overlap. A missing text is empty, rows repeated whole
    give repeated results, and further columns are ignored.
    """
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("signature", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_all_spans(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, found)], ["doc_id", "spans"])

    spans = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start int, end int, signature string>>"), "spans")
    counted = (spans.select(F.explode("spans.signature").alias("signature")).where("signature is not null")
               .groupBy("signature").agg(F.count(F.lit(1)).alias("n")))
    chances = train_classifier({r["signature"]: r["n"] for r in counted.collect()})
    accepted = {name: p for name, p in chances.items() if p >= 0.5}
    table = (F.create_map(*[F.lit(x) for pair in accepted.items() for x in pair]) if accepted
             else F.lit(None).cast("map<string,double>"))
    scored = F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["signature"].isNull().alias("fixed"),
        F.when(s["signature"].isNull(), 1.0).otherwise(table[s["signature"]]).alias("score")))
    return spans.select("doc_id", F.filter(scored, lambda s: s["score"].isNotNull()).alias("spans"))
