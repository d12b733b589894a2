"""Personal data: rule-based spans, and more from boosted trees over candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers as
they are usually written. Looser generators then propose everything that might be one of
these in another spelling (``name (at) host dot org``, ``555-010-9999``), overlaps
included. Gradient boosted trees judge each candidate by its format and the text around
it, and a threshold calibrated for each kind selects what is redacted as well.

The trees learn from strict finds of a bounded sample of documents (of all documents for
kinds that are rare in it), rewritten in such spellings, against the sample's other candidates and against altered numbers, dates and
amounts in the same places.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents that the trees learn from, about.
SAMPLE_DOCS = 20_000
#: Different strict finds of each kind that are used, at most, and as many other candidates.
KIND_SPANS = 1_000
#: A kind with fewer different strict finds in the sample is learned from those of all documents.
ENOUGH_FINDS = 200
TREES = 100
LEARNING_RATE = 0.2
#: Share of true spans among those that a threshold selects on held-out candidates.
PRECISION = 0.995
#: No threshold is lower, as real texts hold more than the sample shows.
LEAST_CHANCE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_GENERATORS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64}\s?(?:@|\(at\)|\[at\]|\{at\}|\sat\s)\s?[A-Za-z0-9-]{1,63}"
        r"(?:(?:\.|\s?(?:\(dot\)|\[dot\]|\{dot\}|\sdot\s)\s?)[A-Za-z0-9-]{1,63}){1,5}",
        re.IGNORECASE,
    ),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,4}(?:\s?[\[(]?\.[\])]?\s?[0-9]{1,4}){3}(?![0-9]|\.[0-9])"),
    "card": re.compile(r"(?<![\w.])[0-9](?:[ ./ -]{0,3}[0-9]){11,18}(?!\w)"),
    "phone": re.compile(r"(?<![\w.])(?:\+|\(|00)?[0-9](?:[ ()./ -]{0,3}[0-9]){6,14}(?!\w)"),
}
#: What every text has in which the strict patterns or the generators find anything.
_RELEVANT = re.compile(r"[0-9@]|[(\[{\s]at[)\]}\s]", re.IGNORECASE)
_HINTS = {
    "email": re.compile(r"e-?mail|contact|write|reach|correo|courriel", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|amex|credit|karte|carte|tarjeta", re.IGNORECASE),
    "phone": re.compile(r"tel|phone|call|fax|mobil|cell|sms", re.IGNORECASE),
}


def luhn_valid(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the strict patterns find, ascending."""
    found = []
    at = 0
    while (sign := text.find("@", at)) >= 0:
        # the address starts with the run of allowed characters before the sign
        local = sign - at - len(text[at:sign].rstrip(_LOCAL))
        at = sign + 1
        if local and (domain := _DOMAIN.match(text, sign)):
            at = domain.end()
            found.append((sign - local, 0, at))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What the loose generators propose apart from the strict finds; it may overlap."""
    return [
        (m.start(), kind, m.end())
        for kind, name in enumerate(KINDS)
        for m in _GENERATORS[name].finditer(text)
        if not any(start < m.end() and m.start() < end for start, _, end in strict)
    ]


def describe(kind: int, span: str, before: str, after: str) -> list[float]:
    """Format and context of one candidate as numbers."""
    digits = _digits(span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    marks = re.sub(r"\w", "", span)
    parts = re.split(r"[^\w-]+|\bdot\b|\bat\b", span)
    return [
        kind,
        len(span),
        len(digits),
        len(groups),
        groups[0],
        groups[-1],
        max(groups),
        len(set(marks)),
        span.startswith("+"),
        span.startswith("00"),
        "(" in span,
        "/" in span,
        kind == 2 and luhn_valid(digits),
        kind == 1 and all(len(g) <= 3 and int(g) <= 255 for g in re.findall(r"[0-9]+", span)),
        "@" in span or bool(re.search(r"[\[({]at", span, re.IGNORECASE)),
        bool(re.search(r"dot", span, re.IGNORECASE)),
        len(parts[-1]) if parts[-1].isalpha() else 0,
        parts[-1].islower(),
        bool(_HINTS[KINDS[kind]].search(before)),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        bool(re.search(r"[$€£#=%]\s?$", before)),
        bool(re.match(r"\s?[$€£%]", after)),
        bool(re.fullmatch(r"(?:19|20)[0-9]{2}\D.*|.*\D(?:19|20)[0-9]{2}", span)),
    ]


@dataclass
class BoostedTrees:
    """Depth-two regression trees on the logistic loss, each with one split of each half."""

    base: float
    trees: list[tuple]

    @classmethod
    def fit(cls, rows: np.ndarray, truth: np.ndarray) -> BoostedTrees:
        share = float(np.clip(truth.mean(), 1e-3, 1 - 1e-3))
        model = cls(float(np.log(share / (1 - share))), [])
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)))[1:] for column in rows.T]
        score = np.full(len(rows), model.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = truth - p, p * (1 - p)

            def best_split(inside: np.ndarray, g: np.ndarray = gradient, w: np.ndarray = weight) -> tuple[int, float]:
                best = (-1.0, 0, np.inf)
                for f, values in enumerate(cuts):
                    right = (rows[inside, f][:, None] >= values).astype(float)
                    gr, wr = g[inside] @ right, w[inside] @ right
                    gl, wl = g[inside].sum() - gr, w[inside].sum() - wr
                    gains = gr**2 / (wr + 1) + gl**2 / (wl + 1)
                    if len(gains) and gains.max() > best[0]:
                        best = (float(gains.max()), f, float(values[np.argmax(gains)]))
                return best[1:]

            top = best_split(np.ones(len(rows), dtype=bool))
            right = rows[:, top[0]] >= top[1]
            halves = [best_split(~right), best_split(right)]
            leaf = model._leaves(rows, top, halves)
            values = np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1) * LEARNING_RATE
            model.trees.append((top, halves, values))
            score += values[leaf]
        return model

    @staticmethod
    def _leaves(rows: np.ndarray, top: tuple[int, float], halves: list[tuple[int, float]]) -> np.ndarray:
        right = rows[:, top[0]] >= top[1]
        low, high = (rows[:, f] >= cut for f, cut in halves)
        return 2 * right + np.where(right, high, low)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.base)
        for top, halves, values in self.trees:
            score += values[self._leaves(rows, top, halves)]
        return 1 / (1 + np.exp(-score))


def respelled(kind: int, span: str, rng: random.Random) -> str:
    """A strict find in a spelling that the strict patterns miss."""
    if kind == 0:
        at, dot = rng.choice(
            [(" at ", " dot "), (" (at) ", "."), (" (at) ", " dot "), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("@", " dot ")]
        )
        name, host = span.split("@")
        if rng.random() < 0.5:
            # addresses with neither digits nor subdomains are common outside the sample too
            name = re.sub(r"[^A-Za-z]", "", name) or "name"
            host = re.sub(r"[0-9]", "", ".".join(host.split(".")[-2:]))
        return name + at + host.replace(".", dot)
    digits = _digits(span)
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", " . ", "(.)"]))
    if kind == 2:
        return rng.choice([".", "/", " ", " - "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits[:-10]} {a} {b} {c}", f"{a} {b} {c}"])


def harmless(kind: int, span: str, rng: random.Random) -> str:
    """Something in the place of a strict find that looks similar and is no personal data."""
    digits = _digits(span) or "7"

    def number(n: int) -> str:
        return str(rng.randrange(10 ** (n - 1), 10**n))

    if kind == 0:
        name = span.split("@")[0]
        return rng.choice([f"{name} at noon.Then", f"{name} at the.Dot", f"look at {name}.And"])
    if kind == 1:
        return rng.choice([f"{number(1)}.{number(1)}.{number(4)}.{number(3)}", f"{number(3)} . {rng.randrange(256, 999)} . {number(3)} . 4"])
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + rng.randrange(1, 10)) % 10)
        return rng.choice([wrong, ".".join(wrong[k : k + 4] for k in range(0, len(wrong), 4))])
    year, month, day = rng.randrange(1950, 2050), rng.randrange(10, 13), rng.randrange(10, 29)
    return rng.choice(
        [f"{year}-{month}-{day}", f"{day}/{month}/{year}", f"{day}.{month}.{year}", number(8), number(12), f"{number(3)} {number(3)} {number(3)}", f"{year} - {year + 9}"]
    )


@dataclass
class SpanJudge:
    model: BoostedTrees
    thresholds: np.ndarray

    def more_spans(self, text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Candidates above their kind's threshold; of overlapping ones the likeliest."""
        proposed = candidates(text, strict)
        if not proposed:
            return []
        rows = [describe(k, text[a:b], text[max(0, a - 24) : a], text[b : b + 8]) for a, k, b in proposed]
        chances = self.model.probability(np.array(rows, dtype=float))
        chosen: list[tuple[int, int, int]] = []
        for i in np.argsort(-chances, kind="stable"):
            start, kind, end = proposed[i]
            if chances[i] >= self.thresholds[kind] and not any(a < end and start < b for a, _, b in chosen):
                chosen.append((start, kind, end))
        return chosen


def fit_judge(strict: list[tuple], others: list[tuple], seed: int = 5) -> SpanJudge | None:
    """Learn from (kind, span, before, after) of strict finds and of other candidates."""
    if not strict:
        return None
    rng = random.Random(seed)
    rows, truth = [], []
    for kind, span, before, after in strict:
        for _ in range(3):
            hint = rng.choice(["", "", {0: "mail: ", 1: "host ", 2: "card ", 3: "tel. "}[kind]])
            for make, label in ((respelled, 1), (harmless, 0)):
                rows.append(describe(kind, make(kind, span, rng), (before + hint)[-24:] if label else before, after))
                truth.append(label)
    for kind, span, before, after in others:
        rows.append(describe(kind, span, before, after))
        truth.append(0)
    rows, truth = np.array(rows, dtype=float), np.array(truth, dtype=float)
    held = np.array([rng.random() < 0.3 for _ in truth])
    model = BoostedTrees.fit(rows[~held], truth[~held])
    chances, thresholds = model.probability(rows[held]), np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        own = np.flatnonzero(rows[held][:, 0] == kind)
        order = own[np.argsort(-chances[own], kind="stable")]
        precision = np.cumsum(truth[held][order]) / np.arange(1, len(order) + 1)
        if len(fine := np.flatnonzero(precision >= PRECISION)):
            thresholds[kind] = max(LEAST_CHANCE, chances[order[fine[-1]]])
    return SpanJudge(model, thresholds)


def _examples(texts: DataFrame, only: tuple[int, ...] = ()) -> list[Row]:
    """Strict finds and other candidates with their context, or the strict finds of some kinds.

    Copies count once. Each kind has room of its own for both: a hash deals its spans to
    ``KIND_SPANS`` places, and each place keeps one.
    """

    def of(text: str | None) -> list[dict]:
        text = text or ""
        strict = strict_spans(text)
        spans = [(s, True) for s in strict if not only or s[1] in only]
        if not only:
            spans += [(s, False) for s in candidates(text, strict)]
        return [
            {"strict": own, "kind": k, "span": text[a:b], "before": text[max(0, a - 24) : a], "after": text[b : b + 8]}
            for (a, k, b), own in spans
        ]

    @F.pandas_udf("array<struct<strict:boolean,kind:int,span:string,before:string,after:string>>")
    def examples(column: pd.Series) -> pd.Series:
        return column.map(of)

    found = texts.filter(F.col("text").rlike("[0-9@]")).select(F.explode(examples("text")).alias("x")).select("x.*")
    spread = F.xxhash64("span", "before", "after")
    kept = found.groupBy("kind", "strict", F.pmod(spread, F.lit(KIND_SPANS)).alias("place")).agg(
        F.min(F.struct(spread.alias("spread"), "span", "before", "after")).alias("x")
    )
    return sorted(kept.select("kind", "strict", "x.*").collect(), key=lambda r: (r.spread, r.kind, r.strict, r.span, r.before, r.after))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` and ``spans`` of every row: arrays of (start, kind, end).

    Offsets count characters and ``end`` is exclusive; ``spans`` holds the strict finds and
    those the trees add, by start and kind. ``docs`` needs ``doc_id`` and ``text``; further
    columns are ignored, and a null text has no spans.
    """
    texts = docs.select("doc_id", "text")
    total = texts.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_DOCS / max(1, total)))
    learned = _examples(texts.filter(chosen))
    finds = Counter(r.kind for r in learned if r.strict)
    rare = tuple(kind for kind in range(len(KINDS)) if finds[kind] < ENOUGH_FINDS)
    if rare and total > SAMPLE_DOCS:
        learned = [r for r in learned if not (r.strict and r.kind in rare)] + _examples(texts, rare)
    judge = fit_judge(
        [(r.kind, r.span, r.before, r.after) for r in learned if r.strict], [(r.kind, r.span, r.before, r.after) for r in learned if not r.strict]
    )

    def spans_of(text: str | None) -> dict:
        if not text or not _RELEVANT.search(text):
            return {"strict": [], "spans": []}
        strict = strict_spans(text)
        more = judge.more_spans(text, strict) if judge else []
        return {name: [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in found] for name, found in (("strict", strict), ("spans", sorted(strict + more)))}

    span = "array<struct<start:long,kind:string,end:long>>"

    @F.pandas_udf(f"strict {span}, spans {span}")
    def find(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([spans_of(text) for text in column], columns=["strict", "spans"])

    return texts.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
