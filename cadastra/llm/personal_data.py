"""Find personal data: exact patterns, and a classifier trained by weak supervision for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
form are found by pattern.  Looser candidates, such as numbers without a
country code, card numbers next to other numbers or addresses written
``name (at) host (dot) com``, are judged by
labelers of three sorts (patterns, gazetteers, words before the span), each of
which may vote for, against, or not at all.  Expectation-maximisation over all
candidates of the corpus estimates how reliable each labeler is, and its
posteriors train the logistic classifier that decides.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end, kind

# Least probability at which a loose candidate counts as personal data.
CERTAIN = 0.9
ROUNDS = 100

NAME = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it; the patterns take all digits that follow.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HAS_DIGIT = re.compile(r"[0-9]").search
# Every form, usual or loose, has one of these; texts without them need not leave the JVM.
MAY_HOLD = r"[0-9@]|at[)\]]"

LOOSE_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])(?:\+[0-9]{1,3}[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])")
# Numbers as dialled inside Europe: 030 1234567, 06 12 34 56 78, 020 7946 0958 and, without a leading 0, 612 34 56 78.
NATIONAL = re.compile(
    r"(?<![0-9A-Za-z+.-])(?:\(?0[1-9][0-9]{0,3}\)?(?:(?: ?/ ?|[ -])[0-9]{5,8}|(?: ?/ ?| )[0-9]{3,4} [0-9]{3,4}"
    r"|(?: ?/ ?|[ .-])[0-9]{2,3}([ .-])[0-9]{2}(?:\1[0-9]{2})?\1[0-9]{2,3})"
    r"|[6-9][0-9]{1,2}([ .-])[0-9]{2,3}\2[0-9]{2}\2[0-9]{2})(?![0-9A-Za-z]|[.-][0-9])")
LOOSE_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,8}")
GROUPED = re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|([0-9]{3})([-. ])[0-9]{3}\2[0-9]{4}")
DATE = re.compile(r"[0-9]{4}[ .-][0-9]{2}[ .-][0-9]{2,4}|[0-9]{2}[ .-][0-9]{2}[ .-][0-9]{4}")
DIGITS = re.compile(r"[0-9]+")
CARD_GROUPS = re.compile(r"[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|[0-9]{6}\1[0-9]{4,5})")

# Gazetteers: endings of host names, first digits of card issuers, and area codes that are never given out.
HOST_ENDINGS = frozenset("com org net edu gov info biz de fr es uk it nl br pt eu ch at be us ca mx ar io".split())
ISSUER = re.compile(r"[46]|5[0-8]|2[2-7]|3[04-9]")
UNUSED_AREA = re.compile(r"\(?(?:0|1|.11)")
# Words before a span that speak for it, or for some other number.
FOR = {
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|anruf|handy|téléphone|appelez|teléfono|llame|móvil)\W*\Z"),
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|address|kontakt|schreiben|adresse|courriel|correo|contacto)\W*(?:\w+\W+)?\Z"),
    "card": re.compile(r"(?i)(?:card|visa|mastercard|amex|karte|kartennummer|\bcarte|tarjeta)s?\W*(?:\w+\W+)?\Z"),
}
AGAINST = re.compile(r"(?i)\b(?:isbn|issn|order|invoice|version|page|pages|no|nr|id|date|datum|seite|pedido|factura|facture|commande)\W*\Z")
BEFORE = 40


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From one at-sign to the next, so that the time grows with the text's length only."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(NAME))
        free = at + 1
        if start < at and (host := HOST.match(text, at + 1)):
            yield start, host.end(), "email"
            free = host.end()
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by start and then kind; matches of one kind do not overlap."""
    spans = list(_emails(text))
    if HAS_DIGIT(text):
        for m in IP.finditer(text):
            if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m.groups()):
                spans.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
                spans.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _cards_within(text: str, start: int, end: int) -> Iterator[Span]:
    """Groups of digits in a row that make up a card number, where other numbers stand next to it."""
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    for i, (first, _) in enumerate(groups):
        digits = ""
        for left, right in groups[i : i + 19]:
            if len(digits) + right - left > 19:
                break
            digits += text[left:right]
            if len(digits) >= 14 and _luhn(digits):
                yield first, right, "card"


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates that the usual forms miss; they may overlap each other.

    None overlaps a span in ``taken``, except that it may hold one and go on
    after it: the first four pairs of 06.12.34.56.78 also read as an IP address.
    """
    found = []
    if HAS_DIGIT(text):
        found += {(*m.span(), "phone") for form in (LOOSE_PHONE, NATIONAL) for m in form.finditer(text)}
        for m in CARD.finditer(text):
            if m.end() - m.start() > 14 and (*m.span(), "card") not in taken:
                found += _cards_within(text, *m.span())
    if "at)" in text or "at]" in text:
        found += [(*m.span(), "email") for m in LOOSE_EMAIL.finditer(text)]
    return [s for s in found if not any(s[0] < t[1] and t[0] < s[1] and not s[0] <= t[0] < t[1] < s[1] for t in taken)]


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What each labeler says of a candidate: 1 for personal data, -1 against, 0 nothing."""
    start, end, kind = span
    value, before = text[start:end], text[max(0, start - BEFORE) : start]
    context = 1 if FOR[kind].search(before) else -1 if AGAINST.search(before) else 0
    if kind == "email":
        ending = re.split(r"[^A-Za-z0-9]+", value.lower())[-1]
        return (1 if "@" in value or "dot" in value else 0, 1 if ending in HOST_ENDINGS else -1, context)
    if kind == "card":
        # An unbroken number is in usual form whoever issued it; groups may also be parts of two numbers.
        return 1 if CARD_GROUPS.fullmatch(value) else -1, 1 if value.isdigit() or ISSUER.match(value) else -1, context
    national = re.sub(r"^\+[0-9]{1,2}[ .-]?", "", value)
    long = sum(map(str.isdigit, national)) >= 9
    dialled = long and NATIONAL.fullmatch(value)
    pattern = 1 if dialled or GROUPED.fullmatch(national) else -1 if not long or DATE.fullmatch(value) else 0
    area = 1 if dialled or long and not UNUSED_AREA.match(national) else -1
    return pattern, area, context


def estimate(known: dict[tuple[int, ...], int], loose: dict[tuple[int, ...], int], labelers: int = 3) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal data, for every possible vote, by expectation-maximisation.

    ``known`` counts the votes on spans in usual form, which are personal data
    for sure, ``loose`` those on the other candidates.  For these the first
    guess is the majority, and neither answer is favoured beforehand.  Each labeler starts with
    two votes in which it was right and half a vote in which it was wrong, so
    labelers that the corpus says nothing about are trusted a little.
    """
    every = list(product((-1, 0, 1), repeat=labelers))
    cast = np.array(every) + 1
    sure, weight = (np.array([counts.get(v, 0) for v in every], float) for counts in (known, loose))
    start = np.array([[2, 0, 0.5], [0.5, 0, 2]])[:, None]
    truth = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))
    for _ in range(ROUNDS):
        given = start + np.stack([[np.bincount(column, side, 3) for column in cast.T] for side in ((1 - truth) * weight, truth * weight + sure)])
        given /= given[:, :, [0, 2]].sum(axis=2, keepdims=True)
        given[:, :, 1] = 1  # a labeler that does not vote says nothing
        against, speaking = np.log(given[:, np.arange(labelers), cast]).sum(axis=2)
        truth = 1 / (1 + np.exp(against - speaking))
    return dict(zip(every, truth.tolist(), strict=True))


def features(cast: tuple[int, ...]) -> np.ndarray:
    """What the classifier sees of a candidate: which labelers speak for it, which against, and a constant."""
    v = np.array(cast)
    return np.concatenate((v > 0, v < 0, [True])).astype(float)


def train(counts: dict[tuple[str, bool], dict[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """A logistic classifier for each kind, fitted to the probabilities of its candidates by Newton's method."""
    models = {}
    for kind in FOR:
        known, loose = counts.get((kind, True), {}), counts.get((kind, False), {})
        posterior = estimate(known, loose)
        x, truth = np.stack([features(v) for v in posterior]), np.array([*posterior.values()])
        weight = np.array([known.get(v, 0) + loose.get(v, 0) + 10.0 for v in posterior])
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ w))
            slope = x.T @ (weight * (truth - p)) - 0.1 * w
            w = w + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), slope)
        models[kind] = w
    return models


def learn(documents: DataFrame) -> dict[str, np.ndarray]:
    """Train on the candidates of all texts.  Only counts of vote patterns, 54 a kind at most, reach the driver."""
    schema = pa.schema([("cast", pa.list_(pa.struct([("kind", pa.string()), ("known", pa.bool_()), ("votes", pa.list_(pa.int32()))])))])

    def row(text: str | None) -> tuple:
        text = text or ""
        exact = exact_spans(text)
        both = [(s, True) for s in exact if s[2] in FOR] + [(s, False) for s in loose_spans(text, exact)]
        return ([{"kind": s[2], "known": known, "votes": votes(text, s)} for s, known in both],)

    cast = map_rows(documents.select("text").where(F.col("text").rlike(MAY_HOLD)), lambda: row, schema).select(F.explode("cast").alias("c"))
    counts: dict[tuple[str, bool], dict] = {}
    for kind, known, pattern, n in cast.groupBy("c.kind", "c.known", "c.votes").count().collect():
        counts.setdefault((kind, known), {})[tuple(pattern)] = n
    return train(counts)


def find(text: str, models: dict[str, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """The spans in usual form, and all spans with those that the classifier adds.

    An added span that begins and ends inside longer ones is left out.  Other
    readings that share digits all stay, so that no part is left unmasked.
    """
    exact = exact_spans(text)
    sure = [s for s in loose_spans(text, exact) if 1 / (1 + np.exp(-features(votes(text, s)) @ models[s[2]])) >= CERTAIN]
    added = [s for s in sure if not all(any(o[1] - o[0] > s[1] - s[0] and o[0] <= at < o[1] for o in sure) for at in (s[0], s[1] - 1))]
    return exact, sorted(exact + added, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first names all."""
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def mask_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data masked in ``text``; NULL texts stay NULL, other columns stay as they are.

    Only texts that may hold personal data are sent to Python, and only those
    that change come back, so that a task holds little beside its rows.
    """
    models = learn(documents)

    def changed(text: str | None) -> str | None:
        spans = find(text, models)[1] if text else []
        return mask(text, spans) if spans else None

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array((changed(text.as_py()) for text in texts), pa.string())

    text = F.col("text")
    return documents.withColumn("text", F.coalesce(masked(F.when(text.rlike(MAY_HOLD), text)), text))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_in_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of spans of each kind in usual form, their digest, and all spans.

    Positions count code points, the end is exclusive.  NULL and empty texts
    have no spans; rows with equal ids or texts get a row each; other columns
    are ignored.
    """
    models = learn(documents)
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])

    def row(doc_id: int, text: str | None) -> tuple:
        exact, spans = find(text or "", models)
        counts = [sum(s[2] == kind for s in exact) for kind in KINDS]
        return doc_id, *counts, hashlib.sha256(written(exact).encode()).hexdigest(), written(spans)

    return map_rows(documents.select("doc_id", "text"), lambda: row, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return find_in_documents(spark.read.parquet(f"{folder}/documents.parquet"))
