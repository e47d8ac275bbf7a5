"""Personal data in texts: strict patterns, and further spans by weak supervision.

Email addresses, IP addresses, card and phone numbers that keep to strict rules always count.
Other candidates (numbers that fail a rule, long keys) are judged by labelers that each look at
one thing: the rule, a gazetteer of words that announce such data, the signs around the span,
and its mix of characters. No labels are needed: expectation-maximisation estimates from how
the labelers agree over the whole corpus how reliable each is, and its probabilities train a
final logistic classifier of spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfmart.session import materialize_table

#: Kinds whose strict rule alone decides, in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Patterns by kind. ``++`` never gives characters back, and a match starts only at the beginning
#: of a run of its characters or right after the last match, so time is linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
}
#: Characters before a span that the labelers see.
CONTEXT = 32
#: Words that announce personal data of a kind.
GAZETTEER = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|client|login",
    "card": "card|visa|mastercard|amex|account|konto|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax",
    "secret": "token|secret|password|passwd|api.?key|access.?key|private.?key|bearer|credential",
}
#: Probability from which a span that keeps no strict rule counts.
THRESHOLD = 0.7
LABELERS = ("rule", "word", "sign", "mix")


def _gaps(text: Column, kind: str) -> Column:
    return F.split(text, PATTERNS[kind], -1)


def _values(text: Column, kind: str) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))


def _likely(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match passes."""
    if kind in ("email", "phone"):
        return F.contains(text, F.lit("@" if kind == "email" else "+"))
    return text.rlike("[0-9]" if kind != "secret" else "[A-Za-z0-9_+/=-]{20}")


def _keeps_rule(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(value, r"\.")
        small = F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
        return small
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _votes(kind: str, value: Column, before: Column) -> list[Column]:
    """1 for personal data, -1 against, 0 for no opinion, by labeler."""
    opinion = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0).cast("int")
    rule = _keeps_rule(kind, value)
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    share = letters / F.length(value)
    return [
        opinion(rule, ~rule),
        opinion(F.lower(before).rlike(GAZETTEER[kind]), F.lit(False)),
        opinion(before.rlike("[=:][\\x20\"']*$"), before.rlike("[A-Za-z0-9,;.)]\\x20$")),
        opinion(share.between(0.1, 0.8), share > 0.95),
    ]


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every match of every pattern: doc_id, doc_row, kind, start, end, base and the votes.

    Positions are code points, ends exclusive. A document without a match has one row whose
    kind is null. Null texts are empty; rows that share an id are told apart by doc_row.
    """
    text = F.col("text")
    found = []
    for number, kind in enumerate(PATTERNS):
        gaps, values = _gaps(text, kind), _values(text, kind)
        matches = F.transform(
            F.arrays_zip(gaps.alias("gap"), values.alias("value")),
            lambda m: F.struct(
                F.lit(number).alias("order"),
                F.length(m["gap"]).alias("gap"),
                F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
                m["value"].alias("value"),
            ),
        )
        found.append(F.when(_likely(text, kind), F.filter(matches, lambda m: m["value"].isNotNull())))
    none = F.array().cast("array<struct<order: int, gap: int, before: string, value: string>>")
    every = F.concat(*[F.coalesce(matches, none) for matches in found])
    rows = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("doc_row"), F.coalesce("text", F.lit("")).alias("text")
    ).select("doc_id", "doc_row", F.posexplode_outer(every).alias("at", "match"))
    rows = rows.select("doc_id", "doc_row", "at", "match.*")
    so_far = Window.partitionBy("doc_id", "doc_row", "order").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    kinds = list(PATTERNS)
    votes = [
        F.coalesce(
            *[F.when(F.col("order") == n, _votes(k, F.col("value"), F.col("before"))[i]) for n, k in enumerate(kinds)]
        ).alias(labeler)
        for i, labeler in enumerate(LABELERS)
    ]
    return rows.select(
        "doc_id",
        "doc_row",
        F.get(F.array(*map(F.lit, kinds)), "order").alias("kind"),
        "order",
        "start",
        "end",
        *votes,
    ).withColumn("base", F.col("kind").isin(*BASE_KINDS) & (F.col("rule") == 1))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of each (kind, labeler, vote), a bias by kind."""

    bias: dict[str, float]
    weights: dict[tuple[str, str], dict[int, float]]

    def probability(self) -> Column:
        """Chance that the span with columns ``kind`` and the votes is personal data."""
        z = F.lit(-9.0)
        for kind, bias in self.bias.items():
            total = F.lit(bias)
            for labeler in LABELERS:
                weights = self.weights[kind, labeler]
                total = total + F.when(F.col(labeler) == 1, weights[1]).when(
                    F.col(labeler) == -1, weights[-1]
                ).otherwise(weights[0])
            z = F.when(F.col("kind") == kind, total).otherwise(z)
        return 1 / (1 + F.exp(-z))


def _estimate(patterns: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation: the chance of each vote pattern to be personal data.

    Votes are taken as independent given the truth, and labelers without an opinion do not
    count, nor does how common a kind is. A labeler starts as right four times in five, with the
    weight of ten made-up votes, and is never taken as worse than chance.
    """
    says_yes = {True: [0.8] * len(LABELERS), False: [0.2] * len(LABELERS)}
    belief = {}
    for _ in range(rounds):
        for pattern in patterns:
            odds = {}
            for truth, chances in says_yes.items():
                votes = [c if vote == 1 else 1 - c for c, vote in zip(chances, pattern) if vote]
                odds[truth] = math.prod(votes)
            belief[pattern] = odds[True] / (odds[True] + odds[False])
        for i in range(len(LABELERS)):
            for truth, start in ((True, 0.8), (False, 0.2)):
                weight = {p: n * (belief[p] if truth else 1 - belief[p]) for p, n in patterns.items() if p[i]}
                yes = sum(w for p, w in weight.items() if p[i] == 1)
                share = (yes + 10 * start) / (sum(weight.values()) + 10)
                says_yes[truth][i] = max(share, 0.5) if truth else min(share, 0.5)
    return belief


def train(candidates: DataFrame, steps: int = 300) -> SpanClassifier:
    """Learn from the votes on all candidates.

    Only how often each pattern of votes occurs is gathered: at most 3^4 rows for each kind.
    """
    rows = candidates.where("kind is not null").groupBy("kind", *LABELERS).count().collect()
    bias: dict[str, float] = {}
    weights: dict[tuple[str, str], dict[int, float]] = {}
    for kind in PATTERNS:
        patterns = {tuple(row[name] for name in LABELERS): row["count"] for row in rows if row.kind == kind}
        if not patterns:
            continue
        belief = _estimate(patterns)
        own = [{1: 0.0, 0: 0.0, -1: 0.0} for _ in LABELERS]
        at = 0.0
        for _ in range(steps):
            slope, slopes = 0.0, [{1: 0.0, 0: 0.0, -1: 0.0} for _ in LABELERS]
            for pattern in patterns:
                z = at + sum(own[i][v] for i, v in enumerate(pattern))
                error = 1 / len(patterns) * (belief[pattern] - 1 / (1 + math.exp(-z)))
                slope += error
                for i, vote in enumerate(pattern):
                    slopes[i][vote] += error
            at += slope
            for i in range(len(LABELERS)):
                for vote in own[i]:
                    own[i][vote] += slopes[i][vote] - 1e-4 * own[i][vote]
        bias[kind] = at
        weights |= {(kind, name): own[i] for i, name in enumerate(LABELERS)}
    return SpanClassifier(bias, weights)


def _counts(base: Column, probability: Column, rule: Column, word: Column, threshold: float) -> Column:
    """Base spans count. Others need the probability and, where they break the rule, a telling word."""
    return base | ((probability >= threshold) & ((rule == 1) | (word == 1)))


def find_personal_data(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Spans of personal data: the candidates that are base spans or reach ``threshold``.

    Candidates are written once to the shared checkpoint folder, since training and judging both
    read them. A document without a span has one row whose kind is null.
    """
    candidates = materialize_table(find_candidates(documents))
    probability = train(candidates).probability()
    personal = _counts(F.col("base"), probability, F.col("rule"), F.col("word"), threshold)
    kept = [F.when(personal, F.col(name)).alias(name) for name in ("kind", "order", "start", "end", "base")]
    return candidates.select("doc_id", "doc_row", *kept)


def mask(documents: DataFrame, classifier: SpanClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with each span in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after the other, so where spans overlap the first kind counts. A null
    text stays null, and all other columns are unchanged.
    """
    text = F.col("text")
    for kind in PATTERNS:

        def replaced(m: Column) -> Column:
            value, before = m["value"], F.right(m["gap"], F.lit(CONTEXT))
            votes = _votes(kind, value, before)
            personal = _keeps_rule(kind, value) if kind in BASE_KINDS else F.lit(False)
            if kind in classifier.bias:
                z = F.lit(classifier.bias[kind])
                for labeler, vote in zip(LABELERS, votes):
                    weights = classifier.weights[kind, labeler]
                    z = z + F.when(vote == 1, weights[1]).when(vote == -1, weights[-1]).otherwise(weights[0])
                personal = _counts(personal, 1 / (1 + F.exp(-z)), votes[0], votes[1], threshold)
            shown = F.when(personal, F.lit(f"[{kind.upper()}]")).otherwise(value)
            return F.concat(m["gap"], F.when(value.isNull(), "").otherwise(shown))  # text after the last match

        zipped = F.arrays_zip(_gaps(text, kind).alias("gap"), _values(text, kind).alias("value"))
        masked = F.when(_likely(text, kind), F.array_join(F.transform(zipped, replaced), "")).otherwise(text)
        # A column of its own for each step: one nested expression would repeat the earlier ones.
        documents = documents.withColumn("text", masked)
    return documents
