"""Personal data in texts, found by patterns and by labelers that vote.

Emails, IP addresses, card and phone numbers follow strict patterns and are always reported.
Looser candidates (account numbers that fail the card checksum, secrets given to a name,
phone numbers without a country code) are judged by weak labelers: their format, a gazetteer
of words before them, their surroundings and their mix of characters.  No labeler is right
every time; expectation-maximisation estimates from their agreement how reliable each is, and
a logistic span classifier is trained on the labels that follow.

Everything that touches texts is built from DataFrame functions.  The labelers' votes are
counted in Spark, and only the table of distinct vote patterns, a few hundred rows at most,
is used to fit the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, stored

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("account", "secret", "local_phone")
KINDS = BASE_KINDS + ADDED_KINDS
LOCAL = "A-Za-z0-9._%+-"
# The possessive ++ and the checks of the character before change no match: they spare repeated
# attempts inside long runs of digits or letters.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"""(?i)\b(?:token|api[_-]?key|secret|passw(?:or)?d|pwd)\s{0,3}[=:]\s{0,3}["']?[^\s"',;]{8,}""",
    "local_phone": r"\((?<![+0-9(]\(|[0-9]\x20\()[0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}(?![0-9])",
}
# Most texts hold none of these.  A text is searched for a kind only if it has what every match has:
# one of these characters or, for IP addresses and cards, dotted numbers or twelve digits.
MARKS = {"email": "@", "phone": "+", "secret": "=:", "local_phone": "("}
NUMBERS = r"[0-9](?:(?:[\x20-]?[0-9]){11}|[0-9]*+\.[0-9]++\.[0-9])"
PERSONAL_CUES = "account|konto|cuenta|compte|card|carte|karte|tarjeta|phone|tel|call|mail|contact|address|password|token|key|secret"
OTHER_CUES = "version|page|isbn|order|figure|licen[cs]e|chapter|total|serial"
LABELERS = ("format", "words_before", "surroundings", "characters")
# Arrays are built in blocks of so many elements: each step copies the array, which must stay short.
BLOCK = 256
SPAN = "struct<start:int,rank:int,end:int,found:string,before:string,after:string>"


def running_sum(values: str, places: str) -> str:
    """The sum of the first ``places`` elements of an array."""
    return f"aggregate(slice({values}, 1, {places}), 0, (sum, x) -> sum + x)"


def pattern_spans(kind: str) -> Column:
    """Spans of all matches of a pattern, from the matches ``<kind>_found`` and the texts between
    them, ``<kind>_gaps``: positions in code points, and what stands before and after."""
    found, gaps, gap = f"{kind}_found", f"{kind}_gaps", f"get({kind}_gaps, a.place)"
    blocks = f"sequence(0, (size({found}) - 1) div {BLOCK})"
    lengths = f"""transform({blocks}, b -> char_length(array_join(slice({found}, cast(b * {BLOCK} + 1 as int), {BLOCK}), ''))
                                           + char_length(array_join(slice({gaps}, cast(b * {BLOCK} + 1 as int), {BLOCK}), '')))"""
    starts = f"transform(array({lengths}), sizes -> transform({blocks}, b -> {running_sum('sizes', 'cast(b as int)')}))[0]"
    return F.expr(f"""
        if(size({found}) = 0, cast(array() as array<{SPAN}>), flatten(transform({starts}, (start, b) -> aggregate(
            slice({found}, b * {BLOCK} + 1, {BLOCK}),
            named_struct('place', b * {BLOCK}, 'upto', start, 'spans', cast(array() as array<{SPAN}>)),
            (a, x) -> named_struct('place', a.place + 1, 'upto', a.upto + char_length({gap}) + char_length(x),
                'spans', array_append(a.spans, named_struct(
                    'start', a.upto + char_length({gap}), 'rank', {KINDS.index(kind)},
                    'end', a.upto + char_length({gap}) + char_length(x), 'found', x,
                    'before', right({gap}, 24), 'after', left(get({kind}_gaps, a.place + 1), 1)))),
            a -> a.spans))))""")


def digits(span: Column) -> Column:
    return F.regexp_replace(span["found"], "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the check digit of a payment card."""
    each = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(F.filter(each, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x) % 10 == 0


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``loose``: arrays of confirmed spans and of candidates."""
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = {k: reduce(or_, [text.contains(mark) for mark in marks]) for k, marks in MARKS.items()}
    found = docs.withColumn("has_numbers", text.rlike(NUMBERS)).withColumns({
        f"{k}_found": F.when(marked.get(k, F.col("has_numbers")), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(F.array().cast("array<string>"))
        for k, p in PATTERNS.items()})
    raw = found.withColumns({f"{k}_gaps": F.when(F.size(f"{k}_found") > 0, F.split(text, p, -1)) for k, p in PATTERNS.items()})
    spans = raw.withColumns({f"{k}_spans": pattern_spans(k) for k in PATTERNS})
    long_numbers = F.filter("card_spans", lambda s: F.char_length(digits(s)).between(12, 19))
    base = F.concat(
        "email_spans",
        F.filter("ip_spans", lambda s: F.forall(F.split(s["found"], r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
        F.filter(long_numbers, lambda s: passes_luhn(digits(s))),
        F.filter("phone_spans", lambda s: F.char_length(digits(s)).between(9, 15)))
    accounts = F.transform(F.filter(long_numbers, lambda s: ~passes_luhn(digits(s))),
                           lambda s: s.withField("rank", F.lit(KINDS.index("account"))))
    return spans.select(*docs.columns, base.alias("base"), F.concat(accounts, "secret_spans", "local_phone_spans").alias("loose"))


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, 0 against it, -1 for no opinion."""
    kind, found = span["rank"], span["found"]
    value = F.regexp_extract(found, r"""[=:]\s*["']?(.*)$""", 1)
    secret = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.char_length(value) >= 16)
    distinct = F.size(F.array_distinct(F.split(F.when(kind == KINDS.index("secret"), value).otherwise(digits(span)), "")))
    before = F.lower(span["before"])
    return {
        "format": F.when(kind == KINDS.index("secret"), secret.cast("int"))
                   .when(kind == KINDS.index("account"), F.when(F.char_length(digits(span)).isin(15, 16), 1).otherwise(0))
                   .otherwise(1),
        "words_before": F.when(before.rlike(rf"\b(?:{PERSONAL_CUES})\b"), 1).when(before.rlike(rf"\b(?:{OTHER_CUES})\b"), 0).otherwise(-1),
        "surroundings": ((span["before"].rlike(r"""(?:^|[\s"'(:;,|])$""")) & ~F.coalesce(span["after"], F.lit("")).rlike(r"[\p{L}\p{N}_]")).cast("int"),
        "characters": F.when(distinct >= 6, 1).when(distinct <= 3, 0).otherwise(-1),
    }


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier: ``bias``, one per kind, and one per labeler and vote."""

    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.weights["bias"])
        for rank, kind in enumerate(KINDS):
            score = score + F.when(span["rank"] == rank, self.weights.get(kind, 0.0)).otherwise(0.0)
        for name, vote in votes(span).items():
            score = score + F.when(vote == 1, self.weights.get(f"{name}=1", 0.0)).when(
                vote == 0, self.weights.get(f"{name}=0", 0.0)).otherwise(0.0)
        return score >= 0


def estimate_labels(patterns: list[dict], rounds: int = 50) -> list[float]:
    """Probability of personal data for each vote pattern (``n``, ``rank``, a vote per labeler).

    Expectation-maximisation over labelers that err independently of each other.  It starts from
    the share of positive votes, and every count starts at one, so nothing becomes certain.
    """
    cast = [[p[name] for name in LABELERS if p[name] >= 0] for p in patterns]
    label = [(1 + sum(v)) / (2 + len(v)) for v in cast]
    for _ in range(rounds):
        share = {r: (1 + sum(p["n"] * y for p, y in zip(patterns, label) if p["rank"] == r))
                 / (2 + sum(p["n"] for p in patterns if p["rank"] == r)) for r in {p["rank"] for p in patterns}}
        hit = {}
        for name in LABELERS:
            voted = [(p["n"], p[name], y) for p, y in zip(patterns, label) if p[name] >= 0]
            hit[name] = ((1 + sum(n * y * v for n, v, y in voted)) / (2 + sum(n * y for n, _, y in voted)),
                         (1 + sum(n * (1 - y) * v for n, v, y in voted)) / (2 + sum(n * (1 - y) for n, _, y in voted)))
        label = []
        for p in patterns:
            odds = log(share[p["rank"]] / (1 - share[p["rank"]]))
            for name in LABELERS:
                if p[name] >= 0:
                    yes, no = hit[name]
                    odds += log(yes / no) if p[name] else log((1 - yes) / (1 - no))
            label.append(1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
    return label


def train_classifier(patterns: list[dict], label: list[float], steps: int = 400) -> SpanModel:
    """Logistic regression on the estimated labels, by gradient descent with a small penalty."""
    features = [["bias", KINDS[p["rank"]], *(f"{name}={p[name]}" for name in LABELERS if p[name] >= 0)] for p in patterns]
    weights = dict.fromkeys(["bias", *(f for fs in features for f in fs)], 0.0)
    total = sum(p["n"] for p in patterns) or 1
    for _ in range(steps):
        slope = {f: 1e-4 * w for f, w in weights.items()}
        for p, fs, y in zip(patterns, features, label):
            error = 1 / (1 + exp(-sum(weights[f] for f in fs))) - y
            for f in fs:
                slope[f] += error * p["n"] / total
        weights = {f: w - slope[f] for f, w in weights.items()}
    return SpanModel(weights)


def fit_span_model(spans: DataFrame) -> SpanModel:
    """Fit the classifier to all spans of a corpus (``base`` and ``loose`` arrays)."""
    each = spans.select(F.explode(F.concat("base", "loose")).alias("span"))
    counted = (each.select(F.col("span.rank").alias("rank"), *(v.alias(name) for name, v in votes(F.col("span")).items()))
               .groupBy("rank", *LABELERS).agg(F.count("*").alias("n")))
    patterns = [row.asDict() for row in counted.orderBy("rank", *LABELERS).collect()]
    return train_classifier(patterns, estimate_labels(patterns))


def accepted_spans(model: SpanModel) -> Column:
    """Base spans and accepted candidates by start, then kind."""
    return F.array_sort(F.concat("base", F.filter("loose", model.accepts)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of spans with ``start``, ``end`` (in code points, exclusive) and ``rank``,
    the kind's place in ``KINDS``.  Null and empty texts have none; repeated rows are searched
    one by one.
    """
    spans = stored(candidate_spans(docs.select("doc_id", "text")).drop("text"), "spans")
    return spans.select("doc_id", F.array_sort("base").alias("base"), accepted_spans(fit_span_model(spans)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Of overlapping spans the one that starts first names the kind.  ``n_chars``, where present,
    follows the new text.
    """
    # The span table of a corpus is small; finding the spans again costs less than moving all texts.
    model = fit_span_model(stored(candidate_spans(docs.select("text")).drop("text"), "spans"))
    kinds = F.array(*map(F.lit, KINDS))
    names = [f"_{c}" for c in range(len(docs.columns))]
    own = docs.select(*(F.col(f"`{c}`").alias(n if c != "text" else "text") for c, n in zip(docs.columns, names)))
    marked = candidate_spans(own).withColumn("spans", accepted_spans(model))
    # Each block of spans takes the text from the furthest end before it to that of its own spans.
    ends = F.expr(f"""transform(sequence(0, (size(spans) - 1) div {BLOCK}), b -> array_max(transform(
        slice(spans, cast(b * {BLOCK} + 1 as int), {BLOCK}), s -> s.end)))""")
    furthest = F.expr("transform(ends, (x, b) -> array_max(slice(ends, 1, b + 1)))")
    pieces = F.expr(f"""
        concat(array_join(transform(furthest, (end, b) -> aggregate(
            slice(spans, b * {BLOCK} + 1, {BLOCK}),
            named_struct('start', coalesce(get(furthest, b - 1), 0), 'upto', coalesce(get(furthest, b - 1), 0),
                'own', substring(text, coalesce(get(furthest, b - 1), 0) + 1, end - coalesce(get(furthest, b - 1), 0)), 'parts', ''),
            (a, s) -> named_struct('start', a.start, 'upto', greatest(a.upto, s.end), 'own', a.own, 'parts', if(s.start >= a.upto,
                concat(a.parts, substring(a.own, a.upto - a.start + 1, s.start - a.upto), '<', get(kinds, s.rank), '>'), a.parts)),
            a -> a.parts)), ''), substring(text, array_max(ends) + 1))""")
    placed = marked.withColumn("kinds", kinds).withColumn("ends", F.when(F.size("spans") > 0, ends)).withColumn("furthest", furthest)
    masked = placed.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text")))
    columns = [F.col("text") if c == "text" else
               F.when(F.size("spans") > 0, F.char_length("text").cast(docs.schema[c].dataType)).otherwise(F.col(n)).alias(c)
               if c == "n_chars" else F.col(n).alias(c) for c, n in zip(docs.columns, names)]
    return masked.select(*columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, r))).cast("long").alias(f"n_{kind}") for r, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
