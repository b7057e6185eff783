"""Personal data by weak supervision: labelers vote, and their reliabilities are learned without labels.

Strict and loose patterns propose spans. Three labelers vote for or against each, or abstain: a check of how its kind is
really issued (domain endings, reserved ranges, card issuers, country codes), a gazetteer of people, places and well-known
examples, and the words in front. Expectation-maximisation over the counts of all vote patterns in
the corpus (a few hundred rows, whatever its size) estimates how far each labeler can be trusted,
and a logistic classifier of votes, kind and form, trained on the resulting odds, decides. Scans and scores use built-in SQL
functions only; nothing but the vote counts is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.spans import count_kind, let, listed, matches, overlaps

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
LABELERS = ["pattern", "gazetteer", "context"]
CONTEXT = 24

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Spelled-out addresses and numbers without a country code: proposed, and kept only if the classifier agrees.
_LOOSE_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[](?i:at)[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[](?i:dot)[)\]])\x20?[A-Za-z0-9-]++)++"
_LOOSE_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

#: How each kind is issued: domain endings; addresses a person can have; issuers with their lengths; country codes or area codes.
_ISSUED = [
    r"(?i)^[a-z0-9](?!.*\.\.).*\b(?:com|org|net|edu|gov|info|io|me|de|fr|es|uk|pl|it|eu|nl|at|ch|us|ca)$",
    r"^(?!0*(?:0|10|127|22[4-9]|2[3-5][0-9])\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|169\.254\.)",
    r"^(?:3[47](?:[\x20-]?[0-9]){13}|(?:4|5[1-5]|2[2-7]|6)(?:[\x20-]?[0-9]){14,15})$",
    r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?[2-9]",
]
#: Common given names of the languages covered.
GIVEN_NAMES = """
    alice amy andrew anna anne anton antonio barbara ben bob carla carlos carmen charles charlotte chris claire claudia daniel david
    diego elena elizabeth emily emma eric eva felix francois frank george hannah hans heinz helen henri ines isabel jack jacques james jan jane
    javier jean jennifer joe johannes john jose juan julia karl kate klaus laura lea linda louis lucas lucia luis maria marie mark
    martin mary max michael miguel mike monika nicolas olivia oliver pablo patricia paul pedro peter petra philippe pierre richard robert
    sam sara sarah sofia sophie stefan susan thomas tom ursula wolfgang
""".split()
#: Large cities, which addresses and signatures name.
PLACES = """
    amsterdam barcelona berlin boston brussels chicago cologne dublin geneva hamburg houston lisbon london lyon madrid manchester marseille
    milan munich paris rome seattle sevilla toronto valencia vienna warsaw zurich
""".split()
_LISTED = rf"(?i)(?<![a-z])(?:{'|'.join(GIVEN_NAMES + PLACES)})(?![a-z])"
#: Stand-ins that manuals print, which belong to nobody.
_STAND_IN = r"(?i)example|^(?:test|user|name|foo|noreply|no-reply)@|^1\.2\.3\.4$|^8\.8\.[48]\.[48]$|^(?:4[\x20-]?1[\x20-]?1[\x20-]?1|4242)|555[\x20.-]?01[0-9]{2}$"
#: Words in front that speak for each kind, and words that speak against any.
_CUES = [r"(?i)mail|contact|write|@", r"(?i)\bip\b|server|host|address", r"(?i)card|visa|credit|pay", r"(?i)phone|call|tel|mobile|fax"]
_AGAINST = r"(?i)version|isbn|order|invoice|page|example|part no|serial|ticket"


@dataclass
class SpanClassifier:
    """Weights of a logistic model over one-hot votes, kind and form; ``reliability[labeler]`` is its share of right votes."""

    intercept: float
    weights: list[list[float]]
    reliability: dict[str, float]

    def score(self, span: Column) -> Column:
        total = F.lit(self.intercept)
        places = [span[name] + 2 for name in LABELERS] + [span["kind"] * 2 + span["strict"].cast("int") + 1]
        for place, own in zip(places, self.weights):
            total = total + F.element_at(F.array(*map(F.lit, own)), place)
        return 1 / (1 + F.exp(-total))


def _vote(condition: Column, against: Column | None = None) -> Column:
    other = F.lit(-1) if against is None else F.when(against, -1).otherwise(0)
    return F.when(condition, 1).otherwise(other)


def _judged(spans: Column, kind: int, strict: bool) -> Column:
    """Spans with the three votes."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"],
            s["end"],
            s["kind"],
            F.lit(strict).alias("strict"),
            _vote(s["match"].rlike(_ISSUED[kind])).alias("pattern"),
            F.when(s["match"].rlike(_STAND_IN), -1).when(s["match"].rlike(_LISTED) | s["before"].rlike(_LISTED), 1).otherwise(0).alias("gazetteer"),
            _vote(s["before"].rlike(_CUES[kind]), s["before"].rlike(_AGAINST)).alias("context"),
        ),
    )


def propose(text: Column) -> Column:
    """Strict spans of every kind, and loose ones that touch none of them, with the labelers' votes."""
    text = F.coalesce(text, F.lit(""))
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    between = lambda s, low, high: F.length(digits(s)).between(low, high)
    email = matches(text, _EMAIL, EMAIL, F.contains(text, F.lit("@")), CONTEXT)
    ip = F.filter(matches(text, _IP, IP, text.rlike(_IP), CONTEXT), lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    card = matches(text, _CARD, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), CONTEXT)
    card = F.filter(card, lambda s: between(s, 12, 19) & F.call_function("luhn_check", digits(s)))
    phone = F.filter(matches(text, _PHONE, PHONE, F.contains(text, F.lit("+")), CONTEXT), lambda s: between(s, 9, 15))
    strict = F.concat(*[_judged(x, i, True) for i, x in enumerate((email, ip, card, phone))])
    spelled = matches(text, _LOOSE_EMAIL, EMAIL, text.rlike(r"(?i)[(\[]at[)\]]"), CONTEXT)
    national = matches(text, _LOOSE_PHONE, PHONE, text.rlike(_LOOSE_PHONE), CONTEXT)
    loose = F.concat(_judged(spelled, EMAIL, False), _judged(national, PHONE, False))
    return let(strict, lambda own: F.concat(own, F.filter(loose, lambda s: ~overlaps(s, own))))


def fit_spans(docs: DataFrame, text_col: str = "text", rounds: int = 50) -> SpanClassifier:
    """Learn from every span of the corpus, without labels. No spans at all give a classifier that trusts strict patterns."""
    form = (F.col("s.kind") * 2 + F.col("s.strict").cast("int")).alias("form")
    votes = docs.select(F.explode(propose(F.col(text_col))).alias("s")).groupBy(*[F.col(f"s.{n}").alias(n) for n in LABELERS], form).agg(F.count("*").alias("n"))
    rows = np.array([[r[n] for n in LABELERS] + [r.form, r.n] for r in votes.collect()], dtype=float).reshape(-1, len(LABELERS) + 2)
    seen, forms, n = rows[:, :-2].astype(int) + 1, rows[:, -2].astype(int), rows[:, -1]
    # a spans' truth starts as the majority vote; one made-up span of each vote and class keeps odds finite
    truth = 1 / (1 + np.exp(-(seen - 1).sum(axis=1) * 2.0))
    one_hot = np.stack([(seen == v).astype(float) for v in range(3)], axis=2)
    prior_votes = np.array([[2.0, 1.0, 1.0], [1.0, 1.0, 2.0]])
    for _ in range(rounds):
        share = [((w * n)[:, None, None] * one_hot).sum(axis=0) + prior_votes[c] for c, w in enumerate((1 - truth, truth))]
        odds = [np.log(s / s.sum(axis=1, keepdims=True)) for s in share]
        prior = np.log((truth * n).sum() + 1) - np.log(((1 - truth) * n).sum() + 1)
        truth = 1 / (1 + np.exp(-np.clip(prior + (one_hot * (odds[1] - odds[0])).sum(axis=(1, 2)), -30, 30)))
    given = [np.exp(o) for o in odds]
    reliability = {name: float((given[1][i][2] + given[0][i][0]) / (2 - given[1][i][1] - given[0][i][1])) for i, name in enumerate(LABELERS)}
    # Newton steps of a ridge logistic regression on the soft truths
    made_up = np.array([[0] * len(LABELERS), [2] * len(LABELERS)])
    kinds = np.vstack([np.eye(2 * len(KINDS))[forms], np.zeros((2, 2 * len(KINDS)))])
    x = np.hstack([np.ones((len(seen) + 2, 1)), np.vstack([one_hot.reshape(len(seen), 3 * len(LABELERS)), np.eye(3)[made_up].reshape(2, -1)]), kinds])
    y, weight = np.append(truth, [0.0, 1.0]), np.append(n, [1.0, 1.0])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + np.eye(len(beta)) * 0.1
        beta = beta + np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 0.1 * beta)
    by_vote, by_form = np.split(beta[1:], [3 * len(LABELERS)])
    return SpanClassifier(float(beta[0]), [*by_vote.reshape(len(LABELERS), 3).tolist(), by_form.tolist()], reliability)


def personal_data(text: Column, model: SpanClassifier) -> Column:
    """Spans of personal data: every strict match, and loose ones the classifier holds likelier than not."""
    return F.filter(propose(text), lambda s: s["strict"] | (model.score(s) >= 0.5))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; spans that overlap are replaced as one."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.element_at(names, s["kind"] + 1))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    masked = F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(masked)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts masked; null texts stay null and all columns stay as they are."""
    model = fit_spans(docs, text_col)
    return docs.withColumn(text_col, let(personal_data(F.col(text_col), model), lambda spans: mask(F.col(text_col), spans)))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, by place."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_spans(docs)
    found = docs.select("doc_id", personal_data(F.col("text"), model).alias("found"))

    def digest(spans: Column) -> Column:
        base = F.filter(spans, lambda s: s["strict"])
        return F.struct(
            *[count_kind(base, i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
            F.sha2(listed(base, KINDS), 256).alias("base_sha256"),
            listed(spans, KINDS).alias("spans"),
            F.size(F.filter(spans, lambda s: ~s["strict"])).cast("long").alias("n_added"),
        )

    return found.select("doc_id", let(F.col("found"), digest).alias("d")).select("doc_id", "d.*")
