"""Personal data by weak supervision, in SQL functions alone.

Patterns propose candidate spans. E-mail addresses, IP addresses, card numbers
and phone numbers that pass their format's own check are certain and always
reported. The other candidates (numbers written like national phone numbers,
personal identity numbers or bank accounts, and names after a title) are
ambiguous, so several labelers vote on every candidate:

* regex: does the match pass its format's check?
* gazetteer: does it hold a known prefix, domain or given name?
* context: do the words before it announce personal data, or something else?

Expectation-maximisation over the counts of vote patterns (a table bounded by
the number of labelers, whatever the corpus holds) estimates how reliable each
labeler is. Its posteriors then train the final span classifier, a naive Bayes
model over features that the labelers do not vote on, which decides the
ambiguous candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.spans import find_spans
from strata.session import checkpointed

_MAIL = "A-Za-z0-9._%+-"
#: Kind: (pattern, a cheap pattern that any text with a match also matches).
#: "(?:\G|(?<!...))" starts a match at the front of a run or where the last one
#: ended, which is where the leftmost match starts; it spares retries inside a run.
CANDIDATES = {
    "email": (rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    "local_phone": (r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", r"[0-9]{3}[\x20.-][0-9]{4}"),
    "identity": (r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9.-])", "-[0-9]{2}-"),
    "account": (r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Z0-9])", "[A-Z]{2}[0-9]{2}"),
    "name": (r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?", "(?:Mr|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame)"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Known top-level domains, country calling codes, card issuer prefixes and given names.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|de|fr|es|uk|it|nl|eu)$",
    "phone": r"^\+(?:1|33|34|39|41|43|44|49|61|81|86|91)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "account": r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)",
    "name": r"\b(?:Anna|Carlos|David|Elena|Emma|Hans|James|Jean|John|Juan|Julia|Laura|Maria|Marie|Michael|Paul|Peter|Pierre|Robert|Sarah|Thomas)\b",
}
ANNOUNCES = r"(?i)\b(?:mail|e-mail|contact|tel|phone|call|fax|mobile|card|visa|account|iban|ssn|passport|name|from|telefon|konto|correo|courriel)\W*$"
DENIES = r"(?i)(?:\b(?:version|isbn|order|part|invoice|figure|table|page|id|code|ref|no)\W*|[#=/_$€£])$"
EM_ROUNDS = 25
LEAST_SCORE = 0.5


def _digits() -> Column:
    return F.regexp_replace("match", "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Does a string of digits pass the Luhn check?"""
    weighed = F.transform(
        F.split(F.reverse(digits), "(?<=.)(?=.)"),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)),
    )
    return F.aggregate(weighed, F.lit(0).cast("long"), lambda total, d: total + d) % 10 == 0


def _valid() -> Column:
    """Does a candidate pass the check of its format?"""
    digits, n, kind = _digits(), F.length(_digits()), F.col("kind")
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", F.col("match").rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.when(n.between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "identity", ~F.col("match").rlike(r"^(?:000|666|9)|-00-|0000$"))
        .when(kind == "local_phone", F.col("match").rlike(r"^\(?[2-9]"))
        .otherwise(True)
    )


def _letter(vote: Column) -> Column:
    return F.when(vote, "y").when(~vote, "n").otherwise("-")


def _votes() -> Column:
    """One letter for each labeler: y (personal data), n (not), - (no opinion)."""
    known = F.lit(None).cast("boolean")
    for kind, pattern in GAZETTEER.items():
        known = F.when(F.col("kind") == kind, F.col("match").rlike(pattern)).otherwise(known)
    context = F.when(F.col("before").rlike(ANNOUNCES), "y").when(F.col("before").rlike(DENIES), "n").otherwise("-")
    return F.concat(_letter(F.col("valid")), _letter(known), context)


def reliabilities(counts: dict[str, int], rounds: int = EM_ROUNDS) -> tuple[dict[str, float], list[dict[str, dict[str, float]]]]:
    """Expectation-maximisation over {vote pattern: candidates}.

    Returns the posterior that a candidate with each pattern is personal data, and
    for every labeler the probability of each vote given either truth."""
    if not counts:
        return {}, []
    posterior = {p: (1 + 2 * p.count("y")) / (2 + 2 * (p.count("y") + p.count("n"))) for p in counts}
    labelers = range(len(next(iter(counts))))
    for _ in range(rounds):
        total = {"yes": 1.0, "no": 1.0}
        seen = [{truth: dict.fromkeys("yn-", 1.0) for truth in total} for _ in labelers]
        for pattern, n in counts.items():
            for truth, weight in (("yes", n * posterior[pattern]), ("no", n * (1 - posterior[pattern]))):
                total[truth] += weight
                for i in labelers:
                    seen[i][truth][pattern[i]] += weight
        votes = [{truth: {v: w / (total[truth] + 2) for v, w in seen[i][truth].items()} for truth in total} for i in labelers]
        for pattern in counts:
            log = {t: math.log(total[t]) + sum(math.log(votes[i][t][pattern[i]]) for i in labelers) for t in total}
            posterior[pattern] = 1 / (1 + math.exp(min(700, log["no"] - log["yes"])))
    return posterior, votes


def _features() -> list[Column]:
    """What the classifier sees of a span: its kind, its length, how it is
    punctuated and the character before it. Each takes few values."""
    punctuation = F.substring(F.regexp_replace("match", r"[\p{L}0-9]+", "w"), 1, 6)
    before = F.regexp_replace(F.regexp_replace(F.right("before", F.lit(1)), r"\p{L}", "a"), "[0-9]", "9")
    return [
        F.concat(F.lit("kind "), "kind"),
        F.concat_ws(" ", F.lit("length"), F.col("kind"), F.least(F.length("match"), F.lit(40)).cast("string")),
        F.concat_ws(" ", F.lit("shape"), F.when(F.col("kind") == "email", "").otherwise(punctuation)),
        F.concat_ws(" ", F.lit("before"), F.when(before.rlike(r"^[a9\s(,.:;=#'\"-]?$"), before).otherwise("other")),
    ]


def _lookup(values: dict[str, float], key: Column, default: float) -> Column:
    if not values:
        return F.lit(default)
    return F.coalesce(F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[key], F.lit(default))


def _scored(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the classifier's score."""
    counts = {r["votes"]: r["n"] for r in candidates.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    posterior, _ = reliabilities(counts)
    candidates = candidates.withColumn("features", F.array(*_features()))
    likely = _lookup(posterior, F.col("votes"), 0.5)
    sums = candidates.select(F.explode("features").alias("feature"), likely.alias("p")).groupBy("feature")
    sums = sums.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes = sum(n * posterior[p] for p, n in counts.items()) + 1
    no = sum(n * (1 - posterior[p]) for p, n in counts.items()) + 1
    weights = {r["feature"]: math.log((r["yes"] + 0.5) / (yes + 1)) - math.log((r["no"] + 0.5) / (no + 1)) for r in sums}
    logit = F.aggregate(
        "features", F.lit(math.log(yes / no)), lambda total, feature: total + _lookup(weights, feature, 0.0)
    )
    return candidates.withColumn("score", 1 / (1 + F.exp(-logit)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans), one row per row of ``docs``; spans is an array of (kind, start,
    end, score) by kind as in CANDIDATES, then start, in code points, end exclusive.

    Spans of BASE_KINDS that pass their format's check are all reported. An
    ambiguous span is reported when the classifier scores it 0.5 or more and no
    reported base span overlaps it. A null or empty text has no span. Rows may share
    an id; each gets the spans of its own text. Other columns are ignored, whatever
    their names. An empty table gives an empty result."""
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"))
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"))
    found = find_spans(texts, CANDIDATES).withColumn("valid", _valid())
    found = _scored(checkpointed(found.withColumn("votes", _votes())))
    base = F.col("kind").isin(*BASE_KINDS)
    found = found.filter(F.when(base, F.col("valid")).otherwise(F.col("score") >= LEAST_SCORE))
    in_order = Window.partitionBy("id").orderBy("start", "end", "kind")
    earlier = F.max(F.when(base, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first(F.when(base, F.col("start")), True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    found = found.withColumn("free", free).filter(base | F.col("free"))
    rank = F.array_position(F.array(*map(F.lit, CANDIDATES)), F.col("kind"))
    spans = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "score"))).alias("s"))
    spans = spans.select("id", F.transform("s", lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"])).alias("spans"))
    return texts.select("id").join(spans, "id", "left").select(
        "id.id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )
