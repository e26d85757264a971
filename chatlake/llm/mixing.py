"""Weight documents so that the corpus meets target shares of its domains.

Documents needn't belong to one domain.  A classifier learned from labelled rows
gives each one the probabilities of all domains, and nonnegative rates are fitted
to the documents by projected gradient descent, so that the expected tokens of
every domain match its target.  Only DataFrame operations are used.
"""

from __future__ import annotations

import json
import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.sources.catalog import session_conf
from chatlake.sources.workspace import materialize

# Full stops and commas end words as blanks do; other signs can tell junk from prose.
_BLANKS = " \t\n\x0b\f\r.,"
# A document with at least this chance of belonging to the protected domain is kept whole.
_FAIR_CHANCE = 0.1
# Fitting stores the rates after this many steps, so that no step repeats more of them.
_STEPS_BETWEEN_STORES = 10


def _constant(value: object, kind: str) -> Column:
    """A nested constant, read once when the query is planned."""
    return F.from_json(F.lit(json.dumps(value)), kind)


@dataclass
class DomainClassifier:
    """Logistic regression on how much the typical words of each domain weigh in a text."""

    domains: list[str]
    # log-ratio of each typical word's share of texts in a domain and elsewhere, 0 if not typical
    weights: dict[str, list[float]] = field(repr=False)
    intercepts: list[float] = field(default_factory=list)
    slopes: list[list[float]] = field(default_factory=list, repr=False)

    def evidence(self, words: Column) -> Column:
        """Array of the summed weights per domain; a word counts once per text."""
        none = F.array(*[F.lit(0.0)] * len(self.domains))
        if not self.weights:
            return none
        found = F.array_intersect(words, _constant(list(self.weights), "array<string>"))
        table = _constant(self.weights, "map<string,array<double>>")
        return F.aggregate(found, none, lambda total, word: F.zip_with(
            total, F.element_at(table, word), lambda a, b: a + b))

    def posteriors(self, evidence: Column) -> Column:
        """Array of the domains' probabilities in thousandths, in the order of ``domains``."""
        logs = F.array(*[sum((evidence[i] * F.lit(s) for i, s in enumerate(slopes)), F.lit(start))
                         for start, slopes in zip(self.intercepts, self.slopes)])
        weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
        return F.transform(weights, lambda x: F.round(x / total, 3))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(_BLANKS)), f"[{_BLANKS}]+")


def _evidence(here: Column, elsewhere: Column, share: float) -> Column:
    """Log-likelihood ratio of a word's spread over texts against a domain's ``share`` of them."""
    both = F.log(here + elsewhere)
    inside = here * (F.log(here) - both - math.log(max(share, 1e-9)))
    outside = elsewhere * (F.log(elsewhere) - both - math.log(max(1 - share, 1e-9)))
    return F.coalesce(inside, F.lit(0.0)) + F.coalesce(outside, F.lit(0.0))


def _typical_words(rows: DataFrame, domains: list[str], most: int, lift: float,
                   evidence: float) -> dict[str, list[float]]:
    """Weights of the words that are telling of a domain, from ``domain, words``."""
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    every = sum(sizes.values())
    seen = (rows.select("domain", F.explode("words").alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                 *[F.count_if(F.col("domain") == d).alias(f"n{i}")
                                   for i, d in enumerate(domains)]))
    weights: dict[str, list[float]] = {}
    for i, domain in enumerate(domains):
        size = sizes.get(domain, 0)
        here, elsewhere = F.col(f"n{i}"), F.col("n") - F.col(f"n{i}")
        found = _evidence(here, elsewhere, size / max(1, every))
        ratio = F.log((here + 0.5) / (size + 1)) - F.log((elsewhere + 0.5) / (every - size + 1))
        best = (seen.select("word", ratio.alias("weight"), found.alias("found"))
                .where((F.col("weight") >= math.log(lift)) & (F.col("found") >= evidence))
                .orderBy(F.desc("found"), "word").limit(most))
        for r in best.collect():
            weights.setdefault(r["word"], [0.0] * len(domains))[i] = r["weight"]
    return weights


def learn_domains(labelled: DataFrame, text_column: str = "text", domain_column: str = "domain",
                  typical_words: int = 500, lift: float = 2.0,
                  evidence: float = 6.0) -> DomainClassifier:
    """Learn from all rows of ``labelled``; those with a NULL domain are left out.

    A domain's typical words are those whose share of its texts is at least
    ``lift`` times that in all other domains together, at most ``typical_words`` of them.
    ``evidence`` is the log-likelihood ratio that they need, so that rare words don't
    count as typical by chance.
    Half of the rows choose and weigh the words.  The other half, which they don't fit by
    chance, fits the regression that turns weights into probabilities.  If a domain
    is missing in one half, all rows do both.
    """
    rows = materialize(labelled.where(F.col(domain_column).isNotNull())
                       .select(F.col(domain_column).cast("string").alias("domain"),
                               F.array_distinct(_words(F.col(text_column))).alias("words"))
                       .withColumn("half", F.pmod(F.xxhash64("words"), F.lit(2))))
    held = {(r["domain"], r["half"]) for r in rows.select("domain", "half").distinct().collect()}
    domains = sorted({d for d, _ in held})
    if not domains:
        raise ValueError("no labelled text has a domain")
    if len(domains) == 1:
        return DomainClassifier(domains, {}, [0.0], [[0.0]])
    split = len(held) == 2 * len(domains)
    known = DomainClassifier(domains, _typical_words(rows.where("half = 0") if split else rows,
                                                     domains, typical_words, lift, evidence))
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    examples = materialize((rows.where("half = 1") if split else rows).select(
        number.cast("double").alias("label"), known.evidence(F.col("words")).alias("evidence")))
    model = LogisticRegression(family="multinomial", regParam=1e-3).fit(
        examples.select("label", array_to_vector("evidence").alias("features")))
    known.intercepts = [float(x) for x in model.interceptVector.toArray()]
    known.slopes = [[float(x) for x in row] for row in model.coefficientMatrix.toArray()]
    return known


def _wanted(chances: Column, targets: list[float]) -> Column:
    """Chances among the domains with a target; NULL if one without is the most likely."""
    among = F.array(*[chances[i] for i, t in enumerate(targets) if t > 0])
    total = F.aggregate(among, F.lit(0.0), lambda a, b: a + b)
    return F.when(F.array_max(among) == F.array_max(chances), F.transform(among, lambda x: x / total))


def _start(least: Column, start: float) -> Column:
    """A document's state before the first step: its rate, and the rate one step earlier."""
    first = F.greatest(least, F.lit(float(start)))
    return F.struct(first.alias("rate"), first.alias("before"))


def _follow(chances: Column, least: Column, state: Column, steps: list[dict]) -> Column:
    """A document's state after the given gradient steps, each cut off at ``least``."""
    if not steps:
        return state

    def follow(state: Column, step: Column) -> Column:
        rate = state["rate"] + step["momentum"] * (state["rate"] - state["before"])
        for i in range(len(steps[0]["pull"])):
            rate = rate - chances[i] * step["pull"][i]
        return F.struct(F.greatest(least, rate).alias("rate"), state["rate"].alias("before"))

    return F.aggregate(_constant(steps, "array<struct<pull:array<double>,momentum:double>>"),
                       state, follow)


def _rate(chances: Column, least: Column, start: float, steps: list[dict]) -> Column:
    """A document's rate after all gradient steps."""
    return _follow(chances, least, _start(least, start), steps)["rate"]


def fit_rates(groups: DataFrame, goals: list[float], start: float = 1.0,
              most: int = 100) -> list[dict]:
    """Gradient steps towards the goals, from ``n_tokens, chances, least``; see ``_follow``.

    Minimises the squared misses of ``goals``, the wanted tokens per domain as shares of
    all tokens of ``groups``, over all rates of at least ``least``.  Misses are scaled by
    how the domains overlap, so that rare ones are met as well and a step of full length
    never overshoots.  Steps gather momentum until one makes the misses grow.  Each
    brings back one sum per domain.  After ``most`` steps, goals that ask for many times
    the tokens of a rare domain can still be a few hundredths off.
    """
    size, goal = len(goals), np.array(goals)
    chance = [F.col("chances")[i] for i in range(size)]
    n = F.col("n_tokens")
    total, *sums = groups.agg(F.sum(n), *[F.sum(n * a * b) for a in chance for b in chance]).first()
    overlap = np.array(sums, float).reshape(size, size) / total
    scale = np.linalg.inv(overlap + 1e-9 * np.eye(size))

    def after(steps: list[dict]) -> DataFrame:
        return stored.withColumn("state", _follow(F.col("chances"), F.col("least"),
                                                  F.col("state"), steps))

    def look(steps: list[dict]) -> np.ndarray:
        row = after(steps).agg(*[F.sum(n * F.col("state.rate") * c) for c in chance])
        # Such a small sum has nothing to adapt to.  Adaptive queries start threads of their own,
        # which stay for a minute: hundreds of them while many steps follow each other.
        with session_conf(groups.sparkSession, "spark.sql.adaptive.enabled", "false"):
            return np.array(row.first(), float) / total

    stored = groups.select("n_tokens", "chances", "least",
                           _start(F.col("least"), start).alias("state"))
    steps: list[dict] = []
    n_stored = 0
    before = now = look(steps)
    speed = 1.0
    while len(steps) < most and np.any(np.abs(now - goal) > 1e-3 * goal):
        faster = (1 + math.sqrt(1 + 4 * speed ** 2)) / 2
        momentum = (speed - 1) / faster
        pull = scale @ (now + momentum * (now - before) - goal)
        steps.append({"pull": [float(x) for x in pull], "momentum": momentum})
        before, now = now, look(steps[n_stored:])
        if len(steps) - n_stored == _STEPS_BETWEEN_STORES:
            stored, n_stored = materialize(after(steps[n_stored:])), len(steps)
        grown = (now - goal) @ scale @ (now - goal) > (before - goal) @ scale @ (before - goal)
        speed = 1.0 if grown else faster
        if np.all(np.abs(now - before) <= 3e-4 * goal):
            break
    return steps


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   text_column: str = "text", whole: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domains`` (map of chances) and ``rate``.

    ``labelled`` has the text column and a ``domain``.  ``targets`` gives the
    share of all tokens that each domain should have after weighting; they are
    scaled to sum to 1 over the domains that occur in ``labelled``.  Documents
    that most likely belong to a domain without a target get the rate 0, and the
    others are mixed by their chances among the domains with one.  ``rate`` says
    how often a document should be used: 0 drops it, 2 means twice.

    Documents with a fair chance of belonging to the domain ``whole`` have a rate of 1 at
    least.  The number of tokens stays the same, unless these documents alone hold
    more of that domain than its target allows: then the corpus grows to fit them.

    Targets that can't be met within a twentieth, as that of a domain without
    tokens, are reported by a warning; the others then come as close as they can.

    Without any labelled text every document has the rate 1 and unknown domains.
    Tokens are words without full stops and commas.  A NULL or empty text has one
    empty word and hardly matters.  Columns called like the new ones are replaced,
    all others stay.
    """
    if labelled.where("domain IS NOT NULL").isEmpty():
        return docs.withColumns({"n_tokens": F.size(_words(F.col(text_column))).cast("long"),
                                 "domains": F.lit(None).cast("map<string,double>"),
                                 "rate": F.lit(1.0)})
    classifier = learn_domains(labelled, text_column)
    wanted = [max(0.0, targets.get(d, 0.0)) for d in classifier.domains]
    if not sum(wanted):
        raise ValueError("no labelled domain has a target")
    wanted = [w / sum(wanted) for w in wanted]
    scored = docs.withColumn("_words", _words(F.col(text_column)))
    # Stored, each text is classified once, and what follows works on plain numbers.
    scored = materialize(scored.withColumns({
        "n_tokens": F.size("_words").cast("long"),
        "_evidence": classifier.evidence(F.col("_words"))}).drop("_words")
        .withColumn("_chances", classifier.posteriors(F.col("_evidence"))).drop("_evidence"))
    names = F.array(*map(F.lit, classifier.domains))
    rate = _final_rate(scored, classifier.domains, wanted, whole)
    return scored.withColumns({"domains": F.map_from_arrays(names, "_chances"),
                               "rate": rate}).drop("_chances")


def _final_rate(scored: DataFrame, domains: list[str], wanted: list[float],
                whole: str | None) -> Column:
    """The rate as an expression of ``_chances``; warns of targets that it misses."""
    goals = {d: w for d, w in zip(domains, wanted) if w > 0}
    fair = F.lit(False)
    if whole in goals:
        fair = F.col("_chances")[domains.index(whole)] >= _FAIR_CHANCE
    least = F.when(fair, 1.0).otherwise(0.0)
    # Documents with equal chances get equal rates.
    groups = materialize(scored.groupBy("_chances").agg(F.sum("n_tokens").alias("n_tokens"))
                         .withColumns({"chances": _wanted(F.col("_chances"), wanted), "least": least}))
    kept = groups.where("chances IS NOT NULL")
    every = groups.agg(F.sum("n_tokens")).first()[0]
    at = list(goals).index(whole) if whole in goals else 0
    left, held = kept.agg(F.sum("n_tokens"), F.sum(
        F.col("n_tokens") * F.col("least") * F.col("chances")[at])).first()
    if not left:
        return F.lit(0.0)
    shares = list(goals.values())
    size = max(every, held / shares[at]) / left
    steps = fit_rates(kept, [size * share for share in shares], size)

    def follow(doc: Column) -> Column:
        return F.when(doc["chances"].isNotNull(),
                      _rate(doc["chances"], doc["least"], size, steps)).otherwise(0.0)

    # An array of one binds the chances.  Else a filter on the rate would work them out in
    # every step again.
    doc = F.struct(_wanted(F.col("_chances"), wanted).alias("chances"), least.alias("least"))
    rate = F.transform(F.array(doc), follow)[0]
    used = kept.withColumn("used", rate * F.col("n_tokens"))
    total, *sums = used.agg(F.sum("used"), *[F.sum(F.col("used") * F.col("chances")[i])
                                             for i in range(len(goals))]).first()
    missed = [f"{d} has {x / total if total else 0:.4f} of all tokens instead of {goal:.4f}"
              for (d, goal), x in zip(goals.items(), sums) if abs(x - goal * total) > 0.05 * goal * total]
    if missed or not total:
        warnings.warn("mixing misses its targets: " + "; ".join(missed), stacklevel=3)
    return rate
