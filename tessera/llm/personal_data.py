"""Personal data in whole texts: fixed patterns, and spans that a trained classifier adds.

E-mail and IP addresses, card and phone numbers follow from their patterns.
Names, account numbers and secrets don't: a pattern only yields candidates.
Three labelers (form, word lists, context) vote on each or abstain.
Expectation-maximisation estimates from all votes together how reliable each
labeler is, and thereby how likely each candidate is. These likelihoods train
a naive Bayes classifier on the words around a span and on its form, which
then decides, also where no labeler had a say. All of it is Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, saved

# Patterns never go back over what they took, and start inside a run of
# characters only where the match before ended, so long runs take linear time.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}

_TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora"
_NAME = rf"(?<![\p{{L}}\p{{N}}@._%+-])(?!(?:{_TITLES}) )" + r"\p{Lu}\p{Ll}{1,20} \p{Lu}\p{Ll}{1,20}(?![\p{L}\p{N}@_%+-])"
_ACCOUNT = r"(?<![\p{L}\p{N}])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\p{L}\p{N}])"
_SECRET = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
LEARNT = {"name": _NAME, "account": _ACCOUNT, "secret": _SECRET}
KINDS = [*BASE, *LEARNT]

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
james john robert michael william david richard joseph thomas charles mary patricia jennifer linda elizabeth
barbara susan jessica sarah karen anna emma laura julia sophie lena lukas jonas felix paul peter hans klaus
wolfgang juergen monika petra sabine jean pierre marie claire camille louis antoine nathalie isabelle jose juan
carlos maria carmen ana lucia pablo miguel javier sofia elena alice bob daniel maya omar fatima chen wei
""".split()
# Capitalised words that start names of places, times and institutions.
NOT_NAMES = """
new north south east west united saint san los las the this that monday tuesday wednesday thursday friday saturday sunday
january february march april may june july august september october november december university street river lake
""".split()
# Countries whose account numbers start with these letters.
ACCOUNT_COUNTRIES = "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt se".split()
# The last word before a span that speaks for its kind, or against it.
CUES = {
    "name": "mr mrs ms dr name contact author signed regards sincerely herr frau monsieur madame señor señora nombre nom".split(),
    "account": "iban account konto compte cuenta ssn passport tax insurance number".split(),
    "secret": "key token secret password passwd pwd auth bearer credential".split(),
}
AGAINST = {
    "name": "in at near from to of the der die la le el".split(),
    "account": "isbn version order page item part".split(),
    "secret": "sha md5 commit hash checksum digest revision http https www file path".split(),
}

# Least likelihood of an added span, the share of candidates taken to be right
# before any vote, and the share of right votes that estimates start from, worth so many candidates.
LEAST, PRIOR, RELIABLE, WORTH = 0.8, 0.3, 0.85, 20.0
CONTEXT_CHARS = 40


def _matches(text: Column, pattern: str) -> Column:
    """Every match with the number of code points since the one before, and the text that leads to it."""
    pieces = F.split(text, F.lit(pattern), -1)
    found = F.zip_with(
        pieces,
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda p, m: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(CONTEXT_CHARS)).alias("before"), m.alias("match")),
    )
    return F.filter(found, lambda x: x["match"].isNotNull())


def _valid(match: Column) -> Column:
    """Whether a match of a base kind is one; learnt kinds are judged later."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    parts = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"
    return (
        F.when(F.col("kind") == "ip", match.rlike(parts))
        .when(F.col("kind") == "card", count.between(12, 19) & F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))"))
        .when(F.col("kind") == "phone", count.between(9, 15))
        .otherwise(True)
    )


def _spans(found: DataFrame) -> DataFrame:
    """One row a match: row, kind, start, end, before, match; positions in code points, end exclusive."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("found")) for k in KINDS])
    rows = found.select("row", F.inline(kinds)).select("row", "kind", F.posexplode("found").alias("place", "m")).select("row", "kind", "place", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    return rows.filter(_valid(F.col("match"))).select("row", "kind", "start", "end", "before", "match")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes() -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 if it abstains."""
    match, kind, cue = F.col("match"), F.col("kind"), F.col("cue")
    first, second = F.lower(F.substring_index(match, " ", 1)), F.lower(F.substring_index(match, " ", -1))
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    mixed = (digits >= 6) & (F.length(match) - digits >= 4)
    starts_sentence = F.col("before").rlike(r"(?:^|[.!?:\n])\s*$")
    form = (
        F.when(kind == "name", _vote(F.lit(False), starts_sentence))
        .when(kind == "account", _vote(match.rlike("^[A-Z]{2}[0-9]{2}"), match.rlike("^(?:000|666|9)")))
        .otherwise(_vote(mixed, digits < 2))
    )
    listed = (
        F.when(kind == "name", _vote(first.isin(GIVEN_NAMES), first.isin(NOT_NAMES) | second.isin(NOT_NAMES)))
        .when(kind == "account", _vote(F.lower(F.left(match, F.lit(2))).isin(ACCOUNT_COUNTRIES), match.rlike("^[A-Z]")))
        .otherwise(_vote(match.rlike("^(?:sk|pk|gh[pousr]|xox[abp]|AKIA|eyJ)[-_A-Za-z0-9]"), match.rlike("^[-_=+/]+$|^(?:[A-Za-z]+[-_/])+[A-Za-z]+$")))
    )
    said = [_vote(cue.isin(CUES[k]), cue.isin(AGAINST[k])) for k in LEARNT]
    context = F.when(kind == "name", said[0]).when(kind == "account", said[1]).otherwise(said[2])
    return {"form": form, "listed": listed, "context": context}


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely candidates with each pattern of votes are right, by expectation-maximisation.

    Every labeler has a share of right votes among those for and those against;
    votes are taken as independent. Only candidates with two votes or more tell
    anything about it, since a lone vote is never contradicted.
    """
    labelers = range(len(next(iter(counts), ())))
    right = {(j, v): RELIABLE for j in labelers for v in (1, -1)}

    def likely(votes: tuple[int, ...]) -> float:
        odds = math.log(PRIOR / (1 - PRIOR)) + sum(v * math.log(right[j, v] / (1 - right[j, v])) for j, v in enumerate(votes) if v)
        return 1 / (1 + math.exp(-odds))

    shared = {votes: n for votes, n in counts.items() if sum(map(abs, votes)) > 1}
    for _ in range(rounds):
        p = {votes: likely(votes) for votes in shared}
        for j, v in right:
            cast = {votes: n for votes, n in shared.items() if votes[j] == v}
            agreed = sum(n * (p[votes] if v == 1 else 1 - p[votes]) for votes, n in cast.items())
            right[j, v] = min(0.99, max(0.5, (RELIABLE * WORTH + agreed) / (WORTH + sum(cast.values()))))
    return {votes: likely(votes) for votes in product((-1, 0, 1), repeat=len(labelers))}


def _labelled(candidates: DataFrame) -> DataFrame:
    """Candidates with the likelihood that their votes give, as column p, and whether there was any vote."""
    votes = list(_votes())
    candidates = candidates.withColumn("voted", F.greatest(*[F.abs(v) for v in votes]) > 0)
    patterns: dict[str, dict] = {k: {} for k in LEARNT}
    for row in candidates.groupBy("kind", *votes).count().collect():  # 27 patterns a kind at most
        patterns[row["kind"]][tuple(row[v] for v in votes)] = row["count"]
    found = {(k, *v): p for k, counts in patterns.items() if counts for v, p in estimate(counts).items()}
    if not found:
        return candidates.withColumn("p", F.lit(0.0))
    entries: Iterable[Column] = (F.lit(x) for key, p in found.items() for x in (" ".join(map(str, key)), p))
    return candidates.withColumn("p", F.element_at(F.create_map(*entries), F.concat_ws(" ", "kind", *votes)))


def _chosen(candidates: DataFrame) -> DataFrame:
    """Candidates that the span classifier takes: row, kind, start, end."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("match", r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), "[0-9]+", "9")
    first = F.lower(F.substring_index("match", " ", 1))
    traits = {
        "cue": F.col("cue"),
        "mark": F.regexp_extract("before", r"([^\p{L}\p{N}\s]?)\s*$", 1),
        "first": F.when(F.col("kind") == "name", first).otherwise(F.length("match").cast("string")),
        # Long mixes of letters and digits have one shape.
        "shape": F.when(F.length(shape) > 8, "mixed").otherwise(shape),
    }
    rows = candidates.select("row", "kind", "start", "end", "p", "voted", F.inline(F.array(*[F.struct(F.lit(k).alias("trait"), v.alias("value")) for k, v in traits.items()])))
    yes, no = F.sum("p"), F.sum(1 - F.col("p"))
    held = rows.filter("voted").groupBy("kind", "trait", "value").agg(yes.alias("yes"), no.alias("no"))
    totals = candidates.filter("voted").groupBy("kind").agg(yes.alias("all_yes"), no.alias("all_no"))
    # Each value counts as seen once more, in the shares of its kind.
    share = F.col("all_yes") / (F.col("all_yes") + F.col("all_no"))
    shares = totals.select("kind", share.alias("share"), F.log(share / (1 - share)).alias("base"))
    odds = F.log((F.col("yes") + F.col("share")) / (F.col("no") + 1 - F.col("share"))) - F.col("base")
    weights = held.join(shares, "kind").select("kind", "trait", "value", odds.alias("odds"))
    summed = rows.join(weights, ["kind", "trait", "value"], "left").groupBy("row", "kind", "start", "end").agg(F.coalesce(F.sum("odds"), F.lit(0.0)).alias("odds"))
    scored = summed.join(shares, "kind").withColumn("odds", F.col("odds") + F.col("base"))
    return scored.filter(F.col("odds") >= math.log(LEAST / (1 - LEAST))).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(row, doc_id, spans): each document's personal data as an array of (start, place, end, kind).

    ``spans`` are sorted by start, then kind in the order of ``KINDS``, whose
    number is place. Positions count code points, the end is exclusive. Spans of
    different kinds may overlap.

    Null and empty texts have no spans. Repeated rows are documents of their
    own, told apart by row. Texts are searched whole, however long. Only doc_id
    and text are read. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    likely = {"email": text.contains("@"), "phone": text.contains("+")} | {k: text.rlike("[0-9]") for k in ("ip", "card", "account")}
    matches = {k: F.when(likely.get(k, F.lit(True)), _matches(text, p)) for k, p in (BASE | LEARNT).items()}
    found = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *[m.alias(k) for k, m in matches.items()]), "matches")
    spans = saved(_spans(found), "spans")
    cue = F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1))
    candidates = saved(_labelled(spans.filter(F.col("kind").isin(*LEARNT)).withColumn("cue", cue).withColumns(_votes())), "candidates")
    kept = spans.filter(F.col("kind").isin(*BASE)).select("row", "kind", "start", "end").union(_chosen(candidates))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("place")
    held = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", place, "end", "kind"))).alias("spans"))
    empty = F.array().cast(held.schema["spans"].dataType)
    return found.select("row", "doc_id").join(held, "row", "left").select("row", "doc_id", F.coalesce("spans", empty).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each base kind for every document, a digest of its base spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["place"] <= len(BASE))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
