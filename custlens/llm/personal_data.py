"""Personal data in documents: exact patterns, and spans learned from weak votes.

E-mail addresses, IP addresses, card numbers and international phone numbers
have patterns of their own and are always kept. Other spans are only
candidates: spelled-out e-mail addresses, national phone numbers and names.
Labelers (their form, gazetteers, the words before them, the company of other
personal data, and how many documents repeat them) vote on each candidate.
Expectation maximisation estimates how reliable each labeler is, with the exact
spans as known cases. A classifier learned from its result decides.

Everything here is built from Spark's own functions and models.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.storage import materialize

#: The exact kinds in their order. Matches never start inside a run that an
#: earlier start has already failed on, so the time stays linear in the text.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT, _DOT = (rf"(?: {w} | ?\[{w}\] ?| ?\({w}\) ?| ?\{{{w}\}} ?)" for w in ("at", "dot"))

#: Candidates: the kind that they would be, and their pattern.
CANDIDATES = [
    ("email", rf"(?i)(?<![\w.%+@-])[a-z0-9._%+-]{{2,64}}+{_AT}[a-z0-9-]{{2,63}}+(?:{_DOT}[a-z0-9-]{{2,63}}+)++"),
    ("phone", r"(?<![\w+.])\(?[0-9]{2,5}\)?(?:[ ./-]{0,2}[0-9]{2,}+){1,6}+(?!\w)"),
    ("name", r"(?<![\p{L}\p{N}.@_-])\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){1,3}+(?![\p{L}\p{N}@_])"),
]

KINDS = ["email", "ip", "card", "phone", "name"]

#: Frequent given names of English, French, German and Spanish speakers.
GIVEN_NAMES = (
    "alexander alice amelia andrew anna anne anthony antonio barbara ben carlos carmen catherine charles charlotte chloe "
    "christian christine claire claudia daniel david diego edward elena elizabeth emily emma eric eva francisco frank "
    "george hannah hans helen henry isabel jack jacques jakob james jan jane javier jean jennifer jessica johann john jonas "
    "jorge joseph juan julia karen karl katharina klaus laura lena linda louis lucas lucia luis lukas manuel marco margaret "
    "maria marie mark markus martin mary matthew max maximilian mia michael miguel monika nicolas nicole noah olivia oliver "
    "oscar pablo patricia paul pedro peter petra philippe pierre rachel richard robert rosa ruth samuel sandra sarah sofia "
    "sophie stefan stephen susan teresa thomas ursula victoria william wolfgang").split()

#: Capitalised words of titles, places, organisations and dates.
OTHER_WORDS = (
    "academy agreement america april association august bank city college committee company council county december "
    "department east february foundation free friday general group high institute international january july june lake "
    "law license march market may monday museum national new north november october office park party press public river "
    "road saint saturday school september society software south state street sunday system terms the thursday tuesday "
    "union united university version wednesday west world").split()

#: Words before a span that speak for and against personal data.
FOR = (r"(?i)\b(?:phone|tel|telephone|telefon|t[eé]l[eé]phone|tel[eé]fono|call|mobile|cell|handy|m[oó]vil|fax|whatsapp|e-?mail|mail|write|contact|"
       r"kontakt|contacto|name|mr|mrs|ms|dr|prof|herr|frau|se[nñ]or|se[nñ]ora|monsieur|madame|dear|signed|author|patient|customer)\b[^\p{L}]{0,4}$")
AGAINST = (r"(?i)\b(?:version|release|isbn|issn|order|invoice|no|nr|number|id|page|pages|figure|table|chapter|article|section|copyright|"
           r"since|until|from|between|date|year|total|price|eur|usd|the|of|in|at)\b[^\p{L}]{0,4}$")

LABELERS = ["form", "gazetteer", "context", "company", "spread"]

#: Characters of text before a span that the context labeler reads, and within
#: which other personal data counts as its company.
CONTEXT = 60

FEATURES = [*(f"{name}_{vote}" for name in LABELERS for vote in ("for", "against")), *(f"is_{k}" for k in ("email", "phone", "name")), "extent"]


def _matches(number: int, pattern: str) -> Column:
    """The matches of a pattern in ``text``, each with the text before it since
    the last one. They take turns in the text, so lengths give their places."""
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    paired = F.zip_with(hits, F.split("text", pattern, -1), lambda value, gap: F.struct(
        F.lit(number).alias("pattern"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("left"), value.alias("value")))
    kind = "array<struct<pattern:int,gap:int,left:string,value:string>>"
    return F.when(F.col("text").rlike(pattern), F.filter(paired, lambda m: m["value"].isNotNull())).otherwise(F.array()).cast(kind)


def _digits() -> Column:
    return F.length(F.regexp_replace("value", "[^0-9]", ""))


def _valid() -> Column:
    """Whether a match of an exact pattern is one of its kind."""
    digits = "regexp_replace(value, '[^0-9]', '')"
    # Every second digit from the right counts double, less 9 if above 9.
    luhn = F.expr(f"aggregate(transform(split(reverse({digits}), ''), (d, i) -> coalesce(try_cast(d as int), 0) * (1 + i % 2)), 0, "
                  "(s, d) -> s + if(d > 9, d - 9, d)) % 10 = 0")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(F.col("pattern") == 0, True).when(F.col("pattern") == 1, F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(F.col("pattern") == 2, luhn).when(F.col("pattern") == 3, _digits().between(10, 15)))


def find_matches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All matches of all patterns, in one pass over the texts.

    Returns the documents (row_id, doc_id) and the matches: row_id, number (in
    EXACT, then CANDIDATES), start and end in characters, value, left (the text
    before), exact (whether a valid exact span, null for candidates), and the
    distance to the nearest exact span beside it. Candidates that overlap one
    are left out.
    """
    patterns = [*EXACT.values(), *(p for _, p in CANDIDATES)]
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = materialize(texts.select("row_id", "doc_id", F.concat(*(
        F.coalesce(_matches(k, p), F.array()) for k, p in enumerate(patterns))).alias("matches")), "pattern-matches")
    rows = (scanned.select("row_id", F.posexplode("matches").alias("place", "match")).select("row_id", "place", "match.*")
            .repartition("row_id"))
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row_id", "pattern").orderBy("place"))
    placed = rows.withColumn("end", upto).withColumn("start", F.col("end") - F.length("value")).withColumn("exact", _valid())
    # Sorted once in each direction, as frames that reach to the end take quadratic time.
    order = Window.partitionBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.expr("if(exact, end, null)")).over(order.orderBy("start", "pattern", "end"))
    after = F.min(F.expr("if(exact, start, null)")).over(order.orderBy(F.desc("start"), F.desc("pattern"), F.desc("end")))
    distance = F.least(F.col("start") - before, after - F.col("end"))
    found = placed.withColumn("distance", distance).where("exact is not null or distance is null or distance >= 0")
    return scanned.select("row_id", "doc_id"), found.select("row_id", "pattern", "start", "end", "value", "left", "exact", "distance")


def vote(matches: DataFrame, given_names: Collection[str] = GIVEN_NAMES, other_words: Collection[str] = OTHER_WORDS) -> DataFrame:
    """Add what each labeler says: 1 for personal data, 0 against, null for neither."""
    kind = F.element_at(F.array(*(F.lit(k) for k in [*EXACT, *(k for k, _ in CANDIDATES)])), F.col("pattern") + 1)
    spread = matches.groupBy("value").agg(F.count("*").alias("copies"))
    words = F.split(F.lower("value"), "[ -]")
    digits, candidate = _digits(), F.col("exact").isNull()
    date = F.col("value").rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$|^[0-9]{1,3}(?:[ .][0-9]{3})+$")
    phone = F.col("value").rlike(r"^\(?0|^\([0-9]+\)|^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$")
    return (matches.withColumn("kind", kind).join(spread, "value")
            .withColumn("form", F.when(candidate & (F.col("kind") == "phone"), F.when(date | ~digits.between(7, 13), 0).when(phone, 1))
                        .when(candidate & (F.col("kind") == "email"), F.col("value").rlike(r"(?i)\W(?:com|org|net|edu|gov|info|io|[a-z]{2})$").cast("int")))
            .withColumn("gazetteer", F.when(F.col("kind") == "name", F.when(F.arrays_overlap(words, F.array(*map(F.lit, other_words))), 0)
                                            .when(words[0].isin(*given_names), 1)))
            .withColumn("context", F.when(F.col("left").rlike(FOR), 1).when(F.col("left").rlike(AGAINST), 0))
            .withColumn("company", F.when(F.col("distance") <= CONTEXT, 1).when(F.col("distance").isNull(), 0))
            .withColumn("spread", F.when(F.col("copies") >= 10, 0).when(F.col("copies") <= 2, 1)).drop("copies")
            .withColumn("size", F.when(F.col("kind") == "name", F.size(words)).otherwise(F.least(digits, F.lit(16)))))


def estimate_labelers(patterns: DataFrame, rounds: int = 15, prior: float = 0.05) -> Column:
    """Estimate the labelers' reliability by expectation maximisation.

    ``patterns`` has each combination of votes with its count ``n``, and
    ``exact`` where the truth is known. Returns the chance, as an expression
    over the votes, that a span is personal data. Every labeler starts as right
    in 7 of 10 cases, which also counts as 20 cases seen.
    """
    rates = {name: (0.7, 0.3) for name in LABELERS}
    share = prior
    for _ in range(rounds):
        chance = F.when(F.col("exact").isNotNull(), F.col("exact").cast("double")).otherwise(_posterior(rates, share))
        known = patterns.withColumn("chance", chance)
        yes, no = F.col("n") * F.col("chance"), F.col("n") * (1 - F.col("chance"))
        open_n = F.expr("if(exact is null, n, 0)")
        sums = known.agg(
            *(F.coalesce(F.sum(F.when(F.col(name) == v, w)), F.lit(0.0)).alias(f"{name}_{v}_{c}") for name in LABELERS for v in (0, 1) for c, w in (("yes", yes), ("no", no))),
            F.coalesce(F.sum(open_n * F.col("chance")), F.lit(0.0)).alias("positive"), F.coalesce(F.sum(open_n), F.lit(0)).alias("open")).first()
        rates = {name: tuple((sums[f"{name}_1_{c}"] + 20 * start) / (sums[f"{name}_1_{c}"] + sums[f"{name}_0_{c}"] + 20)
                             for c, start in (("yes", 0.7), ("no", 0.3))) for name in LABELERS}
        share = min(0.5, (sums["positive"] + 20 * prior) / (sums["open"] + 20))
    return _posterior(rates, share)


def _posterior(rates: dict[str, tuple[float, float]], share: float) -> Column:
    odds = F.lit(share / (1 - share))
    for name, (yes, no) in rates.items():
        odds = odds * F.when(F.col(name) == 1, yes / no).when(F.col(name) == 0, (1 - yes) / (1 - no)).otherwise(1.0)
    return odds / (1 + odds)


def _features(rows: DataFrame) -> DataFrame:
    votes = [F.col(name) == v for name in LABELERS for v in (1, 0)]
    shape = [*(F.col("kind") == k for k in ("email", "phone", "name")), F.col("size")]
    named = rows.select("*", *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f) for f, c in zip(FEATURES, [*votes, *shape])))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(named)


def judge_candidates(voted: DataFrame) -> DataFrame:
    """Add ``score``, the classifier's chance that a candidate is personal data.

    It learns from all distinct combinations of votes, kind and size, each
    counted as often as it occurs and labelled by :func:`estimate_labelers`."""
    shapes = materialize(voted.groupBy("exact", "kind", "size", *LABELERS).agg(F.count("*").alias("n")), "vote-patterns")
    candidates = voted.where("exact is null")
    if shapes.where("exact is null").isEmpty():
        return candidates.withColumn("score", F.lit(0.0))
    labelled = shapes.where("exact is null").withColumn("chance", estimate_labelers(shapes))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("chance")).alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("chance"))).alias("weight"))))
    training = _features(labelled.select("*", both.alias("case")).select("*", "case.*"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(training)
    return model.transform(_features(candidates)).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, threshold: float = 0.5, given_names: Collection[str] = GIVEN_NAMES,
                       other_words: Collection[str] = OTHER_WORDS) -> DataFrame:
    """Find the personal data in whole texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: doc_id and spans, an array of start, rank (the kind's
    place in ``KINDS``), end, kind, value, exact and score, in this order.
    Places count characters from 0; ``end`` is the first one after the span.
    Exact spans have score 1. Of the others those with at least ``threshold``
    are returned; they never overlap an exact one. Null and empty texts have no
    spans. ``given_names`` and ``other_words`` are the gazetteers, in lower case.
    """
    rows, matches = find_matches(docs)
    voted = materialize(vote(matches, given_names, other_words), "votes")
    exact = voted.where("exact").withColumn("score", F.lit(1.0))
    learned = judge_candidates(voted).where(F.col("score") >= threshold)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    columns = ["start", rank.alias("rank"), "end", "kind", "value", F.col("exact").isNotNull().alias("exact"), "score"]
    spans = (exact.select("row_id", F.struct(*columns).alias("span")).union(learned.select("row_id", F.struct(*columns).alias("span")))
             .groupBy("row_id").agg(F.sort_array(F.collect_list("span")).alias("spans")))
    return rows.join(spans, "row_id", "left").select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
