"""Secrets in documents: candidate strings judged by a random forest.

Candidates are long words and all values assigned to a credential's name. Their shape, the share of dictionary
words in them, the document's path and the neighbouring words are features of
a random forest that removes false positives such as card numbers, identifiers
and checksums. Everything here is built from Spark's own functions and models.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize

#: Characters of a candidate: base64, hexadecimal and common key formats.
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"

#: Names that credentials are assigned to.
CREDENTIAL_NAMES = "(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i)))"

#: Such a name up to its value, and the value: all that is in quotes, or up to the next space.
ASSIGNED = (CREDENTIAL_NAMES + r"""([\w.-]*+["'`\])]*+\s{0,3}(?::=|=>|==?|:)\s{0,3}(?:(?:bearer|basic)\s+)?["'`]?)"""
            r"""((?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')|(?<=`)[^`\n]++(?=`)|[^\s"'`]\S*+)""")

#: Stand around assigned values, and for the spaces and tabs in them, while a text is split into words.
MARK, INNER = "\x01", "\x02\x03"

#: Common words of identifiers, file names and placeholders.
DICTIONARY = ("account address admin album article author backup build cache change class client column commit config content "
              "count customer data date default demo document domain dummy email error example file first folder function "
              "group header host image index input item label last level line list local master message model name number "
              "object order output package page parent path placeholder post product profile project public query record "
              "release report request response result sample search section server service session sheet state status "
              "string style system table target template test text time title type update user value version video "
              "view window word").split()

#: Names of values that look random but are no secrets.
OPEN_NAMES = (r"(?i)(commit|revision|checksum|digest|integrity|etag|fingerprint|uuid|guid|\bsha-?[0-9]*\b|\bmd5\b|\bhash\b|\bcrc)")

FEATURES = ["length", "distinct_share", "digit_share", "upper_share", "vowel_share", "transitions", "hexadecimal",
            "dictionary_share", "test_path", "open_name_before", "credential_before", "assigned", "quoted"]

#: What labels taken from the text follow from, or go along with.
CONTEXT_FEATURES = ["credential_before", "assigned", "quoted"]

#: Labelled findings of each class that the forest learns from at most.
TRAINING_FINDINGS = 10_000


def _share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate with its features.

    Reads ``doc_id``, ``text`` and the column named by ``path``, which may be
    null. Returns doc_id, word_no (the candidate's place among the words of
    the text, where an assigned value is one word), value, text_key (the text's xxhash64) and ``FEATURES``.
    """
    # A one-element array binds the words to a name, so each text is split once.
    near = F.expr(
        r"flatten(transform(array(split(text, '\\s+')), words -> transform("
        f"filter(sequence(0, size(words) - 1), i -> contains(words[i], '{MARK}') or length(words[i]) >= 16 and words[i] rlike '{CANDIDATE}'), "
        "i -> struct(i as word_no, words[i] as word, concat_ws(' ', slice(words, greatest(i - 1, 1), least(i, 2))) as before))))")
    # Every second piece of a marked text is an assigned value.
    pieces = F.split(F.regexp_replace(F.translate("text", MARK + INNER, "   "), ASSIGNED, f"$1$2{MARK}$3{MARK}"), MARK)
    marked = F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.concat(F.lit(MARK), F.translate(p, " \t", INNER), F.lit(MARK))).otherwise(p)), "")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                        F.lower(F.coalesce(F.col(path).cast("string"), F.lit(""))).alias("path")).where("text is not null")
    found = (texts.select("doc_id", F.xxhash64("text").alias("text_key"), "path", marked.alias("text")).select("doc_id", "text_key", "path", F.explode(near).alias("near"))
             .select("doc_id", "text_key", "path", "near.*")
             .withColumn("named", F.regexp_extract_all("word", F.lit(f"{MARK}([^{MARK}]+){MARK}")))
             .withColumn("value", F.explode(F.array_distinct(F.concat("named", F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"))))))
             .select("doc_id", "text_key", "word_no", "path", *(F.translate(c, INNER + MARK, " \t").alias(c) for c in ("word", "before", "value"))))
    runs = F.col("value")
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, kind, mark)
    context = F.concat_ws(" ", "before", F.expr("substring_index(word, value, 1)"))
    return found.select(
        "doc_id", "word_no", "value", "text_key",
        F.length("value").cast("double").alias("length"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("distinct_share"),
        _share("[0-9]").alias("digit_share"), _share("[A-Z]").alias("upper_share"), _share("[AEIOUaeiou]").alias("vowel_share"),
        (F.length(runs) / F.length("value")).alias("transitions"),
        F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hexadecimal"),
        _share("(?i)" + "|".join(DICTIONARY)).alias("dictionary_share"),
        F.col("path").rlike("test|example|sample|fixture|mock|docs?/").cast("double").alias("test_path"),
        context.rlike(OPEN_NAMES).cast("double").alias("open_name_before"),
        context.rlike(CREDENTIAL_NAMES).cast("double").alias("credential_before"),
        context.rlike("[=:]").cast("double").alias("assigned"),
        F.col("word").rlike("[\"'`]").cast("double").alias("quoted"))


def label_by_assignment(candidates: DataFrame) -> DataFrame:
    """Label candidates where the text itself tells.

    Values assigned to a credential's name are secrets (1), but placeholders
    made of dictionary words or of few characters are not (0). Values neither
    assigned nor near such a name are none (0) if they don't look random, or if a name of
    ``OPEN_NAMES`` stands before them. Other random ones may be keys that stand
    alone. The rest gets no label and is left out."""
    assigned = F.col("assigned") * F.col("credential_before") == 1
    placeholder = (F.col("dictionary_share") >= 0.5) | (F.col("distinct_share") * F.col("length") <= 3)
    random = (F.col("transitions") >= 0.3) & (F.col("dictionary_share") < 0.3)
    alone = (F.col("assigned") == 0) & (F.col("credential_before") == 0)
    shown = F.when(assigned & placeholder, 0.0).when(assigned & ~F.col("value").rlike("^[A-Za-z]?[a-z]*$"), 1.0).when(alone & (~random | (F.col("open_name_before") == 1)), 0.0)
    return candidates.withColumn("label", shown).where("label is not null")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", threshold: float = 0.5,
                 training_findings: int = TRAINING_FINDINGS) -> DataFrame:
    """Find the secrets in whole texts.

    ``labelled`` holds reviewed findings: rows of :func:`find_candidates` with
    ``label`` 1 for secrets and 0 for false positives. Without it, candidates
    of ``docs`` are labelled by :func:`label_by_assignment`, and the forest does
    not see ``CONTEXT_FEATURES``, as it would only repeat that rule. It learns
    from at most ``training_findings`` distinct values of each label, taken
    in the order of their hashes.

    Returns per candidate: doc_id, word_no, value, score (0 to 1), secret
    (score >= ``threshold``) and text_key. If all labels are the same, that label is the
    score; without labels it is 0. Null and empty texts have no candidates;
    repeated rows give repeated findings.
    """
    candidates = materialize(find_candidates(docs, path), "candidates")
    known = label_by_assignment(candidates) if labelled is None else labelled
    features = [f for f in FEATURES if labelled is not None or f not in CONTEXT_FEATURES]
    values = known.groupBy("value").agg(F.max("label").alias("label"), *(F.max(f).alias(f) for f in FEATURES))
    chosen = [values.where(F.col("label") == k).orderBy(F.xxhash64("value"), "value").limit(training_findings) for k in (0, 1)]
    training = materialize(chosen[0].union(chosen[1]), "labelled-findings")
    labels = [r.label for r in training.select("label").distinct().collect()]
    if len(labels) < 2:
        scored = candidates.withColumn("score", F.lit(float(labels[0]) if labels else 0.0))
    else:
        assemble = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, featureSubsetStrategy="onethird", seed=17)
        model = forest.fit(assemble.transform(training))
        scored = model.transform(assemble.transform(candidates)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "word_no", "value", "score", (F.col("score") >= threshold).alias("secret"), "text_key")


def redact_secrets(docs: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every found secret in the texts by ``mark``; all columns stay.
    A value that is part of another one is replaced after it."""
    values = findings.where("secret").groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("found_secrets"))
    # The columns stay together, so none can clash with those joined.
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(materialize(values, "secrets-by-text"), "text_key", "left")
    clean = F.aggregate(F.coalesce("found_secrets", F.array()), F.col("doc")["text"],
                        lambda text, s: F.replace(text, s["value"], F.lit(mark)))
    return joined.select(*((clean if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns))
