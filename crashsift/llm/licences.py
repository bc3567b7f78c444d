"""Find licence statements in documents with DataFrame functions only.

Texts are reduced to lower-case words joined by one space. A keyword check passes over most of
them; in the rest every place where some signature's opening words stand is a hit, and the
signatures with that opening are tried right there. Overlapping detections are settled by
priority: one that lies inside another of better or equal priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.llm.licence_rules import KEYWORDS, Rule, rules

#: Bytes between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Fixed phrases that are always counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Characters from an opening on within which a signature ends.
REACH = 300
#: How much a detection of each priority proves; a counted phrase alone proves the last.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def normal_text(text):
    """The words of a text in lower case, each between single spaces; one space if there are none."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _spaces(text):
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _words(phrases) -> str:
    """A pattern for any of the phrases, longer ones first."""
    return "(?:" + "|".join(sorted(phrases, key=lambda p: (-len(p), p))) + ")"


def _begins(parts: str, phrase: str):
    """Whether any of the parts begins with the words of the phrase."""
    return F.exists(parts, lambda part: F.startswith(F.concat(part, F.lit(" ")), F.lit(phrase + " ")))


def _proves(priority: int):
    return F.exists("detections", lambda d: d["priority"] == priority)


def licence_detections(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """One row per document: counted phrases and surviving detections.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``, ``base_labels`` of the fixed phrases;
    ``detections``: label, priority, and start and length in characters of the normal text. A
    null or empty text has no words and no detections. Repeated rows are each reported.
    """
    signatures = rules() if signatures is None else signatures
    normal, first = F.col("normal"), F.element_at("parts", 1)
    texts = (
        docs.select("doc_id", normal_text(F.col("text")).alias("normal"))
        .withColumn("n_words", F.greatest(_spaces(normal) - 1, F.lit(0)).cast("long"))
        .withColumn("candidate", normal.rlike(_words(KEYWORDS)))
        .withColumn("parts", F.when(F.col("candidate"), F.split(normal, f" (?={_words(PHRASES)} )")))
    )
    opening = _words({r.opening for r in signatures})
    found = F.size("parts") > 1
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_words",
        F.when(found, F.size("parts") - 1).otherwise(0).cast("long").alias("n_base"),
        F.when(found, _spaces(first)).cast("long").alias("first_word"),
        F.when(found, F.col("n_words") - _spaces(F.element_at("parts", -1))).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(_begins("parts", phrase), label) for phrase, label in sorted(PHRASES.items(), key=lambda x: x[1])])).alias("base_labels"),
        F.when(
            F.col("candidate"),
            F.arrays_zip(
                F.transform(F.split(normal, f" (?={opening} )"), lambda p: F.length(p) + 1).alias("length"),
                # The lookahead shows each hit the text from its own start, also where hits overlap.
                F.concat(F.array(F.lit("")), F.regexp_extract_all(normal, F.lit(f"(?s) (?=({opening} .{{0,{REACH}}}))"), F.lit(1))).alias("text"),
            ),
        ).alias("hits"),
    )
    kept = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    table = docs.sparkSession.createDataFrame(
        [(i, r.priority, r.label, r.opening.split(" ")[0], f"(?s)^(?:{r.pattern})(?= )") for i, r in enumerate(signatures)],
        "rule int, priority int, label string, first string, pattern string",
    )
    in_text = Window.partitionBy("row")
    tried = (
        scanned.select(*kept, F.posexplode_outer("hits").alias("k", "hit"))
        # Where a hit starts: after all parts before it.
        .withColumn("start", F.sum("hit.length").over(in_text.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("first", F.substring_index("hit.text", " ", 1))
        .join(F.broadcast(table), "first", "left")
        .withColumn("length", F.length(F.regexp_substr("hit.text", F.col("pattern"))))
        .withColumn("end", F.col("start") + F.col("length"))
    )
    earlier = in_text.orderBy("start", F.desc("end"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for priority in CONFIDENCE:
        reach = F.max(F.when(F.col("priority") <= priority, F.col("end"))).over(earlier)
        covered = covered | ((F.col("priority") == priority) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    return (
        tried.withColumn("covered", covered)
        .groupBy(*kept)
        .agg(F.sort_array(F.collect_list(F.when(F.col("end").isNotNull() & ~F.col("covered"), F.struct("start", "length", "priority", "label")))).alias("detections"))
        .drop("row")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names: counts and places of fixed phrases, and all labels found.

    ``score`` is the confidence of the strongest detection, 0 without any.
    """
    found = licence_detections(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = F.array_sort(F.array_union("base_labels", F.transform("detections", lambda d: d["label"])))
    score = F.when(F.col("n_base") > 0, min(CONFIDENCE.values())).otherwise(0.0)
    for priority, confidence in sorted(CONFIDENCE.items(), reverse=True):
        score = F.when(_proves(priority), confidence).otherwise(score)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"))
