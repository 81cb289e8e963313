"""Quality rules for texts: repetition limits and a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into buckets.  Their frequencies in trusted
documents and in the whole corpus give each bucket a log ratio, and the mean
ratio of a text says whether it reads more like the trusted documents than the
corpus does.  A few insults vanish in such a mean, so toxic texts are found by
their strongest n-grams instead.  Every text is decided by fixed thresholds,
never by a draw.
All steps are built-in column functions.
"""

from __future__ import annotations

import string
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 8192
#: Trusted documents whose n-grams define the target; their ids are broadcast.
TRUSTED_ROWS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Mean log ratio per n-gram below which a text is dropped.
THRESHOLD = -0.045
#: Documents of each kind, toxic and not, that toxic n-grams are learned from.
JUDGED_ROWS = 10_000
#: Toxic n-grams that every text is compared with, and the least weight of one.
TOXIC_GRAMS, LEAST_TOXIC = 2000, 1.0
#: A text is toxic if its STRONGEST toxic n-grams have this weight together; one clear insult has it alone.
STRONGEST, TOXIC_THRESHOLD = 3, 3.5
SYMBOLS = "#*$%&|<>"
_PUNCTUATION = string.punctuation + "“”„‘’«»…–—¡¿"
_SPACES = " \t\n\x0b\x0c\r"


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later expressions read instead of computing it again for each use."""
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(value)).alias(name))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, _SPACES[1:], " " * 5), " "), lambda w: w != "")


def _places(count: Column) -> Column:
    """0 to count - 1; empty if there are none."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def with_grams(docs: DataFrame) -> DataFrame:
    """Adds _hashes, one per word of ``text``, and _grams, the buckets of its words and word pairs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = _once(docs, "_hashes", F.transform(_words(text), lambda w: F.xxhash64(w)))
    single = F.transform("_hashes", lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(
        _places(F.size("_hashes") - 1),
        lambda i: F.pmod(F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1)), F.lit(BUCKETS)).cast("int"),
    )
    return _once(hashed, "_grams", F.concat(single, pairs))


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log ratio of each bucket's frequency in trusted documents to that in all of ``docs``, as an array.

    ``trusted`` has one column, doc_id.  Counts cover all rows of ``docs``; the
    table that leaves Spark has one row per bucket.
    """
    marks = trusted.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    flagged = docs.select("doc_id", "text").join(F.broadcast(marks.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    counts = (
        with_grams(flagged)
        .select(F.explode("_grams").alias("bucket"), F.coalesce("_trusted", F.lit(0)).alias("trusted"))
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    target, raw = {r.bucket: r.target for r in counts}, {r.bucket: r.raw for r in counts}
    # Without trusted documents there is nothing to compare with, and all weights are 0.
    ratio = (sum(raw.values()) + BUCKETS) / (sum(target.values()) + BUCKETS)
    known = any(target.values())
    logs = [log((target.get(b, 0) + 1) / (raw.get(b, 0) + 1) * ratio) if known else 0.0 for b in range(BUCKETS)]
    return F.split(F.lit(",".join(f"{x:.6g}" for x in logs)), ",").cast("array<double>")  # a constant to the planner


def _with_plain_grams(docs: DataFrame) -> DataFrame:
    """Adds _plain, the hashes of the words and word pairs of ``text`` without case and punctuation."""
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), _PUNCTUATION, " " * len(_PUNCTUATION))
    rows = _once(docs, "_single", F.transform(_words(F.lower(text)), lambda w: F.xxhash64(w)))
    pairs = F.transform(_places(F.size("_single") - 1), lambda i: F.xxhash64(F.get("_single", i), F.get("_single", i + 1)))
    return rows.withColumn("_plain", F.concat("_single", pairs)).drop("_single")


def toxic_grams(docs: DataFrame, judged: DataFrame) -> list[tuple[int, float]]:
    """(hash, weight) of the n-grams that tell toxic documents from others, strongest first.

    ``judged`` has the columns doc_id and toxic (1 or 0).  The weight is the log
    ratio of the shares of toxic and of other documents that have the n-gram,
    less two standard errors, so that chance finds in few documents have none.
    """
    kinds = judged.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    clean, toxic = (
        kinds.where(F.col("_toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(JUDGED_ROWS) for kind in (0, 1)
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(clean.unionByName(toxic)), "doc_id")
    marked = marked.withColumn("toxic", F.col("_toxic").cast("long"))
    totals = marked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_other = totals[0] or 0, totals[1] or 0
    toxic, other = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    weight = F.log(toxic / other * ((n_other + 1) / (n_toxic + 1))) - 2 * F.sqrt(1 / toxic + 1 / other)
    found = (
        _with_plain_grams(marked).select("toxic", F.explode(F.array_distinct("_plain")).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .select("gram", weight.alias("weight"))
        .where(F.col("weight") >= LEAST_TOXIC)
    )
    return [(r.gram, r.weight) for r in found.orderBy(F.desc("weight"), "gram").limit(TOXIC_GRAMS).collect()]


def _with_toxicity(rows: DataFrame, grams: list[tuple[int, float]]) -> DataFrame:
    """Adds toxicity, the weight of the strongest toxic n-grams in ``text`` together."""
    if not grams:
        return rows.withColumn("toxicity", F.lit(0.0))
    known = F.split(F.lit(",".join(str(g) for g, _ in grams)), ",").cast("array<bigint>")
    weights = F.split(F.lit(",".join(f"{w:.6g}" for _, w in grams)), ",").cast("array<double>")
    rows = _with_plain_grams(rows)
    found = F.transform(
        F.array_intersect("_plain", known), lambda g: F.get(weights, (F.array_position(known, g) - 1).cast("int"))
    )
    strongest = F.slice(F.sort_array(found, asc=False), 1, STRONGEST)
    return rows.withColumn("toxicity", F.aggregate(strongest, F.lit(0.0), lambda s, w: s + w)).drop("_plain")


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside runs of three words that the text holds twice or more.

    Each run's hash and place share one number, so that sorting brings equal runs
    together; as many bits as the text's length needs hold the place.
    """
    rows = rows.withColumn("_bits", F.length(F.bin(F.size("_hashes").cast("long"))))
    runs = F.transform(
        _places(F.size("_hashes") - 2),
        lambda i: F.call_function(
            "shiftleft",
            F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
            F.col("_bits"),
        )
        + i,
    )
    rows = _once(rows, "_runs", F.sort_array(runs))

    def run(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("_bits"))

    again = F.filter(
        "_runs",
        lambda x, i: F.coalesce(run(x) == run(F.get("_runs", i - 1)), F.lit(False))
        | F.coalesce(run(x) == run(F.get("_runs", i + 1)), F.lit(False)),
    )
    place = F.transform(again, lambda x: x - F.call_function("shiftleft", run(x), F.col("_bits")))
    rows = _once(rows, "_runs", F.sort_array(place))
    covered = F.aggregate(
        F.transform("_runs", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_runs", i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return rows.withColumn("n_repeat_words", covered).drop("_bits", "_runs")


def apply_rules(
    docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, judged: DataFrame | None = None
) -> DataFrame:
    """Judges each text of ``docs(doc_id, text)`` against the trusted documents ``trusted(doc_id)``.

    With ``judged(doc_id, toxic)``, texts that read like its toxic documents are
    not kept either.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words, base_failed (too
    short or too repetitive), kept, log_ratio and toxicity, one row per input row.  Words
    end at ASCII white space.  A null text has no words and fails, as does an
    empty one.  Other columns of ``docs`` are ignored.
    """
    weights = bucket_weights(docs, trusted)
    insults = toxic_grams(docs, judged) if judged is not None else []
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACES, "") != "")
    rows = docs.select(
        "doc_id",
        "text",
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.explode(F.array(lines)).alias("_lines"),
    ).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    rows = with_grams(_with_toxicity(rows.drop("_lines"), insults)).drop("text")
    total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(weights, g))
    rows = rows.withColumn("log_ratio", total / F.greatest(F.size("_grams"), F.lit(1))).drop("_grams")
    rows = _repeated_words(rows).withColumn("n_words", F.size("_hashes").cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return rows.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("log_ratio") >= threshold) & (F.col("toxicity") < TOXIC_THRESHOLD)).alias("kept"),
        "log_ratio", "toxicity",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, judged against those labelled as good and as toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return apply_rules(spark.read.parquet(f"{tables}/documents.parquet"), trusted, judged=labels.select("doc_id", "toxic"))
