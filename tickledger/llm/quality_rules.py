"""Quality rules whose cutoffs are guaranteed to reject few good documents.

Each rule rejects documents in which some share, such as that of repeated words,
exceeds a cutoff. Documents labelled good are a holdout: for every group of
documents and every rule, the strictest cutoff is taken for which an exact
binomial test rules out that more than the allowed share of good documents is
rejected. The tests of all groups and rules share one error probability. Within
a rule, cutoffs are tried from the mildest on, which needs no further
correction. A group with fewer labels than the rules need one by one gets a common
cutoff for all of them, tested as one rule; with too few for any guarantee, it
keeps its documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.operators.joins import broadcast_if_small
from tickledger.session import ensure_checkpoint_dir

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Rule -> its share, over the measures of `measure`.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
ALL = "all"
CUTOFFS = [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01]


def _repeated(windows: str, at: Column) -> Column:
    """Whether the sorted window at a place equals one of its neighbours."""
    here = F.get(F.col(windows), at)["hash"]
    return F.coalesce(F.get(F.col(windows), at - 1)["hash"] == here, F.lit(False)) | F.coalesce(
        F.get(F.col(windows), at + 1)["hash"] == here, F.lit(False)
    )


def _kept_chars(kind: str) -> Column:
    """Number of characters of a kind in the text."""
    return F.length(F.regexp_replace("text", f"[^{kind}]+", "")).cast("long")


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Measures of every whole text, beside the columns `keep`.

    Words are runs of characters other than space and the control characters
    9-13. A word is repeated if it lies in a run of five words that the text
    holds twice or more. A null text has no words and no lines.
    """
    text = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _kept_chars("#*$%&|<>").alias("n_symbols"),
        _kept_chars("A-Z").alias("n_capitals"),
        _kept_chars("!").alias("n_exclamations"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("codes"),
    )
    windows = words.withColumn(
        "windows",
        F.transform(
            F.slice("codes", 1, F.greatest(F.size("codes") - (WINDOW - 1), F.lit(0))),
            lambda code, i: F.xxhash64(code, *(F.get(F.col("codes"), i + k) for k in range(1, WINDOW))),
        ),
    )
    # Only texts with a repeated window need sorting.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("hash"), i.alias("at")))),
        ),
    ).withColumn(
        "starts",
        F.sort_array(F.transform(F.filter("ordered", lambda _, i: _repeated("ordered", i)), lambda window: window["at"])),
    )
    covered = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - at, F.lit(WINDOW))))
    return ordered.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def log_factorial(n: Column) -> Column:
    """ln n!, exact to 20 and by Stirling's series, to 11 digits, beyond."""
    x = n.cast("double")  # the cube of some 300,000 documents exceeds a long
    series = x * F.log(x) - x + 0.5 * F.log(2 * 3.141592653589793 * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial with n trials and probability `share`; 1 where k is no less than expected.

    The terms shrink fast below k, so their sum runs down from k for fourteen
    standard deviations at most.
    """
    term = F.exp(
        log_factorial(n)
        - log_factorial(k)
        - log_factorial(n - k)
        + k * F.log(F.lit(share))
        + (n - k) * F.log(F.lit(1 - share))
    )
    steps = F.least(k, (30 + 14 * F.sqrt(n * share)).cast("long"))
    tail = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps),
        F.struct(F.lit(0.0).alias("total"), term.alias("term")),
        lambda sum_, i: F.struct(
            (sum_["total"] + sum_["term"]).alias("total"),
            (sum_["term"] * (k - i) / (n - k + i + 1) * ((1 - share) / share)).alias("term"),
        ),
        lambda sum_: sum_["total"],
    )
    return F.when(k >= n * share, F.lit(1.0)).otherwise(tail)


def certified_cutoffs(good: DataFrame, group: str, max_rejected: float, error: float) -> DataFrame:
    """The strictest safe cutoff of each rule: one row per group, a column per rule, null where none is safe.

    `good` has the measures of documents labelled good, and `max_rejected` is
    the share of them that all rules together may reject in each group.
    """
    tried = [(rule, i, cutoff) for rule in [*RULES, ALL] for i, cutoff in enumerate(CUTOFFS)]
    shares = {rule: F.expr(ratio) for rule, ratio in RULES.items()}
    shares[ALL] = F.greatest(*shares.values())
    rejected = [F.count_if(shares[rule] > cutoff).alias(f"{rule}_{i}") for rule, i, cutoff in tried]
    counts = good.groupBy(group).agg(F.count("*").alias("n"), *rejected)
    # What each rule may reject if they are tested apart, and whether a group has labels enough for that.
    alone, error_of_group = max_rejected / len(RULES), F.lit(error) / F.count("*").over(Window.partitionBy())
    counts = counts.withColumn("error", error_of_group).withColumn("apart", F.pow(F.lit(1 - alone), "n") <= F.col("error") / len(RULES))
    trials = [
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule}_{i}").alias("k")) for rule, i, cutoff in tried
    ]
    tests = counts.select(group, "n", "error", "apart", F.inline(F.array(*trials)))
    together = F.col("rule") == ALL
    safe = tests.where(
        F.when(together, ~F.col("apart") & (chance_of_at_most(F.col("k"), F.col("n"), max_rejected) <= F.col("error"))).otherwise(
            F.col("apart") & (chance_of_at_most(F.col("k"), F.col("n"), alone) <= F.col("error") / len(RULES))
        )
    )
    return safe.groupBy(group).agg(
        *(F.min(F.when(together | (F.col("rule") == rule), F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES)
    )


def judge(
    documents: DataFrame, labels: DataFrame, group: str = "lang", max_rejected: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Measures and verdict for every document.

    Takes documents (doc_id, text and the column `group`) and labels (doc_id,
    quality: 1 for good). Returns doc_id, the measures, base_failed (fewer than
    10 words, or more than a fifth of them repeated) and kept: false if
    base_failed or if any rule's share exceeds its group's cutoff. A null text
    has no words, so it fails. Documents with a null group form a group; labels
    without an id or quality don't count, and a document labelled twice counts
    by its lower label.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measures = measure(documents, ["doc_id", group]).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    )
    measures = measures.checkpoint()
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    holdout = measures.where(~F.col("base_failed")).join(good, "doc_id")
    cutoffs = certified_cutoffs(holdout, group, max_rejected, error).withColumnRenamed(group, "of_group").checkpoint()
    judged = measures.join(broadcast_if_small(cutoffs, 10_000), F.col(group).eqNullSafe(F.col("of_group")), "left")
    exceeded = reduce(
        Column.__or__, (F.coalesce(F.expr(ratio) > F.col(f"max_{rule}"), F.lit(False)) for rule, ratio in RULES.items())
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~exceeded).alias("kept"),
    )
