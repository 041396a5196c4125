"""Document quality by weak supervision.

Rules look at one property each and vote that a document is junk (-1), that it
is clean (+1), or abstain (0). No rule decides alone: expectation-maximisation
estimates from the votes on all documents how each rule votes on junk and on
clean documents, and a document is kept unless it is then more probably junk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import read_raw, saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A property of the text, and when it speaks for junk and for clean text.
RULES: dict[str, tuple[str, str, str]] = {
    "symbols_per_word": ("n_symbols / n_words", "> 0.2", ""),
    "letters_share": ("1 - n_marks / word_chars", "< 0.88", "> 0.93"),
    "capitals_share": ("n_capitals / word_chars", "> 0.4", ""),
    "exclamations_per_word": ("n_exclamations / n_words", "> 0.3", ""),
    "repeated_share": ("n_repeat_words / n_words", "> 0.3", "< 0.15"),
    "repeated_lines_share": ("n_dup_lines / n_lines", "> 0.3", ""),
    "word_length": ("word_chars / n_words", "> 15", ""),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_marks", "n_capitals", "n_exclamations"]
ROUNDS = 100
PRIOR_VOTES = 5.0  # each vote counts as seen this often before any document is


def _without(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns MEASURES, in a struct `measures`, from the column `text` (null: empty).

    The work is one pass of built-in functions over each row. Repeated
    three-word windows are found by sorting their hashes within the row.
    """
    t = F.coalesce(F.col(text).cast("string"), F.lit(""))
    step = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        _without(t, r"\p{L}\p{M}\p{N}\x20\x09-\x0D").alias("marks"),
        F.length(_without(t, r"^\p{Lu}")).alias("n_capitals"),
    )
    words, n = F.col("words"), F.size("words")
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    step = step.select(
        "row", "marks", "n_capitals", n.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        windows.alias("windows"))
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn(
        "windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    same = F.col("windows")
    step = step.withColumn("windows", F.transform(
        F.filter(same, lambda x, k: F.coalesce(x["h"] == F.get(same, k - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(same, k + 1)["h"], F.lit(False))),
        lambda x: x["i"]))
    covered = F.aggregate(
        F.sort_array("windows"), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"])
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    marks = F.col("marks")
    step = step.withColumns({
        "n_marks": F.length(marks),
        "n_symbols": F.length(marks) - F.length(F.translate(marks, SYMBOLS, "")),
        "n_exclamations": F.length(marks) - F.length(F.translate(marks, "!", "")),
    })
    return step.select("row.*", F.struct(*[F.col(m).cast("long").alias(m) for m in MEASURES]).alias("measures"))


def votes(measures: str = "measures") -> Column:
    """One vote per rule, in a struct; a rule whose property is undefined abstains."""
    out = []
    for name, (value, junk, clean) in RULES.items():
        for m in MEASURES:
            value = value.replace(f"/ {m}", f"/ nullif({measures}.{m}, 0)").replace(f"{m} /", f"{measures}.{m} /")
        clean = f"when {value} {clean} then 1" if clean else ""
        out.append(F.expr(f"cast(case when {value} {junk} then -1 {clean} else 0 end as tinyint)").alias(name))
    return F.struct(*out)


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Fit by expectation-maximisation how junk and clean documents get their votes.

    `patterns` holds each combination of votes with its number of documents.
    Returns the bias and, for each rule, the weight of each vote, whose sum is
    the log-odds that a document is clean. The first guess is the majority.
    """
    clean = [1 / (1 + math.exp(-2 * sum(v) - 1)) for v, _ in patterns]
    n_rules = len(patterns[0][0]) if patterns else len(RULES)
    bias, weights = 1.0, [{-1: -2.0, 0: 0.0, 1: 2.0} for _ in range(n_rules)]
    for _ in range(ROUNDS if patterns else 0):
        kept = sum(p * n for p, (_, n) in zip(clean, patterns))
        junk = sum((1 - p) * n for p, (_, n) in zip(clean, patterns))
        bias = math.log((kept + PRIOR_VOTES) / (junk + PRIOR_VOTES))
        for r in range(n_rules):
            for vote in (-1, 0, 1):
                k = sum(p * n for p, (v, n) in zip(clean, patterns) if v[r] == vote)
                j = sum((1 - p) * n for p, (v, n) in zip(clean, patterns) if v[r] == vote)
                weights[r][vote] = math.log((k + PRIOR_VOTES) / (kept + 3 * PRIOR_VOTES)
                                            * (junk + 3 * PRIOR_VOTES) / (j + PRIOR_VOTES))
        odds = [bias + sum(w[x] for w, x in zip(weights, v)) for v, _ in patterns]
        clean = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return bias, weights


def judged(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """All rows and columns, with the structs `measures` and `verdict` (base_failed, quality, kept).

    quality is the probability that the document is clean. base_failed marks
    texts of fewer than MIN_WORDS words, or with more than
    MAX_REPEATED_PERCENT percent of their words in repeated three-word
    windows; they are never kept. A null text counts as empty. Rows are judged
    one by one, repeated ones alike. Input columns called measures or verdict
    are replaced. Without `with_text`, the column text is left out.
    """
    rows = measured(docs.drop("measures", "verdict", "votes"))
    rows = saved((rows if with_text else rows.drop("text")).withColumn("votes", votes()), "measured")
    # At most 3 ** len(RULES) combinations of votes exist, whatever the input.
    counts = rows.groupBy("votes").count().collect()
    bias, weights = estimate(sorted((tuple(r["votes"]), r["count"]) for r in counts))
    odds = F.lit(bias)
    for name, weight in zip(RULES, weights):
        vote = F.col("votes")[name]
        odds += F.when(vote < 0, weight[-1]).when(vote > 0, weight[1]).otherwise(weight[0])
    failed = F.expr(f"measures.n_words < {MIN_WORDS} or "
                    f"100 * measures.n_repeat_words > {MAX_REPEATED_PERCENT} * measures.n_words")
    quality = 1 / (1 + F.exp(-odds))
    return rows.withColumn("verdict", F.struct(
        failed.alias("base_failed"), quality.alias("quality"),
        (~failed & (quality >= 0.5)).alias("kept"))).drop("votes")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns as they were."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return judged(rows, with_text=False).where("verdict.kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the rules measure in each document, and whether it is kept."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return judged(docs, with_text=False).select("doc_id", *[f"measures.{m}" for m in MEASURES[:5]],
                       "verdict.base_failed", "verdict.kept", "verdict.quality")
