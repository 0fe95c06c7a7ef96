"""Quality filtering by weak supervision.

Seven cheap rules look at each text and vote *good* (1), *bad* (-1) or abstain
(0). Nobody says how far each rule can be trusted: expectation-maximisation
estimates that from how the rules agree over the whole corpus. A document stays
when its posterior probability of being good reaches one half and it passes two
hard base checks.

Everything that touches rows is built from DataFrame expressions. The fit sees
only a count per vote pattern, at most ``3 ** 7`` rows whatever the corpus.

Defined results for odd rows: a NULL text counts as empty, an empty text has no
words and fails the base check, repeated rows are scored alike, an empty table
gives an empty result. An input column named like an output column is replaced.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import write_and_read
from nimbus.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Votes good at or below ``good``, bad at or above ``bad``, else abstains."""

    name: str
    measure: str
    good: float
    bad: float


#: Every kind of junk should trip two rules or more: the fit trusts rules that agree.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.10),
    Rule("punctuation", "n_marks / word_chars", 0.06, 0.10),
    Rule("repeats", "n_repeat_words / n_words", 0.05, 0.20),
    Rule("duplicate_lines", "n_dup_lines / n_words", 0.005, 0.05),
    Rule("capitals", "n_upper / word_chars", 0.10, 0.30),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.20),
    Rule("few_words", "20 / n_words", 0.5, 1.5),
)


#: Weight of the prior as a share of the corpus, and how often a vote is expected
#: from a rule when the document is good, and when it is bad.
BELIEF = 0.02
PRIOR_VOTES = {-1: (0.05, 0.4), 0: (0.25, 0.4), 1: (0.7, 0.2)}


@dataclass(frozen=True)
class Model:
    """Log-odds of *good*: a base value plus one weight per rule and vote."""

    base: float
    weights: dict[str, dict[int, float]]


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in the text."""

    def covered(pairs: Column) -> Column:
        same = lambda k, j: F.get(pairs, k)["hash"] == F.get(pairs, j)["hash"]
        repeated = F.filter(
            pairs, lambda p, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False))
        )
        starts = F.sort_array(F.transform(repeated, lambda p: p["start"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda acc, s: F.struct(
                (s + WINDOW).alias("end"), (acc["words"] + s + WINDOW - F.greatest(s, acc["end"])).alias("words")
            ),
            lambda acc: acc["words"],
        )

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_bind(pairs, covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules and base checks need."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACES), "")
    # The last windows of a text are cut short; their lengths differ, so they equal no other.
    windows = lambda w: F.transform(w, lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, WINDOW))))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _bind(windows(w), _repeated_words).cast("long").alias("n_repeat_words"),
        ),
    )
    return (
        docs.withColumn("_counts", counts)
        .withColumns(
            {
                "n_words": F.col("_counts.n_words"),
                "word_chars": F.col("_counts.word_chars"),
                "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_counts.n_repeat_words"),
                "n_upper": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
                "n_marks": F.length(F.regexp_replace(whole, r"[\p{L}\p{N}\x20\x09-\x0D]+", "")).cast("long"),
                "n_exclamations": F.regexp_count(whole, F.lit("!")).cast("long"),
            }
        )
        .drop("_counts")
    )


def vote(measured: DataFrame) -> DataFrame:
    """Add one ``vote_<rule>`` column (1, 0 or -1) per rule."""
    return measured.withColumns(
        {
            f"vote_{r.name}": F.expr(
                f"CASE WHEN n_words = 0 THEN 0 WHEN {r.measure} <= {r.good}D THEN 1 "
                f"WHEN {r.measure} >= {r.bad}D THEN -1 ELSE 0 END"
            )
            for r in RULES
        }
    )


def fit(voted: DataFrame, rounds: int = 50) -> Model:
    """Estimate each rule's vote rates among good and bad documents.

    Documents that fail the base checks are left out: their fate is settled, and
    they would teach the fit to look for repetition only. ``BELIEF`` weighs a
    mild prior that rules are right more often than wrong, which also settles
    which of the two classes is the good one.
    """
    names = [r.name for r in RULES]
    patterns = [
        (tuple(row[f"vote_{n}"] for n in names), row["n"])
        for row in voted.where(~_base_failed())
        .groupBy(*(f"vote_{n}" for n in names))
        .agg(F.count("*").alias("n"))
        .collect()
    ]
    logistic = lambda x: 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))
    good = {p: logistic(2 + 1.5 * sum(min(v, 0) for v in p)) for p, _ in patterns}
    belief = BELIEF * sum(n for _, n in patterns) + 1
    base, weights = 0.0, {}
    for _ in range(rounds):
        n_good = sum(n * good[p] for p, n in patterns) + belief
        n_bad = sum(n * (1 - good[p]) for p, n in patterns) + belief
        base = math.log(n_good / n_bad)
        for k, name in enumerate(names):
            voting = {v: [(n, good[p]) for p, n in patterns if p[k] == v] for v in PRIOR_VOTES}
            weights[name] = {
                v: math.log((sum(n * g for n, g in voting[v]) + belief * if_good) / n_good)
                - math.log((sum(n * (1 - g) for n, g in voting[v]) + belief * if_bad) / n_bad)
                for v, (if_good, if_bad) in PRIOR_VOTES.items()
            }
        good = {p: logistic(base + sum(weights[name][v] for name, v in zip(names, p))) for p, _ in patterns}
    return Model(base, weights)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(voted: DataFrame, model: Model) -> DataFrame:
    """Add ``p_good``, ``base_failed`` and ``kept``."""
    odds = F.lit(model.base)
    for name, by_vote in model.weights.items():
        v = F.col(f"vote_{name}")
        odds = odds + F.when(v == 1, by_vote[1]).when(v == -1, by_vote[-1]).otherwise(by_vote[0])
    return voted.withColumns({"p_good": 1 / (1 + F.exp(-odds)), "base_failed": _base_failed()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )


def score(
    docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("*",), with_base_failed: bool = True
) -> DataFrame:
    """Measure, vote, fit on all rows and judge every row of ``docs``.

    The measured rows, with the columns in ``keep``, are stored once, so that
    no text is measured twice. Rows that fail the base checks teach the fit
    nothing; they can be left out where only good rows are wanted.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    wanted = keep if keep == ("*",) else (*keep, *measures, *(f"vote_{r.name}" for r in RULES))
    voted = vote(measure(docs, text)).select(*wanted)
    voted = write_and_read(voted if with_base_failed else voted.where(~_base_failed()), "quality")
    return judge(voted, fit(voted))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules accept, with their own columns."""
    inner = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(text).alias("_text"))
    return score(inner, "_text", keep=("_row",), with_base_failed=False).where("kept").select("_row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, votes and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    votes = [f"vote_{r.name}" for r in RULES]
    return score(docs, keep=("doc_id",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "p_good", *votes,
    )
