"""Quality rules for documents, judged together with their host.

Every document is measured and checked against rules of its own. Documents
that fail a base rule are rejected. Softer signs of low quality are weak
evidence in one document, but not on a host where they are common: a host's
rate of documents with such signs is shrunk towards the rate of all hosts by a
beta prior, whose strength is estimated from how much hosts differ. On a host
whose shrunk rate is high, documents with a sign are rejected as well.
Documents without any sign are always kept.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.sources.run_tables import RunTables

#: White space between words.
SPACES = " \t\n\x0b\f\r"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ``SPACES``."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur again in the text.

    Runs are sorted together with their positions, so that equal ones are
    neighbours; the positions of repeated runs, in order, then cover three
    words each, less what the next one covers too.
    """
    n = F.size(words) - WINDOW + 1
    runs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.concat_ws(" ", *[F.get(words, i + k) for k in range(WINDOW)]).alias("run"), i.alias("at")
        ),
    )

    def covered(found: Column) -> Column:
        def repeated(run: Column, i: Column) -> Column:
            same_before = F.coalesce(F.get(found, i - 1)["run"] == run["run"], F.lit(False))
            return same_before | F.coalesce(F.get(found, i + 1)["run"] == run["run"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(found, repeated), lambda run: run["at"]))
        return _let(
            starts,
            lambda at: F.aggregate(
                F.transform(at, lambda start, i: F.least(F.coalesce(F.get(at, i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0),
                lambda total, step: total + step,
            ),
        )

    return F.when(n < 2, F.lit(0)).otherwise(_let(F.sort_array(runs), covered)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = _let(
        words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))
    )
    return {
        "_words": counted,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
    }


def judge(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_host_rate: float = 0.3,
    carry: str | None = None,
) -> DataFrame:
    """One row per document: its id, the measures, ``base_failed``, ``signs``, ``host_rate`` and ``kept``.

    Base rules: at least ``min_words`` words, and at most
    ``max_repeated_percent`` hundredths of them in repeated runs of three
    words. ``signs`` counts softer ones: over a tenth of the characters are
    symbols, over 30 percent of the lines repeat an earlier one, words are
    under 2 or over 15 characters long on average, or over a quarter of the
    words are in repeated runs. ``kept`` is false if a base rule failed, or if
    there is a sign and the host's shrunk rate is over ``max_host_rate``. Null
    texts have no words and fail; documents without a host share one. With
    ``carry``, a column of this name holds each document's whole row.
    """
    tables = RunTables(docs.sparkSession, "host_rules")
    body = F.coalesce(F.col(text), F.lit(""))
    whole = [F.struct("*").alias("_row")] if carry else []
    measured = docs.select(F.col(doc_id).alias("_id"), F.col(host).alias("_host"), body.alias("_text"), *whole)
    measured = measured.select(*[c for c in measured.columns if c != "_text"], *[column.alias(name) for name, column in measures(F.col("_text")).items()])
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    letters = F.col("word_chars")
    signs = [
        F.col("n_symbols") * 10 > letters,
        F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
        (letters < n * 2) | (letters > n * 15),
        repeated * 4 > n,
    ]
    measured = tables.keep(
        measured.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")})
        .withColumn("base_failed", (n < min_words) | (repeated * 100 > n * max_repeated_percent))
        .withColumn("signs", sum((sign.cast("int") for sign in signs), F.lit(0)))
        .drop("_words")
    )

    hosts = measured.groupBy("_host").agg(
        F.count("*").alias("docs"), F.sum((F.col("base_failed") | (F.col("signs") > 0)).cast("long")).alias("failed")
    )
    # Beta prior by moments: the mean rate, and its variance between hosts beyond chance.
    rate = F.col("failed") / F.col("docs")
    prior = hosts.agg(
        (F.sum("failed") / F.sum("docs")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("docs")).alias("noise"),
    ).first()
    mean = min(max(prior["mean"] or 0.0, 1e-6), 1 - 1e-6)
    between = max(prior["variance"] - mean * (1 - mean) * (prior["noise"] or 0.0), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    verdicts = hosts.select(
        "_host", ((F.col("failed") + mean * strength) / (F.col("docs") + strength)).alias("host_rate")
    )

    same_host = F.col("m._host").eqNullSafe(F.col("v._host"))
    joined = measured.alias("m").join(verdicts.alias("v"), same_host)
    kept = ~F.col("base_failed") & ((F.col("signs") == 0) | (F.col("host_rate") <= max_host_rate))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select(F.col("_id").alias(doc_id), *counts, "base_failed", "signs", "host_rate", kept.alias("kept"), *([F.col("_row").alias(carry)] if carry else []))
