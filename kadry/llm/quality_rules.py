r"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores the measurements
and one integer whose bit ``i`` says that rule ``i`` failed.  A policy is a
versioned set of rules: applying another one, or asking how many documents a
single rule costs, only takes bit operations on the ledger.

Words are runs of characters other than ``\x20`` and ``\x09-\x0D``.  A text
that is null, empty or blank has no words and fails the length rule; measures
relative to words are then zero.  All measures run over the whole text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Measurements of a text, in SQL over the columns made before them.  The
#: arrays ``_words`` and ``_windows`` are dropped again.
_WORDS = r"filter(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), w -> w != '')"
_HASHES = "transform(_words, w -> xxhash64(w))"
#: Hashes of all runs of eight words.
_WINDOWS = "transform(sequence(0, size(_hashes) - 8), i -> xxhash64(slice(_hashes, i + 1, 8)))"
#: Starts of the windows found twice or more, ascending: equal hashes meet in the sorted array.
_REPEATED = """
sort_array(filter(flatten(transform(
    array(sort_array(transform(_windows, (h, i) -> struct(h, i)))),
    s -> transform(s, (x, j) -> if(x.h = get(s, j - 1).h or x.h = get(s, j + 1).h, x.i, null))
)), i -> i is not null))
"""
#: Words covered by the repeated windows: each adds what the one before it left open.
_COVERED = f"""
aggregate({_REPEATED}, struct(0L as covered, -8 as last),
    (a, i) -> struct(a.covered + least(8, i - a.last) as covered, i as last), a -> a.covered)
"""
MEASURES = {
    "n_words": "cast(size(_words) as long)",
    "word_chars": "cast(length(translate({text}, ' \\t\\n\\u000B\\u000C\\r', '')) as long)",
    "n_symbols": "cast(length({text}) - length(translate({text}, '#*$%&|<>', '')) as long)",
    "n_capitals": "cast(length({text}) - length(translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) as long)",
    "n_lines": "cast(size(_lines) as long)",
    "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) as long)",
    "n_stutters": "cast(size(filter(_hashes, (h, i) -> h = get(_hashes, i - 1))) as long)",
    "n_repeat_words": f"if(size(array_distinct(_windows)) = size(_windows), 0L, {_COVERED})",
}

#: Rules by name, each true for a text that fails; a rule's bit is its place here, so new ones go last.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 100 * n_dup_lines > 50 * n_lines",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 30 * n_words",
}

#: Rules of each policy version.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "2": tuple(RULES),
}
CURRENT_POLICY = "2"


def _bits(rules: tuple[str, ...]) -> int:
    return sum(1 << place for place, rule in enumerate(RULES) if rule in rules)


def failed(policy: str = CURRENT_POLICY, failures: str = "failures") -> Column:
    """Whether the ledger's failures break a rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(_bits(POLICIES[policy]))) != 0


def _with_measures(df: DataFrame, text: str) -> DataFrame:
    """``df`` with its measurements and ``_failures``; all new names start with an underscore."""
    rows = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("_words", F.expr(_WORDS.format(text="_text")))
    rows = rows.withColumn("_hashes", F.expr(_HASHES))
    rows = rows.withColumn("_windows", F.expr(f"if(size(_hashes) < 8, array(), {_WINDOWS})"))
    rows = rows.withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
    measures = (F.expr(sql.replace("{text}", "_text")).alias(f"_{name}") for name, sql in MEASURES.items())
    # A row number, which isn't deterministic, keeps a filter on the failures from being
    # moved below this step, where each rule would measure the text again.
    rows = rows.select(*(F.col(c) for c in df.columns), *measures, F.monotonically_increasing_id().alias("_row"))
    rules = (re.sub(r"\b(" + "|".join(MEASURES) + r")\b", r"_\1", sql) for sql in RULES.values())
    bits = (F.when(F.expr(sql), F.lit(1 << place)).otherwise(0) for place, sql in enumerate(rules))
    return rows.withColumn("_failures", sum(bits, F.lit(0).cast("long")))


def ledger(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, all measurements and ``failures``, one row per row of ``df``."""
    rows = _with_measures(df.select(F.col(key), F.col(text).alias("_raw")), "_raw")
    return rows.select(F.col(key), *(F.col(f"_{name}").alias(name) for name in (*MEASURES, "failures")))


def where_good(df: DataFrame, text: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``df`` that break no rule of the policy."""
    rows = _with_measures(df.select(F.struct("*").alias("_given"), F.col(text).alias("_raw")), "_raw")
    return rows.where(~failed(policy, "_failures") & (F.col("_row") >= 0)).select("_given.*")


def ablations(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of the policy how many documents fail it, and how many
    fail no other rule, so would be kept without it."""
    mask = _bits(POLICIES[policy])
    broken = F.col("failures").bitwiseAND(F.lit(mask))
    counts = rows.agg(
        F.count("*").alias("n_documents"),
        *(
            F.count_if(test).alias(f"{kind}_{rule}")
            for rule in POLICIES[policy]
            for kind, test in (
                ("failed", broken.bitwiseAND(F.lit(_bits((rule,)))) != 0),
                ("alone", broken == _bits((rule,))),
            )
        ),
    )
    lines = (
        F.struct(F.lit(rule).alias("rule"), F.col(f"failed_{rule}").alias("n_failed"), F.col(f"alone_{rule}").alias("n_alone"))
        for rule in POLICIES[policy]
    )
    return counts.select("n_documents", F.inline(F.array(*lines)))


def keep_good(df: DataFrame, key: str = "doc_id", text: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    return ledger(df, key, text).withColumns({"base_failed": failed("base"), "kept": ~failed(policy) & ~failed("base")})


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    rows = keep_good(spark.read.parquet(f"{data_dir}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, *(c for c in rows.columns if c not in first))
