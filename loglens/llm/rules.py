"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every text is measured once and every rule is evaluated once; a row of the
ledger holds the measurements and one bit for each rule that the document
fails.  A policy is a named, versioned choice of rules.  Applying one, or
asking what would change without one of its rules, is arithmetic on the bits:
no text is read again.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import map_texts

SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint, n_caps_words bigint"

#: Name of each rule and when a document fails it, in the order of the bits.
#: Add new rules at the end, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 4 and 10 * n_dup_lines > 4 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "capitals": "10 * n_caps_words > 6 * n_words",
}

#: Each version of the policy and its rules.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2": list(RULES),
}
CURRENT_POLICY = "2"


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier one; ``n_repeat_words`` counts the words
    that lie in a three-word window found more than once.  NULL, empty and
    blank texts measure zero throughout, but for symbols and lines.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    in_words = b"".join(words)
    continuation_bytes = 0 if in_words.isascii() else len(in_words) - len(in_words.decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))

    repeated = 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        counted = 0  # words before this position are settled
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, counted)
                counted = at + 3
    capitals = sum(map(bytes.isupper, words))
    return len(words), len(in_words) - continuation_bytes, symbols, len(lines), len(lines) - len(set(lines)), repeated, capitals


def failure_bits() -> Column:
    """One bit for each rule that the measurements fail."""
    bits = F.lit(0).cast("bigint")
    for number, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << number)).otherwise(0).cast("bigint"))
    return bits


def rule_bit(rule: str) -> int:
    """The bit of one rule."""
    return 1 << list(RULES).index(rule)


def policy_mask(version: str) -> int:
    """The bits of the rules in a policy."""
    return sum(map(rule_bit, POLICIES[version]))


def _measure_all(texts: pa.Array) -> list[pa.Array]:
    rows = [measure(t.as_py()) for t in texts]
    return [pa.array([r[i] for r in rows], pa.int64()) for i in range(MEASURES.count(",") + 1)]


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, the measurements and ``failed``, the bits
    of the rules that the whole text fails.  Other columns are left behind; an
    empty table gives an empty ledger."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = map_texts(source, "text", ["id"], MEASURES, _measure_all).withColumn("failed", failure_bits())
    return measured.withColumnRenamed("id", id_column)


def passes(failed: Column, version: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row's bits pass a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(version)).cast("bigint")) == 0


def ablation(entries: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that
    fail nothing else, which the policy would keep without it."""
    mask = F.lit(policy_mask(version)).cast("bigint")
    patterns = entries.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("docs"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).cast("bigint").alias("bit")) for r in POLICIES[version]))
    return (
        patterns.select("failed", "docs", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias("failing_only_this"),
        )
    )


def keep_passing(docs: DataFrame, version: str = CURRENT_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns.  The texts are
    measured where they lie, without moving rows between tasks."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*names)
    measured = map_texts(renamed, names[docs.columns.index(text_column)], names, MEASURES, _measure_all)
    kept = measured.where(passes(failure_bits(), version))
    return kept.select(*names).toDF(*docs.columns)
