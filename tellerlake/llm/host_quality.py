"""Quality rules for documents, with a verdict on each host from how often its documents break them.

Built-in functions only. A host's failure rate is shrunk towards a beta prior that is fitted to all
hosts, so a few bad pages do not condemn a small host, while a large spam host loses even the pages
that slip through the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tellerlake.llm import corpus
from tellerlake.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# How many documents the prior may be worth. Hosts that differ by chance alone would make it infinite.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """What a document and a host may reach. A single symbol or duplicate line never breaks a rule."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0


def evaluate_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `host`, the text's measures, and the verdicts.

    `base_failed` says that the text is too short or repetitive, `failed_rules` names every broken
    rule, and `kept` that there is none and the host is not blocked (see `host_verdicts`).

    A null or empty text has no words and fails. A null host is never blocked. Texts are measured
    whole, in n log n time. Repeated rows each count and get the same verdict, ids may be null, other
    columns are ignored, and an empty table gives an empty result.
    """
    return _evaluate_quality(docs, limits, host).drop("page_key")


def filter_by_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `judge_documents` keeps."""
    rejected = (
        _evaluate_quality(docs, limits, host).filter(~col("kept")).select("page_key")
    )
    return corpus.without_keys(docs, _page_key(docs, host), rejected)


def evaluate_hosts(
    outcomes: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """From rows of `host` and `failed`: each host's shrunk `host_failure_rate`, and `host_blocked`.

    A host is blocked if its rate, less a margin of posterior deviations, is above both the limit and
    the rate of the whole corpus. A corpus of one host therefore never blocks it.
    """
    named = outcomes.filter(isnotnull("host"))
    hosts = materialize(
        named.groupBy("host").agg(
            F.count("*").alias("n"), count_if("failed").alias("failures")
        )
    )
    mean, strength = _fit_beta_prior(hosts)
    evidence = col("n") + strength
    rate = (col("failures") + mean * strength) / evidence
    surely_above = rate - limits.host_margin_deviations * sqrt(
        rate * (1 - rate) / (evidence + 1)
    )
    blocked = surely_above > max(limits.max_host_failure_rate, mean)
    return hosts.select(
        "host", rate.alias("host_failure_rate"), blocked.alias("host_blocked")
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's mean and strength (alpha + beta), by the method of moments for unequal sample sizes."""
    n = col("n").cast("double")
    failures = col("failures").cast("double")
    count, total, failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    mean = failed / total if count else 0.0
    variance = mean * (1 - mean)
    if count < 2 or total == count or not variance:
        return mean, _MOST_STRENGTH
    beyond_chance = (squared_rates - total * mean**2) / variance - (count - 1)
    correlation = beyond_chance / (total - squared_sizes / total - (count - 1))
    strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
    return mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH)


def _evaluate_quality(
    docs: DataFrame, limits: QualityThresholds, host: str
) -> DataFrame:
    # Stored, so that the texts are measured once for both the hosts and the documents.
    measured = materialize(
        docs.select(
            "doc_id",
            docs[host].alias("host"),
            _page_key(docs, host).alias("page_key"),
            inline(
                transform(
                    array(corpus.words("text")),
                    lambda words: _compute_text_metrics(docs["text"], words),
                )
            ),
        )
    )
    n_words = col("n_words")
    rules = {
        "too_short": n_words < limits.min_words,
        "repetitive": 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words,
        "symbols": col("n_symbols")
        > greatest(lit(1), limits.max_symbols_per_word * n_words),
        "duplicate_lines": col("n_dup_lines")
        > greatest(lit(1), limits.max_duplicate_line_share * col("n_lines")),
    }
    checked = measured.withColumns(
        {
            "base_failed": rules["too_short"] | rules["repetitive"],
            "failed_rules": array_compact(
                array(*(when(broken, name) for name, broken in rules.items()))
            ),
        }
    )
    failed = size("failed_rules") > 0
    verdicts = evaluate_hosts(checked.select("host", failed.alias("failed")), limits)
    joined = checked.join(
        corpus.materialize_lookup(verdicts, octet_length("host")), "host", "left"
    )
    blocked = coalesce("host_blocked", lit(False))
    return joined.withColumns({"host_blocked": blocked, "kept": ~failed & ~blocked})


def _page_key(docs: DataFrame, host: str) -> Column:
    """Equal for rows that must get the same verdict."""
    host_digest = coalesce(sha2(docs[host].cast("string"), 256), lit("-"))
    return corpus.content_key(concat(host_digest, corpus.or_empty(docs["text"])))


def _compute_text_metrics(text: Column, words: Column) -> Column:
    text = corpus.or_empty(text)

    def with_lines(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return corpus.let(
        F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)),
        with_lines,
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds more than once."""
    starts = corpus.window_starts(words, REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda at: struct(
            corpus.window_text(words, at, REPEAT_WINDOW).alias("words"),
            at.alias("start"),
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(ordered, i - 1)["words"], get(ordered, i + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts, lambda at, i: least(at - get(starts, i - 1), lit(REPEAT_WINDOW))
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    # Distinct hashes prove distinct windows, which spares most texts the sort.
    all_differ = size(
        array_distinct(corpus.window_hashes(words, REPEAT_WINDOW))
    ) == size(starts)
    return when(all_differ, 0).otherwise(
        corpus.let(corpus.let(sort_array(windows), repeated_starts), covered)
    )
