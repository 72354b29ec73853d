from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tellerlake.llm.host_quality import (
    evaluate_hosts,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.support import (
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_tuples


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_reference(spark, without_broadcasts):
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(40)]
    fragments = ["a ", "b ", "#\n", "\n", "a\r\n", "<é> "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [" ".join([*"abcde", *filler[:n], *"abcde"]) for n in (39, 40)]
    texts += [" ".join(filler[:n]) for n in (9, 10)] + ["a " * 50_000]
    rows = [*odd_rows(), *((i, text, "s") for i, text in enumerate(texts))]
    metrics_df = evaluate_documents(with_clashing_columns(documents(spark, rows)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sort_rows(collect_sorted_tuples(metrics_df, *columns)) == sort_rows(
        reference_quality_metrics(i, text) for i, text, _ in rows
    )


def test_drops_clean_pages_from_spam_host_but_not_small_host(spark):
    hosts = {f"good{n}": (40, n) for n in range(10)} | {
        "spam": (5, 55),
        "small": (1, 2),
        None: (3, 30),
    }
    clean_rows = [
        (i, generate_text(30, i), host)
        for host, (n_clean, _) in hosts.items()
        for i in range(n_clean)
    ]
    spam_rows = [
        (None, "buy now", host)
        for host, (_, n_spam) in hosts.items()
        for _ in range(n_spam)
    ]
    docs = with_clashing_columns(documents(spark, clean_rows + spam_rows))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(
        collect_sorted_tuples(filtered_df, "doc_id", "text", "source")
    ) == sort_rows(r for r in clean_rows if r[2] != "spam")


def test_single_host_is_never_blocked(spark):
    docs = documents(
        spark,
        [
            (0, generate_text(30, 0), "s"),
            *[(1, "junk", "s")] * 200,
            (2, "$$ # " + generate_text(10, 2), "s"),
        ],
    )
    assert collect_sorted_tuples(filter_by_quality(docs), "doc_id") == [(0,)]


def test_shrinkage_estimates_match_posterior_means_under_true_prior(spark):
    rng = random.Random(3)
    true_rates = {str(host): rng.betavariate(3, 12) for host in range(1500)}
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.randint(1, 40))
    ]
    doc_counts = Counter(host for host, _ in outcomes)
    failure_counts = Counter(host for host, failed in outcomes if failed)
    estimated_rates = collect_sorted_tuples(
        evaluate_hosts(create_df(spark, "host string, failed boolean", outcomes)),
        "host",
        "host_failure_rate",
    )
    assert dict(estimated_rates) == pytest.approx(
        {
            host: (failure_counts[host] + 3) / (doc_counts[host] + 15)
            for host in doc_counts
        },
        abs=0.03,
    )


def test_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0
