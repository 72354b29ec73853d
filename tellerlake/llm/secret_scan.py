"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary words and identifiers. A long token is reported if it is much more likely under the random
model than under the ordinary one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sha2,
    stack,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tellerlake.llm import corpus

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Secret kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
# Common words in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract account adapter address api application array async auth base64 buffer builder cache callback check
    class client column config connection context controller count create current data default delete docs element
    error event exception factory field file filter format function get handler http image index input instance
    internal item java json key length lib list listener load local main manager map max message method module
    name node number object output page parse path process property provider query read request resource response
    result server service session set size src state stream string system table test thread time type update url
    user utf8 util v2 value version view window write x86 xml 2024
""".split()

_START_SYMBOL = "^"
_NUM_STATES = len(ALPHABET) + 1
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class RandomnessModel:
    """Character trigram model where `log_ratios[a, b, c]` is ln P(c | a b, random) - ln P(c | a b, ordinary)."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, backoff: float = 0.5) -> RandomnessModel:
        """Fit on all rows of `sample` and `is_random`, skipping rows with nulls and characters outside `ALPHABET`.

        Each n-gram order is interpolated with the next lower one, weighted by `backoff`, so that words from
        unseen languages are not mistaken for keys. If either class has no samples, all log ratios are zero.
        """
        padded = concat(
            lit(2 * _START_SYMBOL),
            regexp_replace("sample", f"[^{re.escape(ALPHABET)}]", ""),
        )
        trigrams = explode(regexp_extract_all(padded, lit("(?=(...))"), 1)).alias(
            "trigram"
        )
        grouped = (
            samples.dropna(subset=["is_random"])
            .select("is_random", trigrams)
            .groupBy("is_random", "trigram")
        )
        # Safe to collect: there are at most two rows per possible trigram of the alphabet.
        table = grouped.count().toArrow()
        counts = np.zeros((2, _NUM_STATES, _NUM_STATES, _NUM_STATES))
        states = _encode_states("".join(table["trigram"].to_pylist())).reshape(-1, 3)
        counts[(table["is_random"].to_numpy().astype(int), *states.T)] = table[
            "count"
        ].to_numpy()
        if not (counts[0].any() and counts[1].any()):
            return cls(np.zeros_like(counts[0], np.float32))
        ordinary_probs, random_probs = (
            _smooth_counts(class_counts, backoff) for class_counts in counts
        )
        return cls(np.log(random_probs / ordinary_probs).astype(np.float32))

    def log_likelihood_ratio(self, token: str) -> float:
        states = _encode_states(2 * _START_SYMBOL + token)
        return float(self.log_ratios[states[:-2], states[1:-1], states[2:]].sum())


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_ratio_per_char: float = 0.5,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` of each finding, in code points.

    All matches of `PATTERNS` are reported. A token of at least `min_length` characters not covered by a
    match is reported as `random` if its log-likelihood ratio reaches `min_ratio_per_char`, unless it is
    all digits. Findings are sorted by start, with ties broken by the order of the kinds. An assignment's
    span covers its value, or the full match including the keyword if `whole_matches` is set.

    Null or empty text has no findings, and long text is not truncated. Rows are scanned independently, so
    duplicates, nulls in other columns and empty input pass through. An existing `secrets` column is replaced.
    """
    patterns = {
        kind: (re.compile(regex, re.ASCII), group, min_secret_length)
        for kind, (regex, group, min_secret_length) in PATTERNS.items()
    }
    token_char = f"[{re.escape(ALPHABET)}]"
    long_token = re.compile(f"(?<!{token_char}){token_char}{{{min_length},}}")

    def find_secrets(text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span(0 if whole_matches else group))
            for kind, (pattern, group, min_secret_length) in patterns.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_secret_length
        ]
        for match in long_token.finditer(text):
            token = match[0]
            if not token.isdigit() and model.log_likelihood_ratio(
                token
            ) >= min_ratio_per_char * len(token):
                spans.append((RANDOM_KIND, *match.span()))
        return list(_drop_covered_random_spans(sorted(spans, key=lambda span: span[1])))

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (find_secrets(text.as_py() or "") for text in texts), pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("secrets", scan("text"))


def weakly_labelled_samples(
    docs: DataFrame, sample_documents: int = 2000, max_samples: int = 40_000
) -> DataFrame:
    """Generate up to `max_samples` training samples per class for a corpus without manual labels.

    Ordinary samples are words from a hash-based sample of about `sample_documents` documents, joined in common
    identifier styles, plus a few repeated-character strings. Random samples are digests in common key encodings.
    """
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < sample_documents
    )
    phrase = explode(
        corpus.words(
            "text", r"(?<!\S)[A-Za-z]{1,24} [A-Za-z]{1,24} [A-Za-z]{1,24}(?![^\s.,])"
        )
    )
    phrases = (
        sampled_docs.select(phrase.alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"))
        .limit(max_samples)
    )

    def choose_by_hash(salt: str, options: list[Column]) -> Column:
        return array(*options)[pmod(F.hash("phrase", lit(salt)), lit(len(options)))]

    code_phrase = concat_ws(
        " ",
        *(choose_by_hash(salt, [lit(word) for word in CODE_WORDS]) for salt in "abc"),
    )
    name = choose_by_hash("vocabulary", [col("phrase"), col("phrase"), code_phrase])
    cased = choose_by_hash("case", [name, lower(name), initcap(name), upper(name)])
    identifier = replace(
        cased,
        lit(" "),
        choose_by_hash(
            "joint", [lit(separator) for separator in ("", "", "_", "-", "/")]
        ),
    )
    filler = repeat(
        choose_by_hash("filler", [lit(character) for character in ALPHABET]), 16
    )
    ordinary_sample = when(pmod(F.hash("phrase"), lit(50)) == 0, filler).otherwise(
        identifier
    )

    digest = sha2("phrase", 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    encodings = [digest, upper(digest), base64, translate(base64, "+/", "-_"), base62]
    random_sample = choose_by_hash(
        "encoding", [*encodings, upper(base62), lower(base62)]
    )
    return phrases.select(
        stack(lit(2), ordinary_sample, lit(False), random_sample, lit(True)).alias(
            "sample", "is_random"
        )
    )


def _encode_states(token: str) -> np.ndarray:
    translation_table = bytes.maketrans(
        (ALPHABET + _START_SYMBOL).encode(), bytes(range(_NUM_STATES))
    )
    return np.frombuffer(token.encode().translate(translation_table), np.uint8)


def _smooth_counts(counts: np.ndarray, backoff: float) -> np.ndarray:
    if counts.ndim == 1:
        return (counts + 1) / (counts.sum() + _NUM_STATES)
    lower_order = _smooth_counts(counts.sum(axis=0), backoff)
    observed = (counts + _NUM_STATES * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _NUM_STATES
    )
    return (1 - backoff) * observed + backoff * lower_order


def _drop_covered_random_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in spans:
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
