"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

Of every few consecutive k-grams of words, the one with the least hash is kept as a fingerprint. Two
texts that share a whole window of words keep the same k-gram inside it, so joining the fingerprints
of documents and benchmark items misses no shared window. Each hit is then extended to the windows
around it, and those are compared with the items' windows as text. A hit takes the few words around it
along, so no document is shuffled to meet its hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tellerlake.llm import corpus
from tellerlake.sources.scratch import materialize

# Letters, digits and everything beyond ASCII. Java tests listed characters in one step, but ranges one by one.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_PIECE_WORDS = 1024


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `hit_words` and `item_ids`.

    A window is `window` consecutive words of a benchmark item (`item_id`, `text`), or a whole item
    that is shorter. Case of A-Z and ASCII punctuation are ignored. `hit_words` are the sorted offsets
    of the document's words inside an occurrence of a window, and `item_ids` those windows' items, as
    sorted strings. `gram` affects only the speed.

    A null or empty text has no words, and on either side matches nothing. Texts are searched whole.
    Repeated documents each get their row, whatever their ids; a repeated item id counts once and a
    null one reads as the empty string. Other columns are ignored. An empty benchmark hits nothing,
    and empty `docs` give an empty result.
    """
    overlaps = _find_text_overlaps(docs, benchmark, window, gram)
    list_bytes = (
        4 * F.size("hit_words")
        + 16 * F.size("item_ids")
        + octet_length(array_join("item_ids", ""))
    )
    # Lower-casing changes no word's extent, so counting can do without it.
    n_words = regexp_count(corpus.or_empty("text"), lit(WORD_PATTERN))
    counted = docs.select(
        "doc_id",
        corpus.text_key(docs).alias("key"),
        n_words.cast("long").alias("n_words"),
    )
    return counted.join(
        corpus.materialize_lookup(overlaps, list_bytes), "key", "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_overlaps` hits no word."""
    return corpus.without_keys(
        docs,
        corpus.text_key(docs),
        _find_text_overlaps(docs, benchmark, window, gram).select("key"),
    )


def winnow(words: Column, gram: int, guarantee: int) -> Column:
    """The fingerprints (`gram`, `hash`, `at`) of an array of words; any `guarantee` words in a row hold one."""
    choices = guarantee - gram + 1
    # The lowest bits of a hash give way to those of its offset, so the least of a few also tells where it lies.
    low_bits = (1 << (choices - 1).bit_length()) - 1

    def fingerprints(marked: Column) -> Column:
        def place_of_least(start: Column) -> Column:
            mark = (
                array_min(F.slice(marked, start + 1, choices))
                .bitwiseAND(low_bits)
                .cast("int")
            )
            return start + (mark - start).bitwiseAND(low_bits)

        def described(at: Column) -> Column:
            return struct(
                lit(gram).alias("gram"),
                marked[at].bitwiseAND(~low_bits).alias("hash"),
                at.alias("at"),
            )

        kept = array_distinct(
            transform(corpus.window_starts(marked, choices), place_of_least)
        )
        return transform(kept, described)

    def mark(value: Column, at: Column) -> Column:
        return value.bitwiseAND(~low_bits).bitwiseOR(at.bitwiseAND(low_bits))

    hashes = corpus.let(
        transform(words, lambda word: xxhash64(word)),
        lambda ids: corpus.window_hashes(ids, gram),
    )
    return corpus.let(transform(hashes, mark), fingerprints)


def _find_text_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """`key`, `hit_words` and `item_ids` of each distinct text with a hit."""
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select(
        corpus.or_empty(col("item_id").cast("string")).alias("item_id"),
        _tokenize().alias("words"),
    )
    items = materialize(
        items.withColumn("length", least(F.size("words"), lit(window)))
    ).filter("length > 0")
    # At most `window` different lengths.
    lengths = sorted(
        row.length for row in items.select("length").distinct().collect()
    ) or [window]

    test_prints = items.select(
        inline(_fingerprints(col("words"), gram, lengths))
    ).select("gram", "hash")
    test_prints = corpus.materialize_lookup(test_prints.distinct())
    prints = corpus.with_bloom_match(
        _fingerprint_training_texts(docs, gram, lengths), test_prints, col("hash")
    )
    # Copies of a text are folded before the shuffle.
    hits = (
        prints.filter("may_match")
        .drop("may_match")
        .distinct()
        .join(test_prints, ["gram", "hash"])
    )

    windows = corpus.let(
        split("passage", " "),
        lambda words: _expand_hit_to_windows(words, gram, lengths),
    )
    extended = hits.select("key", inline(windows))
    matches = extended.join(_build_benchmark_windows(items), "window")
    found = matches.groupBy("key").agg(
        collect_set(struct("start", "length")).alias("spans"),
        collect_set("item_id").alias("item_ids"),
    )
    covered = transform(
        "spans",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return found.select(
        "key",
        sort_array(array_distinct(flatten(covered))).alias("hit_words"),
        sort_array("item_ids").alias("item_ids"),
    )


def _fingerprint_training_texts(
    docs: DataFrame, gram: int, lengths: Sequence[int]
) -> DataFrame:
    """The texts' fingerprints, each `at` its place in a `passage` that begins with the text's word `first`.

    Texts are cut into pieces that overlap by a window, so that no fingerprint's row refers to a whole long text.
    """
    window, at = max(lengths), col("at")

    def cut(words: Column) -> Column:
        def piece(first: Column) -> Column:
            return struct(
                first.alias("first"),
                F.slice(words, first + 1, _PIECE_WORDS + window - 1).alias("words"),
            )

        return transform(sequence(lit(0), F.size(words), lit(_PIECE_WORDS)), piece)

    texts = docs.select(corpus.text_key(docs).alias("key"), "text")
    pieces = texts.select("key", inline(corpus.let(_tokenize(), cut)))
    pieces = pieces.withColumn("prints", _fingerprints(col("words"), gram, lengths))
    # From an inner generator Catalyst would infer a filter, and winnow each piece again for it.
    prints = pieces.select("key", "first", "words", inline_outer("prints")).filter(
        at.isNotNull()
    )
    before = least(at, lit(window - 1))
    passage = array_join(F.slice("words", at - before + 1, before + window), " ")
    first = col("first") + at - before
    return prints.select(
        "key",
        "gram",
        "hash",
        first.alias("first"),
        before.alias("at"),
        passage.alias("passage"),
    )


def _fingerprints(words: Column, gram: int, lengths: Sequence[int]) -> Column:
    """Enough fingerprints for windows of these `lengths`. One that is shorter than `gram` is its own k-gram."""
    guarantees = {min(gram, length): length for length in sorted(lengths, reverse=True)}
    return corpus.let(
        words,
        lambda bound: concat(
            *(winnow(bound, *scheme) for scheme in guarantees.items())
        ),
    )


def _expand_hit_to_windows(words: Column, gram: int, lengths: Sequence[int]) -> Column:
    """Every window (`start`, `length`, `window`) of a hit's passage that contains the hit."""

    def windows_of(length: int) -> Column:
        size = min(gram, length)
        reach = sequence(col("at") - (length - size), "at")
        starts = F.filter(
            reach,
            lambda start: (col("gram") == size)
            & start.between(0, F.size(words) - length),
        )
        return transform(
            starts,
            lambda start: struct(
                (col("first") + start).alias("start"),
                lit(length).alias("length"),
                corpus.window_text(words, start, length).alias("window"),
            ),
        )

    return concat(*map(windows_of, lengths))


def _build_benchmark_windows(items: DataFrame) -> DataFrame:
    words, length = col("words"), col("length")
    windows = transform(
        corpus.window_starts(words, length),
        lambda start: corpus.window_text(words, start, length),
    )
    distinct = items.select("item_id", explode(windows).alias("window")).distinct()
    return corpus.materialize_lookup(
        distinct, octet_length("window") + octet_length("item_id")
    )


def _tokenize() -> Column:
    return corpus.words(corpus.ascii_lower("text"), WORD_PATTERN)
