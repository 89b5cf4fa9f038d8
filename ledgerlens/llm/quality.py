"""Quality rules for texts: plain text statistics and a likelihood ratio.

The ratio compares how often a text's words and word pairs occur in documents
marked as good and in the whole corpus. Both sides are multinomials over
hashed n-grams, so the model has a fixed size at any corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.native import let, number_table, words_of
from ledgerlens.llm.prefilter import left_join

BUCKETS = 1 << 16
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def ngram_buckets(hashes: Column) -> Column:
    """Bucket numbers of all words and all pairs of neighbours, repeats included."""
    pairs = F.transform(hashes, lambda one, k: one.bitwiseXOR(F.shiftleft(F.get(hashes, k + 1), 1)))
    return F.transform(F.concat(hashes, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))),
                       lambda gram: gram.bitwiseAND(BUCKETS - 1).cast("int"))


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Sorting the hashes shows which occur
    twice; a 64-bit mask of those then leaves few places to sort with their
    windows, so long texts cost no more than a sort.
    """
    def bit(window: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), window.bitwiseAND(63).cast("int"))

    def covered(windows: Column, twice: Column) -> Column:
        mask = F.aggregate(twice, F.lit(0).cast("bigint"), lambda seen, one: seen.bitwiseOR(bit(one)))
        places = let(mask, lambda m: F.filter(F.transform(windows, lambda one, k: F.when(
            m.bitwiseAND(bit(one)) != 0, F.struct(one.alias("window"), k.alias("k")))), lambda one: one.isNotNull()))
        starts = let(F.array_sort(places), lambda o: F.filter(
            F.transform(o, lambda one, k: F.when(
                (one["window"] == F.get(o, k - 1)["window"]) | (one["window"] == F.get(o, k + 1)["window"]), one["k"])),
            lambda k: k.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda k: F.array(k, k + 1, k + 2)))))

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda one, k: F.xxhash64(one, F.get(hashes, k + 1), F.get(hashes, k + 2)))
    return let(windows, lambda v: let(
        let(F.sort_array(v), lambda o: F.filter(o, lambda one, k: one == F.get(o, k + 1))),
        lambda twice: F.when(F.size(twice) == 0, F.lit(0)).otherwise(covered(v, twice))))


def text_statistics(text: Column, words: Column, hashes: Column) -> dict[str, Column]:
    """The statistics of one text: all 0 for null and empty texts."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    columns = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(full) - F.length(F.regexp_replace(full, r"[#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))),
        "n_repeat_words": repeated_words(hashes),
    }
    return {name: column.cast("bigint") for name, column in columns.items()}


def learn_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = BUCKETS,
                 key: str = "doc_id", text: str = "text") -> list[float]:
    """Log-likelihood ratio of every bucket, from counts over all of ``docs``.

    ``trusted`` lists keys of good documents; all of them form the target side.
    Where they say little the ratio is drawn to 0, by ``smoothing`` extra n-grams spread as in the corpus.
    """
    chosen = trusted.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_trusted", F.lit(1))
    grams = (left_join(docs.select(key, text), chosen, key)
             .select(F.coalesce("_trusted", F.lit(0)).alias("_trusted"),
                     F.explode(let(word_hashes(words_of(F.col(text))), ngram_buckets)).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.sum("_trusted").alias("target")).collect()
    corpus, target = [1] * BUCKETS, [0] * BUCKETS
    for bucket, in_corpus, in_target in counts:
        corpus[bucket] += in_corpus
        target[bucket] = in_target
    all_corpus, all_target = sum(corpus), sum(target)
    ratios = []
    for in_corpus, in_target in zip(corpus, target, strict=True):
        share = in_corpus / all_corpus
        ratios.append(math.log((in_target + smoothing * share) / (all_target + smoothing) / share))
    return ratios


def mean_ratio(hashes: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over a text's n-grams; 0 for texts without words."""
    table = number_table(ratios)
    return let(ngram_buckets(hashes), lambda buckets: F.aggregate(
        buckets, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) / F.greatest(F.size(buckets), F.lit(1)))


def with_quality(docs: DataFrame, ratios: list[float], threshold: float = -0.1, min_words: int = 50,
                 max_repeat_percent: int = 50, text: str = "text") -> DataFrame:
    """Add the text statistics, ``log_ratio``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent repeated words; null and empty
    texts therefore fail. The others are kept if their mean log-likelihood
    ratio reaches ``threshold``. Equal texts get equal verdicts, and columns of
    these names that ``docs`` already has are replaced.
    """
    measured = let(words_of(F.col(text)), lambda words: let(word_hashes(words), lambda hashes: F.struct(
        *(column.alias(name) for name, column in text_statistics(F.col(text), words, hashes).items()),
        mean_ratio(hashes, ratios).alias("log_ratio"))))
    rows = docs.withColumn("_measured", measured)
    rows = rows.withColumns({name: F.col("_measured")[name] for name in [*STATISTICS, "log_ratio"]}).drop("_measured")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
