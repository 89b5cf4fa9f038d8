"""Find lines that resemble an earlier line of the corpus, and remove them.

Lines are sets of lower-cased words. Two lines resemble each other when their
common words make up ``percent`` percent of all their words. The search is an
exact set-similarity join: a line's words are ordered by rarity, and similar
lines must share two words that stand next to each other in that order, near
its beginning. Those neighbours are the join keys; the positions of the shared
words and the two lengths rule out most other pairs before the words are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.native import let, words_of
from ledgerlens.llm.prefilter import left_join, likely_in, surely_not_in
from ledgerlens.session import Steps

BUCKETS = 1 << 16
# Pairs with their word lists are the largest thing to shuffle; they are compared in turns, so that disks hold those of one turn.
TURNS = 3


def learn_rarity(docs: DataFrame, text: str = "text") -> Column:
    """Place of every word bucket when all are ordered by their count over all texts."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[ \t-\r]+")).alias("word"))
    counts = dict(words.groupBy(F.xxhash64("word").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")).count().collect())
    places = [0] * BUCKETS
    for place, bucket in enumerate(sorted(range(BUCKETS), key=lambda one: (counts.get(one, 0), one))):
        places[bucket] = place << 47
    return F.split(F.lit(",".join(map(str, places))), ",").cast("array<bigint>")


def rare_first(line: Column, table: Column) -> Column:
    """A line's distinct words as numbers that sort by rarity."""
    words = F.split(F.btrim(F.lower(line), F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+")
    numbers = F.transform(F.transform(words, lambda word: F.xxhash64(word)), lambda hashed: F.get(
        table, hashed.bitwiseAND(BUCKETS - 1).cast("int")).bitwiseOR(F.shiftrightunsigned(hashed, 17)))
    return F.sort_array(F.array_distinct(numbers))


def neighbour_keys(words: Column, percent: int) -> Column:
    """Join keys of a line: its rarest words, each with the next one.

    A word that only one of two lines has parts at most two neighbours in that
    line and one in the other. With ``percent`` percent in common, one of the
    first ``2 * (100 - percent) * size / 100 + 1`` neighbours is therefore whole
    in both, if ``percent`` is above 66. A line of one word is its own key.
    Keys have 40 bits, since every one is shuffled; pairs that only share a hash
    are ruled out later.
    """
    size = F.size(words)
    count = F.floor(size * (2 * (100 - percent)) / 100).cast("int") + 1
    return F.transform(F.slice(words, 1, F.least(count, F.greatest(size - 1, F.lit(1)))),
                       lambda word, k: F.shiftrightunsigned(F.xxhash64(word, F.get(words, k + 1)), 24))


def document_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row for each line: its place, its text and a hash of that text."""
    row = F.xxhash64(key, text)
    lines = docs.select(F.col(key).alias("id"), row.alias("row"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    return lines.select(F.struct("id", "row", "line").alias("place"), "content", F.xxhash64("content").alias("hash"))


def _spot(size: Column, position: Column) -> Column:
    """A line's number of words and the position of a key in it, as one number."""
    return F.shiftleft(size.cast("bigint"), 32).bitwiseOR(position.cast("bigint"))


def _can_match(percent: int) -> Column:
    """Length and position filters on two lines with a common key, given the ``spot`` of the key in each."""
    n, m = (F.shiftright(name, 32) for name in ("spot", "other_spot"))
    i, j = (F.col(name).bitwiseAND(F.lit(0xFFFFFFFF)) for name in ("spot", "other_spot"))
    most = F.least(n - i, m - j) + F.least(i, j)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the distinct ``words`` falls on it.

    The parities of two lines differ in at most as many bits as there are words
    in only one of them.
    """
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.xxhash64(word).bitwiseAND(63).cast("int"))))


def _verified(steps: Steps, pairs: DataFrame, once: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(number, other)`` whose words overlap by ``percent`` percent."""
    wanted = pairs.select("number").union(pairs.select("other")).distinct()
    sets = steps.stage(likely_in(once.select("number", "content"), wanted, "number").join(wanted, "number")
                 .select("number", F.array_distinct(words_of(F.lower("content"))).alias("words"))
                 .select("*", F.size("words").alias("n"), parity(F.col("words")).alias("parity")), "line-words")
    # Most pairs differ in too many words; their word lists stay where they are.
    marks = sets.select("number", "n", "parity")
    near = steps.stage(pairs.join(marks, "number").join(marks.toDF("other", "m", "other_parity"), "other")
                 .where((100 + percent) * F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
                        <= (100 - percent) * (F.col("n") + F.col("m"))).select("number", "other"), "line-pairs")
    others = sets.select(F.col("number").alias("other"), F.col("words").alias("others"))
    common = F.size(F.array_intersect("words", "others"))

    def confirmed(turn: int) -> DataFrame:
        mine = F.col("number") % TURNS == turn
        both = near.where(mine).join(sets.where(mine).select("number", "words"), "number").join(others, "other")
        return (both.where((100 + percent) * common >= percent * (F.size("words") + F.size("others")))
                .select("number", "other"))

    return reduce(DataFrame.union, [steps.stage(confirmed(turn), "line-links") for turn in range(TURNS)])


def _worded_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    return document_lines(docs, key, text).where(F.col("content").rlike(r"[^ \t-\r]"))


def _copies(steps: Steps, lines: DataFrame) -> DataFrame:
    """Hash and first place of every line text that occurs more than once."""
    return steps.stage(lines.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
                 .select("hash", "first"), "line-copies")


def _once(steps: Steps, lines: DataFrame, copies: DataFrame) -> DataFrame:
    """The first line of every text: ``number``, ``place``, ``hash`` and ``content``.

    Numbers rise in the order of places, so that joins carry one number for a line.
    """
    first = surely_not_in(lines, copies, "hash").unionByName(
        likely_in(lines, copies, "hash").join(copies, "hash", "left")
        .where(F.col("first").isNull() | (F.col("place") == F.col("first"))).drop("first"))
    return steps.stage(first.repartitionByRange("place", "hash").sortWithinPartitions("place", "hash")
                 .select(F.monotonically_increasing_id().alias("number"), "place", "hash", "content"), "lines")


def _with_words(once: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    return once.select("number", rare_first(F.col("content"), learn_rarity(docs, text)).alias("words"))


def _repeats(steps: Steps, lines: DataFrame, copies: DataFrame, once: DataFrame, links: DataFrame, *keep: DataFrame) -> DataFrame:
    """``place`` and ``original`` of all lines that are copies or have a link ``(number, other)`` to an earlier text.

    All written steps but those in ``keep`` are freed.
    """
    earliest = links.groupBy("number").agg(F.min("other").alias("other"))
    originals = once.select(F.col("number").alias("other"), F.col("place").alias("original"))
    similar = (earliest.join(originals, "other").join(once.select("number", "hash"), "number").select("hash", "original"))
    origins = steps.stage(copies.join(similar, "hash", "full")
                    .select("hash", F.col("first"), F.coalesce("original", "first").alias("original")), "line-origins")
    steps.free(origins, *keep)
    return (likely_in(lines.select("hash", "place"), origins, "hash").join(origins, "hash")
            .where("place <> original").select("place", "original").distinct())


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Lines that resemble an earlier one: ``place`` (id, row, line) and ``original``, the place of an earlier line.

    Lines are ordered by document key, then by number within the document;
    ``row`` is a hash of key and text. Lines of any length count, except blank
    ones. Rows that repeat a key and its text count as one document. Null and
    empty texts have no lines.
    """
    steps, lines = Steps(), _worded_lines(docs, key, text)
    copies = _copies(steps, lines)
    once = _once(steps, lines, copies)
    keys = (_with_words(once, docs, text)
            .select("number", F.size("words").alias("n"), F.posexplode(neighbour_keys(F.col("words"), percent)).alias("i", "key"))
            .select("key", "number", _spot(F.col("n"), F.col("i")).alias("spot")))
    group = Window.partitionBy("key").orderBy("number")
    # Most keys occur once; their rows go here.
    shared = steps.stage(keys.withColumns({
        "previous": F.lag("number").over(group), "previous_spot": F.lag("spot").over(group),
        "head": F.first("number").over(group), "head_spot": F.first("spot").over(group),
        "next": F.lead("number").over(group)}).where("previous is not null or next is not null").drop("next"), "line-keys")

    def candidates(rows: DataFrame, other: str) -> DataFrame:
        return (rows.where(f"{other} <> number")
                .select("number", F.col(other).alias("other"), "spot", F.col(f"{other}_spot").alias("other_spot"))
                .where(_can_match(percent)).select("number", "other").distinct())

    # The first line of a key and the one before settle most lines, also in
    # large groups of variants; only what they leave open meets the whole group.
    late = shared.where("previous is not null")
    near = steps.stage(candidates(late, "head").union(candidates(late, "previous")).distinct(), "line-pairs")
    settled = steps.stage(_verified(steps, near, once, percent), "line-links")
    steps.free(copies, once, shared, near, settled)
    unsettled = late.select("key", "number", "spot").join(settled.select("number").distinct(), "number", "left_anti")
    earlier = shared.select("key", F.col("number").alias("mate"), F.col("spot").alias("mate_spot"))
    rest = steps.stage(candidates(unsettled.join(earlier, "key").where("mate < number"), "mate")
                 .join(near, ["number", "other"], "left_anti"), "line-pairs")
    steps.free(copies, once, settled, rest)
    return _repeats(steps, lines, copies, once, settled.union(_verified(steps, rest, once, percent)))


def line_links(steps: Steps, once: DataFrame, worded: DataFrame, percent: int, *keep: DataFrame) -> DataFrame:
    """Every pair of different line texts that resemble each other: ``number`` and ``other``, the earlier one.

    Written steps that are not needed any more are freed, except those in ``keep``.
    """
    joined = neighbour_keys(F.col("words"), percent)
    # Similar lines share long runs of keys. Only the first key of a run makes a
    # pair, so each row also carries the key before its own.
    entries = let(joined, lambda keys: F.transform(keys, lambda one, i: F.struct(
        one.alias("key"), i.alias("i"), F.when(i > 0, F.get(keys, i - 1)).alias("before"))))
    rows = (worded.select("number", F.size("words").alias("n"), F.inline(entries))
            .select("key", "number", _spot(F.col("n"), F.col("i")).alias("spot"), "before"))
    # Most keys occur once; one sort tells which, and only the others are joined.
    group = Window.partitionBy("key").orderBy("number")
    rows = steps.stage(rows.withColumns({"previous": F.lag("number").over(group), "next": F.lead("number").over(group)})
                       .where("previous is not null or next is not null").drop("previous", "next"), "line-keys")
    earlier = rows.select("key", F.col("number").alias("other"), F.col("spot").alias("other_spot"),
                          F.col("before").alias("other_before"))
    pairs = (rows.hint("merge").join(earlier, "key").where("other < number and (before = other_before) is not true")
             .where(_can_match(percent)).select("number", "other").distinct())
    found = steps.stage(pairs, "line-pairs")
    steps.free(*keep, once, found)
    links = steps.stage(_verified(steps, found, once, percent), "line-links")
    steps.free(*keep, once, links)
    return links


def with_line_links(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with ``class_id``, ``n_links`` and ``removed``.

    Links join different line texts of the corpus that resemble each other;
    copies of a line are members of its text and add none. ``n_links`` counts,
    for each different line text of a document, all its links, to earlier and
    later lines. Documents with equal texts, and only they, share a
    ``class_id``; it is null for null texts. ``removed`` is as in
    ``with_removed_lines``.
    """
    steps, lines = Steps(), _worded_lines(docs, key, text)
    copies = _copies(steps, lines)
    once = _once(steps, lines, copies)
    links = line_links(steps, once, _with_words(once, docs, text), percent, copies)
    degrees = steps.stage(links.select("number").union(links.select("other")).groupBy("number").agg(F.count("*").alias("links"))
                    .join(once.select("number", "hash"), "number").select("hash", "links"), "line-degrees")
    members = likely_in(lines.select("hash", "place.row"), degrees, "hash").distinct()
    counts = members.join(degrees, "hash").groupBy("row").agg(F.sum("links").alias("n_links"))
    found = _removals(_repeats(steps, lines, copies, once, links, degrees)).join(counts, "row", "full")
    return (_attach(docs.drop("class_id", "n_links"), found, key, text)
            .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("bigint")))
            .withColumn("class_id", F.when(F.col(text).isNotNull(), F.xxhash64(text))))


def _removals(repeats: DataFrame) -> DataFrame:
    """One row per document with removed lines: ``row`` and ``removed``, the line numbers
    with the document and line that each repeats."""
    return repeats.groupBy(F.col("place.row").alias("row")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("place.line").alias("line"), F.col("original.id").alias("original_id"),
        F.col("original.line").alias("original_line")))).alias("removed"))


def _attach(docs: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with the columns of ``found``; ``removed`` is an empty array if nothing was found."""
    rows = left_join(docs.drop("removed").withColumn("_row", F.xxhash64(key, text)),
                     found.withColumnRenamed("row", "_row"), "_row").drop("_row")
    none = F.array().cast("array<struct<line:int,original_id:bigint,original_line:int>>")
    return rows.withColumn("removed", F.coalesce("removed", none))


def with_removed_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """Every row of ``docs`` with ``removed``: its later copies of lines, an empty array if it has none.

    A column ``removed`` that ``docs`` already has is replaced.
    """
    return _attach(docs, _removals(repeated_lines(docs, key, text, **settings)), key, text)


def remaining_text(text: Column, removed: Column) -> Column:
    """``text`` without its removed lines; null if no line is left."""
    numbers = F.transform(removed, lambda one: one["line"])
    kept = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains(numbers, k))
    return F.when(F.size(removed) == 0, text).when(F.size(kept) > 0, F.array_join(kept, "\n"))
