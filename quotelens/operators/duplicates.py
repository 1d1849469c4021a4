"""Finding repeated quotes, author name variants and near-duplicate quotes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, kept_words
from quotelens.session import materialize

# How many of the commonest words come last in the order of the near-duplicate search,
# then those before them, and so on.
COMMON_WORDS = (125, 250, 500, 1000, 2000, 4000)


def repeated_quotes(valid: DataFrame) -> DataFrame:
    """``(name, text, copies, files)`` for exact pairs on two or more lines.

    One aggregate keyed by the exact pair; the distinct file count is
    planned by Spark as a second, smaller aggregate over ``(pair, file)``.
    """
    return (
        valid.groupBy("name", "text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_id").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def shared_quotes(valid: DataFrame, min_words: int = 1) -> DataFrame:
    """``(text, authors, lines, files)`` for quote texts filed under two or more authors.

    Texts must hold at least ``min_words`` kept words, so empty or
    punctuation-only quotes do not tie unrelated authors together.  One
    aggregate per text; its author set holds distinct names only, and the
    distinct file count is planned by Spark as a second aggregate over
    ``(text, file)``.
    """
    worded = valid.where(F.size(kept_words(F.col("text"))) >= min_words)
    grouped = worded.groupBy("text").agg(
        F.sort_array(F.collect_set("name")).alias("authors"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_id").alias("files"),
    )
    return grouped.where(F.size("authors") >= 2)


def fold_name(name) -> F.Column:
    """Name without leading and trailing spaces (U+0020 only), lower-cased.

    Spark's ``lower`` is the Unicode default, locale-free mapping.
    """
    return F.lower(F.trim(name))


def name_variants(valid: DataFrame) -> DataFrame:
    """``(folded, variants, lines)`` for folded names shared by several exact names.

    Lines are counted per exact name first, so the second aggregate sees
    one row per exact name, not one per line.
    """
    per_name = valid.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    grouped = per_name.groupBy(fold_name(F.col("name")).alias("folded")).agg(
        F.sort_array(F.collect_list("name")).alias("variants"),
        F.sum("lines").alias("lines"),
    )
    return grouped.where(F.size("variants") >= 2)


def variant_similarity(counts: DataFrame) -> DataFrame:
    """``(folded, name, similarity)``: each spelling against the other spellings combined.

    ``counts`` is ``(name, word, n)``.  Names are grouped by their folded
    form; for a group with two or more spellings, each spelling's count
    vector ``v`` is compared with ``G - v``, the summed vectors of the other
    spellings, by cosine.  No pair of spellings is ever formed: the dot
    product and the norm of ``G - v`` come from per-word group totals::

        v . (G - v)  = sum_w n(v, w) G(w) - |v|^2
        |G - v|^2    = |G|^2 - 2 sum_w n(v, w) G(w) + |v|^2
    """
    folded = materialize(
        counts.select(
            fold_name(F.col("name")).alias("folded"), "name", "word", F.col("n").cast("double").alias("n")
        )
    )
    spellings = folded.groupBy("folded").agg(F.countDistinct("name").alias("spellings"))
    grouped = folded.join(spellings.where(F.col("spellings") >= 2), "folded", "left_semi")
    totals = grouped.groupBy("folded", "word").agg(F.sum("n").alias("g"))
    group_norm = totals.groupBy("folded").agg(F.sum(F.col("g") * F.col("g")).alias("gg"))
    per_name = (
        grouped.join(totals, ["folded", "word"])
        .groupBy("folded", "name")
        .agg(
            F.sum(F.col("n") * F.col("g")).alias("vg"),
            F.sum(F.col("n") * F.col("n")).alias("vv"),
        )
        .join(group_norm, "folded")
    )
    dot = F.col("vg") - F.col("vv")
    rest = F.col("gg") - 2 * F.col("vg") + F.col("vv")
    similarity = F.when(rest > 0, dot / (F.sqrt(F.col("vv")) * F.sqrt(rest))).otherwise(F.lit(0.0))
    return per_name.select("folded", "name", similarity.cast("double").alias("similarity"))


def entry_key(name: str, text: str) -> F.Column:
    """A 256-bit digest identifying an exact ``(name, text)`` pair.

    The name's length comes first, so no two different pairs give the same
    digest input; joins then carry 32 bytes instead of the texts.
    """
    raw = F.concat(F.length(name).cast("string"), F.lit(":"), F.col(name), F.col(text))
    return F.unhex(F.sha2(raw, 256))


def near_duplicate_quotes(
    entries: DataFrame,
    threshold: float = 0.8,
    min_words: int = 5,
    min_length: int = DEFAULT_MIN_LENGTH,
    max_group: int = 1000,
) -> DataFrame:
    """``(name, text1, text2, jaccard)``: same-author quote pairs with similar word sets.

    Entries are the distinct exact ``(name, text)`` pairs; a quote's set is
    its distinct kept words, and only sets of ``min_words`` or more count.
    Every pair with Jaccard similarity of at least ``threshold`` is
    reported, with the exact similarity.

    The search is an exact prefix-filtered similarity join.  With the words of
    all sets in one order, two sets with Jaccard ``>= t`` must share a word
    among the first ``|S| - ceil(t |S|) + 1`` words of each (their prefixes).
    So candidates come only from an equi-join on author and prefix word.  Any
    order will do; here the commonest words come last, which keeps join keys
    small, and words about as common are in order of their hashes.

    Most quotes that share such a word have little else in common.  A digest of
    128 bits, in which every word of a set flips one bit, tells them apart within the
    join: two digests differ in no more bits than their sets in words.  Only pairs that
    pass get their texts back for the exact test, so what is moved grows
    with the quotes and the pairs found, not with the pairs compared.

    A word can still sit in the prefixes of very many quotes of one author (a
    catchphrase).  Such a key, holding more
    than ``max_group`` quotes, is not paired as a whole.  Two qualifying
    sets share at least ``ceil(t * min_words)`` words, and their k smallest
    shared words lie within prefixes k - 1 words longer; so the quotes of a
    large key are keyed again on the key plus each later word of their
    longer prefix, and only quotes sharing all those words meet.  This
    repeats while keys stay large, up to the guaranteed overlap.  Keys that are
    large even then are compared part by part, in many tasks.  The search
    stays exact.
    """
    pairs = materialize(_likely_pairs(entries, threshold, min_words, min_length, max_group))

    # Only quotes that are in a pair get their texts back.
    paired = pairs.select(F.explode(F.array("e1", "e2")).alias("entry")).distinct()
    texts = entries.select(entry_key("name", "text").alias("entry"), "name", "text")
    texts = texts.join(paired, "entry", "left_semi").dropDuplicates(["entry"])
    texts = materialize(texts.withColumn("words", F.array_distinct(kept_words(F.col("text"), min_length))))

    a = texts.select(F.col("entry").alias("e1"), F.col("name").alias("n1"), F.col("words").alias("w1"))
    b = texts.select(F.col("entry").alias("e2"), F.col("name").alias("n2"), F.col("words").alias("w2"))
    shared = F.size(F.array_intersect("w1", "w2"))
    jaccard = (shared / (F.size("w1") + F.size("w2") - shared)).cast("double")
    scored = pairs.join(a, "e1").join(b, "e2").where(F.col("n1") == F.col("n2")).select("e1", "e2", jaccard.alias("jaccard"))
    found = scored.where(F.col("jaccard") >= threshold)

    first = texts.select(F.col("entry").alias("e1"), "name", F.col("text").alias("t1"))
    second = texts.select(F.col("entry").alias("e2"), F.col("text").alias("t2"))
    return found.join(first, "e1").join(second, "e2").select(
        "name", F.least("t1", "t2").alias("text1"), F.greatest("t1", "t2").alias("text2"), "jaccard"
    )


def _likely_pairs(entries: DataFrame, threshold: float, min_words: int, min_length: int, max_group: int) -> DataFrame:
    """``(e1, e2)``: keys of all near-duplicate entries, and of few others."""
    # Products such as 0.8 * 35 come out a hair above the exact value; the
    # small slack keeps prefixes and bounds on the safe side.
    slack = F.lit(1e-9)
    # Qualifying sets share at least this many words, and their k smallest
    # shared words lie within prefixes k - 1 words longer.
    shared_at_least = max(1, math.ceil(threshold * min_words - 1e-9))
    words = F.array_distinct(kept_words(F.col("text"), min_length))
    rarity = _rarity(entries.select(F.explode(words).alias("word")))
    # De-duplicate by aggregate before tokenizing, so each distinct text is
    # cut into words once (a filter on the words is not pushed below it).
    distinct_entries = entries.groupBy("name", "text").agg(F.count(F.lit(1)).alias("_copies"))
    sets = distinct_entries.select("name", "text", words.alias("words")).where(F.size("words") >= min_words)
    hashed = F.array_sort(F.transform("words", lambda w: F.struct(rarity(w).alias("rarity"), F.xxhash64(w).alias("hash"))))
    sets = sets.select("name", entry_key("name", "text").alias("entry"), F.size("words").alias("n_words"), hashed["hash"].alias("hashes"))
    prefix_len = (F.col("n_words") - F.ceil(F.lit(threshold) * F.col("n_words") - slack) + 1).cast("int")
    # Several branches below start from the prefixes; computing them once keeps the
    # scan, the tokenizing and the de-duplication from running again.
    prefixes = materialize(
        sets.select(
            "entry",
            F.xxhash64("name").alias("author"),
            "n_words",
            *(_flipped_bits("hashes", half).alias(f"bits{half}") for half in (0, 1)),
            prefix_len.alias("prefix_len"),
            F.slice("hashes", 1, prefix_len + shared_at_least - 1).alias("prefix"),
        )
    )
    about = ["entry", "n_words", "bits0", "bits1", "prefix_len"]
    # Keys are hashes: two that coincide by chance only add pairs to test.
    level = (
        prefixes.select(*about, "author", F.posexplode(F.slice("prefix", 1, F.col("prefix_len"))).alias("pos", "word"))
        .select(*about, F.xxhash64("author", "word").alias("key"), (F.col("pos") + 1).alias("pos"))
    )

    def alike(one: DataFrame, other: DataFrame, same_group: list[str]) -> DataFrame:
        a, b = F.col("l.n_words"), F.col("r.n_words")
        differing = sum(F.bit_count(F.col(f"l.{bits}").bitwiseXOR(F.col(f"r.{bits}"))) for bits in ("bits0", "bits1"))
        fits = (
            (F.col("l.entry") < F.col("r.entry"))
            & (b >= F.lit(threshold) * a - slack)
            & (a >= F.lit(threshold) * b - slack)
            & (differing <= F.lit((1 - threshold) / (1 + threshold)) * (a + b) + slack)
        )
        for column in same_group:
            fits = fits & (F.col(f"l.{column}") == F.col(f"r.{column}"))
        return one.alias("l").join(other.alias("r"), fits).select(F.col("l.entry").alias("e1"), F.col("r.entry").alias("e2"))

    pairs = None
    for depth in range(1, shared_at_least + 1):
        sizes = level.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
        large = materialize(sizes.where(F.col("size") > max_group))
        last = large.isEmpty()
        settled = level if last else level.join(large, "key", "left_anti")
        found = alike(settled, settled, ["key"])
        pairs = found if pairs is None else pairs.unionByName(found)
        if last:
            break
        if depth == shared_at_least:
            # Each quote of a large key meets all others of it, a part at a time.
            hot = level.join(large, "key").withColumn("parts", F.ceil(F.col("size") / max_group).cast("int"))
            one = hot.withColumn("part", F.pmod(F.xxhash64("entry"), "parts").cast("int"))
            every = hot.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
            pairs = pairs.unionByName(alike(one, every, ["key", "part"]))
            break
        later = prefixes.select("entry", F.posexplode("prefix").alias("next_pos", "next_word"))
        level = materialize(
            level.join(large, "key", "left_semi")
            .join(later.withColumn("next_pos", F.col("next_pos") + 1), "entry")
            .where((F.col("next_pos") > F.col("pos")) & (F.col("next_pos") <= F.col("prefix_len") + depth))
            .select(*about, F.xxhash64("key", "next_word").alias("key"), F.col("next_pos").alias("pos"))
        )
    return pairs.distinct()


def _flipped_bits(hashes: str, half: int) -> Column:
    """64 of the 128 bits of a set's digest; each word flips one of the 128."""
    ours = F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(1)) == half)
    flip = F.lit(1).cast("long")
    return F.aggregate(
        ours,
        F.lit(0).cast("long"),
        lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", flip, h.bitwiseAND(F.lit(63)).cast("int"))),
    )


def _rarity(words: DataFrame) -> Callable[[Column], Column]:
    """A rank for each ``word``: 0 for most, higher for groups of ever commoner ones."""
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS[-1])
    commonest = [row.word for row in counted.collect()]
    groups = [commonest[start:end] for start, end in zip((0, *COMMON_WORDS), COMMON_WORDS, strict=False)]

    def rank(word: Column) -> Column:
        ranks = F.lit(0)
        for i, group in reversed(list(enumerate(groups))):
            ranks = F.when(word.isin(group), F.lit(len(groups) - i)).otherwise(ranks)
        return ranks

    return rank
