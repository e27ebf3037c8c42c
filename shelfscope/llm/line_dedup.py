"""Removal of repeated and nearly repeated lines across a corpus, with DataFrame functions only.

A line is removed if it repeats an earlier one, or can be turned into an earlier
one by at most ``max_edits`` insertions, deletions and substitutions. Earlier
means a smaller document id, then a smaller line number. Equal lines are found
by hash. For the others, ``max_edits + 1`` segments are taken from each line: two
lines within that distance share one segment unchanged, at places that differ by
a few characters. So each line is looked up under a few of its substrings only,
by segment number and range of lengths. Pairs found are verified by their edit
distance, computed over the diagonal band that the threshold leaves.

Lines are trimmed for comparison. Lines shorter than ``min_chars`` are never
removed and those shorter than ``near_chars`` only if they are equal. A null text
stays null. Rows with the same id and text count as one document, so both keep
their lines. Every row is returned, with an empty text if nothing is left of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import stored_once

MAX_EDITS = 2
MIN_CHARS = 10
NEAR_CHARS = 40
# Lines whose lengths fall into the same range of so many have their segments at the same places.
LENGTHS = 8
# A lookup table of at most this many rows (of a few numbers each) is sent to every task.
BROADCAST_ROWS = 500_000


def lookup(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it is counted to be small; otherwise joins shuffle both sides."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def line_keys(line: Column, length: Column, max_edits: int, lengths: int = LENGTHS) -> tuple[Column, list[int], int]:
    """The keys of a line, the places of those under which it is indexed, and how many lead to lines in its own range of lengths.

    A line is indexed by its segments. All keys together find the lines in the
    same range and those up to ``max_edits`` shorter in the range below. Of two
    close lines, some segment ``n`` is unchanged with ``n`` edits before it and
    at most ``max_edits - n`` after it. Its place is counted from the nearer end
    in edits, which bounds its shift.
    """
    if lengths < max_edits:
        raise ValueError("a range must hold at least max_edits lengths")
    parts, places, own = max_edits + 1, [], []  # a place: segment, whether it is counted from the end, shift
    for n in range(parts):
        after = max_edits - n
        from_end, reach = n > after, min(n, after)
        own.append(len(places))
        shifts = sorted(range(-reach, reach + 1), key=abs)
        places += [(n, from_end, shift) for shift in shifts]

    def keys(number: Column) -> Column:
        """Keys for the range ``number``, whose shortest lines are just long enough for all segments."""
        size = F.floor(number * lengths / parts).cast("int")
        begin = lambda n, from_end, shift: (length - size * (parts - n) if from_end else size * n) + (shift + 1)
        return F.array(*[F.xxhash64(number, F.lit(p[0]), F.substring(line, begin(*p), size)) for p in places])

    number = F.floor(length / lengths).cast("int")
    below = F.when(length % lengths < max_edits, keys(number - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.concat(keys(number), below), own, len(places)


def corpus_lines(docs: DataFrame) -> DataFrame:
    """(at, k1, k2, line) for every line that can be removed.

    ``at`` is the line's place (document id, text hash, line number), which also
    gives the order of lines. ``k1`` and ``k2`` together identify its content.
    """
    # Trimmed before the explode, so that later expressions read a finished column instead of trimming again.
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.posexplode(trimmed).alias("number", "line"))
    lines = lines.select(F.struct("doc_id", "hash", "number").alias("at"), "line")
    return lines.filter(F.char_length("line") >= MIN_CHARS).select("at", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"), "line")


def letter_bits(line: Column) -> Column:
    """A bit for each letter that a line has an odd number of (64 bits, which letters share). An edit changes two bits at most."""
    bit = lambda letter: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter).bitwiseAND(F.lit(63)))
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(bit(letter)))


def near_repeats(lines: DataFrame, contents: DataFrame, own: list[int], mutual: int, max_edits: int) -> DataFrame:
    """(k1, k2) of the contents that are within ``max_edits`` of an earlier one.

    ``contents`` holds each different line once, as (k1, k2, first, keys); ``own``
    and ``mutual`` are described at ``line_keys``. Most keys belong to one line.
    Texts are read from ``lines`` for the others only. Many lines can share a
    phrase and differ elsewhere, so a pair is made only if the letters of both allow it.
    """
    entries = contents.filter("keys is not null").select("k1", "first", F.posexplode("keys").alias("place", "key"))
    indexed = F.col("place").isin(own)
    shared = entries.groupBy("key").agg(F.min("k1").alias("low"), F.max("k1").alias("high"), F.max(indexed).alias("indexed"))
    shared = stored_once(shared.filter("indexed and low <> high").select(F.col("key").alias("_key")))
    entries = stored_once(entries.join(lookup(shared), F.col("key") == F.col("_key")).select("k1", "first", "place", "key"))

    wanted = stored_once(entries.select(F.col("k1").alias("k"), "first").distinct())
    found = stored_once(lines.join(lookup(wanted), F.col("at") == F.col("first")).select("k1", "k2", "at", "line", letter_bits(F.col("line")).alias("letters")))
    letters = stored_once(found.select(F.col("k1").alias("k"), "letters"))
    entries = entries.join(lookup(letters), F.col("k1") == F.col("k")).select("k1", "place", "key", "letters")
    index, probe = (entries.select(*[F.col(c).alias(f"{c}_{x}") for c in entries.columns]) for x in "ab")
    # Lines in the same range of lengths find each other; one direction is enough.
    once = (F.col("k1_a") < F.col("k1_b")) | ((F.col("place_b") >= mutual) & (F.col("k1_a") != F.col("k1_b")))
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * max_edits
    pairs = index.filter(F.col("place_a").isin(own)).join(probe, (F.col("key_a") == F.col("key_b")) & once & alike)
    pairs = stored_once(pairs.select(F.least("k1_a", "k1_b").alias("a"), F.greatest("k1_a", "k1_b").alias("b")).distinct())

    one, two = (found.select(*[F.col(c).alias(f"{c}_{x}") for c in ("k1", "line")], F.struct("at", "k1", "k2").alias(f"id_{x}")) for x in "ab")
    # Verifying is slow for so few bytes, which would otherwise be read by one task.
    pairs = pairs.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    close = pairs.join(one, F.col("a") == F.col("k1_a")).join(two, F.col("b") == F.col("k1_b"))
    close = close.filter(F.levenshtein("line_a", "line_b", max_edits) >= 0)  # -1: farther apart
    return close.select(F.greatest("id_a", "id_b").alias("later")).select("later.k1", "later.k2").distinct()


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, hash, removed): the numbers of the lines to remove, ascending, for each document that has any."""
    lines = corpus_lines(docs)
    length = F.char_length("line")
    keys, own, mutual = line_keys(F.col("line"), length, max_edits)
    # Copies have equal keys, so one aggregate gives each content once with its keys, and no text is shuffled.
    long_enough = length >= max(NEAR_CHARS, max_edits + 1)
    keyed = lines.select("at", "k1", "k2", F.when(long_enough, keys).alias("keys"))
    contents = stored_once(keyed.groupBy("k1", "k2").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.max("keys").alias("keys")))

    repeats = contents.filter("n > 1").select(F.col("k1").alias("r1"), F.col("k2").alias("r2"), "first")
    near = near_repeats(lines, contents, own, mutual, max_edits)
    near = near.select(F.col("k1").alias("r1"), F.col("k2").alias("r2"), F.lit(None).cast(repeats.schema["first"].dataType).alias("first"))
    verdicts = stored_once(repeats.unionByName(near))
    same = (F.col("k1") == F.col("r1")) & (F.col("k2") == F.col("r2"))
    removed = lines.join(lookup(verdicts), same).filter("first is null or first <> at")
    return removed.groupBy("at.doc_id", "at.hash").agg(F.sort_array(F.collect_set("at.number")).alias("removed"))


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; other columns and the number of rows stay."""
    removed = stored_once(repeated_lines(docs, max_edits).select(F.col("doc_id").alias("_dedup_id"), F.col("hash").alias("_dedup_hash"), F.col("removed").alias("_dedup_lines")))
    same = F.col("doc_id").eqNullSafe(F.col("_dedup_id")) & (F.xxhash64("text") == F.col("_dedup_hash"))
    lines = F.split("text", "\n")
    # What stays are the slices between removed lines, with bounds before the first and after the last line.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_dedup_lines"), F.array(F.size(lines)))
    left, right = F.slice(bounds, 1, F.size(bounds) - 1), F.slice(bounds, 2, F.size(bounds) - 1)
    kept = F.flatten(F.transform(F.arrays_zip(left.alias("a"), right.alias("b")), lambda gap: F.slice(lines, gap["a"] + 2, gap["b"] - gap["a"] - 1)))
    text = F.when(F.col("_dedup_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    # Both sides are dealt by document, so the plan is the same however many lines go.
    return docs.join(removed.hint("merge"), same, "left").select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
