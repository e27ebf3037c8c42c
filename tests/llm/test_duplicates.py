"""SimHash groups, line dedup, fingerprints and components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from shelfscope.llm import line_dedup, phrases, simhash
from shelfscope.llm.components import components


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by merging sets."""
    root = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    dice = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(dice.randint(200, 400), dice.randint(200, 400)) for _ in range(120)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups_of(nodes, [x for x in links if x[0] != x[1]])


def test_every_four_equal_bytes_share_a_key():
    assert all(any(set(t) <= set(four) for t in simhash.TRIPLES) for four in combinations(range(8), 4))


def test_fingerprint_groups_lose_no_link(spark):
    """Clusters of close fingerprints, among them long chains, a large dense one and negative numbers."""
    dice = random.Random(4)
    prints = set()
    for size in (1, 1, 2, 5, 30, 300):
        last = dice.getrandbits(64)
        center = last
        for _ in range(size):
            prints.add(last)
            last = (center if size == 300 else last) ^ sum(1 << b for b in dice.sample(range(64), dice.randint(1, 4)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = {r.fingerprint: r.root for r in simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    want = groups_of(signed, links)
    got = {p: found.get(p, p) for p in signed}
    assert {frozenset(p for p in signed if got[p] == r) for r in set(got.values())} == {frozenset(p for p in signed if want[p] == r) for r in set(want.values())}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    docs = odd_docs.collect()
    assert len(rows) == len(docs)
    prints = sorted((d.doc_id if d.doc_id is not None else -1, plain_fingerprint(d.text, 4)) for d in docs)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint % 2**64) for r in rows) == prints
    distinct = {p for _, p in prints}
    root = groups_of(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4])
    lowest = {g: min(i for i, p in prints if root[p] == g and i >= 0) for g in set(root.values()) if any(root[p] == g and i >= 0 for i, p in prints)}
    assert all(r.component_id == lowest.get(root[r.fingerprint % 2**64]) for r in rows)


def test_one_row_stays_per_group(spark, odd_docs):
    """Groups are counted over fingerprints, as unlike texts can have no id or the same one."""
    more = [(None, "red green blue white black"), (None, "a wholly different set of words"), (None, "a wholly different set of words"), (35, "seven small boats left the harbour")]
    docs = odd_docs.unionByName(spark.createDataFrame([(*r, "kept") for r in more], odd_docs.schema))
    prints = [(d.doc_id, plain_fingerprint(d.text, 4)) for d in docs.collect()]
    distinct = {p for _, p in prints}
    root = groups_of(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4])
    lowest = [min((i for i, p in prints if root[p] == g and i is not None), default=None) for g in set(root.values())]
    assert lowest.count(None) >= 3 and lowest.count(35) >= 3
    kept = simhash.drop_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(r.doc_id for r in rows) == Counter(lowest)
    assert {root[plain_fingerprint(r.text, 4)] for r in rows} == set(root.values())


def test_close_lines_share_a_key(spark):
    dice, rows = random.Random(3), []
    for number in range(1600):
        a = [*dice.choices("abé", k=dice.randint(0, 14) if number % 2 else dice.randint(15, 50))]
        b = a.copy()
        for _ in range(dice.randint(0, 4)):
            at = dice.randint(0, len(b))
            b[at : at + dice.randint(0, 1)] = dice.choices("abc", k=dice.randint(0, 1))
        rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    for most in (1, 2, 3):
        a, b = F.col("a"), F.col("b")
        near = pairs.filter((F.levenshtein("a", "b") <= most) & (F.length("a") <= F.length("b")) & (F.length("a") > most))
        for lengths in (most, 4, line_dedup.LENGTHS):
            index, own, _ = line_dedup.line_keys(a, F.length("a"), most, lengths)
            probe, _, _ = line_dedup.line_keys(b, F.length("b"), most, lengths)
            hit = F.arrays_overlap(F.array(*[index[n] for n in own]), probe)
            assert near.count() > 50 and near.filter(~hit).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_go(spark):
    dice = random.Random(7)
    pool = ["".join(dice.choices("abcdefgh ", k=dice.randint(4, 70))) for _ in range(25)]
    rows = []
    for number in range(60):
        lines = []
        for _ in range(dice.randint(0, 6)):
            line = [*dice.choice(pool)]
            for _ in range(dice.choice([0, 0, 1, 2, 3])):
                line[dice.randrange(len(line))] = dice.choice("xyz")
            lines.append("".join(line) + dice.choice(["", "", " ", "\t"]))
        rows.append((number, "\n".join(lines), number))
    rows += [(None, pool[0], 1), (100, None, 2), (101, "", 3), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed long")

    seen, want = [], []
    for number, text, _ in sorted(rows[:-1], key=lambda r: (r[0] is not None, r[0] or 0)):
        kept = []
        for line in (text or "").split("\n"):
            plain = line.strip(" \t\r")
            known = len(plain) >= 10 and any(
                plain == s or (min(len(plain), len(s)) >= 40 and abs(len(s) - len(plain)) <= 2 and edits(plain, s) <= 2) for s in seen
            )
            if len(plain) >= 10:
                seen.append(plain)
            if not known:
                kept.append(line)
        want.append((number, None if text is None else "\n".join(kept)))
    result = line_dedup.dedup_lines(docs)
    assert result.columns == docs.columns
    got = result.select("doc_id", "text").collect()
    want.append(next(w for w in want if w[0] == 7))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_lines_two_edits_apart_are_repeats(spark):
    line = "Delivered on day 14 of the month, 230 boxes in all"
    rows = [(1, line), (2, line.replace("14", "25")), (3, line.replace("14", "1") + "."), (4, line.replace("boxes", "bags"))]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: bool(r.text) for r in got.collect()} == {1: True, 2: False, 3: False, 4: True}


def test_line_dedup_of_odd_rows(odd_docs):
    assert line_dedup.dedup_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.dedup_lines(odd_docs.filter("false")).count() == 0


def test_fingerprints_follow_shared_text(spark, odd_docs):
    dice = random.Random(9)
    text = lambda n: " ".join("".join(dice.choices("abcdefghijklm", k=dice.randint(1, 9))) for _ in range(n))
    whole, other = text(400), text(400)
    rows = [whole, whole, "xyz " + whole, whole[: len(whole) // 2] + other[: len(other) // 2], other]
    prints = [r.f for r in spark.createDataFrame([(t,) for t in rows], "t string").coalesce(1).select(phrases.fingerprint(F.col("t")).alias("f")).collect()]
    assert prints[0] == prints[1]
    assert phrases.alike(prints[0], prints[2]) > 0.9
    assert 0.25 < phrases.alike(prints[0], prints[3]) < 0.75
    assert phrases.alike(prints[0], prints[4]) < 0.1
    odd = {r.text: r.f for r in odd_docs.select("text", phrases.fingerprint(F.col("text")).alias("f")).collect()}
    assert odd[None] == odd[""] == "" and all(f for t, f in odd.items() if t)


def test_letter_bits_bound_the_edits(spark):
    dice, rows = random.Random(12), []
    for _ in range(500):
        a = dice.choices("abcé漢 \U0001f600", k=dice.randint(0, 30))
        b = a.copy()
        for _ in range(2):
            at = dice.randint(0, len(b))
            b[at : at + dice.randint(0, 1)] = dice.choices("abcdé漢\U0001f601", k=dice.randint(0, 1))
        rows.append(("".join(a), "".join(b)))
    bits = [line_dedup.letter_bits(F.col(c)) for c in "ab"]
    differ = spark.createDataFrame(rows, "a string, b string").select(F.bit_count(bits[0].bitwiseXOR(bits[1])).alias("n"))
    assert 0 < differ.agg(F.max("n")).first()[0] <= 4
