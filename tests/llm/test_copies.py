"""Exact, near and line deduplication against brute force, on made-up texts."""

import hashlib
import random
import re

import pytest
from xxhash import xxh64_intdigest

from cadence.llm import components, digest_index, fuzzy_lines, near_copies
from cadence.session import new_run_dir

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=80)
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(80)] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return [*rows, None, "", " \n", "Ab c", "aB  c", "ab\tc", rows[0], rows[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)


def test_near_copy_groups_match_brute_force(docs, texts):
    prints = [plain_fingerprint(text) for text in texts]
    want = plain_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = near_copies.near_copy_groups(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == {
        i: (f"{prints[i]:016x}", want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 10
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(want.values())


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_variants_find_every_pair_within_the_distance(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = {b ^ sum(1 << bit for bit in rng.sample(range(64), k)) for b in base for k in range(8)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = near_copies.near_links(spark.createDataFrame(signed, "bits long"), distance).collect()
    want = {(a, b) for (a,) in signed for (b,) in signed
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    assert {(row.a, row.b) for row in found} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (9, 8)]
    rows = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {row.key: row.root for row in rows}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100] and len(rows) == 81
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_copies_match_plain_grouping(spark, docs, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "test-index"), buckets=4)
    rows = index.add(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        cut = re.sub(r"[\x20\x09-\x0D]", "", texts[row.doc_id] or "")
        keep = min(groups[cut], key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(groups[cut]), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(cut.encode()).hexdigest()


def test_index_remembers_earlier_batches(spark, docs):
    path = new_run_dir(spark, "test-index")
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    kept = digest_index.DigestIndex(spark, path, 4).add(first).where("kept").count()
    later = digest_index.DigestIndex(spark, path, 4)
    kept += later.add(second).where("kept").count()
    assert kept == later.read().count() == later.read().select("digest").distinct().count()
    assert later.add(docs).where("kept").count() == 0
    assert later.add(docs.limit(0)).count() == 0


def test_adding_a_named_batch_again_gives_the_same_verdicts(spark, docs):
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "test-index"), 4)
    index.add(docs.where("doc_id < 30"), "monday")
    # As if the job had stopped after this, before it saved the verdicts.
    first = index.add(docs, "tuesday").collect()
    size = index.read().count()
    assert sorted(index.add(docs, "tuesday").collect()) == sorted(first)
    assert index.read().count() == size and any(row.kept for row in first)


def test_dropping_exact_copies_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a b", "x", "y"), (1, "a b", "x", "y"), (1, "c", "x", "y"), (None, "d", "x", "y"), (2, "ab", "x", "y")]
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "test-index"), 4)
    kept = digest_index.drop_exact_copies(spark.createDataFrame(rows, SCHEMA), index)
    assert kept.columns == ["doc_id", "text", "digest", "keep_id"]
    assert sorted(row.text for row in kept.collect()) == ["a b", "c", "d"]


def plain_shingles(line, size=5):
    return {line[i:i + size] for i in range(len(line) - size + 1)}


def test_urls_with_other_last_digits_stay(spark):
    text = "\n".join(f"https://example.org/items/5093{digit * 4}" for digit in "1234")
    docs = spark.createDataFrame([(1, text, "a", "b")], SCHEMA)
    assert fuzzy_lines.near_equal_lines(docs).first().dropped_lines == []


def test_every_shingle_is_hashed_and_the_line_encoded_once(spark):
    lines = ["", "four", "fives", "sixsix", "naïve 😀 café 日本語", "ab" * 40]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    hashes = table.select("line", fuzzy_lines.shingle_hashes("line").alias("hashes"))
    for row in hashes.collect():
        assert len(set(row.hashes)) == len(row.hashes) == len(plain_shingles(row.line))
    assert not hashes.schema["hashes"].dataType.containsNull  # such arrays sort faster
    plan = hashes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(") == 1 and "regexp" not in plan


def test_lines_with_one_other_letter_are_linked(spark):
    line = "the old mill by the river has been shut since the last of its boats left"
    docs = spark.createDataFrame([(1, f"{line}\n{line.replace('shut', 'shot')}", "a", "b")], SCHEMA)
    assert fuzzy_lines.near_equal_lines(docs).first().dropped_lines == [1]


def test_bitmaps_let_pairs_of_exactly_the_least_similarity_pass(spark):
    sets = spark.sql("""select named_struct('bits', array(1L, 0L, 0L, 0L), 'size', 9) as a,
                        named_struct('bits', array(2L, 0L, 0L, 0L), 'size', 9) as b""")
    assert sets.select(fuzzy_lines.may_be_similar("a", "b", 0.8)).first()[0]
    assert not sets.select(fuzzy_lines.may_be_similar("a", "b", 0.81)).first()[0]


def test_short_lines_are_compared_if_they_have_a_shingle(spark):
    docs = spark.createDataFrame([(1, "Contact us here\n\nContact us hero\nabc\nabd", "a", "b"),
                                  (2, "\n \nContact us here\nabc", "a", "b")], SCHEMA)
    found = {row.doc_id: row.dropped_lines for row in fuzzy_lines.near_equal_lines(docs).collect()}
    assert found == {1: [2], 2: [2, 3]}


def test_paragraph_breaks_of_either_kind_stay(spark):
    docs = spark.createDataFrame([(i, f"first line of {i * 7919}\r\n\r\n\t\nlast line of {i * 104729}\r\n", "a")
                                  for i in range(1, 4)], "doc_id long, text string, dropped_lines string")
    found = fuzzy_lines.near_equal_lines(docs)
    assert all(not {1, 2, 4} & set(row.dropped_lines) for row in found.collect())
    cut = fuzzy_lines.drop_lines(docs, found)
    assert cut.columns == docs.columns and cut.where("text like '%\r\n\r\n%'").count() == 3


def test_near_equal_lines_match_brute_force(spark):
    rng = random.Random(8)
    base = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(30)) for _ in range(20)]
    texts = []
    for _ in range(60):
        lines = [rng.choice(base) for _ in range(3)]
        lines = [line if rng.random() < 0.5 else line.replace(rng.choice(line.split(" ")), "zz", 1) for line in lines]
        texts.append("\n".join([*lines, "short", "x" * 40]))
    rows = [(i, text, "a", "b") for i, text in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fuzzy_lines.near_equal_lines(docs)
    result = {row.doc_id: (row.n_lines, row.dropped_lines) for row in found.collect()}
    places = [(i, k) for i, text in enumerate(texts) for k, line in enumerate(text.split("\n")) ]
    sets = {place: plain_shingles(texts[place[0]].split("\n")[place[1]]) for place in places}
    label = plain_components(
        places, lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    assert all(label[i, 3] == (0, 3) for i in range(len(texts)))
    for i in range(len(texts)):
        assert result[i] == (5, [k for k in range(5) if label.get((i, k), (i, k)) != (i, k)])
    assert result[len(texts)] == (0, []) and result[len(texts) + 1] == (1, [])
    cut = {row.doc_id: row.text for row in fuzzy_lines.drop_lines(docs, found).collect()}
    assert cut[len(texts)] is None
    for i, text in enumerate(texts):
        assert cut[i] == "\n".join(
            line for k, line in enumerate(text.split("\n")) if k not in result[i][1])
