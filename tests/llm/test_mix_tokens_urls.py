"""Source mixing, tokens and URL verdicts, on rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from cadence.llm import byte_pairs, jobs, mixing, tokens, url_templates


@pytest.fixture(scope="module")
def pairs():
    with open(jobs.rank_file(), "rb") as lines:
        return byte_pairs.BytePairs.from_lines(lines, max_pieces=50)


def test_merge_ranks_may_be_of_any_size():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 1 << 20, b"bc": 300_000, b"abc": 1 << 21}
    pairs = byte_pairs.BytePairs(ranks)
    # The lower rank joins first, then what is left of the pair before it.
    assert pairs.merge(b"abab") == [1 << 20, 1 << 20]
    assert pairs.merge(b"abcab") == [1 << 21, 1 << 20]
    assert pairs.merge(b"bbcc") == [98, 300_000, 99]


def test_ids_equal_the_library_and_decode_to_the_text(pairs):
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.ranks,
                              special_tokens={})
    rng = random.Random(2)
    alphabet = "aeinst  \n\t'lé水١½<|>\u2028\x1c\x85🙂" + "".join(map(chr, range(33, 127)))
    texts = ["", "<|endoftext|>", "a" * 5000, "ab" * 3000, "水" * 700, "I'll  go\n\n now "]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(300)]
    for text in texts:
        packed = pairs.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text)
        assert pairs.decode(packed) == text.encode()


def test_documents_round_trip(spark):
    rows = [(1, "Héllo wörld", "x"), (1, None, "y"), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = tokens.encode_documents(docs, jobs.rank_file())
    decoded = tokens.decode_documents(encoded, jobs.rank_file()).collect()
    assert [bytes(row.decoded).decode() for row in decoded] == ["Héllo wörld", "", ""]
    assert tokens.encode_and_decode(docs, jobs.rank_file()).collect() == decoded


def test_length_histogram_answers_every_limit(spark):
    rng = random.Random(6)
    lengths = [rng.choice([0, 5, 5, rng.randrange(5000)]) for _ in range(400)]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    rows = tokens.length_histogram(table, lengths_per_block=64).collect()
    assert {row.context: row.documents for row in rows} == Counter(lengths)
    for row in rows:
        longer = [n for n in lengths if n > row.context]
        assert (row.documents_over, row.tokens_over) == (len(longer), sum(longer))
        assert row.truncated_tokens == sum(min(n, row.context) for n in lengths)
        assert row.quantile == pytest.approx(1 - len(longer) / len(lengths))
    assert tokens.length_histogram(table.limit(0)).count() == 0


def plain_targets(sizes, weights, total, most):
    """Share by weight, stop at the limits and share the excess again."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    left = total * sum(sizes.values())
    while free and left > 1e-9:
        unit = left / sum(weights[s] for s in free)
        for s in free:
            target[s] += unit * weights[s]
        left = sum(max(target[s] - most * sizes[s], 0) for s in free)
        for s in list(free):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                free.remove(s)
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    names = ["b", "a", "Z", None, "é", "big"]
    rows = [(i, "w " * rng.randint(0, 60), rng.choice([*names, *["big"] * 6])) for i in range(1500)]
    rows += [(5000, None, "a"), (None, "w w", "a"), (5001, "w", "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want = plain_targets(sizes, weights, 1.5, 2)
    mixed = mixing.mix_sources(docs, docs_per_part=100)
    result = mixed.collect()
    assert len(result) == len(rows) and all(0 <= row.taken <= 2 * row.size for row in result)
    taken, target = Counter(), {}
    for row in result:
        taken[row.source_size] += row.taken
        target[row.source_size] = row.target
    assert target == pytest.approx({sizes[s]: want[s] for s in sizes})
    for size, words in taken.items():
        assert words == pytest.approx(target[size], rel=0.02, abs=2)
    key = lambda row: (row.doc_id is None, row.doc_id, row.copies)
    assert sorted(mixed.repartition(5).collect(), key=key) == sorted(result, key=key)
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_parts_and_longest_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://example.com/de/a://b/": ("example.com", "/de/a://b/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://É.org/fr/\nz": ("É.org", "/fr/\nz", "org/fr/", "allow"),
        "http://x.net?q=/": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").selectExpr(
        "*", "cast(null as int) as bad", "'x' as template")
    rows = url_templates.judge_urls(pages, jobs.URL_RULES, pages["bad"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())
    assert url_templates.judge_urls(pages.limit(0), jobs.URL_RULES, pages["bad"]).count() == 0


def test_bad_branches_of_a_host_are_blocked(spark):
    rows = [(f"http://h.test/{branch}/{i}", int(branch == "ads")) for branch in ("ads", "news", "blog")
            for i in range(60)]
    rows += [(f"http://h.test/ads/new-{i}", None) for i in range(3)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad int")
    judged = url_templates.judge_urls(pages, [], pages["bad"]).collect()
    assert {(row.template, row.verdict) for row in judged} == {
        ("ads/*", "block"), ("news/*", "allow"), ("blog/*", "allow")}


def test_small_bad_sections_of_a_large_host_are_blocked(spark):
    rows = [(f"http://h.test/s{section}/{section}-{i}", int(section == 7))
            for section in range(120) for i in range(20)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad int")
    judged = url_templates.judge_urls(pages, [], pages["bad"])
    assert judged.count() == len(rows)
    blocked = judged.where("verdict = 'block'").collect()
    assert len(blocked) == 20 and {row.template for row in blocked} == {"s7/*"}


def judged_urls(spark, rows):
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "page_id long, url string, bad int")
    return url_templates.judge_urls(pages, [], pages["bad"]).collect()


def section(path, bad, pages=8):
    return [(f"http://h.test/{path}/{i}-{path}", int(i < bad)) for i in range(pages)]


def test_alike_sections_are_judged_together(spark):
    rows = [row for i in range(300) for row in section(f"s{i}", 5 if i % 3 == 0 else 0)]
    wrong = [r for r in judged_urls(spark, rows)
             if (r.verdict == "block") != (int(r.template.split("/")[0][1:]) % 3 == 0)]
    assert not wrong


def test_sections_that_differ_by_chance_are_merged(spark):
    rng = random.Random(5)
    rows = [(f"http://h.test/s{i}/{j}-{i}", int(rng.random() < 0.2)) for i in range(400) for j in range(8)]
    assert {r.verdict for r in judged_urls(spark, rows)} == {"allow"}


def test_depth_adds_no_evidence(spark):
    shares = []
    for path in ("deep", "a1/b1/c1/deep"):
        rows = section("good", 0, 40) + section(path, 5, 5)
        shares.append({r.purity for r in judged_urls(spark, rows) if "deep" in r.template})
    assert len(shares[0]) == 1 and shares[0] == shares[1]


def plain_purity(leaves, weight=10.0):
    """The template tree with dictionaries: ``leaves`` maps host and template to labelled and bad."""
    tree, paths = Counter(), {}
    for (host, template), counts in leaves.items():
        parts = (*template.split("/"), "")
        paths[host, template] = [(host, *parts[:size]) for size in range(len(parts) + 1)]
        for node in paths[host, template]:
            tree[node, 0] += counts[0]
            tree[node, 1] += counts[1]
    siblings = {}
    for node in {node for node, _ in tree if len(node) > 1}:
        siblings.setdefault(node[:-1], []).append(node)
    merged = {(host,): (tree[(host,), 0], tree[(host,), 1]) for host, _ in leaves}
    for nodes in siblings.values():
        counts = np.array([[tree[node, 0], tree[node, 1]] for node in nodes], float)
        scale = np.minimum(1, 32 / np.maximum(counts[:, :1], 1))
        some = np.floor(counts * scale + 0.5)
        shares = url_templates.level_shares(some[:, 0], some[:, 1], np.ones(len(nodes)))
        fits = (np.log(np.maximum(shares, 1e-30)) + counts[:, 1:] * np.log(url_templates.LEVELS)
                + (counts[:, :1] - counts[:, 1:]) * np.log1p(-url_templates.LEVELS))
        levels = fits.round(6).argmax(axis=1)
        for node, level in zip(nodes, levels, strict=True):
            merged[node] = tuple(counts[levels == level].sum(axis=0))
    total, bad = (sum(counts[i] for counts in leaves.values()) for i in (0, 1))
    result = {}
    for leaf, path in paths.items():
        chain = [merged[node] for node in path]
        share = (bad - chain[0][1] + 1) / (total - chain[0][0] + 2)
        for own, below in zip(chain, [*chain[1:], (0, 0)], strict=True):
            share = (own[1] - below[1] + weight * share) / (own[0] - below[0] + weight)
        result[leaf] = share
    return result


def test_purity_equals_a_plain_tree(spark, scratch):
    rng = random.Random(11)
    rows = []
    for _ in range(4000):
        host, depth = rng.choice(["a", "a", "b", ""]), rng.randint(0, 3)
        template = "/".join(rng.choice(["x", "y", "*", "é", "z"]) for _ in range(depth))
        odds = 0.8 if "y" in template else 0.1
        rows.append((host, template, rng.choice([None, int(rng.random() < odds)])))
    leaves = {}
    for host, template, bad in rows:
        labelled, known = leaves.get((host, template), (0, 0))
        leaves[host, template] = (labelled + (bad is not None), known + (bad or 0))
    templated = spark.createDataFrame(rows, "host string, template string, bad long")
    found = url_templates.template_purity(templated, scratch).collect()
    assert {(r.host, r.template): r.purity for r in found} == pytest.approx(plain_purity(leaves))


def test_rank_file_is_a_setting():
    assert jobs.rank_file().startswith(os.environ["TOKENIZER_DIR"])


def test_mix_with_any_column_names(spark):
    rows = [(i, "some words here " * (i % 5), "ab"[i % 2], i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, copies long")
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert {row._id for row in taken.collect()} <= set(range(40)) and taken.count() > 20
