"""Operators on texts against plain versions of themselves, on small made-up
rows that include null, empty, blank, repeated and very long texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from kadry.llm import byte_bpe, line_dedup, near_duplicates, quality_rules, resampling, toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    rows = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(30)]
    copies = [rows[0], rows[0].upper(), rows[1] + " omega", re.sub("^[a-z]+", "omega", rows[2])]
    lines = ["\n".join(" ".join(draw.choices(WORDS[:3], k=draw.randint(4, 6))) for _ in range(4)) for _ in range(20)]
    odd = [None, "", " \n\t ", "one", "x" * 3000, "the same words again and then \n" * 300, "日本語 😀  it's I'LL\x1c"]
    return list(enumerate(rows + copies + lines + odd))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, 7, "x") for i, text in texts], "doc_id long, text string, _n int, failures string")


def test_tokens_match_the_public_library(documents, texts):
    ranks = byte_bpe.Encoding(open(RANKS, "rb").read()).ranks
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(documents, RANKS), RANKS).collect()
    for row in found:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.text_bytes).decode() == (row.text or "")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_match_all_comparisons(documents, texts):
    seen, expected = [], {}
    for i, text in texts:
        expected[i] = []
        for n, line in enumerate((text or "").split("\n")):
            line = words(line)
            if line:
                edited = [other for other in seen if min(len(line), len(other)) >= line_dedup.MIN_WORDS]
                if line in seen or any(one_edit(line, other) for other in edited):
                    expected[i].append(n)
                seen.append(line)
    assert any(expected.values())
    for row in line_dedup.drop_repeated_lines(documents).collect():
        assert row.removed_lines == expected[row.doc_id]
        assert row._n == 7


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Home\nShare this page\n\n"), (2, "Share  this page\nShare that page\n\nHome"), (3, "home")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [0, 3], 3: []}


def test_long_lines_may_differ_in_one_word_of_ten(spark):
    draw = random.Random(11)

    def edited(line, n):
        line = list(line)
        for k, at in enumerate(sorted(draw.sample(range(len(line)), n), reverse=True)):
            line[at : at + 1] = [[], ["new", line[at]], [f"other{at}"]][k % 3]
        return line

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    lines = []
    for size in (20, 21, 29, 30, 35, 50, 90, 140):
        lines.append([f"w{draw.randrange(10**6)}" for _ in range(size)])
        lines += [edited(lines[-1], n) for n in (size // 10, size // 10 + 1, size // 10 + 3)]
    expected = {
        i for i, a in enumerate(lines) if any(distance(a, b) <= max(len(a), len(b)) // 10 for b in lines[:i])
    }
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(rows).where("removed_lines = array(0)").collect()
    assert len(expected) >= 8 and {r.doc_id for r in found} == expected


def test_near_copies_behind_a_shared_passage_are_found(spark):
    draw = random.Random(7)
    passage = [f"shared{k}" for k in range(12)]
    lines = [passage + [f"w{draw.randrange(10**6)}" for _ in range(8)] for _ in range(400)]
    for line in lines[:400]:
        copy = list(line)
        for at in draw.sample(range(20), 2):
            copy[at] = f"new{draw.randrange(10**6)}"
        lines.append(copy)
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.drop_repeated_lines(rows).where("removed_lines = array(0)").collect()}
    assert found <= set(range(400, 800)) and len(found) >= 396


def test_all_near_copies_are_found_if_they_share_no_rare_words_in_a_row(spark):
    draw = random.Random(12)
    passage = [f"shared{k}" for k in range(15)]
    lines = [passage + [f"w{draw.randrange(10**6)}" for _ in range(5)] for _ in range(300)]
    lines += [[*line[:16], f"new{i}", line[17], f"other{i}", line[19]] for i, line in enumerate(lines)]
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(rows).where("removed_lines = array(0)").collect()
    assert {r.doc_id for r in found} == set(range(300, 600))


def test_many_near_copies_of_one_line_leave_the_earliest(spark):
    draw = random.Random(8)
    line = [f"w{k}" for k in range(40)]
    rows = [(0, " ".join(line))]
    for i in range(1, 600):
        copy = list(line)
        for at in draw.sample(range(40), 2):
            copy[at] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in found.where("removed_lines = array()").collect()] == [0]


def test_only_texts_of_likely_pairs_are_brought_together(spark, monkeypatch):
    draw, compared, alike = random.Random(9), [], line_dedup._alike
    shared = [f"rare{k}" for k in range(4)]
    lines = [shared + [f"w{draw.randrange(60)}" for _ in range(26)] for _ in range(200)]
    lines.append(lines[0][:20] + ["new", "words"] + lines[0][22:])

    def counted(pairs, *others):
        compared.append(pairs.count())
        return alike(pairs, *others)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(rows).where("removed_lines = array(0)").collect()
    assert [r.doc_id for r in found] == [200] and sum(compared) < 100


def test_lines_of_many_thousand_words_are_compared(spark):
    line = [f"w{k}" for k in range(20_000)]
    rows = [(1, " ".join(line)), (2, " ".join(line[:9_000] + ["new"] + line[9_003:]))]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [0]}


def test_near_duplicates_match_all_comparisons(documents, texts):
    sets = {}
    for i, text in texts:
        own = words((text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    for row in near_duplicates.near_duplicates(documents).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])
        assert row.kept == (row.component_id == row.doc_id)


def test_a_large_group_gives_no_more_links_than_documents(spark, monkeypatch):
    draw = random.Random(9)
    base, rows = [f"w{k}" for k in range(200)], []
    for i in range(300):
        copy = list(base)
        for at in draw.sample(range(200), draw.randint(1, 6)):
            copy[at] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(own[k : k + 5]) for k in range(196)} for own in (text.split() for _, text in rows)]
    component = list(range(300))
    for a in range(300):
        for b in range(a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    counts, components = [], near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: counts.append(links.count()) or components(links))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))
    assert counts[0] <= near_duplicates.BANDS * 300


def test_quality_measures_match_plain_counts(documents, texts):
    by_id = dict(texts)
    for row in quality_rules.keep_good(documents).collect():
        own, n = words(by_id[row.doc_id]), row.n_words
        runs = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        covered = {k + j for k in range(len(own) - 7) if runs[tuple(own[k : k + 8])] > 1 for j in range(8)}
        assert (n, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert row.base_failed == (n < 20 or 100 * len(covered) > 30 * n)
    report = quality_rules.ablations(quality_rules.ledger(documents)).collect()
    assert all(r.n_alone <= r.n_failed <= r.n_documents == len(texts) for r in report)


def test_greatest_values_are_found_exactly(spark):
    values = spark.range(500).selectExpr("cast(id % 97 as double) / 7 as v")
    expected = sorted((r.v for r in values.collect()), reverse=True)
    assert [resampling.least_of_greatest(values, "v", k) for k in (1, 9, 499, 600)] == [expected[0], expected[8], expected[498], expected[-1]]


def test_negation_and_reported_speech_weaken_insults():
    lexicon = toxicity.Lexicon({})
    plain, negated, reported, clean = (
        sum(toxicity.matched_clauses(text, lexicon)) for text in ("an idiot.", "not an idiot.", "he said an idiot.", "a nice day. I kill time")
    )
    assert plain > negated > 0 and plain > reported > 0 and clean == 0


def test_toxic_words_are_learned_by_stem(spark):
    # Made-up insult "grumb" with changing endings.
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS, k=30) + [f"grumb{draw.choice(WORDS)}"] * 2 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id >= 50").select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = toxicity.score(table, model).where("doc_id < 50 or text is null").collect()
    assert all((row.toxicity >= 0.5) == (row.toxic == 1) for row in found)


@pytest.mark.parametrize("job", [line_dedup.drop_repeated_lines, near_duplicates.near_duplicates, quality_rules.keep_good])
def test_empty_tables_give_empty_results(documents, job):
    assert job(documents.where("false")).count() == 0
