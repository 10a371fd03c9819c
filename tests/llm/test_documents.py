"""Operators on documents against brute-force versions. All texts are made up for the tests."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd

from vellum.llm import decontamination, near_duplicates, personal_data, secret_scan, text_search, toxicity
from vellum.llm.components import connected_components

SCHEMA = "doc_id long, text string, score double, kind string"


def sentence(rng, words):
    return [f"w{rng.randrange(400)}" for _ in range(words)]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(doc_id, text, 0.5, "x") for doc_id, text in rows], SCHEMA)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two  words"), (4, "  \n ")]
    for group in range(12):
        base = sentence(rng, 60)
        for copy in range(rng.randrange(1, 7)):
            changed = [word if rng.random() > 0.03 * copy else "changed" for word in base]
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), " ".join(sentence(rng, 3000))), (None, rows[7][1]), rows[8]]
    sets = {doc_id: set(near_duplicates.shingles(text).tolist()) for doc_id, text in rows if doc_id is not None}
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for one in sets:
            for other in sets:
                common = len(sets[one] & sets[other])
                if common and 100 * common >= 75 * len(sets[one] | sets[other]):
                    group[one] = group[other] = min(group[one], group[other])
    found = near_duplicates.group_near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.doc_id == row.component_id)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.group_near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "one long, other long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_leaks_are_found_when_reordered(spark):
    rng = random.Random(1)
    item, filler = sentence(rng, 40), [f"f{i}" for i in range(300)]
    rows = [(1, " ".join(filler[:50] + item + filler[50:])), (2, " ".join(item[20:] + filler[:9] + item[:20])),
            (3, " ".join(filler)), (4, " ".join(filler + item[:9])), (5, None), (6, ""), (1, " ".join(item)), (None, "a b c d e f"),
            (None, " ".join(filler[:9] + item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "four words are few"), (9, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.coverage for row in decontamination.find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 7): 1.0, (2, 7): 1.0, (None, 7): 1.0}


def test_common_runs_equal_comparing_all_places():
    rng = random.Random(4)
    for letters in [1, 2, 3, 30] * 40:
        item, text = ([rng.randrange(letters) for _ in range(rng.randrange(40))] for _ in range(2))
        found = decontamination.common_runs(np.array(item, np.uint64), np.array(text, np.uint64))
        expected = []
        for i, t in itertools.product(range(len(item)), range(len(text))):
            if item[i] == text[t] and not (i and t and item[i - 1] == text[t - 1]):
                same = itertools.takewhile(lambda pair: pair[0] == pair[1], zip(item[i:], text[t:]))
                expected.append((len(list(same)) + decontamination.SHORTEST_RUN - 1, i, t))
        assert sorted(found) == sorted(expected)


def test_coverage_of_one_word_repeated():
    item, text = (decontamination.windows("again " * words) for words in (2_000, 100_000))
    assert len(decontamination.common_runs(item, text)) == len(item) + len(text) - 1
    assert decontamination.coverage(item, text) == 1


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    rows, labels = [(0, None), (1, "")], []
    for doc_id in range(2, 400):
        words, toxic = sentence(rng, 40), int(doc_id % 5 == 0)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["scumbag", "moronic"])
            words[rng.randrange(40)] = "moron"
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, toxic))
    documents = table(spark, rows)
    model = toxicity.train(documents, spark.createDataFrame([row for row in labels if row[0] % 4], "doc_id long, toxic int"))
    scores = {row.doc_id: row.score for row in model.score(documents).collect()}
    held_out = [(doc_id, toxic) for doc_id, toxic in labels if doc_id % 4 == 0]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores.values())
    assert sum((scores[doc_id] >= 0.3) == bool(toxic) for doc_id, toxic in held_out) >= 0.95 * len(held_out)


def test_toxicity_without_labels(spark):
    documents = table(spark, [(1, "text"), (2, None)])
    model = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row.score for row in model.score(documents).collect()] == [0.0, 0.0]


def test_personal_data_and_the_words_that_reveal_it(spark):
    rows = [(doc_id, f"ask Zebulon at +1 (555) 010-{1000 + doc_id % 2} about item{doc_id}") for doc_id in range(8)]
    rows += [(10 + i, f"plain text about nothing {i}") for i in range(30)]
    rows += [(50, None), (51, ""), (52, "a@b.example, 10.0.0.300, 10.0.0.30 and 4111 1111 1111 1111"), (0, rows[0][1])]
    found = personal_data.find_personal_data(table(spark, rows))
    by_id = {row.doc_id: [(row.text[s.start:s.end], s.kind) for s in row.personal] for row in found.where("text != ''").collect()}
    assert found.count() == len(rows)
    assert by_id[52] == [("a@b.example", "email"), ("10.0.0.30", "ip"), ("4111 1111 1111 1111", "card")]
    assert by_id[0][0] == ("+1 (555) 010-1000", "phone")
    assert by_id[12] == []
    redacted = found.where("doc_id = 52").select(personal_data.redacted("text", "personal")).first()[0]
    assert redacted == "[email], 10.0.0.300, [ip] and [card]"


def test_addresses_start_where_a_run_of_digits_starts():
    found = {  # made up for the test
        "1.2.3.4": ["1.2.3.4"], "x10.0.0.1y": ["10.0.0.1"], "1.2.3.4.5.6.7.8": ["1.2.3.4", "5.6.7.8"], "1..2.3.4.5": ["2.3.4.5"],
        "1.2.3.45.6": ["1.2.3.45"], "0001.2.3.4": ["0001.2.3.4"], "1234.2.3.4": [], "1.2.3": [], "1.2.3.": [], "\u06631.2.3.4": ["1.2.3.4"],
        "1.2.3.4 5.6.7.8": ["1.2.3.4", "5.6.7.8"], "9" * 50_000 + ".2.3.4": [], "": [],
    }
    for text, addresses in found.items():
        assert [text[start:end] for start, end, kind in personal_data.entity_spans(text) if kind == "ip"] == addresses


def test_revealing_words_are_marked_wherever_they_stand(spark):
    plain = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, f"Zebulon, +1 (555) 010-1000 {plain} zebulon said") for i in range(12)]  # made up for the test
    rows += [(20, "Yesterday Zebulon left"), *((30 + i, plain) for i in range(60))]
    found = {row.doc_id: row for row in personal_data.find_personal_data(table(spark, rows)).collect()}
    terms = {i: [row.text[s.start:s.end] for s in row.personal if s.kind == "term"] for i, row in found.items()}
    assert terms[0] == ["Zebulon", "zebulon"] and terms[20] == ["Zebulon"] and terms[30] == []


def test_secrets_known_and_unknown(spark):
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secret = lambda: "".join(rng.choices(letters, k=32))  # made up for the test
    rows = [(i, f"the configuration documentation says password = \"{secret()}\" for internationalization") for i in range(200)]
    unknown = secret()
    rows += [(300, f"é {unknown} end"), (301, "token: secret: abcdefghij"), (302, None), (303, ""),
             (304, "internationalization_of_configuration")]
    documents = table(spark, rows)
    found = secret_scan.find_secrets(documents, secret_scan.train_pair_scores(documents))
    spans = {row.doc_id: [(s.start, s.end, s.kind) for s in row.secrets] for row in found.collect()}
    assert [kind for _, _, kind in spans[0]] == ["assign"]
    assert spans[300] == [(2, 34, "random")]
    assert spans[301] == spans[302] == spans[303] == spans[304] == []


def test_search_equals_scoring_everything(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(f"t{int(rng.paretovariate(0.6)) % 90}" for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (None, "t1 t2"), (920, "words nobody else has")]
    rows += [(940, " ".join(f"t{i}" for i in range(90)))]
    words = {doc_id: Counter((text or "").split()) for doc_id, text in rows if doc_id is not None}
    holders = Counter(word for counts in words.values() for word in counts)
    mean = sum(sum(counts.values()) for counts in words.values()) / len(words)

    def score(terms, counts):
        length = sum(counts.values())
        return sum(math.log(1 + (len(words) - holders[t] + 0.5) / (holders[t] + 0.5)) * counts[t] * 2.2
                   / (counts[t] + 1.2 * (0.25 + 0.75 * length / mean)) for t in terms if counts[t])

    documents = table(spark, rows)
    found = text_search.search_similar(documents, documents.where("doc_id % 20 = 0"), k=5).collect()
    for query in [*range(0, 300, 20), 900, 920, 940]:
        best = sorted((score(words[query], counts) for counts in words.values()), reverse=True)[:5]
        got = [row.score for row in sorted(found, key=lambda row: row.rank) if row.query_id == query]
        assert [round(value, 9) for value in got] == [round(value, 9) for value in best if value > 0]


def test_search_in_blocks_of_queries_moves_no_documents(spark, monkeypatch):
    rng = random.Random(4)
    documents = table(spark, [(i, " ".join(f"t{int(rng.paretovariate(0.6)) % 90}" for _ in range(30))) for i in range(200)])
    queries = documents.where("doc_id % 10 = 0")
    whole = text_search.search_similar(documents, queries, k=3).collect()
    plans, written = [], text_search.written
    monkeypatch.setattr(text_search, "written", lambda rows: plans.append(rows._jdf.queryExecution().toString()) or written(rows))
    monkeypatch.setattr(text_search, "BLOCK_QUERIES", 7)
    assert sorted(text_search.search_similar(documents, queries, k=3).collect()) == sorted(whole)
    searches = [plan.split("== Physical Plan ==")[1] for plan in plans if "MapInPandas" in plan]
    assert len(searches) == 3 and all("Exchange" not in plan.split("MapInPandas")[1] for plan in searches)


def test_search_without_queries_or_documents(spark):
    documents = table(spark, [(1, "some words"), (2, None)])
    assert text_search.search_similar(documents, documents.where("doc_id = 7")).count() == 0
    assert text_search.search_similar(documents.where("doc_id = 7"), documents).count() == 0


def test_best_documents_are_the_same_in_many_shards(monkeypatch):
    rng = np.random.default_rng(6)
    held = [np.unique(rng.zipf(1.3, 60) % 500) for _ in range(300)] * 2  # every document has a copy
    documents = pd.DataFrame({"doc_id": rng.permutation(len(held)), "term": held, "times": [np.ones(len(terms), np.int32) for terms in held],
                              "length": [len(terms) for terms in held]})
    terms, holders = np.unique(np.concatenate(held), return_counts=True)
    numbers = [np.searchsorted(terms, words) for words in held[:90]]
    queries = text_search.Queries(np.arange(90), np.cumsum([0, *map(len, numbers)]), np.concatenate(numbers), terms, holders)
    monkeypatch.setattr(text_search, "BLOCK", 8)
    whole = text_search.search_documents(iter([documents]), queries, len(held), 40.0, 5)
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", 70)
    parts = text_search.search_documents(iter([documents[:333], documents[333:]]), queries, len(held), 40.0, 5)
    assert len(whole) == 450 and whole.equals(parts)


def test_blocks_are_no_longer_tested_for_queries_that_match_everywhere(monkeypatch):
    tests, entries = [], text_search.Postings.entries.func
    monkeypatch.setattr(text_search.Postings, "entries", property(lambda postings: tests.append(postings) or entries(postings)))
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", 80)
    monkeypatch.setattr(text_search, "BLOCK", 8)
    # Term 0 is in every tenth document of the first shard and in one block of each later one, term 1 is in all blocks.
    held = [np.array([term for term, holds in enumerate((i % 10 == 0 if i < 80 else i % 80 == 0, i % 8 == 0)) if holds], np.int64)
            for i in range(400)]
    documents = pd.DataFrame({"doc_id": range(400), "term": held, "times": [np.ones(len(terms), np.int32) for terms in held], "length": 1})
    for term, shards in ((0, 4), (1, 1)):
        tests.clear()
        queries = text_search.Queries(np.array([7]), np.array([0, 1]), np.array([term]), np.arange(2), np.array([12, 20]))
        found = text_search.search_documents(iter([documents]), queries, 400, 1.0, 3)
        assert found["doc_id"].to_list() == [[0, 10, 20], [0, 8, 16]][term] and len(tests) == shards
