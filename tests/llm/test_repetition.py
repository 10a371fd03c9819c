"""Periodic runs against a search that tries every period at every word. All texts are made up for the tests."""

import random
from itertools import product

from pyspark.sql import functions as F

from vellum.llm import jobs, repetition


def runs_by_all_periods(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smallest = not any(stretch[less:] == stretch[:-less] for less in range(1, period))
            if end > start and len(stretch) >= max(6, 4 * period) and smallest:
                runs.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_with_repeats(rng):
    words = [f"w{rng.randrange(rng.choice((1, 2, 4, 50, 1000)))}" for _ in range(rng.choice((0, 3, 6, 40, 300)))]
    for _ in range(rng.randrange(4) if len(words) > 3 else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 3 + 1)
        for place in range(start + period, min(len(words), start + rng.randrange(1, 8) * period + 2)):
            words[place] = words[place - period]
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    for _ in range(60):
        texts = [text_with_repeats(rng) for _ in range(rng.randrange(1, 9))]
        found = repetition.runs_of_texts([[word.encode() for word in words] for words in texts])
        assert found == [runs_by_all_periods(words) for words in texts]


def test_runs_of_all_short_texts_of_two_words():
    texts = [list(letters) for letters in product((b"a", b"b"), repeat=11)]
    assert repetition.runs_of_texts(texts) == [runs_by_all_periods(words) for words in texts]


def test_texts_keep_one_period_of_each_run(spark):
    chorus = "la " * 5 + "we sing again " * 4 + "end"
    rows = [(1, chorus), (2, None), (3, ""), (4, " \n "), (5, "a  b\tc"), (5, "a  b\tc"), (6, "x y " * 150_000), (None, "la " * 7)]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, runs string")
    found = table.select("doc_id", "runs", repetition.repetition(F.col("text")).alias("found")).collect()
    assert [row.found.collapsed for row in found] == [
        "la la la la la we sing again end", "", "", "", "a b c", "a b c", "x y", "la"]
    assert [tuple(run) for run in found[0].found.runs] == [(5, 12, 3)]  # five words are too few for a run
    assert [tuple(run) for run in found[6].found.runs] == [(0, 300_000, 2)]
    assert {row.runs for row in found} == {"clash"}


def test_report_names_the_run_with_most_periods(spark):
    text = "a b " * 4 + "c " * 9 + "d e f " * 9
    row = jobs.find_repeated_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 8, 9, 1, 9000)
    none = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert jobs.find_repeated_runs(none).first()[1:6] == (0, None, None, None, None)
    assert jobs.find_repeated_runs(none.limit(0)).count() == 0
