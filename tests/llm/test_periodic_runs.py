"""Lyndon lengths and periodic runs against brute force; all texts are made up for the tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from prodassure.llm.periodic_runs import find_runs, lyndon_lengths, text_runs
from prodassure.llm.texts import WordTable, carried


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                part = words[start : start + length]
                if not any(part[shorter:] == part[:-shorter] for shorter in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@given(st.lists(st.integers(0, 3), max_size=20))
@settings(max_examples=300, deadline=None)
def test_longest_lyndon_word_ends_at_the_next_smaller_suffix(symbols):
    ends = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) for i in range(len(symbols))]
    assert lyndon_lengths(symbols).tolist() == [end - i for i, end in enumerate(ends)]


passages = st.tuples(st.lists(st.sampled_from("abcdé"), min_size=1, max_size=5), st.integers(1, 7)).map(lambda p: p[0] * p[1])
word_lists = st.lists(passages, max_size=6).map(lambda parts: [word for part in parts for word in part])


@given(st.lists(word_lists, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_runs_match_brute_force(texts):
    runs, collapsed = text_runs([" ".join(words) for words in texts], WordTable(lambda words: None, lambda: None))
    for words, found, short in zip(texts, runs, collapsed):
        assert found == plain_runs(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        assert short == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_odd_documents(odd_documents, no_documents, spark):
    found = find_runs(odd_documents, ["doc_id", "node"]).select(*carried(["doc_id", "node"]), "runs", "collapsed").collect()
    assert len(found) == odd_documents.count()
    assert all(row["runs"] == [] for row in found) and {row["collapsed"] for row in found if row["doc_id"] in (0, 1, 2)} == {""}
    assert find_runs(no_documents, []).count() == 0
    looped = spark.createDataFrame([("so \t" + "he said " * 5 + "he left",)], "text string")
    row = find_runs(looped, []).first()
    assert [tuple(run) for run in row["runs"]] == [(1, 11, 2)] and row["collapsed"] == "so he said left"
