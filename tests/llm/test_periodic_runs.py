"""Periodic runs against a search that compares all words at every distance."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.periodic_runs import RunConfig, collapse_runs, find_runs
from panelcast.llm.queries import periodic_run_digests
from panelcast.llm.words import word_hashes


def plain_runs(words, config):
    found, stretches = [], set()
    for period in range(1, len(words) // config.min_repeats + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            length = k + period - start
            if k > start and length >= max(config.min_words, config.min_repeats * period) and (start, length) not in stretches:
                stretches.add((start, length))
                found.append((start, length, period))
            k += k == start
    return sorted(found, key=lambda run: (run[0], run[2]))


pieces = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 8))


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, max_size=5), st.sampled_from([RunConfig(), RunConfig(2, 0), RunConfig(3, 5)]))
def test_runs_equal_a_search_over_all_distances(parts, config):
    words = [word for piece, times in parts for word in piece * times]
    hashes = word_hashes([str(word).encode() for word in words])
    assert find_runs(hashes, config) == plain_runs(words, config)


def test_a_text_of_one_word_repeated_takes_no_quadratic_time():
    assert find_runs(np.full(400_000, 7, np.uint64)) == [(0, 400_000, 1)]


def test_collapsed_texts_and_edges(spark):
    rows = [(1, "x a b a b a b a b a y"), (2, None), (3, ""), (4, " \t\n"), (None, "so so so so so so"), (4, "one two")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    found = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed_text) for r in collapse_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, 11, [(1, 9, 2)], "x a b y"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (None, 6, [(0, 6, 1)], "so"), (4, 2, [], "one two"),
    ], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_reported_run_has_most_periods_then_the_smallest_start(spark):
    text = "a b c a b c a b c a b c a - d d d d d d - e f e f e f e f e f e f"
    row = periodic_run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 14, 6, 1, 6000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli, row[1].n_words) == (0, None, None, 0)
