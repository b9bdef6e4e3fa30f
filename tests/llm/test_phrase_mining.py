"""Collocations against counting every phrase of every piece."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from panelcast.llm.phrase_mining import PhraseConfig, _count, _subtrees, mine_phrases

LOWER = {code: code + 32 for code in range(65, 91)}


def plain_phrases(rows, config):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, config.max_words + 1):
                counts[lang or "und"].update(" ".join(found[k : k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, count in counts.items():
        candidates = {phrase: n for phrase, n in count.items() if n >= config.min_count and " " in phrase}
        absorbed = {short for short, n in candidates.items() for long, m in candidates.items() if long != short and f" {short} " in f" {long} " and 100 * m >= config.absorbed_percent * n}
        scored = []
        for phrase in candidates.keys() - absorbed:
            w, a = phrase.split(" "), count[phrase]
            sides = [(count[" ".join(w[:k])], count[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
            scored.append((-score, -a, phrase.encode(), phrase, left, right))
        result += [(lang, k + 1, phrase, -a, x, y, words[lang], -score) for k, (score, a, _, phrase, x, y) in enumerate(sorted(scored)[: config.top])]
    return sorted(result)


def texts(count, seed):
    draw = random.Random(seed)
    words = ["the", "The", "of", "é", "new", "york", "times", "a\x1fb", "x"]
    for _ in range(count):
        parts = [draw.choice(["new york times", "of the", *words]) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n"]) for _ in range(draw.randrange(60))]
        yield "".join(parts), draw.choice(["en", "en", "fr", None])


def test_phrases_equal_a_full_count(spark):
    rows = [*texts(300, 1), (None, "en"), ("", None), (" ,\n", "de")] + [("stuck stuck stuck stuck stuck", "en")] * 40
    docs = spark.createDataFrame([(*row, "own") for row in rows], "text string, lang string, phrase string").repartition(3)
    for config in (PhraseConfig(top=25), PhraseConfig(min_count=5, group_suffixes=40, chunk_bytes=700, slice_bytes=900, bytes_per_bit=20), PhraseConfig(max_words=3, min_count=2, max_bits=4)):
        assert sorted(tuple(row) for row in mine_phrases(docs, config).collect()) == plain_phrases(rows, config)


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert mine_phrases(spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")).count() == 0


def test_a_group_is_counted_without_an_object_for_each_suffix():
    suffixes = [f"w{k % 50} of w{k}" for k in range(50_000)]
    table = pa.table({"lang": ["en"] * len(suffixes), "suffix": suffixes, "n": [2] * len(suffixes)})
    tracemalloc.start()
    counted = _subtrees(PhraseConfig())(table)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sorted(counted.to_pylist(), key=str) == sorted(({"lang": "en", "phrase": f"w{k} of", "n": 2000} for k in range(50)), key=str)
    assert peak < 3_000_000


def test_counted_words_are_passed_on_before_they_fill_a_task():
    config = PhraseConfig(chunk_bytes=100_000)
    texts = [" ".join(f"w{k}" for k in range(first, first + 10_000)) for first in range(0, 250_000, 10_000)]
    batches = pa.table({"lang": ["en"] * len(texts), "text": texts}).to_batches(max_chunksize=1)
    sizes = [batch.num_rows for batch in _count(config, 0)(iter(batches)) if batch.num_rows > 1]
    assert sum(sizes) == 250_000 and max(sizes) <= 130_000
