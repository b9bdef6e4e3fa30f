"""Long and odd inputs of secret scanning, block lists and mixing. All keys and texts are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.secret_scan import find_secrets, redact_secrets
from panelcast.llm.source_mixing import mix_sources
from panelcast.llm.url_filter import filter_urls


def test_thousands_of_secrets_are_masked_in_place(spark):
    draw = random.Random(4)
    parts = [draw.choice(["é𝄞 ", "plain words ", "x"]) + draw.choice([f"{draw.getrandbits(128):032x}", f"token = '{draw.getrandbits(60):x}'"]) + " " for _ in range(20_000)]
    row = find_secrets(spark.createDataFrame([("".join(parts), 1)], "text string, other int")).first()
    assert len(row.secrets) == len(parts)
    assert all(row.text[s.start : s.end] == s.value for s in row.secrets)
    masked = redact_secrets(spark.createDataFrame([(row.text, 1)], "text string, other int")).first().text
    expected, at = [], 0
    for s in row.secrets:
        expected += [row.text[at : s.start], "[SECRET]"]
        at = s.end
    assert masked == "".join(expected) + row.text[at:]


def test_other_columns_survive_masking_and_every_stage(spark):
    docs = spark.createDataFrame([(1, "the password: hunter22 was here", "en", "web", 3, 4, "mine", 5)], "doc_id long, text string, lang string, source string, row_0 int, copies int, secrets string, _candidates int")
    assert [tuple(r) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()] == [(1, "the [SECRET] was here", "en", "web", 3, 4, "mine", 5)]
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").collect() == docs.collect()
    mixed = corpus_pipeline.mix(spark, docs, "").first()
    assert (mixed.row_0, mixed.secrets, mixed.copies, len(mixed.shards), len(mixed.places)) == (3, "mine", 1, 1, 1)


def test_entries_block_in_any_usual_form(spark):
    day = dt.date(2024, 5, 1)
    urls = [f"https://a{k}.example.com:8080/Docs/x?q#f" for k in range(7)] + [None, ""]
    captures = spark.createDataFrame([(k, url, day) for k, url in enumerate(urls)], "page_id long, url string, fetched_at date")
    forms = ["a0.example.com/", "http://a1.example.com", "HTTPS://A2.example.com/Docs/", "a3.example.com/docs", "a4.example.com:80//Docs", " a5.example.com ", "/Docs", None]
    entries = spark.createDataFrame([("l", form, day, True) for form in forms], "list string, key string, changed_at date, added boolean")
    assert sorted(r.page_id for r in filter_urls(captures, entries).where("blocked").collect()) == [0, 1, 2, 4, 5]


def test_mixed_sources_meet_the_targets_of_a_plain_calculation(spark):
    draw = random.Random(2)
    rows = [(k, "w " * draw.randrange(40), draw.choice(["a", "a", "a", "b", None, "c"])) for k in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
    assert sizes == {source: sum(len(t.split()) for _, t, s in rows if s == source) for source in ("a", "b", "c", None)}
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    targets, open_sources, rest = {}, set(sizes), sum(sizes.values())
    while True:
        share = {s: rest * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        capped = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not capped:
            break
        for s in capped:
            targets[s] = 3 * sizes[s]
            rest -= targets[s]
        open_sources -= capped
    targets |= share
    for source, size in sizes.items():
        mine = [r for r in found if r.source == source]
        assert abs(mine[0].target - targets[source]) < 1e-6 * size
        assert abs(sum(r.copies * r.size for r in mine) - targets[source]) <= 40
    assert all(len(r.shards) == len(r.places) == r.copies <= 3 for r in found)
    places = [p for r in found for p in r.places]
    assert len(set(places)) == len(places)
