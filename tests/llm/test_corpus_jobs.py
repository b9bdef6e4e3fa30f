"""Jobs that compare documents, mix them, or write archives, against brute force. Texts are made up for the tests."""

import gzip
import hashlib
import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import near_duplicates as near_duplicate_steps
from panelcast.llm.benchmark_leaks import ItemIndex, LeakConfig, benchmark_leaks, edit_distance
from panelcast.llm.components import connected_components
from panelcast.llm.near_duplicates import NearDuplicateConfig, near_duplicates
from panelcast.llm.repeated_passages import PassageConfig, remove_repeated_passages
from panelcast.llm.source_mixing import mix_sources
from panelcast.llm.url_filter import filter_urls
from panelcast.llm.web_archive import normalise_archives, read_records, write_archives
from panelcast.llm.workspace import Workspace

DOCS = "doc_id long, text string, source string"


def words(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(3)) for _ in range(count)]


def edited_copies(seed: int, groups: int = 6, copies: int = 12) -> list[tuple[int, str, str]]:
    """Groups of texts with between none and a third of their words changed, some cut short."""
    draw, rows = random.Random(seed), []
    for _ in range(groups):
        base = words(draw, 80)
        for _ in range(copies):
            text = [w if draw.random() > draw.choice([0, 0.01, 0.03, 0.1]) else "zzz" for w in base[: draw.choice([80, 80, 75, 60])]]
            rows.append((draw.randrange(10**9), " ".join(text), "s"))
    return list({row[0]: row for row in rows}.values())


def components(ids, links):
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            if (smallest[a], smallest[b]) != (low, low):
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def test_near_duplicates_equal_all_pairs(spark):
    rows = edited_copies(3) + [(1, None, None), (2, "", "s"), (3, "One two", "s"), (5, "one TWO", "t")]
    sets = {}
    for doc, text, _ in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicates(spark.createDataFrame(rows, DOCS), NearDuplicateConfig(shingle_words=4)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {doc: len(s) for doc, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_of_stock_paragraphs_meet_few_full_sets(spark, monkeypatch):
    """Any two of these texts share paragraphs that many others have too, yet few are near-duplicates."""
    draw, met = random.Random(8), []
    stock = [words(draw, 40) for _ in range(24)]
    rows = [(k, " ".join(w for part in draw.sample(stock, 8) for w in part), "s") for k in range(400)]
    rows += [(1000 + k, rows[k][1] + " one more", "s") for k in range(5)]
    confirm = near_duplicate_steps._confirm
    monkeypatch.setattr(near_duplicate_steps, "_confirm", lambda pairs, *rest: met.append(pairs.count()) or confirm(pairs, *rest))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {doc: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for doc, w in ((doc, text.split()) for doc, text, _ in rows)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert found == components(sets, links)
    assert len(links) <= sum(met) <= 4 * len(rows)  # of more than 80,000 pairs


def test_copies_with_a_null_id_leave_the_others_linked(spark):
    text = " ".join(words(random.Random(3), 60))
    rows = [(None, text, "s"), (5, text, "s"), (6, text, "s"), (7, text + " end", "s")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(None, None, True), (5, 5, True), (6, 5, False), (7, 5, False)}


def test_stages_keep_rows_apart_whatever_their_ids(spark):
    draw = random.Random(4)
    text, other = " ".join(words(draw, 90)), " ".join(words(draw, 90))
    docs = spark.createDataFrame([(1, text, "s")] * 3 + [(None, other, "s"), (1, "short", "s")], DOCS).withColumn("lang", F.lit("en"))
    good = corpus_pipeline.keep_quality(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted([text] * 3 + [other])
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, good, "").collect()) == sorted([text, other])


def test_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(100, 100 + k) for k in range(1, 9)] + [(7, 7), (None, 3), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"), "links").collect()
    assert {tuple(r) for r in found} == {(k, 1) for k in range(1, 21)} | {(k, 100) for k in range(100, 109)}


def plain_scan(rows, window):
    """Words, removed words and remaining text of each document, window by window in order of ids."""
    seen, expected = set(), {}
    for doc, text, _ in rows:
        w = (text or "").split()
        gone = set()
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            gone |= set(range(k, k + window)) if run in seen else set()
            seen.add(run)
        expected[doc] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return expected


def test_passages_equal_plain_scan(spark):
    draw = random.Random(4)
    common = words(draw, 45)
    rows = [(1, None, "s"), (2, "", "s"), (3, "a " * 60, "s")]
    for doc in range(4, 30):
        at = draw.randrange(20)
        rows.append((doc, "  ".join(words(draw, 30) + common[at : at + draw.randrange(18, 26)] + words(draw, 5)), "s"))
    expected = plain_scan(rows, 20)
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_passages_of_few_words_overlap(spark):
    """Texts of two or three different words repeat at many places at once, over the ends of pieces and shards."""
    draw = random.Random(9)
    rows = [(doc, " ".join(draw.choice(["é", "b", "c"][: 2 + doc % 2]) for _ in range(draw.randrange(60))), "s") for doc in range(40)]
    config = PassageConfig(window_words=6, phrase_words=3, piece_words=7, shard_bytes=500)
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS), config).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == plain_scan(rows, 6)
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_targets_and_agrees(spark):
    rows = [(k, "w " * (1 + k % 7), ["a", "b", "c", None][min(3, k % 10)]) for k in range(4000)] + [(9000, None, "a"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(docs).collect())
    sources = {r.source: [r.source_size, r.target, 0] for r in found}
    for r in found:
        sources[r.source][2] += r.copies * r.size
        assert r.copies <= 3 and len(r.shards) == r.copies and None not in r.shards
    assert abs(sum(t for _, t, _ in sources.values()) - sum(s for s, _, _ in sources.values())) < 1e-6
    assert all(target <= 3 * size and abs(taken - target) <= 10 for size, target, taken in sources.values())
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_with_edits(spark):
    draw = random.Random(6)
    items = [(k, " ".join(words(draw, 40))) for k in range(30)] + [(90, None), (91, "short")]
    rows = [(1000, None, "s"), (1001, "", "s"), (1002, " ".join(words(draw, 500)), "s")]
    for k, text in items[:30]:
        changed = list(text)
        for place in draw.sample([k for k, c in enumerate(text) if c != " "], 5):
            changed[place] = "q"
        rows.append((k, " ".join(words(draw, 20)) + " " + "".join(changed).upper() + " " + " ".join(words(draw, 9)), "s"))
    found = benchmark_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.distance <= 5 for r in found) and len(found) >= 28
    assert [edit_distance(a, b) for a, b in ((b"kitten", b"sitting"), (b"", b"ab"), (b"abc", b""), (b"abc", b"abc"))] == [3, 2, 3, 0]


def test_leaks_are_found_without_four_words_in_a_row(spark):
    draw = random.Random(7)
    item = words(draw, 16)
    changed = ["q" + w[1:] if k % 4 == 3 else w for k, w in enumerate(item)]
    split = [w for k, w in enumerate(item) for w in ((w[0], w[1:]) if k % 8 == 3 else (w,))]
    around = lambda text: " ".join([*words(draw, 30), *text, *words(draw, 30)])
    rows = [(1, around(changed), "s"), (2, around(split), "s"), (3, around(["Two", "plus", "two?"]), "s"), (4, around(["two", "plus", "ten?"]), "s")]
    items = [(7, " ".join(item)), (8, "two plus two?")]
    found = benchmark_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 30, 16, 4), (2, 7, 30, 18, 2), (3, 8, 30, 3, 0)]


def test_leaks_of_common_words_equal_comparing_every_run():
    draw = random.Random(8)
    vocabulary = ["über", "lich", "der", "ein", "keit", "a"]
    text = lambda count: " ".join(draw.choices(vocabulary, k=count))
    items = [(k, text(draw.randrange(8, 13))) for k in range(30)] + [(50, "a b c d e f g h"), (51, text(70))]
    texts = ["", "a", text(40)]
    for _, item in items:
        edited = list(item)
        for _ in range(draw.randrange(len(item) // 5 + 2)):
            edited[draw.randrange(len(edited))] = draw.choice(["", "x", " ", "de"])
        texts.append(f"{text(draw.randrange(9))} {''.join(edited)} {text(4)}")

    def closest(item, words):
        near = len(item.encode()) // 5
        runs = {" ".join(words[a:b]).encode() for a in range(len(words)) for b in range(a + 1, len(words) + 1)}
        return min((d for run in runs if abs(len(run) - len(item.encode())) <= near and (d := edit_distance(item.encode(), run)) <= near), default=None)

    expected = {(k, item): d for k, value in enumerate(texts) for item, words in items if (d := closest(words, value.split())) is not None}
    found = ItemIndex(items, LeakConfig()).leaks([value.encode() for value in texts])
    assert {(k, item): d for k, item, _, _, d in found} == expected and len(expected) >= 20
    for k, item, first, count, distance in found:
        assert edit_distance(dict(items)[item].encode(), " ".join(texts[k].split()[first : first + count]).encode()) == distance


def test_leaks_of_items_shorter_than_a_run():
    found = ItemIndex([(1, "ab"), (2, "one two three")], LeakConfig(min_words=1)).leaks([b"", b"x ab one twq three"])
    assert found == [(1, 1, 1, 1, 0), (1, 2, 2, 3, 1)]


def test_the_pipeline_drops_edited_copies_of_common_words(spark, tmp_path):
    item = "the old man and the sea saw the old sea"
    shuffled = [" ".join(item.split()[k:] + item.split()[:k]) for k in range(1, 10)]
    spark.createDataFrame(list(enumerate([item, *shuffled])), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "she read: thee old man und the sea sew the odd sea again", "s"), (2, "the sea is old and a man saw it there one day", "s")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [2]


def test_leaks_in_long_texts_lie_at_their_places():
    draw = random.Random(9)
    text, item = words(draw, 12_000), words(draw, 30)
    for place in (0, 2_700, 5_400, 11_970):
        held = [*text[:place], *item[:9], "q", *item[10:], *text[place + 30 :]]
        assert [leak[1:4] for leak in ItemIndex([(1, " ".join(item))], LeakConfig()).leaks([" ".join(held).encode()])] == [(1, place, 30)]


def test_ordinary_texts_are_not_compared_byte_by_byte_with_items(monkeypatch):
    draw = random.Random(10)
    syllables = ["th", "in", "er", "tion", "an", "the", "ing", "on", "ed", "st"]
    text = lambda count: " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 5))) for _ in range(count))
    items = [(k, text(40)) for k in range(20)]
    texts = [text(400).encode() for _ in range(20)] + [f"{text(50)} {items[3][1]} {text(50)}".encode()]
    compared, closest = [], ItemIndex.closest
    monkeypatch.setattr(ItemIndex, "closest", lambda self, k, *place: compared.append(k) or closest(self, k, *place))
    assert ItemIndex(items, LeakConfig()).leaks(texts) == [(20, 3, 50, 40, 0)]
    assert set(compared) == {3}


def test_leaks_do_not_depend_on_the_texts_searched_together(monkeypatch):
    draw = random.Random(11)
    items = [(k, " ".join(words(draw, draw.randrange(8, 60)))) for k in range(40)]
    texts = [b"", None]
    for _, item in items:
        edited = list(item)
        for _ in range(draw.randrange(len(item) // 6)):
            edited[draw.randrange(len(edited))] = draw.choice(["", "x", " ", "de"])
        # Copies at both ends of texts, and one cut in two by the end of a text, which is none.
        texts += ["".join(edited).encode(), item[: len(item) // 2].encode(), item[len(item) // 2 :].encode()]
    alone = [(k, *leak[1:]) for k, value in enumerate(texts) for leak in ItemIndex(items, LeakConfig()).leaks([value])]
    assert ItemIndex(items, LeakConfig()).leaks(texts) == alone and {k for k, *_ in alone} == set(range(2, len(texts), 3))
    monkeypatch.setattr("panelcast.llm.benchmark_leaks._SHEET", 1)
    monkeypatch.setattr("panelcast.llm.benchmark_leaks._GROUP", 3000)
    monkeypatch.setattr("panelcast.llm.benchmark_leaks._COMPARED", 3000)
    assert ItemIndex(items, LeakConfig()).leaks(texts) == alone


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é𝒳</p>" * 200
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://b.example/", "small"), (4, "http://c.example/", "small"), (5, "http://d.example/", None), (6, "http://e.example/", "line\r\n\r\nWARC/1.0\r\n" * 90)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/in", "2024-01-01T00:00:00Z")
    index = normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    found = {r.record_id: r for r in read_records(index).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        record = found[f"<urn:page:{page}>"]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:2>") if page == 1 else ("response", None))
    for r in index.collect():
        archive = Path(r.archive.removeprefix("file:"))
        member = gzip.decompress(archive.read_bytes()[r.offset : r.offset + r.length])
        assert member.startswith(b"WARC/1.0\r\n") and r.record_id.encode() in member
        assert f"{r.offset}\t{r.length}\t{r.record_id}" in Path(f"{archive}.idx").read_text()


def test_page_without_an_id_has_a_record(spark, tmp_path):
    pages = spark.createDataFrame([(None, "http://a.example/", "one"), (2, "http://b.example/", "two")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/in", "2024-01-01T00:00:00Z")
    found = read_records(normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")).collect()
    assert {r.payload_digest for r in found} == {hashlib.sha1(t).hexdigest() for t in (b"one", b"two")}


def test_url_entries_keep_the_case_of_paths(spark):
    captures = spark.sql("select 1L as page_id, 'http://Example.com/Docs/a' as url, date'2024-01-02' as fetched_at")
    entries = spark.sql("select 'x' as list, 'EXAMPLE.com/Docs' as key, date'2024-01-01' as changed_at, true as added")
    assert filter_urls(captures, entries).first().blocked


def test_url_lists_apply_at_fetch_time(spark):
    entries = [("spam", "bad.example", 10, True), ("spam", "bad.example", 20, False), ("spam", "bad.example", 30, True), ("spam", "bad.example", 30, True), ("adult", "ok.example/x", 5, True), ("adult", None, 5, True)]
    captures = [(1, "http://www.BAD.example/a?b", 15), (2, "https://bad.example", 20), (3, "http://bad.example:80/", 35), (4, "http://notbad.example/", 15), (5, "http://ok.example/x/y#z", 9), (6, "http://ok.example/xy", 9), (7, None, 9), (8, "http://bad.example/", None), (9, "http://bad.example/", 9)]
    found = filter_urls(spark.createDataFrame(captures, "page_id long, url string, fetched_at int"), spark.createDataFrame(entries, "list string, key string, changed_at int, added boolean")).collect()
    assert {r.page_id: r.lists for r in found} == {1: ["spam"], 2: [], 3: ["spam"], 4: [], 5: ["adult"], 6: [], 7: [], 8: [], 9: []}
    assert all(r.blocked == bool(r.lists) for r in found)
