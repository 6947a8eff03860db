"""Corpus operators on small rows against brute force, round trips and held-out labels.

All texts, insults and pages here are made up for the tests."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import (decontamination, jaccard_groups, packing, page_text, quality_rules, repeated_passages,
                            token_files, virtual_slots, warc_bundles, weak_labels)
from marketlens.llm.tokens import encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def rows():
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)] + ["é", "ß", "The", "日本"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 70, 200]))) for _ in range(40)]
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts += [texts[3], texts[3], texts[5] + " " + shared, shared + "\n" + texts[7], "go " * 90, "a b c " * 30]
    for k in (11, 12, 13):
        words = (shared + " " + texts[k]).split(" ")
        words[5] = "changed"
        texts += [" ".join(words), " ".join(words[:-1])]
    texts += [None, "", "  \n\t ", "one", "x" * 3000, " lead  two  spaces \n\n end "]
    return [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else "s", "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(documents, empty):
    seen, want = set(), {}
    for doc, text, *_ in rows():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[doc] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    got = repeated_passages.remove_repeats(documents, 20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got} == want
    assert repeated_passages.remove_repeats(empty, 20).count() == 0


def test_near_copies_match_brute_force(documents, empty):
    sets = {}
    for doc, text, *_ in rows():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = jaccard_groups.similar_documents(documents, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert jaccard_groups.similar_documents(empty).count() == 0


def test_groups_open_for_members_that_link_and_for_no_far_ones():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2 ** 63, 200, dtype=np.uint64))
    near, far = base.copy(), base.copy()
    near[:10] = rng.integers(0, 2 ** 63, 10, dtype=np.uint64)
    far[:120] = rng.integers(0, 2 ** 63, 120, dtype=np.uint64)
    bits = np.stack([jaccard_groups.token_bits(x).view(np.uint64) for x in (base, near, far)])
    ids, size, side = np.arange(3), np.full(3, 200), np.array([0, 1, 1])
    one, other = jaccard_groups.open_groups(ids, ids, size, bits, side, 85)
    assert list(zip(one, other)) == [(0, 1)]


def test_contamination_matches_brute_force(spark, documents, empty):
    texts = dict((r[0], r[1]) for r in rows())
    items = [(1, " ".join(texts[2].split(" ")[:14]).upper()), (2, "one"), (2, "one"), (3, None), (4, ""), (None, "lead two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = defaultdict(set)
    for item, text in items:
        words = cut(text)
        for k in range(len(words) - min(10, len(words)) + 1 if words else 0):
            found[tuple(words[k:k + 10])].add(item)
    want = {}
    for doc, text in texts.items():
        words, hit, names = cut(text), set(), set()
        for window, owners in found.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners - {None}
        if hit:
            want[doc] = (len(hit), sorted(map(str, names)))
    for limit in (1000, 0):  # broadcast and shuffled
        got = decontamination.contamination(documents, benchmark, max_broadcast=limit).collect()
        assert {r.doc_id: (r.n_hit, r["items"]) for r in got} == want
    assert decontamination.decontaminate(documents, benchmark).count() == len(texts) - len(want)
    spans = {r.doc_id: r.text for r in decontamination.decontaminate(documents, benchmark, remove="spans").collect()}
    assert all(len(cut(spans[d])) == len(cut(texts[d])) - want.get(d, (0,))[0] for d in texts)
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_quality_statistics_match_brute_force(documents, empty):
    want = {}
    for doc, text, *_ in rows():
        words, places = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want[doc] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)),
                     len({k + j for v in places.values() if len(v) > 1 for k in v for j in range(3)}))
    got = quality_rules.judge(documents).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got} == want
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)
    assert quality_rules.judge(empty).count() == 0


def test_quality_fences_follow_the_habits_of_small_sources(spark):
    rng = random.Random(11)

    def text(marked):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(120)]
        return " ".join(w + "*" if marked and rng.random() < 0.6 else w + "," if rng.random() < 0.1 else w for w in words)

    data = [(k, text(k >= 300), "en", "prose" if k < 303 else "manuals" if k < 363 else f"alone{k}") for k in range(365)]
    judged = quality_rules.judge(spark.createDataFrame(data, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert not kept & {300, 301, 302, 363, 364}  # markup in prose, and in sources of one document
    assert len(kept & set(range(303, 363))) >= 59 and len(kept & set(range(300))) >= 297


def test_packing_and_token_files_hold_every_token(spark, documents, empty, tmp_path):
    encode = encoder(tokenizer_file()).encode
    ids = {r[0]: encode([r[1]])[0].tolist() for r in rows()}
    pieces = packing.pack_documents(documents, size=256, end_id=1, pool_tokens=3000).collect()
    whole = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(whole[p.doc_id])
        whole[p.doc_id] += np.frombuffer(p["ids"], "<u4").tolist()
    assert whole == {d: x + [1] for d, x in ids.items()}
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    manifest = token_files.write_token_files(documents, str(tmp_path / "ids"))
    start = 0
    for r in token_files.read_token_files(spark, manifest, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert r.start == start and np.frombuffer(r["ids"], "<u4").tolist() == ids[r.doc_id] + [0]
        start += len(ids[r.doc_id]) + 1
    assert packing.pack_documents(empty).count() == 0
    assert token_files.write_token_files(empty, str(tmp_path / "none")).count() == 0


def test_encoder_equals_plain_encoding():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file())
    texts = [r[1] or "" for r in rows()] + [" a\n b\n\n  c \t", "é  ù  x", "\u0085 a\u0085 b", "don't 's <|endoftext|> x"]
    assert [x.tolist() for x in encoder(tokenizer_file()).encode(texts)] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_rans_blocks_round_trip():
    for ids in ([5], [7] * 5000, np.random.default_rng(1).zipf(1.3, 40000) % 50000):
        ids = np.array(ids, dtype="<u4")
        table = token_files.FrequencyTable.count(ids)
        again = token_files.FrequencyTable.from_bytes(table.to_bytes())
        assert (token_files.decode_block(token_files.encode_block(ids, table), len(ids), again) == ids).all()


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>x"), (2, None, "<p>x"), (3, "http://c", None), (4, "u", ""), (5, "u", "é" * 5000)]
    folder = str(tmp_path / "warc")
    index = warc_bundles.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc_bundles.read_bundles(spark, index, folder).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert all(got[k].payload_bytes == len((h or "").encode()) for k, _, h in pages)
    at = index.where("page_id = 5").first()
    assert warc_bundles.read_page(folder, at.bundle, at.frame, at.offset, at.length)["payload"].decode() == "é" * 5000


def test_growing_moves_few_slots_and_keeps_balance():
    sizes = [(k, 1000 + k % 7, 1) for k in range(2000)]
    old = virtual_slots.assign_slots(sizes, 9)
    new = virtual_slots.assign_slots(sizes, 10, old)
    load = Counter()
    for slot, n, _ in sizes:
        load[new[slot]] += n
    assert max(load.values()) < 1.03 * min(load.values())
    assert sum(old[s] != new[s] for s in old) < 260
    assert virtual_slots.assign_slots([], 3) == {}


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<title>t</title><nav><li>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; more</h1><p><b>A\n b<br>"
            "<p>c<script>x='</p>'</script></article><div id='comments'><p>me too</div><footer>f</footer>")
    assert page_text.page_blocks(page) == ["Head & more", "A b", "c"]
    assert page_text.page_blocks(None) == []


def test_blocks_that_a_host_repeats_go(spark):
    def page(k, host):
        own = f"<p>own text {k} of {host}</p>" if host != "copies" else "<p>the same article everywhere</p>"
        notice = "<div>Please read this notice</div>" if k % 2 else ""
        if host == "plain":
            return f"{notice}{own}<p>Advertisement</p><p>more of {k}, {chr(97 + k)}</p>"
        shared = "<p>A line that many articles hold.</p>" if k % 3 else ""
        return f"{notice}<article>{own}<p>Advertisement</p>{shared}<p>more of {chr(97 + k)}</p></article>"

    rows = [(n * 100 + k, f"http://{host}.example/{k}", page(k, host), "x")
            for n, host in enumerate(("plain", "marked")) for k in range(20)]
    rows += [(300 + k, f"http://copies.example/{k}", "<p>the same article everywhere</p>", "x") for k in range(20)]
    rows += [(400, None, None, "x"), (401, "http://small.example", "<p>Advertisement", "x"), (402, "", "", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    got = {r.page_id: r.text.split("\n") for r in page_text.main_text(table).collect()}
    for k in range(20):
        assert got[k] == [f"own text {k} of plain", f"more of {k}, {chr(97 + k)}"]
        shared = ["A line that many articles hold."] if k % 3 else []
        assert got[100 + k][1:] == shared + [f"more of {chr(97 + k)}"]
        assert got[300 + k] == ["the same article everywhere"]
    assert got[400] == got[402] == [""] and got[401] == ["Advertisement"]
    assert page_text.main_text(table.limit(0)).count() == 0


def test_named_parts_around_an_article_are_left_out():
    for name in ("user-comments", "article-ad", "related-articles"):
        assert page_text.page_blocks(f"<p>own</p><section class='{name}'><p>other</p></section>") == ["own"]


def test_pages_with_many_open_tags_parse_quickly():
    start = time.process_time()
    assert page_text.page_blocks("<div>" * 16_000 + "x" + "</p></b>" * 1000) == ["x"]
    assert time.process_time() - start < 5


def test_class_names_do_not_silence_the_main_text():
    for name in ("content has-sidebar", "content-sidebar-wrap", "sidebar"):
        assert page_text.page_blocks(f"<div class='{name}'><main><p>own</main></div>") == ["own"]
    assert page_text.page_blocks("<div class='content has-sidebar'><p>own</div>") == ["own"]
    assert page_text.page_blocks("<div><p class='promo'>buy<p>own<ul><li class='ad'>buy<li>two</ul></div>") == ["own", "two"]
    assert page_text.page_blocks("<div class='site-footer'>f</div><div id='ad-slot-3'>buy</div><nav><main>m</main></nav>") == []


def test_weak_labels_reject_junk_and_insults(spark):
    rng = random.Random(5)
    words = [f"word{k}" for k in range(300)]
    data = []
    for k in range(600):
        text = " ".join(rng.choices(words, k=60))
        kind = k % 10
        data.append((k, text + " you idiot" if kind == 0 else re.sub(r"(\w+)", r"\1***", text) if kind == 1 else text, "en"))
    documents = spark.createDataFrame([*data, (1000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 10 != 1), int(k % 10 == 0)) for k in range(0, 300)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in weak_labels.classify(documents, weak_labels.fit(documents, labels)).collect()}
    held_out = [got[k] == (k % 10 > 1) for k in range(300, 600)]
    assert sum(held_out) >= 0.97 * len(held_out) and got[1000] is False


def test_toxic_words_are_learned_from_annotations(spark):
    # Insults made up for the test, in no list anywhere.
    insults = ["zorgle", "blint", "krumpf", "ñarfo"]
    rng = random.Random(6)
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    data = [(k, " ".join(rng.choices(words, k=60) + (rng.sample(insults, 2) if k % 6 == 0 else []))) for k in range(1200)]
    documents = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, int(k % 6 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    held_out = {r.doc_id: r.kept for r in weak_labels.classify(documents, weak_labels.fit(documents, labels)).collect()
                if r.doc_id >= 600}
    toxic = [k for k in held_out if k % 6 == 0]
    assert sum(not held_out[k] for k in toxic) >= 0.95 * len(toxic)
    assert sum(held_out[k] for k in held_out if k % 6) >= 0.99 * (len(held_out) - len(toxic))
    unlabelled = weak_labels.classify(documents, weak_labels.fit(documents)).collect()
    assert all(r.toxic < 0.5 for r in unlabelled)
    assert weak_labels.classify(documents.limit(0), weak_labels.fit(documents.limit(0), labels)).count() == 0


def test_words_of_texts_are_hashed_in_small_batches():
    texts = [f"word{k} word{k % 7} again" for k in range(1000)]
    batch = pa.record_batch([pa.array(range(1000)), pa.array(texts)], names=["doc_id", "text"])
    got = list(weak_labels._hash_rows(iter([batch])))
    assert max(b.num_rows for b in got) <= 256
    rows = [r for b in got for r in b.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(1000))
    assert all(r["words"] == weak_labels.features([t])[0].tobytes() for r, t in zip(rows, texts))
