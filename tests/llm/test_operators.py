"""Each operator against a brute-force version, an exact round trip or known answers.

All texts, names, numbers and addresses here are made up for the tests.
"""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fedtox.llm import benchmark_leaks, chunk_prints, language_spans, main_content, near_duplicates, personal_data, pieces, repeated_lines, sharding, textblocks, toxicity

DOCS = "doc_id bigint, text string, id string, slot string"  # two columns whose names could clash


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def shingle_set(text, k):
    words = (text or "").split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for seed in range(12):
        base = prose(seed, 120, 5000).split()
        texts.append(" ".join(base))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingle_set(t and t.lower(), 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs(spark, texts), words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(docs(spark, texts).limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    shared, short = "This line is long enough to count as repeated", "short line"
    texts = [f"own {i} {prose(i, 12)}\n  {shared.upper() if i % 2 else shared}\t\n{short}\n" + f"{shared}\n" * (i == 6) for i in range(7)] + [None, "", f"{shared}é"]
    df = docs(spark, texts)
    lines = repeated_lines.lines_of(F.col("text"))
    kept = df.join(repeated_lines.keep_bitmaps(df), "doc_id", "left").select("doc_id", "n_dropped", F.array_join(repeated_lines.kept_lines(lines, F.col("keep")), "\n").alias("kept"))
    got = {r["doc_id"]: (r["kept"], r["n_dropped"]) for r in kept.collect()}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        left = own if i >= 6 else [x for x in own if x.strip().lower() != shared.lower()]
        assert got[i] == ("\n".join(left), None if i >= 6 else 1)
    assert repeated_lines.keep_bitmaps(df.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_random_order(spark, tmp_path):
    df = docs(spark, [None, "", *(prose(i, 50) for i in range(500))])
    rows = sharding.write_shuffled_shards(df, str(tmp_path / "a"), shards=7, bucket_bytes=20_000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(502))
    sizes = {}
    for r in rows:
        sizes.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values()) and {len(s) for s in sizes.values()} <= {71, 72}
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert sum(a < b for a, b in zip(order, order[1:])) < 320
    again = sharding.write_shuffled_shards(df, str(tmp_path / "b"), shards=7, bucket_bytes=20_000)
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again.collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_chunk_prints_follow_the_next_document(spark):
    texts = [prose(i, 10 + 40 * i) for i in range(20)] + [None, "é" * 9, prose(3, 130)]
    got = {r["doc_id"]: r for r in chunk_prints.compare_in_order(docs(spark, texts), chunk_prints.second_half_from).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[3]["fingerprint"] == got[22]["fingerprint"]
    assert 0.3 < got[18]["near_edited"] < 0.7 and got[18]["near_next"] == 0
    own, moved = chunk_prints.fingerprints([prose(1, 900), "inserted " + prose(1, 900)])
    assert chunk_prints.containment(own, moved) > 0.9


def test_toxicity_knows_unseen_misspellings(spark):
    rows = [(i, prose(i, 60) + (" you horrid goblin" * 2 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    tests = [prose(900, 60) + " such a horridd gobblin" * 2, prose(901, 60), None, ""]
    got = {r["doc_id"]: r["s"] for r in docs(spark, tests).select("doc_id", toxicity.toxicity_score(model)("text").alias("s")).collect()}
    assert got[0] > 0.5 > got[1] and 0 <= got[2] == got[3] <= 1


def test_language_spans(spark):
    english, german = "the house and the garden with the trees", "das haus und der garten mit den bäumen"
    rows = [(english, "en"), (german, "de"), ("дом и сад", "ru"), ("kept out", None)] * 5
    model = language_spans.fit(spark.createDataFrame(rows, "text string, lang string"), switch=4.0)
    tests = [english, german, f"{english} {german} {german}", "сад дом", "12 34 !", "", None]
    got = {r["doc_id"]: r["d"] for r in docs(spark, tests).select("doc_id", language_spans.detect_language(model)("text").alias("d")).collect()}
    assert [got[i]["lang"] for i in range(7)] == ["en", "de", "de", "ru", "und", "und", "und"]
    assert [(s["lang"], tests[2][s["start"] : s["end"]]) for s in got[2]["spans"]] == [("en", english), ("de", f"{german} {german}")]


def test_languages_in_any_script_are_told(spark):
    known = {"ka": "სახლი და ბაღი", "te": "ఇల్లు మరియు తోట", "km": "ផ្ទះ និង សួន", "am": "ቤት እና አትክልት", "en": "the house and the garden"}
    model = language_spans.fit(spark.createDataFrame([(t, lang) for lang, t in known.items()] * 5, "text string, lang string"))
    tests = [*known.values(), "ਘਰ", "𐌲𐌰𐍂𐌳𐍃", "™ 😀 № 5"]
    got = {r["doc_id"]: r["d"] for r in docs(spark, tests).select("doc_id", language_spans.detect_language(model)("text").alias("d")).collect()}
    assert [got[i]["lang"] for i in range(5)] == list(known)
    assert got[5]["lang"] != "und" and got[6]["lang"] != "und" and got[7]["lang"] == "und"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<p>plain", "plain"),
        ("<nav><a>Home</a></nav><article><h1>Title</h1><p>First &amp;\n second<p><b>Third</article><footer>end</footer>", "Title\nFirst & second\nThird"),
        ("<body><div id='content'><p>Some text of the article.</p><p>More.</p><div class='comments'><p>Nice!</p></div></div><div class=sidebar>x</div>", "Some text of the article.\nMore."),
        (
            f"<body><div><a>Home</a></div><div id=text><h1>Title</h1><div><p>{'long ' * 900}</div>{'<p>A paragraph of the same article that is much shorter.</p>' * 2}</div><div><a>Imprint</a></div>",
            "\n".join(["Title", ("long " * 900).strip(), *["A paragraph of the same article that is much shorter."] * 2]),
        ),
        (
            f"<body><article><p>{'long ' * 900}</article><p>x</p><article><p>Another article of the page, which is much shorter than the first.</article>",
            ("long " * 900).strip() + "\nAnother article of the page, which is much shorter than the first.",
        ),
        ("<body><div class='content has-sidebar'><p>Some text of the article.</p></div><div class='post no-comments'><p>More text of it.</p></div>", "Some text of the article.\nMore text of it."),
        ("<body><div class='menu'>Home</div><div class='widget'><p>All of the text is in here.</p><div class='share'>Share</div></div>", "All of the text is in here."),
        ("<script>var a='<p>no</p>'</script><main><p>yes</p><form><input>Send</form></main>", "yes"),
    ],
)
def test_main_text(html, text):
    assert main_content.main_text(html) == text


@pytest.mark.parametrize(
    "text, plain, disguised",
    [
        ("a.b@mail.example.org, or 10.0.0.256 and 10.0.0.1", [("email", "a.b@mail.example.org"), ("ip", "10.0.0.1")], []),
        ("card 4111 1111 1111 1111 and +49 170 1234567", [("card", "4111 1111 1111 1111"), ("phone", "+49 170 1234567")], []),
        ("écrire à jo (at) mail [dot] example", [], [("email", "jo (at) mail [dot] example")]),
        ("call plus 49 170 1234567", [], [("phone", "plus 49 170 1234567")]),
        ("host 192.168.0.one", [], [("ip", "192.168.0.one")]),
        ("jane at mail dot ca, jo at mail dot dev", [], [("email", "jane at mail dot ca"), ("email", "jo at mail dot dev")]),
        ("write jane at example.com.", [], [("email", "jane at example.com")]),
        ("we met at noon.Then we left at 5.30", [], []),
        ("at noon we met at the dot of one", [], []),
        ("x" * 100_000 + "@", [], []),
    ],
)
def test_personal_data(text, plain, disguised):
    found = personal_data.plain_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == plain
    assert [(k, text[a:b]) for k, a, b in personal_data.disguised_spans(text, found)] == disguised


def test_leaks_are_found_also_as_paraphrases(spark):
    items = [prose(100 + i, 40, 3000) + ". " + prose(200 + i, 8, 3000) for i in range(20)]
    changed = items[1].split()
    changed[5] = changed[17] = changed[30] = "other"
    texts = [prose(i, 300, 3000) for i in range(60)] + [None, "", prose(70, 90, 3000) + " " + items[0], " ".join(changed) + " " + prose(71, 50, 3000)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert got == {(62, 0), (63, 1)}
    assert benchmark_leaks.find_leaks(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_a_leak_in_a_third_of_all_documents_is_found_in_each(spark):
    items = [prose(300 + i, 40, 3000) for i in range(20)]
    texts = [prose(i, 60, 3000) + (" " + items[4] + " " + prose(500 + i, 20, 3000)) * (i % 3 == 0) for i in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert got == {(i, 4) for i in range(0, 300, 3)}


def test_leaks_of_long_items_are_found(spark):
    items = [prose(700 + i, n, 30_000) for i, n in enumerate([65, 96, 97, 400, 1500])]
    texts = [prose(i, 300, 30_000) for i in range(40)] + [f"{prose(50 + i, 90 + i, 30_000)} {t} {prose(60 + i, 50, 30_000)}" for i, t in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["words_share"] for r in benchmark_leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert got == {(40 + i, i): 1 for i in range(5)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_round_trip_and_n_best():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = pieces.Vocabulary(f.read())

    def all_segmentations(text):
        if not text:
            yield 0.0
        for k in range(1, len(text) + 1):
            if text[:k] in vocabulary.pieces:
                own = vocabulary.scores[vocabulary.pieces[text[:k]]]
                yield from (own + rest for rest in all_segmentations(text[k:]))

    texts = [None, "", "in a tin", "nation on", "  two  spaces ", "\x00▁ 梦\U0001f600\n\té", "x" * 3000]
    found = pa.concat_arrays(list(pieces.Encoder(vocabulary).encode(texts)))
    ids = found.field("ids")
    assert pieces.decode(vocabulary, ids.values.to_numpy(), ids.offsets.to_numpy()).to_pylist() == [t or "" for t in texts]
    for text, best in zip(texts, found.to_pylist(), strict=True):
        if text in ("in a tin", "nation on"):
            expected = sorted(all_segmentations("▁" + text.replace(" ", "▁")), reverse=True)[:4]
            assert [best["score"], *(o["score"] for o in best["others"])] == pytest.approx(expected)


def test_pieces_as_columns(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", "one  two ", "\x00▁ 梦\U0001f600\n\té", "long " * 100_000]
    rows = docs(spark, texts).select("doc_id", pieces.encode_pieces(model)("text").alias("best"))
    got = {r["doc_id"]: r["t"] for r in rows.select("doc_id", pieces.decode_pieces(model)("best.ids").alias("t")).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}
    assert docs(spark, texts).limit(0).select(pieces.encode_pieces(model)("text")).count() == 0


def test_pieces_of_long_texts_leave_their_batch_one_by_one(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = pa.array(["long " * 300_000] * 3)
    parts = list(pieces.encode_pieces(model).func(iter([texts])))
    assert [len(p) for p in parts] == [1, 1, 1]
    ids = pa.concat_arrays(parts).field("ids")
    back = list(pieces.decode_pieces(model).func(iter([ids])))
    assert len(back) == 3 and pa.concat_arrays(back).equals(texts)


def test_passages_add_up_the_rows_of_their_terms():
    draw = np.random.default_rng(5)
    has = draw.random((40, 12)) < 0.3
    has[[0, 7, 39]] = False
    common, rare = np.array([4, 9, 1]), np.array([0, 2, 3, 5, 6, 7, 8, 10, 11])
    passage, k = np.nonzero(has[:, rare])
    table = benchmark_leaks.Passages(np.array([0, 40]), common, has[:, common].astype(np.float32), passage, rare[k])
    rows = draw.normal(size=(12, 5)).astype(np.float32)
    assert table.times(rows) == pytest.approx(has @ rows, abs=1e-5)


def test_hashes_of_usual_blocks_share_their_powers():
    base = np.uint64(3)
    few, many = textblocks._powers(base, 10), textblocks._powers(base, 1000)
    assert np.shares_memory(few, many) and few.tolist() == [3**k for k in range(10)]
    long = textblocks._powers(base, 2 * textblocks.BLOCK_BYTES)
    assert len(long) == 2 * textblocks.BLOCK_BYTES and (long[:1000] == many).all()
