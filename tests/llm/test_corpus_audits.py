"""Repeated passages, filter orders and token links against brute-force versions.

All texts and labels here are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fedtox.llm import filter_orders, repeated_passages, token_links

DOCS = "doc_id bigint, text string, id string, words int, runs int"  # the last columns have names that could clash


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(rng, n, words=3000):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def without_repeated_windows(texts, window):
    """The words of each text and those that stay, by a table of all windows."""
    split = [(t or "").encode().split() for t in texts]
    first = {}
    for i, words in enumerate(split):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    out = {}
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        out[i] = (len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("crowded", [10_000, 4])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 500)
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (12, 13, 14, 40, 200)]
    texts = [None, "", " \n", "one", "ja " * 300, "ja\u00a0nein " * 40]
    for i in range(40):
        parts = [prose(rng, rng.randrange(30)), rng.choice(shared), prose(rng, rng.randrange(20)), rng.choice(shared)[3:]]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(itertools.chain(*parts)))
    texts += [texts[9], texts[10] + " more", texts[4]]
    got = repeated_passages.drop_repeated_passages(docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == without_repeated_windows(texts, 13)


def test_repeated_passages_of_odd_tables(spark):
    assert repeated_passages.drop_repeated_passages(docs(spark, []).limit(0)).collect() == []
    text = " ".join(prose(random.Random(1), 20))
    rows = [(1, text), (1, text), (None, text), (3, text)]  # a repeated id is one document, a row without an id loses nothing
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (3, 20)]


def test_suffix_automaton_finds_the_first_holder_of_any_window():
    rng = random.Random(3)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 30))] for _ in range(60)]
    automaton = repeated_passages.SuffixAutomaton()
    for i, words in enumerate(texts[:40]):
        automaton.add(words, i)
    automaton.finish()
    for window in (1, 3, 6):
        for words in texts:
            holders = [[i for i, t in enumerate(texts[:40]) if any(t[j : j + window] == words[k : k + window] for j in range(len(t) - window + 1))] for k in range(len(words) - window + 1)]
            assert automaton.first_holders(words, window) == [h[0] if h else None for h in holders]


def test_filter_orders_match_a_run_of_every_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "de", None]), rng.randrange(16), rng.random() < 0.3) for _ in range(200)]
    counts = spark.createDataFrame([(p, f, 1, int(x)) for p, f, x in rows], "part string, failed int, n bigint, bad bigint")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_orders.audit_filter_orders(counts, "PQRS", ["bad"]).collect()}
    assert len(got) == 3 * 24 * 4
    removals = Counter()
    for part, order in itertools.product(["en", "de", None], itertools.permutations("PQRS")):
        left = [(f, x) for p, f, x in rows if p == part]
        for step, name in enumerate(order, 1):
            bit = 1 << "PQRS".index(name)
            gone = [(f, x) for f, x in left if f & bit]
            left = [(f, x) for f, x in left if not f & bit]
            r = got[part, "".join(order), step]
            own = [f for p, f, _ in rows if p == part]
            assert (r["kept"], r["removed"], r["bad"]) == (len(left), len(gone), sum(x for _, x in gone))
            assert (r["redundant"], r["unique_fails"]) == (sum(f & bit > 0 for f in own) - len(gone), own.count(bit))
            removals[part, name] += len(gone)
    assert all(r["shapley"] == removals[part, order[step - 1]] for (part, order, step), r in got.items())
    assert filter_orders.audit_filter_orders(counts.limit(0), "PQ").count() == 0


def test_failed_sets_of_texts(spark):
    words = " ".join(f"w{i}" for i in range(200))
    texts = [words, "short", "short", None, "", words + " $", "A B " * 150, words]
    failures = filter_orders.text_failures(F.col("text"))
    found = filter_orders.count_failed_sets(docs(spark, texts), list(failures.values()), F.col("doc_id") % 2, {"late": F.col("doc_id") > 5})
    got = Counter({(r["part"], r["failed"], r["late"]): r["n"] for r in found.where("n > 0").collect()})
    # In order: passes; short; a short copy; empty; an empty copy; a symbol; few distinct words and capitals; a copy.
    assert got == Counter([(0, 0, 0), (1, 1, 0), (0, 17, 0), (1, 1, 0), (0, 17, 0), (1, 8, 0), (0, 6, 1), (1, 16, 1)])


def whole_text_links(texts):
    """Groups of the tokens of whole texts, from the bytes of every token."""
    import sentencepiece
    import tokenizers

    byte_file, piece_file = token_links.vocabulary_files()
    a, b = tokenizers.Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    to_byte, entry = token_links.byte_characters(), {i: t for t, i in a.get_vocab().items()}
    raw_a = lambda i: bytes(to_byte[c] for c in entry[i])
    raw_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw = [raw_a(i) for i in ids[0]], [raw_b(i) for i in ids[1]]
        if b"".join(raw[0]) != b"".join(raw[1]) or b"".join(raw[0]) != (" " + (text or "")).encode():
            ids, raw = ([], []), ([], [])
        ends = [list(itertools.accumulate(map(len, r))) for r in raw]
        groups, links, before = [], Counter(), 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            own = [[i for i, e in zip(ids[k], ends[k], strict=True) if before < e <= cut] for k in (0, 1)]
            groups.append("|".join(",".join(map(str, o)) for o in own))
            links.update(itertools.product(*own))
            before = cut
        yield len(ids[0]), len(ids[1]), ";".join(groups), links


def test_token_links_match_whole_texts(spark):
    rng = random.Random(6)
    parts = ["a", "Hello", "ing", "'s", " ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "▁", "é", "e\u0301", "日本", "\U0001f600", "1", "<s>", "<|endoftext|>", "\x00", ");\r"]
    texts = [None, "", " ", "a ", "梦", "x" * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    found = token_links.aligned_tokens(docs(spark, texts), *token_links.vocabulary_files()).persist()
    expected = list(whole_text_links(texts))
    got = {r["doc_id"]: r for r in found.collect()}
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert (got[i]["n_a"], got[i]["n_b"], got[i]["groups"], got[i]["n_links"]) == (n_a, n_b, groups, sum(links.values())), texts[i]
        assert {(x["a"], x["b"]): x["n"] for x in got[i]["links"]} == links
    held, best = Counter(k for *_, links in expected for k in links), {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    rated = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in token_links.rate_links(found).collect()}
    assert rated == {
        i: (sum(n for k, n in links.items() if held[k] == best[k[0]]), sum(n * held[k] for k, n in links.items()))
        for i, (*_, links) in enumerate(expected) if links
    }
    found.unpersist()
    assert os.path.isabs(token_links.vocabulary_files("/x")[0])


def test_distinct_words_are_encoded_in_runs(monkeypatch):
    byte_file, piece_file = token_links.vocabulary_files()
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        aligner = token_links.Aligner(f.read(), g.read())
    words = [f"wört{i}" if i % 2 else f"word{i}" for i in range(500)]
    calls, encode = [], aligner._encode_b
    monkeypatch.setattr(aligner, "_encode_b", lambda text: calls.append(text) or encode(text))
    together = aligner.align([" ".join(words)])[1]
    assert len(calls) < 20
    assert together == [";".join(aligner.align([w])[1][0] for w in words)]
