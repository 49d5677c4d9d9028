"""Overlap with test items against a search of all windows, on made-up words."""

import random

import pytest

from geotrace.llm import benchmark_overlap as bo


def brute(items, doc, window):
    """Words inside any window of an item, and the items hit."""
    hit, found = set(), set()
    for item, item_words in items:
        size = min(window, len(item_words))
        windows = {tuple(item_words[k : k + size]) for k in range(len(item_words) - size + 1)} if size else set()
        for k in range(len(doc) - size + 1):
            if tuple(doc[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return hit, found


@pytest.mark.parametrize("part", range(4))
def test_automaton_equals_search_of_all_windows(part):
    for seed in range(part * 200, part * 200 + 200):
        r = random.Random(seed)
        stock = [b"%d" % k for k in range(r.choice([2, 3, 5, 30]))]
        items = [(str(k), [r.choice(stock) for _ in range(r.choice([0, 1, 2, 3, 5, 9, 14]))]) for k in range(r.randint(0, 5))]
        doc = [r.choice([*stock, b"x"]) for _ in range(r.randint(0, 40))]
        for _, item_words in items:
            at = r.randint(0, len(doc))
            doc[at:at] = item_words[r.randint(0, 3) :]
        window = r.randint(1, 6)
        found = bo.ItemAutomaton(items, window).find(doc)
        words = [k for first, last in found.spans for k in range(first, last + 1)]
        assert len(words) == len(set(words))
        assert (set(words), found.items) == brute(items, doc, window)


def test_words():
    assert bo.words("Ab-C'é9_ÀB`x\n\x00z") == [w.encode() for w in ["ab", "c", "é9", "Àb", "x", "z"]]
    assert bo.words(None) == bo.words(" ?") == []


def made_up(spark):
    r = random.Random(5)
    stock = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(r.choices(stock, k=40))) for k in range(12)] + [(50, "Only three words"), (51, None), (52, "?"), (None, "an item with no id at all, " * 2), (3, "a second item under id three")]
    docs = []
    for k in range(60):
        text = r.choices(stock, k=80)
        if k % 3 == 0:
            item = items[k % 12][1].split()
            text[20:20] = item[5 : 5 + r.choice([9, 10, 25])]
        docs.append((k, " ".join(text)))
    docs += [(100, "We read ONLY, three - words here"), (101, None), (102, ""), (103, "an item with no id at all an item with no id at all"), (104, "x " * 300_000), (103, docs[0][1])]
    rows = [(*d, "mine", 3) for d in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, items string, n_words int"), spark.createDataFrame(items, "item_id long, text string"), docs, items


def test_documents_equal_search_of_all_windows_in_one_block_and_in_many(spark, monkeypatch):
    docs, items, doc_rows, item_rows = made_up(spark)
    wanted = []
    for doc_id, text in doc_rows:
        hit, found = brute([(i, bo.words(t)) for i, t in item_rows], bo.words(text), 10)
        wanted.append((doc_id, len(bo.words(text)), len(hit), sorted({str(i) for i in found if i is not None})))
    key = lambda row: (row[0], row[1])
    for block_bytes, piece in [(1 << 20, 10_000), (700, 7)]:
        monkeypatch.setattr(bo, "PIECE_WORDS", piece)
        got = bo.find(docs, items, ["doc_id", "items"], block_bytes=block_bytes).collect()
        assert sorted(((x.row.doc_id, x.n_words, sum(s.last - s.first + 1 for s in x.spans), x["items"]) for x in got), key=key) == sorted(wanted, key=key)
        assert all(x.row["items"] == "mine" for x in got)


def test_removal_cuts_the_passage_and_drops_documents_made_of_it(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Before it, {passage.upper()}; after it. " + "more words " * 20, "s"), (2, f"See: {passage}", "s"), (3, "Clean text.", None), (4, None, "s")],
        "doc_id long, text string, spans string",
    )
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = {r.doc_id: r.text for r in bo.remove(docs, items).collect()}
    assert left == {1: "Before it, ; after it. " + "more words " * 20, 3: "Clean text.", 4: None}
    assert bo.remove(docs, items, max_words=11, max_share=1.0).collect() == docs.collect()
    assert bo.remove(docs, items.where("item_id = 2")).count() == 4
    assert bo.remove(docs.where("doc_id = 9"), items).collect() == []
