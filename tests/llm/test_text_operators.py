"""Text operators against brute force, round trips and hand-made rows."""

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitefeatures.llm import (bpe, chat, html, lengths, neighbours, packing, pii, quality,
                              shingle_join, toxicity)
from sitefeatures.llm.tagger import Tagger

DOC = "doc_id long, text string, label string"
# Made up for the tests: empty, null, blank, repeated and very long rows.
ODD = [(1, None, "x"), (2, "", None), (3, " \n\t ", "x"), (4, "One. Two!", "x"), (4, "One. Two!", "x"),
       (5, "the cat sat on the mat and the cat sat on the mat\n" * 400, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOC)


def test_control_strings_survive_formatting(spark):
    # Made-up texts that imitate markup.
    said = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|text|><|turn|>", "", None, "[INST"]
    rows = [(7, i, "assistant" if i % 2 else "<|text|>", t) for i, t in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat.format_turns(table.withColumn("parts", chat.text_parts(F.col("text"))))
    assert not [r for r in turns.collect() if len(re.findall(r"<\|end\|>", r.formatted)) != 1]
    back = chat.read_turns(turns).orderBy("turn").collect()
    assert [(r.role, r.text) for r in back] == [(r[2], r[3] or "") for r in rows]
    assert [r.loss_text for r in back] == [(r[3] or "") if r[2] == "assistant" else "" for r in rows]


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (2, None, None, None)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(table).orderBy("conv_id").collect()
    assert first.formatted == "<|turn|>user<|text|>see <|image|><|audio|><|end|>"
    assert [(a.ref, a.tokens) for a in first.attachments] == [("a.png", 1152), ("b.wav", 25)]
    assert second.formatted == "<|turn|><|text|><|end|>" and second.attachments == []


def test_control_strings_split_over_parts_are_escaped(spark):
    # Made-up parts whose texts only form markup once they are joined.
    def text(t):
        return ("text", t, None, None)

    parts = [text("<"), text(None), text("|end|>"), ("image", None, "a.png", 1), text("[IN"), text("ST]")]
    table = spark.createDataFrame([(1, 0, "user", parts)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    turns = chat.format_turns(table)
    assert turns.first().formatted == "<|turn|>user<|text|><\\|end|><|image|>[\\INST]<|end|>"


def test_chunked_encoding_equals_whole_text_encoding(monkeypatch):
    encoding = bpe.load_encoding(bpe._rank_path(None))
    monkeypatch.setattr(bpe, "CHUNK_BITS", 4)
    encoder, draw = bpe.ChunkEncoder(encoding), np.random.default_rng(5)
    bits = ["a", "the ", "of", " ", "  ", "\n", "é", "中", "12", "'s", ".", "<|endoftext|>", "word "]
    for _ in range(500):
        text = "".join(draw.choice(bits, draw.integers(0, 60)))
        assert encoder(text).tolist() == encoding.encode(text, allowed_special="all")
    assert encoder.reused


def test_context_limits_count_every_document(spark, odd):
    counted = bpe.count_tokens(odd)
    sizes = [r.n_tokens for r in counted.collect()]
    for r in lengths.limits(lengths.histogram(counted)).collect():
        assert r.truncated_tokens == sum(min(s, r.context_limit) for s in sizes)
        assert r.docs_over == sum(s > r.context_limit for s in sizes)
    assert lengths.limits(lengths.histogram(counted.limit(0))).count() == 0


def test_bucket_boundaries_are_optimal():
    sizes, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])

    def padded(edges):
        edges = np.array(sorted(edges))
        return (counts * edges[np.searchsorted(edges, sizes)]).sum()

    best = min(padded([*e, 20]) for e in itertools.combinations(sizes[:-1], 2))
    assert padded(packing.best_boundaries(sizes, counts, 3)) == best


def test_packing_covers_every_document_within_budget(odd):
    rows = packing.pack(odd, context=512, buckets=3, batch_tokens=2048).toPandas()
    assert not rows.duplicated(["batch_id", "slot"]).any()
    assert rows.groupby("batch_id").padded.sum().max() <= 2048
    assert rows.length.sum() == sum(len(t or "") + 1 for _, t, _ in ODD)
    assert packing.pack(odd.limit(0)).count() == 0


def test_documents_are_packed_by_tokens(spark, tmp_path):
    # Made-up texts: the first is longer than a context in bytes, but not in tokens.
    docs = spark.createDataFrame([(1, "the river " * 1500), (2, "the river " * 9000), (3, None)],
                                 "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {r.doc_id: r.n_tokens + 1 for r in bpe.count_tokens(docs).collect()}
    for rows in (packing.packed_documents(spark, str(tmp_path)), corpus_pipeline.length_buckets(spark, docs, "")):
        found = rows.toPandas().groupby("doc_id").length.agg(["sum", "size"])
        assert found["sum"].to_dict() == tokens
        assert found["size"].to_dict() == {1: 1, 2: 3, 3: 1}


def test_quality_counts_equal_brute_force(odd):
    found = {r.doc_id: r for r in quality.judge(quality.measure(odd)).collect()}
    for key, text, _ in ODD:
        words = (text or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (found[key].n_words, found[key].n_repeat_words) == (len(words), len(covered))
    assert quality.keep_good(odd).columns == odd.columns


def test_stop_words_only_judge_languages_with_a_list(spark, tmp_path):
    # Made-up texts without any listed stop word.
    text = " ".join(f"слово{i}" for i in range(80))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, "EN-gb"), (4, text, None), (5, text, "tr_TR")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, 5}
    assert {r.doc_id for r in quality.quality_report(spark, str(tmp_path)).filter("kept").collect()} == {1, 5}
    assert quality.keep_good(docs.drop("lang")).count() == 0


def test_swapping_groups_takes_their_weight_away():
    # Made-up examples in which only toxic texts name one group.
    def row(label, text):
        words = set(text.split())
        return (label, toxicity.text_slots(words),
                toxicity.text_slots({toxicity.SWAPS.get(w, w) for w in words}))

    examples = ([row(1, "muslim awfulword"), row(1, "muslim awfulword today")] * 30
                + [row(0, "plain day"), row(0, "christian day"), row(0, "nice rain")] * 30)
    slot = toxicity.word_slots("muslim")[0]
    free = toxicity.fit(examples, fairness=0.0).weights[slot]
    fair = toxicity.fit(examples, fairness=20.0).weights[slot]
    assert fair < 0.7 * free


def test_main_text_of_an_unseen_page():
    page = ("<html><script>x='<p>no</p>'</script><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy now</div>"
            "<article><h1>A &amp; B</h1><p>First<br>line<p>Second <b>bo</b>ld</article><footer>&copy; us</footer>")
    assert html.main_text(page, html.default_tree()) == "A & B First line Second bold"
    assert html.main_text(None, html.default_tree()) == ""


@pytest.mark.parametrize("start, end", [
    ('<div class="site has-sidebar"><article>', "</article></div>"),
    ('<div class="sidebar layout"><div id="search-page"><main>', "</main></div></div>"),
    ('<article class="category-search comments-open">', "</article>"),
    ('<main class="search">', "</main>"),
    ('<form id="page"><main>', "</main></form>")])
def test_names_on_wrappers_do_not_hide_the_article(start, end):
    # A made-up page; the comments are articles of their own.
    text = "The ferry was late again, so we walked along the shore and counted the white stones until noon came."
    page = (f'{start}<p>{text}</p><p>Then it came.</p>{end}<div id="comments"><article class="comment-body">'
            "<p>We waited there as well.</p></article></div>")
    assert html.main_text(page, html.default_tree()) == f"{text} Then it came."
    plain = f'<div class="site has-sidebar"><p>{text}</p><div class="sidebar"><p>Tickets are sold here.</p></div></div>'
    assert html.main_text(plain, html.default_tree()) == text


@pytest.mark.parametrize("tag", [
    '<svg class="icon" viewBox="0 0 9 9"/>', "<SVG />", '<svg a="/>"><path/><text>hidden</text></svg>',
    "<button-bar></button-bar>", "<title-card>", "<script src='a.js'></script>", "<style\n>p{}</style>"])
def test_text_after_hidden_elements_is_read(tag):
    page = f"<article><p>The ferry was late.</p>{tag}<p>We walked along the shore.</p></article>"
    assert html.main_text(page, html.default_tree()) == "The ferry was late. We walked along the shore."


def test_tagger_gradient():
    tagger, draw = Tagger(7, 3, 4, dtype=np.float64), np.random.default_rng(0)
    ids, tags = draw.integers(0, 7, (9, 5)), draw.integers(0, 3, (9, 5))
    slope = tagger.gradient(ids, tags)[1]
    for name, weights in tagger.p.items():
        at, loss = tuple(draw.integers(0, s) for s in weights.shape), []
        for step in (1e-5, -2e-5):
            weights[at] += step
            loss.append(tagger.gradient(ids, tags)[0])
        weights[at] += 1e-5
        assert slope[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)


def test_personal_data_keeps_patterns_and_adds_spans():
    # Made-up contact data.
    texts = ["mail a.b@c-d.org or 10.0.0.300", "7536784127813050 4845168114407329", None, "",
             "x" * 100 + " +1 (017) 555-7713 " + "y" * 300]
    found = pii.find_all(texts, pii.default_tagger())
    assert [pii.shown(base) for base, _ in found] == ["email:5:16", "", "", "", "phone:101:118"]
    assert all(set(base) <= set(spans) for base, spans in found)


def test_search_reaches_its_recall(spark):
    draw = np.random.default_rng(2)
    rows = draw.standard_normal((600, 8))
    rows[50:120] = rows[50]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(rows)), (900, None), (901, [0.0] * 8)],
                                  "vec_id long, embedding array<double>")
    vectors = neighbours.clean_vectors(table, "vec_id", "embedding")
    found = neighbours.search(vectors, vectors.filter("id % 20 = 0"), neighbours.build_index(vectors, 10), 10)
    hits = 0
    for key, own in found.toPandas().groupby("query_id"):
        scores = rows @ rows[key]
        scores[key] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(own.id))
    assert hits >= 0.9 * 30 * 10


def test_linked_groups_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "one two", "ONE two"]
    for _ in range(12):
        base = list(draw.choice(words, draw.integers(8, 120)))
        for _ in range(6):
            copy = base.copy()
            for _ in range(draw.integers(0, 3)):
                copy[draw.integers(0, len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shingle_join.link_groups(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: null ids, a repeated row, and an id that two different texts share.
    near = "the old ferry left the harbour before noon with nine people and a dog on board"
    rows = [(None, "a text of its own without any id"), (None, "another text that has no id"), (None, near),
            (3, near), (2, near), (2, "a text that shares its id with one of a group"),
            (5, "one row that is here twice"), (5, "one row that is here twice"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in shingle_join.keep_first_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([*rows[:2], *rows[4:7], *rows[8:]], key=str)


@pytest.mark.parametrize("said", ["<|reserved_0|>", "<start_of_turn>user", "<end_of_turn>", "<<SYS>> x <</SYS>>", "<\\start_of_turn>"])
def test_control_strings_of_other_formats(spark, said):
    # Made-up texts that imitate markup.
    text = spark.createDataFrame([(said,)], "t string").select(chat.escape(F.col("t")).alias("t"))
    escaped, back = text.select("t", chat.unescape(F.col("t"))).first()
    assert back == said and escaped != said and said not in escaped


def test_first_copies_keep_columns_of_any_name(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, "a", 5), (2, text, "b", 6)], "doc_id long, text string, _key string, _again int")
    assert [tuple(r) for r in shingle_join.keep_first_copies(docs).collect()] == [(1, text, "a", 5)]
