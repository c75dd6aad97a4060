"""Mixing, packing, scoring and scanning of small made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlens.llm import neighbours, packing
from cartlens.llm.main_text import DEPTH, BlockLabeller, extract_main_text, page_blocks
from cartlens.llm.mixing import choose_documents, mix_sources, route_capacity, target_sizes, word_count
from cartlens.llm.neighbours import nearest_neighbours
from cartlens.llm.packing import WordTokenizer, best_fit, pack_sequences, packed_documents
from cartlens.llm.page_layouts import made_up_page
from cartlens.llm.secrets import find_secrets, guess_cost, secret_summary
from cartlens.llm.token_counts import ranked_vocabulary, token_counts
from cartlens.llm.toxicity import FactorizationMachine, fit_toxicity, toxicity_scores
from cartlens.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, source string, length string"
ODD = [None, "", " \n ", "it's 20% off, they'll say...", "ÀÉ é 日本　語 😀", "<|endoftext|> A.B., c", "x" * 9000, "a " * 5000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs(spark, texts, sources=("b", "a", None)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x") for i, t in enumerate(texts)], DOCS)


def test_targets_share_out_what_small_sources_cannot_take():
    assert target_sizes([100, 100, 100], [5, 2, 1], 1.5, 2).tolist() == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert target_sizes([0, 10], [5, 1], 1.5, 2).tolist() == [0, 15]


def test_overlapping_sources_make_room_for_each_other():
    # The first node can feed both sources, the second only source 0.
    taken = route_capacity([10, 10], [[0, 1], [0]], [10, 10], 2)
    assert taken.tolist() == [[10, 0], [10, 0]]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    table = docs(spark, ODD + ["w " * rng.randrange(1, 40) for _ in range(600)])
    rows = mix_sources(table).collect()
    assert sorted(rows) == sorted(mix_sources(table.repartition(3)).collect())
    by_target = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        by_target.setdefault(r.target, []).append(r.taken)
    assert len(by_target) == 3 and all(abs(sum(v) - t) <= 0.02 * t for t, v in by_target.items())
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_of_large_documents_is_spread(spark):
    # Nearly all words are used up by whole copies, so every document is large for the gap that is left.
    table = docs(spark, ["w " * (50 + i % 7) for i in range(3000)], sources=("a",))
    sized = table.select("doc_id", F.array("source").alias("group"), word_count(F.col("text")).alias("size"))
    words = sized.agg(F.sum("size")).first()[0]
    quotas = spark.createDataFrame([(["a"], float(words + 500))], "group array<string>, quota double")
    chosen = choose_documents(sized, quotas, 2, 1, "doc_id")
    assert chosen.groupBy("_range").count().agg(F.max("count")).first()[0] < 20
    assert 0 <= words + 500 - chosen.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] < 50


def test_equal_pieces_are_packed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_TOGETHER", 100)
    pieces = spark.range(1000).select(F.lit(7).alias("doc_id"), F.lit(10).cast("long").alias("length"))
    packed = pack_sequences(pieces, 100).collect()
    assert len({r.sequence_id >> 40 for r in packed}) == 10
    assert len({(r.sequence_id, r.offset) for r in packed}) == 1000


def test_packed_pieces_are_the_tokenizer_s_ids(spark):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    table = docs(spark, ODD * 3)
    rows = packed_documents(table, vocabulary("word_bpe_49k.json"), 512).collect()
    expected = {}
    for i, text in enumerate(ODD * 3):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 512):
            part = ids[at : at + 512]
            expected[i, at // 512] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packed_documents(table.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_a_very_long_text_is_split_like_a_short_one():
    path = vocabulary("word_bpe_49k.json")
    text = "Some words, 日本　語\tend. " * 60_000 + "x" * 20
    (ids,) = WordTokenizer(path).encode([text.encode()])
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(3).integers(1, 100, 400)
    sequence, offset = best_fit(lengths, 100, 4, 9900.0, (1, 0.5, 0.5))
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 9900


def test_token_counts_equal_a_unigram_tokenizer(spark):
    pieces = ranked_vocabulary(vocabulary("piece_bpe_32k.model"))
    least = min(score for _, score in pieces)
    known = [("<unk>", 0.0), *((f"<0x{i:02X}>", least) for i in range(256)), *pieces]
    tokenizer = Tokenizer(models.Unigram(known, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    got = {r.doc_id: r.n_tokens for r in token_counts(docs(spark, ODD), vocabulary("piece_bpe_32k.model")).collect()}
    assert got == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(ODD)}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "ru", "te") for b in ("na", "so", "mi", "dar", "pel", "vu")]
    texts, labels = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        own = rng.choices(words, k=40) + (rng.sample(["oaf", "dolt", "twit", "lout"], 2) if toxic else [])
        texts.append(" ".join(rng.sample(own, len(own))))
        labels.append((i, int(toxic)))
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = [r for r in toxicity_scores(docs(spark, texts), marked).collect() if r.held_out]
    right = sum(r.predicted == (r.doc_id % 6 == 0) for r in rows)
    assert len(rows) > 200 and right >= 0.97 * len(rows)
    none = toxicity_scores(docs(spark, ODD), marked.limit(0)).collect()
    assert len(none) == len(ODD) and all(r.predicted == 0 for r in none)


def test_toxicity_of_two_words_that_are_neutral_alone(spark):
    # Made up for the test: each of the four words is as common in toxic texts as in clean ones.
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "ru", "te") for b in ("na", "so", "mi", "dar", "pel", "vu")]
    texts, labels = [], []
    for i in range(2000):
        first, second = rng.randrange(2), rng.randrange(2)
        own = rng.choices(words, k=40) + [("crow", "lamp")[first], ("river", "stone")[second]]
        texts.append(" ".join(rng.sample(own, len(own))))
        labels.append((i, int(first == second)))
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = [r for r in toxicity_scores(docs(spark, texts), marked).collect() if r.held_out]
    assert len(rows) > 300 and sum(r.predicted == labels[r.doc_id][1] for r in rows) >= 0.97 * len(rows)


def test_toxicity_is_learned_from_the_end_of_long_texts(spark):
    # Made up for the test: over a million characters before the only word that tells.
    word = F.when(F.col("doc_id") % 2 == 0, "oaf").otherwise("fine")
    text = F.concat(F.repeat(F.lit("a "), 530_000), word)
    table = spark.range(80).select(F.col("id").alias("doc_id")).withColumn("text", text)
    rows = toxicity_scores(table, table.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))).collect()
    assert min(r.score for r in rows if r.doc_id % 2 == 0) > max(r.score for r in rows if r.doc_id % 2)


def test_secrets(spark):
    # All values are made up for the test.
    key, code = "0123456789abcdef" * 2, "AKIA" + "Z9" * 8
    text = f"é token = \"{key}\" then {code}, pwd: changeme2024 and passphrase: vK9#tq!2Lx"
    spans = find_secrets(text)
    assert [(text[a:b], kind) for a, b, kind in spans] == [
        (f'token = "{key}', "assign"), (key, "hex"), (code, "access"), ("vK9#tq!2Lx", "guess"),
    ]
    assert find_secrets('password=secret: "abcdefghijklmnop"') == []
    assert guess_cost("aaaaaaaaaaaa") < 5 and guess_cost("qwertyuiop") < 5 < guess_cost("g7Rk2pWq")
    rows = secret_summary(docs(spark, [*ODD, text])).collect()
    assert (rows[-1].n_assign, rows[-1].n_access, rows[-1].n_hex) == (1, 1, 1) and rows[0].spans == ""


def test_credentials_are_found_whole():
    # All values are made up for the test.
    long = "vK9#tq!2Lx" * 30
    for text, value in [
        ("DB_PASSWORD=vK9#tq!2Lx", "vK9#tq!2Lx"),
        ("client_secret: 'p$4Zr!w8Q'", "p$4Zr!w8Q"),
        ("authToken =        vK9#tq!2Lx", "vK9#tq!2Lx"),
        (f"passphrase: {long} end", long),
        ("password=abcdefghijkl$Xy9!q", "abcdefghijkl$Xy9!q"),
    ]:
        assert value in [text[a:b] for a, b, _ in find_secrets(text)]
    assert find_secrets("DB_PASSWORD=changeme2024") == [(3, 24, "assign")]
    assert find_secrets("pwd: " + "xy" * 20_000 + " passphrase: " + "z" * 20_000) == []


@pytest.mark.parametrize("part_rows", [200_000, 150])
def test_neighbours_recall(spark, monkeypatch, part_rows):
    monkeypatch.setattr(neighbours, "PART_ROWS", part_rows)  # small: parts are cut again
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    x[100:160] = x[40]
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [None] * 16, 0), (5060, [float("nan")] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest_neighbours(table, k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 3000, 20):
        scores = np.round(x @ x[q], 12)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len(set(best) & set(got[q].values()))
    assert set(got) == set(range(0, 3000, 20)) and hits >= 0.9 * 1500
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x=/de/", "https://b.net/x#y", "ftp://net", "http://c.org/a"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(table, rules).collect()}
    assert got == {
        0: ("", "", None), 1: ("", "", None), 2: ("a.example.net", "/en/1", "example.net/en/"),
        3: ("b.net", "/x", "net/"), 4: ("net", "", None), 5: ("c.org", "/a", None),
    }
    assert {r.verdict for r in judge_urls(table.where("page_id = 5"), rules).collect()} == {"allow"}


def test_url_rules_do_not_judge_other_sites_of_their_domain(spark):
    # All addresses are made up for the test.
    rng = random.Random(9)
    name = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randrange(5, 12)))
    plain = [f"https://{name()}.{end}/{name()}/{i}" for i in range(400) for end in ("com", "org")]
    ruled = [f"https://{name()}.example.com/de/{i}" for i in range(200)] + [f"https://{name()}.org/fr/{i}" for i in range(200)]
    built = lambda word, i: f"http://win-{name()}-{word}-{i}.com/?id={i}"
    marked = [built("casino", i) for i in range(100, 300)]
    alike = [built("cosani", i) for i in range(100, 300, 20)]
    urls = plain + ruled + marked + alike
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(table, {"example.com/de/": "block", "org/fr/": "allow"}).collect()
    blocked = {urls[r.page_id] for r in rows if r.verdict == "block"}
    assert len(rows) == len(urls) and blocked == {*ruled[:200], *marked, *alike}


def test_main_text(spark):
    model = BlockLabeller.fit(pages=800)
    rng = np.random.default_rng(77)
    pages = [made_up_page(rng) for _ in range(100)]
    right = [a == b[3] for found, page in zip(model.label(pages), pages, strict=True) for a, b in zip(found, page, strict=True)]
    assert np.mean(right) > 0.97
    html = "<nav><ul><li><a href=x>Home</a></ul></nav><article><h1>A &amp; B</h1><p>Some  <b>bold</b>\ntext here.<p>More of the text.</article><script>x='</p>'</script><footer>© 2024 All rights reserved</footer>"
    rows = extract_main_text(spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string"), model=model)
    assert {r.page_id: r.text for r in rows.collect()} == {1: "A & B Some bold text here. More of the text.", 2: "", 3: ""}


def test_pages_without_optional_tags():
    text = lambda html: [block[1] for block in page_blocks(html)]
    # A head ends where something begins that it can't hold.
    assert text("<head><title>T</title><article><p>One<p>two</article>") == ["One", "two"]
    assert text("<head><meta charset=utf-8><title>T</title>Loose text<p>more") == ["Loose text", "more"]
    assert text("<html><head><script>x</script></head><body>a<ul><li>b<ul><li>c</ul><li>d</ul>") == ["a", "b", "c", "d"]
    paths = [path for path, _, _ in page_blocks("<table><tr><td>a<td>b<tr><td><table><tr><td>c</table><td>d<tbody><tr><th>e")]
    assert paths == [["table", "tr", "td"]] * 2 + [["table", "tr", "td", "table", "tr", "td"], ["table", "tr", "td"], ["table", "tbody", "tr", "th"]]


@pytest.mark.parametrize("piece", ["<tr><td>x<td>y", "<li>x", "<div>x", "<p>x</b>", "<dd>x"])
def test_path_of_a_block_stays_short(piece):
    blocks = page_blocks("<table>" + piece * 20_000)
    assert len(blocks) >= 20_000 and max(len(path) for path, _, _ in blocks) <= DEPTH


def test_vectors_of_any_scale_and_one_odd_length(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 8))
    x[50:90] = x[0]
    want = None
    for scale in (1.0, 1e-9, 1e9):
        rows = [(i, [float(v) for v in row * scale]) for i, row in enumerate(x)] + [(900, [1.0] * 9)]
        table = spark.createDataFrame([*rows, rows[7]], "vec_id long, embedding array<double>")
        found = nearest_neighbours(table, k=5, parts=1).orderBy("query_id", "rank").collect()
        got = [(r.query_id, r["rank"], r.vec_id) for r in found if r.vec_id != 7 and r.query_id != 900]
        assert {r.query_id for r in found} == set(range(0, 400, 20))
        want = want or got
        assert got == want
    # Forty vectors equal to the first query's: the smallest ids come first.
    score = lambda i, j: (x[i] * x[j]).sum()
    best = sorted((j for j in range(1, 400)), key=lambda j: (-score(0, j), j))[:5]
    assert [r.vec_id for r in found if r.query_id == 0] == best


def test_prose_is_no_secret(spark):
    # Made up for the test: sentences that mention secrets, and one real-looking credential.
    prose = ["The secret is perseverance.", "He typed password: incorrect and left.", "Her secret is communication, they said."]
    table = docs(spark, prose * 3 + ["password: vK9#tq!2Lx"])
    spans = [r.spans for r in secret_summary(table).orderBy("doc_id").collect()]
    assert [s.count("guess") for s in spans] == [0] * 9 + [1]


def test_rows_of_one_labelled_id_are_limited(spark, monkeypatch):
    monkeypatch.setattr("cartlens.llm.toxicity.FIT_ROWS", 50)
    seen = []
    monkeypatch.setattr(FactorizationMachine, "fit", lambda slots, rows, labels: seen.append(len(labels)))
    table = spark.range(500).select(F.lit(1).alias("doc_id"), F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"))
    fit_toxicity(table, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert seen == [50]


@pytest.mark.parametrize("weights", [(1.0, 0.0, 0.0), (1.0, 0.1, 0.1), (1.0, 1.0, 1.0)])
def test_packing_needs_few_sequences(weights):
    rng = np.random.default_rng(9)
    lengths = np.minimum(rng.geometric(1 / 300, 5000), 2048)
    sequence, offset = best_fit(lengths, 2048, 2048, 2048.0**2, weights)
    held = np.bincount(sequence, lengths)
    assert held.max() <= 2048 and len(held) <= np.ceil(lengths.sum() / 2048) + 1
    order = np.lexsort((offset, sequence))
    starts = np.r_[True, np.diff(sequence[order]) > 0]
    assert (offset[order] == np.where(starts, 0, np.r_[0, (offset + lengths)[order][:-1]])).all()
    # A limit on documents binds too.
    sequence, _ = best_fit(lengths, 2048, 4, 2048.0**2, weights)
    assert np.bincount(sequence).max() <= 4
