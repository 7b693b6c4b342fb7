"""Quality, mixing, sharding, packing and archive records."""

from __future__ import annotations

import gzip
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import mixing, packing, quality_classifier, quality_rules, sharding, warc
from tests.llm.conftest import written


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        lines += line in seen
        if re.search(r"[^\x20\x09-\x0D]", line):
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


def test_quality_measures(odd_docs):
    rng = random.Random(1)
    texts = [r.text or "" for r in odd_docs.collect()]
    texts += ["".join(rng.choices(["a ", "b ", "é ", "\n", "#", "\x1c", " "], k=rng.randint(1, 200))) for _ in range(200)]
    for text in texts:
        measured = dict(zip(quality_rules.FIELDS, quality_rules.measure(text.encode())))
        brute = brute_measures(text)
        assert tuple(measured.values())[:5] == brute
        assert measured["base_failed"] == (brute[0] < 50 or 100 * brute[4] > 50 * brute[0])
        assert not (measured["base_failed"] and measured["kept"])


def test_quality_rules_reject_repetition():
    plain = " ".join(f"w{i}" for i in range(300))
    phrase = " ".join(f"p{i}" for i in range(12))
    assert quality_rules.measure(plain.encode())[-1]
    assert quality_rules.measure(f"{plain} {phrase} and {phrase}".encode())[-1]
    assert not quality_rules.measure(f"{plain} {f'{phrase} ' * 8}".encode())[-1]
    assert not quality_rules.measure(re.sub(" ", "*** ", plain).encode())[-1]


def test_keep_good_keeps_columns(spark, odd_docs):
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns


def test_factorisation_matches_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality_classifier.FactorisationMachine(
        rng.normal(size=quality_classifier.FEATURES), rng.normal(size=(quality_classifier.FEATURES, 3)))
    index, values = quality_classifier.features(b"some words of some text", 23)
    total = sum(model.linear[i] * v for i, v in zip(index, values))
    total += sum(model.factors[index[a]] @ model.factors[index[b]] * values[a] * values[b]
                 for a in range(len(index)) for b in range(a))
    assert model.scores(index, values, np.array([0]))[0] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)


def test_classifier_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_classifier.score_documents(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_classifier_on_odd_rows(odd_docs):
    model = quality_classifier.train_quality(odd_docs.withColumn("quality", F.col("doc_id") % 2))
    scores = [r.score for r in quality_classifier.score_quality(odd_docs, model, length_col="n_chars").collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    untrained = quality_classifier.train_quality(odd_docs.withColumn("quality", F.lit(None)))
    assert {r.score for r in quality_classifier.score_quality(odd_docs, untrained).collect()} == {0.5}


def brute_budgets(tokens, weights, total, epochs):
    """Share a budget by repeatedly fixing children that are full."""
    def room(node):
        return epochs * sum(t for leaf, t in tokens.items() if leaf[:len(node)] == node)

    def share(node, budget):
        if node in tokens:
            return {node: budget}
        open_ = {leaf[:len(node) + 1] for leaf in tokens if leaf[:len(node)] == node}
        out = {}
        while open_:
            each = budget / sum(weights.get(c, 1.0) for c in open_)
            full = {c for c in open_ if room(c) <= each * weights.get(c, 1.0) + 1e-9}
            for c in full or open_:
                given = room(c) if full else each * weights.get(c, 1.0)
                out |= share(c, given)
                budget -= given if full else 0
            open_ = open_ - full if full else set()
        return out

    return share((), min(total, room(())))


@pytest.mark.parametrize("size", [0.3, 1.0, 1.7, 5.0])
def test_mixing(spark, tmp_path, size):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice("aab"), rng.choice("xyz"), i) for i in range(1500)]
    rows += [(9000 + i, "w", "c", None, i) for i in range(20)]
    docs = written(spark, tmp_path, rows, "doc_id long, text string, a string, b string, epoch long")
    weights = {("a",): 1.0, ("b",): 2.0, ("c",): 1.0, ("a", "x"): 3.0}
    tokens = Counter()
    for _, text, a, b, _ in rows:
        tokens[a, b or ""] += text.count("w")
    mixed = mixing.mix_sources(docs, {"top": F.col("a"), "next": F.col("b")}, weights, size=size, max_epochs=2.0)
    assert mixed.columns == docs.columns
    taken, copies = Counter(), Counter()
    for r in mixed.collect():
        taken[r.a, r.b or ""] += r.text.count("w")
        copies[r.doc_id] += 1
    expected = brute_budgets(dict(tokens), weights, size * sum(tokens.values()), 2)
    for leaf, budget in expected.items():
        assert budget - 10 < taken[leaf] <= budget + 1e-6, leaf
    assert max(copies.values()) <= 2


def test_mixing_keeps_sources_without_words(spark, tmp_path):
    rows = [(1, "w w", "a"), (2, "w w", "a"), (3, " ", "b"), (4, None, "b"), (5, "", "c"), (6, "w", "unused"), (7, "", "unused")]
    docs = written(spark, tmp_path, rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {("unused",): 0.0}, size=0.8)
    assert sorted(r.doc_id for r in mixed.collect()) == [1, 2, 3, 4, 5]


def test_mixing_leaves_unwanted_documents_no_budget(spark, tmp_path):
    """Domain a has 900 words of weight 0, so b gives what a cannot."""
    rows = [(i, "w " * 10, a, b) for i, (a, b) in enumerate([("a", "x")] * 5 + [("a", "y")] * 90 + [("b", "x")] * 200)]
    docs = written(spark, tmp_path, rows, "doc_id long, text string, a string, b string")
    mixed = mixing.mix_sources(docs, {"top": F.col("a"), "next": F.col("b")}, {("a", "y"): 0.0}, size=0.2, max_epochs=1.0).collect()
    assert Counter((r.a, r.b) for r in mixed) == {("a", "x"): 5, ("b", "x"): 54}


def test_copies_are_not_packed_side_by_side(spark, tmp_path):
    docs = written(spark, tmp_path, [(i, f"text {i}", "src1", "en") for i in range(400)], "doc_id long, text string, source string, lang string")
    mixed = mixing.mix_corpus(docs, epoch_col=None)
    mixed.write.parquet(str(tmp_path / "mixed"))
    placed = packing.pack_corpus(spark.read.parquet(str(tmp_path / "mixed"))).collect()
    order = [r.doc_id for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert len(order) >= 499 and sum(a == b for a, b in zip(order, order[1:])) == 0


def test_mixing_odd_rows(odd_docs):
    mixed = mixing.mix_corpus(odd_docs, epoch_col=None)
    assert mixed.columns == odd_docs.columns
    assert mixing.mix_corpus(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("hot", [False, True])
def test_sharding(spark, hot):
    """With ``hot``, one key holds half of the rows."""
    rng = random.Random(7)
    rows = [(5 if hot and i % 2 else rng.choice([i, -i, i << 40]), rng.randint(1, 50), i, "x") for i in range(4000)]
    rows += [(None, 3, -1, None), (1, None, -2, None)]
    docs = spark.createDataFrame(rows, "key long, bytes long, n long, slot string")
    found = sharding.shard_by_size(docs, "key", "bytes", shards=4, parts_per_shard=3).collect()
    assert sorted(r.n for r in found) == sorted(r[2] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.bytes or 0
        slots[r.shard].append((r.slot, r.key if r.key is not None else -2 ** 63))
    share = sum(sizes.values()) / 4
    assert all(abs(s - share) <= 60 for s in sizes.values()) and len(sizes) == 4
    order = [key for shard in sorted(slots) for _, key in sorted(slots[shard])]
    assert order == sorted(order)
    assert all([s for s, _ in sorted(x)] == list(range(len(x))) for x in slots.values())


def test_sharding_small_tables(spark):
    docs = spark.createDataFrame([(7, 9)] * 3, "key long, bytes long")
    assert sharding.shard_by_size(docs, "key", "bytes").count() == 3
    assert sharding.shard_by_size(docs.limit(0), "key", "bytes").count() == 0


def test_parts_follow_the_size_of_shards():
    assert [sharding._parts_for(size, 8) for size in (0, 1, 1 << 30, 12 << 40)] == [1, 1, 4, 32]
    assert sharding._parts_for(1 << 40, 5000) == 1


def test_packing_round_trip(odd_docs):
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = packing.pack(odd_docs, vocabulary, length=64).collect()
    windows = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        windows[p.sequence_id].append((p.offset, p.length))
    for n in range(len(windows)):
        at = 0
        for offset, length in sorted(windows[n]):
            assert offset == at
            at += length
        assert at == 64 or n == len(windows) - 1
    whole = defaultdict(lambda: defaultdict(list))
    for p in pieces:
        whole[p.id][p.start].append(np.frombuffer(p.ids, "<u4").tolist())
    for r in odd_docs.filter("doc_id is not null and doc_id <> 3").collect():
        ids = [i for start in sorted(whole[r.doc_id]) for part in whole[r.doc_id][start] for i in part]
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]


def test_word_tokens_equal_text_tokens():
    vocabulary = packing.read_vocabulary()
    tokenizer, words = Tokenizer.from_str(vocabulary), packing.WordTokenizer(vocabulary)
    rng = random.Random(8)
    parts = ["The", " ", "don't", "́", "e", "É", "Σ", "İ", "\x1c", " ", "\n", "12", "<|endoftext|>", "!?", "中", "\U0001f600", "'s", "\t"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_symbols_make_no_new_words():
    """A word is looked up once, whatever symbols follow it and in whichever task."""
    vocabulary = packing.read_vocabulary()
    words, text = packing.word_tokenizer(vocabulary), "tree café tree%%% café!! tree.*** café_ x×. tree's"
    assert words is packing.word_tokenizer(vocabulary)
    expected = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == expected
    assert {w.decode() for w in words.known} >= {"tree", "café", "%%%", "!!", ".***", "_"}
    assert not {"tree%%%", "café!!", "tree.***", "café_"} & {w.decode() for w in words.known}


def test_joined_words_are_looked_up_apart():
    """Symbols and digits on any side of a word make no new word of it."""
    vocabulary = packing.read_vocabulary()
    tokenizer, words = Tokenizer.from_str(vocabulary), packing.WordTokenizer(vocabulary)
    texts = ["(tree) tree/tree", "", " tree2024tree café7 ÷7", "don't <|endoftext|>tree", "tree=\u0338 \u0301.tree"]
    for text, ids in zip(texts, words.encode_all([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert {w.decode() for w in words.known} - {""} == {
        "tree", "(", ")", "/", *"2047", "café", "÷7", "don't", "<|endoftext|>tree", "=\u0338", "\u0301."}


# Made-up archive records.
PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>One <b>two</b></p>"
        "<script>x()</script><a href='/next'>three</a><br>café 1 < 2</body></html>")


def test_archive_records(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b\r\n\r\n" + PAGE.encode("latin-1")
    rows = [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "sha1:X", "sha1:Y", http, 1), (None,) * 7]
    records = warc.derive_records(spark.createDataFrame(rows, f"{warc.RESPONSE}, type int"))
    meta, text = sorted(records.filter("refers_to is not null").collect(), key=lambda r: r.type == "conversion")
    assert text.block == "One two\nthree\ncafé 1 < 2"
    assert text.refers_to == meta.refers_to == "<urn:uuid:1>" and text.record_id != meta.record_id
    assert '"title": "A & B"' in meta.block and '["X-A", "b"]' in meta.block and '"/next"' in meta.block and "sha1:Y" in meta.block
    assert text.content_length == len(text.block.encode()) and text.block_digest == warc.digest(text.block.encode())
    assert records.count() == 4
    path = tmp_path / "derived"
    warc.write_records(records, str(path))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("*.gz"))
    found = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        found.append(rest[:size].decode())
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert sorted(found) == sorted(r.block for r in records.collect())


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<p ", "<title>", "<a ", "<a href", "<", "<head><style>", "</title"])
def test_open_tags_take_no_longer(piece):
    for page in (piece * (5_000_000 // len(piece)), piece * (1_000_000 // len(piece)) + ">"):
        start = time.process_time()
        warc.plain_text(page), warc.page_title(page), warc.page_links(page)
        assert time.process_time() - start < 5


def test_unseen_parts_of_pages():
    page = "a<!-- x --><SCRIPT>if (1<2) x</script >b<style>never closed <b>c</b><!-- y --> <head>gone</head><p title='>'>d"
    assert warc.plain_text(page) == "a bnever closed c\n'>d"
    assert warc.page_title("<head><title lang=en>A &amp;\n B</title><title>C</title>") == "A & B"
    assert warc.page_links("<a class=x HREF = '/a?b&amp;c'><a name=y><a href=z>") == ["/a?b&c", "z"]


def test_archived_responses(spark, tmp_path):
    """Compressed and chunked bodies, an image, and a request, read from archive files."""
    text = "<p>café " + "word " * 50
    packed = gzip.compress(text.encode())
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(p), p) for p in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    bodies = {"plain": (b"", text.encode()), "packed": (b"Content-Encoding: gzip\r\n", packed),
              "deflated": (b"Content-Encoding: deflate\r\n", zlib.compress(text.encode())[2:-4]),
              "chunked": (b"Transfer-Encoding: chunked\r\ncontent-encoding: gzip\r\n", chunked),
              "image": (b"Content-Type: image/png\r\n", bytes(range(256)))}
    records = []
    for kind, block in [("request", b"GET / HTTP/1.1\r\n\r\n"), *[("response", b"HTTP/1.1 200 OK\r\n%s\r\n%s" % b) for b in bodies.values()]]:
        name = "request" if kind == "request" else list(bodies)[len(records) - 1]
        records.append(f"WARC/1.{len(records) % 2}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                       + block + b"\r\n\r\n")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:4])))
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(records[4:]))
    read = warc.read_responses(spark, str(tmp_path / "in"))
    assert {r.record_id: bytes(r.http).partition(b"\r\n\r\n")[2] for r in read.collect()} == {f"<urn:{k}>": b for k, (_, b) in bodies.items()}
    derived = warc.derive_records(read).collect()
    assert Counter(r.type for r in derived) == {"metadata": 5, "conversion": 4}
    assert {r.block for r in derived if r.type == "conversion"} == {warc.plain_text(text)}


def test_pipeline_on_odd_rows(spark, odd_docs, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(120)) for _ in range(20)]
    good = [(100 + i, t, "src1", "en", len(t), "x") for i, t in enumerate(texts + texts[:5] + [texts[6] + " more"])]
    docs = odd_docs.unionByName(spark.createDataFrame(good, odd_docs.schema))
    docs.write.parquet(str(tmp_path / "in" / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "in")).collect()
    assert {p.doc_id for p in pieces} <= set(range(100, 120)) and len({p.doc_id for p in pieces}) > 15
