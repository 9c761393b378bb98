"""Operators on document tables against plain-Python versions, with odd rows included.

Personal data, credentials and damaged texts here are made up for the tests.
"""

import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from patentlake.llm import (
    byte_tokens,
    decontamination,
    host_reputation,
    jobs,
    near_duplicates,
    personal_data,
    quality_rules,
    shuffled_shards,
    token_files,
)

WORDS = "river stone sand old new over under runs falls and the a of water light".split()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(3, 200))) for _ in range(60)]
    texts += [None, "", " \n ", "a", "a a a a", "x y z x y z", "Line one\nLine one\n\nLine one", "é漢😀́ #*|", texts[0], texts[0]]
    rows = [(k if k % 9 else k // 2, text, "extra", k) for k, text in enumerate(texts)] + [(None, "no id", "extra", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot string, n_words int")


def test_rule_measures(documents):
    for r in quality_rules.ledger(documents).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines))
        )
        assert (r.failures & 1 == 1) == (len(words) < 50)


def test_ablation_counts_rows_that_only_one_rule_fails(documents):
    ledger = quality_rules.ledger(documents)
    found = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(ledger, "base").collect()}
    bits = [r.failures & quality_rules.mask("base") for r in ledger.collect()]
    assert found["few_words"] == (sum(b & 1 for b in bits), bits.count(1))


def test_shards_hold_every_row_once_and_differ_by_one(documents):
    rows = shuffled_shards.shuffle_into_shards(documents, shards=8, block_rows=3).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert shuffled_shards.shuffle_into_shards(documents.limit(0)).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(0)
    draws = np.array([shuffled_shards.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(draws.mean() - 6) < 0.05 and abs(draws.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.1
    matrix = shuffled_shards.communication_matrix([5, 0, 17, 9], 4, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 9] and matrix.sum(axis=0).tolist() == [8, 8, 8, 7]


def test_token_files_give_back_every_document(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(documents, "file://" + tempfile.mkdtemp(), path, end_id=2)
    found = token_files.read_token_files(manifest, 49_408).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(
        (r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in documents.collect()
    )
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert sorted(r.start for r in found)[0] == 0


def test_a_damaged_frame_is_noticed_and_others_can_be_read():
    sink = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(sink, 100)
    size = token_files.FRAME_TOKENS
    writer.write(pa.array([7, None]), np.arange(2 * size, dtype=np.int32) % 100, np.array([size, size]))
    writer._out = _Kept(sink)
    writer.close()
    data = bytearray(sink.getvalue())
    good = token_files.TokenFile(pa.BufferReader(bytes(data)), 100)
    assert good.document(1).tolist() == [k % 100 for k in range(size, 2 * size)]
    data[20] ^= 255
    damaged = token_files.TokenFile(pa.BufferReader(bytes(data)), 100)
    assert len(damaged.document(1)) == size
    with pytest.raises(Exception, match="(?i)damaged|decompress|corrupt"):
        damaged.document(0)


class _Kept:
    """A stream that stays open, so that the test can read what was written."""

    def __init__(self, stream):
        self.write, self.close = stream.write, lambda: None


def test_byte_tokens_round_trip(spark, documents):
    vocabulary = byte_tokens.ByteVocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = documents.withColumn("ids", vocabulary.encode("text")).withColumn("back", vocabulary.decode("ids"))
    for r in documents.select("text", vocabulary.encode_and_decode("text").alias("both")).collect():
        assert (r.both.ids, r.both.text) == (tokenizer.encode(r.text or "", add_special_tokens=False).ids, r.text or "")
    for r in rows.withColumn("starts", vocabulary.starts("ids")).collect():
        encoded = tokenizer.encode(r.text or "", add_special_tokens=False)
        assert (r.ids, r.back) == (encoded.ids, r.text or "")
        assert r.starts == [a for a, _ in tokenizer_offsets(r.text or "", r.ids, tokenizer)]
    cut = spark.createDataFrame([([first],) for first in tokenizer.encode("漢").ids[:1]], "ids array<int>")
    assert "�" in cut.select(vocabulary.decode("ids").alias("t")).first().t


def tokenizer_offsets(text, ids, tokenizer):
    """Character in which each token's first byte lies, counted byte by byte."""
    owner = [k for k, c in enumerate(text) for _ in c.encode()]
    shown, at, found = {c: b for b, c in byte_tokens.BYTE_CHARACTERS.items()}, 0, []
    for i in ids:
        size = len([shown[c] for c in tokenizer.id_to_token(i)])
        found.append((owner[at], size))
        at += size
    return found


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    base = [[rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(90)] for _ in range(6)]
    texts = [None, "", "two words", "Two Words", "one"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randrange(5)):
                changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(9))
            texts.append(" ".join(changed))
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kept string")

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets, label = [runs(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
    assert {r.doc_id for r in found if r.kept} == set(label)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_pipeline_drops_copies_that_share_four_fifths_of_five_word_runs(spark):
    base = [[f"w{k}x{j}" for j in range(400)] for k in range(2)]
    longer = base[0] + [f"more{j}" for j in range(80)]  # 0.83 alike
    scattered = [f"new{j}" if j % 40 == 20 else word for j, word in enumerate(base[1])]  # 0.78; 0.86 on three words
    texts = [" ".join(words) for words in (base[0], longer, base[1], scattered)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_changed_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    items = [" ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(40)) for _ in range(30)]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    texts = []
    for k in range(120):
        words = items[k % 30].split()
        for _ in range(k // 30 * 2):
            words[rng.randrange(40)] = "changed"
        filler = " ".join(rng.choice(WORDS) for _ in range(50))
        texts.append(f"{filler} {' '.join(words).upper()}! {filler}")
    rows = [(k, t) for k, t in enumerate(texts)] + [(200, None), (201, ""), (202, " ".join(WORDS * 30))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [p.item_id for p in r.p] for r in df.select("doc_id", decontamination.passages_in("text", benchmark, 17).alias("p")).collect()}
    assert all(found[k] == [k] for k in range(30))
    assert np.mean([found[k] == [k % 30] for k in range(120)]) >= 0.9
    assert found[200] == found[201] == found[202] == []


@pytest.mark.parametrize("size", [5, 7, 8, 12, 20, 40, 100])
def test_passages_are_found_with_the_most_edits_allowed(size):
    rng = random.Random(size)
    words = [f"w{k}" for k in range(4000)]
    items = [rng.choices(words, k=size) for _ in range(200)]
    texts = []
    for item in items:
        copy = list(item)
        for place in rng.sample(range(size), size // 5):
            copy[place] = rng.choice(words)
        texts.append(" ".join([*rng.choices(words, k=30), *copy, *rng.choices(words, k=30)]))
    index = decontamination.Passages(list(range(200)), pa.array([" ".join(item) for item in items]))
    found = index.find(pa.array(texts)).to_pylist()
    assert np.mean([any(p["item_id"] == k for p in row) for k, row in enumerate(found)]) >= 0.9
    # What is found is as close as all windows of the text show, by plain edit distance.
    for k, row in enumerate(found[:5]):
        for p in row:
            text = texts[k].split()
            cost = [0] * (len(text) + 1)
            for i, word in enumerate(items[p["item_id"]], 1):
                above, cost[0] = cost[0], i
                for j, other in enumerate(text, 1):
                    above, cost[j] = cost[j], min(above + (word != other), cost[j] + 1, cost[j - 1] + 1)
            assert min(cost) == p["edits"] <= size / 5


def test_short_benchmark_passages_reject_documents_as_exact_words_only(spark, tmp_path):
    items = ["Who wrote the old river song?", "river song", "River, song!", "", "stone"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["So: who wrote the OLD river song", "who wrote the new river song", "the river", "song river", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    found = docs.select("doc_id", decontamination.passages_in("text", benchmark).alias("p")).collect()
    assert {r.doc_id: sorted((p.item_id, p.word, p.edits, p.words) for p in r.p) for r in found} == {
        0: [(0, 1, 0, 6), (1, 5, 0, 2), (2, 5, 0, 2)], 1: [(0, 0, 1, 6), (1, 4, 0, 2), (2, 4, 0, 2)], 2: [], 3: [], 4: [],
    }
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3, 4]


def test_personal_data_spans_and_redaction(spark):
    texts = [
        "Write to ann.b@mail.example.com or c@d.e, call +1 (017) 555-7713 now.",
        "Hosts 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111 but not 4111 1111 1111 1112.",
        'é漢 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', None, "", "1" * 50_000, "a@b.c" * 500,
    ]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = personal_data.find_personal_data(df).withColumn("clean", F.col("text"))
    found = personal_data.redacted(found, "clean")
    rows = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, rows[0].text[s.start:s.end]) for s in rows[0].spans] == [
        ("email", "ann.b@mail.example.com"), ("email", "c@d.e"), ("phone", "+1 (017) 555-7713"),
    ]
    assert rows[0].clean == "Write to <email> or <email>, call <phone> now."
    assert rows[1].clean == "Hosts <ip> and 300.1.1.1, card <card> but not 4111 1111 1111 1112."
    assert rows[3].spans == rows[4].spans == rows[5].spans == [] and rows[3].clean is None
    expected = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[6])]
    assert [(s.start, s.end) for s in rows[6].spans if s.kind == "email"] == expected


def test_personal_data_of_random_texts_equals_plain_patterns(spark):
    """Characters are drawn so that made-up addresses and numbers touch, overlap and fail their tests."""
    rng = random.Random(9)
    parts = ["a@b.c", "x.y@z-1.org", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "+1 (017) 555-7713", "+", "-", " ",
             "é漢😀", "\n", "7", "key=", "(201) 555-0101", "0a1b2c3d4e5f6a7b8c9d0e1f2a", "." * 3, "word " * 9, "z" * 1030]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)] + [None, "", "a@b.c", "x" * 1024 + "+1 (017) 555-7713"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(df).withColumn("clean", F.col("text"))
    for r in personal_data.redacted(found, "clean").collect():
        text = r.text or ""
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [
            ("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))
        ]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 16 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0:
                expected.append(("card", *m.span()))
        expected += [
            ("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15
        ]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.base] == expected
        clean, at = "", 0
        for s in sorted(r.spans, key=lambda s: (s.start, -s.end)):
            clean += text[at:s.start] + f"<{s.kind}>" if s.start >= at else ""
            at = max(at, s.end)
        assert (r.clean or "") == clean + text[at:]


def test_time_for_personal_data_grows_with_the_text(spark):
    def seconds(addresses: int) -> float:
        df = spark.createDataFrame([(" or ".join(f"10.0.{k % 256}.{k % 199}" for k in range(addresses)),)], "text string")
        begin = time.monotonic()
        found = personal_data.redacted(personal_data.find_personal_data(df)).select(F.size("spans").alias("n"), "text").first()
        assert found.n == addresses and found.text == " or ".join(["<ip>"] * addresses)
        return time.monotonic() - begin

    seconds(10)
    assert seconds(32_000) < 4 * seconds(8_000) + 5


def test_outcomes_read_the_visible_text_of_pages(spark):
    text = " ".join(f"{word}{k}" for k in range(5) for word in WORDS)
    pages = [f"<p class='x'>{text}</p>", f"<script>{text}</script><p>few words</p>", f"<nav>{text}</NAV> few", "<script " * 40_000, "<" * 40_000, None]
    df = spark.createDataFrame([(f"http://h{k}/", html) for k, html in enumerate(pages)], "url string, html string")
    begin = time.monotonic()
    found = {r.host: r.good for r in jobs.page_outcomes(df).collect()}
    assert found == {"h0": 1, "h1": 0, "h2": 0, "h3": 0, "h4": 0, "h5": 0}
    assert time.monotonic() - begin < 60


def test_url_rules_come_before_reputation(spark):
    outcomes = spark.createDataFrame(
        [("bad.shop.com", 0)] * 40 + [("good.site.com", 1)] * 40 + [("new.site.com", 0), (None, 1)], "host string, good int"
    )
    urls = ["http://BAD.shop.com/x?y", "https://good.site.com", "http://new.site.com/#a", "http://a.net/en/1", None, "no url",
            "http://bad.shop.com/fine/1"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, host string")
    rules = {"net/": "block", "shop.com/fine/": "allow"}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.filter_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("bad.shop.com", "/x", None, "block"), 1: ("good.site.com", "", None, "allow"),
        2: ("new.site.com", "/", None, "allow"), 3: ("a.net", "/en/1", "net/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.shop.com", "/fine/1", "shop.com/fine/", "allow"),
    }


def test_hosts_without_outcomes_take_the_closest_estimate(spark):
    shares = {"a.bad.com": 0, "b.bad.com": 0, "a.fine.com": 1, "b.fine.com": 1, "a.worse.biz": 0, "b.worst.biz": 0}
    outcomes = spark.createDataFrame([(h, good) for h, good in shares.items() for _ in range(40)], "host string, good int")
    hosts = {"new.bad.com": "block", "new.fine.com": "allow", "new.biz": "block", "new.com": "allow", "new.org": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    found = host_reputation.filter_urls(pages, outcomes, {}).collect()
    assert {r.host: r.verdict for r in found} == hosts


def test_digest_of_ids(spark):
    df = spark.createDataFrame([([1, 2],), ([],)], "ids array<int>")
    found = [r.c for r in df.select(token_files.ids_checksum(F.col("ids")).alias("c")).collect()]
    assert found == [zlib.crc32(np.array([1, 2], "<u4").tobytes()), 0]
