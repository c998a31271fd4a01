"""The text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ticketlens.llm import (bpe, components, language_id, line_labels, main_text, mixing, order_minhash, shared_files,
                            simhash, subwords, token_files, toxicity, warc)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, part int"
ODD_TEXTS = [None, "", " \t\n", "one", "a b", "same words here again", "same words here again", "Ünï çödé 字 👍 <|endoftext|>x",
             "word " * 3000, "x" * 20000, "İstanbul ΑΣ ﬁ 12 ² 's"]


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, t, lang, source, len(t or ""), "extra", 1) for i, t, lang, source in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}") for i, t in enumerate(ODD_TEXTS)]
    return frame(spark, rows + rows[5:6])


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(200, n) for n in range(201, 260)]
    top = {}

    def find(n):
        while top.setdefault(n, n) != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    touched = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: find(n) for n in touched}
    assert len(got) == len(touched)


def test_fingerprint_counts_bits():
    text = "The cat sat. the CAT sat on"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64(" ".join(tokens[i:i + 3]), seed=42).intdigest() for i in range(len(tokens) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("sample", [20, 1 << 16])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, sample):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 20)
    monkeypatch.setattr(simhash, "SAMPLE_PER_SHARD", 16)
    monkeypatch.setattr(simhash, "SAMPLE_POINTS", sample)
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63, 400)
    flip = lambda x: x ^ (np.int64(1) << rng.integers(0, 63, len(x)))
    points = np.concatenate([base, flip(base[:90]), flip(flip(base[:50])), flip(flip(flip(base[:30]))), base[:5]])
    ids = rng.permutation(len(points)) * 2
    near = np.bitwise_count((points[:, None] ^ points[None, :]).view(np.uint64)) <= 2
    label = ids.copy()
    while True:
        after = np.where(near, label[None, :], 1 << 40).min(1)
        if (after == label).all():
            break
        label = after
    got = simhash.near_duplicate_groups(spark.createDataFrame(
        list(zip(ids.tolist(), points.tolist())), "doc_id long, point long")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(zip(ids.tolist(), label.tolist()))


def test_encoder_matches_the_library(odd):
    encoder, library = bpe.load_encoder(bpe.tokenizer_path()), Tokenizer.from_file(bpe.tokenizer_path())
    rng = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choice("abcdeéthing'<>/w1 .,!ÀßΣσς字\t\n ") for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += ["".join(rng.choice(encoder.tokens).replace("</w>", "") for _ in range(3)) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xA0, 0x3000), rng.randrange(0xA000, 0xD7FF), rng.randrange(0x10000, 0x1F000)]))
                      for _ in range(6)) for _ in range(3000)] + ["\u1c89 \ua7cb x\u1c89\ua7cby"]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    rows = {r.doc_id: r.ids for r in bpe.encode_documents(odd).collect()}
    assert rows[0] == rows[1] == rows[2] == [] and rows[5] == rows[6]


def test_token_shards_round_trip(spark, odd):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    folder = shared_files.new_folder(spark, "test-tokens")
    manifest = token_files.write_tokens(odd, folder, shard_ids=3000)
    got = token_files.read_tokens(manifest, folder).orderBy("start").collect()
    start = 0
    for row, (i, text) in zip(got, sorted([*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5])], key=lambda r: r[0]), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert manifest.count() > 1


def test_words_encoded_in_parts_match_the_library():
    # Made-up words: case, trailing punctuation, contractions, special tokens, other scripts.
    texts = ["Word, word. WORD!! word's don't' x<|endoftext|> ab<|startoftext|>, 12. 3,4! \u0130x, \u00e9t\u00e9. e\u0301, ...", ",", ""]
    encoder = token_files.WordIds(bpe.tokenizer_path())
    assert encoder.letters > set("abcXYZ\u00e9\u00dc") and "\u0130" not in encoder.letters
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts, 2)):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_compression_is_lossless_and_random_access_works(tmp_path):
    rng = np.random.default_rng(1)
    texts = [np.tile(rng.integers(0, 30, 50), 20).astype(np.uint32), np.full(999, 7, np.uint32), np.array([2], np.uint32)]
    path = tmp_path / "shard"
    with open(path, "wb") as out:
        token_files.write_shard(out, [1, None, 3], texts, 49408)
    assert path.stat().st_size < 2000  # 8000 bytes of ids
    for i, ids in enumerate(texts):
        with open(path, "rb") as stream:
            assert token_files.read_document(stream, i).tolist() == ids.tolist()


def test_archives_hold_every_page(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 5000, "<p>b\r\n\r\n</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(9 - i, f"http://x/{i}\r\n y" if i else None, h, 0) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, file int")
    folder = shared_files.new_folder(spark, "test-warc")
    manifest = warc.write_warc(pages, folder, file_bytes=300)
    got = {r.page_id: r for r in warc.read_warc(manifest, folder).collect()}
    assert len(got) == len(html) and manifest.count() > 1
    first = {}
    for page_id, payload in sorted((9 - i, h or "") for i, h in enumerate(html)):
        home = first.setdefault(payload, page_id)
        data, row = payload.encode(), got[page_id]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if home == page_id else ("revisit", home))
    none = warc.write_warc(pages.limit(0), folder)
    assert warc.read_warc(none, folder).count() == 0


def test_archives_hold_every_payload_of_repeated_and_missing_ids(spark):
    rows = [(3, "shared"), (7, "shared"), (7, "own"), (None, "shared"), (None, "x"), (None, "y"), (8, "own")]
    folder = shared_files.new_folder(spark, "test-warc")
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    got = warc.read_warc(warc.write_warc(pages, folder), folder).collect()
    digest = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): h for _, h in rows}
    assert {(r.page_id, digest[r.payload_digest], r.refers_to) for r in got} == {
        (3, "shared", None), (7, "shared", 3), (7, "own", None), (None, "shared", 3), (None, "x", None),
        (None, "y", None), (8, "own", 7)}
    assert len(got) == len(rows)


def test_archives_are_the_same_however_rows_are_dealt(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, rng.randrange(2 ** 60), i]), f"http://x/{i % 40}", "p" * rng.randrange(900) if i % 5 else "same") for i in range(400)]
    found = []
    for partitions in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rng.shuffle(rows)
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
        folder = shared_files.new_folder(spark, "test-warc")
        manifest = warc.write_warc(pages, folder, file_bytes=9000, range_bytes=100_000)
        system, path = shared_files.open_system(folder)
        found.append({r.file: hashlib.md5(system.open_input_stream(f"{path}/{r.file}", compression=None).read()).hexdigest()
                      for r in manifest.collect()})
        assert warc.read_warc(manifest, folder).count() == len(rows)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1] and len(found[0]) > 8 and len({name[:12] for name in found[0]}) > 3


def test_minimum_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randrange(1, 8)
        values = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            own = sum(abs(v) for v, keep in zip(values, labels) if keep != (v >= 0))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(main_text.minimum_cut(values, edges)) == pytest.approx(best)


def test_main_text_leaves_boilerplate_out():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>"
            "<div class='cookie-notice'>We use cookies.</div><nav><ul><li><a href=/a>A</a></ul></nav><article><h1>Fish &amp; x"
            "</h1><script>var t='</p>';</script><p>One\n  two<br>three.<aside>Ad</aside><p>Short</p></article>"
            "<section id=comments><p>A comment by a reader, quite long.</p></section><form>Name<input></form>"
            "<footer>&copy; all</footer>")
    assert main_text.main_text(page) == "Fish & x\nOne two three.\nShort"
    assert [main_text.main_text(p) for p in (None, "", "<", "<p", "<!-- x")][:2] == ["", ""]


def test_layout_names_do_not_hide_an_article():
    story = "The river rose for three days before anyone in the village thought of moving the boats to higher ground."
    for names in ("class='post no-sidebar'", "id='content' class='has-sidebar'", "class='post tag-social'",
                  "class=pageWithSidebar"):
        page = f"<body><div {names}><p>{story}<p>{story}</div><div class='sidebar'><p>{story}</div>"
        assert main_text.main_text(page) == f"{story}\n{story}", names
    nested = f"<article><p>{story}<div class='post-comments'><article class=comment><p class=text>{story}</article></div></article>"
    assert main_text.main_text(nested) == story


def test_names_of_plain_blocks_and_items_count():
    story = "The river rose for three days before anyone in the village thought of moving the boats to higher ground."
    other = "I was there that week and I can tell you that nobody moved a single boat before the weekend."
    for extra in (f"<ol class='commentlist'><li class='comment'><p>{other}</ol>", f"<ul><li class=comment><p>{other}</p></ul>",
                  f"<p class='advert'>{other}</p>", f"<p class='cookie-notice'>{other}</p>", f"<h3 id=newsletterBox>{other}</h3>",
                  f"<table><tr><td class=sidebar><p>{other}</table>", f"<div class=leftsidebar>{other}</div>"):
        assert main_text.main_text(f"<article><p>{story}</p>{extra}<p>{story}</p></article>") == f"{story}\n{story}", extra
    items = f"<article><ul><li class=advert>{other}<li>{story}<li class=commentary>{story}</ul></article>"
    assert main_text.main_text(items) == f"{story}\n{story}"


@pytest.mark.parametrize("page", [
    "<article><div data-id='menu'>{0}{1}</div></article>",
    "<body><form id='aspnetForm'><div class='menu'>Home</div><div id='content'>{0}{1}</div></form>",
    "<div class='article-body'><div class='legal-analysis'>{0}{1}</div></div>",
    "<article>{0}<div class='share-price'>{1}</div></article>",
    "<article>{0}<section id='social-history'>{1}</section></article>",
    "<article>{0}{1}</article><article class='comment'>{2}</article>",
    "<article>{0}<div class='share-buttons'><p>Share this.</div>{1}</article>",
])
def test_one_word_of_a_name_does_not_decide(page):
    story = [f"The river rose for {n} days before anyone in the village thought of moving the boats uphill." for n in ("two", "three", "ten")]
    assert main_text.main_text(page.format(*(f"<p>{s}</p>" for s in story))) == "\n".join(story[:2])


def test_headlines_in_headers_and_adverts_in_lines():
    story = "<p>The river rose for three days before anyone in the village thought of moving the boats.</p>"
    for page in (f"<article><header class='entry-header'><h1>High water</h1></header>{story}</article>",
                 f"<main><div class='page-header'><h1>High water</h1></div>{story}</main>"):
        assert main_text.main_text(page).startswith("High water\nThe river")
    line = "<p>The river rose <span class='ad'>Buy <span>boats</span> now!</span>for three days before anyone in the village moved.</p>"
    assert main_text.main_text(f"<article>{line}</article>") == "The river rose for three days before anyone in the village moved."


CLASHING = ["quality", "size", "_row", "row_key", "_id", "taken_id", "_times", "taken_times", "_time", "point", "key", "taken", "lang_pred", "toxic"]


def test_extra_columns_change_nothing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 250")
    wide = docs.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in CLASHING])
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    field = [line_labels.fit_line_field(d, labels).weights.tolist() for d in (docs, wide)]
    assert field[0] == field[1]
    for name, stage in corpus_pipeline.STAGES:
        found, plain = stage(spark, wide, small_dir), stage(spark, docs, small_dir)
        assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in plain.select("doc_id").collect()), name
        if name != "encoding":
            assert found.columns == wide.columns
            assert found.where(" or ".join(f"{c} <> '{c} of ' || doc_id" for c in CLASHING)).count() == 0, name


def test_numbers_are_no_letters():
    assert subwords.token_words("m²½①x3 Ünï".encode()) == ["m", "x", "ünï"]
    assert subwords.token_words("²".encode()) == []


def test_line_labels():
    field = line_labels.LineField()
    prose = "\n".join(f"Line {i} tells something new about topic{i} in plain{i} words." for i in range(9))
    assert line_labels.rate_document(prose, field)["kept"]
    junk = line_labels.rate_document("\n".join(f"BUY{i}!! NOW{i}$$$ CHEAP{i}### DEAL{i}&&&" for i in range(9)), field)
    assert not junk["base_failed"] and not junk["kept"] and junk["n_symbols"] == 81
    assert line_labels.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert line_labels.rate_document(None, field)["n_words"] == 0
    rows = np.random.default_rng(0).normal(size=(7, len(line_labels.MEASURES)))

    def total(labels):
        return (rows @ field.weights) @ np.array(labels) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))

    assert total(field.decode(rows)) == pytest.approx(max(map(total, itertools.product((0, 1), repeat=7))))


def test_long_lines_of_few_words_are_boilerplate():
    rng = random.Random(3)
    field = line_labels.LineField()
    for n in (150, 399, 400, 401, 5000):
        junk = " ".join(f"w{rng.randrange(20)}" for _ in range(n))
        found = line_labels.rate_document(junk, field)
        assert not found["base_failed"] and not found["kept"], n
        # Ordinary text repeats some of its words, however long it is.
        prose = " ".join(f"w{rng.randrange(rng.choice((40, 5000)))}" for _ in range(n))
        assert line_labels.rate_document(prose, field)["kept"], n


def plain_fingerprint(text):
    """Order MinHash in plain Python, with the hashes that Spark's functions give."""
    mask, slots = (1 << 64) - 1, 1 << order_minhash.SLOT_BITS
    of_long = lambda value, seed: xxhash.xxh64_intdigest((value & mask).to_bytes(8, "little"), seed)
    of_int = lambda value, seed: xxhash.xxh64_intdigest(value.to_bytes(4, "little"), seed)
    tokens, k = (text or "").split(), order_minhash.KMER_WORDS
    if not tokens:
        return ""
    kmers, met = [], {}
    for i in range(max(len(tokens) - k, 0) + 1):
        h = 42
        for word in tokens[i:i + k]:
            h = xxhash.xxh64_intdigest(word.encode(), h)
        n = met[h] = met.get(h, -1) + 1
        kmers.append(of_int(n, of_long(h, 42)))
    front = lambda g: g >> 64 - order_minhash.SLOT_BITS - order_minhash.HASH_BITS
    found = []
    for slot in range(slots):
        own = sorted((front(g), i) for i, g in enumerate(kmers) if g >> 64 - order_minhash.SLOT_BITS == slot)[:order_minhash.SELECTED]
        if len(own) < order_minhash.SELECTED:
            others = sorted((of_long(slot, of_long(g, 42)) >> 1, i) for i, g in enumerate(kmers) if g >> 64 - order_minhash.SLOT_BITS != slot)
            own += others[:order_minhash.SELECTED - len(own)]
        h = 42
        for i in sorted(i for _, i in own):
            h = of_long(kmers[i], h)
        found.append(f"{slot << 32 | h >> 32:010x}")
    return "".join(found)


def test_fingerprints_match_a_plain_version(spark, odd, empty):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefghijkl") * rng.randrange(1, 3) for _ in range(n)) for n in (1, 4, 5, 6, 7, 30, 300, 3000, 9000)]
    texts += ["a b c d e f " * 50, " Ünï\tçödé\n字 "]
    found = order_minhash.fingerprint_documents(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {(r.doc_id, r.fingerprint) for r in order_minhash.fingerprint_documents(odd).collect()} == {
        (i, plain_fingerprint(t)) for i, t in enumerate(ODD_TEXTS)}
    assert order_minhash.fingerprint_documents(empty).count() == 0


def test_order_minhash_notices_moved_passages(spark):
    words = [f"w{i}" for i in range(400)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(words[200:] + words[:200]), " ".join(words[:390]))], "a string, b string, c string")
    moved, cut = pair.select(*[order_minhash.likeness(order_minhash.sketch(F.col("a")), order_minhash.sketch(F.col(x)))
                               for x in "bc"]).first()
    assert moved < 0.75 < cut < 1  # order counts


def test_order_counts_in_short_texts(spark):
    rows = [(n, " ".join(w), " ".join(w[n // 2:] + w[:n // 2]))
            for n in (30, 50, 80) for i in range(30) for w in [[f"w{i}x{j}" for j in range(n)]]]
    alike = order_minhash.likeness(order_minhash.sketch(F.col("a")), order_minhash.sketch(F.col("b")))
    found = {r.n: r.alike for r in spark.createDataFrame(rows, "n int, a string, b string")
             .groupBy("n").agg(F.avg(alike).alias("alike")).collect()}
    for n, likeness in found.items():
        # Two k-mers drawn at random must both be unchanged and lie in the same half.
        kmers, half = n - 4, n // 2 - 4
        either = kmers + 4
        assert likeness == pytest.approx(2 * half * (half - 1) / (either * (either - 1)), abs=0.06), n


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(i, "w " * (1 + i % 50), None, f"s{i % 3}" if i % 7 else None) for i in range(900)]
    docs = frame(spark, rows)
    mix = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"),
        F.max(F.col("taken") / F.col("size")).alias("most")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in mix]
    weights, targets, left = [5, 2, 1, 5], [0.0] * 4, 1.5 * sum(sizes)
    open_sources = set(range(4))
    while left > 1e-6 and open_sources:
        share = left / sum(weights[i] for i in open_sources)
        for i in list(open_sources):
            targets[i] += share * weights[i]
            if targets[i] >= 2 * sizes[i]:
                targets[i] = 2.0 * sizes[i]
                open_sources.discard(i)
        left = 1.5 * sum(sizes) - sum(targets)
    for row, target in zip(mix, targets):
        assert row.target == pytest.approx(target) and abs(row.taken - target) <= 1 and row.most <= 2
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    times = {r.doc_id: -(-r.taken // r.size) for r in mixing.mix_sources(docs).collect() if r.taken}
    assert {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == times
    assert taken.join(docs, ["doc_id", "text", "n_chars"], "left_anti").count() == 0  # every text is whole
    excess = sum(times[i] * (1 + i % 50) for i in times) - sum(r.taken for r in mix)
    assert 0 <= excess < 50 * len(mix)
    assert mixing.mix_sources(odd).count() == len(ODD_TEXTS) + 1
    assert mixing.mix_sources(empty).count() == mixing.take_mix(empty).count() == 0


def test_classifiers_on_documents_they_have_not_seen(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = toxicity.toxicity_query(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in found) > 0.9 * len(found)
    languages = language_id.language_query(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in languages) > 0.97 * len(languages)


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words number {i}", "en", "s") for i in range(3000)]
    rare = [(5000 + i, f"zeldzame woorden nummer {i}", "nl", "s") for i in range(6)]
    drawn = language_id.draw_per_language(frame(spark, rows + rare), 200).groupBy("lang").count().collect()
    found = {r["lang"]: r["count"] for r in drawn}
    assert found["nl"] == 6 and 50 < found["en"] < 150
    assert language_id.fit_language_model(frame(spark, rows + rare), 200).model.classes == ["en", "nl"]


def test_classifiers_without_labels_or_letters(spark, odd, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = [r.score for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity_model(odd, none)).collect()]
    assert len(scores) == len(ODD_TEXTS) + 1 and max(scores) < 1e-6
    model = language_id.fit_language_model(empty)
    assert {r.lang_pred for r in language_id.predict_languages(odd, model).collect()} == {"und"}
    fitted = language_id.predict_languages(odd, language_id.fit_language_model(odd)).collect()
    assert {r.doc_id for r in fitted if r.lang_pred == "und"} == {0, 1, 2}


def test_pipeline_keeps_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(300)
    for name, stage in corpus_pipeline.STAGES[2:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns and after.count() > 250, name
    nameless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    repeated = simhash.keep_first_of_groups(docs.unionByName(docs).unionByName(nameless)).select("doc_id").collect()
    assert len(repeated) == len({r.doc_id for r in repeated}) > 250 and None not in {r.doc_id for r in repeated}


def test_every_group_of_near_duplicates_keeps_one_row(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "c"), (None, "c"), (None, "d"), (None, "d"), (None, "e"), (3, "f"), (3, "f")]
    kept = simhash.keep_first_of_groups(frame(spark, [(i, text(name), "en", "s") for i, name in rows])).collect()
    assert sorted(((r.doc_id, r.text[0]) for r in kept), key=lambda r: r[1]) == [
        (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")]
