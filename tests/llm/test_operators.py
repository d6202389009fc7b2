"""Corpus operators against brute force, round trips and held-out accuracy, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillwise.llm import components, language, leaks, mixing, near_copies, personal_data, repeats, token_counts, token_files, toxicity, vectors

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def words(seed, n, size=400):
    rng = random.Random(seed)
    return " ".join("w" + str(rng.randrange(size)) for _ in range(n))


def documents(spark, texts, **extra):
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, COLUMNS)
    return df.withColumns({name: F.lit(value) for name, value in extra.items()})


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and column names that operators use."""
    rows = [
        (None, "some text without an id", None, None, None),
        (1, None, "en", "a", 0),
        (2, "", "en", None, 0),
        (3, " \n\t ", None, "a", 4),
        (4, "a" * 30_000, "en", "a", 30_000),
        (5, words(1, 20_000), "en", "b", 90_000),
        (6, "123 456 !!", "en", "b", 10),
        (7, words(2, 40), "en", "b", 200),
        (7, words(2, 40), "en", "b", 200),
        (8, words(2, 40), "fr", "b", 200),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    return df.withColumns({c: F.lit(1) for c in ("key", "bucket", "block", "ids", "score", "label", "copies", "_x")})


def operators(spark):
    labels = spark.createDataFrame([(4, 1), (7, 0), (8, None), (None, 1)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, words(2, 40)), (None, "x"), (2, None), (3, "short one")], "item_id long, text string")
    return {
        "token counts": (10, lambda d: token_counts.count_tokens(d, tokenizer_file("byte_bpe_50k.json"))),
        "near copies": (10, near_copies.find_near_copies),
        "personal data": (10, personal_data.find_personal_data),
        "leaks": (3, lambda d: leaks.leaked_items(d, items)),
        "toxicity": (10, lambda d: toxicity.score_toxicity(d, labels)),
        "language": (10, language.identify_languages),
        "repeats": (10, repeats.remove_repeats),
    }


@pytest.mark.parametrize("name", ["token counts", "near copies", "personal data", "leaks", "toxicity", "language", "repeats"])
def test_odd_and_empty_tables(spark, odd, name):
    rows, operator = operators(spark)[name]
    assert operator(odd).count() == rows
    assert operator(odd.limit(0)).count() == 0


def test_token_counts_equal_the_library():
    rng = random.Random(3)
    pieces = ["the ", " of", "'s", "  ", "\n", "\t", "a", "aaa", "é", "漢", "🙂", "1", "<|endoftext|>", " ", ".", "don't"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(2000)] + ["", "a" * 3000]
    spec = tokenizer_file("byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(spec).count(texts) == expected


def test_token_files_round_trip(spark, odd, tmp_path):
    spec = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(odd, str(tmp_path / "files"), spec, tokens_per_shard=5_000)
    stored = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    library, start = Tokenizer.from_str(spec), 0
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert [r["doc_id"] for r in stored] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]
    for row in stored:
        ids = np.array([*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row["start"], bytes(row["ids"]), row["ids_crc32"]) == (start, ids, zlib.crc32(ids))
        start += row["n_tokens"]


def test_token_ids_equal_the_library_in_all_scripts():
    """Texts of random characters, made up for the test; some are cut into words first and some are not."""
    rng = random.Random(4)
    ranges = [(0, 0x180), (0x300, 0x530), (0x590, 0x980), (0x2000, 0x2070), (0x3000, 0x3100), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4)]
    letters = [chr(rng.randrange(*rng.choice(ranges))) for _ in range(600)]
    pieces = [*letters, *"aAbSsΣσİßſ'.,<|> \n\t\x1c\x85\xa0" * 12, "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(20_000)]
    spec = tokenizer_file("word_bpe_49k.json")
    encoder = token_files.PieceTokenizer(spec)
    assert 2_000 < sum(map(encoder.has_plain_words, texts)) < 18_000
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode(texts)) == expected


def test_written_out_pattern_cuts_common_texts_alike():
    pattern = r"'s|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
    common = re.compile(f"[{token_files.COMMON_SCRIPTS}]")
    text = " ".join(c + "a" + c for c in map(chr, range(0xD800)) if common.match(c)) + " it's 12"
    assert token_files.in_common_scripts(pattern).findall(text) == regex.findall(pattern, text)


def test_rank_coding_keeps_all_widths():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], np.uint32)
    sizes = np.array([*range(len(ranks) + 1), 0, 4])
    listed = np.concatenate([ranks[:n] for n in sizes])
    control, data = token_files.encode_ranks(listed, sizes)
    assert token_files.decode_ranks(control, data, sizes).tolist() == listed.tolist()
    for n, own, values in zip(sizes.tolist(), control, data, strict=True):
        assert len(own) == -(-n // 4)
        assert token_files.decode_ranks([own], [values], np.array([n])).tolist() == ranks[:n].tolist()


def test_texts_that_quote_one_passage_are_not_near_copies(spark):
    passage = words(1, 100, size=5000)
    texts = [f"{passage} {words(50 + k, 16, size=5000)}" for k in range(40)]
    texts.append(texts[7] + " and more")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.find_near_copies(documents(spark, texts)).collect()}
    assert classes == {k: k for k in range(40)} | {40: 7}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [words(100 + k, rng.randrange(3, 150)) for k in range(25)]
    for k in range(60):
        copy = texts[k % 25].split()
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in near_copies.find_near_copies(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == root


def family(size, changes):
    """Texts of 120 words that each have ``changes`` words of their own."""
    texts = []
    for k in range(size):
        copy = words(1, 120, size=5000).split()
        for i in range(changes):
            copy[random.Random(k).sample(range(120), changes)[i]] = f"new{k}"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [1000, 6])
def test_similar_texts_below_the_threshold_do_not_become_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BUCKET_TEXTS", block)
    texts = family(60, 2)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    expected = [sum(len(s & t) >= 0.8 * len(s | t) for t in sets) - 1 for s in sets]
    assert 0 < np.mean(expected) < 20
    found = near_copies.find_near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_links"] for r in found] == expected

    shingles, sizes, _ = near_copies.shingle_hashes(texts)
    hashes = near_copies.mix(near_copies.minhashes(shingles, sizes).astype(np.uint64)).astype(np.uint8)
    bucket = pd.DataFrame({"bucket": 1, "left": 0, "right": 0, "block": 0, "doc_id": range(60), "hashes": [h.tobytes() for h in hashes]})
    assert 0 < len(near_copies.bucket_roots(bucket, 0.8)) < 60
    whole = bucket.assign(shingles=[np.unique(own) for own in np.split(shingles, np.cumsum(sizes)[:-1])])
    assert len(near_copies.link_block(whole, 0.8)) <= 60


def test_unlike_texts_are_dropped_in_the_first_step():
    shingles, sizes, _ = near_copies.shingle_hashes([words(k, 100, size=5000) for k in range(40)])
    hashes = near_copies.mix(near_copies.minhashes(shingles, sizes).astype(np.uint64)).astype(np.uint8)
    a, b = np.triu_indices(40, 1)
    assert not len(near_copies.may_reach(hashes[:, :32], a, b, 0.8))


@pytest.mark.parametrize("block", [1000, 7])
def test_links_within_a_family_of_near_copies_are_all_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    texts = []
    for k in range(30):
        copy = words(1, 120, size=5000).split()
        copy[4 * k] = f"new{k}"
        copy[(k % 3) * 40 + 5] = "other"
        texts.append(" ".join(copy))
    texts += [words(2, 60), words(2, 60) + " end", texts[3], words(3, 60)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    different = [k for k, t in enumerate(texts) if t not in texts[:k]]
    expected = [sum(s != sets[k] and len(s & sets[k]) >= 0.8 * len(s | sets[k]) for s in (sets[d] for d in different)) for k in range(len(texts))]
    found = {r["doc_id"]: r["n_links"] for r in near_copies.find_near_copies(documents(spark, texts)).collect()}
    assert min(expected[:30]) > 8
    assert [found[k] for k in range(len(texts))] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (70, 70)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80, 70: 70}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.vstack([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5], 3 * base[:5]])
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(x)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] + [1.0] * 15, 0), (203, base[0].tolist(), None), (204, [None] + [1.0] * 15, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vectors.link_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 60 % 3
    label = np.array([r[2] for r in rows[: len(x)]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    assert [found[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(200, 205))
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_repeats_equal_brute_force(spark):
    passage = words(7, 30)
    texts = [words(k, 50) + " " + passage * (k % 3 > 0) + "\n " + words(k + 50, 9) for k in range(30)] + ["x y " * 60, "y x " * 60]
    first = {}
    for i, t in enumerate(texts):
        w = t.split()
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts), words_per_bucket=200, block_chars=500).collect()}
    for i, t in enumerate(texts):
        w = t.split()
        gone = {j + k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(13)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_common_minimisers_are_divided():
    rng, size = np.random.default_rng(6), 13
    hashes = rng.integers(0, 2**64, 40, np.uint64)
    drawn = rng.choice(40, 20_000, p=np.arange(1, 41) / 820)
    order, whole = hashes[drawn] >> np.uint64(1), np.ones(20_000 - size + 1, bool)
    shares = np.full(1 << 20, repeats.COUNTED_SHARE)
    np.add.at(shares, (hashes[drawn] >> repeats.CELL_SHIFT).astype(int), 1 / len(drawn))
    least = repeats.sliding_min(order, size)
    keys = repeats.window_keys(order, least, whole, size, shares, 0.01)
    assert np.unique(least, return_counts=True)[1].max() > 0.1 * len(whole)
    assert np.unique(keys, return_counts=True)[1].max() < 0.03 * len(whole)
    key_of = {}
    for i, key in enumerate(keys.tolist()):
        assert key_of.setdefault(frozenset(drawn[i : i + size].tolist()), key) == key


def test_reordered_benchmark_passages_are_leaks(spark):
    item = words(11, 40).split()
    texts = [" ".join([*words(1, 50).split(), *item[20:], "between", *item[:20]]), " ".join(item[:12]) + words(3, 60), "None"]
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    rows = leaks.leaked_items(documents(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"], r["covered_words"], r["passages"]) for r in rows] == [(0, 5, 40, 2)]


def test_exact_copies_of_repetitive_items_are_leaks(spark):
    rng = random.Random(9)
    texts = ["la " * 12, "a b " * 20] + [" ".join(rng.choices("ab", k=rng.randrange(5, 30))) for _ in range(40)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    copies = documents(spark, [f"{words(k, 8)} {t} {words(k + 99, 8)}" for k, t in enumerate(texts)])
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in leaks.leaked_items(copies, items).collect()}
    assert all(found[k, k] == 1 for k in range(len(texts)))
    for (doc, item), coverage in found.items():
        own, other = texts[item].split(), f" {texts[doc]} "
        runs = [i for i in range(len(own) - 4) if f" {' '.join(own[i : i + 5])} " in other]
        assert 0.5 <= coverage <= len({i + k for i in runs for k in range(5)}) / len(own)


def test_mixture_reaches_its_weights_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'same size' AS text", "if(id % 10 = 0, 'small', if(id % 10 = 1, null, 'large')) AS source")
    mixed = mixing.mix_sources(docs, {"small": 1.0, "large": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert all(abs(n - 3000) < 250 for n in counts.values())
    assert mixed.collect() == mixing.mix_sources(docs, {"small": 1.0, "large": 1.0}).collect()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_personal_data_spans(spark):
    # Made-up contact data for the test.
    text = "é mail a.b@mail.example.com or 10.0.0.7, 300.1.1.1; card 4111 1111 1111 1111 and 4111 1111 1111 1112; +1 (456) 555-2186."
    row = personal_data.find_personal_data(documents(spark, [text])).first()
    places = [("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (456) 555-2186")]
    expected = ",".join(f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in places)
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert set(expected.split(",")) <= set(row["spans"].split(","))


def test_credentials_are_found_by_what_surrounds_them(spark):
    rng = random.Random(8)

    def drawn(n, letters="0123456789abcdef"):
        return "".join(rng.choices(letters, k=n))

    # Keys, revisions and names drawn or made up for the test.
    true = [f'so token = "{drawn(40)}" und' for _ in range(30)] + [f"API_KEY={drawn(32, 'abcdefghijkXYZ0123456789')}" for _ in range(10)] + [f"see ghp_{drawn(36)} there" for _ in range(5)]
    false = [f"commit {drawn(40)} mends it" for _ in range(30)] + [f"/files/summer-holiday-pictures-{y}" for y in range(2000, 2010)] + ["key " + "a1" * 2000, "id 123e4567-e89b-12d3-a456-426614174000"]
    rows = personal_data.find_personal_data(documents(spark, true + false)).orderBy("doc_id").collect()
    assert [r["n_added"] for r in rows] == [1] * len(true) + [0] * len(false)
    start = true[0].index('"') + 1
    assert rows[0]["spans"] == f"credential:{start}:{start + 40}" and rows[0]["n_spans"] == 1


def test_reliabilities_of_labelers_are_recovered():
    rng = np.random.default_rng(4)
    hit, slip, silent = np.array([0.95, 0.8, 0.7]), np.array([0.1, 0.3, 0.05]), 0.2
    truth = rng.random(20_000) < 0.4
    votes = (rng.random((len(truth), 3)) < np.where(truth[:, None], hit, slip)).astype(int)
    votes[rng.random(votes.shape) < silent] = 2
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    chance, found_hit, found_slip = personal_data.labeler_reliability(rows, counts.astype(float), rounds=500)
    assert np.abs(found_hit - hit).max() < 0.05 and np.abs(found_slip - slip).max() < 0.05
    assert abs(chance @ counts / len(truth) - 0.4) < 0.03


def test_group_names_do_not_make_a_text_toxic(spark):
    rng = random.Random(2)
    # Invented sentences in which insults and the name of one group occur together by chance.
    texts = [words(k, 20) + rng.choice([" idiot muslim", " idiot"]) for k in range(80)] + [words(k, 20) + rng.choice([" christian", ""]) for k in range(300)]
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(len(texts))], "doc_id long, toxic int")
    fair, plain = (toxicity.train_toxicity(documents(spark, texts), labels, swap_penalty=p) for p in (100.0, 0.0))
    mention = ["they met a muslim neighbour"]
    assert fair.scores(mention)[0] < plain.scores(mention)[0]
    assert fair.scores(mention)[0] < 0.3 < fair.scores(["you idiot"])[0]


def test_classifier_equals_plain_gradient_descent(monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE_TEXTS", 7)
    rng = np.random.default_rng(5)
    identities = [["women", "men"]]
    keys = np.union1d(near_copies.hash_words(["women men"]).hashes, near_copies.hash_words(["a b c"]).hashes)
    present = rng.integers(0, 2, (40, len(keys)))
    toxic = (present @ rng.normal(size=len(keys)) + rng.normal(size=40) > 0).astype(float)
    model = toxicity.fit_classifier(keys, np.packbits(present.astype(np.uint8), axis=1), toxic, identities, ridge=0.02, swap_penalty=0.5, steps=30)
    swap = np.searchsorted(keys, near_copies.hash_words(["women", "men"]).hashes)
    share = present[:, swap].mean(0).sum()
    w, bias = np.zeros(len(keys)), 0.0
    for _ in range(60_000):
        miss = 1 / (1 + np.exp(-(present @ w + bias))) - toxic
        slope = present.T @ miss / 40 + 0.02 * w
        slope[swap] += 0.5 * share * (w[swap] - w[swap][::-1])
        w, bias = w - 0.2 * slope, bias - 0.2 * (miss.mean() + 1e-6 * bias)
    assert np.allclose(model.weights, w, atol=1e-3) and abs(model.bias - bias) < 1e-3


def test_languages_on_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ción", "ado", "que"]}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(12)), k) for i in range(300) for k in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0
    signs = docs.unionByName(spark.createDataFrame([(900 + i, t, None) for i, t in enumerate(["½ ² ①", "Ⅷ 4", "1 ª"])], docs.schema))
    unknown = {r["doc_id"]: r["lang_pred"] == "und" for r in language.identify_languages(signs).where("doc_id >= 900").collect()}
    assert unknown == {900: True, 901: True, 902: False}


def test_pipeline_stages_keep_the_documents_table(spark, odd, tmp_path):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near copies", "benchmark leaks", "source mixing", "token files"]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    named = odd.withColumns({"row": F.lit("x"), "row_": F.lit(None).cast("string")})
    rows = {"toxicity": 10, "near copies": 8, "benchmark leaks": 10}
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, named, folder)
        assert result.columns == named.columns
        assert result.count() == rows.get(name, result.count())
        assert stage(spark, named.limit(0), folder).count() == 0
    assert corpus_pipeline.store_token_ids(spark, named, folder).count() == 10


def test_one_of_several_copies_stays_whatever_their_ids(spark):
    texts = [(1, words(1, 40)), (1, words(1, 40)), (None, words(1, 40) + " end"), (None, words(2, 40)), (1, words(2, 40)), (1, words(3, 40)), (2, None), (2, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert kept.count() == 5
    assert {r["text"] for r in kept.where("text IS NOT NULL").select(F.substring("text", 1, 20).alias("text")).collect()} == {words(k, 40)[:20] for k in (1, 2, 3)}


def test_pipeline_runs_from_documents_to_token_files(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 0 < result.select("doc_id").distinct().count() < spark.read.parquet(f"{folder}/documents.parquet").count()
