"""Training-text operators against plain Python versions and the tokenizers library, on small rows made up here."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from traintrack.llm import byte_pairs, fingerprints, language, line_spread, mixing, near_duplicates
from traintrack.llm import quality_classifier, quality_rules, secret_scan, token_counts
from traintrack.llm.texts import read_documents, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, rep string"


def texts():
    """Made-up documents: families of edited copies, odd texts, a repeated row, null columns."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    rows = []
    for family in range(12):
        base = [word() for _ in range(120)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(120)] = word()
            rows.append(" ".join(copy))
    odd = [None, "", " \n\t", "One two", "one TWO", "a " * 3000, "é ́ ≮ Σας", "x<|endoftext|>y", "\x1c\x85\xa0", "|" * 50]
    rows = list(enumerate(rows + odd))
    return [*rows, rows[3], (None, "null id here"), (5000, rows[0][1])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][n % 3], [None, "s1", "s2", "s3"][n % 4], None, "clash", "clash") for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(docs, empty, percent):
    sets = {}
    for i, t in texts():
        w = (t or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = near_duplicates.near_duplicates(docs, percent).collect()
    assert len(got) == len(texts())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), find(i)) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_corpus_drops_copies_from_four_fifths_likeness(spark):
    # 104 words make 100 shingles; a change of the last ten words leaves 90 of 110 shared, or 0.82.
    base = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:94] + [f"v{i}" for i in range(10)])), (3, " ".join(base[:80]) + " end" * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.band_shape(85) == (32, 8)
    assert near_duplicates.near_duplicates(docs, 85).filter("kept").count() == 3
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [1, 3]


def test_quality_measures_match_plain_counts(docs, empty):
    want = Counter()
    for i, t in texts():
        w = (t or "").encode().split()
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if x.encode().split()]
        symbols = sum((t or "").count(x) for x in "#*$%&|<>")
        want[i, len(w), sum(len(x.decode()) for x in w), symbols, len(lines) - len(set(lines)), len(again)] += 1
    got = quality_rules.judge_quality(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(not r.kept for r in got if r.base_failed)
    assert quality_rules.judge_quality(empty).count() == 0


def test_quality_limits_follow_language_and_source(spark):
    rnd = random.Random(2)

    def text(letters, again):
        words = ["".join(rnd.choice("abcdefghij") for _ in range(letters + rnd.randint(-1, 1))) for _ in range(200)]
        return " ".join(words + words[:again])

    # Words are long in x and short in y; in source r up to a fifth of a text comes twice, elsewhere nothing does.
    groups = [("x", "r", 9, 25), ("x", "s", 9, 0), ("y", "r", 4, 25), ("y", "s", 4, 0)]
    rows = [(lang, source, text(n, rnd.randint(0, again))) for lang, source, n, again in groups for _ in range(150)]
    strays = [("x", "s", text(4, 0)), ("y", "s", text(9, 0)), ("x", "s", text(9, 30)), ("y", "s", text(4, 0) + " #" * 60)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + strays)], "doc_id long, lang string, source string, text string")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(table).collect()}
    assert all(judged[i].kept for i in range(len(rows)))
    assert not any(judged[len(rows) + k].kept or judged[len(rows) + k].base_failed for k in range(len(strays)))
    assert judged[0].most_repeats > judged[150].most_repeats and judged[0].most_word_length > judged[300].most_word_length


def test_quality_rules_keep_good_documents_and_drop_poor_ones(spark):
    source = data_dir("sf0.01")
    judged = quality_rules.document_quality(spark, source).filter("not base_failed")
    labelled = judged.join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").filter("toxic = 0")
    kept = {r.quality: r.kept for r in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_encoding_equals_the_library(docs, empty):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts()}
    for r in byte_pairs.tokenize_documents(docs).collect():
        assert [int.from_bytes(r.tokens[k : k + 4], "little") for k in range(0, len(r.tokens), 4)] == want[r.doc_id]
        assert r.text == library.decode(want[r.doc_id], skip_special_tokens=False)
    tokenizer = byte_pairs.read_tokenizer()
    decoded = byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer).collect()
    assert all(r.text == library.decode(want[r.doc_id], skip_special_tokens=False) for r in decoded)
    assert byte_pairs.tokenize_documents(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer = byte_pairs.read_tokenizer(token_counts.TOKENIZER)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer).collect())
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts())
    assert token_counts.count_tokens(empty, tokenizer).count() == 0


def test_token_counts_hold_the_words_of_few_documents_at_once(spark):
    tokenizer = byte_pairs.read_tokenizer(token_counts.TOKENIZER)
    docs = spark.range(2 * token_counts.DOCUMENTS_AT_ONCE + 1).selectExpr("id AS doc_id", "'qzx' || id AS text").coalesce(1)
    listed = token_counts._piece_frequencies(docs, tokenizer, 3).filter("listed is not null").collect()
    sizes = [len(r.listed[0]) // 8 for r in listed]
    assert sum(sizes) == docs.count() and max(sizes) <= token_counts.DOCUMENTS_AT_ONCE


def test_held_out_accuracy_of_language_and_quality(spark, empty):
    source = data_dir("sf0.01")
    known = {r.doc_id: r.lang for r in read_documents(spark, source).collect()}
    tried = [r for r in language.document_languages(spark, source).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in tried) > 0.97 * len(tried)
    assert language.identify_languages(empty, {"en": " a "}).count() == 0

    labels = spark.read.parquet(f"{source}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    judged = quality_classifier.classify_quality(read_documents(spark, source), labels.filter(~held))
    tested = judged.join(labels.filter(held), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1 and r.toxic == 0) for r in tested) > 0.9 * len(tested)
    assert quality_classifier.classify_quality(empty, labels.limit(0)).count() == 0


def test_near_fingerprints_are_all_found(spark, docs):
    rnd = random.Random(3)
    base = [rnd.getrandbits(63) for _ in range(20)]
    prints = [b ^ sum(1 << k for k in rnd.sample(range(63), rnd.randint(0, 9))) for b in base for _ in range(20)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = fingerprints.find_near(table, table.select(F.col("fingerprint").alias("query")))
    times = Counter(prints)
    want = Counter((p, q, n) for p in times for q, n in times.items() if (p ^ q).bit_count() <= 10)
    assert Counter(tuple(r) for r in got.select("query", "fingerprint", "n").collect()) == want
    same = fingerprints.with_fingerprints(docs, "text", "print").groupBy("text").agg(F.count_distinct("print").alias("n"))
    assert same.filter("n > 1").count() == 0


def test_mix_reaches_targets_without_exceeding_three_copies(spark, docs, empty):
    rows = mixing.source_mix(spark, data_dir("sf0.01")).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        target[r.target, r.source_size] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[k] - target[k]) <= 0.03 * target[k] for k in target)
    sources = [("a", 10), ("b", 1000), ("c", 1000), (None, 500)]
    sizes = spark.createDataFrame(sources, "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; the other 2480 words go to b, c and null by 2 : 3 : 1.
    assert got == pytest.approx({"a": 30, "b": 2480 / 3, "c": 1240, None: 2480 / 6})
    assert mixing.mix_sources(docs).count() == len(texts()) and mixing.mix_sources(empty).count() == 0


def test_mix_takes_rows_with_null_and_repeated_ids_one_by_one(spark):
    # Source a has 300 words and takes 1000 / 3 of all 1000, b has 700 and takes the rest.
    ids = [None] * 10 + [7] * 10 + list(range(100, 110))
    rows = [(i, f"a{n} " * 10, "a") for n, i in enumerate(ids)] + [(200 + n, f"b{n} " * 10, "b") for n in range(70)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter(r.text for r in mixed if r.source == "a")
    assert len(taken) == 30 and sum(taken.values()) == 33 and max(taken.values()) == 2
    assert sum(r.source == "b" for r in mixed) == 67


def test_longer_documents_are_drawn_as_often_as_their_odds_say(spark):
    # Source a has a fifth of all words and b the rest, so b gives two thirds of all words.
    rnd = random.Random(8)
    a = [(i, "w " * rnd.choice([20, 23, 80, 320]), "a") for i in range(2000)]
    b = [(5000 + i, "w " * rnd.choice([20, 23, 80, 320]), "b") for i in range(8000)]
    rows = mixing.mix_sources(spark.createDataFrame(a + b, "doc_id long, text string, source string")).collect()
    drawn, hoped, sizes = Counter(), Counter(), Counter()
    for r in rows:
        if r.doc_id >= 5000:
            assert r.copies in (0, 1) and 0 < r.chance <= 1
            drawn[r.size] += r.copies
            hoped[r.size] += r.chance
            sizes[r.size] += 1
    assert all(abs(drawn[s] - hoped[s]) < 0.05 * sizes[s] for s in sizes)
    assert drawn[20] / sizes[20] < 0.6 * drawn[80] / sizes[80] < drawn[320] / sizes[320]
    assert sum(r.chance * r.size for r in rows if r.doc_id >= 5000) == pytest.approx(next(r.target for r in rows if r.doc_id >= 5000))


def test_secrets_link_only_parts_in_scope(spark, docs, empty):
    # Made-up credentials.
    access, key = "AKIA" + "A1B2C3D4E5F6G7H8", "aB3" * 14
    rows = [
        (1, f"id {access} key {key} at https://store.example.org/x"),
        (2, f"id {access} {'x ' * 400} key {key}"),
        (3, f"key {key} at https://store.example.org/x"),
        (4, "secret=a token: abcdef PASSWORD='hunter22'"),
        (5, None),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = {r.doc_id: [secret_scan.KINDS[s.kind] for s in r.spans] for r in found}
    assert kinds == {1: ["access", "key", "endpoint"], 2: ["access"], 3: [], 4: ["assign", "assign"], 5: []}
    assert secret_scan.find_secrets(docs).count() == len(texts()) and secret_scan.find_secrets(empty).count() == 0


def test_secrets_link_long_spans_to_what_follows_them(spark):
    # Made-up credentials.
    access, key = "AKIA" + "A1B2C3D4E5F6G7H8", "aB3x" * 500
    address = "https://store.example.org/" + "x" * 2000
    rows = [(1, f"{key}\n{access}"), (2, f"{key} {'x ' * 190} {access}"), (3, f"{key} {'x ' * 210} {access}"), (4, f"{address} {key} {access}"), (5, f"{address} {access} {key}")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = {r.doc_id: [secret_scan.KINDS[s.kind] for s in r.spans] for r in found}
    assert kinds == {1: ["key", "access"], 2: ["key", "access"], 3: ["access"], 4: ["key", "access"], 5: ["endpoint", "access", "key"]}


def test_secrets_are_counted_by_kind_in_any_order(spark, tmp_path):
    # Made-up credentials.
    access, number, assigned = "AKIA" + "A1B2C3D4E5F6G7H8", "0a1b" * 7, "token=abcdef"
    rows = [(1, f"{access} {number} {number} {assigned}"), (2, f"{assigned} {assigned} {assigned}"), (3, number), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in found} == {1: (1, 1, 2), 2: (3, 0, 0), 3: (0, 0, 1), 4: (0, 0, 0)}


def test_lines_on_many_sites_stay_once(spark, docs, empty):
    rows = [(i, f"own text {i}\nall rights reserved", f"site{i % 12}") for i in range(40)]
    rows += [(100 + i, f"other text {i}\nseen on few sites", f"site{i % 9}") for i in range(40)] + [(200, None, None)]
    got = line_spread.drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    text = {r.doc_id: r.text for r in got.collect()}
    assert [i for i in range(40) if "rights" in text[i]] == [0]
    assert all("few sites" in text[100 + i] for i in range(40)) and text[200] is None
    assert line_spread.drop_spread_lines(docs).count() == len(texts()) and line_spread.drop_spread_lines(empty).count() == 0


def test_corpus_length_follows_removed_lines(spark):
    text = "own text {}\nall rights reserved"
    rows = [(i, text.format(i), f"site{i}", len(text)) for i in range(10, 30)]
    cleaned = corpus_pipeline.clean_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int"), "")
    assert Counter(r.n_chars for r in cleaned.collect()) == {len("own text 10"): 19, len(text): 1}
