"""The text operators on small tables that the tests build, odd rows included."""

import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb, exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickledger.llm import (
    byte_pairs,
    components,
    languages,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    search,
    text_features,
    token_counts,
    toxicity,
)

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

random = np.random.default_rng(5)
WORDS = ["".join(random.choice(list("abcdeistn"), random.integers(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS, n))


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, very short, very long and empty texts."""
    base, passage = prose(120), prose(40)
    near = []
    for i in range(12):
        changed = base.split()
        changed[9 * i] = f"changed{i}"
        near.append(" ".join(changed))
    odd = [None, "", " \n\t ", "one", "one", "Two words", "ß é <|endoftext|> 文字  x\r\n\x1fy", "a" * 5000, prose(30_000)]
    shared = [f"{prose(30)}\n{passage} {prose(20)}" for _ in range(4)]
    return [base, base, base.upper(), *near, *odd, *shared, "again and again " * 30]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with columns named like those that operators use themselves, a repeated row and null ids."""
    rows = [(3 * i, text, f"b{i}", i) for i, text in enumerate(texts())]
    rows += [rows[5], (None, rows[0][1], None, None), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bucket string, score int")
    return frame.withColumn("lang", F.lit("en")).repartition(3).checkpoint()


def by_id(frame, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in frame.collect() if row.doc_id is not None}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def operators(labels) -> dict:
    model = lambda module: module.train(pa.array(["good text here", "BAD!! BAD!!"]), np.array([1.0, 0.0]))
    return {
        "encode": lambda d: byte_pairs.decode_documents(byte_pairs.encode_documents(d, BYTE_PAIRS), BYTE_PAIRS),
        "count": lambda d: token_counts.count_tokens(d, PIECES),
        "pack": lambda d: packing.pack_documents(d, BYTE_PAIRS),
        "rules": lambda d: quality_rules.judge(d, labels),
        "near": near_duplicates.near_duplicates,
        "repeats": repeats.remove_repeats,
        "search": lambda d: search.search(d, d, 3),
        "quality": lambda d: quality_classifier.score_documents(d, model(quality_classifier)),
        "toxicity": lambda d: toxicity.score_documents(d, model(toxicity)),
        "languages": lambda d: languages.identify_languages(d, languages.train(pa.array(["der die das", "the of"]), ["de", "en"])),
    }


def test_every_operator_takes_an_empty_table(spark, documents):
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    for name, operator in operators(labels).items():
        assert operator(documents.where("false")).count() == 0, name


def test_every_operator_returns_a_row_for_each_row(spark, documents):
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    for name, operator in operators(labels).items():
        if name not in ("pack", "search"):
            assert operator(documents).count() == documents.count(), name


def test_encoding_matches_the_library_and_decodes_to_the_text(documents):
    library = Tokenizer.from_file(BYTE_PAIRS)
    decoded = by_id(byte_pairs.decode_documents(byte_pairs.encode_documents(documents, BYTE_PAIRS), BYTE_PAIRS), "ids", "text")
    for doc_id, (text,) in by_id(documents, "text").items():
        ids, back = decoded[doc_id]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert back == (text or "")


def test_long_lines_are_encoded_in_short_parts():
    codec, library = byte_pairs.codec(BYTE_PAIRS), Tokenizer.from_file(BYTE_PAIRS)
    line = "It's  been said \t that 12 geese, é and ß, don't  fly . " * 200
    parts = codec.lines(line)
    assert "".join(parts) == line and max(map(len, parts)) <= byte_pairs.LINE_LENGTH
    for text in (line, line + "x" * 3_000 + line, " " * 3_000 + line):
        assert codec.encode(text) == byte_pairs.pack_ids(library.encode(text, add_special_tokens=False).ids)


def test_token_counts_match_the_library(documents):
    library = token_counts.counter(PIECES).model
    counted = by_id(token_counts.count_tokens(documents, PIECES), "n_bytes", "n_tokens")
    for doc_id, (text,) in by_id(documents, "text").items():
        assert counted[doc_id] == (len((text or "").encode()), len(library.encode(text or "")))


def test_packing_places_every_token_once(documents):
    codec = byte_pairs.codec(BYTE_PAIRS)
    pieces = packing.pack_documents(documents.where("doc_id IS NOT NULL").distinct(), BYTE_PAIRS).collect()
    sequences, parts = defaultdict(list), defaultdict(dict)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        parts[piece.doc_id][piece.start] = piece.ids
    for held in sequences.values():
        assert [offset for offset, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
        length = sum(n for _, n in held)
        assert length <= 2048 and length & (length - 1) == 0
    for doc_id, (text,) in by_id(documents, "text").items():
        whole = b"".join(ids for _, ids in sorted(parts[doc_id].items()))
        assert whole == codec.encode(text or "") + (1).to_bytes(4, "little")


def test_differencing_balances_windows():
    sizes = random.integers(1, 500, 200).tolist()
    groups = packing.difference(sizes, 8)
    assert sorted(i for group in groups for i in group) == list(range(200))
    sums = [sum(sizes[i] for i in group) for group in groups]
    assert max(sums) - min(sums) < 20


def test_only_documents_that_fill_room_are_cut():
    lengths = random.integers(20, 1500, 3000).tolist()
    cut = Counter(key for sequence in packing.pack(iter(enumerate(lengths)), 2048) for key, _, _ in sequence)
    assert len(cut) == 3000 and sum(n > 1 for n in cut.values()) < 300


def scan_for_repeats(documents) -> dict:
    """What removing repeats should return, from a scan of all windows."""
    seen, expected = set(), {}
    for doc_id, (text,) in sorted(by_id(documents, "text").items()):
        words, gone = words_of(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return expected


def test_repeats_match_a_scan_of_all_windows(documents):
    expected = scan_for_repeats(documents)
    assert by_id(repeats.remove_repeats(documents), "n_words", "n_removed", "text") == expected
    assert sum(gone for _, gone, _ in expected.values()) > 100


def test_words_in_every_document_crowd_no_bucket(spark, monkeypatch):
    compare = repeats.compare

    def compare_few(bucket):
        windows = repeats.unpack(bucket)[0]["count"].sum()
        assert windows < 6000, f"{windows} windows in one bucket"
        return compare(bucket)

    monkeypatch.setattr(repeats, "compare", compare_few)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeats, "CROWD", 2000, raising=False)
    name = "extraordinarilylongname and others"
    rows = [(i, f"{prose(25)} {name} {prose(25)}") for i in range(600)]
    passage = f"{prose(12)} {name} {prose(12)}"
    rows += [(600 + i, f"{prose(15)} {passage} {prose(15)}") for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).checkpoint()
    expected = scan_for_repeats(frame)
    assert by_id(repeats.remove_repeats(frame), "n_words", "n_removed", "text") == expected
    assert sum(gone for _, gone, _ in expected.values()) >= 19 * 27


def test_a_passage_in_every_document_spreads_over_buckets(spark, monkeypatch):
    compare = repeats.compare

    def compare_few(bucket):
        hashes = repeats.unpack(bucket.filter(pc.equal(bucket["kind"], repeats.HASHED)))[1]
        copies = np.unique(np.frombuffer(hashes, dtype=np.uint64), return_counts=True)[1].max(initial=0)
        assert copies < 60, f"{copies} copies of a window in one bucket"
        return compare(bucket)

    settle, settled = repeats.settle, []
    monkeypatch.setattr(repeats, "settle", lambda found: settled.append(True) or settle(found))
    monkeypatch.setattr(repeats, "compare", compare_few)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(repeats, "COMPARED_BYTES", 1_000)
    monkeypatch.setattr(repeats, "CROWD", 100)
    passage = prose(30)
    frame = spark.createDataFrame([(i, f"{prose(40)} {passage} {prose(40)}") for i in range(400)], "doc_id long, text string")
    frame = frame.repartition(4).checkpoint()
    expected = scan_for_repeats(frame)
    assert by_id(repeats.remove_repeats(frame), "n_words", "n_removed", "text") == expected
    assert sum(gone for _, gone, _ in expected.values()) >= 399 * 30
    assert settled, "no window was crowded"


@pytest.mark.parametrize("blocks,percent", [(None, 85), ((3, 500), 85), (None, 80)])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, blocks, percent):
    if blocks:  # groups are then cut and compared in several cells
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", blocks[0])
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", blocks[1])
    sets = {}
    for doc_id, (text,) in by_id(documents, "text").items():
        words = [w.lower() for w in words_of(text)]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert by_id(near_duplicates.near_duplicates(documents, percent), "n_shingles", "component_id", "kept") == expected
    assert max(Counter(group.values()).values()) >= 12


def test_compared_rows_grow_with_a_crowd_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20 * 300)
    compared = []

    def counted(deal):
        def dealt(*args):
            cells = deal(*args)
            compared.append(cells.count())
            return cells

        return dealt

    for name in ("in_blocks", "rest_with_blocks"):
        monkeypatch.setattr(near_duplicates, name, counted(getattr(near_duplicates, name)))
    base, rows = prose(300).split(), {}
    for copies in (100, 200):
        compared.clear()
        texts = [" ".join([*base[:i], f"changed{i}", *base[i + 1 :]]) for i in range(copies)]
        found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert found.where("component_id != 0").isEmpty()
        rows[copies] = sum(compared)
    assert rows[200] < 2.4 * rows[100]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_size_estimates_of_components_do_not_grow_with_the_turns(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long")
    components.connected_components(edges).explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+ \w+)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in sizes)


def test_measures_match_plain_counting(documents):
    measured = quality_rules.measure(documents, ["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = by_id(measured, *names)
    for doc_id, (text,) in by_id(documents, "text").items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[doc_id] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (3, 400), (19, 2000), (40, 3000), (0, 0)]
    share = Fraction(2, 100)
    frame = spark.createDataFrame(cases, "k long, n long")
    chances = frame.select("k", "n", quality_rules.chance_of_at_most(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in chances:
        exact = sum(comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(float(exact), rel=1e-8)


def test_binomial_tail_of_very_many_documents(spark):
    cases = [(7_700, 400_000), (798_000, 40_000_000)]
    frame = spark.createDataFrame(cases, "k long, n long")
    for k, n, p in frame.select("k", "n", quality_rules.chance_of_at_most(F.col("k"), F.col("n"), 0.02)).collect():
        terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(0.02) + (n - i) * log(0.98) for i in range(k + 1))
        assert p == pytest.approx(sum(map(exp, terms)), rel=1e-5)


def test_rules_reject_junk_only_with_enough_labels(spark):
    good = [(i, f"{prose(30)} end{i}", "en") for i in range(3000)]
    junk = [(i, " ".join(f"{w}*%" for w in prose(30).split()), "en") for i in range(3000, 3050)]
    frame = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = frame.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    kept = by_id(quality_rules.judge(frame, labels), "kept")
    assert all(kept[i][0] == (i < 3000) for i in kept)
    assert quality_rules.judge(frame, labels.limit(20)).where("kept").count() == 3050
    # Too few labels for each rule on its own, but enough for all together.
    some = by_id(quality_rules.judge(frame, labels.where("doc_id < 300")), "kept")
    assert all(some[i][0] == (i < 3000) for i in some)


def test_certified_cutoffs_reject_few_good_documents(spark):
    """Held-out good documents of two languages, whose shares of symbols reach up to each cutoff, stay nearly all."""
    rows = [(i, " ".join(["w*", *(f"w{i}x{k}" for k in range(20 + i % 180))]), ("en", "de")[i % 8 == 0]) for i in range(8000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = frame.where("doc_id % 2 = 0 OR lang = 'de' AND doc_id % 3 = 0").select("doc_id", F.lit(1).alias("quality"))
    kept = quality_rules.judge(frame, labels).join(frame, "doc_id").groupBy("lang").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert all(share >= 0.97 for _, share in kept)


def score_all(held: dict[int, Counter], k: int) -> list[tuple]:
    """query_id, rank and doc_id of the k best documents for each document, by scoring all of them."""
    n, mean = len(held), sum(sum(c.values()) for c in held.values()) / len(held)
    frequency = Counter(w for c in held.values() for w in c)
    ranked = []
    for query, terms in held.items():
        scores = {}
        for doc_id, counts in held.items():
            norm = 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean)
            for w in terms.keys() & counts.keys():
                rarity = np.log1p((n - frequency[w] + 0.5) / (frequency[w] + 0.5))
                scores[doc_id] = scores.get(doc_id, 0) + rarity * counts[w] * 2.2 / (counts[w] + norm)
        best = sorted(scores, key=lambda i: (-round(scores[i], 4), i))[:k]
        ranked += [(query, rank, doc_id) for rank, doc_id in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("at_once,query_bytes", [(1000, 8_000_000), (7, 20_000)])
def test_search_finds_what_scoring_every_document_finds(spark, documents, monkeypatch, at_once, query_bytes):
    """Long queries, copies and ties in several shards included."""
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    copies = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text")
    usable = copies.union(copies.where("length(text) < 2000").select(F.col("doc_id") + 1000, "text")).repartition(4).checkpoint()
    held = {i: Counter(w.lower() for w in words_of(text)) for i, (text,) in by_id(usable, "text").items() if text is not None}
    found = [tuple(row)[:3] for row in search.search(usable, usable, 5).collect()]
    assert sorted(found) == score_all(held, 5)


def labelled(n: int, mark, percent: int = 50) -> tuple[pa.Array, np.ndarray]:
    """Texts of which `percent` percent are marked 1, evenly spread."""
    labels = np.diff(np.arange(n + 1) * percent // 100)
    return pa.array([mark(prose(80), label) for label in labels]), labels.astype(float)


@pytest.mark.parametrize("text", ["", "a", "one", "four", "ß é", "seven l"])
def test_models_score_texts_shorter_than_their_features(text):
    models = [module.train(*labelled(4, lambda text, _: text)) for module in (quality_classifier, toxicity)]
    for model in models:
        assert 0 <= model.scores(*toxicity.text_buffer(pa.array([text]))) <= 1
    model = languages.train(pa.array(["der die das", "the of"]), ["de", "en"])
    assert model.predict(*toxicity.text_buffer(pa.array([text])))[0] in ("de", "en")


def test_models_without_labels_score_every_text_alike():
    nothing, texts = (pa.array([], pa.string()), np.array([])), toxicity.text_buffer(pa.array(["some text", "", None]))
    for module in (quality_classifier, toxicity):
        assert module.train(*nothing).scores(*texts).tolist() == [0.5] * 3
    found, sure = languages.train(nothing[0], []).predict(*texts)
    assert found.tolist() == ["und"] * 3 and sure.tolist() == [0] * 3


def held_out_accuracy(module, mark, percent: int = 50) -> float:
    model = module.train(*labelled(400, mark, percent))
    column, labels = labelled(200, mark)
    data, limits = toxicity.text_buffer(column)
    return ((model.scores(data, limits) >= 0.5) == labels).mean()


def test_quality_is_learned_from_whole_documents():
    assert held_out_accuracy(quality_classifier, lambda text, good: text if good else text.upper().replace(" ", "!! ")) > 0.97


@pytest.mark.parametrize("percent", [10, 50, 60, 70])
def test_toxic_words_are_found_in_new_spellings(percent):
    # "grumblefoo" is an insult made up for the test; each text spells it with another ending.
    insult = lambda text, toxic: f"{text} grumblefoo{random.choice(WORDS)} {prose(40)}" if toxic else text
    assert held_out_accuracy(toxicity, insult, percent) > 0.97


def test_passages_of_a_text_are_about_equally_long():
    cuts, rows = text_features.passages(np.array([0, 0, 520, 530]), 256)
    assert rows.tolist() == [0, 1, 4, 5]
    assert np.diff(cuts).tolist() == [0, 173, 173, 174, 10]


def test_texts_without_letters_have_no_language(spark):
    model = languages.train(pa.array(["der die das", "the of"]), ["de", "en"])
    texts = [None, "", "½ ²", "Ⅷ", "12_3 !", "文", "1 a"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(languages.identify_languages(frame, model), "lang_pred")
    assert [found[i][0] == "und" for i in range(len(texts))] == [True] * 5 + [False] * 2


def test_languages_are_told_apart_within_families():
    syllables = {"en": ["the", "ing"], "de": ["sch", "ung"], "fr": ["eau", "oi"], "es": ["cion", "ado"]}
    write = lambda code: " ".join("".join(random.choice(syllables[code] + ["a", "e", "n"], 3)) for _ in range(30))
    codes = list(syllables) * 60
    model = languages.train(pa.array([write(code) for code in codes]), codes)
    data, limits = languages.text_buffer(pa.array([write(code) for code in codes]))
    assert (model.predict(data, limits)[0] == np.array(codes)).mean() > 0.97
