"""The jobs on the text tables: digests, checksums, folds and limits against plain recomputation."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickledger.llm import jobs

random = np.random.default_rng(11)
WORDS = ["".join(random.choice(list("abcdeistn"), random.integers(2, 9))) for _ in range(2000)]
GERMAN = ["der", "und", "nicht", "über", "schön", "zwischen", "werden", "straße"]


def prose(n: int, words: list[str] = WORDS) -> str:
    return " ".join(random.choice(words, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple[str | None, str | None, int, int]]:
    """Text, language, quality and toxicity by doc_id; "grumblefoo" is an insult made up for the test."""
    passage = prose(30)
    rows = [(prose(60), "en", 1, 0) for _ in range(150)]
    rows += [(prose(60).upper().replace(" ", "!! "), "en", 0, 0) for _ in range(80)]
    rows += [(f"{prose(30)} grumblefoo {prose(30)}", "en", 1, 1) for _ in range(80)]
    rows += [(prose(60, GERMAN), "de", 1, 0) for _ in range(80)]
    rows += [(f"{prose(9)}\n {passage}\t{prose(5)}", "en", 1, 0) for _ in range(3)]
    rows += [(text, None, 1, 0) for text in (None, "", " \n", "½ ²", "ß é <|endoftext|> 文字  x\r\n\x1fy", prose(9000))]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("texts"))
    documents = [(i, text, lang, "web") for i, (text, lang, *_) in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, quality, toxic) for i, (*_, quality, toxic) in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, (text, *_) in texts.items()}


def test_digests_of_encoded_documents(spark, folder, texts, token_ids):
    rows = by_id(jobs.encoded_documents(spark, folder))
    for i, (text, *_) in texts.items():
        expected = (len(token_ids[i]), digest(np.array(token_ids[i], "<u4").tobytes()), digest((text or "").encode()))
        assert tuple(rows[i])[1:4] == expected


def test_sizes_of_documents(spark, folder, texts):
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = by_id(jobs.document_tokens(spark, folder))
    for i, (text, *_) in texts.items():
        count = len(pieces.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), count, count > 4096)
    assert any(row.over_limit for row in rows.values())


def test_checksums_of_packed_pieces(spark, folder, texts, token_ids):
    placed = dict.fromkeys(texts, 0)
    ends = {}
    for row in sorted(jobs.packed_documents(spark, folder).collect(), key=lambda row: (row.doc_id, row.start)):
        ids = [*token_ids[row.doc_id], 1]
        assert row.start == placed[row.doc_id] and row.doc_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
        placed[row.doc_id] += row.length
        ends.setdefault(row.sequence_id, []).append((row.offset, row.offset + row.length))
    assert placed == {i: len(ids) + 1 for i, ids in token_ids.items()}
    for spans in ends.values():
        spans.sort()
        assert [start for start, _ in spans] == [0, *(end for _, end in spans[:-1])] and spans[-1][1] <= 2048


def test_digests_of_documents_without_repeats(spark, folder, texts):
    rows = by_id(jobs.documents_without_repeats(spark, folder))
    seen = set()
    for i, (text, *_) in texts.items():
        words = (text or "").encode().split()
        again = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                again.update(range(start, start + 20))
            seen.add(window)
        kept = b" ".join(word for place, word in enumerate(words) if place not in again)
        assert tuple(rows[i])[1:4] == (len(words), len(again), digest(kept))
    assert sum(row.n_removed for row in rows.values()) >= 60


@pytest.mark.parametrize(
    "job, folds, held, least, label", [(jobs.quality_scores, 5, 0, 0.3, 2), (jobs.toxicity_scores, 3, 1, 0.7, 3)], ids=["quality", "toxicity"]
)
def test_classifiers_hold_out_a_fold_and_are_right_there(spark, folder, texts, job, folds, held, least, label):
    rows = by_id(job(spark, folder))
    assert set(rows) == set(texts)
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)
    judged = [i for i, row in rows.items() if row.held_out and texts[i][1]]
    assert np.mean([rows[i].predicted == texts[i][label] for i in judged]) > 0.9


def test_languages_hold_out_a_fold_and_are_right_there(spark, folder, texts):
    rows = by_id(jobs.document_languages(spark, folder))
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        if not any(c.isalpha() for c in texts[i][0] or ""):
            assert row.lang_pred == "und"
    judged = [i for i, row in rows.items() if row.held_out and texts[i][1]]
    assert np.mean([rows[i].lang_pred == texts[i][1] for i in judged]) > 0.95


def test_rules_keep_nothing_that_fails_the_basic_ones(spark, folder, texts):
    rows = by_id(jobs.rule_verdicts(spark, folder))
    assert set(rows) == set(texts)
    for row in rows.values():
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)
