"""Merge dropout: SentencePiece's own ids without it, exact round trips with it."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import documents, odd_texts
from tidewater.llm import piece_dropout

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["  two  spaces \n\n and lines\n", " ", "\n", "naïve café 日本語", "the the the internationalisation"]


def test_without_dropout_the_ids_are_the_librarys(spark):
    texts = odd_texts(random.Random(12))[6:] + TEXTS
    found = piece_dropout.encode_pieces(documents(spark, texts), FILE, dropout=0.0).orderBy("doc_id").collect()
    library = SentencePieceProcessor(model_file=FILE)
    for row, text in zip(found, texts):
        assert row.ids == library.encode(text or ""), text


def test_varied_ids_decode_to_the_same_text(spark):
    texts = odd_texts(random.Random(13)) + TEXTS + TEXTS + ["internationalisation of everything"] * 40
    docs = documents(spark, texts)
    encoded = piece_dropout.encode_pieces(docs, FILE, dropout=0.3)
    found = piece_dropout.decode_pieces(encoded, FILE).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t or "" for t in texts]
    assert len({tuple(r.ids) for r in found[-40:]}) > 1
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == [r.ids for r in found]
    other = piece_dropout.encode_pieces(docs, FILE, dropout=0.3, seed=2).orderBy("doc_id").collect()
    assert [r.ids for r in other] != [r.ids for r in found]
    assert piece_dropout.encode_pieces(docs.limit(0), FILE).count() == 0


def test_segments_cut_together_equal_those_cut_one_at_a_time(monkeypatch):
    rng = random.Random(14)
    words = ["".join(rng.choices("aeinorst.,é日☃7", k=rng.randint(1, 70))) for _ in range(2000)]
    keys = np.arange(len(words))
    for dropout in (0.0, 0.3, 1.0):
        together, single = (piece_dropout.Segmenter(piece_dropout.PieceVocabulary(FILE), dropout) for _ in range(2))
        monkeypatch.setattr(piece_dropout, "LONG_SEGMENT", 64)
        ids, ends = together.encode(words, keys)
        assert len(together.known) > 100
        monkeypatch.setattr(piece_dropout, "LONG_SEGMENT", 0)
        expected, expected_ends = single.encode(words, keys)
        assert not single.known and ends.tolist() == expected_ends.tolist() and ids.tolist() == expected.tolist()


def test_words_without_a_skip_are_cut_by_the_library(monkeypatch):
    rng = random.Random(16)
    texts = [" ".join("".join(rng.choices("aeinorst.,é日☃7\n", k=rng.randint(1, 12))) for _ in range(300)) for _ in range(20)]
    segmenter, library = piece_dropout.Segmenter(piece_dropout.PieceVocabulary(FILE), 0.0), SentencePieceProcessor(model_file=FILE)
    monkeypatch.setattr(segmenter, "_cut", None)
    ids, ends = segmenter.encode(texts, np.arange(len(texts)))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library.encode(texts)


def test_the_space_mark_in_a_text_stays_itself():
    segmenter = piece_dropout.Segmenter(piece_dropout.PieceVocabulary(FILE), 0.0)
    ids, _ = segmenter.encode(["a\u2581the b"], np.arange(1))
    assert b"".join(segmenter.vocabulary.text[i] for i in ids) == " a\u2581the b".encode()


def test_each_occurrence_of_a_word_draws_its_own_pieces(spark):
    texts = [" ".join(["internationalisation"] * 2000)] * 2
    docs = documents(spark, texts).selectExpr("7L doc_id", "text", "doc_id turn")
    library = SentencePieceProcessor(model_file=FILE)
    rows = piece_dropout.encode_pieces(docs, FILE, copy=F.col("turn")).collect()
    assert rows[0].ids != rows[1].ids
    words = "|".join(library.id_to_piece(i) for i in rows[0].ids).split("▁")
    assert len(set(words)) > 20
