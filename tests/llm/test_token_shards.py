"""Token shards: the wavelet matrix against a list, and files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.helpers import documents, odd_texts
from tidewater.llm import token_shards

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_matrix_answers_like_a_list():
    rng = random.Random(10)
    for size, top in ((0, 1), (1, 1), (64, 3), (1000, 50), (777, 40_000)):
        ids = [rng.randrange(top) for _ in range(size)]
        matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes())
        assert matrix.ids().tolist() == ids == [matrix[i] for i in range(size)]
        for value in {*ids[:20], 2, 70_000}:
            places = [i for i, x in enumerate(ids) if x == value]
            assert matrix.count(value) == len(places)
            assert matrix.count(value, size // 2) == sum(i < size // 2 for i in places)
            assert [matrix.find(value, n) for n in range(len(places))] == places


def test_files_hold_what_the_library_encodes(spark, scratch_dir, monkeypatch):
    texts = odd_texts(random.Random(11)) + ["It's a test... don't, Stop.", "x<|endoftext|>y.", "ΑΣ.Α İI e\u0301, n.,", "1,000.50", "a.b,c."]
    token_shards.write_token_shards(documents(spark, texts), f"{scratch_dir}/shards", FILE, 2)
    found = token_shards.read_token_shards(spark, f"{scratch_dir}/shards").orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(FILE), 0
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_new_words_reach_the_library_many_at_a_time():
    encoder, library, given = token_shards.WordEncoder(FILE), Tokenizer.from_file(FILE), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    rng = random.Random(15)  # made-up words; the last two are cut in two by the tokenizer
    words = ["".join(rng.choices("aeinorstÉß日", k=rng.randint(1, 12))) for _ in range(5000)] + ["İx", "aİb"]
    encoder.tokenizer = Counted()
    ids, ends = encoder.encode(pa.array([" ".join(words[:3000]), "", "\t" + "\n ".join(words[3000:]) + " "]))
    assert len(given) < 500
    texts = [" ".join(words[:3000]), "", " ".join(words[3000:])]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table(spark, scratch_dir):
    token_shards.write_token_shards(documents(spark, []), f"{scratch_dir}/none", FILE, 2)
    assert token_shards.read_token_shards(spark, f"{scratch_dir}/none").count() == 0
