import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyreel.llm import byte_pairs
from tidyreel.llm.byte_pairs import Encoder, Vocabulary, byte_pair_tokens, default_tokenizer

# Made up to meet every rule of the tokenizer: contractions, special tokens, case and composition.
TRICKY = ["don't DON'T we're they'll I'd x's''s 's 'sup 've'll'''t 'r 'l'' rock'n'roll'", "<|endoftext|>", "a<|endoftext|>b<|startoftext|><|endoftext|>",
          "<|ENDOFTEXT|> <|endoftext| >", "e<|endoftext|>́ é ́", "ΣΑΣ ΟΔΟΣ", "İI ı ẞ", "12345 ½ ² ٣", "a_b-c...!!!???",
          "​ \u0085x y", "漢字かな交じり文" * 40, "🎬🎥👩‍👩‍👧 🇩🇪", "�\x00\x01", "ﬁ Å Å", "x" * 3000, "ab" * 900 + "!" * 700, "'", "''", "\n"]


def by_library(texts):
    library = Tokenizer.from_file(default_tokenizer())
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return [(i, library.decode(i, skip_special_tokens=False)) for i in ids]


def test_ids_and_decoded_texts_equal_those_of_the_library(spark, odd_texts, prose):
    texts = odd_texts + TRICKY + [prose(s, 50) for s in range(20)] + TRICKY[:3]
    rows = [(i if i % 9 else None, text) for i, text in enumerate(texts)] + [(1, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"token_ids": F.lit("x"), "row": F.lit(1)})
    got = byte_pair_tokens(docs, default_tokenizer()).collect()
    wanted = [(doc_id, *own) for (doc_id, _), own in zip(rows, by_library([t for _, t in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert byte_pair_tokens(docs.limit(0), default_tokenizer()).count() == 0


def test_random_characters_of_all_scripts(monkeypatch):
    draw = random.Random(7)
    ranges = [(32, 127), (32, 127), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x600), (0x900, 0xE00), (0x1E00, 0x2100), (0x3000, 0x3100), (0x4E00, 0xA000),
              (0xA640, 0xA800), (0xAC00, 0xD7A4), (0x1F300, 0x1FB00), (0, 0xD800), (0x10000, 0x110000)]
    texts = ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randrange(120))) for _ in range(1500)]
    vocabulary = Vocabulary.load(default_tokenizer())
    wanted = by_library(texts)
    for remembered, long in ((1 << 20, 100), (500, 3)):
        monkeypatch.setattr(byte_pairs, "REMEMBERED", remembered)
        monkeypatch.setattr(byte_pairs, "LONG", long)
        encoder, got = Encoder(vocabulary), []
        for first in range(0, len(texts), 100):
            ids = encoder.encode(texts[first : first + 100])
            got += zip(ids.to_pylist(), encoder.decode(ids).to_pylist())
        assert got == wanted


def test_cuts_stand_only_between_bytes_that_no_token_joins():
    found, closed = Encoder(Vocabulary.load(default_tokenizer()))._fragments(["thejq q"])
    assert [found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == [b"thej", b"q", b"q"] and closed.tolist() == [False, True, True]


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.load(os.path.join(os.path.dirname(default_tokenizer()), "byte_bpe_50k.json"))
