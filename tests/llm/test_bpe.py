import os

import numpy as np
from tokenizers import Tokenizer

from forecourt.llm import bpe


def test_ids_and_text_match_the_library(table, invented):
    texts = invented(60) + [
        "it's  they'll\n\n\n x", "a<|endoftext|>b <|endoftext|>", " 　\x85 \x1c\x1d x", "日本語 の テキスト ٣٤ ½", "🙂🙂 é é", "   ", " \n", "<|endoftext|>", "''s 'S can't''ll",
    ]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    vocabulary = bpe.read_vocabulary()
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.n_tokens == len(expected)
        assert r.text == library.decode(expected, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_a_full_word_table_starts_anew(monkeypatch):
    encoder = bpe._Encoder(bpe.read_vocabulary())
    texts = [["one two", "three"], ["four one five"], ["two"]]
    expected = [encoder.ids(t) for t in texts]
    monkeypatch.setattr(bpe, "_TABLE", 2)
    assert [encoder.ids(t) for t in texts] == expected


def test_empty_table(table):
    assert bpe.encode(table([], "doc_id long, text string"), bpe.read_vocabulary()).count() == 0
