import os
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import alignment
from forecourt.llm.alignment import Aligner, Tokenizers, align_documents, count_links, read_piece_model
from forecourt.llm.bpe import _byte_characters, read_vocabulary


def whole_text(text, a, b, a_bytes):
    """Tokens of the whole text as (id, begin, end), on both sides; none if bytes are lost."""
    if not text:
        return [], []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [a_bytes[i] for i in a_ids], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], []
    ends = [list(accumulate(map(len, p))) for p in parts]
    return [[(i, e - len(p), e) for i, e, p in zip(ids, own, part)] for ids, own, part in zip((a_ids, b_ids), ends, parts)]


def test_matches_comparing_all_tokens_of_whole_texts(table, invented, monkeypatch):
    monkeypatch.setattr(alignment, "_PIECES", 40)
    texts = [t for t in invented(40, words=25) if t is None or len(t) < 5000] + [
        "foo\n  bar\n\n baz \t x", "  two  spaces  ", "▁ lost", "a<|endoftext|>b </s> <s>", "日本語 の テキスト ½", "🙂🙂 é é \r\n end\r", "it's they'll 'S can't''ll", " a 　 b\x1c c", "x" * 3000, " ", "\n", "ends in a space ",
    ]
    tokenizers = Tokenizers(read_vocabulary(), read_piece_model())
    docs = table(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = align_documents(docs, tokenizers, count_links(docs, tokenizers)).collect()
    assert len(found) == len(texts)

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=read_piece_model())
    characters = _byte_characters()
    a_bytes = {i: bytes(characters[c] for c in t) for t, i in a.get_vocab().items() if set(t) <= characters.keys()}
    tokens = {i: whole_text(t, a, b, a_bytes) for i, t in enumerate(texts)}
    links = {i: [(x[0], y[0]) for x in p for y in q if x[1] < y[2] and y[1] < x[2]] for i, (p, q) in tokens.items()}
    counts = Counter(link for own in links.values() for link in own)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    for r in found:
        p, q = tokens[r.doc_id]
        groups, i, j = [], 0, 0
        for end in sorted({e for *_, e in p} & {e for *_, e in q}):
            sides = [[t for t in side if start < t[2] <= end] for side, start in ((p, i), (q, i))]
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in sides))
            i = end
        own = links[r.doc_id]
        best = sum(counts[link] == highest[link[1]] for link in own)
        assert tuple(r) == (r.doc_id, len(p), len(q), len(groups), len(own), best, sum(counts[x] for x in own), ";".join(groups)), texts[r.doc_id]


def test_empty_table(table):
    docs = table([], "doc_id long, text string")
    tokenizers = Tokenizers(read_vocabulary(), read_piece_model())
    assert align_documents(docs, tokenizers, count_links(docs, tokenizers)).count() == 0


def test_new_pieces_are_encoded_together():
    aligner, encoded = Aligner(Tokenizers(read_vocabulary(), read_piece_model())), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, aligner.a = aligner.a, Counted()
    aligner.places([" ".join(f"word{i}" for i in range(150)) + " end\n"])
    assert len(aligner.known) == 151
    assert len(encoded) == 2
