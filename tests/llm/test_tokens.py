import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from entroset.llm.packing import pack, packing_plan
from entroset.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files
from entroset.llm.tokens import TextEncoder, text_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE, WORD = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"
ODD = ["", " ", "\n", "a  b", " a", "a ", "\n\na", "a\n\nb c", "a \n b", "a\t b", "don't, we'll!", "x_, y_.",
       "½, a² b", "a\n.b", "é́ à, ́x", "<|endoftext|> a<|endoftext|>b", "中文, 字. a", "\x1c a \x1d",
       "\x85b \x85", "1,000.5 a1 2b", "ΑΣ ΣΑ. Σ", "a\r\nb\rc d", "!?,a", "Iİ İ", "word " * 9000]


def whole(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_words_give_the_ids_of_whole_texts(path):
    for text in ODD:
        assert np.frombuffer(text_encoder(path).encode(text), "<u4").tolist() == whole(path, text)


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_cuts_fit_beside_every_character(path):
    plain = Tokenizer.from_file(path)
    texts = [f"a{c},b {c}. {c}{c}!\n{c}\n1{c};{c} ,{c}:" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])]
    for start in range(0, len(texts), 10_000):
        part = texts[start:start + 10_000]
        for text, expected in zip(part, plain.encode_batch(part, add_special_tokens=False)):
            assert np.frombuffer(text_encoder(path).encode(text), "<u4").tolist() == expected.ids, ascii(text)


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_new_words_of_latin_letters_go_straight_to_the_model(path):
    encoder, asked = TextEncoder(path), []

    class Recorded:
        def encode(self, part, **options):
            asked.append(part)
            return plain.encode(part, **options)

    plain, encoder._tokenizer = encoder._tokenizer, Recorded()
    text = "Zwölf Boxkämpfer jagen Éric, ŒUVRE Ǆ ŉ ſtraße; x2 qua-si Iİ"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(path, text)
    assert {",", ";", " x2", " qua-si"} <= set(asked) <= {",", ";", " x2", " qua-si", " Iİ"}


def test_words_in_use_are_remembered_among_many_new_ones(monkeypatch):
    monkeypatch.setattr("entroset.llm.tokens.REMEMBERED_WORDS", 10)
    encoder, asked = TextEncoder(BYTE), []
    learn = encoder._parts._learn
    encoder._parts._learn = lambda part: asked.append(part) or learn(part)
    for new in range(100):
        text = f" often x{new}"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(BYTE, text)
    assert asked.count(" often") == 1 and len(encoder._parts) <= 10


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype("<u4")
    assert len(pack_ids(ids, bits)) == -(-1003 * bits // 8)
    assert (unpack_ids(pack_ids(ids, bits), 1003, bits) == ids).all()


def test_token_files_hold_every_document(spark, documents):
    rows = [(7 * i % 101, text) for i, text in enumerate([*ODD, None])]
    files = write_token_files(documents(rows), BYTE, file_ids=50)
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*whole(BYTE, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(files).collect())) == expected
    with TokenFile(files.orderBy("start").first().path) as file:
        assert file.ids(0).tolist() == [*whole(BYTE, dict(rows)[file.doc_ids[0]]), 0]


def test_sequences_hold_every_piece_once(spark, documents):
    rows = [*enumerate([*ODD, None]), (3, "a  b"), (None, "no id")]
    pieces = pack(documents(rows), WORD, room=40).collect()
    for doc_id, text in rows[4:20]:
        ids = [*whole(WORD, text), 1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [(p.start, p.length) for p in own] == [(s, min(40, len(ids) - s)) for s in range(0, len(ids), 40)]
        assert own[-1].ids_crc32 == zlib.crc32(np.array(ids[own[-1].start:], "<u4").tobytes())
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        held.sort()
        assert all(offset == sum(n for _, n in held[:i]) for i, (offset, _) in enumerate(held))
        assert sum(n for _, n in held) <= 40
    assert sum(p.length for p in pieces) == sum(len(whole(WORD, t)) + 1 for _, t in rows)
    assert pack(documents([]), WORD).count() == 0


def test_plans_use_every_length_and_fill_gaps():
    rng = random.Random(2)
    for _ in range(30):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(rng.randint(1, 40))}
        used, sequences = {}, 0
        for lengths, times in packing_plan(counts, 64):
            assert sum(lengths) <= 64 and times > 0
            sequences += times
            for length in lengths:
                used[length] = used.get(length, 0) + times
        assert used == counts
    assert sum(t for _, t in packing_plan({40: 5, 20: 5, 4: 5, 64: 2, 63: 1, 1: 1}, 64)) == 8


def test_short_pieces_are_kept_for_gaps_that_need_them():
    counts = {length: 7 for length in range(1, 65)}
    total = sum(length * n for length, n in counts.items())
    assert sum(times for _, times in packing_plan(counts, 64)) == -(-total // 64)
    # Filling 33's gap with 20 and 11 would leave 53 and 44 without their best partners.
    assert sum(times for _, times in packing_plan({33: 1, 20: 1, 11: 1, 53: 1, 44: 1}, 64)) == 3
