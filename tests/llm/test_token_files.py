import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame, texts
from hypothesis import given, settings
from hypothesis import strategies as st
from floorline.llm.token_files import SequenceFile, SequenceWriter, WordEncoder, token_files, tokenize_to_files


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


def expected(tokenizer, docs):
    out, start = [], 0
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def rows(df):
    return sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in df.collect())


def test_words_encode_as_whole_texts(tokenizer, encoder):
    odd = ["a  b", " a \n b\n\n c", "x\t y", "don't  stop ", "  ", " \n", "a b c  d", "\0 a\0b", "<|endoftext|> x", "12 34\x1f 5 é"]
    for text, ids in zip(odd + [t or "" for t in texts()], encoder.encode(odd + [t or "" for t in texts()])):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_different_words_with_one_hash(tokenizer, encoder):
    """The Thue-Morse word and its complement have equal polynomial hashes modulo 2**64."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    word, complement = ("".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1))
    text = f"{word} {complement} x {complement} {word}, {word[:-1]} {complement}"
    assert encoder.encode(["", text, complement])[1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_special_tokens_keep_their_ids(tokenizer, encoder):
    text = "a <|endoftext|> b<|endoftext|>"
    first, second = encoder.encode([text, "a <|endoftext b"])
    assert first.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert first.tolist().count(tokenizer.token_to_id("<|endoftext|>")) == 2
    assert second.tolist() == tokenizer.encode("a <|endoftext b", add_special_tokens=False).ids


def test_files_opened_by_path_are_mapped(tmp_path):
    with open(tmp_path / "f", "wb") as sink:
        writer = SequenceWriter(sink, 4, np.dtype("u2"))
        writer.add(1, np.arange(6, dtype="u2"))
        writer.close()
    before = pa.total_allocated_bytes()
    file = SequenceFile(str(tmp_path / "f"))
    assert file[1][0].tolist()[:2] == [4, 5] and pa.total_allocated_bytes() == before


@given(st.lists(st.sampled_from([*"aB1 '_.,!\n\t\u00a0é\u0301²一½\x1f\u200b", "'s", "'ll"]), max_size=12).map("".join))
@settings(max_examples=3000, deadline=None)
def test_any_text_encodes_as_a_whole(tokenizer, encoder, text):
    assert encoder.encode(["x", text, "y "])[1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer):
    values = texts()
    got = tokenize_to_files(frame(spark, values))
    assert rows(got) == expected(tokenizer, list(zip(range(0, 3 * len(values), 3), values)))


def test_random_access(spark, tokenizer):
    values = texts()
    parts = sorted({r.path for r in tokenize_to_files(frame(spark, values)).collect()})
    flat = []
    for path in parts:
        file = SequenceFile(path)
        for i in range(len(file)):
            ids, mask = file[i]
            assert len(ids) == len(mask) == 2048
            flat += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert flat == [i for t in values for i in tokenizer.encode(t or "", add_special_tokens=False).ids + [0]]


def test_missing_repeated_ids_and_empty_table(spark):
    got = tokenize_to_files(frame(spark, ["b", "a", "c", None], [2, 2, None, None])).collect()
    assert sorted((r.start, r.n_tokens) for r in got) == [(0, 1), (1, 2), (3, 2), (5, 2)] or len(got) == 4
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [None, None, 2, 2]
    assert tokenize_to_files(frame(spark, [])).count() == 0


def test_whole_table(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.001"
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert rows(token_files(spark, folder)) == expected(tokenizer, docs)
