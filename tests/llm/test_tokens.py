"""Token counts and token files against the tokenizer itself."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickerlake.llm.encoding import Encoder, read_spec
from tickerlake.llm.queries import run_token_counts, run_token_files
from tickerlake.llm.token_counts import length_histogram, token_counts
from tickerlake.llm.token_files import pack, read_token_files, tokens, write_token_files
from tickerlake.sources.tables import read_table

ODD_TEXTS = ["", " ", "\n", "a\nb c", "a  b", " a b ", "a \n b", "tab\there", "\tx", "x\u00a0y \u00a0z", "nul\0byte", "don't I'll\n'em", "<|endoftext|> x", "é ß\u2028ü 12 345", "a\r\nb", "x\x1c y", "🙂 🙂"]


def tokenizer():
    return Tokenizer.from_str(read_spec())


def test_words_encode_like_whole_texts(spark, sf0001):
    own, whole = Encoder(read_spec()), tokenizer()
    texts = ODD_TEXTS + [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]
    for text in texts * 2:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:80]


def test_other_tokenizers_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = Encoder(file.read())
    assert np.frombuffer(own.encode("One two\nthree"), "<u4").tolist() == own.tokenizer.encode("One two\nthree", add_special_tokens=False).ids


def test_memory_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr("tickerlake.llm.encoding.KNOWN_WORDS", 5)
    own, whole = Encoder(read_spec()), tokenizer()
    for text in ("a b c d", "a e f g h", "a b\nq r s t u v w"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_counts_answer_every_limit(spark, sf0001):
    docs, whole = read_table(spark, sf0001, "documents"), tokenizer()
    lengths = {}
    for r in docs.collect():
        lengths.setdefault(r.lang, []).append(len(whole.encode(r.text or "", add_special_tokens=False).ids))
    got = run_token_counts(spark, sf0001).collect()
    for lang, own in lengths.items():
        rows = sorted((r for r in got if r.lang == lang), key=lambda r: r.n_tokens)
        assert [r.n_tokens for r in rows] == sorted(set(own))
        for limit in (1, 50, 333, 1024, max(own)):
            r = next(r for r in rows if r.n_tokens >= limit)
            assert r.all_tokens - r.tokens_at_least + limit * r.documents_at_least == sum(min(n, limit) for n in own)
        assert all(r.truncated_tokens == sum(min(n, r.n_tokens) for n in own) for r in rows)
        assert all(abs(r.share_at_most - sum(n <= r.n_tokens for n in own) / len(own)) < 1e-12 for r in rows)


def test_histogram_over_several_blocks_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 5), (None, 9000), ("a", 4095), ("a", 4096), ("a", 4096), ("a", 0)], "lang string, n_tokens long")
    got = {(r.lang, r.n_tokens): (r.documents_at_least, r.tokens_at_least) for r in length_histogram(rows, ["lang"]).collect()}
    assert got == {(None, 5): (2, 9005), (None, 9000): (1, 9000), ("a", 0): (4, 12287), ("a", 4095): (3, 12287), ("a", 4096): (2, 8192)}
    empty = spark.createDataFrame([], "lang string, text string, n_tokens long")
    assert token_counts(empty, read_spec()).count() == 0


def test_any_token_of_a_segment():
    ids = np.random.RandomState(1).choice([0, 5, 255, 256, 50256, 70000, 2**32 - 1], 9000).astype(np.uint32)
    levels = pack(ids)
    assert len(levels) == 4 and tokens(levels, 0, len(ids)).tolist() == ids.tolist()
    for start in (0, 1, 7, 8, 511, 512, 513, 4096, 8999):
        assert tokens(levels, start, start + 1).tolist() == [ids[start]]
        assert tokens(levels, start, min(start + 700, 9000)).tolist() == ids[start : start + 700].tolist()
    assert tokens(pack(np.zeros(0)), 0, 0).tolist() == []


def expected_files(rows, end=0):
    whole, start, out = tokenizer(), 0, []
    for i, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [end], "<u4")
        out.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_token_files_of_documents(spark, sf0001):
    rows = sorted((r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect())
    assert sorted(map(tuple, run_token_files(spark, sf0001).collect())) == expected_files(rows)


def test_token_files_with_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerlake.llm.token_files.SEGMENT_TOKENS", 8)
    rows = list(enumerate(ODD_TEXTS)) + [(90, None), (91, "long " * 50_000), (None, "last")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    write_token_files(docs, str(tmp_path / "files"), read_spec(), end=7)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1]) == expected_files(rows, 7)
    write_token_files(docs.limit(0), str(tmp_path / "none"), read_spec())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
