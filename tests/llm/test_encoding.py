from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.llm import bpe, token_files
from tabwright.llm.common import scratch_folder


def sample_texts() -> list[str]:
    """Random mixtures of what splits and merges in special ways."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'S", "a", "the", "ing", "aaaa", "é", "漢", "😀", "½", "٣", "7", "!?", " ", "́", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]


def test_ids_and_decoded_texts_equal_the_tokenizer_library(tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    table, encoder = bpe._codec(open(tokenizer_path, encoding="utf-8").read())
    texts = sample_texts()
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)]
    assert ids == expected
    decoded = [b"".join(table.token_bytes[i] for i in own).decode("utf-8", "replace") for own in ids]
    assert decoded == library.decode_batch(expected, skip_special_tokens=False) == texts


def test_exact_merging_equals_speculation(tokenizer_path):
    table, _ = bpe._codec(open(tokenizer_path, encoding="utf-8").read())
    words = sorted({w for t in sample_texts() for w in t.split() if "<|" not in w})
    assert all(np.frombuffer(ids, "<u4").tolist() == table.merge(w.encode()) for w, ids in table.encode_words(words).items())


def test_odd_rows_encode_to_themselves(spark, odd_docs, tokenizer_path):
    definition = bpe.read_definition(spark, tokenizer_path)
    out = bpe.encode_texts(odd_docs, definition)
    assert out.columns == ["doc_id", "token_ids", "decoded"]
    assert sorted(map(str, out.select("doc_id", "decoded").collect())) == sorted(map(str, odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("decoded")).collect()))
    assert bpe.encode_texts(odd_docs.limit(0), definition).count() == 0


def test_token_files_give_every_document_back_in_order(spark, odd_docs, tokenizer_path):
    library, definition = Tokenizer.from_file(tokenizer_path), bpe.read_definition(spark, tokenizer_path)
    folder = scratch_folder(spark, "token-files")
    manifest = token_files.write_token_files(odd_docs, definition, folder)
    rows = token_files.read_token_files(manifest, folder).orderBy("start").collect()
    docs = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(odd_docs.limit(0), definition, folder + "-empty"), folder).count() == 0


def test_records_are_found_by_offset_and_damage_is_noticed(tmp_path):
    bodies = [b"", b"abc", b"x" * 1000]
    records = [token_files.frame(b) for b in bodies]
    path = tmp_path / "records"
    path.write_bytes(b"".join(records))
    with path.open("rb") as data:
        assert list(token_files.unframe(data)) == bodies
        assert token_files.read_record(data, len(records[0])) == b"abc"
    # Deliberately damaged for the test.
    path.write_bytes(b"".join(records)[:-10] + b"y" * 10)
    with path.open("rb") as data, pytest.raises(ValueError):
        list(token_files.unframe(data))
    crc = zlib.crc32(b"abc")
    assert token_files.masked_crc(b"abc") == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32
