"""Token record files: framing, order, random reads and damage."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F

from cadenza.llm import token_records as R
from cadenza.session import new_folder


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_crc(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    register ^= 0xFFFFFFFF
    return ((register >> 15 | register << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_equal_the_bitwise_definition():
    strings = [b"123456789", bytes(4), bytes(range(256)) * 9, b"x" * 64, b"y" * 65, b"z" * 10_001]
    assert R.Crc32c()(strings).tolist() == [plain_crc(x) for x in strings]
    assert plain_crc(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_files_give_every_document_back_in_order_and_at_random(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = {7: "good  day\n", 2: "", 3: None, 9: "<|endoftext|> é 日本 " * 3, 1: "long " * 30_000, -4: "x"}
    rows = [(i, t, "other") for i, t in texts.items()] + [(7, "good  day\n", "again"), (None, "no id", "")]
    folder = new_folder(spark, "records-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    index = R.write_records(docs, folder, tokenizer)
    coder, before = Tokenizer.from_file(tokenizer), 0
    read = sorted(R.read_records(R.file_order(index), folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, -4, 1, 2, 3, 7, 7, 9]
    for r in read:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.ids == coder.encode(text, add_special_tokens=False).ids + [2] and r.start == before
        before += r.n_tokens
    mixed = R.read_records(index.orderBy(F.rand(5)), folder).collect()
    assert sorted(mixed, key=lambda r: r.start) == read
    assert R.write_records(docs.limit(0), new_folder(spark, "records-test"), tokenizer).count() == 0


def test_records_follow_the_common_framing_and_damage_is_found(spark, tokenizer):
    folder = new_folder(spark, "records-test")
    row = R.write_records(spark.createDataFrame([(5, "some words")], "doc_id long, text string"), folder, tokenizer).first()
    with open(f"{folder.removeprefix('file:')}/{row.file}", "rb") as file:
        data = file.read()
    size, crc = struct.unpack_from("<QI", data)
    assert len(data) == row.bytes == size + 16 and crc == plain_crc(data[:8])
    assert plain_crc(data[12:-4]) == int.from_bytes(data[-4:], "little")
    assert [i for i, _ in R.parse([data], R.Crc32c())] == [5]
    for at in (0, 9, 15, len(data) - 1):
        broken = bytearray(data)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            list(R.parse([bytes(broken)], R.Crc32c()))
