import os

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm.common import tokenizer_file
from panelcast.llm.token_files import pack, read_token_table, unpack, write_token_table
from panelcast.session import scratch_path


def test_coding_round_trip():
    values = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert unpack(*pack(values[:n]), n).tolist() == values[:n].tolist()


def test_files_give_back_the_ids_in_order(spark, docs, corpus):
    path, file = scratch_path(spark, "test-tokens"), tokenizer_file("byte_bpe_50k.json")
    write_token_table(docs, file, path, 2)
    found = read_token_table(spark, path).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(os.fspath(file)), 0
    assert [row.doc_id for row in found] == list(range(len(corpus)))
    for row, text in zip(found, corpus):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, no_docs):
    path = scratch_path(spark, "test-tokens")
    write_token_table(no_docs, tokenizer_file("byte_bpe_50k.json"), path, 2)
    assert read_token_table(spark, path).count() == 0
