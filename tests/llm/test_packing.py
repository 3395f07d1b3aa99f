import os
import zlib
from collections import defaultdict

import numpy as np

from estatelens.llm.packing import best_fit, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string"
TEXTS = ["Plain words, twice. Plain words!", "", None, "don't l'été ÀÉ ñ ß ½ ① ﬁ", "a\x1cb\x1dc  d e f　g​h",
         "日本語 テキスト 😀😀", "1234 5.67 x=1;y=2 <|endoftext|> <|startoftext|>x", "word " * 5000, "x" * 5000, "İI ı K Å é ﻿ a b c\x85d",
         "ONHAON!! THENHE,!! it*** the%%% |a|", "a's b'll 'S 'RE we've"]


def test_pieces_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    model, length = Tokenizer.from_file(PATH), 64
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = pack_documents(docs, PATH, length, group_pieces=50).collect()
    got, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        got[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        ids = model.encode(t or "", add_special_tokens=False).ids + [0]
        cut = [ids[k:k + length] for k in range(0, len(ids), length)]
        assert got[i] == {k: (k * length, len(x), zlib.crc32(np.array(x, "<u4").tobytes()))
                          for k, x in enumerate(cut)}, t
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length


def test_best_fit_fills_the_fullest_bin_and_closes_the_fullest_first():
    bins, offsets = best_fit(np.array([6, 7, 3, 4]), 10, 5)
    assert bins.tolist() == [0, 1, 1, 0] and offsets.tolist() == [0, 0, 7, 6]
    bins, _ = best_fit(np.array([6, 7, 8, 2, 3, 4]), 10, 2)
    assert bins.tolist() == [0, 1, 2, 2, 0, 3]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).collect() == []
