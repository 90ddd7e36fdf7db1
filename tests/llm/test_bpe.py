import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from railgauge.llm import bpe, queries
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import collect_by_doc_id, column, documents, sha256

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's they'RE  I'll\n\n 'd ''s ?'t",
    "ΟΔΟΣ İstanbul ǅ ẞ",
    "e\u0301 \u0301x \u212b \u1100\u1161\u11a8 \uac00",
    "a\xa0b \xa0c\x85d\x1ce\x1f\u2028f\u200bg \u3000 h \u2003 ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| !<|endoftext|>!",
    "12345 ½ ٣ ² 😀👍🏽 \0 \ufeff ผู้โดยสาร",
    "aaaaaaa !!!!!!!!! ababababab",
    "a" * 50_001,
    "the quick brown fox " * 20_000,
]


def random_texts() -> list[str]:
    rng = random.Random(1)
    small_alphabet = [*"aabes't  \n1!é", "<|endoftext|>"]
    unicode_alphabet = [
        chr(code_point)
        for code_point in range(0, 0x1FFFF, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in (small_alphabet, unicode_alphabet)
        for _ in range(40)
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    texts = EDGE_CASE_TEXTS + random_texts()
    vocabulary = bpe.Vocabulary.load(path)
    reference_tokenizer = Tokenizer.from_file(path)
    result = collect_by_doc_id(
        bpe.decode(
            bpe.encode(documents(spark, texts), vocabulary, index_bytes=2_000),
            vocabulary,
        )
    )
    assert (
        collect_by_doc_id(bpe.encode_and_decode(documents(spark, texts), vocabulary))
        == result
    )
    for doc_id, text in enumerate(texts):
        expected_ids = reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids
        assert result[doc_id].token_ids == expected_ids
        assert result[doc_id].decoded == reference_tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )
        if file.startswith("byte"):
            assert result[doc_id].decoded == (text or "")


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_small_dataframe(
        spark,
        [(0, None), (1, []), (2, [0, None, -5, 10**6, 1])],
        "doc_id long, token_ids array<int>",
    )
    assert column(bpe.decode(df, bpe.Vocabulary.load()), "decoded") == ["", "", '! "']


def test_load_rejects_out_of_order_merges(tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY).read_bytes()
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="must come after"):
        bpe.Vocabulary.load(str(tmp_path / "reversed.json"))


def test_round_trip_query_digests_match_tokenizers_library(
    spark, data_dir, sample_texts
):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    result = collect_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    assert result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        expected_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        expected_text = reference_tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )
        assert result[doc_id] == (
            doc_id,
            len(expected_ids),
            sha256(" ".join(map(str, expected_ids))),
            sha256(expected_text),
        )
