"""The encoder against the tokenizers library, which reads the same vocabulary."""

import os

import pytest
from tokenizers import Tokenizer

from sitefeatures.llm import bpe


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_very_long_white_space(spark, reference):
    rows = [shape.format(space * 1_000_000) for space in (" ", "\t", "\n") for shape in ("{}start", "the {} middle", "end{}", "{}")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for row in bpe.encode(docs, round_trip=True).collect():
        assert row.ids == reference.encode(rows[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == rows[row.doc_id]


def test_documents_equal_the_library(spark, small, reference):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode(docs, round_trip=True).collect():
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == reference.decode(ids, skip_special_tokens=False)
