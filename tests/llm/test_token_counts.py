import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tracktally.llm import encoding
from tracktally.llm.encoding import broadcast_encoder, tokenizer_file
from tracktally.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"


def encode(name, texts):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(texts, False, False)
    ]


def make_edge_case_texts(count, max_parts):
    rng = random.Random(3)
    parts = [
        "the",
        "Cat",
        "'s",
        "'",
        "1234",
        " ",
        " ",
        "   ",
        "\n\n",
        " ",
        "\x1c",
        "!?",
        "ΟΣ",
    ]
    parts += ["é", "̣", "İ", "한", "中文", "😀🦩", "<|endoftext|>", "<|", "<s>", "\0"]
    return [
        "".join(rng.choices(parts, k=rng.randrange(max_parts))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    without_boundaries = [
        "ab" * 900,
        f"{random_text(0, 99)}{' ' * 700}{random_text(1, 99)}",
        "=" * 1_500,
    ]
    texts = make_edge_case_texts(150, 500) + without_boundaries
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_file(name), 101, overlap=67
    )
    assert collect_sorted_by_id(counts_df, "n_tokens") == [
        (len(ids),) for ids in encode(name, texts)
    ]


def test_token_ids_match_tokenizer_when_word_cache_overflows(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 5_000)
    encoder = broadcast_encoder(spark, tokenizer_file(WORD_TOKENIZER)).get()
    texts = make_edge_case_texts(400, 60)
    for start in range(0, len(texts), 40):
        batch = texts[start : start + 50]
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [ids[begin:end].tolist() for begin, end in zip(offsets, offsets[1:])]
        assert actual == encode(WORD_TOKENIZER, batch)


def test_edge_case_rows(spark):
    counts_df = count_tokens(edge_case_documents(spark), tokenizer_file(WORD_TOKENIZER))
    expected = encode(WORD_TOKENIZER, [row[1] or "" for row in EDGE_CASE_ROWS])
    assert collect_edge_case_results(counts_df, "n_tokens") == [
        (len(ids),) for ids in expected
    ]


def test_long_documents_with_duplicate_ids_are_counted_separately(spark):
    texts = [random_text(0, 200), random_text(0, 200), random_text(1, 300)]
    docs = edge_case_documents(spark, [(None, text, None, None) for text in texts])
    counts_df = count_tokens(docs, tokenizer_file(WORD_TOKENIZER), 500).orderBy(
        "number"
    )
    expected = encode(WORD_TOKENIZER, texts)
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(ids) for ids in expected
    ]


def test_empty_input(spark):
    assert (
        count_tokens(
            edge_case_documents(spark, []), tokenizer_file(WORD_TOKENIZER)
        ).collect()
        == []
    )
