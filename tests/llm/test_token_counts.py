import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from fleetgauge.llm import queries, token_counts
from fleetgauge.llm.token_counts import count_tokens
from tests.llm.support import documents, get_physical_plan, random_text, read_test_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" + " " * 37 + "b  ",
    "x\n\n\ty",
    "<s> </s> <unk> <0x41>",
    "▁a▁",
    "😀𓀀𓀀 中文 été",
]


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path("piece_bpe_32k.model")


def collect_token_counts(spark, texts, path):
    return sorted(count_tokens(documents(spark, enumerate(texts)), path).collect())


def make_unigram_model(scores):
    """Build a synthetic SentencePiece unigram model from piece scores, in protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


def test_unigram_counts_match_sentencepiece_with_tied_scores(spark, tmp_path):
    rng = random.Random(7)
    multichar_pieces = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product("▁ab", *["abc"] * size)
    ]
    scores = {
        piece: -len(piece) - rng.randint(0, 1)
        for piece in ["▁", "a", "b", *rng.sample(multichar_pieces, 50)]
    }
    (path := tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    texts = [
        "".join(rng.choices("aaabbbcx ", k=rng.randint(0, 60))) for _ in range(1500)
    ]
    expected = list(
        map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    )
    actual = collect_token_counts(spark, texts, path)
    assert (
        [row.n_tokens for row in actual]
        == [row.n_unigram_tokens for row in actual]
        == expected
    )


def test_bpe_counts_match_sentencepiece(spark, model_path, monkeypatch):
    monkeypatch.setattr(token_counts, "_BATCH_TEXTS", 2)
    buffer_boundary_texts = ["a" * size for size in [*range(1020, 1027), 3000]]
    texts = [
        *EDGE_CASE_TEXTS,
        *buffer_boundary_texts,
        random_text(1, 50_000),
        random_text(2, 10_000).replace(" ", ""),
    ]
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(
        [text or "" for text in texts]
    )
    assert [
        row.n_tokens for row in collect_token_counts(spark, texts, model_path)
    ] == list(map(len, expected))


def test_query_matches_both_reference_tokenizers(spark, small_dir, model_path):
    model = SentencePieceProcessor(model_file=str(model_path))
    pieces = [
        (model.id_to_piece(n), model.get_score(n)) for n in range(model.vocab_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), byte_fallback=True)
    expected = {
        doc["doc_id"]: (
            len(model.encode(doc["text"])),
            len(unigram.tokenize(model.normalize(doc["text"]))),
        )
        for doc in read_test_table(small_dir, "documents")
    }
    actual = queries.document_token_counts(spark, small_dir).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_unigram_tokens) for row in actual
    } == expected


def test_rows_and_columns_pass_through_without_a_shuffle(spark, model_path):
    result_df = count_tokens(
        documents(spark, [(None, "the"), (1, "the"), (1, "the")]), model_path
    )
    assert result_df.select("doc_id", "n_tokens", "_counts").collect() == [
        (n, 1, "extra") for n in (None, 1, 1)
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_token_counts(spark, [], model_path) == []
