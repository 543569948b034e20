"""Tests that encoding and decoding match the sentencepiece library, using synthetic text."""

import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillwise.llm import queries, sentence_pieces
from tillwise.llm.sentence_pieces import SPACE_MARK, PieceModel
from tillwise.session import create_small_dataframe


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.PIECE_MODEL)


def assert_matches_sentencepiece(processor, rows):
    for row in rows:
        assert row.token_ids == processor.encode(row.text or ""), repr(row.text)[:200]
        assert row.decoded == processor.decode(row.token_ids)


def test_ties_byte_fallback_and_random_pieces_match_sentencepiece(
    spark, library, model, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED", 500)
    rng = random.Random(9)
    edge_case_pieces = [*" \n\r;=\x00é\U0010ffff", " " * 7, SPACE_MARK, "<s>", "<0x41>"]
    texts = [
        char * count + suffix
        for char in " -a"
        for count in range(70)
        for suffix in ("", "x")
    ]
    for pieces in (edge_case_pieces, list(model.ids)):
        texts += [
            "".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1_500)
        ]
    result = model.decode(model.encode(documents(spark, enumerate(texts)).coalesce(2)))
    assert_matches_sentencepiece(library, result.collect())


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(
    spark, library, model
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(1, 60_000)),
        (2, random_text(2, 20_000).replace(" ", "")),
    ]
    result = model.round_trip(
        with_conflicting_columns(documents(spark, rows), "token_ids")
    ).collect()
    assert len(result) == len(rows)
    assert_matches_sentencepiece(library, result)
    assert_extra_columns_unchanged(result)
    assert model.round_trip(documents(spark, [])).count() == 0


def test_encodes_invalid_utf8(spark, library, model):
    (row,) = (
        model.encode(spark.sql("SELECT string(X'61FF62') AS text"))
        .drop("text")
        .collect()
    )
    assert row.token_ids == library.encode(b"a\xffb")


def test_decodes_special_and_invalid_token_sequences(spark, library, model):
    word_id = library.piece_to_id(SPACE_MARK + "a")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [1, word_id, 2],
        [0, word_id],
        [lead_byte_id, lead_byte_id, word_id],
        [library.piece_to_id("<0x20>")],
    ]
    rows = [(ids,) for ids in [*sequences, None, [None, -5, 10**6, word_id]]]
    decoded = model.decode(create_small_dataframe(spark, rows, "token_ids array<int>"))
    assert [row.decoded for row in decoded.collect()] == [
        *library.decode(sequences),
        "",
        "a",
    ]


def test_query_matches_sentencepiece(spark, data_dir, library):
    expected = []
    for doc_id, text in collect_tuples(
        read_stored_table(spark, data_dir), "doc_id", "text"
    ):
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(queries.piece_round_trip(spark, data_dir).collect(), expected)
