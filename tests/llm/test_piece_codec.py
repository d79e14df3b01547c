"""Piece ids against the SentencePiece library, and the round trip."""

import os
import random

import numpy as np
import pytest

from opsframe.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    """Invented strings: words, runs of letters and spaces, other scripts, control characters."""
    rng = random.Random(5)
    texts = ["", " ", "  ", "a", " a\n\nb\t", "<s>x</s>\0y", "日本語のテキスト 🎉🎉", "é é", "a" * 300,
             "internationalization" * 40, "   deep   spaces   " * 5, "=" * 77 + "\n" + "-" * 50]
    for _ in range(300):
        texts.append("".join(rng.choice(["th", "er", "on", "ing", " ", " ", "s", "e", "t", "Ä", "ñ", "'", "12", ".", "\n", "q"])
                             for _ in range(rng.randrange(1, 80))))
    return texts


def test_ids_equal_the_library(model_file):
    from sentencepiece import SentencePieceProcessor
    library, own = SentencePieceProcessor(model_file=model_file), PieceCodec(model_file)
    for text in made_up_texts():
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text), text
        assert own.decode(ids) == text


def test_long_text_without_gaps_is_committed_in_runs(model_file):
    own = PieceCodec(model_file)
    text = " " + "entertainmentsofthenorth" * 400
    runs = list(own.stream(text))
    assert len(runs) > 50 and max(map(len, runs)) < 200


def test_tables_round_trip(spark, model_file):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())] + [(900, None, "x"), (900, None, "x"), (901, "a▁b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = encode_pieces(docs, model_file)
    assert {r.id for r in coded.filter("not exact").collect()} == {901}
    back = {r.id: r.text for r in decode_pieces(coded, model_file).collect()}
    assert all(back[i] == (t or "") for i, t, _ in rows if i != 901) and back[901] == "a b"
    assert encode_pieces(docs.limit(0), model_file).count() == 0
