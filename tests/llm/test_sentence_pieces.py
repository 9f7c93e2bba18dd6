import os
import random
from pathlib import Path

import pytest
import sentencepiece

from tallyglass.llm.sentence_pieces import DEFAULT_MODEL, PieceModel
from tallyglass.llm.viterbi import Lattice, UnigramScorer
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents_table, prose
from tests.sessions import table

# Appending this protobuf field to a model file sets the model type to unigram.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def edge_case_texts():
    rng = random.Random(8)
    fragments = [
        "the",
        "ing",
        "a",
        "aa",
        " ",
        "    ",
        "-",
        "==",
        "\n",
        "é",
        "梦",
        "😀",
        "\U000e0001",
        "<s>",
        "0",
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)
    )
    char_runs = (
        character * size for character in " -a=" for size in (2, 15, 16, 17, 33, 500)
    )
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        random.__doc__,
        prose(rng, 20_000),
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file):
    texts = edge_case_texts()
    model = PieceModel()
    encoded_df = model.encode(
        documents_table(spark, list(enumerate(texts))).selectExpr("*", "0 AS token_ids")
    )
    rows = sorted(model.decode(encoded_df.drop("text")).collect())
    expected = sentencepiece.SentencePieceProcessor(str(model_file)).encode(
        [t or "" for t in texts]
    )
    assert [row.token_ids for row in rows] == expected
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_unigram_segmentation_likelihood_matches_sentencepiece(
    spark, model_file, tmp_path
):
    path = tmp_path / "unigram.model"
    path.write_bytes(model_file.read_bytes() + AS_UNIGRAM)
    processor = sentencepiece.SentencePieceProcessor(str(path))
    rng = random.Random(2)
    texts = [prose(rng, 12) for _ in range(100)] + [prose(rng, 40).replace(" ", "")]
    for row in (
        PieceModel(str(path))
        .encode(documents_table(spark, list(enumerate(texts))))
        .collect()
    ):
        assert row.round_trip
        assert sum(processor.get_score(row.token_ids)) == sum(
            processor.get_score(processor.encode(row.text))
        )


def test_lattice_emits_pieces_when_all_paths_converge():
    lattice = Lattice(
        UnigramScorer(
            {"a": -3, "b": -3, "c": -3, "ab": -2, "bc": -1, "cd": -1, "d": -3}
        )
    )
    assert [lattice.feed(character) for character in "abcdab"] == [
        [],
        [],
        [],
        ["ab", "cd"],
        [],
        [],
    ]
    assert (lattice.pending, lattice.finish()) == ("ab", ["ab"])


def test_handles_edge_case_token_ids_and_whitespace_marker(spark):
    rows = [(0, None), (1, []), (2, [1, 2]), (3, [None, -1, 99_999]), (4, [3 + 0xC3])]
    decoded_df = PieceModel().decode(table(spark, "n int, token_ids array<long>", rows))
    assert [row[-1] for row in collect_rows(decoded_df, "n")] == [
        "",
        "",
        "",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]
    assert (
        not PieceModel().encode(documents_table(spark, [(1, "a▁b")])).first().round_trip
    )
    assert PieceModel().encode(documents_table(spark, [])).count() == 0
