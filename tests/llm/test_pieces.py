import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sponsorlab.llm import pieces
from tests.llm.conftest import prose

ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\tand\nline\r\nend", "\N{LOWER ONE EIGHTH BLOCK}block", "a\x00b",
             "<s> </s> <unk> <0x41>", "日本語のテキスト 👍🏽 é", prose(1, 30_000), "x" * 5_000, prose(1, 40), prose(1, 40)]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_round_trip_equals_the_library(make_docs, model_path, library):
    encoded = pieces.encode_pieces(make_docs(ODD_TEXTS), model_path)
    rows = {r.doc_id: r for r in pieces.decode_pieces(encoded, model_path).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].tokens, "<u4").tolist() == expected
        assert rows[i].text == library.decode(expected)
    assert pieces.encode_pieces(make_docs([]), model_path).collect() == []


def test_random_texts_and_ids_equal_the_library(model_path, library):
    model = pieces.PieceModel(pieces.read_model(model_path))
    rng = random.Random(5)
    parts = [" ", "   ", "a", "aa", "b", "the", "in", "ing", "\n", "\t", "1", "é", "日", "\x00", "</s>", "====", "----", ");", "\r"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text
    for _ in range(3_000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32_000)]) for _ in range(rng.randint(0, 6))]
        assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_coarser_parts_give_the_same_ids(model_path):
    model = pieces.PieceModel(pieces.read_model(model_path))
    text = f"{prose(3, 200)} (it's  10%) -- {prose(4, 20)}\n\n  end."
    expected = model.encode(text)
    for cut in pieces.PARTS[1:]:
        model.parts = pieces.re.compile(cut)
        model.known.clear()
        assert model.encode(text) == expected
